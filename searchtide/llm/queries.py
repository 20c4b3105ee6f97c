"""Predefined jobs that each run one operator on a whole corpus with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    xxhash64,
)

from searchtide.llm.decontamination import decontaminate
from searchtide.llm.examples import in_fold
from searchtide.llm.jaccard_join import similarity_classes
from searchtide.llm.language_id import fit_language_model, identify_languages
from searchtide.llm.line_dedup import remove_boilerplate
from searchtide.llm.quality_classifier import (
    fit_quality_model,
    grade_documents,
    grade_from_labels,
)
from searchtide.llm.quality_rules import apply_rules
from searchtide.llm.sharding import assign_shards, text_size
from searchtide.llm.substring_dedup import remove_repeats
from searchtide.llm.tables import read_corpus_table
from searchtide.llm.tokenization import encode, load_tokenizer
from searchtide.llm.toxicity import fit_toxicity_model, score_toxicity


def encoded_documents(
    spark: SparkSession, data_dir: str, *, model: str | None = None
) -> DataFrame:
    """Encode each text as SentencePiece ids and check that they decode to the original text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    encoded = encode(documents, load_tokenizer(model), verify=True)
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's toxicity probability, holding out 20% of the labels for testing."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(5, 0)
    model = fit_toxicity_model(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's expected grade and non-junk probability, holding out 20% of the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(5, 0)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    return grade_documents(
        documents, fit_quality_model(documents, train_labels, grade_from_labels())
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "expected_grade",
        "tail_probability",
        "kept",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language, holding out 25% of the documents for testing."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(4, 2)
    return identify_languages(
        documents, fit_language_model(documents.filter(~is_held_out))
    ).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "cross_entropy"
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each text."""
    cleaned = remove_boilerplate(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed_lines", "text")


def shard_manifest(
    spark: SparkSession, data_dir: str, *, shards: int = 16
) -> DataFrame:
    """Return each document's shard, slot and text checksum, with shards balanced by byte size."""
    entries = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        text_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
    )
    return assign_shards(entries, shards, size=col("size"), group="text_hash").select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        # Balancing by bytes does not guarantee stable assignments when a shard is added.
        lit(None).cast("int").alias("grown_shard"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the heuristic quality rules."""
    return apply_rules(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and summarize the matched items."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return decontaminate(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing all duplicate 400-byte substrings."""
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    clusters = similarity_classes(read_corpus_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "n_shingles", "component_id")
