"""From raw documents to token ids: filter, clean, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
Every stage except the last returns the ``documents`` columns.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from searchtide.llm.decontamination import decontaminate
from searchtide.llm.jaccard_join import drop_near_duplicates
from searchtide.llm.line_dedup import remove_boilerplate
from searchtide.llm.quality_classifier import (
    fit_quality_model,
    grade_documents,
    grade_from_labels,
)
from searchtide.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from searchtide.llm.tokenization import encode, load_tokenizer
from searchtide.session import get_checkpoint_dir
from searchtide.sources.inputs import escape_glob


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on ``labels``.

    Null text is treated as empty. If no document is labeled, all documents are kept.
    """
    model = fit_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels"), grade_from_labels()
    )
    return grade_documents(docs, model).filter("kept").select(*DOCUMENT_COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, except from the first document that contains them.

    Documents that become blank are dropped. Those that were already null or blank are unchanged.
    """
    cleaned = remove_boilerplate(docs, keep_first=True)
    is_changed = col("n_removed_lines") > 0
    return (
        cleaned.filter(~is_changed | col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", when(is_changed, length("text")).otherwise(col("n_chars"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the first of each group and all blank documents."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a ``benchmark`` item.

    The whole document is dropped because the text around a match often leaks the answer.
    """
    checked = decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return checked.filter(col("n_hit") == 0).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids and check that they decode to the original."""
    encoded = encode(docs, load_tokenizer(), verify=True)
    return encoded.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", "round_trip"
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet for the next stage to read.

    Results go to a new directory under ``spark.checkpoint.dir``, which the caller must clean up.
    """
    run_dir = f"{get_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{run_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(
            escape_glob(f"{run_dir}/{name}")
        )
    return docs
