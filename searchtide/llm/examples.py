"""Draw bounded samples of training examples for classifiers."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, make_valid_utf8, xxhash64

from searchtide.llm.batches import Kernel, with_kernel_columns
from searchtide.llm.frames import checkpoint_and_free_shuffles
from searchtide.operators.skew import repartition_by_keys


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as text, mod ``num_folds``, is ``fold``; false if null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label: Column | str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct pairs of untruncated ``text`` and ``label``.

    Documents are sampled by a hash of their id. Null ids and labels are ignored. An id with several
    labels uses the maximum, and one with several texts uses the first in byte order.
    """
    valid_labels = labels.select("doc_id", label).toDF("doc_id", "label").dropna()
    sampled_labels = checkpoint_and_free_shuffles(
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(make_valid_utf8(F.min("text")).alias("text"))
    )
    return repartition_by_keys(examples.select("text", "label").distinct(), "text")


def collect_sample_features(
    sample: DataFrame, kernel: Kernel, schema: str, *inputs: str
) -> pa.Table:
    """Collect a sample in deterministic order, replacing each text with its ``kernel`` features."""
    featurized = with_kernel_columns(sample, kernel, schema, "text", *inputs)
    examples = (
        featurized.withColumn("text_hash", xxhash64("text")).drop("text").toArrow()
    )
    return examples.sort_by([("text_hash", "ascending"), ("label", "ascending")])
