"""Schemas and a reader for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from searchtide.sources.inputs import escape_glob

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}
DOCUMENT_COLUMNS = [field.split()[0] for field in SCHEMAS["documents"].split(", ")]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or directory, with its declared columns only."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(f"{data_dir}/{name}.parquet")
    )
