"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    sort_array,
    transform,
    xxhash64,
)

from searchtide.operators.skew import join_summary
from searchtide.session import checkpoint_frame

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Join key between findings and documents. The hash distinguishes rows with null or duplicate ids.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and let Spark delete its upstream shuffle files.

    They would otherwise use disk space until a later garbage collection.
    """
    conf = df.sparkSession.conf
    previous_setting = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # Spark reads the setting when a DataFrame is created, not when it is executed.
        cleanup_enabled_df = df.select("*")
    finally:
        conf.set(SHUFFLE_CLEANUP, previous_setting)
    return checkpoint_frame(cleanup_enabled_df)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if array lambdas reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a column, replacing any column of the same name."""
    temp_name = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_name, struct_col)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def select_keyed_texts(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` and ``text`` of each document, plus ``extra_columns``."""
    return documents.select(
        "doc_id", xxhash64("text").alias("text_hash"), "text", *extra_columns
    )


def with_findings(
    documents: DataFrame,
    findings: DataFrame,
    finding: Column,
    build_fields: Callable[[Column], Column],
) -> DataFrame:
    """Join findings to their documents and add the columns that ``build_fields`` derives from them.

    ``findings`` has one row per ``finding``, keyed by ``DOCUMENT_KEY``. ``build_fields`` receives a
    document's distinct findings as a sorted array, which may be empty, and returns a struct.
    """
    hash_col = unique_column_name(documents, "text_hash")
    findings_col = unique_column_name(documents, "found")
    findings_by_document = findings.groupBy(
        "doc_id", col("text_hash").alias(hash_col)
    ).agg(sort_array(collect_set(finding)).alias(findings_col))
    keyed = documents.withColumn(hash_col, xxhash64("text"))
    joined = join_summary(keyed, findings_by_document, ["doc_id", hash_col], "left")
    return with_struct_fields(
        joined, build_fields(coalesce(findings_col, array()))
    ).drop(hash_col, findings_col)
