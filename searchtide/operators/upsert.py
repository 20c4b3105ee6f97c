"""Delete-insert upsert: delete the target rows whose key is in the batch, then append the batch.

This is not SQL ``MERGE``. Whole rows are replaced, every batch row is inserted even if its key is
duplicated, and null keys never match.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from searchtide.operators.skew import join_lookup


def delete_matching(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``target`` whose key is not in ``batch``."""
    return join_lookup(
        target, batch.select(*keys).dropna().distinct(), keys, "left_anti"
    )


def append_rows(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Union ``target`` and ``batch`` by column name, keeping duplicates."""
    return target.unionByName(batch.select(*target.columns))


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``target`` with ``batch`` upserted on ``keys``."""
    return append_rows(delete_matching(target, batch, keys), batch)


def keep_latest(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Keep all rows with the maximum ``version_col`` per key, treating null as a regular key value.

    This is the net effect of upserting the versions in order. It uses an aggregate and a join
    rather than a window, so that a key's rows need not be shuffled to a single task.
    """
    latest_versions = df.groupBy(*keys).agg(F.max(version_col).alias(version_col))
    return join_lookup(df, latest_versions, [*keys, version_col], "left_semi")


def diff_row_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row with its original count, ``rows_before``, and net ``row_change``."""
    is_before = col("was_there")
    combined = append_rows(
        before.withColumn("was_there", lit(True)),
        after.withColumn("was_there", lit(False)),
    )
    return combined.groupBy(*before.columns).agg(
        count_if(is_before).alias("rows_before"),
        (count_if(~is_before) - count_if(is_before)).alias("row_change"),
    )
