"""Helpers for idempotent table writes and row counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from searchtide.operators.upsert import delete_matching, upsert
from searchtide.session import checkpoint_frame
from searchtide.sources.catalog import Table


def upsert_table(table: Table, batch: DataFrame, keys: Sequence[str]) -> None:
    """Upsert a batch, rewriting only affected partitions. ``keys`` must determine the partition."""
    batch = checkpoint_frame(batch)
    table.rewrite(upsert(table.read(table.partitions_of(batch)), batch, keys))


def append_new_rows(table: Table, batch: DataFrame, keys: Sequence[str]) -> None:
    """Append rows whose key is not yet in the table; existing rows are never rewritten.

    If the table is partitioned, ``keys`` must determine the partition.
    """
    existing = table.read(table.partitions_of(batch) if table.partitions else None)
    table.append(delete_matching(batch, existing, keys))


def row_count(table: Table) -> DataFrame:
    """Return a single-row DataFrame with the table's name and row count."""
    return table.read().agg(
        lit(table.name).alias("table_name"), count("*").alias("row_count")
    )
