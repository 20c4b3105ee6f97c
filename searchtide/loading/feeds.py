"""Feeds: the sources of wide rows loaded into a history table.

A *load* is the set of feed rows that share a ``watchlist_id`` and a ``load_id``, and is accepted
or rejected atomically. Loads are applied in ``load_id`` order. In a feed of *runs*, each load is
one run, and its id is the run date as a ``yyyyMMdd`` integer.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, day, lit, month, xxhash64, year

from searchtide.layouts import Layout
from searchtide.operators import handoff
from searchtide.operators.fetches import FETCH_SERIES_KEYS, RUN_KEYS
from searchtide.operators.skew import join_lookup

LOAD_KEY = ["watchlist_id", "load_id"]

# Names of the run-based feeds.
EXTRACTS = "extracts"
LANDED = "landed"
LOG = "log"


@dataclass(frozen=True, eq=False)
class Feed:
    """A named sequence of loads.

    Attributes:
        rows: The history table's columns plus ``load_id``. An optional ``problem`` column holds
            upstream validation errors. An optional ``is_row`` column is false for placeholder
            rows, which allow an empty load to be logged.
        of_runs: Whether the loads are runs, with the run date in ``as_of``. A run never overwrites
            a later run's rows, regardless of their feed or arrival order.
        reloads: Whether a load is reapplied each time it is submitted, rather than applied once.
        checks_widths: Whether to reject a load containing a string that exceeds its column width.
    """

    name: str
    rows: DataFrame
    of_runs: bool = False
    reloads: bool = False
    checks_widths: bool = True

    @property
    def is_revisable(self) -> bool:
        """Whether runs have a ``revision``. A different revision replaces the entire run."""
        return "revision" in self.rows.columns


def batch_feed(batches: DataFrame) -> Feed:
    """Build a feed of landed wide batches, applied in arrival order."""
    return Feed("batches", batches.withColumnRenamed("batch_id", "load_id"))


def landed_run_feed(batches: DataFrame, watchlists: DataFrame) -> Feed:
    """Build a feed of the latest landed batch per run, for existing watchlists only."""
    latest_batches = batches.groupBy(*RUN_KEYS).agg(F.max("batch_id").alias("batch_id"))
    batch_keys = latest_batches.join(watchlists, "watchlist_id", "left_semi")
    rows = join_lookup(batches, batch_keys, batch_keys.columns, "left_semi")
    return Feed(
        LANDED,
        with_load_id(rows.withColumnRenamed("batch_id", "revision")),
        of_runs=True,
    )


def log_feed(scores: DataFrame, runs: DataFrame | None = None) -> Feed:
    """Build a feed of runs scored from the search log. Reruns overwrite to pick up late data."""
    rows = scores if runs is None else _with_placeholders(scores, runs)
    return Feed(LOG, with_load_id(rows), of_runs=True, reloads=True)


def get_fetched_runs(extracts: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return runs of existing watchlists, with a ``revision`` hash that changes when rows land."""
    return (
        extracts.groupBy(*FETCH_SERIES_KEYS, "fetch_id")
        .count()
        .groupBy(*RUN_KEYS)
        .agg(bit_xor(xxhash64("keyword", "fetch_id", "count")).alias("revision"))
        .join(watchlists, "watchlist_id", "left_semi")
    )


def extract_feed(aligned: DataFrame, runs: DataFrame) -> Feed:
    """Build a feed of aligned extracts, with one load per run from :func:`get_fetched_runs`."""
    return Feed(EXTRACTS, with_load_id(_with_placeholders(aligned, runs)), of_runs=True)


def file_feed(files: DataFrame, watchlists: DataFrame, layout: Layout) -> Feed:
    """Build a feed of one dataset's CSV hand-off files, with one load per file."""
    validated = handoff.validate_files(
        files.filter(col("kind") == layout.dataset), watchlists
    )
    return Feed(
        "files",
        handoff.extract_file_rows(validated, layout).withColumnRenamed(
            "file_id", "load_id"
        ),
    )


def with_load_id(runs: DataFrame) -> DataFrame:
    """Add a ``load_id`` column that encodes ``as_of`` as a ``yyyyMMdd`` integer."""
    date_key = year("as_of") * 10_000 + month("as_of") * 100 + day("as_of")
    return runs.withColumn("load_id", date_key.cast("bigint"))


def _with_placeholders(df: DataFrame, runs: DataFrame) -> DataFrame:
    return df.withColumn("is_row", lit(True)).unionByName(
        runs.withColumn("is_row", lit(False)), allowMissingColumns=True
    )
