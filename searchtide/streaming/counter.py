"""Exact daily search counts, maintained from a log with duplicates and late-arriving rows.

A watermark would miss duplicates that arrive far enough apart, and without one Spark's state
store would grow unbounded on the executors. Seen IDs are stored in a table instead. Duplicates
share their arrival time, so a micro-batch is deduplicated only against the IDs of its own
arrival days, and its cost does not grow with the age of the stream.

Nearly every micro-batch has late searches for each day of the last two months. Rewriting those
days would cost far more than the batch itself, so partial counts are appended, summed on read,
and periodically compacted into one row per day and group.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from searchtide.functions import dates
from searchtide.operators.scope import (
    deduplicate_searches,
    filter_not_null,
    search_day,
    sum_counts,
)
from searchtide.session import checkpoint_frame
from searchtide.sources.catalog import Namespace
from searchtide.streaming.sink import COMPACTION_INTERVAL, EpochLog


class DailyCounter:
    """Maintains a table of ``search_count`` by ``search_day`` and the ``group_schema`` columns."""

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        group_schema: str,
        fold_every: int = COMPACTION_INTERVAL,
    ):
        self.groups = StructType.fromDDL(group_schema).names
        self.table = namespace.ensure_table(
            name,
            f"search_day date, {group_schema}, search_count bigint, epoch bigint",
            {"month": dates.month_start("search_day")},
        )
        self.seen = namespace.ensure_table(
            f"{name}_seen",
            "search_id bigint, arrival_day date, epoch bigint",
            {"week": dates.week_start("arrival_day")},
            sort_keys=["arrival_day"],
        )
        self._count_log = EpochLog(self.table, self._summed, fold_every)
        self._seen_log = EpochLog(self.seen, fold_every=fold_every)

    def totals(self) -> DataFrame:
        """Return the current total search count for each day and group."""
        return self._summed(self.table.read())

    def parts(self, start: dates.Day, end: dates.Day) -> DataFrame:
        """Return partial counts for a date range, possibly several rows per day and group."""
        month_filter = col("month").between(dates.month_start(lit(start)), end)
        return self.table.read(
            month_filter & col("search_day").between(start, end)
        ).drop("epoch")

    def add(self, searches: DataFrame, epoch: int) -> DataFrame:
        """Store and return the counts of searches not seen in an earlier epoch.

        Replaying an epoch is idempotent.
        """
        new_df = checkpoint_frame(self._unseen(filter_not_null(searches, "ts"), epoch))
        self._seen_log.put(new_df, epoch)
        counts = new_df.groupBy("search_day", *self.groups).agg(
            count("*").alias("search_count")
        )
        self._count_log.put(counts, epoch)
        return counts

    def _summed(self, counts: DataFrame) -> DataFrame:
        return sum_counts(counts, "search_day", *self.groups)

    def _unseen(self, searches: DataFrame, epoch: int) -> DataFrame:
        arrival_day = dates.to_day("received_at").alias("arrival_day")
        deduplicated_df = deduplicate_searches(
            searches, arrival_day, search_day(), *self.groups
        )
        if epoch == 0:
            return deduplicated_df
        # Safe to collect: at most one row per calendar day.
        days_df = checkpoint_frame(searches.select(arrival_day).distinct())
        days = [dates.day_literal(day) for (day,) in days_df.collect()]
        seen_df = self.seen.read(
            self.seen.partitions_of(days_df) & col("arrival_day").isin(days)
        )
        return deduplicated_df.join(
            seen_df.filter(col("epoch") < epoch), "search_id", "left_anti"
        )
