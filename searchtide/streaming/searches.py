"""Streaming jobs over the live search log, independent of event order and batch boundaries."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    exists,
    explode,
    lit,
    unix_date,
)

from searchtide.functions import dates
from searchtide.operators.daily import score_window
from searchtide.operators.scope import (
    is_past_refresh_window,
    filter_not_null,
    sum_counts,
)
from searchtide.operators.skew import join_lookup, repartition_by_keys
from searchtide.operators.upsert import upsert
from searchtide.operators.watchlists import nullify_untracked_keywords
from searchtide.session import checkpoint_frame
from searchtide.sources.catalog import Namespace
from searchtide.streaming.counter import DailyCounter
from searchtide.streaming.sink import TableSink

SCOPE_GROUP_SCHEMA = "geo string, category int, keyword string"

# Surge thresholds: a minimum daily count, and a minimum multiple of the prior days' mean.
SURGE_MIN_SEARCHES = 5
SURGE_FACTOR = 3
SURGE_PRIOR_DAYS = 7
SURGE_SERIES_KEYS = ["geo", "keyword"]


class DailyCountsSink(TableSink):
    """Maintains daily search counts per geo, category and keyword.

    A day's counts are final one month after it ends; searches that arrive later are dropped.
    """

    def __init__(self, namespace: Namespace):
        super().__init__(namespace, "daily_counts")
        self.counter = DailyCounter(namespace, self.name, SCOPE_GROUP_SCHEMA)

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        self.counter.add(batch_df.filter(~is_past_refresh_window()), epoch)

    def read(self) -> DataFrame:
        return self.counter.totals()


class DailyInterestSink(TableSink):
    """Maintains each watchlist's scores for the month ending on the latest arrival day.

    A new peak or a new day changes every score in a series, so scores are recomputed after
    each micro-batch, from the stored counts rather than from the log.
    """

    def __init__(self, namespace: Namespace, watchlists: DataFrame):
        super().__init__(namespace, "live_interest")
        self.watchlists = watchlists
        self.counter = DailyCounter(
            namespace, f"{self.name}_counts", SCOPE_GROUP_SCHEMA
        )
        self.clock = namespace.ensure_table(f"{self.name}_clock", "arrival_day date")
        self.scores = namespace.ensure_table(
            self.name,
            "watchlist_id bigint, slot int, score_day date, score smallint, is_partial boolean",
        )

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        self.counter.add(batch_df, epoch)
        if latest_day := self._advance_clock(batch_df):
            today = dates.day_literal(latest_day)
            window_counts = self.counter.parts(*dates.trailing_window_bounds(today))
            counts = nullify_untracked_keywords(window_counts, self.watchlists)
            self.scores.overwrite(
                score_window(counts, self.watchlists, today, months=1)
            )

    def read(self) -> DataFrame:
        return self.scores.read()

    def _advance_clock(self, batch_df: DataFrame) -> date | None:
        """Return the latest arrival day seen, appending it to the clock table if it advanced."""
        (stored_day,) = self.clock.read().agg(F.max("arrival_day")).first()
        (batch_day,) = batch_df.agg(dates.to_day(F.max("received_at"))).first()
        if batch_day is None or (stored_day is not None and batch_day <= stored_day):
            return stored_day
        arrival_day_col = dates.day_literal(batch_day).alias("arrival_day")
        self.clock.append(self.namespace.spark.range(1).select(arrival_day_col))
        return batch_day


class SurgeAlertsSink(TableSink):
    """Maintains alerts for daily surges in a keyword's search count within a country.

    Late-arriving searches can invalidate an alert. It is then soft-deleted (marked ``withdrawn``)
    so that consumers who acted on it can see the retraction. Each micro-batch re-evaluates only
    the keywords it contains, for the days of those searches and the following week.
    """

    def __init__(self, namespace: Namespace):
        super().__init__(namespace, "surge_alerts")
        self.counter = DailyCounter(
            namespace, f"{self.name}_counts", "geo string, keyword string"
        )
        self.alerts = namespace.ensure_table(
            self.name,
            "geo string, keyword string, search_day date, search_count bigint, "
            "prior_count bigint, withdrawn boolean",
            {"month": dates.month_start("search_day")},
        )

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        batch_counts = self.counter.add(
            filter_not_null(batch_df, *SURGE_SERIES_KEYS), epoch
        )
        changed_series = checkpoint_frame(
            batch_counts.groupBy(*SURGE_SERIES_KEYS).agg(
                collect_list("search_day").alias("changed_days")
            )
        )
        partition_filter = self.alerts.partitions_of(
            _get_recompute_days(changed_series)
        )
        changed_keys = changed_series.select(*SURGE_SERIES_KEYS)
        counts = join_lookup(
            self.counter.table.read(partition_filter),
            changed_keys,
            SURGE_SERIES_KEYS,
            "left_semi",
        )
        current_surges = checkpoint_frame(
            surges(counts)
            .join(changed_series, SURGE_SERIES_KEYS)
            .filter(_is_affected())
        )
        existing_alerts = (
            self.alerts.read(partition_filter)
            .join(changed_series, SURGE_SERIES_KEYS, "left")
            .withColumn("withdrawn", col("withdrawn") | _is_affected().eqNullSafe(True))
            .drop("changed_days")
        )
        active_alerts = current_surges.withColumn("withdrawn", lit(False))
        self.alerts.rewrite(
            upsert(existing_alerts, active_alerts, [*SURGE_SERIES_KEYS, "search_day"])
        )

    def read(self) -> DataFrame:
        return self.alerts.read(~col("withdrawn")).drop("withdrawn")


def _get_recompute_days(changed_series: DataFrame) -> DataFrame:
    """Return the days whose alerts may have changed, plus the days needed to recompute them."""
    day = col("changed_day")
    window_days = dates.explode_days(
        date_sub(day, SURGE_PRIOR_DAYS), date_add(day, SURGE_PRIOR_DAYS)
    )
    changed_days = changed_series.select(
        explode("changed_days").alias("changed_day")
    ).distinct()
    return changed_days.select(window_days.alias("search_day"))


def _is_affected() -> Column:
    """Check whether ``search_day`` or any day in its lookback window is in ``changed_days``."""
    return exists(
        "changed_days",
        lambda day: datediff("search_day", day).between(0, SURGE_PRIOR_DAYS),
    )


def surges(counts: DataFrame) -> DataFrame:
    """Return the surge days with ``prior_count``, the total over the lookback window.

    A day may have several partial counts. Their aggregation shares a shuffle with the window.
    """
    keys = SURGE_SERIES_KEYS
    count = col("search_count")
    series_window = Window.partitionBy(*keys).orderBy(unix_date("search_day"))
    lookback_window = series_window.rangeBetween(-SURGE_PRIOR_DAYS, -1)
    return (
        sum_counts(repartition_by_keys(counts, *keys), *keys, "search_day")
        .withColumn("prior_count", coalesce(F.sum(count).over(lookback_window), lit(0)))
        .filter(count >= SURGE_MIN_SEARCHES)
        .filter(count * SURGE_PRIOR_DAYS >= col("prior_count") * SURGE_FACTOR)
    )
