"""Standalone steps that derive dates and date labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from searchtide.functions import dates
from searchtide.operators.fetches import RUN_KEYS
from searchtide.operators.watchlists import window_months
from searchtide.sources.inputs import read_table, read_tables


def trailing_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end dates of the request window for each fetched by-date run."""
    extracts, watchlists = read_tables(spark, data_dir, "series_extracts", "watchlists")
    start, end = dates.trailing_window_bounds(col("as_of"), window_months())
    runs = extracts.select(*RUN_KEYS).distinct().join(watchlists, "watchlist_id")
    return runs.select(
        "watchlist_id", start.alias("window_start"), end.alias("window_end")
    )


def timeframe_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timeframe label used to request each by-region run."""
    runs = read_table(spark, data_dir, "region_extracts").select(*RUN_KEYS).distinct()
    label = dates.timeframe_label(*dates.trailing_window_bounds(col("as_of")))
    return runs.withColumn("timeframe_label", label)


def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected and actual month labels for each by-region batch."""
    labels = read_table(spark, data_dir, "region_batches").select(
        "batch_id", *RUN_KEYS, "mes"
    )
    return labels.distinct().withColumn("run_month", dates.month_label("as_of"))


def iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each fetched data point's timestamp as the ISO date string used in storage."""
    extracts = read_table(spark, data_dir, "series_extracts")
    return extracts.select(
        "fetch_id", dates.format_iso_date("series_ts").alias("score_date"), "score"
    )


def to_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event date and arrival date for each row of the search log."""
    return read_table(spark, data_dir, "searches").select(
        "search_id",
        dates.to_day("ts").alias("search_day"),
        dates.to_day("received_at").alias("arrival_day"),
    )
