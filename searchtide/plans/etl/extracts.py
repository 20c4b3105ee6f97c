"""Extract jobs that turn fetched series and the raw log into aligned batches and landed files."""

from pyspark.sql import DataFrame, SparkSession

from searchtide.functions import dates
from searchtide.loading import ingest
from searchtide.loading.refresh import DATE_EXTRACT, ExtractSpec, region_extract
from searchtide.operators import regional
from searchtide.operators.skew import join_lookup
from searchtide.operators.watchlists import get_used_slots
from searchtide.sources import files
from searchtide.sources.catalog import Namespace
from searchtide.sources.inputs import read_tables


def date_extract_to_csv(
    spark: SparkSession, data_dir: str, *, namespace: Namespace | None = None
) -> DataFrame:
    """Align each run's keyword series into a wide table and write it as the CSV hand-off."""
    return _round_trip_handoff(spark, data_dir, DATE_EXTRACT, namespace)


def region_extract_to_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    year_labels: bool = False,
    namespace: Namespace | None = None,
) -> DataFrame:
    """Align each run's breakdowns on region name, add a month label and write the CSV hand-off."""
    return _round_trip_handoff(spark, data_dir, region_extract(year_labels), namespace)


def landed_series_scan(
    spark: SparkSession, data_dir: str, *, namespace: Namespace | None = None
) -> DataFrame:
    """Land the fetched series by run date and read them back, filtered to watchlist keywords."""
    extracts, watchlists = read_tables(spark, data_dir, "series_extracts", "watchlists")
    folder = ingest.land_series(extracts, namespace or Namespace.scratch(spark))
    join_keys = ["watchlist_id", "keyword"]
    tracked = get_used_slots(watchlists).select(*join_keys)
    return join_lookup(
        files.scan_series(spark, folder), tracked, join_keys, "left_semi"
    ).select(
        "fetch_id",
        "watchlist_id",
        "as_of",
        "keyword",
        dates.to_day("series_ts").alias("score_day"),
        "score",
        "is_partial",
    )


def complete_region_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add missing low-volume regions and official region codes to each fetched breakdown."""
    tables = read_tables(spark, data_dir, "region_extracts", "watchlists", "places")
    return regional.complete_regions(*tables)


def search_log_ingest(
    spark: SparkSession, data_dir: str, *, namespace: Namespace | None = None
) -> DataFrame:
    """Deduplicate the raw log, land it by day and quarantine searches with no timestamp."""
    searches, places = read_tables(spark, data_dir, "searches", "places")
    return ingest.ingest_searches(
        searches, places, namespace or Namespace.scratch(spark)
    )


def _round_trip_handoff(
    spark: SparkSession, data_dir: str, spec: ExtractSpec, namespace: Namespace | None
) -> DataFrame:
    """Write one dataset's hand-off and return it as the load task will read it."""
    aligned = spec.align(*read_tables(spark, data_dir, spec.source, "watchlists"))
    folder = (namespace or Namespace.scratch(spark)).path("handoff")
    path = files.write_csv(aligned, folder, spec.layout.dataset)
    return files.read_csv(spark, path, spec.layout.handoff_schema)
