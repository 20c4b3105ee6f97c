"""Ingest the raw search log and the fetched series into date-partitioned landing tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from searchtide.functions import dates
from searchtide.loading.tables import append_new_rows
from searchtide.operators.regional import broadcast_places
from searchtide.operators.scope import search_day
from searchtide.sources.catalog import Namespace, Table
from searchtide.sources.inputs import SCHEMAS

LANDED_SCHEMA = f"{SCHEMAS['searches']}, status string, copies_dropped bigint"


def classify_searches(searches: DataFrame, places: DataFrame) -> DataFrame:
    """Deduplicate searches, adding a ``copies_dropped`` count and a ``status``.

    The status is ``no_time`` if the timestamp is null, ``unplaced`` if the geocode is not a region
    of the search's country (so it counts only toward by-date scores), and ``ok`` otherwise.
    """
    regions = broadcast_places(
        places.select("geo", "geocode", lit(True).alias("is_placed"))
    )
    status = (
        when(col("ts").isNull(), "no_time")
        .when(col("is_placed").isNull(), "unplaced")
        .otherwise("ok")
    )
    return (
        searches.groupBy(*searches.columns)
        .agg((count("*") - 1).alias("copies_dropped"))
        .join(regions, ["geo", "geocode"], "left")
        .select(*searches.columns, status.alias("status"), "copies_dropped")
    )


def ingest_searches(
    searches: DataFrame, places: DataFrame, namespace: Namespace
) -> DataFrame:
    """Append new searches to the day-partitioned landing table, quarantining null timestamps.

    Previously ingested searches are skipped, so input batches may overlap or be redelivered.
    Returns counts by day and status across both tables.
    """
    landing_table = _ensure_landed_table(namespace)
    quarantine = namespace.ensure_table(
        f"{landing_table.name}_quarantine", LANDED_SCHEMA
    )

    classified = classify_searches(searches, places)
    ts_is_null = col("ts").isNull()
    existing = landing_table.read(landing_table.partitions_of(searches))
    new_searches = classified.filter(~ts_is_null).join(
        existing, "search_id", "left_anti"
    )
    landing_table.append(new_searches)
    quarantine.append(
        classified.filter(ts_is_null).join(quarantine.read(), "search_id", "left_anti")
    )
    return (
        landing_table.read()
        .unionByName(quarantine.read())
        .groupBy(search_day(), "status")
        .agg(
            count("*").alias("search_count"),
            F.sum("copies_dropped").alias("copies_dropped"),
        )
    )


def read_landed_searches(namespace: Namespace) -> DataFrame:
    """Read the landed searches, a drop-in replacement for the raw log in any operator.

    Operators can then prune partitions by day and aggregate without first shuffling
    the searches to deduplicate them.
    """
    searches = namespace.spark.table(_ensure_landed_table(namespace).identifier)
    if searches.isEmpty():
        raise ValueError(f"no searches have been landed in {namespace.name}")
    return searches


def land_series(extracts: DataFrame, namespace: Namespace) -> str:
    """Append new fetches to a landing table partitioned by run date, and return its path.

    Previously ingested fetches are skipped, so input batches may overlap or be redelivered.
    """
    partitions = {"as_of": col("as_of")}
    landing_table = namespace.ensure_table(
        "landed_series", SCHEMAS["series_extracts"], partitions
    )
    append_new_rows(landing_table, extracts, ["as_of", "fetch_id"])
    return namespace.path(landing_table.name)


def _ensure_landed_table(namespace: Namespace) -> Table:
    partitions = {"search_day": dates.to_day("ts")}
    return namespace.ensure_table("landed_searches", LANDED_SCHEMA, partitions)
