"""Input table schemas and readers for batch and streaming jobs.

Each table is stored in the data directory as ``<name>.parquet``, either a file or a directory.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from searchtide.functions.scores import score_fields_ddl

SCHEMAS = {
    "searches": (
        "search_id bigint, ts timestamp_ntz, received_at timestamp_ntz, searcher_id bigint, "
        "keyword string, geo string, geocode string, city string, category int"
    ),
    "places": "geocode string, geoname string, area string, geo string",
    "watchlists": (
        "watchlist_id bigint, keywords array<string>, geo string, category int, "
        "timeframe string, tz_minutes int"
    ),
    "series_extracts": (
        "fetch_id bigint, watchlist_id bigint, as_of date, keyword string, "
        "series_ts timestamp_ntz, score bigint, is_partial boolean"
    ),
    "region_extracts": (
        "fetch_id bigint, watchlist_id bigint, as_of date, keyword string, "
        "geoname string, geocode string, score bigint"
    ),
    "date_history": f"watchlist_id bigint, score_date string, {score_fields_ddl('smallint')}",
    "region_history": (
        "watchlist_id bigint, geoname string, geocode string, "
        f"{score_fields_ddl('smallint')}, mes string"
    ),
    "date_batches": (
        "batch_id bigint, watchlist_id bigint, as_of date, score_date string, "
        f"{score_fields_ddl('bigint')}"
    ),
    "region_batches": (
        "batch_id bigint, watchlist_id bigint, as_of date, geoname string, geocode string, "
        f"{score_fields_ddl('bigint')}, mes string"
    ),
    "handoff_files": "file_id bigint, watchlist_id bigint, as_of date, kind string, body string",
    "task_attempts": (
        "attempt_id bigint, watchlist_id bigint, run_date date, task string, try_number int, "
        "started_at timestamp_ntz, ended_at timestamp_ntz, status string, error_text string"
    ),
    "watchlist_versions": (
        "version_id bigint, watchlist_id bigint, valid_from date, valid_to date, "
        "keywords array<string>"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(f"{data_dir}/{name}.parquet")
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, picking up new files as they arrive.

    ``files_per_batch`` splits a backlog into micro-batches; by default it is read in one batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a plain path to be a directory; a glob can also match a single file.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))
