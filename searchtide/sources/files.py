"""File I/O for the CSV hand-off between tasks and the landing directory of fetched series."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, regexp_extract, unix_millis
from pyspark.sql.types import StructType

from searchtide.operators.skew import repartition_by_keys
from searchtide.session import get_shuffle_partitions
from searchtide.sources.catalog import mounted_path
from searchtide.sources.inputs import SCHEMAS, escape_glob

# RFC 4180 quoting, preserving leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark's default name for a first column with an empty header.
_UNNAMED_FIRST_COLUMN = "_c0"

_IDS_PER_MILLI = 1 << 20

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_listing_lock = threading.Lock()


def csv_path(base_dir: str, dataset: str) -> str:
    """Return the path of a dataset within a hand-off directory."""
    return f"{base_dir.rstrip('/')}/{dataset}.csv"


def write_csv(df: DataFrame, base_dir: str, dataset: str) -> str:
    """Write a dataset as CSV files with a header, overwriting its previous hand-off.

    Each dataset has its own subdirectory, whose path is returned. The rest of
    ``base_dir`` is left unchanged.
    """
    path = csv_path(base_dir, dataset)
    df.write.options(**_CSV_OPTIONS, lineSep="\n").csv(path, mode="overwrite")
    return path


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files that have a header.

    With a schema this is the exact inverse of :func:`write_csv`, and fails on a schema
    mismatch. Without one, types are inferred and an unnamed first column (the row index
    that dataframe libraries export) is dropped.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
    path = escape_glob(path)
    if schema is None:
        return reader.csv(path, inferSchema=True).drop(_UNNAMED_FIRST_COLUMN)
    # Use a nullValue that never occurs, so unquoted empty fields are null and "" stays empty.
    return reader.csv(
        path, schema, enforceSchema=False, lineSep="\n", nullValue=uuid.uuid4().hex
    )


def read_whole_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file at or under ``path`` as one row of ``path``, ``file_id`` and ``body``.

    The ID increases with modification time and uses a hash of the path as a tiebreaker.
    Listing and read tasks are capped at the shuffle partition count, regardless of file count.
    """
    reader = spark.read.options(wholetext=True, recursiveFileLookup=True)
    uri = col("_metadata.file_path")
    modified_at = col("_metadata.file_modification_time")
    file_id = unix_millis(modified_at) * _IDS_PER_MILLI + pmod(
        F.hash(uri), _IDS_PER_MILLI
    )
    tasks = get_shuffle_partitions(spark)
    with _listing_parallelism(spark, tasks):
        files_df = reader.format("text").load(escape_glob(path))
    return (
        files_df.select(uri, file_id, "value")
        .toDF("path", "file_id", "body")
        .coalesce(tasks)
    )


def write_keyword_files(df: DataFrame, base_dir: str, dataset: str) -> None:
    """Write each watchlist's numbered lines as one file in ``<dataset>/watchlist_id=<id>/``.

    Fails if the dataset's subdirectory already exists; nothing is overwritten.
    """
    sorted_df = repartition_by_keys(df, "watchlist_id").sortWithinPartitions(
        "watchlist_id", "line_no"
    )
    location = f"{base_dir}/{dataset}"
    if target_dir := mounted_path(df.sparkSession, location):
        _write_to_mount(sorted_df, target_dir)
    else:
        sorted_df.drop("line_no").write.partitionBy("watchlist_id").text(location)


def read_keyword_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read a directory in the :func:`write_keyword_files` layout as hand-off file rows."""

    def extract_from_path(group: int) -> Column:
        return regexp_extract("path", r"/([^/]+)/watchlist_id=([^/]+)/[^/]+$", group)

    return read_whole_text_files(spark, base_dir).withColumns(
        {
            "kind": extract_from_path(1),
            "watchlist_id": extract_from_path(2).try_cast("bigint"),
        }
    )


def scan_series(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | str = SCHEMAS["series_extracts"],
) -> DataFrame:
    """Read all landed series in one scan; filtering on ``as_of`` prunes other runs' files."""
    return spark.read.schema(schema).parquet(escape_glob(landing_dir))


@contextmanager
def _listing_parallelism(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Cap file listing at ``tasks`` tasks instead of one per subdirectory, unless already set."""
    with _listing_lock:
        if spark.conf.get(_LISTING_TASKS, None) is not None:
            yield
            return
        spark.conf.set(_LISTING_TASKS, tasks)
        try:
            yield
        finally:
            spark.conf.unset(_LISTING_TASKS)


def _write_to_mount(sorted_df: DataFrame, target_dir: Path) -> None:
    """Write watchlist files directly from the executors to a shared mount.

    Without its native library, Hadoop spawns three processes per file just to set permissions.
    Each file and the directory itself are written under a hidden name and renamed when complete,
    so task retries are safe and readers never see a partial export.
    """
    if target_dir.exists():
        raise FileExistsError(f"{target_dir} already exists")
    staging_dir = target_dir.with_name(f".{target_dir.name}-{uuid.uuid4().hex}")
    staging_dir.mkdir(parents=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for watchlist_id, lines in groupby(rows, key=itemgetter(0)):
            temp_path = (
                staging_dir / f"watchlist_id={watchlist_id}" / f".{uuid.uuid4().hex}"
            )
            temp_path.parent.mkdir(exist_ok=True)
            with temp_path.open("wb") as file:
                file.writelines((line or b"") + b"\n" for _, line in lines)
            temp_path.replace(temp_path.with_name("part-00000.txt"))
        yield from ()

    encoded_df = sorted_df.select("watchlist_id", col("line").cast("binary"))
    encoded_df.mapInArrow(write, "watchlist_id bigint").write.format("noop").mode(
        "append"
    ).save()
    (staging_dir / "_SUCCESS").touch()
    staging_dir.rename(target_dir)
