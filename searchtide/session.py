"""Spark session helpers and the shared directory for checkpoints and scratch tables."""

import json
import re
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from searchtide.sources.inputs import escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"

MAX_SIZE_ESTIMATE = 10**200

# These settings do not affect results; jobs also run in an externally created session.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with the recommended settings, or return the active one."""
    builder = SparkSession.builder.appName("searchtide")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out, and gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="searchtide-"))
    return sc.getCheckpointDir()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` in bytes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory so it survives executor loss.

    A checkpoint inherits its plan's size estimate, and every self-join squares it, so in a loop
    the number grows enough to stall the planner. Writing to Parquet resets it to the actual size.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    if estimate_size_bytes(df) < MAX_SIZE_ESTIMATE:
        return df.checkpoint()
    path = f"{spark.sparkContext.getCheckpointDir()}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and compute small ``aggregates`` over it in the same pass.

    Metrics are keyed by name and decoded from JSON, so dates are returned as ISO strings.
    """
    metrics_struct = struct(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    metrics_json = to_json(metrics_struct, {"ignoreNullFields": "false"})
    label = uuid.uuid4().hex
    observed_df = df.observe(label, metrics_json)
    checkpointed_df = checkpoint_frame(observed_df)
    metrics = observed_df._jdf.queryExecution().observedMetrics().get(label)
    if estimate_size_bytes(observed_df) < MAX_SIZE_ESTIMATE and metrics.isDefined():
        return checkpointed_df, json.loads(metrics.get().getString(0))
    return checkpointed_df, json.loads(checkpointed_df.agg(metrics_json).first()[0])
