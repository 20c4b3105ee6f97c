"""Streaming sinks for extract task output: snapshots, fetches and hand-off files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, size, struct, when, xxhash64

from searchtide.layouts import Layout
from searchtide.loading.tables import upsert_table
from searchtide.operators import conformance
from searchtide.operators.alignment import compute_run_progress
from searchtide.operators.fetches import RUN_KEYS, latest_fetches
from searchtide.operators.handoff import validate_files
from searchtide.operators.skew import join_lookup
from searchtide.operators.upsert import append_rows, keep_latest
from searchtide.session import checkpoint_frame, get_shuffle_partitions
from searchtide.sources.catalog import Namespace
from searchtide.sources.inputs import SCHEMAS
from searchtide.streaming.sink import EpochLog, TableSink


class HistoryRefreshSink(TableSink):
    """Upserts wide-format snapshots into a history table.

    Each key keeps the rows from the last batch of its latest run. That version is stored with
    each row, so arrival order does not matter and stale snapshots never overwrite newer data.
    Rows that fail validation or have a null key are quarantined individually.

    Each month is hash-partitioned by watchlist, and a micro-batch rewrites only affected buckets.
    ``num_buckets`` defaults to the shuffle partition count and is fixed when the table is created.
    """

    def __init__(
        self, namespace: Namespace, layout: Layout, num_buckets: int | None = None
    ):
        super().__init__(namespace, f"live_{layout.table}")
        self.layout = layout
        state_key = f"{self.name}_buckets"
        if not namespace.read_note(state_key):
            namespace.write_note(
                state_key, str(num_buckets or get_shuffle_partitions(namespace.spark))
            )
        bucket = pmod(xxhash64("watchlist_id"), int(namespace.read_note(state_key)))
        self.history = namespace.ensure_table(
            self.name,
            f"{layout.schema}, as_of date, batch_id bigint",
            {**layout.partitions(), "bucket": bucket},
            sort_keys=layout.keys,
        )
        self.quarantine = self._dated_log(
            "quarantine", f"{SCHEMAS[layout.batch_table]}, problem string"
        )

    def absorb(self, batch: DataFrame, epoch: int) -> None:
        keys = self.layout.keys
        violation = conformance.first_violation(
            [
                *conformance.build_key_rules(self.layout),
                *conformance.build_storage_rules(self.layout),
            ]
        )
        invalid_df = batch.filter(violation.isNotNull()).withColumn(
            "problem", violation
        )
        self.quarantine.put(invalid_df, epoch)

        incoming_df = checkpoint_frame(
            conformance.downcast_scores(batch.filter(violation.isNull()))
        )
        incoming_keys_df = incoming_df.select(
            *keys, lit(True).alias("is_contested")
        ).distinct()
        existing_df = self.history.read(self.history.partitions_of(incoming_df))
        flagged_df = join_lookup(existing_df, incoming_keys_df, keys, "left")
        matched_df = flagged_df.filter(
            col("is_contested") & col("batch_id").isNotNull()
        )
        candidates_df = append_rows(incoming_df, matched_df)
        versioned_df = candidates_df.withColumn("version", struct("as_of", "batch_id"))
        latest_df = (
            keep_latest(versioned_df, keys, "version").drop("version").distinct()
        )
        unmatched_df = flagged_df.filter(col("is_contested").isNull())
        self.history.rewrite(append_rows(latest_df, unmatched_df))

    def read(self) -> DataFrame:
        return self.history.read()


class RunStatusSink(TableSink):
    """Maintains a status table of which runs have all their keywords and are ready to load.

    Each fetch's data points are stored partitioned by run date. A micro-batch recomputes the
    status of only the runs it contains.
    """

    def __init__(self, namespace: Namespace, watchlists: DataFrame):
        super().__init__(namespace, "run_status")
        self.watchlists = watchlists
        partitions = {"as_of": col("as_of")}
        points_table = namespace.ensure_table(
            f"{self.name}_points",
            "watchlist_id bigint, as_of date, keyword string, fetch_id bigint, "
            "series_ts timestamp_ntz, epoch bigint",
            partitions,
            sort_keys=["watchlist_id"],
        )
        self.points = EpochLog(points_table, latest_fetches)
        self.status = namespace.ensure_table(
            self.name,
            "watchlist_id bigint, as_of date, slots_used int, slots_arrived int, "
            "is_complete boolean, aligned_points bigint, last_fetch_id bigint",
            partitions,
        )

    def absorb(self, batch: DataFrame, epoch: int) -> None:
        self.points.put(batch, epoch)
        runs_df = checkpoint_frame(batch.select(*RUN_KEYS).distinct())
        points_df = self.points.read(self.status.partitions_of(runs_df))
        affected_df = join_lookup(points_df, runs_df, RUN_KEYS, "left_semi")
        upsert_table(
            self.status, compute_run_progress(affected_df, self.watchlists), RUN_KEYS
        )

    def read(self) -> DataFrame:
        return self.status.read()


class HandoffValidationSink(TableSink):
    """Validates incoming CSV hand-off files, accepting valid ones and quarantining the rest."""

    def __init__(self, namespace: Namespace, watchlists: DataFrame):
        super().__init__(namespace, "handoff")
        self.watchlists = watchlists
        schema = f"{SCHEMAS['handoff_files']}, status string, record_count bigint"
        self.accepted = self._dated_log("accepted", schema)
        self.quarantine = self._dated_log("quarantine", schema)

    def absorb(self, batch: DataFrame, epoch: int) -> None:
        is_valid = col("status") == "ok"
        record_count = when(is_valid, size("records").cast("bigint")).alias(
            "record_count"
        )
        validated_df = validate_files(batch, self.watchlists).select(
            *batch.columns, "status", record_count
        )
        validated_df = checkpoint_frame(validated_df)
        self.accepted.put(validated_df.filter(is_valid), epoch)
        self.quarantine.put(validated_df.filter(~is_valid), epoch)

    def read(self) -> DataFrame:
        files_df = self.accepted.read().unionByName(self.quarantine.read())
        return files_df.select("file_id", "status", "record_count")
