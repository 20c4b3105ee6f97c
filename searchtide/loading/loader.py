"""Load a feed into a history table: validate, stage, publish and log.

Any number of loads can be applied in one pass, with the same result as applying them
sequentially. Three mechanisms preserve this guarantee across passes:

- Every stored row carries its lineage: the feed, load and run that wrote it.
- The *load log* records each load's outcome and any rejection reason, which makes resubmitting
  a load idempotent.
- A revised run may drop a key that it previously overwrote. The *versions* table stores fallback
  rows for such keys: rows from the feed's other runs, and the rows that the feed overwrote.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    current_timestamp,
    lit,
    max_by,
    struct,
    when,
)

from searchtide.layouts import Layout
from searchtide.loading.feeds import LOAD_KEY, Feed, with_load_id
from searchtide.operators.conformance import conform_types
from searchtide.operators.skew import MaterializedLookup, join_summary
from searchtide.operators.upsert import append_rows, keep_latest
from searchtide.session import checkpoint_frame, checkpoint_with_metrics
from searchtide.sources.catalog import Namespace, Table
from searchtide.sources.inputs import read_table
from searchtide.sources.warehouse import Warehouse, WarehouseTable

LOG_SCHEMA = (
    "feed string, watchlist_id bigint, load_id bigint, status string, row_count bigint, "
    "error_text string, logged_at timestamp, revision bigint"
)

# Lineage columns. All are null for seed rows, and ``as_of`` is set only by runs.
SOURCE_FIELDS = "feed string, load_id bigint, as_of date"

# For rows with scores migrated between slots: the original list version and the current keywords.
MIGRATION_FIELDS = "version_id bigint, slot_keywords array<string>"

VERSION_FIELDS = "revision bigint, kept_at timestamp"

_OUTCOME_COLUMNS = ["revision", "row_count", "error_text"]
_FEED_LOAD_KEY = ["feed", *LOAD_KEY]

logger = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class StagingMetadata:
    """Staging results: outcomes to log, staged keys, and keys previously written by revised runs.

    Each lookup's summary lists the affected ``months``.
    """

    outcomes: DataFrame
    keys: MaterializedLookup
    withdrawn: MaterializedLookup | None


class Loader(ABC):
    """Base class implementing the storage-independent steps of a load."""

    def __init__(self, spark: SparkSession, layout: Layout):
        self.spark = spark
        self.layout = layout

    def load(self, feed: Feed) -> None:
        """Apply all pending loads in ``feed``."""
        with self.recording_crashes(feed.name):
            self.publish(self.stage(feed))

    def stage(self, feed: Feed) -> StagingMetadata:
        """Validate the pending loads and overwrite the staging table with their net changes.

        History is not modified until the result is passed to :meth:`publish`.
        """
        entries, minimums = checkpoint_with_metrics(
            self._entries(feed), load=F.min("load_id"), run=F.min("as_of")
        )
        pending_loads = MaterializedLookup(
            self._due_loads(feed, entries, minimums["load"])
        )
        accepted_loads = pending_loads.side.filter(col("error_text").isNull()).select(
            *LOAD_KEY, "revision"
        )
        incoming_rows = self._with_keyless_load(
            entries.filter("is_row").drop("revision")
        )
        incoming_keys = incoming_rows.select(*self._match_keys, "load_id")
        latest_keys = (
            (incoming_keys if pending_loads.is_small else incoming_keys.distinct())
            .join(accepted_loads, LOAD_KEY)
            .groupBy(*self._match_keys)
            .agg(F.max("load_id").alias("load_id"))
        )
        restored_rows = retracted_keys = None
        if (existing_keys := self._rivals(minimums["run"])) is not None:
            if feed.is_revisable:
                latest_keys, restored_rows, retracted_keys = self._revise(
                    feed, pending_loads.side, latest_keys, existing_keys
                )
            else:
                latest_keys = self._unbeaten(latest_keys, existing_keys)

        upsert_keys = MaterializedLookup(latest_keys, months=self.layout.months())
        if feed.is_revisable:
            self._keep_versions(
                feed, join_summary(incoming_rows, accepted_loads, LOAD_KEY), upsert_keys
            )
        upsert_rows = upsert_keys.join(
            incoming_rows, incoming_keys.columns, "left_semi"
        )
        self._write_staging(
            upsert_rows
            if restored_rows is None
            else _union_by_name(upsert_rows, restored_rows)
        )
        outcomes = pending_loads.rows.filter(~col("is_logged")).withColumns(
            log_columns()
        )
        return StagingMetadata(outcomes, upsert_keys, retracted_keys)

    @abstractmethod
    def publish(self, staged: StagingMetadata) -> None:
        """Upsert the staged rows into history, log the outcomes and clear the staging table."""

    @abstractmethod
    def seed(self, history: DataFrame) -> None:
        """Seed the history table with existing rows if it is empty."""

    def read(self) -> DataFrame:
        """Read the history table without its metadata columns."""
        return self.read_sourced().select(*self.layout.columns)

    @abstractmethod
    def read_sourced(self, months: Collection[str] | None = None) -> DataFrame:
        """Read history with its lineage columns: all rows, or at least those in ``months``."""

    @abstractmethod
    def read_log(self) -> DataFrame:
        """Read the load log. A row with a null ``load_id`` records a failure of the whole feed."""

    def last_outcomes(self, *feed_names: str) -> DataFrame:
        """Get each load's latest ``revision``, ``row_count``, ``error_text`` and ``took_effect``."""
        return (
            self.read_log()
            .filter(col("feed").isin(*feed_names))
            .groupBy(*_FEED_LOAD_KEY)
            .agg(max_by(struct(*_OUTCOME_COLUMNS), "logged_at").alias("last"))
            .select(*_FEED_LOAD_KEY, "last.*")
            .withColumn(
                "took_effect", col("error_text").isNull() & (col("row_count") > 0)
            )
        )

    def new_or_revised(self, feed_name: str, runs: DataFrame) -> DataFrame:
        """Return the ``runs`` that are new or whose ``revision`` differs from the last loaded."""
        outcomes = self.last_outcomes(feed_name)
        return (
            with_load_id(runs)
            .join(outcomes, [*LOAD_KEY, "revision"], "left_anti")
            .select(*runs.columns)
        )

    @contextmanager
    def recording_crashes(self, feed_name: str) -> Iterator[None]:
        """Record any exception from the block in the load log as a feed failure, then re-raise."""
        try:
            yield
        except Exception as error:
            try:
                record = build_error_record(self.spark, error)
                self._write_log(record.withColumn("feed", lit(feed_name)))
            except Exception:
                logger.exception("could not log the crash of feed %s", feed_name)
            raise

    @abstractmethod
    def _write_staging(self, df: DataFrame) -> None:
        """Overwrite the staging table with ``df``."""

    @abstractmethod
    def _write_log(self, outcomes: DataFrame) -> None:
        """Append rows to the load log."""

    @abstractmethod
    def _write_versions(self, df: DataFrame) -> None:
        """Append rows to the versions table."""

    @abstractmethod
    def _read_versions(self, months: Collection[str]) -> DataFrame:
        """Read the versions table, including at least the rows in ``months``."""

    @property
    def _match_keys(self) -> list[str]:
        return [*self.layout.keys, "keyless_load"]

    def _with_keyless_load(self, df: DataFrame) -> DataFrame:
        """Tag null-key rows with their load, so that only the same load can replace them."""
        load_tag = concat_ws(":", "feed", "load_id")
        return df.withColumn("keyless_load", when(~self.layout.has_key(), load_tag))

    def _entries(self, feed: Feed) -> DataFrame:
        """Validate the feed's rows and placeholders and cast them to the table's column types."""
        layout = self.layout if feed.checks_widths else replace(self.layout, widths={})
        return conform_types(
            feed.rows.withColumn("feed", lit(feed.name)), layout
        ).selectExpr(
            *layout.columns,
            "feed",
            "load_id",
            "problem",
            "as_of" if feed.of_runs else "CAST(NULL AS date) AS as_of",
            "revision" if feed.is_revisable else "CAST(NULL AS bigint) AS revision",
            "is_row" if "is_row" in feed.rows.columns else "true AS is_row",
        )

    def _due_loads(
        self, feed: Feed, entries: DataFrame, min_load_id: int | None
    ) -> DataFrame:
        """Return each pending load's outcome and whether an identical one is already logged.

        A rejected or empty load without a revision stays pending so that it can be
        corrected. The scan skips log entries before the feed's first load.
        """
        logged = self.last_outcomes(feed.name).filter(
            col("load_id") >= lit(min_load_id)
        )
        previous_outcomes = logged.select(
            *_FEED_LOAD_KEY, "took_effect", struct(*_OUTCOME_COLUMNS).alias("last")
        )
        if feed.is_revisable:
            is_processed = col("last.revision").eqNullSafe(col("revision"))
        else:
            is_processed = col("took_effect").eqNullSafe(True) & lit(not feed.reloads)
        return (
            entries.groupBy(*_FEED_LOAD_KEY)
            .agg(F.max("revision"), count_if("is_row"), F.min("problem"))
            .toDF(*_FEED_LOAD_KEY, *_OUTCOME_COLUMNS)
            .join(previous_outcomes, _FEED_LOAD_KEY, "left")
            .filter(~is_processed)
            .withColumn("is_logged", struct(*_OUTCOME_COLUMNS).eqNullSafe(col("last")))
            .drop("last", "took_effect")
        )

    def _rivals(self, min_run_date: str | None) -> DataFrame | None:
        """Return keys and lineage written by runs on or after a date, or None (the usual case)."""
        if min_run_date is None:
            return None
        recent_rows = self.read_sourced().filter(
            col("as_of") >= lit(min_run_date).cast("date")
        )
        lineage = recent_rows.select(*self.layout.keys, "feed", "load_id", "as_of")
        existing_keys, metrics = checkpoint_with_metrics(lineage, rows=count("*"))
        return existing_keys if metrics["rows"] else None

    def _unbeaten(
        self, incoming_keys: DataFrame, existing_keys: DataFrame
    ) -> DataFrame:
        """Drop the ``incoming_keys`` that are superseded by a later run in ``existing_keys``."""
        run_rows = existing_keys.filter(col("as_of").isNotNull())
        latest_loads = run_rows.groupBy(*self.layout.keys).agg(
            F.max("load_id").alias("rival")
        )
        is_latest = col("rival").isNull() | (col("load_id") >= col("rival"))
        return (
            incoming_keys.join(latest_loads, self.layout.keys, "left")
            .filter(is_latest)
            .drop("rival")
        )

    def _revise(
        self,
        feed: Feed,
        pending_loads: DataFrame,
        incoming_keys: DataFrame,
        existing_keys: DataFrame,
    ) -> tuple[DataFrame, DataFrame, MaterializedLookup]:
        """Resolve run revisions into keys to upsert, rows to restore and stored keys to retract."""
        keys = self.layout.keys
        revised_loads = pending_loads.select(*_FEED_LOAD_KEY)
        stale_rows = self._with_keyless_load(
            join_summary(existing_keys, revised_loads, _FEED_LOAD_KEY, "left_semi")
        )
        stale_keys = stale_rows.select(*self._match_keys).distinct()
        retracted_keys = MaterializedLookup(stale_keys, months=self.layout.months())
        unchanged_loads = self.last_outcomes(feed.name).join(
            revised_loads, _FEED_LOAD_KEY, "left_anti"
        )
        prior_versions = (
            retracted_keys.join(
                self._read_versions(retracted_keys.summary["months"]), keys, "left_semi"
            )
            .join(unchanged_loads, [*_FEED_LOAD_KEY, "revision"], "left")
            .filter(col("took_effect") | col("revision").isNull())
            .withColumn("version", struct("as_of", "kept_at"))
        )
        fallback_rows = checkpoint_frame(
            keep_latest(checkpoint_frame(prior_versions), keys, "version")
        )
        remaining_keys = _union_by_name(
            join_summary(existing_keys, revised_loads, _FEED_LOAD_KEY, "left_anti"),
            fallback_rows,
        )
        incoming_keys = checkpoint_frame(self._unbeaten(incoming_keys, remaining_keys))
        return (
            incoming_keys,
            fallback_rows.join(incoming_keys.select(*keys), keys, "left_anti"),
            retracted_keys,
        )

    def _keep_versions(
        self, feed: Feed, incoming_rows: DataFrame, upsert_keys: MaterializedLookup
    ) -> None:
        """Save versions of the incoming rows and of other sources' rows about to be overwritten.

        Only a key's latest ``kept_at`` is ever restored, so retries are safe.
        """
        existing_rows = self.read_sourced(upsert_keys.summary["months"])
        other_source_rows = existing_rows.filter(~col("feed").eqNullSafe(feed.name))
        replaced_rows = upsert_keys.join(
            other_source_rows, self.layout.keys, "left_semi"
        )
        versions = _union_by_name(incoming_rows, replaced_rows).filter(
            self.layout.has_key()
        )
        self._write_versions(versions.withColumn("kept_at", current_timestamp()))


class ParquetLoader(Loader):
    """Stores history in a month-partitioned Parquet table and rewrites only affected partitions.

    The history and log writes are not atomic. If a job fails between them, rerunning it is safe:
    the same rows are overwritten with identical values, including rows with a null key.
    """

    def __init__(self, namespace: Namespace, layout: Layout, name: str | None = None):
        super().__init__(namespace.spark, layout)
        self.history = ensure_history_table(namespace, layout, name)
        self.staging = namespace.ensure_staging(self.history)
        self.log = namespace.ensure_table(f"{self.history.name}_loads", LOG_SCHEMA)

    def publish(self, staged: StagingMetadata) -> None:
        retracted_keys = staged.withdrawn
        delete_lookups = (
            [staged.keys, retracted_keys] if retracted_keys else [staged.keys]
        )
        months = {
            month for lookup in delete_lookups for month in lookup.summary["months"]
        }
        retained_rows = self._with_keyless_load(self.read_sourced(months))
        for lookup in delete_lookups:
            retained_rows = lookup.join(retained_rows, self._match_keys, "left_anti")
        self.history.rewrite(
            append_rows(self.staging.read(), retained_rows),
            retracted_keys and retracted_keys.rows,
        )
        self._write_log(staged.outcomes)
        self.staging.clear()

    def seed(self, history: DataFrame) -> None:
        self.history.seed(history)

    def read_sourced(self, months: Collection[str] | None = None) -> DataFrame:
        return self.history.read(
            None if months is None else col("month").isin(list(months))
        )

    def read_log(self) -> DataFrame:
        return self.log.read()

    @cached_property
    def _versions(self) -> Table:
        schema = f"{self.history.schema.toDDL()}, {VERSION_FIELDS}"
        name = f"{self.history.name}_versions"
        return self.history.namespace.ensure_table(
            name, schema, self.history.partitions
        )

    def _write_staging(self, df: DataFrame) -> None:
        self.staging.overwrite(df)

    def _write_log(self, outcomes: DataFrame) -> None:
        self.log.append(outcomes)

    def _write_versions(self, df: DataFrame) -> None:
        self._versions.append(df)

    def _read_versions(self, months: Collection[str]) -> DataFrame:
        return self._versions.read(col("month").isin(list(months)))


class WarehouseLoader(Loader):
    """Stores history in a SQL warehouse, updating history and the load log in one transaction."""

    def __init__(self, warehouse: Warehouse, layout: Layout):
        super().__init__(warehouse.spark, layout)
        self.warehouse = warehouse
        self.history = self._ensure_table(layout.table, SOURCE_FIELDS)
        self.log = warehouse.ensure_table(
            f"{layout.table}_loads", LOG_SCHEMA, [*LOAD_KEY, "feed"]
        )

    def publish(self, staged: StagingMetadata) -> None:
        self.log.stage(staged.outcomes)
        delete_statements = (
            [] if staged.withdrawn is None else self.history.delete_matching(self.log)
        )
        self.warehouse.transaction(
            [
                *delete_statements,
                *self.history.publish_statements(),
                *self.log.append_statements(),
            ]
        )

    def seed(self, history: DataFrame) -> None:
        self.history.seed(history)

    def read_sourced(self, months: Collection[str] | None = None) -> DataFrame:
        df = self.history.read(split_by="watchlist_id")
        return df if months is None else df.filter(self.layout.in_months(months))

    def read_log(self) -> DataFrame:
        return self.log.read(split_by="watchlist_id")

    @cached_property
    def _versions(self) -> WarehouseTable:
        name = f"{self.layout.table}_versions"
        return self._ensure_table(name, f"{SOURCE_FIELDS}, {VERSION_FIELDS}")

    def _ensure_table(self, name: str, extra_fields: str) -> WarehouseTable:
        layout = self.layout
        return self.warehouse.ensure_table(
            name,
            f"{layout.schema}, {extra_fields}",
            layout.keys,
            layout.dist_key,
            layout.time_key,
        )

    def _write_staging(self, df: DataFrame) -> None:
        self.history.stage(df)

    def _write_log(self, outcomes: DataFrame) -> None:
        self.log.append(outcomes)

    def _write_versions(self, df: DataFrame) -> None:
        self._versions.append(df)

    def _read_versions(self, months: Collection[str]) -> DataFrame:
        return self._versions.read(split_by="watchlist_id").filter(
            self.layout.in_months(months)
        )


def ensure_history_table(
    namespace: Namespace, layout: Layout, name: str | None = None
) -> Table:
    """Get or create the Parquet history shared by a namespace's loads, backfills and reports."""
    schema = f"{layout.schema}, {SOURCE_FIELDS}, {MIGRATION_FIELDS}"
    return namespace.ensure_table(
        name or layout.table, schema, layout.partitions(), sort_keys=layout.keys
    )


def create_seeded_loader(
    namespace: Namespace, data_dir: str, layout: Layout
) -> ParquetLoader:
    """Create a Parquet loader, seeding its history table from ``data_dir`` if it is empty."""
    loader = ParquetLoader(namespace, layout)
    loader.seed(read_table(namespace.spark, data_dir, layout.table))
    return loader


def build_error_record(spark: SparkSession, error: Exception) -> DataFrame:
    """Build a single load log row describing an exception."""
    summary = f"{type(error).__name__}: {error}".partition("\n\tat ")[0]
    return (
        spark.range(1)
        .select(lit(summary).alias("error_text"))
        .withColumns(log_columns())
    )


def log_columns() -> dict[str, Column]:
    """Return the load log's ``status`` (derived from ``error_text``) and ``logged_at`` columns."""
    return {
        "status": when(col("error_text").isNull(), "success").otherwise("failed"),
        "logged_at": current_timestamp(),
    }


def _union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right, allowMissingColumns=True)
