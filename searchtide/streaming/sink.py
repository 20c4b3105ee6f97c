"""Base sink and idempotent epoch log shared by the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from searchtide.functions import dates
from searchtide.operators.upsert import append_rows
from searchtide.sources.catalog import Namespace, Table

COMPACTION_INTERVAL = 32

# Sentinel epoch for compacted rows; sorts before every real epoch.
COMPACTED_EPOCH = -1


class TableSink(ABC):
    """Base class for sinks that update tables incrementally, one micro-batch at a time.

    The checkpoint is stored in the namespace's directory. On restart, Spark replays the unfinished
    micro-batch with the same rows and epoch, so :meth:`absorb` must be idempotent.
    """

    def __init__(self, namespace: Namespace, name: str):
        self.namespace = namespace
        self.name = name

    @abstractmethod
    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        """Apply one micro-batch to the tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. ``"1 hour"``), or ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(self.absorb)
            .option("checkpointLocation", self.namespace.path(f"{self.name}_progress"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _dated_log(self, suffix: str, schema: str) -> "EpochLog":
        """Return an epoch log partitioned by the week of the ``as_of`` run date."""
        name = f"{self.name}_{suffix}"
        partition_spec = {"week": dates.week_start("as_of")}
        return EpochLog(
            self.namespace.ensure_table(name, f"{schema}, epoch bigint", partition_spec)
        )


class EpochLog:
    """A table that stores each micro-batch's rows exactly once, tagged with their ``epoch``.

    Each batch is appended as new files. Every ``fold_every`` epochs, the partitions with new
    files are compacted by applying ``fold`` to their earlier rows and rewriting them, so file
    and partition counts do not grow with the number of epochs.
    """

    def __init__(
        self,
        table: Table,
        fold: Callable[[DataFrame], DataFrame] = lambda df: df,
        fold_every: int = COMPACTION_INTERVAL,
    ):
        self.table = table
        self.fold = fold
        self.fold_every = fold_every

    def read(self, condition: Column | None = None) -> DataFrame:
        """Return the rows from all epochs, optionally filtered by ``condition``."""
        return self.table.read(condition)

    def put(self, df: DataFrame, epoch: int) -> None:
        """Write an epoch's rows, replacing any left by a previous attempt."""
        table = self.table
        df = with_epoch(df, epoch)
        marker_name = f"{self.table.name}_epoch"
        is_replay = table.namespace.read_note(marker_name) == str(epoch)
        if not is_replay:
            table.namespace.write_note(marker_name, str(epoch))
        if not is_replay and (epoch + 1) % self.fold_every:
            table.append(df)
            return
        uncompacted_df = append_rows(table.read(col("epoch") != COMPACTED_EPOCH), df)
        prior_df = table.read(
            table.partitions_of(uncompacted_df) & (col("epoch") < epoch)
        )
        table.rewrite(append_rows(with_epoch(self.fold(prior_df), COMPACTED_EPOCH), df))


def with_epoch(df: DataFrame, epoch: int) -> DataFrame:
    """Add an ``epoch`` column holding the micro-batch id."""
    return df.withColumn("epoch", lit(epoch).cast("bigint"))
