"""Parquet tables registered in a namespace of the session's catalog.

All tables are external and stored in a subdirectory of their namespace, so data persists
across sessions even with an in-memory catalog. Each table supports only one writer at a
time.
"""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field, replace
from pathlib import Path
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, spark_partition_id, xxhash64
from pyspark.sql.types import StructType

from searchtide.functions.text import quoted
from searchtide.operators.columns import select_schema
from searchtide.session import get_checkpoint_dir
from searchtide.sources.inputs import escape_glob


@dataclass(frozen=True)
class BucketSpec:
    """Bucketing configuration: distribution key, sort key within each bucket and bucket count."""

    dist_key: str
    sort_key: str
    buckets: int


@dataclass(frozen=True, eq=False)
class Table:
    """A handle to an external catalog table.

    ``partitions`` maps each partition column to the expression that derives it, so callers
    read and write only the columns of ``schema``. Missing columns are written as null.
    Each partition is written as a small number of files, each sorted by ``sort_keys``.
    """

    namespace: "Namespace"
    name: str
    schema: StructType
    partitions: Mapping[str, Column] = field(default_factory=dict)
    clustering: BucketSpec | None = None
    sort_keys: Sequence[str] = ()

    @property
    def identifier(self) -> str:
        """The qualified, quoted name to use in SQL."""
        return f"{quoted(self.namespace.name)}.{quoted(self.name)}"

    def create_if_missing(self) -> "Table":
        """Register the table, including any existing files at its location.

        Raises ``ValueError`` if a table of the same name is registered at another location.
        """
        spark = self.namespace.spark
        location = _make_folder(spark, self.namespace.path(self.name))
        if not spark.catalog.tableExists(self.identifier):
            spark.sql(self._definition(location))
            if self.partitions:
                spark.catalog.recoverPartitions(self.identifier)
        elif urlsplit(registered := self._registered_location()) != urlsplit(location):
            raise ValueError(
                f"{self.identifier} is already kept at {registered!r}, not {location}"
            )
        return self

    def read(self, condition: Column | None = None) -> DataFrame:
        """Read the table, filtered by ``condition``, which may reference partition columns.

        Only the writer should call this, as it first completes any interrupted :meth:`rewrite`.
        """
        if self._is_rewrite_due():
            self._publish_rewrite()
        return self._scan(condition)

    def peek(self) -> DataFrame:
        """Read the table without modifying it, using the staged copy of any pending rewrite."""
        self.namespace.spark.catalog.refreshTable(self.identifier)
        if not self._is_rewrite_due():
            return self._scan()
        return self._scan(~self.partitions_of(self._copy())).union(self._copy())

    def read_unbucketed(self) -> DataFrame:
        """Read the table in even splits; :meth:`read` may assign a whole bucket to one task."""
        path = escape_glob(self.namespace.path(self.name))
        return self.namespace.spark.read.schema(self.schema).parquet(path)

    def partitions_of(self, df: DataFrame) -> Column:
        """Build a filter for :meth:`read` that selects the partitions present in ``df``.

        Partitions are days or months, optionally split into a fixed number of buckets, so the
        list collected to the driver is bounded by the date range.
        """

        def build_partition_key(values: Iterable[Column]) -> Column:
            return concat_ws("/", *(value.cast("string") for value in values))

        keys = (
            df.select(build_partition_key(self.partitions.values()))
            .distinct()
            .collect()
        )
        return build_partition_key(map(col, self.partitions)).isin(
            [key for (key,) in keys]
        )

    def append(self, df: DataFrame) -> None:
        """Append rows as new files, leaving existing files unchanged."""
        self._insert(df, overwrite=False)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if unpartitioned.

        This is not atomic: a failure may delete the old rows before the new ones are written.
        Use :meth:`rewrite` if ``df`` is derived from the table itself.
        """
        self._insert(df, overwrite=True)

    def rewrite(self, df: DataFrame, deleted_df: DataFrame | None = None) -> None:
        """Overwrite the partitions present in ``df``, with crash recovery.

        The rows are staged first. A marker file flags the rewrite as pending until all partitions
        are published, so the next :meth:`read` can retry that step. Partitions in
        ``deleted_df`` that receive no new rows are truncated afterwards.
        """
        staged_df = select_schema(df, self.schema)
        staged_df.write.parquet(
            self.namespace.path(self._rewrite_name), mode="overwrite"
        )
        self.namespace.write_note(self._rewrite_name, "due")
        self._publish_rewrite()
        if deleted_df is not None:
            exprs = [expr.cast("string") for expr in self.partitions.values()]
            for values in (
                deleted_df.select(exprs).subtract(self._copy().select(exprs)).collect()
            ):
                self._empty_partition(values)

    def seed(self, df: DataFrame) -> None:
        """Load initial data if the table is empty or a previous seed was interrupted."""
        marker_name = f"{self.name}_seed"
        if self.namespace.read_note(marker_name) or self.read().isEmpty():
            self.namespace.write_note(marker_name, "due")
            self.overwrite(df)
            self.namespace.write_note(marker_name, "")

    def clear(self) -> None:
        """Truncate an unpartitioned table."""
        if self.partitions:
            raise ValueError(f"{self.identifier} is partitioned and cannot be cleared")
        self.overwrite(self._no_rows())

    @property
    def _rewrite_name(self) -> str:
        return f"{self.name}_rewrite"

    def _is_rewrite_due(self) -> bool:
        return bool(self.partitions and self.namespace.read_note(self._rewrite_name))

    def _scan(self, condition: Column | None = None) -> DataFrame:
        df = self.namespace.spark.table(self.identifier)
        if condition is not None:
            df = df.filter(condition)
        return df.selectExpr(*map(quoted, self.schema.names))

    def _copy(self) -> DataFrame:
        path = escape_glob(self.namespace.path(self._rewrite_name))
        return self.namespace.spark.read.schema(self.schema).parquet(path)

    def _publish_rewrite(self) -> None:
        self.overwrite(self._copy())
        self.namespace.write_note(self._rewrite_name, "")

    def _empty_partition(self, values: Sequence[str]) -> None:
        column_values = zip(map(quoted, self.partitions), map(_string_literal, values))
        partition = ", ".join(f"{name} = {value}" for name, value in column_values)
        nulls = ", ".join(
            "NULL" for name in self.schema.names if name not in self.partitions
        )
        self.namespace.spark.sql(
            f"INSERT OVERWRITE {self.identifier} PARTITION ({partition}) SELECT {nulls} LIMIT 0"
        )

    def _registered_location(self) -> str:
        details = self.namespace.spark.sql(
            f"DESCRIBE EXTENDED {self.identifier}"
        ).collect()
        return {name: value for name, value, _ in details}.get("Location", "")

    def _no_rows(self) -> DataFrame:
        return select_schema(self.namespace.spark.range(0).select(), self.schema)

    def _stored_form(self, df: DataFrame) -> DataFrame:
        """Select the data columns followed by the partition columns, as ``insertInto`` expects."""
        df = select_schema(df, self.schema)
        if not self.partitions:
            return df
        data_columns = [
            name for name in self.schema.names if name not in self.partitions
        ]
        derived_df = df.withColumns(dict(self.partitions))
        return derived_df.selectExpr(*map(quoted, [*data_columns, *self.partitions]))

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        df = self._stored_form(df)
        if self.clustering:
            # Range partitioning limits files per key; salting splits hot keys, even duplicate rows.
            salt = xxhash64(*map(quoted, df.columns), spark_partition_id())
            df = (
                df.withColumn("_tie_break", salt)
                .repartitionByRange(quoted(self.clustering.dist_key), "_tie_break")
                .drop("_tie_break")
            )
        elif self.partitions:
            # Rebalance to avoid small files while still splitting large partitions.
            sort_columns = map(quoted, [*self.partitions, *self.sort_keys])
            df = df.hint("rebalance", *self.partitions).sortWithinPartitions(
                *sort_columns
            )
        df.write.insertInto(self.identifier, overwrite=overwrite)
        # A micro-batch writes through its own session with separate caches, so refresh this one.
        self.namespace.spark.catalog.refreshTable(self.identifier)

    def _definition(self, location: str) -> str:
        columns = ", ".join(
            f"{quoted(column.name)} {column.dataType.simpleString()}"
            for column in self._stored_form(self._no_rows()).schema
        )
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self.identifier} ({columns}) USING parquet"
        ]
        if self.partitions:
            clauses.append("OPTIONS (partitionOverwriteMode 'dynamic')")
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(quoted, self.partitions))})"
            )
        if self.clustering:
            clauses.append(
                f"CLUSTERED BY ({quoted(self.clustering.dist_key)}) "
                f"SORTED BY ({quoted(self.clustering.sort_key)}) "
                f"INTO {self.clustering.buckets} BUCKETS"
            )
        return " ".join([*clauses, f"LOCATION {_string_literal(location)}"])


@dataclass(frozen=True)
class Namespace:
    """A catalog namespace and the shared directory that stores its tables and files."""

    spark: SparkSession
    name: str
    location: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Namespace":
        """Return a new, empty namespace in the shared checkpoint directory for a standalone run."""
        name = f"searchtide_{uuid.uuid4().hex}"
        return cls(spark, name, f"{get_checkpoint_dir(spark)}/{name}")

    def path(self, *parts: str) -> str:
        """Build a path under the namespace's directory."""
        return "/".join([self.location.rstrip("/"), *parts])

    def ensure_table(
        self,
        name: str,
        schema: StructType | str,
        partitions: Mapping[str, Column] | None = None,
        clustering: BucketSpec | None = None,
        sort_keys: Sequence[str] = (),
    ) -> Table:
        """Return a table, first creating it and the namespace if they are missing."""
        if not self.spark.catalog.databaseExists(quoted(self.name)):
            location = _string_literal(_make_folder(self.spark, self.location))
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} LOCATION {location}"
            )
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        table = Table(self, name, schema, partitions or {}, clustering, sort_keys)
        return table.create_if_missing()

    def ensure_staging(self, table: Table) -> Table:
        """Get or create a staging table with the same schema and bucketing as ``table``.

        It is unpartitioned because it is always read and truncated in full.
        """
        return replace(
            table, name=f"{table.name}_staging", partitions={}
        ).create_if_missing()

    def read_note(self, name: str) -> str:
        """Read a small state file stored alongside the tables, or return ``""`` if it is missing."""
        fs, path = _hadoop_path(self.spark, self.path(f"{name}.note"))
        if not fs.exists(path):
            return ""
        with closing(fs.open(path)) as stream:
            return stream.readAllBytes().decode()

    def write_note(self, name: str, text: str) -> None:
        """Overwrite a state file. An interrupted write may leave it empty."""
        fs, path = _hadoop_path(self.spark, self.path(f"{name}.note"))
        with closing(fs.create(path, True)) as stream:
            stream.write(text.encode())

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite a table with ``df`` and return its new contents."""
        table = self.ensure_table(name, df.schema)
        table.overwrite(df)
        return table.read()


def mounted_path(spark: SparkSession, location: str) -> Path | None:
    """Return ``location`` as a local path, or ``None`` if it is in a remote store such as HDFS."""
    fs, path = _hadoop_path(spark, location)
    uri = fs.makeQualified(path).toUri()
    return Path(uri.getPath()) if uri.getScheme() == "file" else None


def _hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _make_folder(spark: SparkSession, location: str) -> str:
    """Create a directory on any Hadoop file system and return its fully qualified path."""
    fs, path = _hadoop_path(spark, location)
    fs.mkdirs(path)
    return fs.makeQualified(path).toString()


def _string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
