"""Helpers for selecting, renaming and adding the columns of a batch."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructField, StructType

from searchtide.functions import dates
from searchtide.functions.scores import SCORE_COLUMNS
from searchtide.functions.text import quoted


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns, raising an error on missing ones, which ``DataFrame.drop`` silently ignores."""
    _require_columns(df, names)
    return df.drop(*names)


def select_series(
    wide_df: DataFrame, keys: Sequence[str], series: Sequence[str]
) -> DataFrame:
    """Select the key columns of a wide table, followed by the given series columns."""
    return map_columns(wide_df, {name: name for name in [*keys, *series]})


def map_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select columns by exact name, then order and rename them according to ``mapping``.

    Names may contain any character. New names that differ only in case are rejected, because
    databases cannot distinguish them.
    """
    _require_columns(df, mapping)
    name_counts = Counter(name.lower() for name in mapping.values())
    collisions = [name for name in mapping.values() if name_counts[name.lower()] > 1]
    if collisions:
        raise ValueError(f"column names collide: {collisions}")
    return df.select(*(col(quoted(old)).alias(new) for old, new in mapping.items()))


def select_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order, filling those missing from ``df`` with null."""
    existing_columns = set(df.columns)

    def build_select_expr(field: StructField) -> str:
        null_prefix = f"CAST(NULL AS {field.dataType.simpleString()}) AS "
        return ("" if field.name in existing_columns else null_prefix) + quoted(
            field.name
        )

    return df.selectExpr(*map(build_select_expr, schema))


def stamp_period(
    batch: DataFrame,
    as_of: dates.Day | None = None,
    label: Callable[[Column], Column] = dates.month_label,
) -> DataFrame:
    """Set ``mes`` to the month of the run, which may differ from the month of the data.

    The run date is ``as_of``, by default the column of that name. Pass ``dates.year_month`` as
    the label to distinguish the same month in different years.
    """
    return batch.withColumn("mes", label(col("as_of") if as_of is None else lit(as_of)))


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so that Spark does not recompute them.

    Predicate pushdown inlines a projection's expressions into the filter, once per reference.
    A filter on a generator's output cannot be pushed down.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))


def union_histories(
    by_date: DataFrame, by_region: DataFrame, *extra_columns: str
) -> DataFrame:
    """Union both history tables, tagged by ``dataset``, with the day or month as period label."""
    days = by_date.withColumns(
        {"dataset": lit("date"), "period_label": col("score_date")}
    )
    regions = by_region.withColumns(
        {"dataset": lit("region"), "period_label": col("mes")}
    )
    label_columns = ["dataset", "watchlist_id", "period_label", "geoname", "geocode"]
    combined = days.unionByName(regions, allowMissingColumns=True)
    return combined.select(*label_columns, *SCORE_COLUMNS, *extra_columns)


def _require_columns(df: DataFrame, names: Iterable[str]) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
