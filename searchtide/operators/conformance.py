"""Validate wide rows against the column types and widths of the history tables."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    assert_true,
    coalesce,
    col,
    count,
    expr,
    inline,
    length,
    lit,
    struct,
    when,
)

from searchtide.functions.scores import SCORE_COLUMNS, is_valid_score
from searchtide.layouts import Layout

SMALLINT_MIN, SMALLINT_MAX = -32768, 32767

Measure = Callable[[Column], Column]


class Rule(NamedTuple):
    """A validation rule for one column; ``broken`` is true for the rows that violate it."""

    column: str
    name: str
    broken: Column


def build_storage_rules(layout: Layout, length_fn: Measure = length) -> list[Rule]:
    """Build the width and overflow rules required for storage; ``length_fn`` measures text."""
    widths = layout.widths.items()
    return [
        *(
            Rule(name, "too_long", length_fn(col(name)) > width)
            for name, width in widths
        ),
        *(Rule(name, "overflow", ~_fits_smallint(name)) for name in SCORE_COLUMNS),
    ]


def build_key_rules(layout: Layout) -> list[Rule]:
    """Build not-null rules for the text keys; a stored row with a null key cannot be replaced."""
    return [Rule(name, "null_key", col(name).isNull()) for name in layout.text_keys]


def build_score_range_rules() -> list[Rule]:
    """Build rules that flag scores that fit the storage type but are outside 0 to 100."""
    return [
        Rule(name, "off_scale", _fits_smallint(name) & ~is_valid_score(col(name)))
        for name in SCORE_COLUMNS
    ]


def first_violation(rules: list[Rule]) -> Column:
    """Return a row's first rule violation as text, such as ``score_3: overflow``; null if none."""
    return coalesce(
        *(when(rule.broken, f"{rule.column}: {rule.name}") for rule in rules)
    )


def downcast_scores(df: DataFrame) -> DataFrame:
    """Cast the scores to their storage type. Overflowing values become null, so validate first."""
    return df.withColumns(
        {name: expr(f"try_cast({name} AS short)") for name in SCORE_COLUMNS}
    )


def conform_types(df: DataFrame, layout: Layout, strict: bool = False) -> DataFrame:
    """Cast rows to the storage types, recording in ``problem`` why a row cannot be stored.

    An existing ``problem`` value is preserved. With ``strict``, any problem fails the job.
    """
    problem = first_violation(build_storage_rules(layout))
    if "problem" in df.columns:
        problem = coalesce("problem", problem)
    if strict:
        df = df.filter(assert_true(problem.isNull(), problem).isNull())
    return downcast_scores(df.withColumn("problem", problem))


def select_valid_rows(
    df: DataFrame, layout: Layout, length_fn: Measure = length
) -> DataFrame:
    """Return the individual rows that pass the storage rules, in the history table's schema."""
    is_valid = first_violation(build_storage_rules(layout, length_fn)).isNull()
    return downcast_scores(df.filter(is_valid)).select(*layout.columns)


def count_rule_violations(batches: DataFrame, layout: Layout) -> DataFrame:
    """Count the violating rows per batch and rule; batches without violations are omitted."""
    rules = [
        *build_storage_rules(layout),
        *build_key_rules(layout),
        *build_score_range_rules(),
    ]
    violations = [
        when(
            rule.broken,
            struct(
                lit(rule.column).alias("column_name"), lit(rule.name).alias("rule_name")
            ),
        )
        for rule in rules
    ]
    return (
        batches.filter(first_violation(rules).isNotNull())
        .select("batch_id", "watchlist_id", inline(array_compact(array(*violations))))
        .withColumn("dataset", lit(layout.dataset))
        .groupBy("dataset", "batch_id", "watchlist_id", "column_name", "rule_name")
        .agg(count("*").alias("bad_rows"))
    )


def _fits_smallint(name: str) -> Column:
    return expr(f"{name} >= {SMALLINT_MIN} AND {name} <= {SMALLINT_MAX}")
