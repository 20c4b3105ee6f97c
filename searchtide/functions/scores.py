"""Expressions for the 0-100 interest score and the ten score columns of a wide table."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    call_function,
    coalesce,
    col,
    covar_pop,
    floor,
    get,
    greatest,
    least,
    lit,
    shiftright,
    size,
    stddev_pop,
    try_divide,
    when,
)

MAX_SCORE = 100

# Slot N is the Nth keyword of a watchlist and maps to the column score_N.
SLOTS = range(1, 11)
SCORE_COLUMNS = tuple(f"score_{slot}" for slot in SLOTS)
SCORE_COLUMN_BY_SLOT = dict(zip(SLOTS, SCORE_COLUMNS))


def score_fields_ddl(sql_type: str) -> str:
    """Return the DDL schema fragment for the ten score columns."""
    return ", ".join(f"{name} {sql_type}" for name in SCORE_COLUMNS)


def max_score_aggregates() -> list[Column]:
    """Build a ``max`` aggregate for each score column, ignoring nulls."""
    return [F.max(name).alias(name) for name in SCORE_COLUMNS]


def count_non_null_scores() -> Column:
    """Count the non-null scores in a wide row."""
    return sum(col(name).isNotNull().cast("int") for name in SCORE_COLUMNS)


def normalize_to_peak(value: Column, peak: Column) -> Column:
    """Scale ``value`` so ``peak`` is 100, rounding half up; 0 for a null input or a zero peak."""
    scaled = try_divide(lit(float(MAX_SCORE)) * value, peak)
    return coalesce(floor(scaled + 0.5), lit(0)).cast("smallint")


def is_valid_score(score: Column) -> Column:
    """Check whether a score is between 0 and 100, inclusive."""
    return score.between(0, MAX_SCORE)


def clamp_score(estimate: Column) -> Column:
    """Clamp an estimate to the range 0 to 100; a null estimate becomes 0."""
    return least(greatest(estimate, lit(0.0)), lit(float(MAX_SCORE)))


def slot_bit(slot: Column) -> Column:
    """Return the bit for a slot. A set of slots is a bitmask, which ``bit_or`` can aggregate."""
    return call_function("shiftleft", lit(1), slot)


def mask_to_slots(mask: Column) -> Column:
    """Decode a bitmask into an ascending array of slots."""
    return F.filter(lit(list(SLOTS)), lambda slot: bit_get(mask, slot) == 1)


def median_of_sorted(sorted_values: Column) -> Column:
    """Return the exact median of a sorted array without nulls; null if it is empty."""
    count = size(sorted_values)
    lower, upper = (
        get(sorted_values, shiftright(end, 1)) for end in (count - 1, count)
    )
    return (lower.cast("double") + upper) / 2


def correlation(left: Column, right: Column) -> Column:
    """Aggregate non-null pairs into Pearson's correlation; null if either side is constant."""
    both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    stddev_product = stddev_pop(left) * stddev_pop(right)
    return when(both_vary, try_divide(covar_pop(left, right), stddev_product))
