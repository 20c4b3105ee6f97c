"""Skew-resistant joins and rankings that stay parallel when one key has a large share of the rows.

The joins are null-safe inner, left, semi or anti equi-joins on columns of the same name.
Unlike ``DataFrame.join``, they preserve the left side's column order.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from searchtide.functions.text import quoted
from searchtide.session import (
    get_broadcast_threshold,
    checkpoint_with_metrics,
    estimate_size_bytes,
    get_shuffle_partitions,
)

MAX_HOT_KEYS = 2_000

# Salts are hash-partitioned, so several per task are needed to balance the load.
SALTS_PER_TASK = 8

# In-memory overhead per row and per value, excluding variable-length data.
ROW_BYTES = 16
VALUE_BYTES = 8


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether ``df`` fits in ``max_bytes``, by default the session's broadcast threshold.

    The size is measured because Spark's planner has only an estimate for anything but a plain
    scan, and its runtime check comes after the other side of the join has been shuffled.
    """
    limit = get_broadcast_threshold(df.sparkSession) if max_bytes is None else max_bytes
    return limit >= 0 and df.agg(_total_bytes(df)).first()[0] <= limit


def broadcast_if_small(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` is small. Measuring scans it, so it should be cheap to read."""
    if _is_auto_broadcastable(df) or not fits_broadcast(df, max_bytes):
        return df
    return broadcast(df)


class MaterializedLookup:
    """A lookup DataFrame that is materialized and measured in one pass, for reuse across joins.

    ``summary`` holds any additional ``aggregates`` computed in the same pass.
    """

    def __init__(self, df: DataFrame, **aggregates: Column):
        self.rows, self.summary = checkpoint_with_metrics(
            df, bytes=_total_bytes(df), **aggregates
        )
        self.is_small = self.summary["bytes"] <= get_broadcast_threshold(
            df.sparkSession
        )

    @property
    def side(self) -> DataFrame:
        """The lookup side of a plain join, with a broadcast hint if it is within the threshold."""
        return broadcast(self.rows) if self.is_small else self.rows

    def join(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        salt_by: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``rows`` to this lookup with a broadcast join if it is small, or else a salted join."""
        if self.is_small:
            return join_summary(rows, self.side, keys, how)
        return join_salted(rows, self.rows, keys, how, salt_by)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join raw or materialized rows to a lookup that is usually small but may grow with the data.

    A lookup within the session's broadcast threshold is broadcast, so ``rows`` is not shuffled.
    If the planner's estimate is inconclusive, the lookup is materialized and measured. Above the
    threshold the join is salted, which costs an extra scan of the join keys in ``rows``.
    """
    if _is_auto_broadcastable(lookup):
        return join_summary(rows, lookup, keys, how)
    return MaterializedLookup(lookup).join(rows, keys, how)


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Run a shuffle join that salts each hot key of ``rows`` in proportion to its row count.

    Adaptive execution detects skew from compressed sizes, so it misses large runs of identical rows.
    Only the lookup rows of hot keys are replicated. The salt is derived from the input partition ID
    and the ``salt_by`` columns, so a retried task sends every row to the same shuffle partition.
    """
    key_hash = xxhash64(*keys)
    hot_key_salts = compute_hot_key_salts(rows, key_hash)
    # Without the merge hint, the planner would broadcast ``rows`` whenever its files compress well.
    if not hot_key_salts:
        return join_summary(rows, lookup.hint("merge"), keys, how)
    salts_by_hash = map_from_arrays(
        lit(list(hot_key_salts)), lit(list(hot_key_salts.values()))
    )
    num_salts = when(
        key_hash.isin(list(hot_key_salts)), salts_by_hash[key_hash]
    ).otherwise(1)
    salt_seed = F.hash(lit(0), *salt_by).cast("bigint") + spark_partition_id()
    salted = rows.withColumn("_salt", pmod(salt_seed, num_salts).cast("int"))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return join_summary(salted, replicated.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def compute_hot_key_salts(rows: DataFrame, key: Column) -> dict[int, int]:
    """Return the number of salts for each hot key, for at most ``MAX_HOT_KEYS`` keys.

    Hot keys are detected in one pass with a frequent-items sketch. Salts are proportional to a
    key's row count, so their total scales with the shuffle partitions however many keys are hot.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    top_k = min(2 * num_partitions, MAX_HOT_KEYS)
    sketch = call_function("approx_top_k", key, lit(top_k), lit(3 * top_k))
    frequent_keys, total_rows = rows.agg(sketch, F.count("*")).first()
    return {
        value: min(
            count, math.ceil(count / total_rows * num_partitions * SALTS_PER_TASK)
        )
        for value, count in frequent_keys
        if count > max(total_rows / top_k, 1)
    }


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join aggregated rows to a coarser aggregate, relying on adaptive execution to handle skew.

    Adaptive execution splits a skewed partition only if both sides come directly from a shuffle,
    and an aggregate that is joined on its own grouping keys does not. A null-safe comparison
    hashes differently, which forces a separate shuffle of the summary and so allows the split.
    """
    aliases = {key: f"_summary_{position}" for position, key in enumerate(keys)}
    join_conditions = [
        col(quoted(key)).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(summary.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def mark_possible_matches(
    rows: DataFrame, lookup: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: true for every row whose ``key`` is in ``lookup``, with some false positives.

    This is a single-hash Bloom filter sized to the session's broadcast threshold regardless of the
    key count, so ``rows`` is never shuffled. The false positive rate rises as the bit set fills.
    """
    word_count = get_broadcast_threshold(rows.sparkSession) // (
        ROW_BYTES + 2 * VALUE_BYTES
    )
    if word_count < 1:
        return rows.withColumn(flag_col, lit(True))
    key_hash = xxhash64(key)
    word_index = pmod(shiftright(key_hash, 6), lit(word_count))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bit_set = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    return (
        rows.join(broadcast(bit_set), word_index == col("_word"), "left")
        .withColumn(flag_col, zeroifnull("_bits").bitwiseAND(bit_mask) != 0)
        .drop("_word", "_bits")
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with their row number in ``rank_no``.

    Spark also applies a row number limit before the shuffle, so each task sends at most
    ``n`` rows per key, even for hot keys.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return rows.withColumn("rank_no", rank).filter(col("rank_no") <= n)


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into the full shuffle partition count, ahead of compute-heavy work.

    Adaptive execution sizes partitions by bytes and would otherwise coalesce these into too few.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def _is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def _total_bytes(df: DataFrame) -> Column:
    row_bytes = " + ".join([f"{ROW_BYTES}L", *map(_value_bytes, df.schema)])
    return expr(f"zeroifnull(sum({row_bytes}))")


def _value_bytes(column: StructField) -> str:
    quoted_name = quoted(column.name)
    if isinstance(column.dataType, StringType | BinaryType):
        return (
            f"{VALUE_BYTES} + coalesce(octet_length({quoted_name}) + {VALUE_BYTES}, 0)"
        )
    if isinstance(column.dataType, AtomicType):
        return str(VALUE_BYTES)
    # JSON uses at least two characters per nested value.
    return f"{VALUE_BYTES} + octet_length(to_json(struct({quoted_name}))) * {VALUE_BYTES // 2}L"
