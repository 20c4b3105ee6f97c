"""Align per-keyword extracts into wide tables with one column per slot.

Alignment has inner join semantics across a run's keywords: a day or region missing for any
keyword is dropped, a row with a null score still counts as present, and duplicate keys fan out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    col,
    concat,
    count_if,
    explode,
    expr,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from searchtide.functions import dates
from searchtide.functions.scores import (
    SCORE_COLUMN_BY_SLOT,
    SCORE_COLUMNS,
    SLOTS,
    slot_bit,
    mask_to_slots,
)
from searchtide.operators.columns import stamp_period
from searchtide.operators.fetches import RUN_KEYS, get_latest_slot_fetches
from searchtide.operators.skew import MaterializedLookup, join_lookup
from searchtide.session import checkpoint_frame, get_shuffle_partitions

# Maximum join fan-out per input row before the data is repartitioned across tasks.
MAX_FAN_OUT = 2_000

_RUN_REGION_KEYS = [*RUN_KEYS, "geoname"]


def pivot_slot_scores() -> list[Column]:
    """Return aggregate expressions that pivot ``score`` into one column per ``slot``."""
    return [
        expr(f"max(CASE WHEN slot = {slot} THEN score END) AS {name}")
        for slot, name in SCORE_COLUMN_BY_SLOT.items()
    ]


def present_slots_mask() -> Column:
    """Aggregate the slots that have at least one row into a bitmask."""
    return bit_or(slot_bit(col("slot")))


def repeated_slots_mask(mask: Column) -> Column:
    """Aggregate the slots that are set in the ``mask`` of more than one row into a bitmask."""
    row_counts = {slot: F.sum(bit_get(mask, lit(slot))) for slot in SLOTS}
    return sum(
        when(count > 1, 1 << slot).otherwise(0) for slot, count in row_counts.items()
    )


def pivot_slots(
    long_df: DataFrame,
    keys: Sequence[str],
    *extra_aggs: Column,
    allow_repeats: bool = False,
) -> DataFrame:
    """Pivot rows of ``slot``, ``score`` and ``used_mask`` into one wide row per complete key.

    Uses a single aggregation instead of a chain of joins. A duplicate slot for a key raises an
    error unless ``allow_repeats`` is set, which keeps its maximum score. ``extra_aggs`` are
    additional aggregates to return.
    """
    is_complete = present_slots_mask() == F.max("used_mask")
    if not allow_repeats:
        error_message = concat(lit("a slot is repeated for "), to_json(struct(*keys)))
        has_duplicates = F.count("*") > bit_count(present_slots_mask())
        is_complete = when(has_duplicates, raise_error(error_message)).otherwise(
            is_complete
        )
    return (
        long_df.groupBy(*keys)
        .agg(*extra_aggs, *pivot_slot_scores(), is_complete.alias("is_complete"))
        .filter("is_complete")
        .drop("is_complete")
    )


def align_by_date(extracts: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Build each run's wide by-date batch from the days present for all its keywords.

    Partial days are kept; a later run corrects them. Days repeated in a fetch are deduplicated.
    """
    wide_df = pivot_slots(
        get_latest_slot_fetches(extracts, watchlists),
        [*RUN_KEYS, "series_ts"],
        allow_repeats=True,
    )
    return wide_df.select(
        *RUN_KEYS,
        dates.format_iso_date("series_ts").alias("score_date"),
        *SCORE_COLUMNS,
    )


def align_by_region(extracts: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Build each run's wide by-region batch, matched on region name and labelled with the month.

    The geocode comes from the first used slot. Nearly all region names have one distinct row per
    fetch and need only one aggregation. Only the rest go through the fan-out joins.
    """
    slot_rows = _get_region_slot_rows(extracts, watchlists)
    geocode = F.max(when(_is_first_slot(), col("geocode"))).alias("geocode")
    wide_df = checkpoint_frame(
        pivot_slots(
            slot_rows,
            _RUN_REGION_KEYS,
            geocode,
            _duplicate_slots_mask(),
            allow_repeats=True,
        )
    )
    variant = struct("score", "geocode", _is_first_slot().alias("is_first")).alias(
        "variant"
    )
    variants = MaterializedLookup(
        _get_duplicate_slot_rows(slot_rows, wide_df).select(
            _slot_join_key(col("slot")), variant
        )
    )
    expanded = _expand_variants(wide_df.filter(col("crowded") != 0), variants)
    aligned = wide_df.filter(col("crowded") == 0).unionByName(expanded)
    return stamp_period(aligned.select(*_RUN_REGION_KEYS, "geocode", *SCORE_COLUMNS))


def _expand_variants(regions: DataFrame, variants: MaterializedLookup) -> DataFrame:
    """Expand each wide row into every combination of its slots' ``variants``, one slot at a time.

    Repartitions whenever the fan-out of a single row could exceed ``MAX_FAN_OUT``.
    """
    sizes = variants.rows.groupBy("cell").count().groupBy("cell.slot").max("count")
    fan_out = 1
    for slot, max_variants in sorted(sizes.filter(col("max(count)") > 1).collect()):
        if fan_out * max_variants > MAX_FAN_OUT:
            regions = regions.repartition(get_shuffle_partitions(regions.sparkSession))
            fan_out = 1
        fan_out *= max_variants
        # Checkpoint before a salted join, which reads its left side twice.
        regions = regions if variants.is_small else checkpoint_frame(regions)
        keyed = regions.select("*", _slot_join_key(lit(slot)))
        score_column = SCORE_COLUMN_BY_SLOT[slot]
        updates = {
            score_column: expr(f"if(variant IS NULL, {score_column}, variant.score)"),
            "geocode": expr("if(variant.is_first, variant.geocode, geocode)"),
        }
        joined = variants.join(
            keyed, ["cell"], "left", salt_by=["geocode", *SCORE_COLUMNS]
        )
        regions = joined.withColumns(updates).drop("cell", "variant")
    return regions


def _slot_join_key(slot: Column) -> Column:
    """Build a join key of run, region name and slot, so that all slot joins reuse one broadcast."""
    return struct(*_RUN_REGION_KEYS, slot.alias("slot")).alias("cell")


def compute_run_progress(extracts: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Count each run's slots that have a fetched series, and the days aligned so far."""
    return (
        get_latest_slot_fetches(extracts, watchlists)
        .groupBy(*RUN_KEYS, "used_mask", "series_ts")
        .agg(present_slots_mask().alias("present"), F.max("fetch_id").alias("fetch_id"))
        .groupBy(*RUN_KEYS, "used_mask")
        .agg(
            bit_count("used_mask").alias("slots_used"),
            bit_count(bit_or("present")).alias("slots_arrived"),
            (bit_or("present") == col("used_mask")).alias("is_complete"),
            count_if(col("present") == col("used_mask")).alias("aligned_points"),
            F.max("fetch_id").alias("last_fetch_id"),
        )
        .drop("used_mask")
    )


def alignment_losses(
    series_extracts: DataFrame, region_extracts: DataFrame, watchlists: DataFrame
) -> DataFrame:
    """Return the days and regions that alignment drops or fans out, with the slots responsible."""
    days = (
        get_latest_slot_fetches(series_extracts, watchlists)
        .groupBy(*RUN_KEYS, "used_mask", "series_ts")
        .agg(present_slots_mask().alias("slots"))
        .groupBy(
            *RUN_KEYS, "used_mask", dates.format_iso_date("series_ts").alias("item")
        )
        .agg(
            bit_or("slots").alias("present"),
            repeated_slots_mask(col("slots")).alias("repeated"),
        )
        .withColumn("dataset", lit("date"))
    )
    slot_rows = _get_region_slot_rows(region_extracts, watchlists)
    region_masks = checkpoint_frame(
        slot_rows.groupBy(*_RUN_REGION_KEYS, "used_mask").agg(
            present_slots_mask().alias("present"), _duplicate_slots_mask()
        )
    )
    duplicate_masks = (
        _get_duplicate_slot_rows(slot_rows, region_masks)
        .groupBy(*_RUN_REGION_KEYS)
        .agg(_duplicate_slots_mask("repeated"))
    )
    regions = (
        region_masks.join(duplicate_masks, _RUN_REGION_KEYS, "left")
        .fillna(0, ["repeated"])
        .withColumns({"item": col("geoname"), "dataset": lit("region")})
    )
    missing_mask = col("used_mask").bitwiseXOR(col("present"))
    return (
        days.union(regions.select(*days.columns))
        .filter((missing_mask != 0) | (col("repeated") != 0))
        .select(
            "dataset",
            *RUN_KEYS,
            "item",
            mask_to_slots(missing_mask).alias("missing_slots"),
            mask_to_slots(col("repeated")).alias("repeated_slots"),
        )
    )


def _get_region_slot_rows(extracts: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Checkpoint the rows with a region name for each run and used slot, including duplicates."""
    return checkpoint_frame(
        get_latest_slot_fetches(extracts, watchlists)
        .filter(col("geoname").isNotNull())
        .select(*_RUN_REGION_KEYS, "used_mask", "slot", "geocode", "score")
    )


def _duplicate_slots_mask(name: str = "crowded") -> Column:
    """Aggregate the slots with more than one row, counting exact duplicates, into a bitmask."""
    return repeated_slots_mask(slot_bit(col("slot"))).alias(name)


def _get_duplicate_slot_rows(slot_rows: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the distinct rows of the slots flagged in the ``crowded`` bitmask of ``regions``."""
    duplicate_keys = regions.filter(col("crowded") != 0).select(
        *_RUN_REGION_KEYS, explode(mask_to_slots(col("crowded"))).alias("slot")
    )
    return join_lookup(
        slot_rows, duplicate_keys, duplicate_keys.columns, "left_semi"
    ).distinct()


def _is_first_slot() -> Column:
    earlier_slots_mask = slot_bit(col("slot")) - 1
    return col("used_mask").bitwiseAND(earlier_slots_mask) == 0
