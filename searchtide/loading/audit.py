"""Compute the effect of a sequence of landed batches on history without replaying the loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from searchtide.functions.scores import (
    SCORE_COLUMN_BY_SLOT,
    SCORE_COLUMNS,
    max_score_aggregates,
)
from searchtide.layouts import BY_DATE, Layout
from searchtide.operators import running
from searchtide.operators.conformance import conform_types
from searchtide.operators.scope import filter_not_null
from searchtide.operators.skew import join_summary
from searchtide.session import checkpoint_frame

BATCH_KEY = ["watchlist_id", "batch_id"]


def build_load_report(
    history: DataFrame,
    batches: DataFrame,
    layout: Layout,
    max_group_rows: int = running.MAX_GROUP_ROWS,
) -> DataFrame:
    """Return each batch's status and its replaced, kept and new row counts at load time.

    ``kept_rows`` counts the watchlist's existing rows that the batch did not replace.
    """
    batch_outcomes = checkpoint_frame(
        conform_types(batches, layout)
        .groupBy(*BATCH_KEY)
        .agg(count("*").alias("batch_rows"), F.min("problem").alias("error_text"))
    )
    boundaries = running.compute_range_boundaries(
        batch_outcomes, ["watchlist_id"], "batch_id", max_group_rows
    )
    succeeded = col("error_text").isNull()
    accepted_keys = (
        batches.filter(layout.has_key())
        .groupBy(*layout.keys, "batch_id")
        .agg(count("*").alias("key_rows"))
        .join(batch_outcomes.filter(~succeeded), BATCH_KEY, "left_anti")
    )
    replacement_counts = _count_replacements(history, accepted_keys, layout, boundaries)
    batch_stats = batch_outcomes.join(replacement_counts, BATCH_KEY, "left").fillna(
        0, ["replaced_rows", "matched_rows"]
    )

    row_delta = when(succeeded, col("batch_rows") - col("replaced_rows"))
    running_totals = running.aggregate_preceding(
        batch_stats,
        ["watchlist_id"],
        col("batch_id"),
        {"grown_by": running.total(row_delta)},
        boundaries,
    )
    initial_counts = history.groupBy("watchlist_id").agg(
        count("*").alias("initial_rows")
    )
    prior_row_count = zeroifnull("initial_rows") + zeroifnull("grown_by")
    return join_summary(
        running_totals, initial_counts, ["watchlist_id"], "left"
    ).select(
        lit(layout.dataset).alias("process"),
        "batch_id",
        "watchlist_id",
        when(succeeded, "success").otherwise("failed").alias("status"),
        "batch_rows",
        "replaced_rows",
        (prior_row_count - col("replaced_rows")).alias("kept_rows"),
        when(succeeded, col("batch_rows") - col("matched_rows"))
        .otherwise(0)
        .alias("new_rows"),
        "error_text",
    )


def score_versions(
    batches: DataFrame, max_group_rows: int = running.MAX_GROUP_ROWS
) -> DataFrame:
    """Return each version of a daily score with the batch range it was valid for (SCD Type 2).

    Rows are unpivoted only in the last step, so all ten slots share each shuffle and sort.
    """
    keys, order_col = BY_DATE.keys, col("batch_id")
    dated_rows = filter_not_null(batches, "score_date")
    batch_scores = checkpoint_frame(
        dated_rows.groupBy(*keys, "batch_id").agg(*max_score_aggregates())
    )
    boundaries = running.compute_range_boundaries(
        batch_scores, keys, "batch_id", max_group_rows
    )

    previous_aggs = {"previous": running.last_non_null(struct(*SCORE_COLUMNS))}
    with_previous = running.aggregate_preceding(
        batch_scores, keys, order_col, previous_aggs, boundaries
    )
    changed = {
        name: ~col(name).eqNullSafe(col("previous")[name]) for name in SCORE_COLUMNS
    }
    # In descending batch order, the last preceding change is the next one chronologically.
    next_change_aggs = {
        f"{name}_until": running.last_non_null(when(changed[name], order_col))
        for name in SCORE_COLUMNS
    }
    with_end_batch = running.aggregate_preceding(
        with_previous,
        keys,
        bitwise_not(order_col),
        next_change_aggs,
        [~boundary for boundary in boundaries],
    )

    versions = [
        struct(
            lit(slot).alias("slot"),
            order_col.alias("from_batch"),
            col(f"{name}_until").alias("to_batch"),
            col(name).alias("score"),
            changed[name].alias("changed"),
        )
        for slot, name in SCORE_COLUMN_BY_SLOT.items()
    ]
    return (
        with_end_batch.select(*keys, inline(array(*versions)))
        .filter("changed")
        .drop("changed")
    )


def _count_replacements(
    history: DataFrame, accepted_keys: DataFrame, layout: Layout, boundaries: list[int]
) -> DataFrame:
    """Count, per batch, the existing rows replaced and the incoming rows that match them.

    A key's existing rows come from the last preceding batch with that key, or else from history.
    """
    keys = layout.keys
    initial_counts = (
        history.filter(layout.has_key())
        .groupBy(*keys)
        .agg(count("*").alias("original"))
    )
    previous_aggs = {"loaded": running.last_non_null(col("key_rows"))}
    with_previous = running.aggregate_preceding(
        accepted_keys, keys, col("batch_id"), previous_aggs, boundaries
    )
    existing_count = coalesce("loaded", "original")
    return (
        join_summary(with_previous, initial_counts, keys, "left")
        .filter(existing_count.isNotNull())
        .groupBy(*BATCH_KEY)
        .agg(
            F.sum(existing_count).alias("replaced_rows"),
            F.sum("key_rows").alias("matched_rows"),
        )
    )
