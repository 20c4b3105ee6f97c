"""History table maintenance: clustering, repair, relabelling and archiving."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from searchtide.functions import dates
from searchtide.functions.scores import SCORE_COLUMNS, count_non_null_scores
from searchtide.layouts import BY_DATE, Layout
from searchtide.loading.tables import append_new_rows
from searchtide.operators.skew import join_lookup
from searchtide.operators.watchlists import slot_keyword
from searchtide.session import checkpoint_frame, get_shuffle_partitions
from searchtide.sources.catalog import BucketSpec, Namespace, Table

ARCHIVE_SCHEMA = (
    "watchlist_id bigint, keyword string, geoname string, geocode string, mes string, "
    "score bigint, batch_id bigint, as_of date"
)


def write_clustered(
    history: DataFrame,
    namespace: Namespace,
    layout: Layout,
    num_buckets: int | None = None,
) -> Table:
    """Write a one-time copy of history to a table bucketed and sorted by the layout's keys.

    Joins and aggregations on the distribution key then avoid a shuffle, including joins with the
    empty staging table created alongside it. Defaults to one bucket per shuffle
    partition, so the bucket count scales with the cluster.
    """
    num_buckets = num_buckets or get_shuffle_partitions(namespace.spark)
    bucket_spec = BucketSpec(layout.dist_key, layout.time_key, num_buckets)
    table = namespace.ensure_table(
        f"{layout.table}_clustered", layout.schema, None, bucket_spec
    )
    namespace.ensure_staging(table)
    table.seed(history)
    return table


def summarize_clusters(history: DataFrame, layout: Layout) -> DataFrame:
    """Aggregate rows and scores by distribution and sort key to verify a copy and detect skew."""
    row_sum = sum(coalesce(name, lit(0)) for name in SCORE_COLUMNS)
    return history.groupBy(
        lit(layout.dataset).alias("dataset"),
        col(layout.dist_key).alias("dist_value"),
        col(layout.time_key).alias("sort_value"),
    ).agg(
        count("*").alias("row_count"),
        F.sum(count_non_null_scores()).alias("score_count"),
        F.sum(row_sum).alias("score_sum"),
    )


def repair_history(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate by-date history into one row per valid key, plus removed rows with a ``reason``.

    The row with the most non-null scores is kept intact; ties are broken by the highest scores.
    """
    rows = checkpoint_frame(history.withColumn("row_id", monotonically_increasing_id()))
    has_valid_date = dates.parse_iso_date(col("score_date")).isNotNull()
    scores = struct(count_non_null_scores().alias("filled"), *SCORE_COLUMNS)
    key_stats = checkpoint_frame(
        rows.filter(has_valid_date)
        .groupBy(*BY_DATE.keys)
        .agg(
            F.max(struct(scores.alias("scores"), "row_id")).alias("best"),
            F.min(scores).alias("worst"),
            count("*").alias("stored_rows"),
        )
    )
    repaired = key_stats.select(
        *BY_DATE.keys,
        *(f"best.scores.{name}" for name in SCORE_COLUMNS),
        "stored_rows",
        (col("best.scores") != col("worst")).alias("had_conflict"),
    )
    reason = (
        when(~has_valid_date, "unusable_date")
        .when(scores == col("best.scores"), "repeated_row")
        .otherwise("conflicting_row")
    )
    duplicate_keys = key_stats.filter(col("stored_rows") > 1)
    removed = (
        join_lookup(rows, duplicate_keys, BY_DATE.keys, "left")
        .filter(~has_valid_date | (col("row_id") != col("best.row_id")))
        .select(*history.columns, reason.alias("reason"))
    )
    return repaired, removed


def relabel_months(region_history: DataFrame, history_end: date) -> DataFrame:
    """Convert labels like ``Sep`` to the latest matching ``yyyy-MM`` up to ``history_end``."""
    return region_history.withColumn(
        "mes", dates.add_year_to_label(col("mes"), history_end)
    )


def archive_lead_keyword(
    watchlists: DataFrame, history: DataFrame, batches: DataFrame, namespace: Namespace
) -> DataFrame:
    """Append every regional score of each watchlist's first keyword to an archive table.

    The archive is seeded from history, then each batch is appended once, without validation.
    """
    lead_keywords = watchlists.select(
        "watchlist_id", slot_keyword(1).alias("keyword")
    ).dropna()
    score = col("score_1").cast("bigint").alias("score")
    columns = ["watchlist_id", "keyword", "geoname", "geocode", "mes", score]

    archive = namespace.ensure_table("lead_keyword_archive", ARCHIVE_SCHEMA)
    archive.seed(join_lookup(history, lead_keywords, ["watchlist_id"]).select(*columns))
    batch_scores = join_lookup(batches, lead_keywords, ["watchlist_id"]).select(
        *columns, "batch_id", "as_of"
    )
    append_new_rows(archive, batch_scores, ["watchlist_id", "batch_id"])
    return archive.read()
