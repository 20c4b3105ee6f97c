"""Keyword switches: one searcher's consecutive searches for different keywords in a short interval."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    lag,
    least,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from searchtide.functions import dates
from searchtide.functions.scores import normalize_to_peak
from searchtide.operators import scope
from searchtide.operators.components import connected_components
from searchtide.operators.running import count_below
from searchtide.operators.skew import join_summary, top_n_per_key
from searchtide.operators.watchlists import (
    filter_tracked_keywords,
    get_tracked_keywords,
)
from searchtide.session import checkpoint_frame, get_shuffle_partitions

SWITCH_MINUTES = 30

# Timeline split points to sample per shuffle partition. The split points are broadcast.
SPLIT_POINTS_PER_TASK = 16
MAX_SPLIT_POINTS = 2**16

# An edge needs a minimum switch count and at least one switch per N searches for its two keywords.
MIN_LINK_SWITCHES = 2
SEARCHES_PER_LINK_SWITCH = 100


def count_keyword_switches(
    searches: DataFrame, cut_count: int | None = None
) -> DataFrame:
    """Count the searches for each ``next_keyword`` by the ``keyword`` they switched from.

    ``keyword`` is null for searches that are not switches. Anonymous searches are excluded.
    """
    segment_window = Window.partitionBy("searcher_id", "piece").orderBy(
        "ts", "search_id"
    )
    previous_keyword = lag("keyword").over(segment_window)
    time_gap = col("ts") - lag("ts").over(segment_window)
    is_switch = (previous_keyword != col("keyword")) & (
        time_gap <= dates.minutes_interval(SWITCH_MINUTES)
    )
    return (
        partition_timelines(searches, cut_count)
        .withColumn("switched_from", when(is_switch, previous_keyword))
        .filter("is_home")
        .groupBy(
            col("switched_from").alias("keyword"), col("keyword").alias("next_keyword")
        )
        .agg(count("*").alias("search_count"))
    )


def partition_timelines(searches: DataFrame, cut_count: int | None = None) -> DataFrame:
    """Deduplicate non-anonymous searches and assign each to a timeline segment (``piece``).

    A crawler can heavily skew the log, even within one second, so timelines are range-partitioned
    before sorting. Split points are sampled from the whole log, so high-volume searchers get many
    and most others get none. Each boundary row is replicated into the next segment with ``is_home``
    false, so every pair of consecutive searches shares exactly one segment for any split points.
    """
    cut_count = cut_count or min(
        SPLIT_POINTS_PER_TASK * get_shuffle_partitions(searches.sparkSession),
        MAX_SPLIT_POINTS,
    )
    columns = ["searcher_id", "ts", "keyword"]
    valid_searches = scope.filter_not_null(searches, *columns)
    sort_key = struct("ts", "search_id")
    split_points = broadcast(_sample_split_points(valid_searches, cut_count))
    df = scope.deduplicate_searches(valid_searches, *columns).join(
        split_points, "searcher_id", "left"
    )
    df = count_below(df, "cuts", sort_key, cut_count)
    segment_id = col("below")
    segment_ids = when(
        get("cuts", segment_id) == sort_key, array(segment_id, segment_id + 1)
    ).otherwise(array(segment_id))
    return df.withColumn("piece", explode(segment_ids)).select(
        "search_id", *columns, "piece", (col("piece") == segment_id).alias("is_home")
    )


def get_related_searches(
    searches: DataFrame, watchlists: DataFrame, top_n: int
) -> DataFrame:
    """Return each tracked keyword's top switch targets, scored relative to the most frequent."""
    switches = scope.filter_not_null(count_keyword_switches(searches), "keyword")
    top_switches = top_n_per_key(
        switches, ["keyword"], [desc("search_count"), "next_keyword"], top_n
    )
    max_count = F.max("search_count").over(Window.partitionBy("keyword"))
    return filter_tracked_keywords(top_switches, watchlists).select(
        "keyword",
        "rank_no",
        "next_keyword",
        col("search_count").alias("switches"),
        normalize_to_peak(col("search_count"), max_count).alias("score"),
    )


def cluster_keywords_into_topics(
    searches: DataFrame, watchlists: DataFrame
) -> DataFrame:
    """Cluster tracked keywords into topics using connected components over frequent switches.

    Each topic is named after its lexicographically smallest keyword.
    """
    tracked = get_tracked_keywords(watchlists)
    incoming = count_keyword_switches(searches).toDF(
        "source", "keyword", "search_count"
    )
    incoming = checkpoint_frame(filter_tracked_keywords(incoming, watchlists))
    volume = scope.sum_counts(incoming, "keyword")

    # Only tracked keywords have a volume, so the joins also drop switches from untracked ones.
    edges = (
        scope.sum_counts(
            scope.filter_not_null(incoming, "source"),
            least("source", "keyword").alias("left"),
            greatest("source", "keyword").alias("right"),
            alias="switches",
        )
        .filter(col("switches") >= MIN_LINK_SWITCHES)
        .transform(join_summary, volume.toDF("left", "left_volume"), ["left"])
        .transform(join_summary, volume.toDF("right", "right_volume"), ["right"])
        .filter(
            col("switches") * SEARCHES_PER_LINK_SWITCH
            >= col("left_volume") + col("right_volume")
        )
    )
    members = connected_components(edges.select("left", "right")).toDF(
        "keyword", "topic"
    )
    member_counts = members.groupBy("topic").agg(count("*").alias("other_members"))
    topics = tracked.join(members, "keyword", "left").withColumn(
        "topic", coalesce("topic", "keyword")
    )
    return join_summary(topics, member_counts, ["topic"], "left").select(
        "keyword", "topic", (zeroifnull("other_members") + 1).alias("topic_size")
    )


def _sample_split_points(searches: DataFrame, num_buckets: int) -> DataFrame:
    """Sample the minimum-hash search in each bucket and collect sorted split points per searcher."""
    # Distinct 64-bit ids have distinct hashes, so all three values come from the same search.
    id_hash = xxhash64("search_id")
    sampled_columns = [
        min_by(name, id_hash).alias(name) for name in ("searcher_id", "ts", "search_id")
    ]
    return (
        searches.groupBy(pmod(id_hash, lit(num_buckets)))
        .agg(*sampled_columns)
        .groupBy("searcher_id")
        .agg(sort_array(collect_list(struct("ts", "search_id"))).alias("cuts"))
    )
