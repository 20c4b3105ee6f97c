"""Keyword discovery: rising keywords, broad matches and untracked spelling variants."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    call_function,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    inline,
    last_day,
    levenshtein,
    lit,
    lower,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from searchtide.functions import dates
from searchtide.functions.text import remove_char_at, words
from searchtide.operators import scope
from searchtide.operators.skew import join_lookup, top_n_per_key
from searchtide.operators.watchlists import get_tracked_keywords
from searchtide.session import checkpoint_frame


def get_rising_keywords(searches: DataFrame, month: date, top_n: int) -> DataFrame:
    """Return each country's top keywords by month-over-month growth.

    ``month`` is any date in the target month. Add-one smoothing lets new keywords be ranked too.
    """
    month_start = month.replace(day=1)
    both_months = scope.filter_range(
        searches, dates.subtract_months(month_start), last_day(lit(month_start))
    )
    is_recent = (col("ts") >= dates.day_start(month_start)).alias("is_recent")
    valid_searches = scope.filter_not_null(both_months, "geo", "keyword")
    rising_keywords = (
        scope.deduplicate_searches(valid_searches, "geo", "keyword", is_recent)
        .groupBy("geo", "keyword")
        .agg(
            count_if("is_recent").alias("recent_count"),
            count_if(~col("is_recent")).alias("earlier_count"),
        )
        .filter(col("recent_count") > col("earlier_count"))
        .withColumn("growth", (col("recent_count") + 1) / (col("earlier_count") + 1))
    )
    order_by = [desc("growth"), desc("recent_count"), "keyword"]
    return top_n_per_key(rising_keywords, ["geo"], order_by, top_n).select(
        "geo", "rank_no", "keyword", "recent_count", "earlier_count", "growth"
    )


def count_broad_matches(searches: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Count daily broad matches (containing every word) and exact matches per tracked keyword.

    Each distinct text is tokenized once. A match must contain the keyword's rarest word, so that
    word is the only join key, which avoids fan-out on common words. Exploded rows carry the text's
    id and Bloom signature, because carrying the text itself would be quadratic in its length.
    """
    valid_searches = scope.filter_not_null(searches, "ts", "keyword")
    texts = checkpoint_frame(
        scope.count_searches(
            valid_searches, col("keyword").alias("text"), scope.search_day()
        )
        .groupBy("text")
        .agg(collect_list(struct("search_day", "search_count")).alias("days"))
        .withColumn("has", words(col("text")))
        .withColumn("text_id", monotonically_increasing_id())
    )
    text_words = texts.withColumn("has_bits", _bloom_signature("has")).select(
        "text_id", "has_bits", explode("has").alias("word")
    )
    keywords = checkpoint_frame(
        get_tracked_keywords(watchlists)
        .withColumn("needs", words(col("keyword")))
        .withColumn("keyword_id", monotonically_increasing_id())
    )
    keyword_words = keywords.select("keyword_id", explode("needs").alias("word"))
    word_frequencies = keyword_words.join(text_words.groupBy("word").count(), "word")
    rarest_words = (
        top_n_per_key(word_frequencies, ["keyword_id"], ["count", "word"], 1)
        .join(keywords, "keyword_id")
        .select(
            "word", "keyword", "needs", _bloom_signature("needs").alias("needs_bits")
        )
    )
    candidates = (
        join_lookup(text_words, rarest_words, ["word"])
        .filter(col("has_bits").bitwiseAND(col("needs_bits")) == col("needs_bits"))
        .select("text_id", "keyword", "needs")
    )
    exact_count = when(col("is_exact"), col("search_count")).otherwise(0)
    return (
        texts.join(candidates.hint("merge"), "text_id")
        .filter(size(array_except("needs", "has")) == 0)
        .withColumn("is_exact", col("text") == col("keyword"))
        .select("keyword", "is_exact", inline("days"))
        .groupBy("keyword", "search_day")
        .agg(
            F.sum("search_count").alias("broad_count"),
            F.sum(exact_count).alias("exact_count"),
        )
    )


def find_untracked_spelling_variants(
    searches: DataFrame, watchlists: DataFrame
) -> DataFrame:
    """Find untracked spellings within edit distance 1 of each tracked keyword, ignoring case.

    Such pairs become equal after deleting at most one character from each side, so joining on
    deletion variants (symmetric delete) avoids an all-pairs comparison. Variants are generated
    only for spellings whose length is within one character of a tracked keyword's.
    """
    tracked = checkpoint_frame(
        get_tracked_keywords(watchlists).withColumn("wanted", lower("keyword"))
    )
    length = F.length("wanted")
    candidate_lengths = tracked.select(
        explode(sequence(length - 1, length + 1)).alias("length")
    )
    spellings = checkpoint_frame(
        scope.count_searches(scope.filter_not_null(searches, "keyword"), "keyword")
        .join(tracked, "keyword", "left_anti")
        .withColumnRenamed("keyword", "spelling")
        .withColumn("typed", lower("spelling"))
        .withColumn("length", F.length("typed"))
    )
    candidates = join_lookup(
        spellings, candidate_lengths.distinct(), ["length"], "left_semi"
    )
    return (
        join_lookup(
            candidates.withColumn("form", _explode_deletion_hashes(col("typed"))),
            tracked.withColumn("form", _explode_deletion_hashes(col("wanted"))),
            ["form"],
        )
        .withColumn("edits", levenshtein("wanted", "typed", threshold=1))
        .filter(col("edits") >= 0)
        .select("keyword", "spelling", "edits", "search_count")
        .distinct()
    )


def _bloom_signature(words_col: str) -> Column:
    """Build a 64-bit Bloom filter with three hashes per word, used to prefilter subset checks."""

    def add_word(bits: Column, word: Column) -> Column:
        for seed in range(3):
            bit = call_function(
                "shiftleft", lit(1).cast("bigint"), F.hash(word, lit(seed))
            )
            bits = bits.bitwiseOR(bit)
        return bits

    return aggregate(words_col, lit(0).cast("bigint"), add_word)


def _explode_deletion_hashes(text: Column) -> Column:
    """Explode the distinct hashes of ``text`` and its single-character deletion variants."""
    positions = sequence(lit(0), F.length(text))
    hashes = transform(
        positions, lambda position: xxhash64(remove_char_at(text, position))
    )
    return explode(array_distinct(hashes))
