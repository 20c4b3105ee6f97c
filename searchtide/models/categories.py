"""Predict a search's category from its text and country with a decision list classifier.

Each search has these features: its full text, each of its words, its country, and a constant
bias feature. Training records each feature's most common category and its reliability. Prediction
uses the category of the most reliable feature, so unseen texts fall back on their words,
and blank ones on their country.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    lower,
    struct,
    transform,
    xxhash64,
)

from searchtide.functions import dates
from searchtide.functions.text import words
from searchtide.operators import scope
from searchtide.operators.skew import join_lookup
from searchtide.session import checkpoint_frame

# Pseudocount of negative examples added to every feature to avoid overfitting to rare ones.
RELIABILITY_SMOOTHING = 1.0


def predict_categories(searches: DataFrame, cutoff: date) -> DataFrame:
    """Train on labelled searches received before ``cutoff`` and predict categories for the rest."""
    is_training = col("category").isNotNull() & (
        col("received_at") < dates.day_start(cutoff)
    )
    return apply_rules(
        searches.filter(~is_training), learn_rules(searches.filter(is_training))
    )


def learn_rules(examples: DataFrame) -> DataFrame:
    """Return the most common category and its ``reliability`` for each feature (``clue``)."""
    counts = scope.count_searches(examples, "keyword", "geo", "category")
    feature_counts = scope.sum_counts(
        counts.withColumn("clue", _explode_feature_hashes()), "clue", "category"
    )
    return feature_counts.groupBy("clue").agg(
        F.max(struct("search_count", "category"))["category"].alias(
            "predicted_category"
        ),
        (F.max("search_count") / (F.sum("search_count") + RELIABILITY_SMOOTHING)).alias(
            "reliability"
        ),
    )


def apply_rules(searches: DataFrame, rules: DataFrame) -> DataFrame:
    """Return a ``predicted_category`` per search, classifying each text and country pair once."""
    join_key = struct("keyword", "geo").alias("case")
    features = (
        searches.select("keyword", "geo")
        .distinct()
        .select(join_key, _explode_feature_hashes().alias("clue"))
    )
    best_category = F.max(struct("reliability", "predicted_category"))[
        "predicted_category"
    ]
    category_lookup = (
        join_lookup(checkpoint_frame(features), rules, ["clue"])
        .groupBy("case")
        .agg(best_category.alias("predicted_category"))
    )
    keyed_searches = searches.select("search_id", "category", join_key)
    predictions = join_lookup(keyed_searches, category_lookup, ["case"], "left")
    return scope.deduplicate_searches(predictions, "category", "predicted_category")


def _explode_feature_hashes() -> Column:
    """Return an expression that explodes a search into one row per feature hash."""
    base_features = array(
        xxhash64(lit("any")),
        xxhash64(lit("geo"), "geo"),
        xxhash64(lit("text"), lower("keyword")),
    )
    word_features = transform(
        words(coalesce("keyword", lit(""))), lambda word: xxhash64(lit("word"), word)
    )
    return explode(concat(base_features, word_features))
