"""Score toxicity with gradient-boosted trees over a few dense features.

The features are densities of lexicon words, their proximity to second-person pronouns, and rates
of uppercase letters, punctuation and obfuscated spellings. One lexicon is predefined; a second, of
words and stems, is learned from the labels to cover any language or jargon.

Both the learned lexicon and the trees are cross-fitted: training features use out-of-fold
lexicons, and calibration uses out-of-fold predictions. Scoring is one pass without a shuffle.
"""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, make_valid_utf8, pmod, xxhash64

from searchtide.llm.batches import with_kernel_columns, map_blocks
from searchtide.llm.examples import collect_sample_features, sample_labelled_texts
from searchtide.llm.frames import checkpoint_and_free_shuffles
from searchtide.llm.kernels.abuse import (
    NormalizedWords,
    extract_abuse_features,
    select_toxic_terms,
    build_exact_match_terms,
)
from searchtide.llm.kernels.arrays import (
    find_sorted_indices,
    to_list_array,
    counts_to_row_indices,
)
from searchtide.llm.kernels.boosting import (
    Calibration,
    BoostedTrees,
    fit_boosted_trees,
    fit_isotonic,
)

MAX_EXAMPLES = 20_000
MAX_CANDIDATE_TERMS = 8_192
FOLDS = 5
TREES = 40
DEPTH = 3

# Common insults in English, German, French and Spanish.
INSULTS = frozenset("""
    asshole bastard bitch clown disgusting dumb fool idiot idiots imbecile jerk loser losers moron
    morons pathetic scum stupid trash worthless
    abschaum arschloch dummkopf trottel versager vollidiot
    abruti connard crétin débile imbécile salaud
    cabrón estúpido gilipollas idiota imbécil pendejo
    """.split())


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: two lexicons of sorted terms, the boosted trees and their calibration."""

    listed: np.ndarray
    learned: np.ndarray
    forest: BoostedTrees
    calibration: Calibration

    def scores(self, column: pa.Array) -> np.ndarray:
        features = _build_feature_matrix(column, self.listed, self.learned)
        return self.calibration(self.forest.margins(features))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: Column | str = "toxic",
    insults: Collection[str] = INSULTS,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a toxicity model to the binary label (0 or 1) of each ``doc_id`` in ``labels``.

    Trains on up to ``max_examples`` untruncated texts from :func:`sample_labelled_texts`. If the
    sample is empty, every text scores 0; if it has only one class, every text scores that label.
    """
    sample = checkpoint_and_free_shuffles(
        sample_labelled_texts(documents, labels, label_col, max_examples).select(
            "text",
            col("label").cast("boolean").cast("int").alias("label"),
            pmod(xxhash64("text"), FOLDS).alias("fold"),
        )
    )
    listed_terms = build_exact_match_terms(insults)
    *out_of_fold_terms, learned_terms = _learn_fold_lexicons(sample, listed_terms)

    def extract_features(column: pa.Array, fold_column: pa.Array) -> list:
        folds = fold_column.to_numpy()
        fold_features = [
            _build_feature_matrix(
                column.filter(folds == fold), listed_terms, out_of_fold_terms[fold]
            )
            for fold in np.unique(folds)
        ]
        features = np.concatenate(fold_features)[
            np.argsort(np.argsort(folds, kind="stable"))
        ]
        return [pa.FixedSizeListArray.from_arrays(features.ravel(), features.shape[1])]

    examples = collect_sample_features(
        sample, extract_features, "features array<double>", "fold"
    )
    targets = examples["label"].to_numpy()
    folds = examples["fold"].to_numpy()
    num_features = _build_feature_matrix(
        pa.array([""]), listed_terms, learned_terms
    ).shape[1]
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    margins = np.zeros(len(features))
    for is_held_out in (folds == fold for fold in range(FOLDS)):
        trees = fit_boosted_trees(
            features[~is_held_out], targets[~is_held_out], TREES, DEPTH
        )
        margins[is_held_out] = trees.margins(features[is_held_out])
    trees = fit_boosted_trees(features, targets, TREES, DEPTH)
    return ToxicityModel(
        listed_terms, learned_terms, trees, fit_isotonic(margins, targets)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the toxicity probability, and ``predicted``, which is 1 if ``score >= 0.5``.

    Only ``text`` is read. A null text is scored as an empty string, whose features are all 0.
    """
    text = make_valid_utf8("text")
    scored = with_kernel_columns(
        documents, lambda column: [model.scores(column)], "score double", text
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _build_feature_matrix(
    column: pa.Array, listed_terms: np.ndarray, learned_terms: np.ndarray
) -> np.ndarray:
    return np.stack(
        list(extract_abuse_features(column, listed_terms, learned_terms).values()),
        axis=1,
    )


def _learn_fold_lexicons(
    sample: DataFrame, listed_terms: np.ndarray
) -> list[np.ndarray]:
    """Return an out-of-fold lexicon for each fold, followed by one learned from all folds."""
    candidates = _select_candidate_terms(sample)

    def match_terms(column: pa.Array) -> list:
        normalized = NormalizedWords(column)
        terms, row_indices, term_indices = normalized.terms_by_text()
        positions = find_sorted_indices(candidates, terms)[term_indices]
        has_listed_term = np.isin(
            np.arange(len(column)),
            normalized.words.owners[normalized.matches(listed_terms)],
        )
        return [
            to_list_array(
                positions[positions >= 0], row_indices[positions >= 0], len(column)
            ),
            has_listed_term,
        ]

    examples = collect_sample_features(
        sample, match_terms, "terms array<int>, is_listed boolean"
    )
    terms = examples["terms"].combine_chunks()
    targets = examples["label"].to_numpy()
    row_term_pairs = (
        counts_to_row_indices(terms.value_lengths().to_numpy()),
        terms.flatten().to_numpy(),
    )
    has_no_listed_term = ~examples["is_listed"].to_numpy()
    folds = examples["fold"].to_numpy()
    return [
        candidates[
            select_toxic_terms(
                *row_term_pairs, targets, has_no_listed_term & (folds != fold)
            )
        ]
        for fold in range(FOLDS + 1)
    ]


def _select_candidate_terms(sample: DataFrame) -> np.ndarray:
    """Return the top terms by toxic minus non-toxic example count, sorted by term."""

    def count_terms(column: pa.Array, targets: pa.Array) -> list:
        terms, row_indices, term_indices = NormalizedWords(column).terms_by_text()
        toxic_counts = np.bincount(term_indices, targets.to_numpy()[row_indices])
        return [terms, toxic_counts, np.bincount(term_indices) - toxic_counts]

    schema = "term bigint, toxic int, clean int"
    top_terms = (
        map_blocks(sample.select("text", "label"), count_terms, schema)
        .groupBy("term")
        .agg((F.sum("toxic") - F.sum("clean")).alias("lead"))
        .filter(col("lead") > 1)
        .orderBy(desc("lead"), "term")
        .limit(MAX_CANDIDATE_TERMS)
    )
    return np.sort(np.array([row.term for row in top_terms.collect()], dtype="int64"))
