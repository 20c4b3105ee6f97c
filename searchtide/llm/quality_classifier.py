"""Document quality classifier using ordinal regression on hashed text features.

The model is trained on graded ratings. All grades share one weight vector, and ordered thresholds
map the resulting score to grades. Each document gets an expected grade for ranking and a
probability of meeting a given grade for filtering. Scoring uses a fixed-size model and runs in a
single pass with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from searchtide.llm.batches import with_kernel_columns
from searchtide.llm.examples import collect_sample_features, sample_labelled_texts
from searchtide.llm.kernels.arrays import is_run_start, mix64, sigmoid, count_row_values
from searchtide.llm.kernels.ordinal import CsrMatrix, fit_cumulative_link
from searchtide.llm.kernels.texts import NOT_SPACE, PackedTexts, Words, hash_ngrams

FEATURE_BITS = 18
MAX_EXAMPLES = 10_000
RIDGE = 0.1

# A word is marked as repeated if it starts an n-gram of this size that recurs in the same text.
REPEAT_WORDS = 3


def _char_shape(value: int) -> int:
    character = chr(value)
    if value >= 0x80 or character.islower():
        return ord("a")
    return ord(
        "A" if character.isupper() else "0" if character.isdigit() else character
    )


_CHAR_SHAPES = np.array([_char_shape(value) for value in range(256)])


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model: observed ``grades`` (ascending), ``thresholds`` between them, and weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per grade."""
        scores = extract_text_features(column).times(self.weights)
        return np.diff(sigmoid(self.thresholds - scores[:, None]), prepend=0, append=1)


def extract_text_features(column: pa.Array) -> CsrMatrix:
    """Extract hashed word and word-shape features, weighted by square-root relative frequency.

    A shape encodes a word's first and last character classes, its length and whether it repeats,
    which generalizes to unseen words. An additional feature marks the end of the text.
    """
    texts = PackedTexts(column)
    words = Words(texts.data, texts.marked(NOT_SPACE), texts.offsets)
    word_hashes = words.hashes()
    ngram_keys = hash_ngrams(words, word_hashes, REPEAT_WORDS)[0] + words.owners.astype(
        "uint64"
    )
    sort_order = np.argsort(ngram_keys)
    is_repeated = np.empty(len(ngram_keys), dtype=bool)
    is_group_start = is_run_start(ngram_keys[sort_order])
    is_repeated[sort_order] = ~(is_group_start & np.roll(is_group_start, -1))
    char_classes = (
        _CHAR_SHAPES[texts.data[words.starts]] << 8
        | _CHAR_SHAPES[texts.data[words.stops - 1]]
    )
    shapes = char_classes << 8 | np.minimum(words.lengths, 24) // 3 << 1 | is_repeated

    end_tokens = np.zeros(len(column), dtype="uint64")
    tokens = np.concatenate([word_hashes, mix64(shapes.astype("uint64")), end_tokens])
    row_indices = np.concatenate([words.owners, words.owners, np.arange(len(column))])
    rows, buckets, counts = count_row_values(row_indices, tokens >> (64 - FEATURE_BITS))
    values = np.sqrt(counts / (2 * words.counts + 1)[rows]).astype("float32")
    return CsrMatrix(rows.searchsorted(np.arange(len(column) + 1)), buckets, values)


def grade_from_labels() -> Column:
    """Derive a grade from ``quality`` and ``toxic``: 0 if low quality, else 1 if toxic, else 2."""
    is_toxic = col("toxic").eqNullSafe(1).cast("int")
    return when(col("quality") == 0, 0).when(col("quality") > 0, 2 - is_toxic)


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    grade: Column | str = "grade",
    max_examples: int = MAX_EXAMPLES,
    ridge: float = RIDGE,
) -> QualityModel:
    """Fit a model to the numeric ``grade`` of each ``doc_id`` in ``ratings`` (higher is better).

    Trains on up to ``max_examples`` full texts selected by :func:`sample_labelled_texts`.
    """

    def extract_feature_columns(column: pa.Array) -> list:
        offsets, *arrays = extract_text_features(column)
        return [pa.ListArray.from_arrays(offsets, array) for array in arrays]

    sample = sample_labelled_texts(documents, ratings, grade, max_examples)
    examples = collect_sample_features(
        sample, extract_feature_columns, "buckets array<int>, values array<float>"
    )
    grades, grade_indices = np.unique(examples["label"].to_numpy(), return_inverse=True)
    weights = np.zeros(1 << FEATURE_BITS)
    thresholds = np.zeros(0)
    if len(grades) > 1:
        buckets, values = (
            examples[name].combine_chunks() for name in ("buckets", "values")
        )
        features = CsrMatrix(
            *map(np.asarray, (buckets.offsets, buckets.values, values.values))
        )
        fitted_weights, thresholds = fit_cumulative_link(features, grade_indices, ridge)
        weights[: len(fitted_weights)] = fitted_weights
    return QualityModel(grades.astype("float64"), thresholds, weights)


def grade_documents(
    documents: DataFrame,
    model: QualityModel,
    min_grade: float = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Score documents, adding ``expected_grade``, ``tail_probability`` and ``kept`` columns.

    ``tail_probability`` is P(grade >= ``min_grade``), and ``kept`` is true when it is at least
    ``min_probability``. Null text is scored as empty. If the model was fitted without any ratings,
    both scores are null and all documents are kept.
    """

    def score_batch(column: pa.Array) -> list:
        if not len(model.grades):
            return [pa.nulls(len(column), pa.float64())] * 2
        probabilities = model.probabilities(column)
        tail_probabilities = probabilities[:, model.grades >= min_grade].sum(axis=1)
        return [
            (probabilities * model.grades).sum(axis=1),
            tail_probabilities.clip(0, 1),
        ]

    scored_docs = with_kernel_columns(
        documents, score_batch, "expected_grade double, tail_probability double", "text"
    )
    meets_threshold = col("tail_probability") >= min_probability
    return scored_docs.withColumn("kept", coalesce(meets_threshold, lit(True)))
