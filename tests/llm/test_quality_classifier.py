"""Tests for ordinal regression against known model parameters and held-out labels."""

import numpy as np
import pytest

from searchtide.llm.examples import sample_labelled_texts
from searchtide.llm.kernels.ordinal import CsrMatrix, fit_cumulative_link
from searchtide.llm.quality_classifier import fit_quality_model, grade_documents
from searchtide.llm.queries import quality_grades
from searchtide.llm.tables import read_corpus_table
from tests.llm.support import collect_by_id, documents, labels, generate_text
from tests.support import collect_row_multiset


def test_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = [1.5, -0.5]
    thresholds = [-1, 0.5, 2]
    values = rng.normal(size=(20_000, 2))
    levels = np.searchsorted(
        thresholds, values @ weights + rng.logistic(size=len(values))
    )
    features = CsrMatrix(
        np.arange(0, values.size + 1, 2), np.arange(values.size) % 2, values.ravel()
    )
    fitted_params = np.concatenate(fit_cumulative_link(features, levels, ridge=0.1))
    assert fitted_params == pytest.approx(weights + thresholds, abs=0.06)


def test_grades_unseen_texts_and_applies_min_grade(spark):
    def make_text(seed):
        return f"{generate_text(seed, 40)} {'insight ' * 3 * (seed % 4)}{'CLICK!! ' * (3 - seed % 4)}"

    labels_df = labels(spark, [(doc_id, 10 * (doc_id % 4)) for doc_id in range(400)])
    model = fit_quality_model(
        documents(spark, map(make_text, range(400))), labels_df, "quality"
    )
    graded_df = grade_documents(
        documents(spark, map(make_text, range(1_000, 1_004))), model, min_grade=20
    )

    assert (np.diff(model.thresholds) > 0).all()
    assert collect_by_id(graded_df, "expected_grade") == pytest.approx(
        {0: 0, 1: 10, 2: 20, 3: 30}, abs=4
    )
    assert collect_by_id(graded_df, "kept") == {0: False, 1: False, 2: True, 3: True}


@pytest.mark.parametrize(
    "ratings, verdict",
    [([], (None, None, True)), ([(0, 0)], (0, 0, False)), ([(0, 3)], (3, 1, True))],
)
def test_prediction_is_constant_with_fewer_than_two_grades(spark, ratings, verdict):
    docs_df = documents(spark, ["some text", "", None])
    graded_df = grade_documents(
        docs_df, fit_quality_model(docs_df, labels(spark, ratings), "quality")
    )
    assert collect_row_multiset(
        graded_df, "expected_grade", "tail_probability", "kept"
    ) == {verdict: 3}


def test_sample_size_is_capped_and_excludes_unmatched_labels(spark):
    docs_df = documents(spark, [(i % 20, str(i)) for i in range(100)])
    labels_df = labels(spark, [(doc_id, 1) for doc_id in range(1_000)] * 2)
    assert sample_labelled_texts(docs_df, labels_df, "quality", 15).count() == 15


def test_rejects_low_quality_and_keeps_high_quality_held_out_documents(
    spark, sample_dir
):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    held_out_df = (
        quality_grades(spark, sample_dir).where("held_out").join(labels_df, "doc_id")
    )
    keep_rates = held_out_df.toArrow().to_pandas().groupby("quality").kept.mean()
    assert keep_rates[0] <= 0.1 and keep_rates[1] >= 0.98
