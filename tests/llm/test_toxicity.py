"""Tests for toxicity scoring. All insults are synthetic test data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from searchtide.llm.kernels.abuse import extract_abuse_features, build_exact_match_terms
from searchtide.llm.kernels.boosting import fit_boosted_trees, fit_isotonic
from searchtide.llm.queries import toxicity_scores
from searchtide.llm.tables import read_corpus_table
from searchtide.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import collect_by_id, documents, labels, generate_text
from tests.support import collect_row_multiset


def test_features_detect_obfuscation_and_respect_document_boundaries():
    texts = ["YOU are an 1d10t!", "“idiot” a b c d e f you", "idiot", "", None]
    features = extract_abuse_features(
        pa.array(texts),
        build_exact_match_terms(["idiot"]),
        build_exact_match_terms(["f"]),
    )
    assert list(features["listed_density"]) == [1 / 4, 1 / 8, 1, 0, 0]
    assert list(features["learned_hits"]) == [0, 1, 0, 0, 0]
    assert list(features["hits_near_second_person"]) == [1, 1, 0, 0, 0]
    assert list(features["disguised_hits"]) == [1, 0, 0, 0, 0]
    assert (features["capital_rate"][0], features["outburst_rate"][0]) == (
        3 / 17,
        1 / 17,
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(0, 10, (3_000, 3)).astype(float)
    targets = (features[:, 0] > 2) != (features[:, 1] > 6)
    model = fit_boosted_trees(
        features[:2_000], targets[:2_000].astype(int), trees=30, depth=2
    )
    assert np.array_equal(model.margins(features[2_000:]) > 0, targets[2_000:])


def test_isotonic_calibration_pools_adjacent_violators():
    calibration = fit_isotonic(
        np.array([0.0, 1, 2, 3, 3, 4]), np.array([0, 1, 0, 1, 0, 1])
    )
    assert calibration(np.array([-9, 0, 2.25, 4, 9])) == pytest.approx(
        [0, 0, 0.5, 1, 1]
    )


def test_learns_unlisted_insults_and_their_variants(spark):
    def make_text(doc_id):
        return f"{generate_text(doc_id, 30)} {f'zorgl{generate_text(-doc_id, 1)}' * (doc_id % 5 == 0)}"

    labels_df = labels(
        spark, [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(300)]
    )
    model = fit_toxicity_model(
        documents(spark, map(make_text, range(300))), labels_df, insults=[]
    )

    eval_texts = [
        make_text(1_000),
        make_text(1_001),
        f"{generate_text(0, 20_000)} Z0RGLED",
        "",
        None,
    ]
    scored_df = score_toxicity(documents(spark, eval_texts), model)
    assert collect_by_id(scored_df, "predicted") == {0: 1, 1: 0, 2: 1, 3: 0, 4: 0}


@pytest.mark.parametrize(
    "marks, score", [([], 0), ([(0, 1, 0)], 0), ([(0, 1, 1), (0, 1, 0)], 1)]
)
def test_score_is_constant_when_training_data_lacks_a_class(spark, marks, score):
    documents_df = documents(spark, ["you idiot", "hello"])
    model = fit_toxicity_model(documents_df, labels(spark, marks))
    assert collect_row_multiset(score_toxicity(documents_df, model), "score") == {
        (score,): 2
    }


def test_classifies_held_out_documents_accurately(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    scored_pdf = (
        toxicity_scores(spark, data_dir).join(labels_df, "doc_id").toArrow().to_pandas()
    )
    assert list(scored_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scored_pdf.doc_id
    ]
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() >= 0.85
    assert held_out_pdf.predicted[held_out_pdf.toxic == 0].mean() <= 0.01
    assert held_out_pdf.score.mean() == pytest.approx(
        held_out_pdf.toxic.mean(), abs=0.02
    )
