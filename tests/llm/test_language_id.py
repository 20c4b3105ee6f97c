"""Tests for cross-parsing (against naive substring search) and held-out language ID accuracy."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from searchtide.llm.kernels.automaton import LANE_BYTES, Lanes, SuffixAutomaton
from searchtide.llm.kernels.texts import PackedTexts
from searchtide.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from searchtide.llm.queries import language_predictions
from searchtide.llm.tables import read_corpus_table
from tests.llm.support import collect_by_id, documents, generate_text

OTHER_SYLLABLES = "schw ung ök ech art im"


def count_phrases(text, reference):
    num_phrases = start = 0
    while start < len(text):
        stop = start + 1
        while (
            stop < len(text)
            and stop % LANE_BYTES
            and text[start : stop + 1] in reference
        ):
            stop += 1
        num_phrases, start = num_phrases + 1, stop
    return num_phrases


@settings(max_examples=100)
@given(
    st.text("abc", min_size=1),
    st.lists(st.text("abcd"), min_size=1),
    st.integers(1, 99),
)
def test_suffix_automaton_finds_longest_matches(reference, units, repeats):
    texts = [unit * repeats for unit in units]
    packed = PackedTexts(pa.array(texts), separator=b"")
    lanes = Lanes(packed.data, packed.offsets)
    counts = SuffixAutomaton(reference.encode()).count_phrases(lanes)
    assert list(counts) == [count_phrases(text, reference) for text in texts]


def test_predicts_from_full_text_and_marks_texts_without_letters_undetermined(spark):
    train_rows = [
        (0, generate_text(0, 2_000), "ka"),
        (1, generate_text(1, 100, OTHER_SYLLABLES), "ök"),
        (2, "q", "q"),
    ]
    train_rows += [(3, "12345", "digits"), (4, "unlabelled", None), (5, None, "none")]
    model = fit_language_model(documents(spark, train_rows))
    mixed_text = (
        f"{generate_text(4, 5_000)} {generate_text(5, 20_000, OTHER_SYLLABLES)}"
    )
    test_texts = [
        generate_text(2, 3),
        generate_text(3, 3, OTHER_SYLLABLES).upper(),
        mixed_text,
        "12 € 🌊",
        "",
        None,
    ]

    predictions = collect_by_id(
        identify_languages(documents(spark, test_texts), model), "lang_pred", "score"
    )

    assert model.languages == ["ka", "q", "ök"]
    assert [predictions[doc_id][0] for doc_id in range(3)] == ["ka", "ök", "ök"]
    assert all(0.9 < predictions[doc_id][1] <= 1 for doc_id in range(3))
    assert [predictions[doc_id] for doc_id in range(3, 6)] == [("und", 0)] * 3


def test_handles_ties_and_empty_model(spark):
    docs_df = documents(spark, ["text"])
    for references, expected in [
        ({"b": "text", "a": "text"}, ("a", 0.5)),
        ({}, ("und", 0)),
    ]:
        predictions = identify_languages(docs_df, LanguageModel(references))
        assert collect_by_id(predictions, "lang_pred", "score") == {0: expected}


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="3 languages"):
        fit_language_model(
            documents(spark, [(0, "text", lang) for lang in "abc"]), max_languages=2
        )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "documents").select(
        "doc_id", "lang"
    )
    held_out_df = (
        language_predictions(spark, sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    pdf = held_out_df.toArrow().to_pandas()
    assert len(pdf) > 200 and (pdf.lang == pdf.lang_pred).mean() >= 0.98
