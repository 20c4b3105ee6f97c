"""Tests that encoding matches the SentencePiece library and that decoding reverses it."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from searchtide.llm.queries import encoded_documents
from searchtide.llm.tables import read_corpus_table
from searchtide.llm.tokenization import DEFAULT_MODEL, decode, encode, load_tokenizer
from tests.llm.support import EDGE_CASE_ROWS, collect_by_id, documents
from tests.support import collect_row_multiset, make_dataframe, get_physical_plan

MODEL_PATH = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "  two  spaces ",
        "wor▁ld",
        "<s><0x41></s>",
        "𝒳😀\x00\t\r\n",
        "日本語のテキスト",
    ),
    *(char * count + "x" for char in " =a" for count in range(40)),
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(MODEL_PATH))


def generate_random_piece_texts(library, count):
    """Generate texts from random vocabulary pieces, ignoring word boundaries."""
    rng = random.Random(0)
    return [
        library.decode(rng.choices(range(259, len(library)), k=8)) for _ in range(count)
    ]


def test_token_ids_match_sentencepiece_on_edge_cases(tokenizer, library):
    texts = EDGE_CASE_TEXTS + generate_random_piece_texts(library, 5_000)
    assert tokenizer.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(max_examples=100)
@given(
    st.lists(st.text(st.characters(codec="utf-8", exclude_characters="▁")), min_size=1)
)
def test_arbitrary_text_round_trips(tokenizer, library, texts):
    token_ids = tokenizer.encode(pa.array(texts))
    assert token_ids.to_pylist() == library.encode(texts)
    assert tokenizer.decode(token_ids).to_pylist() == texts


@pytest.mark.parametrize("has_bytes", [True, False])
def test_unigram_model_selects_highest_scoring_segmentation(
    library, tmp_path, has_bytes
):
    # Use the public vocabulary with synthetic scores that sum without rounding error.
    model = ModelProto.FromString(MODEL_PATH.read_bytes())
    rng = random.Random(0)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        TrainerSpec.UNIGRAM,
        has_bytes,
    )
    model.normalizer_spec.remove_extra_whitespaces = not has_bytes
    if not has_bytes:
        del model.pieces[3:259]
    for piece in model.pieces:
        piece.score = -rng.randint(1, 64) / 4
    (path := tmp_path / "unigram.model").write_bytes(model.SerializeToString())

    texts = EDGE_CASE_TEXTS + generate_random_piece_texts(library, 1_000)
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert load_tokenizer(path).encode(pa.array(texts)).to_pylist() == expected


def test_encodes_sample_corpus_without_shuffle(spark, sample_dir, library):
    texts = collect_by_id(read_corpus_table(spark, sample_dir, "documents"), "text")
    encoded_df = encoded_documents(spark, sample_dir)
    expected = zip(texts, library.encode(list(texts.values())))
    assert collect_by_id(encoded_df, "token_ids", "n_tokens", "round_trip") == {
        doc_id: (token_ids, len(token_ids), True) for doc_id, token_ids in expected
    }
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_edge_cases_round_trip_and_verify_flags_literal_space_marker(spark, tokenizer):
    documents_df = documents(spark, EDGE_CASE_ROWS)
    decoded_df = decode(encode(documents_df, tokenizer).drop("text"), tokenizer)
    assert collect_row_multiset(decoded_df, "doc_id", "text") == collect_row_multiset(
        documents_df, "doc_id", "text"
    )
    verified_df = encode(documents(spark, [None, "", "a▁b"]), tokenizer, verify=True)
    assert collect_by_id(verified_df, "n_tokens", "round_trip") == {
        0: (0, True),
        1: (0, True),
        2: (2, False),
    }


def test_decode_handles_null_special_and_invalid_token_ids(spark, tokenizer):
    rows = list(enumerate([None, [], [1, 2], [None, -1, 10**6], [3 + 0xFF]]))
    decoded_df = decode(
        make_dataframe(spark, "doc_id bigint, token_ids array<int>", rows), tokenizer
    )
    assert collect_by_id(decoded_df, "text") == {
        0: None,
        1: "",
        2: "",
        3: "⁇  ⁇  ⁇ ",
        4: "�",
    }


def test_rejects_unsupported_model_type(tmp_path):
    model = ModelProto(trainer_spec=TrainerSpec(model_type=TrainerSpec.WORD))
    (path := tmp_path / "words.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="neither a unigram nor a BPE"):
        load_tokenizer(path)
