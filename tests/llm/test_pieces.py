"""Test encoding and decoding against the SentencePiece library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelsync.llm.piece_model import load_piece_model
from reelsync.llm.pieces import decode, encode, with_decoded_text, with_piece_ids
from tests.llm.corpora import documents, generate_text, words
from tests.support import to_records


@pytest.fixture(scope="module")
def model(model_path):
    return load_piece_model(model_path)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text("  ▁\nthea.-=é1😀")), st.booleans(), st.booleans())
def test_encode_matches_sentencepiece(model, library, texts, add_bos, add_eos):
    expected = [
        library.encode(text, add_bos=add_bos, add_eos=add_eos) for text in texts
    ]
    assert (
        encode(model, pa.array(texts, pa.string()), add_bos, add_eos).to_pylist()
        == expected
    )


@settings(deadline=None)
@given(st.binary())
def test_encode_matches_sentencepiece_on_invalid_utf8(model, library, raw):
    assert encode(model, pa.array([raw]), False, False).to_pylist() == [
        library.encode(raw)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705)))
)
def test_decode_matches_sentencepiece(model, library, id_lists):
    decoded = decode(model, pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library.decode(ids) if ids else "" for ids in id_lists
    ]


@pytest.mark.parametrize("unit", [" ", "a", "-", "ab", "\n", "語"])
def test_tied_pairs_merge_leftmost_first_at_any_length(model, library, unit):
    texts = [unit * count + "x" for count in (*range(40), 254, 255, 256, 257, 3000)]
    assert encode(model, pa.array(texts), False, False).to_pylist() == library.encode(
        texts
    )


def test_decode_treats_null_ids_and_null_lists_as_empty(model):
    id_lists = pa.array([None, [None, 272, None]], pa.list_(pa.int32()))
    assert decode(model, id_lists).to_pylist() == ["", "the"]


def test_edge_case_rows_round_trip(spark, model, library):
    texts = [
        None,
        "",
        " a  b ",
        "twice",
        "twice",
        generate_text(1, 500_000),
        "".join(words(2, 10_000)),
    ]
    docs_df = documents(spark, [(None, "no id"), *enumerate(texts)])
    rows = to_records(with_decoded_text(with_piece_ids(docs_df, model), model))
    assert len(rows) == 8
    for row in rows:
        assert row["ids"] == library.encode(row["text"] or "", add_eos=True)
        assert (row["decoded"], row["dotted.name"]) == (row["text"] or "", "extra")


def test_empty_input_returns_no_rows(spark, model):
    assert (
        with_decoded_text(with_piece_ids(documents(spark, []), model), model).count()
        == 0
    )


def test_rejects_model_that_trims_whitespace(model_path, tmp_path):
    # Build a synthetic model by appending a second, empty normaliser, which uses the defaults.
    with open(model_path, "rb") as original:
        (tmp_path / "trimming.model").write_bytes(original.read() + b"\x1a\x00")
    with pytest.raises(ValueError, match="kept spaces"):
        load_piece_model(tmp_path / "trimming.model")
