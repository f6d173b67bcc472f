"""Tests for encoding and decoding, using round trips and the SentencePiece library as a reference."""

import os
import struct
from itertools import product
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from cupel.llm import pieces
from cupel.llm.piece_models import DEFAULT_MODEL, SPACE_MARK, read_piece_model
from cupel.llm.pieces import Decoder, Encoder, decode_documents, encode_documents
from cupel.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_handles_edge_case_tables,
    create_documents_df,
    collect_sorted_by_id,
    generate_prose,
)

FRAGMENTS = st.sampled_from(
    [
        " ",
        "   ",
        " " * 19,
        "\n",
        SPACE_MARK,
        *"the ing = .... a é 漢 <s> <0x41>".split(),
    ]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.text(max_size=4)).map("".join), min_size=1, max_size=5
)


@pytest.fixture(scope="module")
def model():
    return read_piece_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def coders(model):
    return Encoder(model), Decoder(model)


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_encoding_matches_sentencepiece_and_round_trips(coders, library, texts):
    encoder, decoder = coders
    token_ids = encoder.encode(pa.array(texts))
    assert token_ids.to_pylist() == library.encode(texts, num_threads=1)
    assert decoder.decode(token_ids).to_pylist() == [
        text.replace(SPACE_MARK, " ").encode() for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(coders, library, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_BYTES", 1_000)
    text = generate_prose(Random(0), 500)
    assert coders[0].encode(pa.array([text])).to_pylist() == [library.encode(text)]


def write_unigram_model(path, extra_fields=b""):
    """Write a unigram model file with random scores, no byte pieces and default settings, and return its path."""
    rng = Random(0)
    vocabulary = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product("abc", repeat=length)
    ]
    vocabulary += [SPACE_MARK, *(SPACE_MARK + token for token in vocabulary[:8]), "az"]
    content = b""
    for piece, piece_type in [("<unk>", 2), *((token, 1) for token in vocabulary)]:
        entry = bytes([0x0A, len(piece.encode())]) + piece.encode()
        entry += (
            b"\x15"
            + struct.pack("<f", -rng.randrange(1_024, 9_999) / 1_024)
            + bytes([0x18, piece_type])
        )
        content += bytes([0x0A, len(entry)]) + entry
    path.write_bytes(content + extra_fields)
    return str(path)


@pytest.mark.parametrize("normalizes", [False, True])
def test_unigram_model_selects_highest_scoring_segmentation(tmp_path, normalizes):
    normalizer = SentencePieceNormalizer(
        rule_name="nfkc", add_dummy_prefix=True, escape_whitespaces=True
    )
    path = write_unigram_model(
        tmp_path / "unigram.model", normalizer.serialized_model_proto() * normalizes
    )
    rng = Random(1)
    texts = [
        "".join(rng.choices("aabbcc  zéａ", k=rng.randint(0, 25))) for _ in range(400)
    ]
    expected = SentencePieceProcessor(model_file=path).encode(texts, num_threads=1)
    assert (
        Encoder(read_piece_model(path)).encode(pa.array(texts)).to_pylist() == expected
    )


def test_round_trip_preserves_document_text(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, generate_prose(Random(0), 120_000, "es")]
    rows = collect_sorted_by_id(
        decode_documents(
            encode_documents(create_documents_df(spark, texts), model), model
        )
    )
    assert [row.text for row in rows] == [text or "" for text in texts]
    assert [row.token_ids for row in rows] == [
        library.encode(text or "") for text in texts
    ]
    assert all(row.n_tokens == len(row.token_ids) for row in rows)


def test_verify_flags_literal_space_mark_as_round_trip_failure(spark, model):
    rows = collect_sorted_by_id(
        encode_documents(
            create_documents_df(spark, [f"a{SPACE_MARK}b", "a  b", None]),
            model,
            verify=True,
        )
    )
    assert [row.round_trip for row in rows] == [False, True, True]


def test_decode_handles_null_special_and_invalid_token_ids(spark, model, library):
    word_ids = library.encode("word")
    incomplete_utf8_id = library.piece_to_id("<0xC3>")
    sequences = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, None],
        [*word_ids, 10**6],
        [incomplete_utf8_id, *word_ids],
    ]
    decoded_df = decode_documents(
        create_local_df(spark, [(ids,) for ids in sequences], "token_ids array<int>"),
        model,
    )
    unknown_text = library.decode([*word_ids, 0])
    replacement_text = "\N{REPLACEMENT CHARACTER} word"
    assert [row.text for row in decoded_df.collect()] == [
        "",
        "",
        "word",
        unknown_text,
        unknown_text,
        replacement_text,
    ]


def test_handles_edge_case_tables(spark, model):
    assert_handles_edge_case_tables(
        spark, lambda df: encode_documents(df, model), ["token_ids", "n_tokens"]
    )
