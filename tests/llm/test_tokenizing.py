"""Tests for tokenization against the SentencePiece library and exhaustive search."""

import itertools
import os
import random
import struct

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm import queries
from hazecast.llm.piece_model import BPE, NORMAL, UNIGRAM, UNKNOWN, read_piece_model
from hazecast.llm.piece_transducer import Transducer
from hazecast.llm.tokenizing import Decoder, decode_ids, encode_texts
from tests.llm.building import (
    documents,
    prose,
    stored,
    collect_sorted_tuples,
    with_conflicting_columns,
)

FRAGMENTS = [" ", "  ", " " * 9, "a", "e", "th", "ing", "=", "-", "\n", "\r"]
FRAGMENTS += ["▁", "😀", "\U0001f9ff", "é", "1", "梦", "\0"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def model():
    return queries.load_piece_model()


@pytest.fixture(scope="module")
def transducer(model):
    return Transducer(model)


def nested(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def write_model(path, algorithm: int, seed: int, normaliser: bytes = b"") -> str:
    """Write a SentencePiece model file with a synthetic vocabulary over "a" and "b" and random scores."""
    rng = random.Random(seed)
    ngrams = [
        "".join(chars)
        for size in (2, 3, 4)
        for chars in itertools.product("ab▁", repeat=size)
    ]
    entries = [
        ("<unk>", UNKNOWN),
        *(
            (piece, NORMAL)
            for piece in [*"ab▁", *ngrams[:7], *rng.sample(ngrams[7:], 40)]
        ),
    ]
    pieces = [
        nested(
            1,
            nested(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", -rng.uniform(1, 9))
            + bytes([0x18, piece_type]),
        )
        for piece, piece_type in entries
    ]
    path.write_bytes(
        b"".join(pieces) + nested(2, bytes([0x18, algorithm])) + nested(3, normaliser)
    )
    return str(path)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
        | st.text(max_size=30),
        max_size=8,
    )
)
def test_shortest_path_encoding_matches_sentencepiece(transducer, library, texts):
    assert transducer.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_encodes_long_text_without_word_boundaries(transducer, library):
    texts = ["a" * 20_001, " " * 5_003, "=-" * 3_000, prose(1, 3_000).replace(" ", "")]
    assert transducer.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decoding_random_ids_matches_sentencepiece(model, library):
    rng = random.Random(0)
    sequences = [
        rng.choices([*range(300), 28705, 31999], k=rng.randrange(6))
        for _ in range(3000)
    ]
    assert Decoder(model).decode(pa.array(sequences)).to_pylist() == [
        library.decode(ids) for ids in sequences
    ]
    assert Decoder(model).decode(pa.array([None, [None, 272]])).to_pylist() == [
        None,
        "the",
    ]
    with pytest.raises(ValueError, match="from 0 to 31999"):
        Decoder(model).decode(pa.array([[32000]]))


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
def test_synthetic_vocabularies_with_unknown_tokens_and_collapsed_whitespace(
    tmp_path, algorithm, seed
):
    path = write_model(tmp_path / "model", algorithm, seed)
    model = read_piece_model(path)
    processor = sentencepiece.SentencePieceProcessor(path)
    rng = random.Random(seed)
    texts = ["".join(rng.choices("aaabbb  ?", k=rng.randrange(14))) for _ in range(500)]
    for actual, expected in zip(
        Transducer(model).encode(pa.array(texts)).to_pylist(),
        processor.encode(texts),
        strict=True,
    ):
        # Unigram paths with the same pieces in a different order score equally; floating-point rounding breaks the tie.
        assert (
            actual == expected
            or algorithm == UNIGRAM
            and sorted(actual) == sorted(expected)
        )


def test_rejects_model_with_character_map(tmp_path):
    with pytest.raises(ValueError, match="character map"):
        read_piece_model(write_model(tmp_path / "model", UNIGRAM, 0, nested(2, b"map")))


def test_handles_edge_case_rows_and_conflicting_columns(spark, model, library):
    rows = [
        (None, "a▁b"),
        (1, None),
        (2, ""),
        (3, " twice "),
        (3, " twice "),
        (4, prose(1, 500_000)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "IDS", "decoded", "a.b")
    result_df = decode_ids(encode_texts(docs_df, model), model)
    assert result_df.columns == ["doc_id", "text", "a.b", "ids", "decoded"]
    assert collect_sorted_tuples(result_df) == [
        (
            doc_id,
            text,
            "theirs",
            *(
                (None, None)
                if text is None
                else (library.encode(text), text.replace("▁", " "))
            ),
        )
        for doc_id, text in rows
    ]
    assert queries.tokenize_documents(docs_df.limit(0), model).isEmpty()


def test_query_encodes_and_decodes_every_document(spark, small_data, library):
    encoded = [
        (row["doc_id"], library.encode(row["text"]))
        for row in stored(small_data, "documents")
    ]
    assert collect_sorted_tuples(queries.piece_ids(spark, small_data)) == [
        (doc_id, ids, len(ids), True) for doc_id, ids in encoded
    ]
