"""SentencePiece encoding and decoding for DataFrames. The compiled model is broadcast, and no shuffle is needed."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hazecast.llm.batches import share, with_computed_columns
from hazecast.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_SYMBOL,
    UNKNOWN,
    PieceModel,
)
from hazecast.llm.piece_transducer import Transducer
from hazecast.llm.words import lengths_to_offsets

MAX_PIECES = 1 << 20
# The text that SentencePiece outputs for the unknown piece.
UNKNOWN_SURFACE = " ⁇ "

_IDS_SCHEMA = pa.schema({"ids": pa.list_(pa.int32())})
# Bytes of text encoded per batch. The lattice takes about 50 times as much memory.
_LATTICE_BYTES = 2 << 20


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add an `ids` column with the piece ids of each untruncated `text`, matching the SentencePiece library.

    A null text gives null and an empty text gives an empty list. Rows are encoded independently, so null document ids,
    duplicate rows and empty tables need no special handling. Unigram ties prefer the path with the longer last piece;
    BPE ties prefer the leftmost merge. Other columns pass through, but an existing `ids` column is replaced.
    """
    transducer_bc = share(docs.sparkSession, Transducer(_validate_model(model)))
    return with_computed_columns(
        docs,
        "text",
        _IDS_SCHEMA,
        lambda texts: [transducer_bc.value.encode(texts)],
        _LATTICE_BYTES,
    )


def decode_ids(
    docs: DataFrame, model: PieceModel, output_col: str = "decoded"
) -> DataFrame:
    """Decode `ids` into the text column `output_col`, replacing any existing column of that name.

    A null list gives null, and null elements and control pieces are skipped. Each invalid UTF-8 byte becomes U+FFFD.
    An out-of-range id raises an error. A literal U+2581 decodes to a space, as in SentencePiece.
    """
    decoder_bc = share(docs.sparkSession, Decoder(_validate_model(model)))
    schema = pa.schema({output_col: pa.string()})
    return with_computed_columns(
        docs, "ids", schema, lambda ids: [decoder_bc.value.decode(ids)], size=1 << 20
    )


def encode_and_verify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode like `encode_texts` and verify the result in the same pass.

    Replaces `text` with `round_trip`, which indicates whether the ids decode back to the original text.
    """
    codec_bc = share(
        docs.sparkSession, (Transducer(_validate_model(model)), Decoder(model))
    )

    def encode_and_verify_batch(texts: pa.Array) -> list[pa.Array]:
        transducer, decoder = codec_bc.value
        ids = transducer.encode(texts)
        return [ids, pc.equal(decoder.decode(ids), texts).fill_null(True)]

    schema = _IDS_SCHEMA.append(pa.field("round_trip", pa.bool_()))
    return with_computed_columns(
        docs, "text", schema, encode_and_verify_batch, _LATTICE_BYTES, drop=["text"]
    )


class Decoder:
    """SentencePiece decoder. Maps piece ids back to text and strips the prefix added by the normaliser."""

    def __init__(self, model: PieceModel):
        def piece_to_bytes(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([int(piece[1:-1], 16)])
            return (
                {CONTROL: "", UNKNOWN: UNKNOWN_SURFACE}
                .get(kind, piece.replace(SPACE_SYMBOL, " "))
                .encode()
            )

        entries = list(zip(model.pieces, model.kinds))
        strip_prefix = model.add_dummy_prefix or model.remove_extra_spaces
        self._surfaces = pa.array(
            [piece_to_bytes(*entry) for entry in entries], pa.binary()
        )
        self._prefixed = np.array(
            [
                strip_prefix and kind == NORMAL and piece[0] == SPACE_SYMBOL
                for piece, kind in entries
            ]
        )
        self._visible = np.array(model.kinds) != CONTROL

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        flat_ids = id_lists.flatten()
        ids = flat_ids.fill_null(0).to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._surfaces):
            raise ValueError(f"Piece ids must be from 0 to {len(self._surfaces) - 1}")
        is_visible = self._visible[ids] & flat_ids.is_valid().to_numpy(
            zero_copy_only=False
        )
        ids, positions = ids[is_visible], lengths_to_offsets(is_visible)
        text_offsets = positions[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        # Bytes on different sides of a control piece never form one character.
        run_offsets = np.union1d(text_offsets, positions[:-1][~is_visible])
        runs = pc.binary_join(
            pa.ListArray.from_arrays(run_offsets, self._surfaces.take(ids)), b""
        ).to_pylist()
        run_indices = np.searchsorted(run_offsets, text_offsets).tolist()
        texts = [
            (
                "".join(map(_decode_utf8, runs[start:end]))[
                    int(self._prefixed[ids[offset]]) :
                ]
                if start < end
                else ""
            )
            for offset, start, end in zip(text_offsets, run_indices, run_indices[1:])
        ]
        return pa.array(texts, pa.string(), mask=id_lists.is_null())


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD)
        )


def _validate_model(model: PieceModel) -> PieceModel:
    if len(model.pieces) > MAX_PIECES:
        raise ValueError(
            f"A model of over {MAX_PIECES} pieces is too large to broadcast"
        )
    return model
