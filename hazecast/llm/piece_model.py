"""Reader for SentencePiece model files, which are serialized protobuf messages."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

# SentencePiece enum values for piece types and subword model types.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2
SPACE_SYMBOL = "▁"


class PieceModel(NamedTuple):
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int = UNIGRAM
    add_dummy_prefix: bool = True
    remove_extra_spaces: bool = True


def read_piece_model(path: str) -> PieceModel:
    """The model in a file. One that needs a character map, user-defined pieces or other rare options is refused."""
    with open(path, "rb") as file:
        fields = list(_parse_protobuf_fields(file.read()))
    entries = [
        dict(_parse_protobuf_fields(value))
        for field_number, value in fields
        if field_number == 1
    ]
    trainer_spec, normalizer_spec = (
        dict(_parse_protobuf_fields(dict(fields).get(field_number, b"")))
        for field_number in (2, 3)
    )
    model = PieceModel(
        pieces=[entry[1].decode() for entry in entries],
        scores=[struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries],
        kinds=[entry.get(3, NORMAL) for entry in entries],
        algorithm=trainer_spec.get(3, UNIGRAM),
        add_dummy_prefix=bool(normalizer_spec.get(3, True)),
        remove_extra_spaces=bool(normalizer_spec.get(4, True)),
    )
    unsupported = {
        "a word or character algorithm": model.algorithm not in (UNIGRAM, BPE),
        "user-defined or unused pieces": set(model.kinds)
        - {NORMAL, UNKNOWN, CONTROL, BYTE},
        "a character map": normalizer_spec.get(2),
        "unescaped or trailing space symbols": not normalizer_spec.get(5, True)
        or trainer_spec.get(24),
    }
    if violations := [name for name, is_used in unsupported.items() if is_used]:
        raise ValueError(
            f"{path} uses {' and '.join(violations)}, which the transducer doesn't compile"
        )
    return model


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]
