"""Read the vocabulary and settings from a SentencePiece model file."""

import os
import struct
from collections import defaultdict
from pathlib import Path
from typing import NamedTuple

DEFAULT_MODEL = "piece_bpe_32k.model"

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


class PieceModel(NamedTuple):
    """A vocabulary indexed by token ID, with plain spaces in its pieces, and its text normalization settings.

    ``normalizer`` holds the serialized model if it includes a character normalization map, and is empty otherwise.
    """

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    merges_pairs: bool
    adds_space: bool
    collapses_spaces: bool
    unknown_surface: str
    normalizer: bytes


def read_piece_model(path: str | None = None) -> PieceModel:
    """Load a unigram or BPE model from the local file ``path``, defaulting to ``DEFAULT_MODEL`` in $TOKENIZER_DIR."""
    model_bytes = Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    model = _fields(model_bytes)
    entries = [_parse_singular_fields(entry) for entry in model[1]]
    trainer_spec, normalizer_spec = (
        _parse_singular_fields(b"".join(model[field_number])) for field_number in (2, 3)
    )
    model_kind = trainer_spec.get(3, _UNIGRAM)
    kinds = [entry.get(3, NORMAL) for entry in entries]
    uses_space_prefix = normalizer_spec.get(5, 1) and not trainer_spec.get(24)
    if (
        model_kind not in (_UNIGRAM, _BPE)
        or {USER_DEFINED, UNUSED} & set(kinds)
        or not uses_space_prefix
    ):
        raise ValueError(
            "the model must be unigram or BPE, with leading spaces and no user-defined or unused pieces"
        )
    return PieceModel(
        pieces=[entry[1].decode().replace(SPACE_MARK, " ") for entry in entries],
        scores=[struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries],
        kinds=kinds,
        merges_pairs=model_kind == _BPE,
        adds_space=bool(normalizer_spec.get(3, 1)),
        collapses_spaces=bool(normalizer_spec.get(4, 1)),
        unknown_surface=trainer_spec.get(
            44, " \N{DOUBLE QUESTION MARK} ".encode()
        ).decode(),
        normalizer=model_bytes if normalizer_spec.get(2) else b"",
    )


def _parse_singular_fields(message: bytes) -> dict:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of integer or bytes values, keyed by field number."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        fields[tag >> 3].append(value)
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
        if message[offset - 1] < 0x80:
            return value, offset
