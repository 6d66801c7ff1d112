"""Load the vocabulary from a SentencePiece model file."""

import re
import struct
from collections import defaultdict
from io import BytesIO
from pathlib import Path
from typing import NamedTuple

from modelkeel.errors import InvalidInputError

SPACE_MARK = "▁"
"""SentencePiece's space marker. This character is also treated as a space in input text."""

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_NORMAL = 1
_UNKNOWN = 2
_CONTROL = 3
_RESERVED = 4
_UNUSED = 5
_BYTE = 6
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE, _BEGIN, _END = 44, 46, 47
_CHARACTER_MAP = 2
_ADDS_SPACE = 3
_SQUEEZES_SPACES = 4
_MARKS_SPACES = 5
_BPE_MODEL_TYPE = 2


class CharacterMap(NamedTuple):
    """Precompiled character replacement rules, such as Unicode normalisation."""

    trie: bytes
    replacements: bytes
    """Null-terminated strings; the trie maps each rule's input to its replacement's offset."""


class PieceModel(NamedTuple):
    """A BPE vocabulary. Pieces are stored with plain spaces in place of `SPACE_MARK`."""

    ids: dict[str, int]
    scores: dict[str, float]
    """Merge priorities: the adjacent pair forming the highest-scoring piece is merged first."""
    byte_ids: list[int]
    """Byte fallback id for each byte value, used for out-of-vocabulary characters."""
    unknown_id: int
    """Represents a run of out-of-vocabulary characters when byte fallback is disabled."""
    reserved: re.Pattern | None
    """Captures user-defined symbols, such as chat markers, which are never split or merged."""
    surfaces: list[bytes]
    """Decoded bytes for each id; empty for control ids."""
    begin_id: int | None
    end_id: int | None
    adds_space: bool
    """Whether a space is prepended to the text (``add_dummy_prefix``)."""
    squeezes_spaces: bool
    """Whether leading and trailing spaces are trimmed and consecutive spaces are collapsed."""
    character_map: CharacterMap | None


def read_piece_model(path: str) -> PieceModel:
    """Load a ``.model`` file, rejecting models whose behaviour cannot be reproduced exactly."""
    model = _parse_protobuf_fields(Path(path).read_bytes())
    pieces = [_parse_settings([piece]) for piece in model[_PIECES]]
    trainer = _parse_settings(model[_TRAINER])
    normalizer = _parse_settings(model[_NORMALIZER])
    ids_by_type = defaultdict(dict)
    for piece_id, piece in enumerate(pieces):
        text = piece[_TEXT].decode().replace(SPACE_MARK, " ")
        ids_by_type[piece.get(_KIND, _NORMAL)][text] = piece_id
    character_map = _parse_character_map(normalizer.get(_CHARACTER_MAP))
    collapse_spaces = bool(normalizer.get(_SQUEEZES_SPACES, 1))
    error_conditions = {
        "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "has unused pieces": ids_by_type[_UNUSED],
        "has pieces with unmarked spaces": any(
            b" " in piece[_TEXT] for piece in pieces
        ),
        "makes and squeezes runs of spaces": collapse_spaces
        and character_map
        and b"  " in character_map.replacements,
        "rewrites decoded text": _parse_settings(model[_DENORMALIZER]).get(
            _CHARACTER_MAP
        ),
        "does not mark spaces": not normalizer.get(_MARKS_SPACES, 1),
        "puts spaces after words": trainer.get(_SPACE_AS_SUFFIX),
    }
    if errors := [message for message, failed in error_conditions.items() if failed]:
        raise InvalidInputError(f"The model at {path} {' and '.join(errors)}.")

    byte_values = range(256) if trainer.get(_BYTE_FALLBACK) else ()
    byte_ids = [ids_by_type[_BYTE][f"<0x{value:02X}>"] for value in byte_values]
    ids, (unknown_id,) = (
        ids_by_type[_NORMAL] | ids_by_type[_RESERVED],
        ids_by_type[_UNKNOWN].values(),
    )
    reserved_pattern = "|".join(
        map(re.escape, sorted(ids_by_type[_RESERVED], key=len, reverse=True))
    )
    surfaces_by_id = {piece_id: text.encode() for text, piece_id in ids.items()}
    surfaces_by_id |= {
        piece_id: bytes([value]) for value, piece_id in enumerate(byte_ids)
    }
    surfaces_by_id[unknown_id] = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
    return PieceModel(
        ids=ids,
        scores={
            text: pieces[piece_id].get(_SCORE, 0.0)
            for text, piece_id in ids_by_type[_NORMAL].items()
        },
        byte_ids=byte_ids,
        unknown_id=unknown_id,
        reserved=re.compile(f"({reserved_pattern})") if reserved_pattern else None,
        surfaces=[surfaces_by_id.get(piece_id, b"") for piece_id in range(len(pieces))],
        begin_id=ids_by_type[_CONTROL].get(trainer.get(_BEGIN, b"<s>").decode()),
        end_id=ids_by_type[_CONTROL].get(trainer.get(_END, b"</s>").decode()),
        adds_space=bool(normalizer.get(_ADDS_SPACE, 1)),
        squeezes_spaces=collapse_spaces,
        character_map=character_map,
    )


def _parse_character_map(serialized: bytes | None) -> CharacterMap | None:
    if not serialized:
        return None
    trie_end = 4 + int.from_bytes(serialized[:4], "little")
    return CharacterMap(serialized[4:trie_end], serialized[trie_end:])


def _parse_settings(parts: list[bytes]) -> dict[int, int | float | bytes]:
    """Merge the parts of a protobuf message, keeping the last value of each field."""
    return {
        field_number: values[-1]
        for field_number, values in _parse_protobuf_fields(b"".join(parts)).items()
    }


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    stream = BytesIO(message)
    fields = defaultdict(list)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else byte - 0x80 + (read_varint() << 7)

    readers = {
        0: read_varint,
        2: lambda: stream.read(read_varint()),
        5: lambda: struct.unpack("<f", stream.read(4))[0],
    }
    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type not in readers:
            raise InvalidInputError("This is not a SentencePiece model file.")
        fields[field_number].append(readers[wire_type]())
    return fields
