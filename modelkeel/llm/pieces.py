"""Token encoding and decoding that matches the output of the SentencePiece library.

A BPE merge can only join bytes that are adjacent in some piece. Texts are split at all other
character boundaries into *segments*, usually words, and `backtracking` tokenises each distinct
segment once. Neither encoding nor decoding needs a shuffle, and task memory is constant apart from
the longest text.
"""

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from modelkeel.errors import InvalidInputError
from modelkeel.llm.backtracking import BacktrackingTokenizer
from modelkeel.llm.batches import (
    to_binary_array,
    to_list_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    text_slices,
)
from modelkeel.llm.piece_model import PieceModel
from modelkeel.llm.piece_normalizing import normalize
from modelkeel.llm.rows import pack_row, sanitize_text, unpack_row

_SEGMENT_CACHE_SIZE = 1 << 18
_MAX_CACHED_SEGMENT_LENGTH = 32
_ID_DTYPE = np.dtype("<i4")


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    add_begin: bool = False,
    add_end: bool = False,
    as_bytes: bool = False,
    round_trip: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Encode each full text into ``token_ids``, replacing any existing column of that name.

    ``as_bytes`` packs the ids as contiguous little-endian 32-bit integers, ready for a trainer.
    ``round_trip`` also adds the output of `decode_pieces`, without a second Python worker per task.

    Null and empty texts produce only the requested BOS and EOS ids. Invalid UTF-8 bytes are read as
    the replacement character. Rows are encoded independently, so duplicate rows are preserved and
    empty input gives empty output.
    """
    bos_ids = [model.begin_id] * add_begin
    eos_ids = [model.end_id] * add_end
    if None in bos_ids + eos_ids:
        raise InvalidInputError("The model has no id to begin or end a text with.")

    output_schema = {"token_ids": "binary" if as_bytes else "array<int>"}
    if round_trip:
        output_schema["decoded"] = "string"

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(model, bos_ids, eos_ids)
        decoder = _Decoder(model)
        for texts in batches:
            for chunk in text_slices(texts):
                ids, counts = encoder.encode(texts[chunk])
                fields = [
                    (
                        to_binary_array(ids, counts)
                        if as_bytes
                        else to_list_array(ids, counts)
                    )
                ]
                if round_trip:
                    fields.append(decoder.decode(ids, lengths_to_offsets(counts)))
                yield pa.StructArray.from_arrays(fields, list(output_schema))

    encoded = F.arrow_udf(encode, ", ".join(map(" ".join, output_schema.items())))(
        sanitize_text(text_column)
    )
    return unpack_row(
        pack_row(docs, found=encoded),
        **{name: f"found.{name}" for name in output_schema},
    )


def decode_pieces(
    docs: DataFrame, model: PieceModel, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode array or packed binary ids into ``decoded``, replacing any column of that name.

    Control ids and null or empty lists decode to an empty string. Null ids, out-of-vocabulary ids
    and byte ids that do not form valid UTF-8 decode to the replacement character. Duplicate rows
    are preserved, and empty input gives empty output.
    """
    rows_df = pack_row(docs, ids=ids_column)
    is_packed = isinstance(rows_df.schema["ids"].dataType, BinaryType)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(model)
        for batch in batches:
            packed_ids = batch.fill_null(b"") if is_packed else _pack_ids(batch)
            for chunk in text_slices(packed_ids):
                data, offsets = get_bytes_and_offsets(packed_ids[chunk])
                if (offsets % _ID_DTYPE.itemsize).any():
                    raise InvalidInputError("Packed ids must take four bytes each.")
                yield decoder.decode(
                    data.view(_ID_DTYPE), offsets // _ID_DTYPE.itemsize
                )

    return unpack_row(rows_df, decoded=F.arrow_udf(decode, "string")("ids"))


class _Encoder:
    def __init__(
        self, model: PieceModel, bos_ids: list[int], eos_ids: list[int]
    ) -> None:
        self._model = model
        self._opening = bos_ids
        self._closing = eos_ids
        self._backtracker = BacktrackingTokenizer(model.scores)
        self._remembered = lru_cache(_SEGMENT_CACHE_SIZE)(self._ids_of)
        self._separates = np.ones((256, 256), bool)
        # Never split before a UTF-8 continuation byte.
        self._separates[:, 0x80:0xC0] = False
        piece_bytes = [piece.encode() for piece in model.ids]
        for pair in {
            piece[i : i + 2] for piece in piece_bytes for i in range(len(piece) - 1)
        }:
            self._separates[tuple(pair)] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count for each text."""
        segments, segment_offsets = self._segments(texts)
        dict_array = segments.dictionary_encode()
        encoded = [
            (
                self._remembered(text)
                if len(text) <= _MAX_CACHED_SEGMENT_LENGTH
                else self._ids_of(text)
            )
            for text in dict_array.dictionary.cast(pa.string()).to_numpy(
                zero_copy_only=False
            )
        ]
        data, offsets = get_bytes_and_offsets(
            pa.array(encoded, pa.binary()).take(dict_array.indices)
        )
        ids = data.view(_ID_DTYPE)
        row_offsets = offsets[segment_offsets] // _ID_DTYPE.itemsize
        if not self._model.byte_ids:
            ids, row_offsets = _collapse_repeated_id(
                ids, row_offsets, self._model.unknown_id
            )
        special_ids = self._opening + self._closing
        row_bounds = np.column_stack((row_offsets[:-1], row_offsets[1:]))
        insert_positions = np.repeat(
            row_bounds, [len(self._opening), len(self._closing)], axis=1
        )
        ids = np.insert(ids, insert_positions.ravel(), special_ids * len(texts))
        return ids, np.diff(row_offsets) + len(special_ids)

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the segments of all texts and each text's offset into that array."""
        data, offsets = get_bytes_and_offsets(normalize(texts, self._model))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separates.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, np.diff(boundaries)), np.searchsorted(
            boundaries, offsets
        )

    def _ids_of(self, segment: str) -> bytes:
        model, ids = self._model, array("i")
        for piece in self._pieces_of(segment):
            if piece in model.ids:
                ids.append(model.ids[piece])
            elif model.byte_ids:
                ids.extend(model.byte_ids[value] for value in piece.encode())
            else:
                ids.append(model.unknown_id)
        return ids.tobytes()

    def _pieces_of(self, segment: str) -> list[str]:
        tokenize = self._backtracker.cut
        if not self._model.reserved:
            return tokenize(segment)
        parts = enumerate(self._model.reserved.split(segment))
        return [
            piece
            for i, part in parts
            for piece in ([part] if i % 2 else tokenize(part))
        ]


class _Decoder:
    def __init__(self, model: PieceModel) -> None:
        self._replacement = len(model.surfaces)
        surfaces = [*model.surfaces, "�".encode()]
        leading_surfaces = list(surfaces)
        if model.adds_space or model.squeezes_spaces:
            for piece_id in model.ids.values():
                leading_surfaces[piece_id] = surfaces[piece_id].removeprefix(b" ")
        # The second half of the lookup table holds the surface forms used at the start of a text.
        self._surfaces = pa.array(surfaces + leading_surfaces, pa.binary())
        self._is_shown = np.array(
            list(map(bool, leading_surfaces if model.squeezes_spaces else surfaces))
        )
        self._is_high_byte = np.isin(np.arange(len(surfaces)), model.byte_ids[0x80:])

    def decode(self, ids: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
        """Decode the ids between each pair of consecutive ``row_offsets`` into one text."""
        ids = np.where((ids >= 0) & (ids < self._replacement), ids, self._replacement)
        ids[self._stray_bytes(ids, row_offsets)] = self._replacement
        visible_positions = np.append(np.flatnonzero(self._is_shown[ids]), len(ids))
        first_visible = visible_positions[
            np.searchsorted(visible_positions, row_offsets[:-1])
        ]
        ids[
            np.arange(len(ids)) <= np.repeat(first_visible, np.diff(row_offsets))
        ] += len(self._is_shown)
        data, offsets = get_bytes_and_offsets(self._surfaces.take(ids))
        return to_binary_array(data, np.diff(offsets[row_offsets])).cast(pa.string())

    def _stray_bytes(self, ids: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
        """Return the positions of byte ids that are not part of a valid UTF-8 sequence."""
        positions = np.flatnonzero(self._is_high_byte[ids])
        byte_values, _ = get_bytes_and_offsets(self._surfaces.take(ids[positions]))
        run_starts = np.flatnonzero(
            (np.diff(positions, prepend=-1) > 1) | np.isin(positions, row_offsets)
        )
        delimited = np.insert(byte_values, run_starts, 0)
        # This round trip replaces each invalid byte with one question mark and preserves the rest.
        sanitized = (
            delimited.tobytes()
            .decode(errors="surrogateescape")
            .encode(errors="replace")
        )
        return positions[
            np.frombuffer(sanitized, np.uint8)[delimited > 0] != byte_values
        ]


def _collapse_repeated_id(
    ids: np.ndarray, row_offsets: np.ndarray, token_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse runs of ``token_id`` within each text and return the updated ids and offsets."""
    repeat_positions = np.setdiff1d(
        np.flatnonzero((ids[:-1] == token_id) & (ids[1:] == token_id)) + 1, row_offsets
    )
    return np.delete(ids, repeat_positions), row_offsets - np.searchsorted(
        repeat_positions, row_offsets
    )


def _pack_ids(id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten().cast(pa.int64()).fill_null(-1).to_numpy()
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    return to_binary_array(
        ids.clip(-1, np.iinfo(_ID_DTYPE).max).astype(_ID_DTYPE), lengths
    )
