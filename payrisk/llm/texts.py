"""Vectorised byte and token operations on a task's text batches, avoiding Python object overhead."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from payrisk.llm.arrays import mix64, lengths_to_offsets, concat_ranges, run_offsets

CHUNK_BYTES = 1 << 20

# Per-row overhead added to the text size, so that chunks of empty texts stay bounded too.
ROW_BYTES = 128


class Tokens(NamedTuple):
    """Dictionary-encoded tokens: text ``i`` has ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token that is stable across batches."""
        return hash_tokens(self.vocabulary)[self.ids]

    def spaced(self, values: np.ndarray, padding: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-token values with ``padding`` zeros around each text, and the start offsets."""
        lengths = np.diff(self.offsets)
        starts = self.offsets[:-1] + padding * np.arange(1, len(lengths) + 1)
        padded = np.zeros(len(values) + padding * (len(lengths) + 1), values.dtype)
        padded[concat_ranges(starts, lengths)] = values
        return padded, starts


def hash_tokens(tokens: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, binary or int64 token."""
    if pa.types.is_int64(tokens.type):
        return mix64(tokens.to_numpy().view(np.uint64))
    token_bytes = tokens.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, token_bytes), np.uint64)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for nulls."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def iter_text_chunks(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield (row slice, texts) chunks of about ``chunk_bytes``, never splitting a text.

    Nulls are replaced with empty strings.
    """
    byte_offsets = lengths_to_offsets(byte_lengths(texts) + ROW_BYTES)[:-1]
    for start, end in pairwise(run_offsets(byte_offsets // chunk_bytes).tolist()):
        chunk = texts[start:end]
        chunk = chunk.combine_chunks() if isinstance(chunk, pa.ChunkedArray) else chunk
        yield slice(start, end), chunk.cast(pa.string()).fill_null("")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts``, which must have no nulls."""
    _, offsets_buffer, data_buffer = (texts := texts.cast(pa.binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def translate_bytes(texts: pa.Array, table: bytes) -> pa.Array:
    """Replace every byte of the texts with its entry in the translation ``table``."""
    data, offsets = text_bytes(texts)
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(
        data.tobytes().translate(table)
    )
    return pa.StringArray.from_buffers(len(texts), *buffers)


def words(texts: pa.Array) -> Tokens:
    """Split texts into words on ASCII whitespace (space, tab, LF, VT, FF and CR)."""
    return _encode_nonempty_tokens(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> Tokens:
    """Split texts into lines, dropping empty ones."""
    return _encode_nonempty_tokens(pc.split_pattern(texts, "\n"))


def _encode_nonempty_tokens(token_lists: pa.ListArray) -> Tokens:
    flat = token_lists.flatten()
    encoded = flat.dictionary_encode()
    is_nonempty = byte_lengths(flat) > 0
    offsets = lengths_to_offsets(is_nonempty)[token_lists.offsets.to_numpy()]
    return Tokens(encoded.dictionary, encoded.indices.to_numpy()[is_nonempty], offsets)
