"""Vectorised text operations on Arrow batches, for code that runs on executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# Bytes of text processed per chunk: small enough for the chunk's 64-bit hashes to fit in CPU cache.
CHUNK_BYTES = 2**18


class RaggedArray(NamedTuple):
    """Variable-length rows in a flat array: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> list[np.ndarray]:
        return [self.values[start:end] for start, end in pairwise(self.bounds.tolist())]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def sums(self, dtype: type) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        non_empty = self.lengths > 0
        sums = np.zeros(len(non_empty), dtype)
        sums[non_empty] = np.add.reduceat(
            self.values, self.bounds[:-1][non_empty], dtype=dtype
        )
        return sums


class TextUnits(NamedTuple):
    """Texts tokenised into bytes or words: each token's byte range and each text's token range."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into consecutive slices whose size exceeds ``limit`` by at most their last row."""
    slice_ids = lengths_to_offsets(sizes)[:-1] // limit
    slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*slice_starts, len(sizes)])]


def chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``CHUNK_BYTES`` of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in slice_by_size(sizes, CHUNK_BYTES):
            yield batch[row_slice]


def blocks(batches: Batches, size: int) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches into blocks of about ``size`` bytes."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= size:
            yield pa.concat_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def column_to_bytes(column: pa.Array) -> RaggedArray:
    """Convert a string or binary column to a ragged byte array. Nulls become empty rows."""
    filled = column.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_column(texts: RaggedArray) -> pa.Array:
    """Convert a ragged byte array to a binary column; the inverse of ``column_to_bytes``."""
    buffers = [
        None,
        pa.py_buffer(texts.bounds.astype(np.int32)),
        pa.py_buffer(texts.values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(texts.lengths), buffers)


def code_points(column: pa.Array, lower: bool = False) -> RaggedArray:
    """Return each text's code points, padded with a space on both sides. Nulls count as empty."""
    decoded = (
        data.decode(errors="replace")
        for data in map(bytes, column_to_bytes(column).rows())
    )
    texts = [f" {text.lower() if lower else text} " for text in decoded]
    values = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return RaggedArray(
        values, lengths_to_offsets(np.array([len(text) for text in texts]))
    )


def split_bytes(texts: RaggedArray) -> TextUnits:
    """Tokenise texts into individual bytes."""
    positions = np.arange(len(texts.values) + 1)
    return TextUnits(positions[:-1], positions[1:], texts.bounds)


def split_words(texts: RaggedArray) -> TextUnits:
    """Tokenise texts into words delimited by ASCII whitespace."""
    data = texts.values
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.diff(in_word, prepend=False, append=False)
    is_boundary[texts.bounds] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return TextUnits(starts, ends, np.searchsorted(starts, texts.bounds))


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    return values


def hash_uint64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a seeded bijective hash to unsigned 64-bit values."""
    return _mix_bits(_mix_bits(_mix_bits(values) + np.uint64(seed + 1)))


def hash_bytes(texts: RaggedArray) -> RaggedArray:
    """Cast each text's bytes to unsigned 64-bit values (an identity hash)."""
    return RaggedArray(texts.values.astype(np.uint64), texts.bounds)


def hash_words(texts: RaggedArray) -> RaggedArray:
    """Compute a 64-bit hash of each word in each text, reading eight bytes at a time."""
    words = split_words(texts)
    padded = np.concatenate([texts.values, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(texts.values) + 1, "<u8", padded, strides=(1,))
    block_counts = (words.ends - words.starts + 7) >> 3
    block_starts = np.repeat(words.starts, block_counts) + 8 * concat_ranges(
        0, block_counts
    )
    remaining = (np.repeat(words.ends, block_counts) - block_starts).view(np.uint64)
    block_values = uint64_view[block_starts] << (64 - 8 * np.minimum(remaining, 8))
    hashes = RaggedArray(
        hash_uint64(hash_uint64(block_values) + remaining),
        lengths_to_offsets(block_counts),
    ).sums(np.uint64)
    return RaggedArray(hashes, words.bounds)


def sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, in a logarithmic number of passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` 64-bit values."""
    return hash_uint64(
        sliding_reduce(values, width, lambda left, right: _mix_bits(left) + right),
        width,
    )


def ngrams(sequences: RaggedArray, width: int) -> RaggedArray:
    """Hash every n-gram of length ``width`` within each row."""
    counts = np.maximum(sequences.lengths - width + 1, 0)
    hashes = rolling_hashes(sequences.values.astype(np.uint64, copy=False), width)
    within_row = np.ones(len(sequences.values), bool)
    within_row[
        concat_ranges(sequences.bounds[:-1] + counts, sequences.lengths - counts)
    ] = False
    return RaggedArray(hashes[within_row[: len(hashes)]], lengths_to_offsets(counts))
