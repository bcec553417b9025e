"""Vectorized word splitting, hashing and ragged array helpers for text batches within a task."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Sized so that the arrays derived from one slice fit in the CPU cache.
SLICE_BYTES = 1 << 19

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(predicate: Callable[[bytes], bool]) -> bytes:
    """Build a lookup table for ``TextBuffer.mask`` and ``TextBuffer.runs`` from a byte predicate."""
    return bytes(predicate(bytes([value])) for value in range(256))


WORD_BYTES = byte_class(lambda byte: not byte.isspace())


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``max_bytes`` without splitting a text. Nulls become ''."""
    texts = texts.fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    slice_starts = np.flatnonzero(np.diff(ends // max_bytes, prepend=-1))
    return (texts[start:end] for start, end in pairwise([*slice_starts, len(texts)]))


def map_texts(
    text: Column | str,
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a function to a text column in slices, so its memory use is independent of batch size."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(function, iter_text_slices(texts, max_bytes))

    # Mark the UDF nondeterministic so the optimizer does not duplicate it at each use of its result.
    return arrow_udf(apply, return_type).asNondeterministic()(text)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each (start, count) pair."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from a byte buffer and offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_bytes_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array that has no nulls."""
    values = pa.chunked_array(values).cast(pa.large_binary()).combine_chunks()
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(*hashes: np.ndarray | int) -> np.ndarray:
    """Combine hash arrays element-wise. The result depends on argument order."""
    combined = hashes[0]
    for next_hash in hashes[1:]:
        combined = combined * _HASH_MULTIPLIER + next_hash
    return splitmix64(combined)


class ByteRanges(NamedTuple):
    """Byte ranges in a ``TextBuffer``. The ranges of text i are at ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TextBuffer:
    """A contiguous UTF-8 buffer of non-null texts, each terminated by a newline."""

    def __init__(self, texts: pa.Array) -> None:
        self.buffer = b"\n".join([*texts.cast(pa.large_binary()).to_pylist(), b""])
        self.bounds = counts_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        self._eight_bytes = np.ndarray(
            len(self.buffer), "<u8", self.buffer + bytes(8), 0, (1,)
        )

    def mask(self, byte_table: bytes) -> np.ndarray:
        """Return a mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.buffer.translate(byte_table), bool)

    def runs(self, byte_table: bytes = WORD_BYTES) -> ByteRanges:
        """Find maximal runs of a ``byte_class``, which must exclude newline. Defaults to words."""
        boundaries = np.flatnonzero(np.diff(self.mask(byte_table), prepend=False))
        starts, ends = boundaries.reshape(-1, 2).T.copy()
        return ByteRanges(starts, ends, np.searchsorted(starts, self.bounds))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of the full contents of each byte range."""
        lengths = ends - starts
        hashes = splitmix64(
            self.leading_bytes(starts, lengths) + splitmix64(lengths.view(np.uint64))
        )
        long_ranges = np.flatnonzero(lengths > 8)
        block_counts = (lengths[long_ranges] - 1) // 8
        range_ids = np.repeat(long_ranges, block_counts)
        block_offsets = 8 * concat_ranges(1, block_counts)
        blocks = self.leading_bytes(
            starts[range_ids] + block_offsets, lengths[range_ids] - block_offsets
        )
        block_hashes = combine_hashes(block_offsets.view(np.uint64), blocks)
        hashes[long_ranges] += np.add.reduceat(
            block_hashes, counts_to_offsets(block_counts)[:-1]
        )
        return hashes

    def code_points_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the buffer to code point offsets."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.buffer, np.uint8) >> 6 == 2
        )
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    def leading_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes from each start offset as a little-endian uint64."""
        return self._eight_bytes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every shingle of ``width`` consecutive words. Return the hashes and per-text offsets.

    A text with fewer words produces a single shingle, and a text with no words produces none.
    """
    word_counts = np.diff(offsets)
    padded_starts = offsets[:-1] + (width - 1) * np.arange(len(word_counts))
    padded = np.zeros(
        len(word_hashes) + (width - 1) * (len(word_counts) + 1), np.uint64
    )
    padded[concat_ranges(padded_starts, word_counts)] = word_hashes
    window_hashes = combine_hashes(
        *(padded[i : len(padded) - (width - 1 - i)] for i in range(width))
    )
    shingle_counts = np.maximum(word_counts - (width - 1), np.minimum(word_counts, 1))
    return window_hashes[
        concat_ranges(padded_starts, shingle_counts)
    ], counts_to_offsets(shingle_counts)
