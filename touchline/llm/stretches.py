"""Find all duplicate fixed-width word windows without shuffling one digest per word.

A window's minimizer is its smallest shingle hash, and a segment is a run of consecutive windows
whose minimizer is at the same position. Equal windows have equal minimizers, so a segment with a
unique minimizer has no duplicate windows. If all segments sharing a minimizer are identical, they
are duplicates as a whole. Only the remaining segments are compared window by window.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.arrays import (
    TextBuffer,
    counts_to_offsets,
    concat_ranges,
    hash_shingles,
    is_run_start,
)
from touchline.llm.occurrences import (
    OCCURRENCE_DTYPE,
    DUPLICATE_DTYPE,
    find_duplicate_occurrences,
    unpack_records,
)
from touchline.llm.words import WordOffsets, NormalizedWords
from touchline.sources.scratch import MaterializeFn


def find_duplicate_windows(
    keyed_df: DataFrame, width: int, materialize_fn: MaterializeFn
) -> DataFrame:
    """Return occurrences that cover all duplicate windows, ignoring case and whitespace."""
    segments_df = find_duplicate_occurrences(
        keyed_df, partial(_mark_segments, width), materialize_fn, any_wording=True
    )
    return find_duplicate_occurrences(
        keyed_df.join(segments_df, "row_key"),
        partial(_mark_windows, width),
        materialize_fn,
    )


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _mark_segments(width: int, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Emit one occurrence per segment, keyed by its minimizer. Offsets are in words."""
    normalized = NormalizedWords(rows["text"].fill_null("").to_pylist())
    starts = normalized.starts
    ends = normalized.ends
    bounds = normalized.bounds
    counts = np.maximum(np.diff(bounds) - (width - 1), 0)
    windows = concat_ranges(bounds[:-1], counts)
    positions = concat_ranges(0, counts)

    # Longer shingles produce fewer chance matches; shorter ones produce fewer segments.
    shingle_size = max(1, width // 3)
    word_hashes = TextBuffer(pa.array([normalized.buffer], pa.large_binary())).hashes(
        starts, ends
    )
    hashes, _ = hash_shingles(word_hashes, np.array([0, len(starts)]), shingle_size)
    hashes = np.pad(hashes, (0, width))
    minimizers = _sliding_min(hashes, width - shingle_size + 1)[windows]

    # Break ties by taking the leftmost minimum, so no segment contains the same window twice.
    minimizer_evicted = hashes[windows - 1] == minimizers
    segment_starts = np.flatnonzero(
        (positions == 0) | is_run_start(minimizers) | minimizer_evicted
    )
    start_words = windows[segment_starts]
    word_counts = np.diff(segment_starts, append=len(windows)) + (width - 1)
    occurrences = np.zeros(len(segment_starts), OCCURRENCE_DTYPE)
    occurrences["key"], occurrences["wording"] = (
        minimizers[segment_starts],
        normalized.digests(start_words, start_words + word_counts)[:, 0],
    )
    occurrences["start"], occurrences["end"] = (
        positions[segment_starts],
        positions[segment_starts] + word_counts,
    )
    return occurrences, np.searchsorted(segment_starts, counts_to_offsets(counts))


def _mark_windows(width: int, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Emit one occurrence per candidate segment, or per window if its minimizer's segments differ.

    Offsets are in code points and include the whitespace after the last word.
    """
    texts = rows["text"].to_pylist()
    words = WordOffsets(texts)
    segments, bounds = unpack_records(rows["marks"], DUPLICATE_DTYPE)
    segment_lengths = segments["end"] - segments["start"]
    span_lengths = np.where(segments["varies"], width, segment_lengths)
    counts = segment_lengths - span_lengths + 1
    text_indices = np.repeat(np.arange(len(texts)), np.diff(bounds)).repeat(counts)
    start_words = words.bounds[text_indices] + concat_ranges(segments["start"], counts)
    end_words = start_words + np.repeat(span_lengths, counts)

    occurrences = np.zeros(len(start_words), OCCURRENCE_DTYPE)
    occurrences["key"], occurrences["wording"] = (
        NormalizedWords(texts).digests(start_words, end_words).T
    )
    occurrences["start"], occurrences["end"] = words.offsets(
        text_indices, start_words
    ), words.offsets(text_indices, end_words)
    return occurrences, counts_to_offsets(counts)[bounds]
