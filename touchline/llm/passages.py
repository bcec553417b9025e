"""Deduplicate passages within and across documents.

Texts are split into units, and each unit is normalized and hashed. Only the first occurrence of
each digest is kept, ordered by document and then by offset.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.llm.arrays import counts_to_offsets
from touchline.llm.occurrences import (
    OCCURRENCE_DTYPE,
    DUPLICATE_DTYPE,
    find_duplicate_occurrences,
    split_batches,
)
from touchline.llm.rows import row_key
from touchline.llm.stretches import find_duplicate_windows
from touchline.llm.words import WordOffsets, NormalizedWords
from touchline.sources.scratch import materialize, workspace

# Number of newlines between two words that ends a unit. A newline also ends a sentence, so sentences
# subdivide lines; this catches passages pasted into the middle of a line.
UNIT_ENDS = {"paragraph": 2, "line": 1, "sentence": 1}
# ASCII terminators end a sentence only before whitespace; full-width terminators always do.
_SENTENCE_TERMINATORS = ".!?"
_FULLWIDTH_TERMINATORS = "。！？"

_RESULT_SCHEMA = (
    "doc_id bigint, removed_chars bigint, removed_words bigint, "
    "removed array<struct<start: int, end: int, first_doc_id: bigint>>, text string"
)


def remove_repeats(
    documents: DataFrame,
    unit: str = "line",
    min_words: int = 1,
    passage_words: int | None = None,
) -> DataFrame:
    """Return each document's doc_id, removed_chars, removed_words, ``removed`` and deduplicated text.

    Units are compared ignoring case and whitespace differences. Duplicate lines or paragraphs are
    removed regardless of length; the "sentence" unit checks both as well. If ``passage_words`` is
    set, any previously seen window of that many words is also removed, regardless of sentence
    boundaries. Other duplicate sentences are removed only if their run of adjacent duplicates has
    at least ``min_words`` words, which preserves short phrases that recur by chance within a line.

    ``removed`` lists each run's offsets in the original text (in code points, end exclusive) and
    the first document containing its longest unit. Rows with the same id and text are treated as
    one document and all get the same result.
    """
    if unit not in UNIT_ENDS:
        raise ValueError(f"unit must be one of {sorted(UNIT_ENDS)}")
    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be at least 1")
    keyed_df = documents.select(row_key(), "text")
    with workspace(documents.sparkSession) as save:
        occurrences_df = find_duplicate_occurrences(
            keyed_df, partial(_extract_units, unit), save
        )
        if passage_words:
            occurrences_df = occurrences_df.union(
                find_duplicate_windows(keyed_df, passage_words, save)
            )
        duplicates_df = materialize(
            occurrences_df.groupBy("row_key").agg(collect_list("marks").alias("marks"))
        )

    schema = StructType.fromDDL(_RESULT_SCHEMA)
    joined_df = keyed_df.join(duplicates_df, "row_key", "left").select(
        "row_key.doc_id", "text", "marks"
    )
    return joined_df.mapInArrow(
        partial(_rewrite_batches, to_arrow_schema(schema), min_words), schema
    )


def _extract_units(unit: str, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Extract each text's units that contain a word, including their trailing whitespace.

    Sentences can recur by chance, so they are flagged ``guarded`` and only removed as part of a
    sufficiently long run.
    """
    texts = rows["text"].fill_null("").to_pylist()
    unit_types, terminators = (
        (list(UNIT_ENDS), _FULLWIDTH_TERMINATORS)
        if unit == "sentence"
        else ([unit], "")
    )
    words = WordOffsets(texts, terminators)
    normalized = NormalizedWords(texts, terminators)
    newline_counts = _count_preceding_newlines(words)
    num_words = len(words.starts)
    occurrence_chunks, doc_index_chunks = [], []
    for unit_type in unit_types:
        is_sentence = unit_type == "sentence"
        has_break = newline_counts >= UNIT_ENDS[unit_type]
        is_boundary = has_break.copy()
        if is_sentence:
            last_codes = words.codes[words.ends - 1]
            is_boundary[1:] |= np.isin(
                last_codes,
                list(map(ord, _SENTENCE_TERMINATORS + terminators)),
                kind="sort",
            )
        is_boundary[words.bounds] = True
        starts = np.flatnonzero(is_boundary[:num_words])
        ends = np.flatnonzero(is_boundary[1:]) + 1
        doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
        is_text_start = (starts == words.bounds[doc_indices]) & ~has_break[starts]
        occurrences = np.zeros(len(starts), OCCURRENCE_DTYPE)
        # Use a separate seed so that a line never matches a sentence inside another line.
        occurrences["key"], occurrences["wording"] = normalized.digests(
            starts, ends, int(is_sentence)
        ).T
        occurrences["start"] = np.where(
            is_text_start, 0, words.offsets(doc_indices, starts)
        )
        occurrences["end"], occurrences["guarded"] = (
            words.offsets(doc_indices, ends),
            is_sentence,
        )
        occurrence_chunks.append(occurrences)
        doc_index_chunks.append(doc_indices)
    doc_indices = np.concatenate(doc_index_chunks)
    order = np.argsort(doc_indices, kind="stable")
    return np.concatenate(occurrence_chunks).take(order), counts_to_offsets(
        np.bincount(doc_indices, minlength=len(texts))
    )


def _count_preceding_newlines(words: WordOffsets) -> np.ndarray:
    """Count newlines in the whitespace before each word within its text, plus an end sentinel."""
    newline_positions = np.flatnonzero(words.codes == ord("\n"))
    next_word_indices = np.searchsorted(words.starts, newline_positions)
    same_text = (
        next_word_indices
        < words.bounds[np.searchsorted(words.text_starts, newline_positions, "right")]
    )
    return np.bincount(next_word_indices[same_text], minlength=len(words.starts) + 1)


def _rewrite_batches(
    schema: pa.Schema, min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        rewritten = [_remove_spans(min_words, **row) for row in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(rewritten, schema)


def _merge_overlapping_spans(spans: np.ndarray) -> list[tuple[int, int, slice]]:
    """Merge adjacent or overlapping spans, already sorted by start, into (start, end, member slice)."""
    if not len(spans):
        return []
    starts = spans["start"]
    max_ends = np.maximum.accumulate(spans["end"])
    group_offsets = [
        0,
        *((starts[1:] > max_ends[:-1]).nonzero()[0] + 1).tolist(),
        len(spans),
    ]
    return [
        (starts.item(a), max_ends.item(b - 1), slice(a, b))
        for a, b in pairwise(group_offsets)
    ]


def _filter_removable_spans(min_words: int, text: str, spans: np.ndarray) -> np.ndarray:
    """Return spans that are not ``guarded`` or whose run reaches ``min_words``, sorted by start."""
    spans = spans.take(np.lexsort([spans["doc_id"], spans["no_id"], spans["start"]]))
    is_removable = ~spans["guarded"]
    for start, end, members in _merge_overlapping_spans(spans):
        if len(text[start:end].split(None, min_words)) >= min_words:
            is_removable[members] = True
    return spans.compress(is_removable)


def _remove_spans(
    min_words: int, doc_id: int | None, text: str | None, marks: list | None
) -> dict:
    text = text or ""
    duplicates = np.frombuffer(b"".join(marks or ()), DUPLICATE_DTYPE)
    spans = duplicates.compress(duplicates["later"])
    if len(spans):
        spans = _filter_removable_spans(min_words, text, spans)

    lengths = spans["end"] - spans["start"]
    removed_spans = []
    retained_segments = []
    removed_words = 0
    position = 0
    for start, end, members in _merge_overlapping_spans(spans):
        longest = spans[members.start + lengths[members].argmax()]
        first_doc_id = None if longest["no_id"] else int(longest["doc_id"])
        removed_spans.append({"start": start, "end": end, "first_doc_id": first_doc_id})
        retained_segments.append(text[position:start])
        removed_words = removed_words + len(text[start:end].split())
        position = end
    deduplicated_text = "".join([*retained_segments, text[position:]])
    return {
        "doc_id": doc_id,
        "removed_chars": len(text) - len(deduplicated_text),
        "removed_words": removed_words,
        "removed": removed_spans,
        "text": deduplicated_text,
    }
