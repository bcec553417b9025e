"""Find duplicate keys among many small document spans, along with each key's first occurrence.

Occurrences are shuffled as packed binary, since one row each would cost far more than hashing the
texts. Each block of documents sends one candidate per key to that key's bucket, so frequent keys
cause no skew, and receives a resolution for each duplicate key. Keys are dictionary-encoded within
a block, so the key itself is shuffled only once.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    get_bytes_and_offsets,
    iter_text_slices,
    is_run_start,
)
from touchline.llm.rows import ROW_KEY_DDL
from touchline.sources.scratch import MaterializeFn, workspace

_DIGEST_FIELDS = [("key", "<u8"), ("wording", "<u8")]
_SPAN_FIELDS = [("start", "<i4"), ("end", "<i4"), ("guarded", "?")]
_DOCUMENT_FIELDS = [("no_id", "?"), ("doc_id", "<i8")]

# ``key`` and ``wording`` are hashes, or halves of one hash. ``end`` and ``guarded`` are passed through.
OCCURRENCE_DTYPE = np.dtype([*_DIGEST_FIELDS, *_SPAN_FIELDS])
# ``doc_id`` is the first document with the key; ``varies`` flags keys with multiple ``wording`` hashes.
DUPLICATE_DTYPE = np.dtype(
    [*_SPAN_FIELDS, *_DOCUMENT_FIELDS, ("later", "?"), ("varies", "?")]
)

_NUMBERED_DTYPE = np.dtype([*_SPAN_FIELDS, ("number", "<i4"), ("later", "?")])
_FIRST_OCCURRENCE_DTYPE = np.dtype(
    [*_DIGEST_FIELDS, ("number", "<i4"), ("shared", "?"), ("varies", "?")]
)
_CANDIDATE_DTYPE = np.dtype(
    [*_FIRST_OCCURRENCE_DTYPE.descr, *_DOCUMENT_FIELDS, ("content", "<i8")]
)
_RESOLUTION_DTYPE = np.dtype(
    [("number", "<i4"), *_DOCUMENT_FIELDS, ("later", "?"), ("varies", "?")]
)
_RANK_FIELDS = "no_id", "doc_id", "content"
_OCCURRENCES_PER_GROUP = 1 << 17

OccurrenceExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def find_duplicate_occurrences(
    keyed_df: DataFrame,
    marker: OccurrenceExtractor,
    materialize: MaterializeFn,
    any_wording: bool = False,
) -> DataFrame:
    """Return each row_key's occurrences of duplicate keys, packed in ``marks`` as ``DUPLICATE_DTYPE``.

    ``marker`` returns a batch's ``OCCURRENCE_DTYPE`` records and their row offsets. ``materialize``
    persists the result. The ``wording`` hash is part of the key unless ``any_wording`` is set.
    """
    spark = keyed_df.sparkSession
    with workspace(spark) as save:
        schema = (
            f"{ROW_KEY_DDL}, block bigint, size bigint, marks binary, firsts binary"
        )
        occurrences_df = save(
            keyed_df.mapInArrow(
                partial(_extract_occurrences, marker, any_wording), schema
            )
        )
        num_candidates = occurrences_df.agg(F.sum("size")).first()[0] or 0
        buckets = (
            num_candidates // _OCCURRENCES_PER_GROUP
            + spark.sparkContext.defaultParallelism
        )
        candidates_df = occurrences_df.select("row_key", "block", "firsts").mapInArrow(
            partial(_emit_candidates, buckets),
            "bucket bigint, block bigint, claims binary",
        )
        resolutions_df = candidates_df.groupBy("bucket").applyInArrow(
            lambda rows: _settle(any_wording, rows), "block bigint, verdicts binary"
        )
        blocks = occurrences_df.select("row_key", "block", "marks").groupBy("block")
        blocks = blocks.cogroup(save(resolutions_df).groupBy("block"))
        return materialize(
            blocks.applyInArrow(
                _lookup_duplicates, f"{ROW_KEY_DDL}, marks binary"
            ).distinct()
        )


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch at the ``iter_text_slices`` boundaries of its text column."""
    for batch in batches:
        offset = 0
        for texts in iter_text_slices(batch["text"]):
            yield batch.slice(offset, len(texts))
            offset += len(texts)


def unpack_records(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into ``dtype`` records and their row offsets."""
    data, offsets = get_bytes_and_offsets(column)
    return data.view(dtype), offsets // dtype.itemsize


def _packed(records: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    return to_binary_array(records.view(np.uint8), offsets * records.itemsize)


def _factorize_keys(
    records: np.ndarray, any_wording: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the keys, returning each record's key id and the count per id."""
    if any_wording:
        keys = pa.array(records["key"].copy())
    else:
        data = pa.py_buffer(np.column_stack([records["key"], records["wording"]]))
        keys = pa.Array.from_buffers(pa.binary(16), len(records), [None, data])
    key_ids = keys.dictionary_encode().indices.to_numpy().astype(np.intp)
    return key_ids, np.bincount(key_ids)


def _find_first_occurrences(
    key_ids: np.ndarray, num_keys: int, sort_keys: list
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of a first-ranked record per key id, and a mask of records that rank later."""
    tied_indices = np.arange(len(key_ids))
    for sort_key in sort_keys:
        values = sort_key[tied_indices].astype(np.int64)
        group_ids = key_ids[tied_indices]
        group_min = np.full(num_keys, np.iinfo(np.int64).max)
        np.minimum.at(group_min, group_ids, values)
        tied_indices = tied_indices[values == group_min[group_ids]]
    first_indices = np.zeros(num_keys, np.intp)
    is_later = np.ones(len(key_ids), bool)
    first_indices[key_ids[tied_indices]], is_later[tied_indices] = tied_indices, False
    return first_indices, is_later


def _ranks(row_keys: pa.StructArray) -> list[np.ndarray]:
    return [
        pc.struct_field(row_keys, name).cast(pa.int64()).fill_null(0).to_numpy()
        for name in _RANK_FIELDS
    ]


def _extract_occurrences(
    marker: OccurrenceExtractor, any_wording: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_id = TaskContext.get().partitionId() << 32
    chunks = []
    block_size = 0
    for batch in split_batches(batches):
        occurrences, offsets = marker(batch)
        if len(occurrences):
            counts = np.diff(offsets)
            chunks.append(
                (batch["row_key"].filter(counts > 0), occurrences, counts[counts > 0])
            )
            block_size += len(occurrences)
        if block_size >= _OCCURRENCES_PER_GROUP:
            yield _build_block(block_id, chunks, any_wording)
            block_id, chunks, block_size = block_id + 1, [], 0
    if chunks:
        yield _build_block(block_id, chunks, any_wording)


def _build_block(
    block_id: int, chunks: list[tuple], any_wording: bool
) -> pa.RecordBatch:
    """Build one row per document with its encoded occurrences and block-level first occurrences."""
    row_keys, occurrences, counts = zip(*chunks)
    row_keys = pa.concat_arrays(row_keys)
    occurrences = np.frombuffer(b"".join(occurrences), OCCURRENCE_DTYPE)
    counts = np.concatenate(counts)
    doc_ranks = np.unique(
        np.column_stack(_ranks(row_keys)), axis=0, return_inverse=True
    )[1].ravel()
    key_ids, key_counts = _factorize_keys(occurrences, any_wording)
    first_indices, is_later = _find_first_occurrences(
        key_ids,
        len(key_counts),
        [np.repeat(doc_ranks << 32, counts) + occurrences["start"]],
    )

    encoded = np.zeros(len(occurrences), _NUMBERED_DTYPE)
    for name, _ in _SPAN_FIELDS:
        encoded[name] = occurrences[name]
    encoded["number"], encoded["later"] = key_ids, is_later
    first_records = np.zeros(len(key_counts), _FIRST_OCCURRENCE_DTYPE)
    for name, _ in _DIGEST_FIELDS:
        first_records[name] = occurrences[name][first_indices]
    first_records["number"], first_records["shared"] = (
        np.arange(len(key_counts)),
        key_counts > 1,
    )
    first_records["varies"][
        key_ids[occurrences["wording"] != first_records["wording"][key_ids]]
    ] = True

    order = np.argsort(first_indices, kind="stable")
    offsets = counts_to_offsets(counts)
    first_offsets = np.searchsorted(first_indices[order], offsets)
    return pa.record_batch(
        {
            "row_key": row_keys,
            "block": np.full(len(counts), block_id),
            "size": np.diff(first_offsets),
            "marks": _packed(encoded, offsets),
            "firsts": _packed(first_records.take(order), first_offsets),
        }
    )


def _emit_candidates(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(block_ids)), len(block_ids)]
        ):
            first_records, offsets = unpack_records(
                batch["firsts"][start:end], _FIRST_OCCURRENCE_DTYPE
            )
            candidates = np.zeros(len(first_records), _CANDIDATE_DTYPE)
            candidates[list(_FIRST_OCCURRENCE_DTYPE.names)] = first_records
            for name, values in zip(_RANK_FIELDS, _ranks(batch["row_key"][start:end])):
                candidates[name] = np.repeat(values, np.diff(offsets))
            bucket_ids = (first_records["key"] % buckets).astype(
                np.min_scalar_type(buckets)
            )
            order = np.argsort(bucket_ids, kind="stable")
            bucket_starts = np.flatnonzero(is_run_start(bucket_ids[order]))
            packed = _packed(
                candidates.take(order), np.append(bucket_starts, len(order))
            )
            nonempty_buckets = bucket_ids[order[bucket_starts]].astype(np.int64)
            columns = [
                nonempty_buckets,
                np.full(len(nonempty_buckets), block_ids[start]),
                packed,
            ]
            yield pa.record_batch(columns, ["bucket", "block", "claims"])


def _settle(any_wording: bool, rows: pa.Table) -> pa.Table:
    candidates, offsets = unpack_records(rows["claims"], _CANDIDATE_DTYPE)
    key_ids, key_counts = _factorize_keys(candidates, any_wording)
    duplicate_indices = np.flatnonzero(candidates["shared"] | (key_counts[key_ids] > 1))
    candidates, key_ids = candidates.take(duplicate_indices), key_ids[duplicate_indices]
    first_indices, is_later = _find_first_occurrences(
        key_ids, len(key_counts), [candidates[name] for name in _RANK_FIELDS]
    )
    canonical_indices = first_indices[key_ids]
    has_variants = np.zeros(len(key_counts), bool)
    has_variants[
        key_ids[
            candidates["varies"]
            | (candidates["wording"] != candidates["wording"][canonical_indices])
        ]
    ] = True
    resolutions = np.zeros(len(duplicate_indices), _RESOLUTION_DTYPE)
    for name, _ in _DOCUMENT_FIELDS:
        resolutions[name] = candidates[name][canonical_indices]
    resolutions["number"], resolutions["later"] = candidates["number"], is_later
    resolutions["varies"] = has_variants[key_ids]
    offsets = np.searchsorted(duplicate_indices, offsets)
    result = pa.table(
        {"block": rows["block"], "verdicts": _packed(resolutions, offsets)}
    )
    return result.filter(np.diff(offsets) > 0)


def _lookup_duplicates(rows: pa.Table, settled: pa.Table) -> pa.Table:
    encoded, offsets = unpack_records(rows["marks"], _NUMBERED_DTYPE)
    resolutions = np.frombuffer(
        b"".join(settled["verdicts"].to_pylist()), _RESOLUTION_DTYPE
    )
    resolution_indices = np.full(len(encoded), -1)
    resolution_indices[resolutions["number"]] = np.arange(len(resolutions))
    resolution_indices = resolution_indices[encoded["number"]]
    duplicate_indices = np.flatnonzero(resolution_indices >= 0)
    matched = encoded.take(duplicate_indices)
    resolutions = resolutions.take(resolution_indices[duplicate_indices])
    duplicates = np.zeros(len(duplicate_indices), DUPLICATE_DTYPE)
    for name, _ in _SPAN_FIELDS:
        duplicates[name] = matched[name]
    for name in ("no_id", "doc_id", "varies"):
        duplicates[name] = resolutions[name]
    duplicates["later"] = matched["later"] | resolutions["later"]
    offsets = np.searchsorted(duplicate_indices, offsets)
    result = pa.table(
        {"row_key": rows["row_key"], "marks": _packed(duplicates, offsets)}
    )
    return result.filter(np.diff(offsets) > 0)
