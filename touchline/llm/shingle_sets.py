"""Build each document's set of word shingles, ordered by ascending document frequency.

A corpus has about as many shingles as words, too many for one row each, so documents are
hash-partitioned into blocks. Each block sends its distinct hashes, packed, to tasks that each count
one hash range, and receives one byte per hash. Even the most frequent shingle is shuffled only once
per block.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, pmod, spark_partition_id

from touchline.functions.numbers import null_to_zero, total
from touchline.llm.arrays import (
    TextBuffer,
    to_binary_array,
    counts_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
    hash_shingles,
    iter_text_slices,
    is_run_start,
)
from touchline.llm.rows import ROW_KEY_DDL, ROW_KEY_TYPE, row_key

_HASH_BYTES = 7
_HASH_BITS = 8 * _HASH_BYTES
_BYTES_PER_ROW = 64
_MAX_EXACT_FREQUENCY = 32


def build_ordered_shingle_sets(
    documents: DataFrame, shingle_size: int, threshold_pct: int, block_bytes: int
) -> DataFrame:
    """Return one row per document: row_key, n_shingles, the set's ``digest`` and ``shared`` shingles.

    A shingle is a long with its frequency class in the high bits and its hash in the low bits, so
    rare shingles sort first. Shingles unique to one document sort first of all and are omitted. If
    they fill the entire prefix for a similarity of ``threshold_pct`` percent, the document cannot
    match any other, and ``digest`` and ``shared`` are null.
    """
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    total_bytes = documents.agg(
        total(null_to_zero(octet_length("text")) + _BYTES_PER_ROW)
    ).first()[0]
    num_blocks = num_partitions * max(
        1, math.ceil(total_bytes / (num_partitions * block_bytes))
    )

    def repartition_and_group(df: DataFrame, column: str) -> GroupedData:
        return df.repartitionById(num_partitions, column).groupBy(column)

    # Salt with the input partition id to spread duplicate rows; unlike a random salt, it is stable on retry.
    block_id = pmod(F.hash("row_key", spark_partition_id()), num_blocks)
    blocks = repartition_and_group(
        documents.select(row_key(), "text").withColumn("block", block_id), "block"
    )
    hash_counts_df = blocks.applyInArrow(
        lambda block: _count_block_hashes(shingle_size, num_blocks, block),
        "block int, hash_range int, gaps binary, counts binary",
    )
    frequencies_df = repartition_and_group(hash_counts_df, "hash_range").applyInArrow(
        _compute_frequency_classes, "block int, hash_range int, classes binary"
    )
    return blocks.cogroup(repartition_and_group(frequencies_df, "block")).applyInArrow(
        lambda block, frequencies: _order_shingles(
            shingle_size, threshold_pct, block, frequencies
        ),
        f"{ROW_KEY_DDL}, n_shingles bigint, digest binary, shared array<bigint>",
    )


def _sets(block: pa.Table, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text in a block, and their row offsets."""

    def iter_distinct_hashes() -> Iterator[np.ndarray]:
        for text_slice in iter_text_slices(block["text"]):
            texts = TextBuffer(pc.ascii_lower(text_slice))
            starts, ends, offsets = texts.runs()
            hashes, offsets = hash_shingles(
                texts.hashes(starts, ends), offsets, shingle_size
            )
            hashes = (hashes >> (64 - _HASH_BITS)).view(np.int64)
            for start, end in pairwise(offsets.tolist()):
                sorted_hashes = np.sort(hashes[start:end])
                yield sorted_hashes[is_run_start(sorted_hashes)]

    shingle_sets = list(iter_distinct_hashes())
    return np.concatenate(shingle_sets), counts_to_offsets(
        [len(hashes) for hashes in shingle_sets]
    )


def _count_block_hashes(
    shingle_size: int, num_ranges: int, block: pa.Table
) -> pa.Table:
    """Return a block's delta-encoded distinct hashes and document counts, one row per hash range."""
    hashes, counts = np.unique(_sets(block, shingle_size)[0], return_counts=True)
    hash_ranges = hashes // ((1 << _HASH_BITS) // num_ranges + 1)
    range_starts = np.flatnonzero(is_run_start(hash_ranges))
    offsets = np.append(range_starts, len(hashes))
    deltas = np.diff(hashes, prepend=0)
    deltas[range_starts] = hashes[range_starts]
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(range_starts)),
            "hash_range": hash_ranges[range_starts].astype(np.int32),
            "gaps": _pack(deltas, offsets),
            "counts": to_binary_array(counts.astype("<i4"), 4 * offsets),
        }
    )


def _compute_frequency_classes(asked: pa.Table) -> pa.Table:
    """Sum one hash range's counts across all blocks and return each row's frequency classes."""
    deltas, offsets = _unpack(asked["gaps"])
    prefix_sums = counts_to_offsets(deltas)
    hash_ranks = _dense_rank(
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    )
    counts = np.bincount(
        hash_ranks, get_bytes_and_offsets(asked["counts"])[0].view("<i4")
    )
    classes = to_binary_array(_frequency_bucket(counts)[hash_ranks], offsets)
    return asked.select(["block", "hash_range"]).append_column("classes", classes)


def _order_shingles(
    shingle_size: int, threshold_pct: int, block: pa.Table, frequencies: pa.Table
) -> pa.Table:
    hashes, offsets = _sets(block, shingle_size)
    class_bytes = b"".join(frequencies.sort_by("hash_range")["classes"].to_pylist())
    hash_ranks = _dense_rank(hashes)
    if len(class_bytes) != hash_ranks.max(initial=-1) + 1:
        raise RuntimeError("the documents changed between two passes; store them first")
    classes = np.frombuffer(class_bytes, np.uint8)[hash_ranks]

    digests, shared_shingles = [], []
    for start, end in pairwise(offsets.tolist()):
        doc_hashes = hashes[start:end]
        is_shared = classes[start:end] > 1
        if len(doc_hashes) and 100 * np.count_nonzero(is_shared) >= threshold_pct * len(
            doc_hashes
        ):
            sort_keys = classes[start:end].astype(np.int64) << _HASH_BITS | doc_hashes
            digests.append(xxhash.xxh3_128_digest(doc_hashes))
            shared_shingles.append(np.sort(sort_keys[is_shared]))
        else:
            digests.append(None)
            shared_shingles.append(None)
    return pa.table(
        {
            "row_key": block["row_key"].cast(ROW_KEY_TYPE),
            "n_shingles": np.diff(offsets),
            "digest": pa.array(digests, pa.binary()),
            "shared": pa.array(shared_shingles, pa.list_(pa.int64())),
        }
    )


def _dense_rank(hashes: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each hash."""
    order = np.argsort(hashes)
    ranks = np.empty(len(hashes), np.int32)
    ranks[order] = np.cumsum(is_run_start(hashes[order]), dtype=np.int32) - 1
    return ranks


def _frequency_bucket(counts: np.ndarray) -> np.ndarray:
    """Bucket counts into 7-bit classes: exact for small counts, then two classes per doubling."""
    classes = np.minimum(counts, _MAX_EXACT_FREQUENCY).astype(np.uint8)
    is_large = counts > _MAX_EXACT_FREQUENCY
    classes[is_large] += (2 * np.log2(counts[is_large] / _MAX_EXACT_FREQUENCY)).astype(
        np.uint8
    )
    return classes


def _byte_shuffle_indices(offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return indices that group each row's bytes by significance, so that zero bytes compress well."""
    lengths = np.diff(offsets)
    base_indices = concat_ranges(_HASH_BYTES * offsets[:-1], lengths)
    stride = np.repeat(lengths, lengths)
    return ((byte, base_indices + byte * stride) for byte in range(_HASH_BYTES))


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    packed = np.empty(_HASH_BYTES * len(values), np.uint8)
    for byte, indices in _byte_shuffle_indices(offsets):
        packed[indices] = values.astype("<i8", copy=False).view(np.uint8)[byte::8]
    return to_binary_array(packed, _HASH_BYTES * offsets)


def _unpack(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    packed, offsets = get_bytes_and_offsets(column)
    offsets //= _HASH_BYTES
    values = np.zeros(offsets[-1], "<i8")
    for byte, indices in _byte_shuffle_indices(offsets):
        values.view(np.uint8)[byte::8] = packed[indices]
    return values, offsets
