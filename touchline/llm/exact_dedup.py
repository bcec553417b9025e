"""Exact deduplication using Grace hash partitioning and full-text comparison.

Each task first deduplicates its own input, so a frequent text is shuffled as one record per task.
The records are then partitioned by a hash of their text. A bucket that fits in one hash table is
final. A bucket that overflows is written to a spill table in the shared folder and repartitioned
with a new hash, until no bucket overflows.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.llm.expressions import collapse_whitespace
from touchline.llm.rows import ROW_KEY_DDL, row_key, select_rows_by_key
from touchline.operators.joins import join_lookup
from touchline.sources.scratch import MaterializeFn, materialize, workspace

_TABLE_BYTES = 64 << 20
_BYTES_PER_RECORD = 512
_ROWS_PER_BATCH = 512

# One row per record inserted into a hash table. The representative of an unresolved group carries
# the group's ``content``; at the next depth, the group ID becomes its ``origin``.
_SPILL_SCHEMA = (
    f"origin bigint, {ROW_KEY_DDL}, group bigint, kept boolean, keep_id bigint, group_size bigint, "
    "text_sha256 string, content binary, content_bytes bigint"
)


def group_duplicates(
    documents: DataFrame, table_bytes: int = _TABLE_BYTES
) -> DataFrame:
    """Assign each document to a group of exact duplicates.

    Returns one row per document: doc_id, keep_id, group_size, kept, text_sha256 and row_key.

    Texts are compared after collapsing each whitespace run to a single space. Exactly one row per
    group is ``kept``, even among identical rows: the one with the smallest ID, nulls last.
    ``table_bytes`` limits the text a task holds in memory; a longer text gets its own hash table.
    """
    records = documents.select(
        lit(None).cast("int").alias("bucket"),
        lit(None).cast("bigint").alias("origin"),
        row_key(),
        lit(1).alias("group_size"),
        collapse_whitespace("text").cast("binary").alias("content"),
    )
    with workspace(documents.sparkSession) as save:
        resolved = _settle(records, 0, table_bytes, save)
        columns = [
            "row_key.doc_id",
            "keep_id",
            "group_size",
            "kept",
            "text_sha256",
            "row_key",
        ]
        return materialize(resolved.select(columns))


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Return the rows that ``group_duplicates`` marks as kept, with all their columns."""
    return select_rows_by_key(documents, group_duplicates(documents).where("kept"))


def _settle(
    records: DataFrame, depth: int, table_bytes: int, save: MaterializeFn
) -> DataFrame:
    """Recursively resolve each record's group. From depth 1 on, equal texts share a bucket."""
    schema = StructType.fromDDL(_SPILL_SCHEMA)
    deduplicate_partition = partial(
        _deduplicate_batches, to_arrow_schema(schema), table_bytes
    )
    spill = save(records.mapInArrow(deduplicate_partition, schema))
    output_columns = [
        "origin",
        "row_key",
        "kept",
        "keep_id",
        "group_size",
        "text_sha256",
    ]
    resolved = spill.where(col("text_sha256").isNotNull()).select(output_columns)
    pending_bytes = spill.agg(F.sum(col("content_bytes") + _BYTES_PER_RECORD)).first()[
        0
    ]
    if pending_bytes is None:
        return resolved

    n_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = n_partitions * math.ceil(
        2 * pending_bytes / (n_partitions * table_bytes)
    )
    bucket = (
        pmod(xxhash64(lit(depth), "content"), n_buckets).cast("int").alias("bucket")
    )
    representatives = (
        spill.where(col("content_bytes").isNotNull())
        .select(
            bucket, col("group").alias("origin"), "row_key", "group_size", "content"
        )
        .repartitionById(n_partitions, "bucket")
        .sortWithinPartitions("bucket")
    )
    merged = _settle(representatives, depth + 1, table_bytes, save).drop("row_key")
    pending = spill.where(col("text_sha256").isNull()).select(
        "origin", "row_key", "group", col("kept").alias("leads")
    )
    joined = join_lookup(
        pending, merged.withColumnRenamed("origin", "group"), ["group"], "inner"
    )
    is_kept = col("leads") & col("kept")
    return resolved.unionByName(
        joined.withColumn("kept", is_kept).select(output_columns)
    )


@dataclass(slots=True)
class Group:
    """A group of records with identical content within one hash table."""

    content: bytes
    size: int = 0
    leader: int = 0
    number: int = 0


class ContentHashTable:
    """An open-addressing hash table with linear probing and fixed byte and record limits."""

    def __init__(self, max_bytes: int, hash_of: Callable[[bytes], int] = hash) -> None:
        self._free_bytes = max_bytes
        self._free_records = max(2, max_bytes // _BYTES_PER_RECORD)
        self._slots: list[Group | None] = [None] * (2 * self._free_records)
        self._hash_of = hash_of
        self._is_empty = True

    def find_or_add(self, content: bytes) -> Group | None:
        """Reserve space for a record and return its group, or None if the record does not fit."""
        if not self._free_records:
            return None
        slot = self._hash_of(content) % len(self._slots)
        while (group := self._slots[slot]) and group.content != content:
            slot = (slot + 1) % len(self._slots)
        if group is None:
            if len(content) > self._free_bytes and not self._is_empty:
                return None
            group = self._slots[slot] = Group(content)
            self._free_bytes -= len(content)
            self._is_empty = False
        self._free_records -= 1
        return group


_GroupMember = tuple[int | None, dict, Group]


def _deduplicate_batches(
    schema: pa.Schema, table_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group each bucket's records in a hash table, spilling the table whenever it is full."""
    group_ids = count(TaskContext.get().partitionId() << 33)
    rows = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    for bucket, records in groupby(rows, itemgetter(0)):
        table = ContentHashTable(table_bytes)
        members = []
        is_complete = bucket is not None
        for _, origin, key, size, content in records:
            if (group := table.find_or_add(content)) is None:
                yield from _iter_spill_batches(members, schema, settled=False)
                table = ContentHashTable(table_bytes)
                members = []
                is_complete = False
                group = table.find_or_add(content)
            if not group.size:
                group.number, group.leader = next(group_ids), len(members)
            elif tuple(key.values()) < tuple(members[group.leader][1].values()):
                group.leader = len(members)
            group.size += size
            members.append((origin, key, group))
        yield from _iter_spill_batches(members, schema, settled=is_complete)


def _iter_spill_batches(
    members: list[_GroupMember], schema: pa.Schema, settled: bool
) -> Iterator[pa.RecordBatch]:
    def build_row(index: int) -> dict:
        origin, key, group = members[index]
        needs_repartition = index == group.leader and not settled
        return {
            "origin": origin,
            "row_key": key,
            "group": group.number,
            "kept": index == group.leader,
            "keep_id": members[group.leader][1]["doc_id"],
            "group_size": group.size,
            "text_sha256": (
                hashlib.sha256(group.content).hexdigest() if settled else None
            ),
            "content": group.content if needs_repartition else None,
            "content_bytes": len(group.content) if needs_repartition else None,
        }

    indices = range(len(members))
    for start in indices[::_ROWS_PER_BATCH]:
        rows = [build_row(index) for index in indices[start : start + _ROWS_PER_BATCH]]
        yield pa.RecordBatch.from_pylist(rows, schema)
