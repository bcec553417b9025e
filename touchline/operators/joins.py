"""Equi-joins that preserve parallelism when join keys are skewed.

No table gets a broadcast hint for being "usually small": teams, players and even fixes grow with
the data. Spark broadcasts a side based on its measured size, and otherwise shuffles and splits
the skewed partitions.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from touchline.operators.skew import TASK_COLUMN, find_skewed_keys, copartition_by_range
from touchline.sources.scratch import materialize

# Duplicate keys on both sides fan out, so a salt bucket is far smaller than a task could read.
_ROWS_PER_SALT_BUCKET = 10_000
# The bitmap filter uses one 64-bit word per key, up to 16 MB. Beyond that, false positives increase.
_MAX_SIEVE_WORDS = 1 << 21


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a many-to-one join to a lookup table aggregated to one row per key.

    Adaptive query execution (AQE) splits a skewed key only if both sides come directly from a
    shuffle. An aggregate is already partitioned by its key, so it is repartitioned by a different
    hash of the key to force one. This also lets Spark choose a broadcast based on its actual size.
    """
    return rows.join(lookup_df.repartition(xxhash64(*key)), list(key), how)


def semi_join(rows: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other_df``, without adding or removing duplicates."""
    return join_lookup(rows, other_df.select(*key).distinct(), key, "left_semi").select(
        rows.columns
    )


def build_bitmap_filter(keys: DataFrame, among: Sequence[str] = ()) -> Column:
    """Build a Bloom-style predicate that matches all ``keys``, with about 2% false positives.

    Applied before the exact join, it keeps most rows out of the shuffle, even when there are too
    many keys to broadcast. The filtered DataFrame must have the same key column names and types.
    For non-null, single-column keys, pass ``among`` to match any of several columns instead.
    ``keys`` is read more than once, so materialize it first.
    """
    num_words = min(keys.count() + 1, _MAX_SIEVE_WORDS)

    def hash_to_bit(*columns: str) -> tuple[Column, Column]:
        key_hash = xxhash64(*columns)
        one = lit(1).cast("bigint")
        word_index = pmod(shiftright(key_hash, 6), lit(num_words))
        return word_index, call_function(
            "shiftleft", one, key_hash.bitwiseAND(63).cast("int")
        )

    zero_words = keys.sparkSession.range(num_words).select(
        col("id").alias("word"), lit(0).alias("bits")
    )
    key_bits = keys.select(*hash_to_bit(*keys.columns))
    words = zero_words.union(key_bits).groupBy("word").agg(bit_or("bits").alias("bits"))
    bitmap = words.agg(sort_array(collect_list(struct("word", "bits")))["bits"])

    def might_contain(*columns: str) -> Column:
        word_index, bit_mask = hash_to_bit(*columns)
        return get(bitmap.scalar(), word_index.cast("int")).bitwiseAND(bit_mask) != 0

    if not among:
        return might_contain(*keys.columns)
    # All nulls have the same hash, so one collision with a key would make them all false positives.
    return reduce(or_, [col(name).isNotNull() & might_contain(name) for name in among])


def prefilter_orphan_candidates(
    rows: DataFrame, column: str, parent_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Prefilter two large materialized tables without changing their ``find_orphan_rows`` result."""
    parent_keys = parent_keys.toDF(column)
    all_keys = rows.select(column, lit(False).alias("_known")).union(
        parent_keys.select("*", lit(True))
    )
    orphan_keys = (
        all_keys.groupBy(column)
        .agg(bool_or("_known").alias("_known"))
        .filter("NOT _known")
    )
    is_candidate = build_bitmap_filter(materialize(orphan_keys.select(column)))
    return rows.filter(is_candidate), parent_keys.filter(is_candidate)


def find_orphan_rows(rows: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """Return rows whose ``column`` is non-null and absent from the single-column ``parent_keys``."""
    non_null_df = rows.filter(col(column).isNotNull())
    orphans = join_lookup(
        non_null_df, parent_keys.toDF(column).distinct(), [column], "left_anti"
    )
    return orphans.select(rows.columns)


def find_orphan_rows_any(
    rows: DataFrame, flags: Mapping[str, str], parent_keys: DataFrame
) -> DataFrame:
    """Return rows with an orphan key in any of several columns, emitting each row once.

    ``flags`` maps each new boolean flag column to the column it checks.
    """
    lookup_df = parent_keys.distinct().withColumn("_known", lit(True))
    flagged = rows
    for flag, column in flags.items():
        flagged = (
            join_lookup(flagged, lookup_df.toDF(column, "_known"), [column])
            .withColumn(flag, col(column).isNotNull() & col("_known").isNull())
            .drop("_known")
        )
    return flagged.filter(reduce(or_, map(col, flags))).select(*rows.columns, *flags)


def merge_same_grain(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    rows_per_slice: int = _ROWS_PER_SALT_BUCKET,
    by_range: bool = False,
) -> DataFrame:
    """Full outer join two tables that should have one row per key but may contain duplicates.

    AQE cannot split skewed partitions in a full outer join, so a small job first detects skewed
    keys for salting. ``by_range`` partitions both sides with ``copartition_by_range``.
    """
    skewed_keys = find_skewed_keys(
        {"_left": left, "_right": right}, key, rows_per_slice
    )
    if skewed_keys is not None:
        return _salted_join(left, right, key, skewed_keys, "full_outer", by_range)
    return _plain_join(left, right, key, "full_outer", by_range)


def enrich(
    rows: DataFrame,
    details: DataFrame,
    key: Sequence[str],
    rows_per_slice: int = _ROWS_PER_SALT_BUCKET,
    by_range: bool = False,
) -> DataFrame:
    """Left join to ``details``, which should have one row per key but may contain duplicates.

    AQE cannot split skewed partitions on the right side of a left join, so a small job first
    detects skewed keys for salting. See ``merge_same_grain`` for ``by_range``.
    """
    skewed_keys = find_skewed_keys({"_right": details}, key, rows_per_slice)
    if skewed_keys is None:
        return _plain_join(rows, details, key, "left", by_range)
    return _salted_join(rows, details, key, skewed_keys, "left", by_range)


def _plain_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str, by_range: bool
) -> DataFrame:
    if by_range:
        left, right = copartition_by_range([left, right], key)
        return left.join(right, [TASK_COLUMN, *key], how).drop(TASK_COLUMN)
    return left.join(right, list(key), how)


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    skewed_keys: DataFrame,
    how: str,
    by_range: bool = False,
) -> DataFrame:
    """Salt skewed keys and join each left salt bucket to each right salt bucket exactly once."""
    salted_key = [*key, "_left_slice", "_right_slice"]
    # An explicit partition count stops AQE from coalescing partitions based on input size alone.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = _salt_and_replicate(left, key, skewed_keys, "_left", "_right")
    right = _salt_and_replicate(right, key, skewed_keys, "_right", "_left")
    if by_range:
        left, right = copartition_by_range(
            [left, right], key, apart=salted_key[len(key) :], min_tasks=num_partitions
        )
        joined = left.join(right, [TASK_COLUMN, *salted_key], how).drop(TASK_COLUMN)
    else:
        joined = left.repartition(num_partitions, *salted_key).join(
            right.repartition(num_partitions, *salted_key), salted_key, how
        )
    # A row is replicated only if its key exists on the other side, so a replica joined to an
    # empty bucket must not be emitted as an unmatched row.
    is_matched = col("_left_copied").isNotNull() & col("_right_copied").isNotNull()
    return joined.filter(is_matched | ~coalesce("_left_copied", "_right_copied")).drop(
        "_left_slice", "_right_slice", "_left_copied", "_right_copied"
    )


def _salt_and_replicate(
    rows: DataFrame,
    key: Sequence[str],
    skewed_keys: DataFrame,
    side: str,
    other_side: str,
) -> DataFrame:
    """Assign each row a salt bucket and replicate it across all buckets of the other side.

    Rows with a null in the join key cannot match, so they are spread by salt and never replicated.
    """

    def get_bucket_count(name: str) -> Column:
        return coalesce(name, lit(1)) if name in skewed_keys.columns else lit(1)

    has_null_key = reduce(or_, [col(name).isNull() for name in key])
    bucket = when(has_null_key, col("_salt")).otherwise(
        pmod("_salt", get_bucket_count(side))
    )
    num_replicas = get_bucket_count(other_side)
    # The partition ID spreads exact duplicates and, unlike a random salt, is stable across retries.
    # A side that is never split hashes only its key, so its other columns can still be pruned.
    salt = F.hash(
        spark_partition_id(), *(rows.columns if side in skewed_keys.columns else key)
    )
    salted = rows.withColumn("_salt", salt).join(skewed_keys, list(key), "left")
    return salted.select(
        *rows.columns,
        bucket.alias(f"{side}_slice"),
        explode(sequence(lit(0), num_replicas - 1)).alias(f"{other_side}_slice"),
        (num_replicas > 1).alias(f"{side}_copied"),
    )
