"""Skew detection and skew-aware repartitioning."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    ceil,
    col,
    count_if,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from touchline.operators.reshape import union_all
from touchline.sources.scratch import materialize

_SAMPLED_ROWS_PER_SALT_BUCKET = 20
_PAIRS_PER_SALT_BUCKET = 1_000_000
_ROWS_PER_TASK = 1_000_000
_KEY_RANGE_WIDTH = 512

# Partition ID column added by ``copartition_by_range``.
TASK_COLUMN = "_task"


def find_skewed_keys(
    inputs: Mapping[str, DataFrame], key_cols: Sequence[str], rows_per_slice: int
) -> DataFrame | None:
    """Return the keys that need multiple salt buckets in any input, or None if there are none.

    The result has the key columns plus one bucket count column per input. A bucket holds at most
    about ``rows_per_slice`` rows, or fewer if joining it to a bucket of the other input would
    produce over a million pairs. Sizes are estimated from a sample, so use them only to choose
    between equivalent plans. A bucket count above one does guarantee that the input contains
    the key.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT_BUCKET / rows_per_slice)
    # A struct key forces a separate shuffle, so an upstream join stays eligible for skew splitting.
    key_struct = struct(*key_cols).alias("_key")
    sampled_df = union_all(
        df.select(key_struct, lit(name).alias("_input")).sample(fraction, seed=0)
        for name, df in inputs.items()
    )
    estimated_rows = {
        name: count_if(col("_input") == name) / fraction for name in inputs
    }

    def estimate_bucket_count(name: str) -> Column:
        other_side_rows = sum(
            (estimated_rows[other] for other in inputs if other != name), lit(1)
        )
        join_row_limit = greatest(
            _PAIRS_PER_SALT_BUCKET / other_side_rows,
            lit(math.sqrt(_PAIRS_PER_SALT_BUCKET)),
        )
        num_buckets = ceil(
            estimated_rows[name] / least(join_row_limit, lit(rows_per_slice))
        )
        return greatest(num_buckets, lit(1)).cast("int").alias(name)

    skewed_keys_df = (
        sampled_df.groupBy("_key")
        .agg(*map(estimate_bucket_count, inputs))
        .filter(array_max(array(*inputs)) > 1)
        .select("_key.*", *inputs)
    )
    return None if skewed_keys_df.isEmpty() else materialize(skewed_keys_df)


def is_balanced(
    df: DataFrame, key_cols: Sequence[str], rows_per_task: int = _ROWS_PER_TASK
) -> bool:
    """Return True if no key exceeds ``rows_per_task`` rows, as estimated from a sample."""
    return find_skewed_keys({"_rows": df}, key_cols, rows_per_task) is None


def repartition_if_balanced(
    df: DataFrame, key_cols: Sequence[str], rows_per_task: int = _ROWS_PER_TASK
) -> DataFrame:
    """Repartition by key so a finer-grained aggregation and a join on the key share one shuffle.

    If sampling finds a key with more than ``rows_per_task`` rows, the input is returned unchanged,
    and each downstream step aggregates or splits that key in its own shuffle.
    """
    return df.repartition(*key_cols) if is_balanced(df, key_cols, rows_per_task) else df


def copartition_by_range(
    inputs: Sequence[DataFrame],
    key_cols: Sequence[str],
    apart: Sequence[str] = (),
    min_tasks: int = 1,
    rows_per_task: int = _ROWS_PER_TASK,
) -> list[DataFrame]:
    """Co-partition the inputs by ranges of the leading integer column in ``key_cols``.

    Joining or grouping by ``TASK_COLUMN`` and the key then needs no further shuffle. Rows with
    nearby keys tend to share names, so co-locating them improves compression and downstream partial
    aggregation. The partition count scales with the row count to avoid spills. A range too large
    for one task is split by the full key, and every range is split by the ``apart`` columns.
    """
    range_id = call_function(
        "div", col(key_cols[0]).cast("bigint"), lit(_KEY_RANGE_WIDTH)
    )
    # Unlike the range ID, its hash is never null, so rows with a null leading key are split too.
    inputs = [df.withColumn("_range", xxhash64(range_id)) for df in inputs]
    ranges_df = union_all(df.select("_range") for df in inputs)
    required_partitions = math.ceil(ranges_df.count() / rows_per_task)
    num_partitions = max(
        required_partitions,
        min_tasks,
        ranges_df.sparkSession.sparkContext.defaultParallelism,
    )
    skewed_ranges_df = (
        find_skewed_keys({"_parts": ranges_df}, ["_range"], rows_per_task)
        if required_partitions > 1
        else None
    )
    partition_cols = ["_range", *apart]
    if skewed_ranges_df is not None:
        inputs = [df.join(skewed_ranges_df, "_range", "left") for df in inputs]
        partition_cols.append(when(col("_parts").isNotNull(), xxhash64(*key_cols)))
    partition_id = pmod(F.hash(*partition_cols), lit(num_partitions))
    return [
        df.withColumn(TASK_COLUMN, partition_id)
        .drop("_range", "_parts")
        .repartitionById(num_partitions, TASK_COLUMN)
        for df in inputs
    ]
