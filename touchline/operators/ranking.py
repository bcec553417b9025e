"""Ranking and running total operators that avoid sorting a large group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    row_number,
    spark_partition_id,
    struct,
)

from touchline.functions.columns import sums
from touchline.functions.numbers import null_to_zero
from touchline.operators.joins import join_lookup
from touchline.operators.skew import find_skewed_keys
from touchline.sources.scratch import MaterializeFn, materialize

_ROWS_PER_WINDOW = 100_000


def top_k(
    df: DataFrame,
    k: int,
    order: Sequence[Column | str],
    per: Sequence[str] = (),
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their rank in ``place``.

    Each task keeps only its local top k before the shuffle. With ``keep_ties``, tied rows share
    a rank and all rows tied at the cutoff are included.
    """
    if not per and not keep_ties:
        df = df.orderBy(*order).limit(k)
    rank_expr = F.rank() if keep_ties else row_number()
    ranked_df = df.withColumn(
        "place", rank_expr.over(Window.partitionBy(*per).orderBy(*order))
    )
    return ranked_df.filter(col("place") <= k)


def rank_scores(
    df: DataFrame,
    per: Sequence[str],
    score_cols: Sequence[str],
    competes: Column | None = None,
) -> DataFrame:
    """Rank each group's distinct scores: ``place`` is 1 plus the number of higher-scoring rows.

    Only the score histogram is sorted, and it stays small regardless of group size.
    Rows where ``competes`` is false are ranked but do not affect the rank of other rows.
    """
    row_count = count("*") if competes is None else count_if(competes)
    histogram_df = df.groupBy(*per, *score_cols).agg(row_count.alias("_holders"))
    higher_scores_window = (
        Window.partitionBy(*per)
        .orderBy([desc(name) for name in score_cols])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = null_to_zero(F.sum("_holders").over(higher_scores_window)) + 1
    return histogram_df.select(*per, *score_cols, rank.cast("int").alias("place"))


def get_group_leaders(
    df: DataFrame,
    per: Sequence[str],
    subject_col: str,
    value_col: str,
    lowest: bool = False,
) -> DataFrame:
    """Return each group's best ``value``, the first ``subject`` with it, and the ``tied`` count."""
    agg_fn = F.min if lowest else F.max
    value_counts_df = df.groupBy(*per, col(value_col).alias("value")).agg(
        F.min(subject_col).alias("subject"), count("*").alias("tied")
    )
    leader = agg_fn(struct("value", "subject", "tied")).alias("_leader")
    return value_counts_df.groupBy(*per).agg(leader).select(*per, "_leader.*")


def with_running_totals(
    df: DataFrame,
    per: Sequence[str],
    order: Sequence[str],
    amounts: Mapping[str, Column],
    rows_per_window: int = _ROWS_PER_WINDOW,
) -> DataFrame:
    """Add a running total of each amount within its group, including the current row.

    Group columns and amounts must not be null, and ``order`` must be unique within a group. Uses
    ``with_partitioned_running_totals`` if any group is skewed, and a plain window otherwise.
    """
    if find_skewed_keys({"_rows": df}, per, rows_per_window) is None:
        return _with_cumulative_sums(
            df.withColumns(dict(amounts)), per, order, list(amounts)
        )
    return with_partitioned_running_totals(df, per, order, amounts)


def with_partitioned_running_totals(
    df: DataFrame,
    per: Sequence[str],
    order: Sequence[str],
    amounts: Mapping[str, Column],
    materialize_fn: MaterializeFn = materialize,
) -> DataFrame:
    """Add running totals for groups of any size, or for the whole table if ``per`` is empty.

    Rows are range-partitioned and summed within each partition, then offset by the group's total
    over the preceding partitions.
    """
    df = df.withColumns(dict(amounts))
    # Range boundaries are sampled, so materialize the partitions to keep both reads consistent.
    repartitioned_df = df.repartitionByRange(*per, *order)
    materialized_df = materialize_fn(
        repartitioned_df.withColumn("_slice", spark_partition_id())
    )
    partition_cols = [*per, "_slice"]
    preceding_window = (
        Window.partitionBy(*per)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        materialized_df.groupBy(partition_cols)
        .agg(*sums(*amounts))
        .select(
            *partition_cols,
            struct([F.sum(n).over(preceding_window).alias(n) for n in amounts]).alias(
                "_in"
            ),
        )
        .filter(col("_in")[next(iter(amounts))].isNotNull())
    )
    partial_sums_df = join_lookup(
        _with_cumulative_sums(materialized_df, partition_cols, order, list(amounts)),
        offsets_df,
        partition_cols,
    )
    totals = {name: col(name) + null_to_zero(col("_in")[name]) for name in amounts}
    return partial_sums_df.withColumns(totals).select(df.columns)


def _with_cumulative_sums(
    df: DataFrame, per: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    cumulative_window = (
        Window.partitionBy(*per)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in columns}
    )
