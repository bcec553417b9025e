"""Scoring comparisons across the editions of a competition.

All measures take one row per edition with ``matches`` and ``goals``, computed or manually entered.
Window partitions therefore hold one row per calendar year, regardless of the number of matches.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count_if,
    desc,
    max_by,
    rank,
    row_number,
    struct,
)

from touchline.functions.columns import alias_columns
from touchline.functions.numbers import rounded_ratio
from touchline.operators.reshape import make_struct
from touchline.sources.schemas import EDITION_COLUMNS


def _pool_editions(editions: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate by competition as a ratio of sums; averaging rates overweights small editions."""
    return editions.groupBy("competition_id").agg(
        count_if(col("matches") > 0).alias("editions"),
        F.sum("matches").alias("matches"),
        F.sum("goals").alias("goals"),
        rounded_ratio(F.sum("goals"), F.sum("matches"), 2).alias("goals_per_match"),
        *alias_columns(extra_aggs),
    )


def all_time_goal_rate(editions: DataFrame) -> DataFrame:
    """Return each competition's goals per match across all its editions."""
    return _pool_editions(editions)


def era_baseline(benchmarks: DataFrame, team_count: int) -> DataFrame:
    """Return each competition's scoring and draw rates for editions with ``team_count`` teams."""
    draws = F.sum(col("matches") * col("draw_pct"))
    draw_pct = rounded_ratio(draws, F.sum("matches"), 3).cast("decimal(4,3)")
    era_editions = benchmarks.filter(
        (col("teams") == team_count) & (col("matches") > 0)
    )
    return _pool_editions(era_editions, draw_pct=draw_pct).drop("goals")


def editions_at_or_above(
    benchmarks: DataFrame, threshold: Decimal | float | str
) -> DataFrame:
    """Return editions with at least ``threshold`` goals per match; ``recency`` 1 is the latest."""
    recency_window = Window.partitionBy("competition_id").orderBy(desc("year"))
    return benchmarks.filter(col("goals_per_match") >= Decimal(str(threshold))).select(
        *EDITION_COLUMNS,
        "host_country",
        "goals_per_match",
        row_number().over(recency_window).alias("recency"),
    )


def edition_trend(editions: DataFrame) -> DataFrame:
    """Return each edition's scoring rate, rank and gap to the competition's latest edition."""
    competition_window = Window.partitionBy("competition_id")
    rate = col("goals_per_match")
    current_rate = max_by(rate, "year").over(competition_window)
    return (
        editions.filter(col("matches") > 0)
        .select(
            *EDITION_COLUMNS,
            rounded_ratio("goals", "matches", 3).alias("goals_per_match"),
        )
        .select(
            "*",
            rank().over(competition_window.orderBy(rate.desc())).alias("rate_rank"),
            (col("year") == F.max("year").over(competition_window)).alias("is_current"),
            current_rate.alias("current_rate"),
            (rate - current_rate).cast("decimal(18,3)").alias("gap"),
        )
    )


def highest_scoring_since(editions: DataFrame) -> DataFrame:
    """Return the latest prior edition to reach each edition's rate, and the pooled prior rate.

    The headline rate is rounded to two decimals, as quoted; prior editions are compared at three.
    """
    prior_window = _earlier_editions_window()
    edition_struct = struct("year", rounded_ratio("goals", "matches", 3).alias("rate"))
    earlier_rate = rounded_ratio(
        F.sum("goals").over(prior_window), F.sum("matches").over(prior_window), 2
    )
    with_history = editions.filter(col("matches") > 0).select(
        *EDITION_COLUMNS,
        rounded_ratio("goals", "matches", 2).alias("goals_per_match"),
        collect_list(edition_struct).over(prior_window).alias("past"),
        earlier_rate.alias("earlier_rate"),
    )
    latest_at_or_above = array_max(
        F.filter("past", lambda edition: edition.rate >= col("goals_per_match"))
    )
    return with_history.select(
        *EDITION_COLUMNS,
        "goals_per_match",
        latest_at_or_above["year"].alias("since_year"),
        latest_at_or_above["rate"].alias("since_rate"),
        "earlier_rate",
    )


def with_earlier_editions_at_or_above(benchmarks: DataFrame) -> DataFrame:
    """Add ``headline_rate`` (two decimals) and ``as_high``, the prior editions at or above it."""
    edition_struct = make_struct(
        year=col("year"), host=col("host_country"), rate=col("goals_per_match")
    )
    prior_at_or_above = F.filter(
        "past", lambda edition: edition.rate >= col("headline_rate")
    )
    return (
        benchmarks.withColumn("headline_rate", rounded_ratio("goals", "matches", 2))
        .withColumn(
            "past", collect_list(edition_struct).over(_earlier_editions_window())
        )
        .withColumn("as_high", prior_at_or_above)
        .drop("past")
    )


def _earlier_editions_window() -> WindowSpec:
    by_year = Window.partitionBy("competition_id").orderBy("year")
    return by_year.rowsBetween(Window.unboundedPreceding, -1)
