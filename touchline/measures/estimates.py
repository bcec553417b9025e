"""Approximate aggregations for large datasets. Tasks shuffle fixed-size sketches, not raw values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from touchline.functions.numbers import AMOUNT_TYPE, total
from touchline.model.dimensions import with_match_columns

# 2^14 registers give a standard error of 0.8%; small squads are counted almost exactly.
_SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def distinct_players(lineups_df: DataFrame) -> DataFrame:
    """Estimate the distinct player count per team. The row with a null team covers all teams."""
    team_sketches_df = (
        lineups_df.filter(col("team_name").isNotNull() & (col("player_key") != ""))
        .groupBy("team_name")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("player_key", _SKETCH_BITS).alias("sketch"),
        )
    )
    overall_sketch_df = team_sketches_df.agg(
        total("row_count").alias("row_count"), hll_union_agg("sketch").alias("sketch")
    )
    return team_sketches_df.unionByName(
        overall_sketch_df, allowMissingColumns=True
    ).select(
        "team_name", "row_count", hll_sketch_estimate("sketch").alias("approx_players")
    )


def stat_quantiles(
    match_stats_df: DataFrame,
    matches_df: DataFrame,
    measures: Sequence[str] = ("possession", "xg", "shots", "fouls"),
    percentiles: Sequence[int] = (20, 40, 60, 80),
) -> DataFrame:
    """Compute approximate percentiles per competition and statistic, without interpolation."""
    unpivoted_df = (
        with_match_columns(match_stats_df, matches_df, ["competition_id"])
        .select("competition_id", *[col(name).cast(AMOUNT_TYPE) for name in measures])
        .unpivot("competition_id", list(measures), "measure", "value")
        .filter(col("value").isNotNull())
    )
    quantiles = percentile_approx(
        "value", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return (
        unpivoted_df.groupBy("competition_id", "measure")
        .agg(count("*").alias("n"), quantiles.alias("edges"))
        .select(
            "*",
            inline(arrays_zip(lit(list(percentiles)), "edges")).alias("pct", "edge"),
        )
        .select("competition_id", "measure", "pct", "n", "edge")
    )
