"""Merge attack and defence statistics into the player-match fact table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from touchline.functions.numbers import AMOUNT_TYPE, total
from touchline.functions.text import empty_to_null, name_key
from touchline.model.terms import ATTACK_METRICS, DEFENCE_METRICS, PLAYER_METRICS
from touchline.operators.joins import merge_same_grain
from touchline.operators.reshape import evaluate_once

ATTACK = "attack"
DEFENCE = "defence"
APPEARANCE_KEY = ("match_no", "player_key")


def union_player_stats(attack_stats: DataFrame, defence_stats: DataFrame) -> DataFrame:
    """Union both tables, tagging each row with its ``side``; the other side's metrics are null."""
    return attack_stats.withColumn("side", lit(ATTACK)).unionByName(
        defence_stats.withColumn("side", lit(DEFENCE)), allowMissingColumns=True
    )


def with_player_key(player_stats: DataFrame) -> DataFrame:
    """Add ``player_key``, which is '' for a missing name."""
    return evaluate_once(player_stats, player_key=name_key("player_name"))


def fact_player_match(attack_stats: DataFrame, defence_stats: DataFrame) -> DataFrame:
    """Full outer join attack and defence statistics on match and player key.

    Missing metrics default to 0. Rows without a name join on the empty key, output as null.
    """

    def select_stats(df: DataFrame, side: str, metrics: tuple[str, ...]) -> DataFrame:
        key = name_key("player_name")
        team = col("team_name")
        return df.select(
            "match_no", key.alias("player_key"), team.alias(side), *metrics
        )

    merged = merge_same_grain(
        select_stats(attack_stats, ATTACK, ATTACK_METRICS),
        select_stats(defence_stats, DEFENCE, DEFENCE_METRICS),
        APPEARANCE_KEY,
        by_range=True,
    )
    return _to_fact_rows(merged.withColumn("team_name", coalesce(ATTACK, DEFENCE)))


def build_unpaired_facts(player_stats: DataFrame) -> DataFrame:
    """Build fact rows from unioned statistics known to have no matching row on the other side."""
    return _to_fact_rows(with_player_key(player_stats))


def _to_fact_rows(df: DataFrame) -> DataFrame:
    dtypes = dict(df.dtypes)
    return df.select(
        empty_to_null(col("player_key")).alias("player_key"),
        "team_name",
        "match_no",
        *[
            coalesce(name, lit(0).cast(dtypes[name])).alias(name)
            for name in PLAYER_METRICS
        ],
    )


def merge_player_stats(player_stats: DataFrame) -> DataFrame:
    """Build ``fact_player_match`` from statistics that are already unioned."""
    side = col("side")
    return fact_player_match(
        player_stats.filter(side == ATTACK), player_stats.filter(side == DEFENCE)
    )


def aggregate_appearances(facts: DataFrame) -> DataFrame:
    """Sum the player fact's metrics per player key and match, counting rows as ``fact_rows``."""
    return facts.groupBy(*APPEARANCE_KEY).agg(
        count("*").alias("fact_rows"),
        *[F.sum(name).cast(_sum_type(name)).alias(name) for name in PLAYER_METRICS],
    )


def appearances(player_stats: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Compute the ``aggregate_appearances`` result from keyed statistics without building the fact.

    Joining m attack rows to n defence rows yields m * n fact rows, repeating each attack value
    n times and each defence value m times. A single aggregation can therefore replace the join and
    avoid fan-out on duplicate keys. Columns in ``keep`` must be functionally dependent on the key.
    """
    sums = player_stats.groupBy(*keep, *APPEARANCE_KEY).agg(
        *[count_if(col("side") == side).alias(side) for side in (ATTACK, DEFENCE)],
        *[total(name).cast(_sum_type(name)).alias(name) for name in PLAYER_METRICS],
    )
    attack_count = col(ATTACK)
    defence_count = col(DEFENCE)
    is_paired = col("match_no").isNotNull() & (attack_count > 0) & (defence_count > 0)

    def scale_metric(name: str, fanout: Column) -> Column:
        scaled = (col(name) * fanout).cast(_sum_type(name))
        return when(is_paired & (fanout > 1), scaled).otherwise(col(name)).alias(name)

    return sums.select(
        "match_no",
        empty_to_null(col("player_key")).alias("player_key"),
        when(is_paired, attack_count * defence_count)
        .otherwise(attack_count + defence_count)
        .alias("fact_rows"),
        *[scale_metric(name, defence_count) for name in ATTACK_METRICS],
        *[scale_metric(name, attack_count) for name in DEFENCE_METRICS],
        *keep,
    )


def _sum_type(metric: str) -> str:
    return AMOUNT_TYPE if metric == "xg" else "bigint"
