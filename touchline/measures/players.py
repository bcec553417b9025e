"""Player-level measures.

``facts`` is the player fact table or any aggregate of it. ``appearances`` must have one row per
player key and match, as returned by ``aggregate_appearances``. Facts are aggregated before the
name lookup, so a hot key contributes a single row to the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    greatest,
    grouping,
    least,
    lit,
    when,
)

from touchline.functions.columns import not_null, sums
from touchline.functions.numbers import AMOUNT_TYPE, safe_divide, total
from touchline.model.dimensions import deduplicate_players_by_key, with_match_columns
from touchline.model.terms import (
    GOALKEEPER,
    GROUP_STAGE,
    KNOCKOUTS,
    PLAYER_METRICS,
    contributions,
)
from touchline.operators.joins import join_lookup
from touchline.operators.ranking import top_k
from touchline.operators.reshape import (
    explode_structs,
    evaluate_once,
    make_struct,
    union_all,
)

RATE_COLUMNS = tuple(f"{metric}_per_match" for metric in PLAYER_METRICS)

_NAME_AND_TEAM = ("player_name", "team_name")


def goal_contributions(
    facts: DataFrame, dim_players: DataFrame, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` registered players by goals plus assists, keeping ties at the cutoff."""
    totals = (
        facts.groupBy(*by, "player_key")
        .agg(*sums("goals", "assists"))
        .withColumn("contributions", contributions())
        .filter(col("contributions") > 0)
    )
    enriched_totals = join_lookup(
        totals,
        deduplicate_players_by_key(dim_players, _NAME_AND_TEAM),
        ["player_key"],
        "inner",
    )
    return top_k(
        enriched_totals, k, [desc("contributions")], by, keep_ties=True
    ).select(
        *by,
        "player_key",
        *_NAME_AND_TEAM,
        "goals",
        "assists",
        "contributions",
        col("place").alias("player_rank"),
    )


def goals_above_expected(facts: DataFrame, dim_players: DataFrame, k: int) -> DataFrame:
    """Return the top and bottom ``k`` registered players by goals minus expected goals."""
    finishers = (
        facts.groupBy("player_key")
        .agg(*sums("goals", "assists"), F.sum("xg").cast(AMOUNT_TYPE).alias("xg"))
        .withColumn("delta", (col("goals") - col("xg")).cast(AMOUNT_TYPE))
        .join(deduplicate_players_by_key(dim_players, ["player_name"]), "player_key")
    )
    best_and_worst = union_all(
        top_k(finishers, k, [order, "player_key"]).withColumn(
            "direction", lit(direction)
        )
        for direction, order in {"best": desc("delta"), "worst": asc("delta")}.items()
    )
    return best_and_worst.select(
        "direction",
        "place",
        "player_key",
        "player_name",
        "goals",
        "assists",
        "xg",
        "delta",
    )


def goalkeeper_saves(
    appearances: DataFrame, dim_players: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` registered goalkeepers by saves."""
    goalkeepers = deduplicate_players_by_key(
        dim_players.filter(col("playing_role") == GOALKEEPER), _NAME_AND_TEAM
    )
    totals = (
        appearances.groupBy("player_key")
        .agg(count("match_no").alias("matches"), F.sum("gk_saves").alias("saves"))
        .join(goalkeepers, "player_key")
    )
    return top_k(totals, k, [desc("saves"), "player_key"]).select(
        "place", "player_key", *_NAME_AND_TEAM, "matches", "saves"
    )


def stage_split(appearances: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each player's match count and goals plus assists for the group stage and knockouts."""
    stages = {"group": GROUP_STAGE, "knockout": KNOCKOUTS}
    agg_exprs = []
    for label, stage in stages.items():
        in_stage = col("match_type") == stage
        agg_exprs.append(count_if(in_stage).alias(f"{label}_matches"))
        agg_exprs.append(
            total(when(in_stage, contributions())).alias(f"{label}_contributions")
        )
    return (
        with_match_columns(appearances, matches, ["match_type"])
        .filter(
            col("player_key").isNotNull() & col("match_type").isin(*stages.values())
        )
        .groupBy("player_key")
        .agg(*agg_exprs)
    )


def per_match_rates(appearances: DataFrame) -> DataFrame:
    """Return player metrics per appearance. Minutes are not recorded, ruling out per-90 rates."""
    rates = [
        safe_divide(F.sum(metric), count("*")).alias(name)
        for metric, name in zip(PLAYER_METRICS, RATE_COLUMNS)
    ]
    return (
        appearances.filter(not_null("player_key", "match_no"))
        .groupBy("player_key")
        .agg(count("*").alias("appearances"), *rates)
    )


def totals_by_filter_combination(
    facts: DataFrame, dim_players: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return totals for registered players by every combination of team, position and stage.

    ``fact_rows`` is the source row count behind each row of ``facts``. A player key has one team
    and position but may appear in several stages. Rolling up the stage first leaves one row per
    key in every group, so distinct players can be counted without a distinct aggregation.
    """
    agg_exprs = sums("fact_rows", "goals", "assists", "xg", "gk_saves")
    player_totals = (
        with_match_columns(facts, matches, ["match_type"])
        .groupingSets(
            [["player_key", "match_type"], ["player_key"]], "player_key", "match_type"
        )
        .agg((grouping("match_type") == 0).alias("by_stage"), *agg_exprs)
    )
    stage_cols = ["by_stage", "match_type"]
    player_cols = ["team_name", "playing_role"]
    grouping_sets = [
        stage_cols + subset
        for subset in ([], ["team_name"], ["playing_role"], player_cols)
    ]
    totals = (
        join_lookup(
            player_totals,
            deduplicate_players_by_key(dim_players, player_cols),
            ["player_key"],
            "inner",
        )
        .groupingSets(grouping_sets, *stage_cols, *player_cols)
        .agg(
            (grouping("team_name") == 0).alias("by_team"),
            (grouping("playing_role") == 0).alias("by_role"),
            count("*").alias("players"),
            *agg_exprs,
        )
    )
    return totals.withColumn("xg", col("xg").cast(AMOUNT_TYPE)).select(
        *("by_team", "by_role", "by_stage", "team_name", "playing_role", "match_type"),
        *("players", "fact_rows", "goals", "assists", "xg", "gk_saves"),
    )


def assist_partnerships(fact_goals: DataFrame, min_goals: int = 2) -> DataFrame:
    """Return assister-scorer pairs with at least ``min_goals`` goals, with reverse-pair counts."""
    keyed_goals = evaluate_once(
        fact_goals, creator=col("assist_key"), scorer=col("scorer_key")
    )
    creator = col("creator")
    scorer = col("scorer")
    assisted_goals = keyed_goals.filter(
        (scorer != "") & (creator != scorer) & ~col("is_own_goal").eqNullSafe(True)
    )
    # Count both directions of a pair in one row to avoid a self-join.
    pair_counts = assisted_goals.groupBy(
        least(creator, scorer).alias("one"), greatest(creator, scorer).alias("other")
    ).agg(
        count_if(creator < scorer).alias("given"),
        count_if(creator > scorer).alias("taken"),
    )

    def make_pair_struct(*columns: str) -> Column:
        field_names = ("assist_key", "scorer_key", "goals", "reverse_goals")
        return make_struct(**dict(zip(field_names, map(col, columns))))

    forward_pair = make_pair_struct("one", "other", "given", "taken")
    reverse_pair = make_pair_struct("other", "one", "taken", "given")
    partnerships = pair_counts.select(
        explode_structs([forward_pair, reverse_pair])
    ).filter(col("goals") >= min_goals)
    assist_counts = assisted_goals.groupBy(creator.alias("assist_key")).count()
    return join_lookup(partnerships, assist_counts, ["assist_key"], "inner").select(
        *partnerships.columns, safe_divide("goals", "count").alias("share_of_assists")
    )
