"""Team-level measures.

``sides`` has two rows per match; ``facts`` is the team fact table, which adds match statistics.
Rates are ratios of sums, and ``by`` adds grouping columns, such as the edition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from touchline.functions.bands import Bands
from touchline.functions.columns import alias_columns, not_null
from touchline.functions.numbers import AMOUNT_TYPE, null_to_zero, safe_divide, total
from touchline.model.team_facts import filter_played_sides
from touchline.model.terms import (
    DRAW,
    GROUP_STAGE,
    LOSS,
    POSSESSION_BANDS,
    WIN,
    side_is_scored,
)
from touchline.operators.joins import join_lookup
from touchline.operators.ranking import rank_scores
from touchline.operators.reshape import count_by_band
from touchline.sources.schemas import EDITION_COLUMNS
from touchline.sources.scratch import materialize


def _outcome_conditions() -> dict[str, Column]:
    outcome = col("outcome")
    return {"wins": outcome == WIN, "draws": outcome == DRAW, "losses": outcome == LOSS}


def _won_shootout() -> Column:
    return (col("outcome") == DRAW) & col("advanced")


def shot_conversion(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each team's goals per shot, over matches where both are non-null."""
    return (
        facts.filter(not_null("team", "goals_for", "shots"))
        .groupBy(*by, "team")
        .agg(F.sum("goals_for").alias("goals"), F.sum("shots").alias("shots"))
        .withColumn("conversion", safe_divide("goals", "shots"))
    )


def team_finishing(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compare each team's goals with its expected goals, over matches where both are non-null."""
    return (
        facts.filter(not_null("team", "goals_for", "xg"))
        .groupBy(*by, "team")
        .agg(
            F.sum("goals_for").alias("goals"), F.sum("xg").cast(AMOUNT_TYPE).alias("xg")
        )
        .withColumn("delta", (col("goals") - col("xg")).cast(AMOUNT_TYPE))
        .withColumn("below_expected", col("delta") < 0)
    )


def fouls_per_match(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each team's fouls per match, ignoring nulls so they do not lower the rate."""
    return (
        facts.filter(not_null("team"))
        .groupBy(*by, "team")
        .agg(
            count("*").alias("matches"),
            count("fouls").alias("matches_with_fouls"),
            total("fouls").alias("fouls"),
        )
        .withColumn("fouls_per_match", safe_divide("fouls", "matches_with_fouls"))
    )


def win_rate_by_possession(
    facts: DataFrame, by: Sequence[str] = (), bands: Bands = POSSESSION_BANDS
) -> DataFrame:
    """Return the win rate in decided matches per possession band. Shootouts count as draws."""
    valid_facts = facts.filter(not_null("possession") & side_is_scored())
    return (
        count_by_band(
            valid_facts,
            bands.label(col("possession")),
            bands.labels,
            by,
            **_outcome_conditions(),
        )
        .drop("all_rows")
        .withColumn("win_rate", safe_divide("wins", col("wins") + col("losses")))
    )


def team_records(
    sides: DataFrame, by: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Aggregate matches, wins, draws, losses, goals for and against, and ``extra_aggs`` by team."""
    return (
        filter_played_sides(sides)
        .groupBy(*by, "team")
        .agg(
            count("*").alias("played"),
            *[
                count_if(condition).alias(name)
                for name, condition in _outcome_conditions().items()
            ],
            F.sum("goals_for").alias("goals_for"),
            F.sum("goals_against").alias("goals_against"),
            *alias_columns(extra_aggs),
        )
    )


def all_time_records(sides: DataFrame) -> DataFrame:
    """Return ``team_records`` with a count of shootout wins. All measures are additive."""
    return team_records(sides, shootout_wins=count_if(_won_shootout()))


def edition_goal_totals(sides: DataFrame) -> DataFrame:
    """Return ``matches`` played and goals ``scored`` and ``conceded`` per edition and team."""
    return team_records(sides, EDITION_COLUMNS).select(
        *EDITION_COLUMNS,
        "team",
        col("played").alias("matches"),
        col("goals_for").alias("scored"),
        col("goals_against").alias("conceded"),
    )


def average_team(goal_totals: DataFrame) -> DataFrame:
    """Return each edition's mean goals scored and conceded from ``edition_goal_totals``."""
    return goal_totals.groupBy(*EDITION_COLUMNS).agg(
        safe_divide(F.sum("scored"), count("*")).alias("avg_scored"),
        safe_divide(F.sum("conceded"), count("*")).alias("avg_conceded"),
    )


def attack_defence_quadrants(sides: DataFrame) -> DataFrame:
    """Classify each team by whether it scored and conceded more than the edition average."""
    totals = edition_goal_totals(sides).drop("matches")
    scored_above_avg = col("scored") > col("avg_scored")
    conceded_above_avg = col("conceded") > col("avg_conceded")
    quadrant = (
        when(scored_above_avg & conceded_above_avg, "open")
        .when(scored_above_avg, "dominant")
        .when(conceded_above_avg, "leaky")
        .otherwise("quiet")
    )
    return join_lookup(
        totals, average_team(totals), EDITION_COLUMNS, "inner"
    ).withColumn("quadrant", quadrant)


def podium_profile(dim_podium: DataFrame, sides: DataFrame) -> DataFrame:
    """Return goals scored, goals conceded and scoring rank for each edition's top four."""
    totals = materialize(edition_goal_totals(sides))
    podium_teams = dim_podium.filter(not_null("team")).select(
        *EDITION_COLUMNS, "pos_order", "position", "team"
    )
    profiles = (
        podium_teams.distinct()
        .join(totals, [*EDITION_COLUMNS, "team"], "left")
        .withColumns(
            {name: null_to_zero(name) for name in ("matches", "scored", "conceded")}
        )
    )
    # A podium team with no scored match is missing from the totals, so 0 goals also needs a rank.
    scores = totals.unionByName(
        podium_teams.select(*EDITION_COLUMNS, lit(0).alias("scored")),
        allowMissingColumns=True,
    )
    ranks = rank_scores(
        scores, EDITION_COLUMNS, ["scored"], competes=col("team").isNotNull()
    )
    return join_lookup(profiles, ranks, [*EDITION_COLUMNS, "scored"]).select(
        *podium_teams.columns,
        "matches",
        "scored",
        "conceded",
        col("place").alias("scored_rank"),
    )


def shootout_outcomes(sides: DataFrame) -> DataFrame:
    """Return the teams that advanced from a drawn match."""
    return sides.filter(_won_shootout()).select(
        "match_no",
        *EDITION_COLUMNS,
        "group_name",
        "is_home",
        "team",
        "opponent",
        col("goals_for").alias("goals_each"),
        "result_in",
    )


def group_standings(sides: DataFrame) -> DataFrame:
    """Rank each group's teams by points, goal difference and goals scored. Ties share a rank."""
    group_cols = (*EDITION_COLUMNS, "group_name")
    rank_cols = ("points", "goal_diff", "goals_for")
    group_sides = sides.filter(
        not_null("group_name") & (col("match_type") == GROUP_STAGE)
    )
    goal_diff = F.sum("goals_for") - F.sum("goals_against")
    records = materialize(
        team_records(
            group_sides, group_cols, goal_diff=goal_diff, points=F.sum("points")
        )
    )
    ranks = rank_scores(records, group_cols, rank_cols)
    return join_lookup(records, ranks, group_cols + rank_cols).select(
        *records.columns, "place"
    )
