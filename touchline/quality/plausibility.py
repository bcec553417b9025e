"""Checks for inconsistent or duplicate rows that pass type and key validation."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, xxhash64

from touchline.functions.columns import not_null
from touchline.functions.text import name_key
from touchline.model.team_facts import TEAM_STATISTICS
from touchline.model.terms import (
    ATTACK_METRICS,
    DEFENCE_METRICS,
    DRAW,
    SHOOTOUT,
    match_is_scored,
)
from touchline.operators.joins import join_lookup
from touchline.operators.reshape import evaluate_once, union_all
from touchline.sources.schemas import EDITION_COLUMNS
from touchline.sources.scratch import materialize
from touchline.sources.tables import Tables


def result_contradictions(matches: DataFrame) -> DataFrame:
    """Return scored matches with an inconsistent ``winner``, with the reason in ``problem``.

    The podium and the ``advanced`` flag derive from ``winner``, so these errors propagate to them.
    Name errors are classified separately from true contradictions: the winner has the right name
    key but a different spelling, a possible winner has no name, or the winner is neither team.
    """
    team_keys = {side: name_key(f"{side}_team") for side in ("home", "away")}
    keyed_df = evaluate_once(
        matches.filter(match_is_scored()), filed=name_key("winner"), **team_keys
    )
    home_goals, away_goals, winner, winner_key = map(
        col, ("htg", "atg", "winner", "filed")
    )
    is_tied = home_goals == away_goals
    is_shootout = col("result_in").eqNullSafe(SHOOTOUT)
    is_draw = is_tied & ~is_shootout
    recorded_as_draw = winner_key == DRAW.upper()

    def any_possible_winner(predicate: Callable[[str], Column]) -> Column:
        return (home_goals >= away_goals) & predicate("home") | (
            away_goals >= home_goals
        ) & predicate("away")

    is_valid_winner = any_possible_winner(lambda side: winner == col(f"{side}_team"))
    problem = (
        when(winner_key == "", "no_winner")
        .when(is_draw & ~recorded_as_draw, "winner_of_draw")
        .when(is_draw, when(winner != DRAW, "winner_misspelt"))
        .when(is_valid_winner, when(~is_tied & is_shootout, "shootout_without_draw"))
        .when(
            any_possible_winner(lambda side: winner_key == col(side)), "winner_misspelt"
        )
        .when(is_tied & recorded_as_draw, "shootout_without_winner")
        .when(
            recorded_as_draw | winner_key.isin(col("home"), col("away")),
            "winner_against_score",
        )
        .when(any_possible_winner(lambda side: col(side) == ""), "team_unnamed")
        .otherwise("winner_unknown")
    )
    result_cols = ("home_team", "htg", "atg", "away_team", "winner", "result_in")
    classified_df = keyed_df.select(
        "match_no", *EDITION_COLUMNS, *result_cols, problem.alias("problem")
    )
    return classified_df.filter(col("problem").isNotNull())


def repeated_goals(fact_goals: DataFrame) -> DataFrame:
    """Return goals with the same match, scorer, half and minute as a lower-numbered goal.

    Half and minute use null-safe equality; goals without a match or scorer are excluded.
    """
    dedup_key = struct("match_no", "scorer_key", "half", "minute").alias("moment")
    goals = materialize(
        fact_goals.filter(not_null("match_no")).select("goal_no", dedup_key)
    )
    duplicate_keys = (
        goals.filter(col("moment.scorer_key") != "")
        .groupBy("moment")
        .agg(F.min("goal_no").alias("first_goal_no"), count("*").alias("filings"))
        .filter(col("filings") > 1)
    )
    duplicates = join_lookup(goals, duplicate_keys, ["moment"], "inner").filter(
        "goal_no > first_goal_no"
    )
    return duplicates.select("goal_no", "first_goal_no", "moment.*")


def repeated_statistics(tables: Tables) -> DataFrame:
    """Return teams and player keys (``subject``) that have multiple rows for one match.

    Duplicates fan out in the fact tables. Most are exact copies; ``conflicting`` ones need manual
    review to determine the correct values or team. Unnamed players share the empty key.
    """

    def find_duplicates(
        table: str, subject: Column, value_cols: tuple[str, ...]
    ) -> DataFrame:
        row_hash = xxhash64(*map(xxhash64, value_cols))
        return (
            evaluate_once(tables[table], subject=subject, version=row_hash)
            .filter(not_null("match_no", "subject"))
            .groupBy(lit(table).alias("table_name"), "match_no", "subject")
            .agg(
                count("*").alias("row_count"),
                (F.min("version") != F.max("version")).alias("conflicting"),
            )
            .filter(col("row_count") > 1)
        )

    player_key = name_key("player_name")
    return union_all(
        [
            find_duplicates("match_stats", col("team"), TEAM_STATISTICS),
            find_duplicates(
                "attack_stats", player_key, (*ATTACK_METRICS, "bcm", "team_name")
            ),
            find_duplicates(
                "defence_stats", player_key, (*DEFENCE_METRICS, "team_name")
            ),
        ]
    )
