"""Reconciliation of measures that are recorded in more than one source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from touchline.functions.columns import alias_columns, not_null, sums
from touchline.functions.numbers import null_to_zero, rounded_ratio, total
from touchline.functions.text import name_key
from touchline.model.dimensions import with_match_columns
from touchline.model.player_facts import APPEARANCE_KEY
from touchline.model.team_facts import TEAM_STATISTICS
from touchline.model.terms import PLAYER_METRICS, match_goals, match_is_scored
from touchline.operators.joins import join_lookup, build_bitmap_filter
from touchline.operators.reconcile import find_value_mismatches, find_discrepancies
from touchline.operators.reshape import explode_structs, evaluate_once, make_struct
from touchline.sources.schemas import EDITION_COLUMNS
from touchline.sources.scratch import materialize

_TEAM_KEY = (*EDITION_COLUMNS, "team")
_PLAYER_KEY = (*EDITION_COLUMNS, "player_key")


def team_shots(
    match_stats: DataFrame, matches: DataFrame, team_totals: DataFrame
) -> DataFrame:
    """Return teams whose summed shots in an edition differ from the provider's total."""
    computed = (
        with_match_columns(match_stats, matches)
        .groupBy(*_TEAM_KEY)
        .agg(F.sum("shots").alias("shots"))
    )
    return find_value_mismatches(computed, team_totals, _TEAM_KEY, "shots")


def team_total_discrepancies(
    team_matches: DataFrame, team_totals: DataFrame
) -> DataFrame:
    """Return all discrepancies between the team fact table and the provider's team totals."""
    measures = {
        "matches": count_distinct("match_no"),
        "goals": F.sum("goals_for"),
        # The provider reports mean possession as an integer.
        "avg_pos": rounded_ratio(F.sum("possession"), count("possession"), 0),
    } | {name: F.sum(name) for name in TEAM_STATISTICS if name != "possession"}
    computed = (
        team_matches.filter(not_null("team"))
        .groupBy(*_TEAM_KEY)
        .agg(*alias_columns(measures))
    )
    return find_discrepancies(
        computed, team_totals.filter(not_null("team")), _TEAM_KEY, list(measures)
    )


def player_goals(
    facts: DataFrame, matches: DataFrame, player_totals: DataFrame
) -> DataFrame:
    """Return players whose edition goals differ from the provider's total, using provider names."""
    computed = _aggregate_by_edition(facts, matches)
    control_totals = _key_player_totals(player_totals)
    return find_value_mismatches(
        computed, control_totals, _PLAYER_KEY, "goals", ["player"]
    ).drop("player_key")


def prefilter_goal_mismatch_candidates(
    facts: DataFrame, matches: DataFrame, player_totals: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Prefilter the stored facts and totals without changing the ``player_goals`` result.

    Most fact rows have no goals, so only the remaining rows are needed to find mismatched totals.
    """
    scoring_rows = with_match_columns(facts.filter(col("goals") != 0), matches).select(
        *_PLAYER_KEY, "goals"
    )
    control_totals = _key_player_totals(player_totals).select(
        *_PLAYER_KEY, col("goals").alias("official")
    )
    is_mismatch = (F.min("official") != total("goals")) | (
        F.max("official") != total("goals")
    )
    mismatched_keys = (
        control_totals.unionByName(scoring_rows, allowMissingColumns=True)
        .groupBy(*_PLAYER_KEY)
        .agg(is_mismatch.alias("differs"))
        .filter("differs")
    )
    is_candidate = build_bitmap_filter(
        materialize(mismatched_keys.select("player_key"))
    )
    return facts.filter(is_candidate), _key_player_totals(player_totals).filter(
        is_candidate
    ).drop("player_key")


def player_total_discrepancies(
    facts: DataFrame, matches: DataFrame, player_totals: DataFrame
) -> DataFrame:
    """Return all discrepancies between the player fact table and the provider's player totals."""
    computed = _aggregate_by_edition(facts, matches).withColumnRenamed(
        "gk_saves", "saves"
    )
    measures = [name for name in computed.columns if name not in _PLAYER_KEY]
    return find_discrepancies(
        computed, _key_player_totals(player_totals), _PLAYER_KEY, measures
    )


def _aggregate_by_edition(facts: DataFrame, matches: DataFrame) -> DataFrame:
    return (
        with_match_columns(facts.filter(col("player_key").isNotNull()), matches)
        .groupBy(*_PLAYER_KEY)
        .agg(*sums(*PLAYER_METRICS))
    )


def _key_player_totals(player_totals: DataFrame) -> DataFrame:
    keyed_df = evaluate_once(player_totals, player_key=name_key("player"))
    return keyed_df.filter(col("player_key") != "")


def goal_count_mismatches(
    matches: DataFrame, raw_goals: DataFrame, repaired_goals: DataFrame
) -> DataFrame:
    """Return matches whose goal row count differs from the score, before or after the goal fixes.

    ``status`` shows whether the fixes resolved ('cured'), caused ('broken') or left ('open') the mismatch.
    """
    all_goals = raw_goals.select("match_no", lit(False).alias("repaired")).unionByName(
        repaired_goals.select("match_no", lit(True).alias("repaired"))
    )
    goal_counts = all_goals.groupBy("match_no").agg(
        count_if(~col("repaired")).alias("counted_before"),
        count_if("repaired").alias("counted_after"),
    )
    scores = matches.filter(match_is_scored()).select(
        "match_no", match_goals().alias("declared")
    )
    valid_before, valid_after = (
        col(count_col) == col("declared")
        for count_col in ("counted_before", "counted_after")
    )
    status = when(valid_after, "cured").when(valid_before, "broken").otherwise("open")
    return (
        join_lookup(scores, goal_counts, ["match_no"])
        .withColumns(
            {name: null_to_zero(name) for name in ("counted_before", "counted_after")}
        )
        .filter(~(valid_before & valid_after))
        .withColumn("status", status)
    )


def scorer_sheet_mismatches(
    fact_goals: DataFrame, player_facts: DataFrame
) -> DataFrame:
    """Return players whose goals or assists in a match differ between the goal and player facts."""

    def make_credit(key_col: str, goals: Column | int, assists: int) -> Column:
        return make_struct(
            player_key=col(key_col), listed_goals=goals, listed_assists=assists
        )

    scorer_goals = when(col("is_own_goal"), 0).otherwise(1)
    goal_credits = fact_goals.select(
        "match_no",
        explode_structs(
            [
                make_credit("scorer_key", scorer_goals, 0),
                make_credit("assist_key", 0, 1),
            ]
        ),
    )
    player_stats = player_facts.select(
        *APPEARANCE_KEY,
        col("goals").alias("sheet_goals"),
        col("assists").alias("sheet_assists"),
    ).filter((col("sheet_goals") != 0) | (col("sheet_assists") != 0))
    count_cols = ("listed_goals", "sheet_goals", "listed_assists", "sheet_assists")
    return (
        goal_credits.unionByName(player_stats, allowMissingColumns=True)
        .filter(col("match_no").isNotNull() & (col("player_key") != ""))
        .groupBy(*APPEARANCE_KEY)
        .agg(*[total(name).alias(name) for name in count_cols])
        .filter("listed_goals != sheet_goals OR listed_assists != sheet_assists")
    )
