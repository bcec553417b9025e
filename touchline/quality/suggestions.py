"""Suggested fixes for manual review and entry. Nothing in this module modifies a table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, count, sort_array, when

from touchline.functions.numbers import null_to_zero
from touchline.functions.text import name_key
from touchline.model.repairs import get_name_fixes
from touchline.model.terms import match_goals
from touchline.operators.chains import resolve_chains
from touchline.operators.cleaning import normalize_keys
from touchline.operators.joins import join_lookup
from touchline.operators.reshape import explode_structs, evaluate_once, make_struct
from touchline.sources.schemas import EDITION_COLUMNS


def _team_pair_key(team_column: str, opponent_column: str) -> Column:
    """Build a join key from two teams' name keys, sorted to ignore home/away order."""
    return sort_array(array(name_key(team_column), name_key(opponent_column)))


def _unique_candidate(column: str) -> Column:
    """Aggregate to the column's value if the group has exactly one row, otherwise null."""
    return when(count("*") == 1, F.min(column))


def find_goal_reassignments(goals: DataFrame, matches: DataFrame) -> DataFrame:
    """Find goals assigned to a match between other teams, and suggest the correct match.

    A candidate is a match between the goal's two teams, in the same edition, with fewer goal
    records than its score. Candidates are aggregated per team pair, never expanded per goal.
    """
    fixtures = evaluate_once(
        matches, pairing=_team_pair_key("home_team", "away_team")
    ).select("match_no", *EDITION_COLUMNS, "pairing", match_goals().alias("declared"))
    keyed_goals = evaluate_once(
        goals, pairing=_team_pair_key("scored_for", "scored_ag")
    )
    mismatched_goals = (
        keyed_goals.filter(~array_contains("pairing", ""))
        .join(fixtures.withColumnRenamed("pairing", "filed_pairing"), "match_no")
        .filter(col("pairing") != col("filed_pairing"))
    )
    join_keys = ["match_no", "pairing"]
    candidates = (
        fixtures.join(keyed_goals.groupBy(join_keys).count(), join_keys, "left")
        .filter(col("declared") > null_to_zero("count"))
        .groupBy(*EDITION_COLUMNS, "pairing")
        .agg(
            count("*").alias("candidates"),
            _unique_candidate("match_no").alias("suggested_match_no"),
        )
    )
    return join_lookup(
        mismatched_goals, candidates, [*EDITION_COLUMNS, "pairing"]
    ).select(
        "goal_no",
        col("match_no").alias("filed_match_no"),
        null_to_zero("candidates").alias("candidates"),
        "suggested_match_no",
    )


def find_alias_candidates(
    matches: DataFrame, teams: DataFrame, venues: DataFrame
) -> DataFrame:
    """Find unknown team and stadium names, suggesting a known name if exactly one shares the key."""

    def unpivot_names(df: DataFrame, **column_kinds: str) -> DataFrame:
        return df.select(
            explode_structs(
                make_struct(kind=kind, name=col(column))
                for column, kind in column_kinds.items()
            )
        )

    used_names = unpivot_names(
        matches, home_team="team", away_team="team", stadium="stadium"
    ).dropna()
    known_names = (
        unpivot_names(teams, team_name="team")
        .unionByName(unpivot_names(venues, stadium_name="stadium"))
        .distinct()
    )
    unknown_names = (
        used_names.groupBy("kind", "name")
        .agg(count("*").alias("n"))
        .join(known_names, ["kind", "name"], "left_anti")
    )
    candidates = (
        normalize_keys(known_names, {"key": "name"})
        .groupBy("kind", "key")
        .agg(
            count("*").alias("candidates"),
            _unique_candidate("name").alias("right_name"),
        )
    )
    return join_lookup(
        normalize_keys(unknown_names, {"key": "name"}), candidates, ["kind", "key"]
    ).select(
        "kind",
        col("name").alias("wrong_name"),
        "n",
        null_to_zero("candidates").alias("candidates"),
        "right_name",
    )


def resolve_aliases(fixes: DataFrame) -> DataFrame:
    """Resolve each alias transitively to its final name, or flag it as a cycle.

    The repairs replace a name only once, so a chain of two or more hops needs a direct fix.
    """
    resolved = resolve_chains(
        get_name_fixes(fixes), "wrong_name", "right_name", within=["kind"]
    )
    return resolved.withColumnRenamed("right_name", "final_name")
