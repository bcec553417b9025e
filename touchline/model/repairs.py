"""Apply manual data corrections.

Fixes are stored in a table rather than hard-coded in a script, so every load replays the same list.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit, max_by, struct

from touchline.functions.columns import not_null
from touchline.operators.cleaning import apply_aliases, canonicalize_case, patch_by_key
from touchline.operators.reshape import changed_cells
from touchline.sources.schemas import EDITION_COLUMNS

# Maps each kind of name fix to the match columns it corrects.
ALIASED_COLUMNS = {
    "team": ("home_team", "away_team", "winner"),
    "stadium": ("stadium",),
}


def _get_active_fixes(
    fixes: DataFrame, key: Sequence[str], value_col: str
) -> DataFrame:
    """Return the latest fix per key, ignoring fixes with a null key or value."""
    complete_fixes = fixes.filter(not_null(*key, value_col))
    return complete_fixes.groupBy(*key).agg(
        max_by(value_col, "fix_id").alias(value_col)
    )


def get_name_fixes(fixes: DataFrame) -> DataFrame:
    """Return the active team and stadium fixes as (kind, wrong_name, right_name)."""
    name_fixes = fixes.filter(col("kind").isin(*ALIASED_COLUMNS))
    return _get_active_fixes(name_fixes, ["kind", "wrong_name"], "right_name")


def repair_goals(goals: DataFrame, fixes: DataFrame, sieved: bool = False) -> DataFrame:
    """Reassign goals recorded against the wrong match and normalize the case of ``goal_type``."""
    goal_fixes = _get_active_fixes(
        fixes.filter(col("kind") == "goal"), ["goal_no"], "match_no"
    )
    patched = patch_by_key(goals, "goal_no", "match_no", goal_fixes, sieved)
    return canonicalize_case(patched, ["goal_type"])


def repair_matches(
    matches: DataFrame, fixes: DataFrame, sieved: bool = False
) -> DataFrame:
    """Replace the misspelt team and stadium names that have a fix.

    Spark prunes the repair from the plan when a query reads none of these columns.
    """
    key = ["match_no", *EDITION_COLUMNS]
    return apply_aliases(matches, key, ALIASED_COLUMNS, get_name_fixes(fixes), sieved)


def change_log(goals: DataFrame, matches: DataFrame, fixes: DataFrame) -> DataFrame:
    """Return one row per raw table cell whose value is changed by the repairs."""

    def diff_table(
        table_name: str,
        raw_df: DataFrame,
        key: str,
        repair_fn: Callable[[DataFrame, DataFrame], DataFrame],
        columns: Sequence[str],
    ) -> DataFrame:
        repaired = repair_fn(raw_df.withColumn("_raw", struct(*columns)), fixes)
        return repaired.select(
            lit(table_name).alias("table_name"),
            col(key).alias("row_id"),
            inline(changed_cells(col("_raw"), struct(*columns), columns)),
        )

    name_cols = [column for columns in ALIASED_COLUMNS.values() for column in columns]
    goal_changes = diff_table(
        "goals", goals, "goal_no", repair_goals, ["match_no", "goal_type"]
    )
    match_changes = diff_table(
        "match_results", matches, "match_no", repair_matches, name_cols
    )
    return goal_changes.unionByName(match_changes)
