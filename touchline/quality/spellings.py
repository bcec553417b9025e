"""Checks for inconsistent name spellings across tables.

Names are the only join key between most tables, so a misspelling silently leaves rows unmatched.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from touchline.functions.text import (
    empty_to_null,
    is_mojibake,
    name_key,
    restore_encoding,
)
from touchline.model.repairs import ALIASED_COLUMNS, get_name_fixes
from touchline.model.star import Model
from touchline.operators.cleaning import normalize_keys
from touchline.operators.joins import join_lookup
from touchline.operators.reshape import (
    count_values,
    evaluate_once,
    stack_columns,
    union_all,
)
from touchline.sources.tables import Tables

ColumnsByTable = Mapping[str, Sequence[str]]

# The case variants that the provider is known to send and that the repairs must remove.
MISCASED_GOAL_TYPES = ("Own goal", "Free kick")

_PLAYER_NAME_COLUMNS = {
    "players": ("player_name",),
    "attack_stats": ("player_name",),
    "defence_stats": ("player_name",),
    "goals": ("scored_by", "assist_by"),
}
ALL_PLAYER_NAME_COLUMNS = _PLAYER_NAME_COLUMNS | {
    "match_results": ("potm",),
    "player_totals": ("player",),
}
ACCENTED_NAME_COLUMNS = {
    "teams": ("team_name",),
    "venues": ("stadium_name",),
} | _PLAYER_NAME_COLUMNS

# For each domain, the columns whose spellings are compared with each other.
SPELLING_DOMAINS = {
    "player": _PLAYER_NAME_COLUMNS,
    "team": {
        "teams": ("team_name",),
        "match_results": ("home_team", "away_team"),
        "match_stats": ("team",),
        "goals": ("scored_for", "scored_ag"),
    },
    "stadium": {"venues": ("stadium_name",), "match_results": ("stadium",)},
    "goal_type": {"goals": ("goal_type",)},
}

# For each kind of fix, the columns that should not contain its wrong_name.
_FIXED_NAME_COLUMNS = {
    "team": {
        "match_results": ALIASED_COLUMNS["team"],
        "goals": ("scored_for", "scored_ag"),
        "match_stats": ("team",),
        "players": ("team_name",),
        "attack_stats": ("team_name",),
        "defence_stats": ("team_name",),
    },
    "stadium": {"match_results": ALIASED_COLUMNS["stadium"]},
}


def name_keys(
    tables: Tables, columns: ColumnsByTable = ALL_PLAYER_NAME_COLUMNS
) -> DataFrame:
    """Return each distinct spelling with its key and frequency, normalizing it only once."""
    stacked = stack_columns(tables, columns)
    name_counts = stacked.groupBy(col("value").alias("name")).agg(count("*").alias("n"))
    return normalize_keys(name_counts, {"name_key": "name"}).select(
        "name", "name_key", empty_to_null(col("name_key")).alias("nullable_key"), "n"
    )


def spelling_variants(
    tables: Tables, domains: Mapping[str, ColumnsByTable] = SPELLING_DOMAINS
) -> DataFrame:
    """Return spellings that share a name key with another spelling in the same domain."""
    stacked = union_all(
        stack_columns(tables, columns).withColumn("domain", lit(domain))
        for domain, columns in domains.items()
    )
    counts = stacked.groupBy("domain", col("value").alias("spelling")).agg(
        count("*").alias("n")
    )
    spellings = evaluate_once(counts, name_key=name_key("spelling")).filter(
        "name_key != ''"
    )
    # Count on n rather than rows so that both consumers of `spellings` reuse the same shuffle.
    duplicate_keys = (
        spellings.groupBy("domain", "name_key")
        .agg(count_if(col("n") > 0).alias("variants"))
        .filter(col("variants") > 1)
    )
    return join_lookup(spellings, duplicate_keys, ["domain", "name_key"], "inner")


def garbled_names(
    tables: Tables, columns: ColumnsByTable = ACCENTED_NAME_COLUMNS
) -> DataFrame:
    """Return values that were decoded as Latin-1 instead of UTF-8, with the corrected text."""
    mojibake = stack_columns(tables, columns).filter(is_mojibake(col("value")))
    restored = restore_encoding(col("value")).alias("restored")
    return count_values(mojibake).select(
        "table_name", "column_name", "value", restored, "n"
    )


def miscased_goals(goals: DataFrame) -> DataFrame:
    """Return goals whose type is still one of the known case variants."""
    return goals.filter(col("goal_type").isin(*MISCASED_GOAL_TYPES))


def leftover_spellings(model: Model) -> DataFrame:
    """Count the known misspellings that remain after the repairs, by table and column."""
    raw_tables = model.objects(
        "match_stats", "players", "attack_stats", "defence_stats"
    )
    tables = raw_tables | {
        "match_results": model.repaired_matches,
        "goals": model.repaired_goals,
    }
    name_counts = union_all(
        count_values(stack_columns(tables, columns)).withColumn("kind", lit(kind))
        for kind, columns in _FIXED_NAME_COLUMNS.items()
    )
    name_fixes = get_name_fixes(model["fixes"]).withColumnRenamed("wrong_name", "value")
    misspelled_names = name_counts.join(
        name_fixes, ["kind", "value"], "left_semi"
    ).drop("kind")
    goal_types = stack_columns(tables, SPELLING_DOMAINS["goal_type"])
    miscased_types = count_values(
        goal_types.filter(col("value").isin(*MISCASED_GOAL_TYPES))
    )
    return miscased_types.unionByName(misspelled_names)
