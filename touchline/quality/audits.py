"""Grain uniqueness and referential integrity audits."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit, when

from touchline.functions.numbers import null_to_zero, total
from touchline.functions.text import empty_to_null, name_key
from touchline.model import team_facts
from touchline.model.player_facts import APPEARANCE_KEY, ATTACK
from touchline.model.star import Model
from touchline.model.terms import PLAYER_METRICS
from touchline.operators.cleaning import normalize_keys
from touchline.operators.integrity import (
    ForeignKey,
    constraint_violations,
    join_coverage,
    key_uniqueness,
    orphan_counts,
)
from touchline.operators.joins import (
    join_lookup,
    find_orphan_rows,
    find_orphan_rows_any,
    build_bitmap_filter,
)
from touchline.operators.reshape import union_all
from touchline.sources.schemas import EDITION_COLUMNS, SOURCE_TABLES
from touchline.sources.scratch import materialize
from touchline.sources.tables import Tables

FOREIGN_KEYS = {
    "ftm_bad_match": ForeignKey(
        "fact_team_match", "match_no", "dim_matches", "match_no"
    ),
    "fpm_bad_match": ForeignKey(
        "fact_player_match", "match_no", "dim_matches", "match_no"
    ),
    "fpm_bad_player": ForeignKey(
        "fact_player_match", "player_key", "dim_players", "player_key"
    ),
    "dim_bad_venue": ForeignKey("dim_matches", "stadium", "venues", "stadium_name"),
    "goal_bad_match": ForeignKey("fact_goals", "match_no", "dim_matches", "match_no"),
    "ftm_bad_team": ForeignKey("fact_team_match", "team", "teams", "team_name"),
    "goal_bad_team": ForeignKey("fact_goals", "team", "teams", "team_name"),
    "goal_bad_opponent": ForeignKey("fact_goals", "opponent", "teams", "team_name"),
}

PLAYER_LINKS = {
    "appearance": ForeignKey(
        "fact_player_match", "player_key", "dim_players", "player_key"
    ),
    "scorer": ForeignKey("fact_goals", "scorer_key", "dim_players", "player_key"),
    "assist": ForeignKey("fact_goals", "assist_key", "dim_players", "player_key"),
    "potm": ForeignKey("dim_matches", "potm_key", "dim_players", "player_key"),
}


def audit_foreign_keys(
    model: Model, foreign_keys: Mapping[str, ForeignKey]
) -> DataFrame:
    """Return ``orphan_counts`` for the given foreign keys between model tables."""
    table_names = {
        table for fk in foreign_keys.values() for table in (fk.child, fk.parent)
    }
    potm_key = {"potm_key": "player_of_the_match"}
    overrides = {
        "fact_player_match": model.player_tallies,
        "dim_matches": normalize_keys(model.dim_matches, potm_key, nullable=True),
    }
    tables = model.objects(*table_names.difference(overrides)) | overrides
    return orphan_counts(
        tables, foreign_keys, weights={"fact_player_match": "fact_rows"}
    )


def foreign_key_audit(model: Model) -> DataFrame:
    """Return one row with an orphan count for each of the ``FOREIGN_KEYS``; all 0 in a valid model."""
    orphan_cols = {
        name: when(col("link") == name, col("orphans")) for name in FOREIGN_KEYS
    }
    return audit_foreign_keys(model, FOREIGN_KEYS).agg(
        *[total(count).alias(name) for name, count in orphan_cols.items()]
    )


def source_constraints(tables: Tables) -> DataFrame:
    """Count violations of every declared primary key and required column, including zero counts."""
    return union_all(
        constraint_violations(tables[name], spec.primary_key, spec.required).select(
            lit(name).alias("table_name"), "*"
        )
        for name, spec in SOURCE_TABLES.items()
        if spec.primary_key
    )


def grain_uniqueness(tables: Tables) -> DataFrame:
    """Report whether the join key used by the model is unique in each raw table."""
    player_key = name_key("player_name").alias("player_key")
    grains = {
        "teams": ["team_name"],
        "venues": ["stadium_name"],
        "players": [player_key],
        "match_results": ["match_no"],
        "goals": ["goal_no"],
        "match_stats": ["match_no", "team"],
        "attack_stats": ["match_no", player_key],
        "defence_stats": ["match_no", player_key],
    }
    return grain_report(tables, grains)


def grain_report(
    tables: Tables, grains: Mapping[str, Sequence[Column | str]]
) -> DataFrame:
    """Return one ``key_uniqueness`` row for each table in ``grains``."""
    return union_all(
        key_uniqueness(tables[name], key_cols).select(
            lit(name).alias("table_name"), "*"
        )
        for name, key_cols in grains.items()
    )


def unknown_stadium_matches(matches: DataFrame, venues: DataFrame) -> DataFrame:
    """Return matches whose stadium is not in ``venues``."""
    match_venues = matches.select("match_no", *EDITION_COLUMNS, "stadium", "city")
    return find_orphan_rows(match_venues, "stadium", venues.select("stadium_name"))


def unknown_team_matches(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Return matches whose home or away team is not in ``teams``, with a flag for each side."""
    return find_orphan_rows_any(
        matches.select("match_no", "home_team", "away_team"),
        {"home_unknown": "home_team", "away_unknown": "away_team"},
        teams.select("team_name"),
    )


def team_stats_coverage(model: Model) -> DataFrame:
    """Count team fact rows with null possession per edition, before and after the team fixes."""
    raw_sides = team_facts.with_result_columns(
        team_facts.unpivot_sides(model["match_results"])
    )
    raw_team_matches = team_facts.team_matches(raw_sides, model["match_stats"])
    raw_coverage = join_coverage(
        raw_team_matches, "possession", EDITION_COLUMNS
    ).select(*EDITION_COLUMNS, col("unmatched").alias("unmatched_before"))
    return join_coverage(model.team_matches, "possession", EDITION_COLUMNS).join(
        raw_coverage, list(EDITION_COLUMNS)
    )


def find_player_key_collisions(dim_players: DataFrame) -> DataFrame:
    """Return players who share a key, with that key's ``entities`` count and ``first_player_id``."""
    duplicate_keys = materialize(
        dim_players.groupBy("player_key")
        .agg(
            F.count("*").alias("entities"), F.min("player_id").alias("first_player_id")
        )
        .filter(col("entities") > 1)
    )
    candidates = dim_players.filter(
        build_bitmap_filter(duplicate_keys.select("player_key"))
    )
    return join_lookup(candidates, duplicate_keys, ["player_key"], "inner")


def one_sided_player_rows(player_stats: DataFrame) -> DataFrame:
    """Return keyed attack rows with no matching defence row and vice versa, flagging all-zero rows."""
    is_attack = col("side") == ATTACK
    unmatched_keys = materialize(
        player_stats.groupBy(*APPEARANCE_KEY)
        .agg((bool_and(is_attack) == bool_or(is_attack)).alias("one_sided"))
        .filter("one_sided")
    )
    candidates = player_stats.filter(
        col("match_no").isNull()
        | build_bitmap_filter(unmatched_keys.select(*APPEARANCE_KEY))
    )
    flagged_df = candidates.join(unmatched_keys, list(APPEARANCE_KEY), "left")
    zero_conditions = [null_to_zero(name) == 0 for name in (*PLAYER_METRICS, "bcm")]
    return flagged_df.filter(col("one_sided") | col("match_no").isNull()).select(
        "side",
        empty_to_null(col("player_key")).alias("player_key"),
        "player_name",
        "team_name",
        "match_no",
        reduce(and_, zero_conditions).alias("all_zero"),
    )
