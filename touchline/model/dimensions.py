"""Dimension tables of the star schema and their lookup helpers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    element_at,
    lit,
    map_from_arrays,
    min_by,
    struct,
    try_add,
    when,
)

from touchline.functions.columns import alias_columns
from touchline.model.terms import FINAL, FULL_TIME, GROUP_STAGE, THIRD_PLACE
from touchline.operators.cleaning import normalize_keys
from touchline.operators.reshape import explode_structs, make_struct
from touchline.sources.schemas import EDITION_COLUMNS

# Knockout stage sort order. Other matches, including the final and third-place match, default to 1.
STAGE_ORDER = {"RO32": 2, "RO16": 3, "QF": 4, "SF": 5}
# Labels for the top four positions.
PODIUM_POSITIONS = ("Champion", "Runner-up", "Third", "Fourth")


def dim_players(players: DataFrame) -> DataFrame:
    """Build the player dimension with a name-based join key, shared by players of the same name."""
    return normalize_keys(players, {"player_key": "player_name"}).select(
        "player_id",
        "player_name",
        "player_key",
        "player_age",
        "playing_role",
        "team_name",
    )


def deduplicate_players_by_key(
    players: DataFrame, attributes: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Deduplicate ``dim_players`` by key, keeping the attributes of the lowest ``player_id``.

    ``extra_aggs`` adds aggregates over all players that share the key.
    """
    first_player = min_by(struct(*attributes), "player_id").alias("_first")
    deduplicated = players.groupBy("player_key").agg(
        first_player, *alias_columns(extra_aggs)
    )
    return deduplicated.select("player_key", "_first.*", *extra_aggs)


def dim_matches(
    matches: DataFrame, stage_order: Mapping[str, int] = STAGE_ORDER
) -> DataFrame:
    """Build the match dimension shared by all three fact tables.

    Team columns are omitted so that a team filter has only one path to each fact table.
    """
    group_name = col("group_name")
    in_group_stage = col("match_type") == GROUP_STAGE
    stage_order_map = map_from_arrays(
        lit(list(stage_order)), lit(list(stage_order.values()))
    )
    return matches.select(
        "match_no",
        "match_type",
        "group_name",
        when(in_group_stage, concat(lit("Group "), group_name))
        .otherwise(group_name)
        .alias("round_label"),
        coalesce(stage_order_map[group_name], lit(1)).alias("round_order"),
        "stadium",
        "referee",
        "result_in",
        (col("result_in") != FULL_TIME).alias("went_to_extra_time"),
        try_add("htg", "atg").alias("total_goals"),
        col("potm").alias("player_of_the_match"),
        *EDITION_COLUMNS,
    )


def with_match_columns(
    df: DataFrame,
    matches: DataFrame,
    columns: Sequence[str] = EDITION_COLUMNS,
    how: str = "inner",
) -> DataFrame:
    """Add match columns by joining on ``match_no``. Defaults to the edition columns."""
    return df.join(matches.select("match_no", *columns), "match_no", how)


def dim_podium(matches: DataFrame) -> DataFrame:
    """Build the final standings from the winner and loser of each final and third-place match.

    The winner is used as recorded. The loser is the home team unless the home team won.
    """
    winner = col("winner")
    loser = when(winner == col("home_team"), col("away_team")).otherwise(
        col("home_team")
    )
    winner_rank = when(col("group_name") == FINAL, 1).otherwise(3)
    placements = [
        make_struct(team=winner, pos_order=winner_rank),
        make_struct(team=loser, pos_order=winner_rank + 1),
    ]
    position = element_at(lit(list(PODIUM_POSITIONS)), col("pos_order"))
    return (
        matches.filter(col("group_name").isin(FINAL, THIRD_PLACE))
        .select(*EDITION_COLUMNS, "match_no", explode_structs(placements))
        .select(
            *EDITION_COLUMNS,
            "match_no",
            position.alias("position"),
            "team",
            "pos_order",
        )
    )
