"""Queries that build star schema dimensions and facts from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from touchline.model.player_facts import merge_player_stats
from touchline.model.slicing import PlayerFilter
from touchline.model.star import Model
from touchline.sources.scratch import materialize


def dim_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered players with the name key used in every player join."""
    return Model.open(spark, data_dir).dim_players


def dim_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repaired matches with stage labels, excluding the team and winner columns."""
    return Model.open(spark, data_dir).dim_matches


def dim_podium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edition's top four teams, derived from its final and third-place match."""
    return Model.open(spark, data_dir).dim_podium


def fact_team_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result, points and statistics for both teams in each match."""
    return Model.open(spark, data_dir).fact_team_match


def fact_player_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attack and defence statistics merged per player and match."""
    return Model.open(spark, data_dir).fact_player_match


def fact_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repaired goals with player keys, flags and 15-minute buckets."""
    return Model.open(spark, data_dir).fact_goals


def slice_player_facts(
    spark: SparkSession,
    data_dir: str,
    team: str | None = "Órvessa Wanderers",
    position: str | None = "Forward",
    stage: str | None = "Knockouts",
) -> DataFrame:
    """Filter the player fact by team, position and stage; None disables a filter."""
    model = Model.open(spark, data_dir)
    # The filters only use the join keys, so push them below the merge to drop most rows early.
    player_filter = PlayerFilter(team, position, stage)
    player_stats = player_filter.apply(
        model.player_sheets, model.dim_players, model.dim_matches
    )
    return merge_player_stats(materialize(player_stats))
