"""Add registered player IDs to the fact tables so that shared names do not cause join fan-out."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from touchline.functions.text import empty_to_null, name_key
from touchline.model.star import Model
from touchline.operators.reshape import explode_structs, evaluate_once, make_struct
from touchline.sources.scratch import workspace
from touchline.sources.store import TableStore

LINKS_TABLE = "player_links"
REVIEW_TABLE = "links_to_review"

_NAME_AND_TEAM = ["player_key", "team_key"]
_MENTION_KINDS = ("appearance", "scorer", "assist")


def link_facts(model: Model, target: str) -> TableStore:
    """Write both fact tables in full with player IDs, plus ``LINKS_TABLE`` and ``REVIEW_TABLE``.

    The ID is null if the name is missing, unregistered, or ambiguous even within the team.
    """
    store = TableStore.replacing(model.dim_players.sparkSession, target)
    scorer_team = when(col("is_own_goal"), col("opponent")).otherwise(col("team"))
    appearance = _mention_struct("appearance", "player_key", col("team_name"))
    scorer = _mention_struct("scorer", "scorer_key", scorer_team)
    assist = _mention_struct("assist", "assist_key", col("team"))

    with workspace(store.spark) as materialize_fn:
        appearances_df = materialize_fn(model.fact_player_match)
        goals_df = materialize_fn(model.for_storing().fact_goals)
        goal_mentions_df = goals_df.select(explode_structs([scorer, assist]))
        mentions_df = appearances_df.select(explode_structs([appearance])).unionByName(
            goal_mentions_df.filter("link != 'assist' OR player_key != ''")
        )
        resolved_df = materialize_fn(
            resolve_player_mentions(mentions_df, model.dim_players)
        )

        def with_player_id(
            df: DataFrame, kind: str, mention: Column, id_col: str
        ) -> DataFrame:
            matched_df = resolved_df.filter(
                (col(kind) > 0) & col("player_id").isNotNull()
            )
            lookup_df = matched_df.select("player_key", "team", "player_id").toDF(
                "_key", "_team", id_col
            )
            join_condition = [
                mention["player_key"] == col("_key"),
                mention["team"] == col("_team"),
            ]
            return df.join(lookup_df, join_condition, "left").drop("_key", "_team")

        mention_counts = explode_structs(
            make_struct(link=kind, mentions=col(kind)) for kind in _MENTION_KINDS
        )
        links_df = (
            resolved_df.filter("first_spelling")
            .select("*", mention_counts)
            .filter(col("mentions") > 0)
            .withColumns({name: empty_to_null(col(name)) for name in _NAME_AND_TEAM})
            .select(
                "link", *_NAME_AND_TEAM, "mentions", "candidates", "status", "player_id"
            )
        )
        goals_with_scorer_df = with_player_id(goals_df, "scorer", scorer, "scorer_id")
        store.replace_all(
            {
                "fact_player_match": with_player_id(
                    appearances_df, "appearance", appearance, "player_id"
                ),
                "fact_goals": with_player_id(
                    goals_with_scorer_df, "assist", assist, "assist_id"
                ),
                LINKS_TABLE: links_df,
                REVIEW_TABLE: links_df.filter(
                    col("status").isin("unregistered", "ambiguous")
                ),
            }
        )
    store.commit()
    return store


def resolve_player_mentions(
    mentions_df: DataFrame, dim_players: DataFrame
) -> DataFrame:
    """Return the candidate count, status and resolved player ID per player_key and team spelling.

    A name with one candidate resolves to that player regardless of team; shared names are
    disambiguated by team. An empty key never matches. One column per mention kind counts mentions
    across all spellings of the team_key. Mentions and players are pre-aggregated together, so each
    window partition has one row per team spelling, however frequent the name is.
    """
    registration = _mention_struct("registered", "player_key", col("team_name"))
    players_df = dim_players.select(
        explode_structs([registration]), "player_id"
    ).filter("player_key != ''")
    counts_df = (
        mentions_df.unionByName(players_df, allowMissingColumns=True)
        .groupBy("player_key", "team")
        .agg(
            *[
                count_if(col("link") == kind).alias(kind)
                for kind in (*_MENTION_KINDS, "registered")
            ],
            F.min("player_id").alias("holder"),
        )
    )
    name_window = Window.partitionBy("player_key")
    name_team_window = Window.partitionBy(_NAME_AND_TEAM)
    name_candidates_df = counts_df.withColumns(
        {
            "candidates": F.sum("registered").over(name_window),
            "by_name": F.min("holder").over(name_window),
        }
    )
    team_candidates_df = name_candidates_df.withColumn(
        "team_key", name_key("team")
    ).select(
        *_NAME_AND_TEAM,
        "team",
        "candidates",
        "by_name",
        *[
            F.sum(kind).over(name_team_window).alias(kind)
            for kind in (*_MENTION_KINDS, "registered")
        ],
        F.min("holder").over(name_team_window).alias("by_team"),
        (col("team") == F.min("team").over(name_team_window)).alias("first_spelling"),
    )
    status = (
        when(col("player_key") == "", "unnamed")
        .when(col("candidates") == 0, "unregistered")
        .when(col("candidates") == 1, "by_name")
        .when((col("team_key") != "") & (col("registered") == 1), "by_team")
        .otherwise("ambiguous")
    )
    player_id = coalesce(
        *[when(status == method, col(method)) for method in ("by_name", "by_team")]
    )
    resolved_df = team_candidates_df.withColumns(
        {"status": status, "player_id": player_id}
    )
    return resolved_df.drop("registered", "by_name", "by_team")


def _mention_struct(kind: str, player_key_col: str, team: Column) -> Column:
    player_key = coalesce(player_key_col, lit(""))
    team = coalesce(team, lit(""))
    return make_struct(link=kind, player_key=player_key, team=team)
