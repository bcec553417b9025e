"""Datasets for the three dashboard pages, covering every edition."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    desc,
    explode,
    lit,
    struct,
    when,
)

from touchline.functions.columns import not_null
from touchline.functions.numbers import AMOUNT_TYPE, safe_divide
from touchline.measures import teams, tournament
from touchline.model.dimensions import deduplicate_players_by_key, with_match_columns
from touchline.model.slicing import PlayerFilter
from touchline.model.star import Model
from touchline.model.team_facts import filter_played_sides
from touchline.model.terms import GOALKEEPER, GROUP_STAGE, KNOCKOUTS, contributions
from touchline.operators.joins import join_lookup
from touchline.operators.ranking import top_k
from touchline.operators.reshape import explode_structs, make_struct, union_all
from touchline.sources.schemas import EDITION_COLUMNS
from touchline.sources.scratch import materialize
from touchline.sources.store import TableStore

_LEADERBOARD_LENGTH = 10


def _to_page_rows(
    measure_df: DataFrame, *data_points: tuple[str, Column | str, Column]
) -> DataFrame:
    """Unpivot a measure into (visual, label, value) rows, dropping null labels and values."""
    exploded_points = explode_structs(
        make_struct(
            visual=visual, label=lit(label).cast("string"), value=value.cast("double")
        )
        for visual, label, value in data_points
    )
    return measure_df.select(*EDITION_COLUMNS, exploded_points).filter(
        not_null("label", "value")
    )


def overview_page(model: Model) -> DataFrame:
    """Build the overview page: KPIs, stages, history, shot conversion, goal timing, standings."""
    matches_df = model["match_results"]
    goals_per_match = safe_divide("goals", "matches")
    kpis_df = tournament.headline_kpis(matches_df, EDITION_COLUMNS)
    # A competition has at most one edition per year, which bounds the size of collect_list.
    prior_editions_window = (
        Window.partitionBy("competition_id")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history_df = kpis_df.withColumn(
        "past",
        collect_list(struct("year", goals_per_match.alias("rate"))).over(
            prior_editions_window
        ),
    ).withColumn("past", explode("past"))
    stages_df = tournament.goals_by_stage(matches_df, EDITION_COLUMNS)
    conversion_df = teams.shot_conversion(model.team_matches, EDITION_COLUMNS)
    timing_df = (
        with_match_columns(model.fact_goals, matches_df)
        .groupBy(*EDITION_COLUMNS, "minute_bucket")
        .count()
    )
    podium_df = model.dim_podium.groupBy(*EDITION_COLUMNS, "team").agg(
        F.min("pos_order").alias("place")
    )
    return union_all(
        [
            _to_page_rows(
                kpis_df,
                ("kpi", "matches", col("matches")),
                ("kpi", "goals", col("goals")),
                ("kpi", "goals_per_match", goals_per_match),
            ),
            _to_page_rows(stages_df, ("stage", col("stage"), goals_per_match)),
            _to_page_rows(history_df, ("history", col("past.year"), col("past.rate"))),
            _to_page_rows(
                conversion_df, ("conversion", col("team"), col("conversion"))
            ),
            _to_page_rows(timing_df, ("timing", col("minute_bucket"), col("count"))),
            _to_page_rows(podium_df, ("podium", col("team"), col("place"))),
        ]
    )


def team_page(model: Model) -> DataFrame:
    """Build the team page: goals for/against, averages, finishing, fouls, win rate by possession."""
    metric_cols = ("goals_for", "goals_against", "outcome", "xg", "fouls", "possession")
    facts_df = materialize(
        filter_played_sides(model.team_matches).select(
            *EDITION_COLUMNS, "team", *metric_cols
        )
    )
    totals_df = teams.edition_goal_totals(facts_df)
    fouls_df = teams.fouls_per_match(facts_df, EDITION_COLUMNS)
    possession_df = teams.win_rate_by_possession(facts_df, EDITION_COLUMNS)
    team = col("team")
    goal_cols = ("scored", "conceded")
    return union_all(
        [
            _to_page_rows(totals_df, *[(name, team, col(name)) for name in goal_cols]),
            _to_page_rows(
                teams.average_team(totals_df),
                *[("average", name, col(f"avg_{name}")) for name in goal_cols],
            ),
            _to_page_rows(
                teams.team_finishing(facts_df, EDITION_COLUMNS),
                ("finishing", team, col("delta")),
            ),
            _to_page_rows(fouls_df, ("fouls", team, col("fouls_per_match"))),
            _to_page_rows(possession_df, ("possession", col("band"), col("win_rate"))),
        ]
    )


def player_page(
    model: Model, player_filter: PlayerFilter = PlayerFilter()
) -> DataFrame:
    """Build five top-ten leaderboards of registered players, applying ``player_filter``."""
    leaderboard_metrics = {
        "contributions": F.sum(contributions()),
        "above_expected": F.sum("goals") - F.sum("xg"),
        "group_stage": F.sum(when(col("match_type") == GROUP_STAGE, contributions())),
        "knockouts": F.sum(when(col("match_type") == KNOCKOUTS, contributions())),
        "saves": F.sum("gk_saves"),
    }
    facts_df = player_filter.apply(
        model.tallies_by_match, model.dim_players, model.dim_matches
    )
    totals_df = (
        with_match_columns(
            facts_df, model.dim_matches, [*EDITION_COLUMNS, "match_type"]
        )
        .groupBy(*EDITION_COLUMNS, "player_key")
        .agg(
            *[
                metric.cast(AMOUNT_TYPE).alias(visual)
                for visual, metric in leaderboard_metrics.items()
            ]
        )
    )
    is_goalkeeper = bool_or(col("playing_role") == GOALKEEPER)
    players_df = deduplicate_players_by_key(
        model.dim_players, ["player_name"], keeps_goal=is_goalkeeper
    )
    entries_df = (
        join_lookup(totals_df, players_df, ["player_key"], "inner")
        .withColumn("saves", when(col("keeps_goal"), col("saves")))
        .unpivot(
            [*EDITION_COLUMNS, "player_key", "player_name"],
            list(leaderboard_metrics),
            "visual",
            "value",
        )
        .filter(col("value") > 0)
    )
    group_cols = [*EDITION_COLUMNS, "visual"]
    sort_order = [desc("value"), "player_key"]
    return top_k(entries_df, _LEADERBOARD_LENGTH, sort_order, group_cols).select(
        *group_cols, "place", "player_key", "player_name", "value"
    )


def publish_page(name: str, page_df: DataFrame, target: str) -> DataFrame:
    """Replace a page in ``target`` and return the stored rows.

    An edition has only a few hundred rows. To avoid small files, the page is partitioned by year
    and sorted by competition, which still lets ``read_page`` skip nearly all unrelated data.
    """
    store = TableStore(page_df.sparkSession, target)
    clustered_df = page_df.hint("rebalance", "year").sortWithinPartitions(
        "year", "competition_id"
    )
    store.replace(name, clustered_df, partition_by=["year"])
    store.commit()
    return store[name]


def read_page(
    spark: SparkSession, target: str, name: str, competition_id: int, year: int
) -> DataFrame:
    """Read one edition of a published page."""
    page_df = TableStore(spark, target)[name]
    return page_df.filter(
        (col("year") == year) & (col("competition_id") == competition_id)
    )
