"""Query entry points that compute each measure from the tables in a data directory."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from touchline.measures import (
    brackets,
    estimates,
    findings,
    history,
    players,
    reports,
    teams,
    tournament,
)
from touchline.model.benchmarks import edition_scoring
from touchline.model.dimensions import with_match_columns
from touchline.model.star import Model
from touchline.sources.schemas import EDITION_COLUMNS
from touchline.sources.tables import open_tables


def _load_edition_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load match and goal totals per edition, using stored benchmarks when available."""
    tables = open_tables(spark, data_dir)
    if "edition_benchmarks" in tables:
        return tables["edition_benchmarks"]
    return edition_scoring(tables["match_results"])


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match and goal totals, goals per match, and extra-time and shootout counts."""
    return tournament.headline_kpis(open_tables(spark, data_dir)["match_results"])


def goals_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return goals per match in each stage, with the sample size."""
    return tournament.goals_by_stage(open_tables(spark, data_dir)["match_results"])


def goal_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return goals per 15-minute band, with share and lift."""
    return tournament.goal_timing(open_tables(spark, data_dir)["goals"])


def goal_timing_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each competition's goal timing, assigning stoppage time to the half it extends."""
    model = Model.open(spark, data_dir)
    return tournament.goal_timing_by_period(
        model.repaired_goals, model["match_results"]
    )


def goal_running_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's goals, numbered chronologically, with the running score."""
    model = Model.open(spark, data_dir)
    return tournament.goal_running_score(model.repaired_goals, model.repaired_matches)


def finding_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edition's main findings as chart titles."""
    model = Model.open(spark, data_dir)
    goals = with_match_columns(model.fact_goals, model["match_results"])
    return findings.finding_titles(model.sides, goals, assisted=goals)


def edition_report(
    spark: SparkSession,
    data_dir: str,
    competition_id: int | None = None,
    year: int | None = None,
) -> DataFrame:
    """Return sorted report lines per edition: scoring rate, standings, history and group tables."""
    report = reports.edition_report(Model.open(spark, data_dir), competition_id, year)
    return report.orderBy(*EDITION_COLUMNS, "line_no")


def knockout_bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every knockout side and whether the advancing team is the one that played next."""
    return brackets.knockout_bracket(Model.open(spark, data_dir).sides)


def shot_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's goals per shot."""
    return teams.shot_conversion(Model.open(spark, data_dir).fact_team_match)


def team_finishing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's goals with its expected goals."""
    return teams.team_finishing(Model.open(spark, data_dir).fact_team_match)


def fouls_per_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's fouls per match."""
    return teams.fouls_per_match(Model.open(spark, data_dir).fact_team_match)


def win_rate_by_possession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the win rate in each of five possession bands."""
    return teams.win_rate_by_possession(Model.open(spark, data_dir).fact_team_match)


def attack_defence_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify teams by goals scored and conceded relative to the edition average."""
    return teams.attack_defence_quadrants(Model.open(spark, data_dir).sides)


def podium_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return goals scored, goals conceded and scoring rank for each edition's top four."""
    model = Model.open(spark, data_dir)
    return teams.podium_profile(model.dim_podium, model.sides)


def shootout_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams that advanced from a drawn match."""
    return teams.shootout_outcomes(Model.open(spark, data_dir).sides)


def group_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings for every group."""
    return teams.group_standings(Model.open(spark, data_dir).sides)


def goal_contributions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each competition's all-time leaders in goals plus assists."""
    model = Model.open(spark, data_dir)
    group_cols = ["competition_id"]
    facts = with_match_columns(
        model.tallies_by_match, model["match_results"], group_cols
    )
    return players.goal_contributions(facts, model.dim_players, k, group_cols)


def goals_above_expected(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """Return the top and bottom ``k`` players by goals minus expected goals."""
    model = Model.open(spark, data_dir)
    return players.goals_above_expected(model.player_tallies, model.dim_players, k)


def goalkeeper_saves(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """Return the top ``k`` goalkeepers by saves."""
    model = Model.open(spark, data_dir)
    return players.goalkeeper_saves(model.appearances, model.dim_players, k)


def player_stage_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's goals plus assists for the group stage and knockouts."""
    model = Model.open(spark, data_dir)
    return players.stage_split(model.appearances_by_match, model["match_results"])


def player_per_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's metrics per appearance."""
    return players.per_match_rates(Model.open(spark, data_dir).appearances)


def player_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player totals for every combination of the team, position and stage filters."""
    model = Model.open(spark, data_dir)
    return players.totals_by_filter_combination(
        model.tallies_by_match, model.dim_players, model["match_results"]
    )


def assist_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assister-scorer pairs that combined for multiple goals."""
    return players.assist_partnerships(Model.open(spark, data_dir).fact_goals)


def all_time_goal_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each competition's goals per match, pooled across its editions."""
    return history.all_time_goal_rate(_load_edition_totals(spark, data_dir))


def edition_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edition's scoring rate, rank and gap to the latest edition."""
    return history.edition_trend(_load_edition_totals(spark, data_dir))


def highest_scoring_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each edition, return the latest prior edition with an equal or higher scoring rate."""
    return history.highest_scoring_since(_load_edition_totals(spark, data_dir))


def era_baseline(spark: SparkSession, data_dir: str, field_size: int = 32) -> DataFrame:
    """Return each competition's scoring and draw rates for editions with ``field_size`` teams."""
    return history.era_baseline(
        Model.open(spark, data_dir).edition_benchmarks, field_size
    )


def editions_at_or_above(
    spark: SparkSession, data_dir: str, threshold: Decimal = Decimal("2.96")
) -> DataFrame:
    """Return editions with at least ``threshold`` goals per match, numbered newest first."""
    return history.editions_at_or_above(
        Model.open(spark, data_dir).edition_benchmarks, threshold
    )


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate count of distinct players each team has fielded."""
    return estimates.distinct_players(Model.open(spark, data_dir).player_sheets)


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quintile boundaries for each match statistic."""
    tables = open_tables(spark, data_dir)
    return estimates.stat_quantiles(tables["match_stats"], tables["match_results"])
