"""One row of key metrics per edition, for comparing a tournament with earlier ones."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    max_by,
    sort_array,
    when,
)
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructType

from touchline.functions.columns import alias_columns
from touchline.functions.numbers import null_to_zero, rounded_ratio, total
from touchline.model.terms import DRAW, FINAL, match_goals, match_is_scored
from touchline.operators.joins import join_lookup, semi_join
from touchline.sources.schemas import EDITION_COLUMNS

BENCHMARK_SCHEMA = (
    StructType()
    .add("competition_id", LongType())
    .add("year", IntegerType())
    .add("host_country", StringType())
    .add("champion", StringType())
    .add("teams", LongType())
    .add("matches", LongType())
    .add("goals", LongType())
    .add("goals_per_match", DecimalType(18, 3))
    .add("draw_pct", DecimalType(5, 4))
)


def champion() -> Column:
    """Return an aggregate expression for the winner of an edition's last final by match number."""
    return max_by("winner", when(col("group_name") == FINAL, col("match_no")))


def edition_scoring(matches: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate scored ``matches``, total ``goals`` and ``extra_aggs`` by edition."""
    return matches.groupBy(*EDITION_COLUMNS).agg(
        count_if(match_is_scored()).alias("matches"),
        total(match_goals()).alias("goals"),
        *alias_columns(extra_aggs),
    )


def edition_benchmarks(
    matches: DataFrame, teams: DataFrame, venues: DataFrame
) -> DataFrame:
    """Aggregate repaired matches into one ``BENCHMARK_SCHEMA`` row per edition.

    ``draw_pct`` is a fraction, and shootouts do not count as draws. ``teams`` counts only names in
    the teams table, so misspellings do not inflate the count.
    """
    is_draw = match_is_scored() & (col("winner") == DRAW)
    return (
        edition_scoring(matches, champion=champion(), draws=count_if(is_draw))
        .join(_collect_host_countries(matches, venues), list(EDITION_COLUMNS), "left")
        .join(_count_teams_per_edition(matches, teams), list(EDITION_COLUMNS), "left")
        .withColumns(
            {
                "teams": null_to_zero("teams"),
                "goals_per_match": rounded_ratio("goals", "matches", 3),
                "draw_pct": rounded_ratio("draws", "matches", 4),
            }
        )
        .transform(_cast_to_benchmark_schema)
    )


def create_benchmark_table(
    spark: SparkSession, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create benchmarks from manually entered rows in schema order, for editions with no match data."""
    string_rows = [
        [None if value is None else str(value) for value in row] for row in rows
    ]
    string_schema = ", ".join(f"{name} string" for name in BENCHMARK_SCHEMA.names)
    return _cast_to_benchmark_schema(spark.createDataFrame(string_rows, string_schema))


def append_historical_benchmarks(computed: DataFrame, history: DataFrame) -> DataFrame:
    """Append historical benchmarks for editions missing from ``computed``."""
    return computed.unionByName(
        _cast_to_benchmark_schema(history).join(
            computed, list(EDITION_COLUMNS), "left_anti"
        )
    )


def _cast_to_benchmark_schema(rows: DataFrame) -> DataFrame:
    return rows.select(
        [col(field.name).cast(field.dataType) for field in BENCHMARK_SCHEMA]
    )


def _collect_host_countries(matches: DataFrame, venues: DataFrame) -> DataFrame:
    """Collect each edition's host countries. The set stays small regardless of the match count."""
    stadium_countries = (
        venues.select(col("stadium_name").alias("stadium"), "country")
        .dropna()
        .distinct()
    )
    match_venues = join_lookup(
        matches.select(*EDITION_COLUMNS, "stadium"),
        stadium_countries,
        ["stadium"],
        "inner",
    )
    countries = array_join(sort_array(collect_set("country")), ", ")
    return match_venues.groupBy(*EDITION_COLUMNS).agg(countries.alias("host_country"))


def _count_teams_per_edition(matches: DataFrame, teams: DataFrame) -> DataFrame:
    team_name = explode(array("home_team", "away_team")).alias("team_name")
    known_teams = semi_join(
        matches.select(*EDITION_COLUMNS, team_name), teams, ["team_name"]
    )
    return known_teams.groupBy(*EDITION_COLUMNS).agg(
        count_distinct("team_name").alias("teams")
    )
