"""Tournament-level measures: goal totals and their distribution by stage and minute."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullif,
    when,
)

from touchline.functions.bands import Bands
from touchline.functions.numbers import safe_divide, rounded_ratio, total
from touchline.functions.text import name_key, nullable_name_key
from touchline.model import terms
from touchline.model.dimensions import with_match_columns
from touchline.model.terms import MINUTE_BANDS, match_goals, match_is_scored
from touchline.operators.ranking import with_running_totals
from touchline.operators.reshape import count_by_band

# The last band of each half includes stoppage time.
_FIRST_HALF_BANDS = Bands(edges=(15, 30), labels=("1-15", "16-30", "31-45+"))
_SECOND_HALF_BANDS = Bands(edges=(60, 75), labels=("46-60", "61-75", "76-90+"))


def headline_kpis(matches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return goal KPIs and counts of scored, extra-time, shootout and unscored matches."""
    is_scored = match_is_scored()
    result_in = col("result_in")
    return matches.groupBy(*by).agg(
        count_if(is_scored).alias("matches"),
        total(match_goals()).alias("goals"),
        rounded_ratio(F.sum(match_goals()), count_if(is_scored), 2).alias(
            "goals_per_match"
        ),
        count_if(is_scored & (result_in != terms.FULL_TIME)).alias(
            "extra_time_matches"
        ),
        count_if(is_scored & (result_in == terms.SHOOTOUT)).alias("shootouts"),
        count_if(~is_scored).alias("unscored_matches"),
    )


def goals_by_stage(
    matches: DataFrame,
    by: Sequence[str] = (),
    exclude: Sequence[str] = (terms.FINAL, terms.THIRD_PLACE),
) -> DataFrame:
    """Return goals per scored match in each stage, treating all groups as one stage.

    The final and third-place match are excluded by default, as one match is too small a sample.
    """
    group_name = col("group_name")
    stage = when(col("match_type") == terms.GROUP_STAGE, terms.GROUP_STAGE).otherwise(
        group_name
    )
    is_included = group_name.isNull() | ~group_name.isin(list(exclude))
    return (
        matches.filter(match_is_scored() & is_included & stage.isNotNull())
        .groupBy(*by, stage.alias("stage"))
        .agg(count("*").alias("matches"), F.sum(match_goals()).alias("goals"))
        .withColumn("goals_per_match", safe_divide("goals", "matches"))
    )


def goal_timing(
    goals: DataFrame, by: Sequence[str] = (), bands: Bands = MINUTE_BANDS
) -> DataFrame:
    """Count goals per minute band, with each band's share and its lift over the mean."""
    band = bands.label(col("minute"))
    return count_by_band(goals, band, bands.labels, by, goals=lit(True)).select(
        *by,
        col("band").alias("minute_bucket"),
        col("band_order").alias("bucket_order"),
        "goals",
        safe_divide("goals", "all_rows").alias("share"),
        (safe_divide("goals", col("all_rows") / len(bands.labels)) - 1).alias("lift"),
    )


def goal_timing_by_period(goals: DataFrame, matches: DataFrame) -> DataFrame:
    """Count each competition's goals per band within each half, with extra time as its own band.

    Bucketing by minute alone would put a first-half stoppage goal in minute 47 in the second half.
    """
    half, minute = col("half"), col("minute")
    band = (
        when(half.startswith(terms.EXTRA_TIME), terms.EXTRA_TIME)
        .when(minute.isNotNull() & (half == "1"), _FIRST_HALF_BANDS.label(minute))
        .when(minute.isNotNull() & (half == "2"), _SECOND_HALF_BANDS.label(minute))
        .otherwise("unknown")
    )
    competition_window = Window.partitionBy("competition_id")
    return (
        with_match_columns(goals, matches, ["competition_id"])
        .groupBy("competition_id", band.alias("band"))
        .agg(count("*").alias("goals"))
        .withColumn(
            "share", safe_divide("goals", F.sum("goals").over(competition_window))
        )
    )


def goal_running_score(goals: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each match's goals, numbered chronologically, with the running score.

    Stoppage-time minutes overlap the next half, so goals are ordered by half and then minute. A
    goal that matches neither team has a null ``side`` and does not change the score.
    """
    match_teams = matches.select(
        "match_no",
        name_key("home_team").alias("home"),
        name_key("away_team").alias("away"),
    )
    half_number = nullif(array_position(lit(list(terms.HALVES)), col("half")), lit(0))
    goals_with_period = goals.select(
        "goal_no",
        "match_no",
        "minute",
        coalesce(half_number, lit(len(terms.HALVES) + 1)).alias("period"),
        col("minute").isNull().alias("untimed"),
        nullable_name_key("scored_for").alias("team"),
    )
    team = col("team")
    side = when(team == col("home"), "home").when(team == col("away"), "away")
    goals_with_side = (
        goals_with_period.join(match_teams, "match_no")
        .withColumn("side", side)
        .drop("team", "home", "away")
    )
    running_scores = with_running_totals(
        goals_with_side,
        per=["match_no"],
        order=["period", "untimed", "minute", "goal_no"],
        amounts={
            "goal_order": lit(1),
            "home_goals": col("side").eqNullSafe("home").cast("int"),
            "away_goals": col("side").eqNullSafe("away").cast("int"),
        },
    )
    return running_scores.select(
        "goal_no",
        "match_no",
        col("goal_order").cast("int"),
        "side",
        "home_goals",
        "away_goals",
    )
