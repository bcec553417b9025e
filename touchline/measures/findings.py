"""Chart titles that summarize findings, computed from the data to stay accurate after a reload."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, format_string, lit, when

from touchline.functions.numbers import safe_divide
from touchline.measures.history import highest_scoring_since
from touchline.measures.teams import edition_goal_totals, win_rate_by_possession
from touchline.model.benchmarks import edition_scoring
from touchline.model.terms import POSSESSION_BANDS
from touchline.operators.ranking import get_group_leaders
from touchline.operators.reshape import union_all
from touchline.sources.schemas import EDITION_COLUMNS


def finding(
    name: str,
    measure_df: DataFrame,
    subject_col: str,
    value_col: str,
    template: str,
    lowest: bool = False,
) -> DataFrame:
    """Return each edition's leader in a measure, with a formatted chart title.

    ``template`` is a printf-style format string that takes the subject and then the value.
    """
    leaders = get_group_leaders(
        measure_df.filter(col(subject_col).isNotNull()),
        EDITION_COLUMNS,
        subject_col,
        value_col,
        lowest,
    )
    value = col("value").cast("double")
    tie_count = col("tied")
    title = concat(
        format_string(template, "subject", value),
        when(tie_count > 1, format_string(", in a %d-way tie.", tie_count)).otherwise(
            "."
        ),
    )
    return leaders.select(
        *EDITION_COLUMNS,
        lit(name).alias("finding"),
        "subject",
        value,
        "tied",
        title.alias("title"),
    )


def finding_titles(
    sides: DataFrame, goals: DataFrame, assisted: DataFrame
) -> DataFrame:
    """Return each edition's best defence, highest-scoring minute bucket and top assist provider.

    ``goals`` is the goal fact table with edition columns. ``assisted`` is the subset used to rank
    assist providers.
    """
    conceded_rates = edition_goal_totals(sides).withColumn(
        "rate", safe_divide("conceded", "matches")
    )
    bucket_counts = goals.groupBy(*EDITION_COLUMNS, "minute_bucket").count()
    assist_counts = assisted.groupBy(*EDITION_COLUMNS, "assist_key").count()
    defence_template = "%s had the best defence, conceding %.2f goals per match"
    bucket_template = "Minutes %s saw the most goals: %.0f"
    assist_template = "%s set up the most goals: %.0f"
    return union_all(
        [
            finding(
                "best_defence",
                conceded_rates,
                "team",
                "rate",
                defence_template,
                lowest=True,
            ),
            finding(
                "busiest_band", bucket_counts, "minute_bucket", "count", bucket_template
            ),
            finding(
                "top_creator", assist_counts, "assist_key", "count", assist_template
            ),
        ]
    )


def scoring_since(matches: DataFrame) -> DataFrame:
    """Return each edition's goals per match; the subject is the latest prior year to reach it."""
    rate = col("goals_per_match").cast("double")
    since_year = col("since_year")
    since_text = when(since_year.isNull(), "so far").otherwise(
        format_string("since %d", since_year)
    )
    title = format_string("%.2f goals per match, the most %s.", rate, since_text)
    editions = highest_scoring_since(edition_scoring(matches))
    return _to_finding_rows("scoring_since", editions, since_year, rate, title)


def possession_findings(team_matches: DataFrame) -> DataFrame:
    """Return each edition's win rate in the highest possession band."""
    band, rate = col("band"), col("win_rate")
    top_band_rates = win_rate_by_possession(team_matches, EDITION_COLUMNS).filter(
        band == POSSESSION_BANDS.labels[-1]
    )
    template = "With %s%% of the ball, teams had a win rate of %.2f in decided matches."
    return _to_finding_rows(
        "possession", top_band_rates, band, rate, format_string(template, band, rate)
    )


def worst_finisher(deltas: DataFrame) -> DataFrame:
    """Return the player key with the lowest ``delta`` (goals minus expected goals) per edition."""
    template = "%s finished worst, at %+.2f goals against expectation"
    return finding(
        "worst_finisher", deltas, "player_key", "delta", template, lowest=True
    )


def _to_finding_rows(
    name: str, df: DataFrame, subject: Column, value: Column, title: Column
) -> DataFrame:
    return df.filter(value.isNotNull()).select(
        *EDITION_COLUMNS,
        lit(name).alias("finding"),
        subject.cast("string").alias("subject"),
        value.alias("value"),
        lit(1).alias("tied"),
        title.alias("title"),
    )
