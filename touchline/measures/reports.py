"""Per-edition summary reports, with lines numbered in display order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit

from touchline.measures.history import with_earlier_editions_at_or_above
from touchline.measures.teams import group_standings
from touchline.model.star import Model
from touchline.operators.joins import semi_join
from touchline.operators.ranking import with_partitioned_running_totals
from touchline.operators.reshape import make_struct, union_all
from touchline.sources.schemas import EDITION_COLUMNS
from touchline.sources.scratch import materialize

_SECTIONS = ("headline", "podium", "history", "groups")


def edition_report(
    model: Model, competition_id: int | None, year: int | None
) -> DataFrame:
    """Build (section, label, subject, value) lines for each edition matching the optional filters.

    The sections are, in order: goals per match and host, final standings, prior editions with an
    equal or higher scoring rate (newest first), and the points in each group table.
    """
    competition_filter = lit(competition_id is None) | (
        col("competition_id") == competition_id
    )
    edition_filter = competition_filter & (lit(year is None) | (col("year") == year))
    with_history = with_earlier_editions_at_or_above(
        model.edition_benchmarks.filter(competition_filter)
    )
    editions_with_matches = semi_join(
        with_history.filter(edition_filter), model["match_results"], EDITION_COLUMNS
    )
    editions = materialize(
        editions_with_matches.withColumn("measure", lit("goals_per_match"))
    )
    prior_editions = editions.withColumn("past", explode("as_high"))
    podium = model.dim_podium.filter(edition_filter)
    groups = group_standings(model.sides.filter(edition_filter))

    newest_first = -col("past.year").cast("bigint")
    sections = [
        _to_report_lines(
            "headline", editions, ("measure", "host_country", "headline_rate")
        ),
        _to_report_lines(
            "podium",
            podium,
            ("position", "team", "pos_order"),
            place=col("pos_order"),
            match_no=col("match_no"),
        ),
        _to_report_lines(
            "history",
            prior_editions,
            ("past.year", "past.host", "past.rate"),
            place=newest_first,
        ),
        _to_report_lines(
            "groups",
            groups,
            ("group_name", "team", "points"),
            group=col("group_name"),
            place=col("place"),
        ),
    ]
    lines = materialize(union_all(sections))
    numbered_lines = with_partitioned_running_totals(
        lines, EDITION_COLUMNS, ["order", "subject"], {"line_no": lit(1)}
    )
    line_no = col("line_no").cast("int")
    return numbered_lines.select(
        *EDITION_COLUMNS, line_no, "section", "label", "subject", "value"
    )


def _to_report_lines(
    section: str, df: DataFrame, display_cols: tuple[str, ...], **sort_keys: Column
) -> DataFrame:
    label, subject, value = map(col, display_cols)
    section_sort_keys = dict.fromkeys(("group", "place", "match_no")) | sort_keys
    return df.select(
        *EDITION_COLUMNS,
        lit(section).alias("section"),
        label.cast("string").alias("label"),
        subject.alias("subject"),
        value.cast("decimal(18,3)").alias("value"),
        make_struct(section=_SECTIONS.index(section), **section_sort_keys).alias(
            "order"
        ),
    )
