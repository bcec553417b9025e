"""Entry points for batch jobs that read tables from a data directory.

Each job writes to ``target``, which defaults to a new folder under ``spark.checkpoint.dir``, and
returns its main result read back from storage.
"""

from pyspark.sql import DataFrame, SparkSession

from touchline.model.slicing import PlayerFilter
from touchline.model.star import Model
from touchline.model.terms import KNOCKOUTS
from touchline.operators.integrity import row_counts
from touchline.plans import (
    key_findings,
    pages,
    player_links,
    publish,
    repair,
    sharing,
    validate,
)
from touchline.sources.schemas import EDITION_COLUMNS
from touchline.sources.scratch import new_scratch_path, workspace
from touchline.sources.tables import open_tables

_STANDARD_SELECTIONS = {
    "all": PlayerFilter(),
    "knockouts": PlayerFilter(stage=KNOCKOUTS),
    "team_forwards": PlayerFilter("Órvessa Wanderers", "Forward"),
}


def repair_source_tables(
    spark: SparkSession, data_dir: str, target: str = ""
) -> DataFrame:
    """Apply all corrections in ``fixes`` and return the cell-level change log."""
    target = target or new_scratch_path(spark, "repaired")
    return repair.repair_sources(open_tables(spark, data_dir), target)["change_log"]


def transform_and_validate(
    spark: SparkSession, data_dir: str, target: str = ""
) -> DataFrame:
    """Repair and model the source tables, and return the failures for each validation check."""
    target = target or new_scratch_path(spark, "validated")
    store = validate.transform_and_validate(open_tables(spark, data_dir), target)
    return store["validation_report"]


def publish_star_schema(
    spark: SparkSession, data_dir: str, target: str = ""
) -> DataFrame:
    """Publish the star schema and return the row count of each table.

    Audit reports for the published tables are written to ``<target>-findings``.
    """
    target = (target or new_scratch_path(spark, "star")).rstrip("/")
    star_store = publish.publish_star(Model.open(spark, data_dir), target)
    reports = publish.audit_star(star_store, open_tables(spark, data_dir)["teams"])
    publish.write_audit_reports(star_store, reports, f"{target}-findings")
    return row_counts(star_store)


def share_star_model(spark: SparkSession, data_dir: str, target: str = "") -> DataFrame:
    """Publish the star schema and return a relationship report computed in a separate session.

    The report is written alongside the export, in ``<target>-relationships``.
    """
    target = (target or new_scratch_path(spark, "star")).rstrip("/")
    reader_session = spark.newSession()
    reader_session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    star_store = publish.publish_star(Model.open(spark, data_dir), target)
    reports = {"relationships": sharing.check_relationships(reader_session, target)}
    return publish.write_audit_reports(star_store, reports, f"{target}-relationships")[
        "relationships"
    ]


def link_facts_to_players(
    spark: SparkSession, data_dir: str, target: str = ""
) -> DataFrame:
    """Write the fact tables with player IDs and return how each name and team was resolved."""
    target = target or new_scratch_path(spark, "player-links")
    return player_links.link_facts(Model.open(spark, data_dir), target)[
        player_links.LINKS_TABLE
    ]


def build_edition_benchmarks(
    spark: SparkSession, data_dir: str, target: str = ""
) -> DataFrame:
    """Aggregate all matches to one benchmark row per edition and write the result."""
    target = target or new_scratch_path(spark, "benchmarks")
    return publish.publish_benchmarks(Model.open(spark, data_dir), target)


def publish_overview_page(
    spark: SparkSession, data_dir: str, target: str = ""
) -> DataFrame:
    """Publish the dataset for the tournament overview page."""
    page_df = pages.overview_page(Model.open(spark, data_dir))
    return pages.publish_page(
        "overview_page", page_df, target or new_scratch_path(spark, "pages")
    )


def publish_team_page(
    spark: SparkSession, data_dir: str, target: str = ""
) -> DataFrame:
    """Publish the dataset for the team performance page."""
    page_df = pages.team_page(Model.open(spark, data_dir))
    return pages.publish_page(
        "team_page", page_df, target or new_scratch_path(spark, "pages")
    )


def publish_player_page(
    spark: SparkSession,
    data_dir: str,
    target: str = "",
    team: str | None = None,
    position: str | None = None,
    stage: str | None = None,
) -> DataFrame:
    """Publish the player page leaderboards, optionally filtered by team, position or stage."""
    page_df = pages.player_page(
        Model.open(spark, data_dir), PlayerFilter(team, position, stage)
    )
    return pages.publish_page(
        "player_page", page_df, target or new_scratch_path(spark, "pages")
    )


def publish_key_findings(
    spark: SparkSession,
    data_dir: str,
    target: str = "",
    team: str | None = None,
    position: str | None = None,
    stage: str | None = None,
) -> DataFrame:
    """Publish each edition's findings as chart titles for a custom filter or the three defaults."""
    player_filter = PlayerFilter(team, position, stage)
    selections = (
        _STANDARD_SELECTIONS
        if player_filter == PlayerFilter()
        else {"custom": player_filter}
    )
    with workspace(spark) as materialize_fn:
        findings_df = key_findings.key_findings(
            Model.open(spark, data_dir), selections, materialize_fn
        )
        published_df = pages.publish_page(
            "key_findings", findings_df, target or new_scratch_path(spark, "pages")
        )
    return published_df.select(
        *EDITION_COLUMNS, "selection", "finding", "subject", "value", "title"
    )
