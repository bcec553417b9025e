"""Validation queries and load jobs for the deliveries in a data folder's ``feed_lines``.

Load jobs write to ``target``, which defaults to a new folder under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType

from touchline.deliveries import checks, editions, loading, merging, republishing
from touchline.deliveries.lines import GOALS_FILE
from touchline.sources.scratch import new_scratch_path
from touchline.sources.tables import open_tables


def _read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir)["feed_lines"]


def row_count_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each delivered file's actual and declared row counts."""
    return checks.row_count_manifest(_read_feed_lines(spark, data_dir))


def delivery_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys within each delivered file."""
    return checks.key_violations(_read_feed_lines(spark, data_dir))


def type_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered values that fail type validation, checking the half column as an integer."""
    return checks.type_conformance(
        _read_feed_lines(spark, data_dir), {(GOALS_FILE, "half"): IntegerType()}
    )


def delivery_match_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the matches that each edition's latest file would add, withdraw or revise."""
    tables = open_tables(spark, data_dir)
    return merging.detect_match_changes(tables["match_results"], tables["feed_lines"])


def delivery_load_report(
    spark: SparkSession, data_dir: str, target: str = ""
) -> DataFrame:
    """Load every delivered file that has no invalid lines, and report on all files."""
    target = target or new_scratch_path(spark, "delivered-tables")
    return loading.load_strict(_read_feed_lines(spark, data_dir), target)["load_report"]


def load_delivered_goals(
    spark: SparkSession, data_dir: str, target: str = ""
) -> DataFrame:
    """Load delivered goals, quarantining invalid lines instead of rejecting the whole file."""
    target = target or new_scratch_path(spark, "delivered-goals")
    return loading.load_permissive(
        _read_feed_lines(spark, data_dir), GOALS_FILE, target
    )["goals"]


def merge_delivered_matches(
    spark: SparkSession, data_dir: str, target: str = ""
) -> DataFrame:
    """Upsert late-arriving and corrected matches, keeping the most recently issued version."""
    tables = open_tables(spark, data_dir)
    target = target or new_scratch_path(spark, "merged-matches")
    store = merging.upsert_matches(
        tables["match_results"], tables["feed_lines"], target
    )
    return merging.read_merge_result(store)


def refresh_delivered_editions(
    spark: SparkSession, data_dir: str, target: str = ""
) -> DataFrame:
    """Reload each edition from its latest accepted delivery, leaving those with none unchanged."""
    tables = open_tables(spark, data_dir)
    target = target or new_scratch_path(spark, "refreshed-editions")
    return editions.refresh_editions(tables, tables["feed_lines"], target)


def republish_delivered_editions(
    spark: SparkSession, data_dir: str, target: str = ""
) -> DataFrame:
    """Publish each edition's latest accepted delivery, and count the changed published rows."""
    tables = open_tables(spark, data_dir)
    target = target or new_scratch_path(spark, "republished-editions")
    store = republishing.republish_editions(tables, tables["feed_lines"], target)
    return store[republishing.CHANGES_TABLE]
