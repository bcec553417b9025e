"""Entry points that run the streaming jobs over all available files in a data folder.

Each job stores its tables and checkpoint in ``target``, by default a new folder under
``spark.checkpoint.dir``. A rerun with the same target processes only new files. A backlog is
processed in micro-batches of up to ``files_per_batch`` files.
"""

from pyspark.sql import DataFrame, SparkSession

from touchline.deliveries.loading import QUARANTINE_TABLE, ROW_COUNT_COLUMNS
from touchline.operators.integrity import row_counts_by
from touchline.sources.schemas import SCHEMAS
from touchline.sources.scratch import new_scratch_path
from touchline.sources.tables import ParquetFolder
from touchline.streaming import jobs

_FILES_PER_BATCH = 1000


def stream_delivery_ingest(
    spark: SparkSession,
    data_dir: str,
    target: str = "",
    files_per_batch: int = _FILES_PER_BATCH,
) -> DataFrame:
    """Ingest incoming lines into typed tables and return the row counts per delivery."""
    feed_lines = ParquetFolder(spark, data_dir).stream("feed_lines", files_per_batch)
    store = jobs.build_delivery_ingest_job(
        feed_lines, target or new_scratch_path(spark, "ingest")
    ).catch_up()
    count_columns = ROW_COUNT_COLUMNS | {QUARANTINE_TABLE: "quarantined"}
    return row_counts_by(
        {column: store[name] for name, column in count_columns.items()}, ["delivery_id"]
    )


def stream_latest_match_stats(
    spark: SparkSession,
    data_dir: str,
    target: str = "",
    files_per_batch: int = _FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the latest statistics per match and team, handling out-of-order revisions."""
    feed_lines = ParquetFolder(spark, data_dir).stream("feed_lines", files_per_batch)
    job = jobs.build_match_stats_job(
        feed_lines, target or new_scratch_path(spark, "match-stats")
    )
    return job.catch_up()["match_stats"].select(
        *SCHEMAS["match_stats"].names, "delivery_id"
    )


def stream_goal_timing(
    spark: SparkSession,
    data_dir: str,
    target: str = "",
    files_per_batch: int = _FILES_PER_BATCH,
) -> DataFrame:
    """Repair and store incoming goals, and update each edition's timing histogram."""
    tables = ParquetFolder(spark, data_dir)
    goals = tables.stream("goals", files_per_batch)
    target = target or new_scratch_path(spark, "goal-timing")
    job = jobs.goal_timing(goals, tables["fixes"], tables["match_results"], target)
    return job.catch_up()["goal_timing"]


def stream_player_facts(
    spark: SparkSession,
    data_dir: str,
    target: str = "",
    files_per_batch: int = _FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally merge the attack and defence feeds into the player fact table."""
    tables = ParquetFolder(spark, data_dir)
    feeds = [
        tables.stream(name, files_per_batch)
        for name in ("attack_stats", "defence_stats")
    ]
    job = jobs.build_player_facts_job(
        *feeds, target or new_scratch_path(spark, "player-facts")
    )
    return job.catch_up()["fact_player_match"]


def stream_team_records(
    spark: SparkSession,
    data_dir: str,
    target: str = "",
    files_per_batch: int = _FILES_PER_BATCH,
) -> DataFrame:
    """Update each team's all-time record from incoming match results."""
    tables = ParquetFolder(spark, data_dir)
    results = tables.stream("match_results", files_per_batch)
    job = jobs.team_records(
        results, tables["fixes"], target or new_scratch_path(spark, "team-records")
    )
    return job.catch_up()["team_records"]
