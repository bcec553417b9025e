"""Test that streaming and batch results match regardless of row order, batching and restarts."""

import shutil
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import generate_edge_case_tables
from tests.support import arrow_table, assert_matches_sql, assert_same_rows, table
from touchline import crosscheck
from touchline.catalog import QUERIES
from touchline.sources.store import TableStore
from touchline.sources.tables import ParquetFolder
from touchline.streaming import jobs

STREAMED_TABLES = {
    "stream_delivery_ingest": ["feed_lines"],
    "stream_latest_match_stats": ["feed_lines"],
    "stream_goal_timing": ["goals"],
    "stream_player_facts": ["attack_stats", "defence_stats"],
    "stream_team_records": ["match_results"],
}


def append_input_file(data_dir, table_name, rows):
    """Atomically add a Parquet file to a table's input directory."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table_name, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_exactly_once_with_crash_before_or_after_commit(spark, tmp_path, name):
    data_dir = str(tmp_path / "data")
    target_dir = str(tmp_path / "target")
    tables = generate_edge_case_tables(seed=2)
    original_commit = TableStore.commit
    for static_table in tables.keys() - set(STREAMED_TABLES[name]):
        append_input_file(data_dir, static_table, tables[static_table])
    for rows in tables.values():
        Random(0).shuffle(rows)

    def append_batch(batch_index):
        for streamed_table in STREAMED_TABLES[name]:
            append_input_file(
                data_dir, streamed_table, tables[streamed_table][batch_index::3]
            )

    def run_with_crash(after_commit):
        def failing_commit(store, **notes):
            if after_commit:
                original_commit(store, **notes)
            raise InterruptedError("stopped by the test")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(TableStore, "commit", failing_commit)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                QUERIES[name](spark, data_dir, target_dir)

    append_batch(0)
    QUERIES[name](spark, data_dir, target_dir)
    append_batch(1)
    run_with_crash(after_commit=False)
    run_with_crash(after_commit=True)
    append_batch(2)
    assert_matches_sql(
        QUERIES[name](spark, data_dir, target_dir), crosscheck.statement(name), data_dir
    )

    store = TableStore(spark, target_dir)
    assert store.version == 3
    if "fact_goals" in store:
        assert_matches_sql(
            store["fact_goals"], crosscheck.statement("fact_goals"), data_dir
        )


def test_late_join_match_updates_partial_row_without_rewriting_other_buckets(
    spark, tmp_path
):
    data_dir = str(tmp_path / "data")
    target_dir = str(tmp_path / "target")
    scorers = [
        {"player_name": "Inés", "match_no": match_no, "goals": 1}
        for match_no in (1, 1 << 40)
    ]
    append_input_file(data_dir, "attack_stats", scorers)
    append_input_file(data_dir, "defence_stats", [])
    initial_df = QUERIES["stream_player_facts"](spark, data_dir, target_dir)
    initial_sheet_files = set(TableStore(spark, target_dir)["sheets"].inputFiles())
    append_input_file(
        data_dir,
        "defence_stats",
        [{"player_name": "INES ", "match_no": 1, "tackles": 4}],
    )
    updated_df = QUERIES["stream_player_facts"](spark, data_dir, target_dir)

    columns = ["match_no", "goals", "tackles"]
    assert_same_rows(initial_df.select(columns), [(1, 1, 0), (1 << 40, 1, 0)])
    assert_same_rows(updated_df.select(columns), [(1, 1, 4), (1 << 40, 1, 0)])
    rewritten_df = spark.read.parquet(
        *set(updated_df.inputFiles()) - set(initial_df.inputFiles())
    )
    assert_same_rows(rewritten_df.select(columns), [(1, 1, 4)])
    assert initial_sheet_files < set(
        TableStore(spark, target_dir)["sheets"].inputFiles()
    )


def test_running_job_updates_table_after_each_batch(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    target_dir = str(tmp_path / "target")
    match_result = {
        "home_team": "Brook",
        "away_team": "Cliff",
        "htg": 1,
        "atg": 1,
        "winner": "Cliff",
    }
    append_input_file(data_dir, "match_results", [])
    stream_df = ParquetFolder(spark, data_dir).stream(
        "match_results", files_per_batch=1
    )
    query = jobs.team_records(stream_df, table(spark, "fixes"), target_dir).start(
        every="100 milliseconds"
    )
    try:
        for played in (1, 2):
            append_input_file(
                data_dir, "match_results", [match_result | {"match_no": played}]
            )
            query.processAllAvailable()
            records_df = TableStore(spark, target_dir)["team_records"]
            assert_same_rows(
                records_df.select("team", "draws", "shootout_wins"),
                [("Brook", played, 0), ("Cliff", played, played)],
            )
    finally:
        query.stop()


def test_stream_without_input_files_produces_empty_tables(spark, tmp_path):
    (tmp_path / "feed_lines.parquet").mkdir()
    for name in ("stream_delivery_ingest", "stream_latest_match_stats"):
        assert QUERIES[name](spark, str(tmp_path), str(tmp_path / name)).collect() == []


def test_stale_checkpoint_is_rejected(spark, odd_dir, tmp_path):
    TableStore(spark, tmp_path).commit(batch_id=4)
    with pytest.raises(StreamingQueryException, match="ahead of its checkpoint"):
        QUERIES["stream_team_records"](spark, odd_dir, str(tmp_path))


def test_restart_fails_if_checkpoint_is_lost_after_first_batch(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    target_dir = tmp_path / "target"
    restored_dir = tmp_path / "restored"
    append_input_file(data_dir, "fixes", [])
    append_input_file(data_dir, "match_results", [{"match_no": 1}])
    QUERIES["stream_team_records"](spark, data_dir, str(target_dir))
    shutil.copytree(
        target_dir, restored_dir, ignore=shutil.ignore_patterns("_progress")
    )
    append_input_file(data_dir, "match_results", [{"match_no": 2}])
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="another checkpoint"):
            QUERIES["stream_team_records"](spark, data_dir, str(restored_dir))


def test_backlog_is_processed_in_micro_batches(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    target_dir = str(tmp_path / "target")
    append_input_file(data_dir, "fixes", [])
    for n in range(3):
        append_input_file(
            data_dir,
            "match_results",
            [{"match_no": n, "home_team": "A", "htg": 1, "atg": 0}],
        )
    records_df = QUERIES["stream_team_records"](
        spark, data_dir, target_dir, files_per_batch=2
    )
    assert records_df.first().played == 3 and TableStore(spark, target_dir).version == 2
