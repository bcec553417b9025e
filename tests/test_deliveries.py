"""Tests for delivery ingestion: stored output, idempotent reruns and out-of-order deliveries.

All input lines, including the malformed ones, are synthetic.
"""

from collections import Counter
from datetime import datetime, timezone
from itertools import count

import pytest
from pyspark.sql.functions import col

from tests.support import assert_same_rows, connect_duckdb, table
from touchline import crosscheck
from touchline.deliveries import (
    editions,
    lines,
    loading,
    merging,
    queries,
    republishing,
)
from touchline.model.star import Model
from touchline.sources.schemas import SCHEMAS
from touchline.sources.store import TableStore
from touchline.sources.tables import ParquetFolder

_LINE_IDS = count()


def match(match_no, winner="Brook"):
    return f"{match_no},Knockouts,Final,{winner},1,0,Cliff,{winner},Tavo,Park,Quay,Bo Lund,FT"


def delivery(
    delivery_id, year, day, matches, goals=("1,Brook,Tavo,9,1,,own goal,Cliff,1",)
):
    """Build the ``feed_lines`` rows for a three-file delivery. Pass None to omit a file."""
    files = dict(
        zip(lines.FILE_TABLES, (matches, ["1,Brook,50,1.0,5,2,0,0,0,9"], goals))
    )
    return [
        {
            "line_id": next(_LINE_IDS),
            "delivery_id": delivery_id,
            "competition_id": 1,
            "year": year,
            "issued_at": datetime(2026, 8, day, tzinfo=timezone.utc),
            "file_name": file_name,
            "line_no": line_no,
            "line": line,
            "expected_rows": len(data_lines) if line_no == 1 else None,
        }
        for file_name, data_lines in files.items()
        if data_lines is not None
        for line_no, line in enumerate(["header", *data_lines], 1)
    ]


def get_input_files(store, *table_names):
    return {file for name in table_names for file in store[name].inputFiles()}


def test_malformed_lines_are_quarantined_with_reason(spark, tmp_path):
    reasons = {
        "": "field count is 1 instead of 9",
        "2,Brook,Tavo,9,1,,Regular,Cliff,1,": "field count is 10 instead of 9",
        '3,"Brook,Tavo,9,1,,Regular,Cliff,1': "broken quoting",
        "4,Brook,Tavo,45+2,1,,Regular,Cliff,x": "minute is no int",
    }
    valid_line = '"", Brook ,"Bo ""Two"", Jr", 95 ,ET-1,,,Cliff,"1"'
    feed_df = table(
        spark, "feed_lines", delivery(1, 2000, 1, ["not goals"], [*reasons, valid_line])
    )
    store = loading.load_permissive(feed_df, lines.GOALS_FILE, tmp_path)
    assert dict(store["quarantine"].select("line", "reason").collect()) == reasons
    assert_same_rows(
        store["goals"].drop("line_id"),
        [(1, None, " Brook ", 'Bo "Two", Jr', 95, "ET-1", None, None, "Cliff", 1)],
    )


def test_strict_load_is_atomic_per_file_and_idempotent(spark, odd_dir, tmp_path):
    feed_df = ParquetFolder(spark, odd_dir)["feed_lines"]
    loading.load_strict(feed_df, tmp_path)
    store = loading.load_strict(feed_df, tmp_path)
    for file_name, table_name in lines.FILE_TABLES.items():
        report_df = store["load_report"].filter(col("file_name") == file_name)
        assert {row.status for row in report_df.collect()} == {"loaded", "refused"}
        assert_same_rows(
            store[table_name].groupBy("delivery_id").count(),
            report_df.filter("loaded_rows > 0").select("delivery_id", "loaded_rows"),
        )


def test_upsert_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    tables = ParquetFolder(spark, odd_dir)
    matches_df = tables["match_results"]
    feed_df = tables["feed_lines"]
    batch_store = merging.upsert_matches(matches_df, feed_df, tmp_path / "at once")
    for predicate in (
        "delivery_id >= 20",
        "delivery_id < 10",
        "delivery_id BETWEEN 5 AND 25",
    ):
        incremental_store = merging.upsert_matches(
            matches_df, feed_df.filter(predicate), tmp_path / "stepwise"
        )
    merged_df = merging.read_merge_result(batch_store).drop("action")
    assert_same_rows(
        merging.read_merge_result(incremental_store).drop("action"), merged_df
    )
    assert_same_rows(incremental_store["quarantine"], batch_store["quarantine"])

    rerun_store = merging.upsert_matches(matches_df, feed_df, tmp_path / "stepwise")
    unchanged_df = merging.read_merge_result(rerun_store).filter("action = 'unchanged'")
    assert_same_rows(unchanged_df.drop("action"), merged_df)
    assert get_input_files(rerun_store, "match_results") == get_input_files(
        incremental_store, "match_results"
    )


def test_upsert_rewrites_only_changed_buckets(spark, tmp_path):
    matches_df = table(
        spark, "match_results", [{"match_no": n << 20} for n in range(3)]
    )
    feed_rows = delivery(1, 2000, 1, [match(0)])
    before = merging.upsert_matches(
        matches_df, table(spark, "feed_lines", feed_rows), tmp_path
    )
    feed_rows += delivery(2, 2004, 1, [match(1 << 20)])
    after = merging.upsert_matches(
        matches_df, table(spark, "feed_lines", feed_rows), tmp_path
    )
    assert (
        len(
            get_input_files(after, "match_results")
            - get_input_files(before, "match_results")
        )
        == 1
    )
    actions_df = (
        merging.read_merge_result(after)
        .orderBy("match_no")
        .select("action", "delivery_id")
    )
    assert actions_df.collect() == [
        ("unchanged", 1),
        ("updated", 2),
        ("unchanged", None),
    ]


def test_upsert_quarantines_rows_missing_match_no(spark, tmp_path):
    feed_df = table(spark, "feed_lines", delivery(1, 2000, 1, [match(""), match(4)]))
    store = merging.upsert_matches(table(spark, "match_results"), feed_df, tmp_path)
    assert_same_rows(
        store["match_results"].select("match_no", "action"), [(4, "inserted")]
    )
    assert_same_rows(
        store["quarantine"].select("line_no", "reason"), [(2, "match_no is missing")]
    )


@pytest.fixture
def three_editions(spark):
    """Build editions 2000, 2004 and 2008, with valid deliveries for 2000 and invalid for 2004."""
    base_match = {"group_name": "Final", "winner": "Old", "competition_id": 1}
    matches = [
        base_match | {"match_no": n, "year": year}
        for n, year in enumerate((2000, 2004, 2008))
    ]
    fix = {"fix_id": 1, "kind": "team", "wrong_name": "brook", "right_name": "Brook"}
    feed_rows = [
        *delivery(1, 2000, 9, [match(10, "Dune"), match(11, "brook")]),
        *delivery(2, 2000, 8, [match(12, "Late But Older")]),
        *delivery(3, 2004, 1, [match(20)], goals=None),
        *delivery(4, 2004, 1, [match(20), match("020"), match("")]),
        *delivery(5, 2004, 1, [match(20), "cut off"]),
        *delivery(6, 2004, 1, [match(20)])[:-1],
    ]
    return {
        "match_results": table(spark, "match_results", matches),
        "match_stats": table(
            spark, "match_stats", [{"match_no": n} for n in (0, 1, 1, 2, None)]
        ),
        "goals": table(
            spark, "goals", [{"goal_no": 50 + n, "match_no": n} for n in (0, 2, 99)]
        ),
        "fixes": table(spark, "fixes", [fix]),
        "teams": table(spark, "teams"),
        "venues": table(spark, "venues"),
        "feed_lines": table(spark, "feed_lines", feed_rows),
    }


def test_edition_is_fully_reloaded_or_left_unchanged(spark, three_editions, tmp_path):
    files_per_run = []
    for _ in range(2):
        report_df = editions.refresh_editions(
            three_editions, three_editions["feed_lines"], tmp_path
        )
        files_per_run.append(
            get_input_files(TableStore(spark, tmp_path), *lines.FILE_TABLES.values())
        )
        assert files_per_run[-1] == files_per_run[0]
        assert_same_rows(
            report_df.drop("competition_id"),
            [
                (2000, 1, 0, 2, 1, 1, "Brook"),
                (2004, None, 4, 1, 2, 0, "Old"),
                (2008, None, 0, 1, 1, 1, "Old"),
            ],
        )
    store = TableStore(spark, tmp_path)
    assert_same_rows(
        store["goals"].select("goal_no", "year", "goal_type"),
        [(1, 2000, "Own Goal"), (52, 2008, None), (149, None, None)],
    )
    assert dict(
        store[editions.VERDICTS_TABLE].select("delivery_id", "faults").collect()
    ) == {
        1: [],
        2: [],
        3: ["goals.csv: missing"],
        4: ["matches.csv: missing key", "matches.csv: repeated key"],
        5: ["matches.csv: malformed line"],
        6: ["goals.csv: not as many rows as declared"],
    }


def test_edition_refresh_is_atomic_across_tables(
    spark, three_editions, tmp_path, monkeypatch
):
    feed_df = three_editions["feed_lines"]
    editions.refresh_editions(three_editions, feed_df.limit(0), tmp_path)

    def simulate_failure(goals, fixes):
        raise InterruptedError

    monkeypatch.setattr(editions, "repair_goals", simulate_failure)
    with pytest.raises(InterruptedError):
        editions.refresh_editions(three_editions, feed_df, tmp_path)
    assert_same_rows(
        TableStore(spark, tmp_path)["match_results"].select("winner"), [("Old",)] * 3
    )


def test_refresh_rewrites_only_editions_with_newer_delivery(
    spark, three_editions, tmp_path
):
    editions.refresh_editions(three_editions, three_editions["feed_lines"], tmp_path)
    files_before = set(TableStore(spark, tmp_path)["match_results"].inputFiles())
    next_batch = delivery(7, 2000, 2, [match(13, "Stale")]) + delivery(
        8, 2008, 2, [match(30)], goals=[]
    )
    report_df = editions.refresh_editions(
        three_editions, table(spark, "feed_lines", next_batch), tmp_path
    )
    assert_same_rows(
        report_df.drop("competition_id"),
        [
            (2000, 1, 0, 2, 1, 1, "Brook"),
            (2004, None, 4, 1, 2, 0, "Old"),
            (2008, 8, 0, 1, 1, 0, "Brook"),
        ],
    )
    files_after = set(TableStore(spark, tmp_path)["match_results"].inputFiles())
    assert len(files_after & files_before) == 2 and len(files_after - files_before) == 1


PUBLISHED_TABLES = (
    "dim_matches",
    "dim_podium",
    "fact_team_match",
    "fact_goals",
    "edition_benchmarks",
)


def test_republish_reports_change_counts_and_is_idempotent(
    spark, three_editions, tmp_path
):
    def republish(feed_df):
        store = republishing.republish_editions(three_editions, feed_df, tmp_path)
        changes = store[republishing.CHANGES_TABLE].collect()
        assert {row.year for row in changes} == {2000}
        return get_input_files(store, *PUBLISHED_TABLES), {
            row.table_name: row[3:] for row in changes
        }

    first_run = republish(three_editions["feed_lines"])
    counts = [
        (1, 1, 2, 2, 1),
        (1, 2, 4, 4, 2),
        (1, 2, 4, 4, 2),
        (1, 1, 1, 1, 1),
        (1, 1, 1, 1, 1),
    ]
    assert first_run[1] == dict(zip(PUBLISHED_TABLES, counts))
    assert republish(three_editions["feed_lines"]) == first_run

    delivery_with_deletes = delivery(9, 2000, 20, [match(11, "Brook")], goals=[])
    counts = [
        (9, 2, 1, 0, 1),
        (9, 4, 2, 0, 2),
        (9, 4, 2, 0, 2),
        (9, 1, 0, 0, 1),
        (9, 1, 1, 1, 1),
    ]
    files, changes = republish(table(spark, "feed_lines", delivery_with_deletes))
    assert (
        changes == dict(zip(PUBLISHED_TABLES, counts))
        and len(files - first_run[0]) == 4
    )


def test_republish_preserves_rows_on_failure_and_is_order_independent(
    spark, odd_dir, tmp_path
):
    def simulate_failure(*_):
        raise InterruptedError

    tables = ParquetFolder(spark, odd_dir)
    feed_df = tables["feed_lines"]
    output_dir = tmp_path / "stepwise"
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(republishing, "_changes", simulate_failure)
        republishing.republish_editions(tables, feed_df, output_dir)
    for name, expected_df in Model(tables).objects(*PUBLISHED_TABLES).items():
        if name != "fact_goals":
            assert_same_rows(
                TableStore(spark, output_dir)[name].select(expected_df.columns),
                expected_df,
            )

    for predicate in ("delivery_id % 2 = 1", "delivery_id % 2 = 0"):
        incremental_store = republishing.republish_editions(
            tables, feed_df.filter(predicate), output_dir
        )
    batch_store = republishing.republish_editions(tables, feed_df, tmp_path / "at once")
    assert batch_store[republishing.CHANGES_TABLE].filter("added > 0").count() > 0
    for name in PUBLISHED_TABLES:
        assert_same_rows(incremental_store[name], batch_store[name])


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_change_report_matches_diff_of_old_and_new_edition_models(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    expected = []
    delivery_queries = ("delivered_matches", "delivered_stats", "load_delivered_goals")
    query_by_table = dict(zip(lines.FILE_TABLES.values(), delivery_queries))
    with connect_duckdb(data_dir) as connection:
        refresh_report = connection.sql(
            crosscheck.statement("refresh_delivered_editions")
        ).fetchall()
        for name, query_name in query_by_table.items():
            connection.sql(
                f"CREATE TABLE new_{name} AS {crosscheck.statement(query_name)}"
            )
            connection.sql(f"CREATE TABLE old_{name} AS FROM {name}")

        def compute_published_rows(version, predicate):
            for name in query_by_table:
                columns = ", ".join(SCHEMAS[name].names)
                select_sql = f"SELECT {columns} FROM {version}_{name} WHERE {predicate}"
                connection.sql(f"CREATE OR REPLACE VIEW {name} AS {select_sql}")
            return [
                Counter(connection.sql(crosscheck.statement(n)).fetchall())
                for n in PUBLISHED_TABLES
            ]

        for *edition, delivery_id in (
            row[:3] for row in refresh_report if row[2] is not None
        ):
            edition_sql = (
                f"FROM old_match_results WHERE [competition_id, year] = {edition}"
            )
            before = compute_published_rows(
                "old", f"match_no IN (SELECT match_no {edition_sql})"
            )
            after = compute_published_rows("new", f"delivery_id = {delivery_id}")
            for name, old, new in zip(PUBLISHED_TABLES, before, after):
                counts = [rows.total() for rows in (old, new, new - old, old - new)]
                expected.append((*edition, name, delivery_id, *counts))
    assert expected
    assert_same_rows(queries.republish_delivered_editions(spark, data_dir), expected)
