"""Test warehouse load, build and refresh: input validation, crash recovery and reprocessing.

The invalid records are synthetic.
"""

import json
import shutil

import pytest
from pyspark.sql.functions import lit, nullif

from tests.small_cup import EDITION, CSV_FILES, write_cup_csvs
from tests.support import assert_same_rows, write_tables
from touchline.cli import main
from touchline.measures.queries import goal_contributions
from touchline.model.star import PUBLISHED_OBJECTS, Model
from touchline.plans import load, warehouse
from touchline.plans.validate import integrity_checks
from touchline.sources.csv_files import CsvFolder, export_csv
from touchline.sources.schemas import SOURCE_TABLES
from touchline.sources.store import TableStore
from touchline.sources.tables import ParquetFolder, Warehouse

REPLAY_CSV_LINE = (
    "6,Knockouts,Final,Brook,1,0,Aland,Brook,Tavo,Northpark,Quay,Bo Lund,FT\n"
)


@pytest.fixture
def fixes(spark, cup_warehouse):
    return Warehouse(spark, cup_warehouse).private["fixes"]


@pytest.fixture
def built(cup_warehouse, tmp_path):
    """Return the path to a copy of the small cup warehouse that the test can modify."""
    return str(shutil.copytree(cup_warehouse, tmp_path / "warehouse"))


def get_store_versions(spark, warehouse_dir):
    stores = Warehouse(spark, warehouse_dir)
    return stores.private.version, stores.published.version


def test_csv_round_trip_preserves_edge_case_tables_except_empty_strings(
    spark, odd_dir, tmp_path
):
    tables = ParquetFolder(spark, odd_dir)
    csv_dir = str(tmp_path / "csv")
    export_csv(spark, tables, csv_dir)
    previous_store = TableStore(spark, tmp_path / "loaded")
    previous_store.replace_all({"teams": tables["teams"], "leftover": spark.range(1)})
    previous_store.commit()

    load.load_sources(CsvFolder(spark, csv_dir), tmp_path / "loaded")
    loaded = TableStore(spark, tmp_path / "loaded")
    expected = {name: tables[name].replace("", None) for name in SOURCE_TABLES}
    assert set(loaded) == set(SOURCE_TABLES)
    for name, expected_df in expected.items():
        assert loaded[name].dtypes == expected_df.dtypes
        assert_same_rows(loaded[name], expected_df)
    assert_same_rows(load.column_totals(loaded), load.column_totals(expected))


def test_empty_string_is_preserved_in_required_name_column(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, teams=[{"team_id": 1, "team_name": "", "manager": ""}]
    )
    export_csv(spark, ParquetFolder(spark, data_dir), str(tmp_path / "csv"))
    loaded = load.load_sources(
        CsvFolder(spark, str(tmp_path / "csv")), tmp_path / "loaded"
    )
    assert_same_rows(loaded["teams"], [(1, "", None)])
    assert loaded.notes["undeclared_counts"] == []


def test_column_totals_sum_numeric_values_and_string_lengths(spark, cup_warehouse):
    totals_df = load.column_totals(Warehouse(spark, cup_warehouse).private)
    assert_same_rows(
        totals_df.filter("table_name = 'teams'").drop("table_name"),
        [("team_id", 4, 0, 10), ("team_name", 4, 0, 19), ("manager", 4, 1, 20)],
    )


@pytest.mark.parametrize(
    "name, extra_line, complaint",
    [
        (
            "goals",
            "7,Dune,Dee Sand,45+2,1,,Regular,Cliff,4",
            r"minute: '45\+2' is no int",
        ),
        ("goals", "7,Dune", "goals could not be imported"),
        ("teams", "4,Another,", "teams breaks unique on team_id"),
        ("venues", ",Nowhere,,", "venues breaks not_null on stadium_id"),
        ("players", "9,,20,Forward,Dune", "players breaks not_null on player_name"),
    ],
)
def test_build_fails_on_schema_or_constraint_violation(
    spark, fixes, tmp_path, name, extra_line, complaint
):
    csv_dir = write_cup_csvs(
        tmp_path / "csv", **{name: f"{CSV_FILES[name]}{extra_line}\n"}
    )
    with pytest.raises(load.LoadError, match=complaint):
        warehouse.build_warehouse(
            CsvFolder(spark, csv_dir, EDITION), fixes, tmp_path / "target"
        )
    assert get_store_versions(spark, tmp_path / "target") == (0, 0)


def test_resumed_build_skips_completed_stages(spark, cup_warehouse, fixes, tmp_path):
    baseline = Warehouse(spark, cup_warehouse)
    csv_source = CsvFolder(spark, write_cup_csvs(tmp_path / "csv"), EDITION)
    target_dir = tmp_path / "target"
    history_df = baseline.private["benchmark_history"]
    for completed_count, stage in enumerate(warehouse.BUILD_STAGES, 1):
        resumed = warehouse.build_warehouse(
            csv_source, fixes, target_dir, history_df, stop_after=stage
        )
        assert sum(get_store_versions(spark, target_dir)) == completed_count
    warehouse.build_warehouse(csv_source, fixes, target_dir, history_df)

    assert sum(get_store_versions(spark, target_dir)) == len(warehouse.BUILD_STAGES)
    assert (
        resumed.private.superseded_folders()
        == resumed.published.superseded_folders()
        == []
    )
    for name in PUBLISHED_OBJECTS:
        assert_same_rows(resumed.published[name], baseline.published[name])


def test_build_restarts_when_inputs_change(spark, fixes, tmp_path):
    csv_source = CsvFolder(spark, write_cup_csvs(tmp_path / "csv"), EDITION)
    target_dir = tmp_path / "target"
    warehouse.build_warehouse(csv_source, fixes, target_dir, stop_after="repair")
    non_team_fixes_df = fixes.filter("kind != 'team'")
    rebuilt = warehouse.build_warehouse(
        csv_source, non_team_fixes_df, target_dir, stop_after="publish"
    )
    assert (
        rebuilt.published["dim_podium"].filter("pos_order = 1").first().team == "Aland"
    )


def test_refresh_publishes_repaired_new_rows_under_existing_table_names(
    spark, built, tmp_path
):
    new_goal = "7,Brook,New Signing,3,1,,own goal,Aland,6\n"
    csv_dir = write_cup_csvs(
        tmp_path / "csv",
        matches=CSV_FILES["matches"] + REPLAY_CSV_LINE,
        goals=CSV_FILES["goals"] + new_goal,
    )
    snapshot_df = Warehouse(spark, built).published["dim_matches"]
    dashboard_session = spark.newSession()
    Warehouse(spark, built).published.register()
    assert dashboard_session.table("dim_matches").count() == 5
    for _ in range(2):
        assert main(["refresh", csv_dir, built, "--edition", *map(str, EDITION)]) == 0
        assert_same_rows(
            Warehouse(spark, built).private["integrity_checks"].drop("passed"),
            [
                (1, 4, 0),
                (2, 6, 0),
                (3, 10, 0),
                (4, 12, 2),
                (5, 6, 0),
                (6, 7, 1),
                (7, None, 0),
            ],
        )
    team_matches_df = dashboard_session.sql(
        "SELECT team, stadium FROM fact_team_match WHERE match_no = 6"
    )
    assert_same_rows(team_matches_df, [("Brook", "NorthPark"), ("Åland", "NorthPark")])
    assert spark.table("edition_benchmarks").count() == 3
    assert snapshot_df.count() == 5


def test_refresh_with_truncated_file_preserves_existing_data(
    spark, built, fixes, tmp_path
):
    csv_dir = write_cup_csvs(tmp_path / "csv")
    (tmp_path / "csv" / "row_counts.json").write_text(json.dumps({"goals": 7}))
    previous_versions = get_store_versions(spark, built)
    with pytest.raises(load.LoadError, match="goals has 6 rows instead of 7"):
        warehouse.refresh_warehouse(CsvFolder(spark, csv_dir, EDITION), fixes, built)
    assert get_store_versions(spark, built) == previous_versions


@pytest.mark.parametrize(
    "goals, complaint",
    [("", "without a header"), (CSV_FILES["goals"] + " \n", "MALFORMED_RECORD")],
)
def test_empty_file_or_blank_record_is_rejected_without_declared_counts(
    spark, built, fixes, tmp_path, goals, complaint
):
    csv_dir = write_cup_csvs(tmp_path / "csv", goals=goals)
    assert "goals" in Warehouse(spark, built).private.notes["undeclared_counts"]
    with pytest.raises(load.LoadError, match=complaint):
        warehouse.refresh_warehouse(CsvFolder(spark, csv_dir, EDITION), fixes, built)
    assert Warehouse(spark, built).published["fact_goals"].count() == 6


def test_readers_see_previous_snapshot_until_new_load_is_published(
    spark, built, fixes, tmp_path
):
    header, *match_lines = CSV_FILES["matches"].splitlines(keepends=True)
    renumbered_dir = write_cup_csvs(
        tmp_path / "csv", matches="9".join([header, *match_lines])
    )
    csv_source = CsvFolder(spark, renumbered_dir, EDITION)
    original_commit = TableStore.commit
    previous_rows = goal_contributions(spark, built).collect()

    def fail_before_publish(store, **notes):
        if "dim_matches" in store:
            raise InterruptedError
        original_commit(store, **notes)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableStore, "commit", fail_before_publish)
        warehouse.refresh_warehouse(csv_source, fixes, built)
    assert_same_rows(goal_contributions(spark, built), previous_rows)
    warehouse.build_warehouse(csv_source, fixes, built, stop_after="repair")
    assert_same_rows(goal_contributions(spark, built), previous_rows)
    warehouse.build_warehouse(csv_source, fixes, built, stop_after="publish")
    assert previous_rows and goal_contributions(spark, built).collect() == []


def test_crash_during_integrity_checks_preserves_existing_data(
    spark, built, fixes, tmp_path, monkeypatch
):
    def simulate_crash(_):
        raise InterruptedError

    csv_source = CsvFolder(
        spark,
        write_cup_csvs(
            tmp_path / "csv", matches=CSV_FILES["matches"] + REPLAY_CSV_LINE
        ),
        EDITION,
    )
    monkeypatch.setattr(warehouse, "integrity_checks", simulate_crash)
    with pytest.raises(InterruptedError):
        warehouse.refresh_warehouse(csv_source, fixes, built)
    tables = Warehouse(spark, built).tables
    assert tables["match_results"].count() == tables["dim_matches"].count() == 5


def test_refresh_requires_existing_warehouse_and_all_source_files(
    spark, built, tmp_path, capsys
):
    assert (
        main(["refresh", write_cup_csvs(tmp_path / "csv"), str(tmp_path / "nothing")])
        == 1
    )
    assert "holds no warehouse" in capsys.readouterr().err
    assert main(["refresh", str(tmp_path / "no files"), built]) == 1
    assert "has no teams.csv" in capsys.readouterr().err


def test_each_integrity_check_detects_violations(spark, cup_warehouse):
    valid_tables = Warehouse(spark, cup_warehouse).tables

    def add_duplicates(table_name, condition):
        return valid_tables[table_name].union(
            valid_tables[table_name].filter(condition)
        )

    # The encoding error in the team name is deliberate test data.
    invalid_tables = dict(valid_tables) | {
        "teams": valid_tables["teams"].replace("Dune", "DÃ¼ne"),
        "dim_players": add_duplicates("dim_players", "player_id = 1").filter(
            "player_id != 6"
        ),
        "fact_player_match": add_duplicates("fact_player_match", "match_no = 1"),
        "fact_team_match": valid_tables["fact_team_match"].withColumn(
            "possession", nullif("possession", lit(50))
        ),
        "dim_matches": add_duplicates("dim_matches", "match_no > 1"),
        "venues": valid_tables["venues"].filter("stadium_id = 1"),
    }
    failures_df = (
        integrity_checks(Model(invalid_tables))
        .filter("NOT passed")
        .select("check_no", "failures")
    )
    assert dict(failures_df.collect()) == {1: 1, 2: 1, 3: 3, 4: 2, 5: 4, 6: 1, 7: 5}
