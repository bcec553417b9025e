"""End-to-end tests from CSV input to query results, checked against hand-calculated values."""

from decimal import Decimal

import pytest

from tests.support import assert_same_rows
from touchline.catalog import QUERIES
from touchline.cli import main
from touchline.model.benchmarks import create_benchmark_table
from touchline.model.star import PUBLISHED_OBJECTS
from touchline.sources.tables import Warehouse

EXPECTED_RESULTS = {
    "headline_kpis": ("*", [(5, 6, Decimal("1.20"), 2, 1, 0)]),
    "dim_podium": (
        "pos_order team",
        [(1, "Åland"), (2, "Brook"), (3, "Dune"), (4, "Cliff")],
    ),
    "shootout_outcomes": (
        "match_no team opponent goals_each",
        [(5, "Åland", "Brook", 1)],
    ),
    "goals_by_stage": ("*", [("Group Stage", 3, 3, 1.0)]),
    "goal_timing": ("bucket_order goals", [*enumerate([1, 1, 0, 2, 0, 1, 1], 1)]),
    "goal_running_score": (
        "goal_no goal_order home_goals away_goals",
        [
            (2, 1, 1, 0),
            (1, 2, 2, 0),
            (3, 1, 0, 1),
            (4, 1, 0, 1),
            (5, 1, 1, 0),
            (6, 2, 1, 1),
        ],
    ),
    "win_rate_by_possession": (
        "band wins draws losses win_rate",
        [
            ("<40", 0, 0, 1, 0.0),
            ("40-46", 1, 0, 1, 0.5),
            ("47-53", 0, 4, 0, None),
            ("54-60", 1, 0, 1, 0.5),
            (">60", 1, 0, 0, 1.0),
        ],
    ),
    "shot_conversion": (
        "team conversion",
        [("Åland", 0.1), ("Brook", 0.1), ("Cliff", 0.0), ("Dune", 0.1)],
    ),
    "group_standings": (
        "place team points",
        [(1, "Brook", 4), (2, "Åland", 3), (3, "Dune", 1), (4, "Cliff", 0)],
    ),
    "goal_contributions": (
        "player_key player_rank",
        [
            ("INES MUNIZ", 1),
            ("SOREN OBY", 1),
            ("TAVO REIS", 1),
            ("DEE SAND", 4),
            ("TAVO", 4),
        ],
    ),
    "goalkeeper_saves": ("player_name matches saves", [("Tavo", 2, 8)]),
    "assist_partnerships": ("*", [("SOREN OBY", "INES MUNIZ", 2, 0, 1.0)]),
    "goal_count_mismatches": ("*", [(2, 0, 1, 0, "cured"), (3, 1, 0, 1, "cured")]),
    "team_stats_coverage": ("row_count unmatched unmatched_before", [(10, 0, 2)]),
    "foreign_key_audit": ("*", [(0,) * 8]),
    "player_key_collisions": ("*", []),
    "scorer_sheet_mismatches": ("*", []),
    "result_contradictions": ("*", []),
    "reconcile_team_totals": (
        "team measure computed official",
        [("Cliff", "shots", 8, 9)],
    ),
    "all_time_goal_rate": ("*", [(7, 3, 85, 182, Decimal("2.14"))]),
    "era_baseline": ("*", [(7, 2, 80, Decimal("2.20"), Decimal("0.225"))]),
    "highest_scoring_since": (
        "year since_year",
        [(2018, None), (2022, 2018), (2030, 2018)],
    ),
    "referee_discipline": (
        "referee_key matches yellow_cards red_cards cards_per_match",
        [("ANA MARIA SOL", 3, 8, 1, 3.0), ("BO LUND", 2, 5, 0, 2.5)],
    ),
    "finding_titles": (
        "title",
        [
            ("Dune had the best defence, conceding 0.00 goals per match.",),
            ("Minutes 46-60 saw the most goals: 2.",),
            ("SOREN OBY set up the most goals: 2.",),
        ],
    ),
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, cup_warehouse, name):
    columns, expected = EXPECTED_RESULTS[name]
    assert_same_rows(
        QUERIES[name](spark, cup_warehouse).select(columns.split()), expected
    )


def test_only_star_schema_is_published(spark, cup_warehouse):
    published = Warehouse(spark, cup_warehouse).published
    row_counts = {name: df.count() for name, df in published.items()}
    assert row_counts == dict(zip(PUBLISHED_OBJECTS, (6, 5, 4, 10, 10, 6, 2, 3)))


def test_benchmarks_include_computed_and_supplied_editions(spark, cup_warehouse):
    expected = [
        (7, 2018, "Estia", "Dune", 32, 64, 160, 2.5, 0.25),
        (7, 2022, "Westia", "Brook", 32, 16, 16, 1, 0.125),
        (7, 2030, "Estia, Westia", "Åland", 4, 5, 6, 1.2, 0.2),
    ]
    benchmarks_df = Warehouse(spark, cup_warehouse).published["edition_benchmarks"]
    assert_same_rows(benchmarks_df, create_benchmark_table(spark, expected))


def test_failed_check_stores_offending_rows_without_failing_build(spark, cup_warehouse):
    private = Warehouse(spark, cup_warehouse).private
    assert_same_rows(
        private["validation_report"].filter("NOT passed"), [("team_shots", 1, False)]
    )
    assert_same_rows(private["offending_team_shots"], [(7, 2030, "Cliff", 8, 9)])
    assert_same_rows(private["foreign_key_audit"], [(0,) * 8])
    assert private["change_log"].count() == 7
    assert private["garbled_names"].isEmpty()
    assert dict(private["source_row_counts"].collect())["attack_stats"] == 8


def test_cli_lists_all_queries(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_cli_passes_settings_and_writes_result(spark, cup_warehouse, tmp_path):
    output_dir = str(tmp_path / "result")
    command = ["run", "editions_at_or_above", cup_warehouse, "--set", "threshold=1.2"]
    assert main([*command, "--output", output_dir]) == 0
    assert_same_rows(
        spark.read.parquet(output_dir).select("year", "recency"), [(2030, 1), (2018, 2)]
    )


@pytest.mark.parametrize(
    "setting, complaint", [("n=3", "has: k"), ("k=many", "must be a number")]
)
def test_cli_rejects_invalid_setting(cup_warehouse, capsys, setting, complaint):
    assert main(["run", "goalkeeper_saves", cup_warehouse, "--set", setting]) == 1
    assert complaint in capsys.readouterr().err


def test_cli_export_and_load_report_same_totals(spark, cup_warehouse, tmp_path):
    csv_dir, loaded_dir, export_totals_dir, load_totals_dir = (
        str(tmp_path / name) for name in "abcd"
    )
    assert main(["export", cup_warehouse, csv_dir, "--output", export_totals_dir]) == 0
    assert main(["load", csv_dir, loaded_dir, "--output", load_totals_dir]) == 0
    assert_same_rows(
        spark.read.parquet(load_totals_dir), spark.read.parquet(export_totals_dir)
    )


def test_cli_does_not_overwrite_existing_output(cup_warehouse, tmp_path, capsys):
    assert main(["run", "headline_kpis", cup_warehouse, "--output", str(tmp_path)]) == 1
    assert "already exists" in capsys.readouterr().err


def test_cli_runs_sql_against_model(cup_warehouse, capsys):
    statement = "SELECT sum(xg) FROM fact_player_match WHERE player_key = name_key(' inés muñiz')"
    assert main(["sql", cup_warehouse, statement]) == 0
    assert "1.50" in capsys.readouterr().out


def test_cli_prints_all_rows_for_edition_in_order(spark, cup_warehouse, capsys):
    def run_and_get_column(column_index, *args):
        assert main([*args]) == 0
        rows = [
            line.split("|")
            for line in capsys.readouterr().out.splitlines()
            if "|" in line
        ]
        return [row[column_index].strip() for row in rows[1:]]

    podium = ["Åland", "Brook", "Dune", "Cliff"]
    assert (
        run_and_get_column(
            5, "run", "dim_podium", cup_warehouse, "--edition", "7", "2030"
        )
        == podium
    )
    assert (
        run_and_get_column(
            5, "run", "dim_podium", cup_warehouse, "--edition", "7", "2031"
        )
        == []
    )
    labels = [
        "goals_per_match",
        "Champion",
        "Runner-up",
        "Third",
        "Fourth",
        "2018",
        *"AAAA",
    ]
    assert run_and_get_column(5, "report", cup_warehouse, "7", "2030") == labels
    assert main(["run", "headline_kpis", cup_warehouse, "--edition", "7", "2030"]) == 1
