"""Check every query that can be expressed in SQL against its reference SQL in DuckDB."""

from itertools import cycle

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_matches_sql, get_physical_plan, write_tables
from touchline import crosscheck
from touchline.catalog import QUERIES
from touchline.model.star import Model
from touchline.plans.publish import stage_star
from touchline.plans.repair import stage_repairs
from touchline.sources.tables import ParquetFolder, Warehouse

QUERIES_WITH_SQL = [name for name in QUERIES if crosscheck.has_reference_sql(name)]

# Queries that use a different code path when the fact or benchmark tables are materialized.
STORAGE_AWARE = [
    "foreign_key_audit",
    "player_orphan_counts",
    "reconcile_team_totals",
    "reconcile_player_totals",
    "scorer_sheet_mismatches",
    "goal_contributions",
    "goals_above_expected",
    "player_per_match_rates",
    "player_filter_totals",
    "all_time_goal_rate",
    "edition_trend",
    "publish_player_page",
]


@pytest.fixture(scope="module")
def odd_warehouse(spark, odd_dir, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("odd-warehouse"))
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.private.replace_all(ParquetFolder(spark, odd_dir))
    stage_repairs(warehouse.private, warehouse.private)
    stage_star(Model(warehouse.private), warehouse.published)
    warehouse.private.commit()
    warehouse.published.commit()
    return warehouse_dir


@pytest.mark.parametrize("name", STORAGE_AWARE)
def test_warehouse_query_matches_reference_sql_on_sources(
    spark, odd_dir, odd_warehouse, name
):
    assert_matches_sql(
        QUERIES[name](spark, odd_warehouse), crosscheck.statement(name), odd_dir
    )


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write edge-case tables with enough key skew to trigger salting."""
    tables = generate_edge_case_tables(seed=3)
    match = next(
        m for m in tables["match_results"] if m["home_team"] and m["htg"] is not None
    )
    hot_key = {"match_no": match["match_no"]}
    tables["match_stats"] += [
        hot_key | {"team": match["home_team"], "shots": 3}
    ] * 25_000
    tables["attack_stats"] += [hot_key | {"player_name": "Copy", "goals": 1}] * 25_000
    tables["defence_stats"] += [hot_key | {"player_name": "COPY", "tackles": 2}] + [
        {}
    ] * 25_000
    goal_copies = zip(range(1000, 201_000), cycle(tables["goals"]))
    tables["goals"] += [
        goal | hot_key | {"goal_no": goal_no} for goal_no, goal in goal_copies
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), **tables)


@pytest.mark.parametrize(
    "name", ["fact_player_match", "shot_conversion", "goal_running_score"]
)
def test_skewed_keys_trigger_salting_without_changing_result(spark, crowded_dir, name):
    result_df = QUERIES[name](spark, crowded_dir)
    plan = get_physical_plan(result_df)
    assert "_slice" in plan and "referee" not in plan
    assert_matches_sql(result_df, crosscheck.statement(name), crowded_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        QUERIES[name](spark, data_dir), crosscheck.statement(name), data_dir
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result_df, crosscheck.statement(name), empty_dir)
    else:
        assert result_df.collect() == (
            [(None, 0, 0)] if name == "approx_distinct_players" else []
        )
