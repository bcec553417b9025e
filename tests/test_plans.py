"""Tests for the physical plan properties that queries need in order to scale to large inputs."""

import inspect
import io
import re
from contextlib import redirect_stdout

import pytest

from tests.support import get_physical_plan
from touchline.catalog import QUERIES
from touchline.deliveries import lines
from touchline.operators.skew import repartition_if_balanced
from touchline.sources.tables import ParquetFolder

READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if "target" not in inspect.signature(query).parameters
    and ".learning." not in query.__module__
]

# HotSpot does not JIT-compile methods whose bytecode exceeds this size.
JIT_LIMIT = 8000


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_has_no_python_udfs_cross_joins_or_forced_broadcasts(
    spark, settings, odd_dir, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(QUERIES[name](spark, odd_dir))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|Broadcast", plan)


@pytest.mark.parametrize("name", ["fact_team_match", "dim_podium", "shootout_outcomes"])
def test_matches_are_scanned_once_for_names_and_once_for_both_sides(
    spark, odd_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark, odd_dir))
    assert (plan.count("match_results.parquet"), plan.count("fixes.parquet")) == (2, 1)


def test_team_fact_shuffle_count_is_bounded_without_broadcasts(
    spark, settings, odd_dir
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        get_physical_plan(QUERIES["fact_team_match"](spark, odd_dir)).count("Exchange")
        <= 8
    )


@pytest.mark.parametrize(
    "name",
    [
        "reconcile_player_totals",
        "goal_contributions",
        "player_stage_split",
        "player_filter_totals",
    ],
)
def test_player_aggregation_and_match_join_share_one_shuffle(
    spark, settings, odd_dir, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(QUERIES[name](spark, odd_dir))
    assert plan.count("Exchange hashpartitioning(match_no") == 2


def test_repartition_is_skipped_for_skewed_keys(spark):
    df = spark.range(3000).selectExpr(
        "id AS even", "if(id < 1000, NULL, id) AS crowded"
    )
    assert "Exchange" in get_physical_plan(
        repartition_if_balanced(df, ["even"], rows_per_task=200)
    )
    assert "Exchange" not in get_physical_plan(
        repartition_if_balanced(df, ["crowded"], rows_per_task=200)
    )


def test_goals_above_expected_avoids_full_sort_for_large_k(spark, odd_dir):
    plan = get_physical_plan(QUERIES["goals_above_expected"](spark, odd_dir, k=2000))
    assert plan.count("TakeOrderedAndProject(limit=2000") == 2


def test_repair_is_pruned_when_its_column_is_unused(spark, odd_dir):
    assert (
        get_physical_plan(QUERIES["dim_matches"](spark, odd_dir)).count("fixes.parquet")
        == 1
    )
    assert "fixes.parquet" not in get_physical_plan(
        QUERIES["assist_partnerships"](spark, odd_dir)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir):
    podium_plan = get_physical_plan(QUERIES["dim_podium"](spark, odd_dir))
    assert "In(group_name, [3rd Place,Final])" in podium_plan
    saves_plan = get_physical_plan(QUERIES["goalkeeper_saves"](spark, odd_dir))
    assert "struct<player_name:string,match_no:bigint>" in saves_plan
    assert "struct<player_name:string,match_no:bigint,gk_saves:int>" in saves_plan


def test_player_rates_need_no_join(spark, odd_dir):
    assert "Join" not in get_physical_plan(
        QUERIES["player_per_match_rates"](spark, odd_dir)
    )


def test_warehouse_queries_read_materialized_facts(spark, cup_warehouse):
    plan = get_physical_plan(QUERIES["goals_above_expected"](spark, cup_warehouse))
    assert "published/_data/fact_player_match" in plan and "attack_stats" not in plan


@pytest.mark.parametrize("file_name", lines.FILE_TABLES)
def test_line_is_split_once_and_codegen_stays_below_jit_limit(
    spark, odd_dir, settings, file_name
):
    settings({"spark.sql.adaptive.enabled": "false"})
    typed_df = lines.to_typed_rows(
        ParquetFolder(spark, odd_dir)["feed_lines"], file_name
    )
    assert get_physical_plan(typed_df).count("split(") == 1
    with redirect_stdout(io.StringIO()) as codegen:
        typed_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen.getvalue())))
        < JIT_LIMIT
    )
