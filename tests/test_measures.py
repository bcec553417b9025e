"""Tests for measures with no exact SQL equivalent and for data model invariants."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tests.support import assert_matches_sql, assert_same_rows, query_duckdb
from touchline import crosscheck
from touchline.measures import estimates, queries
from touchline.model.dimensions import STAGE_ORDER, dim_matches
from touchline.model.player_facts import aggregate_appearances
from touchline.model.star import Model


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_finding_titles_report_edition_leaders(spark, data_dir):
    titles = queries.finding_titles(spark, data_dir)
    assert_matches_sql(
        titles.drop("title"), crosscheck.statement("edition_leaders"), data_dir
    )
    for row in titles.collect():
        value_text = (
            f"{row.value + 1e-9:.2f}"
            if row.finding == "best_defence"
            else f"{row.value:.0f}"
        )
        assert row.subject in row.title and value_text in row.title
        assert row.title.endswith("-way tie.") == (row.tied > 1)


def test_approx_distinct_players_is_close_to_exact_counts(spark, data_dir):
    exact_counts = query_duckdb(
        data_dir,
        "SELECT team_name, count(*), count(DISTINCT name_key(player_name)) "
        "FROM (FROM attack_stats UNION ALL BY NAME FROM defence_stats) "
        "WHERE team_name IS NOT NULL AND name_key(player_name) != '' GROUP BY ROLLUP (team_name)",
    )
    approx_counts = {
        row[0]: row
        for row in queries.approx_distinct_players(spark, data_dir).collect()
    }
    assert len(approx_counts) == len(exact_counts)
    for team, row_count, player_count in exact_counts:
        assert approx_counts[team].row_count == row_count
        assert approx_counts[team].approx_players == pytest.approx(
            player_count, rel=0.03, abs=1
        )


def test_high_cardinality_player_estimate_is_within_three_percent(spark):
    players_df = spark.range(600_000).select(
        (col("id") % 2).cast("string").alias("team_name"),
        (col("id") % 150_001).cast("string").alias("player_key"),
    )
    for row in estimates.distinct_players(players_df).collect():
        assert row.approx_players == pytest.approx(150_001, rel=0.03)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    values = defaultdict(list)
    measures = ("possession", "xg", "shots", "fouls")
    statistics = query_duckdb(
        data_dir,
        f"SELECT competition_id, {', '.join(measures)} "
        "FROM match_stats JOIN match_results USING (match_no)",
    )
    for competition, *row in statistics:
        for measure, value in zip(measures, row):
            if value is not None:
                values[competition, measure].append(value)

    quantiles = {
        row[:3]: row for row in queries.approx_stat_quantiles(spark, data_dir).collect()
    }
    assert set(quantiles) == {(*key, pct) for key in values for pct in (20, 40, 60, 80)}
    for (competition, measure, pct), row in quantiles.items():
        observed = values[competition, measure]
        assert row.n == len(observed) and row.edge in observed
        assert (
            sum(value < row.edge for value in observed) <= (pct + 1) / 100 * row.n + 1
        )
        assert (
            sum(value <= row.edge for value in observed) >= (pct - 1) / 100 * row.n - 1
        )
        assert row.edge <= quantiles.get((competition, measure, pct + 20), row).edge


def test_appearances_match_aggregated_player_facts(spark, data_dir):
    model = Model.open(spark, data_dir)
    aggregated_df = aggregate_appearances(model.fact_player_match)
    assert model.appearances.dtypes == aggregated_df.dtypes
    assert_same_rows(model.appearances, aggregated_df)


def test_every_match_has_two_sides_with_goal_differences_summing_to_zero(
    spark, data_dir
):
    model = Model.open(spark, data_dir)
    match_totals = (
        model.sides.groupBy("match_no").agg(count("*"), F.sum("goal_diff")).collect()
    )
    assert len(match_totals) == model["match_results"].count()
    assert {row[1:] for row in match_totals} <= {(2, 0), (2, None)}


def test_dim_matches_accepts_custom_stage_order(spark, cup_warehouse):
    matches = Model.open(spark, cup_warehouse).repaired_matches
    dim_df = dim_matches(matches, STAGE_ORDER | {"3rd Place": 6, "Final": 7})
    round_orders = dict(dim_df.select("round_label", "round_order").collect())
    assert round_orders == {"Group A": 1, "3rd Place": 6, "Final": 7}
