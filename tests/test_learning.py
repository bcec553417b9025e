"""Tests for the fitted models, using Python reference implementations and holdout data."""

from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, sequence, when

from tests.support import (
    assert_same_rows,
    query_duckdb,
    create_df,
    get_sample_data_dir,
    write_tables,
)
from touchline.learning import queries, roles, styles, win_probability
from touchline.measures.players import RATE_COLUMNS, per_match_rates
from touchline.model.star import Model
from touchline.model.terms import ROLES
from touchline.sources.store import TableStore

RATES_SCHEMA = "player_key string, appearances bigint, " + ", ".join(
    f"{col} double" for col in RATE_COLUMNS
)
EXAMPLES_SCHEMA = (
    "possession int, xg decimal(5,2), shots int, on_target int, won boolean"
)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_ratings_match_reference_implementation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sides = query_duckdb(
        data_dir,
        "SELECT team, opponent, goals_for, goals_against FROM played_sides "
        "WHERE opponent IS NOT NULL AND htg >= 0 AND atg >= 0",
    )
    mean_goals = sum(side[2] for side in sides) / len(sides)

    def compute_ratings(goals_index, opponent_ratings):
        observed = defaultdict(lambda: 5)
        expected = defaultdict(lambda: 5)
        for side in sides:
            observed[side[0]] += side[goals_index] / mean_goals
            expected[side[0]] += opponent_ratings[side[1]]
        return {team: observed[team] / expected[team] for team in observed}

    defence = defaultdict(lambda: 1.0)
    for _ in range(10):
        attack = compute_ratings(2, defence)
        defence = compute_ratings(3, attack)
    match_counts = Counter(side[0] for side in sides)
    assert_same_rows(
        queries.opponent_adjusted_ratings(spark, data_dir),
        [
            (team, matches, attack[team], defence[team])
            for team, matches in match_counts.items()
        ],
    )


def test_ratings_are_neutral_without_goals(spark, tmp_path):
    goalless_match = {
        "match_no": 1,
        "home_team": "Brook",
        "away_team": "Cliff",
        "htg": 0,
        "atg": 0,
    }
    data_dir = write_tables(tmp_path, match_results=[goalless_match])
    ratings = queries.opponent_adjusted_ratings(spark, data_dir)
    assert_same_rows(ratings, [("Brook", 1, 1.0, 1.0), ("Cliff", 1, 1.0, 1.0)])


def test_win_model_beats_baseline_on_holdout_editions(spark, tmp_path):
    scored_df = queries.win_probability_model(
        spark, get_sample_data_dir("sf0.01"), str(tmp_path)
    )
    scored_pdf = scored_df.toPandas()
    holdout_pdf = scored_pdf[scored_pdf.held_out]
    brier_score = ((holdout_pdf.win_probability - holdout_pdf.won) ** 2).mean()
    baseline_score = (
        (scored_pdf[~scored_pdf.held_out].won.mean() - holdout_pdf.won) ** 2
    ).mean()
    assert len(holdout_pdf) >= 200 and brier_score < 0.8 * baseline_score

    store = TableStore(spark, tmp_path)
    split_sizes = (len(scored_pdf) - len(holdout_pdf), len(holdout_pdf))
    assert_same_rows(
        store["held_out_error"], [(*split_sizes, brier_score, baseline_score)]
    )
    reloaded_probability = win_probability.win_probability(
        dict(store["weights"].collect())
    )
    assert scored_df.where(reloaded_probability != F.col("win_probability")).isEmpty()


def test_holdout_labels_do_not_leak_into_training(spark, odd_dir, tmp_path):
    model = Model.open(spark, odd_dir)
    facts = model.team_matches
    matches = model["match_results"]
    baseline_df = win_probability.train(facts, matches, tmp_path / "honest")
    expected = query_duckdb(
        odd_dir,
        "SELECT match_no, team, possession, xg, shots, on_target, goals_for > goals_against, "
        "year = max(year) OVER (PARTITION BY competition_id) FROM team_matches "
        "QUALIFY goals_for != goals_against AND possession + xg + shots + on_target IS NOT NULL",
    )
    assert_same_rows(baseline_df.drop("win_probability"), expected)

    altered_goals = when(expr("year = 2003 AND goal_diff < 0"), 99).otherwise(
        F.col("goals_for")
    )
    altered_df = win_probability.train(
        facts.withColumn("goals_for", altered_goals), matches, tmp_path / "b"
    )
    assert altered_df.where("won").count() > baseline_df.where("won").count()
    assert_same_rows(altered_df.drop("won"), baseline_df.drop("won"))


@pytest.mark.parametrize(
    "outcomes, lowest, highest",
    [
        ([], 0.5, 0.5),
        ([(70, True), (30, True)], 0.5, 0.5),
        ([(70, True), (30, False)], 0.9, 1.0),
        ([(70, True), (70, True), (70, True), (70, False)], 0.74, 0.76),
    ],
)
def test_win_model_handles_empty_and_small_training_sets(
    spark, outcomes, lowest, highest
):
    training_rows = [
        (possession, Decimal(1), 5, 2, won) for possession, won in outcomes
    ]
    weights = win_probability.fit(create_df(spark, EXAMPLES_SCHEMA, training_rows))
    test_df = create_df(spark, EXAMPLES_SCHEMA, [(70, Decimal(1), 5, 2, None)])
    assert (
        lowest
        <= test_df.select(win_probability.win_probability(weights)).first()[0]
        <= highest
    )


def test_win_model_is_unaffected_by_duplicate_matches(spark, sample_dir, tmp_path):
    model = Model.open(spark, sample_dir)
    facts = model.team_matches
    matches = model["match_results"]
    baseline_df = win_probability.train(facts, matches, tmp_path / "plain")
    match_df = facts.where(
        F.col("match_no") == baseline_df.where("NOT held_out").first().match_no
    )
    duplicates_df = match_df.withColumn(
        "copy", explode(sequence(lit(1), lit(500)))
    ).drop("copy")
    result_df = win_probability.train(
        facts.union(duplicates_df), matches, tmp_path / "flooded"
    )
    assert_same_rows(result_df.distinct(), baseline_df.distinct())


def test_win_model_is_robust_to_single_outlier(spark):
    sides = [
        (50, Decimal(1), shots, 2, shots > n) for shots in range(20) for n in range(20)
    ] * 5
    outlier = (50, Decimal(1), 2**31 - 1, 2, False)
    clean_weights = win_probability.fit(create_df(spark, EXAMPLES_SCHEMA, sides))
    outlier_weights = win_probability.fit(
        create_df(spark, EXAMPLES_SCHEMA, [*sides, outlier])
    )
    assert outlier_weights["shots"] == pytest.approx(clean_weights["shots"], rel=0.1)


def test_win_probability_does_not_saturate_on_extreme_values(spark):
    sides = create_df(
        spark,
        EXAMPLES_SCHEMA,
        [(50, Decimal(1), n, 2, True) for n in (-(2**31), 0, 81, 200)],
    )
    weights = dict.fromkeys(("intercept", *win_probability.FEATURE_COLUMNS), 0.1)
    probabilities = [
        row[0]
        for row in sides.select(win_probability.win_probability(weights)).collect()
    ]
    assert (
        0
        < probabilities[0]
        < probabilities[1]
        < probabilities[2]
        < probabilities[3]
        < 1
    )


def test_roles_are_predicted_from_match_stats(spark, sample_dir, tmp_path):
    players = (
        queries.playing_role_model(spark, sample_dir, str(tmp_path)).toPandas().dropna()
    )
    correct_by_role = (players.known_role == players.predicted_role).groupby(
        players.known_role
    )
    assert len(players) >= 500 and correct_by_role.sum().sum() >= 0.7 * len(players)
    assert correct_by_role.mean()["Goalkeeper"] >= 0.9
    accuracy_df = TableStore(spark, tmp_path)["role_accuracy"].select(
        "known_role", "accuracy"
    )
    assert_same_rows(accuracy_df, correct_by_role.mean().items())


def test_predicts_role_for_every_regular_player_with_unique_name_key(spark, odd_dir):
    predictions = queries.playing_role_model(spark, odd_dir)
    expected = query_duckdb(
        odd_dir,
        f"SELECT player_id, if(playing_role IN {ROLES}, playing_role, NULL) "
        "FROM dim_players JOIN player_per_match_rates USING (player_key) "
        "QUALIFY count(*) OVER (PARTITION BY player_key) = 1 AND appearances >= 3",
    )
    assert expected
    assert {row.predicted_role for row in predictions.collect()} <= set(ROLES)
    assert_same_rows(predictions.drop("predicted_role"), expected)


def test_known_role_does_not_leak_into_its_own_prediction(spark, sample_dir):
    model = Model.open(spark, sample_dir)
    # A model trained on such an extreme outlier would memorize its label.
    outlier = create_df(
        spark, RATES_SCHEMA, [("OUTLIER", 3, *[1e6] * len(RATE_COLUMNS))]
    )
    rates = per_match_rates(model.appearances).unionByName(outlier)
    predicted_roles = set()
    for role in ("Goalkeeper", "Forward", None):
        player = [(-1, "Outlier", "OUTLIER", 20, role, "Brook")]
        players = model.dim_players.union(
            spark.createDataFrame(player, model.dim_players.schema)
        )
        predicted_roles.add(
            roles.predict_roles(rates, players).where("player_id = -1").first()[2]
        )
    assert len(predicted_roles) == 1


def test_style_clusters_are_compact_with_correct_centroid_distances(spark, sample_dir):
    rates = query_duckdb(
        sample_dir, "FROM player_per_match_rates WHERE appearances >= 3 ORDER BY 1"
    )
    result = (
        queries.player_style_clusters(spark, sample_dir).orderBy("player_key").collect()
    )
    assert [row[:2] for row in result] == [row[:2] for row in rates]

    features = np.array([row[2:] for row in rates])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.cluster for row in result])
    assert set(labels) == set(range(6))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(6)])
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(features)), labels]
    assert np.allclose([row.distance for row in result], assigned_distances)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.6 * (features**2).sum()


@pytest.mark.parametrize("kinds", [1, 2])
def test_players_with_identical_rates_share_a_cluster(spark, kinds):
    rates = [(f"{n % kinds}-{n}", 3, float(n % kinds), *[0.1] * 7) for n in range(20)]
    result = styles.cluster_player_styles(
        create_df(spark, RATES_SCHEMA, rates)
    ).collect()
    assert len(result) == 20 and len({row.cluster for row in result}) == kinds
    assert len({(row.player_key[0], row.cluster) for row in result}) == kinds
    assert all(row.distance < 1e-9 for row in result)
