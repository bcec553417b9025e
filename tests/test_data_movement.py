"""Tests for the shuffle volume of the large pipeline steps with automatic broadcasts disabled."""

import io
import re
from contextlib import redirect_stdout

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, create_df, get_physical_plan, table
from touchline.model.star import Model
from touchline.operators import joins
from touchline.plans import player_links, publish, validate
from touchline.quality import audits
from touchline.sources.schemas import SCHEMAS
from touchline.sources.scratch import materialize
from touchline.sources.store import TableStore

NUM_ROWS = 2000
APPEARANCE_ROWS = [
    {"player_name": f"P{n}", "team_name": "A", "match_no": n // 2}
    for n in range(NUM_ROWS)
]
EDITION = {"competition_id": 1, "year": 2000}
MATCHES = [EDITION | {"match_no": n} for n in range(NUM_ROWS // 2)]


@pytest.fixture(autouse=True)
def no_broadcasts(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def build_model(spark, **rows_by_table):
    return Model(
        {name: table(spark, name, rows_by_table.get(name, ())) for name in SCHEMAS}
    )


def count_shuffled_rows(df):
    """Run the query and sum the row counts of its shuffle stages, excluding subqueries."""
    df.collect()
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    plan = buffer.getvalue().split("== Initial Plan ==")[0]
    return sum(map(float, re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan)))


def test_matched_rows_are_not_reshuffled(spark):
    model = build_model(
        spark,
        attack_stats=APPEARANCE_ROWS,
        defence_stats=[*APPEARANCE_ROWS[1:], {"player_name": "x"}],
    )
    unmatched_df = audits.one_sided_player_rows(model.player_sheets)
    assert 0 < count_shuffled_rows(unmatched_df) < NUM_ROWS / 5
    expected = [
        ("attack", "P0", "P0", "A", 0, True),
        ("defence", "X", "x", None, None, True),
    ]
    assert_same_rows(unmatched_df, expected)


@pytest.mark.parametrize("words, most", [(2, 10_000), (1000, 1000)])
def test_bitmap_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "_MAX_SIEVE_WORDS", words)
    candidates = (
        spark.range(10_000)
        .filter(joins.build_bitmap_filter(spark.range(0, 10_000, 20)))
        .collect()
    )
    assert {row.id for row in candidates} >= set(range(0, 10_000, 20)) and len(
        candidates
    ) <= most


def test_mentions_are_resolved_in_two_shuffles(spark):
    players = [(1, "ANA", "Öst"), (2, "ANA", "West"), (3, "BO", None)]
    players = create_df(
        spark, "player_id bigint, player_key string, team_name string", players
    )
    player_teams = [
        ("ANA", "ost"),
        ("ANA", "Öst "),
        ("ANA", ""),
        ("BO", "x"),
        ("CY", "x"),
        ("", "x"),
    ]
    mentions = [("scorer", *mention) for mention in player_teams]
    mentions = create_df(spark, "link string, player_key string, team string", mentions)
    resolved_df = player_links.resolve_player_mentions(mentions, players).filter(
        "first_spelling AND scorer > 0"
    )
    assert get_physical_plan(resolved_df).count("Exchange") == 2
    assert_same_rows(
        resolved_df.select(
            "player_key", "team_key", "scorer", "candidates", "status", "player_id"
        ),
        [
            ("ANA", "OST", 2, 2, "by_team", 1),
            ("ANA", "", 1, 2, "ambiguous", None),
            ("BO", "X", 1, 1, "by_name", 3),
            ("CY", "X", 1, 0, "unregistered", None),
            ("", "X", 1, 0, "unnamed", None),
        ],
    )


def test_validation_prefilters_players_before_joins(spark):
    players = [{"player_id": n, "player_name": f"P{n or 1}"} for n in range(NUM_ROWS)]
    attack_rows = [
        row | {"goals": int(row["player_name"] in ("P2", "P3"))}
        for row in APPEARANCE_ROWS
    ]
    official_goals = [(f"P{n}", int(n in (3, 4))) for n in range(NUM_ROWS)] + [
        ("p3", 0),
        ("absent", 1),
    ]
    totals = [
        EDITION | {"player": name, "goals": goals} for name, goals in official_goals
    ]
    model = build_model(
        spark,
        players=players,
        attack_stats=attack_rows,
        match_results=MATCHES,
        player_totals=totals,
    )
    materialized = {
        name: materialize(model[name])
        for name in ("fact_player_match", "repaired_matches")
    }
    violations = validate.find_invalid_rows(Model(model.tables | materialized))
    assert count_shuffled_rows(violations["player_keys"]) < NUM_ROWS / 5
    assert count_shuffled_rows(violations["orphan_players"]) < NUM_ROWS / 5
    assert count_shuffled_rows(violations["player_goals"]) < len(MATCHES) + NUM_ROWS / 5
    assert_same_rows(violations["player_keys"].select("player_id"), [(1,)])
    assert_same_rows(violations["orphan_players"].select("player_key"), [("P0",)])
    mismatches_df = violations["player_goals"].select("player", "computed", "official")
    assert_same_rows(mismatches_df, [("P2", 1, 0), ("p3", 1, 0), ("P4", 0, 1)])


def count_consecutive_runs(files):
    """Count the runs of consecutive match numbers in each file and return the total."""
    match_nos_per_file = [pq.read_table(file)["match_no"].to_numpy() for file in files]
    return sum(
        1 + (abs(values[1:] - values[:-1]) > 1).sum()
        for values in match_nos_per_file
        if len(values)
    )


def test_published_player_fact_is_clustered_by_match(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    model = build_model(
        spark, attack_stats=APPEARANCE_ROWS[::-1], defence_stats=APPEARANCE_ROWS
    )
    publish.stage_star(model, TableStore(spark, tmp_path))
    assert count_consecutive_runs(
        tmp_path.glob("_data/fact_player_match/*/*.parquet")
    ) in (1, 2)


def test_joining_tallies_to_matches_shuffles_each_side_once(spark):
    edge_case_rows = [
        APPEARANCE_ROWS[0],
        {"player_name": "P0"},
        {"player_name": "P0", "match_no": -1},
    ]
    model = build_model(
        spark,
        attack_stats=APPEARANCE_ROWS + edge_case_rows,
        defence_stats=APPEARANCE_ROWS,
        match_results=MATCHES,
    )
    model = Model(model.tables | {"repaired_matches": model["match_results"]})
    tallies_df = model.tallies_with(["year"])
    assert get_physical_plan(tallies_df).count("Exchange") == 2
    match_years_df = model["match_results"].select("match_no", "year")
    assert_same_rows(tallies_df, model.player_tallies.join(match_years_df, "match_no"))


def test_exported_player_fact_is_clustered_by_match(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    model = build_model(
        spark, attack_stats=APPEARANCE_ROWS, defence_stats=APPEARANCE_ROWS
    )
    store = TableStore(spark, tmp_path)
    store.replace("fact", model.fact_player_match)
    store.export()
    assert count_consecutive_runs(tmp_path.glob("fact/*.parquet")) in (1, 2)


def test_storage_model_shuffles_only_repair_candidates(spark):
    matches = [EDITION | {"match_no": n, "home_team": f"T{n}"} for n in range(NUM_ROWS)]
    matches[8] |= {"away_team": "T7", "winner": "T7", "stadium": "T7"}
    matches[9] |= {"stadium": "Old Park"}
    fixes = [
        {"fix_id": 1, "kind": "team", "wrong_name": "T7", "right_name": "A"},
        {"fix_id": 2, "kind": "team", "wrong_name": "A", "right_name": "B"},
        {
            "fix_id": 3,
            "kind": "stadium",
            "wrong_name": "Old Park",
            "right_name": "Park",
        },
        {"fix_id": 4, "kind": "goal", "goal_no": 5, "match_no": 9},
    ]
    goals = [
        {"goal_no": n, "match_no": 0, "goal_type": "own goal"}
        for n in [*range(NUM_ROWS), None]
    ]
    model = build_model(
        spark, match_results=[*matches, matches[8]], goals=goals, fixes=fixes
    )
    storage_model = model.for_storing()
    for name in ("repaired_matches", "repaired_goals"):
        assert 0 < count_shuffled_rows(storage_model[name]) < NUM_ROWS / 5
        assert_same_rows(storage_model[name], model[name])
    repaired_matches_df = storage_model.repaired_matches.filter("match_no IN (7, 8, 9)")
    assert_same_rows(
        repaired_matches_df.select("home_team", "away_team", "winner", "stadium"),
        [
            ("A", None, None, None),
            *[("T8", "A", "A", "T7")] * 2,
            ("T9", None, None, "Park"),
        ],
    )
    reassigned_goals_df = storage_model.repaired_goals.filter("match_no = 9")
    assert_same_rows(
        reassigned_goals_df.select("goal_no", "goal_type"), [(5, "Own Goal")]
    )


def test_published_team_fact_is_clustered_by_match(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    matches = [match | {"home_team": "A", "away_team": "B"} for match in MATCHES]
    stats = [
        {"match_no": match["match_no"], "team": "A", "shots": 1} for match in MATCHES
    ]
    publish.publish_star(
        build_model(spark, match_results=matches, match_stats=stats), str(tmp_path)
    )
    assert count_consecutive_runs(tmp_path.glob("fact_team_match/*.parquet")) in (1, 2)


def test_export_caps_row_group_size(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.replace("fact", spark.range(0, 200_000, numPartitions=1))
    store.export()
    (metadata,) = map(pq.read_metadata, tmp_path.glob("fact/*.parquet"))
    assert [metadata.row_group(n).num_rows for n in range(metadata.num_row_groups)] == [
        150_000,
        50_000,
    ]
