"""Test audit reports on small datasets with known errors. All names and errors are synthetic."""

from tests.support import assert_same_rows, write_tables
from touchline.catalog import QUERIES

EDITION = {"competition_id": 1, "year": 2030}


def make_rows(columns, *rows, **shared):
    return [shared | dict(zip(columns.split(), row)) for row in rows]


def test_distinguishes_inconsistent_results_from_name_errors(spark, tmp_path):
    cases = {
        ("Aland", 2, 0, "Aland", "FT"): None,
        ("Aland", 1, 1, "Brook", "Pen"): None,
        ("Aland", 2, 0, "Brook", "FT"): "winner_against_score",
        ("Aland", 2, 0, "Draw", "FT"): "winner_against_score",
        (None, 2, 0, "Brook", "FT"): "winner_against_score",
        ("Aland", 2, 0, "Åland", "FT"): "winner_misspelt",
        ("Aland", 1, 1, "draw", "FT"): "winner_misspelt",
        (None, 2, 0, "Aland", "FT"): "team_unnamed",
        ("Aland", 2, 0, "Cliff", "FT"): "winner_unknown",
        ("Aland", 2, 0, None, "FT"): "no_winner",
        ("Aland", 1, 1, "Aland", "AET"): "winner_of_draw",
        ("Aland", 1, 1, "Draw", "Pen"): "shootout_without_winner",
        ("Aland", 2, 1, "Aland", "Pen"): "shootout_without_draw",
    }
    match_rows = [(match_no, *case) for match_no, case in enumerate(cases)]
    columns = "match_no home_team htg atg winner result_in"
    data_dir = write_tables(
        tmp_path, match_results=make_rows(columns, *match_rows, away_team="Brook")
    )
    assert_same_rows(
        QUERIES["result_contradictions"](spark, data_dir).select("match_no", "problem"),
        [
            (match_no, problem)
            for match_no, problem in enumerate(cases.values())
            if problem
        ],
    )


def test_detects_duplicate_goal_with_null_half(spark, tmp_path):
    goals = make_rows(
        "goal_no match_no scored_by half minute",
        *[(1, 7, "Inés", None, 9), (2, 7, "INES", None, 9), (3, 7, "Ines", "1", 9)],
        *[(4, 7, None, "1", 9), (5, 7, None, "1", 9)],
        *[(6, None, "Bo", "1", 1), (7, None, "Bo", "1", 1)],
    )
    duplicates_df = QUERIES["repeated_goals"](
        spark, write_tables(tmp_path, goals=goals)
    )
    assert_same_rows(duplicates_df, [(2, 1, 7, "INES", None, 9)])


def test_duplicate_statistics_include_blank_names_and_compare_teams(spark, tmp_path):
    stats_rows = make_rows(
        "player_name team_name goals assists",
        *[
            (None, "A", 1, 0),
            (" ", "A", 1, 0),
            ("Trialist", "A", 0, 0),
            ("Trialist", "B", 0, 0),
        ],
        *[("Bo", "A", 1, None), ("Bo", "A", None, 1), ("Once", "A", 0, 0)],
        match_no=1,
    )
    duplicates_df = QUERIES["repeated_statistics"](
        spark, write_tables(tmp_path, attack_stats=stats_rows)
    )
    expected = [("", 2, False), ("TRIALIST", 2, True), ("BO", 2, True)]
    assert_same_rows(duplicates_df.drop("table_name", "match_no"), expected)


def test_player_key_collisions_are_reported_and_resolved_by_team(spark, tmp_path):
    players = [(1, "Inés", "Aland"), (2, "INES", "Brook"), (3, "Bo", "Aland")]
    goals = [(1, "Ines", "Own Goal", "Bo"), (2, "Ines", "Regular", "Nobody")]
    data_dir = write_tables(
        tmp_path,
        players=make_rows("player_id player_name team_name", *players),
        attack_stats=make_rows(
            "player_name team_name match_no goals", ("Ines", "Cliff", 1, 3)
        ),
        goals=make_rows(
            "goal_no scored_by goal_type assist_by",
            *goals,
            **{"match_no": 1, "scored_for": "ÅLAND", "scored_ag": "Brook"},
        ),
    )
    collisions_df = QUERIES["player_key_collisions"](spark, data_dir)
    assert_same_rows(collisions_df.select("player_id", "entities"), [(1, 2), (2, 2)])
    assert_same_rows(
        QUERIES["scorer_sheet_mismatches"](spark, data_dir),
        [(1, "INES", 1, 3, 0, 0), (1, "BO", 0, 0, 1, 0), (1, "NOBODY", 0, 0, 1, 0)],
    )
    assert_same_rows(
        QUERIES["link_facts_to_players"](spark, data_dir).drop("mentions"),
        [
            ("appearance", "INES", "CLIFF", 2, "ambiguous", None),
            ("scorer", "INES", "BROOK", 2, "by_team", 2),
            ("scorer", "INES", "ALAND", 2, "by_team", 1),
            ("assist", "BO", "ALAND", 1, "by_name", 3),
            ("assist", "NOBODY", "ALAND", 0, "unregistered", None),
        ],
    )


def test_each_fix_gets_first_matching_status(spark, tmp_path):
    name_pairs = [
        ("Alnd", "Brook"),
        ("Alnd", "Aland"),
        ("Alnd", None),
        ("Brook", "Aland"),
    ]
    name_pairs += [("Clif", "Cliff"), ("Brok", "Brook")]
    fixes = [(fix_id, *fix) for fix_id, fix in enumerate(name_pairs)]
    data_dir = write_tables(
        tmp_path,
        teams=make_rows("team_id team_name", (1, "Aland"), (2, "Brook"), (3, "Brook")),
        match_results=make_rows(
            "match_no home_team away_team winner", (1, "Alnd", "Brook", "Alnd")
        ),
        fixes=make_rows("fix_id wrong_name right_name", *fixes, kind="team"),
    )
    result_df = QUERIES["verify_fixes"](spark, data_dir).orderBy("fix_id")
    assert result_df.select("status", "stored_cells").collect() == [
        *[("overruled", 0), ("applies", 2), ("ignored", 0)],
        *[("merges_known", 1), ("unknown_target", 0), ("unused", 0)],
    ]


def test_bracket_flags_losing_team_in_next_round(spark, tmp_path):
    matches = make_rows(
        "match_no group_name home_team away_team winner",
        *[
            (1, "QF", "A", "B", "A"),
            (2, "QF", "C", "D", "C"),
            (3, "QF", "E", None, None),
        ],
        (4, "SF", "a ", "D", "D"),
        **EDITION,
    )
    bracket_df = QUERIES["knockout_bracket"](
        spark, write_tables(tmp_path, match_results=matches)
    )
    statuses = [
        row.status
        for row in bracket_df.orderBy("match_no", ~bracket_df.is_home).collect()
    ]
    assert (
        statuses
        == "through out vanished unexpected unknown unknown pending pending".split()
    )
