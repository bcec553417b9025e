"""Test relationship checks on a published star schema small enough to verify by hand."""

from tests.support import assert_same_rows, get_physical_plan, table
from touchline.model.star import Model
from touchline.plans import publish, sharing
from touchline.sources.schemas import SCHEMAS

EDITION = {"competition_id": 1, "year": 2000}
ROWS = {
    "players": [
        {"player_id": n, "player_name": name}
        for n, name in enumerate(["Ana", "Ána", ""])
    ],
    "match_results": [
        EDITION | {"match_no": 1, "stadium": "Park"},
        EDITION | {"match_no": 2},
    ],
    "attack_stats": [
        {"player_name": "ana", "match_no": 1},
        {"match_no": 3},
        {"player_name": "Bo"},
    ],
    "goals": [
        {"goal_no": 1, "match_no": 1, "scored_by": "Ana"},
        {"goal_no": 2, "assist_by": "Bo"},
    ],
}


def test_each_parent_table_is_scanned_once_for_all_relationships(spark, tmp_path):
    model = Model({name: table(spark, name, ROWS.get(name, ())) for name in SCHEMAS})
    publish.publish_star(model, str(tmp_path))
    result_df = sharing.check_relationships(spark.newSession(), str(tmp_path))
    plan = get_physical_plan(result_df)
    assert_same_rows(
        result_df,
        [
            ("fact_team_match", "match_no", "dim_matches", 4, 2, 4, 4, 0, True),
            ("fact_player_match", "match_no", "dim_matches", 3, 2, 3, 1, 0, True),
            ("fact_goals", "match_no", "dim_matches", 2, 2, 2, 1, 0, True),
            ("fact_player_match", "player_key", "dim_players", 3, 3, 3, 2, 1, False),
            ("fact_goals", "scorer_key", "dim_players", 2, 3, 2, 3, 1, False),
            ("fact_goals", "assist_key", "dim_players", 2, 3, 2, 0, 0, False),
            ("dim_matches", "stadium", "venues", 2, 0, 2, 0, 0, True),
        ],
    )
    # dim_matches is scanned a second time as the child table of venues.
    assert [
        plan.count(f"_data/{name}/") for name in ("dim_players", "dim_matches")
    ] == [1, 2]
