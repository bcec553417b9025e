"""Build the team-match fact table by unpivoting matches into home and away sides."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from touchline.model.terms import DRAW, LOSS, WIN, side_is_scored
from touchline.operators.joins import enrich
from touchline.operators.reshape import explode_structs, make_struct
from touchline.sources.schemas import EDITION_COLUMNS, SCHEMAS

SIDE_KEY = ("match_no", "team")
TEAM_STATISTICS = tuple(
    name for name in SCHEMAS["match_stats"].names if name not in SIDE_KEY
)

# League points per outcome; a loss earns none.
_POINTS_FOR_WIN = 3
_POINTS_FOR_DRAW = 1


def unpivot_sides(matches: DataFrame) -> DataFrame:
    """Unpivot each match to two (team, opponent, goals_for, goals_against, is_home) rows in one scan."""

    def build_side(
        team_cols: tuple[str, str], opponent_cols: tuple[str, str], is_home: bool
    ) -> Column:
        (team, scored), (opponent, conceded) = map(col, team_cols), map(
            col, opponent_cols
        )
        return make_struct(
            team=team,
            opponent=opponent,
            goals_for=scored,
            goals_against=conceded,
            is_home=is_home,
        )

    home = ("home_team", "htg")
    away = ("away_team", "atg")
    exploded_sides = explode_structs(
        [build_side(home, away, True), build_side(away, home, False)]
    )
    return matches.select("*", exploded_sides).drop(*home, *away)


def with_result_columns(sides: DataFrame) -> DataFrame:
    """Add result columns, including the goal-based ``outcome`` and whether the team ``advanced``.

    The two differ after a shootout, where both teams draw but one advances. A missing score counts
    as a loss, and points are assigned in every stage, so filter before summing them.
    """
    goal_diff = col("goals_for").cast("bigint") - col("goals_against")
    is_win, is_draw = goal_diff > 0, goal_diff == 0
    return sides.withColumns(
        {
            "goal_diff": goal_diff.try_cast("int"),
            "outcome": when(is_win, WIN).when(is_draw, DRAW).otherwise(LOSS),
            "points": when(is_win, _POINTS_FOR_WIN)
            .when(is_draw, _POINTS_FOR_DRAW)
            .otherwise(0),
            "advanced": col("winner") == col("team"),
        }
    )


def filter_played_sides(sides: DataFrame) -> DataFrame:
    """Keep the sides that count towards a team's record: team and both scores are non-null."""
    return sides.filter(col("team").isNotNull() & side_is_scored())


def team_matches(
    sides: DataFrame,
    match_stats: DataFrame,
    within: Sequence[str] = (),
    by_range: bool = False,
) -> DataFrame:
    """Left join sides to their statistics, returning the team fact plus the edition columns.

    The join key is the match number, the exact team name and any ``within`` columns. Duplicate
    statistics rows duplicate the side. ``by_range`` uses range partitioning to colocate adjacent
    matches.
    """
    key = (*SIDE_KEY, *within)
    return enrich(
        sides, match_stats.select(*key, *TEAM_STATISTICS), key, by_range=by_range
    ).select(
        *("match_no", "match_type", "group_name", "team", "opponent"),
        *("goals_for", "goals_against", "goal_diff", "outcome", "points", "advanced"),
        *("is_home", "stadium", "city", "referee", "result_in"),
        *TEAM_STATISTICS,
        *EDITION_COLUMNS,
    )
