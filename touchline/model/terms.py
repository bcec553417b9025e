"""Constants and column expressions shared across the model."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from touchline.functions.bands import Bands
from touchline.functions.columns import not_null

# Category values, matching the data provider's spelling.
GROUP_STAGE = "Group Stage"
KNOCKOUTS = "Knockouts"
FINAL = "Final"
THIRD_PLACE = "3rd Place"
DRAW = "Draw"
FULL_TIME = "FT"
SHOOTOUT = "Pen"
OWN_GOAL = "Own Goal"
EXTRA_TIME = "ET"
HALVES = ("1", "2", "ET-1", "ET-2")
GOALKEEPER = "Goalkeeper"
ROLES = (GOALKEEPER, "Defender", "Midfielder", "Forward")

# Goal-based outcomes. Draws reuse DRAW, the winner value of a drawn match.
WIN = "Win"
LOSS = "Loss"

# Player fact metrics, grouped by source table.
ATTACK_METRICS = ("goals", "assists", "xg", "dribbles", "chances_created")
DEFENCE_METRICS = ("tackles", "recoveries", "gk_saves")
PLAYER_METRICS = ATTACK_METRICS + DEFENCE_METRICS

# Buckets for match time (15-minute intervals) and possession (percent).
MINUTE_BANDS = Bands(
    edges=(15, 30, 45, 60, 75, 90),
    labels=("1-15", "16-30", "31-45", "46-60", "61-75", "76-90", "90+"),
)
POSSESSION_BANDS = Bands(
    edges=(39, 46, 53, 60), labels=("<40", "40-46", "47-53", "54-60", ">60")
)


def match_is_scored() -> Column:
    """Return whether both scores of a match are non-null."""
    return not_null("htg", "atg")


def side_is_scored() -> Column:
    """Return whether a side's goals for and against are both non-null."""
    return not_null("goals_for", "goals_against")


def match_goals() -> Column:
    """Return the total goals in a match, or null if either score is missing."""
    return col("htg").cast("bigint") + col("atg")


def contributions() -> Column:
    """Return a player's goals plus assists."""
    return col("goals").cast("bigint") + col("assists")
