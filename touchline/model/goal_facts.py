"""Goal fact table with player keys and match time attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchline.functions.text import name_key, nullable_name_key
from touchline.model.terms import EXTRA_TIME, MINUTE_BANDS, OWN_GOAL


def fact_goals(goals: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build one fact row per repaired goal, appending the passthrough columns in ``keep``.

    ``team`` is the team credited with the goal, so an own-goal scorer plays for ``opponent``.
    Unassisted goals have a null ``assist_key``, while a missing scorer gets an empty key and is
    reported as an orphan. ``minute_bucket`` depends only on the minute and ignores the half.
    """
    return goals.select(
        "goal_no",
        "match_no",
        col("scored_for").alias("team"),
        col("scored_ag").alias("opponent"),
        name_key("scored_by").alias("scorer_key"),
        col("scored_by").alias("scorer_name"),
        nullable_name_key("assist_by").alias("assist_key"),
        col("assist_by").alias("assist_name"),
        "minute",
        "half",
        col("half").startswith(EXTRA_TIME).alias("is_extra_time"),
        "goal_type",
        (col("goal_type") == OWN_GOAL).alias("is_own_goal"),
        MINUTE_BANDS.label(col("minute")).alias("minute_bucket"),
        *keep,
    )
