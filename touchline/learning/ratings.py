"""Attack and defence ratings adjusted for opponent strength.

A team's goals are modelled as mean goals * its attack * the opponent's defence. The two ratings are
fitted with alternating updates, and both remain DataFrames throughout.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from touchline.functions.columns import not_null
from touchline.functions.numbers import safe_divide
from touchline.operators.joins import join_lookup
from touchline.sources.scratch import materialize

# A prior of this many average matches shrinks ratings towards 1 for teams with little data.
_PRIOR_MATCHES = 5
_CHECKPOINT_INTERVAL = 2


def opponent_adjusted_ratings(sides: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Return each team's match count, attack and defence. 1 is average; lower defence is better."""
    valid_sides = sides.filter((col("goals_for") >= 0) & (col("goals_against") >= 0))
    # Pre-aggregate to one row per (team, opponent), regardless of the number of matches.
    matchups = materialize(
        valid_sides.filter(not_null("team", "opponent"))
        .groupBy("team", "opponent")
        .agg(
            count("*").alias("matches"),
            F.sum("goals_for").alias("scored"),
            F.sum("goals_against").alias("conceded"),
        )
    )
    mean_goals = matchups.agg(safe_divide(F.sum("scored"), F.sum("matches"))).first()[0]
    attack = defence = matchups.groupBy("team").agg(
        F.sum("matches").alias("matches"), lit(1.0).alias("rating")
    )
    for remaining in reversed(range(num_iterations if mean_goals else 0)):
        attack = _compute_ratings(matchups, "scored", defence, mean_goals)
        if remaining % _CHECKPOINT_INTERVAL == 0:
            attack = materialize(attack)
        defence = _compute_ratings(matchups, "conceded", attack, mean_goals)
    return attack.withColumnRenamed("rating", "attack").join(
        defence.select("team", col("rating").alias("defence")), "team"
    )


def _compute_ratings(
    matchups: DataFrame, goals_col: str, opponent_ratings: DataFrame, mean_goals: float
) -> DataFrame:
    """Rate each team by its goals relative to an average team facing the same opponents."""
    rating_lookup = opponent_ratings.select(col("team").alias("opponent"), "rating")
    expected = F.sum(col("matches") * col("rating"))
    rating = (F.sum(goals_col) / mean_goals + _PRIOR_MATCHES) / (
        expected + _PRIOR_MATCHES
    )
    return (
        join_lookup(matchups, rating_lookup, ["opponent"])
        .groupBy("team")
        .agg(F.sum("matches").alias("matches"), rating.alias("rating"))
    )
