"""Entry points that fit the models to the tables in a data directory.

Functions that persist output write to ``target``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.learning import ratings, roles, styles, win_probability
from touchline.measures.players import per_match_rates
from touchline.model.star import Model
from touchline.sources.scratch import new_scratch_path

# With fewer appearances, a player's per-match rates are mostly noise.
_MIN_APPEARANCES = 3


def _get_regular_player_rates(model: Model) -> DataFrame:
    return per_match_rates(model.appearances).filter(
        col("appearances") >= _MIN_APPEARANCES
    )


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's attack and defence ratings, adjusted for opponent strength."""
    return ratings.opponent_adjusted_ratings(Model.open(spark, data_dir).sides)


def win_probability_model(
    spark: SparkSession, data_dir: str, target: str = ""
) -> DataFrame:
    """Predict each side's win probability from its statistics, holding out the latest editions."""
    model = Model.open(spark, data_dir)
    target = target or new_scratch_path(spark, "win-probability")
    return win_probability.train(model.team_matches, model["match_results"], target)


def playing_role_model(
    spark: SparkSession, data_dir: str, target: str = ""
) -> DataFrame:
    """Predict each player's role from per-match rates and return it with the recorded role."""
    model = Model.open(spark, data_dir)
    target = target or new_scratch_path(spark, "playing-roles")
    return roles.train(_get_regular_player_rates(model), model.dim_players, target)[
        "predicted_roles"
    ]


def player_style_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 6
) -> DataFrame:
    """Cluster players by playing style."""
    return styles.cluster_player_styles(
        _get_regular_player_rates(Model.open(spark, data_dir)), clusters
    )
