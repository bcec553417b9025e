"""Player role classification from per-match rates using linear discriminant analysis (LDA).

Predictions are out-of-fold, so a mislabelled role cannot leak into its own prediction. LDA needs
only counts, sums and sums of products. These statistics are additive across folds, so a single
aggregation trains all the models.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    col,
    count,
    count_if,
    greatest,
    lit,
    pmod,
    signum,
    sqrt,
    when,
)

from touchline.functions.numbers import safe_divide
from touchline.measures.players import RATE_COLUMNS
from touchline.model.dimensions import deduplicate_players_by_key
from touchline.model.terms import ROLES
from touchline.operators.reshape import make_struct
from touchline.sources.scratch import materialize
from touchline.sources.store import TableStore

_NUM_FOLDS = 5
# Keeps the covariance matrix invertible when rates are constant or collinear.
_RIDGE_PENALTY = 1e-6


def predict_roles(rates: DataFrame, dim_players: DataFrame) -> DataFrame:
    """Return (player_id, known_role, predicted_role) for players with rates and a unique name key."""
    players_by_key = deduplicate_players_by_key(
        dim_players, ["player_id", "playing_role"], holders=count("*")
    )
    role = col("playing_role")
    players = materialize(
        rates.join(players_by_key.filter(col("holders") == 1), "player_key").select(
            "player_id",
            when(role.isin(*ROLES), role).alias("known_role"),
            pmod(F.hash("player_key"), lit(_NUM_FOLDS)).alias("fold"),
            *[_stabilize_variance(name).alias(name) for name in RATE_COLUMNS],
        )
    )
    moments = _collect_moments(players)
    fold_models = np.array(
        [
            _fit_discriminants([row for row in moments if row.fold != fold])
            for fold in range(_NUM_FOLDS)
        ]
    )

    def score_role(role_index: int) -> Column:
        intercept, *weights = (
            lit(w.tolist())[col("fold")] for w in fold_models[:, role_index].T
        )
        return sum(
            (col(name) * weight for name, weight in zip(RATE_COLUMNS, weights)),
            intercept,
        )

    best = greatest(
        *[make_struct(score=score_role(i), role=name) for i, name in enumerate(ROLES)]
    )
    return players.select(
        "player_id", "known_role", best["role"].alias("predicted_role")
    )


def _stabilize_variance(rate_col: str) -> Column:
    """Apply sqrt to stabilize count variance across roles, then asinh to dampen mistyped outliers."""
    return signum(rate_col) * asinh(sqrt(F.abs(rate_col)))


def _collect_moments(players: DataFrame) -> list[Row]:
    """Collect sufficient statistics per fold and role: at most 20 rows for any input size."""
    column_pairs = combinations_with_replacement(map(col, RATE_COLUMNS), 2)
    return sorted(
        players.filter(col("known_role").isNotNull())
        .groupBy("fold", "known_role")
        .agg(
            count("*").alias("players"),
            array([F.sum(name) for name in RATE_COLUMNS]).alias("sums"),
            array([F.sum(left * right) for left, right in column_pairs]).alias(
                "products"
            ),
        )
        .collect()
    )


def _fit_discriminants(moments: Sequence[Row]) -> np.ndarray:
    """Fit an intercept and feature weights per role. Unseen roles get an intercept of -inf."""
    num_features = len(RATE_COLUMNS)
    counts = np.zeros(len(ROLES))
    sums = np.zeros((len(ROLES), num_features))
    products = np.zeros((num_features, num_features))
    for row in moments:
        counts[ROLES.index(row.known_role)] += row.players
        sums[ROLES.index(row.known_role)] += row.sums
        products[np.triu_indices(num_features)] += row.products
    products += np.triu(products, 1).T

    means = sums / np.maximum(counts, 1)[:, None]
    covariance = (products - sums.T @ means) / max(
        counts.sum(), 1
    ) + _RIDGE_PENALTY * np.eye(num_features)
    weights = np.linalg.solve(covariance, means.T).T
    log_priors = np.log(counts, out=np.full(len(ROLES), -np.inf), where=counts > 0)
    return np.column_stack([log_priors - (weights * means).sum(axis=1) / 2, weights])


def accuracy_by_role(predictions: DataFrame) -> DataFrame:
    """Compute the player count, correct predictions and accuracy for each known role."""
    return (
        predictions.filter(col("known_role").isNotNull())
        .groupBy("known_role")
        .agg(
            count("*").alias("players"),
            count_if(col("predicted_role") == col("known_role")).alias("recognised"),
        )
        .withColumn("accuracy", safe_divide("recognised", "players"))
    )


def train(rates: DataFrame, dim_players: DataFrame, target: str) -> TableStore:
    """Train the classifier and write the ``predicted_roles`` and ``role_accuracy`` tables."""
    store = TableStore(rates.sparkSession, target)
    store.replace("predicted_roles", predict_roles(rates, dim_players))
    store.replace("role_accuracy", accuracy_by_role(store["predicted_roles"]))
    store.commit()
    return store
