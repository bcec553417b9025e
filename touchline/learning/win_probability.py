"""Win probability model based on possession, expected goals and shots. Draws are excluded."""

from collections.abc import Mapping

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, avg, col, count_if, exp, signum, sinh, when

from touchline.functions.columns import not_null
from touchline.operators.joins import join_lookup
from touchline.operators.reshape import create_literal_df, make_struct
from touchline.sources.store import TableStore

FEATURE_COLUMNS = ("possession", "xg", "shots", "on_target")

_INTERCEPT = "intercept"
# A small L2 penalty keeps the weights finite when a feature perfectly separates wins from losses.
_RIDGE_PENALTY = 1e-3


def build_examples(team_matches: DataFrame, matches: DataFrame) -> DataFrame:
    """Build labelled examples without draws or null features; latest editions are ``held_out``."""
    latest_years = matches.groupBy("competition_id").agg(
        F.max("year").alias("latest_year")
    )
    eligible_df = team_matches.filter("goals_for != goals_against").filter(
        not_null(*FEATURE_COLUMNS)
    )
    return join_lookup(eligible_df, latest_years, ["competition_id"]).select(
        "match_no",
        "team",
        *FEATURE_COLUMNS,
        (col("goals_for") > col("goals_against")).alias("won"),
        (col("year") == col("latest_year")).alias("held_out"),
    )


def _compress_feature(name: str) -> Column:
    """Dampen outliers monotonically: a mistyped billion maps to only about twice what 20 does."""
    value = col(name).cast("double")
    return (signum(value) * asinh(asinh(F.abs(value)))).alias(name)


def _average_duplicate_sides(df: DataFrame) -> DataFrame:
    """Deduplicate by averaging compressed features, so repeated rows do not overweight a match."""
    means = [
        sinh(sinh(avg(_compress_feature(name)))).alias(name) for name in FEATURE_COLUMNS
    ]
    return df.groupBy("match_no", "team", "won").agg(*means)


def fit(training_df: DataFrame) -> dict[str, float]:
    """Fit logistic regression weights. All are 0 (probability 0.5) if either class is missing.

    Iteratively reweighted least squares (IRLS) converges in a few passes over the data.
    """
    label = col("won").cast("double").alias("label")
    labelled_df = training_df.select(*map(_compress_feature, FEATURE_COLUMNS), label)
    if labelled_df.agg(avg("label")).first()[0] in (None, 0, 1):
        return dict.fromkeys((_INTERCEPT, *FEATURE_COLUMNS), 0.0)
    features_df = VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="features"
    ).transform(labelled_df)
    model = GeneralizedLinearRegression(family="binomial", regParam=_RIDGE_PENALTY).fit(
        features_df
    )
    return {_INTERCEPT: model.intercept} | dict(
        zip(FEATURE_COLUMNS, map(float, model.coefficients))
    )


def win_probability(weights: Mapping[str, float]) -> Column:
    """Return the predicted win probability as an expression over ``FEATURE_COLUMNS``."""
    log_odds = sum(_compress_feature(name) * weights[name] for name in FEATURE_COLUMNS)
    return 1 / (1 + exp(-(log_odds + weights[_INTERCEPT])))


def held_out_error(predictions: DataFrame) -> DataFrame:
    """Compute holdout MSE for the model and a baseline that always predicts the training win rate."""
    won = col("won").cast("double")
    held_out = col("held_out")
    train_win_rate = avg(when(~held_out, won))
    holdout_win_rate = avg(when(held_out, won))
    return predictions.agg(
        count_if(~held_out).alias("training_rows"),
        count_if(held_out).alias("held_out_rows"),
        avg(when(held_out, (col("win_probability") - won) ** 2)).alias("model_error"),
        (
            holdout_win_rate * (1 - train_win_rate) ** 2
            + (1 - holdout_win_rate) * train_win_rate**2
        ).alias("baseline_error"),
    )


def train(team_matches: DataFrame, matches: DataFrame, target: str) -> DataFrame:
    """Fit the model, write ``examples``, ``weights`` and ``held_out_error``, and score all examples."""
    store = TableStore(matches.sparkSession, target)
    store.replace("examples", build_examples(team_matches, matches))
    weights = fit(_average_duplicate_sides(store["examples"].filter(~col("held_out"))))
    predictions = store["examples"].withColumn(
        "win_probability", win_probability(weights)
    )
    terms = [make_struct(term=term, weight=weight) for term, weight in weights.items()]
    store.replace_all(
        {
            "weights": create_literal_df(store.spark, terms),
            "held_out_error": held_out_error(predictions),
        }
    )
    store.commit()
    return predictions
