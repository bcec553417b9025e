"""Player clustering by style, so that playmakers are not ranked against finishers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    sqrt,
    stddev_pop,
    struct,
)

from touchline.measures.players import RATE_COLUMNS
from touchline.sources.scratch import materialize


def cluster_player_styles(
    rates: DataFrame, num_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Return each player's k-means ``cluster`` and ``distance`` from its centroid.

    Rates are standardized first; otherwise recoveries, the most frequent event, would dominate.
    """
    rates = materialize(rates)
    stats = rates.agg(
        count("*").alias("players"),
        *[struct(avg(name), stddev_pop(name)).alias(name) for name in RATE_COLUMNS],
    ).first()
    z_scores = {}
    for name in RATE_COLUMNS:
        mean, stddev = stats[name]
        z_scores[name] = (col(name) - mean) / stddev if stddev else lit(0.0)
    features_df = rates.withColumns(z_scores).withColumn(
        "features", array_to_vector(array(*z_scores))
    )

    if stats.players:
        kmeans = KMeans(k=num_clusters, seed=seed, predictionCol="cluster")
        clustered_df = kmeans.fit(features_df).transform(features_df)
    else:
        clustered_df = features_df.withColumn("cluster", lit(0))
    centroids = clustered_df.groupBy("cluster").agg(
        *[avg(n).alias(f"mean_{n}") for n in RATE_COLUMNS]
    )
    distance = sqrt(
        sum((col(name) - col(f"mean_{name}")) ** 2 for name in RATE_COLUMNS)
    )
    # Safe to broadcast: there is one centroid row per cluster, regardless of the player count.
    return clustered_df.join(broadcast(centroids), "cluster").select(
        "player_key", "appearances", "cluster", distance.alias("distance")
    )
