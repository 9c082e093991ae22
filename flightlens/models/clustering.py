"""K-means clustering of airports by their shares of on-time and morning departures."""

from __future__ import annotations

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    var_pop,
)

from flightlens.functions.predicates import left_on_time, all_not_null
from flightlens.functions.schedule import is_clock_time
from flightlens.storage.workspace import checkpoint

_FEATURE_COLUMNS = ("ontime_share", "morning_share")
_MAX_INITIALIZATIONS = 10


def cluster_airports(
    flights: DataFrame, k: int = 4, min_departures: int = 20
) -> DataFrame:
    """Assign a zero-based k-means ``cluster`` to each airport with at least ``min_departures``.

    K-means can converge to a poor local optimum, so it is restarted with new seeds until a run has
    no empty clusters and explains at least half of the variance. If none does, the best run is
    used and a warning is issued.
    """
    airports = checkpoint(
        flights.filter(
            all_not_null("origin", "dep_delay") & is_clock_time(col("dep_time"))
        )
        .groupBy("origin")
        .agg(
            count("*").alias("departures"),
            (count_if(left_on_time()) / count("*")).alias("ontime_share"),
            (count_if(col("dep_time") < "1200") / count("*")).alias("morning_share"),
        )
        .filter(col("departures") >= min_departures)
        .sortWithinPartitions("origin")
    )
    sum_of_squares = count("*") * sum(var_pop(feature) for feature in _FEATURE_COLUMNS)
    distinct_points, total_sum_of_squares = airports.agg(
        count_distinct(*_FEATURE_COLUMNS), sum_of_squares
    ).first()
    k = min(k, distinct_points)
    if k < 2:
        return airports.withColumn("cluster", lit(0))

    points = airports.withColumn("features", array_to_vector(array(*_FEATURE_COLUMNS)))
    runs = []
    for seed in range(_MAX_INITIALIZATIONS):
        model = KMeans(
            k=k, seed=seed, maxIter=300, tol=1e-4, predictionCol="cluster"
        ).fit(points)
        empty_clusters = k - sum(size > 0 for size in model.summary.clusterSizes)
        runs.append((empty_clusters, model.summary.trainingCost, seed, model))
        if (
            not empty_clusters
            and model.summary.trainingCost <= total_sum_of_squares / 2
        ):
            break
    else:
        warnings.warn(
            f"none of {_MAX_INITIALIZATIONS} starts gave {k} clusters that explain half of the variance",
            stacklevel=2,
        )
    return min(runs)[-1].transform(points).drop("features")
