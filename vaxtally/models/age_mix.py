"""Compare and cluster sites by the age distribution of the people they serve."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, count, lit, var_pop

from vaxtally.functions.aggregates import sum_where
from vaxtally.functions.arrays import euclidean_distance
from vaxtally.functions.counts import people
from vaxtally.operators.filters import filter_not_null
from vaxtally.operators.neighbours import find_nearest_neighbours
from vaxtally.schema import AGE_BANDS
from vaxtally.workspace import materialize

log = logging.getLogger(__name__)


def age_mixes(records: DataFrame) -> DataFrame:
    """Return each site's total ``people`` in the ten age bands and an array of shares, ``mix``.

    Sites with no people in these bands are omitted.
    """
    band_totals = [sum_where(people(), col("age_range") == band) for band in AGE_BANDS]
    shares = [col("by_band")[index] / col("people") for index in range(len(AGE_BANDS))]
    return (
        filter_not_null(records, "site_id")
        .where(col("age_range").isin(*AGE_BANDS))
        .groupBy("site_id")
        .agg(F.sum(people()).alias("people"), array(*band_totals).alias("by_band"))
        .where(col("people") > 0)
        .select("site_id", "people", array(*shares).alias("mix"))
    )


def find_similar_sites(records: DataFrame, num_peers: int = 5) -> DataFrame:
    """Return each site's nearest neighbours by age mix."""
    neighbours = find_nearest_neighbours(
        age_mixes(records), "site_id", "mix", num_peers
    )
    return neighbours.withColumnRenamed("neighbour", "peer_id")


def clusters(
    records: DataFrame,
    k: int = 6,
    target_cost_ratio: float = 0.3,
    max_runs: int = 5,
    warn_cost_ratio: float = 0.35,
) -> DataFrame:
    """Return each site's k-means cluster and its distance from the cluster centroid.

    K-means can converge to a poor local optimum, so it is restarted with new seeds until the
    fraction of unexplained variance is at most ``target_cost_ratio``, or two runs agree on the best
    cost. If the best fraction exceeds ``warn_cost_ratio``, the clusters are not very meaningful
    and a warning is logged.
    """
    mixes = materialize(age_mixes(records), "age_mixes")
    shares = [col("mix")[index] for index in range(len(AGE_BANDS))]
    [total_sum_squares] = mixes.select(count("*") * sum(map(var_pop, shares))).first()

    if total_sum_squares:
        features = mixes.withColumn("features", array_to_vector("mix"))
        model = _fit_best_kmeans(
            features, k, target_cost_ratio * total_sum_squares, max_runs
        )
        if (
            cost_ratio := model.summary.trainingCost / total_sum_squares
        ) > warn_cost_ratio:
            log.warning(
                "The %d clusters leave %.0f%% of the spread of age mixes",
                k,
                100 * cost_ratio,
            )
        clustered = model.transform(features)
    else:
        clustered = mixes.withColumn("cluster_id", lit(0))

    centroids = clustered.groupBy("cluster_id").agg(
        array(*map(avg, shares)).alias("centre")
    )
    return clustered.join(broadcast(centroids), "cluster_id").select(
        "site_id",
        "people",
        "cluster_id",
        euclidean_distance("mix", "centre").alias("distance"),
    )


def _fit_best_kmeans(
    features: DataFrame, k: int, target_cost: float, max_runs: int
) -> KMeansModel:
    models = []
    for seed in range(max_runs):
        kmeans = KMeans(
            k=k, seed=seed, maxIter=100, tol=5e-4, predictionCol="cluster_id"
        )
        models = sorted(
            [*models, kmeans.fit(features)], key=lambda m: m.summary.trainingCost
        )
        best_cost, *other_costs = [model.summary.trainingCost for model in models]
        if best_cost <= target_cost or any(
            cost <= 1.01 * best_cost for cost in other_costs
        ):
            break
    return models[0]
