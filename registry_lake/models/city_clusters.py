"""K-means clustering of municipalities by their activity distribution."""

import json
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.dataset import Dataset
from registry_lake.registry import MUNICIPALITY
from registry_lake.reports.activities import MAIN_ACTIVITY, count_activities
from registry_lake.session import run_concurrently
from registry_lake.sources.scratch import materialize

N_DIVISIONS = 100

# k-means converges to a local optimum, so keep the best of several restarts.
SEEDS = (1, 2, 3)

Centre = list[float]


def profile_cities(gold: DataFrame, min_establishments: int = 10) -> DataFrame:
    """Compute each municipality's shares of active establishments in divisions 00 to 99."""
    division_counts = F.map_from_entries(F.collect_list(F.struct("division", "n")))
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(N_DIVISIONS - 1)),
        lambda division: F.coalesce(F.try_element_at("by_division", division), F.lit(0))
        / F.col("n_establishments"),
    )
    return (
        count_activities(gold)
        .groupBy(
            MUNICIPALITY, F.substring(MAIN_ACTIVITY, 1, 2).cast("int").alias("division")
        )
        .agg(F.sum("n_establishments").alias("n"))
        .groupBy(MUNICIPALITY)
        .agg(F.sum("n").alias("n_establishments"), division_counts.alias("by_division"))
        .filter(F.col("n_establishments") >= min_establishments)
        .select(MUNICIPALITY, "n_establishments", shares.alias("profile"))
    )


def cluster_profiles(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Replace ``profile`` with its ``cluster`` and its ``distance`` to that cluster's centre.

    If there are at most ``k`` distinct profiles, each forms its own cluster.
    """
    profiles = materialize(profiles)
    centres = sorted(
        row.profile for row in profiles.select("profile").distinct().take(k + 1)
    )
    if len(centres) > k:
        centres = _fit_centres(profiles, k)
    distances = F.col("distances")
    return (
        profiles.withColumn("distances", _distances(centres))
        .withColumns(
            {
                "cluster": F.array_position(distances, F.array_min(distances)).cast(
                    "int"
                )
                - 1,
                "distance": F.array_min(distances),
            }
        )
        .drop("profile", "distances")
    )


def city_activity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group municipalities into five clusters by the activities of their active establishments."""
    return cluster_profiles(profile_cities(Dataset(spark, data_dir).gold()))


def _fit_centres(profiles: DataFrame, k: int) -> list[Centre]:
    """Run k-means to convergence per seed, preferring fewer empty clusters, then lower cost."""
    features = profiles.select(array_to_vector(F.col("profile")).alias("features"))

    def fit_kmeans(seed: int) -> tuple[int, float, list[Centre]]:
        model = KMeans(k=k, seed=seed, tol=1e-9, maxIter=10_000).fit(features)
        sizes = model.summary.clusterSizes
        centres = [
            centre.tolist() for centre, n in zip(model.clusterCenters(), sizes) if n
        ]
        return k - len(centres), model.summary.trainingCost, centres

    runs = run_concurrently(
        profiles.sparkSession, *(partial(fit_kmeans, seed) for seed in SEEDS)
    )
    return sorted(min(runs)[2])


def _distances(centres: list[Centre]) -> Column:
    def euclidean_distance(centre: Column) -> Column:
        squared_diffs = F.zip_with("profile", centre, lambda x, y: (x - y) * (x - y))
        return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

    return F.transform(
        F.from_json(F.lit(json.dumps(centres)), "array<array<double>>"),
        euclidean_distance,
    )
