"""Cluster cells by the time of day and conditions of their accidents."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardgrid.config import DAYPARTS
from hazardgrid.runtime import materialize
from hazardgrid.schemas import CELL_KEYS

PROFILE_FEATURES = [*DAYPARTS, "rainy", "intersection"]

_MAX_KMEANS_ATTEMPTS = 20


def segment_cell_profiles(
    grid: DataFrame, num_segments: int = 5, min_accidents: int = 4, seed: int = 0
) -> DataFrame:
    """Return the k-means ``segment`` and centroid distance of each cell with enough accidents.

    A cell's profile is the share of its accidents in each part of the day, in rain and at
    intersections.
    """
    total = F.col("total_accidents")
    shares = [(F.col(f"{name}_count") / total).alias(name) for name in PROFILE_FEATURES]
    profiles = grid.filter(total >= min_accidents).select(*CELL_KEYS, total, *shares)
    clustered = materialize(_with_segment(materialize(profiles), num_segments, seed))
    centroids = clustered.groupBy("segment").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in PROFILE_FEATURES)
    )
    distance = F.sqrt(
        sum(F.pow(F.col(name) - F.col(f"mean_{name}"), 2) for name in PROFILE_FEATURES)
    )
    return clustered.join(centroids, "segment").select(
        *CELL_KEYS, total, "segment", distance.alias("distance")
    )


def _with_segment(profiles: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Cluster the profiles, retrying with a new seed in the rare case that a cluster is empty."""
    num_segments = min(
        num_segments, profiles.select(*PROFILE_FEATURES).distinct().count()
    )
    if num_segments < 2:
        return profiles.withColumn("segment", F.lit(0))
    vectors = VectorAssembler(
        inputCols=PROFILE_FEATURES, outputCol="features"
    ).transform(profiles)
    kmeans = KMeans(k=num_segments, maxIter=200, tol=5e-4, predictionCol="segment")
    for attempt in range(_MAX_KMEANS_ATTEMPTS):
        model = kmeans.setSeed(seed + attempt).fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            return model.transform(vectors).drop("features")
        kmeans.setInitMode("random")
    raise ArithmeticError(
        f"k-means left a segment empty in each of {_MAX_KMEANS_ATTEMPTS} starts"
    )
