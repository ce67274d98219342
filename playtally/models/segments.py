"""Audience segmentation using k-means on time of day, device and completion rate."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count_if,
    floor,
    lit,
    struct,
)

from playtally.functions.measures import row_count
from playtally.functions.time import utc_hour
from playtally.operators.audience import filter_identified_plays
from playtally.schema import DEVICES

DEFAULT_NUM_SEGMENTS = 6

# Six-hour buckets of the UTC day, starting at midnight.
DAY_PARTS = ("night", "morning", "afternoon", "evening")
SHARE_COLUMNS = tuple(
    f"{feature}_share" for feature in (*DEVICES, *DAY_PARTS, "completed")
)

_POINTS_PER_TASK = 50_000


def build_listener_features(plays: DataFrame) -> DataFrame:
    """Compute each listener's play count, shares by device and day part, and completion rate."""
    day_part = floor(utc_hour("event_time") / 6)
    conditions = [
        *[col("device") == device for device in DEVICES],
        *[day_part == index for index in range(len(DAY_PARTS))],
        col("completed"),
    ]
    shares = [
        (count_if(condition) / row_count()).alias(name)
        for condition, name in zip(conditions, SHARE_COLUMNS)
    ]
    return filter_identified_plays(plays).groupBy("user_id").agg(row_count(), *shares)


def fit_segments(
    features: DataFrame,
    path: str,
    num_segments: int = DEFAULT_NUM_SEGMENTS,
    num_runs: int = 2,
) -> DataFrame:
    """Fit the segments, then write and return their profiles (listener count and mean shares).

    ``features`` is read several times and should be materialized. The profiles are deterministic
    regardless of its row order or partitioning.
    """
    nearest = _nearest_segment(
        dict(enumerate(_fit_centroids(features, num_segments, num_runs)))
    )
    profiles = features.groupBy(nearest.alias("segment")).agg(
        row_count("listeners"),
        *[_deterministic_mean(name).alias(name) for name in SHARE_COLUMNS],
    )
    profiles.write.parquet(path)
    return read_profiles(features.sparkSession, path)


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Read the profiles written by ``fit_segments``."""
    return spark.read.parquet(path)


def assign_segments(features: DataFrame, profiles: DataFrame) -> DataFrame:
    """Assign each listener to the ``segment`` with the nearest profile."""
    centroids = {
        row.segment: [row[name] for name in SHARE_COLUMNS] for row in profiles.collect()
    }
    return features.select(
        "user_id", _nearest_segment(centroids).alias("segment"), "plays", *SHARE_COLUMNS
    )


def _fit_centroids(
    features: DataFrame, num_segments: int, num_runs: int
) -> list[list[float]]:
    num_listeners = features.count()
    if not num_listeners:
        return []
    # K-means initialization samples per partition, so partition and sort deterministically.
    points = (
        features.repartition(math.ceil(num_listeners / _POINTS_PER_TASK), "user_id")
        .sortWithinPartitions("user_id")
        .select(array_to_vector(array(*SHARE_COLUMNS)).alias("features"))
    )
    # Unlike the block solver, the row solver handles fewer distinct points than segments.
    kmeans = KMeans(k=num_segments, maxIter=100, tol=1e-3, solver="row")
    models = [kmeans.setSeed(seed).fit(points) for seed in range(num_runs)]
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )
    return sorted(
        centroid.round(9).tolist() for centroid in best_model.clusterCenters()
    )


def _deterministic_mean(name: str) -> Column:
    """Compute a mean using decimal arithmetic so that it does not depend on row order."""
    return avg(col(name).cast("decimal(10,9)")).cast("double")


def _nearest_segment(centroids: dict[int, list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (col(name) - value) ** 2 for name, value in zip(SHARE_COLUMNS, centroid)
        )

    if not centroids:
        return lit(None).cast("int")
    candidates = [
        struct(
            squared_distance(centroid).alias("distance"), lit(segment).alias("segment")
        )
        for segment, centroid in centroids.items()
    ]
    return array_min(array(*candidates))["segment"]
