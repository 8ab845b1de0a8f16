"""Cluster symbols by their normalized interval histograms.

Uses a custom k-means implementation because Spark ML samples its initial centers per partition, which makes the
result depend on the file layout, and because it can produce empty clusters.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    count_if,
    expr,
    get,
    lit,
    log,
    min_by,
    pmod,
    posexplode,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from crosstide.functions.bins import DEFAULT_BINS, Bins
from crosstide.scratch import checkpoint

Center = Sequence[float]

# Squared distances below this are floating-point error between identical profiles and their mean.
_SQUARED_DISTANCE_EPSILON = 1e-24


def interval_profiles(intervals: DataFrame, bins: Bins = DEFAULT_BINS) -> DataFrame:
    """Return each symbol's ``interval_count`` across all categories and its normalized histogram as ``profile``."""
    counts = [count_if(col("_bin") == index) for index in range(bins.count)]
    binned = intervals.select("symbol", bins.index(col("days_between")).alias("_bin"))
    histograms = binned.groupBy("symbol").agg(
        F.count("*").alias("interval_count"), array(*counts).alias("profile")
    )
    return histograms.withColumn(
        "profile", transform("profile", lambda count: count / col("interval_count"))
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, tolerance: float = 1e-4
) -> DataFrame:
    """Add ``cluster_no``, numbered from 0 for the shortest intervals, and the ``distance`` to the cluster centroid.

    Clusters are never empty, so there are fewer than ``num_clusters`` if there are too few distinct profiles.
    Iterates until every center moves by less than half of ``tolerance``, which guarantees that no other centroid is
    closer to a profile than its own by more than ``tolerance``.
    """
    profiles = checkpoint(profiles)
    means: list[Center] = []
    while True:
        centers = _seed_centers(profiles, means, num_clusters)
        if not centers:
            return profiles.withColumns({"cluster_no": lit(0), "distance": lit(0.0)})
        means = _update_centers(profiles, centers)
        if (
            len(means) == len(centers)
            and max(map(math.dist, means, centers)) < tolerance / 2
        ):
            break

    by_mean_bin = sorted(
        range(len(means)),
        key=lambda i: sum(index * share for index, share in enumerate(means[i])),
    )
    cluster_numbers = lit([by_mean_bin.index(i) for i in range(len(means))])
    nearest = col("_nearest")
    return (
        profiles.withColumn("_nearest", _nearest(centers))
        .withColumns(
            {
                "cluster_no": get(cluster_numbers, nearest),
                "distance": sqrt(get(_squared_distances(means), nearest)),
            }
        )
        .drop("_nearest")
    )


def _seed_centers(
    profiles: DataFrame, centers: list[Center], num_clusters: int
) -> list[Center]:
    """Extend ``centers`` up to ``num_clusters`` using k-means++ initialization.

    Profiles are sampled with probability proportional to their squared distance from the nearest existing center.
    The weighted sampling uses exponential keys derived from each symbol's hash, so it is deterministic.
    """
    centers = list(centers)
    while len(centers) < num_clusters:
        weight = array_min(_squared_distances(centers)) if centers else lit(1.0)
        uniform = (pmod(xxhash64("symbol", lit(len(centers))), 2**40) + 0.5) / 2**40
        candidates = profiles.filter(weight > _SQUARED_DISTANCE_EPSILON)
        new_center = candidates.agg(min_by("profile", -log(uniform) / weight)).first()[
            0
        ]
        if new_center is None:
            break
        centers.append(new_center)
    return centers


def _update_centers(profiles: DataFrame, centers: list[Center]) -> list[Center]:
    """Recompute each center as the mean of its assigned profiles, dropping empty clusters."""
    shares = profiles.select("profile", _nearest(centers).alias("center")).select(
        "center", posexplode("profile")
    )
    # Decimal sums are exact, so the mean doesn't depend on row order.
    mean = F.sum(col("col").cast("decimal(18, 17)")).cast("double") / F.count("*")
    means: dict[int, list[float]] = {}
    for center, _, share in sorted(shares.groupBy("center", "pos").agg(mean).collect()):
        means.setdefault(center, []).append(share)
    return list(means.values())


def _squared_distances(centers: list[Center]) -> Column:
    """Return an array of the squared Euclidean distances from ``profile`` to each center."""
    centers_sql = ", ".join(
        f"array({', '.join(f'{share!r}D' for share in center)})" for center in centers
    )
    return transform(
        expr(f"array({centers_sql})"),
        lambda center: aggregate(
            zip_with("profile", center, lambda x, y: (x - y) * (x - y)),
            lit(0.0),
            lambda acc, x: acc + x,
        ),
    )


def _nearest(centers: list[Center]) -> Column:
    """Return the index of the nearest center, breaking ties by lowest index."""
    distances = transform(
        _squared_distances(centers),
        lambda sq_dist, index: struct(sq_dist, index.alias("index")),
    )
    return array_min(distances)["index"]
