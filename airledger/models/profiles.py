"""K-means clustering of stations by their daily PM2.5 profile."""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    desc,
    expr,
    get,
    greatest,
    lit,
    log,
    pmod,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

_HOURS = range(24)

# Initial centroids are the best of this many attempts, which share each scan of the profiles.
_SEED_ATTEMPTS = 8

# Profiles within this distance differ only by rounding error and count as duplicates.
_DUPLICATE_PROFILE_TOLERANCE = 1e-9

# Clustering has converged once no centroid moves further than this. No other centroid can then be
# closer to a station than its assigned centroid by more than twice this tolerance.
_CONVERGENCE_TOLERANCE = 1e-3


def compute_daily_profiles(hourly: DataFrame) -> DataFrame:
    """Compute each station's mean PM2.5 for the 24 hours of the day, normalized to a mean of 1.

    Stations with a missing hour of the day or with all-zero PM2.5 are excluded.
    """
    mean_exprs = ", ".join(
        f"avg(avg_pm25) FILTER (WHERE hour = {hour})" for hour in _HOURS
    )
    return (
        hourly.withColumn("hour", F.hour("hour_start"))
        .groupBy("location_id")
        .agg(expr(f"array({mean_exprs}) AS curve"))
        .selectExpr(
            "*",
            "aggregate(curve, 0D, (sum, mean) -> sum + mean) / size(curve) AS level",
        )
        .filter("level > 0")
        .selectExpr("location_id", "transform(curve, mean -> mean / level) AS profile")
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means and add each station's ``cluster_no``, ``centre`` and ``centre_distance``.

    Fewer clusters are returned only if there are too few distinct profiles. Each iteration of
    Lloyd's algorithm aggregates all profiles, so materialize them first. Only the centroids are
    collected to the driver.
    """
    centroids = _init_centroids(profiles, num_clusters)
    while True:
        assigned = assign_clusters(profiles, centroids)
        mean_profile = expr(
            f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)})"
        )
        cluster_means = dict(assigned.groupBy("cluster_no").agg(mean_profile).collect())
        new_centroids = np.array(
            [cluster_means.get(i, centroid) for i, centroid in enumerate(centroids)]
        )
        empty_clusters = [i for i in range(len(centroids)) if i not in cluster_means]
        if cluster_means and empty_clusters:
            outlier = assigned.orderBy(desc("centre_distance"), "location_id").first()
            new_centroids[empty_clusters[0]] = outlier.profile
        elif (
            np.linalg.norm(new_centroids - centroids, axis=1).max()
            <= _CONVERGENCE_TOLERANCE
        ):
            clustered = assigned.withColumn(
                "centre", get(_centroids_literal(new_centroids), "cluster_no")
            )
            return clustered.withColumn(
                "centre_distance", _euclidean_distance(col("centre"))
            )
        centroids = new_centroids


def assign_clusters(profiles: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the nearest centroid's index as ``cluster_no`` and distance as ``centre_distance``."""
    assignment_columns = {
        "cluster_no": expr("int(array_position(distances, array_min(distances))) - 1"),
        "centre_distance": array_min("distances"),
    }
    distances = transform(_centroids_literal(centroids), _euclidean_distance)
    return (
        profiles.withColumn("distances", distances)
        .withColumns(assignment_columns)
        .drop("distances")
    )


def _init_centroids(profiles: DataFrame, num_clusters: int) -> np.ndarray:
    """Select well-separated profiles as initial centroids, using one scan per centroid.

    Attempts use k-means++ sampling, weighted by squared distance to the nearest chosen centroid,
    with hashes as the source of randomness. One attempt always picks the farthest profile instead,
    so that a rare profile gets a centroid no matter how many typical stations there are.
    """

    def sample_exponential(*salt: int) -> Column:
        uniform = pmod(xxhash64("location_id", lit(list(salt))), lit(2**40)) + 0.5
        return -log(uniform / 2**40)

    def select_top_profiles(scores: list[Column]) -> Row:
        candidates = (
            struct(score.alias("bid"), "location_id", "profile") for score in scores
        )
        return profiles.agg(*map(F.max, candidates)).first()

    def min_squared_distance(centroids: list) -> Column:
        distance = array_min(
            transform(_centroids_literal(np.array(centroids)), _euclidean_distance)
        )
        return F.pow(greatest(distance - _DUPLICATE_PROFILE_TOLERANCE, lit(0)), 2)

    first_seeds = select_top_profiles(
        [sample_exponential(i, 0) for i in range(_SEED_ATTEMPTS)]
    )
    if first_seeds[0] is None:
        return np.ones((1, len(_HOURS)))
    attempts = [[seed.profile] for seed in first_seeds]
    for step in range(1, num_clusters):
        scores = [
            min_squared_distance(seeds) / (sample_exponential(i, step) if i else 1)
            for i, seeds in enumerate(attempts)
        ]
        for seeds, candidate in zip(attempts, select_top_profiles(scores)):
            if candidate.bid > 0:
                seeds.append(candidate.profile)
    costs = profiles.agg(
        *(F.sum(min_squared_distance(seeds)) for seeds in attempts)
    ).first()
    # Floating-point sums vary slightly between runs. The tolerance keeps tie-breaking deterministic.
    best_seeds = next(
        seeds for seeds, cost in zip(attempts, costs) if cost <= min(costs) * (1 + 1e-9)
    )
    return np.array(best_seeds)


def _centroids_literal(centroids: np.ndarray) -> Column:
    rows = (
        ", ".join(f"{value!r}D" for value in centroid)
        for centroid in centroids.tolist()
    )
    return expr(f"array({', '.join(f'array({row})' for row in rows)})")


def _euclidean_distance(centre: Column) -> Column:
    squared_diffs = zip_with("profile", centre, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
