"""K-means whose result depends on the rows alone, not on their order or partitioning.

MLlib seeds its clusters from whatever each partition holds, so a rerun on a larger cluster gives
other groups. Here seeds are drawn from all rows as in greedy k-means++, with a hash of the row's id
in place of a random number.
"""

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

TRIALS_PER_SEED = 16
MAX_ITERATIONS = 100
# Iteration stops once fewer than this share of the rows change cluster.
CONVERGENCE_TOLERANCE = 0.002

Point = Sequence[float]


def k_means(
    points: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Add a `cluster_no` below `k`; there are fewer clusters only if fewer points differ.

    Each iteration reads `points`, so materialize them. A warning is logged if the clusters have not
    settled after `max_iterations`.
    """
    centres = _seed_centres(points, key, features, [], k)
    if not centres:
        return points.withColumn("cluster_no", F.lit(0))
    assigned = F.lit(-1)
    for _ in range(max_iterations):
        previous = assigned
        assigned = _nearest_centre(centres, features)
        clusters = sorted(
            points.groupBy(assigned.alias("cluster_no"))
            .agg(
                F.array(*map(F.avg, features)).alias("centre"),
                F.count("*").alias("n_rows"),
                F.count_if(assigned != previous).alias("n_moved"),
            )
            .collect()
        )
        emptied = len(clusters) < len(centres)
        centres = np.round([cluster.centre for cluster in clusters], 9).tolist()
        if emptied:
            centres = _seed_centres(points, key, features, centres, k)
        elif sum(c.n_moved for c in clusters) < CONVERGENCE_TOLERANCE * sum(
            c.n_rows for c in clusters
        ):
            break
    else:
        log.warning("the clusters have not settled after %d iterations", max_iterations)
    return points.withColumn("cluster_no", assigned)


def _seed_centres(
    points: DataFrame,
    key: str,
    features: Sequence[str],
    centres: Sequence[Point],
    k: int,
) -> list[Point]:
    """Fill up the centres, each with the most useful of a few rows drawn by squared distance."""
    rounded = points.select(key, *[F.round(name, 9).alias(name) for name in features])
    centres = list(centres)
    while len(centres) < k:
        gap = (
            F.array_min(_squared_distances(centres, features))
            if centres
            else F.lit(1.0)
        )
        apart = rounded.withColumn("_gap", gap).where("_gap > 0")
        # In a race of exponential clocks, each row's chance to win is in proportion to its rate.
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(len(centres)), key), 11) + 1
        ) / 2.0**53
        race = apart.orderBy(-F.log(uniform) / F.col("_gap"), key).select(*features)
        trials = race.take(TRIALS_PER_SEED if centres else 1)
        if not trials:
            break
        left = [
            F.sum(F.least("_gap", F.expr(_squared_distance_sql(trial, features))))
            for trial in trials
        ]
        centres.append(trials[np.round(apart.agg(*left).first(), 6).argmin()])
    return centres


def _squared_distance_sql(centre: Point, features: Sequence[str]) -> str:
    return " + ".join(
        f"pow(`{name}` - ({at!r}D), 2)" for name, at in zip(features, centre)
    )


def _squared_distances(centres: Sequence[Point], features: Sequence[str]) -> Column:
    return F.expr(
        f"array({', '.join(_squared_distance_sql(centre, features) for centre in centres)})"
    )


def _nearest_centre(centres: Sequence[Point], features: Sequence[str]) -> Column:
    distances = _squared_distances(centres, features)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
