"""K-means for low-dimensional vectors with many duplicates."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.sources.scratch import temporary_table

log = logging.getLogger(__name__)

_NUM_INITS = 25
_MIN_ITERATIONS = 6


@dataclass(frozen=True)
class Centres:
    """Cluster centroids, one per row in ascending order of coordinate sum, and a converged flag."""

    points: np.ndarray
    settled: bool = True

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        column: str,
        clusters: int,
        seed: int = 0,
        most_passes: int = 200,
    ) -> "Centres":
        """Run Lloyd's algorithm on the distinct vectors, each weighted by its count.

        Spark ML's k-means uses a single initialisation, which often ends in a poor local optimum
        when one vector dominates. This runs many k-means++ initialisations together, sharing one
        aggregation per iteration, until the lowest-cost run converges.
        """
        point_counts = df.groupBy(
            F.col(column).cast("array<double>").alias("point")
        ).count()
        with temporary_table(point_counts) as points:
            if points.isEmpty():
                return cls(np.zeros((1, 1)))
            runs, converged = _init_centroids(points, clusters, seed), False
            for iteration in range(1, most_passes + 1):
                previous_runs, (runs, costs) = runs, _update_centroids(points, runs)
                best = costs.argmin()
                is_stable = np.isclose(runs, previous_runs, rtol=1e-9).all(axis=(1, 2))
                if converged := is_stable.all() or (
                    is_stable[best] and iteration >= _MIN_ITERATIONS
                ):
                    break
        if not converged:
            log.warning(
                "the cluster centres were still moving after %d passes", most_passes
            )
        centroids = np.unique(runs[best], axis=0)
        return cls(
            centroids[np.argsort(centroids.sum(axis=1), kind="stable")], bool(converged)
        )

    def nearest(self, column: str) -> Column:
        """Return the index of the centroid nearest to the vector in ``column``."""
        distances_sql = ", ".join(
            " + ".join(
                f"pow({column}[{i}] - {value!r}D, 2)"
                for i, value in enumerate(centroid)
            )
            for centroid in self.points.tolist()
        )
        distances = F.expr(f"array({distances_sql})")
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _assign_clusters(points: DataFrame, runs: np.ndarray) -> DataFrame:
    """Find each point's nearest ``cluster`` and squared distance (``gap``) per run (``start``)."""

    # Nested so that it is serialised with the task and executors need not import this package.
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["point"].flatten().to_numpy().reshape(len(batch), 1, -1)
            sq_dists = np.stack(
                [((values - centroids) ** 2).sum(axis=2) for centroids in runs], axis=1
            )
            nearest = sq_dists.argmin(axis=2).ravel(), sq_dists.min(axis=2).ravel()
            assignments = pa.StructArray.from_arrays(nearest, ["cluster", "gap"])
            offsets = np.arange(len(batch) + 1) * len(runs)
            yield batch.append_column(
                "fits", pa.ListArray.from_arrays(offsets, assignments)
            )

    schema = "point array<double>, count bigint, fits array<struct<cluster: bigint, gap: double>>"
    assigned = points.mapInArrow(assign, schema)
    exploded = assigned.select(
        "point", "count", F.posexplode("fits").alias("start", "fit")
    )
    return exploded.select("point", "count", "start", "fit.*")


def _init_centroids(points: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """Sample k-means++ centroids, weighted by count times squared distance to the nearest so far.

    Weighted sampling picks the smallest exponential random key, so it also runs as an aggregation.
    """
    run_id = F.explode(F.sequence(F.lit(0), F.lit(_NUM_INITS - 1))).alias("start")
    candidates = points.select("*", run_id, F.lit(1.0).alias("gap"))
    centroids = []
    for cluster in range(clusters):
        rand = (
            F.pmod(F.xxhash64("point", "start", F.lit([seed, cluster])), F.lit(2**52))
            + 0.5
        )
        sampling_key = F.try_divide(-F.log(rand / 2**52), F.col("count") * F.col("gap"))
        sampled_point = F.min(
            F.struct(F.coalesce(sampling_key, F.lit(np.inf)), "point")
        )["point"]
        samples = candidates.groupBy("start").agg(sampled_point).collect()
        centroids.append([point for _, point in sorted(samples)])
        candidates = _assign_clusters(points, np.stack(centroids, axis=1))
    return np.stack(centroids, axis=1)


def _update_centroids(
    points: DataFrame, runs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's centroids after one Lloyd iteration, and its cost before the update."""
    means = (f"sum(count * point[{i}]) / sum(count)" for i in range(runs.shape[2]))
    agg_exprs = F.expr("sum(count * gap)"), F.expr(f"array({', '.join(means)})")
    groups = _assign_clusters(points, runs).groupBy("start", "cluster")
    new_centroids = runs.copy()
    costs = np.zeros(len(runs))
    for run_id, cluster, cost, mean in sorted(groups.agg(*agg_exprs).collect()):
        new_centroids[run_id, cluster] = mean
        costs[run_id] += cost
    return new_centroids, costs
