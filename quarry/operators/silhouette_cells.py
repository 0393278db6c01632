"""The silhouette of every point of a table too large to compare all pairs, within a stated error.

The members of a cluster are gathered into square cells, small where many points lie and large where few
do. A point's distances to the members of a cell are then taken to their centre at once. What that can
be off is known: it is at most the members' spread, and far away the square of the spread over twice the
distance. These bounds are added up for every point, and cells are refined until none exceeds the
tolerance. The number of cells depends on the tolerance and the shape of the data, not on the number of points.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import col_of
from quarry.operators.clustering import SILHOUETTE_EPSILON
from quarry.session import scratch_path, ship_code_by_value

#: Largest part of a cluster's summed distances that the spread of one cell may make up, at first.
SHARE = 1e-4
#: Halvings of a cell's sides from one round to the next.
STEP = 2
#: Distances computed at once in a task.
BLOCK = 2_000_000


def cluster_cells(points: DataFrame, share: float) -> dict[int, np.ndarray]:
    """For each cluster its cells as rows of (members, centre..., variance, diagonal).

    ``points`` has ``cluster`` and coordinates ``p0, p1, ...``. In every round, the cells that are too heavy are
    split. Their members' spreads add up to about the cluster's, so a round has about 1 / share of them.
    """
    spark = points.sparkSession
    axes = [c for c in points.columns if c != "cluster"]
    ranges = points.agg(*[f(c) for c in axes for f in (F.min, F.max)]).first()
    if ranges[0] is None:
        return {}
    low = np.array(ranges[::2], float)
    side = max(float((np.array(ranges[1::2]) - low).max()), 1e-300) * (1 + 1e-9)
    means = points.groupBy("cluster").agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(axes)])
    spread = F.sqrt(sum((F.col(c) - F.col(f"m{i}")) ** 2 for i, c in enumerate(axes)))
    limit = {r.cluster: share * r.total for r in points.join(F.broadcast(means), "cluster").groupBy("cluster").agg(
        F.sum(spread).alias("total")).collect()}

    done: dict[int, list] = {cluster: [] for cluster in limit}
    level, left = 0, points
    while True:
        size = side / 2.0 ** level
        # offsets within the cell keep their precision when it is tiny
        placed = left.select("*", *place_columns(axes, low, size)).select("*", *[
            (F.col(c) - (float(low[i]) + F.col(f"i{i}") * size)).alias(f"o{i}") for i, c in enumerate(axes)])
        cells = placed.groupBy("cluster", *[f"i{i}" for i in range(len(axes))]).agg(
            F.count(F.lit(1)).alias("n"), *[F.avg(f"o{i}") for i in range(len(axes))], *[F.var_pop(f"o{i}") for i in range(len(axes))]).collect()
        heavy = []
        for row in cells:
            cluster, place, n = row[0], row[1:1 + len(axes)], row[1 + len(axes)]
            offset, variance = row[2 + len(axes):2 + 2 * len(axes)], sum(row[2 + 2 * len(axes):])
            if n * variance ** 0.5 > limit[cluster] and level < 50:
                heavy.append((cluster, *place))
            else:
                centre = low + np.array(place) * size + np.array(offset)
                done[cluster].append((n, *centre, variance, size * len(axes) ** 0.5))
        if not heavy:
            return {cluster: np.array(rows) for cluster, rows in done.items()}
        names = ["cluster", *[f"i{i}" for i in range(len(axes))]]
        chosen = spark.createDataFrame(heavy, ", ".join(["cluster int", *[f"{n} long" for n in names[1:]]]))
        left = left.select("*", *place_columns(axes, low, size)).join(F.broadcast(chosen), names, "left_semi").select("cluster", *axes)
        level += STEP


def place_columns(axes: Sequence[str], low: np.ndarray, size: float) -> list:
    """The cell that each point lies in, one number for every axis."""
    return [F.floor((F.col(c) - float(low[i])) / size).cast("long").alias(f"i{i}") for i, c in enumerate(axes)]


def mean_distances(points: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean distance of each point to a cluster's members, and how far it may be off."""
    n, centres, variance, diagonal = cells[:, 0], cells[:, 1:-2], cells[:, -2], cells[:, -1]
    total, error = np.zeros(len(points)), np.zeros(len(points))
    step = max(1, BLOCK // len(cells))
    for first in range(0, len(points), step):
        part = points[first:first + step]
        distance = np.sqrt(sum((part[:, i, None] - centres[None, :, i]) ** 2 for i in range(part.shape[1])))
        total[first:first + step] = distance @ n
        np.subtract(distance, diagonal, out=distance)
        np.maximum(distance, 1e-300, out=distance)
        error[first:first + step] = np.minimum(np.sqrt(variance), variance / 2 / distance) @ n
    return total / n.sum(), error / n.sum()


def silhouettes(own: np.ndarray, means: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Silhouette of each point and how far it may be off, from its mean distance to every cluster."""
    rows = np.arange(len(own))

    def value(a, others):
        others = others.copy()
        others[rows, own] = np.inf
        b = others.min(axis=1)
        return (b - a) / np.maximum(np.maximum(a, b), SILHOUETTE_EPSILON)

    a, slack = means[rows, own], errors[rows, own]
    s = value(a, means)
    best = value(np.maximum(a - slack, 0), means + errors)
    worst = value(a + slack, np.maximum(means - errors, 0))
    return s, np.maximum(best - s, s - worst)


def scored_points(rows: DataFrame, cells: dict[int, np.ndarray], k: int) -> DataFrame:
    """``id, cluster_id, s, error`` of rows with ``id``, ``cluster`` and coordinates ``p0, p1, ...``."""
    ship_code_by_value()
    axes = [c for c in rows.columns if c not in ("id", "cluster")]
    shared = rows.sparkSession.sparkContext.broadcast(cells)

    def score(batches):
        for batch in batches:
            places = np.stack([batch[axis].to_numpy() for axis in axes], axis=1)
            means, errors = np.zeros((len(places), k)), np.zeros((len(places), k))
            for cluster, members in shared.value.items():
                means[:, cluster], errors[:, cluster] = mean_distances(places, members)
            s, error = silhouettes(batch["cluster"].to_numpy(), means, errors)
            yield pa.record_batch({"id": batch["id"], "cluster_id": batch["cluster"], "s": pa.array(s), "error": pa.array(error)})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, cluster_id int, s double, error double")


def sample_silhouettes(spark: SparkSession, cells: Callable[[float], dict[int, np.ndarray]], places: np.ndarray,
                       own: np.ndarray, k: int, tolerance: float, share: float = SHARE) -> tuple[float, float, float, float]:
    """Mean and variance of the silhouettes of a sample, the mean of their error bounds and that of their squares.

    ``cells`` gives the cells of all points for a share, ``places`` and ``own`` are the sample's positions and
    clusters. The mean error is at most ``tolerance``.
    """
    sample = spark.createDataFrame(pa.table({
        "id": np.arange(len(own)), "cluster": own.astype(np.int32), **{f"p{i}": axis for i, axis in enumerate(places.T)}}))
    sample = sample.repartition(spark.sparkContext.defaultParallelism)
    while True:
        found = scored_points(sample, cells(share), k).agg(
            F.avg("s"), F.var_samp("s"), F.avg("error"), F.avg(F.col("error") ** 2)).first()
        if found[2] <= tolerance:
            return found[0], found[1] or 0.0, found[2], found[3]
        share /= 4


def silhouette_all_points(points: DataFrame, k: int, features: Sequence[str] = ("f0", "f1"),
                          id_col: str = "line_id", tolerance: float = 0.01, share: float = SHARE) -> DataFrame:
    """``id, cluster_id, s, error``: the silhouette of every point and a bound on its error, at most ``tolerance``.

    The rule is that of ``clustering.silhouette_points``: a point counts in its own cluster, and an empty
    cluster is at distance 0. ``points`` carries ``cluster_id`` in 0..k-1.
    """
    if k < 2:
        raise ValueError("the silhouette needs at least two clusters")
    spark = points.sparkSession
    axes = [f"p{i}" for i in range(len(features))]
    rows = points.select(F.col(id_col).alias("id"), F.col("cluster_id").cast("int").alias("cluster"), *[
        col_of(c).cast("double").alias(axis) for c, axis in zip(features, axes)]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        while True:
            path = scratch_path(spark, "silhouettes")
            scored_points(rows, cluster_cells(rows.select("cluster", *axes), share), k).write.parquet(path)
            scored = spark.read.parquet(path)
            if (scored.agg(F.max("error")).first()[0] or 0.0) <= tolerance:
                return scored.withColumnRenamed("id", id_col)
            share /= 4
    finally:
        rows.unpersist()
