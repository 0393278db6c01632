"""Rows that look like an anchor but carry another label, for contrastive training.

Candidates are dealt into tiles, and each tile sorts its vectors into buckets by length. A bucket keeps
a sorted list of every coordinate of its unit vectors. The score that an anchor still has to reach
gives the angle, and so the values that each coordinate can take. An anchor looks up the ranges of its
few largest coordinates and intersects the rows found. Only these are scored exactly, for a group of
anchors at a time.
"""

from __future__ import annotations

import math
from bisect import bisect_left

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.session import scratch_path, ship_code_by_value

POSITIVES, NEGATIVES = 5, 3
#: A hard negative's score lies between these hundredths of the positive's.
LOWEST, HIGHEST = 50, 95
#: Vectors are scored as whole numbers of this fraction, so that results do not depend on rounding.
SCALE = 256
#: Candidates of one tile, anchors that visit it together, and vectors of one length bucket.
TILE_ROWS, BLOCK_ROWS, BUCKET_ROWS = 200_000, 50_000, 2000
#: Anchors that score the rows they found in one matrix product.
GROUP_ROWS = 32
LEAST_TILES = 8
#: Coordinates whose ranges are looked up.
FOCUS = 3
FOUND = "anchor_id long, band int, id long, score long"


def matrix(column, width: int) -> np.ndarray:
    """Lists of numbers as rows; those shorter than ``width`` end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    size = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(size), width))
    row = np.repeat(np.arange(len(size)), size)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = column.flatten().to_numpy()
    return out


class Bucket:
    """Vectors of similar length, with every coordinate of their unit vectors in order."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors, self.longest = ids, labels, vectors, lengths.max()
        self.unit = (vectors / np.maximum(lengths, 1)[:, None] if lengths.max() else vectors).T.copy()
        self.order = np.argsort(self.unit, axis=1)
        self.sorted = np.take_along_axis(self.unit, self.order, axis=1)

    def candidates(self, unit: np.ndarray, focus: np.ndarray, cosine: float) -> np.ndarray:
        """Rows that can reach the cosine with a unit vector."""
        slack = math.sqrt(max(0.0, 1 - cosine * cosine))
        ranges = []
        for at in focus:
            middle, reach = unit[at] * cosine, slack * math.sqrt(max(0.0, 1 - unit[at] ** 2)) + 1e-9
            # with the anchor's own value inside, rows beyond the angle are out on both sides
            low = -1.1 if unit[at] <= -cosine else middle - reach
            high = 1.1 if unit[at] >= cosine else middle + reach
            first, last = np.searchsorted(self.sorted[at], [low, high + 1e-12])
            ranges.append((last - first, first, last, at, low, high))
        _, first, last, at, *_ = narrowest = min(ranges)
        rows = self.order[at, first:last]
        for other in ranges:
            if other is not narrowest:
                value = self.unit[other[3]][rows]
                rows = rows[(value >= other[4]) & (value <= other[5])]
        return rows

    def any_candidates(self, units: np.ndarray, focus: np.ndarray, goals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Rows that can reach the goal of at least one anchor. ``bounds`` are the highest scores that lengths allow."""
        found = np.zeros(len(self.ids), bool)
        for unit, at, goal, bound in zip(units, focus, goals, bounds):
            if goal <= 0:
                found[:] = True
            else:
                found[self.candidates(unit, at, min(1.0, goal / bound * (1 - 1e-12)))] = True
            if found.all():
                break
        return np.flatnonzero(found)


def keep_best(best: list, least: list, bands: list, rows: list, count: int) -> None:
    """Add rows to an anchor's best ones of every band, and raise the score that a band still asks for.

    Rows are pairs of a negated score and an id, in order.
    """
    for band, limits in enumerate(bands):
        first = bisect_left(rows, (-limits["high"],))
        new = [row for row in rows[first:first + count] if -row[0] >= least[band]]
        if new:
            best[band] = sorted(best[band] + new)[:count]
            if len(best[band]) == count:
                least[band] = max(least[band], -best[band][-1][0])


def best_in_tile(tile: pa.Table, anchors: pa.Table, same_label: bool, count: int) -> pa.Table:
    """For every anchor and band, the ``count`` best rows of the tile whose score lies in the band.

    Bands are pairs of a lowest and a highest score.
    """
    width = max(1, *(pc.max(pc.list_value_length(t["vector"])).as_py() or 0 for t in (tile, anchors)))
    vectors, wanted = matrix(tile["vector"], width), matrix(anchors["vector"], width)
    lengths, reach = np.linalg.norm(vectors, axis=1), np.linalg.norm(wanted, axis=1)
    ids, labels = tile["id"].to_numpy(), tile["label"].to_numpy()
    # sums below 2**53 are exact as doubles; larger ones are summed as integers
    exact = width * float(np.abs(vectors).max(initial=0)) * float(np.abs(wanted).max(initial=0)) < 2.0 ** 53
    order = np.argsort(-lengths, kind="stable")
    buckets = [Bucket(*(x[order[i:i + BUCKET_ROWS]] for x in (ids, labels, vectors, lengths)))
               for i in range(0, len(order), BUCKET_ROWS)]
    unit = wanted / np.maximum(reach, 1e-300)[:, None]
    focus = np.argsort(-np.abs(unit), axis=1)[:, :FOCUS]
    anchor_ids, anchor_labels, bands = anchors["id"].to_numpy(), anchors["label"].to_numpy(), anchors["bands"].to_pylist()
    found = []
    for start in range(0, len(anchors), GROUP_ROWS):
        group = np.arange(start, min(start + GROUP_ROWS, len(anchors)))
        best = {i: [[] for _ in bands[i]] for i in group}
        least = {i: [band["low"] for band in bands[i]] for i in group}
        for bucket in buckets:
            goals = np.array([min(least[i]) for i in group])
            bounds = reach[group] * bucket.longest
            near = goals <= bounds * (1 + 1e-12)
            group, goals, bounds = group[near], goals[near], bounds[near]
            if not len(group):
                break  # the following buckets are shorter still
            rows = bucket.any_candidates(unit[group], focus[group], goals, bounds)
            if exact:
                scores = (wanted[group] @ bucket.vectors[rows].T).astype(np.int64)
            else:
                scores = wanted[group].astype(np.int64) @ bucket.vectors[rows].astype(np.int64).T
            fit = (bucket.labels[rows] == anchor_labels[group][:, None]) == same_label
            fit &= (bucket.ids[rows] != anchor_ids[group][:, None]) & (scores >= goals[:, None])
            who, at = np.nonzero(fit)
            names, score = bucket.ids[rows[at]], scores[who, at]
            first_best = np.lexsort([names, -score, who])
            ranked = list(zip((-score[first_best]).tolist(), names[first_best].tolist()))
            cuts = np.searchsorted(who, np.arange(len(group) + 1)).tolist()
            for i, first, last in zip(group, cuts[:-1], cuts[1:]):
                if first < last:
                    keep_best(best[i], least[i], bands[i], ranked[first:last], count)
        found += [(anchor_ids[i], band, name, -score) for i in best for band, top in enumerate(best[i]) for score, name in top]
    columns = list(zip(*found)) or [[], [], [], []]
    return pa.table({"anchor_id": pa.array(columns[0], pa.int64()), "band": pa.array(columns[1], pa.int32()),
                     "id": pa.array(columns[2], pa.int64()), "score": pa.array(columns[3], pa.int64())})


def best_rows(rows: DataFrame, anchors: DataFrame, same_label: bool, count: int) -> DataFrame:
    """(anchor_id, band, id, score, rank) of the best rows for each anchor and band, from every tile."""
    # a few tiles at least, so that small tables keep several tasks busy
    tiles = max(LEAST_TILES, math.ceil(rows.count() / TILE_ROWS))
    blocks = max(1, math.ceil(anchors.count() / BLOCK_ROWS))

    def spread(table: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return table.select("*", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(own),
                            F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    def search(tile: pa.Table, visitors: pa.Table) -> pa.Table:
        return best_in_tile(tile, visitors, same_label, count)

    found = spread(rows, "tile", tiles, "part", blocks).groupBy("tile", "part").cogroup(
        spread(anchors, "part", blocks, "tile", tiles).groupBy("tile", "part")).applyInArrow(search, FOUND)
    order = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, is_anchor, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the inner product of two vectors in whole 256ths. An anchor's positives are the best
    other rows of its label. Each of them gets the best rows of other labels that score half to 95% as much.
    Ties go to the smaller id. ``is_anchor`` is a condition on ``id``.

    Rows without an id, label or vector, and those with null or non-finite components, take no part. Of rows
    that share an id, the one with the smallest label and vector counts. Missing components at the end
    of a vector are zero. Scores must fit into 64 bits.
    """
    spark = rows.sparkSession
    ship_code_by_value()
    known = rows.select(rows[id_column].cast("long").alias("id"), rows[label_column].cast("long").alias("label"),
                        rows[vector_column].cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    known = known.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select(
        "id", "row.label", F.transform("row.vector", lambda x: F.floor(SCALE * x).cast("double")).alias("vector"))
    path = scratch_path(spark, "vectors")
    known.write.parquet(path)
    known = spark.read.parquet(path)

    anchors = spark.read.parquet(path).where(is_anchor)
    every = F.array(F.struct(F.lit(-2 ** 63).cast("long").alias("low"), F.lit(2 ** 63 - 1).cast("long").alias("high")))
    path = scratch_path(spark, "positives")
    best_rows(known, anchors.withColumn("bands", every), True, positives).write.parquet(path)
    close = spark.read.parquet(path)

    # no score lies between half and 95% of one below zero; hundreds are split off, so that no product overflows
    low = F.expr(f"score div 100 * {LOWEST} + (score % 100 * {LOWEST} + 99) div 100")
    high = F.expr(f"score div 100 * {HIGHEST} + score % 100 * {HIGHEST} div 100")
    bands = close.where("score >= 0").withColumn("low", low).withColumn("high", high).groupBy("anchor_id").agg(F.sort_array(
        F.collect_list(F.struct("rank", "low", "high"))).alias("bands"))
    asked = anchors.join(bands, F.col("id") == F.col("anchor_id")).select(
        "id", "label", "vector", F.transform("bands", lambda b: F.struct(b["low"], b["high"])).alias("bands"))
    found = best_rows(known, asked, False, negatives).select(
        "anchor_id", (F.col("band") + 1).alias("nth"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(close.select("anchor_id", F.col("rank").alias("nth"), F.col("id").alias("positive_id"),
                                   F.col("score").alias("positive_score")), ["anchor_id", "nth"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
