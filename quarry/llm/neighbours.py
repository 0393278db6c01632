"""Nearest neighbours by cosine, through a forest of random-projection trees.

Each tree splits the unit vectors at the median of their projection on a random direction. A query
walks all trees with one priority queue, always taking up the branch whose border it is nearest to,
until it has seen enough leaves. The vectors of those leaves are then ranked exactly.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.plans.catalog import load_table
from quarry.session import ship_code_by_value

#: Distinct vectors, at most, that the trees are grown on. All vectors are indexed.
SAMPLE_ROWS = 20_000
TREES, LEAF_ROWS = 8, 100
#: Leaves that a query visits in all trees together.
VISITED = 240
#: Vectors of one leaf compared in one task; fuller leaves are dealt to several.
TASK_ROWS = 50_000


@dataclass
class Tree:
    """Directions and borders of the inner nodes; a child below zero is the leaf ``-child - 1``."""

    direction: np.ndarray
    border: np.ndarray
    child: np.ndarray
    leaves: int


def grow_tree(vectors: np.ndarray, seed: int, leaf_rows: int = LEAF_ROWS) -> Tree:
    random = np.random.default_rng(seed)
    directions, borders, children, leaves = [], [], [], 0
    todo = [(np.arange(len(vectors)), -1, 0)]
    while todo:
        rows, parent, side = todo.pop()
        node = len(directions)
        split = None
        if len(rows) > leaf_rows:
            a, b = vectors[random.choice(rows, 2, replace=False)]
            direction = a - b if np.any(a != b) else random.normal(size=vectors.shape[1])
            direction /= np.linalg.norm(direction)
            value = vectors[rows] @ direction
            border = np.median(value)
            right = value > border
            if right.any():
                split = rows[~right], rows[right]
        if split is None:
            node, leaves = -leaves - 1, leaves + 1
        else:
            directions.append(direction)
            borders.append(border)
            children.append([0, 0])
            todo += [(split[0], node, 0), (split[1], node, 1)]
        if parent >= 0:
            children[parent][side] = node
    width = vectors.shape[1] if vectors.ndim == 2 else 0
    return Tree(np.array(directions).reshape(-1, width), np.array(borders),
                np.array(children, np.int64).reshape(-1, 2), leaves)


def leaf_of(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """Leaf of each vector."""
    at = np.full(len(vectors), 0 if len(tree.border) else -1)
    while (inner := np.flatnonzero(at >= 0)).size:
        node = at[inner]
        right = np.einsum("ij,ij->i", vectors[inner], tree.direction[node]) > tree.border[node]
        at[inner] = tree.child[node, right.astype(int)]
    return -at - 1


def leaves_near(trees: list[Tree], vector: np.ndarray, visited: int = VISITED) -> list[tuple[int, int]]:
    """(tree, leaf) of the most promising leaves of all trees, by one shared queue."""
    side = [tree.direction @ vector - tree.border for tree in trees]
    queue = [(0.0, t, 0 if len(tree.border) else -1) for t, tree in enumerate(trees)]
    found = []
    while queue and len(found) < visited:
        distance, t, node = heapq.heappop(queue)
        while node >= 0:
            margin = side[t][node]
            near = int(margin > 0)
            heapq.heappush(queue, (distance + margin * margin, t, int(trees[t].child[node, 1 - near])))
            node = trees[t].child[node, near]
        found.append((t, int(-node - 1)))
    return found


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id",
                       vector_column: str = "embedding", visited: int = VISITED) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` nearest vectors found for each query.

    The score is the cosine in double precision; of equal scores the smaller id comes first, and a
    query never finds its own id. Vectors that are null, zero, of another length than most, or with
    null or non-finite components take no part, nor do rows without an id. Rows repeated under one
    id count once.
    """
    ship_code_by_value()

    def usable(table: DataFrame) -> DataFrame:
        values = table[vector_column].cast("array<double>")
        rows = table.select(table[id_column].cast("long").alias("id"), values.alias("v"))
        return rows.where(F.col("id").isNotNull() & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                          & F.exists("v", lambda x: x != 0))

    def packed(batches):
        for batch in batches:
            rows = [np.asarray(v, np.float64) + 0.0 for v in batch["v"].to_pylist()]
            yield pa.record_batch({"id": batch["id"], "v": pa.array([v.tobytes() for v in rows], pa.binary())})

    candidates = usable(vectors)
    width = candidates.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    dims = width["width"] if width else 0
    candidates = candidates.where(F.size("v") == dims).mapInArrow(packed, "id long, v binary")
    asked = usable(queries).where(F.size("v") == dims).mapInArrow(packed, "id long, v binary")
    # of equal vectors only the first k + 1 ids can be among the nearest k besides the query itself
    order = Window.partitionBy("v").orderBy("id")
    distinct = candidates.distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    distinct = distinct.groupBy("v").agg(F.array_sort(F.collect_list("id")).alias("ids"))

    def matrix(column) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, max(dims, 1))

    def unit(rows: np.ndarray) -> np.ndarray:
        rows = rows / np.abs(rows).max(axis=1, keepdims=True)
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    sample = distinct.select("v").orderBy(F.xxhash64("v")).limit(SAMPLE_ROWS).toArrow()
    trees = [grow_tree(unit(matrix(sample["v"])), seed) for seed in range(TREES)] if len(sample) else []
    leaves = max((tree.leaves for tree in trees), default=1)
    parts = math.ceil(candidates.count() / (leaves * TASK_ROWS)) or 1

    def index(batches):
        for batch in batches:
            rows = unit(matrix(batch["v"]))
            for t, tree in enumerate(trees):
                leaf = leaf_of(tree, rows) + t * leaves
                yield pa.record_batch({"leaf": pa.array(leaf, pa.int64()), "v": batch["v"], "ids": batch["ids"]})

    def route(batches):
        for batch in batches:
            near = [leaves_near(trees, row, visited) for row in unit(matrix(batch["v"]))]
            at = np.repeat(np.arange(len(near)), [len(x) for x in near])
            leaf = [t * leaves + leaf for x in near for t, leaf in x]
            yield pa.record_batch({"leaf": pa.array(leaf, pa.int64()), "v": batch["v"].take(pa.array(at)),
                                   "id": batch["id"].take(pa.array(at))})

    def rank(asked: pa.Table, members: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(asked) and len(members):
            queries, rows, ids = matrix(asked["v"]), matrix(members["v"]), members["ids"].to_pylist()
            units = unit(rows)
            for first in range(0, len(queries), 256):
                some = queries[first:first + 256]
                near = unit(some) @ units.T
                # one more than k, as a query may find itself; all that tie with the last within rounding stay
                last = len(rows) - min(k + 1, len(rows))
                least = np.partition(near, last, axis=1)[:, last] - 1e-9
                for query, own, score, bound in zip(asked["id"].to_pylist()[first:first + 256], some, near, least, strict=True):
                    at = np.flatnonzero(score >= bound)
                    score = cosine(own, rows[at])
                    found = sorted((-s, i) for s, j in zip(score.tolist(), at, strict=True) for i in ids[j] if i != query)
                    for s, i in found[:k]:
                        out["query_id"].append(query)
                        out["vec_id"].append(i)
                        out["score"].append(-s)
        return pa.table({"query_id": pa.array(out["query_id"], pa.int64()), "vec_id": pa.array(out["vec_id"], pa.int64()),
                         "score": pa.array(out["score"], pa.float64())})

    members = distinct.mapInArrow(index, "leaf long, v binary, ids array<long>").withColumn(
        "part", F.pmod(F.xxhash64("v"), F.lit(parts)))
    routed = asked.distinct().mapInArrow(route, "leaf long, v binary, id long").withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    found = routed.groupBy("leaf", "part").cogroup(members.groupBy("leaf", "part")).applyInArrow(
        rank, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def cosine(one: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Cosine of a vector with each row, rounded once at the end: multiples of one vector tie."""
    one, rows = one.astype(np.longdouble), rows.astype(np.longdouble)
    return ((rows * one).sum(axis=1) / (np.sqrt((rows * rows).sum(axis=1)) * np.sqrt((one * one).sum()))).astype(float)


def neighbours_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = load_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
