"""Grouping near copies of documents by HyperMinHash sketches, confirmed on the full texts.

A document's distinct shingles (runs of words) fall into 128 buckets by their hash. Each bucket keeps its
smallest hash compressed to a leading-zero count and ten further bits. Documents that agree in all
four registers of a band are candidates. Candidates are gathered into groups, and inside a group
the Jaccard similarity is first estimated from the registers, corrected for chance collisions, and
then computed on the whole shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.hashing import LOWER, WHITESPACE, mix, powers, BASE, slices, split_words, utf8_bytes
from quarry.plans.catalog import load_table
from quarry.session import scratch_path, ship_code_by_value

SHINGLE_WORDS = 5
#: A link needs 100 * intersection >= PERCENT * union.
PERCENT = 80
REGISTERS, BAND_ROWS, MANTISSA_BITS = 128, 4, 10
#: Two documents of similarity 0.8 share none of the 32 bands once in twenty million pairs.
BANDS = REGISTERS // BAND_ROWS
#: Chance that two unrelated registers agree: equal zero counts (1/3) and equal mantissas.
COLLISION = 1 / (3 * 2 ** MANTISSA_BITS)
#: Estimates from 128 registers stray from 0.8 by 0.035; this is six times as far below.
LEAST_ESTIMATE = 0.59
#: Members of one candidate group compared at once; larger groups are compared tile by tile.
TILE = 1000
#: For each register, the order in which it borrows from others when no shingle fell into it.
BORROW = np.argsort(np.random.default_rng(11).random((REGISTERS, REGISTERS)), axis=1)


def shingle_sets(column, shingle_words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer words than a shingle make one."""
    data, ends = utf8_bytes(column)
    sets = []
    # a megabyte of text at a time, as words take far more room than text
    for first, last in slices(ends, 1 << 20):
        words = split_words(LOWER[data[ends[first]:ends[last]]], ends[first:last + 1] - ends[first], WHITESPACE)
        at, keys = words.windows(shingle_words)
        cuts = np.searchsorted(at, words.rows)
        for i, count in enumerate(words.counts):
            if count >= shingle_words:
                sets.append(np.unique(keys[cuts[i]:cuts[i + 1]]))
            else:
                few = words.hash[words.rows[i]:words.rows[i + 1]]
                sets.append(mix((few * powers(BASE, len(few))).sum(keepdims=True) + np.uint64(count)) if count else few)
    return sets


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """HyperMinHash registers of non-empty sorted sets, one row each."""
    out = np.zeros((len(sets), REGISTERS), np.int32)
    full = np.zeros((len(sets), REGISTERS), bool)
    for i, keys in enumerate(sets):
        bucket = (keys >> np.uint64(57)).astype(np.int64)
        first = np.flatnonzero(np.diff(bucket, prepend=-1))
        value = keys[first] << np.uint64(7)
        zeros = 63 - np.floor(np.log2(np.maximum(value, 1).astype(np.float64))).astype(np.int64).clip(0, 63)
        mantissa = (value << (zeros + 1).clip(max=63).astype(np.uint64)) >> np.uint64(64 - MANTISSA_BITS)
        out[i, bucket[first]] = (zeros << MANTISSA_BITS) | mantissa.astype(np.int64)
        full[i, bucket[first]] = True
    row, column = np.nonzero(~full)
    for step in range(REGISTERS):
        if not len(row):
            break
        source = BORROW[column, step]
        met = full[row, source]
        # the lender's number keeps values borrowed from different registers apart
        out[row[met], column[met]] = out[row[met], source[met]] | ((source[met] + 1) << 17)
        row, column = row[~met], column[~met]
    return out


def estimated_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Jaccard similarity of every row of ``left`` with every row of ``right``."""
    equal = np.zeros((len(left), len(right)), np.int16)
    for column in range(REGISTERS):
        equal += left[:, column, None] == right[None, :, column]
    return (equal / REGISTERS - COLLISION) / (1 - COLLISION)


def _linked(sets: list[np.ndarray]) -> np.ndarray:
    """Which pairs of sets are similar enough, as a square matrix."""
    marks = registers(sets)
    likely = estimated_similarity(marks, marks) >= LEAST_ESTIMATE
    size = np.array([len(x) for x in sets])
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), size)
    shared = count[code] > 1
    column = (np.cumsum(count > 1) - 1)[code[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[shared][order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        some = np.zeros((len(sets), 4096), np.float32)
        some[row[a:b], column[a:b] - first] = 1
        common += some @ some.T
    common = common.astype(np.int64)
    return likely & (100 * common >= PERCENT * (size[:, None] + size[None, :] - common))


def _forest(linked: np.ndarray, ids: np.ndarray) -> list[tuple[int, int]]:
    """Links from every member of a connected group to the group's smallest id."""
    out, left = [], np.ones(len(ids), bool)
    for start in np.argsort(ids, kind="stable"):
        if not left[start]:
            continue
        left[start] = False
        front = np.array([start])
        while len(front):
            front = np.flatnonzero(linked[front].any(axis=0) & left)
            left[front] = False
            out += [(int(ids[i]), int(ids[start])) for i in front if ids[i] != ids[start]]
    return out


def connected(links: DataFrame) -> DataFrame:
    """(node, root) of every node in ``links`` (a, b), the root being the smallest node reachable.

    Each round joins a node's neighbours to the smallest of them, first the larger ones, then the
    rest, until only stars are left. Every round is written to the shared checkpoint folder.
    """
    spark = links.sparkSession

    def written(edges: DataFrame) -> tuple[DataFrame, tuple]:
        path = scratch_path(spark, "links")
        edges.where("a > b").distinct().write.parquet(path)
        edges = spark.read.parquet(path)
        return edges, tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges, state = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        rest = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges, now = written(rest.union(least))
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Documents are linked if their sets of distinct shingles of ``shingle_words`` words have a Jaccard
    similarity of at least 0.8; ``component_id`` is the smallest id reachable over links. Letters A-Z
    count as lower-case. Texts with fewer words than a shingle are one; null texts and those without words
    link with nothing. A row without an id is its own group (null). Rows that share an id are one
    node: a link of either joins both.
    """
    spark = docs.sparkSession
    ship_code_by_value()
    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].cast("string").alias("text"))

    def sketch(batches):
        for batch in batches:
            sets = shingle_sets(batch["text"], shingle_words)
            some = [x for x in sets if len(x)]
            bands = np.zeros((len(sets), BANDS), np.uint64)
            marks = registers(some).astype(np.uint64).reshape(len(some), BANDS, BAND_ROWS)
            bands[[len(x) > 0 for x in sets]] = mix(
                (mix(marks) * powers(BASE, BAND_ROWS)).sum(axis=2) + np.arange(BANDS, dtype=np.uint64))
            whole = [np.array([x.sum(), mix(x).sum()]).tobytes() for x in sets]
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
                "whole": pa.array(whole, pa.binary()),
                "bands": pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS,
                                                  pa.array(bands.view(np.int64).ravel()))})

    path = scratch_path(spark, "sketches")
    rows.mapInArrow(sketch, "doc_id long, n_shingles long, whole binary, bands array<long>").write.parquet(path)
    sketches = spark.read.parquet(path)

    # equal sets are one node from here on
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    nodes = filled.groupBy("whole").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    keys = nodes.select("node", F.explode("bands").alias("band"))
    centres = keys.groupBy("band").agg(F.min("node").alias("centre"), F.max("node").alias("last")).where("last > centre")
    groups = connected(keys.join(centres.select("band", "centre"), "band").where("node > centre").select(
        F.col("node").alias("a"), F.col("centre").alias("b")))
    members = groups.union(groups.select("root", "root").distinct())
    tiles = members.groupBy("root").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))

    # every pair of tiles of a group meets once
    mine = F.pmod(F.xxhash64("doc_id"), F.col("tiles")).cast("int")
    dealt = members.withColumnRenamed("node", "doc_id").join(tiles, "root").select(
        "doc_id", "root", F.explode(F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda other: F.struct(
            F.least(mine, other).alias("low"), F.greatest(mine, other).alias("high")))).alias("pair"))
    units = rows.join(dealt.hint("merge"), "doc_id").select("doc_id", "text", F.xxhash64("root", "pair").alias("unit"))
    tasks = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("unit")
        ids, unit = table["doc_id"].to_numpy(), table["unit"].to_numpy()
        sets = shingle_sets(table["text"], shingle_words)
        cuts = np.append(np.flatnonzero(np.diff(unit, prepend=unit[0] - 1)), len(unit))
        found = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            some = [i for i in range(a, b) if len(sets[i])]
            if len(some) > 1:
                found += _forest(_linked([sets[i] for i in some]), ids[some])
        found = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    links = units.withColumn("task", F.pmod("unit", F.lit(tasks))).groupBy("task").applyInArrow(link, "a long, b long")
    roots = connected(links)
    component = nodes.select("whole", "node").join(roots, "node", "left").select(
        "whole", F.coalesce("root", "node").alias("component"))
    return sketches.join(component, "whole", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near copies of every document by 4-word shingles, and whether it is the one to keep."""
    groups = near_duplicates(load_table(spark, tables_dir, "documents"), shingle_words=4)
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
