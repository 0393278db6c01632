"""Finding benchmark items inside training documents by winnowed fingerprints.

Of every run of 5-word hashes within 13 words, the smallest is kept as a fingerprint. Equal passages
keep equal fingerprints, so each of them meets in the join of document and benchmark fingerprints.
Items shorter than 13 words have one fingerprint, that of the whole item. The items found are then sent
to the documents that share one and compared window by window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.exchange import ASKED, contains, in_blocks, pack, unpack
from quarry.llm.hashing import (LOWER, PUNCTUATION, Words, covered, mix, range_hashes, split_words,
                                utf8_bytes)
from quarry.plans.catalog import load_table
from quarry.session import scratch_path

WINDOW_WORDS, HASHED_WORDS = 13, 5


def lower_words(column) -> Words:
    """Runs of ASCII letters, digits and all other alphabets, with A-Z lower-cased."""
    data, ends = utf8_bytes(column)
    return split_words(LOWER[data], ends, PUNCTUATION)


def fingerprints(words: Words, short: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Row and smallest hash of 5 words in every run of 13, and row and hash of every run of the
    ``short`` lengths."""
    at, _ = words.windows(WINDOW_WORDS)
    rows, keys = [words.row_of()[at]], [np.zeros(0, np.uint64)]
    if len(at):
        hashes = range_hashes(words.hash, HASHED_WORDS)
        least = hashes[:len(words) - WINDOW_WORDS + 1].copy()
        for shift in range(1, WINDOW_WORDS - HASHED_WORDS + 1):
            np.minimum(least, hashes[shift:shift + len(least)], out=least)
        keys = [least[at]]
    for length in short:
        at, hashes = words.windows(length)
        rows.append(words.row_of()[at])
        keys.append(mix(hashes + np.uint64(length)))
    return np.concatenate(rows), np.concatenate(keys)


def _expand(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every (i, j) with low[i] <= j < high[i]."""
    size = high - low
    i = np.repeat(np.arange(len(low)), size)
    return i, np.arange(len(i)) - np.repeat(np.cumsum(size) - size, size) + low[i]


def benchmark_overlap(docs: DataFrame, items: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text", item_column: str = "item_id",
                      item_text_column: str = "text") -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item.

    A passage is 13 consecutive words of an item, or the whole item if it is shorter. Returns
    (doc_id, n_words, n_hit, items): words, words inside passages, and the ids of the items found,
    as strings in order. Null texts and items without words match nothing; an item without an id
    still counts in ``n_hit``. Rows that share an id are judged one by one.
    """
    blocks, buckets = in_blocks(docs, id_column, text_column)
    items = items.select(items[item_column].cast("string").alias("item"),
                         items[item_text_column].cast("string").alias("text"))

    def item_words(batches):
        for batch in batches:
            words = lower_words(batch["text"])
            yield pa.record_batch({"item": batch["item"], "n": pa.array(words.counts, pa.int64()), "words": pa.array(
                [words.hash[a:b].tobytes() for a, b in zip(words.rows[:-1], words.rows[1:], strict=True)],
                pa.binary())})

    known = items.mapInArrow(item_words, "item string, n long, words binary").filter("n > 0")
    path = scratch_path(docs.sparkSession, "items")
    known.withColumn("mark", F.xxhash64("item", "words")).write.parquet(path)
    known = docs.sparkSession.read.parquet(path)
    short = sorted(r.n for r in known.where(F.col("n") < WINDOW_WORDS).select("n").distinct().collect())

    def item_fingerprints(batches):
        for batch in batches:
            parts = batch["words"].to_pylist()
            hashes = np.frombuffer(b"".join(parts), np.uint64)
            rows = np.concatenate([[0], np.cumsum([len(p) // 8 for p in parts])]).astype(np.int64)
            row, keys = fingerprints(Words(hashes, hashes, hashes, rows), [])
            for length in short:
                own = np.flatnonzero(np.diff(rows) == length)
                row = np.append(row, own)
                keys = np.append(keys, mix(range_hashes(hashes, length)[rows[own]] + np.uint64(length)))
            pairs = np.unique(np.rec.fromarrays([row, keys]))
            bucket = ((pairs.f1 >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            yield pa.record_batch({"bucket": pa.array(bucket, pa.int32()),
                                   "key": pa.array(pairs.f1.view(np.int64)),
                                   "mark": batch["mark"].take(pa.array(pairs.f0))})

    marks = known.select("mark", "words").mapInArrow(item_fingerprints, "bucket int, key long, mark long")

    def ask(table: pa.Table) -> pa.Table:
        _, keys = fingerprints(lower_words(table["text"]), short)
        return pack(keys, table["block"][0].as_py(), buckets)

    def answer(asked: pa.Table, marks: pa.Table) -> pa.Table:
        mark_keys = marks["key"].to_numpy().view(np.uint64)
        order = np.argsort(mark_keys, kind="stable")
        mark_keys = mark_keys[order]
        keys = unpack(asked["keys"])
        sizes = [len(k) // 8 for k in asked["keys"].to_pylist()]
        block = np.repeat(asked["block"].to_numpy(), sizes)
        met = contains(mark_keys, keys)
        i, j = _expand(np.searchsorted(mark_keys, keys[met]),
                       np.searchsorted(mark_keys, keys[met], "right"))
        pairs = pa.table({"block": pa.array(block[met][i], pa.int32()), "mark": marks["mark"].take(pa.array(order[j]))})
        return pairs.group_by(["block", "mark"]).aggregate([])

    def judge(table: pa.Table, found: pa.Table) -> pa.Table:
        words = lower_words(table["text"])
        row_of, hit, pairs = words.row_of(), np.zeros(len(words), bool), []
        found = found.group_by(["item", "words"]).aggregate([])
        names = found["item"].to_pylist()
        by_width: dict[int, list] = {}
        for n, text in enumerate(found["words"].to_pylist()):
            hashes = np.frombuffer(text, np.uint64)
            width = min(WINDOW_WORDS, len(hashes))
            by_width.setdefault(width, []).append((range_hashes(hashes, width), n))
        for width, known in by_width.items():
            keys = np.concatenate([k for k, _ in known])
            owner = np.repeat([n for _, n in known], [len(k) for k, _ in known])
            order = np.argsort(keys)
            keys, owner = keys[order], owner[order]
            at, mine = words.windows(width)
            met = contains(keys, mine)
            at, mine = at[met], mine[met]
            hit |= covered(len(words), at, width)
            i, j = _expand(np.searchsorted(keys, mine), np.searchsorted(keys, mine, "right"))
            pairs.append(np.unique(row_of[at[i]] * len(names) + owner[j]))
        lists = [set() for _ in range(len(table))]
        for pair in np.concatenate(pairs).tolist() if pairs else ():
            if names[pair % len(names)] is not None:
                lists[pair // len(names)].add(names[pair % len(names)])
        return pa.table({"doc_id": table["doc_id"], "n_words": pa.array(words.counts, pa.int64()),
                         "n_hit": pa.array(np.bincount(row_of[hit], minlength=len(table)), pa.int64()),
                         "items": pa.array([sorted(x) for x in lists], pa.list_(pa.string()))})

    by_block = blocks.groupBy("block")
    asked = by_block.applyInArrow(ask, ASKED)
    found = asked.groupBy("bucket").cogroup(marks.groupBy("bucket")).applyInArrow(
        answer, "block int, mark long").distinct().join(known, "mark").select("block", "item", "words")
    return by_block.cogroup(found.groupBy("block")).applyInArrow(
        judge, "doc_id long, n_words long, n_hit long, items array<string>")


def is_contaminated():
    """At least a twentieth of a document's words, and one at least, come from benchmark items."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contamination_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document comes from benchmark items, and a digest of which."""
    overlap = benchmark_overlap(load_table(spark, tables_dir, "documents"),
                                load_table(spark, tables_dir, "benchmark"))
    return overlap.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                          F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                          is_contaminated().alias("contaminated"))
