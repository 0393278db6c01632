"""Finding which hashed keys of a corpus also occur elsewhere, without a row for every key.

Documents are dealt into blocks by ascending id. Each block sends every distinct key once, packed
by key range, so a key that a third of all documents hold costs one entry a block. The answer goes
back to the blocks that asked. Blocks are recomputed from their rows, so a lost executor costs
only its own tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_code_by_value

#: Text of one block; a task holds a block and a few arrays of the same order.
BLOCK_BYTES = 8 << 20
ASKED = "bucket int, block int, keys binary"
ANSWERED = "block int, keys binary"


def in_blocks(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
              block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """Rows of (block, doc_id, text) and the number of blocks.

    All ids of a block are smaller than those of the next one. Equal ids share a block, and rows
    without an id stand in the last. The bounds are quantiles of the ids.
    """
    ship_code_by_value()
    rows = docs.select(docs[id_column].cast("long").alias("doc_id"),
                       docs[text_column].cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count = max(least, math.ceil(size / block_bytes))
    shares = [i / count for i in range(1, count)]
    bounds = np.array(rows.approxQuantile("doc_id", shares, 0.2 / count) if shares else [], np.float64)
    bounds = np.unique(bounds.astype(np.int64))

    @F.pandas_udf("int")
    def block_of(ids: pd.Series) -> pd.Series:
        at = np.searchsorted(bounds, ids.fillna(0).to_numpy(np.int64), "right")
        return pd.Series(np.where(ids.isna(), len(bounds), at).astype(np.int32))

    return rows.select(block_of("doc_id").alias("block"), "doc_id", "text"), count


def ordered(table: pa.Table) -> pa.Table:
    """A block's rows by id, then text."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def pack(keys: np.ndarray, block: int, buckets: int) -> pa.Table:
    """The distinct keys, sorted, as one row for each key range that has any."""
    keys = np.sort(keys)
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
    full = np.flatnonzero(np.diff(cuts))
    return pa.table({"bucket": pa.array(full, pa.int32()),
                     "block": pa.array(np.full(len(full), block), pa.int32()),
                     "keys": pa.array([keys[cuts[i]:cuts[i + 1]].tobytes() for i in full], pa.binary())})


def unpack(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64)


def found_elsewhere(asked: DataFrame, earlier_only: bool = False) -> DataFrame:
    """For each block, those of its keys that another (or an earlier) block has too."""
    def answer(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        keys = unpack(table["keys"])
        sizes = np.array([len(k) // 8 for k in table["keys"].to_pylist()])
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        hit = np.zeros(len(keys), bool)
        hit[order[1:][same]] = True
        if not earlier_only:
            hit[order[:-1][same]] = True
        cuts = np.concatenate([[0], np.cumsum(sizes)])
        found = [keys[a:b][hit[a:b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        out = pa.table({"block": table["block"], "keys": pa.array(found, pa.binary())})
        return out.filter(pa.array([bool(x) for x in found], pa.bool_()))

    return asked.groupBy("bucket").applyInArrow(answer, ANSWERED)


def contains(sorted_keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which of ``wanted`` are among ``sorted_keys``."""
    if not len(sorted_keys):
        return np.zeros(len(wanted), bool)
    at = np.searchsorted(sorted_keys, wanted)
    at[at == len(sorted_keys)] = 0
    return sorted_keys[at] == wanted
