"""Removing passages that repeat word for word anywhere earlier in a corpus.

A difference cover modulo 13 marks 4 of every 13 word positions of a document. For any two
positions some shift below 13 brings both onto the cover, so two equal runs of 20 words always
share 8 words that start at a marked position in both. Only those anchors are compared across the
corpus. Runs of 20 words around shared anchors are then extended to whole windows and compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.exchange import (ASKED, contains, found_elsewhere, in_blocks, ordered, pack, unpack)
from quarry.llm.hashing import WHITESPACE, Words, covered, joined_text, repeated, split_words, utf8_bytes
from quarry.plans.catalog import load_table

#: Every difference modulo 13 occurs between two of these residues.
PERIOD, COVER = 13, (0, 1, 3, 9)
WINDOW_WORDS = 20
ANCHOR_WORDS = WINDOW_WORDS - PERIOD + 1


def _words(table: pa.Table) -> tuple[np.ndarray, np.ndarray, Words]:
    data, ends = utf8_bytes(table["text"])
    return data, ends, split_words(data, ends, WHITESPACE)


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    at, keys = words.windows(ANCHOR_WORDS)
    marked = np.isin(words.place()[at] % PERIOD, COVER)
    return at[marked], keys[marked]


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """Drop each word inside a 20-word window whose words occur earlier, too.

    Earlier means a smaller id, or the same document further up; windows are judged on the input.
    Returns (doc_id, text, n_words, n_removed), with the kept words joined by single spaces.
    A null text has no words. Rows that share an id count as one after another, by text; rows
    without an id come last. Other columns are ignored.
    """
    blocks, buckets = in_blocks(docs, id_column, text_column)

    def ask_anchors(key: tuple, table: pa.Table) -> pa.Table:
        _, keys = _anchors(_words(table)[2])
        return pack(keys, key[0].as_py(), buckets)

    def ask_windows(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        words = _words(table)[2]
        at, keys = _anchors(words)
        shared = np.sort(np.concatenate([repeated(keys), unpack(answers["keys"])]))
        hit = at[contains(shared, keys)]
        near = covered(len(words) + PERIOD, hit, PERIOD)[PERIOD - 1:]
        at, keys = words.windows(WINDOW_WORDS)
        return pack(keys[near[at]], key[0].as_py(), buckets)

    def drop(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        table = ordered(table)
        data, ends, words = _words(table)
        at, keys = words.windows(WINDOW_WORDS)
        again = contains(np.sort(unpack(answers["keys"])), keys)
        order = np.argsort(keys, kind="stable")
        again[order[1:][keys[order][1:] == keys[order][:-1]]] = True
        gone = covered(len(words), at[again], WINDOW_WORDS)
        removed = np.bincount(words.row_of()[gone], minlength=len(table))
        return pa.table({"doc_id": table["doc_id"],
                         "text": joined_text(data, ends, words, ~gone).cast(pa.string()),
                         "n_words": pa.array(words.counts, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64())})

    by_block = blocks.groupBy("block")
    shared = found_elsewhere(by_block.applyInArrow(ask_anchors, ASKED))
    asked = by_block.cogroup(shared.groupBy("block")).applyInArrow(ask_windows, ASKED)
    seen = found_elsewhere(asked, earlier_only=True)
    return by_block.cogroup(seen.groupBy("block")).applyInArrow(
        drop, "doc_id long, text string, n_words long, n_removed long")


def repeated_passages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and a digest of what is left of every document without repeated passages."""
    kept = remove_repeated_passages(load_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
