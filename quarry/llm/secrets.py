"""Finding credentials in text: three known shapes, and strings that look random.

Two first-order Markov models of characters are counted over the whole corpus: one from the values
that the known shapes find, one from all other tokens. A further token is reported when the
random-string model explains it better than the ordinary one.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.hashing import utf8_bytes
from quarry.plans.catalog import load_table
from quarry.session import ship_code_by_value

#: Pattern, group to measure and its least length, in the order of the report.
SHAPES = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"([A-Za-z0-9+/_.=-]+)", re.A | re.I), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
RANDOM = "random"
#: Tokens judged by the models hold both a digit and a letter.
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
DIGIT, LETTER = re.compile("[0-9]"), re.compile("[A-Za-z]")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
#: Code of each byte; 0 is everything between tokens.
CODES = np.zeros(256, np.int64)
CODES[np.frombuffer(ALPHABET.encode(), np.uint8)] = np.arange(1, len(ALPHABET) + 1)
SIZE = len(ALPHABET) + 1
#: Pseudo-counts that every character's followers start with.
SMOOTHING = 20.0
SPANS = "array<struct<kind:string,start:int,end:int>>"


def known_spans(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of each match of a known shape, by start, then kind."""
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(SHAPES.items()):
        found += [(m.start(), rank, m.end(), kind, m[group]) for m in pattern.finditer(text)
                  if len(m[group]) >= least]
    return [(start, end, kind, value) for start, _, end, kind, value in sorted(found)]


def _transitions(data: np.ndarray) -> np.ndarray:
    codes = np.concatenate([[0], CODES[data], [0]])
    return np.bincount(codes[:-1] * SIZE + codes[1:], minlength=SIZE * SIZE)


def _text_transitions(data: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Character pairs of texts laid end to end; ``borders`` are the places where texts start or end."""
    totals = np.zeros(SIZE * SIZE, np.int64)
    for at in range(0, len(data), 1 << 20):
        codes = CODES[data[at:at + (1 << 20) + 1]]
        totals += np.bincount(codes[:-1] * SIZE + codes[1:], minlength=SIZE * SIZE)
    borders = np.unique(borders)
    last, first = CODES[data[borders[borders > 0] - 1]], CODES[data[borders[borders < len(data)]]]
    inner = borders[(borders > 0) & (borders < len(data))]
    across = CODES[data[inner - 1]] * SIZE + CODES[data[inner]]
    return totals + np.bincount(np.concatenate([last * SIZE, first]), minlength=SIZE * SIZE) - np.bincount(across, minlength=SIZE * SIZE)


def _counted(totals: np.ndarray) -> pa.RecordBatch:
    label, pair = np.nonzero(totals)
    return pa.record_batch({"random": pa.array(label == 1), "pair": pa.array(pair, pa.int32()),
                            "n": pa.array(totals[label, pair], pa.int64())})


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("random", "pair").agg(F.greatest(F.sum("n"), F.lit(0)).alias("n"))


def corpus_transitions(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Character pairs of a corpus: values of known secrets against all other text. The counts do not
    depend on how the rows are dealt to tasks."""
    ship_code_by_value()

    def count(batches):
        totals = np.zeros((2, SIZE * SIZE), np.int64)
        for batch in batches:
            totals[0] += _text_transitions(*utf8_bytes(batch["text"]))
            for text in batch["text"]:
                for *_, value in known_spans(text.as_py() or ""):
                    pairs = _transitions(np.frombuffer(value.encode(), np.uint8))
                    totals += np.array([-pairs, pairs])
        yield _counted(totals)

    texts = docs.select(docs[text_column].cast("string").alias("text"))
    return _summed(texts.mapInArrow(count, "random boolean, pair int, n long"))


def log_ratio(transitions: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each character pair, random against ordinary; at most 2 * 69**2 rows."""
    counts = np.zeros((2, SIZE, SIZE))
    for row in transitions.collect():
        counts[int(row.random)].flat[row.pair] += row.n
    # a character seldom seen in a place counts as it does anywhere
    letters = counts.sum(axis=1, keepdims=True) + 0.5
    letters /= letters.sum(axis=2, keepdims=True)
    chance = np.log((counts + SMOOTHING * letters) / (counts.sum(axis=2, keepdims=True) + SMOOTHING))
    return chance[1] - chance[0]


def find_secrets(docs: DataFrame, ratio: np.ndarray, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Credentials of each document as (doc_id, spans), in code points with the end exclusive.

    Spans of the known shapes are always reported; ``random`` spans only where they overlap none
    of those. They stand by start, then in the order assign, access, hex, random. A null or empty
    text has none. Rows that share an id are searched one by one.
    """
    ship_code_by_value()

    def search(batches):
        for batch in batches:
            out = []
            for text in batch["text"]:
                text = text.as_py() or ""
                known = known_spans(text)
                spans = [(start, end, kind) for start, end, kind, _ in known]
                for m in TOKEN.finditer(text):
                    if not (DIGIT.search(m[0]) and LETTER.search(m[0])):
                        continue
                    codes = CODES[np.frombuffer(m[0].encode(), np.uint8)]
                    if ratio[codes[:-1], codes[1:]].mean() > 0 and not any(
                            start < m.end() and m.start() < end for start, end, _, _ in known):
                        spans.append((m.start(), m.end(), RANDOM))
                spans.sort(key=lambda s: s[0])
                out.append([{"kind": kind, "start": start, "end": end} for start, end, kind in spans])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": pa.array(out, kind)})

    rows = docs.select(docs[id_column].cast("long").alias("doc_id"),
                       docs[text_column].cast("string").alias("text"))
    return rows.mapInArrow(search, f"doc_id long, spans {SPANS}")


def secrets_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the known shapes and all spans."""
    docs = load_table(spark, tables_dir, "documents")
    found = find_secrets(docs, log_ratio(corpus_transitions(docs)))

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != RANDOM)), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
