"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

The classifier is linear over the words of a document and their first letters. It minimises the
non-negative positive-unlabelled risk: the loss of unlabelled text as clean is corrected by the
share of toxic documents (the class prior) and never taken below zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.hashing import LOWER, PUNCTUATION, mix, slices, split_words, utf8_bytes
from quarry.plans.catalog import load_table
from quarry.session import scratch_path, ship_code_by_value

#: Feature slots, and the lengths in bytes of the word beginnings used beside whole words.
SLOTS = 1 << 22
STEMS = (5, 6, 7)
#: Training documents taken at most. Scores cover all documents.
MAX_TOXIC, MAX_UNLABELLED = 3000, 6000
THRESHOLD = 0.3
#: Log-likelihood ratio from which a feature counts as tied to toxic text. Among 100,000 unrelated
#: features about one gets so far by chance.
EVIDENCE = 12


def text_features(column) -> tuple[np.ndarray, np.ndarray]:
    """Row and slot of every distinct feature of each text."""
    data, ends = utf8_bytes(column)
    data = LOWER[data]
    words = split_words(data, ends, PUNCTUATION)
    row = words.row_of()
    rows, keys = [row], [words.hash]
    for size in STEMS:
        at = words.end - words.start >= size
        key = np.full(int(at.sum()), size, np.uint64)
        for shift in range(size):
            key = (key << np.uint64(8)) | data[words.start[at] + shift]
        rows.append(row[at])
        keys.append(mix(key))
    slots = (np.concatenate(keys) % np.uint64(SLOTS)).astype(np.int64)
    pairs = np.unique(np.concatenate(rows) * SLOTS + slots)
    return pairs // SLOTS, pairs % SLOTS


def _parts(texts: pa.Array) -> list[pa.Array]:
    """The rows in parts of about a megabyte of text, as features take far more room than text."""
    return [texts.slice(first, last - first) for first, last in slices(utf8_bytes(texts)[1], 1 << 20)]


@dataclass
class ToxicityModel:
    """Weights of the chosen slots (ascending) and the weight that every text gets."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, row: np.ndarray, slot: np.ndarray, rows: int) -> np.ndarray:
        """Scores from 0 to 1 of ``rows`` texts with these features."""
        total = np.full(rows, self.bias)
        if len(self.slots):
            at = np.searchsorted(self.slots, slot).clip(max=len(self.slots) - 1)
            met = self.slots[at] == slot
            total += np.bincount(row[met], self.weights[at[met]], rows)
        return 1 / (1 + np.exp(-total.clip(-30, 30)))


def _evidence(toxic: np.ndarray, rest: np.ndarray, share: float) -> np.ndarray:
    """Log-likelihood ratio of two separate frequencies against a common one.

    ``toxic`` and ``rest`` count the documents of each kind that hold a feature; ``share`` is the
    share of toxic ones among all.
    """
    total = np.maximum(toxic + rest, 1)
    return (toxic * np.log(np.maximum(toxic, 1) / (total * share))
            + rest * np.log(np.maximum(rest, 1) / (total * (1 - share))))


def least_toxic(toxic: int) -> float:
    """Toxic documents, of ``toxic`` in all, that a feature must occur in."""
    return max(4, 0.01 * toxic)


def is_telling(in_toxic: np.ndarray, in_rest: np.ndarray, toxic: int, unlabelled: int) -> np.ndarray:
    """Which features take part, by the number of documents of each kind that hold them.

    Only those at least three times as frequent in toxic documents do, and only if chance does not
    explain it; an unrelated word is about as frequent in both.
    """
    lift = (in_toxic / toxic) / ((in_rest + 0.5) / unlabelled)
    return ((in_toxic >= least_toxic(toxic)) & (lift >= 3)
            & (_evidence(in_toxic, in_rest, toxic / (toxic + unlabelled)) >= EVIDENCE))


def fit_risk(toxic: list[np.ndarray], unlabelled: list[np.ndarray], chosen: np.ndarray, prior: float,
             rounds: int = 400, rate: float = 0.1, decay: float = 1e-3) -> ToxicityModel:
    """Fit the classifier on toxic and unlabelled documents, each given by its slots among ``chosen``.

    ``chosen`` is ascending. Without toxic documents every score is the prior.
    """
    prior = min(max(prior, 1e-3), 0.99)
    bias = float(np.log(prior / (1 - prior)))
    if not toxic or not unlabelled:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), bias)
    texts = [*toxic, *unlabelled]
    is_toxic = np.arange(len(texts)) < len(toxic)
    row = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
    at = np.searchsorted(chosen, np.concatenate(texts))

    weights = np.zeros(len(chosen) + 1)
    weights[-1] = bias
    speed, size = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        score = weights[-1] + np.bincount(row, weights[at], len(is_toxic))
        chance = 1 / (1 + np.exp(-score))
        loss = np.logaddexp(0, score)  # of calling a document clean that is scored toxic
        clean_risk = loss[~is_toxic].mean() - prior * loss[is_toxic].mean()
        slope = np.where(is_toxic, -prior * chance / len(toxic), chance / len(unlabelled))
        if clean_risk < 0:  # the correction has overshot: step back from it alone
            slope = -slope
        else:
            slope[is_toxic] -= prior * (1 - chance[is_toxic]) / len(toxic)
        gradient = np.append(np.bincount(at, slope[row], len(chosen)), slope.sum()) + decay * weights * prior
        speed = 0.9 * speed + 0.1 * gradient
        size = 0.999 * size + 0.001 * gradient ** 2
        weights -= rate * (speed / (1 - 0.9 ** step)) / (np.sqrt(size / (1 - 0.999 ** step)) + 1e-8)
    return ToxicityModel(chosen, weights[:-1], float(weights[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic", max_toxic: int = MAX_TOXIC,
                 max_unlabelled: int = MAX_UNLABELLED) -> ToxicityModel:
    """Train on documents labelled 1 and on a sample of all given documents.

    At most ``max_toxic`` and ``max_unlabelled`` documents are taken, in the order of a hash of
    their id, equal texts once. Null labels are ignored. The class prior is the mean label.
    Features are counted by the executors; the driver receives only those that take part.
    """
    spark = docs.sparkSession
    ship_code_by_value()
    labels = labels.select(labels[id_column].cast("long").alias("doc_id"),
                           labels[label_column].cast("int").alias("toxic")).where("toxic is not null")
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    rows = docs.select(docs[id_column].cast("long").alias("doc_id"),
                       docs[text_column].cast("string").alias("text")).where("text is not null")

    def features(batches):
        for batch in batches:
            for part in _parts(batch["text"]):
                row, slot = text_features(part)
                cuts = np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32)
                yield pa.record_batch({"slots": pa.ListArray.from_arrays(cuts, pa.array(slot.astype(np.int32)))})

    def sample(some: DataFrame, most: int) -> DataFrame:
        ids = some.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        texts = rows.join(ids, "doc_id", "left_semi").select("text").distinct()
        return texts.mapInArrow(features, "slots array<int>")

    path = scratch_path(spark, "features")
    sample(labels.where("toxic = 1"), max_toxic).withColumn("toxic", F.lit(True)).union(
        sample(rows, max_unlabelled).withColumn("toxic", F.lit(False))).write.parquet(path)
    texts = spark.read.parquet(path)
    toxic, unlabelled = texts.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not toxic or not unlabelled:
        return fit_risk([], [], np.zeros(0, np.int32), prior)
    counts = texts.select("toxic", F.explode("slots").alias("slot")).groupBy("slot").agg(
        F.count_if("toxic").alias("in_toxic"), F.count_if(~F.col("toxic")).alias("in_rest")).where(
        F.col("in_toxic") >= least_toxic(toxic)).toArrow()
    telling = is_telling(counts["in_toxic"].to_numpy(), counts["in_rest"].to_numpy(), toxic, unlabelled)
    chosen = np.sort(counts["slot"].to_numpy()[telling])

    def only_chosen(batches):
        for batch in batches:
            slots = batch["slots"].flatten().to_numpy()
            ends = np.append(0, np.cumsum(batch["slots"].value_lengths().to_numpy()))
            met = np.isin(slots, chosen)
            cuts, kept = np.append(0, np.cumsum(met))[ends], slots[met]
            found = [kept[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.record_batch({"toxic": batch["toxic"], "slots": pa.array(found, pa.binary())})

    found = texts.mapInArrow(only_chosen, "toxic boolean, slots binary").toArrow().to_pylist()
    kinds = [[np.frombuffer(x, np.int32) for x in sorted(r["slots"] for r in found if r["toxic"] == kind)]
             for kind in (True, False)]
    return fit_risk(*kinds, chosen, prior)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of a text column; null and empty texts score as clean."""
    ship_code_by_value()

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [model.score(*text_features(part), len(part)) for part in _parts(texts)]
        return pa.array(np.concatenate(scores) if scores else np.zeros(0))

    return score(text.cast("string"))


def is_held_out(doc_id="doc_id"):
    """A quarter of all documents, by a checksum of the id, never lends its labels to training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def toxicity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, and whether its label was held out."""
    docs = load_table(spark, tables_dir, "documents")
    labels = load_table(spark, tables_dir, "labels").where(~is_held_out())
    model = fit_toxicity(docs.where(~is_held_out()), labels)
    scored = docs.select("doc_id", toxicity_score(docs["text"], model).alias("score"))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
