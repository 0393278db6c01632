"""Interleaving the sources of a corpus so that every stretch of it holds their target weights.

A source of weight w gets one slot for its block j between slots j/w and (j+1)/w (proportionate
fairness). Of the blocks released by a slot, the one with the earliest deadline takes it. So at any
slot a source is less than one block away from its share. Weights are rounded to parts of a period;
the slots of one period are worked out from the weights alone and repeat.
"""

from __future__ import annotations

import heapq
import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.plans.catalog import load_table

BLOCK_BYTES = 64 << 10
#: Slots of a period; more if there are many sources.
PERIOD = 1000
#: Power of a source's share of the corpus that gives its weight where no weights are stated.
TEMPERATURE = 0.7
#: Documents of one running sum.
RUN_ROWS = 1000


def period_quotas(weights: dict[str, float]) -> dict[str, int]:
    """Whole slots of each source in a period, one at least, by largest remainders."""
    total = sum(weights.values())
    period = max(PERIOD, 10 * len(weights))
    exact = {name: period * weight / total for name, weight in weights.items()}
    quotas = {name: max(1, math.floor(share)) for name, share in exact.items()}
    by_rest = sorted(exact, key=lambda name: (quotas[name] - exact[name], name))
    for name in by_rest[:max(0, period - sum(quotas.values()))]:
        quotas[name] += 1
    return quotas


def fair_slots(quotas: dict[str, int]) -> list[tuple[str, int, int]]:
    """(source, block, slot) of one period, earliest deadline first."""
    period = sum(quotas.values())
    waiting = [(0, name, 0) for name in sorted(quotas)]
    heapq.heapify(waiting)
    released, slots = [], []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, name, block = heapq.heappop(waiting)
            heapq.heappush(released, (-(-(block + 1) * period // quotas[name]), name, block))
        _, name, block = heapq.heappop(released)
        slots.append((name, block, slot))
        if block + 1 < quotas[name]:
            heapq.heappush(waiting, ((block + 1) * period // quotas[name], name, block + 1))
    return slots


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, id_column: str = "doc_id",
                text_column: str = "text", source_column: str = "source",
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """All documents with the ``slot`` and ``block`` they take in the mixture.

    A source's documents, in a hashed order, are cut into blocks of ``block_bytes`` of text. The
    weights hold until the first source runs out; the others then go on in their order, so nothing
    is dropped or repeated. Sources without a positive weight share the least given one; a null
    source is one of its own; null and empty texts take no room. Existing columns ``slot`` and
    ``block`` are replaced. Without ``weights`` a source's is its share of the text to the power 0.7.
    """
    spark = docs.sparkSession
    name = F.coalesce(F.concat(F.lit("="), docs[source_column].cast("string")), F.lit(""))
    # columns go by their place, so no name can clash and those that nobody reads are not shuffled
    place = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    size = F.coalesce(F.octet_length(docs[text_column].cast("string")), F.lit(0)).cast("long")
    rows = docs.select(*[docs[c].alias(place[c]) for c in docs.columns], name.alias("name"),
                       docs[id_column].alias("id"), size.alias("size"))
    sizes = {r["name"]: (r["size"], r["n"]) for r in
             rows.groupBy("name").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    if weights is None:
        shares = {s: max(size, 1) ** TEMPERATURE for s, (size, _) in sizes.items()}
    else:
        given = {"" if s is None else f"={s}": w for s, w in weights.items() if w > 0}
        shares = {s: given.get(s, min(given.values(), default=1.0)) for s in sizes}
    quotas = period_quotas(shares) if shares else {}
    plan = [{"name": s, "turn": block, "at": slot, "quota": quotas[s]} for s, block, slot in fair_slots(quotas)]
    slots = spark.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(plan)), "array<struct<name:string,turn:long,at:long,quota:long>>")))
    quota = slots.select("name", "quota").distinct()

    # running sums in two steps, so that no source is summed in one task
    runs = max(1, sum(n for _, n in sizes.values()) // RUN_ROWS)
    rows = rows.withColumn("order", F.xxhash64("id")).withColumn("run", F.pmod("order", F.lit(runs)))
    before = rows.groupBy("name", "run").agg(F.sum("size").alias("size")).select("name", "run", (F.sum("size").over(
        Window.partitionBy("name").orderBy("run")) - F.col("size")).alias("before"))
    inside = F.sum("size").over(Window.partitionBy("name", "run").orderBy("order", "id").rowsBetween(
        Window.unboundedPreceding, 0)) - F.col("size")
    placed = rows.withColumn("inside", inside).join(before, ["name", "run"]).join(quota, "name").withColumn(
        "number", F.floor((F.col("before") + F.col("inside")) / block_bytes)).withColumn(
        "turn", F.col("number") % F.col("quota"))
    period = sum(quotas.values())
    return placed.join(slots.drop("quota"), ["name", "turn"]).select(
        *[F.col(place[c]).alias(c) for c in docs.columns if c not in ("slot", "block")],
        (F.floor(F.col("number") / F.col("quota")) * period + F.col("at")).alias("slot"),
        F.col("number").alias("block"))


def source_mixture_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in the mixture of all sources, in order."""
    mixed = mix_sources(load_table(spark, tables_dir, "documents"))
    return mixed.select("slot", "source", "block", "doc_id").orderBy("slot", "doc_id")
