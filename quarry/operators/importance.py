"""How much fitted classifiers rely on each measurement.

A measurement's values are dealt out anew among the rows, and the loss in ROC area is what the classifier
owed to it. All classifiers and measurements are scored in one pass, and no step sorts everything in one task.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence

from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Stretches of scores that are ranked apart from each other.
STRETCHES = 1000


def numbered(rows: DataFrame, seed: int, out_dir: str) -> tuple[DataFrame, int]:
    """Rows with a ``position`` from 0 in random order, and their number. Stored under ``out_dir``, since
    positions follow from how the rows were dealt to tasks."""
    order = F.xxhash64(F.lit(seed), *[F.col(c) for c in rows.columns])
    rows.withColumn("_order", order).repartition("_order").sortWithinPartitions("_order").select(
        *rows.columns, F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_row")).write.parquet(out_dir)
    stored = rows.sparkSession.read.parquet(out_dir)
    # one row for each task that wrote
    parts = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    return stored.join(starts, "_part").withColumn("position", F.col("_start") + F.col("_row")).drop(
        "_part", "_row", "_start"), stored.count()


def roc_areas(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``auc`` for each value of ``keys``, from counts of positive and negative rows by score
    (``score, pos, neg``). Ties count one half; NULL where one class is missing."""
    keys = list(keys)
    bounds = counts.groupBy(*keys).agg(F.min("score").alias("low"), F.max("score").alias("high"))
    share = F.coalesce(F.try_divide(F.col("score") - F.col("low"), F.col("high") - F.col("low")), F.lit(0.0))
    placed = counts.join(bounds, keys).withColumn("stretch", F.floor(share * STRETCHES))

    def lower(*partition: str, order: str):
        earlier = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("neg").over(earlier), F.lit(0))

    # twice the pairs in which the positive row scores higher; exact beyond 64 bits
    pos = F.col("pos").cast("decimal(19,0)")
    stretches = placed.withColumn("won", pos * (2 * lower(*keys, "stretch", order="score") + F.col("neg")).cast("decimal(19,0)"))
    stretches = stretches.groupBy(*keys, "stretch").agg(*[F.sum(c).alias(c) for c in ("won", "pos", "neg")])
    totals = stretches.withColumn("won", F.col("won") + pos * (2 * lower(*keys, order="stretch")).cast("decimal(19,0)"))
    return totals.groupBy(*keys).agg(F.try_divide(
        F.sum("won").cast("double"), 2 * F.sum("pos").cast("double") * F.sum("neg")).alias("auc"))


def shuffled_losses(models: Mapping[str, Transformer], rows: DataFrame, features: Sequence[str], out_dir: str,
                    seed: int = 42) -> DataFrame:
    """``model, measurement, auc, shuffled_auc, loss`` for every model and feature column.

    ``rows`` holds the features and a ``label`` of 0 or 1. In a random order of the rows, each row takes the value of
    the row a random number of places further on, another number for each feature. So each value is used
    once. The areas are NULL if the rows have one class only.
    """
    spark, features = rows.sparkSession, list(features)
    table, size = numbered(rows.select("label", F.array(*features).alias("own")), seed, f"{out_dir}/rows")
    draw = random.Random(seed)
    steps = F.array(*[F.lit(draw.randrange(1, size) if size > 1 else 0).cast("long") for _ in features])
    dealt = table.select("position", F.posexplode("own").alias("feature", "value")).select(
        F.pmod(F.col("position") - F.get(steps, F.col("feature")), F.lit(max(size, 1))).alias("position"), "feature", "value")
    dealt = dealt.groupBy("position").agg(F.array_sort(F.collect_list(F.struct("feature", "value")))["value"].alias("other"))
    # variant -1 is the row as it is; variant i has another row's value in feature i
    variants = table.join(dealt, "position").select(
        "label", "own", "other", F.explode(F.sequence(F.lit(-1), F.lit(len(features) - 1))).alias("variant"))
    variants = variants.select("label", "variant", *[
        F.when(F.col("variant") == i, F.col("other")[i]).otherwise(F.col("own")[i]).alias(name) for i, name in enumerate(features)])
    scored = None
    for name, model in models.items():
        part = model.transform(variants).select(
            F.lit(name).alias("model"), "variant", "label", vector_to_array("rawPrediction")[1].alias("score"))
        scored = part if scored is None else scored.unionByName(part)
    scored.groupBy("model", "variant", "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")).write.parquet(f"{out_dir}/scores")
    areas = roc_areas(spark.read.parquet(f"{out_dir}/scores"), ("model", "variant"))
    whole = areas.where("variant = -1").select("model", "auc")
    shuffled = areas.select("model", "variant", F.col("auc").alias("shuffled_auc"))
    names = spark.createDataFrame([(m, i, f) for m in models for i, f in enumerate(features)],
                                  "model string, variant int, measurement string")
    return names.join(whole, "model", "left").join(shuffled, ["model", "variant"], "left").select(
        "model", "measurement", "auc", "shuffled_auc", (F.col("auc") - F.col("shuffled_auc")).alias("loss"))
