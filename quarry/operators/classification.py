"""Binary classification of labelled rows: labelling, feature vectors, a reproducible split,
cross-validated tuning of three model families and the evaluation metrics.

Splits and folds come from a seeded hash of the row key, so they do not depend on how the
input happens to be partitioned. Metrics are single aggregates over the scored rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import col_of

#: Parameter grids of the three model families.
LOGISTIC_GRID = {"maxIter": (10, 100, 1000, 10000), "regParam": (0.1, 0.5, 1.0, 2.0),
                 "elasticNetParam": (0.0, 0.5, 1.0)}
TREE_GRID = {"maxDepth": (3, 5, 9, 12)}
FOREST_GRID = {"maxDepth": (3, 5, 9, 12), "numTrees": (5, 11, 25)}
FAMILIES = ("logistic_regression", "decision_tree", "random_forest")
#: Output names of the tuned parameters.
PARAM_NAMES = {"maxIter": "max_iter", "regParam": "reg_param", "elasticNetParam": "elastic_net_param",
               "maxDepth": "max_depth", "numTrees": "num_trees"}
NUM_FOLDS = 3
TRAIN_SHARE = 0.8
SPLIT_SEED = 42


def binary_label(value: Column, normal: float = 1.0) -> Column:
    """0.0 for the normal class, 1.0 for anything else, including NULL."""
    return F.when(value == F.lit(normal), F.lit(0.0)).otherwise(F.lit(1.0))


def feature_columns(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    """All columns but ``exclude``, in table order."""
    return [c for c in df.columns if c not in set(exclude)]


def assembler(features: Sequence[str], output: str = "features"):
    """Packs the feature columns into one vector, unscaled; a NULL feature fails the job."""
    from pyspark.ml.feature import VectorAssembler
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="error")


def hash_fraction(key: Column, seed: int) -> Column:
    """A number in [0, 1) fixed by the key and the seed."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)).cast("double") / float(1 << 52)


def split_column(key: Column, train_share: float = TRAIN_SHARE, seed: int = SPLIT_SEED) -> Column:
    """'train' for about ``train_share`` of the keys, else 'test'; unstratified, reproducible."""
    return F.when(hash_fraction(key, seed) < train_share, F.lit("train")).otherwise(F.lit("test"))


def fold_column(key: Column, folds: int = NUM_FOLDS, seed: int = SPLIT_SEED + 1) -> Column:
    """Cross-validation fold 0..folds-1 from a seeded hash of the key."""
    return F.floor(hash_fraction(key, seed) * folds).cast("int")


def param_grid(estimator, grid: dict) -> list:
    """Cartesian product of the grid values as ``ParamMap`` objects, in grid order."""
    names = list(grid)
    return [{estimator.getParam(n): v for n, v in zip(names, values)}
            for values in product(*(grid[n] for n in names))]


def family_estimator(family: str, seed: int = SPLIT_SEED):
    from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression,
                                           RandomForestClassifier)
    if family == "logistic_regression":
        return LogisticRegression(featuresCol="features", labelCol="label"), LOGISTIC_GRID
    if family == "decision_tree":
        return (DecisionTreeClassifier(featuresCol="features", labelCol="label", impurity="gini",
                                       seed=seed), TREE_GRID)
    if family == "random_forest":
        return (RandomForestClassifier(featuresCol="features", labelCol="label", impurity="gini",
                                       seed=seed), FOREST_GRID)
    raise ValueError(f"unknown model family {family!r}")


def roc_evaluator(score_col: str = "rawPrediction"):
    """Exact area under the ROC curve (no down-sampling of thresholds; ties count one half)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    return BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol="label",
                                         metricName="areaUnderROC", numBins=0)


class TunedFamily:
    """Result of tuning one family: candidate grid with mean fold AUC and the refit winner."""

    def __init__(self, family, grid, candidates, avg_metrics, model):
        self.family = family
        self.grid = grid
        self.candidates = candidates
        self.avg_metrics = avg_metrics
        self.model = model

    def best_index(self) -> int:
        return max(range(len(self.avg_metrics)), key=lambda i: self.avg_metrics[i])

    def best_params(self) -> dict:
        return dict(zip(self.grid, self.candidates[self.best_index()]))


def tune_family(train: DataFrame, features: Sequence[str], family: str, grid: dict | None = None,
                folds: int = NUM_FOLDS, parallelism: int = 8, seed: int = SPLIT_SEED) -> TunedFamily:
    """k-fold cross-validation of ``[assembler, classifier]`` over the grid, choosing the
    highest mean ROC area on held-out folds, then a refit on all of ``train``.

    ``train`` needs ``label`` and a ``fold`` column (see :func:`fold_column`). Candidates that
    differ only in ``maxIter`` are fitted from the smallest limit up. Once every fold has converged
    below a limit, larger limits would give the same models, so they take over its score.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.tuning import CrossValidator

    estimator, default_grid = family_estimator(family, seed)
    grid = grid or default_grid
    maps = param_grid(estimator, grid)
    combos = list(product(*(grid[n] for n in grid)))
    pipeline = Pipeline(stages=[assembler(features), estimator])

    def validate(chosen: list[int]):
        return CrossValidator(estimator=pipeline, estimatorParamMaps=[maps[i] for i in chosen],
                              evaluator=roc_evaluator(), numFolds=folds, foldCol="fold", seed=seed,
                              parallelism=parallelism, collectSubModels="maxIter" in grid).fit(train)

    if "maxIter" not in grid:
        model = validate(list(range(len(maps))))
        return TunedFamily(family, list(grid), combos, list(model.avgMetrics), model.bestModel)

    at = list(grid).index("maxIter")
    others = [combo[:at] + combo[at + 1:] for combo in combos]
    scores, converged = [0.0] * len(combos), {}
    for limit in sorted(set(grid["maxIter"])):
        same_limit = [i for i, combo in enumerate(combos) if combo[at] == limit]
        to_fit = [i for i in same_limit if others[i] not in converged]
        model = validate(to_fit) if to_fit else None
        for place, i in enumerate(to_fit):
            scores[i] = model.avgMetrics[place]
            if all(fold[place].stages[-1].summary.totalIterations < limit for fold in model.subModels):
                converged[others[i]] = scores[i]
        for i in set(same_limit) - set(to_fit):
            scores[i] = converged[others[i]]
    tuned = TunedFamily(family, list(grid), combos, scores, None)
    tuned.model = pipeline.fit(train, maps[tuned.best_index()])
    return tuned


def candidates_table(spark, tuned: TunedFamily) -> DataFrame:
    """One row per candidate: its parameter values and ``avg_auc``."""
    fields = []
    for name in tuned.grid:
        kind = T.IntegerType() if name in ("maxIter", "maxDepth", "numTrees") else T.DoubleType()
        fields.append(T.StructField(PARAM_NAMES[name], kind, False))
    fields.append(T.StructField("avg_auc", T.DoubleType(), False))
    rows = []
    for combo, auc in zip(tuned.candidates, tuned.avg_metrics):
        rows.append(tuple(int(v) if isinstance(f.dataType, T.IntegerType) else float(v)
                          for v, f in zip(combo, fields)) + (float(auc),))
    return spark.createDataFrame(rows, T.StructType(fields))


def best_params_table(spark, tuned: Sequence[TunedFamily]) -> DataFrame:
    """One row per (model, param) of each family's winner, values as doubles."""
    rows = [(t.family, PARAM_NAMES[name], float(value))
            for t in tuned for name, value in t.best_params().items()]
    return spark.createDataFrame(rows, "model string, param string, value double")


def confusion_counts(scored: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """One row: ``n, tn, fp, fn, tp`` for positive label 1, in one aggregate."""
    lab, pred = col_of(label), col_of(prediction)
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((lab == 0.0) & (pred == 0.0)).alias("tn"),
        F.count_if((lab == 0.0) & (pred == 1.0)).alias("fp"),
        F.count_if((lab == 1.0) & (pred == 0.0)).alias("fn"),
        F.count_if((lab == 1.0) & (pred == 1.0)).alias("tp"),
    )


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def with_rates(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 (each 0 where its denominator is 0)."""
    tp, tn, fp, fn, n = (F.col(c) for c in ("tp", "tn", "fp", "fn", "n"))
    precision = _safe_ratio(tp, tp + fp)
    recall = _safe_ratio(tp, tp + fn)
    return counts.select(
        "*", _safe_ratio(tp + tn, n).alias("accuracy"), precision.alias("precision"),
        recall.alias("recall"),
        _safe_ratio(F.lit(2.0) * precision * recall, precision + recall).alias("f1"))


def confusion_matrix(scored: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Four rows ``label, prediction, count``, zero-filled, from one aggregate."""
    counts = confusion_counts(scored, label, prediction)
    cells = F.array(*[F.struct(F.lit(lv).alias("label"), F.lit(pv).alias("prediction"),
                               F.col(name).alias("count"))
                      for lv, pv, name in ((0.0, 0.0, "tn"), (0.0, 1.0, "fp"),
                                           (1.0, 0.0, "fn"), (1.0, 1.0, "tp"))])
    return counts.select(F.inline(cells))


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``n`` and the share of rows whose prediction equals the label."""
    return with_rates(confusion_counts(scored, label, prediction)).select("n", "accuracy")


def precision_recall_f1(scored: DataFrame, label: str = "label",
                        prediction: str = "prediction") -> DataFrame:
    """One row: precision, recall and F1 of the positive label 1 (not class-weighted)."""
    return with_rates(confusion_counts(scored, label, prediction)).select(
        "precision", "recall", "f1")


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row ``auc``: probability that a random positive outscores a random negative, ties
    counting one half; NULL when either class is empty."""
    spark = scored.sparkSession
    rows = scored.select(col_of(score).cast("double").alias("score"),
                         col_of(label).cast("double").alias("label")).persist(
        StorageLevel.MEMORY_AND_DISK)
    counts = rows.agg(F.count_if(F.col("label") == 1.0).alias("pos"),
                      F.count_if(F.col("label") == 0.0).alias("neg")).first()
    auc = None
    if counts["pos"] and counts["neg"]:
        auc = float(roc_evaluator("score").evaluate(rows))
    rows.unpersist()
    return spark.createDataFrame([(auc,)], "auc double")
