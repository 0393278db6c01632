"""Queries and the model-comparison job over fetal heart-rate exams (``ctg_exams``)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import classification as clf
from quarry.operators import importance
from quarry.plans.catalog import load_table
from quarry.session import scratch_path
from quarry.streaming import exam_scores

EXAM_TABLE = "ctg_exams"
KEY = "exam_id"
TARGET = "fetal_health"

#: Binary label of every exam.
BINARY_LABEL_SQL = """
SELECT exam_id, fetal_health, CASE WHEN fetal_health = 1 THEN 0.0 ELSE 1.0 END AS label
FROM ctg_exams
"""


def load_exams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, EXAM_TABLE)


def exam_content(exams: DataFrame):
    """A hash of an exam's measurements: an exam repeated under a new id gets the same value,
    so both copies land in the same split and fold, and no test exam is also trained on."""
    return F.xxhash64(*[F.col(c) for c in features_of(exams)])


def labelled(exams: DataFrame) -> DataFrame:
    """Exams with ``label``, ``split`` and a cross-validation ``fold``."""
    content = exam_content(exams)
    return exams.select(
        "*", clf.binary_label(F.col(TARGET)).alias("label"),
        clf.split_column(content).alias("split"),
        clf.fold_column(content).alias("fold"))


def features_of(exams: DataFrame) -> list[str]:
    return clf.feature_columns(exams, exclude=(KEY, TARGET))


def binary_label_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal (0.0) versus suspect or pathological (1.0) for every exam."""
    exams = load_exams(spark, tables_dir)
    return exams.select(KEY, TARGET, clf.binary_label(F.col(TARGET)).alias("label"))


def assemble_features_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 21 measurements of every exam as one unscaled vector beside its label."""
    exams = load_exams(spark, tables_dir)
    vectors = clf.assembler(features_of(exams)).transform(
        exams.withColumn("label", clf.binary_label(F.col(TARGET))))
    return vectors.select(KEY, vector_to_array("features").alias("features"), "label")


def train_test_split_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About 80/20 train/test membership of every exam, seed 42; copies of an exam share
    their side."""
    exams = load_exams(spark, tables_dir)
    return exams.select(KEY, clf.split_column(exam_content(exams)).alias("split"))


def _training(spark: SparkSession, tables_dir: str):
    exams = load_exams(spark, tables_dir)
    rows = labelled(exams).persist(StorageLevel.MEMORY_AND_DISK)
    # Materialised once here, before the concurrent fits of the tuning start reading it.
    rows.count()
    train = rows.filter(F.col("split") == "train")
    test = rows.filter(F.col("split") == "test")
    return features_of(exams), train, test


def tune(spark: SparkSession, tables_dir: str, families=clf.FAMILIES):
    """Tune every family on the training split; returns (tuned families, test split)."""
    features, train, test = _training(spark, tables_dir)
    tuned = [clf.tune_family(train, features, family) for family in families]
    return tuned, test


def train_scorer(spark: SparkSession, tables_dir: str, model_dir: str, family: str = "decision_tree") -> None:
    """Tune one family on the training split and store its refit winner for scoring."""
    features, train, _ = _training(spark, tables_dir)
    exam_scores.store_model(clf.tune_family(train, features, family).model, model_dir)


def logistic_regression_cv_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean 3-fold ROC area of all 48 logistic-regression candidates."""
    (tuned,), _ = tune(spark, tables_dir, ("logistic_regression",))
    return clf.candidates_table(spark, tuned)


def decision_tree_cv_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean 3-fold ROC area of the four Gini decision-tree depths."""
    (tuned,), _ = tune(spark, tables_dir, ("decision_tree",))
    return clf.candidates_table(spark, tuned)


def random_forest_cv_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean 3-fold ROC area of the twelve Gini random-forest candidates."""
    (tuned,), _ = tune(spark, tables_dir, ("random_forest",))
    return clf.candidates_table(spark, tuned)


def best_params_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning parameters of every family."""
    tuned, _ = tune(spark, tables_dir)
    return clf.best_params_table(spark, tuned)


def _predictions(tuned, test: DataFrame) -> DataFrame:
    frames = [t.model.transform(test).select(KEY, F.lit(t.family).alias("model"), "label",
                                             F.col("prediction").cast("double").alias("prediction"))
              for t in tuned]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def predict_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of each family's refit winner on the held-out exams."""
    tuned, test = tune(spark, tables_dir)
    return _predictions(tuned, test)


def compare_models(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tune all three families, score the test split and return one metrics row per family.

    Prints the schema, a 5-row preview and the winning parameters; writes the metrics (and the
    winning parameters) under ``out_dir`` when given.
    """
    exams = load_exams(spark, tables_dir)
    exams.printSchema()
    exams.show(5)
    tuned, test = tune(spark, tables_dir)
    params = clf.best_params_table(spark, tuned)
    params.show(truncate=False)
    scored = _predictions(tuned, test)
    per_model = scored.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col("label") == 0.0) & (F.col("prediction") == 0.0)).alias("tn"),
        F.count_if((F.col("label") == 0.0) & (F.col("prediction") == 1.0)).alias("fp"),
        F.count_if((F.col("label") == 1.0) & (F.col("prediction") == 0.0)).alias("fn"),
        F.count_if((F.col("label") == 1.0) & (F.col("prediction") == 1.0)).alias("tp"))
    metrics = clf.with_rates(per_model).select(
        "model", F.col("n").alias("test_rows"), "tn", "fp", "fn", "tp",
        "accuracy", "precision", "recall", "f1")
    if out_dir is None:
        return metrics
    params.write.mode("overwrite").parquet(f"{out_dir}/best_params")
    metrics.write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return spark.read.parquet(f"{out_dir}/metrics")


def fetal_model_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the three tuned families on the held-out split, writing the metrics."""
    return compare_models(spark, tables_dir, scratch_path(spark, "fetal_models"))


def measurement_importance_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area that each tuned classifier loses on the held-out exams when one measurement is shuffled."""
    tuned, test = tune(spark, tables_dir)
    models = {t.family: t.model for t in tuned}
    return importance.shuffled_losses(models, test, features_of(load_exams(spark, tables_dir)), scratch_path(spark, "importance"))
