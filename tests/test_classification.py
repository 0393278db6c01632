import os
import shutil

import pytest
from pyspark.sql import functions as F

from quarry.operators import classification as clf
from quarry.plans import fetal
from tests.conftest import assert_same_rows, duck_rows


def test_binary_label_matches_sql(spark, sf001):
    assert_same_rows(fetal.binary_label_query(spark, sf001), duck_rows(sf001, fetal.BINARY_LABEL_SQL))


def test_label_golden(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (None,)], "t double")
    assert [r.label for r in df.select(clf.binary_label(F.col("t")).alias("label")).collect()] == \
        [0.0, 1.0, 1.0, 1.0]


def scored_frame(spark):
    # TN = 5, FP = 1, FN = 2, TP = 2
    rows = [(0.0, 0.0)] * 5 + [(0.0, 1.0)] + [(1.0, 0.0)] * 2 + [(1.0, 1.0)] * 2
    return spark.createDataFrame(rows, "label double, prediction double")


def test_metrics_golden(spark):
    df = scored_frame(spark)
    cells = {(r.label, r.prediction): r["count"] for r in clf.confusion_matrix(df).collect()}
    assert cells == {(0.0, 0.0): 5, (0.0, 1.0): 1, (1.0, 0.0): 2, (1.0, 1.0): 2}
    acc = clf.accuracy(df).first()
    assert (acc.n, acc.accuracy) == (10, pytest.approx(0.7))
    prf = clf.precision_recall_f1(df).first()
    assert prf.precision == pytest.approx(0.666667, abs=1e-6)
    assert prf.recall == pytest.approx(0.5)
    assert prf.f1 == pytest.approx(0.571429, abs=1e-6)


def test_metrics_zero_denominators(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0)], "label double, prediction double")
    prf = clf.precision_recall_f1(df).first()
    assert (prf.precision, prf.recall, prf.f1) == (0.0, 0.0, 0.0)
    cells = clf.confusion_matrix(df).collect()
    assert len(cells) == 4 and sum(r["count"] for r in cells) == 2


def test_roc_auc_against_pair_count(spark):
    rows = [(0.1, 0.0), (0.4, 1.0), (0.4, 0.0), (0.8, 1.0), (0.3, 1.0), (0.2, 0.0), (0.8, 0.0)]
    pos = [s for s, l in rows if l == 1.0]
    neg = [s for s, l in rows if l == 0.0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    df = spark.createDataFrame(rows, "score double, label double")
    assert clf.roc_auc(df).first().auc == pytest.approx(brute)
    one_class = spark.createDataFrame([(0.1, 1.0)], "score double, label double")
    assert clf.roc_auc(one_class).first().auc is None


def test_split_is_complete_disjoint_and_near_80_20(spark, sf001):
    split = fetal.train_test_split_query(spark, sf001)
    rows = split.collect()
    n = len(rows)
    assert len({r.exam_id for r in rows}) == n
    test_share = sum(r.split == "test" for r in rows) / n
    assert abs(test_share - 0.2) <= 3 * (0.16 / n) ** 0.5
    again = {r.exam_id: r.split for r in fetal.train_test_split_query(spark, sf001).repartition(5).collect()}
    assert again == {r.exam_id: r.split for r in rows}


def test_repeated_exams_share_their_split_and_fold(spark, sf001):
    exams = fetal.load_exams(spark, sf001)
    features = fetal.features_of(exams)
    sides = fetal.labelled(exams).groupBy(*features).agg(
        F.countDistinct("split").alias("splits"), F.countDistinct("fold").alias("folds"),
        F.count(F.lit(1)).alias("copies"))
    assert sides.filter("copies > 1").count() > 0
    assert sides.filter("splits > 1 OR folds > 1").count() == 0


def test_grids_have_expected_sizes():
    from pyspark.ml.classification import LogisticRegression
    assert len(clf.param_grid(LogisticRegression(), clf.LOGISTIC_GRID)) == 48
    assert len(list(clf.FOREST_GRID["maxDepth"])) * len(clf.FOREST_GRID["numTrees"]) == 12


def test_assemble_fails_on_null_feature(spark):
    df = spark.createDataFrame([(1, 1.0, None)], "exam_id long, a double, b double")
    with pytest.raises(Exception):
        clf.assembler(["a", "b"]).transform(df).collect()


def test_tree_tuning_winner_and_predictions(spark, sf001):
    features, train, test = fetal._training(spark, sf001)
    tuned = clf.tune_family(train, features, "decision_tree")
    table = clf.candidates_table(spark, tuned).collect()
    assert len(table) == 4 and all(0 <= r.avg_auc <= 1 for r in table)
    best = tuned.best_params()["maxDepth"]
    assert max(table, key=lambda r: r.avg_auc).max_depth == best
    preds = fetal._predictions([tuned], test)
    assert preds.count() == test.count()
    assert set(r.prediction for r in preds.collect()) <= {0.0, 1.0}
    assert preds.join(train.select("exam_id"), "exam_id").count() == 0


def test_model_job_beats_the_majority_class_on_held_out_exams(spark, sf001, scratch):
    metrics = fetal.compare_models(spark, sf001, scratch).collect()
    assert sorted(r.model for r in metrics) == sorted(clf.FAMILIES)
    test = fetal.labelled(fetal.load_exams(spark, sf001)).filter("split = 'test'")
    positives = test.filter("label = 1.0").count()
    total = test.count()
    majority = max(positives, total - positives) / total
    for r in metrics:
        assert r.test_rows == total == r.tn + r.fp + r.fn + r.tp
        assert r.accuracy == pytest.approx((r.tp + r.tn) / total)
        assert r.accuracy > majority
    params = spark.read.parquet(f"{scratch}/best_params").collect()
    assert len(params) == 6


def test_converged_fits_stand_for_larger_iteration_limits(spark, sf001):
    from pyspark.ml import Pipeline
    from pyspark.ml.tuning import CrossValidator

    features, train, _ = fetal._training(spark, sf001)
    grid = {"maxIter": (3, 100, 1000), "regParam": (0.1,), "elasticNetParam": (0.0, 0.5)}
    tuned = clf.tune_family(train, features, "logistic_regression", grid)
    estimator, _ = clf.family_estimator("logistic_regression")
    plain = CrossValidator(estimator=Pipeline(stages=[clf.assembler(features), estimator]),
                           estimatorParamMaps=clf.param_grid(estimator, grid), evaluator=clf.roc_evaluator(),
                           numFolds=clf.NUM_FOLDS, foldCol="fold", parallelism=8).fit(train)
    assert tuned.avg_metrics == pytest.approx(plain.avgMetrics, abs=1e-6)
    assert tuned.avg_metrics[2:4] == tuned.avg_metrics[4:6]
    assert tuned.best_index() == max(range(6), key=lambda i: plain.avgMetrics[i])


def test_exams_are_scored_once_across_restarts(spark, scratch):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import DecisionTreeClassifier

    from quarry.streaming import exam_scores

    rows = [(i, float(i % 10), float(i % 3), 1.0 if i % 10 < 5 else 2.0) for i in range(60)]
    exams = spark.createDataFrame(rows, "exam_id long, a double, b double, fetal_health double")
    labelled = exams.withColumn("label", clf.binary_label(F.col("fetal_health")))
    model = Pipeline(stages=[clf.assembler(["a", "b"]), DecisionTreeClassifier(maxDepth=2)]).fit(labelled)
    folders = [f"{scratch}/{name}" for name in ("in", "model", "checkpoint", "out")]
    exam_scores.store_model(model, folders[1])
    late = spark.createDataFrame([(100, 9.0, None, None), (101, 9.0, 1.0, None)], exams.schema)
    for wave in (exams.where("exam_id < 30"), exams.where("exam_id >= 30"), late, None):
        if wave is not None:
            wave.repartition(2).write.mode("append").parquet(folders[0])
        exam_scores.start_exam_scores(spark, folders[0], exams.schema, *folders[1:], max_files_per_trigger=1).awaitTermination()
    # files that a stopped batch left behind are not among the results
    exams.selectExpr("exam_id", "0.5D as score", "0.0D as prediction").write.mode("append").parquet(f"{scratch}/stray")
    for name in os.listdir(f"{scratch}/stray"):
        if name.startswith("part-"):
            shutil.copy(f"{scratch}/stray/{name}", folders[3])
    got = sorted(tuple(r) for r in exam_scores.read_exam_scores(spark, folders[3]).collect())
    assert got == [(i, float(i % 10 >= 5), float(i % 10 >= 5)) for i in range(60)] + [(100, None, None), (101, 1.0, 1.0)]
