import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression

from quarry.operators import classification as clf
from quarry.operators import importance


def test_roc_areas_count_pairs(spark):
    random = np.random.default_rng(6)
    rows = [(k, float(s), int(p), int(n)) for k in "ab" for s, p, n in zip(
        random.permutation(3000)[:400] ** 2, random.integers(0, 4, 400), random.integers(0, 4, 400))]
    rows += [("one class", 1.0, 3, 0), ("tied", 2.0, 3, 4)]
    got = dict(importance.roc_areas(spark.createDataFrame(rows, "k string, score double, pos long, neg long"), ["k"]).collect())
    for k in "ab":
        part = [r[1:] for r in rows if r[0] == k]
        won = sum(p * n * ((s > t) + (s == t) / 2) for s, p, _ in part for t, _, n in part)
        assert got[k] == pytest.approx(won / sum(p for _, p, _ in part) / sum(n for _, _, n in part), abs=1e-12)
    assert got["one class"] is None and got["tied"] == 0.5


def test_numbers_are_a_random_order(spark, scratch):
    rows, size = importance.numbered(spark.range(500).repartition(7), 1, f"{scratch}/rows")
    got = {r.id: r.position for r in rows.collect()}
    assert size == 500 and sorted(got.values()) == list(range(500))
    assert abs(np.corrcoef(list(got), list(got.values()))[0, 1]) < 0.2


def test_losses_find_what_models_use(spark, scratch):
    random = np.random.default_rng(7)
    features = ["used", "noise", "constant"]
    rows = [(float(x), float(random.normal()), 1.0, float(x + random.normal() / 4 > 0)) for x in random.normal(size=600)]
    table = spark.createDataFrame(rows, [*features, "label"])
    models = {name: Pipeline(stages=[clf.assembler(features), model]).fit(table) for name, model in {
        "linear": LogisticRegression(), "tree": DecisionTreeClassifier(maxDepth=1)}.items()}
    got = importance.shuffled_losses(models, table, features, f"{scratch}/a").toPandas().set_index(["model", "measurement"])
    assert len(got) == 6
    for name, model in models.items():
        scored = model.transform(table).select("label", importance.vector_to_array("rawPrediction")[1].alias("score"))
        assert np.allclose(got.loc[name].auc, clf.roc_auc(scored).first().auc)
        assert 0.3 < got.loc[name, "used"].loss < 0.6
        assert got.loc[name, "constant"].loss == 0
    assert got.loc["tree", "noise"].loss == 0
    again = importance.shuffled_losses(models, table.repartition(5), features, f"{scratch}/b").toPandas()
    assert again.set_index(["model", "measurement"]).sort_index().equals(got.sort_index())
    for i, few in enumerate((table.where("label = 1"), table.limit(0), table.limit(1))):
        none = importance.shuffled_losses(models, few, features, f"{scratch}/few{i}").toPandas()
        assert len(none) == 6 and none[["auc", "shuffled_auc", "loss"]].isna().all(axis=None)
