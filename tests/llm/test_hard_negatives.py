"""Hard negatives against a comparison of all rows, on made-up vectors."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives


def plain(rows, is_anchor):
    known = {}
    for i, vector, label in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            known[i] = min(known.get(i, (label, vector)), (label, vector))
    known = {i: (label, [math.floor(256 * x) for x in vector]) for i, (label, vector) in known.items()}
    out = set()
    for i, (label, vector) in known.items():
        if is_anchor(i):
            scores = sorted((-sum(a * b for a, b in zip(vector, v)), j) for j, (_, v) in known.items() if j != i)
            for p, positive in [s for s in scores if known[s[1]][0] == label][:5]:
                near = [s for s in scores if known[s[1]][0] != label and -50 * p <= -100 * s[0] <= -95 * p][:3]
                out |= {(i, positive, rank, j, -p, -s) for rank, (s, j) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("bucket", [5, 2000])
def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch, bucket):
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", bucket)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 20)
    random.seed(bucket)
    centres = np.random.default_rng(3).normal(size=(4, 6))
    rows = []
    for i in range(400):
        vector = (centres[random.randrange(4)] + np.random.default_rng(i).normal(size=6) * 0.4) * random.choice([0.1, 0.5, 1, 1, 3])
        rows.append((i, [float(np.float32(x)) for x in vector], random.randrange(4)))
    rows += [(1000 + i, rows[0][1], i % 3) for i in range(12)]  # ties
    rows += [(2000, None, 1), (2005, [1.0, None], 1), (2010, [float("nan")] * 6, 1), (2015, [float("inf")] * 6, 1), (2020, [], 1),
             (2025, [0.0] * 6, 2), (2030, [1.0, 2.0], None), (None, [1.0] * 6, 1), (2035, [1.0, 2.0], 2), (5, [9.0] * 6, 0), rows[10]]
    table = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<float>, label int, score int").repartition(3)
    got = hard_negatives.hard_negatives(table, F.col("id") % 5 == 0).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain(rows, lambda i: i % 5 == 0)


def test_coordinate_ranges_keep_every_row_within_the_angle():
    random = np.random.default_rng(5)
    vectors = random.normal(size=(300, 5))
    bucket = hard_negatives.Bucket(np.arange(300), np.zeros(300), vectors * 100, np.linalg.norm(vectors * 100, axis=1))
    for anchor in vectors[:40] / np.linalg.norm(vectors[:40], axis=1)[:, None]:
        for cosine in (0.05, 0.5, 0.9, 1.0):
            rows = bucket.candidates(anchor, np.argsort(-np.abs(anchor))[:3], cosine)
            near = np.flatnonzero(anchor @ bucket.unit >= cosine)
            assert set(near) <= set(rows)
            assert cosine < 0.9 or len(rows) < 100


@pytest.mark.parametrize("scale", [1, 10 ** 7])  # sums of the larger numbers are not exact as doubles
@pytest.mark.parametrize("same_label", [True, False])
def test_anchors_look_up_rows_only_until_every_row_is_found(monkeypatch, scale, same_label):
    asked = []
    look_up = hard_negatives.Bucket.candidates
    monkeypatch.setattr(hard_negatives.Bucket, "candidates", lambda *given: asked.append(1) or look_up(*given))
    monkeypatch.setattr(hard_negatives, "GROUP_ROWS", 16)
    vectors = np.random.default_rng(7).integers(-30, 30, size=(200, 6)) * scale
    rows = [{"id": i, "label": i % 3, "vector": v.astype(float).tolist()} for i, v in enumerate(vectors)]
    bands = [(scale ** 2, 10 ** 3 * scale ** 2), (5 * scale ** 2, 2 ** 62)]
    anchors = [row | {"bands": [{"low": low, "high": high} for low, high in bands]} for row in rows[:40]]
    got = hard_negatives.best_in_tile(pa.Table.from_pylist(rows), pa.Table.from_pylist(anchors), same_label, 4)

    wanted = set()
    for i in range(40):
        scores = [(-sum(a * b for a, b in zip(vectors[i].tolist(), v.tolist())), j) for j, v in enumerate(vectors)
                  if j != i and (j % 3 == i % 3) == same_label]
        for band, (low, high) in enumerate(bands):
            wanted |= {(i, band, j, -s) for s, j in sorted(x for x in scores if low <= -x[0] <= high)[:4]}
    assert {tuple(row.values()) for row in got.to_pylist()} == wanted
    assert 0 < len(asked) < 40


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(none, F.col("id") % 5 == 0).count() == 0
