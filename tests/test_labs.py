import datetime
import math
import os
import random

import numpy as np
import pytest
from quarry.plans import labs
from quarry.sources import lab_lines
from tests.conftest import assert_same_rows, canon, duck_rows

SQL_CASES = [
    ("csv_tolerant_scan_query", labs.CSV_TOLERANT_SCAN_SQL),
    ("csv_rejected_rows_query", labs.CSV_REJECTED_ROWS_SQL),
    ("first_n_valid_query", labs.FIRST_N_VALID_SQL),
    ("feature_ranges_query", labs.FEATURE_RANGES_SQL),
    ("minmax_normalize_query", labs.MINMAX_NORMALIZE_SQL),
    ("nearest_centroid_query", labs.NEAREST_CENTROID_SQL),
    ("cluster_centroids_query", labs.CLUSTER_CENTROIDS_SQL),
    ("cluster_mean_distance_query", labs.CLUSTER_MEAN_DISTANCE_SQL),
    ("silhouette_points_query", labs.SILHOUETTE_POINTS_SQL),
    ("silhouette_score_query", labs.SILHOUETTE_SCORE_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES)
def test_lab_queries_match_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(labs, name)(spark, sf001), duck_rows(sf001, sql))


def lines_frame(spark, texts, file_name="f.csv"):
    return spark.createDataFrame(
        [(i, file_name, i + 1, t) for i, t in enumerate(texts)],
        "line_id long, file_name string, line_no long, line string")


def test_tolerant_scan_golden(spark):
    # Made up for the test: export lines with decimal commas, quotes, NaN and other damage.
    texts = ["a;b", "1.0;20", "x;21", "7", " 3.0 ; 20 ;extra", "2,5;22", "5.0;20", "9.0;30",
             "", "NaN;1", "Infinity;2", "1e400;3", "-1.5e2;+.5", '"1";2', "n/a;3", ";4", "a;b"]
    classified = lab_lines.classify_lines(lines_frame(spark, texts))
    kinds = {r.line_no: r.kind for r in classified.collect()}
    assert kinds[1] == "header"
    valid = [(r.creatinine, r.hco3) for r in lab_lines.valid_measurements(classified)
             .orderBy("line_no").collect()]
    assert valid == [(1.0, 20.0), (3.0, 20.0), (5.0, 20.0), (9.0, 30.0), (-150.0, 0.5)]
    rejected = {r.line_no: (r.reason, r.fields) for r in
                lab_lines.rejected_lines(classified).collect()}
    assert rejected[4] == ("short", "7")
    assert rejected[9] == ("short", "")
    assert rejected[6] == ("unparsable", "2,5,22")
    assert rejected[17] == ("unparsable", "a,b")
    assert all(rejected[i][0] == "unparsable" for i in (3, 10, 11, 12, 14, 15, 16))
    summary = lab_lines.file_summary(classified).first()
    assert summary.lines == 1 + summary.valid_rows + summary.short_rows + summary.unparsable_rows


def test_sampled_silhouette_is_exact_when_samples_cover(spark, sf001):
    exact = duck_rows(sf001, labs._normalised_cte(None) + """,
        pairs AS (SELECT p.line_id, p.cluster_id AS own, q.cluster_id,
                         avg(sqrt((p.f0 - q.f0) ^ 2 + (p.f1 - q.f1) ^ 2)) AS m
                  FROM assigned p JOIN assigned q ON true GROUP BY ALL),
        sc AS (SELECT line_id, max(m) FILTER (WHERE cluster_id = own) AS a,
                      min(m) FILTER (WHERE cluster_id <> own) AS b FROM pairs GROUP BY line_id)
        SELECT count(*), avg((b - a) / greatest(a, b, 1e-10)) FROM sc""")[0]
    got = labs.silhouette_score_sampled_query(spark, sf001).first()
    assert got.n == exact[0]
    assert abs(got.silhouette - exact[1]) < 1e-9


def test_sampled_silhouette_estimate_is_close(spark, sf001):
    exact = labs.silhouette_score_sampled_query(spark, sf001).first().silhouette
    small = labs.silhouette_score_sampled_query(spark, sf001, probes=600).first()
    assert abs(small.silhouette - exact) < 0.01


def test_lab_ingest_job(spark, sf001, scratch):
    summary = labs.lab_ingest_job(spark, sf001, scratch)
    assert_same_rows(summary, duck_rows(sf001, labs.LAB_INGEST_SQL))
    assert spark.read.parquet(f"{scratch}/valid").count() == \
        sum(r.valid_rows for r in summary.collect())


def test_lab_ingest_fails_without_valid_lines(spark, scratch, tmp_path):
    # Made up for the test: an export in which no line parses.
    lines = lines_frame(spark, ["h;h", "x;y", "7"])
    with pytest.raises(ValueError, match="no lab line"):
        labs.ingest_lab_lines(lines, scratch)


def test_kidney_cluster_job_laws(spark, sf001, scratch):
    valid = labs.measurements(spark, sf001).count()
    rows = labs.kidney_cluster_job(spark, sf001, scratch).collect()
    runs = sorted((size, min(size, valid), k) for size in labs.SWEEP_SIZES for k in labs.SWEEP_KS)
    assert sorted((r.sample_size, r.n, r.k) for r in rows) == runs
    assert all(-1 <= r.silhouette <= 1 for r in rows)
    centres = spark.read.parquet(f"{scratch}/centres")
    assert centres.count() == sum(labs.SWEEP_KS) * len(labs.SWEEP_SIZES)
    plot = spark.read.parquet(f"{scratch}/plot_data")
    assert plot.filter("series = 'points'").count() == sum(n for _, n, _ in runs)
    assert plot.filter("series = 'centres'").count() == centres.count()
    assert plot.filter("series = 'centres' AND (x < 0 OR x > 1 OR y < 0 OR y > 1)").count() == 0
    assert spark.read.parquet(f"{scratch}/rejected").count() > 0


def test_sweep_fails_clearly_without_valid_lines(spark):
    # Made up for the test: an export in which no line parses.
    valid = lab_lines.parse_measurements(lines_frame(spark, ["h;h", "x;y", "7", ""]))
    with pytest.raises(ValueError, match="no lab line"):
        labs.clustering_sweep(spark, valid)


def test_first_n_plan_narrows_by_a_broadcast_semi_join(spark, sf001):
    plan = labs.first_n_valid_query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_patient_course_takes_first_and_last_visit(spark, tmp_path):
    # Made up for the test: visits of two patients, a repeated line and a date that does not exist.
    rows = ["h;h;h;h", "1.0;20;p1;2010-02-01", "3.0;22;p1;2010-02-01", "3.0;22; p1 ;2010-02-01", "5;30;p1;2011-01-01",
            "2;10;p2;2010-05-05", "2;10;p2;2010-02-30", "2;10;;2010-05-05"]
    spark.createDataFrame([(i, "f", i, line) for i, line in enumerate(rows, 1)],
                          "line_id long, file_name string, line_no long, line string").write.parquet(
        f"{tmp_path}/lab_lines.parquet")
    got = {r.patient_ref: tuple(r)[1:] for r in labs.patient_course_query(spark, str(tmp_path)).collect()}
    day = datetime.date
    assert got == {"p1": (2, day(2010, 2, 1), day(2011, 1, 1), 2.0, 21.0, 5.0, 30.0),
                   "p2": (1, day(2010, 5, 5), day(2010, 5, 5), 2.0, 10.0, 2.0, 10.0)}


@pytest.mark.parametrize("split_bytes", [700, 1 << 27])
def test_raw_files_are_numbered_however_they_are_split(spark, scratch, split_bytes):
    random.seed(3)
    expected, folder = [], f"{scratch}/in"
    os.makedirs(folder)
    for name in ("a.csv", "b c.csv", "empty.csv"):
        lines = [] if name == "empty.csv" else ["head;er", *(random.choice(["1.5;2", "", "x;1", "7", '"1;2', " 3 ;4;é"]) for _ in range(300))]
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write("".join(line + random.choice(["\n", "\r\n", "\r"]) if line else "\r\n" for line in lines))
        kinds = {"1.5;2": ("valid", 1.5, 2.0), " 3 ;4;é": ("valid", 3.0, 4.0), "": ("short", None, None), "7": ("short", None, None)}
        expected += [(name, i, *kinds.get(line, ("unparsable", None, None))) for i, line in enumerate(lines, 1) if i > 1]
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        spark.conf.set("spark.sql.files.openCostInBytes", 1)
        text = spark.read.text(folder)
        got = labs.load_lab_files(text, f"{scratch}/out").select("file_name", "line_no", "status", "creatinine", "hco3").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert canon(got) == canon(expected)


def test_files_without_a_valid_line_fail_clearly(spark, scratch):
    spark.createDataFrame([("a;b",), ("x;y",)], "value string").coalesce(1).write.text(f"{scratch}/in")
    with pytest.raises(ValueError, match="no lab line"):
        labs.load_lab_files(spark.read.text(f"{scratch}/in"), f"{scratch}/out")
