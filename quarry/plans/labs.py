"""Queries and jobs over the kidney-patient lab exports (``lab_lines``)."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import clustering as cl
from quarry.operators import silhouette_cells
from quarry.plans.catalog import load_table
from quarry.sources import lab_files
from quarry.sources import lab_lines as labs

log = logging.getLogger(__name__)

LAB_TABLE = "lab_lines"
FEATURES = ("creatinine", "hco3")
FILE_ORDER = ("file_name", "line_no")
#: Prefix length scored by the exact (quadratic) silhouette queries.
SILHOUETTE_SAMPLE = 5000
#: Prefix length of the first-valid-lines query.
FIRST_N = 1000
#: Cluster count of the stand-alone k-means fit.
KMEANS_K = 4
#: Sample sizes and cluster counts of the clustering sweep.
SWEEP_SIZES = (1000, 3000, 5000)
SWEEP_KS = (3, 4, 5)


def classified_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labs.classify_lines(load_table(spark, tables_dir, LAB_TABLE))


def measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labs.valid_measurements(classified_lines(spark, tables_dir))


def normalised_points(valid: DataFrame) -> DataFrame:
    """``line_id, f0, f1`` scaled over exactly the rows of ``valid``."""
    return cl.minmax_normalize(valid, FEATURES, out=("f0", "f1"), keep=("line_id",))


def prefix_points(spark: SparkSession, tables_dir: str, n: int) -> DataFrame:
    """The first ``n`` valid lines in file order, normalised over themselves."""
    prefix = cl.first_n(measurements(spark, tables_dir), n, FILE_ORDER).persist(
        StorageLevel.MEMORY_AND_DISK)
    return normalised_points(prefix)


def csv_tolerant_scan_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid lab line with its creatinine and bicarbonate values."""
    return measurements(spark, tables_dir)


def csv_rejected_rows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lab lines that are neither header nor valid, with the reason and raw fields."""
    return labs.rejected_lines(classified_lines(spark, tables_dir))


def first_n_valid_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 1000 valid lab lines in file order."""
    return cl.first_n(measurements(spark, tables_dir), FIRST_N, FILE_ORDER)


def feature_ranges_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum and maximum of creatinine and bicarbonate over all valid lines."""
    return cl.feature_ranges(measurements(spark, tables_dir), FEATURES)


def minmax_normalize_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both features of every valid line scaled to the unit interval."""
    return normalised_points(measurements(spark, tables_dir))


def nearest_centroid_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest fixed centre of every normalised valid line."""
    points = normalised_points(measurements(spark, tables_dir))
    return cl.nearest_centre(points, cl.FIXED_CENTRES).select("line_id", "cluster_id", "distance")


def cluster_centroids_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and mean of each fixed-centre cluster of all normalised valid lines."""
    points = cl.nearest_centre(normalised_points(measurements(spark, tables_dir)),
                               cl.FIXED_CENTRES)
    return cl.cluster_centroids(points).select("cluster_id", "size", "c0", "c1")


def cluster_mean_distance_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean distance of each of the first 5000 points to each fixed-centre cluster."""
    points = cl.nearest_centre(prefix_points(spark, tables_dir, SILHOUETTE_SAMPLE),
                               cl.FIXED_CENTRES)
    means = cl.mean_distance_to_clusters(points, points, len(cl.FIXED_CENTRES))
    return means.select("line_id", "cluster_id", "mean_distance")


def silhouette_points_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of each of the first 5000 points under the fixed centres."""
    points = cl.nearest_centre(prefix_points(spark, tables_dir, SILHOUETTE_SAMPLE),
                               cl.FIXED_CENTRES)
    return cl.silhouette_points(points, len(cl.FIXED_CENTRES))


def silhouette_score_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean silhouette of the first 5000 points under the fixed centres."""
    return cl.silhouette_score(silhouette_points_query(spark, tables_dir))


def silhouette_score_sampled_query(spark: SparkSession, tables_dir: str,
                                   probes: int = cl.ESTIMATE_PROBES, seed: int = 42) -> DataFrame:
    """Mean silhouette of all normalised valid lines under the fixed centres, estimated
    within 0.01 with probability 0.99.

    A seeded sample of probes is scored against cells that hold every point, so the distances
    computed do not grow with the table; where it holds no more points than the sample, the
    result is exact.
    """
    return silhouette_score_sampled_bounds_query(spark, tables_dir, probes, seed).select("n", "silhouette")


def silhouette_score_sampled_bounds_query(spark: SparkSession, tables_dir: str,
                                          probes: int = cl.ESTIMATE_PROBES, seed: int = 42) -> DataFrame:
    """The estimated mean silhouette, with the bound that its error keeps with probability 0.99."""
    points = fixed_clusters(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    estimate = cl.estimate_silhouette(points, len(cl.FIXED_CENTRES), probes=probes, seed=seed)
    points.unpersist()
    return estimate.select("n", "silhouette", F.col("half_width").alias("error_bound"))


def fixed_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All normalised valid lines with the nearest of the fixed centres."""
    return cl.nearest_centre(normalised_points(measurements(spark, tables_dir)), cl.FIXED_CENTRES)


def silhouette_all_points_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of every valid line under the fixed centres, each within 0.01."""
    scored = silhouette_cells.silhouette_all_points(fixed_clusters(spark, tables_dir), len(cl.FIXED_CENTRES))
    return scored.select("line_id", "cluster_id", "s")


def kmeans_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means with four clusters over all normalised valid lines: centres and sizes."""
    points = normalised_points(measurements(spark, tables_dir)).persist(
        StorageLevel.MEMORY_AND_DISK)
    centres = cl.kmeans_centres(points, KMEANS_K)
    sizes = cl.nearest_centre(points, centres).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("size"))
    table = cl.centres_table(spark, centres)
    return table.join(sizes, "cluster_id", "left").select(
        "cluster_id", "c0", "c1", F.coalesce("size", F.lit(0)).cast("long").alias("size"))


def clustering_sweep(spark: SparkSession, valid: DataFrame, sizes=SWEEP_SIZES, ks=SWEEP_KS,
                     parallelism: int = 9):
    """Fit and score every (N, k) on prefixes of ``valid``: returns (scores, centres, plot
    data) DataFrames, keyed by N = ``sample_size``; n is the number of lines used, every valid
    line if there are fewer than N.

    The longest prefix is taken once and persisted; shorter prefixes are taken from it. The
    k-means fits are independent, so they are submitted from a thread pool and run as
    concurrent Spark jobs; the silhouettes of all fits are then computed in one pass, keyed
    by run.
    """
    from concurrent.futures import ThreadPoolExecutor

    if any(k < 2 for k in ks):
        raise ValueError("the silhouette needs at least two clusters")
    longest = cl.first_n(valid, max(sizes), FILE_ORDER).persist(StorageLevel.MEMORY_AND_DISK)
    available = longest.count()
    if available == 0:
        raise ValueError("no lab line parsed as a valid measurement")
    # Sample sizes beyond the number of valid lines all use every line: they are one clustering,
    # fitted once and reported under each N.
    prefixes = {}
    for size in sorted({min(size, available) for size in sizes}):
        points = normalised_points(cl.first_n(longest, size, FILE_ORDER, narrow=False)).persist(
            StorageLevel.MEMORY_AND_DISK)
        # Materialised here, once, rather than by the concurrent fits racing to fill the cache.
        points.count()
        prefixes[size] = (points, size)
    runs = [(size, k) for size in prefixes for k in ks]
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(runs)))) as pool:
        fitted = list(pool.map(lambda run: cl.kmeans_centres(prefixes[run[0]][0], run[1]), runs))
    assigned, centre_rows, plots, labels = [], [], [], []
    for run, ((size, k), centres) in enumerate(zip(runs, fitted)):
        points, n = prefixes[size]
        assigned.append(cl.nearest_centre(points, centres).select(
            F.lit(run).alias("run"), "line_id", "f0", "f1", "cluster_id"))
        table = cl.centres_table(spark, centres)
        for requested in sizes:
            if min(requested, available) != size:
                continue
            labels.append((run, requested, n, k))
            tag = [F.lit(n).cast("int").alias("n"), F.lit(k).alias("k")]
            centre_rows.append(table.select(F.lit(requested).alias("sample_size"), *tag, "cluster_id", "c0", "c1"))
            plots.append(points.select(*tag, F.lit("points").alias("series"),
                                       F.col("f0").alias("x"), F.col("f1").alias("y")))
            plots.append(table.select(*tag, F.lit("centres").alias("series"),
                                      F.col("c0").alias("x"), F.col("c1").alias("y")))
    # Every run is scored in one pass: each point is compared only with members of its run.
    scored = cl.silhouette_points(_union(assigned), {run: k for run, (_, k) in enumerate(runs)},
                                  run_col="run")
    labels = spark.createDataFrame(labels, "run int, sample_size int, n int, k int")
    scores = scored.groupBy("run").agg(F.avg("s").alias("silhouette")).join(
        F.broadcast(labels), "run").select("sample_size", "n", "k", "silhouette")
    return scores, _union(centre_rows), _union(plots)


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def cluster_plot_data_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised points and fitted centres of every (N, k) of the sweep."""
    return clustering_sweep(spark, measurements(spark, tables_dir))[2]


def cluster_sweep_centres_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted centres of every (N, k) of the sweep."""
    return clustering_sweep(spark, measurements(spark, tables_dir))[1]


def patient_course_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last visit of every kidney patient, with their measurements.

    A visit is one date of one patient and has the means of its distinct valid lines. Lines without
    a patient or without a real date are left out.
    """
    lines = load_table(spark, tables_dir, LAB_TABLE)
    fields = F.split("line", ";", -1)
    noted = lines.select("line_id", F.trim(F.get(fields, 2)).alias("patient_ref"), F.trim(F.get(fields, 3)).alias("day"))
    day = F.when(F.col("day").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.expr("try_to_date(day, 'yyyy-MM-dd')"))
    visits = measurements(spark, tables_dir).join(noted, "line_id").select(
        "patient_ref", day.alias("day"), "creatinine", "hco3").where(
        "patient_ref != '' and day is not null").distinct().groupBy("patient_ref", "day").agg(
        F.avg("creatinine").alias("creatinine"), F.avg("hco3").alias("hco3"))
    values = F.struct("creatinine", "hco3")
    return visits.groupBy("patient_ref").agg(
        F.count("*").alias("visits"), F.min("day").alias("first_visit"), F.max("day").alias("last_visit"),
        F.min_by(values, "day").alias("first"), F.max_by(values, "day").alias("last")).select(
        "patient_ref", "visits", "first_visit", "last_visit",
        F.col("first.creatinine").alias("first_creatinine"), F.col("first.hco3").alias("first_hco3"),
        F.col("last.creatinine").alias("last_creatinine"), F.col("last.hco3").alias("last_hco3"))


def lab_ingest_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Parse the ``lab_lines`` table of ``tables_dir``; see :func:`ingest_lab_lines`."""
    return ingest_lab_lines(load_table(spark, tables_dir, LAB_TABLE), out_dir)


def ingest_lab_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse the exports, write ``valid`` and ``rejected`` lines, return a per-file summary.

    Fails with ``ValueError`` when no line at all is valid.
    """
    classified = labs.classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    summary = labs.file_summary(classified).persist(StorageLevel.MEMORY_AND_DISK)
    total_valid = summary.agg(F.sum("valid_rows")).first()[0] or 0
    if total_valid == 0:
        raise ValueError("no lab line parsed as a valid measurement")
    labs.valid_measurements(classified).write.mode("overwrite").parquet(f"{out_dir}/valid")
    labs.rejected_lines(classified).write.mode("overwrite").parquet(f"{out_dir}/rejected")
    # The per-file summary is cached on its own; the parsed lines are not needed any more.
    classified.unpersist()
    return summary.select("file_name", "lines", "valid_rows", "short_rows", "unparsable_rows")


def load_lab_files(text: DataFrame, out_dir: str) -> DataFrame:
    """Parse raw export files, read by ``spark.read.text``, and write ``valid`` and ``rejected`` lines.

    The first line of every file is its header. Returns ``file_name, line_no, status, creatinine, hco3``
    of all others. Fails with ``ValueError`` when no line at all is valid.
    """
    lines = labs.classify(lab_files.numbered_lines(text), F.col("line_no") == 1, ("file_name", "line_no"))
    stored = []
    for name, kinds, columns in (("valid", [labs.VALID], ("creatinine", "hco3")),
                                 ("rejected", [labs.SHORT, labs.UNPARSABLE], ("fields",))):
        lines.where(F.col("kind").isin(kinds)).select(
            "file_name", "line_no", F.col("kind").alias("status"), *columns).write.mode("overwrite").parquet(f"{out_dir}/{name}")
        stored.append(text.sparkSession.read.parquet(f"{out_dir}/{name}"))
        if name == "valid" and stored[0].isEmpty():
            raise ValueError("no lab line parsed as a valid measurement")
    valid, rejected = stored
    return valid.unionByName(rejected.drop("fields"), allowMissingColumns=True)


def kidney_cluster_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """The clustering study: for every (N, k) fit k-means and score the silhouette.

    Writes the rejected lines, the fitted centres and the plot data under ``out_dir`` and
    returns ``sample_size, n, k, silhouette``, one row per (N, k). Fails clearly when no line is valid.
    """
    classified = classified_lines(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    labs.rejected_lines(classified).write.mode("overwrite").parquet(f"{out_dir}/rejected")
    if classified.filter(F.col("kind") == labs.VALID).isEmpty():
        raise ValueError("no lab line parsed as a valid measurement")
    scores, centres, plots = clustering_sweep(spark, labs.valid_measurements(classified))
    centres.write.mode("overwrite").parquet(f"{out_dir}/centres")
    plots.write.mode("overwrite").parquet(f"{out_dir}/plot_data")
    scores.write.mode("overwrite").parquet(f"{out_dir}/silhouettes")
    classified.unpersist()
    return spark.read.parquet(f"{out_dir}/silhouettes")


# DuckDB statements of the results above, over the raw ``lab_lines`` table.

#: Classified lines: header per file, ';'-fields, both values parsed when finite decimals.
CLASSIFIED_LINES_CTE = r"""
WITH heads AS (
  SELECT file_name, min(line_no) AS head_no FROM lab_lines GROUP BY file_name),
split_lines AS (
  SELECT l.line_id, l.file_name, l.line_no, l.line_no = h.head_no AS is_header,
         string_split(l.line, ';') AS parts
  FROM lab_lines l JOIN heads h ON l.file_name = h.file_name),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(parts[1]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(parts[1]) AS DOUBLE) END AS v1,
    CASE WHEN regexp_full_match(trim(parts[2]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(parts[2]) AS DOUBLE) END AS v2
  FROM split_lines),
kinds AS (
  SELECT *,
    CASE WHEN is_header THEN 'header'
         WHEN len(parts) < 2 THEN 'short'
         WHEN isfinite(v1) AND isfinite(v2) THEN 'valid'
         ELSE 'unparsable' END AS kind
  FROM typed),
valid AS (
  SELECT line_id, file_name, line_no, v1 AS creatinine, v2 AS hco3 FROM kinds WHERE kind = 'valid')
"""


def _normalised_cte(limit: int | None) -> str:
    used = (f"SELECT * FROM valid ORDER BY file_name, line_no LIMIT {limit}" if limit
            else "SELECT * FROM valid")
    return CLASSIFIED_LINES_CTE + f""",
used AS ({used}),
rng AS (SELECT min(creatinine) AS lo0, max(creatinine) AS hi0, min(hco3) AS lo1, max(hco3) AS hi1
        FROM used),
pts AS (
  SELECT line_id,
         greatest(0.0, least(1.0, (creatinine - lo0) / (hi0 - lo0 + 1e-10))) AS f0,
         greatest(0.0, least(1.0, (hco3 - lo1) / (hi1 - lo1 + 1e-10))) AS f1
  FROM used, rng),
dists AS (
  SELECT *, sqrt((f0 - 0.2) ^ 2 + (f1 - 0.2) ^ 2) AS d0, sqrt((f0 - 0.8) ^ 2 + (f1 - 0.3) ^ 2) AS d1,
         sqrt((f0 - 0.5) ^ 2 + (f1 - 0.8) ^ 2) AS d2
  FROM pts),
assigned AS (
  SELECT line_id, f0, f1,
         CASE WHEN d0 <= d1 AND d0 <= d2 THEN 0 WHEN d1 <= d2 THEN 1 ELSE 2 END AS cluster_id,
         CASE WHEN d0 <= d1 AND d0 <= d2 THEN d0 WHEN d1 <= d2 THEN d1 ELSE d2 END AS distance
  FROM dists)
"""


def _silhouette_cte(limit: int) -> str:
    return _normalised_cte(limit) + """,
ids AS (SELECT * FROM (VALUES (0), (1), (2)) t(cluster_id)),
sizes AS (SELECT ids.cluster_id, count(a.line_id) AS size
          FROM ids LEFT JOIN assigned a ON a.cluster_id = ids.cluster_id GROUP BY ids.cluster_id),
sums AS (
  SELECT p.line_id, q.cluster_id, sum(sqrt((p.f0 - q.f0) ^ 2 + (p.f1 - q.f1) ^ 2)) AS total
  FROM assigned p JOIN assigned q ON true GROUP BY p.line_id, q.cluster_id),
means AS (
  SELECT p.line_id, p.cluster_id AS own, s.cluster_id,
         CASE WHEN s.size = 0 THEN 0.0 ELSE coalesce(m.total, 0.0) / s.size END AS mean_distance
  FROM assigned p CROSS JOIN sizes s
  LEFT JOIN sums m ON m.line_id = p.line_id AND m.cluster_id = s.cluster_id),
scored AS (
  SELECT line_id, own AS cluster_id,
         max(CASE WHEN cluster_id = own THEN mean_distance END) AS a,
         min(CASE WHEN cluster_id <> own THEN mean_distance END) AS b
  FROM means GROUP BY line_id, own)
"""


#: Valid lab measurements.
CSV_TOLERANT_SCAN_SQL = CLASSIFIED_LINES_CTE + """
SELECT line_id, file_name, line_no, creatinine, hco3 FROM valid
"""

#: Lines that are neither header nor valid, with their raw fields.
CSV_REJECTED_ROWS_SQL = CLASSIFIED_LINES_CTE + """
SELECT line_id, file_name, line_no, kind AS reason, array_to_string(parts, ',') AS fields
FROM kinds WHERE kind IN ('short', 'unparsable')
"""

#: The first 1000 valid lines in file order.
FIRST_N_VALID_SQL = CLASSIFIED_LINES_CTE + """
SELECT line_id, file_name, line_no, creatinine, hco3 FROM valid
ORDER BY file_name, line_no LIMIT 1000
"""

#: Feature minimum and maximum over all valid lines.
FEATURE_RANGES_SQL = CLASSIFIED_LINES_CTE + """
SELECT 'creatinine' AS feature, min(creatinine) AS min_value, max(creatinine) AS max_value FROM valid
UNION ALL
SELECT 'hco3', min(hco3), max(hco3) FROM valid
"""

#: Both features scaled over all valid lines.
MINMAX_NORMALIZE_SQL = _normalised_cte(None) + """
SELECT line_id, f0, f1 FROM pts
"""

#: Nearest fixed centre of every normalised valid line.
NEAREST_CENTROID_SQL = _normalised_cte(None) + """
SELECT line_id, cluster_id, distance FROM assigned
"""

#: Size and mean of every non-empty fixed-centre cluster.
CLUSTER_CENTROIDS_SQL = _normalised_cte(None) + """
SELECT cluster_id, count(*) AS size, avg(f0) AS c0, avg(f1) AS c1 FROM assigned GROUP BY cluster_id
"""

#: Mean distance of each of the first 5000 points to each cluster.
CLUSTER_MEAN_DISTANCE_SQL = _silhouette_cte(SILHOUETTE_SAMPLE) + """
SELECT line_id, cluster_id, mean_distance FROM means
"""

#: Silhouette of each of the first 5000 points.
SILHOUETTE_POINTS_SQL = _silhouette_cte(SILHOUETTE_SAMPLE) + """
SELECT line_id, cluster_id, a, b, (b - a) / greatest(a, b, 1e-10) AS s FROM scored
"""

#: Mean silhouette of the first 5000 points.
SILHOUETTE_SCORE_SQL = _silhouette_cte(SILHOUETTE_SAMPLE) + """
SELECT count(*) AS n, avg((b - a) / greatest(a, b, 1e-10)) AS silhouette FROM scored
"""

#: Per-file line counts of the ingest job.
LAB_INGEST_SQL = CLASSIFIED_LINES_CTE + """
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE kind = 'valid') AS valid_rows,
       count(*) FILTER (WHERE kind = 'short') AS short_rows,
       count(*) FILTER (WHERE kind = 'unparsable') AS unparsable_rows
FROM kinds GROUP BY file_name
"""


def lab_ingest_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the lab exports, writing valid and rejected lines to a fresh scratch folder."""
    from quarry.session import scratch_path
    return lab_ingest_job(spark, tables_dir, scratch_path(spark, "lab_ingest"))


def kidney_cluster_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clustering sweep, writing its outputs to a fresh scratch folder."""
    from quarry.session import scratch_path
    return kidney_cluster_job(spark, tables_dir, scratch_path(spark, "kidney_clusters"))
