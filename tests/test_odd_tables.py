"""Every query with a SQL statement of its result, run over the small tables with NULLs,
repeated rows and repeated keys that sit beside the scaled datasets."""

import os

import pytest

from quarry.plans import fetal, labs, pixels, sales
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (sales.group_sum_query, sales.GROUP_SUM_SQL),
    (sales.group_avg_query, sales.GROUP_AVG_SQL),
    (sales.derive_age_query, sales.DERIVE_AGE_SQL),
    (sales.filter_null_query, sales.FILTER_NULL_SQL),
    (sales.drop_all_null_rows_query, sales.DROP_ALL_NULL_SQL),
    (sales.preview_top_n_query, sales.PREVIEW_TOP_N_SQL),
    (fetal.binary_label_query, fetal.BINARY_LABEL_SQL),
    (labs.csv_tolerant_scan_query, labs.CSV_TOLERANT_SCAN_SQL),
    (labs.csv_rejected_rows_query, labs.CSV_REJECTED_ROWS_SQL),
    (labs.first_n_valid_query, labs.FIRST_N_VALID_SQL),
    (labs.feature_ranges_query, labs.FEATURE_RANGES_SQL),
    (labs.minmax_normalize_query, labs.MINMAX_NORMALIZE_SQL),
    (labs.nearest_centroid_query, labs.NEAREST_CENTROID_SQL),
    (labs.cluster_centroids_query, labs.CLUSTER_CENTROIDS_SQL),
    (labs.cluster_mean_distance_query, labs.CLUSTER_MEAN_DISTANCE_SQL),
    (labs.silhouette_points_query, labs.SILHOUETTE_POINTS_SQL),
    (labs.silhouette_score_query, labs.SILHOUETTE_SCORE_SQL),
    (pixels.image_emboss_query, pixels.IMAGE_EMBOSS_SQL),
    (pixels.image_convolve_normalized_query, pixels.IMAGE_CONVOLVE_NORMALIZED_SQL),
    (pixels.image_downscale_query, pixels.IMAGE_DOWNSCALE_SQL),
    (pixels.image_downscale_float_query, pixels.IMAGE_DOWNSCALE_FLOAT_SQL),
    (pixels.image_erode_query, pixels.IMAGE_ERODE_SQL),
    (pixels.relief_chain_query, pixels.RELIEF_CHAIN_SQL),
    (pixels.erosion_chain_query, pixels.EROSION_CHAIN_SQL),
    (pixels.relief_float_chain_query, pixels.RELIEF_FLOAT_CHAIN_SQL),
]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-row tables beside the datasets")
    return folder


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), duck_rows(odd_dir, sql))


def test_sampled_silhouette_is_exact_below_its_sample_sizes(spark, odd_dir):
    exact = labs.silhouette_score_query(spark, odd_dir).first()
    valid = labs.csv_tolerant_scan_query(spark, odd_dir).count()
    estimate = labs.silhouette_score_sampled_query(spark, odd_dir).first()
    assert estimate.n == valid
    if valid <= labs.SILHOUETTE_SAMPLE:
        assert estimate.silhouette == pytest.approx(exact.silhouette, abs=1e-9)
