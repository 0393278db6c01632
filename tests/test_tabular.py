import pytest
from pyspark.sql import functions as F

from quarry.operators import tabular
from quarry.plans import sales
from tests.conftest import assert_same_rows, duck_rows


def test_group_sum_matches_sql(spark, sf001):
    df = sales.group_sum_query(spark, sf001)
    assert df.columns == ["tax_class", "zip_code", "total_sale_price"]
    assert_same_rows(df, duck_rows(sf001, sales.GROUP_SUM_SQL), ordered=True)


def test_group_avg_matches_sql(spark, sf001):
    df = sales.group_avg_query(spark, sf001)
    assert_same_rows(df, duck_rows(sf001, sales.GROUP_AVG_SQL), ordered=True)


def test_preview_matches_sql(spark, sf001):
    df = sales.preview_top_n_query(spark, sf001)
    assert df.count() == 20
    assert_same_rows(df, duck_rows(sf001, sales.PREVIEW_TOP_N_SQL), ordered=True)


@pytest.mark.parametrize("name,sql", [
    ("derive_age_query", sales.DERIVE_AGE_SQL),
    ("filter_null_query", sales.FILTER_NULL_SQL),
    ("drop_all_null_rows_query", sales.DROP_ALL_NULL_SQL),
])
def test_row_queries_match_sql(spark, sf001, name, sql):
    df = getattr(sales, name)(spark, sf001)
    assert_same_rows(df, duck_rows(sf001, sql))


def test_null_profile_and_selection(spark):
    # Five rows: b and c are sparse; c's NaN is a value; d is mostly NULL.
    nan = float("nan")
    df = spark.createDataFrame(
        [(1, None, None, None), (2, None, nan, None), (3, 1, 1.0, None), (4, 1, 1.0, 1), (5, 1, 1.0, 1)],
        "a int, b int, c double, d int")
    prof = {r.column_name: (r.position, r.null_count, r.null_ratio)
            for r in tabular.null_profile(df).collect()}
    assert prof == {"a": (1, 0, 0.0), "b": (2, 2, 0.4), "c": (3, 1, 0.2), "d": (4, 3, 0.6)}
    chosen = tabular.choose_sparse_columns(tabular.null_profile(df))
    assert chosen == ["b", "c"]
    kept = tabular.drop_all_null_rows(df, chosen)
    assert kept.columns == ["b", "c"]
    assert kept.count() == 4
    counts = tabular.row_counts(df, chosen).first()
    assert (counts.total_rows, counts.kept_rows) == (5, 4)


def test_ratio_of_one_half_is_not_chosen_and_limit_is_ten(spark):
    cols = [f"c{i}" for i in range(13)]
    rows = [tuple([None] * 12 + [1]), tuple([1] * 12 + [None]), tuple([1] * 13), tuple([1] * 13)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in cols))
    # c0..c11 have ratio 0.25, c12 has 0.25 too; add a column at exactly 0.5.
    df = df.withColumn("half", F.when(F.col("c0").isNull() | F.col("c12").isNull(), None).otherwise(1))
    chosen = tabular.choose_sparse_columns(tabular.null_profile(df))
    assert chosen == cols[:10]
    assert "half" not in chosen


def test_no_sparse_column_fails_clearly(spark):
    df = spark.createDataFrame([(1, 2), (3, 4)], "a int, b int")
    with pytest.raises(ValueError, match="NULL ratio"):
        tabular.choose_sparse_columns(tabular.null_profile(df))


def test_profile_is_one_scan(spark, sf001):
    plan = sales.null_profile_query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_schema_report_lists_age_last(spark, sf001):
    rows = sales.schema_report_query(spark, sf001).collect()
    assert rows[-1].column_name == "age" and rows[-1].data_type == "int"
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    types = {r.column_name: r.data_type for r in rows}
    assert types["sale_id"] == "bigint" and types["sale_date"] == "timestamp"


def test_sales_report_job(spark, sf001, scratch):
    out = sales.sales_report_job(spark, sf001, scratch)
    rows = out.collect()
    assert rows[-1].column_name == "age"
    selected = [r.column_name for r in rows if r.selected]
    assert 0 < len(selected) <= 10
    assert all(0 < r.null_ratio < 0.5 for r in rows if r.selected)
    cleaned = spark.read.parquet(f"{scratch}/sparse_columns_cleaned")
    assert cleaned.columns == selected
    assert_same_rows(spark.read.parquet(f"{scratch}/total_sale_price_by_tax_zip"),
                     duck_rows(sf001, sales.GROUP_SUM_SQL))
    assert_same_rows(spark.read.parquet(f"{scratch}/avg_sale_year_by_zip_tax"),
                     duck_rows(sf001, sales.GROUP_AVG_SQL))
    direct = tabular.null_profile(sales.sales_with_age(spark, sf001)).collect()
    assert_same_rows(out.drop("selected"), [tuple(r) for r in direct])


def test_profile_from_groups_counts_empty_and_null_keys(spark):
    # Odd rows: NULL keys, a column that is always NULL and a NaN that is a value.
    df = spark.createDataFrame(
        [(None, "1", None, float("nan")), (None, "1", None, None), (11201, None, None, 1.0)],
        "zip_code int, tax_class string, always_null string, v double")
    groups = tabular.grouped_reports(df, avg_value="v", sum_value="v")
    _, _, profile = tabular.reports_from_groups(groups, df.columns)
    assert_same_rows(profile, [tuple(r) for r in tabular.null_profile(df).collect()])
    empty = df.limit(0)
    _, _, nothing = tabular.reports_from_groups(
        tabular.grouped_reports(empty, avg_value="v", sum_value="v"), df.columns)
    assert [(r.null_count, r.null_ratio) for r in nothing.collect()] == [(0, None)] * 4
