import datetime

from pyspark.sql import functions as F

from quarry.plans import sales
from tests.conftest import assert_same_rows, duck_rows

DAY = datetime.datetime(2010, 1, 1)


def test_repeated_sales_by_hand(spark):
    rows = [(1, 5, 6, None, DAY, 10), (2, 5, 6, None, DAY, 10), (3, 5, 6, "2A", DAY, 10), (4, 5, 6, None, DAY, 10),
            (5, None, 6, None, DAY, 10), (6, None, 6, None, DAY, 10)]
    table = spark.createDataFrame(rows, "sale_id long, block int, lot int, apartment_number string, "
                                        "sale_date timestamp, sale_price long")
    assert sorted(map(tuple, sales.repeated_sales(table).collect())) == [(2, 1), (4, 1)]


def test_price_trend_by_hand(spark, tmp_path):
    rows = [(" Elm ", 2001, 10), ("ELM", 2001, 20), ("elm", 2002, 30), ("elm", 2004, 60), ("elm", 2004, 0), (None, 2002, 5)]
    spark.createDataFrame(rows, "neighborhood string, year_of_sale int, sale_price long").write.parquet(
        f"{tmp_path}/property_sales.parquet")
    got = {tuple(r) for r in sales.price_trend_query(spark, str(tmp_path)).collect()}
    assert got == {("ELM", 2001, 2, 15.0, None), ("ELM", 2002, 1, 30.0, 1.0), ("ELM", 2004, 1, 60.0, None),
                   (None, 2002, 1, 5.0, None)}


def test_sales_report_shows_schema_preview_and_counts(spark, sf0001, scratch, capsys):
    sales.sales_report_job(spark, sf0001, scratch)
    shown = capsys.readouterr().out
    assert "|-- sale_id: long" in shown and "only showing top 5 rows" in shown
    counts = spark.read.parquet(f"{scratch}/row_counts").first()
    assert f"rows before cleanup: {counts.rows_before}, after: {counts.rows_after}" in shown


def test_sales_completeness(spark, sf001):
    assert_same_rows(sales.sales_completeness_query(spark, sf001), duck_rows(sf001, sales.SALES_COMPLETENESS_SQL))


def test_years_without_entries_are_listed(spark):
    rows = [(2004, "2004-12-31 23:59:59", None), (2004, "2007-01-01 00:00:00", 5), (2006, "2004-05-01 00:00:00", 7), (2009, "2007-02-01 00:00:00", 1),
            (None, "2015-01-01 00:00:00", 1), (2005, None, 1)]
    table = spark.createDataFrame(rows, "year_of_sale int, recorded_at string, sale_price long").withColumn(
        "recorded_at", F.col("recorded_at").cast("timestamp"))
    assert sorted(tuple(r) for r in sales.sales_completeness(table).collect()) == [
        (2004, 2004, 1, None, 0.5), (2004, 2005, 1, None, 0.5), (2004, 2006, 1, None, 0.5), (2004, 2007, 2, 5, 1.0),
        (2006, 2006, 1, 7, 1.0), (2006, 2007, 1, 7, 1.0)]
