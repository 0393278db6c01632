"""Queries and the batch job over the property-sales register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.operators import nearby, tabular
from quarry.plans.catalog import load_table

SALES_TABLE = "property_sales"

#: Columns of the fixed NULL-cleanup query, besides the sale id.
CLEANUP_COLUMNS = ("zip_code", "tax_class", "year_of_sale", "year_built", "sale_price")

#: Total sale price per tax class and zip code, keys as stored, NULLs first.
GROUP_SUM_SQL = """
SELECT tax_class, zip_code, CAST(sum(sale_price) AS BIGINT) AS total_sale_price
FROM property_sales
GROUP BY tax_class, zip_code
ORDER BY tax_class NULLS FIRST, zip_code NULLS FIRST
"""

#: Average sale year per zip code and tax class.
GROUP_AVG_SQL = """
SELECT zip_code, tax_class, avg(year_of_sale) AS avg_sale_year
FROM property_sales
GROUP BY zip_code, tax_class
ORDER BY zip_code NULLS FIRST, tax_class NULLS FIRST
"""

#: Building age at sale.
DERIVE_AGE_SQL = """
SELECT sale_id, year_of_sale, year_built, CAST(year_of_sale - year_built AS INT) AS age
FROM property_sales
"""

#: Sales without a build year.
FILTER_NULL_SQL = """
SELECT sale_id, year_of_sale FROM property_sales WHERE year_built IS NULL
"""

#: Rows with at least one of the five report columns set.
DROP_ALL_NULL_SQL = """
SELECT sale_id, zip_code, tax_class, year_of_sale, year_built, sale_price
FROM property_sales
WHERE zip_code IS NOT NULL OR tax_class IS NOT NULL OR year_of_sale IS NOT NULL
   OR year_built IS NOT NULL OR sale_price IS NOT NULL
"""

#: The first 20 groups of the total-sale-price report.
PREVIEW_TOP_N_SQL = """
SELECT tax_class, zip_code, CAST(sum(sale_price) AS BIGINT) AS total_sale_price
FROM property_sales
GROUP BY tax_class, zip_code
ORDER BY tax_class NULLS FIRST, zip_code NULLS FIRST
LIMIT 20
"""


def load_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, SALES_TABLE)


def sales_with_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tabular.derive_age(load_sales(spark, tables_dir))


def group_sum_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sale price per (tax_class, zip_code)."""
    return tabular.group_sum(load_sales(spark, tables_dir))


def group_avg_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average sale year per (zip_code, tax_class)."""
    return tabular.group_avg(load_sales(spark, tables_dir))


def preview_top_n_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 groups of the total-sale-price report in key order."""
    return tabular.preview_top_n(group_sum_query(spark, tables_dir), tabular.SUM_KEYS, 20)


def derive_age_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Building age at sale for every sale."""
    return sales_with_age(spark, tables_dir).select("sale_id", "year_of_sale", "year_built", "age")


def filter_null_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales whose build year is missing."""
    return tabular.filter_null(load_sales(spark, tables_dir), "year_built").select(
        "sale_id", "year_of_sale")


def drop_all_null_rows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales with at least one of the five report columns set, keeping only those columns."""
    return tabular.drop_all_null_rows(load_sales(spark, tables_dir), CLEANUP_COLUMNS,
                                      keep=("sale_id",))


def schema_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names and types of the sales table with the derived age last."""
    return tabular.schema_report(sales_with_age(spark, tables_dir))


def null_profile_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count and ratio of every sales column and of the derived age."""
    return tabular.null_profile(sales_with_age(spark, tables_dir))


def select_sparse_columns_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten columns with some, but less than half, NULLs."""
    return tabular.select_sparse_columns(sales_with_age(spark, tables_dir))


def row_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before and after the sparse-column cleanup."""
    sales = sales_with_age(spark, tables_dir)
    chosen = tabular.choose_sparse_columns(tabular.null_profile(sales))
    return tabular.row_counts(sales, chosen)


def sales_report_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """The whole sales analysis, writing its reports under ``out_dir``.

    Writes ``avg_sale_year_by_zip_tax``, ``total_sale_price_by_tax_zip`` and
    ``sparse_columns_cleaned`` and ``row_counts`` as Parquet, prints the schema, a 5-row preview and the row counts,
    and returns the NULL profile with a ``selected`` flag per column.
    """
    sales = sales_with_age(spark, tables_dir)
    sales.printSchema()
    sales.show(5)

    # Both reports share their key set and the NULL profile is a sum of per-group NULL counts,
    # so one grouped pass over the sales feeds all three. The per-group table (one row per
    # zip code and tax class) is written once and the reports are read from it.
    tabular.grouped_reports(sales).write.mode("overwrite").parquet(f"{out_dir}/_groups")
    groups = spark.read.parquet(f"{out_dir}/_groups")
    averages, totals, profile = tabular.reports_from_groups(groups, sales.columns)
    averages.write.mode("overwrite").parquet(f"{out_dir}/avg_sale_year_by_zip_tax")
    totals.write.mode("overwrite").parquet(f"{out_dir}/total_sale_price_by_tax_zip")
    profile.write.mode("overwrite").parquet(f"{out_dir}/null_profile")
    profile = spark.read.parquet(f"{out_dir}/null_profile")
    chosen = tabular.choose_sparse_columns(profile)

    tabular.drop_all_null_rows(sales, chosen).write.mode("overwrite").parquet(
        f"{out_dir}/sparse_columns_cleaned")
    # Both counts come from Parquet footers, not from another pass over the rows.
    before = sales.count()
    after = spark.read.parquet(f"{out_dir}/sparse_columns_cleaned").count()
    print(f"rows before cleanup: {before}, after: {after}")
    spark.createDataFrame([(before, after)], "rows_before long, rows_after long").write.mode(
        "overwrite").parquet(f"{out_dir}/row_counts")

    return profile.withColumn("selected", F.col("column_name").isin(chosen)).orderBy("position")


def sales_report_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole sales analysis, writing its reports to a fresh folder of the checkpoint dir."""
    from quarry.session import scratch_path
    return sales_report_job(spark, tables_dir, scratch_path(spark, "sales_report"))


def repeated_sales(sales: DataFrame) -> DataFrame:
    """Sales listed before under a lower id: ``sale_id`` and the ``first_sale_id`` of the same sale.

    The same sale agrees in block, lot, apartment, date and price; a missing apartment or price
    agrees with a missing one, and rows without block, lot or date repeat nothing.
    """
    same = ["block", "lot", "apartment_number", "sale_date", "sale_price"]
    known = sales.where("block is not null and lot is not null and sale_date is not null")
    first = F.min("sale_id").over(Window.partitionBy(*same))
    return known.select("sale_id", first.alias("first_sale_id")).where("sale_id > first_sale_id")


def sales_repeats_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Find repeated sales, and write both grouped reports with and without them."""
    sales = sales_with_age(spark, tables_dir)
    repeated_sales(sales).write.mode("overwrite").parquet(f"{out_dir}/repeats")
    repeats = spark.read.parquet(f"{out_dir}/repeats")
    for name, rows in (("all", sales), ("distinct", sales.join(repeats, "sale_id", "left_anti"))):
        tabular.group_avg(rows).write.mode("overwrite").parquet(f"{out_dir}/{name}_avg_sale_year")
        tabular.group_sum(rows).write.mode("overwrite").parquet(f"{out_dir}/{name}_total_sale_price")
    return repeats


def sales_repeats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated sales, with the reports written to a fresh folder of the checkpoint dir."""
    from quarry.session import scratch_path
    return sales_repeats_job(spark, tables_dir, scratch_path(spark, "sales_repeats"))


def price_trend_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median sale price of every neighbourhood and year, and its change on the year before."""
    sales = load_table(spark, tables_dir, SALES_TABLE).where("sale_price > 0 and year_of_sale is not null")
    medians = sales.groupBy(F.upper(F.trim("neighborhood")).alias("neighborhood"), "year_of_sale").agg(
        F.count("*").alias("sales"), F.percentile("sale_price", 0.5).alias("median_price"))
    year = Window.partitionBy("neighborhood").orderBy("year_of_sale").rangeBetween(-1, -1)
    return medians.withColumn("change", F.col("median_price") / F.first("median_price").over(year) - 1)


#: Sales of every year as the register knew them at the end of each later year.
SALES_COMPLETENESS_SQL = """
WITH used AS (
  SELECT year_of_sale, sale_price, year(recorded_at) AS recorded FROM property_sales
  WHERE year_of_sale IS NOT NULL AND recorded_at IS NOT NULL),
cells AS (
  SELECT year_of_sale, unnest(range(year_of_sale, (SELECT max(recorded) + 1 FROM used))) AS known_by
  FROM (SELECT DISTINCT year_of_sale FROM used))
SELECT year_of_sale, known_by::INT AS known_by, count(*) FILTER (recorded <= known_by) AS sales,
       (sum(sale_price) FILTER (recorded <= known_by))::BIGINT AS total_sale_price,
       count(*) FILTER (recorded <= known_by) / count(*) AS share
FROM cells JOIN used USING (year_of_sale) GROUP BY ALL
"""


def sales_completeness(sales: DataFrame) -> DataFrame:
    """``year_of_sale, known_by, sales, total_sale_price, share``: how much of each year's sales the register
    held by the end of every year up to the latest one recorded.

    Sales are added up by year of sale and of entry, so all later steps see a few rows for each year.
    """
    # days since 1970 do not depend on the session's time zone
    recorded = F.year(F.date_from_unix_date(F.floor(F.unix_micros("recorded_at") / 86_400_000_000).cast("int")))
    entered = sales.where("year_of_sale is not null and recorded_at is not null").groupBy(
        "year_of_sale", F.greatest(recorded, "year_of_sale").alias("known_by"), recorded.alias("recorded")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("sale_price").alias("price"))
    latest = entered.agg(F.max("recorded").alias("latest"))
    years = entered.select("year_of_sale").distinct().join(F.broadcast(latest)).where("year_of_sale <= latest").select(
        "year_of_sale", F.explode(F.sequence("year_of_sale", "latest")).alias("known_by"))
    so_far = Window.partitionBy("year_of_sale").orderBy("known_by").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy("year_of_sale")
    yearly = entered.groupBy("year_of_sale", "known_by").agg(F.sum("sales").alias("sales"), F.sum("price").alias("price"))
    return years.join(yearly, ["year_of_sale", "known_by"], "left").select(
        "year_of_sale", "known_by", F.coalesce(F.sum("sales").over(so_far), F.lit(0)).alias("sales"),
        F.sum("price").over(so_far).alias("total_sale_price"), F.sum("sales").over(everything).alias("all")).select(
        "year_of_sale", "known_by", "sales", "total_sale_price", (F.col("sales") / F.col("all")).alias("share"))


def sales_completeness_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each year's sales total grows as late sales enter the register."""
    return sales_completeness(load_table(spark, tables_dir, "property_sales"))


#: Median price of the sales at most 500 m away in the 365 days before each sale.
COMPARABLE_SALES_SQL = """
WITH placed AS (
  SELECT sale_id, sale_price, sale_date, radians(latitude) AS lat, radians(longitude) AS lon FROM property_sales
  WHERE sale_date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
near AS (
  SELECT a.sale_id, b.sale_price FROM placed a JOIN placed b
  ON b.sale_date < a.sale_date AND b.sale_date >= a.sale_date - INTERVAL 8760 HOUR
  AND abs(a.lat - b.lat) < 0.0001
  WHERE b.sale_price > 0 AND 2 * 6371000 * asin(least(1, sqrt(
    sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= 500)
SELECT s.sale_id, count(near.sale_price) AS comparables, median(near.sale_price)::DOUBLE AS median_price
FROM property_sales s LEFT JOIN near USING (sale_id) GROUP BY s.sale_id
"""


def comparable_sales_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median price of nearby sales in the year before each sale, to check or replace its own price."""
    return nearby.comparable_sales(load_sales(spark, tables_dir))
