"""Table analysis of the property-sales register: derived age, grouped reports, NULL profile
and sparse-column cleanup.

All profiling is one aggregate over the table (a single scan, partial aggregation per task), so
it costs the same as one ``count`` however many columns the table has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import col_of

SALE_YEAR = "year_of_sale"
BUILT_YEAR = "year_built"
AGE = "age"

#: Key and value columns of the two grouped reports.
AVG_KEYS = ("zip_code", "tax_class")
SUM_KEYS = ("tax_class", "zip_code")

#: Columns qualify for the sparse-column cleanup when their NULL ratio lies strictly inside
#: these bounds; at most this many are kept, in table order.
SPARSE_LOWER = 0.0
SPARSE_UPPER = 0.5
SPARSE_LIMIT = 10


def derive_age(df: DataFrame, sale_year: str = SALE_YEAR, built_year: str = BUILT_YEAR,
               out: str = AGE) -> DataFrame:
    """Add ``age = sale_year - built_year`` as int; NULL when either side is NULL.

    No cleaning: a build year of 0 gives ages near 2000 and negative ages stay.
    """
    return df.withColumn(out, (col_of(sale_year) - col_of(built_year)).cast("int"))


def filter_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL (NaN and 0 are values)."""
    return df.filter(col_of(column).isNull())


def _ordered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.orderBy(*[col_of(k).asc_nulls_first() for k in keys])


def group_avg(df: DataFrame, keys: Sequence[str] = AVG_KEYS, value: str = SALE_YEAR,
              out: str = "avg_sale_year") -> DataFrame:
    """Mean of ``value`` per group of ``keys`` as stored; NULL keys form their own groups.

    Ordered by the keys ascending, NULLs first.
    """
    grouped = df.groupBy(*[col_of(k) for k in keys]).agg(F.avg(col_of(value)).alias(out))
    return _ordered(grouped, keys)


def group_sum(df: DataFrame, keys: Sequence[str] = SUM_KEYS, value: str = "sale_price",
              out: str = "total_sale_price") -> DataFrame:
    """Sum of ``value`` per group of ``keys`` as stored; NULL when every value is NULL."""
    grouped = df.groupBy(*[col_of(k) for k in keys]).agg(F.sum(col_of(value)).alias(out))
    return _ordered(grouped, keys)


def preview_top_n(df: DataFrame, keys: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in key order (NULLs first): a top-k, so each task keeps only n rows."""
    return _ordered(df, keys).limit(n)


def schema_report(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name and Spark SQL type name."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    schema = T.StructType([
        T.StructField("position", T.IntegerType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def _unpivot_null_counts(wide: DataFrame, names: Sequence[str]) -> DataFrame:
    """``rows, n0, n1, ...`` (one row) to one row per column, in table order."""
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 F.col(f"n{i}").alias("null_count"))
        for i, c in enumerate(names)
    ])
    long = wide.select("rows", F.inline(entries))
    return long.select(
        F.col("position").cast("int").alias("position"),
        "column_name",
        F.col("null_count").cast("long").alias("null_count"),
        F.try_divide(F.col("null_count").cast("double"), F.col("rows")).alias("null_ratio"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count and ratio of every column, in table order, from one aggregate.

    NaN and empty text are values. The ratio is count / rows, NULL for an empty table.
    """
    names = df.columns
    counts = [F.count_if(col_of(c).isNull()).alias(f"n{i}") for i, c in enumerate(names)]
    return _unpivot_null_counts(df.agg(F.count(F.lit(1)).alias("rows"), *counts), names)


def grouped_reports(df: DataFrame, keys: Sequence[str] = AVG_KEYS, avg_value: str = SALE_YEAR,
                    sum_value: str = "sale_price") -> DataFrame:
    """One pass over the table feeding both grouped reports and the NULL profile.

    Per group of ``keys`` (NULL keys their own groups): ``avg_sale_year``,
    ``total_sale_price``, the row count ``_rows`` and the NULL count ``_n<i>`` of every column.
    The result has one row per group, so it is small however large the table is; see
    :func:`reports_from_groups`.
    """
    names = df.columns
    return df.groupBy(*[col_of(k) for k in keys]).agg(
        F.avg(col_of(avg_value)).alias("avg_sale_year"),
        F.sum(col_of(sum_value)).alias("total_sale_price"),
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(col_of(c).isNull()).alias(f"_n{i}") for i, c in enumerate(names)])


def reports_from_groups(groups: DataFrame, names: Sequence[str],
                        avg_keys: Sequence[str] = AVG_KEYS,
                        sum_keys: Sequence[str] = SUM_KEYS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(group_avg, group_sum, null_profile) of the table summarised by :func:`grouped_reports`;
    ``names`` are the table's columns. The profile adds up the per-group NULL counts."""
    averages = _ordered(groups.select(*[col_of(k) for k in avg_keys], "avg_sale_year"), avg_keys)
    totals = _ordered(groups.select(*[col_of(k) for k in sum_keys], "total_sale_price"), sum_keys)
    wide = groups.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"),
                      *[F.coalesce(F.sum(f"_n{i}"), F.lit(0)).alias(f"n{i}")
                        for i in range(len(names))])
    return averages, totals, _unpivot_null_counts(wide, names)


def sparse_column_filter(profile: DataFrame, lower: float = SPARSE_LOWER,
                         upper: float = SPARSE_UPPER, limit: int = SPARSE_LIMIT) -> DataFrame:
    """Profile rows with ``lower < ratio < upper``, the first ``limit`` by position."""
    chosen = profile.filter((F.col("null_ratio") > lower) & (F.col("null_ratio") < upper))
    return chosen.orderBy("position").limit(limit).select("position", "column_name")


def _chosen_rows(profile: DataFrame, lower: float, upper: float, limit: int) -> list:
    rows = sparse_column_filter(profile, lower, upper, limit).collect()
    if not rows:
        raise ValueError(
            f"no column has a NULL ratio strictly between {lower} and {upper}; "
            "the sparse-column cleanup has nothing to keep")
    return rows


def choose_sparse_columns(profile: DataFrame, lower: float = SPARSE_LOWER,
                          upper: float = SPARSE_UPPER, limit: int = SPARSE_LIMIT) -> list[str]:
    """Names of the chosen columns (at most ``limit`` names reach the driver).

    Raises ``ValueError`` when no column qualifies, since the cleanup would keep nothing.
    """
    return [r["column_name"] for r in _chosen_rows(profile, lower, upper, limit)]


def select_sparse_columns(df: DataFrame, lower: float = SPARSE_LOWER, upper: float = SPARSE_UPPER,
                          limit: int = SPARSE_LIMIT) -> DataFrame:
    """(position, column_name) of the chosen columns; fails clearly when none qualifies.

    The profile is one aggregate; only the (at most ``limit``) chosen names reach the driver.
    """
    rows = _chosen_rows(null_profile(df), lower, upper, limit)
    schema = T.StructType([T.StructField("position", T.IntegerType(), False),
                           T.StructField("column_name", T.StringType(), False)])
    return df.sparkSession.createDataFrame([(r["position"], r["column_name"]) for r in rows], schema)


def any_not_null(columns: Sequence[str]):
    """True when at least one of ``columns`` is not NULL (NaN counts as a value)."""
    cond = None
    for c in columns:
        term = col_of(c).isNotNull()
        cond = term if cond is None else cond | term
    return cond


def drop_all_null_rows(df: DataFrame, columns: Sequence[str],
                       keep: Sequence[str] = ()) -> DataFrame:
    """Keep only ``keep`` + ``columns``, dropping rows where every one of ``columns`` is NULL.

    Unlike ``dropna(how='all')`` a NaN is a value here, not a missing one.
    """
    if not columns:
        raise ValueError("drop_all_null_rows needs at least one column")
    return df.select(*[col_of(c) for c in [*keep, *columns]]).filter(any_not_null(columns))


def row_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: total rows and rows kept by :func:`drop_all_null_rows`, in one scan."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"),
                  F.count_if(any_not_null(columns)).alias("kept_rows"))
