"""Comma-separated text with a header row, read with inferred column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_csv_with_header(spark: SparkSession, path: str, sep: str = ",",
                         infer_types: bool = True) -> DataFrame:
    """Header row as column names; types inferred from the values (int when every whole
    number fits 32 bits, else bigint; double for fractions; timestamps; otherwise string).
    An empty field is NULL. Inference reads the input once more, so production jobs that
    know their schema should pass it instead."""
    return (spark.read.option("header", True).option("inferSchema", infer_types)
            .option("sep", sep).option("nullValue", "").option("mode", "FAILFAST").csv(path))


def write_csv_with_header(df: DataFrame, path: str) -> None:
    """Write ``df`` as comma-separated text with a header row, NULL as an empty field."""
    df.write.mode("overwrite").option("header", True).option("nullValue", "").csv(path)


def checked_row_count(df: DataFrame, expected: int) -> int:
    """Count ``df`` and fail unless it has ``expected`` rows (nothing lost on the round trip)."""
    rows = df.count()
    if rows != expected:
        raise ValueError(f"read {rows} rows from text, expected {expected}")
    return rows
