"""Tolerant parsing of semicolon-separated lab exports held as one row per text line.

Input rows are ``(line_id, file_name, line_no, line)``. In each file the line with the lowest
``line_no`` is the header. Every other line is split on ';': fewer than two fields is *short*;
otherwise the first two fields, trimmed of spaces, must be finite '.'-decimal numbers, else the
line is *unparsable*. Extra fields are ignored and repeated lines are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import finite_decimal

HEADER, VALID, SHORT, UNPARSABLE = "header", "valid", "short", "unparsable"

#: Output columns of the parsed measurements.
MEASUREMENT_COLUMNS = ("line_id", "file_name", "line_no", "creatinine", "hco3")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every input line with ``kind`` (header/valid/short/unparsable), the two parsed values
    and ``fields``: the raw ';'-fields joined by ','.

    The header of each file is found by a per-file minimum (partial aggregation, so a very large
    file costs no more than a small one) joined back; adaptive execution picks the join by size.
    """
    headers = lines.groupBy("file_name").agg(F.min("line_no").alias("_header_no"))
    return classify(lines.join(headers, "file_name"), F.col("line_no") == F.col("_header_no"), ("line_id", "file_name", "line_no"))


def classify(lines: DataFrame, is_header: Column, keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` of every line, with its ``kind``, values and fields."""
    parsed = lines.select(
        *keep, is_header.alias("_is_header"), F.split(F.col("line"), ";", -1).alias("_fields"),
    ).select(
        "*",
        finite_decimal(F.trim(F.get(F.col("_fields"), 0))).alias("creatinine"),
        finite_decimal(F.trim(F.get(F.col("_fields"), 1))).alias("hco3"),
    )
    kind = (F.when(F.col("_is_header"), F.lit(HEADER))
            .when(F.size("_fields") < 2, F.lit(SHORT))
            .when(F.col("creatinine").isNotNull() & F.col("hco3").isNotNull(), F.lit(VALID))
            .otherwise(F.lit(UNPARSABLE)))
    return parsed.select(
        *keep, kind.alias("kind"),
        F.when(kind == VALID, F.col("creatinine")).alias("creatinine"),
        F.when(kind == VALID, F.col("hco3")).alias("hco3"),
        F.array_join("_fields", ",").alias("fields"),
    )


def valid_measurements(classified: DataFrame) -> DataFrame:
    """The valid lines: ``line_id, file_name, line_no, creatinine, hco3``."""
    return classified.filter(F.col("kind") == VALID).select(*MEASUREMENT_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Lines that are neither header nor valid, with ``reason`` and the raw fields."""
    return classified.filter(F.col("kind").isin(SHORT, UNPARSABLE)).select(
        "line_id", "file_name", "line_no", F.col("kind").alias("reason"), "fields")


def file_summary(classified: DataFrame) -> DataFrame:
    """One row per file: all lines and the valid, short and unparsable counts."""
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == VALID).alias("valid_rows"),
        F.count_if(F.col("kind") == SHORT).alias("short_rows"),
        F.count_if(F.col("kind") == UNPARSABLE).alias("unparsable_rows"),
    )


def parse_measurements(lines: DataFrame) -> DataFrame:
    """Shortcut: the valid measurements of raw lab lines."""
    return valid_measurements(classify_lines(lines))
