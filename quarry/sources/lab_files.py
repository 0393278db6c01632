"""Raw lab export files as numbered lines.

Large files are read in several splits, so no task sees where its first line stands in the file. Each
split's lines are counted instead, and the counts of the splits before it give every line its number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.session import scratch_path


def numbered_lines(text: DataFrame) -> DataFrame:
    """``file_name, line_no, line`` of text files, as ``spark.read.text`` gives them.

    Lines count from 1, empty ones included, and end at a line feed, a carriage return or both. The name
    comes from the column ``file_name``, as folders named ``file_name=...`` yield it, else from the file.
    """
    spark = text.sparkSession
    encoded = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    name = F.col("file_name") if "file_name" in text.columns else F.url_decode(encoded)
    # written once, so that the order of the lines is fixed from here on
    path = scratch_path(spark, "text")
    text.select(name.cast("string").alias("file_name"), F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place"),
                F.col("value").alias("line")).write.parquet(path)
    lines = spark.read.parquet(path)
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines")).select(
        "file", "split", "first", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    return lines.join(splits, ["file", "split"]).select(
        "file_name", (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"), "line")
