"""Emboss-and-halve of picture files as they arrive in a folder, each file exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.operators import bands
from quarry.sources import images
from quarry.streaming.arrivals import limit_batches

BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


def start_relief_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str, out_dir: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the stream and return its ``StreamingQuery``.

    Each micro-batch decodes its new files (undecodable ones give no rows and do not stop the
    stream), embosses and halves them and writes the scanlines to ``out_dir/batch=<id>``,
    replacing that folder. The file source's log under ``checkpoint_dir`` is the durable
    record of processed files: a batch cut short by a stop is replayed with the same files
    after the restart and overwrites its own folder, so no picture is written twice.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    files = limit_batches(reader, max_files_per_trigger).load(source_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        bands.relief_files(batch).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    writer = files.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_relief_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """All pixels written so far: ``path, width, height, x, y, r, g, b``."""
    lines = spark.read.parquet(out_dir).drop("batch")
    return images.scanlines_to_pixels(lines, key="path")
