"""Running total sale price per (tax_class, zip_code) over sales files arriving in a folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators.tabular import SUM_KEYS
from quarry.streaming.arrivals import limit_batches

#: Columns of the list of versions.
VERSION = "batch long, folder string"


def sales_totals(sales: DataFrame) -> DataFrame:
    """The streaming aggregate: keys as stored, NULL keys their own groups, no watermark (a
    sale recorded years late still counts)."""
    return sales.groupBy(*SUM_KEYS).agg(F.sum("sale_price").alias("total_sale_price"))


def start_sales_totals(spark: SparkSession, source_dir: str, schema: StructType,
                       checkpoint_dir: str, result_dir: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None):
    """Start the stream and return its ``StreamingQuery``.

    The file source logs which files each batch read and the state store keeps the running
    sums, both under ``checkpoint_dir``. Each batch writes the complete current totals to a new
    folder of ``result_dir`` and, when that is whole, adds a row to the list of versions there. A
    reader takes the newest version listed, so it finds a whole table at any moment, also while a
    batch is written or after it was cut short. Older versions stay until someone removes them.
    """
    reader = limit_batches(spark.readStream.schema(schema), max_files_per_trigger)
    totals = sales_totals(reader.parquet(source_dir))

    def publish(batch: DataFrame, batch_id: int) -> None:
        folder = f"totals-{batch_id}-{uuid.uuid4().hex}"
        batch.write.parquet(f"{result_dir}/{folder}")
        version = batch.sparkSession.createDataFrame([(batch_id, folder)], VERSION)
        version.coalesce(1).write.mode("append").parquet(f"{result_dir}/versions")

    writer = (totals.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_sales_totals(spark: SparkSession, result_dir: str) -> DataFrame:
    """The newest complete result table, in key order."""
    newest = spark.read.schema(VERSION).parquet(f"{result_dir}/versions").orderBy(F.desc("batch"), "folder").first()
    table = spark.read.parquet(f"{result_dir}/{newest.folder}")
    return table.orderBy(*[F.col(k).asc_nulls_first() for k in SUM_KEYS])
