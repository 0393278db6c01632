import os

from pyspark.sql import functions as F
from quarry.streaming import arrivals, relief_images, sales_totals
from tests.bitmaps import encode_bmp

SALES = "sale_id long, tax_class string, zip_code int, sale_price long"


def test_sales_totals_survive_a_restart(spark, scratch):
    rows = [(1, "1", 11201, 100), (2, " 2 ", 11201, 5), (3, "2", 11201, None), (4, None, None, 7),
            (5, "1", 11201, 0), (6, "2", 11201, None), (7, None, None, 3), (8, "1", 0, 2)]
    df = spark.createDataFrame(rows, SALES)
    source, ckpt, result = (os.path.join(scratch, n) for n in ("in", "ckpt", "out"))
    df.filter("sale_id <= 4").repartition(2).write.mode("append").parquet(source)
    sales_totals.start_sales_totals(spark, source, df.schema, ckpt, result,
                                    max_files_per_trigger=1).awaitTermination()
    first = {(r.tax_class, r.zip_code): r.total_sale_price
             for r in sales_totals.read_sales_totals(spark, result).collect()}
    assert first[("1", 11201)] == 100
    # What a batch had written when it was cut short is never read.
    df.select("tax_class", "zip_code", F.lit(0).alias("total_sale_price")).write.parquet(f"{result}/totals-99-unfinished")
    assert first == {(r.tax_class, r.zip_code): r.total_sale_price
                     for r in sales_totals.read_sales_totals(spark, result).collect()}
    # Restart with the same checkpoint after more files arrive: earlier files are not re-read.
    df.filter("sale_id > 4").repartition(3).write.mode("append").parquet(source)
    sales_totals.start_sales_totals(spark, source, df.schema, ckpt, result).awaitTermination()
    sales_totals.start_sales_totals(spark, source, df.schema, ckpt, result).awaitTermination()
    final = {(r.tax_class, r.zip_code): r.total_sale_price
             for r in sales_totals.read_sales_totals(spark, result).collect()}
    assert final == {("1", 11201): 100, (" 2 ", 11201): 5, ("2", 11201): None, (None, None): 10,
                     ("1", 0): 2}


def test_bytes_set_the_batch(spark, scratch, monkeypatch):
    source, ckpt, out = (os.path.join(scratch, n) for n in ("in", "ckpt", "out"))
    os.makedirs(source)
    picture = encode_bmp([[(x, y, 0) for x in range(8)] for y in range(8)])
    for i in range(6):
        with open(os.path.join(source, f"{i}.bmp"), "wb") as f:
            f.write(picture)
    monkeypatch.setattr(arrivals, "BATCH_BYTES", 3 * len(picture))
    relief_images.start_relief_stream(spark, source, ckpt, out).awaitTermination()
    assert sorted(n for n in os.listdir(out) if n.startswith("batch")) == ["batch=0", "batch=1"]
    assert relief_images.read_relief_results(spark, out).count() == 6 * 16
