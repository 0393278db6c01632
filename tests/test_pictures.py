import datetime
import os

import pytest
from pyspark.sql import functions as F
from quarry.sources import bitmap_files
from tests.bitmaps import decode_bmp_24

FILES = "path string, modification_time timestamp, length long, content binary"
NOW = datetime.datetime(2020, 1, 1)


def files_frame(spark, items):
    return spark.createDataFrame([(p, NOW, len(c), bytearray(c)) for p, c in items], FILES)


def sample(w, h, seed=0):
    return [[((x * 37 + y * 11 + seed) % 256, (x * 5 + y * 53) % 256, (x * y + 7 * seed) % 256)
             for x in range(w)] for y in range(h)]


def as_dict(df):
    return {(r.path, r.x, r.y): (r.r, r.g, r.b) for r in df.collect()}


def test_exported_bitmaps_hold_every_pixel(spark, scratch):
    rows = [(i, w, h, x, y, (x * 40 + i) % 256, y * 30 % 256, 255 - x) for i, (w, h) in enumerate([(1, 1), (5, 3), (4, 1), (1, 7), (6, 6)])
            for x in range(w) for y in range(h)]
    missing = {(1, 2, 1), (1, 4, 2), (4, 5, 0), (4, 0, 5), *((4, x, 3) for x in range(6))}
    pixels = spark.createDataFrame([r for r in rows if (r[0], r[3], r[4]) not in missing],
                                   "image_id long, width int, height int, x int, y int, r int, g int, b int")
    bitmap_files.write_bitmap_files(pixels.repartition(5), f"{scratch}/out")
    got = {int(r.key): (r.width, r.height, decode_bmp_24(bytes(r.content))[-1]) for r in bitmap_files.read_bitmap_files(spark, f"{scratch}/out").collect()}
    assert got.keys() == set(range(5))
    for i, w, h, x, y, *rgb in rows:
        assert got[i][:2] == (w, h)
        assert got[i][2][x, y] == ((0, 0, 0) if (i, x, y) in missing else tuple(rgb))
    with pytest.raises(Exception, match="exists already"):
        bitmap_files.write_bitmap_files(pixels, f"{scratch}/out")


def test_failed_export_leaves_no_file(spark, scratch):
    pixels = spark.createDataFrame([(i, 2, 1, x, 0, 9, 9, 9) for i in range(20) for x in range(2)],
                                   "image_id long, width int, height int, x int, y int, r int, g int, b int")
    broken = pixels.withColumn("r", F.when(F.col("image_id") == 7, F.raise_error(F.lit("lost"))).otherwise(F.col("r")).cast("int"))
    with pytest.raises(Exception, match="lost"):
        bitmap_files.write_bitmap_files(broken, f"{scratch}/out")
    assert os.listdir(scratch) == []
