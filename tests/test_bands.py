"""Banded filters of picture files against the pixel operators."""

import random

import pytest

from quarry.operators import bands, raster
from tests.bitmaps import encode_bmp

CASES = {"relief": (bands.relief_files, raster.relief), "relief_float": (bands.relief_float_files, raster.relief_float),
         "erosion": (bands.erosion_files, raster.erosion)}


@pytest.fixture(scope="module")
def files(spark):
    random.seed(4)

    def picture(width, height, dark=0):
        return [[tuple(random.choice([dark, 190, 255, 255]) for _ in "rgb") for _ in range(width)] for _ in range(height)]

    palette = [tuple(random.randrange(256) for _ in "rgb") for _ in range(9)]
    indexes = [[random.randrange(12) for _ in range(7)] for _ in range(6)]
    rows = [(f"{w}x{h}", encode_bmp(picture(w, h, dark), top_down=h % 2 == 0, bpp=24 + 8 * (w % 2)))
            for w, h, dark in [(1, 1, 0), (1, 9, 0), (9, 1, 0), (2, 2, 0), (13, 8, 0), (8, 13, 0), (70, 33, 160), (65, 40, 160)]]
    rows += [("palette", encode_bmp(indexes, 8, palette=palette)), ("white", encode_bmp([[(255, 255, 255)] * 20] * 15)),
             ("cut", encode_bmp(picture(5, 5))[:-3]), ("text", b"BM no picture"), ("empty", b""), ("null", None)]
    return spark.createDataFrame(rows, "path string, content binary").repartition(3)


def test_one_shuffle(files):
    plan = bands.relief_files(files)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
