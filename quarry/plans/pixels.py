"""Queries over the decoded pixel table ``image_pixels``: one row per pixel of any number of
pictures, keyed by ``image_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import raster, regions
from quarry.plans.catalog import load_table
from quarry.session import scratch_path

PIXEL_TABLE = "image_pixels"


def load_pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, PIXEL_TABLE)


def image_emboss_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer relief emboss with grey padding of every picture."""
    return raster.emboss(load_pixels(spark, tables_dir))


def image_convolve_normalized_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emboss on unit values, normalised by the in-bounds kernel weight."""
    return raster.convolve_normalized(load_pixels(spark, tables_dir))


def image_downscale_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every picture halved by truncated 2x2 means."""
    return raster.downscale(load_pixels(spark, tables_dir))


def image_downscale_float_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every picture halved by exact 2x2 means of unit values."""
    return raster.downscale_float(load_pixels(spark, tables_dir))


def image_intensity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted grey level of every pixel."""
    return raster.intensity(load_pixels(spark, tables_dir))


def image_binarize_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pixel thresholded to black or white at grey level 150."""
    return raster.binarize(load_pixels(spark, tables_dir))


def image_erode_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """White areas eroded with a 5x5 neighbourhood."""
    return raster.erode(load_pixels(spark, tables_dir))


def image_to_unit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel levels scaled to unit values."""
    return raster.to_unit(load_pixels(spark, tables_dir))


def relief_chain_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emboss then halve every picture."""
    return raster.relief(load_pixels(spark, tables_dir))


def erosion_chain_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threshold at 150 then erode at the original size."""
    return raster.erosion(load_pixels(spark, tables_dir))


def white_regions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place and size of every white object that thresholding and erosion leave."""
    return regions.white_regions(erosion_chain_query(spark, tables_dir), scratch_path(spark, "regions"))


def relief_float_chain_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit scaling, normalised emboss, exact halving, one final truncation."""
    return raster.relief_float(load_pixels(spark, tables_dir))


# DuckDB statements of the results, written in gather form (each output pixel looks up its
# neighbours with a left join) rather than the window passes used above.

_TAPS = """taps(dx, dy, w) AS (VALUES (-1, -1, -2), (0, -1, -1), (1, -1, 0), (-1, 0, -1), (0, 0, 1),
                            (1, 0, 1), (-1, 1, 0), (0, 1, 1), (1, 1, 2))"""

_GATHER = f"""
WITH {_TAPS},
gathered AS (
  SELECT p.image_id, p.width, p.height, p.x, p.y, p.r AS r0, p.g AS g0, p.b AS b0, t.w,
         q.r, q.g, q.b, q.r IS NOT NULL AS inside
  FROM image_pixels p CROSS JOIN taps t
  LEFT JOIN image_pixels q ON q.image_id = p.image_id AND q.x = p.x + t.dx AND q.y = p.y + t.dy),
sums AS (
  SELECT image_id, width, height, x, y, r0, g0, b0,
         sum(w * coalesce(r, 128)) AS pr, sum(w * coalesce(g, 128)) AS pg,
         sum(w * coalesce(b, 128)) AS pb,
         sum(CASE WHEN inside THEN w * r ELSE 0 END) AS sr,
         sum(CASE WHEN inside THEN w * g ELSE 0 END) AS sg,
         sum(CASE WHEN inside THEN w * b ELSE 0 END) AS sb,
         sum(CASE WHEN inside THEN w ELSE 0 END) AS sw
  FROM gathered GROUP BY image_id, width, height, x, y, r0, g0, b0),
embossed AS (
  SELECT image_id, width, height, x, y,
         greatest(0, least(255, pr + 128)) AS r, greatest(0, least(255, pg + 128)) AS g,
         greatest(0, least(255, pb + 128)) AS b
  FROM sums),
scaled AS (
  SELECT image_id, width, height, x, y,
         CASE WHEN sw = 0 THEN 60 * r0 ELSE greatest(0, least(15300, sr * (60 // sw))) END AS r,
         CASE WHEN sw = 0 THEN 60 * g0 ELSE greatest(0, least(15300, sg * (60 // sw))) END AS g,
         CASE WHEN sw = 0 THEN 60 * b0 ELSE greatest(0, least(15300, sb * (60 // sw))) END AS b
  FROM sums)
"""


def _halved(source: str, value: str) -> str:
    return f"""
SELECT image_id, width // 2 AS width, height // 2 AS height, x // 2 AS x, y // 2 AS y,
       {value.format(c='r')} AS r, {value.format(c='g')} AS g, {value.format(c='b')} AS b
FROM {source}
WHERE x < (width // 2) * 2 AND y < (height // 2) * 2
GROUP BY image_id, width // 2, height // 2, x // 2, y // 2
"""


def _eroded(source: str) -> str:
    return f"""
, offsets AS (SELECT a.d AS dx, b.d AS dy FROM range(-2, 3) a(d), range(-2, 3) b(d)),
around AS (
  SELECT p.image_id, p.width, p.height, p.x, p.y,
         count(*) FILTER (WHERE q.r > 200 AND q.g > 200 AND q.b > 200) AS white
  FROM {source} p CROSS JOIN offsets o
  LEFT JOIN {source} q ON q.image_id = p.image_id AND q.x = p.x + o.dx AND q.y = p.y + o.dy
  GROUP BY p.image_id, p.width, p.height, p.x, p.y)
SELECT image_id, width, height, x, y, CASE WHEN white = 25 THEN 255 ELSE 0 END AS r,
       CASE WHEN white = 25 THEN 255 ELSE 0 END AS g, CASE WHEN white = 25 THEN 255 ELSE 0 END AS b
FROM around
"""


_BINARIZED = """
WITH binarized AS (
  SELECT image_id, width, height, x, y,
         CASE WHEN (r + g + b) // 3 < 150 THEN 0 ELSE 255 END AS r,
         CASE WHEN (r + g + b) // 3 < 150 THEN 0 ELSE 255 END AS g,
         CASE WHEN (r + g + b) // 3 < 150 THEN 0 ELSE 255 END AS b
  FROM image_pixels)
"""

#: Integer relief emboss.
IMAGE_EMBOSS_SQL = _GATHER + "SELECT * FROM embossed"

#: Normalised emboss on unit values.
IMAGE_CONVOLVE_NORMALIZED_SQL = _GATHER + """
SELECT image_id, width, height, x, y,
       CASE WHEN sw = 0 THEN r0 / 255.0 ELSE greatest(0.0, least(1.0, sr / (255.0 * sw))) END AS r,
       CASE WHEN sw = 0 THEN g0 / 255.0 ELSE greatest(0.0, least(1.0, sg / (255.0 * sw))) END AS g,
       CASE WHEN sw = 0 THEN b0 / 255.0 ELSE greatest(0.0, least(1.0, sb / (255.0 * sw))) END AS b
FROM sums
"""

#: Truncated 2x2 means.
IMAGE_DOWNSCALE_SQL = _halved("image_pixels", "sum({c}) // count(*)")

#: Exact 2x2 means of unit values.
IMAGE_DOWNSCALE_FLOAT_SQL = _halved("image_pixels", "sum({c}) / (count(*) * 255.0)")

#: Grey level.
IMAGE_INTENSITY_SQL = "SELECT image_id, x, y, (r + g + b) // 3 AS intensity FROM image_pixels"

#: Threshold at grey level 150.
IMAGE_BINARIZE_SQL = _BINARIZED + "SELECT * FROM binarized"

#: 5x5 erosion with outside taps not white.
IMAGE_ERODE_SQL = "WITH unused AS (SELECT 1)" + _eroded("image_pixels")

#: Unit scaling.
IMAGE_TO_UNIT_SQL = """
SELECT image_id, width, height, x, y, r / 255.0 AS r, g / 255.0 AS g, b / 255.0 AS b
FROM image_pixels
"""

#: Emboss then truncated halving.
RELIEF_CHAIN_SQL = _GATHER + _halved("embossed", "sum({c}) // count(*)")

#: Threshold then erosion.
EROSION_CHAIN_SQL = _BINARIZED + _eroded("binarized")

#: Normalised emboss, exact halving and one truncation, in exact integers scaled by 255 * 60.
RELIEF_FLOAT_CHAIN_SQL = _GATHER + _halved(
    "scaled", "greatest(0, least(255, sum({c}) // (count(*) * 60)))")
