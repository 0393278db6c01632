"""Raster operators over pixel tables ``(key, width, height, x, y, r, g, b)``.

A pixel table may hold any number of pictures. Neighbourhood operators never group a whole
picture into one task: a row pass is a window over ``(key, y)`` ordered by ``x``, and a column
pass is a window over ``(key, x div 2)`` ordered by ``(x, y)``, so a very large picture spreads
over as many tasks as it has rows or column pairs. The column-pass partitioning is reused by
the 2x2 downscale that follows it, so emboss + downscale costs two shuffles in total.
Where no downscale follows, pixels can be dealt into square tiles instead, together with the pixels
that border on a tile. Both passes then stay inside a tile, which takes one shuffle and one sort.

Neighbour values come from ``lag``/``lead`` guarded by the neighbour's coordinate, so a missing
pixel is treated like one outside the picture rather than shifting its neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions import clamp

#: The relief kernel, indexed ``K[dy + 1][dx + 1]`` and applied to the pixel at
#: ``(x + dx, y + dy)`` without flipping.
RELIEF_KERNEL = ((-2, -1, 0), (-1, 1, 1), (0, 1, 2))
#: Value of a tap outside the picture in the integer emboss, and the offset added to its sum.
RELIEF_PADDING = 128
RELIEF_OFFSET = 128
RELIEF_DIVISOR = 1
#: Grey level below which a pixel becomes black when thresholding.
BINARY_THRESHOLD = 150
#: A pixel is white for erosion when every channel exceeds this level.
WHITE_LEVEL = 200
#: Erosion radius: the neighbourhood is (2r + 1) x (2r + 1).
EROSION_RADIUS = 2

#: Side of the square tiles that pixels can be dealt into.
TILE_SIDE = 60
#: Difference between the numbers of a place and the one below it.
ROW_STEP = 2 ** 32

CHANNELS = ("r", "g", "b")
DEFAULT_KEY = "image_id"


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _base(df: DataFrame, key) -> list[Column]:
    return [F.col(k) for k in _keys(key)] + [F.col("width"), F.col("height")]


# --- point operators ---------------------------------------------------------------------

def intensity(df: DataFrame, key=DEFAULT_KEY) -> DataFrame:
    """``key, x, y, intensity = (r + g + b) div 3``."""
    return df.select(*[F.col(k) for k in _keys(key)], "x", "y",
                     F.expr("(r + g + b) div 3").cast("int").alias("intensity"))


def binarize(df: DataFrame, threshold: int = BINARY_THRESHOLD, key=DEFAULT_KEY) -> DataFrame:
    """0 on all channels where the grey level is below ``threshold``, else 255."""
    level = F.expr("(r + g + b) div 3")
    value = F.when(level < threshold, F.lit(0)).otherwise(F.lit(255))
    return df.select(*_base(df, key), "x", "y",
                     *[value.alias(c) for c in CHANNELS])


def to_unit(df: DataFrame, key=DEFAULT_KEY) -> DataFrame:
    """Channels divided by 255.0."""
    return df.select(*_base(df, key), "x", "y", *[(F.col(c) / 255.0).alias(c) for c in CHANNELS])


def quantize(df: DataFrame, key=DEFAULT_KEY) -> DataFrame:
    """Unit channels back to levels: ``clamp(floor(u * 255), 0, 255)``, truncating."""
    return df.select(*_base(df, key), "x", "y",
                     *[clamp(F.floor(F.col(c) * 255.0), 0, 255).cast("int").alias(c)
                       for c in CHANNELS])


# --- neighbourhood passes ----------------------------------------------------------------

def _tile(place: Column) -> Column:
    return F.floor(place / TILE_SIDE).cast("int")


def _in_tiles(df: DataFrame, key) -> DataFrame:
    """Every pixel in its own tile (``_tx``, ``_ty``) and in those that it borders on, so that a tile
    has all neighbours of its pixels. ``_at`` numbers the places of a picture row by row."""
    def tiles(c):
        return F.explode(F.array_distinct(F.array(_tile(F.col(c) - 1), _tile(F.col(c) + 1))))

    copies = df.select(*_base(df, key), "x", "y", *CHANNELS, tiles("x").alias("_tx")).select("*", tiles("y").alias("_ty"))
    # Pixels without a y are one row, in tiles of their own.
    at = F.coalesce(F.col("y"), F.lit(0)) * F.lit(ROW_STEP) + F.col("x")
    # Numbered after the shuffle, which then carries one column less.
    return copies.repartition(*_keys(key), "_tx", "_ty").withColumn("_at", at)


def _tile_window(key) -> Window:
    return Window.partitionBy(*_keys(key), "_tx", "_ty").orderBy("_at")


def _row_window(key) -> Window:
    return Window.partitionBy(*_keys(key), "y").orderBy("x")


def _column_window(key) -> Window:
    return Window.partitionBy(*_keys(key), "_xb").orderBy("x", "y")


def _kernel_row_sums(df: DataFrame, kernel, key, tiled: bool) -> DataFrame:
    """Row pass: for each channel and kernel row, the weighted sum of the in-bounds pixels
    to the left, at and to the right of every pixel (``_R{dy}_{c}``)."""
    extra = [F.expr("x div 2").cast("int").alias("_xb")]
    if tiled:
        df, w, at = _in_tiles(df, key), _tile_window(key), F.col("_at")
        before, after = F.lag("_at", 1).over(w), F.lead("_at", 1).over(w)
        left_ok, right_ok = before == at - 1, after == at + 1
        extra += ["_tx", "_ty", "_at", before.eqNullSafe(at).alias("_repeats"), after.eqNullSafe(at).alias("_repeated")]
    else:
        w = _row_window(key)
        left_ok = F.lag("x", 1).over(w) == F.col("x") - 1
        right_ok = F.lead("x", 1).over(w) == F.col("x") + 1
    cols = []
    for c in CHANNELS:
        left = F.when(left_ok, F.lag(c, 1).over(w)).otherwise(F.lit(0))
        right = F.when(right_ok, F.lead(c, 1).over(w)).otherwise(F.lit(0))
        for dy in (-1, 0, 1):
            weights = kernel[dy + 1]
            total = (F.lit(weights[0]) * left + F.lit(weights[1]) * F.col(c)
                     + F.lit(weights[2]) * right)
            cols.append(total.alias(f"_R{dy + 1}_{c}"))
    return df.select(*_base(df, key), "x", "y", *[F.col(c) for c in CHANNELS], *extra, *cols)


def _kernel_sums(df: DataFrame, kernel, key, tiled: bool = False) -> DataFrame:
    """Column pass: ``_S_{c}`` = sum over in-bounds taps of weight times level.

    Where a pixel is repeated, only its first row meets the pixel above and only its last the one below."""
    rows = _kernel_row_sums(df, kernel, key, tiled)
    if tiled:
        above, below = (_tile_window(key).rangeBetween(step, step) for step in (-ROW_STEP, ROW_STEP))
        up_ok = F.last("_at").over(above).isNotNull() & ~F.col("_repeats")
        down_ok = F.first("_at").over(below).isNotNull() & ~F.col("_repeated")
    else:
        w = _column_window(key)
        up_ok = (F.lag("x", 1).over(w) == F.col("x")) & (F.lag("y", 1).over(w) == F.col("y") - 1)
        down_ok = (F.lead("x", 1).over(w) == F.col("x")) & (F.lead("y", 1).over(w) == F.col("y") + 1)
    sums = []
    for c in CHANNELS:
        over = F.last(f"_R0_{c}").over(above) if tiled else F.lag(f"_R0_{c}", 1).over(w)
        under = F.first(f"_R2_{c}").over(below) if tiled else F.lead(f"_R2_{c}", 1).over(w)
        up, down = F.when(up_ok, over).otherwise(F.lit(0)), F.when(down_ok, under).otherwise(F.lit(0))
        sums.append((up + F.col(f"_R1_{c}") + down).alias(f"_S_{c}"))
    summed = rows.select("*", *sums)
    if tiled:
        summed = summed.where(_tile(F.col("x")).eqNullSafe(F.col("_tx")) & _tile(F.col("y")).eqNullSafe(F.col("_ty")))
    return summed.select(*_base(rows, key), "x", "y", "_xb", *CHANNELS, *[f"_S_{c}" for c in CHANNELS])


def in_bounds_weight(kernel=RELIEF_KERNEL) -> Column:
    """Sum of the kernel weights whose taps fall inside the picture, from the position alone."""
    x, y, w, h = F.col("x"), F.col("y"), F.col("width"), F.col("height")
    total = None
    for dy in (-1, 0, 1):
        for dx in (-1, 0, 1):
            weight = kernel[dy + 1][dx + 1]
            if weight == 0:
                continue
            inside = ((x + dx >= 0) & (x + dx < w) & (y + dy >= 0) & (y + dy < h))
            term = F.when(inside, F.lit(weight)).otherwise(F.lit(0))
            total = term if total is None else total + term
    return total if total is not None else F.lit(0)


def possible_weights(kernel=RELIEF_KERNEL) -> set[int]:
    """Every in-bounds weight sum a pixel can have, over all picture sizes and positions."""
    spans = [(-1, 0, 1), (0, 1), (-1, 0), (0,)]
    return {sum(kernel[dy + 1][dx + 1] for dy in rows for dx in cols)
            for rows in spans for cols in spans}


def weight_multiple(kernel=RELIEF_KERNEL) -> int:
    """Least common multiple of the non-zero in-bounds weight sums (60 for the relief kernel),
    so every normalised value times 255 times it is an integer."""
    out = 1
    for weight in possible_weights(kernel):
        if weight:
            out = out * abs(weight) // gcd(out, abs(weight))
    return out


def emboss(df: DataFrame, kernel=RELIEF_KERNEL, padding: int = RELIEF_PADDING,
           divisor: int = RELIEF_DIVISOR, offset: int = RELIEF_OFFSET,
           key=DEFAULT_KEY) -> DataFrame:
    """Integer emboss with grey padding: ``clamp(S div divisor + offset, 0, 255)`` per channel,
    where ``S`` is the kernel sum and taps outside the picture have level ``padding``."""
    return _emboss_columns(df, kernel, padding, divisor, offset, key).drop("_xb")


def _emboss_columns(df, kernel, padding, divisor, offset, key) -> DataFrame:
    sums = _kernel_sums(df, kernel, key)
    total_weight = sum(sum(row) for row in kernel)
    outside = F.lit(total_weight) - in_bounds_weight(kernel)
    # Taps outside the picture add padding * (their weights) to the in-bounds sum.
    full = sums.select(*_base(sums, key), "x", "y", "_xb",
                       *[(F.col(f"_S_{c}") + outside * F.lit(padding)).alias(f"_full_{c}")
                         for c in CHANNELS])
    # ``div`` truncates towards zero, and the division comes before the offset.
    out = [clamp(F.expr(f"_full_{c} div {int(divisor)}") + F.lit(offset), 0, 255)
           .cast("int").alias(c) for c in CHANNELS]
    return full.select(*_base(full, key), "x", "y", "_xb", *out)


def convolve_normalized(df: DataFrame, kernel=RELIEF_KERNEL, key=DEFAULT_KEY) -> DataFrame:
    """Normalised emboss on unit values: ``clamp(sum(w*v) / sum(w), 0, 1)`` over the in-bounds
    taps, the pixel's own value where the in-bounds weights sum to 0. Channels are doubles."""
    # A column of its own, so that the long expression is not repeated for every channel.
    sums = _kernel_sums(df, kernel, key, tiled=True).withColumn("_weight", in_bounds_weight(kernel))
    weight = F.col("_weight")
    out = []
    for c in CHANNELS:
        e = F.when(weight == 0, F.col(c) / 255.0).otherwise(
            clamp(F.col(f"_S_{c}") / (weight * F.lit(255.0)), 0.0, 1.0))
        out.append(e.alias(c))
    return sums.select(*_base(sums, key), "x", "y", *out)


def _convolve_scaled(df: DataFrame, kernel, key) -> tuple[DataFrame, int]:
    """Normalised emboss kept exact: each value times ``255 * L`` as an integer, where L is
    :func:`weight_multiple`, so later means and truncation need no floating point."""
    scale = weight_multiple(kernel)
    sums = _kernel_sums(df, kernel, key)
    weight = in_bounds_weight(kernel)
    out = []
    for c in CHANNELS:
        scaled = F.when(weight == 0, F.col(c) * F.lit(scale)).otherwise(
            clamp(F.col(f"_S_{c}") * (F.lit(scale) / weight).cast("long"), 0, 255 * scale))
        out.append(scaled.cast("long").alias(c))
    return sums.select(*_base(sums, key), "x", "y", "_xb", *out), scale


# --- downscale ---------------------------------------------------------------------------

def _blocks(df: DataFrame, key) -> DataFrame:
    """Pixels of complete 2x2 blocks only (an odd last row or column is dropped)."""
    cropped = df.filter((F.col("x") < F.expr("(width div 2) * 2"))
                        & (F.col("y") < F.expr("(height div 2) * 2")))
    if "_xb" not in df.columns:
        cropped = cropped.withColumn("_xb", F.expr("x div 2").cast("int"))
    return cropped


def _block_groups(df: DataFrame, key):
    return df.groupBy(*[F.col(k) for k in _keys(key)],
                      F.expr("width div 2").cast("int").alias("width"),
                      F.expr("height div 2").cast("int").alias("height"),
                      F.col("_xb").alias("x"), F.expr("y div 2").cast("int").alias("y"))


def downscale(df: DataFrame, key=DEFAULT_KEY) -> DataFrame:
    """Halve by the truncated mean of each 2x2 block; output is floor(w/2) x floor(h/2)."""
    grouped = _block_groups(_blocks(df, key), key)
    out = grouped.agg(*[F.sum(c).alias(f"_s_{c}") for c in CHANNELS],
                      F.count(F.lit(1)).alias("_n"))
    return out.select(*_keys(key), "width", "height", "x", "y",
                      *[F.expr(f"_s_{c} div _n").cast("int").alias(c) for c in CHANNELS])


def downscale_float(df: DataFrame, key=DEFAULT_KEY) -> DataFrame:
    """Halve by the exact mean of each 2x2 block of unit values (levels / 255)."""
    grouped = _block_groups(_blocks(df, key), key)
    out = grouped.agg(*[F.sum(c).alias(f"_s_{c}") for c in CHANNELS],
                      F.count(F.lit(1)).alias("_n"))
    return out.select(*_keys(key), "width", "height", "x", "y",
                      *[(F.col(f"_s_{c}") / (F.col("_n") * 255.0)).alias(c) for c in CHANNELS])


# --- erosion -----------------------------------------------------------------------------

def erode(df: DataFrame, radius: int = EROSION_RADIUS, white_level: int = WHITE_LEVEL,
          key=DEFAULT_KEY) -> DataFrame:
    """255 on all channels where the whole (2r+1)^2 neighbourhood lies inside the picture and
    is white (every channel above ``white_level``), else 0.

    Two separable range-window passes, each requiring a full count of 2r+1, so taps outside
    the picture count as not white and the border of width r is always black.
    """
    span = 2 * radius + 1
    white = ((F.col("r") > white_level) & (F.col("g") > white_level)
             & (F.col("b") > white_level)).cast("int")
    rows = Window.partitionBy(*_keys(key), "y").orderBy("x").rangeBetween(-radius, radius)
    cols = Window.partitionBy(*_keys(key), "x").orderBy("y").rangeBetween(-radius, radius)
    passed = df.select(*_base(df, key), "x", "y", white.alias("_white")).select(
        *_base(df, key), "x", "y",
        (F.sum("_white").over(rows) == span).cast("int").alias("_row_ok"))
    value = F.when(F.sum("_row_ok").over(cols) == span, F.lit(255)).otherwise(F.lit(0))
    return passed.select(*_base(df, key), "x", "y", *[value.alias(c) for c in CHANNELS])


# --- chains ------------------------------------------------------------------------------

def relief(df: DataFrame, key=DEFAULT_KEY) -> DataFrame:
    """Integer emboss then 2x downscale; clamping happens before averaging. The downscale
    reuses the emboss column-pass partitioning, so it adds no shuffle."""
    embossed = _emboss_columns(df, RELIEF_KERNEL, RELIEF_PADDING, RELIEF_DIVISOR,
                               RELIEF_OFFSET, key)
    return downscale(embossed, key)


def erosion(df: DataFrame, threshold: int = BINARY_THRESHOLD, radius: int = EROSION_RADIUS,
            key=DEFAULT_KEY) -> DataFrame:
    """Threshold to a 0/255 mask, then erode it at the original size."""
    return erode(binarize(df, threshold, key), radius, key=key)


def relief_float(df: DataFrame, kernel=RELIEF_KERNEL, key=DEFAULT_KEY) -> DataFrame:
    """Unit scaling, normalised emboss, exact 2x2 means and one final truncation to levels.

    Everything is integer arithmetic on values scaled by ``255 * L`` (see
    :func:`weight_multiple`), so the result does not depend on summation order.
    """
    scaled, scale = _convolve_scaled(df, kernel, key)
    grouped = _block_groups(_blocks(scaled, key), key)
    out = grouped.agg(*[F.sum(c).alias(f"_s_{c}") for c in CHANNELS],
                      F.count(F.lit(1)).alias("_n"))
    return out.select(*_keys(key), "width", "height", "x", "y",
                      *[clamp(F.expr(f"_s_{c} div (_n * {scale})"), 0, 255).cast("int").alias(c)
                        for c in CHANNELS])
