"""Filters for picture files that never turn pixels into rows.

A picture is cut into bands of scanlines, each with the rows above and below that its filter looks at.
Bands are spread over the cluster once and filtered as arrays, so one huge picture keeps many tasks
busy and a small one is a single row. Results equal those of the pixel operators in ``raster``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators import raster
from quarry.session import ship_code_by_value
from quarry.sources.images import bitmap_headers

#: File bytes of one band, without its neighbouring rows.
BAND_BYTES = 4 << 20
SCANLINES = "path string, width int, height int, y int, rgb binary"


def picture_bands(files: DataFrame, reach: int, band_bytes: int = BAND_BYTES) -> DataFrame:
    """Raw bands of every decodable file: scanlines ``top`` to ``top + rows`` and up to ``reach`` more on
    either side, starting with scanline ``first``. Bands hold an even number of rows, so 2x2 blocks stay whole."""
    heads = bitmap_headers(files).where("decoded").withColumn(
        "_rows", F.greatest(F.lit(2), F.floor(F.lit(band_bytes) / F.col("_stride") / 2).cast("int") * 2))

    def band(top):
        first = F.greatest(top - reach, F.lit(0))
        last = F.least(top + F.col("_rows") + reach, F.col("height"))
        start = F.when(F.col("_bottom_up"), F.col("height") - last).otherwise(first)
        return F.struct(top.alias("top"), first.alias("first"), F.least("_rows", F.col("height") - top).alias("rows"), F.substring(
            "_content", (F.col("_data_offset") + start * F.col("_stride") + 1).cast("int"),
            ((last - first) * F.col("_stride")).cast("int")).alias("raw"))

    colours = F.when(F.col("_colours") == 0, 256).otherwise(F.col("_colours"))
    palette = F.when(F.col("_bpp") == 8, F.substring(
        "_content", (F.col("_header_size") + 15).cast("int"), (colours * 4).cast("int")))
    bands = heads.select(
        "path", "width", "height", F.col("_bpp").cast("int").alias("bpp"), F.col("_bottom_up").alias("bottom_up"),
        F.col("_stride").cast("int").alias("stride"), palette.alias("palette"),
        F.inline(F.transform(F.sequence(F.lit(0), F.col("height") - 1, F.col("_rows")), band)))
    return bands.repartition("path", "top").sortWithinPartitions("path", "top")


def levels(raw: bytes, width: int, bpp: int, stride: int, bottom_up: bool, palette: bytes | None) -> np.ndarray:
    """Red, green and blue of every pixel of a band, the top row first."""
    lines = np.frombuffer(raw, np.uint8).reshape(-1, stride)
    if bpp == 8:
        # indexes past the end of a short palette are black
        colours = np.zeros((257, 4), np.uint8)
        known = np.frombuffer(palette + b"\0", np.uint8)
        known = known[:min(len(known) // 4, 256) * 4].reshape(-1, 4)
        colours[:len(known)] = known
        pixels = colours[lines[:, :width], 2::-1]
    else:
        size = bpp // 8
        pixels = lines[:, :width * size].reshape(-1, width, size)[:, :, 2::-1]
    return pixels[::-1] if bottom_up else pixels


def _taps(band: np.ndarray, outside: int, own: slice) -> np.ndarray:
    """Sum of the relief kernel's taps for the band's own rows; pixels outside have one value."""
    padded = np.full((len(band) + 2, band.shape[1] + 2, band.shape[2]), outside, np.int32)
    padded[1:-1, 1:-1] = band
    rows, columns = own.stop - own.start, band.shape[1]
    total = np.zeros((rows, columns, band.shape[2]), np.int32)
    for dy, weights in enumerate(raster.RELIEF_KERNEL):
        for dx, weight in enumerate(weights):
            if weight:
                total += weight * padded[own.start + dy:own.start + dy + rows, dx:dx + columns]
    return total


def _blocks(values: np.ndarray) -> np.ndarray:
    """Sums of the complete 2x2 blocks."""
    rows, columns = values.shape[0] // 2 * 2, values.shape[1] // 2 * 2
    values = values[:rows, :columns]
    return values[::2, ::2] + values[1::2, ::2] + values[::2, 1::2] + values[1::2, 1::2]


def relief(band: np.ndarray, own: slice) -> np.ndarray:
    """Emboss with grey padding, then halve by truncated means."""
    embossed = np.clip(_taps(band, raster.RELIEF_PADDING, own) + raster.RELIEF_OFFSET, 0, 255)
    return _blocks(embossed) // 4


def relief_float(band: np.ndarray, own: slice) -> np.ndarray:
    """Emboss normalised by the weights inside the picture, halve exactly, truncate once at the end.

    Values are whole multiples of 1 / (255 * scale), so nothing is rounded on the way.
    """
    scale = raster.weight_multiple()
    weight = _taps(np.ones((*band.shape[:2], 1), np.int32), 0, own)
    factor = np.where(weight == 0, 0, scale // np.where(weight == 0, 1, weight))
    scaled = np.where(weight == 0, band[own].astype(np.int32) * scale,
                      np.clip(_taps(band, 0, own) * factor, 0, 255 * scale))
    return np.clip(_blocks(scaled) // (4 * scale), 0, 255)


def erosion(band: np.ndarray, own: slice) -> np.ndarray:
    """Threshold to black and white, then keep the pixels whose whole neighbourhood is white.

    Each row of the mask is one long integer with a bit for every pixel, so shifts and ANDs work on
    whole rows. Bits from outside the picture are zero.
    """
    reach = raster.EROSION_RADIUS
    width = band.shape[1]
    white = band.astype(np.int32).sum(axis=2) // 3 >= raster.BINARY_THRESHOLD
    size = (width + 7) // 8
    rows = []
    for packed in np.packbits(white, axis=1):
        row = whole = int.from_bytes(packed.tobytes(), "big")
        for shift in range(1, reach + 1):
            row &= (whole << shift) & (whole >> shift)
        rows.append(row)
    rows = [0] * reach + rows + [0] * reach
    out = bytearray()
    for at in range(own.start, own.stop):
        row = rows[at]
        for other in rows[at + 1:at + 2 * reach + 1]:
            row &= other
        out += row.to_bytes(size, "big")
    bits = np.unpackbits(np.frombuffer(bytes(out), np.uint8).reshape(-1, size), axis=1, count=width)
    return np.repeat(bits[:, :, None] * np.uint8(255), 3, axis=2)


def filter_files(files: DataFrame, transform: Callable[[np.ndarray, slice], np.ndarray], reach: int,
                 halves: bool, band_bytes: int = BAND_BYTES) -> DataFrame:
    """Filtered pictures as scanlines ``path, width, height, y, rgb``.

    ``transform`` takes a band and the slice of its own rows, and looks ``reach`` rows beyond them. With
    ``halves`` its result has half the size. Files that are no complete bitmap give no rows.
    """
    ship_code_by_value()
    factor = 2 if halves else 1

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                band = levels(row["raw"], row["width"], row["bpp"], row["stride"], row["bottom_up"], row["palette"])
                above = row["top"] - row["first"]
                result = transform(band, slice(above, above + row["rows"])).astype(np.uint8)
                count = len(result) if result.size else 0
                yield pa.record_batch({
                    "path": pa.array([row["path"]] * count, pa.string()),
                    "width": pa.array([row["width"] // factor] * count, pa.int32()),
                    "height": pa.array([row["height"] // factor] * count, pa.int32()),
                    "y": pa.array(np.arange(count) + row["top"] // factor, pa.int32()),
                    "rgb": pa.array([line.tobytes() for line in result[:count]], pa.binary())})

    return picture_bands(files, reach, band_bytes).mapInArrow(run, SCANLINES)


def relief_files(files: DataFrame, **options) -> DataFrame:
    return filter_files(files, relief, 1, True, **options)


def relief_float_files(files: DataFrame, **options) -> DataFrame:
    return filter_files(files, relief_float, 1, True, **options)


def erosion_files(files: DataFrame, **options) -> DataFrame:
    return filter_files(files, erosion, raster.EROSION_RADIUS, False, **options)
