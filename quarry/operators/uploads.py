"""Uploaded picture files of mixed formats: PNG, GIF, baseline JPEG and bitmaps.

The bytes decide the format, not the name. A compressed picture can only be unpacked from its start, so
each file is decoded by one task; everything after that works on scanlines spread over the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.bands import levels
from quarry.session import ship_code_by_value
from quarry.sources import picture_codecs
from quarry.sources.images import bitmap_headers

#: Bytes of decoded scanlines handed on at once.
BATCH_BYTES = 4 << 20


def _raw_files(files: DataFrame) -> DataFrame:
    """Every file with what its bitmap header says; ``decoded`` tells complete bitmaps from the others."""
    heads = bitmap_headers(files)
    colours = F.when(F.col("_colours") == 0, 256).otherwise(F.col("_colours"))
    palette = F.when(F.col("decoded") & (F.col("_bpp") == 8), F.substring(
        "_content", (F.col("_header_size") + 15).cast("int"), (colours * 4).cast("int")))
    return heads.select("path", F.col("_content").alias("content"), F.col("decoded").alias("bitmap"), "width", "height",
                        F.col("_bpp").alias("bpp"), F.col("_stride").alias("stride"), F.col("_data_offset").alias("start"),
                        F.col("_bottom_up").alias("bottom_up"), palette.alias("palette"))


def _pictures(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes, np.ndarray | None]]:
    """(path, content, levels) of one file after the other; levels are None where a file is no complete picture."""
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            content = row["content"] or b""
            if row["bitmap"]:
                lines = content[row["start"]:row["start"] + row["stride"] * row["height"]]
                yield row["path"], content, levels(lines, row["width"], row["bpp"], row["stride"], row["bottom_up"], row["palette"])
            else:
                yield row["path"], content, picture_codecs.decode(content)


def decode_uploads(files: DataFrame) -> DataFrame:
    """Scanlines ``path, width, height, y, rgb`` of every file; one that is no complete picture gives a
    single row with only its path."""
    ship_code_by_value()

    def run(batches):
        for path, _, picture in _pictures(batches):
            if picture is None:
                yield pa.record_batch({"path": pa.array([path], pa.string()), "width": pa.nulls(1, pa.int32()),
                                       "height": pa.nulls(1, pa.int32()), "y": pa.nulls(1, pa.int32()),
                                       "rgb": pa.nulls(1, pa.binary())})
                continue
            height, width = picture.shape[:2]
            step = max(BATCH_BYTES // (3 * width), 1)
            for top in range(0, height, step):
                lines = [line.tobytes() for line in picture[top:top + step]]
                count = len(lines)
                yield pa.record_batch({"path": pa.array([path] * count, pa.string()), "width": pa.array([width] * count, pa.int32()),
                                       "height": pa.array([height] * count, pa.int32()),
                                       "y": pa.array(range(top, top + count), pa.int32()), "rgb": pa.array(lines, pa.binary())})

    return _raw_files(files).mapInArrow(run, "path string, width int, height int, y int, rgb binary")


def picture_digests(files: DataFrame) -> DataFrame:
    """``path, digest`` of every complete picture: equal for the same size and levels, whatever the format.

    The levels of a JPEG file depend on the decoder, so its digest is that of its bytes.
    """
    ship_code_by_value()

    def run(batches):
        for path, content, picture in _pictures(batches):
            if picture is not None:
                if content.startswith(b"\xff\xd8"):
                    digest = hashlib.sha256(b"file" + content)
                else:
                    digest = hashlib.sha256(b"levels %d %d " % picture.shape[:2])
                    digest.update(np.ascontiguousarray(picture))
                yield pa.record_batch({"path": pa.array([path], pa.string()), "digest": pa.array([digest.digest()], pa.binary())})

    return _raw_files(files).mapInArrow(run, "path string, digest binary")


def picture_copies(files: DataFrame) -> DataFrame:
    """``path, first_path, copies`` of every complete picture: the lowest path that shows the same picture,
    and how many files show it."""
    digests = picture_digests(files)
    # a picture that very many files show is counted in parts and never gathered in one task
    groups = digests.groupBy("digest").agg(F.min("path").alias("first_path"), F.count(F.lit(1)).alias("copies"))
    return digests.join(groups, "digest").select("path", "first_path", "copies")
