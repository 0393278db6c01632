"""A Spark data source that stores pictures as bitmap files, one file for each picture.

Every task writes its files into a folder of its own beside the target. When all tasks are done, the
folders of failed attempts go and one rename publishes the rest. So the target either does not exist or is
complete, whatever fails on the way.
"""

from __future__ import annotations

import struct
import uuid
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from quarry.session import ship_code_by_value
from quarry.sources import images


def file_system(path: str):
    """The file system of a path or URI, and the path within it."""
    from pyarrow import fs

    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def bitmap_header(width: int, height: int) -> bytes:
    """The header of an uncompressed 24-bit bitmap whose lowest row comes first."""
    size = (width * 3 + 3) // 4 * 4 * height
    return struct.pack("<2sIHHI", b"BM", 54 + size, 0, 0, 54) + struct.pack("<IiiHHIIiiII", 40, width, height, 1, 24, 0, size, 2835, 2835, 0, 0)


def blue_first(rgb: bytes, width: int) -> bytes:
    """One scanline as it stands in the file; missing pixels at its end are black."""
    line = bytearray((width * 3 + 3) // 4 * 4)
    for channel in range(3):
        line[channel:width * 3:3] = rgb[2 - channel::3].ljust(width, b"\0")
    return bytes(line)


@dataclass
class Written(WriterCommitMessage):
    """The folder that one successful task filled."""

    folder: str


class BitmapWriter(DataSourceWriter):
    def __init__(self, target: str):
        self.target = target.rstrip("/")
        self.unfinished = f"{self.target}.unfinished-{uuid.uuid4().hex}"
        store, path = file_system(self.target)
        if store.get_file_info(path).type.name != "NotFound":
            raise ValueError(f"{target} exists already")

    def write(self, iterator) -> Written:
        """Write the pictures of one task, whose scanlines come picture by picture from the lowest up."""
        store, base = file_system(self.unfinished)
        folder = uuid.uuid4().hex
        store.create_dir(f"{base}/{folder}")
        file, key, width, left = None, None, 0, 0

        def finish():
            if file is not None:
                for _ in range(left):
                    file.write(blue_first(b"", width))
                file.close()

        for row in iterator:
            if file is None or row.key != key:
                finish()
                key, width, left = row.key, row.width, row.height
                file = store.open_output_stream(f"{base}/{folder}/{quote(key, safe='')}.bmp")
                file.write(bitmap_header(width, left))
            while left > row.y + 1:
                file.write(blue_first(b"", width))
                left -= 1
            file.write(blue_first(bytes(row.rgb), width))
            left -= 1
        finish()
        return Written(folder)

    def commit(self, messages) -> None:
        from pyarrow import fs

        store, base = file_system(self.unfinished)
        store.create_dir(base)
        done = {message.folder for message in messages if message is not None}
        for info in store.get_file_info(fs.FileSelector(base)):
            if info.base_name not in done:
                store.delete_dir(info.path)
        store.move(base, file_system(self.target)[1])

    def abort(self, messages) -> None:
        store, base = file_system(self.unfinished)
        if store.get_file_info(base).type.name != "NotFound":
            store.delete_dir(base)


class BitmapFiles(DataSource):
    """Format ``bitmap_files``: rows are scanlines ``key, width, height, y, rgb``."""

    @classmethod
    def name(cls) -> str:
        return "bitmap_files"

    def writer(self, schema, overwrite: bool) -> BitmapWriter:
        if overwrite:
            raise ValueError("bitmap_files never replaces a folder; append to a new one")
        return BitmapWriter(self.options["path"])


def write_bitmap_files(pixels: DataFrame, out_dir: str, key: str = "image_id") -> None:
    """Write every picture of a pixel table to ``out_dir``, which must not exist yet.

    A coordinate without a row is black. Scanlines are put together first, so a task holds a single one.
    """
    ship_code_by_value()
    pixels.sparkSession.dataSource.register(BitmapFiles)
    lines = images.pixels_to_scanlines(pixels, key, contiguous=False)
    lines = lines.select(F.col(key).cast("string").alias("key"), "width", "height", "y", "rgb")
    lines.repartition("key").sortWithinPartitions("key", F.desc("y")).write.format("bitmap_files").mode("append").save(out_dir)


def read_bitmap_files(spark, folder: str) -> DataFrame:
    """``key, width, height, content`` of the files that :func:`write_bitmap_files` wrote."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    named = F.url_decode(F.regexp_extract("path", r"([^/]+)\.bmp$", 1))
    return images.bitmap_headers(files).select(named.alias("key"), "width", "height", F.col("_content").alias("content"))
