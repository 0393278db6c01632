"""How much of the files that wait in a folder one batch of a stream takes."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamReader

#: File bytes of one batch. A batch has fixed costs, so many small files share one.
BATCH_BYTES = 1 << 30


def limit_batches(reader: DataStreamReader, max_files: int | None = None) -> DataStreamReader:
    """Cut batches after ``max_files`` files or, if that is not given, after ``BATCH_BYTES``."""
    if max_files:
        return reader.option("maxFilesPerTrigger", max_files)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES)
