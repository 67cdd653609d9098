"""Flat binary files written by Spark's own file writer.

A row's bytes go to the file as they are, followed by ``end``.  The write is
committed like any other Spark output, so failed or repeated tasks leave no
trace, and it works on every file system that Spark can write to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_flat(rows: DataFrame, column: str, end: bytes, path: str, rows_per_file: int = 0) -> None:
    """Write the binary ``column`` to new files in ``path``, with ``end``
    after each row."""
    writer = rows.select(F.col(column).cast("string")).write.option("encoding", "ISO-8859-1").option("lineSep", end.decode("latin-1"))
    writer.option("maxRecordsPerFile", rows_per_file).text(path)


def read_whole(spark, path: str) -> DataFrame:
    """``path, length, content`` of every file in ``path``."""
    return spark.read.format("binaryFile").load(path).select("path", "length", "content")
