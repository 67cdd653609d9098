"""Token counts of the documents in flat token files without an index.

A token file is a run of fixed-width ids in which every document ends with a
separator id.  Files are scanned in blocks: one vectorized search per block
gives its separators, and a running sum over the blocks of a file numbers
the documents and joins those that cross block ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.byte_bpe import encode_texts
from reelrank.llm.flat_files import write_flat

BLOCK_TOKENS = 1 << 22


def write_token_files(docs: DataFrame, ranks: bytes, separator: int, path: str) -> None:
    """Encode ``docs`` (``doc_id, text``) and write the ids as little-endian
    16-bit integers to flat files in ``path``, ``separator`` after each text."""
    write_flat(encode_texts(docs, ranks, "<u2"), "tokens", np.array([separator], "<u2").tobytes(), path)


def count_tokens(spark: SparkSession, path: str, separator: int, kind: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``file, document, first_token, n_tokens`` for every document of the
    flat token files in ``path``.

    ``document`` numbers a file's documents from 0, ``first_token`` is the
    place of the first id, and separators are not counted.  Ids after a
    file's last separator are a document too; an empty file has none.  Any
    file size works, as tasks read only their own blocks.  The folder must
    be one that pyarrow's file systems can open.
    """
    width = np.dtype(kind).itemsize
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    listed = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hadoop)
    files = [(s.getPath().toString(), s.getLen() // width) for s in listed if s.isFile() and not s.getPath().getName().startswith(("_", "."))]
    blocks = spark.createDataFrame(files, "file string, size bigint").where("size > 0")
    blocks = blocks.select("file", "size", F.explode(F.expr(f"sequence(0, (size - 1) div {block_tokens})")).alias("block"))
    blocks = blocks.repartition(F.col("file"), F.col("block"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, size, block in zip(*(c.to_pylist() for c in batch.columns)):
                start = block * block_tokens
                store, name = pafs.FileSystem.from_uri(file if "://" in file else file.replace("file:", "file://", 1))
                with store.open_input_file(name) as source:
                    ids = np.frombuffer(source.read_at(min(block_tokens, size - start) * width, start * width), kind)
                ends = np.flatnonzero(ids == separator) + start
                if start + len(ids) == size and (not len(ids) or ids[-1] != separator):
                    ends = np.append(ends, size)  # the file's last document has no separator
                yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([block], pa.int64()), pa.array([ends], pa.list_(pa.int64()))], ["file", "block", "ends"])

    found = blocks.mapInArrow(scan, "file string, block bigint, ends array<bigint>")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select(
        "file", "ends",
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max(F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1)).over(before), F.lit(-1)).alias("last_end"),
    )
    each = carried.select("file", "documents", "last_end", "ends", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("last_end")).otherwise(F.expr("ends[i - 1]")) + 1
    return each.select("file", (F.col("documents") + F.col("i")).alias("document"), start.alias("first_token"), (F.col("end") - start).alias("n_tokens"))
