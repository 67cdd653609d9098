"""Readers for the raw input tables and the shared work folder.

Inputs are Parquet tables named after what they hold.  Readers select only
the columns a job uses, so Parquet column pruning and filter pushdown reach
the scan.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Names of the raw tables a data folder holds.
CATALOG = "movie_catalog"
RATINGS = "movie_ratings"
VECTORS = "movie_vectors"
EDITS = "favorite_edits"
QUERIES = "title_queries"
REQUESTS = "rec_requests"
PICKS = "search_picks"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def table_schema(spark: SparkSession, data_dir: str, name: str):
    """Schema of a table, for declaring streaming readers."""
    return read_table(spark, data_dir, name).schema


@contextmanager
def split_reads(spark: SparkSession, parts: int) -> Iterator[None]:
    """Within this context, large tables are read in ``parts`` tasks or more.

    Unlike a repartition this moves no rows.  The session's own setting comes
    back at the end."""
    name = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(name, None)
    spark.conf.set(name, max(parts, int(before or spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job state.

    This is the folder named by ``spark.checkpoint.dir`` (or the one given
    to ``SparkContext.setCheckpointDir``).  Jobs write checkpoints, stream
    state and intermediate tables below it, so they survive lost executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        configured = jdir.get() if jdir.isDefined() else None
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach"
        )
    return configured


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below :func:`shared_dir` for one run of a job."""
    return os.path.join(shared_dir(spark), "reelrank", f"{purpose}-{uuid.uuid4().hex}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the configured shared folder."""
    sc = spark.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(shared_dir(spark))
