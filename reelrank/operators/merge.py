"""A stored favorites table kept current by merging batches of edits.

The table has one row for each user and item: the ``adds`` that count (their
seq, ascending) and ``kill_seq``, the last remove.  Rows without an item hold
their user's last clear.  The kills stay, so old edits that arrive late are
still applied by their seq, and merging a batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.sources.snapshots import SnapshotTable


def edit_rows(edits: DataFrame) -> DataFrame:
    """Each edit (``seq, user_id, op, item_id``) as a row of the table; adds and
    removes without an item are ignored."""
    is_add = F.col("op") == "add"
    return edits.where((F.col("op") == "clear") | F.col("item_id").isNotNull()).select(
        "user_id", F.when(F.col("op") != "clear", F.col("item_id")).alias("item_id"),
        F.when(is_add, F.array("seq")).otherwise(F.array().cast("array<bigint>")).alias("adds"), F.when(~is_add, F.col("seq")).alias("kill_seq"),
    )


def merged(rows: DataFrame) -> DataFrame:
    """One row for each user and item from any number of them."""
    pairs = rows.groupBy("user_id", "item_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("adds")))).alias("adds"), F.max("kill_seq").alias("kill_seq"))
    cleared = pairs.where("item_id IS NULL").select("user_id", F.col("kill_seq").alias("cleared"))
    kill = F.greatest("kill_seq", "cleared")
    left = pairs.join(cleared, "user_id", "left").withColumn("adds", F.when(kill.isNull(), F.col("adds")).otherwise(F.filter("adds", lambda a: a > kill)))
    # a remove that a later clear outdates says nothing any more
    needed = F.col("item_id").isNull() | (F.size("adds") > 0) | F.col("cleared").isNull() | (F.col("kill_seq") > F.col("cleared"))
    return left.where(needed).select("user_id", "item_id", "adds", "kill_seq")


class FavoritesStore:
    """Favorites kept below ``root``; a store that exists is continued."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = SnapshotTable(spark, root)
        self._next = (self._table.latest() or 0) + 1

    def merge(self, edits: DataFrame) -> None:
        """Merge a batch of edits (``seq, user_id, op, item_id``) into the table."""
        new = edit_rows(edits)
        self._table.update(self._next, lambda before: merged(new if before is None else before.unionByName(new)))
        self._next += 1

    def favorites(self) -> DataFrame:
        """The favorites ``user_id, item_id, added_seq`` in the table."""
        return self._table.read().where("item_id IS NOT NULL AND size(adds) > 0").select("user_id", "item_id", F.col("adds")[0].alias("added_seq"))
