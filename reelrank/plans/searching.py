"""Search jobs over the whole query log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import favorites as fav
from reelrank.operators import search as srch
from reelrank.plans import inputs
from reelrank.sources.snapshots import stored
from reelrank.sources.tables import fresh_dir


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item table without its vectors, stored, as a search reads it several times."""
    return stored(inputs.item_table(spark, data_dir).select("item_id", "item_index", "title"), "titles")


def search_titles(spark: SparkSession, data_dir: str, side_dir: str | None = None) -> DataFrame:
    """Every logged search answered with its first regex matches in index
    order.  Queries that are not valid patterns get no rows and are written
    to a side table (below ``side_dir``, by default a fresh shared folder)."""
    queries = inputs.queries(spark, data_dir)
    side = os.path.join(side_dir or fresh_dir(spark, "search"), "invalid_patterns")
    srch.invalid_patterns(queries).write.mode("overwrite").parquet(side)
    return srch.search(_titles(spark, data_dir), queries, mode="regex")


def search_titles_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged search answered with its first plain-text matches."""
    return srch.search(_titles(spark, data_dir), inputs.queries(spark, data_dir), mode="literal")


def query_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching titles per logged search, before and after its limit."""
    return srch.hit_counts(inputs.item_table(spark, data_dir), inputs.queries(spark, data_dir))


def zero_result_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search texts that match no title, with how often they were typed."""
    return srch.zero_result_texts(inputs.item_table(spark, data_dir), inputs.queries(spark, data_dir))


def lookup_exact_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose whole normalized title equals each search text."""
    return srch.exact_title_lookup(inputs.item_table(spark, data_dir), inputs.queries(spark, data_dir))


def search_with_favorite_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Literal search hits flagged when the hit was already one of the
    searching user's favorites at search time.

    Hits join the favorite episodes on (user, item), so each hit is checked
    against that pair's few episodes only.
    """
    queries = inputs.queries(spark, data_dir)
    hits = srch.search(inputs.item_table(spark, data_dir), queries, mode="literal")
    asked = queries.select("query_id", "user_id", "asked_at")
    episodes = fav.favorite_episodes(inputs.edits(spark, data_dir))
    with_user = hits.join(asked, "query_id")
    held = with_user.join(episodes, ["user_id", "item_id"]).where(
        (F.col("valid_from") <= F.col("asked_at"))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("asked_at")))
    ).select("query_id", "hit_rank", F.lit(True).alias("is_favorite")).distinct()
    return with_user.join(held, ["query_id", "hit_rank"], "left").select(
        "query_id", "hit_rank", "item_id", F.coalesce("is_favorite", F.lit(False)).alias("is_favorite")
    )


def search_to_favorite_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search with regex hits: hits, and hits the same user added
    to favorites within the following hour."""
    queries = inputs.queries(spark, data_dir)
    hits = stored(srch.search(inputs.item_table(spark, data_dir), queries, mode="regex").select("query_id", "item_id"), "hits")
    with_user = hits.join(queries.select("query_id", "user_id", "asked_at"), "query_id")
    adds = fav.dedup_edits(inputs.edits(spark, data_dir)).where(
        (F.col("op") == "add") & F.col("item_id").isNotNull()
    ).select("user_id", "item_id", "event_time")
    added = with_user.join(adds, ["user_id", "item_id"]).where(
        (F.col("event_time") > F.col("asked_at"))
        & (F.col("event_time") <= F.col("asked_at") + F.expr("INTERVAL 1 HOUR"))
    ).select("query_id", "item_id").distinct().groupBy("query_id").agg(F.count(F.lit(1)).alias("n_added"))
    per_query = hits.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_hits"))
    return per_query.join(added, "query_id", "left").select(
        "query_id", F.col("n_hits").cast("int"), F.coalesce("n_added", F.lit(0)).cast("int").alias("n_added")
    )
