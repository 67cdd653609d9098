"""Jobs over the log of search hits that users picked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions import text_key
from reelrank.operators import favorites as fav
from reelrank.operators.recommend import label, recommend
from reelrank.plans import inputs
from reelrank.plans.searching import search_titles
from reelrank.sources.snapshots import stored
from reelrank.sources.tables import PICKS, read_table


def first_picks(picks: DataFrame, hits: DataFrame) -> DataFrame:
    """``query_id, hit_rank, item_id``: the hit that each search's earliest
    pick names.  Picks of places without a hit are skipped."""
    named = picks.dropDuplicates(["pick_id"]).join(hits, ["query_id", "hit_rank"])
    first = F.min_by(F.struct("hit_rank", "item_id"), F.struct("picked_at", "pick_id"))
    return named.groupBy("query_id").agg(first.alias("first")).select("query_id", "first.*")


def _hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(search_titles(spark, data_dir).select("query_id", "hit_rank", "item_id"), "hits")


def search_pick_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search text: searches, those with hits, those with a pick, and the
    mean place of the first pick."""
    hits = _hits(spark, data_dir)
    answered = hits.select("query_id").distinct().withColumn("answered", F.lit(True))
    picked = first_picks(read_table(spark, data_dir, PICKS), hits).select("query_id", "hit_rank")
    asked = inputs.queries(spark, data_dir).select("query_id", text_key("query").alias("query_text")).where("query_text <> ''")
    return asked.join(answered, "query_id", "left").join(picked, "query_id", "left").groupBy("query_text").agg(
        F.count(F.lit(1)).alias("n_searches"), F.count("answered").alias("n_answered"),
        F.count("hit_rank").alias("n_picked"), F.avg("hit_rank").alias("mean_first_rank"),
    )


def recommend_from_search_picks(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """For each search, ``top_n`` items from the user's favorites at that time
    and the first hit that the user picked."""
    items = stored(inputs.item_table(spark, data_dir), "items")
    queries = inputs.queries(spark, data_dir).select("query_id", "user_id", "asked_at")
    picked = stored(first_picks(read_table(spark, data_dir, PICKS), _hits(spark, data_dir)), "picks")
    held = fav.favorites_at(fav.favorite_episodes(inputs.edits(spark, data_dir)), queries, "query_id", "asked_at")
    known = queries.join(picked, "query_id").select("query_id", "item_id")
    basis = stored(held.select("query_id", "item_id").union(known).distinct(), "basis")
    recs = label(recommend(items, basis, top_n, key="query_id"), items)
    return recs.join(picked.select("query_id", F.col("item_id").alias("picked_item_id")), "query_id", "left").select(
        "query_id", "rec_rank", "picked_item_id", "item_id", "title", "score"
    )
