"""Jobs over the favorite-edit log: validation, replays and activity."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions import utc_date, utc_week_start
from reelrank.operators import favorites as fav
from reelrank.operators.merge import FavoritesStore
from reelrank.plans import inputs
from reelrank.sources.tables import fresh_dir


def clean_favorite_edits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct edit with the reason it cannot apply (null when it
    can).  Good edits go to a clean table and bad ones to a quarantine
    table below ``out_dir``; the returned frame is both, read back."""
    base = out_dir or fresh_dir(spark, "edits")
    checked = fav.edit_problems(inputs.edits(spark, data_dir), inputs.catalog_keys(spark, data_dir))
    good, bad = os.path.join(base, "clean"), os.path.join(base, "quarantine")
    checked.where(F.col("reason").isNull()).write.mode("overwrite").parquet(good)
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(bad)
    return spark.read.parquet(good).unionByName(spark.read.parquet(bad))


def favorite_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: adds, removes, clears, first and last edit, final list size."""
    return fav.favorite_churn(inputs.edits(spark, data_dir))


def favorite_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users currently holding each item, and whether it is a catalog id."""
    return fav.favorite_item_counts(
        inputs.current_favorites(spark, data_dir), inputs.catalog_keys(spark, data_dir)
    )


def daily_favorites_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with favorites, favorites held and edits made, per UTC day."""
    return fav.daily_totals(inputs.edits(spark, data_dir))


def edit_activity_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct edits and editing users per UTC hour and operation."""
    return fav.hourly_activity(fav.dedup_edits(inputs.edits(spark, data_dir)))


def weekly_trending_favorites(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each Monday-started UTC week, the ``n`` items most users added,
    with item-table titles (null when the item is not servable)."""
    e = fav.dedup_edits(inputs.edits(spark, data_dir)).where(
        (F.col("op") == "add") & F.col("item_id").isNotNull()
    )
    adders = e.select(utc_week_start("event_time").alias("week_start"), "item_id", "user_id").distinct()
    counts = adders.groupBy("week_start", "item_id").agg(F.count(F.lit(1)).alias("n_users"))
    rank = F.row_number().over(Window.partitionBy("week_start").orderBy(F.desc("n_users"), "item_id"))
    top = counts.withColumn("trend_rank", rank).where(F.col("trend_rank") <= n)
    titles = inputs.item_table(spark, data_dir).select("item_id", "title")
    return top.join(titles, "item_id", "left").select(
        "week_start", F.col("trend_rank").cast("int"), "item_id", "title", "n_users"
    )


#: Day batches that are merged at once when many are waiting.
BACKLOG_DAYS = 32


def merge_favorite_edits_batch(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Keep a stored favorites table current by merging the edit log by UTC
    days; returns the favorites of the final table.

    The middle day writes the initial table, then come the later days and the
    earlier (late) ones, as many at a time as wait, and the middle day once
    more.  Only the first and last date pass through the driver; the time range
    of a merge reaches the scan.
    """
    edits = inputs.edits(spark, data_dir)
    first, last = edits.agg(F.min(utc_date("event_time")), F.max(utc_date("event_time"))).first()
    store = FavoritesStore(spark, store_dir or fresh_dir(spark, "favorites-store"))
    if first is None:
        store.merge(edits)
        return store.favorites()

    def merge(day: dt.date, days: int) -> None:
        start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        store.merge(edits.where((F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(start + dt.timedelta(days=days)))))

    middle = first + (last - first) // 2
    merge(middle, 1)
    for start, end in ((middle + dt.timedelta(days=1), last), (first, middle - dt.timedelta(days=1))):
        while start <= end:
            days = min(BACKLOG_DAYS, (end - start).days + 1)
            merge(start, days)
            start += dt.timedelta(days=days)
    merge(middle, 1)
    return store.favorites()
