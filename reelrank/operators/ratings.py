"""Rating cleaning, quality reports and summaries.

Ratings are the largest input and one item may hold a large share of them,
so every summary here is a partial (map-side combined) aggregate and the
catalog membership test sends the catalog's ids to the ratings.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions import parse_double, parse_int_id, utc_date_of_seconds

# The half-star scale: 0.5, 1.0, ..., 5.0.
HALF_STARS = [x / 2 for x in range(1, 11)]


def typed_ratings(raw: DataFrame, user_col: str = "userId", item_col: str = "movieId",
                  rating_col: str = "rating", time_col: str = "timestamp") -> DataFrame:
    """Bind rating columns by name and parse them.

    Returns ``user_id int, item_id int, rating double, ts long``; ``ts`` is
    epoch seconds parsed like an id and is present only when the raw table
    has a time column.  Nothing is filtered here.
    """
    cols = {"user_id": parse_int_id(user_col), "item_id": parse_int_id(item_col), "rating": parse_double(rating_col)}
    if time_col in raw.columns:
        cols["ts"] = parse_int_id(time_col).cast("long")
    # one generated row for each: Spark copies plain columns into every later
    # filter on them, and would parse the text again for each condition
    return raw.select(F.stack(F.lit(1), *cols.values()).alias(*cols))


def complete(typed: DataFrame) -> DataFrame:
    """Rows whose user, item and rating are present and the rating not NaN."""
    return typed.where(
        F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & F.col("rating").isNotNull()
        & ~F.isnan("rating")
    )


def mark_known(ratings: DataFrame, catalog_keys: DataFrame) -> DataFrame:
    """Add ``_known``: whether ``catalog_keys`` holds the ``item_id``.

    Every task gets the whole key set, packed as one bit for each of 64
    neighbouring ids.  Joining on the id itself would shuffle and sort all
    ratings once the catalog is large."""
    packed = catalog_keys.groupBy(F.shiftright("item_id", 6).alias("_ids")).agg(F.expr("bit_or(shiftleft(1L, item_id & 63))").alias("_bits"))
    bit = F.getbit("_bits", F.col("item_id").bitwiseAND(63))
    return ratings.withColumn("_ids", F.shiftright("item_id", 6)).join(F.broadcast(packed), "_ids", "left").select(
        *ratings.columns, F.coalesce(bit == 1, F.lit(False)).alias("_known")
    )


def clean_ratings(typed: DataFrame, catalog_keys: DataFrame) -> DataFrame:
    """Complete ratings of items the catalog knows.  Repeats and re-ratings
    stay; there is no range check.  ``catalog_keys`` has column ``item_id``."""
    return mark_known(complete(typed), catalog_keys).where("_known").drop("_known")


def finite(ratings: DataFrame) -> DataFrame:
    """Drop infinite ratings (used by the averaging summaries)."""
    return ratings.where(F.abs("rating") != float("inf"))


def reject_report(typed: DataFrame, catalog_keys: DataFrame) -> DataFrame:
    """Count raw rows by the first reason that applies: ``bad_user``,
    ``bad_item``, ``bad_rating`` (null or NaN), ``unknown_item`` or ``ok``."""
    marked = mark_known(typed, catalog_keys)
    reason = (
        F.when(F.col("user_id").isNull(), "bad_user")
        .when(F.col("item_id").isNull(), "bad_item")
        .when(F.col("rating").isNull() | F.isnan("rating"), "bad_rating")
        .when(~F.col("_known"), "unknown_item")
        .otherwise("ok")
    )
    return marked.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("n_rows"))


def unknown_item_ratings(typed: DataFrame, catalog_keys: DataFrame) -> DataFrame:
    """Complete ratings naming items the catalog lacks, per item id."""
    return (
        mark_known(complete(typed), catalog_keys)
        .where("NOT _known")
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users"))
    )


def latest_per_pair(clean: DataFrame) -> DataFrame:
    """Each user's latest rating of each item (largest timestamp, then
    largest rating), with the pair's number of timed rows.

    ``max_by`` over a struct key is a partial aggregate, so a pair rated many
    times never gathers its rows in one place.
    """
    timed = clean.where(F.col("ts").isNotNull())
    latest = F.max(F.struct(F.col("ts"), F.col("rating")))
    return timed.groupBy("user_id", "item_id").agg(
        latest.alias("_latest"), F.count(F.lit(1)).alias("n_ratings")
    ).select(
        "user_id",
        "item_id",
        F.col("_latest.rating").alias("rating"),
        F.timestamp_seconds(F.col("_latest.ts")).alias("rated_at"),
        "n_ratings",
    )


#: Ratings that a task groups by user and item at a time.
PAIR_ROWS = 1_000_000


def dealt_out(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Up to ``n_rows`` rows dealt out by ``keys`` to tasks of :data:`PAIR_ROWS`
    on average.  Spark does not merge these tasks again, however many there are."""
    return rows.repartition(max(8, math.ceil(n_rows / PAIR_ROWS)), *keys)


def by_pair(clean: DataFrame, n_rows: int) -> DataFrame:
    """Up to ``n_rows`` ratings dealt out by user and item.

    Few pairs repeat within a file, so grouping them there first would only
    fill memory with nearly all of its rows."""
    return dealt_out(clean, n_rows, "user_id", "item_id")


def rerated_pairs(clean: DataFrame, n_rows: int) -> DataFrame:
    """Pairs whose clean rows (at most ``n_rows``) hold at least two distinct
    rating values."""
    return (
        by_pair(clean, n_rows).groupBy("user_id", "item_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("rating").alias("n_values"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .where(F.col("n_values") >= 2)
    )


def item_stats(clean: DataFrame) -> DataFrame:
    """Per item: rows, distinct raters, mean, min and max of finite ratings."""
    return finite(clean).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def user_stats(clean: DataFrame) -> DataFrame:
    """Per user: rows, distinct items, mean finite rating, first and last
    positive timestamp as UTC instants."""
    positive_ts = F.when(F.col("ts") > 0, F.col("ts"))
    return finite(clean).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("item_id").alias("n_items"),
        F.avg("rating").alias("mean_rating"),
        F.timestamp_seconds(F.min(positive_ts)).alias("first_at"),
        F.timestamp_seconds(F.max(positive_ts)).alias("last_at"),
    )


def rating_distribution(clean: DataFrame) -> DataFrame:
    """Rows per distinct rating value and whether it is on the half-star scale."""
    return clean.groupBy("rating").agg(F.count(F.lit(1)).alias("n_ratings")).select(
        "rating", "n_ratings", F.col("rating").isin(HALF_STARS).alias("on_scale")
    )


def ratings_per_year(clean: DataFrame) -> DataFrame:
    """Rows, distinct users and distinct items per UTC year of the rating time."""
    timed = clean.where(F.col("ts") > 0)
    year = F.year(utc_date_of_seconds("ts"))
    return timed.groupBy(year.alias("year")).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
    )


def popular_items(clean: DataFrame, titles: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most rated items (ties by smaller id) with their titles.

    Counting is a partial aggregate; the top-``n`` cut is a global
    ``TakeOrderedAndProject``, so only ``n`` rows per task reach the final sort.
    """
    counts = clean.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    top = counts.orderBy(F.desc("n_ratings"), "item_id").limit(n)
    ranked = top.select(
        # a window over the n surviving rows only
        F.row_number().over(Window.orderBy(F.desc("n_ratings"), "item_id")).alias("pop_rank"),
        "item_id",
        "n_ratings",
    )
    return ranked.join(titles, "item_id", "left").select(
        F.col("pop_rank").cast("int"), "item_id", "title", "n_ratings"
    )


def genre_stats(clean: DataFrame, genres: DataFrame) -> DataFrame:
    """Per genre: finite ratings, distinct rated items, mean rating.

    Ratings are first reduced to per-item partial sums, so the join with
    genres moves one row per item rather than one per rating.
    """
    per_item = finite(clean).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s")
    )
    joined = per_item.join(genres, "item_id")
    return joined.groupBy("genre").agg(
        F.sum("_n").alias("n_ratings"),
        F.count_distinct("item_id").alias("n_items"),
        (F.sum("_s") / F.sum("_n")).alias("mean_rating"),
    )


def genre_preferences(clean: DataFrame, genres: DataFrame, n_rows: int) -> DataFrame:
    """Per user and genre: ratings (of at most ``n_rows``), share of the user's
    finite ratings and mean rating.  Ratings are reduced per (user, item)
    before the genre join, whose tasks hold a bounded number of pairs to sort
    and to group, but for an item that has more raters."""
    fin = finite(clean)
    per_pair = by_pair(fin, n_rows).groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s")
    )
    per_user = fin.groupBy("user_id").agg(F.count(F.lit(1)).alias("_total"))
    by_genre = dealt_out(per_pair, n_rows, "item_id").join(genres, "item_id").groupBy("user_id", "genre").agg(
        F.sum("_n").alias("n_ratings"), F.sum("_s").alias("_s")
    )
    return by_genre.join(per_user, "user_id").select(
        "user_id",
        "genre",
        "n_ratings",
        (F.col("n_ratings") / F.col("_total")).alias("share"),
        (F.col("_s") / F.col("n_ratings")).alias("mean_rating"),
    )
