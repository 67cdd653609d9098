"""Rating and catalog reports: quality checks, summaries and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import catalog as cat
from reelrank.operators import ratings as rat
from reelrank.operators import sketches
from reelrank.plans import inputs
from reelrank.sources.tables import RATINGS, read_table


def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest clean rating of each item (the upsert view)."""
    return rat.latest_per_pair(inputs.clean_ratings(spark, data_dir))


def rerated_pairs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-item pairs rated more than once with different values."""
    return rat.rerated_pairs(inputs.clean_ratings(spark, data_dir), read_table(spark, data_dir, RATINGS).count())


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: ratings, distinct raters, mean, min and max."""
    return rat.item_stats(inputs.clean_ratings(spark, data_dir))


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: ratings, distinct items, mean rating and active period."""
    return rat.user_stats(inputs.clean_ratings(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings per rating value, flagging values off the half-star scale."""
    return rat.rating_distribution(inputs.clean_ratings(spark, data_dir))


def top_popular_items(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most rated items with their titles."""
    return rat.popular_items(inputs.clean_ratings(spark, data_dir), inputs.titles(spark, data_dir), n)


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean finite ratings summarized per genre of the rated item."""
    genres = cat.item_genres(inputs.typed_catalog(spark, data_dir))
    return rat.genre_stats(inputs.clean_ratings(spark, data_dir), genres)


def genre_preferences_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's share of ratings and mean rating per genre."""
    genres = cat.item_genres(inputs.typed_catalog(spark, data_dir))
    return rat.genre_preferences(inputs.clean_ratings(spark, data_dir), genres, read_table(spark, data_dir, RATINGS).count())


def ratings_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings, active users and rated items per UTC year."""
    return rat.ratings_per_year(inputs.clean_ratings(spark, data_dir))


def approx_distinct_raters_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per item from mergeable sketches."""
    return sketches.distinct_raters(inputs.clean_ratings(spark, data_dir))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated quartiles of each item's ratings."""
    return sketches.rating_quantiles(inputs.clean_ratings(spark, data_dir))


def approx_heavy_hitter_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items drawing at least 1% of all typed ratings, in one bounded-memory
    pass (catalog membership does not matter here)."""
    return sketches.heavy_hitters(rat.complete(inputs.typed_ratings(spark, data_dir)))
