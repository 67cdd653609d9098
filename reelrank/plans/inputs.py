"""Typed, cleaned views of a data folder shared by the jobs.

Every function takes the session and the folder holding the raw tables and
returns a lazy DataFrame; nothing is collected.  Jobs compose these so that
Catalyst sees one plan and prunes columns and pushes filters to the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import catalog as cat
from reelrank.operators import favorites as fav
from reelrank.operators import items as itm
from reelrank.operators import ratings as rat
from reelrank.sources.tables import CATALOG, EDITS, QUERIES, RATINGS, REQUESTS, VECTORS, read_table


def typed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """``item_id, title, genres`` for every raw catalog row."""
    return cat.typed_catalog(read_table(spark, data_dir, CATALOG))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per parsed id with its smallest raw title."""
    return cat.dedup_catalog(typed_catalog(spark, data_dir))


def catalog_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null parsed catalog ids."""
    return cat.catalog_ids(typed_catalog(spark, data_dir))


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``item_id, title`` for non-null ids."""
    return catalog(spark, data_dir).where("item_id IS NOT NULL")


def typed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed ratings, unfiltered."""
    return rat.typed_ratings(read_table(spark, data_dir, RATINGS))


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete ratings of catalog items: ``user_id, item_id, rating, ts``."""
    return rat.clean_ratings(typed_ratings(spark, data_dir), catalog_keys(spark, data_dir))


def vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw item vectors ``id, features``."""
    return read_table(spark, data_dir, VECTORS).select("id", "features")


def item_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``item_id, item_index, title, features`` of servable items."""
    return itm.build_item_table(catalog(spark, data_dir), vectors(spark, data_dir))


def edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw favorite-edit log."""
    return read_table(spark, data_dir, EDITS).select("seq", "user_id", "op", "item_id", "event_time")


def current_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, item_id, added_seq`` replayed from the whole edit log."""
    return fav.current_favorites(edits(spark, data_dir))


def queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title-search log."""
    return read_table(spark, data_dir, QUERIES)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommendation-request log."""
    return read_table(spark, data_dir, REQUESTS)


def training_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings the factor model can learn from: infinite ratings make
    the squared-error objective undefined (MLlib rejects them), so they are
    left out of training and evaluation."""
    return rat.finite(clean_ratings(spark, data_dir))
