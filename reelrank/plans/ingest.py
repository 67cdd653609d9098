"""Ingest and artifact jobs: typed tables, reject reports, item artifacts.

Jobs that store a table write it below ``out_dir`` (by default a fresh
folder under the session's shared checkpoint folder) and return the table
read back, which also cuts the lineage for whatever runs next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import catalog as cat
from reelrank.operators import items as itm
from reelrank.operators import ratings as rat
from reelrank.plans import inputs
from reelrank.sources import artifacts as art
from reelrank.sources.tables import fresh_dir


def _out(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    return out_dir if out_dir else fresh_dir(spark, purpose)


def ingest_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed catalog, one row per parsed id (``item_id, title``), written as
    a table and read back."""
    path = os.path.join(_out(spark, out_dir, "catalog"), "catalog")
    inputs.catalog(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ingest_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean ratings (``user_id, item_id, rating``) written as the training
    table and read back."""
    path = os.path.join(_out(spark, out_dir, "ratings"), "ratings")
    inputs.clean_ratings(spark, data_dir).select("user_id", "item_id", "rating").write.mode(
        "overwrite"
    ).parquet(path)
    return spark.read.parquet(path)


def catalog_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct parsed catalog ids with the raw rows carrying each."""
    return cat.catalog_id_counts(inputs.typed_catalog(spark, data_dir))


def catalog_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw catalog rows counted by why ingest can or cannot use them."""
    return cat.catalog_reject_report(inputs.typed_catalog(spark, data_dir))


def ratings_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rating rows counted by why they are kept or rejected."""
    return rat.reject_report(inputs.typed_ratings(spark, data_dir), inputs.catalog_keys(spark, data_dir))


def unknown_item_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item ids that ratings name but the catalog lacks, with their counts."""
    return rat.unknown_item_ratings(inputs.typed_ratings(spark, data_dir), inputs.catalog_keys(spark, data_dir))


def validate_item_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Vectors that cannot be served, with the reason; written to a
    quarantine table and read back."""
    rejects = itm.vector_rejects(inputs.vectors(spark, data_dir), inputs.catalog_keys(spark, data_dir))
    path = os.path.join(_out(spark, out_dir, "vector-quarantine"), "quarantine")
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_item_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The servable item table, written and read back.  Broken vectors are
    written to a quarantine table beside it."""
    base = _out(spark, out_dir, "items")
    itm.vector_rejects(inputs.vectors(spark, data_dir), inputs.catalog_keys(spark, data_dir)).where(
        F.col("reason").isin("wrong_length", "non_finite")
    ).write.mode("overwrite").parquet(os.path.join(base, "quarantine"))
    path = os.path.join(base, "items")
    inputs.item_table(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_index_map(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export ``title, item_index, item_id`` of every item as CSV and return
    the map read back with the same options."""
    path = os.path.join(_out(spark, out_dir, "index-map"), "index_map")
    art.write_index_map(inputs.item_table(spark, data_dir), path)
    return art.read_index_map(spark, path).select("item_id", "item_index", "title")


def load_and_check_artifacts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save item vectors and the index map, load both back, and refuse to
    serve unless they describe the same items.  Returns the one-row check."""
    base = _out(spark, out_dir, "artifacts")
    items = build_item_table(spark, data_dir, os.path.join(base, "build"))
    vec_path, map_path = os.path.join(base, "item_vectors"), os.path.join(base, "index_map")
    art.write_item_vectors(items, vec_path)
    art.write_index_map(items, map_path)
    check = art.artifact_check(art.read_index_map(spark, map_path), art.read_item_vectors(spark, vec_path))
    return art.require_ok(check)


def title_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item indexes grouped under their normalized title."""
    return itm.title_index(inputs.item_table(spark, data_dir))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: catalog ids, rated ids, ids with a usable vector, ids that
    can be searched (vector and title) and vectors without a catalog id."""
    keys = inputs.catalog_keys(spark, data_dir)
    cat_titles = inputs.titles(spark, data_dir)
    rated = inputs.clean_ratings(spark, data_dir).select("item_id").distinct().withColumn("_rated", F.lit(1))
    usable = itm.usable_vectors(inputs.vectors(spark, data_dir)).select("item_id").withColumn("_vec", F.lit(1))
    per_id = keys.join(cat_titles, "item_id", "left").join(rated, "item_id", "left").join(usable, "item_id", "left")
    counts = per_id.agg(
        F.count(F.lit(1)).alias("n_catalog"),
        F.count("_rated").alias("n_rated"),
        F.count("_vec").alias("n_with_vector"),
        F.count(F.when(F.col("_vec").isNotNull() & F.col("title").isNotNull(), 1)).alias("n_searchable"),
    )
    known = keys.select(F.col("item_id").cast("long").alias("id"))
    orphans = inputs.vectors(spark, data_dir).select("id").join(known, "id", "left_anti").agg(
        F.count_distinct("id").alias("n_vectors_orphan")
    )
    # two one-row aggregates side by side
    return counts.crossJoin(orphans)
