"""Catalog cleaning: typed ids, one row per item, reject reports, genres.

The raw catalog arrives as text (``movieId``, ``title``, ``genres``).  Ids
are parsed leniently (see :func:`reelrank.functions.parse_int_id`); the
title kept for an id is the smallest non-null raw title in code-point
order, which makes deduplication repeatable regardless of row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions import parse_int_id, strip_space

# Placeholder the catalog uses for an item with no genre.
NO_GENRES = "(no genres listed)"


def typed_catalog(raw: DataFrame, id_col: str = "movieId", title_col: str = "title",
                  genres_col: str = "genres") -> DataFrame:
    """Bind catalog columns by name and parse the id.

    Returns ``item_id int, title string, genres string`` (``genres`` only
    when the raw table has it).  Other columns are projected away at the scan.
    """
    cols = [parse_int_id(id_col).alias("item_id"), F.col(title_col).cast("string").alias("title")]
    if genres_col in raw.columns:
        cols.append(F.col(genres_col).cast("string").alias("genres"))
    return raw.select(*cols)


def dedup_catalog(typed: DataFrame) -> DataFrame:
    """One row per parsed id; all unparseable ids share one null-id row.

    ``min`` over strings compares UTF-8 bytes, which is code-point order, and
    skips nulls.  It is a partial (map-side) aggregate, so repeated ids never
    move more than one row per id per task.
    """
    return typed.groupBy("item_id").agg(F.min("title").alias("title"))


def catalog_ids(typed: DataFrame) -> DataFrame:
    """Distinct non-null parsed ids: the key set ratings are checked against."""
    return typed.where(F.col("item_id").isNotNull()).select("item_id").distinct()


def catalog_id_counts(typed: DataFrame) -> DataFrame:
    """Each distinct non-null id with the number of raw rows carrying it."""
    return (
        typed.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def catalog_reject_report(typed: DataFrame) -> DataFrame:
    """Count raw rows by why ingest can or cannot use them.

    Reasons, first that applies: ``bad_id`` (id does not parse),
    ``conflict`` (the id's rows hold more than one distinct title, null
    counting as a value), ``null_title`` (null or blank title), ``ok``.
    ``n_ids`` counts distinct ids per reason (0 for ``bad_id``).
    """
    per_id = typed.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        # distinct non-null titles plus one if any title is null
        (F.count_distinct("title") + F.max(F.col("title").isNull().cast("int"))).alias("n_titles"),
        F.max("title").alias("any_title"),
    )
    id_reason = per_id.select(
        F.when(F.col("n_titles") > 1, "conflict")
        .when(F.col("any_title").isNull() | (strip_space("any_title") == ""), "null_title")
        .otherwise("ok")
        .alias("reason"),
        "n_rows",
    )
    good = id_reason.groupBy("reason").agg(
        F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_ids")
    )
    bad = (
        typed.where(F.col("item_id").isNull())
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 0)
        .select(F.lit("bad_id").alias("reason"), "n_rows", F.lit(0).cast("long").alias("n_ids"))
    )
    return good.unionByName(bad)


def item_genres(typed: DataFrame) -> DataFrame:
    """Distinct ``(item_id, genre)`` pairs, the union over an id's rows.

    Genres are split on ``|``, trimmed, empty parts and the no-genre marker
    dropped; case is kept.
    """
    parts = typed.where(F.col("item_id").isNotNull() & F.col("genres").isNotNull()).select(
        "item_id", F.explode(F.split("genres", r"\|")).alias("genre")
    )
    return (
        parts.select("item_id", strip_space("genre").alias("genre"))
        .where((F.col("genre") != "") & (F.col("genre") != NO_GENRES))
        .distinct()
    )
