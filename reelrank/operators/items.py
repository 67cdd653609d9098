"""The item table: catalog titles joined to usable vectors, densely numbered.

``item_index`` numbers items 0..N-1 in ascending ``item_id``.  A global
``row_number()`` over an unpartitioned window would move every item to one
task, so the index is built from id-range buckets instead: each bucket spans
2**16 consecutive ids (so it holds at most 65,536 items), buckets are
numbered inside themselves in parallel, and a running sum over the small
table of bucket sizes (at most 65,536 rows) gives each bucket's offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions import RANK, strip_space, vector_problem

_BUCKET_BITS = 16


def vector_rejects(vectors: DataFrame, catalog_keys: DataFrame, rank: int = RANK) -> DataFrame:
    """Vectors that cannot be served, with the first failing check.

    Reasons in order: ``wrong_length``, ``non_finite``, ``negative``,
    ``not_in_catalog`` (the id matches no parsed catalog id, including ids
    outside the 32-bit range).  Input columns: ``id bigint, features``.
    """
    known = catalog_keys.select(F.col("item_id").cast("long").alias("id"), F.lit(True).alias("_known"))
    checked = vectors.select("id", "features").join(known, "id", "left")
    reason = (
        F.coalesce(
            vector_problem("features", rank),
            F.when(F.exists("features", lambda x: x < 0), F.lit("negative")),
            F.when(F.col("_known").isNull(), F.lit("not_in_catalog")),
        )
    )
    return checked.select(
        "id", reason.alias("reason"), F.size("features").cast("int").alias("n_values")
    ).where(F.col("reason").isNotNull())


def usable_vectors(vectors: DataFrame, rank: int = RANK) -> DataFrame:
    """``item_id int, features`` for vectors of exactly ``rank`` finite values
    whose id fits an int (other ids can never match a catalog id)."""
    return vectors.where(
        vector_problem("features", rank).isNull()
        & F.col("id").between(-(2**31), 2**31 - 1)
    ).select(F.col("id").cast("int").alias("item_id"), "features")


def dense_index(df: DataFrame, key: str = "item_id", out: str = "item_index") -> DataFrame:
    """Add ``out``: 0..N-1 in ascending ``key`` (an int column, unique).

    Bucketed numbering: each bucket holds at most 2**16 keys and the bucket
    table at most 2**16 rows, so no step gathers unbounded data in one task.
    """
    bucket = F.shiftright(F.col(key).cast("long") + F.lit(2**31), _BUCKET_BITS)
    with_bucket = df.withColumn("_bucket", bucket)
    sizes = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # at most 65,536 rows: one window task is fine and the result is broadcast
    offsets = sizes.select(
        "_bucket",
        (F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, ["_offset"])
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(key))
    return (
        with_bucket.withColumn("_local", local)
        .join(F.broadcast(offsets), "_bucket")
        .withColumn(out, (F.col("_offset") + F.col("_local") - 1).cast("long"))
        .drop("_bucket", "_local", "_offset")
    )


def build_item_table(catalog: DataFrame, vectors: DataFrame, rank: int = RANK) -> DataFrame:
    """Join deduplicated catalog rows (``item_id, title``) to usable vectors
    and number them.  Returns ``item_id, item_index, title, features``."""
    joined = catalog.where(F.col("item_id").isNotNull()).join(usable_vectors(vectors, rank), "item_id")
    return dense_index(joined).select("item_id", "item_index", "title", "features")


def title_index(items: DataFrame) -> DataFrame:
    """Group item indexes under their normalized title (outer Unicode white
    space removed, lower-cased).  Null titles are skipped; empty keys stay."""
    keyed = items.where(F.col("title").isNotNull()).select(
        F.lower(strip_space("title")).alias("title_key"), "item_index"
    )
    return keyed.groupBy("title_key").agg(
        F.sort_array(F.collect_set("item_index")).alias("item_indexes")
    ).select("title_key", "item_indexes", F.size("item_indexes").cast("int").alias("n_items"))


def display_titles(items: DataFrame, wanted: DataFrame) -> DataFrame:
    """Title of each wanted ``item_id``; the empty string when the item is not
    in the item table and null when its title is null."""
    known = items.select("item_id", "title", F.lit(True).alias("_found"))
    return wanted.join(known, "item_id", "left").select(
        "item_id",
        F.when(F.col("_found").isNull(), F.lit("")).otherwise(F.col("title")).alias("display_title"),
    )
