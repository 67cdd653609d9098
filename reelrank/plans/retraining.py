"""What a retrained model would change, before it replaces the stored vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions import RANK, dot
from reelrank.operators import items as itm
from reelrank.operators.recommend import recommend
from reelrank.plans import inputs
from reelrank.plans.training import train_and_export
from reelrank.sources.snapshots import stored


def _cosine(a: str | Column, b: str | Column) -> Column:
    lengths = F.sqrt(dot(a, a)) * F.sqrt(dot(b, b))
    return F.when(lengths > 0, dot(a, b) / lengths)


def common_rotation(pairs: DataFrame, new: str, old: str) -> np.ndarray:
    """The rotation or reflection of all ``new`` vectors that brings them
    nearest to the ``old`` ones (orthogonal Procrustes).  Spark sums up the
    products of all dimensions; only that small matrix is collected."""
    products = [F.coalesce(F.sum(F.col(new)[i].cast("double") * F.col(old)[j].cast("double")), F.lit(0.0)) for i in range(RANK) for j in range(RANK)]
    left, _, right = np.linalg.svd(np.array(pairs.agg(*products).first()).reshape(RANK, RANK))
    return left @ right


def exported_vector_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each item's vector moved from the stored one in a fresh
    training run: the cosine as it is, and after one common rotation."""
    fresh = train_and_export(spark, data_dir).select("item_id", F.col("features").alias("new_features"))
    old = itm.usable_vectors(inputs.vectors(spark, data_dir)).select("item_id", F.col("features").alias("old_features"))
    pairs = stored(fresh.join(old, "item_id"), "drift")
    turn = common_rotation(pairs, "new_features", "old_features")
    turned = F.array(*(dot("new_features", F.array(*map(F.lit, turn[:, j].tolist()))) for j in range(RANK)))
    return pairs.withColumn("turned", turned).select(
        "item_id", "new_features", "old_features", _cosine("new_features", "old_features").alias("cosine"), _cosine("turned", "old_features").alias("aligned_cosine")
    )


def retrain_recommendation_changes(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Each user's recommended items with the stored vectors and with those of
    a fresh training run, and how many are in both lists."""
    favorites = stored(inputs.current_favorites(spark, data_dir).select("user_id", "item_id"), "favorites")

    def lists(items: DataFrame, name: str) -> DataFrame:
        ordered = F.array_sort(F.collect_list(F.struct("rec_rank", "item_id")))
        return recommend(items, favorites, top_n).groupBy("user_id").agg(F.transform(ordered, lambda r: r["item_id"]).alias(name))

    old, new = lists(inputs.item_table(spark, data_dir), "old_items"), lists(train_and_export(spark, data_dir), "new_items")
    none = F.array().cast("array<int>")
    both = old.join(new, "user_id", "full").select("user_id", *(F.coalesce(c, none).alias(c) for c in ("old_items", "new_items")))
    return both.withColumn("n_kept", F.size(F.array_intersect("old_items", "new_items")))
