"""Serving jobs over the whole user base: profiles, scores, recommendations.

Each job takes the session and the folder of raw tables and returns a lazy
DataFrame.  Favorites are replayed from the edit log and the item table is
rebuilt from the catalog and vectors, so every job reads the full inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions import dot
from reelrank.operators import favorites as fav
from reelrank.operators import items as itm
from reelrank.operators.recommend import label, pack_lists, recommend
from reelrank.operators.scoring import profiles, score_all, top_k_by_dot
from reelrank.plans import inputs
from reelrank.sources.artifacts import load_items, vector_length
from reelrank.sources.snapshots import stored


def recommend_from_favorites(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """For every user with favorites, the ``top_n`` other items scoring
    highest against the mean vector of the user's favorites, with titles:
    ``user_id, rec_rank, item_id, title, score``."""
    items = stored(inputs.item_table(spark, data_dir), "items")
    favorites = stored(inputs.current_favorites(spark, data_dir).select("user_id", "item_id"), "favorites")
    recs = recommend(items, favorites, top_n)
    return label(recs, items).select("user_id", "rec_rank", "item_id", "title", "score")


def recommend_from_artifacts(spark: SparkSession, artifacts_dir: str, favorites: DataFrame, top_n: int = 10) -> DataFrame:
    """The same from a folder of trained artifacts and any ``favorites``
    (``user_id, item_id``); no raw catalog or ratings are read.  The artifacts
    may have any rank."""
    items = load_items(spark, artifacts_dir)
    return label(recommend(items, favorites, top_n, rank=vector_length(spark, artifacts_dir)), items).select("user_id", "rec_rank", "item_id", "title", "score")


def recommendation_reasons(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Each recommendation with the favorite that adds most to its score.

    A score is the mean, over the user's favorites with a vector, of their dot
    products with the item, so each favorite has its part of it."""
    items = stored(inputs.item_table(spark, data_dir), "items")
    favorites = stored(inputs.current_favorites(spark, data_dir).select("user_id", "item_id"), "favorites")
    recs = recommend(items, favorites, top_n).join(items.select("item_id", "features"), "item_id")
    usable = favorites.join(items, "item_id").select("user_id", F.col("item_id").alias("reason_item_id"), F.col("title").alias("reason_title"), F.col("features").alias("vector"))
    part = F.struct(dot("features", "vector").alias("part"), (-F.col("reason_item_id")).alias("order"), "reason_item_id", "reason_title")
    return recs.join(usable, "user_id").groupBy("user_id", "rec_rank", "item_id", "score").agg(F.max(part).alias("top"), F.count(F.lit(1)).alias("n")).select(
        "user_id", "rec_rank", "item_id", "score", "top.reason_item_id", "top.reason_title", (F.col("top.part") / F.col("n")).alias("contribution")
    )


def recommendation_lists(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Each user's recommendations packed into one ordered list of
    ``(rec_rank, item_id, title, score)``."""
    return pack_lists(recommend_from_favorites(spark, data_dir, top_n))


def profile_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, profile, n_favorites``: the mean vector of each user's
    current favorites that are in the item table."""
    return profiles(inputs.current_favorites(spark, data_dir), inputs.item_table(spark, data_dir))


def favorite_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vector of every current favorite found in the item table."""
    items = inputs.item_table(spark, data_dir).select("item_id", "item_index", "features")
    return inputs.current_favorites(spark, data_dir).join(items, "item_id").select(
        "user_id", "item_id", "item_index", "features"
    )


def score_all_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every item for every user with a profile, favorites included."""
    items = inputs.item_table(spark, data_dir)
    prof = profiles(inputs.current_favorites(spark, data_dir), items)
    return score_all(prof, items.select("item_id", "features"))


def score_non_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the candidate set: every item a user has not favorited."""
    favorites = stored(inputs.current_favorites(spark, data_dir).select("user_id", "item_id"), "favorites")
    items = inputs.item_table(spark, data_dir)
    return score_all(profiles(favorites, items), items.select("item_id", "features"), exclude=favorites)


def item_exposure_counts(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """How many users' top lists hold each item, and how many at rank 1;
    items never shown get zeros."""
    items = stored(inputs.item_table(spark, data_dir), "items")
    recs = recommend(items, stored(inputs.current_favorites(spark, data_dir), "favorites"), top_n)
    counts = recs.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count(F.when(F.col("rec_rank") == 1, 1)).alias("n_first"),
    )
    return items.select("item_id").join(counts, "item_id", "left").fillna(0, ["n_users", "n_first"])


def items_like_each_item(spark: SparkSession, data_dir: str, top_n: int = 10, certainty: float = 1.0) -> DataFrame:
    """For every item, the ``top_n`` other items a user who favorited only it
    would be recommended: ``item_id, sim_rank, other_item_id, score``."""
    items = stored(inputs.item_table(spark, data_dir).select("item_id", "features"), "items")
    queries = items.select(F.col("item_id").alias("query_item"), F.col("features").alias("vec"))
    self_pairs = items.select(F.col("item_id").alias("query_item"), "item_id")
    best = top_k_by_dot(queries, items, top_n, key="query_item", vec="vec", exclude=self_pairs, rank_col="sim_rank", certainty=certainty)
    return best.select(
        F.col("query_item").alias("item_id"), "sim_rank",
        F.col("item_id").alias("other_item_id"), "score",
    )


def unusable_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user with favorites: how many cannot shape recommendations because
    the item has no usable vector, and whether no profile can be built."""
    usable = inputs.item_table(spark, data_dir).select("item_id", F.lit(1).alias("_usable"))
    favorites = inputs.current_favorites(spark, data_dir).join(usable, "item_id", "left")
    counts = favorites.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_favorites"), F.count("_usable").alias("n_usable")
    )
    return counts.select(
        "user_id", "n_favorites", "n_usable",
        (F.col("n_favorites") - F.col("n_usable")).alias("n_unusable"),
        (F.col("n_usable") == 0).alias("no_profile"),
    )


def favorite_list_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's current favorites in list order with display titles.

    ``position`` comes from a window per user over that user's current
    favorites; the list is what one user sees on a page.
    """
    favorites = inputs.current_favorites(spark, data_dir)
    titled = itm.display_titles(inputs.item_table(spark, data_dir), favorites.select("item_id").distinct())
    pos = F.row_number().over(Window.partitionBy("user_id").orderBy("added_seq", "item_id"))
    return favorites.join(titled, "item_id").select(
        "user_id", pos.cast("int").alias("position"), "item_id", "display_title"
    )


def title_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display title of every item named in favorite edits; the empty string
    for items outside the item table."""
    named = inputs.edits(spark, data_dir).where(F.col("item_id").isNotNull()).select("item_id").distinct()
    return itm.display_titles(inputs.item_table(spark, data_dir), named)


def favorites_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, item_id, added_seq`` replayed from the whole edit log,
    written as a table in the shared folder and read back."""
    return stored(inputs.current_favorites(spark, data_dir), "favorites")


def favorite_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each item entered and left each user's favorites, and by which edit."""
    return fav.favorite_periods(inputs.edits(spark, data_dir))


def favorites_as_of(spark: SparkSession, data_dir: str, as_of: str = "2024-07-01T00:00:00Z") -> DataFrame:
    """Favorites as they stood at ``as_of``, an ISO instant with its zone."""
    return fav.favorites_as_of(inputs.edits(spark, data_dir), F.lit(as_of).cast("timestamp"))


#: Hardly any item reaches this share of the bound on its score.
APPROX_CERTAINTY = 0.85


def approx_recommend_from_favorites(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Recommendations from favorites by a search that stops early; scores
    are exact, a few true best items may be missed.
    ``user_id, rec_rank, item_id, score``."""
    items = stored(inputs.item_table(spark, data_dir), "items")
    favorites = stored(inputs.current_favorites(spark, data_dir).select("user_id", "item_id"), "favorites")
    return recommend(items, favorites, top_n, certainty=APPROX_CERTAINTY)


def approx_items_like_each_item(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """:func:`items_like_each_item` by a search that stops early."""
    return items_like_each_item(spark, data_dir, top_n, APPROX_CERTAINTY)
