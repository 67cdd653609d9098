"""Training jobs: fit the factor model, export and check it, evaluate it.

The fitted model, the item vectors and the index map are the artifacts the
serving jobs read.  Model folders are written below ``out_dir`` (by default
a fresh folder under the session's shared checkpoint folder).
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.operators import catalog as cat
from reelrank.operators import items as itm
from reelrank.operators import model as mdl
from reelrank.operators import ratings as rat
from reelrank.operators.scoring import top_k_by_dot
from reelrank.plans import inputs
from reelrank.sources import artifacts as art
from reelrank.sources.snapshots import stored
from reelrank.sources.tables import CATALOG, RATINGS, fresh_dir, read_table


def _out(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    return out_dir if out_dir else fresh_dir(spark, purpose)


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training ratings, parsed once for all the times they are read."""
    return stored(inputs.training_ratings(spark, data_dir), "ratings")


def _fit_clean(spark: SparkSession, data_dir: str, **fit_args) -> tuple[DataFrame, ALSModel]:
    clean = _ratings(spark, data_dir)
    return clean, mdl.fit(clean, **fit_args)


def _export(spark: SparkSession, model: ALSModel, numbered: DataFrame, titles: DataFrame, folder: str) -> DataFrame:
    """Store the model, the numbered item vectors and the index map, replacing
    earlier output, and return the items as serving jobs load them."""
    art.save_model(model, os.path.join(folder, "model"))
    art.write_item_vectors(numbered, os.path.join(folder, "item_vectors"))
    vectors = art.read_item_vectors(spark, os.path.join(folder, "item_vectors"))
    art.write_index_map(vectors.join(titles, "item_id", "left"), os.path.join(folder, "index_map"))
    art.seal(spark, folder)
    return art.load_items(spark, folder)


def export_artifacts(raw_catalog: DataFrame, raw_ratings: DataFrame, folder: str, **fit_args) -> DataFrame:
    """Train on a raw catalog and raw ratings and write the serving artifacts
    to ``folder``: ``model/`` (the whole ALS model), ``item_vectors/`` (Parquet
    with id and dense index) and ``index_map/`` (CSV: title, index, item id).
    """
    catalog = cat.typed_catalog(raw_catalog)
    ratings = stored(rat.finite(rat.clean_ratings(rat.typed_ratings(raw_ratings), cat.catalog_ids(catalog))).select("user_id", "item_id", "rating"), "ratings")
    model = mdl.fit(ratings, **fit_args)
    return _export(raw_catalog.sparkSession, model, itm.dense_index(mdl.item_factors(model)), cat.dedup_catalog(catalog), folder)


def train_and_export(spark: SparkSession, data_dir: str, out_dir: str | None = None, **fit_args) -> DataFrame:
    """Turn the raw catalog and ratings into a trained model and the serving
    artifacts (see :func:`export_artifacts`); a retrain is a full rerun.
    Returns ``item_id, item_index, title, features`` as stored."""
    return export_artifacts(read_table(spark, data_dir, CATALOG), read_table(spark, data_dir, RATINGS), _out(spark, out_dir, "train"), **fit_args)


def train_from_csv(spark: SparkSession, catalog_csv: str, ratings_csv: str, out_dir: str, **fit_args) -> DataFrame:
    """:func:`export_artifacts` from two CSV exports with headers, in any
    order of columns.  An empty title is a missing one."""
    catalog = art.read_text_csv(spark, catalog_csv).withColumn("title", F.expr("nullif(title, '')"))
    return export_artifacts(catalog, art.read_text_csv(spark, ratings_csv, line_breaks=False), out_dir, **fit_args)


def fit_rating_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the model on the clean ratings, save it, and report how well it
    reproduces them: ``n_ratings, n_users, n_items, train_rmse, baseline_rmse``.
    Infinite ratings are counted, but neither fitted nor compared."""
    clean = stored(inputs.clean_ratings(spark, data_dir).select("user_id", "item_id", "rating"), "ratings")
    usable = rat.finite(clean)
    model = mdl.fit(usable)
    art.save_model(model, os.path.join(_out(spark, out_dir, "model"), "model"))
    mean = usable.agg(F.avg("rating").alias("_mean"))
    counts = clean.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
    )
    errs = mdl.predict_by_factors(model, usable).crossJoin(F.broadcast(mean)).agg(
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("train_rmse"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("_mean"), 2))).alias("baseline_rmse"),
    )
    # one-row aggregates side by side
    return counts.crossJoin(errs)


def item_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learned vector of every rated item."""
    model = _fit_clean(spark, data_dir, items_last=True)[1]
    return model.userFactors.select(F.col("id").alias("item_id"), "features")


def user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learned vector of every user in the training ratings."""
    return mdl.user_factors(_fit_clean(spark, data_dir)[1])


def save_and_reload_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the model (replacing earlier output), read it back and list
    every stored vector: ``side, id, features``."""
    _, model = _fit_clean(spark, data_dir)
    path = os.path.join(_out(spark, out_dir, "model"), "model")
    art.save_model(model, path)
    loaded = art.load_model(path)
    users = loaded.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("int").alias("id"), "features")
    items = loaded.itemFactors.select(F.lit("item").alias("side"), F.col("id").cast("int").alias("id"), "features")
    return users.unionByName(items)


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ratings before the split instant and score every later clean
    rating whose user and item the model has seen (repeats kept)."""
    clean = stored(inputs.clean_ratings(spark, data_dir), "ratings")
    train = rat.finite(clean).where(F.col("ts") < mdl.SPLIT_SECONDS)
    later = clean.where(F.col("ts") >= mdl.SPLIT_SECONDS)
    model = mdl.fit(train)
    return mdl.predict_by_factors(model, later.select("user_id", "item_id", "rating")).select(
        "user_id", "item_id", "rating", "prediction"
    )


def recommend_for_rated_users(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Every trained user's ``top_n`` items by predicted rating, rated items
    included (ties by item id)."""
    _, model = _fit_clean(spark, data_dir)
    users = mdl.user_factors(model)
    return top_k_by_dot(users, mdl.item_factors(model), top_n, key="user_id", vec="features")


def holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction error on later ratings of a model trained on earlier ones."""
    train, test = mdl.time_split(_ratings(spark, data_dir))
    return mdl.holdout_report(train, test, mdl.fit(train))


def tune_rank_and_reg(spark: SparkSession, data_dir: str, ranks: tuple[int, ...] = (10, 20),
                      regs: tuple[float, ...] = (0.01, 0.1, 1.0)) -> DataFrame:
    """Holdout rmse for each (rank, reg) of a small grid; ``best`` marks the
    smallest error.  The ratings are stored once and reused by every fit."""
    train, test = mdl.time_split(_ratings(spark, data_dir))
    test_seen = stored(mdl.seen_in(test, train), "test")
    rows = []
    for rank in ranks:
        for reg in regs:
            model = mdl.fit(train, rank=rank, reg=reg)
            err = mdl.rmse(mdl.predict_by_factors(model, test_seen.select("user_id", "item_id", "rating")))
            rows.append(err.select(F.lit(rank).alias("rank"), F.lit(float(reg)).alias("reg"), "rmse"))
    results = rows[0]
    for r in rows[1:]:
        results = results.unionByName(r)
    return mdl.best_of_grid(results)


def _popular_items(train: DataFrame, users: DataFrame, rated: DataFrame, n: int) -> DataFrame:
    """Each user's ``n`` most often rated items that the user has not rated:
    the best by dot product when an item's vector is its number of ratings."""
    counts = train.groupBy("item_id").agg(F.array(F.count(F.lit(1)).cast("double")).alias("features"))
    return top_k_by_dot(users.withColumn("profile", F.array(F.lit(1.0))), counts, n, exclude=rated, rank=1)


def holdout_hit_rate_at_10(spark: SparkSession, data_dir: str, n: int = 10, liked: float = 4.0) -> DataFrame:
    """Share of evaluated users whose ``n`` best unrated training items (by
    prediction) include an item they rated at least ``liked`` later, next to
    a most-rated-first baseline."""
    train, test = mdl.time_split(_ratings(spark, data_dir))
    model = mdl.fit(train)
    liked_rows = mdl.seen_in(test.where(F.col("rating") >= liked), train).select("user_id", "item_id").distinct()
    evaluated = liked_rows.select("user_id").distinct()
    rated = train.select("user_id", "item_id").distinct()
    users = mdl.user_factors(model).join(evaluated, "user_id", "left_semi")
    best = top_k_by_dot(users, mdl.item_factors(model), n, key="user_id", vec="features", exclude=rated)
    n_users = evaluated.agg(F.count(F.lit(1)).alias("n_users"))

    def hits(lists: DataFrame, name: str) -> DataFrame:
        return lists.join(liked_rows, ["user_id", "item_id"], "left_semi").agg(F.count_distinct("user_id").alias(name))

    return n_users.crossJoin(hits(best, "_hits")).crossJoin(hits(_popular_items(train, evaluated, rated, n), "_base")).select(
        "n_users",
        (F.col("_hits") / F.col("n_users")).alias("hit_rate"),
        (F.col("_base") / F.col("n_users")).alias("baseline_hit_rate"),
    )


def hold_out_latest(ratings: DataFrame, share: int = 5) -> tuple[DataFrame, DataFrame]:
    """Each user's ratings up to the latest ``1 / share`` (rounded down), and
    those, in order of time, item and rating.

    The place of a rating is its place within a month plus the sizes of the
    user's earlier months, so no window spans a whole user.
    """
    order = ["ts", "item_id", "rating"]
    rows = ratings.withColumn("_month", F.floor(F.col("ts") / F.lit(30 * 86400)))
    whole, earlier = Window.partitionBy("user_id"), Window.partitionBy("user_id").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = rows.groupBy("user_id", "_month").agg(F.count(F.lit(1)).alias("_n")).select(
        "user_id", "_month", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), F.sum("_n").over(whole).alias("_all")
    )
    place = F.row_number().over(Window.partitionBy("user_id", "_month").orderBy(*order))
    late = F.col("_before") + F.col("_place") > F.col("_all") - F.floor(F.col("_all") / share)
    placed = stored(rows.withColumn("_place", place).join(months, ["user_id", "_month"]).select("user_id", *order, late.alias("_late")), "split")
    return placed.where(~F.col("_late")).drop("_late"), placed.where("_late").drop("_late")


def list_quality(lists: DataFrame, relevant: DataFrame, n: int) -> DataFrame:
    """One row, ``ndcg, hit_rate``: means over the users of ``relevant``
    (``user_id, item_id``) of how well ``lists`` (with ``rec_rank``) order
    their items.  An item at place p gains 1 / log2(p + 1), and the sum is
    divided by the best one possible in ``n`` places."""
    gain = 1 / F.log2(F.col("rec_rank") + 1.0)
    gained = lists.join(relevant, ["user_id", "item_id"], "left_semi").groupBy("user_id").agg(F.sum(gain).alias("_gain"))
    places = F.sequence(F.lit(1), F.least(F.count(F.lit(1)), F.lit(n)).cast("int"))
    best = relevant.groupBy("user_id").agg(F.aggregate(places, F.lit(0.0), lambda s, p: s + 1 / F.log2(p + 1.0)).alias("_best"))
    return best.join(gained, "user_id", "left").agg(
        F.coalesce(F.avg(F.coalesce(F.col("_gain") / F.col("_best"), F.lit(0.0))), F.lit(0.0)).alias("ndcg"),
        F.coalesce(F.avg(F.col("_gain").isNotNull().cast("double")), F.lit(0.0)).alias("hit_rate"),
    )


def holdout_ndcg_at_10(spark: SparkSession, data_dir: str, n: int = 10, liked: float = 4.0,
                       ranks: tuple[int, ...] = (10, 20), regs: tuple[float, ...] = (0.01, 0.1, 1.0)) -> DataFrame:
    """How well each model of a small grid orders what users liked among their
    latest, held-out ratings: ``rank, reg, n_users, ndcg, hit_rate,
    baseline_ndcg, best``.  The baseline lists the most rated items first."""
    timed = _ratings(spark, data_dir).where(F.col("ts") != 0)
    train, held_out = hold_out_latest(timed)
    rated = stored(train.select("user_id", "item_id").distinct(), "rated")
    likes = mdl.seen_in(held_out.where(F.col("rating") >= liked), train).select("user_id", "item_id").distinct()
    relevant = stored(likes.join(rated, ["user_id", "item_id"], "left_anti"), "relevant")
    users = relevant.select("user_id").distinct()
    baseline = list_quality(_popular_items(train, users, rated, n), relevant, n).select(F.col("ndcg").alias("baseline_ndcg"))
    shared = stored(users.agg(F.count(F.lit(1)).alias("n_users")).crossJoin(baseline), "baseline")
    rows = []
    for rank in ranks:
        for reg in regs:
            model = mdl.fit(train, rank=rank, reg=reg)
            factors = mdl.user_factors(model).join(users, "user_id", "left_semi")
            lists = top_k_by_dot(factors, mdl.item_factors(model), n, vec="features", exclude=rated, rank=rank)
            rows.append(list_quality(lists, relevant, n).select(F.lit(rank).alias("rank"), F.lit(reg).alias("reg"), "ndcg", "hit_rate"))
    best = F.row_number().over(Window.orderBy(F.desc("ndcg"), "rank", "reg")) == 1  # one row for each model
    return reduce(DataFrame.unionByName, rows).crossJoin(shared).select("rank", "reg", "n_users", "ndcg", "hit_rate", "baseline_ndcg", best.alias("best"))


def retrain_on_new_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export artifacts from the ratings before the split instant, then
    retrain on all ratings once the newer batch arrives.

    Items keep the index that the first export gave them, and newly rated
    items get the next ones, so stored references to an index stay right.
    Returns the refreshed item table ``item_id, item_index, title, features``.
    """
    base = _out(spark, out_dir, "retrain")
    ratings, titles = _ratings(spark, data_dir), inputs.titles(spark, data_dir)
    model = mdl.fit(ratings.where(F.col("ts") < mdl.SPLIT_SECONDS))
    old = _export(spark, model, itm.dense_index(mdl.item_factors(model)), titles, os.path.join(base, "v1")).select("item_id", "item_index")
    model = mdl.fit(ratings)
    fresh = mdl.item_factors(model)
    added = itm.dense_index(fresh.join(old, "item_id", "left_anti")).withColumn("item_index", F.col("item_index") + old.count())
    return _export(spark, model, fresh.join(old, "item_id").unionByName(added), titles, os.path.join(base, "v2"))
