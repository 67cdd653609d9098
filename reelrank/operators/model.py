"""Non-negative explicit matrix factorization with MLlib ALS, and its checks.

The model minimizes ``sum (r_ui - x_u . y_i)^2 + reg * (sum n_u |x_u|^2 +
sum n_i |y_i|^2)`` with ``x, y >= 0`` and no bias terms, where ``n`` counts
ratings (the weighted-lambda form of Zhou et al., 2008).  Seed and block
counts are arguments, so a fit repeats exactly.
"""

from __future__ import annotations

import math

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions import dot
from reelrank.sources.tables import split_reads

# Training split used by the evaluation jobs: ratings before this instant
# (2020-01-01 00:00:00 UTC, in epoch seconds) train, later ones test.
SPLIT_SECONDS = 1577836800


#: Ratings that a task reads at most, on average, when they are dealt out to blocks.
TASK_RATINGS = 2_500_000


def block_count(n_ratings: int) -> int:
    """How many blocks of users and of items to fit ``n_ratings`` in.

    A task reads the ratings of one block, and every vector is sent to most
    blocks, so their number grows with the root of the number of ratings."""
    return max(10, math.ceil(math.sqrt(n_ratings / 180_000)))


def checkpoint_gap(iterations: int) -> int:
    """The longest gap between checkpoints, up to ten iterations, with which the
    last iteration has one too.

    Without it, a task would work out the final item vectors a second time and
    read all ratings of its block twice."""
    return max(gap for gap in range(1, 11) if (iterations - 1) % gap == 0)


def fit(ratings: DataFrame, rank: int = 10, reg: float = 0.1, iterations: int = 10,
        seed: int = 42, blocks: int | None = None, checkpoint_interval: int | None = None,
        partitions: int | None = None, items_last: bool = False) -> ALSModel:
    """Fit ALS on ``user_id, item_id, rating``.

    Every rating is used, repeats included.  ``partitions`` optionally
    round-robin repartitions the ratings first; ALS itself shuffles ratings
    into ``blocks`` user and item blocks (by default :func:`block_count`).  The
    ratings are counted first.  ALS solves the users last; with
    ``items_last`` the two change places, so that the item vectors (then in
    ``model.userFactors``) are the best ones for the final user vectors.

    ALS deals the ratings out in as many tasks as they are read in, so large
    stored ratings are read in more parts (see :data:`TASK_RATINGS`).

    Checkpoints go to the session's checkpoint folder, every ``checkpoint_interval``
    iterations from the first (by default :func:`checkpoint_gap`).
    """
    data = ratings.select("user_id", "item_id", "rating")
    if partitions:
        data = data.repartition(partitions)
    n_ratings = data.count()
    blocks = blocks or block_count(n_ratings)
    als = ALS(
        userCol="item_id" if items_last else "user_id", itemCol="user_id" if items_last else "item_id", ratingCol="rating",
        rank=rank, regParam=reg, maxIter=iterations, nonnegative=True,
        implicitPrefs=False, coldStartStrategy="drop", seed=seed,
        numUserBlocks=blocks, numItemBlocks=blocks,
        checkpointInterval=checkpoint_interval or checkpoint_gap(iterations),
    )
    with split_reads(data.sparkSession, math.ceil(n_ratings / TASK_RATINGS)):
        return als.fit(data)


def item_factors(model: ALSModel) -> DataFrame:
    """``item_id, features`` for every item seen in training."""
    return model.itemFactors.select(F.col("id").alias("item_id"), "features")


def user_factors(model: ALSModel) -> DataFrame:
    """``user_id, features`` for every user seen in training."""
    return model.userFactors.select(F.col("id").alias("user_id"), "features")


def predict(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Add ``prediction`` (double) to ``user_id, item_id`` pairs; pairs with a
    user or item the model never saw are dropped."""
    scored = model.transform(pairs)
    return scored.withColumn("prediction", F.col("prediction").cast("double"))


def predict_by_factors(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Same as :func:`predict`, computed as the factor dot product in double."""
    u = user_factors(model).withColumnRenamed("features", "_u")
    i = item_factors(model).withColumnRenamed("features", "_i")
    return pairs.join(u, "user_id").join(i, "item_id").withColumn("prediction", dot("_u", "_i")).drop("_u", "_i")


def rmse(scored: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row with the root mean squared error."""
    return scored.agg(F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2))).alias("rmse"))


def time_split(clean: DataFrame, split_seconds: int = SPLIT_SECONDS) -> tuple[DataFrame, DataFrame]:
    """Ratings with a positive timestamp before the split, and at or after it."""
    timed = clean.where(F.col("ts").isNotNull() & (F.col("ts") != 0))
    return timed.where(F.col("ts") < split_seconds), timed.where(F.col("ts") >= split_seconds)


def seen_in(test: DataFrame, train: DataFrame) -> DataFrame:
    """Test rows whose user and item both occur in training."""
    users = train.select("user_id").distinct()
    items = train.select("item_id").distinct()
    return test.join(users, "user_id", "left_semi").join(items, "item_id", "left_semi")


def holdout_report(train: DataFrame, test: DataFrame, model: ALSModel) -> DataFrame:
    """One row: ``n_train, n_test, rmse, baseline_rmse`` on test rows seen in
    training; the baseline predicts the training mean."""
    test_seen = seen_in(test, train)
    scored = predict_by_factors(model, test_seen.select("user_id", "item_id", "rating"))
    mean = train.agg(F.avg("rating").alias("_mean"))
    n_train = train.agg(F.count(F.lit(1)).alias("n_train"))
    err = scored.crossJoin(F.broadcast(mean)).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("_mean"), 2))).alias("baseline_rmse"),
    )
    return n_train.crossJoin(err).select("n_train", "n_test", "rmse", "baseline_rmse")


def best_of_grid(results: DataFrame) -> DataFrame:
    """Mark the grid point with the smallest rmse (ties: smaller rank, then
    smaller reg).  ``results`` has one row per grid point, so the window is
    over a handful of rows."""
    order = Window.orderBy(F.col("rmse").asc_nulls_last(), "rank", "reg")
    return results.withColumn("best", F.row_number().over(order) == 1)
