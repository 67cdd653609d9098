"""Bounded-memory estimates over the ratings: distinct raters, quantiles and
heavy hitters.

All three are mergeable summaries, so Spark builds them per task and merges
the small partial states; one very popular item never gathers its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.sources.snapshots import stored

# HyperLogLog sketch size: 2**12 registers give about 1.6% standard error.
HLL_LG_K = 12
# Rank accuracy of the quantile summaries (error about n / 1000).
QUANTILE_ACCURACY = 1000


def distinct_raters(ratings: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """``item_id, n_users_est`` from a HyperLogLog sketch per item.

    Sketches merge across tasks; small cardinalities are kept as exact hash
    lists inside the sketch, and repeated ratings never inflate the estimate.
    """
    return ratings.groupBy("item_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("n_users_est")
    )


def rating_quantiles(ratings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``item_id, n_ratings, p25, p50, p75`` of each item's finite ratings,
    from mergeable quantile summaries."""
    finite = ratings.where(F.abs("rating") != float("inf"))
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    return finite.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"), q.alias("_q")).select(
        "item_id", "n_ratings",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
    )


def _misra_gries(batches: Iterator[pd.DataFrame], counters: int) -> Iterator[pd.DataFrame]:
    """Misra-Gries summary of one task's item ids: at most ``counters``
    (item, count) pairs, each count under-estimating by at most n / (counters + 1),
    plus the task's row count under item id null."""
    summary: dict[int, int] = {}
    n = 0
    for pdf in batches:
        ids = pdf["item_id"].to_numpy()
        n += len(ids)
        if len(ids) == 0:
            continue
        vals, cnts = np.unique(ids, return_counts=True)
        for v, c in zip(vals.tolist(), cnts.tolist()):
            summary[v] = summary.get(v, 0) + c
        if len(summary) > counters:
            # subtract the (counters+1)-th largest count from all, keep positives
            cut = sorted(summary.values(), reverse=True)[counters]
            summary = {k: c - cut for k, c in summary.items() if c > cut}
    rows = pd.DataFrame({"item_id": list(summary.keys()), "est": list(summary.values())})
    total = pd.DataFrame({"item_id": [None], "est": [n]})
    yield pd.concat([rows, total], ignore_index=True).astype({"item_id": "Int32", "est": "int64"})


def heavy_hitters(ratings: DataFrame, share: float = 0.01, counters: int = 2000) -> DataFrame:
    """Items holding at least ``share`` of all rows, with estimated counts.

    Each task keeps a Misra-Gries summary of ``counters`` entries (memory
    bounded regardless of its input), summaries are summed per item, and
    the summed estimate is low by at most N / (counters + 1).  Reporting items
    whose estimate reaches ``share * N - N / (counters + 1)`` therefore finds
    every item at ``share`` and none below ``share - 2 N / counters``.
    """
    summaries = stored(ratings.select("item_id").mapInPandas(
        lambda it: _misra_gries(it, counters), "item_id int, est long"
    ), "summaries")  # read twice below; the ratings are read once
    totals = summaries.groupBy("item_id").agg(F.sum("est").alias("est"))
    n = totals.where(F.col("item_id").isNull()).select(F.col("est").alias("_n"))
    slack = 1.0 / (counters + 1)
    # one-row total joined to the per-item sums
    return (
        totals.where(F.col("item_id").isNotNull())
        .crossJoin(F.broadcast(n))
        .where(F.col("est") >= F.col("_n") * (share - slack))
        .select("item_id", F.col("est").alias("n_ratings_est"))
    )
