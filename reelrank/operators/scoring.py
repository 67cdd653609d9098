"""Taste profiles and exact top-k scoring by dot product.

Scoring every item for every user costs users x items x rank multiply-adds.
Generating one Spark row per (user, item) pair would materialize that whole
product, so scoring is a blocked matrix product instead:

1. queries (one vector per user, request or item) are hashed into blocks of
   about ``query_block`` rows (more if they are many) and collected per block;
2. items are hashed into blocks of at most about ``item_block`` rows;
3. every query block meets every item block (``crossJoin`` of the two block
   tables, so the number of pairs is #query-blocks x #item-blocks); the item
   blocks are broadcast only when the item count is checked to be small,
   otherwise Spark's cartesian product spreads block pairs over tasks;
4. ``mapInArrow`` multiplies each pair of blocks with NumPy and keeps, per
   query, only the best ``k`` items that are not excluded;
5. a window over the few surviving rows per query keeps the final ``k``.

Within a block, items come longest vector first, a slice at a time.  No dot
product exceeds the product of both lengths, so a query is done with a block
as soon as that bound falls below the worst of its ``k`` best scores.  A
matrix product finds the few items of a slice that may be among the best, and
only these get exact scores.  The best items so far are carried on from one item
block to the next that a task scores for the same queries.

Ties are broken by smaller ``item_id`` in both the block step and the final
cut, so the result is exact and independent of blocking and partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions import RANK, mean_vector, pack_vector, sum_vector
from reelrank.sources.snapshots import stored

# Items per block: a 256 x 32768 block of double scores is 64 MiB.
ITEM_BLOCK = 32768
# Queries per block, and how many blocks there are before they get up to four
# times as long: every block of queries gets every block of items sent to it.
QUERY_BLOCK = 256
MANY_BLOCKS = 128
# Largest item count whose blocks are broadcast (about 100 bytes per
# item at rank 10, so 2M items take about 200 MB).
MAX_BROADCAST_ITEMS = 2_000_000


def profiles(favorites: DataFrame, items: DataFrame, key: str = "user_id",
             rank: int = RANK) -> DataFrame:
    """Element-wise mean (double) of the vectors of each key's favorites that
    are in the item table, with their count.

    ``favorites`` has ``key, item_id``; repeated rows weight the mean.  The
    mean is a per-dimension ``avg``, a partial aggregate, so a user with very
    many favorites is combined map-side rather than gathered in one task.
    """
    joined = favorites.select(key, "item_id").join(items.select("item_id", "features"), "item_id")
    return joined.groupBy(key).agg(
        *mean_vector("features", rank), F.count(F.lit(1)).cast("int").alias("n_favorites")
    ).select(key, pack_vector(rank).alias("profile"), "n_favorites")


def changed_sums(sums: DataFrame | None, changes: DataFrame, items: DataFrame, key: str = "user_id", rank: int = RANK) -> DataFrame:
    """Running sums of the vectors of each key's favorites, ``key, total,
    n_favorites``, after some ``changes``.

    ``changes`` has ``key, item_id`` and ``times``: 1 for a favorite that came
    and -1 for one that went.  Only their vectors are read, however long the
    lists are.  A key left without favorites goes, so its next sum starts anew.
    """
    moved = changes.join(items.select("item_id", "features"), "item_id")
    new = moved.groupBy(key).agg(*sum_vector("features", "times", rank), F.sum("times").alias("n_favorites")).select(key, pack_vector(rank).alias("total"), "n_favorites")
    if sums is not None:
        both = sums.unionByName(new).groupBy(key).agg(*sum_vector("total", F.lit(1), rank), F.sum("n_favorites").alias("n_favorites"))
        new = both.select(key, pack_vector(rank).alias("total"), "n_favorites")
    return new.where("n_favorites > 0")


def _block_of(col: str, n_blocks: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(n_blocks)).cast("int")


def _packed_blocks(batches: Iterator[pa.RecordBatch], rank: int) -> Iterator[pa.RecordBatch]:
    """Each item block's ids and vectors, longest first, as bytes: a block goes
    to many query blocks, and bytes travel fast."""
    for batch in batches:
        for iids, ivecs in zip(batch.column(0), batch.column(1)):
            ids, m = iids.values.to_numpy(zero_copy_only=False), _matrix(ivecs.values, rank)
            order = np.lexsort((ids, -(m * m).sum(axis=1)))
            yield pa.RecordBatch.from_pydict({"_iids": [ids[order].astype(np.int32).tobytes()], "_ivecs": [m[order].tobytes()]})


def _item_blocks(items: DataFrame, n_items: int, item_block: int, rank: int) -> DataFrame:
    n_blocks = max(1, math.ceil(n_items / item_block))
    blocks = (
        items.select(
            _block_of("item_id", n_blocks).alias("_iblock"),
            F.col("item_id").cast("int").alias("item_id"),
            F.col("features").cast("array<double>").alias("features"),
        )
        .groupBy("_iblock")
        .agg(F.collect_list("item_id").alias("_iids"), F.collect_list("features").alias("_ivecs"))
    )
    return blocks.select("_iids", "_ivecs").mapInArrow(lambda it: _packed_blocks(it, rank), "_iids binary, _ivecs binary")


def _query_blocks(queries: DataFrame, key: str, vec: str, n_queries: int, query_block: int) -> DataFrame:
    n_blocks = max(1, math.ceil(n_queries / query_block))
    return (
        queries.select(
            _block_of(key, n_blocks).alias("_qblock"),
            F.col(key).cast("long").alias("_key"),
            F.col(vec).cast("array<double>").alias("_vec"),
            F.col("_want").cast("int").alias("_w"),
            F.coalesce("_excluded", F.array().cast("array<int>")).alias("_x"),
        )
        .groupBy("_qblock")
        .agg(
            F.collect_list("_key").alias("_qkeys"),
            F.collect_list("_vec").alias("_qvecs"),
            F.collect_list("_w").alias("_qwants"),
            F.collect_list("_x").alias("_qexcluded"),
        )
    )


_PAIR_SCHEMA = T.StructType(
    [
        T.StructField("_key", T.LongType()),
        T.StructField("item_id", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("_want", T.IntegerType()),
    ]
)


_ARROW_SCHEMA = pa.schema(
    [("_key", pa.int64()), ("item_id", pa.int32()), ("score", pa.float64()), ("_want", pa.int32())]
)


def _matrix(list_of_lists: pa.ListArray, rank: int) -> np.ndarray:
    flat = list_of_lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return flat.reshape(len(list_of_lists), rank) if len(list_of_lists) else flat.reshape(0, rank)


def _dot_all(q: np.ndarray, m: np.ndarray) -> np.ndarray:
    """All dot products of rows of ``q`` with rows of ``m``, summed dimension
    by dimension from the first.  Every score is then bit-identical however
    queries and items are blocked (a BLAS product may sum in another order
    for another shape), so exact ties stay ties and break by item id."""
    scores = np.zeros((q.shape[0], m.shape[0]))
    for d in range(q.shape[1]):
        scores += np.multiply.outer(q[:, d], m[:, d])
    return scores


# Scores that one output batch holds at most when all are kept.
SLICE_SCORES = 1 << 20


def _scored_rows(keys: np.ndarray, items: np.ndarray, scores: np.ndarray, wants: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(keys, pa.int64()), pa.array(items, pa.int32()), pa.array(scores, pa.float64()), pa.array(wants, pa.int32())]
    return pa.RecordBatch.from_arrays(columns, schema=_ARROW_SCHEMA)


#: Items that a block's queries are scored against at a time.
ITEM_SLICE = 1024


def _excluded_places(excluded: list[np.ndarray], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the excluded items stand in ``ids``: places of queries and of
    items, in order of the latter."""
    owner, gone = np.repeat(np.arange(len(excluded)), [len(x) for x in excluded]), np.concatenate(excluded)
    by_id = np.argsort(ids)
    at = by_id[np.minimum(np.searchsorted(ids, gone, sorter=by_id), len(ids) - 1)]
    owner, at = owner[ids[at] == gone], at[ids[at] == gone]
    by_place = np.argsort(at, kind="stable")
    return owner[by_place], at[by_place]


def nothing_yet(wants: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Room for each query's best scores and items."""
    shape = len(wants), int(wants.max())
    return np.full(shape, -np.inf), np.zeros(shape, np.int64)


def best_of_block(q: np.ndarray, wants: np.ndarray, excluded: list[np.ndarray], m: np.ndarray, iids: np.ndarray,
                  certainty: float = 1.0, best: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Each query's best ``wants`` items that are not excluded, as places of
    queries, item ids and scores, and the number of scores that it took.

    ``best`` are the best scores and items of earlier blocks (see
    :func:`nothing_yet`), which count too and are brought up to date."""
    lengths = np.sqrt((m * m).sum(axis=1))
    order = np.lexsort((iids, -lengths))
    m, ids, lengths = m[order], iids[order], lengths[order]
    q_lengths = np.sqrt((q * q).sum(axis=1))
    reach = q_lengths * certainty * (1 + 1e-9)
    owner, at = _excluded_places(excluded, ids)

    scores, items = best or nothing_yet(wants)
    k = scores.shape[1]
    active, n_scored = np.arange(len(q)), 0
    for a in range(0, len(ids), ITEM_SLICE):
        active = active[reach[active] * lengths[a] >= scores[active, wants[active] - 1]]
        if not len(active):
            break
        part = m[a : a + ITEM_SLICE]
        rough = q[active] @ part.T
        n_scored += rough.size
        row = np.full(len(q), -1)
        row[active] = np.arange(len(active))
        here = slice(*np.searchsorted(at, [a, a + ITEM_SLICE]))
        still = row[owner[here]] >= 0
        rough[row[owner[here]][still], at[here][still] - a] = -np.inf
        bar = scores[active, wants[active] - 1]
        new = np.flatnonzero(bar == -np.inf)
        if len(new) and len(part) > k:
            bar[new] = np.partition(rough[new], len(part) - k, axis=1)[:, len(part) - k]
        # the matrix product may differ from the exact score in the last digits
        bar -= 1e-12 * q_lengths[active] * lengths[a]
        rows, cols = np.nonzero(rough >= bar[:, None])
        found = rough[rows, cols] > -np.inf
        rows, cols = active[rows[found]], cols[found]
        exact = np.zeros(len(rows))
        for d in range(q.shape[1]):  # in the order of _dot_all
            exact += q[rows, d] * part[cols, d]
        changed = np.unique(rows)
        known, place = np.nonzero(scores[changed] > -np.inf)
        known = changed[known]
        rows, new_ids, exact = np.concatenate([known, rows]), np.concatenate([items[known, place], ids[a + cols]]), np.concatenate([scores[known, place], exact])
        by_score = np.lexsort((new_ids, -exact, rows))
        rows, new_ids, exact = rows[by_score], new_ids[by_score], exact[by_score]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        top = place < k
        scores[rows[top], place[top]], items[rows[top], place[top]] = exact[top], new_ids[top]
    rows, cols = np.nonzero((scores > -np.inf) & (np.arange(k) < wants[:, None]))
    return rows, items[rows, cols], scores[rows, cols], n_scored


def _scored_blocks(batches: Iterator[pa.RecordBatch], rank: int, certainty: float | None) -> Iterator[pa.RecordBatch]:
    """The best items of each query for each (query block, item block) row, or
    all scores where ``certainty`` is None."""
    block, best, answer = None, None, None
    for batch in batches:
        cols = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
        for r in range(batch.num_rows):
            qkeys, wants = (cols[c][r].values.to_numpy(zero_copy_only=False) for c in ("_qkeys", "_qwants"))
            q = _matrix(cols["_qvecs"][r].values, rank)
            iids = np.frombuffer(cols["_iids"][r].as_buffer(), np.int32)
            m = np.frombuffer(cols["_ivecs"][r].as_buffer(), np.float64).reshape(len(iids), rank)
            excluded = [x.values.to_numpy(zero_copy_only=False) for x in cols["_qexcluded"][r].values]
            if certainty is None:
                step = max(1, SLICE_SCORES // len(iids))
                for a in range(0, len(qkeys), step):
                    part = slice(a, a + step)
                    scores = _dot_all(q[part], m)
                    scored = _scored_rows(np.repeat(qkeys[part], len(iids)), np.tile(iids, len(scores)), scores.ravel(), np.repeat(wants[part], len(iids)))
                    gone = _excluded_places(excluded[part], iids)
                    if len(gone[0]):
                        kept = np.ones(scores.shape, bool)
                        kept[gone] = False
                        scored = scored.filter(pa.array(kept.ravel()))
                    yield scored
                continue
            if cols["_qblock"][r].as_py() != block:
                if answer is not None:
                    yield answer
                block, best = cols["_qblock"][r].as_py(), nothing_yet(wants)
            rows, items, scores, _ = best_of_block(q, wants, excluded, m, iids, certainty, best)
            answer = _scored_rows(qkeys[rows], items, scores, wants[rows])
    if answer is not None:
        yield answer


def _block_pairs(queries: DataFrame, items: DataFrame, key: str, vec: str, query_block: int, item_block: int, rank: int) -> DataFrame:
    queries, items = stored(queries.select(key, vec, "_want", "_excluded"), "profiles"), stored(items.select("item_id", "features"), "items")
    n_items = items.count()
    n_queries = queries.count()
    query_block = max(query_block, min(4 * query_block, n_queries // MANY_BLOCKS))
    iblocks = _item_blocks(items, n_items, item_block, rank)
    qblocks = _query_blocks(queries, key, vec, n_queries, query_block)
    if n_items <= MAX_BROADCAST_ITEMS:
        return qblocks.crossJoin(F.broadcast(iblocks))
    return qblocks.crossJoin(iblocks)


def _with_excluded(queries: DataFrame, exclude: DataFrame | None, key: str) -> DataFrame:
    """``queries`` with the items that each of them must not get."""
    if exclude is None:
        return queries.withColumn("_excluded", F.lit(None).cast("array<int>"))
    # a list holds each item once, so its length is bounded by the catalog's
    return queries.join(exclude.groupBy(key).agg(F.collect_set(F.col("item_id").cast("int")).alias("_excluded")), key, "left")


def top_k_by_dot(
    queries: DataFrame,
    items: DataFrame,
    k: int | str,
    key: str = "user_id",
    vec: str = "profile",
    exclude: DataFrame | None = None,
    rank: int = RANK,
    rank_col: str = "rec_rank",
    query_block: int = QUERY_BLOCK,
    item_block: int = ITEM_BLOCK,
    certainty: float = 1.0,
) -> DataFrame:
    """Each query's ``k`` highest-scoring items by dot product.

    ``queries`` has ``key`` (integral), ``vec`` (array of ``rank`` numbers)
    and, when ``k`` is a column name, a per-query limit (null means none are
    wanted).  ``items`` has ``item_id, features``.  ``exclude`` holds
    ``key, item_id`` pairs never to return.  Returns ``key, rank_col, item_id,
    score`` with ``rank_col`` 1.. in (score desc, item_id asc) order.

    With a ``certainty`` below 1 the search stops earlier: it expects no item
    to reach more than that share of the bound on its score.  It may then miss
    some of the best items; the scores stay exact, and so does the number of rows.
    """
    q = queries.withColumn("_want", F.col(k) if isinstance(k, str) else F.lit(int(k)))
    q = _with_excluded(q, exclude, key)
    pairs = _block_pairs(q.where(F.col("_want") > 0), items, key, vec, query_block, item_block, rank)
    best = pairs.mapInArrow(lambda it: _scored_blocks(it, rank, certainty), _PAIR_SCHEMA)
    best = best.withColumnRenamed("_key", key)
    best = best.withColumn(key, F.col(key).cast(queries.schema[key].dataType))
    ranked = best.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(key).orderBy(F.desc("score"), "item_id")),
    )
    return ranked.where(F.col(rank_col) <= F.col("_want")).select(
        key, F.col(rank_col).cast("int").alias(rank_col), "item_id", "score"
    )


def score_all(queries: DataFrame, items: DataFrame, key: str = "user_id", vec: str = "profile",
              rank: int = RANK, query_block: int = QUERY_BLOCK,
              item_block: int = ITEM_BLOCK, exclude: DataFrame | None = None) -> DataFrame:
    """Score of every (query, item) pair that is not in ``exclude`` (``key,
    item_id``): ``key, item_id, score``."""
    q = _with_excluded(queries.withColumn("_want", F.lit(0)), exclude, key)
    pairs = _block_pairs(q, items, key, vec, query_block, item_block, rank)
    scored = pairs.mapInArrow(lambda it: _scored_blocks(it, rank, None), _PAIR_SCHEMA)
    return scored.select(
        F.col("_key").cast(queries.schema[key].dataType).alias(key), "item_id", "score"
    )
