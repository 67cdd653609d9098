"""Links inside large groups of documents, found tile by tile.

A group of candidates may hold a third of all documents, so it is cut into
tiles of bounded size.  Each tile is first compared with itself and a few
members that all tiles see.  Documents which that links need no comparison
with each other; only the rest is compared with the whole group.  A spanning
forest of the links leaves each task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components, smallest_reachable
from reelrank.llm.word_hashes import WordHasher, shingle_sets, text_slices
from reelrank.sources.snapshots import stored

TILE_DOCS, TILE_TOKENS = 1024, 1 << 21
HUBS = 16
SLICE_BYTES = 2 << 20
#: What the rows of one comparison share.
KEY = ["candidate_group", "tile_a", "tile_b"]


def linked(flat: np.ndarray, begin: np.ndarray, percent: int) -> np.ndarray:
    """For sets laid end to end, the first set that links from each one reach."""
    n, sizes = len(begin) - 1, np.diff(begin)
    values, place, counts = np.unique(flat, return_inverse=True, return_counts=True)
    shared = counts[place] > 1
    number = np.cumsum(counts > 1) - 1
    owner, place = np.repeat(np.arange(n), sizes)[shared], number[place[shared]]
    common = np.zeros((n, n), np.float32)
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    width = max(256, (1 << 23) // max(n, 1))
    for at in range(0, int(place[-1]) + 1 if len(place) else 0, width):
        a, b = np.searchsorted(place, [at, at + width])
        has = np.zeros((n, width), np.float32)
        has[owner[a:b], place[a:b] - at] = 1
        common += has @ has.T
    x, y = np.nonzero((100 + percent) * common >= percent * (sizes[:, None] + sizes[None, :]))
    return smallest_reachable(n, x, y)


def _verified(k: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, key, ids, sets = WordHasher(), None, [], []

        def links() -> pa.RecordBatch:
            label = linked(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]), percent)
            own = np.flatnonzero(label != np.arange(len(label)))
            known = np.array(ids, np.int64)
            return pa.RecordBatch.from_arrays([pa.array(known[label[own]]), pa.array(known[own])], ["a", "b"])

        for part, texts in text_slices(batches, "text", SLICE_BYTES):
            flat, begin = shingle_sets(hasher, texts, k)
            keys = zip(*(part.column(c).to_pylist() for c in ("candidate_group", "tile_a", "tile_b", "doc_id")))
            for i, (*this, doc_id) in enumerate(keys):
                if this != key:
                    if len(ids) > 1:
                        yield links()
                    key, ids, sets = this, [], []
                ids.append(doc_id)
                sets.append(flat[begin[i] : begin[i + 1]].copy())
        if len(ids) > 1:
            yield links()

    return run


def _open_tiles(large: DataFrame, components: DataFrame) -> DataFrame:
    """Tiles in which all members of a group meet those outside its largest component."""
    part = large.join(components.toDF("doc_id", "part"), "doc_id", "left").withColumn("part", F.coalesce("part", "doc_id"))
    main = part.groupBy("candidate_group", "part").count().groupBy("candidate_group").agg(F.max_by("part", F.struct("count", "part")).alias("main"))
    part = part.join(main, "candidate_group").withColumn("open", F.col("part") != F.col("main"))
    count = lambda rows: F.ceil(F.greatest(F.count_if(rows) / TILE_DOCS, F.sum(F.when(rows, F.col("n_shingles")).otherwise(0)) / TILE_TOKENS)).cast("int")
    tiles = part.groupBy("candidate_group").agg(count(F.col("open")).alias("open_tiles"), count(~F.col("open")).alias("main_tiles")).where("open_tiles > 0")
    placed = part.drop("tile").join(tiles, "candidate_group")
    tile = F.expr("cast(if(open, pmod(xxhash64(doc_id), open_tiles), open_tiles + pmod(xxhash64(doc_id), main_tiles)) as int)")
    last = F.when(F.col("open"), F.col("open_tiles") + F.col("main_tiles")).otherwise(F.col("open_tiles")) - 1
    placed = placed.withColumn("tile", tile).withColumn("with", F.explode(F.sequence(F.lit(0), last)))
    return placed.withColumn("tile_a", F.least("tile", "with")).withColumn("tile_b", F.greatest("tile", "with"))


def links_in_groups(members: DataFrame, compared: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node, component`` for all documents that a link joins to others of a group.

    ``members`` has ``doc_id, candidate_group, n_shingles``; a document may be
    in many groups.  ``compared`` takes ``doc_id`` and the ``KEY`` of the
    comparisons it takes part in, and gives the links ``a, b`` (bigint).
    """
    size = members.groupBy("candidate_group").agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("tokens")).where("docs > 1")
    tiles = F.ceil(F.greatest(F.col("docs") / TILE_DOCS, F.col("tokens") / TILE_TOKENS)).cast("int")
    placed = members.join(size.select("candidate_group", tiles.alias("tiles")), "candidate_group").withColumn("tile", F.expr("cast(pmod(xxhash64(doc_id), tiles) as int)"))
    placed = stored(placed.select("doc_id", "candidate_group", "n_shingles", "tiles", "tile"), "tiles")

    # nearly all groups are one tile; in others every tile also sees the hubs
    large = placed.where("tiles > 1")
    mixed_id = F.xxhash64("doc_id", F.lit(1))
    hubs = large.groupBy("candidate_group", F.pmod(mixed_id, F.lit(HUBS))).agg(F.min_by("doc_id", mixed_id).alias("doc_id")).select("candidate_group", "doc_id", F.lit(True).alias("hub"))
    meets = F.when(F.col("hub"), F.sequence(F.lit(0), F.col("tiles") - 1)).otherwise(F.array("tile"))
    first = placed.join(hubs, ["candidate_group", "doc_id"], "left").withColumn("tile_a", F.explode(meets)).withColumn("tile_b", F.col("tile_a"))
    found = stored(compared(first.select("doc_id", *KEY)), "first-links")
    components = connected_components(found)
    if large.isEmpty():
        return components
    return connected_components(found.union(compared(_open_tiles(large, components).select("doc_id", *KEY))))


def links_on_whole_sets(docs: DataFrame, members: DataFrame, k: int, percent: int) -> DataFrame:
    """:func:`links_in_groups` by the Jaccard similarity of the whole texts' ``k``-word shingles."""
    return links_in_groups(members, lambda tiles: docs.join(tiles, "doc_id").repartition(*KEY).sortWithinPartitions(*KEY).mapInArrow(_verified(k, percent), "a bigint, b bigint"))
