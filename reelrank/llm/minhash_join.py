"""Near duplicates through an inverted index of MinHash signatures.

1. Every distinct shingle set gets 256 min-hashes.  For two sets of Jaccard
   similarity ``J`` each of them agrees with probability ``J``.
2. **Postings.**  A coordinate of the signature joins three min-hashes, and a
   document is posted under each coordinate and its value.  A prefix of the
   coordinates is enough: at a similarity of 0.85 none of 16 agrees in one of
   four million pairs.  Documents that merely quote the same passage rarely
   agree in three min-hashes at once, so their postings stay short.
3. **Collisions.**  Documents of a posting are compared by one bit of each
   min-hash.  Pairs stay candidates when at least as many bits match as all but
   one in ten million linked pairs reach.  Pairs whose documents are joined
   already are skipped, so a posting of very many near copies needs no
   comparison of all pairs (see :mod:`reelrank.llm.set_links`).
4. Candidates are confirmed on their whole shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.components import smallest_reachable
from reelrank.llm.set_links import KEY, links_in_groups, links_on_whole_sets
from reelrank.llm.word_hashes import WordHasher, mixed, shingle_sets, text_slices
from reelrank.sources.snapshots import stored

MIN_HASHES = 256
JOINED = 3
COORDINATES = 16
MISSED = 1e-7
#: Odd factors; a shingle's hash times each of them gives it a place in another random order.
FACTORS = mixed(np.arange(1, MIN_HASHES + 1, dtype=np.uint64)) | np.uint64(1)
BITS = ["bits_0", "bits_1", "bits_2", "bits_3"]
SLICE_BYTES = 1 << 20


def min_hashes(flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The min-hashes (columns) of sets laid end to end; none may be empty."""
    out = np.empty((len(starts), MIN_HASHES), np.uint64)
    for i, factor in enumerate(FACTORS):
        out[:, i] = np.minimum.reduceat(flat * factor, starts)
    return out


def least_matches(similarity: float) -> int:
    """Matching bits that sets of this similarity reach, but for ``MISSED`` of the pairs."""
    same, below = (1 + similarity) / 2, 0.0
    for matches in range(MIN_HASHES):
        below += math.comb(MIN_HASHES, matches) * same**matches * (1 - same) ** (MIN_HASHES - matches)
        if below > MISSED:
            return matches
    return MIN_HASHES


def _signatures(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for part, texts in text_slices(batches, "text", SLICE_BYTES):
            flat, begin = shingle_sets(hasher, texts, k)
            full = np.diff(begin) > 0
            values, bits, sums = np.zeros((len(texts), COORDINATES), np.uint64), np.zeros((len(texts), 4), np.uint64), np.zeros((2, len(texts)), np.uint64)
            if full.any():
                starts = begin[:-1][full]
                mins = mixed(min_hashes(flat, starts))
                bits[full] = np.packbits((mins & np.uint64(1)).astype(bool), axis=1).view(np.uint64)
                joined = mins[:, : COORDINATES * JOINED].reshape(-1, COORDINATES, JOINED)
                for j in range(JOINED):
                    values[full] = mixed(values[full] * np.uint64(3) + joined[:, :, j])
                values += np.arange(COORDINATES, dtype=np.uint64)
                sums[:, full] = [np.add.reduceat(mixed(flat ^ seed), starts) for seed in FACTORS[:2]]
            postings = pa.ListArray.from_arrays(np.arange(0, len(texts) * COORDINATES + 1, COORDINATES, dtype=np.int32), values.view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(begin)), *(pa.array(s.view(np.int64)) for s in sums), postings, *(pa.array(b.view(np.int64).copy()) for b in bits.T)],
                ["doc_id", "n_shingles", "set_a", "set_b", "postings", *BITS],
            )

    return run


def _collisions(least: int):
    """Links between documents of a comparison in which enough bits match."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None

        def links(table: pa.Table) -> pa.RecordBatch:
            key = np.stack([table.column(c).to_numpy().astype(np.int64) for c in KEY])
            ids, bits = table.column("doc_id").to_numpy(), np.stack([table.column(c).to_numpy() for c in BITS], axis=1).view(np.uint64)
            edges = np.flatnonzero(np.concatenate([[True], (key[:, 1:] != key[:, :-1]).any(axis=0), [True]]))
            two = edges[:-1][np.diff(edges) == 2]
            two = two[np.bitwise_count(bits[two] ^ bits[two + 1]).sum(axis=1) <= MIN_HASHES - least]
            left, right = [two], [two + 1]
            for a, b in zip(edges[:-1], edges[1:]):
                if b - a > 2:
                    x, y = [], []
                    for i in range(a, b, 512):
                        block = bits[i : min(i + 512, b)]
                        apart = sum(np.bitwise_count(block[:, None, w] ^ bits[None, a:b, w]).astype(np.int16) for w in range(4))
                        own = np.nonzero(apart <= MIN_HASHES - least)
                        x.append(own[0] + i - a)
                        y.append(own[1])
                    label = smallest_reachable(b - a, np.concatenate(x), np.concatenate(y))
                    joined = np.flatnonzero(label != np.arange(b - a))
                    left.append(a + label[joined])
                    right.append(a + joined)
            pairs = np.unique(np.stack([ids[np.concatenate(left)], ids[np.concatenate(right)]], axis=1), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, i].copy()) for i in (0, 1)], ["a", "b"])

        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
            last = [table.column(c)[-1].as_py() for c in KEY]
            same = np.logical_and.reduce([table.column(c).to_numpy() == v for c, v in zip(KEY, last)])
            cut = int(np.argmax(same))
            if cut:
                yield links(table.slice(0, cut))
            rest = table.slice(cut)
        if rest is not None and rest.num_rows:
            yield links(rest)

    return run


def minhash_groups(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` (unique integer) and ``text``; other columns are
    ignored.  Sets of ``k``-word shingles link when ``100 * common >= percent *
    union``; ``component_id`` is the smallest ``doc_id`` that links reach, and
    its row is ``kept``.  Words are separated by ASCII white space, with A-Z
    taken as a-z.  A null, empty or blank text has no shingles and stays by
    itself; a text of fewer than ``k`` words has one shingle.  Texts with equal
    sets count once.  An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    numbers = ", ".join(f"{c} bigint" for c in ["doc_id", "n_shingles", "set_a", "set_b"])
    signatures = stored(docs.mapInArrow(_signatures(k), f"{numbers}, postings array<bigint>, {', '.join(f'{b} bigint' for b in BITS)}"), "signatures")
    same = ["n_shingles", "set_a", "set_b"]
    leaders = stored(signatures.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("leader")), "distinct-sets")

    posted = stored(signatures.join(leaders.select(F.col("leader").alias("doc_id")), "doc_id", "left_semi").select("doc_id", F.explode("postings").alias("candidate_group")), "postings")
    shared = posted.groupBy("candidate_group").count().where("count > 1")
    members = posted.join(shared, "candidate_group", "left_semi").withColumn("n_shingles", F.lit(1))

    def collide(tiles: DataFrame) -> DataFrame:
        rows = signatures.select("doc_id", *BITS).join(tiles, "doc_id").repartition(*KEY).sortWithinPartitions(*KEY)
        return rows.mapInArrow(_collisions(least_matches(percent / 100)), "a bigint, b bigint")

    candidates = links_in_groups(members, collide).toDF("doc_id", "candidate_group").join(leaders.select(F.col("leader").alias("doc_id"), "n_shingles"), "doc_id")
    components = links_on_whole_sets(docs, candidates, k, percent).toDF("leader", "component_id")
    found = signatures.select("doc_id", *same).join(leaders.join(components, "leader", "left"), same, "left")
    component = F.coalesce("component_id", "leader", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
