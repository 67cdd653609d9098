"""Self join of documents on the Jaccard similarity of their word shingles.

Two sets link when ``100 * common >= percent * union``.  Links are found
through signatures and then verified on whole sets:

1. **Frequent shingles** are those in more than about one of 4,000 documents.
   Every task reports the shingles that are dense among its own documents,
   so the list covers all documents and stays small (at most the mean set
   size times 4,000 entries), whatever the size of the corpus.
2. **Signatures.**  Shingles are ordered rare ones first.  A set of ``n`` can
   miss at most ``D = n - ceil(n * percent / 100)`` shingles of a partner, so
   partners share one of their first ``D + 1``: each rare one there is a
   signature.  If the rare ones run out, the prefix is extended over all
   frequent shingles, which are dealt into more hash classes than partners
   can differ in shingles.  One class at least then agrees, and the
   combination of shingles in each class is a signature.  So a passage that
   thousands of documents quote brings them together only when whole
   combinations agree.
3. **Candidates.**  Documents with equal signatures are compared by 256-bit
   sketches that go along.  Only a spanning forest of the candidates leaves
   the task, never all pairs.  Where many documents share a signature, those
   of one batch with nearly equal sketches send one of them, with a radius
   that covers the others, so no candidate is lost.
4. **Verification.**  The connected groups of candidates are compared set by
   set, in tiles of bounded size, and again only a spanning forest of the
   links is returned.  In a group of many tiles, each tile is first compared
   with itself and a few members that all tiles see.  Documents which that
   links need no comparison with each other; only the rest is compared with
   the whole group.

Equal sets count once up to the last step, so thousands of exact copies cost
no more than one.  The sketch test rejects a true link with a probability
below 1e-9; everything else is exact up to collisions of 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components, smallest_reachable
from reelrank.llm.set_links import links_on_whole_sets
from reelrank.llm.word_hashes import HashTable, WordHasher, mixed, shingle_sets, text_slices
from reelrank.sources.snapshots import stored

FREQUENT_SHARE = 1 / 4000
UNIT_TOKENS = 1 << 22
BINS = 256
CROWD = 16  # documents of a batch with one signature from which on they are covered
HUBS = 16
BLOCK_DOCS = 512  # documents whose sketches are compared at a time
SURVEY_BYTES, SIGNATURE_BYTES = 2 << 20, 4 << 20


def sketches(flat: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """One bit for each of 256 hash ranges, taken from the set's smallest
    shingle there.  A shingle in only one of two sets changes one bit at most."""
    owner = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    cell = owner * BINS + (flat >> np.uint64(56)).astype(np.int64)
    first = np.ones(len(flat), bool)
    first[1:] = cell[1:] != cell[:-1]
    bits = np.zeros((len(begin) - 1) * BINS, bool)
    bits[cell[first]] = (mixed(flat[first]) & np.uint64(1)).astype(bool)
    return np.packbits(bits.reshape(-1, BINS), axis=1).view(np.uint64)


def sketch_limit(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Most bits in which two linked sets can differ, from the sum of their
    sizes: one for each shingle they don't share, and for large sets the
    expected number plus eight standard deviations."""
    t = percent / 100
    apart = (1 - t) / 2
    return np.minimum((1 - t) / (1 + t) * sizes + 1e-9, BINS * apart + 8 * math.sqrt(BINS * apart * (1 - apart)))


def set_signatures(own: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one sorted set, given which of its shingles are frequent."""
    n = len(own)
    first = n - -(-n * percent // 100) + 1
    rare = own[~frequent]
    if len(rare) >= first:
        return rare[:first]
    common = own[frequent]
    found = [rare]
    t = percent / 100
    level = int(math.log(n) / -math.log(t) + 1e-9)
    for size_class in (level, level + 1):  # a partner's class is this one or a neighbour
        largest = t ** -(size_class + 1)
        apart = int((1 - t) / (1 + t) * 2 * largest) + 1
        classes = apart * 13 // 10 + 1
        key = mixed(common)
        cls = (key % np.uint64(classes)).astype(np.int64)
        order = np.argsort(cls, kind="stable")
        cls = cls[order]
        starts = np.flatnonzero(np.concatenate([[True], cls[1:] != cls[:-1]]))
        sums = np.add.reduceat(key[order], starts)
        found.append(mixed(sums + cls[starts].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(size_class)))
        if len(starts) <= apart:  # too few classes hold shingles to be sure of one that agrees
            found.append(common[: first - len(rare)])
    return np.unique(np.concatenate(found))


def covered(owner: np.ndarray, found: np.ndarray, sizes: np.ndarray, marks: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Let one document speak for those with the same signature and nearly
    equal sketches.

    Gives the rows that stay, the radius and largest size that each stands
    for, and the links (as pairs of owners) between it and the others.  If a
    covered document has a candidate anywhere, the sketches of the two that
    speak for them differ by no more than the limit and both radii."""
    order = np.argsort(found, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], found[order][1:] != found[order][:-1]]))
    lengths = np.diff(np.append(starts, len(order)))
    radius, largest, stays = np.zeros(len(owner), np.int64), sizes[owner], np.ones(len(owner), bool)
    links = [np.zeros((0, 2), np.int64)]
    for s, m in zip(starts[lengths >= CROWD], lengths[lengths >= CROWD]):
        left = order[s : s + m]
        for _ in range(HUBS):
            if len(left) < CROWD:
                break
            hub, n = left[0], sizes[owner[left]]
            apart = np.bitwise_count(marks[owner[left]] ^ marks[owner[hub]]).sum(axis=1)
            near = apart <= sketch_limit(n + n[0], percent) / 4
            radius[hub], largest[hub] = apart[near].max(), n[near].max()
            others = left[near][1:]
            stays[others] = False
            links.append(np.stack([np.full(len(others), owner[hub]), owner[others]], axis=1))
            left = left[~near]
    return np.flatnonzero(stays), radius, largest, np.unique(np.concatenate(links), axis=0)


def _survey(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, unit, docs, held = WordHasher(), [], 0, 0

        def dense() -> tuple[list, list]:
            values, counts = np.unique(np.concatenate(unit), return_counts=True) if unit else (np.zeros(0, np.uint64), np.zeros(0, int))
            keep = counts >= max(2, FREQUENT_SHARE * docs)
            return values[keep].view(np.int64), counts[keep]

        def row(ids, sizes, a, b, tokens, counts):
            return pa.RecordBatch.from_arrays([ids, pa.array(sizes, pa.int64()), pa.array(a), pa.array(b), tokens, counts], ["doc_id", "n_shingles", "set_a", "set_b", "tokens", "counts"])

        def summary():
            values, counts = dense()
            return row(pa.nulls(1, pa.int64()), [0], np.zeros(1, np.int64), np.zeros(1, np.int64), pa.array([values], pa.list_(pa.int64())), pa.array([counts], pa.list_(pa.int64())))

        for part, texts in text_slices(batches, "text", SURVEY_BYTES):
            flat, begin = shingle_sets(hasher, texts, k)
            sums = [np.zeros(len(flat) + 1, np.uint64) for _ in range(2)]
            np.cumsum(mixed(flat), out=sums[0][1:])
            np.cumsum(mixed(flat ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1][1:])
            a, b = ((s[begin[1:]] - s[begin[:-1]]).view(np.int64) for s in sums)
            none = pa.nulls(len(texts), pa.list_(pa.int64()))
            yield row(part.column("doc_id").cast(pa.int64()), np.diff(begin), a, b, none, none)
            unit.append(flat)
            docs, held = docs + len(texts), held + len(flat)
            if held >= UNIT_TOKENS:
                yield summary()
                unit, docs, held = [], 0, 0
        if docs:
            yield summary()

    return run


def _signatures(k: int, percent: int, frequent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, known = WordHasher(), HashTable(frequent.value)
        for part, texts in text_slices(batches, "text", SIGNATURE_BYTES):
            ids = part.column("doc_id").cast(pa.int64()).to_numpy(zero_copy_only=False)
            flat, begin = shingle_sets(hasher, texts, k)
            often = known.places(flat) >= 0
            marks, seen = sketches(flat, begin), {}
            for i in np.argsort(ids, kind="stable"):  # of equal sets the smallest id speaks for all
                if begin[i + 1] > begin[i]:
                    seen.setdefault(flat[begin[i] : begin[i + 1]].tobytes(), i)
            rows = list(seen.values())
            if not rows:
                continue
            found = [set_signatures(flat[begin[i] : begin[i + 1]], often[begin[i] : begin[i + 1]], percent) for i in rows]
            owner, found = np.repeat(rows, [len(x) for x in found]), np.concatenate(found)
            names = ["signature", "doc_id", "other", "n", "radius", "s0", "s1", "s2", "s3"]
            stays, radius, largest, links = covered(owner, found, np.diff(begin), marks, percent)
            own = owner[stays]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[stays].view(np.int64)), pa.array(ids[own]), pa.nulls(len(own), pa.int64()), pa.array(largest[stays]), pa.array(radius[stays]), *(pa.array(marks[own, j].view(np.int64)) for j in range(4))], names
            )
            if len(links):  # these are links already and travel under a key of their own
                a, b = ids[links[:, 0]], ids[links[:, 1]]
                none = pa.array(np.zeros(len(links), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(mixed(b.view(np.uint64)).view(np.int64)), pa.array(a), pa.array(b), *[none] * 6], names)

    return run


def _alike(sizes: np.ndarray, radius: np.ndarray, marks: np.ndarray, percent: int) -> np.ndarray:
    """For documents with one signature, the first document of each one's group of candidates."""
    left, right = [], []
    for i in range(0, len(sizes), BLOCK_DOCS):
        for j in range(0, i + 1, BLOCK_DOCS):
            a, b = slice(i, i + BLOCK_DOCS), slice(j, j + BLOCK_DOCS)
            apart = sum(np.bitwise_count(marks[a, None, w] ^ marks[None, b, w]).astype(np.int16) for w in range(4))
            x, y = np.nonzero(apart <= sketch_limit(sizes[a, None] + sizes[None, b], percent) + radius[a, None] + radius[None, b])
            place = np.concatenate([np.arange(i, i + BLOCK_DOCS), np.arange(j, j + BLOCK_DOCS)])
            label = smallest_reachable(2 * BLOCK_DOCS, x, y + BLOCK_DOCS)
            own = np.flatnonzero(label != np.arange(2 * BLOCK_DOCS))
            left.append(place[own])
            right.append(place[label[own]])
    return smallest_reachable(len(sizes), np.concatenate(left), np.concatenate(right))


def _candidates(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None

        def links(table: pa.Table) -> pa.RecordBatch:
            given = table.filter(pc.is_valid(table.column("other")))
            table = table.filter(pc.is_null(table.column("other"))).drop_columns(["other"])
            signature, ids, n, radius, *marks = (table.column(c).to_numpy() for c in table.column_names)
            marks = np.stack(marks, axis=1).view(np.uint64)
            starts = np.flatnonzero(np.concatenate([[True], signature[1:] != signature[:-1]])[: len(signature)])
            lengths = np.diff(np.append(starts, len(signature)))
            two = starts[lengths == 2]
            apart = np.bitwise_count(marks[two] ^ marks[two + 1]).sum(axis=1)
            two = two[apart <= sketch_limit(n[two] + n[two + 1], percent) + radius[two] + radius[two + 1]]
            a, b = [two], [two + 1]
            for s, m in zip(starts[lengths > 2], lengths[lengths > 2]):
                label = _alike(n[s : s + m], radius[s : s + m], marks[s : s + m], percent)
                own = np.flatnonzero(label != np.arange(m))
                a.append(s + label[own])
                b.append(s + own)
            pairs = np.stack([ids[np.concatenate(a)], ids[np.concatenate(b)]], axis=1)
            pairs = np.unique(np.concatenate([pairs, np.stack([given.column(c).to_numpy() for c in ("doc_id", "other")], axis=1)]), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(pairs[:, i])) for i in (0, 1)], ["a", "b"])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            if rest is not None:
                table = pa.concat_tables([rest, table])
            last = table.column("signature")[-1].as_py()
            cut = int(np.searchsorted(table.column("signature").to_numpy(), last))
            if cut:
                yield links(table.slice(0, cut).combine_chunks())
            rest = table.slice(cut)
        if rest is not None and rest.num_rows:
            yield links(rest.combine_chunks())

    return run


def ngram_jaccard_groups(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` (unique integer) and ``text``; other columns
    are ignored.  ``n_shingles`` is the number of distinct ``k``-word
    shingles, and ``component_id`` the smallest ``doc_id`` that links reach.
    Words are separated by ASCII white space, with A-Z taken as a-z.  A null,
    empty or blank text has no shingles and is its own group; a text of fewer
    than ``k`` words has one shingle.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    survey = stored(docs.mapInArrow(_survey(k), "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, tokens array<bigint>, counts array<bigint>"), "shingles")
    sets = survey.where("doc_id IS NOT NULL").select("doc_id", "n_shingles", "set_a", "set_b")
    dense = survey.where("doc_id IS NULL").select(F.explode(F.arrays_zip("tokens", "counts")).alias("t")).groupBy("t.tokens").agg(F.sum("t.counts").alias("n"))
    frequent = dense.where(F.col("n") >= max(8.0, FREQUENT_SHARE * sets.count())).select("tokens").toArrow().column(0).to_numpy()
    frequent = spark.sparkContext.broadcast(np.sort(frequent.view(np.uint64)))

    same = ["n_shingles", "set_a", "set_b"]
    leaders = stored(sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("leader")), "distinct-sets")
    rows = docs.mapInArrow(_signatures(k, percent, frequent), "signature bigint, doc_id bigint, other bigint, n bigint, radius bigint, s0 bigint, s1 bigint, s2 bigint, s3 bigint")
    pairs = rows.repartition("signature").sortWithinPartitions("signature").mapInArrow(_candidates(percent), "a bigint, b bigint")
    groups = connected_components(pairs).toDF("leader", "candidate_group").join(leaders.select("leader", "n_shingles"), "leader")

    components = links_on_whole_sets(docs, groups.withColumnRenamed("leader", "doc_id"), k, percent).toDF("leader", "component_id")
    frequent.unpersist()

    member = sets.join(leaders.join(components, "leader", "left"), same, "left")
    return member.select("doc_id", "n_shingles", F.coalesce("component_id", "leader", "doc_id").alias("component_id"))
