"""Benchmark passages in documents, found by latent semantic retrieval.

1. **Latent space.**  The benchmark is cut into passages of up to 48 words.
   Their TF-IDF vectors, weighted by the document frequencies of the whole
   corpus, get a truncated randomised singular value decomposition: Spark tasks
   multiply their passages with a random basis, and the sums are made orthogonal
   again.
2. **Search.**  Windows slide over every text in steps of 16 words, each wide
   enough that a passage stands whole in one of them.  Those near a passage
   by the cosine in the latent space are candidates.
3. **Checks.**  The longest common subsequence of the words tells how much of
   the passage stands in the window.  Nearly all of it is a copy; a good part
   of it is a paraphrase, which counts if the answer stands close by.

Items too short for a latent vector that says much are looked up by their rarest
word and compared word for word.  So is every other passage after the search, so
that no exact copy depends on a cosine.

A benchmark is worked through in blocks of bounded size, so only one block's
words and vectors are ever broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from reelrank.llm.word_hashes import PUNCTUATION, HashTable, WordHasher, text_slices

PASSAGE, STRIDE = 48, 16  # words
LEAST_WORDS = 8  # shorter items count only word for word and with their answer
ANSWER_WORDS = 5
RANK, SPARE, ROUNDS = 128, 16, 2
LEAST_COSINE = 0.35
COPY, PARAPHRASE = 0.9, 0.6
BLOCK_BYTES = 1 << 20
SLICE_BYTES = 2 << 20
WINDOWS = 2048  # compared with the passages at a time
PAIRS = 1 << 16  # windows and passages compared word by word at a time
SLOTS = 2048  # a passage's words are first looked up in this many flags, which some share
#: Punctuation of East Asian scripts, or (as a group) one character of a
#: script that does not put spaces between words.
UNSPACED = re.compile(
    "[\u3000-\u3004\u3008-\u3020\u3030\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]"
    "|([\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u312f\u31a0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff])"
)


def words_of(hasher: WordHasher, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """As ``hasher.by_text``, but every character of a script without spaces
    is a word of its own."""
    return hasher.by_text([t if t.isascii() else UNSPACED.sub(r" \1 ", t.decode("utf-8", "surrogateescape")).encode("utf-8", "surrogateescape") for t in texts])


class Block:
    """One block of the benchmark: passages as word hashes, with answers."""

    def __init__(self, rows: pa.Table):
        hasher = WordHasher(PUNCTUATION)
        rows = rows.combine_chunks()
        self.item_ids = pa.concat_arrays(rows.column("item_id").chunks)
        words, bounds = words_of(hasher, [(t or "").encode() for t in rows.column("text").to_pylist()])
        given = "answer" in rows.column_names
        answers, ends = words_of(hasher, [(t or "").encode() for t in rows.column("answer").to_pylist()]) if given else (words, bounds)
        self.passages: list[np.ndarray] = []
        self.items: list[int] = []
        self.answers: list[np.ndarray] = []
        for i in range(rows.num_rows):
            own = words[bounds[i] : bounds[i + 1]]
            self.answers.append(answers[ends[i] : ends[i + 1]] if given else own[-ANSWER_WORDS:])
            if len(own):
                parts = np.array_split(own, -(-len(own) // PASSAGE))
                self.passages += parts
                self.items += [i] * len(parts)
        self.terms = np.unique(np.concatenate(self.passages)) if self.passages else np.zeros(0, np.uint64)


def document_frequencies(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many documents hold each of the ``terms``, and last how many there are."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, table = WordHasher(PUNCTUATION), HashTable(shared.value)
        total = np.zeros(len(shared.value) + 1, np.int64)
        for _, texts in text_slices(batches, "text", SLICE_BYTES):
            words, bounds = words_of(hasher, texts)
            place = table.places(words)
            step = max(1, (1 << 24) // len(total))
            for at in range(0, len(texts), step):
                to = min(at + step, len(texts))
                own = place[bounds[at] : bounds[to]]
                doc = np.repeat(np.arange(to - at), np.diff(bounds[at : to + 1]))
                seen = np.zeros((to - at, len(total)), bool)
                seen[doc[own >= 0], own[own >= 0]] = True
                total += seen.sum(axis=0)
            total[-1] += len(texts)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    found = docs.select("text").mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(terms) + 1, np.int64)
    out[found.column("term").to_numpy()] = found.column("n").to_numpy()
    return out


def latent_basis(passages: DataFrame, weights: np.ndarray, rank: int, rounds: int = ROUNDS) -> np.ndarray:
    """The first ``rank`` right singular vectors (as columns) of the TF-IDF
    matrix of ``passages`` (``terms``: arrays of term numbers), by randomised
    subspace iteration.  Each round is one pass of Spark over the passages."""
    context = passages.sparkSession.sparkContext
    width = min(rank + SPARE, len(weights))

    def times_gram(basis: np.ndarray) -> np.ndarray:
        shared = context.broadcast((basis * weights[:, None]).astype(np.float32))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weighted, total = shared.value, np.zeros(shared.value.shape, np.float32)
            for batch in batches:
                for terms in batch.column("terms"):
                    terms = terms.values.to_numpy()
                    vector = weighted[terms].sum(axis=0)
                    np.add.at(total, terms, vector / np.float32(len(terms)))
            held = np.flatnonzero(total.any(axis=1))
            for at in range(0, len(held), 4096):
                part = held[at : at + 4096]
                yield pa.RecordBatch.from_arrays([pa.array(part), pa.array([row.tobytes() for row in total[part]], pa.binary())], ["term", "row"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for term, row in zip(batch.column("term").to_pylist(), batch.column("row").to_pylist()):
                    row = np.frombuffer(row, np.float32)
                    sums[term] = sums[term] + row if term in sums else row
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([row.tobytes() for row in sums.values()], pa.binary())], ["term", "row"])

        parts = passages.mapInArrow(run, "term bigint, row binary").repartition("term").mapInArrow(add, "term bigint, row binary").toArrow()
        out = np.zeros(basis.shape)
        out[parts.column("term").to_numpy()] = np.frombuffer(b"".join(parts.column("row").to_pylist()), np.float32).reshape(-1, basis.shape[1])
        return out * weights[:, None]

    basis = np.random.default_rng(0).standard_normal((len(weights), width))
    for _ in range(rounds):
        basis = np.linalg.qr(times_gram(basis))[0]
    values, turn = np.linalg.eigh(basis.T @ times_gram(basis))
    kept = np.argsort(-values)[:rank]
    return basis @ turn[:, kept[values[kept] > 1e-6 * values.max()]]


def common_subsequence(masks: dict[int, int], length: int, window: list[int]) -> int:
    """Length of the longest common subsequence of a window and a passage,
    given as the bit masks of its terms' places."""
    full = state = (1 << length) - 1
    for term in window:
        met = state & masks.get(term, 0)
        if met:
            state = ((state + met) | (state - met)) & full
    return length - state.bit_count()


def stands_in(words: np.ndarray, phrase: np.ndarray) -> bool:
    """Whether the words of ``phrase`` stand in a row in ``words``."""
    n = len(words) - len(phrase) + 1
    if n < 1 or not len(phrase):
        return False
    return bool(np.logical_and.reduce([words[i : i + n] == w for i, w in enumerate(phrase)]).any())


class Search:
    """What a task needs to search texts for one block of the benchmark."""

    def __init__(self, block: Block, weights: np.ndarray, basis: np.ndarray):
        self.block = block
        self.table = HashTable(block.terms)
        self.vectors = np.zeros((len(weights) + 1, basis.shape[1]), np.float32)  # unknown words have place -1 and add nothing
        self.vectors[:-1] = basis * weights[:, None]
        terms = [self.table.places(p) for p in block.passages]
        latent = np.stack([self.vectors[t].sum(axis=0) for t in terms])
        self.latent = latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
        self.lengths = np.array([len(t) for t in terms])
        self.steps = np.where(self.lengths < LEAST_WORDS, 0, -(-(self.lengths + STRIDE - 1) // STRIDE))  # none for short items
        self.begin, self.flat = np.cumsum(self.lengths) - self.lengths, np.concatenate(terms)
        self.rarest = np.array([int(weights[t].argmax()) for t in terms])
        key = self.flat[self.begin + self.rarest]
        self.by_key = np.argsort(key, kind="stable")
        self.key_ends = np.searchsorted(key[self.by_key], np.arange(len(block.terms) + 1))
        self.holds = np.zeros((len(terms), SLOTS + 1), bool)  # the last column is for unknown words
        self.holds[np.repeat(np.arange(len(terms)), self.lengths), self.flat % SLOTS] = True
        self.masks = []
        for t in terms:
            places: dict[int, int] = {}
            for i, term in enumerate(t.tolist()):
                places[term] = places.get(term, 0) | 1 << i
            self.masks.append(places)

    def copies(self, place: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``text, passage, first word`` of the passages that stand in a text
        word for word."""
        known = np.flatnonzero(place >= 0)
        counts = np.diff(self.key_ends)[place[known]]
        known, counts = known[counts > 0], counts[counts > 0]
        ends = np.cumsum(counts)
        at = 0
        while at < len(known):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + (1 << 20), "right")))
            n = counts[at:to]
            nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            passage = self.by_key[np.repeat(self.key_ends[place[known[at:to]]], n) + nth]
            first = np.repeat(known[at:to], n) - self.rarest[passage]
            text = np.searchsorted(bounds, np.repeat(known[at:to], n), "right") - 1
            same = (first >= bounds[text]) & (first + self.lengths[passage] <= bounds[text + 1])
            text, passage, first = text[same], passage[same], first[same]
            for i in range(int(self.lengths.max())):
                if not len(text):
                    break
                step = np.minimum(i, self.lengths[passage] - 1)
                same = place[first + step] == self.flat[self.begin[passage] + step]
                text, passage, first = text[same], passage[same], first[same]
            yield from zip(text.tolist(), passage.tolist(), first.tolist())
            at = to

    def candidates(self, place: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """``step, passage, cosine`` of the windows near a passage that may hold
        enough of its words.

        A window begins at each step of ``STRIDE`` words; ``starts`` has their
        first words and ``ends`` the ends of their texts.  Each step's words are
        summed up once, and a passage is compared with windows of just enough
        steps to hold it."""
        most = int(self.steps.max())
        for at in range(0, len(starts), WINDOWS):
            first, end = starts[at : at + WINDOWS + most - 1], ends[at : at + WINDOWS + most - 1]
            n = min(WINDOWS, len(starts) - at)
            inside = first[:, None] + np.arange(STRIDE)
            terms = np.where(inside < end[:, None], place[np.minimum(inside, len(place) - 1)], -1)
            sums = np.zeros((len(first), self.vectors.shape[1]), np.float32)
            for column in terms.T:
                sums += self.vectors[column]
            latent = np.zeros((n, sums.shape[1]), np.float32)
            slots = np.where(terms < 0, SLOTS, terms % SLOTS)
            windows = np.full((n, most, STRIDE), SLOTS, np.int32)
            for steps in range(1, most + 1):
                more = np.flatnonzero(first[:n] + STRIDE * (steps - 1) < end[:n])  # the others' texts have ended
                latent[more] += sums[more + steps - 1]
                windows[more, steps - 1] = slots[more + steps - 1]
                passages = np.flatnonzero(self.steps == steps)
                if not len(passages):
                    continue
                cosine = latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9) @ self.latent[passages].T
                near, which = np.divmod(np.flatnonzero(cosine >= LEAST_COSINE), len(passages))
                for i in range(0, len(near), PAIRS):
                    w, p = near[i : i + PAIRS], passages[which[i : i + PAIRS]]
                    held = self.holds[p[:, None], windows[w, :steps].reshape(len(w), -1)].sum(axis=1)
                    enough = np.flatnonzero(held >= PARAPHRASE * self.lengths[p])
                    yield from zip((at + w[enough]).tolist(), p[enough].tolist(), cosine[w[enough], which[i + enough]].tolist())

    def retrieved(self, words: np.ndarray, bounds: np.ndarray, place: np.ndarray) -> dict[tuple[int, int], tuple[float, float | None, int]]:
        """What the latent search finds: for each (text, item), the best
        coverage, its cosine and first word."""
        found: dict[tuple[int, int], tuple[float, float | None, int]] = {}
        if not self.steps.any():
            return found
        counts = -(-np.diff(bounds) // STRIDE)
        text = np.repeat(np.arange(len(counts)), counts)
        starts = bounds[text] + STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
        for w, p, cosine in self.candidates(place, starts, bounds[text + 1]):
            t, item, length = int(text[w]), self.block.items[p], int(self.lengths[p])
            a, end = int(starts[w]), int(bounds[t + 1])
            b, best = min(a + STRIDE * int(self.steps[p]), end), found.get((t, item), (0.0,))[0]
            if best >= 1:
                continue
            covered = common_subsequence(self.masks[p], length, place[a:b].tolist()) / length
            if covered < PARAPHRASE or best >= covered:
                continue
            near = words[max(int(bounds[t]), a - PASSAGE) : min(end, b + PASSAGE)]
            if covered >= COPY or stands_in(near, self.block.answers[item]):
                found[t, item] = (covered, cosine, a - int(bounds[t]))
        return found

    def leaks(self, words: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], tuple[float, float | None, int]]:
        """As ``retrieved``, with the exact copies and short items that it
        missed; those have no cosine."""
        place = self.table.places(words)
        found = self.retrieved(words, bounds, place)
        for t, p, a in self.copies(place, bounds):
            item, b = self.block.items[p], a + int(self.lengths[p])
            if found.get((t, item), (0.0,))[0] >= 1:
                continue
            near, answer = words[max(int(bounds[t]), a - PASSAGE) : min(int(bounds[t + 1]), b + PASSAGE)], self.block.answers[item]
            if b - a >= LEAST_WORDS or not len(answer) or stands_in(near, answer):
                found[t, item] = (1.0, None, a - int(bounds[t]))
        return found


def _block_leaks(docs: DataFrame, rows: DataFrame) -> DataFrame | None:
    """Leaks of one block of the benchmark; None if it has no passages."""
    spark = docs.sparkSession
    kind = rows.schema["item_id"].dataType
    block = Block(rows.toArrow())
    if not block.passages:
        return None
    counts = document_frequencies(docs, block.terms)
    weights = np.log((counts[-1] + 1) / (counts[:-1] + 1)) + 0.01
    passages = spark.createDataFrame(pa.table({"terms": pa.array([np.searchsorted(block.terms, p) for p in block.passages], pa.list_(pa.int64()))}))
    shared = spark.sparkContext.broadcast((block, weights, latent_basis(passages, weights, RANK).astype(np.float32)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, search = WordHasher(PUNCTUATION), Search(*shared.value)
        for part, texts in text_slices(batches, "text", SLICE_BYTES):
            found = search.leaks(*words_of(hasher, texts))
            if found:
                texts_at, items = (pa.array(x, pa.int64()) for x in zip(*found))
                covered, cosine, at = zip(*found.values())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(texts_at), search.block.item_ids.take(items), pa.array(covered, pa.float64()), pa.array(cosine, pa.float64()), pa.array(at, pa.int64())],
                    ["doc_id", "item_id", "coverage", "cosine", "first_word"],
                )

    fields = [StructField("doc_id", LongType()), StructField("item_id", kind), StructField("coverage", DoubleType()), StructField("cosine", DoubleType()), StructField("first_word", LongType())]
    return docs.mapInArrow(run, StructType(fields))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, coverage, cosine, first_word`` for each benchmark
    item that a document holds.

    ``docs`` needs ``doc_id`` (unique integer) and ``text``, ``benchmark``
    ``item_id`` and ``text`` and, if it has one, the ``answer``; without it
    the last five words of an item are its answer.  ``coverage`` is the part
    of the passage that stands in the text in order, ``first_word`` where the
    best window begins.  ``cosine`` is that of the window in the latent space,
    null for finds of the word lookup alone.  Case does not matter.  In scripts
    without spaces every character is a word.  An item of fewer than eight words is found only word
    for word, and with its answer close by if it has one.  A null or empty text
    holds nothing.  Repeated items are each found; empty tables give an empty
    result.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.lower("text").alias("text"))
    benchmark = benchmark.select("item_id", *(F.lower(c).alias(c) for c in ("text", "answer") if c in benchmark.columns))
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // BLOCK_BYTES
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [leaks for i in range(blocks) if (leaks := _block_leaks(docs, benchmark.where(number == i))) is not None]
    if found:
        return reduce(DataFrame.unionAll, found)
    return docs.join(benchmark.drop("text"), F.lit(False)).select("doc_id", "item_id", F.lit(0.0).alias("coverage"), F.lit(0.0).alias("cosine"), F.lit(0).cast("bigint").alias("first_word"))
