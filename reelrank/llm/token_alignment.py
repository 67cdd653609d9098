"""Alignment of the tokens that two tokenizers make of the same texts.

Both token lists of a text cover the same bytes.  A dictionary from each
token's end to its place is made for either list; the ends that both hold cut
the text into groups, which neither tokenizer's tokens cross.  Inside a group,
tokens whose bytes overlap are linked.

How strongly an id of one vocabulary belongs to an id of the other is told by
the number of documents that link them anywhere.  These counts are broadcast
up to a bound; what is below it is joined, so the result is whole at any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.byte_bpe import encode, encoding
from reelrank.llm.word_hashes import text_slices
from reelrank.sources.snapshots import stored

#: Linked pairs whose counts are broadcast, at most (12 bytes each).
KNOWN_PAIRS = 1 << 22
SLICE_BYTES = 1 << 20
#: An id pair is one number: the first id times this, plus the second.
PAIR = 1 << 32
UNIT_PAIRS = 1 << 22


def piece_tokens(processor) -> list[bytes]:
    """The bytes of each id in a SentencePiece vocabulary."""
    ids = range(processor.get_piece_size())
    return [bytes([int(p[3:5], 16)]) if processor.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, processor.id_to_piece(i)) for i in ids)]


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of either list end up to each byte where both have an end."""
    place_a, place_b = (dict(zip(ends.tolist(), range(1, len(ends) + 1))) for ends in (ends_a, ends_b))
    common = sorted(place_a.keys() & place_b.keys())
    return tuple(np.fromiter(map(place.__getitem__, common), np.int64, len(common)) for place in (place_a, place_b))


class TokenTable:
    """The bytes of a vocabulary's ids."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = pa.array(tokens, pa.large_binary())
        self.lengths = np.array([len(t) for t in tokens], np.int64)

    def ends(self, ids: np.ndarray, text: bytes) -> np.ndarray | None:
        """Where each token ends in ``text``, or None if they don't spell it."""
        ends = np.cumsum(self.lengths[ids])
        if not len(ids) or ends[-1] != len(text) or self.tokens.take(pa.array(ids)).buffers()[2][: len(text)].to_pybytes() != text:
            return None
        return ends


def numbers_with(separators: str, count: int) -> pa.Array:
    """The numbers below ``count``, each followed by each of the separators."""
    return pa.array([f"{i}{s}" for i in range(count) for s in separators], pa.large_string())


def groups_text(names: pa.Array, ids_a: np.ndarray, ids_b: np.ndarray, to_a: np.ndarray, to_b: np.ndarray) -> str:
    """The groups that end after ``to_a`` and ``to_b`` tokens, as ``a1,a2|b1;a3|b2``."""
    size_a, size_b = np.diff(to_a, prepend=0), np.diff(to_b, prepend=0)
    named_a, named_b = ids_a * 3, ids_b * 3
    named_a[to_a - 1] += 1
    named_b[to_b - 1] += 2
    order = np.empty(len(ids_a) + len(ids_b), np.int64)
    order[np.arange(len(ids_a)) + np.repeat(to_b - size_b, size_a)] = named_a
    order[np.arange(len(ids_b)) + np.repeat(to_a, size_b)] = named_b
    found = names.take(pa.array(order))
    return found.buffers()[2].to_pybytes()[: np.frombuffer(found.buffers()[1], np.int64)[len(order)] - 1].decode()


def links(ids_a: np.ndarray, ids_b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """All linked tokens as numbers (see ``PAIR``): in every group, the bytes
    between two neighbouring ends lie in one token of either list."""
    ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
    ends = ends[np.diff(ends, prepend=0) > 0]
    return ids_a[np.searchsorted(ends_a, ends)] * PAIR + ids_b[np.searchsorted(ends_b, ends)]


def _aligned(files):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        first, second = encoding(files.value[0]), SentencePieceProcessor(model_proto=files.value[1])
        table_a, table_b = TokenTable([first.decode_single_token_bytes(i) for i in range(first.n_vocab)]), TokenTable(piece_tokens(second))
        names = numbers_with(",|;", max(len(table_a.lengths), len(table_b.lengths)))
        none = np.zeros(0, np.int64)
        for part, texts in text_slices(batches, "text", SLICE_BYTES):
            rows = []
            for text in texts:
                row = (0, 0, 0, 0, "", none, none)
                if text:
                    both, spelled = text.decode(), b" " + text
                    ids_a, ids_b = np.frombuffer(encode(first, " " + both), "<u4").astype(np.int64), np.array(second.encode(both, num_threads=1), np.int64)
                    ends_a, ends_b = table_a.ends(ids_a, spelled), table_b.ends(ids_b, spelled)
                    if ends_a is not None and ends_b is not None:
                        to_a, to_b = common_ends(ends_a, ends_b)
                        linked = links(ids_a, ids_b, ends_a, ends_b)
                        row = (len(ids_a), len(ids_b), len(to_a), len(linked), groups_text(names, ids_a, ids_b, to_a, to_b), *np.unique(linked, return_counts=True))
                rows.append(row)
            *counts, groups, pairs, times = zip(*rows)
            starts = np.concatenate([[0], np.cumsum([len(p) for p in pairs])]).astype(np.int32)
            lists = (pa.ListArray.from_arrays(starts, pa.array(np.concatenate(c).astype(t))) for c, t in ((pairs, np.int64), (times, np.int32)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts), pa.array(groups, pa.string()), *lists],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"],
            )

    return run


def align_tokens(docs: DataFrame, ranks: bytes, pieces: bytes) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups, pairs, times`` for every row of ``docs``.

    ``ranks`` is the content of a byte-level BPE vocabulary's rank file (A),
    ``pieces`` that of a SentencePiece model (B).  A encodes a
    space and the text, as B puts a space in front by itself.  Strings that
    look like special tokens are ordinary text.  ``groups`` lists the ids of
    each group, ``pairs`` the distinct linked ids and ``times`` how often each
    pair is linked.  Texts that are null or empty, or that a tokenizer changes,
    have no tokens.  An empty table gives an empty result; columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    files = docs.sparkSession.sparkContext.broadcast((ranks, pieces))
    schema = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs array<bigint>, times array<int>"
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(_aligned(files), schema)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents hold each pair, summed up before the shuffle."""
    held, size = [], 0

    def counts() -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    for batch in batches:
        held.append(batch.column("pairs").flatten().to_numpy())
        size += len(held[-1])
        if size >= UNIT_PAIRS:
            yield counts()
            held, size = [], 0
    if held:
        yield counts()


def _scored(known):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, highest, rest_count = known.value
        for batch in batches:
            lists = batch.column("pairs")
            own, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy().astype(np.int64)
            owner = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
            place = np.minimum(np.searchsorted(pairs, own), max(len(pairs) - 1, 0))
            found = pairs[place] == own if len(pairs) else np.zeros(len(own), bool)
            n = np.full(len(own), rest_count, np.int64)
            n[found] = counts[place[found]]
            best = n == highest[own // PAIR]
            sums = [np.bincount(owner[at], weights[at], len(batch)).astype(np.int64) for at, weights in ((best, times), (slice(None), times * n))]
            left = np.flatnonzero(~found) if rest_count == 0 else np.zeros(0, np.int64)
            starts = np.searchsorted(owner[left], np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(s) for s in sums), *(pa.ListArray.from_arrays(starts, pa.array(c[left])) for c in (own, times))],
                ["doc_id", "n_best", "count_sum", "pairs", "times"],
            )

    return run


def link_strengths(aligned: DataFrame, known_pairs: int = KNOWN_PAIRS) -> DataFrame:
    """``doc_id, n_best, count_sum`` for every row of ``aligned`` (see :func:`align_tokens`).

    The count of an id pair is the number of documents that link it.
    ``count_sum`` adds up the counts of a document's links, and ``n_best`` is
    the number of links whose count no other link of their first id exceeds.
    """
    spark = aligned.sparkSession
    counts = stored(aligned.select("pairs").mapInArrow(_document_counts, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    # one row for each power of two
    sizes = counts.where("n > 1").groupBy(F.floor(F.log2("n")).alias("power")).count().orderBy(F.desc("power")).collect()
    least, total = 2, 0
    for power, count in sizes:
        total += count
        if total > known_pairs:
            least = 2 ** (power + 1)
            break
    frequent = counts.where(F.col("n") >= least).toArrow()
    order = np.argsort(frequent.column("pair").to_numpy())
    top = counts.groupBy(F.expr(f"pair div {PAIR}").alias("id")).agg(F.max("n").alias("top"))
    of_id = top.toArrow()  # at most one row for each id of the vocabulary
    highest = np.zeros(max(of_id.column("id").to_pylist(), default=0) + 1, np.int64)
    highest[of_id.column("id").to_numpy()] = of_id.column("top").to_numpy()
    # pairs of a single document need no entry
    known = spark.sparkContext.broadcast((frequent.column("pair").to_numpy()[order], frequent.column("n").to_numpy()[order].astype(np.int32), highest, int(least == 2)))
    scored = aligned.select("doc_id", "pairs", "times").mapInArrow(_scored(known), "doc_id bigint, n_best bigint, count_sum bigint, pairs array<bigint>, times array<bigint>")
    if least == 2:
        return scored.select("doc_id", "n_best", "count_sum")
    scored = stored(scored, "link-scores")
    rare = counts.where(F.col("n") < least).withColumn("id", F.expr(f"pair div {PAIR}")).join(top, "id").select("pair", "n", (F.col("n") == F.col("top")).alias("best"))
    links = scored.select("doc_id", F.inline(F.arrays_zip("pairs", "times"))).toDF("doc_id", "pair", "times").join(rare, "pair")
    more = links.groupBy("doc_id").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("best"), F.sum(F.col("times") * F.col("n")).alias("sum"))
    return scored.join(more, "doc_id", "left").select("doc_id", *[(F.col(c) + F.coalesce(m, F.lit(0))).alias(c) for c, m in (("n_best", "best"), ("count_sum", "sum"))])
