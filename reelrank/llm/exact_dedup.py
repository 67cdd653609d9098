"""Exact duplicates of texts, found by inserting whole texts into radix tries.

Texts are equal when they are identical after each run of ASCII white space
is replaced by one space.  Every task first inserts its own texts into a
compressed radix trie (Patricia trie), so that thousands of copies leave it
as one row.  The rows then go to an owner partition by length and content
hash, whose trie compares the full byte strings and keeps the smallest
document id and the number of documents at each terminal node.  A trie that
outgrows its memory spills its largest subtree: the terminals leave as rows,
and equal ones are put together by the aggregation that follows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRIE_BYTES = 64 << 20


class RadixTrie:
    """Byte strings in a compressed trie.  A node is
    ``[edge label, children by first byte, terminal]``, a terminal
    ``[digest, smallest id, count]``."""

    def __init__(self):
        self.root = [b"", {}, None]
        self.held = 0
        self.by_branch: dict[int, int] = {}

    def insert(self, text: bytes, digest: str, smallest: int, count: int) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                child = node[1][text[at]] = [text[at:], {}, None]
                self._grow(text[0], len(text) - at + 200)
                node = child
                break
            label = child[0]
            if not text.startswith(label, at):
                shared = common_prefix(label, text, at)
                upper = [label[:shared], {label[shared]: child}, None]
                child[0] = label[shared:]
                node[1][text[at]] = child = upper
                self._grow(text[0], 200)
            at += len(child[0])
            node = child
        if node[2] is None:
            node[2] = [digest, smallest, count]
        else:
            node[2][1] = min(node[2][1], smallest)
            node[2][2] += count

    def _grow(self, branch: int, size: int) -> None:
        self.held += size
        self.by_branch[branch] = self.by_branch.get(branch, 0) + size

    def spill(self) -> Iterator[tuple[bytes, list]]:
        """Cut off the largest subtree below the root and yield its texts."""
        branch = max(self.by_branch, key=self.by_branch.get)
        self.held -= self.by_branch.pop(branch)
        yield from terminals(self.root[1].pop(branch))

    def drain(self) -> Iterator[tuple[bytes, list]]:
        """All texts with their terminals; the trie is empty afterwards."""
        root, self.root, self.held, self.by_branch = self.root, [b"", {}, None], 0, {}
        yield from terminals(root)


def common_prefix(label: bytes, text: bytes, at: int) -> int:
    """How many bytes of ``label`` stand in ``text`` from ``at`` on."""
    n = min(len(label), len(text) - at)
    apart = np.frombuffer(label, np.uint8, n) != np.frombuffer(text, np.uint8, n, at)
    return int(apart.argmax()) if apart.any() else n


def terminals(node: list) -> Iterator[tuple[bytes, list]]:
    stack = [(b"", node)]
    while stack:
        prefix, (label, children, terminal) = stack.pop()
        text = prefix + label
        if terminal is not None:
            yield text, terminal
        stack.extend((text, child) for child in children.values())


def _through_trie(with_text: bool, limit: int):
    """Rows ``text, text_sha256, keep_id, group_size`` with equal texts of a
    task put together; ``with_text`` says whether texts are passed on."""

    def out(found: Iterator[tuple[bytes, list]]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for text, terminal in found:
            rows.append((text if with_text else None, len(text), *terminal))
            size += len(text)
            if size > 8 << 20 or len(rows) >= 50_000:
                yield batch(rows)
                rows, size = [], 0
        if rows:
            yield batch(rows)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.binary(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["text", "n_bytes", "text_sha256", "keep_id", "group_size"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = RadixTrie()
        for part in batches:
            texts = part.column("text")
            others = zip(*(part.column(c).to_pylist() for c in ("text_sha256", "keep_id", "group_size")))
            for i, (digest, smallest, count) in enumerate(others):
                trie.insert(texts[i].as_py(), digest, smallest, count)
                if trie.held > limit:
                    yield from out(trie.spill())
        yield from out(trie.drain())

    return run


def exact_duplicates(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row.

    ``docs`` needs ``doc_id`` (unique integer) and ``text``; other columns
    are ignored.  Of equal texts the row with the smallest ``doc_id`` is
    kept, and ``keep_id`` names it.  ``text_sha256`` is the digest of the
    normalized text.  Null counts as the empty text, and blank texts equal
    one space.  An empty table gives an empty result.
    """
    normal = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), normal.cast("binary").alias("text"))
    texts = texts.withColumn("text_sha256", F.sha2("text", 256))
    schema = "text binary, n_bytes bigint, text_sha256 string, keep_id bigint, group_size bigint"
    rows = texts.select("text", "text_sha256", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"))
    local = rows.mapInArrow(_through_trie(True, trie_bytes), schema)
    owned = local.repartition("n_bytes", "text_sha256").mapInArrow(_through_trie(False, trie_bytes), schema)
    groups = owned.groupBy("text_sha256").agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    return texts.select("doc_id", "text_sha256").join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )
