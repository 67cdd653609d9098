"""Vectorized 64-bit hashes of the words and word shingles of many texts.

The texts of an Arrow batch are laid end to end in one byte buffer, and every
step below works on the whole buffer with NumPy.  A word's hash is a
polynomial over its bytes, so it depends neither on the word's place nor on
the batch, and equal words have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK = 1 << 20
SLICE_BYTES = 8 << 20
BASE = 0x9E3779B97F4A7C13  # 3 modulo 8, so its powers repeat as late as possible
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Everything in ASCII but letters and digits; other characters belong to words.
PUNCTUATION = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of ``values`` over the whole 64-bit word."""
    values = values ^ (values >> np.uint64(31))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(32)
    return values


class WordHasher:
    """Finds words (runs of bytes outside ``separators``) and hashes them,
    with A-Z taken as a-z."""

    def __init__(self, separators: bytes = WHITE_SPACE):
        self.in_word = np.ones(256, bool)
        self.in_word[list(separators)] = False
        codes = np.arange(256, dtype=np.uint64)
        codes[65:91] += np.uint64(32)
        self.codes = mixed((codes + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))
        powers = np.full(CHUNK, BASE, np.uint64)
        powers[0] = 1
        self.powers = np.cumprod(powers, dtype=np.uint64)
        inverse = np.full(CHUNK, pow(BASE, -1, 1 << 64), np.uint64)
        inverse[0] = 1
        self.inverse = np.cumprod(inverse, dtype=np.uint64)

    def words(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start offsets and hashes of the words in ``data`` (bytes).

        Memory stays near that of one chunk plus the result: a word that a
        chunk's end cuts is put together from the sums of its pieces."""
        starts, hashes = [], []
        open_start, open_sum, open_length = -1, 0, 0
        for at in range(0, len(data), CHUNK):
            piece = data[at : at + CHUNK]
            inside = np.zeros(len(piece) + 2, bool)
            inside[1:-1] = self.in_word[piece]
            edges = np.flatnonzero(inside[1:] != inside[:-1])
            first, last = edges[::2], edges[1::2]
            total = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(self.codes[piece] * self.powers[: len(piece)], out=total[1:])
            sums = (total[last] - total[first]) * self.inverse[np.minimum(first, CHUNK - 1)]
            lengths = (last - first).astype(np.uint64)
            first = first + at
            if open_start >= 0:
                if len(first) and first[0] == at:
                    sums[0] = (open_sum + pow(BASE, open_length, 1 << 64) * int(sums[0])) % (1 << 64)
                    lengths[0] += np.uint64(open_length)
                    first[0] = open_start
                else:
                    first = np.concatenate([[open_start], first])
                    sums = np.concatenate([np.array([open_sum], np.uint64), sums])
                    lengths = np.concatenate([np.array([open_length], np.uint64), lengths])
                open_start = -1
            if inside[-2] and at + CHUNK < len(data):
                open_start, open_sum, open_length = int(first[-1]), int(sums[-1]), int(lengths[-1])
                first, sums, lengths = first[:-1], sums[:-1], lengths[:-1]
            starts.append(first)
            hashes.append(mixed(sums + lengths * np.uint64(0xA0761D6478BD642F)))
        if not starts:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        return np.concatenate(starts), np.concatenate(hashes)

    def by_text(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes of all texts, and where each text's words begin
        (one entry more than texts)."""
        gap = bytes([int(np.flatnonzero(~self.in_word)[0])])
        offsets = np.zeros(len(texts) + 1, np.int64)
        np.cumsum([len(t) + 1 for t in texts], out=offsets[1:])
        starts, hashes = self.words(np.frombuffer(gap.join([*texts, b""]), np.uint8))
        return hashes, np.searchsorted(starts, offsets)


class HashTable:
    """Finds hashes in a fixed sorted list; most strangers are turned away by
    one look at a table of flags."""

    BITS = 20

    def __init__(self, known: np.ndarray):
        self.known = known
        self.flags = np.zeros(1 << self.BITS, bool)
        self.flags[self._slot(known)] = True

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64((1 << self.BITS) - 1)).astype(np.int64)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's place in the list, or -1."""
        out = np.full(len(hashes), -1, np.int32)
        at = np.flatnonzero(self.flags[self._slot(hashes)])
        if len(at):
            place = np.minimum(np.searchsorted(self.known, hashes[at]), len(self.known) - 1)
            same = self.known[place] == hashes[at]
            out[at[same]] = place[same]
        return out


def grams(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of the ``k`` words from each place on.  Places with fewer than
    ``k`` words left in their text are for the caller to skip."""
    padded = np.concatenate([hashes, np.zeros(k - 1, np.uint64)])
    out = np.full(len(hashes), k, np.uint64)
    for j in range(k):
        out = mixed(out * np.uint64(3) + padded[j : j + len(hashes)])
    return out


def shingle_sets(hasher: WordHasher, texts: list[bytes], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct ``k``-word shingles, sorted, end to end, and where
    each text's set begins.  A text of fewer words has its whole word sequence
    as its one shingle; a text without words has none."""
    words, bounds = hasher.by_text(texts)
    shingles = grams(words, k)
    lengths = np.diff(bounds)
    counts = np.where(lengths >= k, lengths - k + 1, np.minimum(lengths, 1))
    begin = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(counts, out=begin[1:])
    flat = np.empty(begin[-1], np.uint64)
    for i in np.flatnonzero(counts):
        a = bounds[i]
        own = flat[begin[i] : begin[i + 1]]
        own[:] = shingles[a : a + counts[i]] if lengths[i] >= k else grams(words[a : bounds[i + 1]], int(lengths[i]))[:1]
        own.sort()
    new = np.ones(len(flat), bool)
    new[1:] = flat[1:] != flat[:-1]
    new[begin[:-1][counts > 0]] = True
    kept = np.zeros(len(flat) + 1, np.int64)
    np.cumsum(new, out=kept[1:])
    return flat[new], kept[begin]


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches so that the texts of a slice take about ``limit``
    bytes (one long text may take more), with the texts as bytes; null is
    an empty text."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at), texts.slice(at, to - at).to_pylist()
            at = to
