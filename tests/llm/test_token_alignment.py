"""Aligned tokens against a plain comparison of all byte ranges."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelrank.llm.byte_bpe import read_ranks
from reelrank.llm.token_alignment import align_tokens, link_strengths, piece_tokens
from texts import by_id, documents, odd_texts, prose


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = [sum(map(len, tokens[: i + 1])) for i in range(len(tokens))]
    return list(zip([0, *ends], ends))


def byte_level(token: str) -> bytes:
    """The bytes that a byte-level vocabulary writes as printable characters."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return bytes(ord(c) if ord(c) < 256 else hidden[ord(c) - 256] for c in token)


def expected(texts: list[str | None]) -> list[dict]:
    first, second = Tokenizer.from_file(file("byte_bpe_50k.json")), SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))
    first.encode_special_tokens = True
    pieces, rows, counts = piece_tokens(second), [], Counter()
    for text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        bytes_a, bytes_b = [byte_level(first.id_to_token(i)) for i in a], [pieces[i] for i in b]
        if b"".join(bytes_a) != f" {text}".encode() or b"".join(bytes_b) != f" {text}".encode():
            a, b, bytes_a, bytes_b = [], [], [], []
        ranges = spans(bytes_a), spans(bytes_b)
        links = [(x, y) for x, (s, e) in zip(a, ranges[0]) for y, (t, f) in zip(b, ranges[1]) if s < f and t < e]
        groups, left = [], (0, 0)
        for end in sorted({e for _, e in ranges[0]} & {e for _, e in ranges[1]}):
            to = tuple([e for _, e in r].index(end) + 1 for r in ranges)
            groups.append("|".join(",".join(map(str, ids[i:j])) for ids, i, j in zip((a, b), left, to)))
            left = to
        counts.update(set(links))
        rows.append((a, b, groups, links))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    return [
        {"n_a": len(a), "n_b": len(b), "n_groups": len(g), "n_links": len(x), "groups": ";".join(g), "n_best": sum(counts[p] == best[p[0]] for p in x), "count_sum": sum(counts[p] for p in x)}
        for a, b, g, x in rows
    ]


@pytest.mark.parametrize("known_pairs", [1 << 22, 20, 0])
def test_alignment_matches_byte_ranges(spark, known_pairs):
    rng = random.Random(known_pairs)
    texts = [t for t in odd_texts() if t is None or len(t) < 9000] + [prose(rng, rng.randint(1, 60)) for _ in range(40)]
    texts += ["<|endoftext|> </s> <0x41>", "naïve 漢字 \U0001f600!\n\n  x", "don't  stop", "▁", "ﬁ", " lead", "trail  "]
    docs = documents(spark, texts)
    aligned = align_tokens(docs, read_ranks(file("byte_bpe_50k.tiktoken")), read_ranks(file("piece_bpe_32k.model")))
    found = by_id(aligned.drop("pairs", "times").join(link_strengths(aligned, known_pairs), "doc_id"))
    assert [found[i - 3] for i in range(len(texts))] == [{"doc_id": i - 3} | row for i, row in enumerate(expected(texts))]


def test_alignment_of_empty_table(spark):
    aligned = align_tokens(documents(spark, ["a"]).limit(0), read_ranks(file("byte_bpe_50k.tiktoken")), read_ranks(file("piece_bpe_32k.model")))
    assert link_strengths(aligned).count() == 0
