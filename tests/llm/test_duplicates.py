"""Near and exact duplicates against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import minhash_join, ngram_join, set_links
from reelrank.llm.components import connected_components, smallest_reachable
from reelrank.llm.exact_dedup import RadixTrie, exact_duplicates
from reelrank.llm.minhash_join import minhash_groups
from reelrank.llm.ngram_join import ngram_jaccard_groups
from texts import by_id, changed, documents, odd_texts, prose, word


def shingles(text: str | None, k: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def groups(texts: list[str | None], k: int, percent: int) -> list[int]:
    sets = [shingles(t, k) for t in texts]
    label = list(range(len(texts)))

    def root(i: int) -> int:
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((root(i), root(j)))
                label[y] = x
    return [root(i) for i in range(len(texts))]


def near_copies(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    shared = prose(rng, 120)  # a passage that many texts quote
    texts = odd_texts()
    for _ in range(40):
        base = prose(rng, rng.choice([3, 8, 30, 80, 200, 600]))
        if rng.random() < 0.5:
            base += " " + shared
        size = len(base.split())
        texts += [changed(rng, base, rng.choice([0, 1, 1, 2, size // 60, size // 40])) for _ in range(rng.randint(1, 6))]
    texts += [shared] * 30 + [shared.upper()] + [shared + " " + prose(rng, n) for n in range(0, 40, 2)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("k, percent", [(4, 85), (5, 80), (1, 90)])
def test_near_duplicates_match_brute_force(spark, k, percent):
    texts = near_copies(k)
    found = by_id(ngram_jaccard_groups(documents(spark, texts), k, percent))
    expected = groups(texts, k, percent)
    assert len(found) == len(texts)
    assert [found[i - 3]["n_shingles"] for i in range(len(texts))] == [len(shingles(t, k)) for t in texts]
    assert [found[i - 3]["component_id"] + 3 for i in range(len(texts))] == expected


def test_groups_of_many_tiles_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(set_links, "TILE_DOCS", 8)
    rng = random.Random(5)
    page = prose(rng, 150)
    texts = near_copies(5) + [changed(rng, page, rng.choice([1, 2, 3, 5])) for _ in range(150)]
    found = by_id(ngram_jaccard_groups(documents(spark, texts), 5, 80))
    assert [found[i - 3]["component_id"] + 3 for i in range(len(texts))] == groups(texts, 5, 80)


@pytest.mark.parametrize("k, percent, tile_docs", [(5, 85, 1024), (3, 80, 8)])
def test_minhash_groups_match_brute_force(spark, monkeypatch, k, percent, tile_docs):
    monkeypatch.setattr(set_links, "TILE_DOCS", tile_docs)
    rng = random.Random(k)
    page = prose(rng, 150)
    texts = near_copies(k + 10) + [changed(rng, page, rng.choice([1, 2, 3, 5, 20])) for _ in range(100)]
    found = by_id(minhash_groups(documents(spark, texts), k, percent))
    expected = groups(texts, k, percent)
    assert [found[i - 3] for i in range(len(texts))] == [
        {"doc_id": i - 3, "n_shingles": len(shingles(t, k)), "component_id": expected[i] - 3, "kept": expected[i] == i} for i, t in enumerate(texts)
    ]


def test_collisions_estimate_similarity():
    rng = np.random.default_rng(1)
    common = rng.integers(0, 1 << 63, 900, dtype=np.uint64)
    own = rng.integers(0, 1 << 63, (2, 50), dtype=np.uint64)
    flat = np.concatenate([common, own[0], common, own[1]])
    mins = minhash_join.min_hashes(flat, np.array([0, 950]))
    assert abs((mins[0] == mins[1]).mean() - 0.9) < 0.08
    assert 200 < minhash_join.least_matches(0.85) < 236


def test_one_of_many_near_copies_speaks_for_all():
    rng = random.Random(7)
    page = prose(rng, 300)
    texts = [f"{word(rng)} {word(rng)} {page}" for _ in range(1000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(1000)), "text": texts})
    run = ngram_join._signatures(5, 80, SimpleNamespace(value=np.zeros(0, np.uint64)))
    rows = pa.concat_tables(pa.Table.from_batches([b]) for b in run(iter([batch])))
    assert max(Counter(rows.column("signature").to_pylist()).values()) <= 16
    assert {*rows.column("doc_id").to_pylist(), *rows.column("other").to_pylist()} >= set(range(1000))


def test_duplicates_of_empty_table(spark):
    none = documents(spark, ["a"]).limit(0)
    assert ngram_jaccard_groups(none).count() == 0
    assert minhash_groups(none).count() == 0
    assert exact_duplicates(none).count() == 0


def test_components_of_chain_and_star(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(100, i) for i in range(101, 160)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain + star + [(7, 7)], "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 160)}}
    assert list(smallest_reachable(5, np.array([4, 3]), np.array([3, 1]))) == [0, 1, 2, 1, 1]


@pytest.mark.parametrize("memory", [64 << 20, 3000])
def test_exact_duplicates_match_grouping(spark, memory):
    rng = random.Random(5)
    base = [prose(rng, n) for n in (3, 20, 400)]
    texts = odd_texts() + [rng.choice(base).replace(" ", rng.choice([" ", "\n", " \t "])) for _ in range(300)] + [base[2][:-1], base[2] + " "]
    found = by_id(exact_duplicates(documents(spark, texts), memory))
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    first = {}
    for i, t in enumerate(normal):
        first.setdefault(t, i - 3)
    for i, t in enumerate(normal):
        assert found[i - 3] == {
            "doc_id": i - 3, "keep_id": first[t], "group_size": normal.count(t), "kept": first[t] == i - 3, "text_sha256": hashlib.sha256(t.encode()).hexdigest(),
        }


def test_trie_gives_back_what_it_took():
    rng = random.Random(2)
    texts = [bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 9))) for _ in range(2000)]
    trie, found = RadixTrie(), {}
    for i, t in enumerate(texts):
        trie.insert(t, "", i, 1)
        if i == 1000:
            for text, (_, smallest, count) in trie.spill():
                found[text] = (smallest, count)
    for text, (_, smallest, count) in trie.drain():
        before = found.get(text, (smallest, 0))
        found[text] = (min(before[0], smallest), before[1] + count)
    assert found == {t: (texts.index(t), texts.count(t)) for t in texts}
