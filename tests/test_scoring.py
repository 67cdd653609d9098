"""Blocked top-k scoring equals a brute-force NumPy ranking, for any block size."""

from __future__ import annotations

import random

import numpy as np
import pytest

from reelrank.operators.scoring import best_of_block, changed_sums, nothing_yet, score_all, top_k_by_dot


def _brute(q, items, k, excl):
    out = {}
    for key, vec in q.items():
        scored = [(-float(np.dot(vec, f)), i) for i, f in items.items() if (key, i) not in excl]
        scored.sort()
        out[key] = [(i, -s) for s, i in scored[:k]]
    return out


@pytest.mark.parametrize("qblock, iblock", [(256, 32768), (3, 5), (1, 1)])
def test_top_k_matches_brute_force(spark, qblock, iblock):
    rng = np.random.default_rng(7)
    n_items, n_q, rank = 40, 17, 4
    feats = rng.integers(0, 3, size=(n_items, rank)).astype(float)  # small ints: many exact ties
    items = {i * 3 + 1: feats[i] for i in range(n_items)}
    q = {u: rng.random(rank) for u in range(n_q)}
    q[99] = np.zeros(rank)  # every score ties
    excl = {(u, i) for u in q for i in items if rng.random() < 0.2}
    items_df = spark.createDataFrame([(i, [float(x) for x in f]) for i, f in items.items()], "item_id int, features array<float>")
    q_df = spark.createDataFrame([(u, [float(x) for x in v]) for u, v in q.items()], "user_id int, profile array<double>")
    ex_df = spark.createDataFrame(sorted(excl), "user_id int, item_id int")
    got = top_k_by_dot(q_df, items_df, 6, exclude=ex_df, rank=rank, query_block=qblock, item_block=iblock).collect()
    expected = _brute(q, items, 6, excl)
    for u in q:
        mine = sorted((r.rec_rank, r.item_id, r.score) for r in got if r.user_id == u)
        assert [(i, pytest.approx(s)) for _, i, s in mine] == expected[u]


def test_score_all_counts(spark):
    items = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(7)], "item_id int, features array<float>")
    q = spark.createDataFrame([(u, [1.0, float(u)]) for u in range(5)], "user_id int, profile array<double>")
    got = score_all(q, items, rank=2, query_block=2, item_block=3).collect()
    assert len(got) == 35
    assert all(r.score == pytest.approx(r.item_id + r.user_id) for r in got)


def test_score_all_leaves_out_excluded_pairs_without_a_join(spark):
    items = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(7)], "item_id int, features array<float>")
    q = spark.createDataFrame([(u, [1.0, float(u)]) for u in range(5)], "user_id int, profile array<double>")
    gone = {(0, 0), (0, 6), (3, 2), (4, 99)}  # no item 99
    got = score_all(q, items, rank=2, query_block=2, item_block=3, exclude=spark.createDataFrame(sorted(gone), "user_id int, item_id int")).collect()
    assert {(r.user_id, r.item_id): r.score for r in got} == {(u, i): i + u for u in range(5) for i in range(7) if (u, i) not in gone}
    assert len(got) == 32


def test_best_items_are_carried_on_to_later_blocks():
    rng = np.random.default_rng(5)
    items, q, ids = rng.random((64_000, 10)), rng.random((40, 10)), rng.permutation(64_000)
    wants, none = np.full(40, 10), [np.zeros(0, int)] * 40
    best, carried, alone = nothing_yet(wants), 0, 0
    for a in range(0, 64_000, 8000):
        part = slice(a, a + 8000)
        rows, found, _, n = best_of_block(q, wants, none, items[part], ids[part], best=best)
        carried, alone = carried + n, alone + best_of_block(q, wants, none, items[part], ids[part])[3]
    for i, own in enumerate(q):
        assert found[rows == i].tolist() == ids[np.argsort(-(items @ own))[:10]].tolist()
    assert carried < alone


@pytest.mark.parametrize("certainty", [1.0, 0.85])
def test_queries_skip_what_cannot_reach_their_best(certainty):
    rng = np.random.default_rng(3)
    items = rng.random((20_000, 10)) * rng.lognormal(0, 0.7, (20_000, 1))
    q, ids = rng.random((60, 10)), rng.permutation(50_000)[:20_000]
    wants = rng.integers(1, 12, 60)
    excluded = [rng.choice(ids, n) if n else np.zeros(0, int) for n in rng.integers(0, 3000, 60)]
    rows, found, scores, n_scored = best_of_block(q, wants, excluded, items, ids, certainty)
    hits = 0
    for i, own in enumerate(q):
        left = ~np.isin(ids, excluded[i])
        exact = sorted(zip((-(items[left] @ own)).tolist(), ids[left].tolist()))[: wants[i]]
        mine = found[rows == i]
        assert len(mine) == wants[i] and not set(mine) & set(excluded[i])
        hits += len(set(mine) & {item for _, item in exact})
        if certainty == 1:
            assert list(mine) == [item for _, item in exact]
            assert scores[rows == i] == pytest.approx([-s for s, _ in exact])
    assert hits >= 0.9 * wants.sum()
    assert n_scored < 0.5 * len(q) * len(items)


def test_running_sums_follow_the_lists(spark):
    rng = random.Random(4)
    vectors = {i: [rng.random() for _ in range(3)] for i in range(30)}
    items = spark.createDataFrame([*vectors.items()], "item_id int, features array<double>")
    lists, sums = {u: set() for u in range(5)}, None
    for step in range(4):
        changes = []
        for user, held in lists.items():
            new = set() if step == 2 and user < 2 else {rng.randrange(33) for _ in range(rng.randint(1, 12))}  # 30 to 32 have no vector
            changes += [(user, i, 1) for i in new - held] + [(user, i, -1) for i in held - new]
            lists[user] = new
        rows = changed_sums(sums, spark.createDataFrame(changes, "user_id int, item_id int, times int"), items, rank=3).collect()
        sums = spark.createDataFrame(rows, "user_id int, total array<double>, n_favorites bigint")
        usable = {u: [vectors[i] for i in held if i in vectors] for u, held in lists.items()}
        assert {r.user_id: r.n_favorites for r in rows} == {u: len(v) for u, v in usable.items() if v}
        for r in rows:
            assert np.allclose(r.total, np.sum(usable[r.user_id], axis=0))
