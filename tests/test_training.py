"""Training, export, retraining and serving from trained artifacts, on made-up
tables small enough to check by hand or by brute force."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators import model as mdl
from reelrank.plans import retraining, serving, training

TITLES = ['Harbor, The (1999)', 'The "Big" One (2001)', " Two\nLines ", None, "Night|Day (1990)"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Catalog and ratings of 40 users and 12 items; the last two items are
    rated only after the split instant, and one late rating is infinite."""
    rng = random.Random(1)
    folder = str(tmp_path_factory.mktemp("tables"))
    catalog = [(str(i), TITLES[i] if i < len(TITLES) else f"Item {i}", "Drama") for i in range(12)]
    early, late = mdl.SPLIT_SECONDS - 1000, mdl.SPLIT_SECONDS + 1000
    ratings = [(str(u), str(i), str(rng.randint(1, 10) / 2), str(early)) for u in range(40) for i in range(2, 12) if rng.random() < 0.6]
    ratings += [(str(u), str(i), "4.0", str(late)) for u in range(10) for i in (0, 1, 5)] + [("3", "6", "Infinity", str(late)), ("3", "99", "4.0", str(late))]
    spark.createDataFrame(catalog, "movieId string, title string, genres string").write.parquet(f"{folder}/movie_catalog.parquet")
    spark.createDataFrame(ratings, "userId string, movieId string, rating string, timestamp string").write.parquet(f"{folder}/movie_ratings.parquet")
    return folder, catalog, [r for r in ratings if r[1] != "99"]


def test_counts_hold_infinite_ratings(spark, tables):
    folder, _, ratings = tables
    row = training.fit_rating_model(spark, folder).first()
    assert (row.n_ratings, row.n_users, row.n_items) == (len(ratings), 40, 12)
    assert row.train_rmse < row.baseline_rmse
    scored = training.predict_ratings(spark, folder).collect()
    seen = {r[1] for r in ratings if int(r[3]) < mdl.SPLIT_SECONDS}
    late = sorted((int(r[0]), int(r[1]), float(r[2])) for r in ratings if int(r[3]) >= mdl.SPLIT_SECONDS and r[1] in seen)
    assert sorted((r.user_id, r.item_id, r.rating) for r in scored) == late
    assert (3, 6, float("inf")) in late


def test_item_vectors_are_best_for_their_users(spark, tables):
    """With the user vectors fixed, no item vector can lower the objective."""
    ratings = spark.createDataFrame([(int(u), int(i), float(r)) for u, i, r, _ in tables[2] if r != "Infinity"], "user_id int, item_id int, rating double")
    model = mdl.fit(ratings, rank=4, items_last=True)
    users = {r.id: np.array(r.features, float) for r in model.itemFactors.collect()}
    for item, features in model.userFactors.collect():
        own = [(users[r.user_id], r.rating) for r in ratings.where(F.col("item_id") == item).collect()]
        x, y = np.array([u for u, _ in own]), np.array([r for _, r in own])
        a, b = x.T @ x + 0.1 * len(own) * np.eye(4), x.T @ y
        best = np.array(features, float)
        cost = lambda v: v @ a @ v - 2 * v @ b + y @ y
        for _ in range(300):
            for d in range(4):
                best[d] = max(0.0, best[d] + (b[d] - a[d] @ best) / a[d, d])
        assert cost(np.array(features, float)) <= cost(best) * (1 + 1e-4)


def test_retraining_keeps_indexes(spark, tables, scratch_dir):
    items = training.retrain_on_new_ratings(spark, tables[0], scratch_dir)
    found = {r.item_id: r.item_index for r in items.collect()}
    assert found == {**{i: i - 2 for i in range(2, 12)}, 0: 10, 1: 11}


def test_common_rotation(spark):
    rng = np.random.default_rng(2)
    old = rng.random((50, 10))
    turn = np.linalg.qr(rng.standard_normal((10, 10)))[0]
    pairs = spark.createDataFrame([(a.tolist(), b.tolist()) for a, b in zip(old @ turn, old)], "new array<double>, old array<double>")
    assert np.allclose(retraining.common_rotation(pairs, "new", "old"), turn.T)


def test_ordering_of_held_out_ratings(spark, tables):
    """Against the same split and gains worked out row by row."""
    ratings = sorted((int(u), int(t), int(i), float(r)) for u, i, r, t in tables[2] if r != "Infinity")
    train, late = [], []
    for user in {r[0] for r in ratings}:
        own = [r for r in ratings if r[0] == user]
        cut = len(own) - len(own) // 5
        train, late = train + own[:cut], late + own[cut:]
    frame = spark.createDataFrame(ratings, "user_id int, ts bigint, item_id int, rating double")
    for found, expected in zip(training.hold_out_latest(frame), (train, late)):
        assert sorted((r.user_id, r.ts, r.item_id, r.rating) for r in found.collect()) == sorted(expected)

    rated, counts = {(r[0], r[2]) for r in train}, {i: sum(r[2] == i for r in train) for i in {r[2] for r in train}}
    liked = {(u, i) for u, _, i, r in late if r >= 4 and i in counts and (u, i) not in rated}
    ndcg = []
    for user in {u for u, _ in liked}:
        places = [i for i in sorted(counts, key=lambda i: (-counts[i], i)) if (user, i) not in rated][:10]
        wanted = sum(u == user for u, _ in liked)
        ndcg.append(sum(1 / np.log2(p + 2) for p, i in enumerate(places) if (user, i) in liked) / sum(1 / np.log2(p + 2) for p in range(min(wanted, 10))))
    rows = training.holdout_ndcg_at_10(spark, tables[0], ranks=(2, 3), regs=(0.1,)).collect()
    assert [(r["rank"], r.n_users) for r in sorted(rows)] == [(2, len(ndcg)), (3, len(ndcg))]
    assert all(r.baseline_ndcg == pytest.approx(np.mean(ndcg)) and 0 <= r.ndcg <= r.hit_rate <= 1 for r in rows)
    assert [r.best for r in sorted(rows, key=lambda r: (-r.ndcg, r["rank"]))] == [True, False]


def test_artifacts_of_any_rank_are_served(spark, tables, scratch_dir):
    folder = f"{scratch_dir}/artifacts"
    items = {r.item_id: r.features for r in training.train_and_export(spark, tables[0], folder, rank=20).collect()}
    assert {len(f) for f in items.values()} == {20}
    first, second, *others = sorted(items)
    favorites = spark.createDataFrame([(1, first), (1, second)], "user_id int, item_id int")
    rows = serving.recommend_from_artifacts(spark, folder, favorites, 3).orderBy("rec_rank").collect()
    profile = (np.array(items[first]) + np.array(items[second])) / 2
    best = sorted((-float(profile @ np.array(items[i])), i) for i in others)[:3]
    assert [r.item_id for r in rows] == [i for _, i in best]
    assert [r.score for r in rows] == pytest.approx([-s for s, _ in best])


def split_by_time(ratings):
    """Finite ratings before and after the split instant, as numbers."""
    rows = [(int(u), int(i), float(r), int(t)) for u, i, r, t in ratings if r != "Infinity"]
    return [r for r in rows if r[3] < mdl.SPLIT_SECONDS], [r for r in rows if r[3] >= mdl.SPLIT_SECONDS]


def test_every_rated_user_has_a_vector_and_a_list(spark, tables):
    folder, _, ratings = tables
    vectors = {r.user_id: r.features for r in training.user_factors(spark, folder).collect()}
    assert set(vectors) == {int(r[0]) for r in ratings}
    assert all(len(v) == 10 and min(v) >= 0 for v in vectors.values())
    items = {r.id: np.array(r.features) for r in training.save_and_reload_model(spark, folder).where("side = 'item'").collect()}
    rows = training.recommend_for_rated_users(spark, folder, 3).collect()
    assert len(rows) == 3 * len(vectors)
    for user, own in vectors.items():
        scores = sorted((-float(np.array(own) @ f), i) for i, f in items.items())[:3]
        assert [r.score for r in sorted(rows, key=lambda r: r.rec_rank) if r.user_id == user] == pytest.approx([-s for s, _ in scores], abs=1e-4)


def test_errors_on_later_ratings(spark, tables):
    folder, _, ratings = tables
    train, late = split_by_time(ratings)
    users, items = {r[0] for r in train}, {r[1] for r in train}
    late = [r for r in late if r[0] in users and r[1] in items]
    row = training.holdout_rmse(spark, folder).first()
    mean = np.mean([r[2] for r in train])
    assert (row.n_train, row.n_test) == (len(train), len(late))
    assert row.baseline_rmse == pytest.approx(np.sqrt(np.mean([(r[2] - mean) ** 2 for r in late])))
    grid = training.tune_rank_and_reg(spark, folder, ranks=(2, 10), regs=(0.1,)).collect()
    found = {r["rank"]: r.rmse for r in grid}
    assert found[10] == pytest.approx(row.rmse, rel=1e-3)
    assert [r["rank"] for r in grid if r.best] == [min(found, key=lambda k: (found[k], k))]


def test_share_of_users_who_get_what_they_liked(spark, tables):
    folder, _, ratings = tables
    train, late = split_by_time(ratings)
    items, rated = {r[1] for r in train}, {r[:2] for r in train}
    liked = {r[:2] for r in late if r[2] >= 4 and r[1] in items and r[0] in {t[0] for t in train}}
    users = {u for u, _ in liked}
    counts = {i: sum(r[1] == i for r in train) for i in items}
    base = sum(any((u, i) in liked for i in [i for i in sorted(items, key=lambda i: (-counts[i], i)) if (u, i) not in rated][:2]) for u in users)
    row = training.holdout_hit_rate_at_10(spark, folder, n=2).first()
    assert row.n_users == len(users) and 0 <= row.hit_rate <= 1
    assert row.baseline_hit_rate == pytest.approx(base / len(users))


@pytest.mark.parametrize("job", [training.holdout_rmse, training.holdout_hit_rate_at_10, training.predict_ratings])
def test_ratings_are_parsed_once_for_all_steps(spark, small_dir, job):
    assert not [f for f in job(spark, small_dir).inputFiles() if "movie_ratings" in f]


def test_blocks_grow_with_the_ratings():
    assert mdl.block_count(1000) == 10
    for n in (10**7, 10**8, 10**9):
        assert n / mdl.block_count(n) < 14e6
        assert 10 * n / mdl.block_count(10 * n) < 8 * n / mdl.block_count(n)


def test_the_last_item_vectors_are_checkpointed(spark, monkeypatch):
    fits = []
    monkeypatch.setattr(mdl.ALS, "fit", lambda als, data: fits.append((als.getMaxIter(), als.getCheckpointInterval())))
    for iterations in (1, 2, 10, 31):
        mdl.fit(spark.createDataFrame([(1, 1, 4.0)], "user_id int, item_id int, rating double"), iterations=iterations)
    assert [n for n, _ in fits] == [1, 2, 10, 31]
    assert all((n - 1) % gap == 0 and gap <= 10 for n, gap in fits)


def test_ratings_are_dealt_out_in_tasks_of_bounded_size(spark, scratch_dir, monkeypatch):
    spark.range(3000).selectExpr("int(id) user_id", "int(id % 7) item_id", "3D rating").coalesce(1).write.parquet(f"{scratch_dir}/ratings")
    parts = []
    monkeypatch.setattr(mdl, "TASK_RATINGS", 50)
    monkeypatch.setattr(mdl.ALS, "fit", lambda als, data: parts.append(data.rdd.getNumPartitions()))
    cost, name = "spark.sql.files.openCostInBytes", "spark.sql.files.minPartitionNum"
    spark.conf.set(cost, "1")  # else a small file is never split
    try:
        mdl.fit(spark.read.parquet(f"{scratch_dir}/ratings"))
    finally:
        spark.conf.unset(cost)
    assert parts[0] >= 60
    assert spark.conf.get(name, None) is None
