"""Favorite edits: batch replay, time travel, batch merges and streams agree."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import data_root, diff
from reelrank.operators import favorites as fav
from reelrank.operators.merge import FavoritesStore
from reelrank.plans import edits as edits_plans

EDITS = [
    (1, 1, "add", 10), (1, 2, "add", 20), (1, 3, "add", 20), (1, 4, "remove", 10), (1, 5, "add", 10),
    (2, 6, "add", 30), (2, 7, "clear", None), (2, 8, "add", 40), (2, 9, "remove", 50),
    (3, 10, "add", 10), (3, 11, "clear", None), (4, 12, "add", None), (4, 13, "add", 77),
]
SCHEMA = "seq bigint, user_id int, op string, item_id int, event_time timestamp"


def _rows(edits):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return [(seq, user, op, item, base + dt.timedelta(hours=seq)) for user, seq, op, item in edits]


@pytest.fixture(scope="module")
def edits(spark):
    rows = _rows(EDITS)
    return spark.createDataFrame(rows + rows[:3], SCHEMA)  # first rows delivered twice


def test_current_favorites(edits):
    got = sorted(tuple(r) for r in fav.current_favorites(edits).collect())
    assert got == [(1, 10, 5), (1, 20, 2), (2, 40, 8), (4, 77, 13)]


def test_episodes_match_replay_at_every_moment(spark, edits):
    episodes = fav.favorite_episodes(edits)
    moments = [(i, u, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=h, minutes=30))
               for i, (u, h) in enumerate((u, h) for u in range(1, 5) for h in range(0, 15))]
    m = spark.createDataFrame(moments, "mid long, user_id int, at timestamp")
    held = {(r.mid, r.item_id) for r in fav.favorites_at(episodes, m, "mid", "at").collect()}
    for mid, user, at in moments:
        brute = fav.favorites_as_of(edits.where(F.col("user_id") == user), F.lit(at))
        expect = {(mid, r.item_id) for r in brute.collect()}
        assert {h for h in held if h[0] == mid} == expect


START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def late_edits(seed: int, n: int = 400) -> list[tuple]:
    """Edits whose event times follow their seq only roughly, some at the same time."""
    rnd = random.Random(seed)
    rows = []
    for seq in rnd.sample(range(3 * n), n):
        op = rnd.choice(["add", "add", "add", "remove", "clear"])
        item = None if op == "clear" else rnd.choice([10, 20, 30, None])
        rows.append((seq, rnd.choice([1, 1, 1, 2, 3]), op, item, START + dt.timedelta(hours=seq // 4 + rnd.choice([0, 0, rnd.randint(-40, 40)]))))
    return rows


def replayed(rows: list[tuple], user: int, at: dt.datetime) -> set[int]:
    """The user's list after the edits that happened until ``at``, one by one in order of seq."""
    held = set()
    for _, who, op, item, when in sorted(rows, key=lambda r: r[0]):
        if who == user and when <= at and (item is not None or op == "clear"):
            held = set() if op == "clear" else held | {item} if op == "add" else held - {item}
    return held


@pytest.mark.parametrize("seed, chunk", [(1, 1 << 16), (2, 50), (3, 1)])
def test_lists_at_any_moment_with_late_edits(spark, monkeypatch, seed, chunk):
    monkeypatch.setattr(fav, "SEQ_CHUNK", chunk)
    rows = late_edits(seed)
    edits = spark.createDataFrame(rows + rows[::5], SCHEMA)
    moments = [(i, i % 4 + 1, START + dt.timedelta(hours=i // 2 - 45)) for i in range(800)]
    m = spark.createDataFrame(moments, "mid long, user_id int, at timestamp")
    found = sorted((r.mid, r.item_id) for r in fav.favorites_at(fav.favorite_episodes(edits), m, "mid", "at").collect())
    assert found == sorted((mid, item) for mid, user, at in moments for item in replayed(rows, user, at))


@pytest.mark.parametrize("chunk", [1, 2, 3, 7])
def test_episodes_do_not_depend_on_chunk_width(spark, monkeypatch, chunk):
    """Kills found across seq chunks equal kills found with one window per group."""
    rnd = random.Random(chunk)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows, seq = [], 0
    for _ in range(400):
        seq += rnd.randint(1, 3)
        user = rnd.choice([1, 1, 1, 2, 3])  # user 1 owns most edits
        op = rnd.choice(["add", "add", "add", "remove", "clear"])
        item = None if op == "clear" else rnd.choice([10, 20, 30, None])
        rows.append((seq, user, op, item, base + dt.timedelta(minutes=seq)))
    df = spark.createDataFrame(rows + rows[::5], SCHEMA)

    def episodes():
        return sorted(tuple(r) for r in fav.favorite_episodes(df).collect())

    whole = episodes()  # every history fits in one chunk
    monkeypatch.setattr(fav, "SEQ_CHUNK", chunk)
    assert episodes() == whole


def test_daily_totals_shuffle_the_edits_few_times(spark, small_dir):
    """The histories are worked out once for all totals of a day."""
    totals = edits_plans.daily_favorites_totals(spark, small_dir)
    plan = totals._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") <= 4
    prepared = totals._jdf.queryExecution().executedPlan().toString()
    assert prepared.count("Exchange hashpartitioning") <= 12


@pytest.mark.parametrize("chunk", [1, 1 << 16])
def test_episodes_and_totals_of_odd_edits(spark, monkeypatch, chunk):
    """Copies count once, and edits without a user or an item change no list."""
    monkeypatch.setattr(fav, "SEQ_CHUNK", chunk)
    at = lambda hours: START + dt.timedelta(hours=hours)
    rows = [
        (1, 1, "add", 10, at(1)), (2, 1, "remove", None, at(2)), (3, 1, "add", None, at(3)), (4, 1, "remove", 10, at(30)),
        (5, None, "add", 10, at(5)), (6, 2, "remove", 10, at(6)), (7, 2, "clear", 20, at(7)), (8, 2, "add", 20, at(8)), (9, 3, None, 20, at(9)),
    ]
    edits = spark.createDataFrame(rows * 2, SCHEMA)
    assert sorted(tuple(r)[:2] for r in fav.favorite_episodes(edits).collect()) == [(1, 10), (2, 20)]
    assert [tuple(r)[1:] for r in fav.daily_totals(edits).orderBy("day").collect()] == [(2, 2, 8), (1, 1, 1)]
    assert fav.favorite_episodes(edits.limit(0)).count() == 0
    assert fav.daily_totals(edits.limit(0)).count() == 0


@pytest.mark.parametrize("bucket_seconds", [3600, 86400, 7 * 86400, 10**9])
def test_favorites_at_equals_interval_test(spark, bucket_seconds):
    """The bucketed band join returns exactly the episodes a plain interval
    test finds, whatever the bucket width, including moments on episode and
    bucket edges, open and reversed episodes and null times."""
    rnd = random.Random(11)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    hours = [base + dt.timedelta(hours=h) for h in range(0, 24 * 60, 7)]
    episodes = []
    for n in range(300):
        user = rnd.randint(1, 6)
        start = rnd.choice(hours + [None])
        end = rnd.choice(hours + [None, None])
        episodes.append((user, n, start, end))
    moments = [(i, rnd.randint(1, 7), rnd.choice(hours + [None])) for i in range(400)]
    moments += [(1000 + i, e[0], e[2]) for i, e in enumerate(episodes[:40]) if e[2] is not None]
    moments += [(2000 + i, e[0], e[3]) for i, e in enumerate(episodes[:40]) if e[3] is not None]
    ep = spark.createDataFrame(
        episodes, "user_id int, item_id int, valid_from timestamp, valid_to timestamp"
    )
    m = spark.createDataFrame(moments, "mid long, user_id int, at timestamp")
    got = sorted(
        (r.mid, r.item_id) for r in fav.favorites_at(ep, m, "mid", "at", bucket_seconds=bucket_seconds).collect()
    )
    expect = sorted(
        (mid, item)
        for mid, user, at in moments
        for u, item, start, end in episodes
        if u == user and at is not None and start is not None and start <= at and (end is None or end > at)
    )
    assert got == expect


@pytest.mark.parametrize("rows", [_rows(EDITS), late_edits(5, 60)])
def test_merge_any_order_twice(spark, scratch_dir, rows):
    batches = [rows[i::5] for i in range(5)]
    order = [3, 0, 4, 2, 1, 0, 3]
    store = FavoritesStore(spark, os.path.join(scratch_dir, "store"))
    for b in order[:5]:
        store.merge(spark.createDataFrame(batches[b], SCHEMA))
    store = FavoritesStore(spark, os.path.join(scratch_dir, "store"))  # continued by another run
    for b in order[5:]:
        store.merge(spark.createDataFrame(batches[b], SCHEMA))
    got = sorted(tuple(r) for r in store.favorites().collect())
    assert got == sorted(tuple(r) for r in fav.current_favorites(spark.createDataFrame(rows, SCHEMA)).collect())


def _split_files(spark, folder, name, rows, schema, parts, seed):
    """Write the rows as several files, shuffled, so a stream sees them in
    arbitrary order and batching."""
    rnd = random.Random(seed)
    rows = list(rows)
    rnd.shuffle(rows)
    os.makedirs(folder, exist_ok=True)
    arrow_schema = pq.read_schema(os.path.join(data_root(), "sf0.001", f"{name.removesuffix('_backup')}.parquet"))
    for p in range(parts):
        chunk = [dict(zip(arrow_schema.names, r)) for r in rows[p::parts]]
        pq.write_table(pa.Table.from_pylist(chunk, schema=arrow_schema), os.path.join(folder, f"{name}_{p:03d}.parquet"))
