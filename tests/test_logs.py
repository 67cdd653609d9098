"""Streams over tables stored as folders, favorite periods, picks and reasons."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import data_root, diff
from reelrank.operators import favorites as fav
from reelrank.plans import picks, serving

TABLES = {"favorite_edits": 3, "movie_ratings": 3, "title_queries": 2, "rec_requests": 2, "movie_catalog": 1, "movie_vectors": 1}


@pytest.fixture(scope="module")
def folder_tables(spark, small_dir, tmp_path_factory):
    """The small tables as folders of part files, some rows delivered twice
    and in another order."""
    folder = str(tmp_path_factory.mktemp("folders"))
    for name, parts in TABLES.items():
        table = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        if name == "favorite_edits":
            table = table.union(table.where("seq % 7 = 0"))
        table.repartition(parts).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_favorite_periods(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    edits = [(1, "add", 10), (2, "add", 10), (3, "clear", None), (4, "add", 10), (5, "add", 20), (6, "remove", 20), (7, "remove", 20), (8, "add", None)]
    rows = [(s, 1, op, i, start + dt.timedelta(hours=s)) for s, op, i in edits]
    found = fav.favorite_periods(spark.createDataFrame(rows + rows[:4], "seq bigint, user_id int, op string, item_id int, event_time timestamp"))
    assert sorted(tuple(r) for r in found.select("item_id", "added_seq", "ended_seq", F.hour("ended_at"), "ended_by").collect()) == [
        (10, 1, 3, 3, "clear"), (10, 4, None, None, None), (20, 5, 6, 6, "remove"),
    ]


def test_first_picks(spark):
    hits = spark.createDataFrame([(1, 1, 10), (1, 2, 20), (2, 1, 30)], "query_id bigint, hit_rank int, item_id int")
    when = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    log = [(5, 1, 9, when[0]), (6, 1, 2, when[1]), (6, 1, 2, when[1]), (7, 1, 1, when[1]), (8, 2, None, when[0]), (9, 3, 1, when[0])]
    found = picks.first_picks(spark.createDataFrame(log, "pick_id bigint, query_id bigint, hit_rank int, picked_at timestamp"), hits)
    assert [tuple(r) for r in found.collect()] == [(1, 2, 20)]


def test_reasons_belong_to_recommendations(spark, small_dir):
    recs = {(r.user_id, r.rec_rank): r for r in serving.recommend_from_favorites(spark, small_dir).collect()}
    held = {(r.user_id, r.item_id) for r in serving.favorites_current(spark, small_dir).collect()}
    reasons = serving.recommendation_reasons(spark, small_dir).collect()
    assert {(r.user_id, r.rec_rank) for r in reasons} == set(recs)
    usable = {r.user_id: r.n_favorites for r in serving.profile_vectors(spark, small_dir).collect()}
    for r in reasons:
        rec = recs[r.user_id, r.rec_rank]
        assert rec.item_id == r.item_id and (r.user_id, r.reason_item_id) in held
        assert rec.score / usable[r.user_id] <= r.contribution + 1e-9 and r.contribution <= rec.score + 1e-9


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_recall_of_approximate_search(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    for exact, approximate, key, item in (
        (serving.recommend_from_favorites, serving.approx_recommend_from_favorites, "user_id", "item_id"),
        (serving.items_like_each_item, serving.approx_items_like_each_item, "item_id", "other_item_id"),
    ):
        best = {(r[key], r[item]) for r in exact(spark, data_dir).collect()}
        found = {(r[key], r[item]) for r in approximate(spark, data_dir).collect()}
        assert len(found) == len(best) and len(best & found) >= 0.9 * len(best)
