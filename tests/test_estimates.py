"""Estimates and rates against exact counts over the test tables."""

from __future__ import annotations

import os

import numpy as np
import pytest

from compare import data_root
from reelrank.plans import inputs, reports, searching


@pytest.fixture(scope="module")
def folder() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def ratings(spark, folder):
    return inputs.clean_ratings(spark, folder).select("user_id", "item_id", "rating").toPandas()


def test_distinct_raters(spark, folder, ratings):
    exact = ratings.groupby("item_id").user_id.nunique()
    found = reports.approx_distinct_raters_per_item(spark, folder).toPandas().set_index("item_id").n_users_est
    assert set(found.index) == set(exact.index)
    off = (found - exact).abs() / exact
    assert (off[exact <= 100] == 0).all()
    assert (off <= 0.05).mean() >= 0.95


def test_quartiles(spark, folder, ratings):
    finite = ratings[np.isfinite(ratings.rating)]
    found = reports.approx_rating_quantiles(spark, folder).toPandas().set_index("item_id")
    own = {item: np.sort(rows.rating.to_numpy()) for item, rows in finite.groupby("item_id")}
    assert set(found.index) == set(own)
    for item, row in found.iterrows():
        n = len(own[item])
        assert row.n_ratings == n
        for share, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            first, last = np.searchsorted(own[item], [value, value], "left")[0] + 1, np.searchsorted(own[item], value, "right")
            allowed = max(1, 0.01 * n)
            assert first <= last and first - allowed <= share * n + 1 and last + allowed >= share * n


def test_heavy_hitters(spark, folder):
    typed = inputs.typed_ratings(spark, folder).select("user_id", "item_id", "rating").toPandas().dropna()
    exact, n = typed.groupby("item_id").size(), len(typed)
    found = reports.approx_heavy_hitter_items(spark, folder).toPandas().set_index("item_id").n_ratings_est
    assert set(exact[exact >= 0.01 * n].index) <= set(found.index) <= set(exact[exact >= 0.005 * n].index)
    assert ((found - exact[found.index]).abs() <= 0.001 * n).all()


def test_hits_added_to_favorites_within_an_hour(spark, folder):
    hits = searching.search_titles(spark, folder).select("query_id", "item_id").toPandas()
    asked = inputs.queries(spark, folder).select("query_id", "user_id", "asked_at").toPandas()
    adds = inputs.edits(spark, folder).where("op = 'add' AND item_id IS NOT NULL").select("user_id", "item_id", "event_time").toPandas()
    both = hits.merge(asked, on="query_id").merge(adds, on=["user_id", "item_id"])
    wait = (both.event_time - both.asked_at).dt.total_seconds()
    added = both[(wait > 0) & (wait <= 3600)].groupby("query_id").item_id.nunique()
    found = searching.search_to_favorite_conversion(spark, folder).toPandas().set_index("query_id")
    assert found.n_hits.to_dict() == hits.groupby("query_id").size().to_dict()
    assert found.n_added[found.n_added > 0].to_dict() == added.to_dict()
