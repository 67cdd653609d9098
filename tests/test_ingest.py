"""Dirty text exports are typed and cleaned the same with ANSI casts on or off."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F
from reelrank.operators import ratings as rat

CATALOG_CSV = '''movieId,title,extra
10,"Harbor, The (1999)",x
20,Night Harbor (2003),x
20,Second Title (2003),x
30,"The ""Big"" One, Again (2001)",x
40,Orchard (1999),x
50," ORCHARD (1999) ",x
60,,x
70,Unrated (2020),x
oops,Bad Id (2000),x
'''

RATINGS_CSV = '''userId,movieId,rating,extra
1,10,4.0,x
1,10,5.0,x
1,20,3.5,
2,30,1.0,x
2.9,40,2.0,x
3,50,4.5,x
3,60,0.5,x
4,99,5.0,x
abc,10,3.0,x
3000000000,10,3.0,x
3,,3.0,x
3,20,NaN,x
3,20,,x
'''


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", old)


def test_ratings_are_not_shuffled_to_find_their_items(spark):
    """Whatever the size of the catalog, ids at the edges of a group of 64 too."""
    ids = [-(2**31), -65, -64, -1, 0, 63, 64, 2**31 - 1]
    keys = spark.createDataFrame([(i,) for i in ids], "item_id int")
    near = {i + d for i in ids for d in (-1, 0, 1)} - {-(2**31) - 1, 2**31}
    typed = spark.createDataFrame([(1, i, 4.0) for i in near] + [(1, None, 4.0)], "user_id int, item_id int, rating double")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        clean = rat.clean_ratings(typed, keys)
        assert sorted(r.item_id for r in clean.collect()) == ids
        assert "SortMergeJoin" not in clean._jdf.queryExecution().executedPlan().toString()
        assert {r.item_id for r in rat.unknown_item_ratings(typed, keys).collect()} == near - set(ids)
        assert {r.reason: r.n_rows for r in rat.reject_report(typed, keys).collect()} == {"ok": len(ids), "bad_item": 1, "unknown_item": len(near) - len(ids)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


@pytest.mark.parametrize(
    "text, expected",
    [(" 20 ", 20), ("20.0", 20), ("-52", -52), ("+7", 7), ("2.9", 2), ("tt0012", None), ("1e3", None),
     ("3000000000", None), ("2147483647", 2147483647), ("", None), ("n/a", None), (".5", None), ("\t15\n", 15)],
)
def test_id_parsing(spark, text, expected):
    from reelrank.functions import parse_int_id

    got = spark.createDataFrame([(text,)], "s string").select(parse_int_id("s").alias("v")).first().v
    assert got == expected


@pytest.mark.parametrize(
    "text, expected",
    [("4.5", 4.5), ("4.5 ", 4.5), ("4,5", None), ("four", None), ("", None), (None, None), ("-1.0", -1.0),
     ("7.5", 7.5), ("Infinity", float("inf")), ("1e1", 10.0), ("4.5d", None)],
)
def test_rating_parsing(spark, text, expected):
    from reelrank.functions import parse_double

    got = spark.createDataFrame([(text,)], "s string").select(parse_double("s").alias("v")).first().v
    assert got == expected


def test_nan_rating_is_incomplete(spark):
    from reelrank.functions import parse_double

    df = spark.createDataFrame([("NaN",), ("nan",)], "s string").select(parse_double("s").alias("v"))
    assert df.where(F.isnan("v")).count() == 2


def test_fast_parse_equals_grammar_parse(spark):
    """The canonical-text shortcut gives exactly what the grammar alone gives."""
    import random

    from reelrank.functions import parse_double, parse_int_id, parse_long
    from reelrank.functions.parsing import _DOUBLE_TEXT, _INT_TEXT

    rnd = random.Random(7)
    texts = ["-0", "007", "+0", "0", "-2147483648", "2147483648", "9223372036854775807", "12.", "1.0E10",
             "-Infinity", "+Infinity", "NaN", "-NaN", "inf", "0.50", ".5", "5.", "1e-5", "1.0E-5", " 3", "3 ",
             "\u00034", "4\u0000", "1_000", "0x10", "٣", "4.5f", "4.5D", "  -1.5e+3  "]
    texts += [str(rnd.randint(-10**12, 10**12)) for _ in range(300)]
    texts += [repr(rnd.uniform(-1e6, 1e6)) for _ in range(300)]
    texts += [f"{rnd.randint(0, 10)}.{rnd.randint(0, 99)}" for _ in range(100)]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    trimmed = F.regexp_replace("s", r"^\s+|\s+$", "")
    got = df.select(
        "s",
        parse_int_id("s").alias("i"),
        F.regexp_extract("s", _INT_TEXT, 1).try_cast("int").alias("i_ref"),
        parse_long("s").alias("l"),
        F.regexp_extract("s", _INT_TEXT, 1).try_cast("long").alias("l_ref"),
        parse_double("s").alias("d"),
        F.when(trimmed.rlike(_DOUBLE_TEXT), trimmed.try_cast("double")).alias("d_ref"),
    ).collect()
    for r in got:
        assert r.i == r.i_ref and r.l == r.l_ref, r.s
        assert (r.d == r.d_ref) or (r.d != r.d and r.d_ref != r.d_ref) or (r.d is None and r.d_ref is None), r.s


def test_rating_text_is_parsed_once(spark):
    raw = spark.createDataFrame([("1", "2", "4.0", "5")] * 3, "userId string, movieId string, rating string, timestamp string")
    clean = rat.finite(rat.complete(rat.typed_ratings(raw)))
    plan = clean._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "try_cast" in line]
    assert clean.count() == 3


@pytest.mark.parametrize("report", ["rerated", "genres"])
def test_ratings_are_dealt_out_before_they_are_grouped_by_pair(spark, report):
    clean = spark.createDataFrame([(1, 2, 4.0), (1, 2, 3.0), (1, 3, 3.0)], "user_id int, item_id int, rating double")
    assert rat.by_pair(clean, 30 * rat.PAIR_ROWS).rdd.getNumPartitions() == 30
    genres = spark.createDataFrame([(2, "Drama"), (3, "War")], "item_id int, genre string")
    found = rat.rerated_pairs(clean, 3) if report == "rerated" else rat.genre_preferences(clean, genres, 3)
    assert "RepartitionByExpression [user_id" in found._jdf.queryExecution().optimizedPlan().toString()
    expected = {(1, 2, 2, 2, 3.0, 4.0)} if report == "rerated" else {(1, "Drama", 2, 2 / 3, 3.5), (1, "War", 1, 1 / 3, 3.0)}
    assert {tuple(r) for r in found.collect()} == expected


def test_pairs_are_dealt_out_again_for_the_genre_join(spark, monkeypatch):
    monkeypatch.setattr(rat, "PAIR_ROWS", 10)
    clean = spark.range(3000).selectExpr("int(id % 50) user_id", "int(id % 60) item_id", "3D rating")
    genres = spark.range(60).selectExpr("int(id) item_id", "'Drama' genre")
    name = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(name, "-1")  # as with a large catalog
    try:
        found = rat.genre_preferences(clean, genres, 3000)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"hashpartitioning\(item_id#\d+, 300\)", plan)
        assert {(r.n_ratings, r.share, r.mean_rating) for r in found.collect()} == {(60, 1.0, 3.0)}
    finally:
        spark.conf.unset(name)
