"""Texts for the tests of this folder.  All of them are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

COMMON = "the of and to in that is was it for on with as by at".split()


def word(rng: random.Random) -> str:
    return "".join(rng.choice(["an", "er", "ti", "on", "st", "re", "ou", "la", "mi", "ko", "zu"]) for _ in range(rng.randint(2, 4)))


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(COMMON) if rng.random() < 0.4 else word(rng) for _ in range(n))


def changed(rng: random.Random, text: str, n: int) -> str:
    """``text`` with ``n`` words replaced."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), min(n, len(words))):
        words[i] = word(rng)
    return " ".join(words)


def odd_texts() -> list[str | None]:
    return [None, "", " ", "\t\n", "a", "A", "a b c", "A  b\tc", "\x00", "éè \U0001f600 x", " ", "word " * 3000, "x" * 70_000, "1234 5678", "a b"]


def documents(spark: SparkSession, texts: list[str | None], first_id: int = -3) -> DataFrame:
    """The texts with ids from ``first_id`` on, over several partitions, and
    with columns whose names the operators may use themselves."""
    rows = [(i + first_id, t, 1, "x", 2.5, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n int, signature string, tokens double, keep_id string").repartition(5)


def by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    rows = [r.asDict(recursive=True) for r in df.collect()]
    out = {r[key]: r for r in rows}
    assert len(out) == len(rows)
    return out
