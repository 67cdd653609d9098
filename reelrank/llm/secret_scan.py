"""Secrets in texts: known patterns, and strings of high entropy.

Everything here is Spark SQL expressions.  Patterns find assignments to
secret-like names, access keys and long hexadecimal strings.  Other candidate
strings are judged by the Shannon entropy of a window that slides over them:
each step updates the entropy from the counts of the character that leaves
and the one that enters.  What counts as high depends on the characters the
string is made of, and known harmless strings are passed over.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern and the test that a match must pass, in the order in which equal starts are listed.
PATTERNS = [
    ("assign", ASSIGN, lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 6),
    ("access", r"AKIA[A-Z0-9]{16,}", None),
    ("hex", r"[0-9a-f]{24,}", None),
]
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Character classes of candidates with the least entropy (bits per character) of a secret; the first that fits counts.
CLASSES = [(r"^[0-9a-fA-F-]+$", 3.0), (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/_=-]+$", 3.7), (r"^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9+/_=-]+$", 3.6)]
#: Harmless strings: placeholders, digits or hyphens only, and the digests of empty input.
ALLOWED = [r"(?i)example|sample|placeholder|x{8,}", r"^[0-9_=+/-]+$", r"^d41d8cd98f00b204e9800998ecf8427e$", r"^da39a3ee5e6b4b0d3255bfef95601890afd80709$", r"^e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855$"]


def top_window_entropy(text: Column, width: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of ``width``
    consecutive characters of ``text``; 0 for a shorter text."""
    part = lambda n: F.when(n > 0, n * F.log2(n)).otherwise(0.0)  # a count's share in the sum that entropy is made from
    count = lambda window, char: F.length(window) - F.length(F.replace(window, char, F.lit("")))

    def step(state: Column, i: Column) -> Column:
        enters, leaves = F.substring(text, i, 1), F.substring(text, i - width, 1)
        stays = F.when(i > width, F.substring(text, i - width + 1, width - 1)).otherwise(F.substring(text, F.lit(1), i - 1))
        left = F.when(i > width, part(count(stays, leaves)) - part(count(stays, leaves) + 1)).otherwise(0.0)
        total = state["total"] + left + part(count(stays, enters) + 1) - part(count(stays, enters))
        entropy = F.when(i >= width, math.log2(width) - total / width).otherwise(0.0)
        return F.struct(total.alias("total"), F.greatest(state["top"], entropy).alias("top"))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("top"))
    return F.when(F.length(text) >= width, F.aggregate(F.sequence(F.lit(1), F.length(text)), start, step, lambda s: s["top"])).otherwise(0.0)


def is_random(text: Column, allowed: list[str] = ALLOWED) -> Column:
    """Whether a candidate string looks random enough for a secret."""
    least = F.coalesce(*(F.when(text.rlike(pattern), F.lit(bits)) for pattern, bits in CLASSES))
    harmless = F.lit(False)
    for pattern in allowed:
        harmless = harmless | text.rlike(pattern)
    return F.when(harmless | least.isNull(), F.lit(False)).otherwise(top_window_entropy(text) >= least)


def secret_spans(docs: DataFrame, allowed: list[str] = ALLOWED) -> DataFrame:
    """``doc_id, kind, start, end, found`` for every secret in the texts.

    ``docs`` needs ``doc_id`` (unique integer) and ``text``.  ``start`` and
    ``end`` (exclusive) count code points and cover the whole match, with the
    name for ``assign``.  Matches of one kind do not overlap; kinds may.
    Null and empty texts have no secrets.  Only texts with a match go
    through a shuffle, and they leave their text behind.
    """
    kinds = [*PATTERNS, ("entropy", CANDIDATE, lambda m: is_random(m, allowed))]
    text = F.col("text")

    def matches(kind: str, pattern: str) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), F.length)
        return F.when(text.rlike(pattern), F.struct(F.lit(kind).alias("kind"), gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")))

    each = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.explode(F.array(*(matches(k, p) for k, p, _ in kinds))).alias("m")).where("m IS NOT NULL")
    rows = each.select("doc_id", "m.kind", F.posexplode(F.arrays_zip("m.gap", "m.found")).alias("i", "z")).select("doc_id", "kind", "i", "z.gap", "z.found").where("found IS NOT NULL")
    rows = rows.withColumn("length", F.length("found"))
    before = Window.partitionBy("doc_id", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(before)
    placed = rows.select("doc_id", "kind", (end - F.col("length")).alias("start"), end.alias("end"), "found")
    passes = F.lit(True)
    for kind, _, test in kinds:
        if test is not None:
            passes = F.when(F.col("kind") == kind, test(F.col("found"))).otherwise(passes)
    return placed.where(passes)


def secret_summary(docs: DataFrame) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans`` for every row
    of ``docs``: the number of matches of each pattern, and all spans as
    ``kind:start:end`` in order, joined by commas.  ``base_sha256`` is the
    digest of such a list without the spans found by entropy."""
    order = {k: i for i, k in enumerate([*(k for k, *_ in PATTERNS), "entropy"])}
    place = F.coalesce(*(F.when(F.col("kind") == k, F.lit(i)) for k, i in order.items()))
    span = F.struct("start", place.alias("place"), F.concat_ws(":", "kind", "start", "end").alias("name"))
    found = secret_spans(docs).groupBy("doc_id").agg(
        *(F.count(F.when(F.col("kind") == k, 1)).alias(f"n_{k}") for k, *_ in PATTERNS), F.array_sort(F.collect_list(span)).alias("all")
    )
    joined = lambda spans: F.coalesce(F.array_join(F.transform(spans, lambda s: s["name"]), ","), F.lit(""))
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id")).join(found, "doc_id", "left").select(
        "doc_id", *(F.coalesce(f"n_{k}", F.lit(0)).cast("bigint").alias(f"n_{k}") for k, *_ in PATTERNS),
        F.sha2(joined(F.filter("all", lambda s: s["place"] < len(PATTERNS))), 256).alias("base_sha256"), joined(F.col("all")).alias("spans"),
    )
