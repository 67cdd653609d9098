"""License phrases and notices in texts, found by diagonal voting.

The hash of every word pair of every text is joined with the word pairs of
the templates.  A copy of a template puts its matches on one diagonal (place
in the text minus place in the template), so matches are counted by diagonal.
Inserted or missing words move a copy to a neighbouring diagonal; such
diagonals are merged, and a span counts if enough of its template is there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.word_hashes import PUNCTUATION, WordHasher, grams, text_slices

#: Phrases that name a license: they count wherever their words stand in a row.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Opening notices of common licenses: they count when most of the words are there.
NOTICES = {
    "mit-notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "apache-notice": "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "bsd-notice": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
}
WORDS_IN_GRAM = 2
LEAST_VOTES, NEAR, LEAST_COVERAGE = 3, 3, 0.8


def templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """``gram, template, label, exact, template_grams, template_place``."""
    hasher, rows = WordHasher(PUNCTUATION), []
    for number, (text, label, exact) in enumerate([*((t, x, True) for t, x in phrases.items()), *((t, x, False) for x, t in notices.items())]):
        words, _ = hasher.by_text([text.encode()])
        own = grams(words, WORDS_IN_GRAM)[: 1 - WORDS_IN_GRAM].view(np.int64)
        rows += [(int(g), number, label, exact, len(own), i) for i, g in enumerate(own)]
    return spark.createDataFrame(rows, "gram bigint, template int, label string, exact boolean, template_grams int, template_place int")


def word_grams(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, place, gram`` for every word pair of every text; a
    text with fewer than two words has one row without a gram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(PUNCTUATION)
        for part, texts in text_slices(batches, "text", 2 << 20):
            words, bounds = hasher.by_text(texts)
            lengths = np.diff(bounds)
            counts = np.maximum(lengths - WORDS_IN_GRAM + 1, 1)
            owner = np.repeat(np.arange(len(texts)), counts)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            found = np.append(grams(words, WORDS_IN_GRAM), np.uint64(0))[np.minimum(bounds[owner] + place, len(words))]
            ids = part.column("doc_id").to_numpy()[owner]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(lengths[owner]), pa.array(place), pa.array(found.view(np.int64), mask=(lengths < WORDS_IN_GRAM)[owner])],
                ["doc_id", "n_words", "place", "gram"],
            )

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, n_words bigint, place bigint, gram bigint")


def license_spans(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """``doc_id, n_words, label, exact, first_word, last_word, coverage`` for
    each place where a license phrase or notice stands.

    ``docs`` needs ``doc_id`` (unique integer) and ``text``.  Words are runs
    of letters, digits and non-ASCII characters, A-Z taken as a-z, numbered
    from 0; ``last_word`` is included.  ``exact`` marks phrases, which match
    word for word; notices may differ in some words.  Every text has one row
    more with its ``n_words`` and no label; null is an empty text.  Rows
    repeated with the same text count once.
    """
    known = F.broadcast(templates(docs.sparkSession, phrases, notices))  # one row for each word pair of the templates
    hits = word_grams(docs).join(known, "gram", "left").where("template IS NOT NULL OR place = 0")
    sized = F.when(F.col("place") == 0, F.col("n_words"))
    votes = hits.groupBy("doc_id", "template", "label", "exact", "template_grams", (F.col("place") - F.col("template_place")).alias("diagonal")).agg(
        F.max(sized).alias("n_words"), F.collect_set("template_place").alias("covered"), F.min("place").alias("first"), F.max("place").alias("last")
    )
    n_votes = F.size("covered")  # a diagonal meets each place of a template once, however often a row is repeated
    enough = F.when(F.col("exact"), n_votes == F.col("template_grams")).otherwise(n_votes >= LEAST_VOTES)
    votes = votes.where("n_words IS NOT NULL").select("doc_id", "n_words").unionByName(votes.where(enough), allowMissingColumns=True)
    along = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    starts = F.col("template").isNull() | F.col("exact") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > NEAR, F.lit(True))
    merged = votes.withColumn("starts", starts.cast("int")).withColumn("copy", F.sum("starts").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    spans = merged.groupBy("doc_id", "template", "label", "exact", "template_grams", "copy").agg(
        F.max(F.when(F.col("template").isNull(), F.col("n_words"))).alias("n_words"), F.min("first").alias("first_word"), (F.max("last") + WORDS_IN_GRAM - 1).alias("last_word"),
        F.size(F.array_distinct(F.flatten(F.collect_list("covered")))).alias("found"),
    )
    coverage = F.col("found") / F.col("template_grams")
    return spans.where(F.col("template").isNull() | (coverage >= LEAST_COVERAGE)).select("doc_id", "n_words", "label", "exact", "first_word", "last_word", coverage.alias("coverage"))


def license_summary(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels,
    score`` for every row of ``docs``: how many license phrases it has, the
    smallest and largest start of one, the distinct labels of phrases and of
    all finds, and the best coverage (0 without a find)."""
    exact = F.col("exact")
    joined = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    return license_spans(docs).groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.count(F.when(exact, 1)).alias("n_base"),
        F.min(F.when(exact, F.col("first_word"))).alias("first_word"), F.max(F.when(exact, F.col("first_word"))).alias("last_word"),
        joined(F.when(exact, F.col("label"))).alias("base_labels"), joined("label").alias("labels"),
        F.coalesce(F.max("coverage"), F.lit(0.0)).alias("score"),
    )
