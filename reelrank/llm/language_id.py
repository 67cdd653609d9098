"""Language identification by rank-order profiles of character n-grams.

A language's profile is its most frequent letter n-grams in order.  A text
gets the language whose profile is nearest by out-of-place distance: the sum,
over the text's own most frequent n-grams, of how far each one's rank is from
its rank in the profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 300
TRAINING_DOCS = 1000
UNDETERMINED = "und"
CHUNK_CHARS = 1 << 20


def letter_table() -> np.ndarray:
    """For every code point, itself if it is a letter, else a space."""
    codes = np.arange(0x110000, dtype=np.uint64)
    codes[[not chr(c).isalpha() for c in range(0x110000)]] = 32
    return codes


def gram_counts(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 1- to 3-grams of the words of ``text``, each word with a space on
    either side, and how often each occurs; the whole text counts."""
    text = f" {text.lower()}  "
    grams, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for at in range(0, len(text) - 2, CHUNK_CHARS):
        c = letters[np.frombuffer(text[at : at + CHUNK_CHARS + 2].encode("utf-32-le", "surrogatepass"), np.uint32)]
        a, b, z = c[:-2], c[1:-1], c[2:]
        pair = (a << np.uint64(21)) | b
        inner = b != 32
        found = np.concatenate([b[inner], pair[(a != 32) | inner], ((pair << np.uint64(21)) | z)[inner]])
        new, n = np.unique(found, return_counts=True)
        if len(grams):
            new, place = np.unique(np.concatenate([grams, new]), return_inverse=True)
            n = np.bincount(place, np.concatenate([counts, n])).astype(np.int64)
        grams, counts = new, n
    return grams, counts


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """``lang, gram, place``: the ``size`` most frequent n-grams of each
    language in ``labelled`` (``text, lang``), from place 0.  Rows without a
    language or text teach nothing; ties go to the smaller n-gram."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in batches:
            by_lang: dict[str, list] = {}
            for lang, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "text"))):
                by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                grams, counts = gram_counts(" ".join(texts), letters)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts)], ["lang", "gram", "n"])

    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    totals = rows.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    return totals.select("lang", "gram", place.alias("place")).where(F.col("place") < size)


def training_sample(docs: DataFrame, per_language: int = TRAINING_DOCS) -> DataFrame:
    """At most ``per_language`` labelled rows of each language, chosen by a
    hash of ``doc_id``.  The chosen ids are few, so they are broadcast."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", F.row_number().over(order).alias("n"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen.where(F.col("n") <= per_language).select("doc_id", "lang")), "doc_id")


def identify_language(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``.

    Only ``text`` decides.  ``score`` is 1 for n-grams in exactly the order of
    the profile and 0 for none in common.  A text that is null or has no
    letter is ``und`` with score 0, as is every text if there are no profiles.
    Equal distances go to the first language in alphabetical order.
    ``profiles`` (see :func:`learn_profiles`) holds a few hundred rows for
    each language and is collected.
    """
    known = profiles.toPandas()
    languages = sorted(known["lang"].unique())
    grams = np.unique(known["gram"].to_numpy(np.int64).view(np.uint64))
    size = int(known["place"].max()) + 1 if len(known) else 1
    places = np.full((len(grams) + 1, len(languages)), -1, np.int32)
    places[np.searchsorted(grams, known["gram"].to_numpy(np.int64).view(np.uint64)), [languages.index(x) for x in known["lang"]]] = known["place"]
    model = docs.sparkSession.sparkContext.broadcast((languages, grams, places, size))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, grams, places, size = model.value
        letters = letter_table()
        for batch in batches:
            found, scores = [], []
            for text in batch.column("text"):
                own, counts = gram_counts(text.as_py() or "", letters)
                if not len(own) or not languages:
                    found.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                own = own[np.lexsort((own, -counts))[:size]]
                at = np.searchsorted(grams, own)
                at[grams[np.minimum(at, len(grams) - 1)] != own] = len(grams)
                theirs = places[at]
                apart = np.where(theirs < 0, size, np.abs(theirs - np.arange(len(own))[:, None])).sum(axis=0)
                best = int(apart.argmin())
                found.append(languages[best])
                scores.append(1 - float(apart[best]) / (size * len(own)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(predict, "doc_id bigint, lang_pred string, score double")
