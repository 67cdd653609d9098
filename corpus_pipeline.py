"""From raw documents to training tokens.

Each stage takes the documents that the one before it kept, written as
Parquet in the cluster's shared folder, so a stage that fails can be run again
from there:

1. language: documents without a recognizable language go.
2. exact duplicates: of equal texts one stays.
3. near duplicates: of each group of similar texts one stays.
4. benchmark leaks: documents that hold a benchmark item go.
5. tokens: the rest is encoded.

All stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.byte_bpe import decode_tokens, default_rank_file, encode_texts, read_ranks
from reelrank.llm.decontamination import benchmark_leaks
from reelrank.llm.exact_dedup import exact_duplicates
from reelrank.llm.language_id import UNDETERMINED, identify_language, learn_profiles, training_sample
from reelrank.llm.ngram_join import ngram_jaccard_groups
from reelrank.sources.snapshots import stored
from reelrank.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language is undetermined: those without letters.
    Without labelled documents to learn from, all that have letters stay."""
    profiles = stored(learn_profiles(training_sample(docs)), "profiles")
    if profiles.isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs, profiles)
    return docs.join(found.where(F.col("lang_pred") == UNDETERMINED).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts keep the document with the smallest id."""
    return docs.join(exact_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near duplicates (80% of five-word shingles) keep the one with the smallest id."""
    groups = ngram_jaccard_groups(docs, k=5, percent=80)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    leaks = benchmark_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, n_tokens, tokens, text``: the packed token ids, and the text
    that they decode to."""
    ranks = read_ranks(default_rank_file())
    return decode_tokens(encode_texts(docs, ranks), ranks).select("doc_id", "n_tokens", "tokens", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", keep_first_copies),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
