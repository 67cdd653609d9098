"""The operators over whole tables of a data folder, one function each.

Every function takes the session and the folder and returns one row for each
document, page or find.  Long results such as texts and token ids are given
as digests, so runs can be compared without storing them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.byte_bpe import decode_tokens, default_rank_file, encode_texts, read_ranks
from reelrank.llm.decontamination import benchmark_leaks
from reelrank.llm.exact_dedup import exact_duplicates
from reelrank.llm.language_id import identify_language, learn_profiles, training_sample
from reelrank.llm.license_scan import license_summary
from reelrank.llm.minhash_join import minhash_groups
from reelrank.llm.ngram_join import ngram_jaccard_groups
from reelrank.llm.secret_scan import secret_summary
from reelrank.llm.token_alignment import align_tokens, link_strengths
from reelrank.llm.warc import read_archives, write_archives
from reelrank.sources.snapshots import stored
from reelrank.sources.tables import fresh_dir, read_table

LEAST_REVISIT_BYTES = 0


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 4-word shingles agree to 85%."""
    return ngram_jaccard_groups(read_table(spark, data_dir, "documents"), k=4, percent=85)


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens."""
    return secret_summary(read_table(spark, data_dir, "documents"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which copy stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_passages_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with how much of it they hold."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, with profiles learned from three quarters of
    the labelled documents; ``held_out`` marks the last quarter, on which the
    accuracy can be measured."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_language(docs, learn_profiles(training_sample(docs.where(~held_out))))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files in the shared folder and return the
    archives' records, as a sequential read finds them."""
    path = fresh_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path, LEAST_REVISIT_BYTES)
    page = lambda c: F.regexp_extract(c, r"(-?\d+)>$", 1).cast("bigint")
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "target_uri", "intact"
    )


def tokenized_documents(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode every document, decode it again and give digests of both."""
    ranks = read_ranks(rank_file or default_rank_file())
    both = decode_tokens(encode_texts(read_table(spark, data_dir, "documents"), ranks), ranks)
    return both.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def licenses_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in each document."""
    return license_summary(read_table(spark, data_dir, "documents"))


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 5-word shingles agree to 85%, and which document of each stays."""
    return minhash_groups(read_table(spark, data_dir, "documents"), k=5, percent=85)


def aligned_documents(spark: SparkSession, data_dir: str, rank_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """Align the tokens of a byte-level and a SentencePiece vocabulary in every document."""
    pieces = read_ranks(piece_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    aligned = align_tokens(read_table(spark, data_dir, "documents"), read_ranks(rank_file or default_rank_file()), pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = stored(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times"), "aligned")
    return aligned.drop("pairs", "times").join(link_strengths(aligned), "doc_id")
