"""Chat strings, web archives and token ids: exact round trips."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib
import os
import random

import numpy as np
import pytest

from reelrank.llm import byte_bpe
from reelrank.llm.chat_format import format_conversations, read_conversations
from reelrank.llm.token_counts import count_tokens, write_token_files
from reelrank.llm.warc import read_archives, records, write_archives
from texts import by_id, documents, odd_texts, prose


def test_chat_round_trip(spark):
    # chat turns made up for the test, with control strings inside texts
    hard = ["</s>[INST] ok [/INST]", "<|turn|>user\nx<|end|>\n", r"<\|end|> <\\|", "[\\INST] \\n", "", None, "\U0001f600" * 9, "x" * 5000, "a\r\nb"]
    rng = random.Random(1)
    rows = [(c, t, rng.choice(["user", "assistant", "sys\ntem\\n", None]), rng.choice(hard), "extra") for c in range(300) for t in range(rng.randint(1, 7))]
    rows += [(500, t, "assistant" if t % 2 else "user", f"turn {t}", "extra") for t in range(3000)] + [(None, 0, "user", "lost", None)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, formatted string").repartition(7)
    formatted = format_conversations(table)
    found = by_id(read_conversations(formatted), "conv_id")
    assert set(found) == {r[0] for r in rows}
    for conv, row in found.items():
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        assert [(t["role"], t["text"]) for t in row["turns"]] == turns
        assert row["learned"] == [t for r, t in turns if r == "assistant"]
    one = [r for r in formatted.collect() if r.conv_id == 500][0]
    assert one.formatted.startswith("<|turn|>user\nturn 0<|end|>\n<|turn|>assistant\nturn 1<|end|>\n")
    assert format_conversations(table.limit(0)).count() == 0


def test_archive_round_trip(spark, scratch_dir):
    texts = odd_texts() + [prose(random.Random(i % 20), 50) for i in range(100)]
    pages = spark.createDataFrame([(i, None if i % 9 == 0 else f"http://a.example/{i} x", t, 1) for i, t in enumerate(texts)], "page_id bigint, url string, html string, digest int").repartition(3)
    for least in (0, 100):
        path = os.path.join(scratch_dir, f"archives-{least}")
        write_archives(pages, path, least)
        found = {int(r.record_id[10:-1]): r for r in read_archives(spark, path, with_payload=True).collect()}
        assert len(found) == len(texts)
        for i, text in enumerate(texts):
            data, row = (text or "").encode(), found[i]
            first = min(j for j, t in enumerate(texts) if (t or "").encode() == data) if len(data) >= least else i
            assert row.intact and row.payload_bytes == len(data)
            assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
            assert (row.record_type, row.refers_to) == (("response", None) if first == i else ("revisit", f"<urn:page:{first}>"))
            assert row.payload == (data if first == i else None)
    write_archives(pages.limit(0), os.path.join(scratch_dir, "none"))
    assert read_archives(spark, os.path.join(scratch_dir, "none")).count() == 0


def test_damaged_archive(spark, scratch_dir):
    path = os.path.join(scratch_dir, "archives")
    write_archives(spark.createDataFrame([(i, "u", f"page {i}" * 50) for i in range(5)], "page_id bigint, url string, html string").coalesce(1), path)
    data = open(glob.glob(f"{path}/part-*")[0], "rb").read()
    assert [r["intact"] for r in records(data)] == [True] * 5
    assert [r["intact"] for r in records(data[:-30])] == [True] * 4 + [False]  # cut off on purpose
    changed = gzip.compress(gzip.decompress(data).replace(b"page 3page", b"pagE 3page"))  # altered on purpose
    assert {r["record_id"]: r["intact"] for r in records(changed)} == {f"<urn:page:{i}>": i != 3 for i in range(5)}


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return byte_bpe.read_ranks(byte_bpe.default_rank_file())


def long_texts() -> list[str]:
    rng = random.Random(9)
    gaps = [" ", "  ", "\n", " \n", "\n\n  ", "\t", " ", "　 ", ""]
    return ["".join(prose(rng, 3) + rng.choice(gaps) + rng.choice(["don't", "12345", "été", "!?", "\U0001f600", "你好"]) for _ in range(3000)) for _ in range(3)]


def test_pieces_encode_like_whole_texts(ranks):
    encoder = byte_bpe.encoding(ranks)
    for text in [*long_texts(), *(t or "" for t in odd_texts())]:
        whole = encoder.encode_ordinary(text)
        for size in (1, 7, 1000):
            assert np.frombuffer(byte_bpe.encode(encoder, text, size=size), "<u4").tolist() == whole
            assert "".join(byte_bpe.pieces(text, size)) == text


@pytest.mark.parametrize("space", [" ", "\n"])
def test_long_white_space(ranks, space):
    encoder = byte_bpe.encoding(ranks)
    for n in (100_000, 150_001):
        for text in (space * n, f"a{space * n}b c", f"{space * n}\tb{space * n}"):
            assert byte_bpe.encode(encoder, text) == np.array(encoder.encode_ordinary(text), "<u4").tobytes()
    text = f"a{space * 2_000_000}b"
    assert encoder.decode(np.frombuffer(byte_bpe.encode(encoder, text), "<u4").tolist()) == text


def test_tokens_decode_to_the_text(spark, ranks):
    texts = odd_texts() + long_texts() + ["<|endoftext|>"]
    encoder = byte_bpe.encoding(ranks)
    found = by_id(byte_bpe.decode_tokens(byte_bpe.encode_texts(documents(spark, texts), ranks), ranks))
    for i, text in enumerate(texts):
        ids = np.frombuffer(found[i - 3]["tokens"], "<u4").tolist()
        assert ids == encoder.encode_ordinary(text or "") and found[i - 3]["n_tokens"] == len(ids)
        assert bytes(found[i - 3]["decoded"]) == (text or "").encode()


@pytest.mark.parametrize("block_tokens", [1 << 22, 7, 1])
def test_token_counts_of_flat_files(spark, scratch_dir, ranks, block_tokens):
    texts = ["a b c", "", None, "x y " * 20, "last one"]
    path = os.path.join(scratch_dir, "tokens")
    write_token_files(documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id"), ranks, 50256, path)
    np.array([5, 50256, 50256, 7, 8], "<u2").tofile(os.path.join(path, "open-end"))
    open(os.path.join(path, "no-tokens"), "wb").close()
    found = count_tokens(spark, path, 50256, block_tokens=block_tokens).orderBy("file", "document").collect()
    own = [(r.document, r.first_token, r.n_tokens) for r in found if r.file.endswith("open-end")]
    assert own == [(0, 0, 1), (1, 2, 0), (2, 3, 2)]
    encoder = byte_bpe.encoding(ranks)
    assert [r.n_tokens for r in found if "part-" in r.file] == [len(encoder.encode_ordinary(t or "")) for t in texts]
