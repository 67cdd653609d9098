"""Byte-level BPE encoding and decoding of whole texts with tiktoken."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

#: The pattern that splits texts before merging, as published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 100_000
#: Before white space that follows a non-space character the pattern always
#: splits, and a piece that starts there splits as it would in the whole text.
SAFE_BOUNDARY = re.compile(r"(?<=\S)(?=[ \n])")
#: White space as the split pattern's engine knows it, which overflows its stack
#: on runs of about a million characters.
SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_SPACE = re.compile(f"(?<!{SPACE}){SPACE}{{{PIECE_CHARS},}}")


def read_ranks(path: str) -> bytes:
    """A rank file's content; ``path`` names the file on the driver's machine."""
    with open(path, "rb") as file:
        return file.read()


def default_rank_file() -> str:
    """The 50k vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoding(ranks: bytes):
    """A tiktoken encoding without special tokens."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text at safe boundaries into pieces of about ``size``
    characters; what has no such boundary stays whole."""
    at = 0
    while len(text) - at > size:
        cut = SAFE_BOUNDARY.search(text, at + size)
        if cut is None:
            break
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def encode(encoder, text: str, kind: str = "<u4", size: int = PIECE_CHARS) -> bytes:
    """The token ids of ``text`` as packed little-endian integers.

    Very long white space is merged without the split pattern, by its rule:
    the last character before other text belongs to what follows."""
    packed, at = [], 0
    for run in LONG_SPACE.finditer(text) if len(text) >= PIECE_CHARS else ():
        end = run.end() - (run.end() < len(text))
        packed += [np.array(encoder.encode_ordinary(p), kind).tobytes() for p in pieces(text[at : run.start()], size)]
        packed.append(np.array(encoder._encode_single_piece(text[run.start() : end]), kind).tobytes())
        at = end
    packed += [np.array(encoder.encode_ordinary(p), kind).tobytes() for p in pieces(text[at:], size)]
    return b"".join(packed)


def encode_texts(docs: DataFrame, ranks: bytes, kind: str = "<u4") -> DataFrame:
    """``doc_id, n_tokens, tokens`` for every row of ``docs``.

    ``tokens`` holds the ids as packed little-endian unsigned integers of the
    NumPy type ``kind``.  Strings that look like special tokens are ordinary
    text.  A null or empty text has no tokens; an empty table gives an empty
    result; columns other than ``doc_id`` and ``text`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    width = np.dtype(kind).itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                tokens = [encode(encoder, text.as_py() or "", kind) for text in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([len(t) // width for t in tokens], pa.int64()), pa.array(tokens, pa.binary())], ["doc_id", "n_tokens", "tokens"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, n_tokens bigint, tokens binary")


def decode_tokens(encoded: DataFrame, ranks: bytes, kind: str = "<u4") -> DataFrame:
    """``encoded`` (with ``tokens`` as :func:`encode_texts` packs them) plus
    ``decoded``, the raw bytes that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = [line.split() for line in shared.value.splitlines() if line]
        table = pa.array([base64.b64decode(a) for a, _ in sorted(pairs, key=lambda p: int(p[1]))], pa.binary())
        lengths = np.diff(np.frombuffer(table.buffers()[1], np.int32, len(table) + 1))
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                packed = part.column("tokens")
                ids = np.frombuffer(b"".join(packed.to_pylist()), kind)
                counts = np.array([len(t.as_buffer()) for t in packed], np.int64) // np.dtype(kind).itemsize
                flat = table.take(pa.array(ids))
                ends = np.concatenate([[0], np.cumsum(lengths[ids], dtype=np.int64)])[np.concatenate([[0], np.cumsum(counts)])]
                decoded = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends.astype(np.int32)), flat.buffers()[2]])
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("decoded", BinaryType())]))
