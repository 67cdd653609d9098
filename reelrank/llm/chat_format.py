"""Chat conversations as single training strings with a loss mask.

Each turn becomes ``<|turn|>role``, a line break, the text and ``<|end|>``
with a line break.  Strings that this or other chat templates use as controls
(``<|``, ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``) get one backslash more
after their first character when they stand inside a role or text, so they
cannot act as controls and the original can be read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>\n"
CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
ESCAPED = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\])")
ONE_TURN = re.compile(r"<\|turn\|>([^\n]*)\n(.*?)<\|end\|>\n", re.DOTALL)
NO_ID = -(1 << 63)
FORMATTED = "conv_id bigint, formatted string, loss_starts array<bigint>, loss_ends array<bigint>"


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def unescape_role(role: str) -> str:
    """A role stands on one line, so its line breaks and backslashes are escaped first."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def copy_segments(out: np.ndarray, starts: np.ndarray, source: np.ndarray, lengths: np.ndarray) -> None:
    """Copy consecutive segments of ``source`` to their places in ``out``."""
    begin = np.cumsum(lengths) - lengths
    out[np.repeat(starts - begin, lengths) + np.arange(len(source))] = source


def assemble(conv: np.ndarray, headers: pa.Array, texts: pa.Array, learned: np.ndarray) -> pa.RecordBatch:
    """Format sorted turns column by column: lengths give offsets, and headers
    and texts are scattered into one buffer that the result uses as it is."""

    def parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        column = pa.concat_arrays([column.cast(pa.large_binary())])
        offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
        return np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(offsets)

    end = np.frombuffer(END.encode(), np.uint8)
    head, head_lengths = parts(headers)
    body, body_lengths = parts(texts)
    total = head_lengths + body_lengths + len(end)
    start = np.cumsum(total) - total
    out = np.empty(int(total.sum()), np.uint8)
    copy_segments(out, start, head, head_lengths)
    copy_segments(out, start + head_lengths, body, body_lengths)
    copy_segments(out, start + head_lengths + body_lengths, np.tile(end, len(conv)), np.full(len(conv), len(end)))

    first = np.flatnonzero(np.concatenate([[True], conv[1:] != conv[:-1]]))
    offsets = np.append(start[first], len(out))
    strings = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(out)])
    turn = np.flatnonzero(learned)
    inside = (start + head_lengths)[turn] - np.repeat(offsets[:-1], np.diff(np.append(first, len(conv))))[turn]
    counts = pa.array(np.searchsorted(turn, np.append(first, len(conv))), pa.int32())
    spans = [pa.ListArray.from_arrays(counts, pa.array(x, pa.int64())) for x in (inside, inside + body_lengths[turn])]
    ids = pa.array(conv[first], mask=conv[first] == NO_ID)
    return pa.RecordBatch.from_arrays([ids, strings.cast(pa.string()), *spans], ["conv_id", "formatted", "loss_starts", "loss_ends"])


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """``conv_id, formatted, loss_starts, loss_ends`` for each conversation.

    ``turns`` needs ``conv_id, turn, role, text``; other columns are ignored.
    Turns go in order of ``turn`` (ties: role, then text), and repeated rows
    are repeated turns.  The loss mask holds the byte spans of the texts with
    the role ``learn_from``.  Null roles and texts count as empty; rows
    without ``conv_id`` form one conversation without id.  An empty table
    gives an empty result.
    """
    escape = lambda c: F.regexp_replace(F.coalesce(c, F.lit("")), CONTROL, r"$1\\$2$3")
    role = F.coalesce("role", F.lit(""))
    rows = turns.select(
        F.coalesce(F.col("conv_id").cast("bigint"), F.lit(NO_ID)).alias("conv_id"), "turn", role.alias("role"),
        F.concat(F.lit(TURN), escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))), F.lit("\n")).alias("header"), escape("text").alias("text"),
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish(table: pa.Table) -> pa.RecordBatch:
            table = table.combine_chunks()
            column = lambda c: pa.concat_arrays(table.column(c).chunks)
            return assemble(column("conv_id").to_numpy(), column("header"), column("text"), np.array(column("role").to_pylist(), object) == learn_from)

        waiting: list[pa.RecordBatch] = []  # of a conversation that may go on
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                ids = part.column("conv_id").to_numpy()
                cut = int(np.searchsorted(ids, ids[-1]))
                if waiting and (cut or waiting[-1].column("conv_id")[-1].as_py() != ids[0]):
                    yield finish(pa.Table.from_batches([*waiting, part.slice(0, cut)]))
                    waiting = []
                elif cut:
                    yield finish(pa.Table.from_batches([part.slice(0, cut)]))
                waiting.append(part.slice(cut))
        if waiting:
            yield finish(pa.Table.from_batches(waiting))

    return ordered.select("conv_id", "role", "header", "text").mapInArrow(run, FORMATTED)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``conv_id, turns, learned, formatted_chars``: the turns (``role, text``)
    read back from ``formatted`` strings, the texts under the loss mask, and
    the length of the string."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, learned, lengths = [], [], []
            for text, starts, ends in zip(*(batch.column(c).to_pylist() for c in ("formatted", "loss_starts", "loss_ends"))):
                turns.append([{"role": unescape_role(r), "text": unescape(t)} for r, t in ONE_TURN.findall(text)])
                lengths.append(len(text))
                data = text.encode()
                learned.append([unescape(data[a:b].decode()) for a, b in zip(starts, ends)])
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(turns, kind), pa.array(learned, pa.list_(pa.string())), pa.array(lengths, pa.int64())], ["conv_id", "turns", "learned", "formatted_chars"])

    return formatted.select("conv_id", "formatted", "loss_starts", "loss_ends").mapInArrow(run, "conv_id bigint, turns array<struct<role:string,text:string>>, learned array<string>, formatted_chars bigint")
