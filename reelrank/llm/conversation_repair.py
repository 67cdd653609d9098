"""Repair of conversations whose turns are damaged, at the least cost.

A conversation is sound when its roles read: an optional system turn, then
pairs of a user and an assistant turn.  Edits keep a turn, give it another
role, delete it or insert an empty one.  The cheapest list of edits is found
by depth-first branch and bound.

A very long conversation is cut into segments of bounded size, which are
searched in parallel, once for every state in which a segment can begin and
end; then the cheapest chain of segments is taken.  The result is the same as
that of one search.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.sources.snapshots import stored

#: Edits and their costs.
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: Faults: a turn without text, one that repeats an earlier turn, one without an end.
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"
#: States, by what the turns kept so far end with.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The role that a repair may add in each state.
WANTED = "uuau"
ENDS = (NOTHING, ASSISTANT)
LEGAL_PAIRS = ["su", "ua", "au"]
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: A segment holds at most two to this power of turns.
SEGMENT_BITS = 7


def choices(role: str, fault: str, state: int) -> list[tuple[str, int, int]]:
    """Edits of a turn in ``state``: each with its cost and the state after it."""
    found = [(DELETE, DELETE_COST, state)]
    if fault not in (BLANK, DUPLICATE):
        extra, wanted = TRUNCATED_COST * (fault == TRUNCATED), WANTED[state]
        if (state, role) in AFTER:
            found.append((KEEP, extra, AFTER[state, role]))
        if role != wanted:
            found.append((REROLE, extra + REROLE_COST, AFTER[state, wanted]))
    return found


def suffix_bounds(roles: str, faults: str, ends: tuple[int, ...]) -> list[list[float]]:
    """For every turn and state, what the turns from there on cost at least."""
    bounds = [[0 if s in ends else math.inf for s in range(4)]]
    for i in range(len(roles), -1, -1):
        if i < len(roles):
            bounds.append([min(cost + bounds[-1][to] for _, cost, to in choices(roles[i], faults[i], s)) for s in range(4)])
        for _ in range(3):  # turns may be inserted before any other and at the end
            for s in range(4):
                bounds[-1][s] = min(bounds[-1][s], INSERT_COST + bounds[-1][AFTER[s, WANTED[s]]])
    return bounds[::-1]


def cheapest_edits(roles: str, faults: str, start: int = NOTHING, ends: tuple[int, ...] = ENDS) -> tuple[int, str] | None:
    """The least cost and its edits (of equal cost the ASCII-least) that lead
    from state ``start`` to one of ``ends``; None where nothing does.

    ``roles`` and ``faults`` have a character for each turn.  The search goes
    where the bound is least and leaves a prefix that cannot beat the best edits
    so far, or that is no better than another one to the same turn and state."""
    bound, best, reached = suffix_bounds(roles, faults, ends), None, {}
    stack = [(0, start, 0, "")]
    while stack:
        i, state, cost, edits = stack.pop()
        least = cost + bound[i][state]
        if least == math.inf or best is not None and (least, edits) > (best[0], best[1][: len(edits)]):
            continue
        if (i, state) in reached and reached[i, state] <= (cost, edits):
            continue
        reached[i, state] = (cost, edits)
        if i == len(roles) and state in ends and (best is None or (cost, edits) < best):
            best = (cost, edits)
        following = [(i, AFTER[state, WANTED[state]], cost + INSERT_COST, edits + INSERT)]
        if i < len(roles):
            following += [(i + 1, to, cost + more, edits + edit) for edit, more, to in choices(roles[i], faults[i], state)]
        stack += sorted(following, key=lambda n: (n[2] + bound[n[0]][n[1]], n[3]), reverse=True)
    return best


def new_roles(roles: str, edits: str, state: int) -> tuple[str, int]:
    """For every edit the role it gives (``-`` where it gives none), and the last state."""
    given, i = [], 0
    for edit in edits:
        role = "-"
        if edit in (REROLE, INSERT):
            role = WANTED[state]
            state = AFTER[state, role]
        elif edit == KEEP:
            state = AFTER[state, roles[i]]
        given.append(role)
        i += edit != INSERT
    return "".join(given), state


def _options(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search every segment for all states in which it can begin and end."""
    for batch in batches:
        options = []
        for row in batch.select(["roles", "faults", "opens", "closes"]).to_pylist():
            pairs = [(a, b) for a in ((NOTHING,) if row["opens"] else range(4)) for b in ((ENDS,) if row["closes"] else ((s,) for s in range(4)))]
            found = [(a, b[-1], cheapest_edits(row["roles"], row["faults"], a, b)) for a, b in pairs]
            options.append([{"start": a, "end": b, "cost": f[0], "edits": f[1]} for a, b, f in found if f])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
        yield batch.append_column("options", pa.array(options, kind))


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the cheapest chain through the segments of each conversation."""
    columns = ["conv_id", "segment", "first_place", "roles", "options"]
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in columns)))
    for conv_id, group in groupby(rows, itemgetter(0)):
        segments = list(group)
        reached, steps = {NOTHING: (0, "")}, []
        for *_, options in segments:
            step = {}
            for o in options:
                if o["start"] in reached:
                    # equal costs are decided by the edits from the beginning on
                    known = reached[o["start"]]
                    new = (known[0] + o["cost"], known[1] + o["edits"])
                    if o["end"] not in step or new < step[o["end"]][0]:
                        step[o["end"]] = (new, o)
            reached = {end: new for end, (new, _) in step.items()}
            steps.append(step)
        end, chosen = min(reached, key=reached.get), []
        for step in reversed(steps):
            chosen.append(step[end][1])
            end = chosen[-1]["start"]
        state, out, before = NOTHING, [], ""
        for (_, segment, first_place, roles, _), option in zip(segments, reversed(chosen)):
            given, state = new_roles(roles, option["edits"], state)
            seen = before + roles
            illegal = sum(seen[i : i + 2] not in LEGAL_PAIRS for i in range(len(seen) - 1))
            out.append((conv_id, segment, first_place, option["cost"], option["edits"], given, illegal))
            before = roles[-1]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["conv_id", "segment", "first_place", "cost", "edits", "new_roles", "n_illegal"])


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, place``, stored in order of ``place``:
    conversation by conversation, by turn (null first), then role and text.

    Turns are dealt to tasks by ranges, so a very long conversation spreads
    over many.  Null roles and texts count as one space."""
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), role, text)
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.xxhash64("text")]
    return stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "turns")


def turn_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, place, initial, fault`` for every row of :func:`ordered_turns`."""
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    facts = turns.select("conv_id", "turn", "place", F.rpad(F.left("role", F.lit(1)), 1, " ").alias("initial"), end.alias("end"), F.sha2(F.concat_ws("\n", "role", "text"), 256).alias("content"))
    # rows that repeat an earlier one of their conversation: all but the first with their content
    first = facts.groupBy("conv_id", "content").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when(F.col("end") == "", BLANK).when(F.col("first").isNull(), DUPLICATE).when(F.col("end").isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    return facts.join(first, "place", "left").select("conv_id", "turn", "place", "initial", fault.alias("fault"))


def repair_edits(faults: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation, one row for each segment:
    ``conv_id, segment, first_place, cost, edits, new_roles, n_illegal``.

    ``edits`` has a character for each edit and ``new_roles`` the initial of the
    role it gives; ``n_illegal`` counts neighbouring turns whose roles must not
    follow each other, before the repair."""
    segments = faults.groupBy("conv_id", F.shiftright("place", SEGMENT_BITS).alias("segment")).agg(F.sort_array(F.collect_list(F.struct("place", "initial", "fault"))).alias("t"))
    joined = lambda field: F.array_join(F.transform("t", lambda t: t[field]), "")
    segments = stored(segments.select("conv_id", "segment", F.col("t")[0]["place"].alias("first_place"), joined("initial").alias("roles"), joined("fault").alias("faults")), "segments")
    bounds = segments.groupBy("conv_id").agg(F.min("segment").alias("first"), F.max("segment").alias("last"))
    placed = segments.join(bounds, "conv_id").withColumns({"opens": F.expr("segment = first"), "closes": F.expr("segment = last")}).drop("first", "last")
    schema = "conv_id bigint, segment bigint, first_place bigint, roles string, faults string, opens boolean, closes boolean, options array<struct<start: int, end: int, cost: bigint, edits: string>>"
    searched = placed.repartition("conv_id", "segment").mapInArrow(_options, schema)
    return searched.repartition("conv_id").sortWithinPartitions("conv_id", "segment").mapInArrow(_chains, "conv_id bigint, segment bigint, first_place bigint, cost bigint, edits string, new_roles string, n_illegal bigint")


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns after the repair: ``conv_id, segment, step, role, text``, in
    the order of ``segment, step``.  ``turns`` is from :func:`ordered_turns`,
    ``edits`` from :func:`repair_edits`."""
    steps = F.transform(F.sequence(F.lit(1), F.length("edits")), lambda i: F.struct(
        i.alias("step"), F.substr("edits", i, F.lit(1)).alias("edit"), F.substr("new_roles", i, F.lit(1)).alias("new"),
        (F.col("first_place") + F.length(F.translate(F.left("edits", i), INSERT, "")) - 1).alias("place"),
    ))
    each = edits.where("edits <> ''").select("conv_id", "segment", F.inline(steps)).where(F.col("edit") != DELETE)
    role = F.when(F.col("new") == "u", "user").when(F.col("new") == "a", "assistant")
    inserted = each.where(F.col("edit") == INSERT).select("conv_id", "segment", "step", role.alias("role"), F.lit("").alias("text"))
    own = each.where(F.col("edit") != INSERT).join(turns.select("place", F.col("role").alias("old"), "text"), "place")
    return own.select("conv_id", "segment", "step", F.coalesce(role, "old").alias("role"), "text").unionByName(inserted)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns of all conversations and a report on each of them.

    ``turns`` needs ``conv_id`` (integer), ``turn``, ``role`` and ``text``; other
    columns are ignored.  Null turns come first; null roles and texts count as
    one space, and repeated rows as duplicates.  An empty table gives empty
    results.  The turns are those of :func:`repaired_turns`.  The report has
    ``conv_id, gaps`` (turn numbers missing in between), ``blank, duplicate,
    truncated`` (turns by their first fault), ``illegal`` (neighbours whose
    roles must not follow each other), ``cost`` and ``audit`` (all edits).
    """
    turns = ordered_turns(turns)
    faults = stored(turn_faults(turns), "faults")
    edits = stored(repair_edits(faults), "edits")
    counts = faults.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(name) for f, name in ((BLANK, "blank"), (DUPLICATE, "duplicate"), (TRUNCATED, "truncated"))],
    )
    audits = edits.groupBy("conv_id").agg(F.sum("n_illegal").alias("illegal"), F.sum("cost").alias("cost"), F.sort_array(F.collect_list(F.struct("segment", "edits"))).alias("parts"))
    report = counts.join(audits, "conv_id")
    return repaired_turns(turns, edits), report.select(*counts.columns, "illegal", "cost", F.array_join(F.col("parts.edits"), "").alias("audit"))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` (hex) over the lines ``role:text`` of each
    conversation, read turn by turn and never held as a whole."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "line"))))
        for conv_id, lines in groupby(rows, itemgetter(0)):
            digest, gap = hashlib.sha256(), ""
            for _, line in lines:
                digest.update((gap + line).encode())
                gap = "\n"
            yield pa.RecordBatch.from_arrays([pa.array([conv_id]), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    lines = repaired.select("conv_id", "segment", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "segment", "step").mapInArrow(run, "conv_id bigint, sha256 string")
