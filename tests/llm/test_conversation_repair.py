"""Repaired conversations against all possible edits.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from reelrank.llm import conversation_repair as repair
from texts import by_id

WORDS = r"[^\x20\x09-\x0D]"


def faults_of(turns: list[tuple[str, str]]) -> str:
    out = []
    for i, (role, text) in enumerate(turns):
        said = re.findall(WORDS, text)
        out.append("b" if not said else "d" if (role, text) in turns[:i] else "-" if said[-1] in ".!?" else "t")
    return "".join(out)


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Try every list of edits with at most one new turn before each old one and two at the end."""
    faults, best = faults_of(turns), (4 * len(turns), "D" * len(turns), [])

    def go(i: int, cost: int, edits: str, kept: list[tuple[str, str]], added: int) -> None:
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] or " " for r, _ in kept)):
            best = min(best, (cost, edits, kept))
        if added < 2:
            for role in ("user", "assistant"):
                go(i, cost + 3, edits + "I", [*kept, (role, "")], added + 1)
        if i < len(turns):
            go(i + 1, cost + 4, edits + "D", kept, 0)
            if faults[i] in "-t":
                extra = 3 * (faults[i] == "t")
                go(i + 1, cost + extra, edits + "K", [*kept, turns[i]], 0)
                for role in ("user", "assistant"):
                    go(i + 1, cost + extra + 3, edits + "R", [*kept, (role, turns[i][1])], 0)

    go(0, 0, "", [], 0)
    return best


def conversations(seed: int, n: int, longest: int) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(seed)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", " "], ["yes.", "no", "why?", "", " \t", "go on!  \n", "ok.", "a b"]
    return {c: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, longest))] for c in range(-1, n)}


def illegal(turns: list[tuple[str, str]]) -> int:
    return sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


@pytest.mark.parametrize("bits", [7, 1])
def test_repairs_match_all_possible_edits(spark, monkeypatch, bits):
    monkeypatch.setattr(repair, "SEGMENT_BITS", bits)
    made = conversations(bits, 40, 4)
    rows = [(c, 2 * i, role, text, "x") for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    turns, report = repair.repair_conversations(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, place string").repartition(4))
    found, digests = by_id(report, "conv_id"), {r.conv_id: r.sha256 for r in repair.conversation_digests(turns).collect()}
    assert found.keys() == made.keys()
    for c, turns in made.items():
        cost, edits, kept = cheapest(turns)
        faults = faults_of(turns)
        assert found[c] == {
            "conv_id": c, "gaps": len(turns) - 1, "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
            "illegal": illegal(turns), "cost": cost, "audit": edits,
        }
        text = "\n".join(f"{role}:{said}" for role, said in kept)
        assert digests.get(c, hashlib.sha256(b"").hexdigest()) == hashlib.sha256(text.encode()).hexdigest()


def test_segments_give_the_result_of_one_search(spark):
    rng = random.Random(4)
    turns = [(rng.choice(["user", "assistant", "system"]), f"{i}{rng.choice(['.', ''])}") for i in range(3000)]
    _, report = repair.repair_conversations(spark.createDataFrame([(1, i, *t) for i, t in enumerate(turns)], "conv_id int, turn int, role string, text string"))
    row = report.first()
    assert (row.cost, row.audit) == repair.cheapest_edits("".join(r[0] for r, _ in turns), faults_of(turns))


def test_nulls_repeated_rows_and_empty_tables(spark):
    rows = [(1, None, None, "a."), (1, 0, "user", None), (1, 0, "user", "hi."), (1, 0, "user", "hi."), (1, None, "assistant", "yes.")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    repaired, report = repair.repair_conversations(turns)
    found = report.first()
    assert (found.gaps, found.blank, found.duplicate, found.truncated) == (0, 1, 1, 0)
    assert repaired.count() == len(found.audit.replace("D", ""))
    for empty in repair.repair_conversations(turns.limit(0)):
        assert empty.count() == 0
