"""Conversation repair against all possible edits, on turns made up for the tests."""

import random
import re

import pytest

from flatscope.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, seq string, said string"


def cheapest(rows):
    """(cost, audit, turns) of the best repair of (role, text, fault) rows, by trying all edits."""
    best = [(4 * len(rows), "D" * len(rows), [])]

    def go(i, cost, audit, turns):
        roles = "".join(r[0] for r, _ in turns)
        if cost > best[0][0] or not re.fullmatch("(s?(ua)*u?)?", roles):
            return
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles) and (cost, audit) < best[0][:2]:
            best[0] = (cost, audit, turns)
        for role in ("user", "assistant"):
            go(i, cost + 3, audit + "I", [*turns, (role, "")])
        if i < len(rows):
            role, text, fault = rows[i]
            go(i + 1, cost + 4, audit + "D", turns)
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                go(i + 1, cost + extra, audit + "K", [*turns, (role, text)])
                for new in ("user", "assistant"):
                    go(i + 1, cost + 3 + extra, audit + "R", [*turns, (new, text)])

    go(0, 0, "", [])
    return best[0]


def told(rows):
    """Rows of one conversation in order, with their faults."""
    found, seen = [], set()
    for role, text in rows:
        visible = text.strip(" \t\n\x0b\x0c\r")
        fault = ("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None)
        seen.add((role, text))
        found.append((role, text, fault))
    return found


@pytest.mark.parametrize("block", [50_000, 7, 2])
def test_repairs_are_the_cheapest_with_the_least_initials(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    rng = random.Random(block)
    size = {i: rng.randrange(1, 7) for i in range(60)}
    rows = [(i, t, rng.choice(["user", "assistant", "user", "assistant", "system", " "]), rng.choice(["a.", "b!", "c", "", " \n", f"{t}?"]), "s", "x")
            for i, n in size.items() for t in range(n)]
    rng.shuffle(rows)
    repaired = conversations.repair(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(repaired) == len(rows)
    for i in size:
        got = sorted((r for r in repaired if r.conv_id == i), key=lambda r: r.seq)
        own = told([(r[2], r[3]) for r in sorted(r for r in rows if r[0] == i)])
        assert [(r.role, r.text, r.fault) for r in got] == own
        assert [r.illegal for r in got[1:]] == [a[0] + b[0] not in ("su", "ua", "au") for (a, *_), (b, *_) in zip(own, own[1:])]
        assert not got[0].illegal
        assert (sum(r.cost for r in got), "".join(r.audit for r in got), [tuple(t) for r in got for t in r.turns]) == cheapest(own)


def test_a_very_long_conversation_is_repaired_in_parts(spark, monkeypatch):
    turns = [(1, t, ("user", "assistant")[t % 2 if t < 900 else (t + 1) % 2], f"{t}.", "s", "x") for t in range(2000)]
    df = spark.createDataFrame(turns + [(2, 0, "user", "a.", "s", "x")], SCHEMA)
    answers = []
    for block in (50_000, 64):
        monkeypatch.setattr(conversations, "BLOCK", block)
        answers.append(sorted(conversations.repair(df).collect()))
    assert answers[0] == answers[1]
    assert "".join(r.audit for r in answers[0] if r.conv_id == 1).count("I") == 2


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, None, "user", "a."), (1, 0, "user", "a."), (1, 0, "user", "a."), (None, 3, "assistant", "x" * 100_000), (3, 1, "tool", "é.")]
    df = spark.createDataFrame([(*r, "s", "x") for r in rows], SCHEMA)
    got = sorted(conversations.repair(df).collect())
    assert [(r.conv_id, r.fault, r.audit) for r in got] == [
        (None, "truncated", "D"), (1, "blank", "D"), (1, None, "K"), (1, "duplicate", "D"), (1, "duplicate", "DI"), (3, None, "D")]
    assert conversations.repair(df.filter("conv_id = 9")).count() == 0
