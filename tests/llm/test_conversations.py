"""Conversation repair against plain searches; all turns are made up for the test."""

import hashlib
import itertools
import random
import re

import pytest

from journalstate.llm import conversations as cv
from journalstate.llm.conversations import Audit, comes_before, conversation_digests, repair_conversations

COLUMNS = "conv_id long, turn long, role string, text string, at string, fault int"


def faults_of(turns):
    seen, out = set(), []
    for role, text in turns:
        body = text.strip(" \t\n\v\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append(fault)
    return out


def cheapest(turns):
    """(cost, audit, repaired turns) by trying every sequence of edits up to a sure bound."""
    faults = faults_of(turns)
    best = None
    todo = [(0, "", 0, "")]  # cost, audit, turns read, role initials
    bound = 4 * len(turns)
    while todo:
        cost, audit, i, roles = todo.pop()
        if cost > bound or not re.fullmatch("s?(ua)*u?", roles):
            continue
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, audit), (cost, audit))
            bound = min(bound, best[0])
        todo += [(cost + 3, audit + "I", i, roles + r) for r in "ua"]
        if i < len(turns):
            todo.append((cost + 4, audit + "D", i + 1, roles))
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                todo.append((cost + extra, audit + "K", i + 1, roles + (turns[i][0][:1] or "x")))
                todo += [(cost + 3 + extra, audit + "R", i + 1, roles + r) for r in "ua"]
    return best


def repaired_text(turns, audit):
    lines, i, before = [], 0, ""
    for edit in audit:
        role = "assistant" if before == "u" else "user"
        if edit == "I":
            lines.append((role, ""))
        elif edit != "D":
            lines.append((turns[i][0] if edit == "K" else role, turns[i][1]))
        i += edit != "I"
        before = lines[-1][0][:1] if lines else ""
    return "\n".join(f"{r}:{t}" for r, t in lines)


@pytest.mark.parametrize("partitions", ["3", "40"])
def test_repairs_match_trying_everything(spark, partitions):
    rng = random.Random(7)
    talks = {c: [(rng.choice(["user", "assistant", "system", "tool", ""]), rng.choice(["Hi.", "No!", "Cut of", " ", "", "Why? \n"])) for _ in range(rng.randint(1, 5))] for c in range(120)}
    rows = [(c, i * 2, role, text, "x", 1) for c, talk in talks.items() for i, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        repair = repair_conversations(spark.createDataFrame(rows, COLUMNS))
        report = {r["conv_id"]: r for r in repair.report.collect()}
        digests = dict(conversation_digests(repair.turns).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert set(report) == set(talks)
    for c, talk in talks.items():
        got = report[c]
        assert (got["cost"], got["audit"]) == cheapest(talk), talk
        found = faults_of(talk)
        assert [got[f] for f in ("blank", "duplicate", "truncated")] == [found.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [role[:1] for role, _ in talk]
        assert got["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert got["gaps"] == len(talk) - 1
        text = repaired_text(talk, got["audit"])
        assert digests.get(c, hashlib.sha256(b"").hexdigest()) == hashlib.sha256(text.encode()).hexdigest()


def test_a_conversation_over_many_partitions(spark):
    rng = random.Random(3)
    talk = [(rng.choice(["user", "assistant"]), f"{i} {rng.choice(['done.', 'cut'])}") for i in range(3000)]
    rows = [(5, i, *t, "x", 1) for i, t in enumerate(talk)] + [(c, 0, "user", "Hi.", "x", 1) for c in (4, 6)]
    repair = repair_conversations(spark.createDataFrame(rows, COLUMNS))
    got = {r["conv_id"]: r for r in repair.report.collect()}
    best = {cv.START: (0, "")}  # the same search with whole audits in one go
    initial_faults = list(zip((r[:1] for r, _ in talk), faults_of(talk)))
    for initial, fault in initial_faults:
        best = {s: (c, a.text() if isinstance(a, Audit) else a) for s, (c, a) in _plain_turn(best, initial, fault).items()}
    done = [best.get(cv.ASSISTANT), best.get(cv.START)]
    done += [(best[cv.USER][0] + 3, best[cv.USER][1] + "I")] if cv.USER in best else []
    assert (got[5]["cost"], got[5]["audit"]) == min(d for d in done if d)
    assert got[4]["audit"] == got[6]["audit"] == "KI"
    whole = repaired_text(talk, got[5]["audit"])
    assert dict(conversation_digests(repair.turns).collect())[5] == hashlib.sha256(whole.encode()).hexdigest()


def _plain_turn(best, initial, fault):
    following = {cv.START: cv.USER, cv.SYSTEM: cv.USER, cv.USER: cv.ASSISTANT, cv.ASSISTANT: cv.USER}
    options = [(s, c, a) for s, (c, a) in best.items()]
    for s, c, a in list(options):
        options += [(following[s], c + 3, a + "I"), (following[following[s]], c + 6, a + "II")]
    out = {}
    for s, c, a in options:
        more = [(s, c + 4, a + "D")]
        extra = 3 * (fault == "truncated")
        if initial == {cv.USER: "u", cv.ASSISTANT: "a"}[following[s]]:
            more.append((following[s], c + extra, a + "K"))
        more.append((following[s], c + 3 + extra, a + "R"))
        for state, cost, audit in more:
            out[state] = min(out.get(state, (cost, audit)), (cost, audit))
    return out


def test_audits_compare_like_their_texts(monkeypatch):
    nodes = {"": Audit()}
    for n in range(1, 7):
        for letters in itertools.product("DIK", repeat=n):
            text = "".join(letters)
            nodes[text] = Audit(nodes[text[:-1]], text[-1])
    twice = Audit(Audit(Audit(), "D"), "I")
    rng = random.Random(1)
    pairs = [rng.sample(sorted(nodes), 2) for _ in range(3000)]
    for modulus in (cv._MODULUS, 5):  # with 5, most equal hashes are collisions
        monkeypatch.setattr(cv, "_MODULUS", modulus)
        fresh = {"": Audit()}
        for text in sorted(nodes, key=len)[1:]:
            fresh[text] = Audit(fresh[text[:-1]], text[-1])
        assert all(comes_before(fresh[a], fresh[b]) == (a < b) for a, b in pairs)
    assert twice.text() == "DI" and not comes_before(twice, nodes["DI"]) and comes_before(twice, nodes["DIK"])


def test_nulls_repeats_and_empty_tables(spark):
    rows = [(1, None, None, None), (1, None, "user", "Hi."), (1, 3, "user", "Hi."), (1, 3, "assistant", "Yes."), (None, 1, "user", "Lost."), (2, None, "user", None)]
    repair = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r["conv_id"]: r for r in repair.report.collect()}
    assert got[1]["audit"] == "DKDK" and got[1]["gaps"] == 0 and got[1]["duplicate"] == 1
    assert got[None]["audit"] == "KI" and got[2]["audit"] == "D" and got[2]["gaps"] == 0
    assert {r["conv_id"] for r in repair.turns.collect()} == {1, None}
    empty = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert empty.report.count() == 0 and conversation_digests(empty.turns).count() == 0
