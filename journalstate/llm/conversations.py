"""Repair of chat conversations to turns of user and assistant, with the cheapest edits.

A repaired conversation is empty or an optional system turn followed by pairs of
user and assistant turns.  Each turn is kept, gets another role or is deleted,
and empty turns may be inserted.  The edits, one letter each, form the audit of
a conversation; of equally cheap audits the first in ASCII order counts.

The search goes through the turns once and keeps the best audit per state.
Audits share their beginnings: an audit is a node that links to the one it
extends, with jumps to the nodes 1, 2, 4, ... letters back and a rolling hash.
Two audits are compared by jumping back to where their hashes part.

A conversation may be longer than a task should read.  Turns are laid out in
order and cut into partitions; where a conversation goes on in the next one, the
search there starts from every state, and the pieces are joined afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from journalstate.sources.storage import staged

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
# Inside the search, keeping the system turn has a letter of its own, which
# sorts like KEEP among the others.
KEEP_SYSTEM = "L"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
# Added for a truncated turn that stays.
TRUNCATED = 3

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_NAME = {USER: "user", ASSISTANT: "assistant"}
_LEGAL_PAIRS = ("su", "ua", "au")
_SPACE = r"\x20\x09-\x0D"

_MODULUS, _BASE = (1 << 61) - 1, 911_382_323


class Audit:
    """A sequence of edits that shares its beginning with others."""

    __slots__ = ("back", "length", "hash", "letter")

    def __init__(self, before: Audit | None = None, letter: str = ""):
        self.letter = letter
        self.back: list[Audit] = []
        self.length = self.hash = 0
        if before is not None:
            self.length = before.length + 1
            self.hash = (before.hash * _BASE + ord(letter)) % _MODULUS
            self.back.append(before)
            while len(self.back[-1].back) >= len(self.back):
                self.back.append(self.back[-1].back[len(self.back) - 1])

    def cut(self, length: int) -> Audit:
        """The first ``length`` edits."""
        node = self
        while node.length > length:
            node = node.back[(node.length - length).bit_length() - 1]
        return node

    def text(self) -> str:
        letters, node = [], self
        while node.back:
            letters.append(node.letter)
            node = node.back[0]
        return "".join(reversed(letters))


def _same(a: Audit, b: Audit) -> bool:
    """Whether two audits with equal hashes really are equal: back to where they share a node."""
    while a is not b and a.back:
        if a.letter != b.letter:
            return False
        a, b = a.back[0], b.back[0]
    return True


def comes_before(a: Audit, b: Audit) -> bool:
    """Whether ``a`` is before ``b`` in ASCII order."""
    length = min(a.length, b.length)
    x, y = a.cut(length), b.cut(length)
    if x.hash == y.hash:
        return a.length < b.length if _same(x, y) else a.text() < b.text()
    jump = len(x.back) - 1
    while jump >= 0:
        if jump < len(x.back) and x.back[jump].hash != y.back[jump].hash:
            x, y = x.back[jump], y.back[jump]
        else:
            jump -= 1
    return x.letter < y.letter if _same(x.back[0], y.back[0]) else a.text() < b.text()


def _offer(best: dict, state: int, cost: int, audit: Audit, letter: str) -> None:
    """Extend ``audit`` by ``letter`` into ``state`` if that is cheaper or, at equal cost, first."""
    held = best.get(state)
    if held is None or cost < held[0]:
        best[state] = (cost, Audit(audit, letter))
    elif cost == held[0]:
        extended = Audit(audit, letter)
        if comes_before(extended, held[1]):
            best[state] = (cost, extended)


def _with_inserts(best: dict) -> dict:
    """Also the states that up to two inserted turns reach."""
    out = dict(best)
    for state in (START, SYSTEM, ASSISTANT):
        if state in best:
            _offer(out, USER, best[state][0] + COST[INSERT], best[state][1], INSERT)
    if USER in out:
        _offer(out, ASSISTANT, out[USER][0] + COST[INSERT], out[USER][1], INSERT)
    return out


def _after_turn(best: dict, initial: str, fault: str | None) -> dict:
    """The best audits per state after one more turn."""
    out: dict = {}
    extra = TRUNCATED if fault == "truncated" else 0
    for state, (cost, audit) in _with_inserts(best).items():
        _offer(out, state, cost + COST[DELETE], audit, DELETE)
        if fault in ("blank", "duplicate"):
            continue
        following = _NEXT[state]
        if initial == "s" and state == START:
            _offer(out, SYSTEM, cost + extra, audit, KEEP_SYSTEM)
        if initial == _NAME[following][0]:
            _offer(out, following, cost + extra, audit, KEEP)
        _offer(out, following, cost + COST[REROLE] + extra, audit, REROLE)
    return out


_PART = pa.schema(
    [(n, pa.int64()) for n in ("conv_id", "first_at", "last_at", "illegal")]
    + [("opens", pa.string()), ("closes", pa.string()), ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32()))]
    + [("costs", pa.list_(pa.int64())), ("audits", pa.list_(pa.string()))]
)
_PIECE = pa.struct([("first_at", pa.int64()), ("state", pa.int32()), ("edits", pa.string())])
_REPORT = pa.schema(
    [(n, pa.int64()) for n in ("conv_id", "illegal", "cost")] + [("audit", pa.string()), ("pieces", pa.list_(_PIECE))]
)
_EDIT = pa.schema([(n, pa.int64()) for n in ("conv_id", "at", "step")] + [("edit", pa.string()), ("new_role", pa.string())])
_DIGEST = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])


def _as_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def _map_rows(df: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], schema: pa.Schema) -> DataFrame:
    """The rows that ``function`` makes of each partition's rows."""
    return df.mapInArrow(lambda batches: _as_batches(function(_turns(batches)), schema), from_arrow_schema(schema))


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _searched(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The best audits of each conversation, or piece of one, in a partition of ordered turns.

    The turns of a piece have neighbouring places.
    """
    earlier: tuple = ()
    for (conv_id, _), turns in groupby(enumerate(rows), lambda t: (t[1][0], t[1][1] - t[0])):
        # The first conversation of a partition can have begun in an earlier one.
        starts = (START,) if earlier and earlier != (conv_id,) else (START, SYSTEM, USER, ASSISTANT)
        earlier = (conv_id,)
        best = {s: {s: (0, Audit())} for s in starts}
        first_at = opens = before = None
        illegal = 0
        for _, (_, at, initial, fault) in turns:
            if first_at is None:
                first_at, opens = at, initial
            elif before + initial not in _LEGAL_PAIRS:
                illegal += 1
            before = initial
            best = {s: _after_turn(b, initial, fault) for s, b in best.items()}
        cells = [(s, e, cost, audit.text()) for s, b in best.items() for e, (cost, audit) in b.items()]
        yield (conv_id, first_at, at, illegal, opens, before, *map(list, zip(*cells)))


def _joined(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One row per conversation from its pieces in order.

    A path is (cost, audit so far, pieces so far); paths are compared as such.
    """
    for conv_id, parts in groupby(rows, lambda p: p[0]):
        paths = {START: (0, "", [])}
        illegal, before = 0, None
        for _, first_at, last_at, inside, opens, closes, *cells in parts:
            illegal += inside + (before is not None and before + opens not in _LEGAL_PAIRS)
            before = closes
            longer: dict = {}
            for start, end, cost, edits in zip(*cells):
                if start in paths:
                    so_far = paths[start]
                    path = (so_far[0] + cost, so_far[1] + edits, [*so_far[2], (first_at, start, edits)])
                    longer[end] = min(longer.get(end, path), path, key=lambda p: p[:2])
            paths = longer
        # Turns may be inserted after the last one, which is where they belong.
        for start, n in ((SYSTEM, 2), (USER, 1)):
            if start in paths:
                cost, audit, pieces = paths[start]
                path = (cost + n * COST[INSERT], audit + n * INSERT, [*pieces, (last_at + 1, start, n * INSERT)])
                paths[ASSISTANT] = min(paths.get(ASSISTANT, path), path, key=lambda p: p[:2])
        cost, audit, pieces = min((paths[s] for s in (START, ASSISTANT) if s in paths), key=lambda p: p[:2])
        pieces = [dict(zip(("first_at", "state", "edits"), p)) for p in pieces]
        yield conv_id, illegal, cost, audit.replace(KEEP_SYSTEM, KEEP), pieces


def _edits(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Each edit that leaves or adds a turn, with the turn it belongs to and the role it gives."""
    for conv_id, pieces in rows:
        for piece in pieces:
            at, state = piece["first_at"], piece["state"]
            for step, edit in enumerate(piece["edits"]):
                if edit != DELETE:
                    state = SYSTEM if edit == KEEP_SYSTEM else _NEXT[state]
                    yield conv_id, at, step, edit, _NAME[state] if edit in (REROLE, INSERT) else None
                at += edit != INSERT


def _digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, turns in groupby(rows, lambda t: t[0]):
        digest = hashlib.sha256()
        for i, (_, role, text) in enumerate(turns):
            digest.update(("\n" * (i > 0) + f"{role}:{text}").encode())
        yield conv_id, digest.hexdigest()


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns with their place ``at`` in the order of conversations, written once so that it stays."""
    text = {c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")}
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *text.values())
    rows = rows.withColumn("place", F.monotonically_increasing_id())
    order = ["conv_id", "turn", "place"]
    partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    return staged(ranged.withColumn("at", F.monotonically_increasing_id()).drop("place"), "turns")


def _with_faults(ordered: DataFrame) -> DataFrame:
    """(conv_id, turn, at, initial, fault) of each turn: blank, duplicate, truncated or null."""
    same = [F.xxhash64(F.lit(seed), "role", "text").alias(f"same{seed}") for seed in (1, 2)]
    blank = ~F.col("text").rlike(f"[^{_SPACE}]")
    ended = F.col("text").rlike(f"[.!?][{_SPACE}]*\\z")
    marked = ordered.select("conv_id", "turn", "at", F.substring("role", 1, 1).alias("initial"), blank.alias("blank"), ended.alias("ended"), *same)
    first = marked.groupBy("conv_id", "same1", "same2").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(~F.col("ended"), "truncated")
    return marked.join(first, "at", "left").select("conv_id", "turn", "at", "initial", fault.alias("fault"))


@dataclass(frozen=True)
class Repair:
    """``turns``: the repaired turns (conv_id, role, text, edit), in order of at and step.

    ``report``: per conversation its gaps in the turn numbers, faults, illegal
    pairs of neighbouring roles, the cost and the audit of its edits.
    """

    turns: DataFrame
    report: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """Repair the conversations in ``turns`` (conv_id, turn, role, text; other columns are not read).

    Turns are taken by number, null first, and in the order of the table where
    numbers repeat.  Blank turns and repeats of an earlier role and text must
    go; truncated ones, which don't end in ``.``, ``!`` or ``?``, cost extra.
    Null roles and texts count as empty, and rows without a conv_id are one
    conversation.  An empty table gives empty results.
    """
    ordered = _in_order(turns)
    faults = staged(_with_faults(ordered), "turn-faults")
    partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = faults.select("conv_id", "at", "initial", "fault").repartitionByRange(partitions, "at").sortWithinPartitions("at")
    parts = _map_rows(in_order, _searched, _PART).repartition(partitions, "conv_id").sortWithinPartitions("conv_id", "first_at")
    audits = staged(_map_rows(parts, _joined, _REPORT), "conversation-audits")

    edits = _map_rows(audits.select("conv_id", "pieces"), _edits, _EDIT)
    inserted = edits.where(F.col("edit") == INSERT).select("conv_id", "at", "step", F.col("new_role").alias("role"), F.lit("").alias("text"), "edit")
    kept = edits.where(F.col("edit") != INSERT).join(ordered.select("at", "role", "text"), "at")
    kept = kept.select("conv_id", "at", "step", F.coalesce("new_role", "role").alias("role"), "text", F.translate("edit", KEEP_SYSTEM, KEEP).alias("edit"))

    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faulty = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    counts = faults.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).alias("gaps"), *faulty)
    found = audits.drop("pieces").withColumnRenamed("conv_id", "id")
    report = counts.join(found, F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")
    return Repair(kept.unionByName(inserted), report)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, in order.

    A hash reads its text from start to end, so a conversation is one task's
    work here, turn by turn and without holding it.
    """
    partitions = int(repaired.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = repaired.repartition(partitions, "conv_id").sortWithinPartitions("conv_id", "at", "step")
    return _map_rows(in_order.select("conv_id", "role", "text"), _digests, _DIGEST)
