"""URL filtering by glob rules, all of them matched at once.

The rules are packed into one bit-parallel automaton: every literal character
of every rule is one bit of a row of 64-bit words, and reading a character of a
URL moves all rules on by a shift, an AND with the mask of that character and
an OR with the bits that a wildcard lets stay.  The cost per character depends
on the number of words, not on which rules are near a match.  A batch of URLs is
read side by side, one character position at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

# Automaton states held at once: URLs times words.
STATES = 1 << 20


@dataclass(frozen=True)
class UrlRule:
    """A verdict for the URLs that ``glob`` matches, reported as ``name``.

    The glob is read against a dot, the host in lower case and the path.  ``*``
    stands for any characters but a slash, ``**`` for any at all, ``?`` for one
    character but a slash; a backslash takes the next character as it is.
    """

    glob: str
    verdict: str
    name: str


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule for a host with its subdomains and the paths that start as given: ``example.org/news/``."""
    literal = "".join("\\" + c if c in "*?\\" else c for c in site)
    return UrlRule(f"*.{literal}**", verdict, site)


def _tokens(glob: str) -> list[tuple[str, bytes]]:
    """(kind, byte) of each part of a glob: literal, one, star or stars."""
    out, i = [], 0
    while i < len(glob):
        if glob[i] == "\\" and i + 1 < len(glob):
            out += [("literal", bytes([b])) for b in glob[i + 1].encode()]
            i += 2
        elif glob[i] == "*":
            stars = len(glob[i:]) - len(glob[i:].lstrip("*"))
            out.append(("stars" if stars > 1 else "star", b""))
            i += stars
        elif glob[i] == "?":
            out.append(("one", b""))
            i += 1
        else:
            out += [("literal", bytes([b])) for b in glob[i].encode()]
            i += 1
    return out


class Automaton:
    """All rules as bit masks: the rule with the most literal characters first, then in the given order."""

    def __init__(self, rules: Sequence[UrlRule]):
        parsed = [_tokens(r.glob) for r in rules]
        literals = [sum(kind == "literal" for kind, _ in tokens) for tokens in parsed]
        self.order = np.array(sorted(range(len(rules)), key=lambda i: -literals[i]), np.int64)
        bits = sum(1 + sum(kind in ("literal", "one") for kind, _ in tokens) for tokens in parsed)
        words = max(-(-bits // 64), 1)
        # Bits that a byte moves on to, and bits that it leaves where they are.
        self.step = np.zeros((256, words), np.uint64)
        self.stay = np.zeros((256, words), np.uint64)
        self.start, self.accept = np.zeros(words, np.uint64), np.zeros(words, np.uint64)
        self.last = []
        any_byte = np.arange(256)
        # A character beyond ASCII is one for '?': its first byte moves on, the others stay.
        single = any_byte[((any_byte < 0x80) | (any_byte >= 0xC0)) & (any_byte != ord("/"))]
        following = any_byte[(any_byte >= 0x80) & (any_byte < 0xC0)]
        at = -1
        for i in self.order:
            at += 1
            self.start[at // 64] |= self._bit(at)
            for kind, byte in parsed[i]:
                if kind in ("literal", "one"):
                    at += 1
                    self.step[byte[0] if kind == "literal" else single, at // 64] |= self._bit(at)
                if kind != "literal":
                    kept = {"one": following, "star": any_byte[any_byte != ord("/")], "stars": any_byte}[kind]
                    self.stay[kept, at // 64] |= self._bit(at)
            self.accept[at // 64] |= self._bit(at)
            self.last.append(at)

    @staticmethod
    def _bit(at: int) -> np.uint64:
        return np.uint64(1) << np.uint64(at % 64)

    def first_match(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The index of the first rule in order that matches each text of ``data``, or -1."""
        found = np.full(len(begin), -1, np.int64)
        by_length = np.argsort(begin - end, kind="stable")
        size = max(STATES // len(self.start), 1)
        for rows in (by_length[i : i + size] for i in range(0, len(begin), size)):
            found[rows] = self._winner(self._run(data, begin[rows], end[rows]))
        return found

    def _run(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The automaton's states after each text; the texts come longest first."""
        length = end - begin
        states = np.tile(self.start, (len(begin), 1))
        active = len(begin)
        for i in range(int(length[0]) if active else 0):
            active = int(np.searchsorted(-length, -i, "left"))
            now, byte = states[:active], data[begin[:active] + i]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            states[:active] = (moved & self.step[byte]) | (now & self.stay[byte])
        return states

    def _winner(self, states: np.ndarray) -> np.ndarray:
        """Rules lie in the words by rank, so the lowest accepting bit is the winner."""
        hits = states & self.accept
        word = (hits != 0).argmax(axis=1)
        hit = hits[np.arange(len(hits)), word]
        lowest = np.log2((hit & (~hit + np.uint64(1))).astype(np.float64), where=hit != 0, out=np.zeros(len(hit)))
        rank = np.searchsorted(np.array(self.last, np.int64), word * 64 + lowest.astype(np.int64))
        return np.where(hit != 0, rank, -1)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], otherwise: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each URL.

    The host is what follows the first ``://`` up to a slash, question mark or
    hash, in lower case; the path goes on up to a question mark or hash.  Both
    are empty for a null URL or one without ``://``.  Of several matching rules
    the one with the most literal characters counts, then the earliest; without
    one, ``rule`` is null and the verdict is ``otherwise``.

    Only the URLs go through Python.  Columns named like the new ones are
    replaced.  Rules are configuration: every task holds their automaton, which
    takes 4 KB per 64 characters of rules.
    """
    automaton = Automaton(rules)
    names = pa.array([rules[i].name for i in automaton.order], pa.string())
    verdicts = pa.array([rules[i].verdict for i in automaton.order], pa.string())

    @F.arrow_udf("rule string, verdict string")
    def judged(addresses: pa.Array) -> pa.Array:
        texts = addresses.cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        found = automaton.first_match(data, offsets[:-1], offsets[1:])
        index = pa.array(found, mask=found < 0)
        return pa.StructArray.from_arrays(
            [names.take(index), pc.fill_null(verdicts.take(index), otherwise)], ["rule", "verdict"]
        )

    address = F.col(url).cast("string")
    rest = F.when(F.instr(address, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)"))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    others = [F.col(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parts = pages.select(*others, F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    found = parts.withColumn("verdict", judged(F.concat(F.lit("."), "host", "path")))
    return found.select(*parts.columns, "verdict.rule", "verdict.verdict")
