"""Source divergence against plain counting with whole numbers."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from journalstate.llm import divergence
from journalstate.llm.divergence import pair_divergence, prices, source_divergence


def plain(docs, least, top):
    count, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in docs:
        text, lang, source = text or "", lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        terms = ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in terms]
        groups[lang].add(source)
        count[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = sorted(t for t, n in documents[lang].items() if n >= least)
        whole = sum((count[lang, s] for s in sources), Counter())

        def price(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        priced, q = {s: price(count[lang, s]) for s in sources}, price(whole)
        for s, p in priced.items():
            far = [(o, sum(abs(p[t] - priced[o][t]) for t in kept)) for o in sources if o != s]
            more = [(t, p[t] - q[t]) for t in kept if count[lang, s][t] and p[t] > q[t]]
            for part, items, most in (("pair", far, None), ("term", more, top)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, item, value, i) for i, (item, value) in enumerate(items[:most], 1)}
    return out


@pytest.mark.parametrize("block", [3, divergence.BLOCK])
def test_pairs_and_terms_match_plain_counting(spark, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK", block)
    rng = random.Random(8)
    words = ["the", "The", "THE", "fox", "été", "Été", "x1y", "a_b", "well-known", "日本", " ", "über", "z"]
    docs = [(" ".join(rng.choices(words, k=rng.randint(0, 12))), rng.choice(["en", "fr"]), rng.choice(["a", "b", "é", "c"])) for _ in range(300)]
    docs += [(None, "en", "silent"), ("", None, None), ("the fox", None, "a"), ("1 2", "xx", "a"), ("", "xx", "b"), ("long " * 300_000 + "é" * 100_000, "en", "a")]
    table = spark.createDataFrame([(*d, i, "n") for i, d in enumerate(docs)], "text string, lang string, source string, total int, term string")
    got = source_divergence(table, 20, 4).collect()
    assert {(r["lang"], r["source"], r["part"], r["item"], r["value"], r["rank"]) for r in got} == plain(docs, 20, 4)
    assert len(got) == len(plain(docs, 20, 4))


def test_prices_stay_exact_for_very_large_counts():
    counts = [0, 7, 10**12, 3 * 10**14]
    assert prices(np.array(counts), 4 * 10**14, 99).tolist() == [1 + 10**9 * (c + 5) // (4 * 10**14 + 495) for c in counts]


def test_one_side_without_terms():
    empty, some = (np.array([], np.int64), np.array([], np.int64), 0), (np.array([2, 5]), np.array([3, 1]), 4)
    assert pair_divergence(empty, some, 6, 6) == pair_divergence(some, empty, 6, 6) > 0


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
