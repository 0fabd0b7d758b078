"""Near-duplicate texts and vectors against comparing every pair."""

import random

import numpy as np
import pytest

from journalstate.llm.near_text import near_duplicates
from journalstate.llm.near_vectors import near_vectors


def _groups(n, linked):
    group = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j):
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    return group


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_texts_match_all_pairs(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    texts = [None, "", "  \n", "one two", "ONE two", "one two three"]
    for edits in (0, 1, 2, 4):
        for _ in range(8):
            base = [word() for _ in range(120)]
            texts.append(" ".join(base))
            for _ in range(3):
                copy = list(base)
                for at in rng.sample(range(120), edits):
                    copy[at] = word()
                texts.append(" ".join(copy))
    # One group larger than what a task compares at once.
    base = [word() for _ in range(80)]
    for _ in range(300):
        copy = list(base)
        for at in rng.sample(range(80), rng.choice([0, 1, 2, 3])):
            copy[at] = word()
        texts.append(" ".join(copy))
    sets = [_shingles(t) for t in texts]
    want = _groups(len(texts), lambda i, j: sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    found = {r["doc_id"]: r for r in near_duplicates(docs.repartition(3)).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == want
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert all(found[i]["kept"] == (want[i] == i) for i in range(len(texts)))


def test_texts_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "a b c")], "doc_id long, text string")
    rows = near_duplicates(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in rows) == [(0, 0, True), (3, 3, True), (3, 3, True)]
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("stored", ["double", "float"])
def test_vectors_match_all_pairs(spark, stored):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    rows = [c + rng.normal(size=16) * s for c in centres for s in (0, 0, 0.1, 0.2, 0.35, 0.4)]
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15]
    data = [(i, [float(x) for x in r]) for i, r in enumerate(rows)] + [(1000 + i, r) for i, r in enumerate(odd)]
    found = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(data, f"vec_id long, embedding array<{stored}>")).collect()}
    want = _groups(len(rows), lambda i, j: links[i, j])
    assert [found[i]["n_links"] for i in range(len(rows))] == list(links.sum(1) - 1)
    assert [found[i]["component_id"] for i in range(len(rows))] == want
    assert all(found[1000 + i]["n_links"] == 0 and found[1000 + i]["kept"] for i in range(len(odd)))


def test_a_large_group_does_not_hide_links_of_small_ones(spark):
    rng = np.random.default_rng(3)
    # A third of the vectors are near copies of one; the others come in threes.
    large = rng.normal(size=16) + rng.normal(size=(2000, 16)) * 0.01
    small = np.repeat(rng.normal(size=(1333, 16)), 3, axis=0) + rng.normal(size=(3999, 16)) * 0.2
    rows = np.concatenate([large, small])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.9).sum(1) - 1
    data = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["n_links"] for r in near_vectors(data).collect()}
    links = np.array([found[i] for i in range(len(rows))])
    assert (links <= want).all() and (links[:2000] == want[:2000]).all()
    assert links[2000:].sum() >= 0.995 * want[2000:].sum()


@pytest.mark.parametrize("values", [[], [(1, None)]])
def test_no_sound_vectors(spark, values):
    rows = spark.createDataFrame(values, "vec_id long, embedding array<float>")
    assert near_vectors(rows).count() == len(values)
