"""Held-out accuracy of the text classifiers on made-up documents."""

import random
import tracemalloc
from functools import partialmethod

import pytest

from journalstate.llm import toxicity
from journalstate.llm.quality import fit_quality, quality_scores
from journalstate.llm.toxicity import FactorizationMachine, fit_toxicity, toxicity_scores


@pytest.mark.parametrize("label, fit, score", [("toxic", fit_toxicity, toxicity_scores), ("quality", fit_quality, quality_scores)])
def test_held_out_documents_are_told_apart(spark, label, fit, score):
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(600):
        words = ["".join(rng.choice("etaoinshr") for _ in range(rng.randint(2, 7))) for _ in range(rng.randint(20, 200))]
        mark = i % 2
        if label == "toxic" and mark:
            # Made-up insults.
            words[::15] = [rng.choice(["grobble", "snarkle", "wuzzock"]) for _ in words[::15]]
        if label == "quality" and not mark:
            words = [w.upper() + "!!" for w in words]
        docs.append((i, " ".join(words)))
        labels.append((i, mark))
    docs = spark.createDataFrame([*docs, (900, None), (901, ""), (902, "x " * 50_000), (None, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([*labels, (None, 1), (900, None)], f"doc_id long, {label} int")
    rows = score(docs, fit(docs, labels)).collect()
    assert len(rows) == 604 and all(0 <= r["score"] <= 1 for r in rows)
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 600]
    assert sum(r["predicted"] == r["doc_id"] % 2 for r in held) >= 0.95 * len(held)
    assert score(docs, fit(docs, labels.limit(0))).count() == 604
    assert score(docs.limit(0), fit(docs.limit(0), labels)).count() == 0


def test_pairs_of_terms_count_without_their_terms(spark):
    rng = random.Random(1)
    docs, labels = [], []
    for i in range(1500):
        words = ["".join(rng.choice("etaoinshr") for _ in range(rng.randint(2, 5))) for _ in range(rng.randint(20, 60))]
        # Made-up words: each is as frequent in both classes, only their pairs differ.
        first, second = rng.randint(0, 1), rng.randint(0, 1)
        words[3], words[9] = ["grobble", "snarkle"][first], ["velmians", "quorites"][second]
        docs.append((i, " ".join(words)))
        labels.append((i, int(first == second)))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    held = toxicity_scores(docs, model).where("held_out").collect()
    assert sum(r["predicted"] == labels[r["doc_id"]][1] for r in held) >= 0.95 * len(held)


def test_the_fit_holds_little_beside_its_terms(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "BATCH_ROWS", 100)
    monkeypatch.setattr(FactorizationMachine, "fit", partialmethod(FactorizationMachine.fit, rounds=10))
    # Some 2.4 million terms of 4 bytes, in 10 batches.
    words = "array_join(transform(sequence(1, 1000), i -> substr(md5(string(pmod(hash(id, i), 20000))), 1, 6)), ' ')"
    docs = spark.range(1250).selectExpr("id AS doc_id", f"{words} AS text")
    labels = spark.range(1250).selectExpr("id AS doc_id", "int(id % 2) AS toxic")
    tracemalloc.start()
    try:
        model = fit_toxicity(docs, labels)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(model.weights["terms"]) > 20_000
    assert peak < 50e6
