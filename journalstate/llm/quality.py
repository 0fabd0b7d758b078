"""Quality scores by attention over a document's passages.

A document is a bag of passages with one label for all.  Each passage is
encoded from how its characters follow each other and how its words repeat;
gated attention, learned from the document labels alone, weighs the passages,
and the weighted encoding is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from journalstate.llm.labelled import Adam, scored, sigmoid, training_texts
from journalstate.llm.words import Words, text_slices

# Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 4_000
PASSAGE_WORDS = 64
HIDDEN = 16
THRESHOLD = 0.3
# Kinds of characters whose successions describe a passage.
KINDS = (b" \t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"?-", b"!", b"|/\\<>=_{}[]()+~`^")
OTHER_SIGN, OTHER_SCRIPT = len(KINDS), len(KINDS) + 1
FEATURES = (len(KINDS) + 2) ** 2 + 3


def passage_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row of each passage, passages x FEATURES); a text without words has one empty passage."""
    words = Words(data, offsets)
    count = np.bincount(words.row, minlength=words.rows)
    passages = np.maximum(-(-count // PASSAGE_WORDS), 1)
    row = np.repeat(np.arange(words.rows), passages)
    out = np.zeros((len(row), FEATURES))
    if not len(words.row):
        return row, out
    place = np.arange(len(words.row)) - np.repeat(np.cumsum(count) - count, count)
    passage = (np.cumsum(passages) - passages)[words.row] + place // PASSAGE_WORDS
    size = np.maximum(np.bincount(passage, minlength=len(row)), 1)

    kind_of = np.full(256, OTHER_SIGN, np.int64)
    kind_of[128:] = OTHER_SCRIPT
    for k, signs in enumerate(KINDS):
        kind_of[list(signs)] = k
    kinds = OTHER_SCRIPT + 1
    # A passage's characters go from its first word to the next passage's.
    first = np.flatnonzero(np.concatenate([[True], passage[1:] != passage[:-1]]))
    start = words.start[first]
    length = np.diff(np.concatenate([start, [len(data)]]))
    kind = kind_of[data[start[0] :]]
    at = np.repeat(passage[first], length)[:-1] * kinds**2 + kind[:-1] * kinds + kind[1:]
    pairs = np.bincount(at, minlength=len(row) * kinds**2).reshape(len(row), -1)
    out[:, : kinds**2] = np.sqrt(pairs / np.maximum(pairs.sum(1, keepdims=True), 1))

    hashed = words.hashes()
    order = np.lexsort((hashed, passage))
    new = np.ones(len(order), bool)
    new[1:] = (hashed[order][1:] != hashed[order][:-1]) | (passage[order][1:] != passage[order][:-1])
    again = np.concatenate([[False], (hashed[1:] == hashed[:-1]) & (passage[1:] == passage[:-1])])
    out[:, -3] = np.bincount(passage[order][new], minlength=len(row)) / size
    out[:, -2] = np.bincount(passage[again], minlength=len(row)) / size
    out[:, -1] = np.bincount(passage, words.end - words.start, len(row)) / size / 10
    return row, out


class AttentionScorer:
    """Gated attention over encoded passages, and a logistic score of the weighted encoding."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, bias: float):
        draw = np.random.default_rng(11).normal
        self.mean, self.scale = mean, scale
        self.weights = {
            "encode": draw(0, 0.1, (FEATURES, HIDDEN)),
            "attend": draw(0, 0.3, (HIDDEN, HIDDEN)),
            "gate": draw(0, 0.3, (HIDDEN, HIDDEN)),
            "weigh": draw(0, 0.3, HIDDEN),
            "judge": draw(0, 0.3, HIDDEN),
            "bias": np.array([bias]),
        }

    def _forward(self, rows: int, row: np.ndarray, features: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        code = np.tanh(x @ w["encode"])
        attend, gate = np.tanh(code @ w["attend"]), sigmoid(code @ w["gate"])
        power = np.exp(np.clip((attend * gate) @ w["weigh"], -30, 30))
        share = power / np.bincount(row, power, rows)[row]
        bag = np.stack([np.bincount(row, share * c, rows) for c in code.T], 1)
        return {"x": x, "code": code, "attend": attend, "gate": gate, "share": share, "bag": bag, "score": sigmoid(bag @ w["judge"] + w["bias"])}

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self._forward(len(offsets) - 1, *passage_features(data, offsets))["score"]

    def fit(self, row: np.ndarray, features: np.ndarray, label: np.ndarray, rounds: int = 200) -> None:
        w, steps = self.weights, Adam(self.weights, rate=0.02, decay=1e-4)
        for _ in range(rounds):
            f = self._forward(len(label), row, features)
            error = (f["score"] - label) / len(label)
            toward = error[row, None] * w["judge"]
            gain = (toward * f["code"]).sum(1)
            logit = f["share"] * (gain - np.bincount(row, f["share"] * gain, len(label))[row])
            both = logit[:, None] * w["weigh"]
            attend = both * f["gate"] * (1 - f["attend"] ** 2)
            gate = both * f["attend"] * f["gate"] * (1 - f["gate"])
            code = f["share"][:, None] * toward + attend @ w["attend"].T + gate @ w["gate"].T
            steps.step(
                {
                    "judge": f["bag"].T @ error,
                    "bias": np.array([error.sum()]),
                    "weigh": (f["attend"] * f["gate"]).T @ logit,
                    "attend": f["code"].T @ attend,
                    "gate": f["code"].T @ gate,
                    "encode": f["x"].T @ (code * (1 - f["code"] ** 2)),
                }
            )


def fit_quality(docs: DataFrame, labels: DataFrame) -> AttentionScorer:
    """A model fitted on up to TRAINING_ROWS labelled documents.

    Without labels of both kinds it stays near their smoothed rate.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column("text")):
                row, features = passage_features(data, offsets)
                ends = np.searchsorted(row, np.arange(end - first + 1)).astype(np.int32)
                passages = pa.FixedSizeListArray.from_arrays(pa.array(features.astype(np.float32).ravel()), FEATURES)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("label").slice(first, end - first),
                        pa.ListArray.from_arrays(pa.array(ends), passages.cast(pa.list_(pa.float32()))),
                    ],
                    ["label", "passages"],
                )

    rows = training_texts(docs, labels, "quality", TRAINING_ROWS)
    rows = rows.mapInArrow(run, "label int, passages array<array<float>>").toArrow()
    label = rows.column("label").to_numpy().astype(float)
    lists = rows.column("passages").combine_chunks()
    features = lists.flatten().flatten().to_numpy().reshape(-1, FEATURES).astype(float)
    row = np.repeat(np.arange(len(label)), np.diff(lists.offsets.to_numpy()))
    good, bad = label.sum(), len(label) - label.sum()
    if not good or not bad:
        model = AttentionScorer(np.zeros(FEATURES), np.ones(FEATURES), np.log((good + 1) / (bad + 1)))
        model.weights["judge"][:] = 0
        return model
    model = AttentionScorer(features.mean(0), features.std(0) + 0.01, np.log((good + 1) / (bad + 1)))
    model.fit(row, features, label)
    return model


def quality_scores(docs: DataFrame, model: AttentionScorer) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.3).

    Whole texts are scored; a null or empty text is one empty passage.  Every
    row gets a score, repeated rows the same one.
    """
    return scored(docs, model.score, THRESHOLD)
