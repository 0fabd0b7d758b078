"""Toxicity scores from a factorization machine over hashed terms.

Terms are a document's distinct words and word beginnings, hashed.  Beside a
weight, every term has a short vector; the dot product of two terms' vectors
is the weight of their pair, so an insult next to the mention of a group can
count for more than both alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from journalstate.llm.labelled import Adam, scored, sigmoid, training_texts
from journalstate.llm.words import Words, text_slices

# Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 8_000
TERM_BITS = 20
# Lengths in bytes of the word beginnings that count as terms beside the word.
BEGINNINGS = (4, 5)
FACTORS = 4
# Documents that a term must be in to have a vector.
LEAST_DOCUMENTS = 3
# Standard errors by which a term's share in the two classes must differ for it
# to have a weight of its own; in pairs every term counts.
LEAST_EVIDENCE = 4.0
# Documents, about, that a step of the fit looks at.
BATCH_ROWS = 1_000
THRESHOLD = 0.5


def _terms(data: np.ndarray, offsets: np.ndarray, column: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, term) of a slice of texts, limited to terms with a ``column`` and named by it."""
    words = Words(data, offsets)
    row, term = [], []
    for kind, length in enumerate((None, *BEGINNINGS)):
        hashed = (words.hashes(length) + np.uint64(kind) >> np.uint64(64 - TERM_BITS)).astype(np.int64)
        kept = slice(None)
        if column is not None:
            hashed = column[hashed]
            kept = hashed >= 0
        row.append(words.row[kept])
        term.append(hashed[kept])
    both = np.unique(np.concatenate(row) << TERM_BITS | np.concatenate(term))
    return both >> TERM_BITS, both & ((1 << TERM_BITS) - 1)


class FactorizationMachine:
    """bias + sum of weights + sum over pairs of terms of the dot products of their vectors."""

    def __init__(self, column: np.ndarray, weights: dict[str, np.ndarray]):
        self.column, self.weights = column, weights

    def _sums(self, rows: int, row: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        total, squares = np.zeros((rows, FACTORS)), np.zeros(len(term))
        for k in range(FACTORS):
            value = self.weights["vectors"][:, k][term]
            total[:, k] = np.bincount(row, value, rows)
            squares += value**2
        squares = np.bincount(row, squares, rows)
        linear = np.bincount(row, self.weights["terms"][term], rows)
        return self.weights["bias"] + linear + ((total**2).sum(1) - squares) / 2, total

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        rows = len(offsets) - 1
        return sigmoid(self._sums(rows, *_terms(data, offsets, self.column))[0])

    def fit(self, batches: list[tuple[np.ndarray, np.ndarray, np.ndarray]], weighed: np.ndarray, rounds: int = 250) -> None:
        """Fit to ``batches`` of documents: how many terms each has, these terms, and the labels.

        Only terms marked in ``weighed`` get a weight of their own.
        """
        vectors = self.weights["vectors"]
        steps = Adam({k: self.weights[k] for k in ("bias", "terms")}, rate=0.05, decay=1e-4)
        count, mean, largest = len(vectors), np.zeros_like(vectors), 0.0
        for step in range(rounds):
            length, term, label = batches[step % len(batches)]
            row = np.repeat(np.arange(len(length)), length)
            value, total = self._sums(len(label), row, term)
            error = (sigmoid(value) - label) / len(label)
            own = np.bincount(term, error[row], count)
            pairs = np.stack([np.bincount(term, t[row], count) for t in (error[:, None] * total).T], 1)
            steps.step({"bias": np.array([error.sum()]), "terms": own * weighed})
            # All vectors share one scale, so that those of uninformative terms hardly move.
            slope = pairs - own[:, None] * vectors + 1e-4 * vectors
            mean += 0.1 * (slope - mean)
            largest = max(0.99 * largest, np.abs(slope).max())
            vectors -= 0.05 * mean / (1 - 0.9 ** (step + 1)) / (largest + 1e-12)


def _each(lists: pa.ListArray) -> list[np.ndarray]:
    """The single lists of an array, as views."""
    return np.split(lists.flatten().to_numpy(), np.cumsum(np.diff(lists.offsets.to_numpy())))[:-1]


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """A model fitted on up to TRAINING_ROWS labelled documents.

    Every term of a few documents takes part in pairs, also one that alone says
    nothing about the class.  Without labels of both kinds the score is their smoothed rate.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column("text")):
                row, term = _terms(data, offsets)
                ends = np.searchsorted(row, np.arange(end - first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, end - first),
                        batch.column("label").slice(first, end - first),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(term.astype(np.int32))),
                    ],
                    ["doc_id", "label", "terms"],
                )

    rows = training_texts(docs, labels, "toxic", TRAINING_ROWS).mapInArrow(run, "doc_id long, label int, terms array<int>").toArrow()
    label = rows.column("label").to_numpy().astype(float)
    order = pc.sort_indices(rows, [("doc_id", "ascending")]).to_numpy()
    # The terms are most of what the driver holds: they stay where they arrived until a batch takes them.
    terms = [x for part in rows.column("terms").chunks for x in _each(part)]
    del rows
    toxic, clean = label.sum(), len(label) - label.sum()
    held, bad = np.zeros(1 << TERM_BITS, np.int32), np.zeros(1 << TERM_BITS, np.int32)
    for own, is_toxic in zip(terms, label == 1):
        held[own] += 1
        if is_toxic:
            bad[own] += 1
    used = np.flatnonzero(held >= LEAST_DOCUMENTS) if toxic and clean else np.zeros(0, np.int64)
    held, bad = held[used], bad[used]
    share = (held + 1) / (len(label) + 2)
    gap = bad / max(toxic, 1) - (held - bad) / max(clean, 1)
    evidence = np.abs(gap) / np.sqrt(share * (1 - share) * (1 / max(toxic, 1) + 1 / max(clean, 1)))
    column = np.full(1 << TERM_BITS, -1, np.int32)
    column[used] = np.arange(len(used))
    weights = {
        "bias": np.array([np.log((toxic + 1) / (clean + 1))]),
        "terms": np.zeros(len(used)),
        "vectors": np.random.default_rng(3).normal(0, 0.01, (len(used), FACTORS)),
    }
    model = FactorizationMachine(column, weights)
    if len(used):
        parts = max(1, round(len(label) / BATCH_ROWS))
        batches = []
        for k in range(parts):
            named = []
            for i in order[k::parts]:
                own, terms[i] = column[terms[i]], None
                named.append(own[own >= 0])
            batches.append((np.array([len(x) for x in named]), np.concatenate(named), label[order[k::parts]]))
        del terms, named
        model.fit(batches, evidence >= LEAST_EVIDENCE)
    return model


def toxicity_scores(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.5).

    Whole texts are scored; a null or empty text has the score of a text
    without known terms.  Every row gets a score, repeated rows the same one.
    """
    return scored(docs, model.score, THRESHOLD)
