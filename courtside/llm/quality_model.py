"""Quality scores learned from good examples and unlabelled text.

Positive-unlabelled learning needs no trusted bad examples: with the share of
good documents in the unlabelled text (the class prior) known, the risk on bad
documents is the risk on all text less that of the good part.  A flexible model
can push this estimate below zero, which no true risk can be; the non-negative
estimator takes a step back whenever it does.

Features are counts over a whole text that do not depend on its language: which
kinds of characters follow each other, how often words repeat, how long words are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.samples import class_sample, sampled_texts
from courtside.llm.text import TextBatch, bounded_batches, repeats, window_hashes

# Kinds of bytes: lower case, upper case, digits, bytes of longer characters, then each of these, then the rest.
_OWN_KIND = b" \n.,;:!?'\"()[]{}<>|/\\-_=+*&^%$#@~"
N_KINDS = 5 + len(_OWN_KIND)
_KIND = np.full(256, N_KINDS - 1, np.int64)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 0, 1, 2, 3
_KIND[list(_OWN_KIND)] = np.arange(4, 4 + len(_OWN_KIND))
N_FEATURES = N_KINDS**2 + 6


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of features per text: square roots of shares, so that rare signs still count; all 0 for no text."""
    batch = TextBatch(texts)
    out = np.zeros((batch.n_docs, N_FEATURES), np.float32)
    kinds = _KIND[batch.data]
    pairs = kinds[:-1] * N_KINDS + kinds[1:]
    for i, (a, b) in enumerate(zip(batch.bounds[:-1], batch.bounds[1:])):
        if b - a > 1:
            out[i, : N_KINDS**2] = np.bincount(pairs[a : b - 1], minlength=N_KINDS**2) / (b - a)
    words, hashes = batch.word_bounds, batch.word_hashes()
    docs = np.repeat(np.arange(batch.n_docs), np.diff(words))
    n_words = np.maximum(np.diff(words), 1)
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (docs[1:] == docs[:-1])
    windows, first = window_hashes(hashes, words, 3)
    again = np.zeros(len(hashes), bool)
    again[first[repeats(windows, docs[first])[0]]] = True
    lengths = batch.ends - batch.starts
    for k, marked in enumerate((same, again, lengths == 1, lengths > 20)):
        out[:, N_KINDS**2 + k] = batch.per_doc(marked, words) / n_words
    out = np.sqrt(out)
    out[:, -2] = np.log1p(np.diff(words)) / 10
    out[:, -1] = np.diff(words) > 0
    return out


@dataclass
class QualityModel:
    """Weights of a linear model over standardised features; ``bias`` alone decides without them."""

    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(features @ self.weights + self.bias)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, epochs: int = 100, seed: int = 0
) -> QualityModel:
    """Minimise the non-negative unbiased risk of a linear model with logistic loss, by Adam on mini-batches."""
    rng = np.random.default_rng(seed)
    everything = np.concatenate([positive, unlabelled])
    # Most pairs of character kinds never occur; their weights stay 0.
    used = np.flatnonzero(everything.std(0) > 1e-4)
    centre, spread = everything.mean(0)[used], everything.std(0)[used] + 0.01
    good, mixed = (positive[:, used] - centre) / spread, (unlabelled[:, used] - centre) / spread
    parameters = np.zeros(good.shape[1] + 1)
    first, second, step = np.zeros_like(parameters), np.zeros_like(parameters), 0

    def add_one(rows: np.ndarray) -> np.ndarray:
        return np.concatenate([rows, np.ones((len(rows), 1), np.float32)], axis=1)

    for epoch in range(epochs):
        order = rng.permutation(len(mixed))
        for chosen in np.array_split(order, max(1, len(order) // 500)):
            p, u = add_one(good[rng.integers(0, len(good), len(chosen))]), add_one(mixed[chosen])
            at_p, at_u = p @ parameters, u @ parameters
            # Logistic losses: log(1 + e^-z) for good, log(1 + e^z) for bad.
            bad_risk = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
            of_bad = u.T @ sigmoid(at_u) / len(u) - prior * (p.T @ sigmoid(at_p)) / len(p)
            of_good = -prior * (p.T @ sigmoid(-at_p)) / len(p)
            gradient = of_good + of_bad if bad_risk >= 0 else -of_bad
            gradient[:-1] += 1e-3 * parameters[:-1]
            step += 1
            first += 0.1 * (gradient - first)
            second += 0.001 * (gradient**2 - second)
            rate = 0.05 * (1 - epoch / epochs)
            parameters -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(positive.shape[1], np.float32)
    weights[used] = parameters[:-1] / spread
    return QualityModel(weights, float(parameters[-1] - centre @ weights[used]))


def _feature_rows(rows: DataFrame, columns: dict[str, str], finish) -> DataFrame:
    """Map batches to ``columns`` (name to type) of ``rows`` plus what ``finish`` makes of the features."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            values = finish(text_features(batch["text"]))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), values], [*columns, "value"])

    kind = "binary" if finish is _as_bytes else "double"
    schema = ", ".join(f"{name} {of}" for name, of in {**columns, "value": kind}.items())
    return rows.mapInArrow(measure, schema)


def _as_bytes(features: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in features.astype(np.float16)], pa.binary())


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_size: int = 4000, seed: int = 0) -> QualityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 1 or 0).

    At most about ``sample_size`` good documents and as many unlabelled ones are
    used.  The class prior is the share of good ones among all labelled
    documents, kept off 0 and 1 by one imagined document of each kind.  Bad
    labels serve for nothing else.  Without good documents every score is the prior.
    Documents and labels with a NULL id are left out, NULL and empty texts are not; rows that repeat an
    id all count; further columns are ignored.
    """
    marks = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    counts = {r[0]: r[1] for r in marks.groupBy("quality").count().collect()}
    prior = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    ids = docs.select(F.col("doc_id").cast("bigint").alias("doc_id")).distinct().withColumn("quality", F.lit(-1))
    good = class_sample(marks.where("quality = 1"), "quality", sample_size, seed, keys=("doc_id",))
    mixed = class_sample(ids, "quality", sample_size, seed + 1, keys=("doc_id",))
    both = sampled_texts(docs, good.select("doc_id", "quality").unionByName(mixed))
    found = _feature_rows(both, {"quality": "int", "doc_id": "bigint"}, _as_bytes).collect()
    found.sort(key=lambda r: (r["quality"], r["doc_id"] or 0, r["value"]))
    features = {k: [np.frombuffer(r["value"], np.float16) for r in found if r["quality"] == k] for k in (1, -1)}
    if not features[1]:
        return QualityModel(np.zeros(N_FEATURES, np.float32), float(np.log(prior / (1 - prior))))
    positive, unlabelled = (np.array(features[k], np.float32) for k in (1, -1))
    return fit_positive_unlabelled(positive, unlabelled, prior, seed=seed)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of each document's whole text.

    NULL and empty texts get the score of no words at all; repeated rows get a
    row each; an empty table gives no rows; further columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scored = _feature_rows(rows, {"doc_id": "bigint"}, lambda x: pa.array(model.score(x).astype(np.float64)))
    return scored.withColumnRenamed("value", "score")
