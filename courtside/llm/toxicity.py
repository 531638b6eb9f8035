"""Toxicity as an ordered grade, by cumulative-link regression on words.

Grades run from 0 (clean) to 3 (severe).  One weight per word serves every grade:
a text's weighted sum is compared with ordered thresholds, and
``P(grade > k) = sigmoid(sum - threshold_k)``.  The result is the expected grade.

Labels only say toxic or not.  So toxic examples are graded by how surely a model
that never saw them calls them toxic: the examples are dealt to folds, each fold is
judged by a two-grade model of the others, and the odds are cut into three parts of
equal size.  Words that clean texts use too thus weigh less than words that only toxic ones have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.samples import class_sample, sampled_texts
from courtside.llm.text import TextBatch, bounded_batches

BUCKETS = 1 << 20
MIN_LOG_RATIO = 5.0
MIN_EXPLAINED = 1.5
GRADES = 4
FOLDS = 3
STEPS, FOLD_STEPS = 2000, 500
PREFIX_BYTES = 5
# Share of marking words from which a text's strength is counted, on a logarithmic scale.
LEAST_SHARE = 1e-4

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def word_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, bucket and number of times for every bucket that occurs in a document.

    Every run of letters (A to Z in lower case) has a bucket; a longer one has
    another for its first ``PREFIX_BYTES``, which its inflected forms share.
    """
    batch = TextBatch(texts, fold_case=True)
    starts, ends = batch.runs(_LETTER[batch.data])
    long = starts[ends - starts > PREFIX_BYTES]
    hashes = [batch.hashes(starts, ends), batch.hashes(long, long + PREFIX_BYTES) + np.uint64(1)]
    buckets = (np.concatenate(hashes) % np.uint64(BUCKETS)).astype(np.int64)
    docs = np.searchsorted(batch.bounds, np.concatenate([starts, long]), "right") - 1
    pairs, times = np.unique(docs * BUCKETS + buckets, return_counts=True)
    return *np.divmod(pairs, BUCKETS), times


@dataclass
class ToxicityModel:
    """Marking word buckets (sorted), a weight for each, and ascending thresholds between grades."""

    marks: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def sums(self, docs: np.ndarray, buckets: np.ndarray, times: np.ndarray, n_docs: int) -> np.ndarray:
        """Weighted sum of each document's marks."""
        doc, mark, value = mark_shares(self.marks, docs, buckets, times, n_docs)
        return np.bincount(doc, value * self.weights[mark], minlength=n_docs)

    def exceeding(self, sums: np.ndarray) -> np.ndarray:
        """Probability that the grade exceeds 0, 1 and 2."""
        return 1 / (1 + np.exp(-np.clip(sums[:, None] - self.thresholds, -30, 30)))


def mark_shares(marks: np.ndarray, docs: np.ndarray, buckets: np.ndarray, times: np.ndarray, n_docs: int) -> tuple[np.ndarray, ...]:
    """Document, mark and feature value, for every mark that occurs in a document.

    The values of a document sum up to the logarithm of its share of marking
    words over ``LEAST_SHARE``, dealt to its marks in proportion, so neither the
    length of a text nor the number of different marks counts in itself.
    """
    n_words = np.maximum(np.bincount(docs, times, minlength=n_docs), 1)
    at = np.minimum(np.searchsorted(marks, buckets), max(len(marks) - 1, 0))
    hit = marks[at] == buckets if len(marks) else np.zeros(len(buckets), bool)
    doc, mark, count = docs[hit], at[hit], times[hit]
    share = count / n_words[doc]
    total = np.bincount(doc, share, minlength=n_docs)[doc]
    return doc, mark, share / total * np.log(np.maximum(total / LEAST_SHARE, 1))


def find_marks(doc: np.ndarray, bucket: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Sorted buckets of words that mark toxic documents, from the documents and buckets that go together.

    Candidates occur in toxic documents far more often than chance allows, by a
    log-likelihood ratio.  They are taken in order of the toxic documents they
    explain; a document counts half as much after each mark taken from it, so
    the many words that copies of one document share don't crowd out the rest.
    """
    bad = np.bincount(bucket[toxic[doc]], minlength=BUCKETS)
    all_docs = np.bincount(bucket, minlength=BUCKETS)
    usual = np.clip(toxic.mean() if len(toxic) else 0.5, 1e-6, 1 - 1e-6)
    share = np.clip(bad / np.maximum(all_docs, 1), 1e-9, 1 - 1e-9)
    ratio = bad * np.log(share / usual) + (all_docs - bad) * np.log((1 - share) / (1 - usual))
    told = (share > (1 + usual) / 2) & (ratio >= MIN_LOG_RATIO)
    taking = told[bucket] & toxic[doc]
    doc, (candidates, of) = doc[taking], np.unique(bucket[taking], return_inverse=True)
    weight, marks = np.ones(len(toxic)), []
    while len(marks) < len(candidates):
        explained = np.bincount(of, weight[doc], minlength=len(candidates))
        explained[marks] = 0
        best = int(explained.argmax())
        if explained[best] < MIN_EXPLAINED:
            break
        marks.append(best)
        weight[doc[of == best]] /= 2
    return np.sort(candidates[marks])


def fit_grades(
    row: np.ndarray, mark: np.ndarray, value: np.ndarray, grades: np.ndarray, n_marks: int, n_grades: int = GRADES, steps: int = STEPS
) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and ordered thresholds by maximum likelihood (Adam), from sparse features."""
    n, rows = len(grades), np.arange(len(grades))
    # Thresholds are a first value and the logarithms of the steps up from it, so they stay in order.
    parameters = np.concatenate([np.zeros(n_marks), [1.0], np.zeros(n_grades - 2)])
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        weights, gaps = parameters[:n_marks], np.exp(parameters[n_marks + 1 :])
        thresholds = parameters[n_marks] + np.concatenate([[0], np.cumsum(gaps)])
        sums = np.bincount(row, value * weights[mark], minlength=n)
        over = 1 / (1 + np.exp(-np.clip(sums[:, None] - thresholds, -30, 30)))
        # P(grade = k) lies between two neighbouring curves.
        edges = np.concatenate([np.ones((n, 1)), over, np.zeros((n, 1))], axis=1)
        slope = edges * (1 - edges)
        upper, lower = slope[rows, grades], slope[rows, grades + 1]
        likely = n * np.maximum(edges[rows, grades] - edges[rows, grades + 1], 1e-9)
        d_sums = (lower - upper) / likely
        d_edges = np.bincount(grades, upper / likely, n_grades + 1) - np.bincount(grades + 1, lower / likely, n_grades + 1)
        d_thresholds = d_edges[1:-1]
        d_gaps = np.cumsum(d_thresholds[::-1])[::-1][1:] * gaps
        d_weights = np.bincount(mark, value * d_sums[row], minlength=n_marks) + 1e-5 * weights
        gradient = np.concatenate([d_weights, [d_thresholds.sum()], d_gaps])
        first += 0.1 * (gradient - first)
        second += 0.001 * (gradient**2 - second)
        rate = 0.3 * (1 - step / (steps + 1))
        parameters -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
    return parameters[:n_marks], parameters[n_marks] + np.concatenate([[0], np.cumsum(np.exp(parameters[n_marks + 1 :]))])


def train_toxicity(docs: np.ndarray, buckets: np.ndarray, times: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Grade the examples by models of other folds, then find the marks and fit the model.

    The first three arrays are the word counts of all examples, ``toxic`` has a value for each.
    """
    rows = np.arange(len(toxic))

    def fit(chosen: np.ndarray, grades: np.ndarray, n_grades: int, steps: int) -> ToxicityModel:
        """A model of some of the examples; the others have no words here and are left out."""
        own, number = chosen[docs], np.cumsum(chosen) - 1
        words = number[docs[own]], buckets[own], times[own]
        marks = find_marks(*words[:2], grades[chosen] > 0)
        if not len(marks):
            return ToxicityModel(marks, np.zeros(0), np.arange(n_grades - 1) + 10.0)
        return ToxicityModel(marks, *fit_grades(*mark_shares(marks, *words, int(chosen.sum())), grades[chosen], len(marks), n_grades, steps))

    odds = np.zeros(len(toxic))
    for fold in range(FOLDS):
        held = rows % FOLDS == fold
        model = fit(~held, toxic.astype(np.int64), 2, FOLD_STEPS)
        odds[held] = model.sums(docs, buckets, times, len(toxic))[held] - model.thresholds[0]
    cuts = np.quantile(odds[toxic], np.arange(1, GRADES - 1) / (GRADES - 1)) if toxic.any() else []
    return fit(np.ones(len(toxic), bool), np.where(toxic, 1 + np.searchsorted(cuts, odds), 0), GRADES, STEPS)


def _count_rows(rows: DataFrame) -> DataFrame:
    """Word counts of each text as bytes, beside ``doc_id`` and ``toxic``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            docs, buckets, times = word_counts(batch["text"])
            stops = np.searchsorted(docs, np.arange(1, batch.num_rows + 1))
            packed = np.stack([buckets, times], axis=1).astype(np.int32)
            parts = [part.tobytes() for part in np.split(packed, stops[:-1])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], pa.array(parts, pa.binary())], ["doc_id", "toxic", "words"])

    return rows.select("doc_id", "toxic", "text").mapInArrow(count, "doc_id bigint, toxic int, words binary")


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, sample_size: int = 4000, seed: int = 0) -> ToxicityModel:
    """Learn from at most about ``sample_size`` toxic and as many clean documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (1 or 0).  NULL ids are
    left out; NULL and empty texts have no words; rows that repeat an id all count; without
    examples no text is toxic; further columns are ignored.
    """
    marks = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = class_sample(marks, "toxic", sample_size, seed, keys=("doc_id",))
    found = sorted(_count_rows(sampled_texts(docs, chosen)).collect())
    words = [np.frombuffer(r["words"], np.int32).reshape(-1, 2) for r in found]
    owners = np.repeat(np.arange(len(found)), [len(w) for w in words])
    counts = np.concatenate([np.zeros((0, 2), np.int32), *words]).astype(np.int64)
    return train_toxicity(owners, counts[:, 0], counts[:, 1], np.array([r["toxic"] == 1 for r in found], bool))


def grade_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, expected grade ``severity`` (0 to 3) and ``probability`` of being toxic at all, over whole texts.

    A NULL or empty text is graded as one without any marking word; repeated
    rows get a row each; an empty table gives no rows; further columns are ignored.
    """

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            over = model.exceeding(model.sums(*word_counts(batch["text"]), batch.num_rows))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "severity": pa.array(over.sum(axis=1)), "probability": pa.array(over[:, 0]),
            })

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(grade, "doc_id bigint, severity double, probability double")
