"""Quality rules from repetition: how much of a text lies in phrases and lines it has had before.

Words are hashed once per batch; rolling hashes over them give every phrase of
several lengths, and a sort per length finds the phrases that come back.  The
verdict compares the share of characters inside repeated phrases and lines
with a limit per length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.text import TextBatch, bounded_batches, repeats, window_hashes

# Largest share of a text's word characters inside repeated phrases of so many words.
PHRASE_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
# Largest share of a text's word characters inside repeated lines.
LINE_LIMIT = 0.20
MIN_WORDS = 50
SYMBOLS = b"#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SCHEMA = (
    "doc_id bigint, "
    + ", ".join(f"{name} bigint" for name in COUNTS)
    + ", dup_line_chars bigint, "
    + ", ".join(f"dup_{n}gram_chars bigint" for n in PHRASE_LIMITS)
)


def _covered(batch: TextBatch, first: np.ndarray, n: int) -> np.ndarray:
    """Which words lie in one of the ``n``-word windows that start at ``first``."""
    marks = np.zeros(len(batch.starts) + 1, np.int64)
    np.add.at(marks, first, 1)
    np.add.at(marks, first + n, -1)
    return np.cumsum(marks[:-1]) > 0


def count_repetition(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of ``SCHEMA`` for each text of an Arrow array."""
    batch = TextBatch(texts)
    data, words = batch.data, batch.word_bounds
    docs = np.repeat(np.arange(batch.n_docs), np.diff(words))
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = points[batch.ends] - points[batch.starts]
    out = {"n_words": np.diff(words), "word_chars": batch.per_doc(chars, words)}
    out["n_symbols"] = batch.per_doc(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)))

    starts, ends = batch.runs(data != 0x0A)
    first_word, last_word = np.searchsorted(batch.starts, starts), np.searchsorted(batch.starts, ends)
    written = last_word > first_word
    starts, ends, first_word, last_word = (x[written] for x in (starts, ends, first_word, last_word))
    line_docs = np.searchsorted(batch.bounds, starts, "right") - 1
    repeated, _ = repeats(batch.hashes(starts, ends), line_docs)
    line_bounds = np.searchsorted(line_docs, np.arange(batch.n_docs + 1))
    until = np.concatenate([[0], np.cumsum(chars)])
    out["n_dup_lines"] = batch.per_doc(repeated, line_bounds)
    line_chars = np.where(repeated, until[last_word] - until[first_word], 0)

    hashes = batch.word_hashes()
    windows, first = window_hashes(hashes, words, 3)
    _, shared = repeats(windows, docs[first])
    out["n_repeat_words"] = batch.per_doc(_covered(batch, first[shared], 3), words)
    out["dup_line_chars"] = batch.per_doc(line_chars, line_bounds)
    for n in PHRASE_LIMITS:
        windows, first = window_hashes(hashes, words, n)
        later, _ = repeats(windows, docs[first])
        out[f"dup_{n}gram_chars"] = batch.per_doc(np.where(_covered(batch, first[later], n), chars, 0), words)
    return out


def repetition_verdicts(docs: DataFrame) -> DataFrame:
    """Counts and verdict for each document (``doc_id``, ``text``), over its whole text.

    ``base_failed``: fewer than 50 words, or more than half of the words in
    three-word phrases that occur twice or more.  ``kept``: not so, and no share
    of ``PHRASE_LIMITS`` or ``LINE_LIMIT`` exceeded.  A NULL text has no words
    and fails; repeated rows get a row each; an empty table gives no rows;
    further columns are ignored.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            counts = {name: pa.array(v.astype(np.int64)) for name, v in count_repetition(batch["text"]).items()}
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], **counts})

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = rows.mapInArrow(measure, SCHEMA)
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    within = F.col("dup_line_chars") <= LINE_LIMIT * F.col("word_chars")
    for n, limit in PHRASE_LIMITS.items():
        within &= F.col(f"dup_{n}gram_chars") <= limit * F.col("word_chars")
    return counts.withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & within)
