"""What each of several text filters removes, alone and in any order with the others.

Texts are measured by a table-driven transducer over their UTF-8 bytes.  Its state
says whether the last byte was part of a word; a table gives for each state and byte
the marks to set: a word begins, a capital, a code point, a symbol.  As the next state
depends on the byte alone, one table lookup marks a whole batch.  Words go
into a hash table that compares their bytes before it calls two of them equal.

Filters only look at a text, and at whether an earlier document has the same one.  So
the number of documents for each set of failed filters tells everything about every order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.text import IS_SPACE, TextBatch, bounded_batches, mix

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SYMBOLS = b"#$%&*|"

WORD_BEGINS, CAPITAL, CODE_POINT, SYMBOL = 1, 2, 4, 8
BETWEEN, INSIDE = 0, 1

NEXT_STATE = np.where(IS_SPACE, BETWEEN, INSIDE).astype(np.uint8)


def _marks() -> np.ndarray:
    """Marks by state and byte."""
    table = np.zeros((2, 256), np.uint8)
    table[BETWEEN][~IS_SPACE] |= WORD_BEGINS
    table[:, 65:91] |= CAPITAL
    # Bytes 128 to 191 go on with a code point.
    table[:, [*range(128), *range(192, 256)]] |= CODE_POINT
    table[:, list(SYMBOLS)] |= SYMBOL
    return table


MARKS = _marks()


def equal_spans(data: np.ndarray, first: np.ndarray, second: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the bytes from ``first`` equal those from ``second``, for ``sizes`` bytes each."""
    same = np.ones(len(first), bool)
    open_, done, width = np.arange(len(first)), 0, 8
    while len(open_ := open_[same[open_] & (sizes[open_] > done)]):
        # Places past the end of a span are compared with themselves.
        places = done + np.arange(width)
        within = places < sizes[open_, None]
        left = np.where(within, first[open_, None] + places, 0)
        right = np.where(within, second[open_, None] + places, 0)
        same[open_] = (data[left] == data[right]).all(axis=1)
        done += width
        # Few spans are long, so the steps can grow with them.
        width = max(8, min(1 << 20, (1 << 20) // max(len(open_), 1)))
    return same


def distinct_words(batch: TextBatch) -> np.ndarray:
    """Number of different words of each document, by open addressing in one table for the batch."""
    starts, sizes = batch.starts, batch.ends - batch.starts
    docs = np.repeat(np.arange(batch.n_docs), np.diff(batch.word_bounds))
    mask = (1 << max(4, int(2 * len(starts)).bit_length())) - 1
    slots = (mix(batch.word_hashes() + mix(docs.astype(np.uint64))) & np.uint64(mask)).astype(np.int64)
    table = np.full(mask + 1, -1, np.int64)
    new = np.zeros(len(starts), bool)
    waiting = np.arange(len(starts))
    while len(waiting):
        at = slots[waiting]
        free = table[at] < 0
        table[at[free]] = waiting[free]
        holder = table[at]
        settled = (docs[holder] == docs[waiting]) & (sizes[holder] == sizes[waiting])
        maybe = np.flatnonzero(settled & (holder != waiting))
        settled[maybe] = equal_spans(batch.data, starts[holder[maybe]], starts[waiting[maybe]], sizes[waiting[maybe]])
        new[holder[holder == waiting]] = True
        waiting = waiting[~settled]
        slots[waiting] = (slots[waiting] + 1) & mask
    return batch.per_doc(new, batch.word_bounds)


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """``words``, ``distinct``, ``capitals``, ``code_points`` and ``symbols`` of each text; NULL counts as empty."""
    batch = TextBatch(texts)
    states = np.zeros(len(batch.data), np.uint8)
    states[1:] = NEXT_STATE[batch.data[:-1]]
    states[batch.bounds[:-1][batch.bounds[:-1] < len(states)]] = BETWEEN
    marks = MARKS[states, batch.data]
    counts = {
        name: batch.per_doc(marks & mark != 0)
        for name, mark in (("words", WORD_BEGINS), ("capitals", CAPITAL), ("code_points", CODE_POINT), ("symbols", SYMBOL))
    }
    return counts | {"distinct": distinct_words(batch)}


def failed_filters(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Filters A to D that each text fails, as bits from the lowest on."""
    failed = (
        counts["words"] < MIN_WORDS,
        100 * counts["distinct"] < MIN_DISTINCT_PERCENT * counts["words"],
        100 * counts["capitals"] > MAX_CAPITAL_PERCENT * counts["code_points"],
        counts["symbols"] > 0,
    )
    return sum(f.astype(np.int32) << k for k, f in enumerate(failed))


def filter_failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``digest`` of the text and ``failed`` for each row of ``docs`` (``doc_id``, ``text``, ``source``).

    ``failed`` has a bit for each of the filters A to D: few words, few different
    words, many capitals, symbols.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            failed = pa.array(failed_filters(measure(batch["text"])), pa.int32())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["source"], batch["digest"], failed], ["doc_id", "source", "digest", "failed"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        text.alias("text"),
    )
    return rows.mapInArrow(scan, "doc_id bigint, source string, digest binary, failed int")


def _orders() -> tuple[list[str], dict[str, np.ndarray]]:
    """All orders of the filters, and for each step of each (row) the weight of every set of failed filters (column)."""
    names = ["".join(order) for order in permutations(FILTERS)]
    sets = np.arange(1 << len(FILTERS))
    sizes = np.bitwise_count(sets).astype(np.int64)
    rows: dict[str, list[np.ndarray]] = {name: [] for name in ("kept", "removed", "redundant", "unique_fails", "shapley")}
    for order in names:
        earlier = np.zeros(len(sets), bool)
        for name in order:
            fails = (sets >> FILTERS.index(name)) & 1 == 1
            rows["removed"].append(fails & ~earlier)
            rows["redundant"].append(fails & earlier)
            rows["unique_fails"].append(fails & (sizes == 1))
            # Each filter that a text fails comes first among them in an equal share of all orders.
            rows["shapley"].append(np.where(fails, len(names) // np.maximum(sizes, 1), 0))
            earlier = earlier | fails
            rows["kept"].append(~earlier)
    return names, {name: np.array(values, np.int64) for name, values in rows.items()}


AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, "
    "good_lost bigint, toxic_lost bigint, shapley bigint"
)


def _audit_part(rows: pa.Table) -> pa.Table:
    """Every step of every order for one part, from its counts for each set of failed filters."""
    names, weights = _orders()
    counts = {}
    for column in ("n", "good", "toxic"):
        counts[column] = np.zeros(1 << len(FILTERS), np.int64)
        counts[column][rows["failed"].to_numpy()] = rows[column].to_numpy()
    steps = len(names) * len(FILTERS)
    return pa.table({
        "part": pa.array([rows["part"][0].as_py()] * steps, pa.string()),
        "filter_order": np.repeat(names, len(FILTERS)).tolist(),
        "step": pa.array(np.tile(np.arange(1, len(FILTERS) + 1), len(names)), pa.int32()),
        **{name: weights[name] @ counts["n"] for name in ("kept", "removed", "redundant", "unique_fails")},
        "good_lost": weights["removed"] @ counts["good"],
        "toxic_lost": weights["removed"] @ counts["toxic"],
        "shapley": weights["shapley"] @ counts["n"],
    })


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Effect of five filters on ``docs`` (``doc_id``, ``text``, ``source``) at every step of each of their 120 orders.

    A document fails A with fewer than ``MIN_WORDS`` words, B if less than
    ``MIN_DISTINCT_PERCENT`` of its words are different, C if capitals A to Z exceed
    ``MAX_CAPITAL_PERCENT`` of its code points, D if it holds any of ``SYMBOLS``, and E if a smaller
    id has the same text.  One row per ``part`` (a source), ``filter_order`` and ``step``:
    documents ``kept`` after it, ``removed`` by it, ``redundant`` (they fail its filter but are gone),
    ``unique_fails`` (they fail no other), ``good_lost`` and ``toxic_lost`` (removed, with
    ``quality`` or ``toxic`` 1 in ``labels``), and ``shapley``: what its filter removes, summed over all orders.

    A NULL text is an empty one, a NULL source the part ``''``.  Repeated rows each count,
    and none of them is a copy of the other, as their ids are equal; a NULL id comes
    before all others; labels that repeat an id count once; an empty table gives no rows;
    further columns are ignored.
    """
    marks = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    found = filter_failures(docs)
    kind = ["digest", "failed", "part", "good", "toxic"]
    marked = found.join(marks, found["doc_id"] == marks["labelled"], "left").select(
        "doc_id",
        "digest",
        "failed",
        F.coalesce("source", F.lit("")).alias("part"),
        F.coalesce("good", F.lit(0)).alias("good"),
        F.coalesce("toxic", F.lit(0)).alias("toxic"),
    )
    # Copies are folded before they meet, so a text that fills a third of the corpus is a few rows.
    folded = marked.groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("n")).groupBy(*kind).agg(
        F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first")
    )
    original = F.col("first.doc_id").eqNullSafe(F.min("first").over(Window.partitionBy("digest"))["doc_id"])
    split = folded.withColumn("originals", F.when(original, F.col("first.n")).otherwise(0))
    copy_bit = 1 << FILTERS.index("E")
    both = F.array(
        F.struct(F.col("failed").alias("failed"), F.col("originals").alias("n")),
        F.struct(F.col("failed").bitwiseOR(F.lit(copy_bit)).alias("failed"), (F.col("n") - F.col("originals")).alias("n")),
    )
    sets = split.select("part", "good", "toxic", F.inline(both)).groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )
    return sets.groupBy("part").applyInArrow(_audit_part, AUDIT_SCHEMA)
