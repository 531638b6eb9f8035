"""Packing documents into training sequences of a fixed number of tokens.

Documents are laid end to end and the line of tokens is cut every
``sequence_length`` tokens.  The first pass tokenizes each input partition and
writes its ids with each document's position inside the partition.  Prefix sums
over the partitions' totals turn these into positions in the whole corpus; the
second pass cuts each document at the window borders.  A window that spans two
partitions gets a piece from either, so no partition waits for another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.text import bounded_batches
from courtside.llm.tokens import load_encoder
from courtside.session import run_folder

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
)


def write_token_runs(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Token ids of each document with its position in its partition, written and read back.

    Ids take two bytes where the vocabulary allows, else four (``width``).
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_file)
        width = 2 if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else 4
        part, position = TaskContext.get().partitionId(), 0
        for batch in bounded_batches(batches):
            ids = [
                np.append(np.frombuffer(b, "<u4"), end_id).astype(f"<u{width}")
                for b in encoder.encode(batch["text"].to_pylist())
            ]
            sizes = np.array([len(x) for x in ids], np.int64)
            before = position + np.cumsum(sizes) - sizes
            position += int(sizes.sum())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "part": pa.array(np.full(len(ids), part, np.int32)),
                "position": pa.array(before),
                "n_tokens": pa.array(sizes),
                "width": pa.array(np.full(len(ids), width, np.int32)),
                "ids": pa.array([x.tobytes() for x in ids], pa.binary()),
            })

    spark = docs.sparkSession
    schema = "doc_id bigint, part int, position bigint, n_tokens bigint, width int, ids binary"
    folder = run_folder(spark, "token-runs")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows.mapInArrow(encode, schema).write.parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def pack_sequences(docs: DataFrame, tokenizer_file: str, end_id: int, sequence_length: int = 2048) -> DataFrame:
    """Pieces of documents (``doc_id``, ``text``) in sequences of ``sequence_length`` tokens.

    One row per piece: ``start`` and ``length`` within the document's ids,
    ``doc_tokens`` (all its ids, ``end_id`` included), ``sequence_id``,
    ``offset`` in the sequence, and ``ids`` as little-endian unsigned 32-bit
    integers.  Every sequence but the last is full.  A NULL or empty text is a
    document of ``end_id`` alone; repeated rows and repeated or NULL ids are
    packed as separate documents; an empty table gives no rows; further columns
    are ignored.
    """
    runs = write_token_runs(docs, tokenizer_file, end_id)
    totals = runs.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    # One short row per input partition, so the broadcast stays small at any corpus size.
    bases = F.broadcast(totals.select("part", before.alias("base")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "ids"):
            rows: dict[str, list] = {name: [] for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")}
            columns = (batch[c].to_pylist() for c in ("doc_id", "first", "n_tokens", "width", "ids"))
            for doc_id, first, size, width, raw in zip(*columns):
                ids = np.frombuffer(raw, f"<u{width}").astype("<u4")
                start = 0
                while start < size:
                    sequence, offset = divmod(first + start, sequence_length)
                    length = min(sequence_length - offset, size - start)
                    piece = (doc_id, start, length, size, sequence, offset, ids[start : start + length].tobytes())
                    for column, value in zip(rows.values(), piece):
                        column.append(value)
                    start += length
            types = [pa.int64()] * 6 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows.values(), types)], list(rows))

    placed = runs.join(bases, "part").select(
        "doc_id", (F.col("base") + F.col("position")).alias("first"), "n_tokens", "width", "ids"
    )
    return placed.mapInArrow(cut, PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Whole sequences (``sequence_id``, ``ids``) from their pieces; each group holds one sequence's tokens."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(ordered, F.lit(b""), lambda done, p: F.concat(done, p["ids"]))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"))
