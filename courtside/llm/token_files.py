"""Token files: every id of a corpus in the fewest bits its vocabulary needs.

A token file set is a Parquet dataset whose rows are blocks.  A block holds the
ids of whole documents, bit-packed at one fixed width, with the documents' ids
and token counts.  Fixed width makes the bit position of any token a product,
so a reader unpacks a slice of a block without the tokens before it.  Blocks
are written in ascending ``doc_id`` order: ``part`` and ``block`` order them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.text import bounded_batches
from courtside.llm.tokens import load_encoder

BLOCK_TOKENS = 1 << 18
BLOCK_SCHEMA = (
    "part int, block int, position bigint, width int, n_ids bigint, "
    "doc_ids array<bigint>, doc_sizes array<bigint>, payload binary"
)


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Ids below ``2 ** width`` (at most 32 bits) in ``width`` bits each, least significant bit first.

    Eight ids fill ``width`` whole bytes, so each of the eight places in such a
    group is written for all groups at once.
    """
    groups = -(-len(ids) // 8)
    padded = np.zeros(groups * 8, np.uint64)
    padded[: len(ids)] = ids
    places = padded.reshape(groups, 8)
    out = np.zeros((groups, width), np.uint8)
    for place in range(8):
        byte, shift = divmod(place * width, 8)
        value = places[:, place] << np.uint64(shift)
        for k in range(-(-(shift + width) // 8)):
            out[:, byte + k] |= (value >> np.uint64(8 * k)).astype(np.uint8)
    return out.tobytes()[: -(-len(ids) * width // 8)]


def unpack_bits(payload: bytes, width: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` of a packed block, reading only the bytes that hold them."""
    first = start // 8
    groups = -(-(start + count) // 8) - first
    raw = np.frombuffer(payload, np.uint8)[first * width : (first + groups) * width]
    packed = np.zeros(groups * width, np.uint8)
    packed[: len(raw)] = raw
    packed = packed.reshape(groups, width)
    out = np.zeros((groups, 8), np.uint64)
    for place in range(8):
        byte, shift = divmod(place * width, 8)
        value = np.zeros(groups, np.uint64)
        for k in range(-(-(shift + width) // 8)):
            value |= packed[:, byte + k].astype(np.uint64) << np.uint64(8 * k)
        out[:, place] = (value >> np.uint64(shift)) & np.uint64((1 << width) - 1)
    return out.reshape(-1)[start - first * 8 :][:count].astype("<u4")


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Write the ids of all documents (``doc_id``, ``text``), each closed by ``end_id``, to a new ``folder``.

    Documents are dealt to ranges of ``doc_id`` (rows that repeat an id also by
    their text), sorted and tokenized there.  NULL ids come first; a NULL or
    empty text has ``end_id`` alone; an empty table gives an empty file set;
    further columns are ignored.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_file)
        width = int(max(encoder.vocabulary_size - 1, end_id)).bit_length()
        part, block, position = TaskContext.get().partitionId(), 0, 0
        for batch in bounded_batches(batches):
            encoded = [np.append(np.frombuffer(b, "<u4"), end_id) for b in encoder.encode(batch["text"].to_pylist())]
            sizes = np.array([len(x) for x in encoded], np.int64)
            ends = np.cumsum(sizes)
            first = 0
            while first < len(encoded):
                done = int(ends[first - 1]) if first else 0
                last = max(first + 1, int(np.searchsorted(ends, done + BLOCK_TOKENS, "right")))
                ids = np.concatenate(encoded[first:last])
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()),
                    "block": pa.array([block], pa.int32()),
                    "position": pa.array([position], pa.int64()),
                    "width": pa.array([width], pa.int32()),
                    "n_ids": pa.array([len(ids)], pa.int64()),
                    "doc_ids": pa.array([batch["doc_id"][first:last].to_pylist()], pa.list_(pa.int64())),
                    "doc_sizes": pa.array([sizes[first:last]], pa.list_(pa.int64())),
                    "payload": pa.array([pack_bits(ids, width)], pa.binary()),
                })
                position += len(ids)
                block += 1
                first = last

    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.xxhash64("text").alias("tie"),
    )
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    ordered.select("doc_id", "text").mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a token file set: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(BLOCK_SCHEMA).parquet(folder)
    totals = files.groupBy("part").agg(F.sum("n_ids").alias("total"))
    before = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    # One short row per written partition, so the broadcast stays small at any corpus size.
    bases = F.broadcast(totals.select("part", before.alias("base")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                width, first = batch["width"][row].as_py(), batch["first"][row].as_py()
                payload = batch["payload"][row].as_buffer()
                sizes = np.array(batch["doc_sizes"][row].as_py(), np.int64)
                starts = np.cumsum(sizes) - sizes
                ids = unpack_bits(payload, width, 0, int(sizes.sum()))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(batch["doc_ids"][row].as_py(), pa.int64()),
                    "start": pa.array(first + starts),
                    "n_tokens": pa.array(sizes),
                    "ids": pa.array([ids[s : s + n].tobytes() for s, n in zip(starts, sizes)], pa.binary()),
                })

    placed = files.join(bases, "part").select(
        (F.col("base") + F.col("position")).alias("first"), "width", "doc_ids", "doc_sizes", "payload"
    )
    return placed.mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
