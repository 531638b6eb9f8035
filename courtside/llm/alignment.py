"""Aligning the tokens that two tokenizers make of the same texts.

One vocabulary is byte-level, the other consists of pieces with ``U+2581`` for a space.
Both see a text with a space before it.  Where a token of either ends at the same
byte, the tokens up to there form a group: the shortest stretch that both cut in whole
tokens.  The ends are intersected by galloping: each end of the shorter list is looked
up in the longer one by doubling steps from the last place found, then by binary
search.  The ranks found this way also tell which tokens overlap.

Neither vocabulary has a token that goes on from a visible character to a space, so a
text is cut there, and the distinct stretches of a chunk of texts are aligned once.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.text import bounded_batches
from courtside.session import run_folder

CHUNK_BYTES = 1 << 19
# Short stretches recur most, so only they are kept from chunk to chunk, at about 300 bytes each.
MAX_CACHED_STRETCHES = 250_000
LASTING_LENGTH = 8
# Pairs of ids whose counts every task gets; they make up nearly all links of a corpus.
COMMON_PAIRS = 1 << 16
_BORDER = re.compile(r"(?<=\S) ")

# One row per chunk of texts.  Binary columns hold 32-bit numbers: stretches of each text, those stretches by number, then
# for each distinct stretch its A tokens, B tokens, groups and links, and the links of all of them as places in ``pairs``.
_CHUNK_SCHEMA = (
    "first_row bigint, doc_ids array<bigint>, n_stretches binary, stretches binary, n_a binary, n_b binary, "
    "n_groups binary, n_links binary, links binary, groups string, pairs array<bigint>, counts array<bigint>"
)
_DOCUMENT_SCHEMA = (
    "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"
)

# A chunk is a large row.  Parquet looks at sizes only every hundred rows by default, and would hold that many chunks at once.
# It also keeps the smallest and largest value of each row group until a file is closed, which here are all chunks of a partition.
_SMALL_ROW_GROUPS = {
    "compression": "zstd", "parquet.block.size": 4 << 20, "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1,
    "parquet.column.statistics.enabled": "false",
}
# Nor shall a task read all chunks of its partition in one batch, or hand them to Python so.
_ONE_ROW_BATCHES = {"spark.sql.parquet.columnarReaderBatchSize": 1, "spark.sql.execution.arrow.maxRecordsPerBatch": 1}

# What is kept of a stretch: its A and B tokens and groups in numbers, the groups as text with ";" after each, and a
# 64-bit number per overlapping pair of tokens.
Stretch = tuple[int, int, int, str, bytes]


def gallop(shorter: list[int], longer: list[int]) -> list[int]:
    """For each of some ascending numbers, how many of the ``longer`` list are smaller."""
    ranks, at, size = [], 0, len(longer)
    for end in shorter:
        low, step = at, 1
        while at + step < size and longer[at + step] < end:
            low = at + step
            step *= 2
        at = bisect_left(longer, end, low, min(at + step, size))
        ranks.append(at)
    return ranks


def overlaps(ends_a: list[int], ends_b: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Token numbers of all overlapping pairs, and those of the tokens that end together.

    Both lists are ascending and end with the same number.
    """
    swap = len(ends_a) > len(ends_b)
    shorter, longer = (ends_b, ends_a) if swap else (ends_a, ends_b)
    last = np.array(gallop(shorter, longer), np.int64)
    together = np.array(longer, np.int64)[last] == np.array(shorter, np.int64)
    # A token begins in the one that holds the end before it, or in the next if both ended there.
    first = np.concatenate([[0], (last + together)[:-1]])
    sizes = last - first + 1
    own = np.repeat(np.arange(len(shorter)), sizes)
    other = np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[own]
    ending, ending_other = np.flatnonzero(together), last[together]
    return (other, own, ending_other, ending) if swap else (own, other, ending, ending_other)


def _byte_alphabet() -> dict[str, int]:
    """Characters that stand for bytes in byte-level vocabularies: visible ones for themselves, the rest from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Aligner:
    """Tokenizes stretches of text with both vocabularies and aligns them; remembers short ones."""

    def __init__(self, byte_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._a = Tokenizer.from_file(byte_file)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=piece_file)
        alphabet = _byte_alphabet()
        # Names of special tokens may hold other characters, but texts never yield those tokens.
        self._bytes_a = [b""] * self._a.get_vocab_size()
        for token, i in self._a.get_vocab().items():
            self._bytes_a[i] = bytes(alphabet.get(c, 0) for c in token)
        self._bytes_b = [
            bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self._b.id_to_piece, range(self._b.vocab_size())))
        ]
        self._sizes_a, self._sizes_b = (np.array([len(t) for t in spelling]) for spelling in (self._bytes_a, self._bytes_b))
        # Each id as it stands before another of its side, and as the last one of a group.
        self._names_a = np.array([(f"{i},", f"{i}|") for i in range(len(self._bytes_a))], object)
        self._names_b = np.array([(f"{i},", f"{i};") for i in range(len(self._bytes_b))], object)
        self._guard = len(self._b.encode("a"))
        self._known: dict[str, Stretch | None] = {}

    def align(self, stretches: list[str]) -> list[Stretch | None]:
        """Alignment of each stretch with a space before it; None where a vocabulary doesn't give its bytes back."""
        missing = [s for s in stretches if s not in self._known]
        found: dict[str, Stretch | None] = {}
        for first in range(0, len(missing), 5_000):
            self._learn(missing[first : first + 5_000], found)
        aligned = [found[s] if s in found else self._known[s] for s in stretches]
        if len(self._known) < MAX_CACHED_STRETCHES:
            self._known.update((s, a) for s, a in found.items() if len(s) <= LASTING_LENGTH)
        return aligned

    def _learn(self, stretches: list[str], found: dict[str, Stretch | None]) -> None:
        """Add the alignment of new stretches to ``found``."""
        spaced = [f" {s}" for s in stretches]
        tokens_a = [e.ids for e in self._a.encode_batch_fast(spaced, add_special_tokens=False)]
        # The letter before it keeps an empty stretch from being dropped.
        tokens_b = [ids[self._guard :] for ids in self._b.encode([f"a{s}" for s in spaced], num_threads=1)]
        sizes = [(len(text.encode()), len(a), len(b)) for text, a, b in zip(spaced, tokens_a, tokens_b)]
        a, b = (np.fromiter(chain.from_iterable(tokens), np.int64) for tokens in (tokens_a, tokens_b))
        raw = "".join(spaced).encode()
        if not raw == self._spelled(self._bytes_a, a) == self._spelled(self._bytes_b, b):
            if len(stretches) == 1:
                found[stretches[0]] = None
            else:
                self._learn(stretches[: len(stretches) // 2], found)
                self._learn(stretches[len(stretches) // 2 :], found)
            return
        link_a, link_b, last_a, last_b = overlaps(np.cumsum(self._sizes_a[a]).tolist(), np.cumsum(self._sizes_b[b]).tolist())
        links = a[link_a] << 32 | b[link_b]
        # Groups stand one after another, each with its A tokens first.
        before_b = np.repeat(np.concatenate([[0], last_b[:-1] + 1]), np.diff(last_a, prepend=-1))
        before_a = np.repeat(last_a + 1, np.diff(last_b, prepend=-1))
        names = np.empty(len(a) + len(b), object)
        names[np.arange(len(a)) + before_b] = self._names_a[a, _marked(last_a, len(a))]
        names[np.arange(len(b)) + before_a] = self._names_b[b, _marked(last_b, len(b))]
        names = names.tolist()
        # Links are in the order of the tokens, so those of a stretch stand together.
        stops_a = np.cumsum([n for _, n, _ in sizes])
        link_stops = np.searchsorted(link_a, stops_a).tolist()
        group_stops = np.searchsorted(last_a, stops_a).tolist()
        packed, at, link, group = links.tobytes(), 0, 0, 0
        for stretch, (_, n_a, n_b), link_stop, group_stop in zip(stretches, sizes, link_stops, group_stops):
            text = "".join(names[at : at + n_a + n_b])
            found[stretch] = n_a, n_b, group_stop - group, text, packed[8 * link : 8 * link_stop]
            at, link, group = at + n_a + n_b, link_stop, group_stop

    @staticmethod
    def _spelled(spelling: list[bytes], ids: np.ndarray) -> bytes:
        return b"".join(map(spelling.__getitem__, ids.tolist()))


def _marked(places: np.ndarray, size: int) -> np.ndarray:
    marks = np.zeros(size, np.int64)
    marks[places] = 1
    return marks


@lru_cache(maxsize=1)
def _load_aligner(byte_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_file, piece_file)


def _align_chunk(aligner: Aligner, texts: list[str | None]) -> dict[str, pa.Array]:
    """Stretches of all texts by number, the alignment of each distinct one, and how often each pair of ids is linked."""
    cut = [_BORDER.split(t) if t else [] for t in texts]
    numbers = {s: k for k, s in enumerate(dict.fromkeys(chain.from_iterable(cut)))}
    aligned = aligner.align(list(numbers))
    if None in aligned:
        cut = [own if all(aligned[numbers[s]] is not None for s in own) else [] for own in cut]
    stretches = np.fromiter(map(numbers.__getitem__, chain.from_iterable(cut)), np.int32)
    n_a, n_b, n_groups, groups, packed = zip(*(a or (0, 0, 0, "", b"") for a in aligned)) if aligned else ((),) * 5
    n_links = np.array([len(p) // 8 for p in packed], np.int64)
    pairs, places = np.unique(np.frombuffer(b"".join(packed), np.int64), return_inverse=True)
    times = np.repeat(np.bincount(stretches, minlength=len(aligned)), n_links)
    counts = np.bincount(places, times, minlength=len(pairs)).astype(np.int64)
    numbered = {"n_stretches": [len(own) for own in cut], "stretches": stretches, "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "links": places}
    return {
        **{name: pa.array([np.array(values, np.int32).tobytes()], pa.binary()) for name, values in numbered.items()},
        "groups": pa.array(["\n".join(groups)], pa.string()),
        "pairs": pa.array([pairs], pa.list_(pa.int64())),
        "counts": pa.array([counts], pa.list_(pa.int64())),
    }


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of neighbouring values, ``sizes`` of them at a time."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(total[np.concatenate([[0], np.cumsum(sizes)])])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Chunks with their numbers as arrays."""
    # This process may have aligned texts before; the room of its vocabularies is needed for the rows now.
    _load_aligner.cache_clear()
    for batch in batches:
        for k in range(batch.num_rows):
            chunk = {name: batch[name][k] for name in batch.schema.names}
            yield {
                name: np.frombuffer(value.as_buffer(), np.int32) if pa.types.is_binary(value.type) else value
                for name, value in chunk.items()
            } | {"pairs": chunk["pairs"].values.to_numpy()}


class _CommonPairs:
    """Counts of the most frequent pairs, and whether each is the most frequent one with its B id."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("pair")
        self.pair, self.count, self.best = (table[c].to_numpy() for c in ("pair", "count", "best"))

    def places(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each pair among the common ones, and whether it is one."""
        at = np.minimum(np.searchsorted(self.pair, pairs), max(len(self.pair) - 1, 0))
        return at, self.pair[at] == pairs if len(self.pair) else np.zeros(len(pairs), bool)

    def documents(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per document, with the counts of its links between common pairs."""
        for chunk in _chunks(batches):
            at, common = self.places(chunk["pairs"])
            best, count = (np.where(common, v[at], 0) if len(v) else np.zeros(len(at), np.int64) for v in (self.best, self.count))
            per_stretch = {c: chunk[c] for c in ("n_a", "n_b", "n_groups", "n_links")} | {
                "n_best": _sums(best[chunk["links"]], chunk["n_links"]),
                "count_sum": _sums(count[chunk["links"]], chunk["n_links"]),
            }
            groups, stops = chunk["groups"].as_py().split("\n"), np.cumsum(chunk["n_stretches"])
            texts = ["".join([groups[s] for s in chunk["stretches"][a:b].tolist()])[:-1] for a, b in zip(stops - chunk["n_stretches"], stops)]
            yield pa.RecordBatch.from_pydict({
                "row": pa.array(chunk["first_row"].as_py() + np.arange(len(texts))),
                "doc_id": chunk["doc_ids"].values,
                **{c: pa.array(_sums(v[chunk["stretches"]], chunk["n_stretches"])) for c, v in per_stretch.items()},
                "groups": pa.array(texts, pa.string()),
            })

    def rare_links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The other pairs of each document, and how often it links them."""
        for chunk in _chunks(batches):
            rare = ~self.places(chunk["pairs"])[1]
            if not rare.any():
                continue
            # Links of the distinct stretches that are rare, then all places in the texts that have those stretches.
            linked = np.flatnonzero(rare[chunk["links"]])
            stretch = np.repeat(np.arange(len(chunk["n_links"])), chunk["n_links"])[linked]
            doc = np.repeat(np.arange(len(chunk["n_stretches"])), chunk["n_stretches"])
            order = np.argsort(chunk["stretches"], kind="stable")
            first, stop = (np.searchsorted(chunk["stretches"][order], stretch, side) for side in ("left", "right"))
            times = stop - first
            within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            owner = doc[order[np.repeat(first, times) + within]]
            n_pairs = len(chunk["pairs"])
            found, n = np.unique(owner * n_pairs + np.repeat(chunk["links"][linked], times), return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "row": pa.array(chunk["first_row"].as_py() + found // n_pairs), "pair": pa.array(chunk["pairs"][found % n_pairs]), "n": pa.array(n),
            })


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, groups: Column | None = None) -> DataFrame:
    """How the tokens of two vocabularies lie over each text of ``docs`` (``doc_id``, ``text``).

    ``byte_file`` is a byte-level vocabulary (A), ``piece_file`` a model of pieces (B).
    Names of special tokens in a text are plain text.  One row per document:
    ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links`` (pairs of an A and a B token
    that share a byte), ``n_best`` (links whose pair of ids is linked no less often in
    the corpus than any other pair with that B id), ``count_sum`` (those counts, summed
    over the links) and ``groups``, such as ``17,4|9;5|6,7``: A and B ids of each group.
    Where something shorter made of that column will do, pass the expression as ``groups``.

    A NULL or empty text, and one whose bytes a vocabulary doesn't give back, has no
    tokens: zeros and empty ``groups``.  Repeated rows and ids get a row each and count
    as often; an empty table gives no rows; further columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "token-alignment")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _load_aligner(byte_file, piece_file)
        row = TaskContext.get().partitionId() << 33
        for batch in bounded_batches(batches, max_bytes=CHUNK_BYTES):
            ids = pa.array([batch["doc_id"].to_pylist()], pa.list_(pa.int64()))
            found = _align_chunk(aligner, batch["text"].to_pylist())
            yield pa.RecordBatch.from_pydict({"first_row": pa.array([row], pa.int64()), "doc_ids": ids, **found})
            row += batch.num_rows

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows.mapInArrow(align, _CHUNK_SCHEMA).write.options(**_SMALL_ROW_GROUPS).parquet(f"{folder}/chunks")
    single = spark.newSession()
    for setting, value in _ONE_ROW_BATCHES.items():
        single.conf.set(setting, value)
    chunks = single.read.schema(_CHUNK_SCHEMA).parquet(f"{folder}/chunks")

    counted = chunks.select(F.inline(F.arrays_zip("pairs", "counts"))).groupBy(F.col("pairs").alias("pair")).agg(F.sum("counts").alias("count"))
    # At most as many pairs share a B id as A has ids.
    of_b = Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    counted.withColumn("best", F.col("count") == F.max("count").over(of_b)).write.parquet(f"{folder}/pairs")
    ranked = spark.read.schema("pair bigint, count bigint, best boolean").parquet(f"{folder}/pairs")
    common = _CommonPairs(ranked.orderBy(F.desc("count"), "pair").limit(COMMON_PAIRS).toArrow())

    linked = chunks.select("first_row", "n_stretches", "stretches", "n_links", "links", "pairs")
    # `ranked` once more, since the join runs in the session of the chunks.
    ranked = single.read.schema(ranked.schema).parquet(f"{folder}/pairs")
    linked.mapInArrow(common.rare_links, "row bigint, pair bigint, n bigint").join(ranked, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("rare_best"), F.sum(F.col("n") * F.col("count")).alias("rare_sum")
    ).write.parquet(f"{folder}/rare")
    found = chunks.drop("counts").mapInArrow(common.documents, _DOCUMENT_SCHEMA)
    found = found.withColumn("groups", F.col("groups") if groups is None else groups)
    found.write.parquet(f"{folder}/documents")

    rare = spark.read.schema("row bigint, rare_best bigint, rare_sum bigint").parquet(f"{folder}/rare")
    kept = spark.read.schema(found.schema).parquet(f"{folder}/documents")
    return kept.join(rare, "row", "left").select(
        *("doc_id", "n_a", "n_b", "n_groups", "n_links"),
        (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"),
        "groups",
    )
