"""Near-duplicate documents by MinHash with tensored tables.

A document's shingles are its distinct runs of ``shingle_words`` words.  A table
key needs ``2 * ROWS`` minhashes, but no table has minhashes of its own: two collections of
``SKETCHES`` short sketches are computed, and every pair of a left and a right
sketch keys one table.  ``SKETCHES ** 2`` tables thus cost the hashing of
``2 * SKETCHES``.  A sketch that no other document has cannot match in any table,
so only shared sketches are paired.

In each bucket every document is compared with one pivot by signature, not with
all others.  Documents that agree roughly form candidate groups, and inside these
the full shingle sets decide which documents are linked.  Large groups are cut
into tiles that are compared two at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.columns import with_own_names
from courtside.llm.text import TextBatch, bounded_batches, mix, window_hashes
from courtside.operators.graph import connected_components
from courtside.session import run_folder

SHINGLE_WORDS = 5
SKETCHES = 16
ROWS = 4
MIN_PERCENT = 80
# Share of equal signature bytes that makes a candidate.  Linked documents share about 0.8 of them.
ROUGH_SHARE = 0.4
TILE_SHINGLES = 2_000_000
_BITMAP_WORDS = 32

_HASHES = 2 * SKETCHES * ROWS
_FACTORS = mix(np.arange(1, _HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_MASKS = mix(np.arange(1001, _HASHES + 1001, dtype=np.uint64))

_SKETCH_SCHEMA = (
    "doc_id bigint, text_hash bigint, row bigint, n_shingles bigint, digest binary, "
    "left array<bigint>, right array<bigint>, signature binary"
)


def shingle_sets(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A to Z in lower case.

    A text with fewer words than a shingle has its whole sequence as its only shingle; one without words has none.
    """
    batch = TextBatch(texts, fold_case=True)
    hashes, bounds = batch.word_hashes(), batch.word_bounds
    windows, first = window_hashes(hashes, bounds, shingle_words)
    own = np.searchsorted(first, bounds)
    sets = [np.unique(windows[a:b]) for a, b in zip(own[:-1], own[1:])]
    counts = np.diff(bounds)
    for n in range(1, shingle_words):
        short, start = window_hashes(hashes, bounds, n)
        for doc in np.flatnonzero(counts == n):
            at = np.searchsorted(start, bounds[doc])
            sets[doc] = mix(short[at : at + 1] + np.uint64(n))
    return sets


def minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """Smallest value of each hash function over each (non-empty) set."""
    items = np.concatenate(sets)
    firsts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), _HASHES), np.uint64)
    for k in range(_HASHES):
        out[:, k] = np.minimum.reduceat((items ^ _MASKS[k]) * _FACTORS[k] >> np.uint64(20), firsts)
    return out


def _sketch(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 33
    for batch in bounded_batches(batches):
        sets = shingle_sets(batch["text"], shingle_words)
        full = [i for i, s in enumerate(sets) if len(s)]
        columns: dict[str, list] = {name: [None] * len(sets) for name in ("digest", "left", "right", "signature")}
        if full:
            lowest = minhashes([sets[i] for i in full])
            rows = lowest.reshape(len(full), 2 * SKETCHES, ROWS)
            sketches = np.arange(2 * SKETCHES, dtype=np.uint64)[None] + np.zeros((len(full), 1), np.uint64)
            for k in range(ROWS):
                sketches = mix(sketches * np.uint64(31) + rows[:, :, k])
            sketches = sketches.view(np.int64)
            signature = mix(lowest).astype(np.uint8)
            for at, i in enumerate(full):
                digest = np.array([sets[i].sum(), mix(sets[i]).sum()], np.uint64)
                columns["digest"][i] = digest.tobytes()
                columns["left"][i] = sketches[at, :SKETCHES]
                columns["right"][i] = sketches[at, SKETCHES:]
                columns["signature"][i] = signature[at].tobytes()
        numbers = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                batch["text_hash"],
                pa.array(np.arange(row, row + len(sets))),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(columns["digest"], pa.binary()),
                pa.array(columns["left"], numbers),
                pa.array(columns["right"], numbers),
                pa.array(columns["signature"], pa.binary()),
            ],
            names=["doc_id", "text_hash", "row", "n_shingles", "digest", "left", "right", "signature"],
        )
        row += len(sets)


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose signatures agree in ``ROUGH_SHARE`` of their bytes."""
    for batch in batches:
        if batch.num_rows:
            left, right = (
                np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, _HASHES) for c in ("s", "t")
            )
            alike = (left == right).mean(axis=1) >= ROUGH_SHARE
            yield batch.select(["src", "dst"]).filter(pa.array(alike))


def candidate_pairs(nodes: DataFrame) -> DataFrame:
    """Links that join every node with the pivots it shares a bucket with, where their signatures agree roughly.

    The pivot of a bucket is its smallest node.  Buckets of one large group mostly
    share their pivots, so the distinct pairs stay few for each node.
    """
    sketches = nodes.select("node", F.explode(F.concat("left", "right")).alias("sketch"))
    shared = sketches.groupBy("sketch").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("sketch")
    own = sketches.join(shared, "sketch").groupBy("node").agg(F.collect_set("sketch").alias("shared"))
    sides = own.join(nodes, "node").select(
        "node", F.array_intersect("left", "shared").alias("left"), F.array_intersect("right", "shared").alias("right")
    )
    keys = sides.select("node", "right", F.explode("left").alias("l")).select("node", "l", F.explode("right").alias("r"))
    keyed = keys.select("node", F.xxhash64("l", "r").alias("key"))
    pivots = keyed.groupBy("key").agg(F.min("node").alias("pivot"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = (
        keyed.join(pivots.drop("n"), "key")
        .where("node != pivot")
        .select(F.col("pivot").alias("src"), F.col("node").alias("dst"))
        .distinct()
    )
    signed = pairs.join(nodes.select(F.col("node").alias("src"), F.col("signature").alias("s")), "src").join(
        nodes.select(F.col("node").alias("dst"), F.col("signature").alias("t")), "dst"
    )
    alike = signed.select("src", "dst", "s", "t").mapInArrow(_agreeing, "src bigint, dst bigint")
    # A chain through a node's pivots connects what its pairs connect, and nodes with the same pivots share its links.
    chains = alike.groupBy("dst").agg(F.collect_set("src").alias("pivots")).select(
        F.array_sort(F.array_append("pivots", F.col("dst"))).alias("chain")
    )
    steps = F.arrays_zip(F.slice("chain", F.lit(1), F.size("chain") - 1).alias("src"), F.slice("chain", F.lit(2), F.size("chain") - 1).alias("dst"))
    return chains.select(F.inline(steps)).toDF("src", "dst").distinct()


def link_sets(sets: list[np.ndarray], side: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all sets connected by similarity, without those that add nothing.

    Linked: ``100 * intersection >= MIN_PERCENT * union``.  Where ``side`` has two
    values, only sets of different sides are compared.  The bits that differ
    between two parity bitmaps never outnumber the elements that differ between
    the sets, so most pairs are ruled out without a look at the sets.
    """
    sizes = np.array([len(s) for s in sets])
    bitmaps = np.zeros((len(sets), _BITMAP_WORDS), np.uint64)
    for i, s in enumerate(sets):
        bits = np.bincount((s % np.uint64(64 * _BITMAP_WORDS)).astype(np.int64), minlength=64 * _BITMAP_WORDS) & 1
        bitmaps[i] = np.packbits(bits.astype(np.uint8)).view(np.uint64)
    two_sided = len(np.unique(side)) > 1
    label, links = np.arange(len(sets)), []
    for i in range(1, len(sets)):
        differing = np.bitwise_count(bitmaps[:i] ^ bitmaps[i]).sum(axis=1, dtype=np.int64)
        possible = differing * (100 + MIN_PERCENT) <= (100 - MIN_PERCENT) * (sizes[:i] + sizes[i])
        if two_sided:
            possible &= side[:i] != side[i]
        rest = np.flatnonzero(possible)
        while len(rest := rest[label[rest] != label[i]]):
            j, rest = rest[0], rest[1:]
            both = np.sort(np.concatenate([sets[i], sets[j]]))
            common = int((both[1:] == both[:-1]).sum())
            if 100 * common >= MIN_PERCENT * (len(both) - common):
                links.append((i, int(j)))
                label[label == label[j]] = label[i]
    return links


def _verify(tile: pa.Table, shingle_words: int) -> pa.Table:
    tile = tile.combine_chunks()
    nodes, unique = np.unique(tile["node"].to_numpy(), return_index=True)
    texts = tile["text"].take(pa.array(unique)).combine_chunks()
    texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
    links = link_sets(shingle_sets(texts, shingle_words), tile["tile"].to_numpy()[unique])
    ends = np.array(links, np.int64).reshape(-1, 2)
    both = np.concatenate([ends, ends[:, ::-1]])
    return pa.table({"src": nodes[both[:, 0]], "dst": nodes[both[:, 1]]})


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id``.

    Texts are compared by their distinct runs of ``shingle_words`` words.
    ``component_id`` is the smallest id reachable over links, the own one
    included.  Texts with equal shingle sets are one node, so copies cost no
    comparison.  A NULL text or one without words is linked with nothing; NULL
    ids take part but name no component unless all its ids are NULL; repeated
    rows get a row each; an empty table gives no rows; further columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("text_hash")
    )
    rows.mapInArrow(lambda batches: _sketch(batches, shingle_words), _SKETCH_SCHEMA).write.parquet(f"{folder}/sketches")
    sketched = spark.read.schema(_SKETCH_SCHEMA).parquet(f"{folder}/sketches")

    distinct = sketched.where("n_shingles > 0").groupBy("digest").agg(
        F.min("row").alias("node"), F.min("doc_id").alias("first_id")
    )
    distinct.join(sketched.drop("digest"), F.col("node") == F.col("row")).drop("row").write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    pairs = candidate_pairs(nodes)
    both_ways = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    groups = connected_components(spark, both_ways).withColumnRenamed("component", "group")

    sized = groups.join(nodes.select("node", "n_shingles", "doc_id", "text_hash"), "node")
    tiles = sized.groupBy("group").agg(F.ceil(F.sum("n_shingles") / TILE_SHINGLES).alias("tiles"))
    members = sized.join(tiles, "group").withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")))
    own_text = (rows["text_hash"] == members["text_hash"]) & rows["doc_id"].eqNullSafe(members["doc_id"])
    texts = rows.join(members, own_text).select("group", "node", "tile", "tiles", "text")
    paired = texts.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1))).select(
        "group", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "node", "tile", "text"
    )

    def verify(tile: pa.Table) -> pa.Table:
        return _verify(tile, shingle_words)

    links = paired.groupBy("group", "low", "high").applyInArrow(verify, "src bigint, dst bigint")
    linked = connected_components(spark, links)

    named = nodes.select("node", "digest", "first_id").join(linked, "node", "left")
    smallest = named.where("component IS NOT NULL").groupBy("component").agg(F.min("first_id").alias("smallest"))
    answers = named.join(smallest, "component", "left").select(
        "digest", F.coalesce("smallest", "first_id").alias("component_id")
    )
    return sketched.join(answers, "digest", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents whose id names their component, with their columns; of repeated rows one stays."""
    kept = near_duplicate_groups(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id")
    keys = kept.select(name, F.col("text_hash").alias("_text_hash")).distinct()
    rows, own_columns = with_own_names(docs, "doc_id", "text")
    keyed = rows.withColumns({"_id": name, "_text_hash": F.xxhash64(F.col("text").cast("string"))}).drop("doc_id", "text")
    return keyed.join(keys, ["_id", "_text_hash"], "left_semi").dropDuplicates(["_id", "_text_hash"]).select(*own_columns)
