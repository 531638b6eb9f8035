"""Exact duplicates by merging sorted digest runs up a tree of partitions.

Every input partition first reduces its own documents to a sorted run with one
entry per distinct text.  In each round the runs of up to ``FAN_IN`` neighbours
are merged: entries of one such family and one digest meet, their tasks sort
what arrives and fold equal digests into one entry.  A family's entries are
spread over many tasks by digest, so the last round is as parallel as the
first, and a text with a third of all rows never sends more than ``FAN_IN``
entries to a task.  The answers then return down the same tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.columns import with_own_names
from courtside.session import run_folder

FAN_IN = 16

_KEY = ["digest", "n_bytes", "check"]
_RUN_SCHEMA = "run int, digest binary, n_bytes bigint, check bigint, keep_id bigint, group_size bigint"


def digest_rows(docs: DataFrame) -> DataFrame:
    """Identity of each text (SHA-256, byte length and a second 64-bit hash) with its input partition as ``run``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.spark_partition_id().alias("run"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).cast("bigint").alias("n_bytes"),
        F.xxhash64(text).alias("check"),
    )


def _fold(keep_largest: bool):
    """Merge step over a task's sorted entries: equal neighbours become one entry, across batches too."""
    better = max if keep_largest else min

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, keep, size = None, None, 0
        for batch in batches:
            done: list[tuple] = []
            for *key, doc_id, count in zip(*(column.to_pylist() for column in batch.columns)):
                if key == open_key:
                    ids = [i for i in (keep, doc_id) if i is not None]
                    keep, size = (better(ids) if ids else None), size + count
                else:
                    if open_key is not None:
                        done.append((*open_key, keep, size))
                    open_key, keep, size = key, doc_id, count
            if done:
                yield _entries(done)
        if open_key is not None:
            yield _entries([(*open_key, keep, size)])

    return fold


def _entries(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    names = ["run", *_KEY, "keep_id", "group_size"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def exact_groups(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size`` and ``digest`` of its text.

    Texts are equal when their bytes are; NULL counts as empty.  ``keep_id`` is
    the smallest (or ``"largest"``) id of the group; it is NULL only where every
    id of the group is.  Entries merge only if digest, byte length and check
    hash all agree.  Repeated rows count as members each; an empty table gives
    no rows; further columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    spark = docs.sparkSession
    folder = run_folder(spark, "digest-runs")
    fold = _fold(keep == "largest")

    digest_rows(docs).write.parquet(f"{folder}/documents")
    members = spark.read.parquet(f"{folder}/documents")

    def merge(entries: DataFrame, level: int) -> DataFrame:
        """Merge the runs of each family, write the result and read it back."""
        ordered = entries.sortWithinPartitions("run", *_KEY).select("run", *_KEY, "keep_id", "group_size")
        ordered.mapInArrow(fold, _RUN_SCHEMA).write.parquet(f"{folder}/level-{level}")
        return spark.read.schema(_RUN_SCHEMA).parquet(f"{folder}/level-{level}")

    parent = F.floor(F.col("run") / FAN_IN).cast("int")
    single = members.select("run", *_KEY, F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"))
    levels = [merge(single.repartition("run", "digest"), 0)]
    n_runs = (levels[0].agg(F.max("run")).first()[0] or 0) + 1
    while n_runs > 1:
        risen = levels[-1].withColumn("run", parent)
        levels.append(merge(risen.repartition("run", "digest"), len(levels)))
        n_runs = -(-n_runs // FAN_IN)

    answers = levels.pop()
    while levels:
        below = levels.pop().select("run", *_KEY)
        risen = answers.withColumnRenamed("run", "parent")
        answers = below.withColumn("parent", parent).join(risen, ["parent", *_KEY]).drop("parent")
    return members.join(answers, ["run", *_KEY]).select("doc_id", "keep_id", "group_size", "digest")


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """The documents whose ``doc_id`` stays in its group, with their columns; of repeated kept rows one stays.

    Documents with a NULL id stay only if no document with an id has their text.
    """
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    kept = exact_groups(docs, keep).select(
        F.coalesce(F.col("keep_id").cast("string"), F.lit("")).alias("_id"), F.col("digest").alias("_digest")
    )
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows, own_columns = with_own_names(docs, "doc_id", "text")
    keyed = rows.withColumns({"_id": name, "_digest": F.unhex(F.sha2(text, 256))}).drop("doc_id", "text")
    staying = keyed.join(kept.distinct(), ["_id", "_digest"], "left_semi")
    return staying.dropDuplicates(["_id", "_digest"]).select(*own_columns)
