"""Bounded samples of labelled rows for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 30


def fold(doc_id: Column, n: int) -> Column:
    """Fold 0 to ``n - 1`` of a document, from the CRC-32 of its id as text; NULL ids are in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % n, F.lit(0))


def class_sample(
    rows: DataFrame, label: str, per_class: int, seed: int = 0, keys: tuple[str, ...] = ("doc_id", "text")
) -> DataFrame:
    """About ``per_class`` rows of each value of ``label`` (which has few values), the same ones on every run.

    Rows are chosen by their ``keys``.  Rows without a label are left out.  A class below the bound is taken whole;
    the sample never exceeds twice the bound.
    """
    labelled = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    if not counts:
        return labelled.limit(0)
    share = F.create_map(*(F.lit(x) for value, n in counts.items() for x in (value, min(1.0, per_class / n))))
    place = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(_SCALE)) / _SCALE
    return labelled.where(place < share[F.col(label)]).limit(2 * per_class * len(counts))


def sampled_texts(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents in a sample of ids, with its other columns.

    ``chosen`` comes from ``class_sample``, whose bound makes it a few thousand short
    rows.  So it goes to the documents, and no text is shuffled.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.join(F.broadcast(chosen), "doc_id")
