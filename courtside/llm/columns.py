"""Keeping a caller's columns out of the way of an operator's own names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_own_names(docs: DataFrame, *needed: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all its columns under numbers, and the ``needed`` ones under their names too.

    The second result selects the columns as they were.  Whatever an operator calls its columns
    in between, none of the caller's is lost or mistaken for it.
    """
    own = [f"own_{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*own)
    named = plain.select("*", *(F.col(own[docs.columns.index(c)]).alias(c) for c in needed))
    return named, [F.col(number).alias(c) for number, c in zip(own, docs.columns)]
