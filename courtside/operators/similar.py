"""Players with the most similar serve profile: nearest neighbours without comparing all pairs.

Profiles are points in a space of standardised rates.  A tree of median cuts, made from a
bounded sample, divides the space into cells of about equal numbers of points.  Each
point first looks for neighbours in its own cell.  The distance of the last one it needs rules
out every cell whose bounding box is farther away; only the cells that are left are searched.

Equal profiles are one point.  It keeps the smallest ids only, as no others can be among
the nearest, so a profile that very many players share costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import run_folder

RATES = ["ace_rate", "df_rate", "first_in", "serve_won", "bp_saved"]
CELL_POINTS = 1000
MAX_CELLS = 4096
SAMPLE_POINTS = 100_000
# Points compared at a time with all members of a cell.
BLOCK = 256

_POINT = "point bigint, place array<double>, ids array<bigint>, cell int"
_FOUND = "point bigint, found array<struct<distance: double, id: bigint>>"


def standardised(profiles: DataFrame) -> DataFrame:
    """``player_id`` and ``place``: each rate minus its mean, divided by the population standard deviation (0 if that is 0)."""
    known = profiles.dropna(subset=RATES)
    # One row; a mean of equal values may differ from them in the last digit, hence the test on the extremes.
    stats = known.agg(*(f(c).alias(f"{n}_{c}") for c in RATES for n, f in (("mean", F.mean), ("spread", F.stddev_pop), ("low", F.min), ("high", F.max)))).first()
    scaled = (
        F.lit(0.0) if stats[f"low_{c}"] == stats[f"high_{c}"] else (F.col(c) - F.lit(stats[f"mean_{c}"])) / F.lit(stats[f"spread_{c}"])
        for c in RATES
    )
    return known.select("player_id", F.array(*scaled).alias("place"))


def median_cuts(sample: np.ndarray, n_cells: int) -> list[tuple[int, float]]:
    """Dimension and value of each cut of a balanced tree with ``n_cells`` (a power of two) leaves, level by level."""
    cuts, parts = [], [sample]
    while len(parts) < n_cells:
        halves = []
        for part in parts:
            dimension = int(np.ptp(part, axis=0).argmax()) if len(part) else 0
            value = float(np.median(part[:, dimension])) if len(part) else 0.0
            cuts.append((dimension, value))
            right = part[:, dimension] > value
            halves += [part[~right], part[right]]
        parts = halves
    return cuts


def cells_of(places: np.ndarray, cuts: list[tuple[int, float]]) -> np.ndarray:
    """Cell of each place."""
    dimensions, values = np.array([d for d, _ in cuts], np.int64), np.array([v for _, v in cuts])
    node = np.zeros(len(places), np.int64)
    for _ in range((len(cuts) + 1).bit_length() - 1):
        node = 2 * node + 1 + (places[np.arange(len(places)), dimensions[node]] > values[node])
    return node - len(cuts)


def _places(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(RATES))


def nearest(queries: pa.Table, members: pa.Table, needed: int) -> pa.Table:
    """For each query point the ``needed`` nearest ids among the members, ties by smaller id."""
    own = _places(members["place"])
    ids = members["ids"].combine_chunks()
    sizes = np.diff(ids.offsets.to_numpy())
    owner, all_ids = np.repeat(np.arange(len(own)), sizes), ids.flatten().to_numpy()
    found = []
    wanted = _places(queries["place"])
    for first in range(0, len(wanted), BLOCK):
        apart = np.sqrt(((wanted[first : first + BLOCK, None] - own[None]) ** 2).sum(axis=2))
        limit = np.partition(apart, min(needed, len(own)) - 1, axis=1)[:, min(needed, len(own)) - 1]
        for row, reach in zip(apart, limit):
            # Every point has an id, so the nearest ids are among the nearest points.
            near = np.flatnonzero(row[owner] <= reach)
            order = np.lexsort((all_ids[near], row[owner[near]]))[:needed]
            found.append([{"distance": row[owner[k]], "id": all_ids[k]} for k in near[order]])
    kind = pa.list_(pa.struct([("distance", pa.float64()), ("id", pa.int64())]))
    return pa.table({"point": queries["point"], "found": pa.array(found, kind)})


def similar_players(profiles: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` players most alike each player of ``profiles`` (``player_id`` and ``RATES``), as ``place`` 1, 2 and so on.

    Distance is Euclidean over the standardised rates; ties go to the smaller id.  Players without
    one of the rates are left out.  With fewer than ``n`` others, all are listed.
    """
    spark = profiles.sparkSession
    folder = run_folder(spark, "similar-players")
    standardised(profiles).write.parquet(f"{folder}/players")
    players = spark.read.parquet(f"{folder}/players")
    needed = n + 1

    # The smallest ids of each profile, found by rank so that no list grows with its players.
    grouped = players.groupBy("place").agg(F.count(F.lit(1)).alias("players"), F.min("player_id").alias("point"))
    n_points = grouped.count()
    if n_points == 0:
        return spark.createDataFrame([], "player_id bigint, place int, similar_id bigint, distance double")
    n_cells = min(MAX_CELLS, 1 << max(0, int(n_points / CELL_POINTS).bit_length()))
    share = min(1.0, SAMPLE_POINTS / n_points)
    sample = grouped.where(F.pmod(F.xxhash64("place"), F.lit(1 << 30)) < int(share * (1 << 30))).select("place").limit(2 * SAMPLE_POINTS)
    cuts = median_cuts(_places(sample.toArrow()["place"]), n_cells)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("cell", pa.array(cells_of(_places(batch["place"]), cuts), pa.int32()))

    ranked = players.withColumn("rank", F.row_number().over(Window.partitionBy("place").orderBy("player_id"))).where(F.col("rank") <= needed)
    points = ranked.groupBy("place").agg(F.min("player_id").alias("point"), F.array_sort(F.collect_list("player_id")).alias("ids"))
    points.select("point", "place", "ids").mapInArrow(deal, _POINT).write.parquet(f"{folder}/points")
    points = spark.read.schema(_POINT).parquet(f"{folder}/points")

    # A box per cell: at most MAX_CELLS rows.
    edges = [f(F.get("place", F.lit(k))).alias(f"{name}{k}") for name, f in (("low", F.min), ("high", F.max)) for k in range(len(RATES))]
    boxes = points.groupBy("cell").agg(*edges).toArrow()
    numbers = boxes["cell"].to_numpy()
    low, high = (np.stack([boxes[f"{name}{k}"].to_numpy() for k in range(len(RATES))], axis=1) for name in ("low", "high"))

    def visit(cell: pa.Table) -> pa.Table:
        """The cells that each point of a cell has to search, its own among them."""
        reach = np.array([f[-1]["distance"] if len(f) == needed else np.inf for f in nearest(cell, cell, needed)["found"].to_pylist()])
        places, rows, seen = _places(cell["place"]), [], []
        for first in range(0, len(places), BLOCK):
            part = places[first : first + BLOCK, None]
            gap = np.sqrt((np.maximum(np.maximum(low - part, part - high), 0) ** 2).sum(axis=2))
            # A little more than needed, so that rounding rules out no cell.
            row, box = np.nonzero(gap <= reach[first : first + BLOCK, None] * (1 + 1e-9))
            rows.append(row + first)
            seen.append(numbers[box])
        row = np.concatenate(rows)
        return cell.select(["point", "place"]).take(row).append_column("cell", pa.array(np.concatenate(seen), pa.int32()))

    visits = points.groupBy("cell").applyInArrow(visit, "point bigint, place array<double>, cell int")
    partial = visits.groupBy("cell").cogroup(points.groupBy("cell")).applyInArrow(lambda q, m: nearest(q, m, needed), _FOUND)
    merged = partial.groupBy("point").agg(F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, needed).alias("found"))
    own = players.join(points.select("place", "point"), "place").join(merged, "point")
    others = F.slice(F.filter("found", lambda f: f["id"] != F.col("player_id")), 1, n)
    return own.select("player_id", F.posexplode(others).alias("at", "other")).select(
        "player_id", (F.col("at") + 1).cast("int").alias("place"), F.col("other.id").alias("similar_id"), F.col("other.distance").alias("distance")
    )


SIMILAR_PLAYERS_SQL = """
WITH z AS (SELECT player_id, {scaled} FROM ({profiles}) WHERE {known})
SELECT a.player_id, row_number() OVER (PARTITION BY a.player_id ORDER BY {distance}, b.player_id)::INT AS place,
       b.player_id AS similar_id, {distance} AS distance
FROM z a JOIN z b ON a.player_id <> b.player_id
QUALIFY place <= 10
"""


def similar_players_sql(profiles_sql: str) -> str:
    """Statement that compares all pairs of the players in another statement."""
    return SIMILAR_PLAYERS_SQL.format(
        profiles=profiles_sql,
        known=" AND ".join(f"{c} IS NOT NULL" for c in RATES),
        scaled=", ".join(f"coalesce(({c} - avg({c}) OVER ()) / nullif(stddev_pop({c}) OVER (), 0), 0) AS {c}" for c in RATES),
        distance="sqrt(" + " + ".join(f"(a.{c} - b.{c}) ** 2" for c in RATES) + ")",
    )
