"""Delivery-log operators: current matches, side stacking and delivery audits.

Match tables are append-only delivery logs.  A match may be delivered more
than once (exact repeats, and corrections that arrive later with a newer
``loaded_at``).  Queries that count each match once first reduce the log to
its *current* rows; queries that audit the feed count every delivery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions import sql as Q
from courtside.functions.columns import date_start_micros, year_of
from courtside.sources.tables import MATCH_COLUMNS

MATCH_KEY = ("tourney_id", "match_num")


def latest_deliveries(
    df: DataFrame, keys: Sequence[str] = MATCH_KEY, order_col: str = "loaded_at"
) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_col``.

    Rows that tie on the key and ``order_col`` are copies of each other, so
    which one survives does not matter.  The ``row_number() = 1`` filter lets
    Spark place a partial per-key limit before the shuffle (WindowGroupLimit),
    so repeated deliveries are dropped map-side and every key's partition
    holds only that key's few versions.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_version", F.row_number().over(w)).where("_version = 1").drop("_version")


def current_matches(matches: DataFrame) -> DataFrame:
    """Latest delivery of each (tourney_id, match_num) of one delivery log."""
    return latest_deliveries(matches, MATCH_KEY)


def current_draws(draws: DataFrame) -> DataFrame:
    """Latest delivery of each (draw, tourney_id, match_num) of the labelled logs."""
    return latest_deliveries(draws, ("draw",) + MATCH_KEY)


# Winner/loser column pairs of the per-side attributes, by output name.
PLAYER_SIDE_FIELDS = {
    "player_id": ("winner_id", "loser_id"),
    "name": ("winner_name", "loser_name"),
    "hand": ("winner_hand", "loser_hand"),
    "ht": ("winner_ht", "loser_ht"),
    "ioc": ("winner_ioc", "loser_ioc"),
    "age": ("winner_age", "loser_age"),
    "rank": ("winner_rank", "loser_rank"),
}

SERVE_STATS = ("ace", "df", "svpt", "1stIn", "1stWon", "2ndWon", "SvGms", "bpSaved", "bpFaced")
SERVE_SIDE_FIELDS = {s: (f"w_{s}", f"l_{s}") for s in SERVE_STATS}


def stack_sides(
    df: DataFrame,
    fields: dict[str, tuple[str | Column, str | Column]],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Turn each match row into a winner row and a loser row (UNION ALL semantics).

    ``fields`` maps an output name to its (winner, loser) source columns.
    The rows are generated from one scan with ``inline(array(struct, struct))``
    rather than a union of two scans.  Adds ``role`` and ``won``.
    """

    def side(role: str, idx: int) -> Column:
        parts = [F.lit(role).alias("role"), F.lit(idx == 0).alias("won")]
        for name, pair in fields.items():
            src = pair[idx]
            parts.append((F.col(src) if isinstance(src, str) else src).alias(name))
        return F.struct(*parts)

    return df.select(*keep, F.inline(F.array(side("winner", 0), side("loser", 1))))


def stack_appearances(matches: DataFrame) -> DataFrame:
    """One row per player appearance: winner and loser halves of every row, duplicates kept."""
    return stack_sides(matches, PLAYER_SIDE_FIELDS, keep=("tourney_id", "match_num", "loaded_at"))


STACK_APPEARANCES_SQL = """
SELECT tourney_id, match_num, loaded_at, 'winner' AS role, true AS won, winner_id AS player_id,
       winner_name AS name, winner_hand AS hand, winner_ht AS ht, winner_ioc AS ioc,
       winner_age AS age, winner_rank AS rank
FROM tour_matches
UNION ALL
SELECT tourney_id, match_num, loaded_at, 'loser', false, loser_id, loser_name, loser_hand,
       loser_ht, loser_ioc, loser_age, loser_rank
FROM tour_matches
"""


def duplicate_delivery_report(draws: DataFrame) -> DataFrame:
    """Per draw: deliveries, distinct matches, exact repeats and corrected matches.

    Rows equal in (tourney_id, match_num, loaded_at) are copies of each other,
    so a distinct row is a distinct (key, loaded_at): the first aggregation
    groups on those four narrow columns instead of hashing all 50, and its
    map-side partial aggregation already folds exact repeats.
    """
    versions = draws.groupBy("draw", "tourney_id", "match_num", "loaded_at").agg(
        F.count(F.lit(1)).alias("copies")
    )
    per_match = versions.groupBy("draw", "tourney_id", "match_num").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_match.groupBy("draw").agg(
        F.sum("rows").cast("long").alias("deliveries"),
        F.count(F.lit(1)).alias("matches"),
        (F.sum("rows") - F.sum("versions")).cast("long").alias("exact_repeats"),
        F.count_if(F.col("versions") >= 2).alias("corrected"),
    )


DUPLICATE_DELIVERY_REPORT_SQL = f"""
WITH d AS {Q.DRAWS},
per_match AS (
  SELECT draw, tourney_id, match_num, count(*) AS rows, count(DISTINCT d) AS versions
  FROM d GROUP BY draw, tourney_id, match_num)
SELECT draw, sum(rows)::BIGINT AS deliveries, count(*)::BIGINT AS matches,
       (sum(rows) - sum(versions))::BIGINT AS exact_repeats,
       count_if(versions >= 2)::BIGINT AS corrected
FROM per_match GROUP BY draw
"""


def late_deliveries(draws: DataFrame, late_after_days: int = 180) -> DataFrame:
    """Per draw and tournament year: deliveries and those loaded more than N days after the start."""
    lateness = F.unix_micros("loaded_at") - date_start_micros("tourney_date")
    limit = F.lit(late_after_days * 86_400 * 1_000_000)
    return (
        draws.where(F.col("tourney_date").isNotNull())
        .groupBy("draw", year_of("tourney_date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(lateness > limit).alias("late"),
        )
    )


LATE_DELIVERIES_SQL = f"""
SELECT draw, (tourney_date // 10000)::INTEGER AS year, count(*)::BIGINT AS deliveries,
       count_if(epoch_us(loaded_at) - epoch_us(strptime(CAST(tourney_date AS VARCHAR), '%Y%m%d'))
                > 180::BIGINT * 86400 * 1000000)::BIGINT AS late
FROM {Q.DRAWS}
WHERE tourney_date IS NOT NULL
GROUP BY ALL
"""


CHANGE_KEY = ("draw",) + MATCH_KEY
COMPARED_COLUMNS = [c for c in MATCH_COLUMNS if c not in MATCH_KEY]


def delivery_change_log(draws: DataFrame) -> DataFrame:
    """Each value that a delivery changed since the match's previous delivery, as text.

    Exact repeats differ in nothing and give no rows, nor does a first delivery.
    """
    versions = Window.partitionBy(*CHANGE_KEY).orderBy("loaded_at")
    previous = F.lag(F.struct(*COMPARED_COLUMNS)).over(versions)
    pairs = F.array(*(
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("previous")[c].cast("string").alias("old_value"),
            F.col(c).cast("string").alias("new_value"),
        )
        for c in COMPARED_COLUMNS
    ))
    changed = F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))
    later = draws.withColumn("previous", previous).where(F.col("previous").isNotNull())
    return later.select(*CHANGE_KEY, "loaded_at", F.inline(changed))


DELIVERY_CHANGE_LOG_SQL = "\nUNION ALL\n".join(
    f"""SELECT draw, tourney_id, match_num, loaded_at, '{c}' AS column_name,
       CAST(old AS VARCHAR) AS old_value, CAST(new AS VARCHAR) AS new_value
FROM (SELECT *, {c} AS new, lag({c}) OVER w AS old, row_number() OVER w AS version
      FROM (SELECT DISTINCT * FROM {Q.DRAWS})
      WINDOW w AS (PARTITION BY draw, tourney_id, match_num ORDER BY loaded_at))
WHERE version > 1 AND old IS DISTINCT FROM new"""
    for c in COMPARED_COLUMNS
)
