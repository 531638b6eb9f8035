"""Weekly ranking analytics, ranking cleaning and the match-to-ranking as-of lookup.

The rankings table holds one row per player per ranking week, with some
exact repeats and some restatements (same week and player, another rank).
Per-player windows here run over at most one row per (player, date): a
player's history is bounded by the calendar, never by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions import sql as Q

ROWS_PER_PARTITION = 500_000


def dealt_by(rankings: DataFrame, *keys: str) -> DataFrame:
    """``rankings`` hash-partitioned by ``keys``, in as many partitions as keep each at about ``ROWS_PER_PARTITION`` rows.

    Ranking rows are short and compress well, so partitions of a fixed size in
    bytes, or a fixed number of them, would give a task more rows than it can sort in memory.
    """
    return rankings.repartition(max(1, -(-rankings.count() // ROWS_PER_PARTITION)), *keys)


def career_high_rank(rankings: DataFrame) -> DataFrame:
    """Per player: best rank, first date it was held, distinct weeks, first and last week.

    ``min(struct(rank, ranking_date))`` picks the best rank and, among its
    dates, the earliest, in the same aggregation as the other measures.
    """
    agg = rankings.groupBy("player").agg(
        F.min(F.struct("rank", "ranking_date")).alias("best"),
        F.count_distinct("ranking_date").alias("weeks_ranked"),
        F.min("ranking_date").alias("first_ranked"),
        F.max("ranking_date").alias("last_ranked"),
    )
    return agg.select(
        "player",
        F.col("best.rank").alias("best_rank"),
        F.col("best.ranking_date").alias("first_date"),
        "weeks_ranked",
        "first_ranked",
        "last_ranked",
    )


CAREER_HIGH_RANK_SQL = """
SELECT player, min(rank) AS best_rank, arg_min(ranking_date, (rank, ranking_date)) AS first_date,
       count(DISTINCT ranking_date)::BIGINT AS weeks_ranked,
       min(ranking_date) AS first_ranked, max(ranking_date) AS last_ranked
FROM rankings GROUP BY player
"""


def weeks_at_top(rankings: DataFrame) -> DataFrame:
    """Distinct ranking weeks at rank 1 per player, most first."""
    return (
        rankings.where(F.col("rank") == 1)
        .groupBy("player")
        .agg(F.count_distinct("ranking_date").alias("weeks"))
        .orderBy(F.desc("weeks"), F.asc("player"))
    )


WEEKS_AT_TOP_SQL = """
SELECT player, count(DISTINCT ranking_date)::BIGINT AS weeks
FROM rankings WHERE rank = 1 GROUP BY player ORDER BY weeks DESC, player ASC
"""


def best_rank_per_week(rankings: DataFrame) -> DataFrame:
    """One row per (player, ranking_date) with the smallest rank stated for it."""
    return rankings.groupBy("player", "ranking_date").agg(F.min("rank").alias("rank"))


def weekly_rank_changes(rankings: DataFrame) -> DataFrame:
    """Per player and week: previous week, its rank and the climb since (positive is better).

    The input is hash-partitioned by player once; the per-week reduction and
    the per-player window both reuse that partitioning, so the plan has a
    single shuffle.
    """
    weekly = best_rank_per_week(dealt_by(rankings, "player"))
    w = Window.partitionBy("player").orderBy("ranking_date")
    return weekly.select(
        "player",
        "ranking_date",
        "rank",
        F.lag("ranking_date").over(w).alias("prev_date"),
        F.lag("rank").over(w).alias("prev_rank"),
    ).withColumn("change", F.col("prev_rank") - F.col("rank"))


WEEKLY_RANK_CHANGES_SQL = """
WITH w AS (SELECT player, ranking_date, min(rank) AS rank FROM rankings GROUP BY ALL)
SELECT player, ranking_date, rank,
       lag(ranking_date) OVER (PARTITION BY player ORDER BY ranking_date) AS prev_date,
       lag(rank) OVER (PARTITION BY player ORDER BY ranking_date) AS prev_rank,
       lag(rank) OVER (PARTITION BY player ORDER BY ranking_date) - rank AS change
FROM w
"""


def ranking_versions(rankings: DataFrame) -> DataFrame:
    """Distinct rows of each (ranking_date, player), with how many distinct versions it has.

    One shuffle by (ranking_date, player): the de-duplication and the
    per-key version count both run inside that partitioning.
    """
    distinct_rows = (
        dealt_by(rankings, "ranking_date", "player")
        .groupBy("ranking_date", "player", "rank", "points")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    w = Window.partitionBy("ranking_date", "player")
    return distinct_rows.withColumn("versions", F.count(F.lit(1)).over(w))


RANKINGS_CLEAN_SQL = """
SELECT ranking_date, any_value(rank) AS rank, player, any_value(points) AS points
FROM (SELECT DISTINCT ranking_date, rank, player, points FROM rankings)
GROUP BY ranking_date, player HAVING count(*) = 1
"""


def match_rank_asof_check(current: DataFrame, rankings: DataFrame) -> DataFrame:
    """Each match's winner rank beside the rank from the latest ranking week on or before the match.

    An as-of join without a range join: ranking weeks and match dates of a
    player are merged into one date-ordered sequence, and each match date
    takes the last ranking week seen before it (``last(..., ignorenulls)``
    over a running frame).  Match dates are reduced to distinct (player,
    date) first, so the per-player sequence is bounded by the calendar even
    for a player who wins a large share of all matches; the answers are then
    joined back to the matches on (winner_id, tourney_date).
    """
    kept = current.where(F.col("winner_id").isNotNull() & F.col("tourney_date").isNotNull())
    match_days = kept.select(
        F.col("winner_id").alias("player"),
        F.col("tourney_date").alias("date"),
        F.lit(1).alias("kind"),
        F.lit(None).cast("int").alias("week"),
        F.lit(None).cast("int").alias("week_rank"),
    ).distinct()
    weeks = best_rank_per_week(rankings).select(
        "player",
        F.col("ranking_date").alias("date"),
        F.lit(0).alias("kind"),
        F.col("ranking_date").alias("week"),
        F.col("rank").alias("week_rank"),
    )
    # Ranking weeks sort before match dates on the same day: "on or before".
    w = (
        Window.partitionBy("player")
        .orderBy("date", "kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    asof = (
        weeks.unionByName(match_days)
        .select(
            "player",
            "date",
            "kind",
            F.last("week", ignorenulls=True).over(w).alias("asof_date"),
            F.last("week_rank", ignorenulls=True).over(w).alias("asof_rank"),
        )
        .where(F.col("kind") == 1)
        .select(
            F.col("player").alias("_p"), F.col("date").alias("_d"), "asof_date", "asof_rank"
        )
    )
    joined = kept.join(
        asof, (kept["winner_id"] == asof["_p"]) & (kept["tourney_date"] == asof["_d"]), "left"
    )
    return joined.select(
        "tourney_id",
        "match_num",
        "winner_id",
        "tourney_date",
        "winner_rank",
        "asof_date",
        "asof_rank",
        (F.col("winner_rank") == F.col("asof_rank")).alias("agrees"),
    )


MATCH_RANK_ASOF_CHECK_SQL = f"""
WITH c AS (SELECT * FROM {Q.current('tour_matches')}
           WHERE winner_id IS NOT NULL AND tourney_date IS NOT NULL),
w AS (SELECT player, ranking_date, min(rank) AS rank FROM rankings GROUP BY ALL),
a AS (SELECT c.tourney_id, c.match_num, max(w.ranking_date) AS asof_date
      FROM c LEFT JOIN w ON w.player = c.winner_id AND w.ranking_date <= c.tourney_date
      GROUP BY c.tourney_id, c.match_num)
SELECT c.tourney_id, c.match_num, c.winner_id, c.tourney_date, c.winner_rank,
       a.asof_date, w.rank AS asof_rank, c.winner_rank = w.rank AS agrees
FROM c JOIN a USING (tourney_id, match_num)
LEFT JOIN w ON w.player = c.winner_id AND w.ranking_date = a.asof_date
"""


def reigns(rankings: DataFrame) -> DataFrame:
    """Per ranking date and player who is number one on it: ``reign_start``, the first date of the unbroken run.

    Dates are few, as there is one a week, so they are numbered in one task.
    """
    dates = rankings.select("ranking_date").distinct().withColumn("week", F.row_number().over(Window.orderBy("ranking_date")))
    tops = rankings.where("rank = 1").select("ranking_date", F.col("player").alias("number_one")).distinct().join(dates, "ranking_date")
    by_player = Window.partitionBy("number_one")
    # Within a run the week and the player's count of weeks grow alike.
    runs = tops.withColumn("run", F.col("week") - F.row_number().over(by_player.orderBy("week")))
    return runs.withColumn("reign_start", F.min("ranking_date").over(Window.partitionBy("number_one", "run"))).select(
        "ranking_date", "number_one", "reign_start"
    )


def number_one_matches(current: DataFrame, rankings: DataFrame) -> DataFrame:
    """Per current match and player who is number one at its date: since when, and whether they won it.

    The latest ranking on or before the date of a tournament is in force.  ``won`` is NULL where
    the number one didn't play; matches without a date or a number one are left out.
    """
    matches = current.where("tourney_date IS NOT NULL").select("tourney_id", "match_num", "tourney_date", "winner_id", "loser_id")
    # Each date of the calendar once, be it of a tournament or a ranking: a few thousand rows, in one task.
    played = matches.select(F.col("tourney_date").alias("day"), F.lit(None).cast("int").alias("ranked"))
    ranked = rankings.select(F.col("ranking_date").alias("day"), F.col("ranking_date").alias("ranked"))
    days = played.unionByName(ranked).groupBy("day").agg(F.max("ranked").alias("ranked"))
    in_force = days.select("day", F.last("ranked", ignorenulls=True).over(Window.orderBy("day")).alias("ranking_date"))
    tops = in_force.join(reigns(rankings), "ranking_date").select("day", "number_one", "reign_start")
    won = F.when(F.col("winner_id") == F.col("number_one"), True).when(F.col("loser_id") == F.col("number_one"), False)
    return matches.join(tops, F.col("tourney_date") == F.col("day")).select(
        "tourney_id", "match_num", "tourney_date", "number_one", "reign_start", won.alias("won")
    )


NUMBER_ONE_MATCHES_SQL = f"""
WITH d AS (SELECT ranking_date, lead(ranking_date) OVER (ORDER BY ranking_date) AS until,
                  row_number() OVER (ORDER BY ranking_date) AS week
           FROM (SELECT DISTINCT ranking_date FROM rankings)),
t AS (SELECT DISTINCT d.*, player FROM rankings r JOIN d USING (ranking_date) WHERE rank = 1),
s AS (SELECT *, (SELECT min(a.ranking_date) FROM t a WHERE a.player = t.player AND a.week <= t.week
                 AND NOT EXISTS (SELECT 1 FROM d b WHERE b.week BETWEEN a.week AND t.week
                                 AND NOT EXISTS (SELECT 1 FROM t e WHERE e.week = b.week AND e.player = t.player))) AS reign_start
      FROM t)
SELECT tourney_id, match_num, tourney_date, player AS number_one, reign_start,
       CASE WHEN winner_id = player THEN true WHEN loser_id = player THEN false END AS won
FROM {Q.current('tour_matches')} m JOIN s ON tourney_date >= ranking_date AND (until IS NULL OR tourney_date < until)
"""
