"""A player's record at each point in time: recent form, winning streaks and history before a match.

Running totals are built in two steps: totals per tournament (or day) first, then
the order inside it.  A window therefore sorts a player's tournaments, or the
matches of one tournament, and never all matches of a player who has very many.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions import sql as Q
from courtside.functions.columns import normalized_surface, ratio, year_of
from courtside.operators.deliveries import stack_sides

EVENT = ["tourney_date", "tourney_id"]
FORM_MATCHES = 20


def appearances(current: DataFrame) -> DataFrame:
    """A row per dated match and known player in it; matches of a player against themselves are left out."""
    kept = current.where(F.col("tourney_date").isNotNull() & ~F.col("winner_id").eqNullSafe(F.col("loser_id")))
    sides = stack_sides(kept, {"player_id": ("winner_id", "loser_id")}, keep=(*EVENT, "match_num"))
    return sides.where(F.col("player_id").isNotNull()).withColumn("season", year_of())


def with_totals_before(rows: DataFrame, group: Sequence[str], totals: dict[str, Column]) -> DataFrame:
    """Add sums over the group's earlier rows, ordered by date, tournament and match number."""
    earlier = Window.partitionBy(*group).orderBy(*EVENT).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*group, *EVENT).orderBy("match_num").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("bigint")
    per_event = rows.groupBy(*group, *EVENT).agg(*(F.sum(c).alias(name) for name, c in totals.items()))
    before = per_event.select(
        *group, *EVENT, *(F.coalesce(F.sum(name).over(earlier), zero).alias(f"_{name}") for name in totals)
    )
    return (
        rows.join(before, [*group, *EVENT])
        .withColumns({name: F.col(f"_{name}") + F.coalesce(F.sum(c).over(inside), zero) for name, c in totals.items()})
        .drop(*(f"_{name}" for name in totals))
    )


def seasonal_form(current: DataFrame) -> DataFrame:
    """Win rate over a player's previous 20 matches of the season, at every match."""
    who = ["player_id", "season"]
    numbered = with_totals_before(
        appearances(current), who, {"position": F.lit(1), "wins_before": F.col("won").cast("int")}
    )
    # Wins in the window: all wins before the match less those before the window.
    dropped = numbered.select(
        *who, (F.col("position") + FORM_MATCHES).alias("position"), F.col("wins_before").alias("wins_dropped")
    )
    window_matches = F.least("position", F.lit(FORM_MATCHES).cast("bigint"))
    window_wins = F.col("wins_before") - F.coalesce("wins_dropped", F.lit(0))
    return numbered.join(dropped, [*who, "position"], "left").select(
        *who, "tourney_id", "match_num", "tourney_date",
        window_matches.alias("window_matches"), window_wins.alias("window_wins"),
        ratio(window_wins, window_matches).alias("form"),
    )


SEASONAL_FORM_SQL = f"""
WITH a AS (
  SELECT winner_id AS player_id, 1 AS won, * FROM {Q.current('tour_matches')}
  UNION ALL SELECT loser_id, 0, * FROM {Q.current('tour_matches')}),
f AS (
  SELECT player_id, (tourney_date // 10000)::INTEGER AS season, tourney_id, match_num, tourney_date,
         count(*) OVER w AS window_matches, coalesce(sum(won) OVER w, 0)::BIGINT AS window_wins
  FROM a WHERE player_id IS NOT NULL AND tourney_date IS NOT NULL AND winner_id IS DISTINCT FROM loser_id
  WINDOW w AS (PARTITION BY player_id, tourney_date // 10000 ORDER BY tourney_date, tourney_id, match_num
               ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT *, CASE WHEN window_matches > 0 THEN window_wins / window_matches END AS form FROM f
"""


def longest_win_streaks(current: DataFrame) -> DataFrame:
    """Each player's longest run of wins without a loss, the earliest if several are equally long."""
    counted = with_totals_before(appearances(current), ["player_id"], {"losses_before": (~F.col("won")).cast("int")})
    # Wins with the same number of earlier losses belong to one run.
    runs = counted.where("won").groupBy("player_id", "losses_before").agg(
        F.count(F.lit(1)).alias("streak"), F.min("tourney_date").alias("first_date"), F.max("tourney_date").alias("last_date")
    )
    longest = F.max(F.struct("streak", -F.col("losses_before"), "first_date", "last_date")).alias("run")
    return runs.groupBy("player_id").agg(longest).select("player_id", "run.streak", "run.first_date", "run.last_date")


LONGEST_WIN_STREAKS_SQL = f"""
WITH a AS (
  SELECT winner_id AS player_id, 1 AS won, * FROM {Q.current('tour_matches')}
  UNION ALL SELECT loser_id, 0, * FROM {Q.current('tour_matches')}),
r AS (
  SELECT player_id, won, tourney_date,
         sum(1 - won) OVER (PARTITION BY player_id ORDER BY tourney_date, tourney_id, match_num) AS run
  FROM a WHERE player_id IS NOT NULL AND tourney_date IS NOT NULL AND winner_id IS DISTINCT FROM loser_id)
SELECT player_id, count(*) AS streak, min(tourney_date) AS first_date, max(tourney_date) AS last_date
FROM r WHERE won = 1 GROUP BY player_id, run
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY count(*) DESC, run) = 1
"""


def history_before(sides: DataFrame, keys: Sequence[str], totals: dict[str, Column]) -> DataFrame:
    """Per key and day with a match: the totals over the key's earlier days."""
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = sides.groupBy(*keys, "day").agg(*(F.sum(c).alias(name) for name, c in totals.items()))
    return per_day.select(
        *keys, "day",
        *(F.coalesce(F.sum(name).over(earlier), F.lit(0).cast("bigint")).alias(name) for name in totals),
        F.lag("day").over(Window.partitionBy(*keys).orderBy("day")).alias("last_day"),
    )


def prematch_features(current: DataFrame) -> DataFrame:
    """Both sides of every match with the player's record over strictly earlier tournament dates."""
    day = F.unix_date(F.try_to_date(F.col("tourney_date").cast("string"), "yyyyMMdd"))
    kept = current.withColumns({"day": day, "surface": normalized_surface()}).where(
        (F.col("winner_id") != F.col("loser_id")) & F.col("day").isNotNull()
    )
    sides = stack_sides(
        kept,
        {
            "player_id": ("winner_id", "loser_id"), "opponent_id": ("loser_id", "winner_id"),
            "aces": ("w_ace", "l_ace"), "serve_points": ("w_svpt", "l_svpt"),
        },
        keep=("tourney_id", "match_num", "day", "surface"),
    )
    one, won, served = F.lit(1), F.col("won").cast("int"), F.col("serve_points") > 0
    overall = history_before(sides, ["player_id"], {
        "matches": one, "wins": won,
        "aces_before": F.when(served, F.coalesce("aces", F.lit(0))).otherwise(0),
        "points_before": F.when(served, F.col("serve_points")).otherwise(0),
    })
    on_surface = history_before(
        sides.where(F.col("surface").isNotNull()), ["player_id", "surface"], {"surface_matches": one, "surface_wins": won}
    ).drop("last_day")
    against = history_before(sides, ["player_id", "opponent_id"], {"h2h_wins": won, "h2h_losses": 1 - won}).drop("last_day")
    return (
        sides.join(overall, ["player_id", "day"])
        .join(on_surface, ["player_id", "surface", "day"], "left")
        .join(against, ["player_id", "opponent_id", "day"])
        .select(
            "tourney_id", "match_num", "player_id", "opponent_id", "won", "matches", "wins",
            "surface_matches", "surface_wins", "h2h_wins", "h2h_losses",
            ratio("aces_before", "points_before").alias("ace_rate"),
            (F.col("day") - F.col("last_day")).alias("days_idle"),
        )
    )


PREMATCH_FEATURES_SQL = f"""
WITH m AS (
  SELECT *, CAST(try_strptime(CAST(tourney_date AS VARCHAR), '%Y%m%d') AS DATE) AS day, {Q.NORMALIZED_SURFACE} AS s
  FROM {Q.current('tour_matches')} WHERE winner_id <> loser_id),
a AS (
  SELECT tourney_id, match_num, winner_id AS player_id, loser_id AS opponent_id, true AS won, day, s,
         w_ace AS ace, w_svpt AS svpt FROM m WHERE day IS NOT NULL
  UNION ALL
  SELECT tourney_id, match_num, loser_id, winner_id, false, day, s, l_ace, l_svpt FROM m WHERE day IS NOT NULL)
SELECT a.tourney_id, a.match_num, a.player_id, a.opponent_id, a.won,
       count(h.day) AS matches, count(*) FILTER (h.won) AS wins,
       CASE WHEN a.s IS NOT NULL THEN count(*) FILTER (h.s = a.s) END AS surface_matches,
       CASE WHEN a.s IS NOT NULL THEN count(*) FILTER (h.s = a.s AND h.won) END AS surface_wins,
       count(*) FILTER (h.opponent_id = a.opponent_id AND h.won) AS h2h_wins,
       count(*) FILTER (h.opponent_id = a.opponent_id AND NOT h.won) AS h2h_losses,
       sum(coalesce(h.ace, 0)) FILTER (h.svpt > 0) / sum(h.svpt) FILTER (h.svpt > 0) AS ace_rate,
       (a.day - max(h.day))::INTEGER AS days_idle
FROM a LEFT JOIN a h ON h.player_id = a.player_id AND h.day < a.day
GROUP BY a.tourney_id, a.match_num, a.player_id, a.opponent_id, a.won, a.day, a.s
"""
