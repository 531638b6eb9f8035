"""Analytics read from the printed score of a match.

A score lists the sets from the winner's side, games first: ``6-4 3-6
7-6(5)``.  A set decided by a tiebreak prints the loser of the tiebreak's
points in parentheses; a feed that leaves the points out prints the set as
``7-6`` or ``6-7``.  Walkovers (``W/O``) have no sets, and a retirement
(``RET``) keeps the sets finished before it.  The score is split and matched
with built-in string and array functions, so parsing runs in generated code
and the per-player totals are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions import sql as Q
from courtside.functions.columns import ratio
from courtside.operators.deliveries import stack_sides

# A set token with the tiebreak points printed, such as 7-6(5) or 6-7(10).
TIEBREAK_WITH_POINTS = r"^[0-9]+-[0-9]+\([0-9]+\)$"
# Tiebreak sets printed without their points.
TIEBREAK_WITHOUT_POINTS = ("7-6", "6-7")
GAMES = r"^([0-9]+)-([0-9]+)"


def _games(token: Column, side: int) -> Column:
    return F.regexp_extract(token, GAMES, side).cast("int")


def tiebreak_sets(score: str | Column = "score") -> tuple[Column, Column]:
    """(tiebreak sets won by the match winner, tiebreak sets won by the match loser) of one score."""
    tokens = F.split(F.col(score) if isinstance(score, str) else score, " ")
    sets = F.filter(tokens, lambda t: t.rlike(TIEBREAK_WITH_POINTS) | t.isin(*TIEBREAK_WITHOUT_POINTS))
    by_winner = F.size(F.filter(sets, lambda t: _games(t, 1) > _games(t, 2)))
    by_loser = F.size(F.filter(sets, lambda t: _games(t, 1) < _games(t, 2)))
    return F.coalesce(by_winner, F.lit(0)), F.coalesce(by_loser, F.lit(0))


def tiebreak_record(current: DataFrame) -> DataFrame:
    """Per player who played a tiebreak: matches with one, tiebreaks won and lost, and the share won."""
    by_winner, by_loser = tiebreak_sets()
    per_match = current.select("winner_id", "loser_id", by_winner.alias("w_tb"), by_loser.alias("l_tb"))
    sides = stack_sides(
        per_match,
        {"player_id": ("winner_id", "loser_id"), "tb_won": ("w_tb", "l_tb"), "tb_lost": ("l_tb", "w_tb")},
    ).where(F.col("player_id").isNotNull() & (F.col("tb_won") + F.col("tb_lost") > 0))
    sums = sides.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("tiebreak_matches"),
        F.sum("tb_won").cast("long").alias("tiebreaks_won"),
        F.sum("tb_lost").cast("long").alias("tiebreaks_lost"),
    )
    return sums.select(
        "player_id", "tiebreak_matches", "tiebreaks_won", "tiebreaks_lost",
        ratio("tiebreaks_won", F.col("tiebreaks_won") + F.col("tiebreaks_lost")).alias("win_rate"),
    )


TIEBREAK_RECORD_SQL = f"""
WITH c AS {Q.current('tour_matches')},
t AS (
  SELECT tourney_id, match_num, unnest(string_split(score, ' ')) AS tok
  FROM c WHERE score IS NOT NULL),
m AS (
  SELECT tourney_id, match_num,
         count(*) FILTER (WHERE CAST(regexp_extract(tok, '^([0-9]+)-([0-9]+)', 1) AS INT)
                              > CAST(regexp_extract(tok, '^([0-9]+)-([0-9]+)', 2) AS INT)) AS w_tb,
         count(*) FILTER (WHERE CAST(regexp_extract(tok, '^([0-9]+)-([0-9]+)', 1) AS INT)
                              < CAST(regexp_extract(tok, '^([0-9]+)-([0-9]+)', 2) AS INT)) AS l_tb
  FROM t WHERE regexp_full_match(tok, '[0-9]+-[0-9]+\\([0-9]+\\)') OR tok IN ('7-6', '6-7')
  GROUP BY tourney_id, match_num),
s AS (
  SELECT c.winner_id AS player_id, m.w_tb AS won, m.l_tb AS lost FROM m JOIN c USING (tourney_id, match_num)
  UNION ALL
  SELECT c.loser_id, m.l_tb, m.w_tb FROM m JOIN c USING (tourney_id, match_num))
SELECT player_id, count(*)::BIGINT AS tiebreak_matches, sum(won)::BIGINT AS tiebreaks_won,
       sum(lost)::BIGINT AS tiebreaks_lost, sum(won) / (sum(won) + sum(lost)) AS win_rate
FROM s WHERE player_id IS NOT NULL AND won + lost > 0
GROUP BY player_id
"""
