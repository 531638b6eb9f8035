"""Country-level counts: appearances, win rates and small-sample checks.

A match row is two appearances, the winner's country with a win and the
loser's with a loss; a match between compatriots counts both for that
country.  The pair is produced from one scan (``inline`` of a two-element
array), not a union of two scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import ratio, valid_match
from courtside.operators.deliveries import stack_sides
from courtside.operators.joins import with_winner_country

MIN_APPEARANCES = 200


def country_appearances(matches: DataFrame) -> DataFrame:
    """``(ioc, won)`` for the winner and the loser of every row."""
    return stack_sides(matches, {"ioc": ("winner_ioc", "loser_ioc")})


def country_win_rates(matches: DataFrame, min_total: int = MIN_APPEARANCES) -> DataFrame:
    """Win rate per country over appearances, for codes with a win and more than ``min_total``.

    NULL and empty codes form one group reported as NULL.
    """
    apps = country_appearances(matches).select(F.nullif("ioc", F.lit("")).alias("ioc"), "won")
    counts = apps.groupBy("ioc").agg(
        F.count_if("won").alias("wins"), F.count_if(~F.col("won")).alias("losses")
    )
    return counts.where(
        (F.col("wins") >= 1) & (F.col("wins") + F.col("losses") > min_total)
    ).select("ioc", "wins", "losses", ratio("wins", F.col("wins") + F.col("losses")).alias("win_rate"))


_WIN_RATES_BODY = """
SELECT ioc, count_if(won)::BIGINT AS wins, count_if(NOT won)::BIGINT AS losses,
       count_if(won) / count(*) AS win_rate
FROM (SELECT nullif(winner_ioc, '') AS ioc, true AS won FROM tour_matches
      UNION ALL SELECT nullif(loser_ioc, ''), false FROM tour_matches)
GROUP BY ioc
HAVING count_if(won) >= 1 AND count(*) > 200
"""

COUNTRY_WIN_RATES_SQL = _WIN_RATES_BODY


def top_countries_by_win_rate(matches: DataFrame, n: int = 20, min_total: int = MIN_APPEARANCES) -> DataFrame:
    """The best ``n`` of ``country_win_rates`` on the rate rounded to 6 dp; ties by code descending."""
    rates = country_win_rates(matches, min_total).select("ioc", F.round("win_rate", 6).alias("win_rate"))
    return rates.orderBy(F.desc("win_rate"), F.desc_nulls_last("ioc")).limit(n)


TOP_COUNTRIES_BY_WIN_RATE_SQL = f"""
SELECT ioc, round(CAST(CAST(win_rate AS VARCHAR) AS DECIMAL(38,18)), 6)::DOUBLE AS win_rate
FROM ({_WIN_RATES_BODY})
ORDER BY win_rate DESC, ioc DESC NULLS LAST LIMIT 20
"""


def low_sample_countries(matches: DataFrame, below: int = MIN_APPEARANCES) -> DataFrame:
    """Named country codes with fewer than ``below`` appearances, smallest first."""
    apps = country_appearances(matches).where(F.col("ioc").isNotNull() & (F.col("ioc") != ""))
    counts = apps.groupBy("ioc").agg(F.count(F.lit(1)).alias("appearances"))
    return counts.where(F.col("appearances") < below).orderBy("appearances", "ioc")


_LOW_SAMPLE_BODY = """
SELECT ioc, count(*)::BIGINT AS appearances
FROM (SELECT winner_ioc AS ioc FROM tour_matches UNION ALL SELECT loser_ioc FROM tour_matches)
WHERE ioc IS NOT NULL AND ioc <> ''
GROUP BY ioc HAVING count(*) < 200
"""

LOW_SAMPLE_COUNTRIES_SQL = _LOW_SAMPLE_BODY + "ORDER BY appearances, ioc\n"


def low_sample_country_count(matches: DataFrame, below: int = MIN_APPEARANCES) -> DataFrame:
    """One row: how many codes ``low_sample_countries`` returns (0 if none)."""
    return low_sample_countries(matches, below).agg(F.count(F.lit(1)).alias("countries"))


LOW_SAMPLE_COUNTRY_COUNT_SQL = f"SELECT count(*)::BIGINT AS countries FROM ({_LOW_SAMPLE_BODY})"


def wins_by_country(matches: DataFrame, players: DataFrame) -> DataFrame:
    """Valid wins per register country of the winner; unknown winners drop out, NULL is a group."""
    joined = with_winner_country(matches.where(valid_match()).select("winner_id"), players)
    return (
        joined.groupBy("winner_country")
        .agg(F.count(F.lit(1)).alias("total_wins"))
        .orderBy(F.desc("total_wins"), F.asc_nulls_last("winner_country"))
    )


WINS_BY_COUNTRY_SQL = """
SELECT p.ioc AS winner_country, count(*)::BIGINT AS total_wins
FROM tour_matches m JOIN players p ON p.player_id = m.winner_id
WHERE m.winner_id IS NOT NULL AND m.loser_id IS NOT NULL AND m.winner_rank IS NOT NULL
  AND m.loser_rank IS NOT NULL AND m.w_svpt > 0 AND m.l_svpt > 0
GROUP BY p.ioc ORDER BY total_wins DESC, winner_country ASC NULLS LAST
"""
