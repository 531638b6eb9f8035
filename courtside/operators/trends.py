"""Trends over time and distribution summaries.

Time buckets are derived from the ``yyyyMMdd`` tournament date.  The
approximate operators use mergeable sketches (HyperLogLog for distinct
players, Greenwald-Khanna summaries for quantiles), so partial results are
combined map-side and the cost per group stays constant however many rows
the group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions import sql as Q
from courtside.functions.columns import decade_bucket, month_bucket, normalized_surface, year_of
from courtside.operators.serve import scouting_rows


def height_by_decade(matches: DataFrame) -> DataFrame:
    """Mean winner height (2 dp) per decade over rows with a positive height; NULL date is its own group."""
    return (
        matches.where(F.col("winner_ht") > 0)
        .groupBy(decade_bucket("tourney_date").alias("decade"))
        .agg(F.round(F.avg("winner_ht"), 2).alias("avg_height_cm"))
        .orderBy(F.asc_nulls_last("decade"))
    )


HEIGHT_BY_DECADE_SQL = f"""
SELECT substr(CAST(tourney_date AS VARCHAR), 1, 3) || '0s' AS decade,
       {Q.half_up('avg(winner_ht)', 2)} AS avg_height_cm
FROM tour_matches WHERE winner_ht > 0
GROUP BY decade ORDER BY decade ASC NULLS LAST
"""


def monthly_summary(matches: DataFrame, missing_as_zero: bool = True) -> DataFrame:
    """Per ``yyyy-MM``: kept rows and mean minutes (1 dp); missing minutes count as 0 by default."""
    minutes = F.coalesce("minutes", F.lit(0)) if missing_as_zero else F.col("minutes")
    return (
        scouting_rows(matches)
        .groupBy(month_bucket("tourney_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("match_count"), F.round(F.avg(minutes), 1).alias("avg_mins"))
        .orderBy("month")
    )


MONTHLY_SUMMARY_SQL = f"""
SELECT substr(CAST(tourney_date AS VARCHAR), 1, 4) || '-' || substr(CAST(tourney_date AS VARCHAR), 5, 2) AS month,
       count(*)::BIGINT AS match_count,
       {Q.half_up('avg(coalesce(minutes, 0))', 1)} AS avg_mins
FROM tour_matches
WHERE tourney_date IS NOT NULL AND winner_name IS NOT NULL AND winner_name NOT IN ('', 'NA')
GROUP BY month ORDER BY month
"""


def age_trend_by_year(current: DataFrame) -> DataFrame:
    """Per tournament year of the current matches: count and mean winner and loser ages."""
    return (
        current.where(F.col("tourney_date").isNotNull())
        .groupBy(year_of("tourney_date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.avg("winner_age").alias("avg_winner_age"),
            F.avg("loser_age").alias("avg_loser_age"),
        )
    )


AGE_TREND_BY_YEAR_SQL = f"""
SELECT (tourney_date // 10000)::INTEGER AS year, count(*)::BIGINT AS matches,
       avg(winner_age) AS avg_winner_age, avg(loser_age) AS avg_loser_age
FROM {Q.current('tour_matches')}
WHERE tourney_date IS NOT NULL
GROUP BY year
"""

# Sketch size: 2^14 registers, about 0.8% standard error on a distinct count.
HLL_LG_K = 14


def approx_distinct_players_by_year(matches: DataFrame) -> DataFrame:
    """Approximate distinct winner or loser ids per tournament year.

    One HLL sketch of winner ids and one of loser ids per year, unioned
    before estimating: no row duplication, and the sketches merge map-side.
    """
    per_year = (
        matches.where(F.col("tourney_date").isNotNull())
        .groupBy(year_of("tourney_date").alias("year"))
        .agg(
            F.hll_sketch_agg("winner_id", HLL_LG_K).alias("w"),
            F.hll_sketch_agg("loser_id", HLL_LG_K).alias("l"),
        )
    )
    return per_year.select("year", F.hll_sketch_estimate(F.hll_union("w", "l")).alias("players"))


APPROX_DISTINCT_PLAYERS_BY_YEAR_SQL = """
SELECT year, count(DISTINCT id)::BIGINT AS players
FROM (SELECT (tourney_date // 10000)::INTEGER AS year, winner_id AS id FROM tour_matches
      WHERE tourney_date IS NOT NULL
      UNION ALL
      SELECT (tourney_date // 10000)::INTEGER, loser_id FROM tour_matches WHERE tourney_date IS NOT NULL)
GROUP BY year
"""

# Relative rank error of percentile_approx is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_minutes_quantiles(matches: DataFrame) -> DataFrame:
    """Per normalised surface: rows with minutes, approximate median and 90th percentile."""
    kept = matches.where(F.col("minutes").isNotNull()).withColumn("surface", normalized_surface("surface"))
    return (
        kept.where(F.col("surface").isNotNull())
        .groupBy("surface")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.percentile_approx("minutes", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
        )
        .select("surface", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )
