"""Serve and break-point analytics.

Two kinds of averages appear here and are not interchangeable: a *mean of
per-match ratios* (break points saved by level, serve dominance, volatility,
upset gaps) and a *ratio of sums* (ace rates, first-serve efficiency, career
serve rates).  Every aggregate is algebraic, so Spark combines partial
results map-side before the shuffle and hot groups stay cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions import sql as Q
from courtside.functions.columns import (
    break_point_save_share,
    is_missing_text,
    is_upset,
    normalized_surface,
    ratio,
    serve_dominance,
    valid_match,
)
from courtside.operators.deliveries import SERVE_SIDE_FIELDS, stack_sides

SINCE = 20160101
UPSET_MARGIN = 20


def with_serve_ratios(matches: DataFrame) -> DataFrame:
    """Add the winner's ``bp_save_pct`` and serve dominance ``dom`` (fractions, unrounded)."""
    return matches.withColumns({"bp_save_pct": break_point_save_share("w_"), "dom": serve_dominance("w_")})


def match_serve_ratios(matches: DataFrame) -> DataFrame:
    """Per delivered row: the winner's break-point save share and serve dominance."""
    return with_serve_ratios(matches).select("tourney_id", "match_num", "loaded_at", "bp_save_pct", "dom")


MATCH_SERVE_RATIOS_SQL = """
SELECT tourney_id, match_num, loaded_at,
       CASE WHEN w_bpFaced <> 0 THEN w_bpSaved / w_bpFaced END AS bp_save_pct,
       CASE WHEN w_svpt <> 0 THEN (w_1stWon + w_2ndWon) / w_svpt END AS dom
FROM tour_matches
"""


def recent_valid(matches: DataFrame, since: int = SINCE) -> DataFrame:
    """Valid matches on or after ``since`` (a ``yyyyMMdd`` number; no upper bound)."""
    return matches.where(valid_match() & (F.col("tourney_date") >= F.lit(since)))


def break_point_save_by_level(draws: DataFrame, since: int = SINCE) -> DataFrame:
    """Per draw and level: 100 x mean share of break points saved by winners, 2 dp."""
    kept = recent_valid(draws, since).where(F.col("w_bpFaced") > 0)
    return (
        kept.groupBy("draw", "tourney_level")
        .agg(F.round(F.avg(break_point_save_share("w_")) * 100, 2).alias("winner_avg_bp_saved"))
        .orderBy("draw", F.desc("winner_avg_bp_saved"))
    )


BREAK_POINT_SAVE_BY_LEVEL_SQL = f"""
SELECT draw, tourney_level, {Q.half_up('avg(w_bpSaved / w_bpFaced) * 100', 2)} AS winner_avg_bp_saved
FROM {Q.DRAWS}
WHERE {Q.VALID} AND tourney_date >= 20160101 AND w_bpFaced > 0
GROUP BY draw, tourney_level
ORDER BY draw, winner_avg_bp_saved DESC
"""


def serve_dominance_by_surface(draws: DataFrame, since: int = SINCE) -> DataFrame:
    """Per draw and surface as stored: 100 x mean winner serve dominance, 2 dp."""
    return (
        recent_valid(draws, since)
        .groupBy("draw", "surface")
        .agg(F.round(F.avg(serve_dominance("w_")) * 100, 2).alias("avgSD"))
        .orderBy("draw", F.desc("avgSD"))
    )


SERVE_DOMINANCE_BY_SURFACE_SQL = f"""
SELECT draw, surface, {Q.half_up('avg((w_1stWon + w_2ndWon) / w_svpt) * 100', 2)} AS avgSD
FROM {Q.DRAWS}
WHERE {Q.VALID} AND tourney_date >= 20160101
GROUP BY draw, surface
ORDER BY draw, avgSD DESC
"""


def surface_volatility(draws: DataFrame, since: int = SINCE) -> DataFrame:
    """Per draw: 100 x mean over players of the sample deviation of their per-surface mean dominance.

    Three stacked aggregations; each one shrinks the data, and the last
    groups by draw only.  A draw with no player on two surfaces reports NULL.
    """
    per_surface = (
        recent_valid(draws, since)
        .groupBy("draw", "winner_id", "surface")
        .agg(F.avg(serve_dominance("w_")).alias("mean_dom"))
    )
    per_player = (
        per_surface.where(F.col("mean_dom").isNotNull())
        .groupBy("draw", "winner_id")
        .agg(F.stddev_samp("mean_dom").alias("spread"), F.count(F.lit(1)).alias("surfaces"))
        .where(F.col("surfaces") >= 2)
    )
    per_draw = per_player.groupBy("draw").agg(
        F.round(F.avg("spread") * 100, 2).alias("avg_volatility_threshold")
    )
    # Every draw present in the input gets a row, NULL when no player qualifies.
    # Only the literal draw label is read, so this is a metadata-only scan.
    present = draws.select("draw").distinct()
    return present.join(per_draw, "draw", "left")


SURFACE_VOLATILITY_SQL = f"""
WITH per_surface AS (
  SELECT draw, winner_id, surface, avg((w_1stWon + w_2ndWon) / w_svpt) AS mean_dom
  FROM {Q.DRAWS}
  WHERE {Q.VALID} AND tourney_date >= 20160101
  GROUP BY draw, winner_id, surface),
per_player AS (
  SELECT draw, winner_id, stddev_samp(mean_dom) AS spread
  FROM per_surface WHERE mean_dom IS NOT NULL
  GROUP BY draw, winner_id HAVING count(*) >= 2),
present AS (SELECT DISTINCT draw FROM {Q.DRAWS})
SELECT p.draw, {Q.half_up('avg(spread) * 100', 2)} AS avg_volatility_threshold
FROM present p LEFT JOIN per_player USING (draw)
GROUP BY p.draw
"""


def upset_performance_gaps(matches: DataFrame, since: int = SINCE, margin: int = UPSET_MARGIN) -> DataFrame:
    """Per recent valid upset with defined ratios: winner minus loser in five serve measures."""
    kept = recent_valid(matches, since).where(
        is_upset(margin)
        & (F.col("w_bpFaced") > 0)
        & (F.col("l_bpFaced") > 0)
        & (F.col("w_svpt") > F.col("w_1stIn"))
        & (F.col("l_svpt") > F.col("l_1stIn"))
    )
    return kept.select(
        "tourney_id",
        "match_num",
        "loaded_at",
        (F.col("w_ace") - F.col("l_ace")).alias("ace_gap"),
        (break_point_save_share("w_") - break_point_save_share("l_")).alias("bp_save_gap"),
        (ratio("w_1stIn", "w_svpt") - ratio("l_1stIn", "l_svpt")).alias("first_serve_gap"),
        (
            ratio("w_2ndWon", F.col("w_svpt") - F.col("w_1stIn"))
            - ratio("l_2ndWon", F.col("l_svpt") - F.col("l_1stIn"))
        ).alias("second_serve_win_gap"),
        (F.col("w_df") - F.col("l_df")).alias("df_gap"),
    )


_UPSET_GAPS_BODY = """
SELECT tourney_id, match_num, loaded_at,
       w_ace - l_ace AS ace_gap,
       w_bpSaved / w_bpFaced - l_bpSaved / l_bpFaced AS bp_save_gap,
       w_1stIn / w_svpt - l_1stIn / l_svpt AS first_serve_gap,
       w_2ndWon / (w_svpt - w_1stIn) - l_2ndWon / (l_svpt - l_1stIn) AS second_serve_win_gap,
       w_df - l_df AS df_gap
FROM tour_matches
WHERE winner_id IS NOT NULL AND loser_id IS NOT NULL AND winner_rank IS NOT NULL
  AND loser_rank IS NOT NULL AND w_svpt > 0 AND l_svpt > 0
  AND tourney_date >= 20160101 AND winner_rank > loser_rank + 20
  AND w_bpFaced > 0 AND l_bpFaced > 0 AND w_svpt > w_1stIn AND l_svpt > l_1stIn
"""

UPSET_PERFORMANCE_GAPS_SQL = _UPSET_GAPS_BODY


def underdog_report(matches: DataFrame, since: int = SINCE, margin: int = UPSET_MARGIN) -> DataFrame:
    """One row: mean of each upset gap; the three share gaps x 100; all at 2 dp."""
    gaps = upset_performance_gaps(matches, since, margin)
    return gaps.agg(
        F.round(F.avg("ace_gap"), 2).alias("avg_extra_aces"),
        F.round(F.avg("bp_save_gap") * 100, 2).alias("avg_extra_bp_save_pct"),
        F.round(F.avg("first_serve_gap") * 100, 2).alias("avg_extra_1st_serve_pct"),
        F.round(F.avg("second_serve_win_gap") * 100, 2).alias("avg_extra_2nd_serve_win_pct"),
        F.round(F.avg("df_gap"), 2).alias("avg_df_diff"),
    )


UNDERDOG_REPORT_SQL = f"""
SELECT {Q.half_up('avg(ace_gap)', 2)} AS avg_extra_aces,
       {Q.half_up('avg(bp_save_gap) * 100', 2)} AS avg_extra_bp_save_pct,
       {Q.half_up('avg(first_serve_gap) * 100', 2)} AS avg_extra_1st_serve_pct,
       {Q.half_up('avg(second_serve_win_gap) * 100', 2)} AS avg_extra_2nd_serve_win_pct,
       {Q.half_up('avg(df_gap)', 2)} AS avg_df_diff
FROM ({_UPSET_GAPS_BODY})
"""


def ace_rate_by_outcome(matches: DataFrame) -> DataFrame:
    """Aces per serve point for winners and for losers: two ratios of sums, 7 dp.

    One pass with four conditional sums, then a two-row unpivot of the result.
    """
    sums = matches.agg(
        F.sum(F.when(F.col("w_svpt") > 0, F.coalesce("w_ace", F.lit(0)))).alias("w_aces"),
        F.sum(F.when(F.col("w_svpt") > 0, F.col("w_svpt"))).alias("w_points"),
        F.sum(F.when(F.col("l_svpt") > 0, F.coalesce("l_ace", F.lit(0)))).alias("l_aces"),
        F.sum(F.when(F.col("l_svpt") > 0, F.col("l_svpt"))).alias("l_points"),
    )
    rows = F.array(
        F.struct(F.lit("winner").alias("role"), F.round(ratio("w_aces", "w_points"), 7).alias("ace_rate")),
        F.struct(F.lit("loser").alias("role"), F.round(ratio("l_aces", "l_points"), 7).alias("ace_rate")),
    )
    return sums.select(F.inline(rows))


ACE_RATE_BY_OUTCOME_SQL = f"""
SELECT 'winner' AS role,
       {Q.half_up('sum(coalesce(w_ace, 0)) FILTER (WHERE w_svpt > 0) / sum(w_svpt) FILTER (WHERE w_svpt > 0)', 7)} AS ace_rate
FROM tour_matches
UNION ALL
SELECT 'loser',
       {Q.half_up('sum(coalesce(l_ace, 0)) FILTER (WHERE l_svpt > 0) / sum(l_svpt) FILTER (WHERE l_svpt > 0)', 7)}
FROM tour_matches
"""


def scouting_rows(matches: DataFrame) -> DataFrame:
    """Rows with a tournament date and a real winner name (not empty or ``NA``)."""
    return matches.where(F.col("tourney_date").isNotNull() & ~is_missing_text("winner_name"))


def first_serve_efficiency(matches: DataFrame) -> DataFrame:
    """Per winner name: sum of first serves in over sum of serve points (NULLs count as 0).

    Names that are only digits or the token ``U`` are feed junk and dropped.
    ``matches`` counts every kept win, with or without statistics.
    """
    kept = scouting_rows(matches).where(
        ~F.col("winner_name").rlike("^[0-9]+$") & (F.col("winner_name") != "U")
    )
    sums = kept.groupBy(F.col("winner_name").alias("prospect")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(F.coalesce("w_1stIn", F.lit(0))).alias("first_in"),
        F.sum(F.coalesce("w_svpt", F.lit(0))).alias("points"),
    )
    return sums.where(F.col("points") > 0).select(
        "prospect", "matches", ratio("first_in", "points").alias("efficiency")
    )


_EFFICIENCY_BODY = """
SELECT winner_name AS prospect, count(*)::BIGINT AS matches,
       sum(coalesce(w_1stIn, 0)) / sum(coalesce(w_svpt, 0)) AS efficiency
FROM tour_matches
WHERE tourney_date IS NOT NULL AND winner_name IS NOT NULL AND winner_name NOT IN ('', 'NA', 'U')
  AND NOT regexp_matches(winner_name, '^[0-9]+$')
GROUP BY winner_name
HAVING sum(coalesce(w_svpt, 0)) > 0
"""

FIRST_SERVE_EFFICIENCY_SQL = _EFFICIENCY_BODY

TIERS = ("ELITE_CONSISTENT", "PRO-READY", "DEVELOPMENTAL")


def tiered_efficiency(matches: DataFrame, elite: float = 0.70, pro: float = 0.60) -> DataFrame:
    """``first_serve_efficiency`` with the percentage (2 dp), the tier label and the unrounded ratio.

    Tiers are cut on the unrounded efficiency: above ``elite``, above ``pro``, the rest.
    """
    eff = first_serve_efficiency(matches)
    tier = (
        F.when(F.col("efficiency") > elite, TIERS[0])
        .when(F.col("efficiency") > pro, TIERS[1])
        .otherwise(TIERS[2])
    )
    return eff.select(
        "prospect",
        "matches",
        F.round(F.col("efficiency") * 100, 2).alias("efficiency_pct"),
        tier.alias("scout_rank"),
        "efficiency",
    )


def scouting_tiers(matches: DataFrame, elite: float = 0.70, pro: float = 0.60) -> DataFrame:
    """Scouting report: efficiency percentage and tier per prospect, best first, ties by name."""
    return (
        tiered_efficiency(matches, elite, pro)
        .orderBy(F.desc("efficiency"), F.asc("prospect"))
        .drop("efficiency")
    )


SCOUTING_TIERS_SQL = f"""
SELECT prospect, matches, {Q.half_up('efficiency * 100', 2)} AS efficiency_pct,
       CASE WHEN efficiency > 0.70 THEN 'ELITE_CONSISTENT'
            WHEN efficiency > 0.60 THEN 'PRO-READY' ELSE 'DEVELOPMENTAL' END AS scout_rank
FROM ({_EFFICIENCY_BODY})
ORDER BY efficiency DESC, prospect ASC
"""


def scouting_tier_counts(matches: DataFrame, elite: float = 0.70, pro: float = 0.60) -> DataFrame:
    """Prospects per tier: always three rows, in tier order, zero when a tier is empty."""
    tiers = scouting_tiers(matches, elite, pro)
    counts = tiers.agg(*[F.count_if(F.col("scout_rank") == t).alias(f"t{i}") for i, t in enumerate(TIERS)])
    rows = F.array(
        *[
            F.struct(F.lit(i).alias("_order"), F.lit(t).alias("scout_rank"), F.col(f"t{i}").alias("players"))
            for i, t in enumerate(TIERS)
        ]
    )
    return counts.select(F.inline(rows)).orderBy("_order").drop("_order")


SCOUTING_TIER_COUNTS_SQL = f"""
WITH e AS ({_EFFICIENCY_BODY}),
t AS (SELECT CASE WHEN efficiency > 0.70 THEN 'ELITE_CONSISTENT'
                  WHEN efficiency > 0.60 THEN 'PRO-READY' ELSE 'DEVELOPMENTAL' END AS scout_rank FROM e),
labels(ord, scout_rank) AS (VALUES (0, 'ELITE_CONSISTENT'), (1, 'PRO-READY'), (2, 'DEVELOPMENTAL'))
SELECT l.scout_rank, count(t.scout_rank)::BIGINT AS players
FROM labels l LEFT JOIN t USING (scout_rank)
GROUP BY l.ord, l.scout_rank ORDER BY l.ord
"""


def player_surface_profile(matches: DataFrame) -> DataFrame:
    """Per (winner name, surface): wins, mean aces and mean first-serve points won (2 dp).

    ``wins`` counts rows with a match number; pairs with more than one win are kept.
    """
    return (
        matches.groupBy("winner_name", "surface")
        .agg(
            F.count("match_num").alias("wins"),
            F.round(F.avg("w_ace"), 2).alias("avg_aces_per_win"),
            F.round(F.avg("w_1stWon"), 2).alias("avg_1st_serve_pts"),
        )
        .where(F.col("wins") > 1)
        .orderBy(F.desc_nulls_last("avg_aces_per_win"))
    )


PLAYER_SURFACE_PROFILE_SQL = f"""
SELECT winner_name, surface, count(match_num)::BIGINT AS wins,
       {Q.half_up('avg(w_ace)', 2)} AS avg_aces_per_win,
       {Q.half_up('avg(w_1stWon)', 2)} AS avg_1st_serve_pts
FROM tour_matches
GROUP BY winner_name, surface
HAVING count(match_num) > 1
ORDER BY avg_aces_per_win DESC NULLS LAST
"""


def player_career_serve(current: DataFrame) -> DataFrame:
    """Per player, career serve rates over won and lost matches (ratios of sums).

    Each match contributes the winner's ``w_*`` counts to the winner and the
    loser's ``l_*`` counts to the loser; appearances without serve points
    are left out and NULL counts add 0.
    """
    sides = stack_sides(
        current,
        {"player_id": ("winner_id", "loser_id"), **SERVE_SIDE_FIELDS},
    ).where(F.col("player_id").isNotNull() & (F.col("svpt") > 0))

    def total(c):
        return F.sum(F.coalesce(F.col(c), F.lit(0)))

    sums = sides.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("matches"),
        total("ace").alias("ace"),
        total("df").alias("df"),
        total("svpt").alias("svpt"),
        total("1stIn").alias("first_in"),
        F.sum(F.coalesce("1stWon", F.lit(0)) + F.coalesce("2ndWon", F.lit(0))).alias("won"),
        total("bpSaved").alias("saved"),
        total("bpFaced").alias("faced"),
    )
    return sums.select(
        "player_id",
        "matches",
        ratio("ace", "svpt").alias("ace_rate"),
        ratio("df", "svpt").alias("df_rate"),
        ratio("first_in", "svpt").alias("first_in"),
        ratio("won", "svpt").alias("serve_won"),
        ratio("saved", "faced").alias("bp_saved"),
    )


PLAYER_CAREER_SERVE_SQL = f"""
WITH c AS {Q.current('tour_matches')},
s AS (
  SELECT winner_id AS player_id, w_ace AS ace, w_df AS df, w_svpt AS svpt, w_1stIn AS fin,
         w_1stWon AS won1, w_2ndWon AS won2, w_bpSaved AS saved, w_bpFaced AS faced FROM c
  UNION ALL
  SELECT loser_id, l_ace, l_df, l_svpt, l_1stIn, l_1stWon, l_2ndWon, l_bpSaved, l_bpFaced FROM c)
SELECT player_id, count(*)::BIGINT AS matches,
       sum(coalesce(ace, 0)) / sum(svpt) AS ace_rate,
       sum(coalesce(df, 0)) / sum(svpt) AS df_rate,
       sum(coalesce(fin, 0)) / sum(svpt) AS first_in,
       sum(coalesce(won1, 0) + coalesce(won2, 0)) / sum(svpt) AS serve_won,
       CASE WHEN sum(coalesce(faced, 0)) <> 0 THEN sum(coalesce(saved, 0)) / sum(coalesce(faced, 0)) END AS bp_saved
FROM s WHERE player_id IS NOT NULL AND svpt > 0
GROUP BY player_id
"""


def serve_hold_rate_by_surface(current: DataFrame) -> DataFrame:
    """Per player and surface: service games played, times broken and the share of service games held.

    A break of serve is a break point faced and not saved, so breaks are
    ``bpFaced - bpSaved`` (NULL counts as 0) and ``hold_rate = 1 - breaks /
    service_games``, a ratio of sums over the player's matches.  Each match
    gives the winner's ``w_*`` counts to the winner and the loser's ``l_*``
    counts to the loser.  Surfaces are normalised (trimmed, one case); blank
    surfaces and appearances without recorded service games are left out.
    """
    sides = stack_sides(
        current.select(normalized_surface().alias("surface"), "winner_id", "loser_id",
                       "w_SvGms", "l_SvGms", "w_bpFaced", "l_bpFaced", "w_bpSaved", "l_bpSaved"),
        {
            "player_id": ("winner_id", "loser_id"),
            "games": ("w_SvGms", "l_SvGms"),
            "faced": ("w_bpFaced", "l_bpFaced"),
            "saved": ("w_bpSaved", "l_bpSaved"),
        },
        keep=("surface",),
    ).where(F.col("player_id").isNotNull() & F.col("surface").isNotNull() & (F.col("games") > 0))
    sums = sides.groupBy("player_id", "surface").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("games").alias("service_games"),
        F.sum(F.coalesce("faced", F.lit(0)) - F.coalesce("saved", F.lit(0))).alias("breaks"),
    )
    return sums.select(
        "player_id", "surface", "matches", "service_games", "breaks",
        (F.lit(1.0) - ratio("breaks", "service_games")).alias("hold_rate"),
    )


SERVE_HOLD_RATE_BY_SURFACE_SQL = f"""
WITH c AS (SELECT *, {Q.NORMALIZED_SURFACE} AS ns FROM {Q.current('tour_matches')}),
s AS (
  SELECT winner_id AS player_id, ns AS surface, w_SvGms AS games, w_bpFaced AS faced, w_bpSaved AS saved FROM c
  UNION ALL
  SELECT loser_id, ns, l_SvGms, l_bpFaced, l_bpSaved FROM c)
SELECT player_id, surface, count(*)::BIGINT AS matches, sum(games)::BIGINT AS service_games,
       sum(coalesce(faced, 0) - coalesce(saved, 0))::BIGINT AS breaks,
       1 - sum(coalesce(faced, 0) - coalesce(saved, 0)) / sum(games) AS hold_rate
FROM s WHERE player_id IS NOT NULL AND surface IS NOT NULL AND games > 0
GROUP BY player_id, surface
"""
