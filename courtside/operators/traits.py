"""What players' traits have to do with winning: win rates in every combination, common patterns of upsets, bootstrap intervals.

All three first count equal combinations of traits, of which there are few.  What follows (subtotals,
subsets, resamples) works on those counts, so its cost doesn't grow with the matches.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions import sql as Q
from courtside.functions.columns import ratio
from courtside.operators.deliveries import stack_sides

TALL, YOUNG = 180, 26
DIMENSIONS = ["surface", "tourney_level", "round", "hand", "height", "age"]


def height_group(height: Column) -> Column:
    return F.when(height >= TALL, f">={TALL}").when(height > 0, f"<{TALL}")


def age_group(age: Column) -> Column:
    return F.when(age <= YOUNG, f"<={YOUNG}").when(age > YOUNG, f">{YOUNG}")


def win_rate_cube(current: DataFrame) -> DataFrame:
    """Wins and appearances of both sides for every subset of ``DIMENSIONS`` and each combination of its values.

    ``grouped_by`` names the subset, which tells a NULL value from a dimension that is summed up.
    """
    surface = F.lower(F.trim("surface"))
    fields = {
        "hand": ("winner_hand", "loser_hand"),
        "height": tuple(height_group(F.col(f"{side}_ht")) for side in ("winner", "loser")),
        "age": tuple(age_group(F.col(f"{side}_age")) for side in ("winner", "loser")),
    }
    sides = stack_sides(current.withColumn("surface", F.when(surface != "", surface)), fields, keep=DIMENSIONS[:3])
    finest = sides.groupBy(*DIMENSIONS).agg(F.count_if("won").alias("w"), F.count(F.lit(1)).alias("n"))
    used = F.concat_ws(",", *(F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS))
    totals = finest.cube(*DIMENSIONS).agg(used.alias("grouped_by"), F.sum("w").alias("wins"), F.sum("n").alias("appearances"))
    # Without any match the grand total would still be a row.
    return totals.where("appearances > 0").select(
        "grouped_by", *DIMENSIONS, "wins", "appearances", ratio("wins", "appearances").alias("win_rate")
    )


def upset_trait_patterns(current: DataFrame, min_share: float = 0.02, rank_gap: int = 20) -> DataFrame:
    """Sets of traits of favourite and underdog that at least ``min_share`` of all upsets have.

    Only matches of players more than ``rank_gap`` ranks apart count; an upset is a win of the lower ranked
    one.  An item that is too rare by itself can't be part of a common set and is left out
    before the sets of a match are listed; a match has at most eight items.
    """
    ranked = current.where(F.abs(F.col("winner_rank") - F.col("loser_rank")) > rank_gap)

    def items(side: str, role: Column) -> list[Column]:
        hand, country = F.col(f"{side}_hand"), F.upper(F.trim(f"{side}_ioc"))
        traits = (
            F.when(hand.isin("L", "R"), F.concat(F.lit("hand "), hand)),
            F.concat(F.lit("height "), height_group(F.col(f"{side}_ht"))),
            F.concat(F.lit("age "), age_group(F.col(f"{side}_age"))),
            F.when(country.rlike("^[A-Z]{3}$"), F.concat(F.lit("country "), country)),
        )
        return [F.concat(role, F.lit(" "), trait) for trait in traits]

    upset = F.col("winner_rank") > F.col("loser_rank")
    winner, loser = F.when(upset, "underdog").otherwise("favourite"), F.when(upset, "favourite").otherwise("underdog")
    every = F.array_sort(F.array_compact(F.array(*items("winner", winner), *items("loser", loser))))
    sets = ranked.groupBy(every.alias("items")).agg(F.count(F.lit(1)).alias("matches"), F.count_if(upset).alias("upsets"))

    total = sets.agg(F.sum("upsets").alias("all_upsets"))
    # One row, and at most 8 / min_share items.
    common = sets.select(F.explode("items").alias("item"), "upsets").groupBy("item").agg(F.sum("upsets").alias("n")).join(F.broadcast(total))
    wanted = common.where(F.col("n") / F.col("all_upsets") >= min_share).agg(F.collect_set("item").alias("wanted"), F.max("all_upsets").alias("all_upsets"))
    reduced = sets.join(F.broadcast(wanted)).groupBy(F.array_intersect("items", "wanted").alias("items"), "all_upsets").agg(
        F.sum("matches").alias("matches"), F.sum("upsets").alias("upsets")
    )
    none = F.array(F.array().cast("array<string>"))
    subsets = F.aggregate("items", none, lambda done, item: F.concat(done, F.transform(done, lambda s: F.array_append(s, item))))
    return (
        reduced.select(F.explode(subsets).alias("subset"), "matches", "upsets", "all_upsets")
        .where(F.size("subset") > 0)
        .groupBy(F.array_join("subset", "; ").alias("pattern"), "all_upsets")
        .agg(F.sum("matches").alias("matches"), F.sum("upsets").alias("upsets"))
        .where(F.col("upsets") / F.col("all_upsets") >= min_share)
        .select("pattern", "matches", "upsets", ratio("upsets", "matches").alias("upset_rate"))
    )


def trait_effect_intervals(current: DataFrame, resamples: int = 20_000, seed: int = 0) -> DataFrame:
    """Difference in win rate between two cohorts per trait, with the 95% interval of the bootstrap over matches.

    Left-handed against right-handed, tall against short, young against older.  A match matters only
    by the cohorts of its winner and loser, of which there are nine pairs.  To draw all matches anew is to draw how often
    each pair comes, so a resample is one draw of nine numbers.  The result depends on the counts and the seed only.
    """
    def first_cohort(trait: str, side: str) -> Column:
        """1 in the first cohort, 0 in the second, NULL in neither."""
        hand, height, age = (F.col(f"{side}_{c}") for c in ("hand", "ht", "age"))
        return {
            "hand": F.when(hand == "L", 1).when(hand == "R", 0),
            "height": F.when(height >= TALL, 1).when(height > 0, 0),
            "age": F.when(age <= YOUNG, 1).when(age > YOUNG, 0),
        }[trait]

    traits = ("hand", "height", "age")
    pairs = F.array(*(F.struct(F.lit(t).alias("trait"), first_cohort(t, "winner").alias("winner"), first_cohort(t, "loser").alias("loser")) for t in traits))
    # At most 27 rows.
    counts = current.select(F.inline(pairs)).groupBy("trait", "winner", "loser").count().collect()

    def effects(rows: list, draws: np.ndarray) -> np.ndarray:
        """Difference of the two win rates for each row of ``draws``; NaN where a cohort is empty."""
        rates = []
        for cohort in (1, 0):
            wins = draws @ np.array([r["winner"] == cohort for r in rows], np.int64)
            losses = draws @ np.array([r["loser"] == cohort for r in rows], np.int64)
            with np.errstate(invalid="ignore"):
                rates.append(wins / (wins + losses))
        return rates[0] - rates[1]

    found = []
    for number, trait in enumerate(traits):
        rows = sorted((r for r in counts if r["trait"] == trait), key=lambda r: (str(r["winner"]), str(r["loser"])))
        n = np.array([r["count"] for r in rows], np.int64)
        effect = effects(rows, n[None])[0] if rows else np.nan
        if not np.isnan(effect):
            drawn = effects(rows, np.random.default_rng([seed, number]).multinomial(n.sum(), n / n.sum(), resamples))
            low, high = np.nanquantile(drawn, [0.025, 0.975])
            found.append((trait, float(effect), float(low), float(high)))
    return current.sparkSession.createDataFrame(found, "trait string, effect double, low double, high double")


_SIDES = f"""c AS {Q.current('tour_matches')},
s AS (SELECT nullif(lower(trim(surface)), '') AS surface, tourney_level, round, winner_hand AS hand, winner_ht AS ht, winner_age AS a, 1 AS won FROM c
      UNION ALL SELECT nullif(lower(trim(surface)), ''), tourney_level, round, loser_hand, loser_ht, loser_age, 0 FROM c)"""

WIN_RATE_CUBE_SQL = f"""
WITH {_SIDES},
t AS (SELECT surface, tourney_level, round, hand, CASE WHEN ht >= 180 THEN '>=180' WHEN ht > 0 THEN '<180' END AS height,
             CASE WHEN a <= 26 THEN '<=26' WHEN a > 26 THEN '>26' END AS age, won FROM s)
SELECT concat_ws(',', {', '.join(f"CASE WHEN grouping({d}) = 0 THEN '{d}' END" for d in DIMENSIONS)}) AS grouped_by,
       {', '.join(DIMENSIONS)}, sum(won)::BIGINT AS wins, count(*)::BIGINT AS appearances, sum(won) / count(*) AS win_rate
FROM t GROUP BY CUBE ({', '.join(DIMENSIONS)})
"""
