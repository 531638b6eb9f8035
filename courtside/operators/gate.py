"""Quality gate for current matches: a set of rules, checked together in one pass.

A rule is a named condition; a comparison with NULL breaks none.  Every match is
written once, with the names of the rules that it breaks, under ``outcome=accepted`` or
``outcome=quarantined``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions import sql as Q
from courtside.operators.deliveries import current_draws
from courtside.sources.tables import MAIN, QUAL

ANY_RULE = "any"


def _either(condition) -> Column:
    """Whether a condition on one side's column prefixes holds for the winner or the loser."""
    return condition("winner", "w") | condition("loser", "l")


def match_rules() -> dict[str, Column]:
    """The rules by name.  ``winner_known`` and ``loser_known`` tell whether a side's id is registered."""
    return {
        "missing_player": _either(lambda side, _: F.col(f"{side}_id").isNull()),
        "unknown_player": _either(lambda side, _: F.col(f"{side}_id").isNotNull() & ~F.col(f"{side}_known")),
        "same_player": F.col("winner_id") == F.col("loser_id"),
        "missing_date": F.col("tourney_date").isNull(),
        "first_in_above_points": _either(lambda _, s: F.coalesce(F.col(f"{s}_1stIn") > F.col(f"{s}_svpt"), F.lit(False))),
        "saved_above_faced": _either(lambda _, s: F.coalesce(F.col(f"{s}_bpSaved") > F.col(f"{s}_bpFaced"), F.lit(False))),
    }


def with_registration(matches: DataFrame, players: DataFrame) -> DataFrame:
    """Add ``winner_known`` and ``loser_known``: whether the id is in the register."""
    for side in ("winner", "loser"):
        ids = players.select(F.col("player_id").alias(f"_{side}")).distinct()
        matches = matches.join(ids, F.col(f"{side}_id") == F.col(f"_{side}"), "left")
        matches = matches.withColumn(f"{side}_known", F.col(f"_{side}").isNotNull()).drop(f"_{side}")
    return matches


def split_matches(draws: DataFrame, players: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the current matches of both draws to ``folder``, good and bad apart, replacing earlier output.

    Returns the accepted matches as they came, and the quarantined ones with ``broken``,
    the names of all rules each of them breaks.
    """
    spark = draws.sparkSession
    checked = with_registration(current_draws(draws), players)
    broken = F.array_compact(F.array(*(F.when(condition, F.lit(name)) for name, condition in match_rules().items())))
    outcome = F.when(F.size("broken") == 0, "accepted").otherwise("quarantined")
    tagged = checked.select(*draws.columns, broken.alias("broken")).withColumn("outcome", outcome)
    tagged.write.mode("overwrite").partitionBy("outcome").parquet(folder)
    stored = spark.read.schema(tagged.schema).parquet(folder)
    return (
        stored.where("outcome = 'accepted'").select(*draws.columns),
        stored.where("outcome = 'quarantined'").drop("outcome"),
    )


def match_quality_gate(draws: DataFrame, players: DataFrame, folder: str) -> DataFrame:
    """Write accepted and quarantined matches; return matches and broken ones per draw and rule.

    The rule ``any`` counts the quarantined matches.  Every rule is listed for both draws.
    """
    accepted, quarantined = split_matches(draws, players, folder)
    names = list(match_rules())
    flags = [F.array_contains("broken", name).cast("bigint").alias(name) for name in names]
    rows = accepted.select("draw", *(F.lit(0).cast("bigint").alias(name) for name in (*names, ANY_RULE))).unionByName(
        quarantined.select("draw", *flags, F.lit(1).cast("bigint").alias(ANY_RULE))
    )
    both = draws.sparkSession.createDataFrame([(MAIN,), (QUAL,)], "draw string")
    counts = rows.groupBy("draw").agg(F.count(F.lit(1)).alias("matches"), *(F.sum(name).alias(name) for name in (*names, ANY_RULE)))
    zero = F.lit(0).cast("bigint")
    per_rule = F.array(*(F.struct(F.lit(n).alias("rule"), F.coalesce("matches", zero).alias("matches"), F.coalesce(n, zero).alias("broken")) for n in (*names, ANY_RULE)))
    return both.join(counts, "draw", "left").select("draw", F.inline(per_rule))


_RULES_SQL = {
    "missing_player": "winner_id IS NULL OR loser_id IS NULL",
    "unknown_player": "winner_id NOT IN (SELECT player_id FROM players) OR loser_id NOT IN (SELECT player_id FROM players)",
    "same_player": "winner_id = loser_id",
    "missing_date": "tourney_date IS NULL",
    "first_in_above_points": "w_1stIn > w_svpt OR l_1stIn > l_svpt",
    "saved_above_faced": "w_bpSaved > w_bpFaced OR l_bpSaved > l_bpFaced",
}
_RULES_SQL[ANY_RULE] = reduce(lambda a, b: f"{a} OR {b}", [f"coalesce({c}, false)" for c in _RULES_SQL.values()])

MATCH_QUALITY_GATE_SQL = f"""
WITH c AS (SELECT * FROM {Q.DRAWS}
           QUALIFY row_number() OVER (PARTITION BY draw, tourney_id, match_num ORDER BY loaded_at DESC) = 1)
""" + " UNION ALL ".join(
    f"SELECT d.draw, '{name}' AS rule, count(c.draw)::BIGINT AS matches, count(CASE WHEN {condition} THEN c.draw END)::BIGINT AS broken "
    f"FROM (VALUES ('main'), ('qual')) d(draw) LEFT JOIN c ON c.draw = d.draw GROUP BY d.draw"
    for name, condition in _RULES_SQL.items()
)
