"""Finding the registered player behind a missing or unknown id by the printed name.

A side of a match is open if its id is NULL or not registered.  Its candidates are the
players of the same name whose country doesn't contradict the printed one.  To settle a
side, only the number of candidates and their smallest and largest id are needed, so the
register is summed up by name and country first: a name that thousands
share is a few rows, and no side is ever paired with all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions import sql as Q
from courtside.functions.columns import full_name
from courtside.operators.deliveries import current_draws

_KEY = ["draw", "tourney_id", "match_num"]
# Countries in the index are marked, so that no code can be taken for this.
_EVERY_COUNTRY = "*"
# Matches have about fifty columns, so a task sorts some 50 MB.
MATCHES_PER_PARTITION = 100_000


def comparable_name(name: Column) -> Column:
    """Lower case, no white space around it and single spaces inside; NULL if nothing is left."""
    spaced = F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))
    return F.when(spaced != "", spaced)


def _country(ioc: Column) -> Column:
    """Country code to compare; NULL and blank give an empty one."""
    return F.coalesce(F.upper(F.trim(ioc)), F.lit(""))


def name_index(players: DataFrame) -> DataFrame:
    """Number of players and their smallest and largest id by ``name`` and ``country``, and for every country together."""
    named = players.select("player_id", comparable_name(full_name()).alias("name"), F.concat(F.lit("="), _country(F.col("ioc"))).alias("own"))
    keys = named.where("name IS NOT NULL").select("player_id", "name", F.explode(F.array("own", F.lit(_EVERY_COUNTRY))).alias("country"))
    return keys.groupBy("name", "country").agg(
        F.count(F.lit(1)).alias("n"), F.min("player_id").alias("low"), F.max("player_id").alias("high")
    )


def open_sides(current: DataFrame, players: DataFrame) -> DataFrame:
    """One row per side whose id is missing or unknown, with the printed name and country and what is known of the other side."""
    register = players.select("player_id", comparable_name(full_name()).alias("name"), _country(F.col("ioc")).alias("country"))
    matches = current.select(*_KEY, *(f"{side}_{c}" for side in ("winner", "loser") for c in ("id", "name", "ioc")))
    for side in ("winner", "loser"):
        own = register.select(*(F.col(c).alias(f"{side}_known_{c}") for c in register.columns))
        matches = matches.join(own, F.col(f"{side}_id") == F.col(f"{side}_known_player_id"), "left")

    def side(role: str, other: str) -> Column:
        is_open = F.col(f"{role}_known_player_id").isNull()
        return F.when(is_open, F.struct(
            F.lit(role).alias("role"),
            F.col(f"{role}_id").alias("old_id"),
            comparable_name(F.col(f"{role}_name")).alias("name"),
            _country(F.col(f"{role}_ioc")).alias("country"),
            *(F.col(f"{other}_known_{c}").alias(f"other_{c}") for c in ("player_id", "name", "country")),
        ))

    sides = F.array_compact(F.array(side("winner", "loser"), side("loser", "winner")))
    return matches.select(*_KEY, F.inline(sides))


def resolve_sides(sides: DataFrame, players: DataFrame) -> DataFrame:
    """``old_id``, number of ``candidates`` and ``resolved_id`` (where there is just one) of each open side."""
    index = name_index(players)
    first = F.when(F.col("country") == "", _EVERY_COUNTRY).otherwise(F.concat(F.lit("="), F.col("country")))
    # Players without a country go with any printed one.
    keyed = sides.withColumns({"first_key": first, "second_key": F.when(F.col("country") != "", "=")})
    for which in ("first", "second"):
        found = index.select(
            F.col("name").alias(f"{which}_name"), F.col("country").alias(f"{which}_country"), *(F.col(c).alias(f"{which}_{c}") for c in ("n", "low", "high"))
        )
        same = (F.col("name") == F.col(f"{which}_name")) & (F.col(f"{which}_key") == F.col(f"{which}_country"))
        keyed = keyed.join(found, same, "left")

    alike = (F.col("country") == "") | (F.col("other_country") == "") | (F.col("country") == F.col("other_country"))
    other_counts = F.coalesce((F.col("name") == F.col("other_name")) & alike, F.lit(False))
    low, high = (f(f"first_{c}", f"second_{c}") for f, c in ((F.least, "low"), (F.greatest, "high")))
    candidates = F.coalesce("first_n", F.lit(0)) + F.coalesce("second_n", F.lit(0)) - other_counts.cast("int")
    # With one candidate left there were one or two, so it is the smallest or the largest.
    single = F.when(other_counts & (low == F.col("other_player_id")), high).otherwise(low)
    return keyed.select(
        *_KEY, "role", "old_id", candidates.cast("bigint").alias("candidates"), F.when(candidates == 1, single).alias("resolved_id")
    )


def repair_player_ids(draws: DataFrame, players: DataFrame, folder: str) -> DataFrame:
    """Write all current matches with repaired ids to ``folder``, and return one row per open side.

    An open side with a single candidate gets that id; all else is written unchanged.  The sides
    themselves are kept below ``folder`` too.  Earlier output is replaced.  Matches are dealt out to as
    many partitions as their number asks for: compressed size would let tasks grow with the table.
    """
    spark = draws.sparkSession
    current = current_draws(draws.repartition(max(1, -(-draws.count() // MATCHES_PER_PARTITION)), *_KEY))
    resolved = resolve_sides(open_sides(current, players), players)
    resolved.write.mode("overwrite").parquet(f"{folder}/sides")
    sides = spark.read.schema(resolved.schema).parquet(f"{folder}/sides")
    ids = sides.where("resolved_id IS NOT NULL").groupBy(*_KEY).agg(
        *(F.max(F.when(F.col("role") == role, F.col("resolved_id"))).alias(f"{role}_found") for role in ("winner", "loser"))
    )
    repaired = current.join(ids, _KEY, "left").withColumns({
        f"{role}_id": F.coalesce(f"{role}_found", f"{role}_id") for role in ("winner", "loser")
    })
    repaired.select(*draws.columns).write.mode("overwrite").parquet(f"{folder}/matches")
    return sides


def _name_sql(name: str) -> str:
    return f"nullif(trim(regexp_replace(lower({name}), '\\s+', ' ', 'g')), '')"


PLAYER_ID_REPAIR_SQL = f"""
WITH c AS (SELECT * FROM {Q.DRAWS}
           QUALIFY row_number() OVER (PARTITION BY draw, tourney_id, match_num ORDER BY loaded_at DESC) = 1),
s AS (SELECT draw, tourney_id, match_num, 'winner' AS role, winner_id AS old_id, loser_id AS other_id, winner_name AS name, winner_ioc AS ioc FROM c
      UNION ALL SELECT draw, tourney_id, match_num, 'loser', loser_id, winner_id, loser_name, loser_ioc FROM c),
o AS (SELECT * FROM s WHERE old_id IS NULL OR old_id NOT IN (SELECT player_id FROM players)),
p AS (SELECT player_id, {_name_sql("concat_ws(' ', name_first, name_last)")} AS name, nullif(upper(trim(ioc)), '') AS ioc FROM players)
SELECT draw, tourney_id, match_num, role, old_id, count(p.player_id)::BIGINT AS candidates,
       CASE WHEN count(p.player_id) = 1 THEN min(p.player_id) END AS resolved_id
FROM o LEFT JOIN p ON p.name = {_name_sql("o.name")} AND p.player_id IS DISTINCT FROM o.other_id
     AND coalesce(p.ioc = nullif(upper(trim(o.ioc)), ''), true)
GROUP BY draw, tourney_id, match_num, role, old_id
"""
