"""Circles of three players who beat each other, so that head-to-head records name no best.

Every pair of players who met is one edge, owned by the player with fewer opponents.  A busy player thus
owns few edges, and pairing up the edges of one owner stays cheap however many
opponents the busiest have: nobody owns more than about the square root of twice the number of edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions import sql as Q


def meetings(current: DataFrame) -> DataFrame:
    """Pairs of players who met (``x`` has fewer opponents than ``y``, or as many and the smaller id), and the wins of each."""
    played = current.where(F.col("winner_id") != F.col("loser_id")).select(
        "winner_id", F.least("winner_id", "loser_id").alias("a"), F.greatest("winner_id", "loser_id").alias("b")
    )
    pairs = played.groupBy("a", "b").agg(
        F.count_if(F.col("winner_id") == F.col("a")).alias("a_wins"), F.count_if(F.col("winner_id") == F.col("b")).alias("b_wins")
    )
    opponents = pairs.select(F.explode(F.array("a", "b")).alias("player")).groupBy("player").agg(F.count(F.lit(1)).alias("n"))
    sized = pairs.join(opponents.toDF("a", "a_n"), "a").join(opponents.toDF("b", "b_n"), "b")
    ours = F.struct(F.col("a").alias("x"), F.col("b").alias("y"), F.col("a_wins").alias("x_wins"), F.col("b_wins").alias("y_wins"))
    theirs = F.struct(F.col("b").alias("x"), F.col("a").alias("y"), F.col("b_wins").alias("x_wins"), F.col("a_wins").alias("y_wins"))
    return sized.select(F.when(F.col("a_n") <= F.col("b_n"), ours).otherwise(theirs).alias("edge")).select("edge.*")


def rivalry_triangles(current: DataFrame, folder: str) -> DataFrame:
    """All circles in which ``player_a`` beat ``player_b``, who beat ``player_c``, who beat ``player_a``, with those wins.

    ``player_a`` has the smallest id, so each circle is listed once; both ways round are two circles.  Matches without
    an id or of a player against themselves don't count.  Edges are kept below ``folder``, which must be new.
    """
    spark = current.sparkSession
    found = meetings(current)
    found.write.parquet(folder)
    edges = spark.read.schema(found.schema).parquet(folder)

    def renamed(y: str, out: str, back: str) -> DataFrame:
        return edges.select("x", F.col("y").alias(y), F.col("x_wins").alias(out), F.col("y_wins").alias(back))

    # x -> p and q -> x, whichever of p and q comes first; only p then has to have beaten q.
    wedges = renamed("p", "x_p", "p_x").where("x_p > 0").join(renamed("q", "x_q", "q_x").where("q_x > 0"), "x").where("p != q")
    closing = edges.select(F.inline(F.array(
        F.struct(F.col("x").alias("p"), F.col("y").alias("q"), F.col("x_wins").alias("p_q")),
        F.struct(F.col("y").alias("p"), F.col("x").alias("q"), F.col("y_wins").alias("p_q")),
    ))).where("p_q > 0")
    circles = wedges.join(closing, ["p", "q"])
    # A circle is seen from its member that owns both other edges; the order of ownership makes that one only.
    turns = [("x", "p", "q", "x_p", "p_q", "q_x"), ("p", "q", "x", "p_q", "q_x", "x_p"), ("q", "x", "p", "q_x", "x_p", "p_q")]
    names = ("player_a", "player_b", "player_c", "a_beat_b", "b_beat_c", "c_beat_a")
    turned = [F.struct(*(F.col(c).alias(n) for c, n in zip(turn, names))) for turn in turns]
    return circles.select(F.array_min(F.array(*turned)).alias("circle")).select("circle.*")


RIVALRY_TRIANGLES_SQL = f"""
WITH e AS (SELECT winner_id AS w, loser_id AS l, count(*)::BIGINT AS n FROM {Q.current('tour_matches')}
           WHERE winner_id <> loser_id GROUP BY ALL)
SELECT x.w AS player_a, y.w AS player_b, z.w AS player_c, x.n AS a_beat_b, y.n AS b_beat_c, z.n AS c_beat_a
FROM e x JOIN e y ON x.l = y.w JOIN e z ON y.l = z.w AND z.l = x.w
WHERE x.w < y.w AND x.w < z.w
"""
