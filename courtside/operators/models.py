"""Match outcome models: which trait differences predict winning.

Training uses Spark MLlib's logistic regression, which fits by L-BFGS over
distributed gradient aggregation: each pass is one ``treeAggregate`` over
the examples, so the fit scales with the cluster and never gathers the
examples on the driver.

Each match gives two examples, one from each side's point of view, with
features "own minus opponent" and label 1 for the winner's side.  The data
are symmetric under swapping the sides, so a fitted intercept is zero.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.operators.cleaning import impute_player_height

TRAIT_FEATURES = ["height_diff", "age_diff", "log_rank_ratio"]


def _both_sides(df: DataFrame, columns: dict[str, tuple[Column, Column]], keep: list[str]) -> DataFrame:
    """Two rows per match: (own, opponent) features from the winner's and from the loser's side."""

    def side(idx: int, label: int) -> Column:
        return F.struct(
            F.lit(label).cast("double").alias("label"),
            *[pair[idx].alias(name) for name, pair in columns.items()],
        )

    return df.select(*keep, F.inline(F.array(side(0, 1), side(1, 0))))


def trait_examples(current: DataFrame) -> DataFrame:
    """Two examples per current match with both ranks, positive heights and both ages."""
    kept = current.where(
        (F.col("winner_rank") > 0)
        & (F.col("loser_rank") > 0)
        & (F.col("winner_ht") > 0)
        & (F.col("loser_ht") > 0)
        & F.col("winner_age").isNotNull()
        & F.col("loser_age").isNotNull()
    )
    w_ht, l_ht = F.col("winner_ht").cast("double"), F.col("loser_ht").cast("double")
    w_age, l_age = F.col("winner_age"), F.col("loser_age")
    w_lr, l_lr = F.log(F.col("winner_rank").cast("double")), F.log(F.col("loser_rank").cast("double"))
    return _both_sides(
        kept,
        {
            "height_diff": (w_ht - l_ht, l_ht - w_ht),
            "age_diff": (w_age - l_age, l_age - w_age),
            "log_rank_ratio": (w_lr - l_lr, l_lr - w_lr),
        },
        keep=[],
    )


def _fit(examples: DataFrame, features: list[str], max_iter: int = 200):
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(examples)
    model = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=True,
        maxIter=max_iter,
        tol=1e-12,
        family="binomial",
    ).fit(assembled)
    return model


def trait_effect_estimates(spark: SparkSession, current: DataFrame) -> DataFrame:
    """Maximum-likelihood coefficient of each trait difference, and the intercept."""
    model = _fit(trait_examples(current), TRAIT_FEATURES)
    rows = [(name, float(c)) for name, c in zip(TRAIT_FEATURES, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


OUTCOME_FEATURES = [
    "log_rank_ratio",
    "height_diff",
    "age_diff",
    "left_handed_diff",
    "serve_won_diff",
    "return_won_diff",
    "history_known_diff",
]


def serve_history(current: DataFrame) -> DataFrame:
    """Per (player, tournament date): career serve and return points won share before that date.

    Totals are first reduced to one row per player and date, so the running
    window per player is bounded by the calendar, not by how many matches a
    player has.  Only strictly earlier dates count, so no match sees its own
    tournament.
    """
    sides = current.where(F.col("tourney_date").isNotNull()).select(
        "tourney_date",
        F.inline(
            F.array(
                F.struct(
                    F.col("winner_id").alias("player_id"),
                    (F.coalesce("w_1stWon", F.lit(0)) + F.coalesce("w_2ndWon", F.lit(0))).alias("won"),
                    F.coalesce("w_svpt", F.lit(0)).alias("svpt"),
                    (F.coalesce("l_svpt", F.lit(0)) - F.coalesce("l_1stWon", F.lit(0)) - F.coalesce("l_2ndWon", F.lit(0))).alias("ret_won"),
                    F.coalesce("l_svpt", F.lit(0)).alias("ret_pts"),
                ),
                F.struct(
                    F.col("loser_id").alias("player_id"),
                    (F.coalesce("l_1stWon", F.lit(0)) + F.coalesce("l_2ndWon", F.lit(0))).alias("won"),
                    F.coalesce("l_svpt", F.lit(0)).alias("svpt"),
                    (F.coalesce("w_svpt", F.lit(0)) - F.coalesce("w_1stWon", F.lit(0)) - F.coalesce("w_2ndWon", F.lit(0))).alias("ret_won"),
                    F.coalesce("w_svpt", F.lit(0)).alias("ret_pts"),
                ),
            )
        ),
    ).where(F.col("player_id").isNotNull())
    daily = sides.groupBy("player_id", "tourney_date").agg(
        F.sum("won").alias("won"), F.sum("svpt").alias("svpt"),
        F.sum("ret_won").alias("ret_won"), F.sum("ret_pts").alias("ret_pts"),
    )
    before = Window.partitionBy("player_id").orderBy("tourney_date").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(
        "player_id",
        "tourney_date",
        F.try_divide(F.sum("won").over(before).cast("double"), F.sum("svpt").over(before)).alias("serve_won"),
        F.try_divide(F.sum("ret_won").over(before).cast("double"), F.sum("ret_pts").over(before)).alias("return_won"),
    )


def outcome_examples(current: DataFrame, players: DataFrame) -> DataFrame:
    """Two examples per current match with both ranks, features as own-minus-opponent differences."""
    reg = impute_player_height(players).select(
        "player_id", F.col("height").alias("reg_ht"), (F.col("hand") == "L").cast("double").alias("lefty")
    )
    hist = serve_history(current)
    kept = current.where(
        F.col("winner_id").isNotNull() & F.col("loser_id").isNotNull() & (F.col("winner_rank") > 0)
        & (F.col("loser_rank") > 0) & F.col("tourney_date").isNotNull() & (F.col("winner_id") != F.col("loser_id"))
    ).select("tourney_id", "match_num", "tourney_date", "winner_id", "loser_id", "winner_rank", "loser_rank",
             "winner_ht", "loser_ht", "winner_age", "loser_age")

    def attach(df: DataFrame, role: str) -> DataFrame:
        r = reg.select(F.col("player_id").alias(f"{role}_id"), F.col("reg_ht").alias(f"{role}_reg_ht"),
                       F.col("lefty").alias(f"{role}_lefty"))
        h = hist.select(F.col("player_id").alias(f"{role}_id"), "tourney_date",
                        F.col("serve_won").alias(f"{role}_sw"), F.col("return_won").alias(f"{role}_rw"))
        return df.join(r, f"{role}_id", "left").join(h, [f"{role}_id", "tourney_date"], "left")

    joined = attach(attach(kept, "winner"), "loser")

    def own(role: str) -> dict[str, Column]:
        ht = F.coalesce(F.when(F.col(f"{role}_ht") > 0, F.col(f"{role}_ht").cast("double")), F.col(f"{role}_reg_ht"))
        return {
            "log_rank": F.log(F.col(f"{role}_rank").cast("double")),
            "ht": ht,
            "age": F.col(f"{role}_age"),
            "lefty": F.col(f"{role}_lefty"),
            "sw": F.col(f"{role}_sw"),
            "rw": F.col(f"{role}_rw"),
            "known": F.col(f"{role}_sw").isNotNull().cast("double"),
        }

    # A difference that cannot be formed (a value unknown on either side) carries no information: 0.
    w, lo = own("winner"), own("loser")
    names = dict(zip(OUTCOME_FEATURES, ["log_rank", "ht", "age", "lefty", "sw", "rw", "known"]))
    columns = {
        feat: (F.coalesce(w[k] - lo[k], F.lit(0.0)), F.coalesce(lo[k] - w[k], F.lit(0.0))) for feat, k in names.items()
    }
    columns["player_id"] = (F.col("winner_id"), F.col("loser_id"))
    columns["opponent_id"] = (F.col("loser_id"), F.col("winner_id"))
    return _both_sides(joined, columns, keep=["tourney_id", "match_num", "tourney_date"])


def match_outcome_model(
    spark: SparkSession, current: DataFrame, players: DataFrame, holdout_share: float = 0.2
) -> DataFrame:
    """Fit on earlier matches, score the most recent ``holdout_share`` of them.

    The split is by time: the cut is the approximate (1 - holdout_share)
    quantile of tournament dates, so the model only ever learns from matches
    played before the ones it scores.  Each held-out match is scored once,
    from the side of the player with the smaller id.  Returns one row per
    held-out match with the predicted probability that ``player_id`` wins.
    """
    examples = outcome_examples(current, players).checkpoint()
    cut = examples.agg(F.percentile_approx("tourney_date", 1.0 - holdout_share, 10_000)).first()[0]
    train = examples.where(F.col("tourney_date") < cut)
    test = examples.where((F.col("tourney_date") >= cut) & (F.col("player_id") < F.col("opponent_id")))
    model = _fit(train, OUTCOME_FEATURES)
    scored = model.transform(VectorAssembler(inputCols=OUTCOME_FEATURES, outputCol="features").transform(test))
    return scored.select(
        "tourney_id",
        "match_num",
        "tourney_date",
        "player_id",
        "opponent_id",
        F.col("label").cast("int").alias("won"),
        F.get(vector_to_array("probability"), 1).alias("win_probability"),
    )
