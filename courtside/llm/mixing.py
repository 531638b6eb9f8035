"""Mixing sources to target weights with integer quotas of equal blocks.

The corpus is measured in words.  Each source gets a target from its weight,
never more than ``MAX_REPEATS`` times what it holds.  Targets are paid in blocks
of equal size: the Sainte-Laguë method hands blocks out one by one to the highest
quotient ``weight / (2 * given + 1)``, first among the sources, then among the
shards of each source.  Inside a shard the documents form a ring in a seeded
order, and its quota is a run of consecutive blocks from a seeded start, going
round as often as the quota asks.  Only built-in functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.columns import with_own_names
from courtside.session import run_folder

WORD = r"[^\x20\x09-\x0D]+"
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
BLOCK_WORDS = 16
SHARD_WORDS = 1_000_000
MAX_SHARDS = 1 << 16
MAX_REPEATS = 3
WEIGHT_CYCLE = 3


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``target`` of each row of ``source, source_size``.

    Sources weigh 1, 2, 3, repeating in code-point order with NULL last, and
    share the sum of all sizes.  A source is held at ``MAX_REPEATS`` times its
    size if its share would exceed that, and the excess is shared again.  In
    ascending order of room per weight the held sources come first, so running
    sums settle them all at once.
    """
    name_order = [F.col("source").isNull(), F.col("source")]
    room = F.col("source_size") * MAX_REPEATS
    # One short row per source passes through these windows.
    before = Window.orderBy(room / F.col("weight"), *name_order).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weighed = sizes.withColumn("weight", (F.row_number().over(Window.orderBy(*name_order)) - 1) % WEIGHT_CYCLE + 1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(room).over(before), F.lit(0))
    rest = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    shares = weighed.withColumn("share", left / rest).withColumn("held", F.col("share") * F.col("weight") > room)
    # The first source that is not held has the largest share per weight of those that are not.
    common = F.max(F.when(~F.col("held"), F.col("share"))).over(everything)
    target = F.when(F.col("held"), room.cast("double")).otherwise(F.col("weight") * common)
    return shares.select("source", "source_size", target.alias("target"))


def apportion(cells: DataFrame, group: list[str], order: list[Column], weight: str, seats: str) -> DataFrame:
    """Add ``quota``: the whole number of ``seats`` (one value per group) that each cell of a group gets.

    Sainte-Laguë: every seat goes to the highest ``weight / (2 * given + 1)``, ties
    by ``order``.  Rounding all exact shares, scaled down a little, is a state
    this procedure passes through; scaled up a little, one it does not reach.
    So only the few seats between the two are handed out by quotient.
    """
    whole = Window.partitionBy(*group)
    n_cells, exact = F.count(F.lit(1)).over(whole), F.col(seats) * F.col(weight) / F.sum(weight).over(whole)
    exact = F.coalesce(exact, F.lit(0.0))
    low = F.when(F.col(seats) > n_cells, F.ceil(exact * F.col(seats) / (F.col(seats) + n_cells) - 0.5)).otherwise(0)
    high = F.ceil(exact * (F.col(seats) + n_cells) / F.greatest(F.col(seats), F.lit(1)) + 0.5)
    bounded = cells.withColumns({"_low": low.cast("bigint"), "_high": high.cast("bigint")})
    bounded = bounded.withColumn("_open", F.col(seats) - F.sum("_low").over(whole))
    offers = bounded.withColumn("_given", F.explode(F.sequence("_low", F.greatest("_low", "_high"))))
    quotient = F.col(weight) / (2 * F.col("_given") + 1)
    ranked = offers.withColumn("_rank", F.row_number().over(whole.orderBy(quotient.desc(), *order, "_given")))
    # The offers of a cell are won in order, so the number won is the quota above the low state.
    won = F.count(F.when(F.col("_rank") <= F.col("_open"), True))
    return ranked.groupBy(*cells.columns).agg((F.min("_low") + won).alias("quota"))


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Every document with what the mix takes of it.

    ``docs`` has ``doc_id``, ``text`` and ``source``; all its columns are kept and
    ``mix`` is added: ``size`` (words), ``source_size``, ``target`` (words of the
    source), ``copies`` (whole copies taken), ``runs`` (parts taken once more, as
    first word and number of words) and ``taken`` (words in all).  NULL or empty
    texts have no words and nothing is taken of them; a NULL source is a source;
    repeated rows count as documents; an empty table gives no rows; an earlier column
    ``mix`` is replaced.  The result depends on the rows and the seed only.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "mix-quotas")
    spot = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    rows, own_columns = with_own_names(docs.drop("mix"), "doc_id", "text", "source")
    measured = rows.withColumn("_size", word_count(F.col("text"))).withColumn("_spot", spot)

    cell = F.pmod("_spot", F.lit(MAX_SHARDS)).alias("cell")
    measured.groupBy("source", cell).agg(F.sum("_size").alias("words")).write.parquet(f"{folder}/cells")
    cells = spark.read.parquet(f"{folder}/cells")

    targets = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")))
    doubled = F.ceil(F.log2(F.greatest(F.col("source_size") / SHARD_WORDS, F.lit(1.0))))
    planned = targets.withColumns({
        "shards": F.least(F.pow(F.lit(2), doubled), F.lit(MAX_SHARDS)).cast("bigint"),
        "all_blocks": F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS).cast("bigint"),
    })
    by_source = [F.col("source").isNull(), F.col("source")]
    apportion(planned, [], by_source, "target", "all_blocks").write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources").withColumnRenamed("quota", "source_blocks")

    named = sources.withColumnRenamed("source", "name")
    shards = (
        cells.join(named, F.col("source").eqNullSafe(F.col("name")))
        .groupBy("name", (F.col("cell") % F.col("shards")).alias("shard"), "source_blocks")
        .agg(F.sum("words").alias("shard_size"))
    )
    apportion(shards, ["name"], [F.col("shard")], "shard_size", "source_blocks").write.parquet(f"{folder}/shards")
    quotas = spark.read.parquet(f"{folder}/shards").select(
        F.col("name").alias("_name"), F.col("shard").alias("_of"), "shard_size", "quota"
    )

    # Both tables were written, so Spark knows their size and broadcasts them only if they are small.
    plan = named.select(F.col("name").alias("_source"), "source_size", "target", "shards")
    placed = measured.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    placed = placed.withColumn("_shard", F.pmod("_spot", F.lit(MAX_SHARDS)) % F.col("shards"))
    placed = placed.join(quotas, F.col("source").eqNullSafe(F.col("_name")) & (F.col("_shard") == F.col("_of")))

    ring = Window.partitionBy("source", "_shard").orderBy("_spot", "doc_id", "_size")
    end = F.sum("_size").over(ring.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    words = F.least(F.col("quota") * BLOCK_WORDS, F.col("shard_size") * MAX_REPEATS)
    n_blocks = F.greatest(F.ceil(F.col("shard_size") / BLOCK_WORDS), F.lit(1))
    start = F.pmod(F.xxhash64(F.lit(seed), "source", "_shard"), n_blocks) * BLOCK_WORDS
    size, total = F.col("_size"), F.greatest("shard_size", F.lit(1))
    laid = placed.withColumns({"_end": end, "_words": words, "_start": start}).withColumns({
        "_begin": F.col("_end") - size,
        "_copies": F.floor(F.col("_words") / total),
        "_stop": F.col("_start") + F.col("_words") % total,
    })

    def part(first: Column, stop: Column) -> Column:
        """Words of this document between two places of the ring."""
        begin, last = F.greatest(first, F.col("_begin")), F.least(stop, F.col("_end"))
        return F.struct((begin - F.col("_begin")).alias("first"), (last - begin).alias("words"))

    both = F.array(part(F.lit(0), F.col("_stop") - total), part(F.col("_start"), F.col("_stop")))
    runs = F.filter(both, lambda r: r["words"] > 0)
    copies = F.when(size > 0, F.col("_copies")).otherwise(0)
    taken = F.aggregate("_runs", copies * size, lambda done, r: done + r["words"])
    mix = F.struct(
        size.alias("size"), "source_size", "target", copies.alias("copies"), F.col("_runs").alias("runs"), taken.alias("taken")
    )
    return laid.withColumn("_runs", runs).select(*own_columns, mix.alias("mix"))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: a row of ``docs`` per whole copy taken, and one per part with ``text`` cut to it.

    Documents without words are left out; a NULL source is a source; repeated rows each have their
    copies; an empty table gives no rows; all columns are kept.
    """
    rows, own_columns = with_own_names(docs, "doc_id", "text", "source")
    mixed = mix_sources(rows, seed)
    whole = F.array_repeat(F.struct(F.lit(None).cast("bigint").alias("first"), F.col("mix.size").alias("words")), F.col("mix.copies").cast("int"))
    parts = mixed.withColumn("_run", F.explode(F.concat(whole, F.col("mix.runs"))))
    # Each piece is a word with the white space before it, so joined pieces are the original text.
    pieces = F.slice(F.split("text", WORD_END, -1), (F.col("_run.first") + 1).cast("int"), F.col("_run.words").cast("int"))
    text = F.when(F.col("_run.first").isNull(), F.col("text")).otherwise(F.array_join(pieces, ""))
    place = docs.columns.index("text")
    return parts.select(*own_columns[:place], text.alias("text"), *own_columns[place + 1 :])
