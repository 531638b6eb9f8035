"""Graph analytics over the player-versus-player match graph.

Both algorithms iterate DataFrame joins and aggregations until a fixed
point.  Iterations keep their state as a DataFrame with one row per player;
lineage is cut with reliable ``checkpoint()`` to ``spark.checkpoint.dir``,
so a lost executor costs at most the iterations since the last checkpoint.
Message passing is an inner join of the edge list with the per-node state on
the edge's source.  The per-destination sums and minimums are combined map-side
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.session import checkpoint_root, run_folder

EDGES_PER_PARTITION = 1_000_000


def player_edges(matches: DataFrame) -> DataFrame:
    """Distinct undirected links (both directions) between players who met."""
    kept = matches.where(
        F.col("winner_id").isNotNull() & F.col("loser_id").isNotNull() & (F.col("winner_id") != F.col("loser_id"))
    )
    one_way = kept.select(F.col("winner_id").alias("src"), F.col("loser_id").alias("dst"))
    both = one_way.unionByName(one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.distinct()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``(node, component)`` where component is the smallest node id of the node's connected group.

    Min-label propagation: each round a node takes the smallest label among
    itself and its neighbours, then jumps to its label's label (both keep
    labels inside the component).  Stops when no label changes; labels only
    decrease, so it always terminates.
    """
    checkpoint_root(spark)
    edges = edges.checkpoint()
    labels = (
        edges.groupBy(F.col("src").alias("node"))
        .agg(F.min("dst").alias("m"))
        .select("node", F.least("node", "m").alias("label"))
        .checkpoint()
    )
    while True:
        offers = edges.join(labels.withColumnRenamed("node", "src"), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.min("label").alias("offer"))
        # The label before this round travels along as ``old``, so the
        # change check is a scan of the checkpoint, not another join.
        stepped = labels.join(offers, "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label"), F.col("label").alias("old")
        )
        jump = stepped.select(F.col("node").alias("label"), F.col("label").alias("jumped"))
        nxt = (
            stepped.join(jump, "label", "left")
            .select("node", F.least("label", F.coalesce("jumped", "label")).alias("label"), "old")
            .checkpoint()
        )
        changed = nxt.where(F.col("label") != F.col("old")).limit(1).count()
        labels = nxt.select("node", "label")
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def competition_components(spark: SparkSession, matches: DataFrame) -> DataFrame:
    """Per player who met another: the smallest id in their connected group and the group's size."""
    comp = connected_components(spark, player_edges(matches))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("player_id"), "component", "size"
    )


def _pagerank_block_sql(ranks_view: str, shares_view: str, steps: int, teleport: float, damping: float) -> str:
    """SQL for ``steps`` chained steps ``y <- teleport + damping * P^T y``; rows ``(node, pr)``.

    Each step reads the previous one once: a node sends ``pr * share`` along
    its edges, and the sums per destination are combined map-side.  One
    statement per block is analysed once, however many steps it chains.
    """
    ctes = []
    source = ranks_view
    for i in range(steps):
        ctes.append(
            f"""s{i} AS (
  SELECT e.dst AS node, {teleport!r}D + {damping!r}D * sum(r.pr * e.share) AS pr
  FROM {source} r JOIN {shares_view} e ON r.node = e.src
  GROUP BY e.dst
)"""
        )
        source = f"s{i}"
    return "WITH " + ",\n".join(ctes) + f"\nSELECT node, pr FROM {source}"


def _aligned_session(spark: SparkSession, n_edges: int) -> SparkSession:
    """A session whose shuffles all deal rows to the same partitions, each of bounded size.

    Adaptive execution would choose other partitions for each shuffle, and a
    checkpointed table would be dealt out anew wherever it is joined.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", max(spark.sparkContext.defaultParallelism, -(-n_edges // EDGES_PER_PARTITION)))
    return session


def pagerank(
    spark: SparkSession,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 5e-5,
    steps_per_checkpoint: int = 10,
) -> DataFrame:
    """PageRank over weighted directed ``(src, dst, weight)`` edges; scores sum to 1.

    Nodes without out-edges spread their score evenly over all nodes.  With
    that rule the scores are the solution ``y`` of ``y = (1 - d)/N + d P^T y``
    (``P`` the row-normalised edge weights, zero rows for those nodes)
    scaled to sum 1, so the iteration needs no per-step global sum of the
    dangling score: it runs on ``y`` and normalises once at the end.

    The edges are dealt out by source once and stay there; a step only shuffles
    the sums per destination.  Steps are chained ``steps_per_checkpoint`` at a
    time into one plan, then the state (one row per node) is written with a
    reliable ``checkpoint()``.

    From ``y = (1 - d)/N`` on, scores only grow.  If no node grew by more than
    ``q`` times what it grew in the block before, none will in later blocks, as each
    growth is the same positive sum over the one before.  So a node is no further from its
    score than its last growth times ``q / (1 - q)``; the loop stops once this is
    below ``tolerance`` times the score everywhere.  The number of steps thus
    doesn't depend on the number of nodes.
    """
    folder = run_folder(spark, "pagerank")
    edges.write.parquet(f"{folder}/edges")
    n_edges = spark.read.schema(edges.schema).parquet(f"{folder}/edges").count()
    if n_edges == 0:
        return spark.createDataFrame([], "node long, pr double")
    aligned = _aligned_session(spark, n_edges)
    edges = aligned.read.schema(edges.schema).parquet(f"{folder}/edges")
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    shares = edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("share"))
    # A node without in-edges sends itself nothing, so that it gets a row in each step.
    sources = out_weight.join(edges.select(F.col("dst").alias("src")), "src", "left_anti")
    own = sources.select("src", F.col("src").alias("dst"), F.lit(0.0).alias("share"))
    shares = shares.unionByName(own).repartition("src").sortWithinPartitions("src").checkpoint()
    nodes = shares.select(F.col("dst").alias("node")).distinct().checkpoint()
    n = nodes.count()
    teleport = (1.0 - damping) / n
    shares.createOrReplaceTempView("shares")
    block = _pagerank_block_sql("ranks", "shares", steps_per_checkpoint, teleport, damping)
    state = nodes.select("node", F.lit(teleport).alias("pr"), F.lit(None).cast("double").alias("growth"))
    while True:
        state.select("node", "pr").createOrReplaceTempView("ranks")
        before = state.select("node", F.col("pr").alias("old"), F.col("growth").alias("old_growth"))
        grown = aligned.sql(block).join(before, "node").withColumn("growth", F.col("pr") - F.col("old"))
        state = grown.select("node", "pr", "growth", "old_growth").checkpoint()
        # Growth at the limit of a double's precision is none.
        counts = F.col("growth") > 1e-13 * F.col("pr")
        ratio, last, first_block = state.agg(
            F.max(F.when(counts, F.col("growth") / F.col("old_growth"))),
            F.max(F.when(counts, F.col("growth") / F.col("pr"))),
            F.count_if(F.col("old_growth").isNull()),
        ).first()
        if last is None or (not first_block and ratio < 1 and last * ratio / (1 - ratio) < tolerance):
            break
    total = state.agg(F.sum("pr")).first()[0]
    state.select("node", (F.col("pr") / F.lit(total)).alias("pr")).write.parquet(f"{folder}/scores")
    return spark.read.schema("node long, pr double").parquet(f"{folder}/scores")


def win_graph_pagerank(spark: SparkSession, current: DataFrame) -> DataFrame:
    """Prestige score per player: PageRank where each loss is an edge from loser to winner."""
    kept = current.where(
        F.col("winner_id").isNotNull() & F.col("loser_id").isNotNull() & (F.col("winner_id") != F.col("loser_id"))
    )
    edges = kept.groupBy(F.col("loser_id").alias("src"), F.col("winner_id").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )
    return pagerank(spark, edges).select(F.col("node").alias("player_id"), F.col("pr").alias("score"))
