"""Table maintenance jobs: the current-match table and cleaned rankings.

``merge_deliveries`` keeps a persistent table of current matches, one row
per (draw, tourney_id, match_num) holding its latest delivery.  "Latest per
key" is associative, commutative and idempotent, so merging deliveries in
any number of batches, in any order, or merging a batch twice, leaves the
same table as one merge of everything.

The table is kept in buckets by tournament.  A merge reads and rewrites only the
buckets that its batch touches, in a new folder, and then commits by adding one
small file that lists the current folder of every bucket.  That file appears
whole or not at all, so a run that stops at any point leaves the last committed
table as it was, and the next merge goes on from there.  Replaced folders stay
until the owner of the table removes them.  Merges into one table run one at a
time.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from courtside.operators.deliveries import current_draws
from courtside.operators.rankings import ranking_versions
from courtside.sources.tables import MATCH_COLUMNS, MATCH_SCHEMA
from courtside.functions import sql as Q

CURRENT_COLUMNS = ["draw", *MATCH_COLUMNS, "loaded_at"]
CURRENT_SCHEMA = StructType([StructField("draw", StringType()), *(MATCH_SCHEMA[c] for c in CURRENT_COLUMNS[1:])])


# Number of buckets of a new table; a table keeps the number it was made with.
BUCKETS = 16
COMMIT_SCHEMA = "version long, buckets int, folders map<int, string>"


def _latest_commit(spark: SparkSession, root: str) -> tuple[int, int, dict[int, str]]:
    """Version, number of buckets and folder of each bucket as last committed."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/commits/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, BUCKETS, {}
    newest = commits.orderBy(F.desc("version")).first()
    return (0, BUCKETS, {}) if newest is None else (newest["version"], newest["buckets"], newest["folders"])


def _read_buckets(spark: SparkSession, schema: StructType, folders: Collection[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_current_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The current-match table as last committed, or None if there is none."""
    version, _, folders = _latest_commit(spark, root)
    return _read_buckets(spark, CURRENT_SCHEMA, folders.values()) if version else None


def merge_deliveries(spark: SparkSession, root: str, deliveries: DataFrame) -> DataFrame:
    """Merge labelled deliveries (a ``draw`` column plus the match columns) into the table at ``root``.

    Returns the committed table.  A delivery older than the stored row of its key
    never replaces it; ties on ``loaded_at`` are copies.
    """
    version, buckets, folders = _latest_commit(spark, root)
    bucket = F.pmod(F.xxhash64("tourney_id"), F.lit(buckets)).cast("int")
    batch = deliveries.select(*CURRENT_COLUMNS)
    touched = [r["bucket"] for r in batch.select(bucket.alias("bucket")).distinct().collect()]
    stored = _read_buckets(spark, CURRENT_SCHEMA, [folders[b] for b in touched if b in folders])
    merged = current_draws(stored.unionByName(batch)).withColumn("bucket", bucket)
    # A folder of its own for each attempt: what a stopped run left is never read.
    name = f"{version + 1:012d}-{uuid.uuid4().hex[:12]}"
    attempt = f"{root}/data/{name}"
    merged.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(attempt)
    folders = folders | {b: f"{attempt}/bucket={b}" for b in touched}
    commit = spark.createDataFrame([(version + 1, buckets, folders)], COMMIT_SCHEMA)
    commit.coalesce(1).write.parquet(f"{root}/commits/{name}")
    return _read_buckets(spark, CURRENT_SCHEMA, folders.values())


MATCH_DELIVERY_UPSERT_SQL = f"""
SELECT * FROM {Q.DRAWS}
QUALIFY row_number() OVER (PARTITION BY draw, tourney_id, match_num ORDER BY loaded_at DESC) = 1
"""


def clean_rankings_job(spark: SparkSession, rankings: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write clean rankings and the quarantine of conflicting restatements in one pass.

    Both go to one Parquet dataset partitioned by ``outcome``; returns the
    clean rows and the quarantine, read back.
    """
    versions = ranking_versions(rankings)
    tagged = versions.select(
        F.when(F.col("versions") == 1, F.lit("clean")).otherwise(F.lit("quarantined")).alias("outcome"),
        "ranking_date", "rank", "player", "points",
    )
    tagged.write.mode("overwrite").partitionBy("outcome").parquet(out)
    stored = spark.read.schema(tagged.schema).parquet(out)
    clean = stored.where(F.col("outcome") == "clean").select("ranking_date", "rank", "player", "points")
    quarantine = stored.where(F.col("outcome") == "quarantined").select(
        "ranking_date", "rank", "player", "points", F.lit("conflicting restatement").alias("reason")
    )
    return clean, quarantine
