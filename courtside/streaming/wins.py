"""Streaming win counts per player over match deliveries, each match counted once.

Deliveries arrive as a stream.  A match can be delivered again later, with a
correction, arbitrarily long after it was played, so no watermark may drop
anything: the per-match state (the latest ``loaded_at`` and its winner) is
kept for every match ever seen, in the state store, partitioned by match key.

The stateful step is a built-in streaming aggregation, ``max`` of the struct
``(loaded_us, winner_id)`` per ``(tourney_id, match_num)``, run in update
mode.  It stays in generated JVM code, combines the rows of one match
map-side before the shuffle (so a match delivered many times moves one
partial row per task), and needs no Python.  Each micro-batch emits the new
latest delivery of every match it touched; an older delivery arriving late
leaves the stored maximum, and so the emitted row, unchanged.

Each micro-batch's rows are written to a folder named after the batch id,
so a batch that is replayed after a failure overwrites its own output
instead of adding to it.  Wins per player are then one aggregation over the
written rows: the latest row per match, counted by winner.  Restarting from
the same checkpoint folder resumes where the last committed batch ended,
with state restored, so no match is counted twice.

The number of state partitions is fixed by ``spark.sql.shuffle.partitions``
when a checkpoint is first created; on a cluster, start the query with a
value sized for the number of matches, and prefer the RocksDB state store
provider so that state lives off the JVM heap.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.sources.tables import MATCH_SCHEMA

# Input of one micro-batch where the caller sets no number of files.
BATCH_BYTES = 64 << 30

MATCH_KEY = ["tourney_id", "match_num"]
UPDATE_SCHEMA = "tourney_id string, match_num int, loaded_us long, winner_id long"


def _latest(rows: DataFrame) -> DataFrame:
    """Per match key, the (loaded_us, winner_id) of its greatest loaded_us; ties go to the larger id."""
    return (
        rows.groupBy(*MATCH_KEY)
        .agg(F.max(F.struct("loaded_us", "winner_id")).alias("latest"))
        .select(*MATCH_KEY, "latest.loaded_us", "latest.winner_id")
    )


def latest_per_match(deliveries: DataFrame) -> DataFrame:
    """Streaming rows (tourney_id, match_num, loaded_us, winner_id): each match's latest delivery so far."""
    slim = deliveries.select(*MATCH_KEY, F.unix_micros("loaded_at").alias("loaded_us"), "winner_id")
    return _latest(slim)


def start_win_counting(
    deliveries: DataFrame, out: str, checkpoint: str, available_now: bool = True
):
    """Start the streaming query; per-batch match updates land in ``out/batch=<id>``. Returns the StreamingQuery."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = (
        latest_per_match(deliveries)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def wins_from_updates(spark: SparkSession, out: str) -> DataFrame:
    """Current wins per player from the written match updates (players with no current win are omitted)."""
    try:
        updates = spark.read.schema(UPDATE_SCHEMA + ", batch long").parquet(out)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "winner_id long, wins long")
    return (
        _latest(updates)
        .where(F.col("winner_id").isNotNull())
        .groupBy("winner_id")
        .agg(F.count("*").alias("wins"))
    )


def read_delivery_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None, base_path: str | None = None
) -> DataFrame:
    """Deliveries as a stream of Parquet files at ``path`` (a folder, or a file or glob under ``base_path``)."""
    reader = spark.readStream.schema(MATCH_SCHEMA)
    if base_path:
        reader = reader.option("basePath", base_path)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(path)


def run_win_counting(
    spark: SparkSession, source: str, work: str, files_per_batch: int | None = None, base_path: str | None = None
) -> DataFrame:
    """Process every delivery available at ``source`` and return wins per player.

    ``work`` holds the checkpoint and the match updates; running again with
    the same ``work`` folder continues from the last committed batch.
    """
    query = start_win_counting(
        read_delivery_stream(spark, source, files_per_batch, base_path), f"{work}/updates", f"{work}/checkpoint"
    )
    query.awaitTermination()
    return wins_from_updates(spark, f"{work}/updates")


MATCH_STREAM_WINS_SQL = """
SELECT winner_id, count(*)::BIGINT AS wins
FROM (SELECT * FROM tour_matches
      QUALIFY row_number() OVER (PARTITION BY tourney_id, match_num ORDER BY loaded_at DESC) = 1)
WHERE winner_id IS NOT NULL
GROUP BY winner_id
"""
