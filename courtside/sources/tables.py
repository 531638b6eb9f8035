"""The five input tables: their schemas and how to open them.

Match tables are wide by outcome: ``winner_*`` / ``w_*`` columns mirror the
``loser_*`` / ``l_*`` ones.  ``tour_matches`` holds the main draw and
``qual_matches`` the qualifying and challenger draws; both are delivery logs,
so a match can appear more than once (exact repeats and later corrections,
told apart by ``loaded_at``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {"string": StringType(), "int": IntegerType(), "bigint": LongType(), "double": DoubleType()}

# The 49 match columns in feed order, with their types.
MATCH_FIELDS: list[tuple[str, str]] = [
    ("tourney_id", "string"), ("tourney_name", "string"), ("surface", "string"),
    ("draw_size", "int"), ("tourney_level", "string"), ("tourney_date", "int"),
    ("match_num", "int"), ("winner_id", "bigint"), ("winner_seed", "int"),
    ("winner_entry", "string"), ("winner_name", "string"), ("winner_hand", "string"),
    ("winner_ht", "int"), ("winner_ioc", "string"), ("winner_age", "double"),
    ("loser_id", "bigint"), ("loser_seed", "int"), ("loser_entry", "string"),
    ("loser_name", "string"), ("loser_hand", "string"), ("loser_ht", "int"),
    ("loser_ioc", "string"), ("loser_age", "double"), ("score", "string"),
    ("best_of", "int"), ("round", "string"), ("minutes", "int"),
    ("w_ace", "int"), ("w_df", "int"), ("w_svpt", "int"), ("w_1stIn", "int"),
    ("w_1stWon", "int"), ("w_2ndWon", "int"), ("w_SvGms", "int"), ("w_bpSaved", "int"),
    ("w_bpFaced", "int"),
    ("l_ace", "int"), ("l_df", "int"), ("l_svpt", "int"), ("l_1stIn", "int"),
    ("l_1stWon", "int"), ("l_2ndWon", "int"), ("l_SvGms", "int"), ("l_bpSaved", "int"),
    ("l_bpFaced", "int"),
    ("winner_rank", "int"), ("winner_rank_points", "int"), ("loser_rank", "int"),
    ("loser_rank_points", "int"),
]
MATCH_COLUMNS = [name for name, _ in MATCH_FIELDS]

FEED_SCHEMA = StructType([StructField(n, _TYPES[t]) for n, t in MATCH_FIELDS])
MATCH_SCHEMA = StructType(FEED_SCHEMA.fields + [StructField("loaded_at", TimestampType())])

PLAYER_SCHEMA = StructType([
    StructField("player_id", LongType()),
    StructField("name_first", StringType()),
    StructField("name_last", StringType()),
    StructField("hand", StringType()),
    StructField("dob", IntegerType()),
    StructField("ioc", StringType()),
    StructField("height", IntegerType()),
    StructField("wikidata_id", StringType()),
])

RANKING_SCHEMA = StructType([
    StructField("ranking_date", IntegerType()),
    StructField("rank", IntegerType()),
    StructField("player", LongType()),
    StructField("points", IntegerType()),
])

MATCH_LINE_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

SCHEMAS = {
    "players": PLAYER_SCHEMA,
    "rankings": RANKING_SCHEMA,
    "tour_matches": MATCH_SCHEMA,
    "qual_matches": MATCH_SCHEMA,
    "match_lines": MATCH_LINE_SCHEMA,
}
TABLE_NAMES = list(SCHEMAS)

# Draw labels: which delivery log a match came from.
MAIN = "main"
QUAL = "qual"


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Open one of the input tables as a batch DataFrame (Parquet, lazy)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-draw delivery log."""
    return read_table(spark, data_dir, "tour_matches")


def read_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "players")


def read_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rankings")


def read_match_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_lines")


def label_draws(main: DataFrame, qual: DataFrame) -> DataFrame:
    """Stack the two delivery logs with a leading ``draw`` column.

    A plain UNION ALL of two scans: each side keeps its own pushed-down
    filters and pruned columns.
    """
    return main.select(F.lit(MAIN).alias("draw"), *main.columns).unionByName(
        qual.select(F.lit(QUAL).alias("draw"), *qual.columns)
    )


def read_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both delivery logs, labelled ``main`` and ``qual``."""
    return label_draws(
        read_table(spark, data_dir, "tour_matches"), read_table(spark, data_dir, "qual_matches")
    )
