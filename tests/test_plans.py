"""Physical plans: pushdown, pruning, map-side aggregation, top-n, single scans and guarded broadcasts."""

import os
import re

import pytest
from courtside.plans import queries as Qy

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "FlatMapCoGroupsInPandas")


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def plan(df) -> str:
    session = df.sparkSession
    previous = session.conf.get("spark.sql.maxMetadataStringLength")
    session.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        session.conf.set("spark.sql.maxMetadataStringLength", previous)


def scans(text: str) -> list[str]:
    return [line for line in text.splitlines() if "FileScan parquet" in line]


def test_serve_filters_reach_the_scan_and_only_read_columns_are_read(spark, data_dir):
    text = plan(Qy.break_point_save_by_level(spark, data_dir))
    for scan in scans(text):
        assert "GreaterThan(w_svpt,0)" in scan and "GreaterThan(l_svpt,0)" in scan, scan
        schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
        read = {field.split(":")[0] for field in schema.split(",")}
        assert "score" not in read and "winner_name" not in read and len(read) <= 12, read


def test_winner_and_loser_sides_come_from_one_scan(spark, data_dir):
    text = plan(Qy.country_win_rates(spark, data_dir))
    assert len(scans(text)) == 1
    assert "Generate inline" in text


def test_a_task_gets_a_bounded_number_of_ranking_weeks(spark, monkeypatch):
    from courtside.operators import rankings

    monkeypatch.setattr(rankings, "ROWS_PER_PARTITION", 10)
    weeks = spark.range(95).selectExpr("cast(20200101 + id AS int) AS ranking_date", "1 AS rank", "id % 7 AS player", "5 AS points")
    assert rankings.weekly_rank_changes(weeks).rdd.getNumPartitions() == 10
    assert rankings.ranking_versions(weeks).rdd.getNumPartitions() == 10


def test_a_task_gets_a_bounded_number_of_matches_to_repair(spark, tmp_path, monkeypatch):
    from courtside.operators import identity

    monkeypatch.setattr(identity, "MATCHES_PER_PARTITION", 10)
    # Made-up matches, each with an unknown loser.
    draws = spark.range(95).selectExpr(
        "if(id % 2 = 0, 'main', 'qual') AS draw", "concat('t', id) AS tourney_id", "cast(id AS int) AS match_num", "current_timestamp() AS loaded_at",
        "1L AS winner_id", "'A B' AS winner_name", "'X' AS winner_ioc", "cast(NULL AS bigint) AS loser_id", "'C D' AS loser_name", "'X' AS loser_ioc",
    )
    players = spark.createDataFrame([(1, "A", "B", "X"), (2, "C", "D", "X")], "player_id long, name_first string, name_last string, ioc string")
    assert {r["resolved_id"] for r in identity.repair_player_ids(draws, players, str(tmp_path)).collect()} == {2}
    files = spark.read.parquet(f"{tmp_path}/matches").groupBy("_metadata.file_name").count().collect()
    assert len(files) > 5 and sum(r["count"] for r in files) == 95
