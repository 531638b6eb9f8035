"""Jobs, maintenance and streaming: artifacts read back, restart and batch-order behaviour."""

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from courtside.operators import countries, serve
from courtside.plans import jobs, maintenance
from courtside.plans import queries as Qy
from courtside.sources import feed
from courtside.sources.tables import read_draws, read_matches, read_players, read_table
from courtside.streaming import wins


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


def _same(a, b):
    def key(r):
        return tuple((v is None, str(v)) for v in r)

    return sorted(map(tuple, a.collect()), key=key) == sorted(map(tuple, b.collect()), key=key)


def test_serve_analysis_round_trips_partitioned_artifacts(spark, small):
    out = tempfile.mkdtemp(prefix="run-")
    man = {r.artifact: r.row_count for r in jobs.serve_analysis(
        spark, read_matches(spark, small), read_table(spark, small, "qual_matches"), read_players(spark, small), out
    ).collect()}
    draws = read_draws(spark, small)
    dom = serve.serve_dominance_by_surface(draws).where("draw = 'main'").drop("draw")
    back = spark.read.schema(dom.schema).parquet(f"{out}/main_surface_dom").select(*dom.columns)
    assert _same(back, dom)
    bps = serve.break_point_save_by_level(draws).where("draw = 'qual'").drop("draw")
    back = spark.read.schema(bps.schema).parquet(f"{out}/qual_BPS").select(*bps.columns)
    assert _same(back, bps)
    wins_c = countries.wins_by_country(read_matches(spark, small), read_players(spark, small))
    assert _same(spark.read.parquet(f"{out}/country_win_stats"), wins_c)
    assert len([f for f in os.listdir(f"{out}/country_win_stats") if f.endswith(".parquet")]) == 1
    assert man["volatility"] == 2 and man["upset_performance_gaps"] == 1
    assert man["main_surface_dom"] == dom.count()


def test_ingest_and_profile_copies_equal_inputs_and_checks_pass(spark, small):
    out = tempfile.mkdtemp(prefix="run-")
    man = {r.artifact: r.row_count for r in jobs.ingest_and_profile(spark, small, out).collect()}
    for name in ("tour_matches", "qual_matches", "players", "rankings"):
        original = read_table(spark, small, name)
        copy = spark.read.parquet(f"{out}/{name}")
        assert copy.exceptAll(original).count() == 0 and original.exceptAll(copy).count() == 0
        assert man[name] == original.count()
    assert all(r.null_count == 0 for r in spark.read.parquet(f"{out}/null_check").collect())
    assert spark.read.parquet(f"{out}/frequency_reconciliation").first().is_equal
    csv_files = [f for f in os.listdir(f"{out}/surface_frequency_csv") if f.endswith(".csv")]
    assert len(csv_files) == 1
    assert man["top_100_players"] == 100 and "top_100_players_csv" not in man
    assert spark.read.option("header", True).csv(f"{out}/top_100_players_csv").count() == 100


def test_number_fields_reject_text_that_a_cast_would_accept(spark):
    fields = spark.createDataFrame([(["12d", "NaN", "12.5", "7"],)], "f array<string>")
    row = fields.select(*(feed.typed_field(fields["f"], i, f"c{i}", "double") for i in range(4))).first()
    assert tuple(row) == (None, None, 12.5, 7.0)


def test_evidence_pack_counts_match_queries(spark, small):
    out = tempfile.mkdtemp(prefix="run-")
    lines = read_table(spark, small, "match_lines")
    man = {r.artifact: r.row_count for r in jobs.evidence_pack(spark, lines, out).collect()}
    assert man["file_stats"] == lines.select("file_name").distinct().count()
    assert man["row_count"] == 1
    assert man["ace_rates"] == 2
    assert man["trust_check_height"] == 1
    assert man["low_sample_country_count"] == 1
    first = spark.read.text(f"{out}/first_lines").collect()
    assert first[0].value == "file_name\tline_no\tline"
    assert man["first_lines"] == len(first) - 1


def test_scouting_report_writes_na_markers_and_keeps_field_counts(spark, small):
    out = tempfile.mkdtemp(prefix="run-")
    lines = read_table(spark, small, "match_lines")
    man = {r.artifact: r.row_count for r in jobs.scouting_report(spark, lines, out).collect()}
    cleaned = [r.value for r in spark.read.text(f"{out}/cleaned").collect()]
    assert cleaned[0].startswith("tourney_id\ttourney_name")
    assert all("\t\t" not in v and not v.endswith("\t") for v in cleaned[1:])
    assert man["cleaned"] == len(cleaned) - 1
    assert man["tier_counts"] == 3
    report = [r.value for r in spark.read.text(f"{out}/report").collect()]
    assert report[0] == "prospect\tmatches\tefficiency_pct\tscout_rank"
    assert report[-4] == "scout_rank\tplayers"


def test_upsert_is_order_free_idempotent_and_restart_safe(spark, small):
    draws = read_draws(spark, small)
    whole = maintenance.merge_deliveries(spark, tempfile.mkdtemp(prefix="run-"), draws)
    root = tempfile.mkdtemp(prefix="run-")
    bucket = F.pmod(F.xxhash64("loaded_at", "tourney_id"), F.lit(3))
    # Later batches first, and one batch merged twice.
    for b in (2, 0, 1, 1):
        maintenance.merge_deliveries(spark, root, draws.where(bucket == b))
    # Made-up traces of stopped runs: data never committed, and a commit stopped while it was written.
    draws.limit(5).write.parquet(f"{root}/data/999999999999-stopped/bucket=0")
    os.makedirs(f"{root}/commits/999999999999-stopped/_temporary/0")
    with open(f"{root}/commits/999999999999-stopped/_temporary/0/part-0.parquet", "wb") as half:
        half.write(b"PAR1")
    # A small batch leaves the files of other buckets as they are.
    before = set(maintenance.read_current_table(spark, root).inputFiles())
    one = draws.where(F.col("tourney_id") == draws.first()["tourney_id"])
    final = maintenance.merge_deliveries(spark, root, one)
    kept = before & set(final.inputFiles())
    assert len(before) > len(kept) > len(before) // 2
    assert _same(final.select(*whole.columns), whole)
    assert final.count() == draws.select("draw", "tourney_id", "match_num").distinct().count()


def test_stream_restart_counts_each_match_once(spark, small):
    matches = read_matches(spark, small)
    src = tempfile.mkdtemp(prefix="run-")
    work = tempfile.mkdtemp(prefix="run-")
    year = F.year("loaded_at")
    years = sorted(r[0] for r in matches.select(year).distinct().collect())
    half = years[len(years) // 2]
    matches.where(year <= half).coalesce(2).write.parquet(f"{src}/part1")
    first = wins.run_win_counting(spark, f"{src}/*", work, files_per_batch=1)
    assert first.count() > 0
    # More deliveries arrive (corrections included); the query restarts from its checkpoint.
    matches.where(year > half).coalesce(2).write.parquet(f"{src}/part2")
    final = wins.run_win_counting(spark, f"{src}/*", work, files_per_batch=1)
    # Running again with nothing new changes nothing.
    again = wins.run_win_counting(spark, f"{src}/*", work, files_per_batch=1)
    want = duckdb.sql(wins.MATCH_STREAM_WINS_SQL.replace("tour_matches", f"read_parquet('{small}/tour_matches.parquet')")).fetchall()
    got = sorted((r.winner_id, r.wins) for r in final.collect())
    assert got == sorted(want)
    assert sorted((r.winner_id, r.wins) for r in again.collect()) == got


def test_approximate_counts_and_quantiles_are_within_bounds(spark, small):
    path = f"{small}/tour_matches.parquet"
    exact = dict(duckdb.sql(
        f"SELECT (tourney_date // 10000)::INT, count(DISTINCT id) FROM (SELECT tourney_date, winner_id AS id FROM "
        f"read_parquet('{path}') UNION ALL SELECT tourney_date, loser_id FROM read_parquet('{path}')) "
        "WHERE tourney_date IS NOT NULL GROUP BY 1").fetchall())
    got = {r.year: r.players for r in Qy.approx_distinct_players_by_year(spark, small).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[y] - exact[y]) <= 0.05 * exact[y] for y in exact)
    minutes = duckdb.sql(
        f"SELECT upper(substr(lower(trim(surface)),1,1)) || substr(lower(trim(surface)),2) AS s, list_sort(list(minutes)) "
        f"FROM read_parquet('{path}') WHERE minutes IS NOT NULL AND trim(surface) <> '' GROUP BY 1").fetchall()
    got = {r.surface: r for r in Qy.approx_minutes_quantiles(spark, small).collect()}
    import math

    for surface, values in minutes:
        r = got[surface]
        assert r.rows == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(values))
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * len(values)
