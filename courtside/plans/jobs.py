"""End-to-end batch jobs: each writes its artifacts below an output folder and returns a manifest.

A manifest has one row per artifact: its name and the number of data rows
written (headers and section titles excluded), counted by reading the
artifact back.  Every artifact replaces earlier output at its path, so a job
can be re-run after a failure.  Intermediate inputs that several artifacts
share are written once (Parquet) and read back, rather than recomputed per
artifact or cached only in executor memory.

Results whose size is bounded by construction (aggregates, top-n lists) are
written as single files; results that grow with the input (per-file stats,
cleaned feeds, distinct tournaments) keep their partitions, ordered.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.operators import careers, cleaning, countries, frequency, quality, serve, trends
from courtside.sinks.writers import (
    read_parquet_like,
    sink_csv,
    sink_csv_single,
    sink_parquet,
    sink_parquet_partitioned,
    sink_parquet_single,
    text_section,
    write_text,
)
from courtside.sources import feed
from courtside.sources.tables import MAIN, QUAL, label_draws, read_table

MANIFEST_SCHEMA = "artifact string, row_count bigint"

# Independent artifacts of one job written at the same time.  Each artifact
# is a few small Spark jobs; submitting several from a thread pool lets the
# scheduler fill the cluster's idle slots instead of running them one by one.
ARTIFACT_WRITERS = 4


def write_artifacts(tasks: Sequence[tuple[str, Callable[[], int]]], workers: int = ARTIFACT_WRITERS) -> list[tuple[str, int]]:
    """Run independent artifact writers concurrently; returns ``(artifact, rows)`` in task order."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [(name, pool.submit(task)) for name, task in tasks]
        return [(name, future.result()) for name, future in futures]


def manifest(spark: SparkSession, rows: Sequence[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame([(a, int(n)) for a, n in rows], MANIFEST_SCHEMA)


def _csv_rows(spark: SparkSession, path: str) -> int:
    return spark.read.option("header", True).csv(path).count()


def _parquet_rows(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count()


# Text formatting


def _fmt(fmt: str, *cols: Column | str) -> Column:
    """A printf-style line of ``%s`` fields; each value is printed as text and NULL prints as NA."""
    values = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("NA")) for c in cols]
    return F.format_string(fmt.replace("%d", "%s"), *values)


def _num(c: str, digits: int) -> Column:
    """A rounded number as fixed-point text (rounded first, so text and value agree); NULL stays NULL."""
    return F.when(F.col(c).isNotNull(), F.format_string(f"%.{digits}f", F.round(F.col(c), digits)))


def _feed_rows(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    rows, _ = feed.parse_feed(spark, lines, out)
    return rows


def evidence_pack(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Feed diagnostics and the country, ace-rate, height and small-sample evidence, as text files."""
    stats = quality.source_file_stats(lines)
    rows = _feed_rows(spark, lines, f"{out}/_parsed")
    data_lines = lines.where(F.col("line_no") != 1).agg(F.count(F.lit(1)).alias("n"))
    first = _first_lines(lines, 5)
    # The same order as the query; at most 20 rows pass through this window.
    best_first = Window.orderBy(F.desc("win_rate"), F.desc_nulls_last("ioc"))
    best = countries.top_countries_by_win_rate(rows)
    aces = serve.ace_rate_by_outcome(rows)
    heights = trends.height_by_decade(rows)
    trust = quality.missing_height_check(rows)
    low = countries.low_sample_countries(rows)
    low_n = countries.low_sample_country_count(rows)
    sections = {
        "file_stats": (
            [("file_name\tbytes\tline_count", text_section(stats, _fmt("%s\t%d\t%d", "file_name", "bytes", "line_count"),
                                                           text=F.col("file_name")))],
            False,
        ),
        "row_count": ([("rows", text_section(data_lines, _fmt("%d", "n")))], True),
        "first_lines": (
            [("file_name\tline_no\tline", text_section(first, _fmt("%s\t%d\t%s", "file_name", "line_no", "line"),
                                                       num=F.col("line_no"), text=F.col("file_name")))],
            False,
        ),
        "ioc_winrate_best20": (
            [("ioc\twin_rate", text_section(best, _fmt("%s\t%s", "ioc", _num("win_rate", 6)),
                                            num=F.row_number().over(best_first)))],
            True,
        ),
        "ace_rates": (
            [("role\tace_rate", text_section(aces, _fmt("%s\t%s", "role", _num("ace_rate", 7)),
                                             num=F.when(F.col("role") == "winner", 0).otherwise(1)))],
            True,
        ),
        "height_trend_by_decade": (
            [("decade\tavg_height_cm", text_section(heights, _fmt("%s\t%s", "decade", _num("avg_height_cm", 2)),
                                                    num=F.col("decade").isNull().cast("int"), text=F.col("decade")))],
            True,
        ),
        "trust_check_height": (
            [("total_matches\tmissing_height", text_section(trust, _fmt("%d\t%d", "total_matches", "missing_height")))],
            True,
        ),
        "low_sample_countries": (
            [("ioc\tappearances", text_section(low, _fmt("%s\t%d", "ioc", "appearances"), num=F.col("appearances"),
                                               text=F.col("ioc")))],
            True,
        ),
        "low_sample_country_count": ([("countries", text_section(low_n, _fmt("%d", "countries")))], True),
    }
    tasks = [
        (name, lambda name=name, body=body, single=single: write_text(spark, f"{out}/{name}", body, single_file=single))
        for name, (body, single) in sections.items()
    ]
    return manifest(spark, write_artifacts(tasks))


def _first_lines(lines: DataFrame, n: int) -> DataFrame:
    """The first ``n`` lines of each file by line number (a per-file top-n)."""
    from pyspark.sql import Window

    w = Window.partitionBy("file_name").orderBy("line_no")
    return lines.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= n).drop("_k")


def scouting_report(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Cleaned and filtered tab-separated feeds, scouting report with tier counts, monthly summary, signals."""
    feed.split_lines(lines).write.mode("overwrite").parquet(f"{out}/_split")
    split = spark.read.parquet(f"{out}/_split")
    header_row = feed.header_text(split).first()
    header = header_row["value"] if header_row else None
    cleaned = feed.cleaned_text(split)
    # Order by file, then line: the text key is the file name, the numeric key the line number.
    filtered = feed.complete_rows(cleaned)
    # Fields typed by position as in the parser; missing markers and non-numbers are NULL (summed as 0).
    typed = filtered.select(*feed.typed_columns())
    tiers = serve.tiered_efficiency(typed)
    tier_counts = serve.scouting_tier_counts(typed)
    tier_order = F.when(F.col("scout_rank") == serve.TIERS[0], 0).when(F.col("scout_rank") == serve.TIERS[1], 1).otherwise(2)
    tier_section = ("scout_rank\tplayers", text_section(tier_counts, _fmt("%s\t%d", "scout_rank", "players"), num=tier_order))
    monthly = trends.monthly_summary(typed)
    signals = frequency.top_win_signals(typed)
    raw5 = _first_rows(lines, 5)
    clean5 = _first_rows(cleaned, 5)
    filt10 = _first_rows(filtered, 10)
    sections = {
        "cleaned": ([(header, text_section(cleaned, F.col("value"), num=F.col("line_no"), text=F.col("file_name")))], False),
        "filtered": ([(header, text_section(filtered, F.col("value"), num=F.col("line_no"), text=F.col("file_name")))], False),
        # The report's appended tier counts are a section of their own; only the prospects are counted.
        "report": (
            [
                ("prospect\tmatches\tefficiency_pct\tscout_rank",
                 text_section(tiers, _fmt("%s\t%d\t%s\t%s", "prospect", "matches", _num("efficiency_pct", 2), "scout_rank"),
                              num=-F.col("efficiency"), text=F.col("prospect"))),
                tier_section,
            ],
            False,
        ),
        "tier_counts": ([tier_section], True),
        "monthly": (
            [("month\tmatch_count\tavg_mins", text_section(monthly, _fmt("%s\t%d\t%s", "month", "match_count", _num("avg_mins", 1)),
                                                           text=F.col("month")))],
            True,
        ),
        "signals": (
            [("winner_name\twins", text_section(signals, _fmt("%s\t%d", "winner_name", "wins"), num=-F.col("wins"),
                                                text=F.col("winner_name")))],
            True,
        ),
        "samples": (
            [
                ("raw", text_section(raw5, F.col("line"), num=F.col("line_no"), text=F.col("file_name"))),
                ("cleaned", text_section(clean5, F.col("value"), num=F.col("line_no"), text=F.col("file_name"))),
                ("filtered", text_section(filt10, F.col("value"), num=F.col("line_no"), text=F.col("file_name"))),
            ],
            True,
        ),
    }
    tasks = [
        (name, lambda name=name, body=body, single=single: write_text(spark, f"{out}/{name}", body, single_file=single))
        for name, (body, single) in sections.items()
    ]
    counts = dict(write_artifacts(tasks))
    counts["report"] -= 3
    return manifest(spark, list(counts.items()))


def _first_rows(df: DataFrame, n: int) -> DataFrame:
    return df.orderBy("file_name", "line_no").limit(n)


def exploration_report(spark: SparkSession, data_dir: str, out: str, seed: int = 0, n: int = 1000) -> DataFrame:
    """Seeded samples of each input, frequency tables, top 100 names and distinct tournaments, as CSV."""

    def single_csv(df: DataFrame, name: str) -> Callable[[], int]:
        def task() -> int:
            sink_csv_single(df, f"{out}/{name}")
            return _csv_rows(spark, f"{out}/{name}")

        return task

    tasks = []
    for name in ("tour_matches", "qual_matches", "players", "rankings"):
        sample = quality.sample_rows(read_table(spark, data_dir, name), n=n, seed=seed)
        tasks.append((f"sample_{name}", single_csv(sample, f"sample_{name}")))
    matches = read_table(spark, data_dir, "tour_matches")
    bounded = {
        "freq_surface": frequency.surface_frequency(matches),
        "freq_winner_ioc": frequency.winner_country_frequency(matches),
        "freq_surface_no_carpet": frequency.surface_frequency_excluding(matches),
        "winners_best100": frequency.top_winners_by_name(matches),
    }
    tasks += [(name, single_csv(df, name)) for name, df in bounded.items()]

    def tournaments() -> int:
        sink_csv(frequency.distinct_tournaments(matches), f"{out}/tournaments")
        return _csv_rows(spark, f"{out}/tournaments")

    tasks.append(("tournaments", tournaments))
    return manifest(spark, write_artifacts(tasks))


def ingest_and_profile(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Parquet copies of the inputs, imputed players and matches, upsets, profiles and checks."""
    names = ("tour_matches", "qual_matches", "players", "rankings")

    def parquet(df: DataFrame, name: str, single: bool = False) -> Callable[[], int]:
        def task() -> int:
            (sink_parquet_single if single else sink_parquet)(df, f"{out}/{name}")
            return _parquet_rows(spark, f"{out}/{name}")

        return task

    counts = write_artifacts([(name, parquet(read_table(spark, data_dir, name), name)) for name in names])
    copies = {name: spark.read.parquet(f"{out}/{name}") for name in names}
    matches, players = copies["tour_matches"], copies["players"]

    def parquet_and_csv(df: DataFrame, name: str) -> Callable[[], int]:
        def task() -> int:
            rows = parquet(df, name, single=True)()
            sink_csv_single(spark.read.parquet(f"{out}/{name}"), f"{out}/{name}_csv")
            return rows

        return task

    counts += write_artifacts([
        ("players_clean", parquet(cleaning.impute_player_height(players), "players_clean")),
        ("matches_clean", parquet(cleaning.impute_match_heights(cleaning.fill_default_entry(matches), players), "matches_clean")),
        ("upsets", parquet(careers.upset_matches(matches, players), "upsets")),
        ("surface_profile", parquet(serve.player_surface_profile(matches), "surface_profile")),
        ("surface_frequency", parquet_and_csv(frequency.surface_frequency(matches), "surface_frequency")),
        ("top_100_players", parquet_and_csv(frequency.top_winners_by_id(matches), "top_100_players")),
        ("blank_surface_check", parquet(quality.blank_surface_check(matches), "blank_surface_check", single=True)),
        ("frequency_reconciliation", parquet(quality.frequency_reconciliation(matches), "frequency_reconciliation", single=True)),
    ])

    # Read back what was written: the check is on the stored tables.
    null_check = quality.column_profile(spark.read.parquet(f"{out}/matches_clean"), ["winner_ht", "loser_ht"]).unionByName(
        quality.column_profile(spark.read.parquet(f"{out}/players_clean"), ["height"])
    )
    counts.append(("null_check", parquet(null_check, "null_check", single=True)()))
    return manifest(spark, counts)


def serve_analysis(spark: SparkSession, main: DataFrame, qual: DataFrame, players: DataFrame, out: str) -> DataFrame:
    """Break points by level, serve dominance by surface, volatility, upset gaps and wins by country.

    Every artifact scans the matches for the few columns that it needs.
    """
    draws = label_draws(main, qual)
    bps = serve.break_point_save_by_level(draws)
    dom = serve.serve_dominance_by_surface(draws)
    main_only = draws.where(F.col("draw") == MAIN)

    def partitioned(df: DataFrame, name: str, by: list[str]) -> Callable[[], int]:
        def task() -> int:
            sink_parquet_partitioned(df, f"{out}/{name}", by)
            return read_parquet_like(spark, f"{out}/{name}", df, by).count()

        return task

    def parquet(df: DataFrame, name: str, single: bool = False) -> Callable[[], int]:
        def task() -> int:
            (sink_parquet_single if single else sink_parquet)(df, f"{out}/{name}")
            return _parquet_rows(spark, f"{out}/{name}")

        return task

    tasks = [
        (name, partitioned(bps.where(F.col("draw") == label).drop("draw"), name, ["tourney_level"]))
        for label, name in ((MAIN, "main_draw_BPS"), (QUAL, "qual_BPS"))
    ]
    tasks += [
        ("main_surface_dom", partitioned(dom.where(F.col("draw") == MAIN).drop("draw"), "main_surface_dom", ["surface"])),
        ("qual_surface_dom", parquet(dom.where(F.col("draw") == QUAL).drop("draw"), "qual_surface_dom")),
        ("volatility", parquet(serve.surface_volatility(draws), "volatility", single=True)),
        ("upset_performance_gaps", parquet(serve.underdog_report(main_only), "upset_performance_gaps", single=True)),
        ("country_win_stats", parquet(countries.wins_by_country(main_only, players), "country_win_stats", single=True)),
    ]
    return manifest(spark, write_artifacts(tasks))
