"""Named queries over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet`` (players,
rankings, tour_matches, qual_matches, match_lines).  Each query opens only
the tables it reads and composes operators from ``courtside.operators``;
nothing runs until the caller acts on the result.  Queries that must write
artifacts (jobs, cleaned tables, streams) write below the session's
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import (
    countries,
    deliveries,
    form,
    gate,
    graph,
    identity,
    models,
    rankings,
    rivalries,
    scores,
    serve,
    similar,
    traits,
    trends,
)
from courtside.plans import jobs, maintenance
from courtside.session import input_version, job_folder, run_folder
from courtside.sources import feed
from courtside.streaming import wins
from courtside.sources.tables import (
    read_draws,
    read_match_lines,
    read_matches,
    read_players,
    read_rankings,
    read_table,
    TABLE_NAMES,
)


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.current_matches(read_matches(spark, data_dir))


# Serve and break points


def break_point_save_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return serve.break_point_save_by_level(read_draws(spark, data_dir))


def serve_dominance_by_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    return serve.serve_dominance_by_surface(read_draws(spark, data_dir))


def surface_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return serve.surface_volatility(read_draws(spark, data_dir))


def upset_performance_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return serve.upset_performance_gaps(read_matches(spark, data_dir))


def underdog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return serve.underdog_report(read_matches(spark, data_dir))


def match_serve_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return serve.match_serve_ratios(read_matches(spark, data_dir))


def ace_rate_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return serve.ace_rate_by_outcome(read_matches(spark, data_dir))


def first_serve_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return serve.first_serve_efficiency(read_matches(spark, data_dir))


def scouting_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return serve.scouting_tiers(read_matches(spark, data_dir))


def scouting_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return serve.scouting_tier_counts(read_matches(spark, data_dir))


def player_surface_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return serve.player_surface_profile(read_matches(spark, data_dir))


def player_career_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    return serve.player_career_serve(_current(spark, data_dir))


def serve_hold_rate_by_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    return serve.serve_hold_rate_by_surface(_current(spark, data_dir))


def tiebreak_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.tiebreak_record(_current(spark, data_dir))


# Frequencies and leaderboards


# Countries


def country_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries.country_win_rates(read_matches(spark, data_dir))


def top_countries_by_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries.top_countries_by_win_rate(read_matches(spark, data_dir))


def low_sample_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries.low_sample_countries(read_matches(spark, data_dir))


def low_sample_country_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries.low_sample_country_count(read_matches(spark, data_dir))


def wins_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries.wins_by_country(read_matches(spark, data_dir), read_players(spark, data_dir))


# Trends


def height_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.height_by_decade(read_matches(spark, data_dir))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_summary(read_matches(spark, data_dir))


def age_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.age_trend_by_year(_current(spark, data_dir))


def approx_distinct_players_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.approx_distinct_players_by_year(read_matches(spark, data_dir))


def approx_minutes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.approx_minutes_quantiles(read_matches(spark, data_dir))


# Deliveries


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.late_deliveries(read_draws(spark, data_dir))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.duplicate_delivery_report(read_draws(spark, data_dir))


def stack_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.stack_appearances(read_matches(spark, data_dir))


# Cleaning and joins


# Careers


# Rankings


def career_high_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.career_high_rank(read_rankings(spark, data_dir))


def weeks_at_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.weeks_at_top(read_rankings(spark, data_dir))


def weekly_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.weekly_rank_changes(read_rankings(spark, data_dir))


def match_rank_asof_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.match_rank_asof_check(_current(spark, data_dir), read_rankings(spark, data_dir))


def number_one_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.number_one_matches(_current(spark, data_dir), read_rankings(spark, data_dir))


# Traits and rivalries


def win_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return traits.win_rate_cube(_current(spark, data_dir))


def upset_trait_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return traits.upset_trait_patterns(_current(spark, data_dir))


def trait_effect_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return traits.trait_effect_intervals(_current(spark, data_dir))


def rivalry_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rivalries.rivalry_triangles(_current(spark, data_dir), run_folder(spark, "rivalry_triangles"))


# Quality


# Jobs that write what they return


def match_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = feed.parse_feed(spark, read_match_lines(spark, data_dir), run_folder(spark, "match_lines_parse"))
    return rows


def rankings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _ = maintenance.clean_rankings_job(spark, read_rankings(spark, data_dir), run_folder(spark, "rankings_clean"))
    return clean


def match_delivery_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    versions = [input_version(read_table(spark, data_dir, name)) for name in ("tour_matches", "qual_matches")]
    folder = job_folder(spark, "current_matches", data_dir, "-".join(versions))
    return maintenance.merge_deliveries(spark, folder, read_draws(spark, data_dir))


def match_stream_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    # A one-name glob: the file source then lists the table whether it is one file or a folder.
    source = f"{data_dir.rstrip('/')}/{{tour_matches.parquet}}"
    version = input_version(read_matches(spark, data_dir))
    return wins.run_win_counting(spark, source, job_folder(spark, "match_stream_wins", data_dir, version))


def match_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate.match_quality_gate(
        read_draws(spark, data_dir), read_players(spark, data_dir), job_folder(spark, "match_quality_gate", data_dir)
    )


def player_id_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.repair_player_ids(
        read_draws(spark, data_dir), read_players(spark, data_dir), job_folder(spark, "player_id_repair", data_dir)
    )


# Iterative and model-based analytics


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar.similar_players(serve.player_career_serve(_current(spark, data_dir)))


def competition_components(spark: SparkSession, data_dir: str) -> DataFrame:
    draws = read_draws(spark, data_dir)
    return graph.competition_components(spark, draws)


def win_graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.win_graph_pagerank(spark, _current(spark, data_dir))


def seasonal_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return form.seasonal_form(_current(spark, data_dir))


def longest_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return form.longest_win_streaks(_current(spark, data_dir))


def prematch_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return form.prematch_features(_current(spark, data_dir))


def delivery_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.delivery_change_log(read_draws(spark, data_dir))


def trait_effect_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.trait_effect_estimates(spark, _current(spark, data_dir))


def match_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.match_outcome_model(spark, _current(spark, data_dir), read_players(spark, data_dir))


# End-to-end jobs: each writes its artifacts and returns a manifest


def evidence_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.evidence_pack(spark, read_match_lines(spark, data_dir), job_folder(spark, "evidence_pack", data_dir))


def scouting_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.scouting_report(spark, read_match_lines(spark, data_dir), job_folder(spark, "scouting_report", data_dir))


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.exploration_report(spark, data_dir, job_folder(spark, "exploration_report", data_dir))


def ingest_and_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.ingest_and_profile(spark, data_dir, job_folder(spark, "ingest_and_profile", data_dir))


def serve_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.serve_analysis(
        spark,
        read_matches(spark, data_dir),
        read_table(spark, data_dir, "qual_matches"),
        read_players(spark, data_dir),
        job_folder(spark, "serve_analysis", data_dir),
    )
