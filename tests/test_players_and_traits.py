"""Similar players, repaired ids, quarantine, upset patterns and intervals, beyond what SQL states."""

import itertools
import os
import random
import shutil
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from courtside.operators import gate, identity, serve, similar, traits
from courtside.operators.deliveries import current_draws, current_matches
from courtside.plans import queries
from courtside.sources.tables import read_draws, read_matches, read_players
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("table_set", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("cell_points", [20, 1000])
def test_similar_players_equal_comparing_all_pairs(spark, data_root, monkeypatch, table_set, cell_points):
    monkeypatch.setattr(similar, "CELL_POINTS", cell_points)
    folder = os.path.join(data_root, table_set)
    assert_same_rows(queries.similar_players(spark, folder), similar.similar_players_sql(serve.PLAYER_CAREER_SERVE_SQL), folder)


def test_equal_profiles_and_few_players(spark, monkeypatch):
    monkeypatch.setattr(similar, "CELL_POINTS", 2)
    # Made-up rates: a profile that 300 players share, and twenty others.
    rows = [(i, 0.1, 0.0, 0.5, 0.6, 0.7) for i in range(300)] + [(1000 + i, i / 20, 0.0, 0.5, 0.6, 0.7) for i in range(20)]
    profiles = spark.createDataFrame(rows, ["player_id", *similar.RATES])
    found = similar.similar_players(profiles).collect()
    assert [r["similar_id"] for r in sorted(found) if r["player_id"] == 5] == [0, 1, 2, 3, 4, 6, 7, 8, 9, 10]
    assert len(found) == 3200 and all(r["distance"] == 0 for r in found if r["player_id"] < 300)
    few = similar.similar_players(profiles.where("player_id >= 1017")).collect()
    assert Counter(r["player_id"] for r in few) == {1017: 2, 1018: 2, 1019: 2}
    assert similar.similar_players(profiles.limit(0)).count() == 0


def test_repaired_matches_differ_in_resolved_ids_only(spark, data_root):
    folder = os.path.join(data_root, "odd")
    draws, out = read_draws(spark, folder), tempfile.mkdtemp(prefix="run-")
    sides = identity.repair_player_ids(draws, read_players(spark, folder), out).where("resolved_id IS NOT NULL")
    expected = {(r["draw"], r["tourney_id"], r["match_num"], r["role"]): r["resolved_id"] for r in sides.collect()}
    before, after = ({tuple(r)[:1] + (r["tourney_id"], r["match_num"]): r for r in df.collect()} for df in (current_draws(draws), spark.read.parquet(f"{out}/matches")))
    assert before.keys() == after.keys() and expected
    for key, row in before.items():
        changed = {c: v for c, v in after[key].asDict().items() if v != row[c]}
        assert changed == {f"{role}_id": expected[*key, role] for role in ("winner", "loser") if (*key, role) in expected}


def test_gate_splits_all_current_matches(spark, data_root):
    folder = os.path.join(data_root, "odd")
    draws = read_draws(spark, folder)
    accepted, quarantined = gate.split_matches(draws, read_players(spark, folder), f"{tempfile.mkdtemp(prefix='run-')}/gate")
    current = current_draws(draws)
    assert accepted.columns == draws.columns
    together = accepted.unionByName(quarantined.drop("broken"))
    assert together.exceptAll(current).count() == 0 and together.count() == current.count()
    assert quarantined.where("size(broken) = 0").count() == 0 and quarantined.where("size(broken) > 1").count() > 0


def test_upset_patterns_equal_enumeration(spark, data_root):
    current = current_matches(read_matches(spark, os.path.join(data_root, "sf0.001")))
    matches, upsets, total = Counter(), Counter(), 0
    for r in current.collect():
        if r["winner_rank"] is None or r["loser_rank"] is None or abs(r["winner_rank"] - r["loser_rank"]) <= 20:
            continue
        upset = r["winner_rank"] > r["loser_rank"]
        total += upset
        items = []
        for side in ("winner", "loser"):
            role = "underdog" if (side == "winner") == upset else "favourite"
            hand, height, age, ioc = (r[f"{side}_{c}"] for c in ("hand", "ht", "age", "ioc"))
            items += [f"{role} hand {hand}"] if hand in ("L", "R") else []
            items += [f"{role} height {'>=' if height >= 180 else '<'}180"] if height else []
            items += [f"{role} age {'<=' if age <= 26 else '>'}26"] if age is not None else []
            country = (ioc or "").strip(" ").upper()
            items += [f"{role} country {country}"] if len(country) == 3 and country.isascii() and country.isalpha() else []
        for n in range(1, len(items) + 1):
            for part in itertools.combinations(sorted(items), n):
                matches["; ".join(part)] += 1
                upsets["; ".join(part)] += upset
    expected = {p: (matches[p], n) for p, n in upsets.items() if n / total >= 0.02}
    found = {r["pattern"]: (r["matches"], r["upsets"]) for r in traits.upset_trait_patterns(current).collect()}
    assert found == expected
    assert traits.upset_trait_patterns(current.limit(0)).count() == 0


def test_intervals_repeat_and_cover_a_known_effect(spark):
    # Made-up matches: left-handers win 60% of those against right-handers.
    covered = 0
    for trial in range(20):
        rng = random.Random(trial)
        rows = []
        for _ in range(1500):
            left_won = rng.random() < 0.6
            rows.append(("L", "R") if left_won else ("R", "L"))
        matches = spark.createDataFrame([(w, x, 0, None, None, 20.0) for w, x in rows], "winner_hand string, loser_hand string, winner_ht int, loser_ht int, winner_age double, loser_age double")
        found = traits.trait_effect_intervals(matches, resamples=2000).collect()
        assert [r["trait"] for r in found] == ["hand"]
        assert found[0]["effect"] == pytest.approx(2 * sum(w == "L" for w, _ in rows) / 1500 - 1)
        covered += found[0]["low"] <= 0.2 <= found[0]["high"]
    assert covered >= 16
    assert traits.trait_effect_intervals(matches.repartition(5).orderBy(F.rand()), resamples=2000).collect() == found


def test_replaced_input_gives_the_new_result(spark, data_root):
    folder = tempfile.mkdtemp(prefix="run-")
    for name, of in (("tour_matches", "sf0.001"), ("qual_matches", "sf0.001"), ("tour_matches", "odd")):
        shutil.copyfile(os.path.join(data_root, of, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
        if name == "tour_matches":
            shutil.copyfile(os.path.join(data_root, "sf0.001", "qual_matches.parquet"), os.path.join(folder, "qual_matches.parquet"))
        spark.catalog.clearCache()
        keys = read_draws(spark, folder).select("draw", "tourney_id", "match_num").distinct().count()
        assert queries.match_delivery_upsert(spark, folder).count() == keys
        wins = current_matches(read_matches(spark, folder)).where("winner_id IS NOT NULL").count()
        assert queries.match_stream_wins(spark, folder).agg(F.sum("wins")).first()[0] == wins
