"""Iterative and fitted queries against brute-force computations on the driver."""

import math
import os
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from courtside.plans import queries as Qy

CURRENT = """
SELECT * FROM read_parquet('{path}')
QUALIFY row_number() OVER (PARTITION BY tourney_id, match_num ORDER BY loaded_at DESC) = 1
"""


def _rows(sql):
    return duckdb.sql(sql).fetchall()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


def test_components_match_union_find(spark, small):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for t in ("tour_matches", "qual_matches"):
        for w, lo in _rows(f"SELECT winner_id, loser_id FROM read_parquet('{small}/{t}.parquet') "
                           "WHERE winner_id IS NOT NULL AND loser_id IS NOT NULL AND winner_id <> loser_id"):
            for p in (w, lo):
                parent.setdefault(p, p)
            a, b = find(w), find(lo)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for p in parent:
        groups[find(p)].append(p)
    want = {p: (min(g), len(g)) for g in groups.values() for p in g}
    got = {r.player_id: (r.component, r.size) for r in Qy.competition_components(spark, small).collect()}
    assert got == want


def test_pagerank_matches_dense_power_iteration(spark, small):
    edges = _rows(f"SELECT loser_id, winner_id, count(*) FROM ({CURRENT.format(path=small + '/tour_matches.parquet')}) "
                  "WHERE winner_id IS NOT NULL AND loser_id IS NOT NULL AND winner_id <> loser_id GROUP BY ALL")
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
        out[idx[s]] += w
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    pr = np.full(n, 1.0 / n)
    for _ in range(1000):
        pr = 0.15 / n + 0.85 * (m @ pr + pr[dangling].sum() / n)
    got = {r.player_id: r.score for r in Qy.win_graph_pagerank(spark, small).collect()}
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-6)
    for p, i in idx.items():
        assert math.isclose(got[p], pr[i], rel_tol=1e-4), p


def test_pagerank_takes_no_more_steps_for_more_nodes(spark, monkeypatch):
    from courtside.operators import graph

    links = [(1, 2), (2, 3), (3, 1), (1, 3), (4, 1)]
    written = []
    kind = type(spark.range(1))
    checkpoint = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda df, *args: written.append(1) or checkpoint(df, *args))
    scores, counts = [], []
    for copies in (1, 1000):
        edges = [(10 * k + a, 10 * k + b, 1.0) for k in range(copies) for a, b in links]
        written.clear()
        found = graph.pagerank(spark, spark.createDataFrame(edges, "src long, dst long, weight double"))
        scores.append({r["node"]: r["pr"] for r in found.collect()})
        counts.append(len(written))
    assert counts[0] == counts[1]
    assert len(scores[1]) == 4000
    assert all(abs(pr * 1000 / scores[0][node % 10] - 1) < 1e-9 for node, pr in scores[1].items())


def test_trait_effects_match_newton_fit(spark, small):
    rows = _rows(
        f"SELECT winner_ht - loser_ht, winner_age - loser_age, ln(winner_rank) - ln(loser_rank) "
        f"FROM ({CURRENT.format(path=small + '/tour_matches.parquet')}) "
        "WHERE winner_rank > 0 AND loser_rank > 0 AND winner_ht > 0 AND loser_ht > 0 "
        "AND winner_age IS NOT NULL AND loser_age IS NOT NULL"
    )
    x = np.array(rows, dtype=float)
    x = np.vstack([x, -x])
    y = np.concatenate([np.ones(len(rows)), np.zeros(len(rows))])
    a = np.hstack([x, np.ones((len(x), 1))])
    beta = np.zeros(a.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ beta))
        grad = a.T @ (y - p)
        hess = (a * (p * (1 - p))[:, None]).T @ a
        beta += np.linalg.solve(hess, grad)
    got = {r.feature: r.coefficient for r in Qy.trait_effect_estimates(spark, small).collect()}
    want = dict(zip(["height_diff", "age_diff", "log_rank_ratio", "intercept"], beta))
    assert set(got) == set(want)
    for k in ("height_diff", "age_diff", "log_rank_ratio"):
        assert math.isclose(got[k], want[k], rel_tol=1e-4, abs_tol=1e-7), k
    assert abs(got["intercept"]) < 1e-6


def test_outcome_model_beats_chance_on_held_out_matches(spark, small):
    scored = Qy.match_outcome_model(spark, small).toPandas()
    assert len(scored) > 100
    assert scored["win_probability"].between(0, 1).all()
    assert (scored["player_id"] < scored["opponent_id"]).all()
    accuracy = ((scored["win_probability"] > 0.5).astype(int) == scored["won"]).mean()
    assert accuracy > 0.55
    majority = max(scored["won"].mean(), 1 - scored["won"].mean())
    assert accuracy >= majority - 0.02
