"""Near-duplicate vectors against all pairs compared in numpy."""

import math

import numpy as np

from profitlake.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, usable string, class int"


def made_vectors(seed=1, n=1500, dims=16):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(n, dims))
    close = base[rng.integers(0, 40, 500)] + rng.normal(size=(500, dims)) * 0.12
    dense = base[50] + rng.normal(size=(300, dims)) * 0.02
    return np.concatenate([base, close, dense, dense[:20], base[:5] * 3]).astype(np.float32)


def plain(rows, least=0.9):
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= least
    np.fill_diagonal(near, True)
    component = np.arange(len(rows))
    while True:
        lower = np.array([component[n].min() for n in near])
        if (lower == component).all():
            return near.sum(axis=1) - 1, component
        component = lower


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD_ROWS", 900)
    rows = made_vectors()
    links, component = plain(rows)
    got = vectors.near_vectors(spark.createDataFrame(
        [(i, v.tolist(), "x", 0) for i, v in enumerate(rows)], SCHEMA)).toPandas().sort_values("vec_id")
    assert got.n_links.sum() >= 0.98 * links.sum()
    assert (got.n_links.to_numpy() <= links).all()
    assert (got.component_id.to_numpy() == component).mean() > 0.98
    assert (got.kept == (got.vec_id == got.component_id)).all()


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.0]), (3, [1.0, 0.0]), (4, None),
            (5, [0.0, 0.0]), (6, [math.nan, 1.0]), (7, [math.inf, 0.0]), (8, [None, 1.0]), (9, []),
            (10, [1.0, 0.0, 0.0]), (None, [5.0, 0.1]), (11, [0.0, -1e-30]), (12, [0.0, -1e30])]
    got = sorted((r.vec_id or 0, r.n_links, r.component_id) for r in vectors.near_vectors(
        spark.createDataFrame([(i, v, "x", 0) for i, v in rows], SCHEMA)).collect())
    assert got == [(0, 4, 1), (1, 4, 1), (2, 4, 1), (3, 4, 1), (3, 4, 1), (4, 0, 4), (5, 0, 5),
                   (6, 0, 6), (7, 0, 7), (8, 0, 8), (9, 0, 9), (10, 0, 10), (11, 1, 11), (12, 1, 11)]


def test_no_vectors(spark):
    assert vectors.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_vectors_link_even_if_a_search_finds_nothing(spark, monkeypatch):
    monkeypatch.setattr(vectors, "_links", lambda element, least: lambda batches: iter(()))
    rows = [(n, [float(n // 3), 1.0], "x", 0) for n in range(9)]
    got = vectors.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in got} == {(n, 2, n // 3 * 3) for n in range(9)}


def test_audit_widens_beams_that_miss_other_vectors(monkeypatch):
    rng = np.random.default_rng(3)
    rows = vectors.unit_vectors(np.repeat(rng.normal(size=(400, 24)), 3, axis=0) + rng.normal(size=(1200, 24)) * 0.05)
    graph, own, widths = vectors.Graph(rows), np.arange(1200), []
    search = graph._within
    monkeypatch.setattr(vectors, "FIRST_BEAM", 2)
    monkeypatch.setattr(graph, "_within", lambda q, least, width: widths.append(width) or search(q, least, width))
    found = {q: set(ids.tolist()) - {q} for q, ids in graph.within(rows.astype(np.float32), own, 0.9)}
    wanted = {q: set(np.flatnonzero(near).tolist()) - {q} for q, near in enumerate(rows @ rows.T >= 0.9)}
    hits = sum(len(found.get(q, set()) & near) for q, near in wanted.items())
    assert hits >= 0.97 * sum(map(len, wanted.values())) and widths[-1] >= 2
