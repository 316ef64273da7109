"""Vector operators against all pairs, on vectors made up for the tests."""

import numpy as np

from parkwing.llm import hamming_index, vector_join
from parkwing.llm.components import connected_components

SCHEMA = "vec_id long, embedding array<float>, label int"


def rows(seed=1, n=400, width=8):
    rng = np.random.default_rng(seed)
    x = rng.standard_normal((n, width))
    x[n // 2:] = x[rng.integers(0, 20, n - n // 2)] + 0.12 * rng.standard_normal((n - n // 2, width))
    x[-30:] = x[0]
    good = [(int(i), [float(v) for v in np.float32(r)], 0) for i, r in zip(rng.permutation(n) * 3, x)]
    bad = [None, [0.0] * width, [float("nan")] + [1.0] * (width - 1), [None] + [1.0] * (width - 1), [float("inf")] * width]
    return good, [(10_000 + i, v, 1) for i, v in enumerate(bad)]


def unit(good):
    x = np.array([r[1] for r in good], float)
    return np.array([r[0] for r in good]), x / np.linalg.norm(x, axis=1, keepdims=True)


def test_near_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "BLOCK", 37)
    good, bad = rows()
    ids, x = unit(good)
    near = x @ x.T >= 0.95
    np.fill_diagonal(near, False)
    low = ids.copy()
    while (new := np.minimum(low, np.where(near, low, 10**9).min(axis=1))).tolist() != low.tolist():
        low = new
    want = {(int(i), int(n), int(c), bool(i == c)) for i, n, c in zip(ids, near.sum(axis=1), low)}
    got = vector_join.near_vectors(spark.createDataFrame(good + bad, SCHEMA)).collect()
    assert {tuple(r) for r in got} == want | {(r[0], 0, r[0], True) for r in bad}
    assert vector_join.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def placed_cells(spark, monkeypatch):
    """Where ``near_vectors`` puts vectors in many cells, and how many different ones there are."""
    kept, write = {}, vector_join.materialize
    monkeypatch.setattr(vector_join, "BLOCK", 37)
    monkeypatch.setattr(vector_join, "materialize", lambda df, name: kept.setdefault(name, write(df, name)))
    good, _ = rows()
    vector_join.near_vectors(spark.createDataFrame(good, SCHEMA), 0.5)
    return kept["vector-cells"].collect(), len({tuple(r[1]) for r in good})


def test_vectors_are_stored_once(spark, monkeypatch):
    placed, different = placed_cells(spark, monkeypatch)
    assert len(placed) == different and sum(len(r.visits) for r in placed) > different


def test_each_pair_of_cells_meets_once(spark, monkeypatch):
    trips = {(r.home, cell) for r in placed_cells(spark, monkeypatch)[0] for cell in r.visits if cell != r.home}
    assert trips and not trips & {(cell, home) for home, cell in trips}


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(hamming_index, "BLOCK", 150)
    good, bad = rows(2, 600, 16)
    df = spark.createDataFrame(good + bad, SCHEMA)
    got = hamming_index.nearest_vectors(df, df.where("vec_id % 50 = 0"), 5).collect()
    ids, x = unit(good)
    hits = total = 0
    for i in np.flatnonzero(ids % 50 == 0):
        score = (x * x[i]).sum(axis=1)
        score[i] = -9
        best = set(ids[np.lexsort((ids, -score))[:5]].tolist())
        mine = sorted((r for r in got if r.query_id == ids[i]), key=lambda r: r.rank)
        assert [r.rank for r in mine] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - score[ids.tolist().index(r.vec_id)]) < 1e-12 for r in mine)
        hits, total = hits + len(best & {r.vec_id for r in mine}), total + 5
    assert hits / total >= 0.9
    few = spark.createDataFrame(good[:3], SCHEMA)
    assert hamming_index.nearest_vectors(few, few, 5).count() == 6
    assert hamming_index.nearest_vectors(few.limit(0), few, 5).count() == 0


def test_components(spark):
    chain = [(i + 1, i) for i in range(40)] + [(100, 90), (90, 100), (7, 7), (50, 50), (None, 1)]
    got = {r.id: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 90, 90: 90, 50: 50}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_nearest_vectors_of_repeated_ids(spark):
    df = spark.createDataFrame([(7, [1.0, 0.0]), (7, [0.9, 0.1]), (7, [1.0, 0.0]), (8, [0.0, 1.0]), (9, [1.0, 0.1])], "vec_id long, embedding array<float>")
    got = hamming_index.nearest_vectors(df.withColumn("score", df.vec_id), df.where("vec_id = 7"), 2).collect()
    assert sorted((r["rank"], r.vec_id, round(r.score, 3)) for r in got) == [(1, 9, 0.995), (1, 9, 1.0), (2, 7, 0.994), (2, 7, 0.994)]
