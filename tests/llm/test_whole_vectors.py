"""Search and whitening of vectors of whole numbers, against numpy over all pairs and rows."""

import numpy as np
import pytest

from wordtally.llm import top_matches
from wordtally.llm.top_matches import best_matches
from wordtally.llm.vectors import whole_vectors
from wordtally.llm.whitening import whiten

VECTORS = "vec_id long, vector array<long>, rank string"


def table(spark, vectors: dict):
    return spark.createDataFrame([(k, [int(x) for x in v], "x") for k, v in vectors.items()], VECTORS)


def brute_force(vectors: dict, queries, k: int) -> set:
    found = set()
    for q in queries:
        scores = [
            (-sum(int(a) * int(b) for a, b in zip(v, vectors[q])), i)
            for i, v in vectors.items() if i != q and len(v) == len(vectors[q])
        ]
        found |= {(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize("block", [7, 64, 8192])
def test_best_matches_are_those_of_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(top_matches, "BLOCK", block)
    monkeypatch.setattr(top_matches, "QUERIES_IN_A_CHUNK", 20)
    monkeypatch.setattr(top_matches, "FIRST_DEPTH", 2)
    random = np.random.default_rng(block)
    centres = random.integers(-60, 60, (9, 6))
    vectors = {k: centres[k % 9] + random.integers(-3, 4, 6) for k in range(500)}
    vectors |= {1000 + k: centres[0] for k in range(40)}  # ties
    vectors |= {2000: [1, 2], 2001: [3, 4], 2002: [5], 2003: [], 2004: [], 2005: [0] * 6}
    vectors |= {3000 + k: [2**40 + k, -(2**39), k] for k in range(9)}  # products beyond what doubles hold exactly
    queries = {k: v for k, v in vectors.items() if k % 7 == 0 or k >= 1000}
    df = table(spark, vectors)
    asked = table(spark, queries)
    found = [tuple(r) for r in best_matches(df, asked.union(asked), 5).collect()]
    limit = 2**63 - 1
    wanted = brute_force(vectors, queries, 5)
    assert len(found) == len(set(found))
    assert {r for r in found if r[0] < 3000} == {r for r in wanted if r[0] < 3000}
    assert {r[3] for r in found if r[0] >= 3000} == {min(r[3], limit) for r in wanted if r[0] >= 3000} == {limit}


def test_searches_without_rows(spark):
    df = table(spark, {1: [1, 2], 2: [3, 4]})
    assert best_matches(df, df.limit(0)).count() == best_matches(df.limit(0), df).count() == 0


def test_the_search_stops_before_it_has_scored_everything():
    random = np.random.default_rng(1)
    vectors = random.integers(-20, 20, (5000, 4))
    vectors[:10] = 200
    search, scored = top_matches.Search(np.array([-1]), np.full((1, 4), 9), 5), []
    score = search._score
    search._score = lambda going, ids, own: (scored.extend(ids), score(going, ids, own))
    search.look_through(np.arange(5000), vectors)
    assert search.found.tolist() == [[0, 1, 2, 3, 4]] and len(scored) < 1000


def test_whole_vectors_leave_out_what_is_not_finite(spark):
    rows = [(1, [0.5, -0.001]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("-inf"), 1.0]), (6, []), (7, [-0.0, 1e300])]
    found = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: r.vector for r in found} == {1: [128, -1], 6: [], 7: [0, 2**63 - 1]}


@pytest.mark.parametrize("size", [50, 2**40])
def test_whitened_vectors_match_numpy(spark, size):
    random = np.random.default_rng(3)
    distinct = (random.normal(size=(300, 6)) @ random.normal(size=(6, 6)) * size).astype(np.int64)
    vectors = {k: distinct[k % 300 if k < 400 else 0] for k in range(700)} | {900: [1, 2], 901: [3, 5], 902: [], 903: [7]}
    found = whiten(table(spark, vectors)).collect()
    rows = {(r.vec_id, r.component): r for r in found}
    assert len(rows) == len(found) == 700 * 4 + 2 * 2 + 1
    fit = np.unique(distinct, axis=0)
    n, total = len(fit), [int(s) for s in fit.astype(object).sum(axis=0)]
    centred = fit - fit.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    for c in range(1, 5):
        wanted = (distinct - fit.mean(axis=0)) @ directions[:, -c] / np.sqrt(values[-c])
        own = np.array([rows[k, c].whitened for k in range(300)])
        assert np.allclose(own, wanted * np.sign(own[0] * wanted[0]), atol=1e-8)
        assert rows[0, c].explained == pytest.approx(values[-c] / values.sum(), rel=1e-9)
        assert rows[500, c].whitened == rows[0, c].whitened
    exact = sum((n * int(x) - s) ** 2 for x, s in zip(distinct[5], total))
    assert rows[5, 1].n == n and rows[5, 1].deviation == (exact if exact < 2**63 else None)
    assert rows[5, 1].identity_error < 1e-9
    assert rows[900, 1].explained == pytest.approx(1) and rows[900, 2].whitened == 0 == rows[903, 1].whitened


def test_whitening_without_rows(spark):
    assert whiten(table(spark, {1: [1]}).limit(0)).count() == 0
