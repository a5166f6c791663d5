"""Links between similar vectors, against all pairs.  The vectors are made up for these tests."""

import numpy as np
import pytest

from wordtally.llm import vector_links


def by_brute_force(vectors: dict, cosine: float = 0.95) -> dict:
    found = {k: (0, k) for k in vectors}
    good = {k: v for k, v in vectors.items() if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    for size in {len(v) for v in good.values()}:
        own = sorted(k for k, v in good.items() if len(v) == size)
        plain = np.array([good[k] for k in own], dtype=np.float64)
        plain /= np.abs(plain).max(axis=1, keepdims=True)
        plain /= np.linalg.norm(plain, axis=1, keepdims=True)
        close = plain @ plain.T >= cosine
        least = np.array(own)
        for _ in own:
            least = np.array([least[row].min() for row in close])
        found |= {k: (int(n) - 1, int(c)) for k, n, c in zip(own, close.sum(axis=1), least, strict=True)}
    return found


@pytest.mark.parametrize("kind", ["float", "double"])
@pytest.mark.parametrize("block", [16, 4096])
def test_links_match_brute_force(spark, monkeypatch, kind, block):
    monkeypatch.setattr(vector_links, "BLOCK", block)
    random = np.random.default_rng(1)
    centres = random.normal(size=(6, 8))
    number = np.float32 if kind == "float" else np.float64
    vectors = {k: (centres[k % 6] + 0.25 * random.normal(size=8)).astype(number).tolist() for k in range(300)}
    vectors |= {1000 + k: vectors[0] for k in range(40)}  # a group of copies
    vectors |= {2000: None, 2001: [0.0] * 8, 2002: [float("nan")] + [1.0] * 7, 2003: [None] + [1.0] * 7, 2004: []}
    vectors |= {3000: [1.0, 2.0], 3001: [2.0, 4.0], 3002: [2.0, -1.0], 3003: [5.0], 3004: [7.0], 3005: [-1.0]}
    if kind == "double":
        vectors |= {4000 + k: [1e300 * x for x in vectors[k]] for k in range(9)} | {4100: [1e-300, 2e-300]}
    table = spark.createDataFrame([(k, v, "x") for k, v in vectors.items()], f"vec_id long, embedding array<{kind}>, kept string")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.similar_vectors(table).collect()}
    assert found == by_brute_force(vectors)
    assert vector_links.similar_vectors(table.limit(0)).count() == 0


def test_a_cosine_at_the_threshold_links(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [3.0, 4.0]), (3, [-3.0, 4.0])], "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.similar_vectors(table, 0.6).collect()}
    assert found == {1: (1, 1), 2: (1, 1), 3: (0, 3)}
