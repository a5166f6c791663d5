"""Phrases, spelling variants and topics, on text made up for these tests and on whole tables."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from wordtally.operators.phrases import longest_repeated_phrases
from wordtally.operators.spelling import spelling_variants
from wordtally.operators.topics import learn_topics


def repeated_by_brute_force(bodies: dict, least: int) -> set:
    lines = [line.lower().split() for body in bodies.values() if body for line in body.splitlines()]
    counts = Counter(
        tuple(w[a:b]) for w in lines for a, b in itertools.combinations(range(len(w) + 1), 2) if b - a > 1
    )
    often = {p for p, n in counts.items() if n >= least}
    within = {p[a:b] for p in often for a, b in ((0, len(p) - 1), (1, len(p)))}
    return {(" ".join(p), len(p), counts[p]) for p in often - within}


@pytest.mark.parametrize("seed", range(3))
def test_longest_repeated_phrases_match_brute_force(spark, seed):
    pick = random.Random(seed)
    refrain = [f"r{k}" for k in range(9)]
    bodies = {1: "A a a a a", 2: None, 3: "", 4: "\n\na a\r\nb"}
    for k in range(10, 40):
        lines = [[pick.choice("abcdefg") for _ in range(pick.randint(0, 9))] for _ in range(4)]
        start, end = pick.choice([(0, 9), (0, 9), (1, 6), (3, 9)])
        lines[1] += refrain[start:end]
        bodies[k] = "\n".join(" ".join(w) for w in lines)
    df = spark.createDataFrame(list(bodies.items()), "text_id long, body string")
    found = [tuple(r) for r in longest_repeated_phrases(df, 4).collect()]
    assert len(found) == len(set(found)) and set(found) == repeated_by_brute_force(bodies, 4)
    assert any(words >= 9 for _, words, _ in found)
    assert longest_repeated_phrases(df, 1000).count() == longest_repeated_phrases(df.limit(0)).count() == 0


def test_repeated_phrases_do_not_depend_on_blocks(spark):
    """Blocks count their own phrases; most of these are repeated only over several blocks."""
    pick = random.Random(9)
    bodies = {k: "\n".join(" ".join(pick.choice("abcd") for _ in range(12)) for _ in range(5)) for k in range(30)}
    df = spark.createDataFrame([*bodies.items(), (99, "... \r\n")], "text_id long, body string")
    for block in (4_000_000, 20):
        assert {tuple(r) for r in longest_repeated_phrases(df, 5, block=block).collect()} == repeated_by_brute_force(bodies, 5)


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_spelling_variants_match_brute_force(spark):
    pick = random.Random(5)
    words = {"".join(pick.choice("abc") for _ in range(pick.randint(1, 6))) for _ in range(300)}
    words |= {"cat", "cats", "cut", "form", "from", "i", "a", "x" * 3000, "x" * 3001, "x" * 2999 + "y"}
    df = spark.createDataFrame([(w, len(w)) for w in words], "word string, cnt long")
    wanted = {(a, b, len(a), len(b)) for a, b in itertools.combinations(sorted(words), 2) if one_apart(a, b)}
    found = [tuple(r) for r in spelling_variants(df).collect()]
    assert len(found) == len(wanted) and set(found) == wanted


def test_topics_do_not_depend_on_blocks(spark):
    pick = np.random.default_rng(3)
    counts = np.where(pick.random((60, 40)) < 0.4, pick.integers(1, 9, (60, 40)), 0)
    rows = spark.createDataFrame([(int(t), f"w{w}", int(counts[t, w])) for t, w in np.argwhere(counts)], "text_id long, word string, cnt long")
    starts = {r[0]: r[1] for r in spark.range(60).selectExpr("id", "pmod(xxhash64(id), 3)").collect()}
    mix = np.array([np.full(3, 0.5 / 3) + 0.5 * (np.arange(3) == starts[t]) for t in range(60)])
    share = counts[:, :, None] * mix[:, None]
    for _ in range(4):
        topics = share.sum(axis=0) / share.sum(axis=(0, 1))
        fit = topics[None] * share.sum(axis=1)[:, None]
        share = counts[:, :, None] * fit / fit.sum(axis=2, keepdims=True)
    for block in (2_000_000, 50):
        found = learn_topics(rows, 3, passes=4, block=block).collect()
        assert len(found) == 3 * 40 and all(abs(r.weight - topics[int(r.word[1:]), r.topic]) < 1e-9 for r in found)


def test_topics_of_no_texts(spark):
    assert learn_topics(spark.createDataFrame([], "text_id long, word string, cnt long")).count() == 0
