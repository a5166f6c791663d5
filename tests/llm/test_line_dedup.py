"""Passages repeated across documents, against a search through all runs of lines.  All texts are made up for these tests."""

import random
import time

from wordtally.llm import line_dedup

DOCS = "doc_id long, text string, removed_lines string"


def by_brute_force(texts: dict, least: int) -> dict:
    """Lines that go: those in a run of ``least`` words or more that the first document with that run keeps."""
    first, gone = {}, {}
    for doc_id in sorted(texts):
        lines = texts[doc_id].split("\n")
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(lines[a:b])
                if sum(len(line.split()) for line in run) >= least:
                    if first.setdefault(run, doc_id) < doc_id:
                        gone.setdefault(doc_id, set()).update(range(a, b))
    return {k: sorted(gone.get(k, ())) for k in texts}


def test_all_repeated_passages_are_found(spark):
    pick = random.Random(3)
    lines = [" ".join(f"w{k}" for k in range(at, at + n)) for at, n in [(0, 30), (50, 9), (70, 1), (80, 12), (100, 25), (200, 60)]]
    texts = {}
    for k in range(60):
        own = [pick.choice(lines) if pick.random() < 0.8 else f"own {k} {pick.random()}" for _ in range(pick.randint(1, 9))]
        texts[k] = "\n".join(["", *own] if k % 7 == 0 else own)
    docs = spark.createDataFrame([(k, t, "own") for k, t in texts.items()], DOCS)
    found = {r.doc_id: r for r in line_dedup.remove_repeated_passages(docs, out="gone").collect()}
    assert {k: r.gone for k, r in found.items()} == by_brute_force(texts, line_dedup.MIN_WORDS)
    for k, text in texts.items():
        assert found[k].text == "\n".join(line for n, line in enumerate(text.split("\n")) if n not in found[k].gone)
    kept = line_dedup.drop_repeated_passages(spark, docs, "").collect()
    assert kept and all(r.removed_lines == "own" for r in kept)


def test_a_long_text_of_one_line_takes_seconds(spark):
    line = "a b c d"
    docs = spark.createDataFrame([(1, "\n".join([line] * 500), ""), (2, "\n".join([line] * 400_000), "")], DOCS)
    line_dedup.remove_repeated_passages(docs.limit(0)).collect()
    began = time.time()
    found = {r.doc_id: len(r.removed_lines) for r in line_dedup.remove_repeated_passages(docs).collect()}
    assert found == {1: 0, 2: 400_000}
    assert time.time() - began < 60
