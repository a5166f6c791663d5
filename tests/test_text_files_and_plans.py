"""Text-file scans with their line positions, and the physical plan of the main count."""

import os
import re

import pytest

from wordtally.plans import approx, corpus
from wordtally.plans.textfiles import most_common_words_in_folder, text_lines_in_folder, word_counts_by_file
from wordtally.sources.textfiles import read_text_lines

# A six-line sample text, made up for the test.
SAMPLE = [
    "The tide, the TIDE!",
    "",
    "It's low-tide at pier 9.",
    "* * *",
    "  the  gulls   at the pier  ",
    "Zinc gulls; zinc sky",
]


def _write(folder, name, content):
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write(content)


def test_sample_file_counts(spark, scratch):
    _write(scratch, "1.txt", "".join(line + "\n" for line in SAMPLE))
    top = [tuple(r) for r in most_common_words_in_folder(spark, scratch, 3).orderBy("rank").collect()]
    assert top == [(1, "the", 4), (2, "at", 2), (3, "gulls", 2)]
    lines = text_lines_in_folder(spark, scratch).orderBy("idx").collect()
    assert [r["idx"] for r in lines] == list(range(6))
    assert [r["line"] for r in lines] == SAMPLE
    assert {r["text_id"] for r in lines} == {1}


def test_word_counts_by_file(spark, scratch):
    _write(scratch, "1.txt", "".join(line + "\n" for line in SAMPLE))
    _write(scratch, "2.txt", "Zinc\r\nzinc, ZINC\n\n")
    _write(scratch, "3.txt", "")
    got = sorted(tuple(r) for r in word_counts_by_file(spark, scratch).collect())
    first = [(1, w, c) for w, c in [("9", 1), ("at", 2), ("gulls", 2), ("its", 1), ("lowtide", 1),
                                     ("pier", 2), ("sky", 1), ("the", 4), ("tide", 2), ("zinc", 2)]]
    assert got == sorted(first + [(2, "zinc", 3)])


def test_mixed_terminators(spark, scratch):
    _write(scratch, "2.txt", "x\r\ny\rz\n\nw\n")
    lines = read_text_lines(spark, scratch).orderBy("idx").collect()
    assert [(r["idx"], r["line"]) for r in lines] == [(0, "x"), (1, "y"), (2, "z"), (3, ""), (4, "w")]


def test_positions_survive_file_splits(spark, scratch):
    _write(scratch, "a.txt", "".join(f"{i:06d}\n" for i in range(300)))
    _write(scratch, "b.txt", "".join(f"{i:06d}\n" for i in range(300, 3300)))
    key = "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(key)
    spark.conf.set(key, "4096")
    try:
        df = read_text_lines(spark, scratch)
        rows = df.collect()
        parts = spark.read.text(scratch).rdd.getNumPartitions()
    finally:
        spark.conf.set(key, old)
    assert parts > 2
    first = {"a.txt": 0, "b.txt": 300}
    for r in rows:
        assert int(r["line"]) == first[os.path.basename(r["file_path"])] + r["idx"]
    assert len(rows) == 3300


def test_most_common_words_plan(spark, sf_dir):
    df = corpus.most_common_words(spark, sf_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "partial_count" in plan
    for python_step in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert python_step not in plan
    scan = df._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<text_id:bigint,body:string>" in scan
    top = [tuple(r) for r in df.orderBy("rank").collect()]
    assert [r[0] for r in top] == list(range(1, 16))
    assert all(a[2] >= b[2] for a, b in zip(top, top[1:]))
