"""Top-k, ranks, gap-free positions and delivery order, checked against brute force."""

import os
import random

import pandas as pd
from pyspark.sql import functions as F

from wordtally.operators.pairs import batch_totals, first_deliveries, with_file_order
from wordtally.operators.ranking import (
    count_order,
    global_positions,
    number_lines,
    prefix_offsets,
    sort_by_word,
    top_counts,
    top_counts_per_group,
    top_lexical,
)

# Ranked counts of a six-line sample text (made up for the test).
SAMPLE_COUNTS = [
    ("the", 4), ("at", 2), ("gulls", 2), ("pier", 2), ("tide", 2), ("zinc", 2),
    ("9", 1), ("its", 1), ("lowtide", 1), ("sky", 1),
]


def test_top_counts_break_ties_by_word(spark):
    counts = spark.createDataFrame(random.Random(3).sample(SAMPLE_COUNTS, len(SAMPLE_COUNTS)), "word string, cnt long")
    top3 = [tuple(r) for r in top_counts(counts, 3).orderBy("rank").collect()]
    assert top3 == [(1, "the", 4), (2, "at", 2), (3, "gulls", 2)]
    assert top_counts(counts, 100).count() == len(SAMPLE_COUNTS)


def test_top_counts_per_group_brute_force(spark):
    rng = random.Random(5)
    rows = [(g, f"w{rng.randrange(40)}", rng.randrange(1, 6)) for g in ("a", "b", None) for _ in range(60)]
    df = spark.createDataFrame(rows, "g string, word string, cnt long").dropDuplicates(["g", "word"])
    got = sorted((r["g"] or "", r["rank"], r["word"], r["cnt"]) for r in top_counts_per_group(df, ["g"], 5).collect())
    pdf = df.toPandas().fillna({"g": ""})
    want = []
    for g, part in pdf.groupby("g"):
        part = part.sort_values(["cnt", "word"], ascending=[False, True]).head(5)
        want += [(g, i + 1, w, c) for i, (w, c) in enumerate(zip(part["word"], part["cnt"]))]
    assert got == sorted(want)


def test_global_positions_are_gap_free_in_order(spark):
    rng = random.Random(11)
    rows = [(f"w{rng.randrange(500)}", rng.randrange(1, 9)) for _ in range(3000)]
    counts = spark.createDataFrame(rows, "word string, cnt long").dropDuplicates(["word"])
    pdf = counts.toPandas().sort_values(["cnt", "word"], ascending=[False, True])
    want = list(zip(pdf["word"], range(1, len(pdf) + 1)))
    for parts in (1, 4, 13):
        ranked = global_positions(counts.repartition(7), count_order(), out="rank", base=1, partitions=parts)
        assert sorted((r["word"], r["rank"]) for r in ranked.collect()) == sorted(want)


def test_prefix_offsets(spark):
    rows = [(k, (k * 7) % 5) for k in range(200)]
    df = spark.createDataFrame(rows, "k long, w long").repartition(5)
    got = {r["k"]: r["offset"] for r in prefix_offsets(df, "k", "w", partitions=6).collect()}
    running = 0
    for k, w in rows:
        assert got[k] == running
        running += w


def _pairs_file(spark, folder):
    # Made-up deliveries: batch 2 is sent again later, batch 1 repeats a word.
    rows = [
        (1, "the", 3), (1, "cat", 1), (1, "the", 2),
        (2, "the", 5), (2, "dog", 1),
        (3, "cat", 4),
        (2, "the", 5), (2, "dog", 1),
        (4, None, 7), (4, "cat", None), (4, "the", 2147483647),
    ]
    pdf = pd.DataFrame(rows, columns=["batch_id", "word", "n"]).astype({"n": "Int64"})
    path = os.path.join(folder, "pairs.parquet")
    pdf.to_parquet(path, index=False)
    return spark.read.schema("batch_id long, word string, n long").parquet(path)


def test_first_deliveries_drop_redelivered_batches(spark, scratch):
    df = with_file_order(_pairs_file(spark, scratch))
    kept = first_deliveries(df)
    assert sorted(r["_row"] for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 8, 9, 10]
    totals = sorted(tuple(r) for r in batch_totals(kept).collect())
    assert totals == [("cat", 5), ("dog", 1), ("the", 2147483657)]


def test_top_k_plan_keeps_k_rows_per_task(spark):
    df = spark.range(1000).select((F.col("id") % 97).cast("string").alias("word"), F.col("id").alias("cnt"))
    plan = top_counts(df, 5)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_number_lines_top_lexical_and_sort(spark):
    # Tokens of a made-up six-line text, one row per token with its position.
    tokens = "the tide the tide  its lowtide at pier 9  the gulls at the pier zinc gulls zinc sky".split(" ")
    df = spark.createDataFrame([(i // 4, i % 4, t) for i, t in enumerate(tokens)], "text_id long, line_no long, token string")
    numbered = number_lines(df, [F.col("text_id"), F.col("line_no")])
    assert sorted(r["idx"] for r in numbered.collect()) == list(range(len(tokens)))
    top = [r["token"] for r in top_lexical(df, 5).orderBy("pos").collect()]
    assert top == ["zinc", "zinc", "tide", "tide", "the"]
    counts = spark.createDataFrame(SAMPLE_COUNTS, "word string, cnt long")
    assert [r["word"] for r in sort_by_word(counts).collect()] == sorted(w for w, _ in SAMPLE_COUNTS)


def test_deliveries_run_on_across_files(spark, scratch):
    # Made-up deliveries split over three files; batch 2's first delivery spans two files.
    parts = [
        [(1, "the", 3), (2, "the", 5)],
        [(2, "dog", 1), (3, "cat", 4)],
        [(2, "the", 5), (2, "dog", 1), (4, "cat", 2)],
    ]
    for i, rows in enumerate(parts):
        pd.DataFrame(rows, columns=["batch_id", "word", "n"]).to_parquet(os.path.join(scratch, f"part-{i}.parquet"), index=False)
    df = with_file_order(spark.read.schema("batch_id long, word string, n long").parquet(scratch))
    totals = sorted(tuple(r) for r in batch_totals(first_deliveries(df)).collect())
    assert totals == [("cat", 6), ("dog", 1), ("the", 8)]


def test_long_lists_of_deliveries_are_not_sent_to_every_executor(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("wordtally.operators.corpus.MAX_SENT_ROWS", 0)
    batches = [1, 1, 2, 2, 1, 1, 3, 2, 2, 4, 4]
    rows = [(b, f"w{i}", i) for i, b in enumerate(batches)]
    spark.createDataFrame(rows, "batch_id long, word string, n long").coalesce(1).write.parquet(str(tmp_path / "pairs"))
    kept = first_deliveries(with_file_order(spark.read.parquet(str(tmp_path / "pairs"))))
    assert sorted(r.n for r in kept.collect()) == [0, 1, 2, 3, 6, 9, 10]
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()
