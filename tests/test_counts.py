"""Keyed counting, grouping, statistics and the column mapper, on small built inputs."""

import pytest
from pyspark.sql import functions as F

from wordtally.functions.mapping import map_column
from wordtally.functions.text import append_suffix
from wordtally.operators.corpus import drop_empty
from wordtally.operators.counts import (
    distinct_values,
    group_values,
    mean_frequency,
    pair_with_one,
    project_counts,
    row_count,
    sum_by_key,
    sum_grouped,
    total_count,
    vocabulary_size,
    vocabulary_stats,
    word_counts,
)
from wordtally.sources.lists import words_from_list

FIVE = ["cat", "elephant", "rat", "rat", "cat"]


@pytest.fixture()
def five(spark):
    return words_from_list(spark, FIVE)


def test_words_from_list_keeps_order_and_duplicates(five):
    assert five.schema.simpleString() == "struct<pos:bigint,word:string>"
    assert [r["word"] for r in five.orderBy("pos").collect()] == FIVE


def test_pairs(five):
    rows = pair_with_one(five).orderBy("pos").collect()
    assert [(r["word"], r["n"]) for r in rows] == [(w, 1) for w in FIVE]


def test_three_ways_of_counting_agree(five):
    pairs = pair_with_one(five)
    groups = group_values(pairs, "word", "n")
    assert sorted((r["word"], r["ns"]) for r in groups.collect()) == [
        ("cat", [1, 1]),
        ("elephant", [1]),
        ("rat", [1, 1]),
    ]
    expected = [("cat", 2), ("elephant", 1), ("rat", 2)]
    by_lists = sum_grouped(groups, "ns", "cnt")
    by_key = sum_by_key(pairs, "word", "n")
    direct = word_counts(five)
    for df in (by_lists, by_key, direct):
        assert sorted((r["word"], r["cnt"]) for r in df.collect()) == expected


def test_statistics(five):
    counts = word_counts(five)
    assert distinct_values(five).count() == 3
    row = vocabulary_stats(counts).first()
    assert (row["words"], row["vocabulary"], row["mean_trunc"]) == (5, 3, 1.66)
    assert row["mean"] == pytest.approx(5 / 3)
    assert sorted(r["cnt"] for r in project_counts(counts).collect()) == [1, 2, 2]


def test_empty_input(spark):
    empty = words_from_list(spark, [])
    counts = word_counts(empty)
    assert counts.count() == 0
    row = vocabulary_stats(counts).first()
    assert (row["words"], row["vocabulary"], row["mean"], row["mean_trunc"]) == (0, 0, None, None)


def test_sums_pass_32_bits(spark):
    df = spark.createDataFrame([("a", 2147483647), ("a", 1), ("b", None)], "word string, n long")
    assert sorted(tuple(r) for r in sum_by_key(df).collect()) == [("a", 2147483648), ("b", 0)]


def test_grouped_lists_are_sorted_and_skip_nulls(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("a", 2), ("a", 2), ("a", None)], "word string, n long")
    assert group_values(df).first()["ns"] == [1, 2, 2, 3]


def test_word_counts_skip_null_and_keep_raw_forms(spark):
    raw = words_from_list(spark, ["The", "the", " the", "", None, "the"])
    got = sorted(tuple(r) for r in word_counts(raw).collect())
    assert got == [("", 1), (" the", 1), ("The", 1), ("the", 2)]


def test_counts_do_not_depend_on_partitioning(spark):
    words = [f"w{i % 37}" for i in range(2000)]
    df = words_from_list(spark, words)
    base = sorted(tuple(r) for r in word_counts(df).collect())
    for n in (1, 3, 16):
        assert sorted(tuple(r) for r in word_counts(df.repartition(n)).collect()) == base


def test_map_column_with_column_function_and_lambda(five):
    named = map_column(five, "word", append_suffix, out="p")
    lam = map_column(five, "word", lambda c: F.concat(c, F.lit("s")), out="p")
    for df in (named, lam):
        assert [r["p"] for r in df.orderBy("pos").collect()] == ["cats", "elephants", "rats", "rats", "cats"]
    assert "BatchEvalPython" not in named._jdf.queryExecution().executedPlan().toString()


def test_map_column_with_python_function(spark):
    df = words_from_list(spark, ["cat", None, "rat"])
    out = map_column(df, "word", lambda w: len(w) * 2, out="n", return_type="long")
    assert [r["n"] for r in out.orderBy("pos").collect()] == [6, None, 6]
    with pytest.raises(TypeError):
        map_column(df, "word", lambda w: "constant")


def test_scalar_operators(spark, five):
    counts = word_counts(five)
    assert row_count(five).first()[0] == 5
    assert vocabulary_size(five).first()[0] == 3
    assert total_count(counts).first()[0] == 5
    assert mean_frequency(counts).first()[0] == pytest.approx(5 / 3)
    tokens = words_from_list(spark, ["a", "", None, "b", ""])
    assert row_count(tokens).first()[0] == 5
    assert row_count(drop_empty(tokens)).first()[0] == 2
    empty = word_counts(words_from_list(spark, []))
    assert (total_count(empty).first()[0], mean_frequency(empty).first()[0]) == (0, None)


def test_map_column_keeps_integers_and_nulls(spark):
    df = spark.createDataFrame([(3,), (None,)], "n long")
    assert [r["s"] for r in map_column(df, "n", repr, out="s", return_type="string").collect()] == ["3", None]
