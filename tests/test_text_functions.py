"""Column expressions for splitting, cleaning and tokenizing text."""

import pytest
from pyspark.sql import functions as F

from wordtally.functions.text import (
    append_suffix,
    blank_line,
    blank_line_count,
    char_length,
    clean_line,
    extract_runs,
    floor_ratio,
    label_line,
    line_count,
    line_words,
    safe_ratio,
    split_lines,
    text_words,
    tokenize,
)

CLEANING = [
    ("Hi, you!", "hi you"),
    (" No under_score!", "no underscore"),
    (" The Elephant's 4 cats. ", "the elephants 4 cats"),
    ("a   b", "a b"),
    ("a - b", "a b"),
    ("well-known", "wellknown"),
    ("3.14", "314"),
    ("1,000", "1000"),
    ("a\tb", "ab"),
    ("a\nb", "ab"),
    ("Café Straße", "caf strae"),
    ("\N{KELVIN SIGN}elvin", "elvin"),
    ("\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}stanbul", "stanbul"),
    ("ＡＢc", "c"),
    ("smile \N{GRINNING FACE} now", "smile now"),
    ("?!", ""),
    ("* * *", ""),
    ("   ", ""),
    ("", ""),
    (None, None),
]


def _one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_clean_line_cases(spark):
    df = spark.createDataFrame(CLEANING, "line string, expected string")
    got = df.select("line", "expected", clean_line("line").alias("got")).collect()
    for row in got:
        assert row["got"] == row["expected"], (row["line"], row["got"])


def test_cleaning_is_idempotent(spark):
    df = spark.createDataFrame(CLEANING, "line string, expected string")
    once = df.select(clean_line("line").alias("c"))
    assert once.where(F.col("c") != clean_line("c")).count() == 0


def test_split_lines_terminators(spark):
    assert _one(spark, "x\r\ny\rz\n\nw\n", split_lines) == ["x", "y", "z", "", "w"]
    assert _one(spark, "one\ntwo", split_lines) == ["one", "two"]
    assert _one(spark, "a\r\n\r\nb", split_lines) == ["a", "", "b"]
    assert _one(spark, "\n", split_lines) == [""]
    assert _one(spark, "", split_lines) is None
    assert _one(spark, None, split_lines) is None
    assert _one(spark, "x\n", line_count) == 1
    assert _one(spark, None, line_count) == 0


@pytest.mark.parametrize(
    "body,lines,blanks",
    [
        ("x\r\ny\rz\n\nw\n", 5, 1),
        ("a\r\n\r\nb", 3, 1),
        ("\n", 1, 1),
        ("* * *\n--\r\n  x  \r", 3, 2),
        ("no terminator", 1, 0),
        ("", 0, 0),
        (None, 0, 0),
    ],
)
def test_line_and_blank_counts_match_split_lines(spark, body, lines, blanks):
    df = spark.createDataFrame([(body,)], "b string")
    row = df.select(
        line_count("b").alias("n"),
        blank_line_count("b").alias("k"),
        F.coalesce(F.size(split_lines("b")), F.lit(0)).alias("split_n"),
    ).first()
    assert (row["n"], row["k"], row["split_n"]) == (lines, blanks, lines)


def test_tokenize_keeps_one_empty_token_per_blank_line(spark):
    assert _one(spark, "", tokenize) == [""]
    assert _one(spark, "the tide the tide", tokenize) == ["the", "tide", "the", "tide"]


def test_text_words_equals_line_by_line_pipeline(spark):
    # Made-up bodies mixing every terminator, blank lines and punctuation.
    bodies = [
        "The tide, the TIDE!\n\nIt's low-tide at pier 9.\r\n* * *\r  the  gulls   at the pier  \nZinc gulls; zinc sky\n",
        "one\ntwo",
        "a\r\n\r\nb\rc-d e_f",
        "",
        None,
        "Café noir \N{KELVIN SIGN}\n\ttab",
    ]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "id long, body string")
    fast = df.select("id", F.coalesce(text_words("body"), F.array().cast("array<string>")).alias("w"))
    lines = df.select("id", F.posexplode(split_lines("body")).alias("n", "line"))
    slow = (
        lines.select("id", "n", F.posexplode(tokenize(clean_line("line"))).alias("t", "w"))
        .where(F.col("w") != "")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("n", "t", "w"))).alias("s"))
        .select("id", F.transform("s", lambda x: x["w"]).alias("w"))
    )
    got = {r["id"]: r["w"] for r in fast.collect()}
    want = {r["id"]: r["w"] for r in slow.collect()}
    for i in range(len(bodies)):
        assert got[i] == want.get(i, []), i
    assert got[0] == "the tide the tide its lowtide at pier 9 the gulls at the pier zinc gulls zinc sky".split()


def test_line_words_and_blank_line(spark):
    assert _one(spark, "  the  gulls   at the pier  ", line_words) == ["the", "gulls", "at", "the", "pier"]
    assert _one(spark, "* * *", line_words) == []
    assert _one(spark, None, line_words) is None
    assert _one(spark, "* * *", blank_line) is True
    assert _one(spark, "a.", blank_line) is False


def test_extract_runs(spark):
    assert _one(spark, "No under_score!", extract_runs) == ["No under", "score"]
    assert _one(spark, "?!", extract_runs) == []


def test_suffix_length_and_label(spark):
    words = ["cat", "elephant", "rat", "rat", "cat"]
    df = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "pos long, word string")
    out = df.select("pos", append_suffix("word").alias("p")).select("pos", "p", char_length("p").alias("n"))
    rows = out.orderBy("pos").collect()
    assert [r["p"] for r in rows] == ["cats", "elephants", "rats", "rats", "cats"]
    assert [r["n"] for r in rows] == [4, 9, 4, 4, 4]
    assert _one(spark, "\N{GRINNING FACE}", char_length) == 1
    labelled = spark.createDataFrame([(1, "")], "idx long, line string").select(label_line("idx", "line")).first()[0]
    assert labelled == "1: "


@pytest.mark.parametrize(
    "num,den,expected",
    [(5, 3, 1.66), (21, 20, 1.05), (23, 20, 1.15), (1, 0, None), (0, 4, 0.0), (18, 10, 1.8), (200, 1, 200.0)],
)
def test_floor_ratio(spark, num, den, expected):
    df = spark.createDataFrame([(num, den)], "a long, b long")
    assert df.select(floor_ratio("a", "b")).first()[0] == expected


def test_safe_ratio_null_on_zero(spark):
    df = spark.createDataFrame([(5, 3), (1, 0)], "a long, b long")
    got = [r[0] for r in df.select(safe_ratio("a", "b")).collect()]
    assert got[0] == pytest.approx(5 / 3) and got[1] is None
