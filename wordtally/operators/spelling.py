"""Words that differ by one character, found without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _without(word: str, at: F.Column) -> F.Column:
    """``word`` without its character at the 1-based position ``at``."""
    return F.concat(F.substring(word, F.lit(1), at - 1), F.substring(word, at + 1, F.length(word)))


def spelling_variants(counts: DataFrame) -> DataFrame:
    """``word_a, word_b, cnt_a, cnt_b``: all pairs of words that one inserted, deleted or replaced character tells apart.

    ``counts`` holds each ``word`` once, with ``cnt``.  If one character is
    replaced, the words are equal without it; if one is inserted, the longer word
    without it is the shorter one.  So each word is listed once for every
    character that it can lose, and joined with what is left.  Lists hold 64-bit
    hashes; the strings are compared when hashes agree.  Few words share a list
    entry: no more than there are characters for the gap.
    """
    own = counts.select("word", "cnt")
    gaps = own.select("word", "cnt", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("at"))
    gaps = gaps.withColumn("left", F.xxhash64(_without("word", F.col("at"))))
    a, b = (gaps.select("at", "left", F.col("word").alias(f"word_{x}"), F.col("cnt").alias(f"cnt_{x}")) for x in "ab")
    same = _without("word_a", F.col("at")) == _without("word_b", F.col("at"))
    replaced = a.join(b, ["at", "left"]).where((F.col("word_a") < F.col("word_b")) & same)
    shorter = own.select(F.xxhash64("word").alias("left"), F.col("word").alias("short"), F.col("cnt").alias("short_cnt"))
    inserted = gaps.join(shorter, "left").where(F.col("short") == _without("word", F.col("at"))).distinct()
    first = F.col("short") < F.col("word")
    inserted = inserted.select(
        F.least("short", "word").alias("word_a"),
        F.greatest("short", "word").alias("word_b"),
        F.when(first, F.col("short_cnt")).otherwise(F.col("cnt")).alias("cnt_a"),
        F.when(first, F.col("cnt")).otherwise(F.col("short_cnt")).alias("cnt_b"),
    )
    return replaced.select("word_a", "word_b", "cnt_a", "cnt_b").union(inserted.distinct())
