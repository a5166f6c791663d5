"""Approximate corpus statistics.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), which ignores
repeated rows by construction, so those jobs skip de-duplicating copies of a
text and never shuffle text bodies.  Quantiles use Spark's
``percentile_approx``, frequent words its ``approx_top_k``.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.text import clean_line, text_words, tokenize
from wordtally.operators.corpus import distinct_rows, split_text_lines, words
from wordtally.operators.counts import word_counts
from wordtally.operators.ranking import top_counts
from wordtally.operators.sketches import quantile_rows
from wordtally.sources.tables import read_table, spread
from wordtally.work import work_partitions

# Relative standard deviation of the distinct-count sketches; 1% keeps the
# estimate well inside a 5% band.
DISTINCT_RSD = 0.01
QUANTILES = [0.5, 0.9, 0.99]


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """``vocabulary_estimate``: estimated number of distinct words in the corpus."""
    ws = words(read_table(spark, data_dir, "texts"))
    return ws.agg(F.approx_count_distinct("word", DISTINCT_RSD).cast("double").alias("vocabulary_estimate"))


def approx_distinct_words_by_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """``collection, vocabulary_estimate`` per collection with words (NULL is a group)."""
    ws = words(read_table(spark, data_dir, "texts"), keep=["collection"])
    return ws.groupBy("collection").agg(
        F.approx_count_distinct("word", DISTINCT_RSD).cast("double").alias("vocabulary_estimate")
    )


def approx_top_words(
    spark: SparkSession, data_dir: str, k: int = 15, relative_error: float = 0.0005
) -> DataFrame:
    """``rank, word, cnt_estimate``: the ``k`` most frequent words, estimated.

    Every estimate is within ``relative_error * N`` of the true count (N =
    word occurrences) and every word that beats the true k-th count by more
    than twice that is returned.
    """
    texts = distinct_rows(read_table(spark, data_dir, "texts"), "text_id", ["body"], work_partitions(spark))
    found = words(texts).agg(F.expr(f"approx_top_k(word, {k}, {ceil(4 / relative_error)})").alias("top"))
    est = found.select(F.explode("top").alias("t")).select("t.item", "t.count").toDF("word", "cnt_estimate")
    return top_counts(est, k, cnt="cnt_estimate").select("rank", "word", "cnt_estimate")


def approx_word_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``q, cnt``: approximate quantiles of per-word counts over the vocabulary."""
    texts = distinct_rows(read_table(spark, data_dir, "texts"), "text_id", ["body"], work_partitions(spark))
    return quantile_rows(word_counts(words(texts)), "cnt", QUANTILES, "cnt")


def approx_words_per_text_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``q, words``: approximate quantiles of words per distinct text (0 for empty bodies).

    A text's word count is the same in every copy, so copies are merged with a
    ``max`` over numbers instead of shuffling bodies.
    """
    raw = read_table(spark, data_dir, "texts")
    per_text = raw.groupBy("text_id").agg(
        F.max(F.coalesce(F.size(text_words("body")), F.lit(0))).cast("long").alias("words")
    )
    return quantile_rows(per_text, "words", QUANTILES, "words")


def sampled_word_counts(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 17
) -> DataFrame:
    """``word, sample_cnt, cnt_estimate``: word counts from a sample of lines.

    A hash of text, line number and ``seed`` keeps each corpus line with
    probability ``fraction``, so every run and every retried task keeps the
    same.  Copies of a text are merged after that, as copies of the lines kept.
    ``cnt_estimate`` scales the sample count by ``1 / fraction``, an unbiased
    estimate of the true count.
    """
    texts = spread(read_table(spark, data_dir, "texts"))
    chance = F.pmod(F.xxhash64(F.lit(seed), "text_id", "line_no"), F.lit(1_000_000)) / 1_000_000
    lines = split_text_lines(texts).where(chance < fraction).distinct()
    toks = lines.select(F.explode(tokenize(clean_line("line"))).alias("word")).where(F.col("word") != "")
    counts = word_counts(toks, out="sample_cnt")
    return counts.withColumn("cnt_estimate", F.col("sample_cnt") / F.lit(float(fraction)))
