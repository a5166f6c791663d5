"""Approximate jobs stay within their stated error of the exact answers."""

import pytest
from pyspark.sql import functions as F

from wordtally.operators.feed import distinct_lines
from wordtally.plans import approx, corpus
from wordtally.plans import feed as feed_batch
from wordtally.sources.tables import read_table
from wordtally.streaming import feed as feed_stream


@pytest.fixture(scope="module")
def exact(spark, sf_dir):
    data_dir = sf_dir("sf0.01")
    counts = corpus.corpus_word_counts(spark, data_dir).cache()
    return data_dir, counts


def test_vocabulary_size_within_five_percent(spark, exact):
    data_dir, counts = exact
    est = approx.approx_vocabulary_size(spark, data_dir).first()[0]
    assert abs(est - counts.count()) <= 0.05 * counts.count()


def test_vocabulary_by_collection_within_five_percent(spark, exact):
    data_dir, _ = exact
    truth = {r["collection"]: r["n"] for r in corpus.collection_word_counts(spark, data_dir)
             .groupBy("collection").agg(F.count(F.lit(1)).alias("n")).collect()}
    est = {r["collection"]: r["vocabulary_estimate"] for r in approx.approx_distinct_words_by_collection(spark, data_dir).collect()}
    assert set(est) == set(truth)
    for c, n in truth.items():
        assert abs(est[c] - n) <= 0.05 * n, c


def test_top_words_error_bound(spark, exact):
    data_dir, counts = exact
    eps = 0.0005
    total = counts.agg(F.sum("cnt")).first()[0]
    truth = {r["word"]: r["cnt"] for r in counts.collect()}
    top = approx.approx_top_words(spark, data_dir, relative_error=eps).collect()
    assert len(top) == 15
    for r in top:
        assert truth[r["word"]] - eps * total <= r["cnt_estimate"] <= truth[r["word"]]
    kth = sorted(truth.values(), reverse=True)[14]
    got = {r["word"] for r in top}
    for w, c in truth.items():
        if c > kth + 2 * eps * total:
            assert w in got


def test_word_count_quantiles_bracket_exact(spark, exact):
    data_dir, counts = exact
    got = {r["q"]: r["cnt"] for r in approx.approx_word_count_quantiles(spark, data_dir).collect()}
    values = sorted(r["cnt"] for r in counts.collect())
    n = len(values)
    for q, v in got.items():
        lo = values[max(0, int(q * n) - n // 100 - 1)]
        hi = values[min(n - 1, int(q * n) + n // 100 + 1)]
        assert lo <= v <= hi, q


def test_sampled_counts_estimate_common_words(spark, exact):
    data_dir, counts = exact
    est = approx.sampled_word_counts(spark, data_dir, fraction=0.3)
    truth = {r["word"]: r["cnt"] for r in counts.orderBy(F.desc("cnt")).limit(5).collect()}
    got = {r["word"]: r["cnt_estimate"] for r in est.where(F.col("word").isin(list(truth))).collect()}
    for w, c in truth.items():
        assert abs(got[w] - c) <= 0.25 * c, w


def test_hourly_distinct_estimate_close_to_exact(spark, sf_dir):
    data_dir = sf_dir("odd")
    est = {r["window_start"]: r["distinct_estimate"]
           for r in feed_stream.feed_hourly_distinct_words_approx(spark, data_dir).collect()}
    exact = {r["window_start"]: r["distinct_words"]
             for r in feed_batch.hourly_vocabulary(distinct_lines(read_table(spark, data_dir, "feed_lines"))).collect()
             if r["distinct_words"] > 0}
    assert set(est) == set(exact)
    for w, n in exact.items():
        assert abs(est[w] - n) <= max(2, 0.05 * n), w
