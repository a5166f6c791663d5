"""Streaming jobs fed in several micro-batches give the same answer as a recount from scratch."""

import os
import random

import pyarrow.parquet as pq
import pytest

from oracle import assert_same, duck
from wordtally.plans import feed, pairs, revisions
from wordtally.streaming import feed as feed_stream
from wordtally.streaming import pairs as pairs_stream
from wordtally.streaming import texts as texts_stream


def _split_table(src: str, folder: str, parts: int, seed: int) -> None:
    """Write the rows of ``src`` as ``parts`` files in a shuffled order (one per micro-batch)."""
    table = pq.read_table(src)
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    os.makedirs(folder)
    size = -(-len(order) // parts)
    for i in range(parts):
        chunk = sorted(order[i * size:(i + 1) * size])
        pq.write_table(table.take(chunk), os.path.join(folder, f"part-{i:03d}.parquet"))
        os.utime(os.path.join(folder, f"part-{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))


def test_current_revisions_over_many_micro_batches(spark, sf_dir, scratch):
    odd = sf_dir("odd")
    data_dir = os.path.join(scratch, "data")
    _split_table(os.path.join(odd, "texts.parquet"), os.path.join(data_dir, "texts.parquet"), parts=4, seed=7)
    work = os.path.join(scratch, "work")
    counts = texts_stream.current_corpus_word_counts(spark, data_dir, work, max_files_per_trigger=1)
    loads = texts_stream.current_texts(spark, data_dir, work + "-loads", max_files_per_trigger=1)
    assert texts_stream.LoadTables(work).contents.read(spark).select("epoch").distinct().count() == 4
    con = duck(odd)
    assert_same(counts, con, revisions.CURRENT_CORPUS_WORD_COUNTS_SQL)
    assert_same(loads, con, revisions.CURRENT_TEXTS_SQL)


def _split_in_order(src: str, folder: str, parts: int) -> None:
    """Write the rows of ``src`` as ``parts`` contiguous files, keeping arrival order."""
    table = pq.read_table(src)
    os.makedirs(folder)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def test_hourly_windows_over_many_micro_batches(spark, sf_dir, scratch):
    """Hours that several micro-batches add to are summed."""
    source = sf_dir("sf0.01")
    data_dir = os.path.join(scratch, "data")
    _split_in_order(os.path.join(source, "feed_lines.parquet"), os.path.join(data_dir, "feed_lines.parquet"), parts=5)
    got = feed_stream.feed_hourly_word_counts(spark, data_dir, os.path.join(scratch, "work"), max_files_per_trigger=1)
    assert_same(got, duck(source), feed.FEED_HOURLY_WORD_COUNTS_SQL)


@pytest.mark.parametrize("job,sql", [
    (feed_stream.feed_dedup_lines, feed.FEED_DEDUP_LINES_SQL),
    (feed_stream.feed_clean_lines, feed.FEED_CLEAN_LINES_SQL),
    (feed_stream.feed_late_lines, feed.FEED_LATE_LINES_SQL),
    (feed_stream.feed_hourly_word_counts, feed.FEED_HOURLY_WORD_COUNTS_SQL),
    (feed_stream.feed_hourly_vocabulary, feed.FEED_HOURLY_VOCABULARY_SQL),
    (feed_stream.feed_word_counts, feed.FEED_WORD_COUNTS_SQL),
    (feed_stream.feed_most_common_words, feed.FEED_MOST_COMMON_WORDS_SQL),
    (feed_stream.feed_source_sessions, feed.FEED_SOURCE_SESSIONS_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_feed_job_goes_on_with_lines_that_arrive_out_of_order_after_a_stop(spark, sf_dir, scratch, job, sql):
    odd, data_dir, work = sf_dir("odd"), os.path.join(scratch, "data"), os.path.join(scratch, "work")
    halves, table = os.path.join(scratch, "halves"), os.path.join(data_dir, "feed_lines.parquet")
    _split_table(os.path.join(odd, "feed_lines.parquet"), halves, parts=2, seed=3)
    os.makedirs(table)
    for name in sorted(os.listdir(halves)):
        os.link(os.path.join(halves, name), os.path.join(table, name))
        result = job(spark, data_dir, work=work)
    assert_same(result, duck(odd), sql)


@pytest.mark.parametrize("offset", [0, 1, -1], ids=["between deliveries", "after the first row", "before the last row"])
def test_pair_deliveries_may_be_cut_by_a_stop(spark, sf_dir, scratch, offset):
    source, data_dir, work = sf_dir("sf0.001"), os.path.join(scratch, "data"), os.path.join(scratch, "work")
    rows = pq.read_table(os.path.join(source, "word_pairs.parquet"))
    ids = rows["batch_id"].to_pylist()
    starts = [i for i in range(1, len(ids)) if ids[i] != ids[i - 1]]
    cut = starts[len(starts) // 2] + offset
    table = os.path.join(data_dir, "word_pairs.parquet")
    os.makedirs(table)
    for name, part in (("part-0.parquet", rows.slice(0, cut)), ("part-1.parquet", rows.slice(cut))):
        pq.write_table(part, os.path.join(table, name))
        result = pairs_stream.merge_word_pairs(spark, data_dir, work)
    assert_same(result, duck(source), pairs.MERGE_WORD_PAIRS_SQL)
