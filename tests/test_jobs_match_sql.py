"""Every batch and streaming job matches its reference SQL (DuckDB) on whole tables.

Two inputs: the small table set with NULLs, copies and repeated keys, and the
smallest scale of the regular tables.
"""

import os

import pytest

from oracle import assert_same, duck
from wordtally.plans import corpus, documents, feed, lists, pairs, revisions
from wordtally.streaming import feed as feed_stream
from wordtally.streaming import pairs as pairs_stream
from wordtally.streaming import texts as texts_stream

BATCH = [
    (corpus.most_common_words, corpus.MOST_COMMON_WORDS_SQL),
    (corpus.corpus_word_counts, corpus.CORPUS_WORD_COUNTS_SQL),
    (corpus.frequency_values, corpus.FREQUENCY_VALUES_SQL),
    (corpus.distinct_words, corpus.DISTINCT_WORDS_SQL),
    (corpus.corpus_vocabulary_stats, corpus.CORPUS_VOCABULARY_STATS_SQL),
    (corpus.hapax_words, corpus.HAPAX_WORDS_SQL),
    (corpus.ranked_word_counts, corpus.RANKED_WORD_COUNTS_SQL),
    (corpus.words_in_order, corpus.WORDS_IN_ORDER_SQL),
    (corpus.word_length_histogram, corpus.WORD_LENGTH_HISTOGRAM_SQL),
    (corpus.longest_words, corpus.LONGEST_WORDS_SQL),
    (corpus.top_words_without_stop_words, corpus.TOP_WORDS_WITHOUT_STOP_WORDS_SQL),
    (corpus.document_frequency, corpus.DOCUMENT_FREQUENCY_SQL),
    (corpus.collection_word_counts, corpus.COLLECTION_WORD_COUNTS_SQL),
    (corpus.top_words_by_collection, corpus.TOP_WORDS_BY_COLLECTION_SQL),
    (corpus.top_words_by_lang, corpus.TOP_WORDS_BY_LANG_SQL),
    (corpus.shared_vocabulary_by_collection, corpus.SHARED_VOCABULARY_BY_COLLECTION_SQL),
    (corpus.split_text_lines, corpus.SPLIT_TEXT_LINES_SQL),
    (corpus.clean_corpus_lines, corpus.CLEAN_CORPUS_LINES_SQL),
    (corpus.tokenize_lines, corpus.TOKENIZE_LINES_SQL),
    (corpus.corpus_words, corpus.CORPUS_WORDS_SQL),
    (corpus.extract_runs, corpus.EXTRACT_RUNS_SQL),
    (corpus.token_census, corpus.TOKEN_CENSUS_SQL),
    (corpus.words_per_text, corpus.WORDS_PER_TEXT_SQL),
    (corpus.top_lexical_tokens, corpus.TOP_LEXICAL_TOKENS_SQL),
    (corpus.corpus_line_index, corpus.CORPUS_LINE_INDEX_SQL),
    (corpus.labelled_corpus_lines, corpus.LABELLED_CORPUS_LINES_SQL),
    (corpus.first_corpus_lines, corpus.FIRST_CORPUS_LINES_SQL),
    (corpus.text_previews, corpus.TEXT_PREVIEWS_SQL),
    (documents.documents_most_common_words, documents.DOCUMENTS_MOST_COMMON_WORDS_SQL),
    (lists.ordered_list_words, lists.ORDERED_LIST_WORDS_SQL),
    (lists.word_list_counts, lists.WORD_LIST_COUNTS_SQL),
    (lists.raw_word_counts, lists.RAW_WORD_COUNTS_SQL),
    (lists.top_list_words, lists.TOP_LIST_WORDS_SQL),
    (lists.word_list_stats, lists.WORD_LIST_STATS_SQL),
    (lists.word_list_plurals, lists.WORD_LIST_PLURALS_SQL),
    (lists.list_word_pairs, lists.LIST_WORD_PAIRS_SQL),
    (lists.clean_word_list_counts, lists.CLEAN_WORD_LIST_COUNTS_SQL),
    (lists.list_word_groups, lists.LIST_WORD_GROUPS_SQL),
    (lists.map_column, lists.MAP_COLUMN_SQL),
    (pairs.group_pair_values, pairs.GROUP_PAIR_VALUES_SQL),
    (pairs.grouped_pair_sums, pairs.GROUPED_PAIR_SUMS_SQL),
    (pairs.sum_pairs_by_word, pairs.SUM_PAIRS_BY_WORD_SQL),
    (pairs.merge_word_pairs_batch, pairs.MERGE_WORD_PAIRS_SQL),
    (pairs.pair_total_top_words, pairs.PAIR_TOTAL_TOP_WORDS_SQL),
    (feed.feed_daily_word_counts, feed.FEED_DAILY_WORD_COUNTS_SQL),
    (feed.feed_source_top_words, feed.FEED_SOURCE_TOP_WORDS_SQL),
    (feed.feed_words_per_source, feed.FEED_WORDS_PER_SOURCE_SQL),
    (feed.feed_numbered_lines, feed.FEED_NUMBERED_LINES_SQL),
    (feed.source_kind_top_words, feed.SOURCE_KIND_TOP_WORDS_SQL),
    (revisions.load_texts_checked, revisions.LOAD_TEXTS_CHECKED_SQL),
    (revisions.text_revision_word_changes, revisions.TEXT_REVISION_WORD_CHANGES_SQL),
    (revisions.new_words_by_day, revisions.NEW_WORDS_BY_DAY_SQL),
    (revisions.current_texts_batch, revisions.CURRENT_TEXTS_SQL),
]

STREAMING = [
    (feed_stream.feed_dedup_lines, feed.FEED_DEDUP_LINES_SQL),
    (feed_stream.feed_clean_lines, feed.FEED_CLEAN_LINES_SQL),
    (feed_stream.feed_late_lines, feed.FEED_LATE_LINES_SQL),
    (feed_stream.feed_hourly_word_counts, feed.FEED_HOURLY_WORD_COUNTS_SQL),
    (feed_stream.feed_hourly_vocabulary, feed.FEED_HOURLY_VOCABULARY_SQL),
    (feed_stream.feed_word_counts, feed.FEED_WORD_COUNTS_SQL),
    (feed_stream.feed_most_common_words, feed.FEED_MOST_COMMON_WORDS_SQL),
    (pairs_stream.merge_word_pairs, pairs.MERGE_WORD_PAIRS_SQL),
    (texts_stream.current_texts, revisions.CURRENT_TEXTS_SQL),
    (texts_stream.current_corpus_word_counts, revisions.CURRENT_CORPUS_WORD_COUNTS_SQL),
]


def _ids(cases):
    return [f.__module__.rsplit(".", 1)[-1] + "." + f.__name__ for f, _ in cases]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", BATCH, ids=_ids(BATCH))
def test_batch_job(spark, sf_dir, folder, job, sql):
    data_dir = sf_dir(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("job,sql", STREAMING, ids=_ids(STREAMING))
def test_streaming_job(spark, sf_dir, job, sql):
    data_dir = sf_dir("odd")
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_streaming_rerun_adds_nothing(spark, sf_dir, scratch):
    """A job restarted on the same work folder finds its progress and writes nothing twice."""
    data_dir = sf_dir("odd")
    work = os.path.join(scratch, "feed_dedup")
    first = feed_stream.feed_dedup_lines(spark, data_dir, work=work).count()
    again = feed_stream.feed_dedup_lines(spark, data_dir, work=work).count()
    assert first == again
    merged = pairs_stream.merge_word_pairs(spark, data_dir, work=os.path.join(scratch, "merge"))
    before = sorted(merged.collect())
    rerun = pairs_stream.merge_word_pairs(spark, data_dir, work=os.path.join(scratch, "merge"))
    assert sorted(rerun.collect()) == before
