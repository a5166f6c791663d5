"""Tables that streaming jobs keep: current after every micro-batch, and the same however input is cut.

Loads and lines are made up for these tests, apart from the whole tables compared with SQL.
"""

import datetime as dt
import os
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from oracle import assert_same, duck
from wordtally.plans import corpus, feed, revisions
from wordtally.streaming import feed as feed_stream
from wordtally.streaming import storage
from wordtally.streaming.feed import HourlyWindows
from wordtally.streaming.search_index import SearchIndex, current_search_index
from wordtally.streaming.storage import FoldedTable, VersionedTable

NOON = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


def deliver(folder: str, rows: list[dict], schema: pa.Schema) -> None:
    """Add one file to a folder that is read as a stream."""
    os.makedirs(folder, exist_ok=True)
    k = len(os.listdir(folder))
    path = os.path.join(folder, f"part-{k:03d}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    os.utime(path, (1_000_000 + k, 1_000_000 + k))


@pytest.fixture()
def texts_schema(sf_dir):
    return pq.read_schema(os.path.join(sf_dir("sf0.001"), "texts.parquet"))


@pytest.fixture()
def feed_schema(sf_dir):
    return pq.read_schema(os.path.join(sf_dir("sf0.001"), "feed_lines.parquet"))


@pytest.mark.parametrize("fold_after", [2, 16])
def test_index_equals_one_built_from_scratch_after_every_load(spark, scratch, texts_schema, monkeypatch, fold_after):
    monkeypatch.setattr(storage, "FOLD_AFTER", fold_after)
    data_dir, work, pick = os.path.join(scratch, "data"), os.path.join(scratch, "work"), random.Random(4)
    table = os.path.join(data_dir, "texts.parquet")
    bodies = ["Tide, tide\n\nlow-tide tide", "gull\r\ngull pier", "", None, "* * *", "pier\n" * 3 + "Gull"]
    loads = [
        {"text_id": k, "path": f"/p{k % 4}", "loaded_at": NOON + dt.timedelta(hours=pick.randint(0, 5)), "body": pick.choice(bodies)}
        for k in range(16)
    ]
    for k in range(0, 16, 4):  # a new load may be older than the current one, and copies may come again later
        deliver(table, loads[k : k + 4] + pick.choices(loads[: k + 4], k=2), texts_schema)
        found = current_search_index(spark, data_dir, work)
        con = duckdb.connect()
        con.execute(f"CREATE VIEW texts AS SELECT * FROM read_parquet('{table}/*.parquet')")
        assert_same(found, con, revisions.CURRENT_SEARCH_INDEX_SQL)
    assert (SearchIndex(work).table.folded.latest() is not None) == (fold_after == 2)


def line(k: int, minutes: float, text: str | None = "a b", source: int = 1, late: float = 0) -> dict:
    written = NOON + dt.timedelta(minutes=minutes)
    return {
        "line_id": k, "source_id": source, "line_no": k, "line": text, "written_at": written,
        "received_at": written + dt.timedelta(minutes=late),
    }


def sessions(df) -> list:
    start = NOON.replace(tzinfo=None)
    return sorted(
        (r.source_id, (r.started_at - start).total_seconds() / 60, (r.ended_at - start).total_seconds() / 60, r.lines, r.words)
        for r in df.selectExpr("source_id", "started_at", "ended_at", "lines", "words").collect()
    )


def test_late_lines_lengthen_and_join_sessions(spark, scratch, feed_schema):
    data_dir, work = os.path.join(scratch, "data"), os.path.join(scratch, "work")
    table = os.path.join(data_dir, "feed_lines.parquet")
    run = lambda: sessions(feed_stream.feed_source_sessions(spark, data_dir, work))
    deliver(table, [line(1, 0), line(2, 30, None), line(3, 90.5, "x"), line(4, 0, source=2), line(1, 0)], feed_schema)
    assert run() == [(1, 0, 30, 2, 2), (1, 90.5, 90.5, 1, 1), (2, 0, 0, 1, 2)]
    deliver(table, [line(5, 61, "late", late=600), line(3, 90.5, "x")], feed_schema)
    assert run() == [(1, 0, 30, 2, 2), (1, 61, 90.5, 2, 2), (2, 0, 0, 1, 2)]
    deliver(table, [line(6, 45, "", late=700), line(7, -800, late=900)], feed_schema)
    assert run() == [(1, -800, -800, 1, 2), (1, 0, 90.5, 5, 4), (2, 0, 0, 1, 2)]


def test_an_hour_is_appended_once_when_it_is_final(spark, scratch, feed_schema):
    data_dir, work = os.path.join(scratch, "data"), os.path.join(scratch, "work")
    table, windows = os.path.join(data_dir, "feed_lines.parquet"), HourlyWindows(work)
    stored = lambda: sorted((r.window_start.hour, r.word, r.cnt, r.correction) for r in windows.final.read(spark).where("word IS NOT NULL").collect())
    result = lambda: sorted((r.window_start.hour, r.word, r.cnt) for r in feed_stream.feed_hourly_word_counts(spark, data_dir, work).collect())
    noon = spark.sql("SELECT timestamp'2026-03-01T12:00:00Z'").first()[0].hour
    deliver(table, [line(1, 5), line(2, 50)], feed_schema)
    assert result() == [(noon, "a", 2), (noon, "b", 2)] and stored() == []
    deliver(table, [line(3, 55, "a", late=60), line(4, 119)], feed_schema)
    assert result() == [(noon, "a", 3), (noon, "b", 2), (noon + 1, "a", 1), (noon + 1, "b", 1)] and stored() == []
    deliver(table, [line(5, 121, "c")], feed_schema)
    assert result()[-1] == (noon + 2, "c", 1)
    final = [(noon, "a", 3, False), (noon, "b", 2, False)]
    assert stored() == final
    deliver(table, [line(6, 10, "a")], feed_schema)  # in time by its own clock, but delivered out of order
    assert result()[0] == (noon, "a", 4)
    assert stored() == sorted([*final, (noon, "a", 1, True)])


def test_running_counts_are_current_after_every_micro_batch(spark, scratch, feed_schema, monkeypatch):
    monkeypatch.setattr(storage, "FOLD_AFTER", 3)
    data_dir, work = os.path.join(scratch, "data"), os.path.join(scratch, "work")
    for k in range(8):
        deliver(os.path.join(data_dir, "feed_lines.parquet"), [line(k, k), line(max(k - 1, 0), max(k - 1, 0))], feed_schema)
        counts = feed_stream.feed_word_counts(spark, data_dir, work)
        assert sorted(map(tuple, counts.collect())) == [("a", k + 1), ("b", k + 1)]
    assert VersionedTable(f"{work}/table/folded").versions() == [2, 5]


def test_a_replayed_micro_batch_changes_nothing(spark, scratch, monkeypatch):
    monkeypatch.setattr(storage, "FOLD_AFTER", 2)
    table = FoldedTable(scratch + "/t", "word string, cnt long", lambda parts: feed_stream.add_up(parts, "word"))
    part = spark.createDataFrame([("a", 1)], "word string, cnt long")
    for epoch in (0, 1, 1, 2, 2, 3):
        table.write(part, epoch)
    assert [tuple(r) for r in table.read(spark).collect()] == [("a", 4)]
    assert [tuple(r) for r in table.read(spark, below=1).collect()] == [("a", 1)]


def test_word_counts_replace_an_earlier_result(spark, sf_dir, scratch):
    output = os.path.join(scratch, "counts")
    for folder in ("sf0.001", "odd"):
        assert_same(corpus.corpus_word_counts(spark, sf_dir(folder), output), duck(sf_dir(folder)), corpus.CORPUS_WORD_COUNTS_SQL)
    assert VersionedTable(output).versions() == [0, 1]
    assert_same(VersionedTable(output).read(spark), duck(sf_dir("odd")), corpus.CORPUS_WORD_COUNTS_SQL)


def test_paths_with_a_scheme_never_fall_back_to_local_disk(scratch):
    assert storage.is_file(f"file:{scratch}") is False and storage._folders(f"file:{scratch}/none") == []
    with pytest.raises(Exception, match="No FileSystem for scheme"):
        storage.is_file("nosuchstore://bucket/x")
    with pytest.raises(Exception):
        VersionedTable("nosuchstore:/x").latest()


@pytest.mark.parametrize("job,sql", [
    (current_search_index, revisions.CURRENT_SEARCH_INDEX_SQL),
    (feed_stream.feed_source_sessions, feed.FEED_SOURCE_SESSIONS_SQL),
    (feed_stream.feed_unknown_words, feed.FEED_UNKNOWN_WORDS_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_whole_table_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir("odd")), duck(sf_dir("odd")), sql)
