"""Structured Streaming jobs over the live line feed.

Every job reads ``feed_lines`` as a file stream and counts each line once,
in whatever order lines arrive and wherever the job is stopped and started.

* **Copies.**  Each micro-batch records the ids of the lines it took in a
  log.  Later micro-batches leave those lines out.  Copies of a line share
  ``received_at``, so a micro-batch reads only the part of the log that its
  own arrival times span: a few small files, and some row groups of a large one.
* **Results add up.**  A micro-batch adds what its new lines bring: rows,
  counts, sessions or sketches.  Tables of counts and sessions are current after
  every micro-batch; their parts are folded together now and then.
* **Hours are final once.**  Counts of an hour are kept aside until every line
  that may still count has arrived, and are then appended once.  If lines arrive
  out of order after that, what they add is appended as a correction.
* **Late lines** are told by their own timestamps, not by processing order.

The ``feed_*`` functions taking ``(spark, data_dir)`` run a job to the end of
the available input (``availableNow``) and return its result.  With the same
``work`` folder, the next call goes on where the last one stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtally.functions.text import clean_line, line_words
from wordtally.operators.corpus import words
from wordtally.operators.counts import distinct_values, word_counts
from wordtally.operators.feed import (
    ALLOWED_LATENESS,
    WINDOW,
    distinct_lines,
    feed_words,
    line_sessions,
    merge_sessions,
    with_window,
)
from wordtally.operators.ranking import top_counts
from wordtally.sources.tables import read_table, spread
from wordtally.streaming.sources import stream_table
from wordtally.streaming.storage import EpochLog, FoldedTable, VersionedTable
from wordtally.work import ensure_checkpoint_dir, job_dir

# Each window's sketch has 2^16 registers: a standard error of about 0.4 %.
SKETCH_BITS = 16

SEEN_SCHEMA = "line_id long, received_micros long"
LINE_SCHEMA = "line_id long, source_id long, line_no long, line string, written_at timestamp, received_at timestamp"
CLEAN_SCHEMA = "line_id long, source_id long, line_no long, line string"
LATE_SCHEMA = "line_id long, source_id long, line_no long, written_at timestamp, received_at timestamp"
WINDOW_SCHEMA = "window_start timestamp, word string, cnt long"
SKETCH_SCHEMA = "window_start timestamp, sketch binary"
COUNTS_SCHEMA = "word string, cnt long"
SESSION_SCHEMA = "source_id long, started_at timestamp, ended_at timestamp, lines long, words long"
UNKNOWN_SCHEMA = "word string, source_id long, cnt long, first_written timestamp"


# ------------------------------------------------- what new lines add to a result


def cleaned(lines: DataFrame) -> DataFrame:
    """``line_id, source_id, line_no, line`` with the line cleaned (NULL stays NULL)."""
    return lines.select("line_id", "source_id", "line_no", clean_line("line").alias("line"))


def late(lines: DataFrame) -> DataFrame:
    """Lines received more than an hour after their window's end."""
    return with_window(lines).where(F.col("late")).select(
        "line_id", "source_id", "line_no", "written_at", "received_at"
    )


def accepted(lines: DataFrame) -> DataFrame:
    """Lines that came in time for their window, with ``window_start``."""
    return with_window(lines).where(~F.col("late"))


def hourly_windows(lines: DataFrame) -> DataFrame:
    """``window_start, word, cnt`` over accepted lines.

    Besides one row per word, each window carries one row with a NULL word
    whose ``cnt`` is its number of accepted lines, so windows whose lines
    hold no word are still recorded.
    """
    items = F.concat(
        F.array(F.lit(None).cast("string")),
        F.coalesce(line_words("line"), F.array().cast("array<string>")),
    )
    exploded = accepted(lines).select("window_start", F.explode(items).alias("word"))
    return exploded.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("cnt"))


def hourly_sketches(lines: DataFrame) -> DataFrame:
    """``window_start, sketch``: a HyperLogLog sketch of the words of each window."""
    words = feed_words(accepted(lines), keep=["window_start"])
    return words.groupBy("window_start").agg(F.hll_sketch_agg("word", SKETCH_BITS).alias("sketch"))


# ------------------------------------------------------------------- runners


def add_up(parts: DataFrame, *keys: str) -> DataFrame:
    """``keys..., cnt``: the sum of all parts of each count."""
    return parts.groupBy(*keys).agg(F.sum("cnt").alias("cnt"))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def take_new_lines(seen: FoldedTable, batch: DataFrame, epoch: int) -> DataFrame:
    """One row per line of ``batch`` that no earlier micro-batch has taken."""
    spark = batch.sparkSession
    arrival = F.unix_micros("received_at")
    first, last = batch.agg(F.min(arrival), F.max(arrival)).first()
    earlier = seen.read(spark, below=epoch).where(
        F.col("received_micros").between(F.lit(first), F.lit(last)) | F.col("received_micros").isNull()
    )
    lines = distinct_lines(batch, [c for c in batch.columns if c != "line_id"])
    return lines.join(earlier.select("line_id"), "line_id", "left_anti")


def start_job(
    lines: DataFrame, add: Callable[[DataFrame, int], None], folder: str, trigger: dict | None = None
) -> StreamingQuery:
    """Call ``add(new lines, epoch)`` for every micro-batch.

    What ``add`` writes must follow from the new lines and from what earlier
    micro-batches wrote.  Then one that is replayed after a stop changes nothing.
    """
    seen = FoldedTable(f"{folder}/seen", SEEN_SCHEMA, lambda parts: parts, sort=["received_micros"])

    def each(batch: DataFrame, epoch: int) -> None:
        fresh = take_new_lines(seen, batch, epoch).persist()
        try:
            add(fresh, epoch)
            seen.write(fresh.select("line_id", F.unix_micros("received_at").alias("received_micros")), epoch)
        finally:
            fresh.unpersist()

    writer = lines.writeStream.foreachBatch(each).option("checkpointLocation", f"{folder}/checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_job(
    spark: SparkSession,
    data_dir: str,
    name: str,
    build: Callable[[DataFrame], DataFrame],
    schema: str,
    work: str | None = None,
    fold: Callable[[DataFrame], DataFrame] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Add ``build(new lines)`` of every micro-batch to a table, to the end of the feed; return the table.

    With ``fold`` it is a :class:`FoldedTable`, otherwise a log of all rows added.
    """
    folder = (work or job_dir(spark, name)).rstrip("/")
    table = FoldedTable(f"{folder}/table", schema, fold) if fold else EpochLog(f"{folder}/table", schema)
    lines = stream_table(spark, data_dir, "feed_lines", max_files_per_trigger)
    run_to_end(start_job(lines, lambda fresh, epoch: table.write(build(fresh), epoch), folder))
    return table.read(spark).drop("epoch")


class HourlyWindows:
    """Word counts per hour of writing, appended to a table once the hour is final.

    ``final`` holds each hour's counts (see :func:`hourly_windows`), and marks
    what lines arriving out of order have added since.  ``open`` holds the hours
    that may still grow, and ``clock`` the latest arrival.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self.final = EpochLog(f"{self.folder}/final", f"{WINDOW_SCHEMA}, correction boolean")
        self.open = VersionedTable(f"{self.folder}/open")
        self.clock = VersionedTable(f"{self.folder}/clock")

    def add(self, fresh: DataFrame, epoch: int) -> None:
        spark = fresh.sparkSession
        before = self.clock.read_below(spark, epoch, "micros long")
        arrived = before.unionByName(fresh.select(F.unix_micros("received_at").alias("micros")))
        self.clock.write(arrived.agg(F.max("micros").alias("micros")), epoch)
        latest = F.coalesce(F.max("micros"), F.lit(-(2**62)))
        then = before.agg(latest).first()[0]
        now = self.clock.read(spark, epoch, "micros long").agg(latest).first()[0]
        deadline = F.unix_micros(F.col("window_start") + F.expr(WINDOW) + F.expr(ALLOWED_LATENESS))
        counts = self.open.read_below(spark, epoch, WINDOW_SCHEMA).unionByName(hourly_windows(fresh))
        counts = add_up(counts, "window_start", "word").persist()
        try:
            self.final.write(counts.where(deadline < now).withColumn("correction", deadline < then), epoch)
            self.open.write(counts.where(deadline >= now), epoch)
        finally:
            counts.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """All hours so far, those still open included."""
        final = self.final.read(spark).select("window_start", "word", "cnt")
        return add_up(final.unionByName(self.open.read(spark, schema=WINDOW_SCHEMA)), "window_start", "word")


# ------------------------------------------------------------ feed_* jobs


def feed_dedup_lines(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Every distinct line written once to a table, all columns as given."""
    columns = [c.split()[0] for c in LINE_SCHEMA.split(", ")]
    return run_job(spark, data_dir, "feed_dedup_lines", lambda s: s.select(columns), LINE_SCHEMA, work)


def feed_clean_lines(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """``line_id, source_id, line_no, line``: each distinct line cleaned, appended once."""
    return run_job(spark, data_dir, "feed_clean_lines", cleaned, CLEAN_SCHEMA, work)


def feed_late_lines(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Quarantine table of lines that arrived too late for their hourly window."""
    return run_job(spark, data_dir, "feed_late_lines", late, LATE_SCHEMA, work)


def feed_hourly_windows(
    spark: SparkSession, data_dir: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the hourly window job; return the counts of all hours (see :class:`HourlyWindows`)."""
    windows = HourlyWindows(work or job_dir(spark, "feed_hourly_windows"))
    lines = stream_table(spark, data_dir, "feed_lines", max_files_per_trigger)
    run_to_end(start_job(lines, windows.add, windows.folder))
    return windows.read(spark)


def feed_hourly_word_counts(
    spark: SparkSession, data_dir: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """``window_start, window_end, word, cnt`` per hour of writing, late lines dropped."""
    windows = feed_hourly_windows(spark, data_dir, work, max_files_per_trigger)
    return windows.where(F.col("word").isNotNull()).select(
        "window_start", (F.col("window_start") + F.expr(WINDOW)).alias("window_end"), "word", "cnt"
    )


def feed_hourly_vocabulary(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """``window_start, words, distinct_words`` per hour holding an accepted line."""
    return feed_hourly_windows(spark, data_dir, work).groupBy("window_start").agg(
        F.coalesce(F.sum(F.when(F.col("word").isNotNull(), F.col("cnt"))), F.lit(0)).cast("long").alias("words"),
        F.count("word").cast("long").alias("distinct_words"),
    )


def feed_hourly_distinct_words_approx(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """``window_start, distinct_estimate``: estimated distinct words per hour."""
    parts = run_job(spark, data_dir, "feed_hourly_distinct_words_approx", hourly_sketches, SKETCH_SCHEMA, work)
    return parts.groupBy("window_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("distinct_estimate")
    )


def feed_word_counts(
    spark: SparkSession, data_dir: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """``word, cnt`` over the distinct lines of the feed so far, late lines included."""
    return run_job(
        spark, data_dir, "feed_word_counts", lambda s: word_counts(feed_words(s)), COUNTS_SCHEMA, work,
        lambda parts: add_up(parts, "word"), max_files_per_trigger,
    )


def feed_most_common_words(spark: SparkSession, data_dir: str, work: str | None = None, k: int = 15) -> DataFrame:
    """``rank, word, cnt``: the ``k`` most frequent words of the feed, from the running counts."""
    return top_counts(feed_word_counts(spark, data_dir, work), k)


def feed_source_sessions(
    spark: SparkSession, data_dir: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """``source_id, started_at, ended_at, lines, words``: bursts of lines with no pause of over 30 minutes.

    New lines make sessions of their own, which then merge with the stored ones
    that they overlap, lengthen or connect.
    """
    return run_job(
        spark, data_dir, "feed_source_sessions", line_sessions, SESSION_SCHEMA, work, merge_sessions, max_files_per_trigger
    )


def feed_unknown_words(
    spark: SparkSession, data_dir: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """``word, cnt, sources, first_written``: words of the feed that no text of the corpus holds.

    The table keeps one row per word and source.  Words that the corpus has
    gained since an earlier call are left out of the result.
    """
    texts = read_table(spark, data_dir, "texts")
    ensure_checkpoint_dir(spark)
    known = distinct_values(words(spread(texts))).checkpoint()

    def unknown(lines: DataFrame) -> DataFrame:
        each = feed_words(lines, keep=["source_id", "written_at"]).groupBy("word", "source_id")
        found = each.agg(F.count(F.lit(1)).alias("cnt"), F.min("written_at").alias("first_written"))
        return found.join(known, "word", "left_anti").select("word", "source_id", "cnt", "first_written")

    def fold(parts: DataFrame) -> DataFrame:
        sums = F.sum("cnt").alias("cnt"), F.min("first_written").alias("first_written")
        return parts.groupBy("word", "source_id").agg(*sums)

    table = run_job(
        spark, data_dir, "feed_unknown_words", unknown, UNKNOWN_SCHEMA, work, fold, max_files_per_trigger
    )
    return table.join(known, "word", "left_anti").groupBy("word").agg(
        F.sum("cnt").alias("cnt"), F.count(F.lit(1)).alias("sources"), F.min("first_written").alias("first_written")
    )
