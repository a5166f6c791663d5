"""Batch jobs over the line feed (``feed_lines``, ``sources``).

These read the feed as a table.  The continuously running versions --
deduplicated sinks, running counts, hourly windows with late-line
quarantine -- are in :mod:`wordtally.streaming.feed`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.functions.text import utc_day
from wordtally.operators.counts import word_counts
from wordtally.operators.feed import distinct_lines, feed_words, with_window
from wordtally.operators.ranking import global_positions, top_counts_per_group, top_k_per_group
from wordtally.sources.tables import read_table

TOP_K = 15

# Reference SQL (DuckDB): one row per line_id, cleaned, tokenized, words.
FEED_CTES = r"""
WITH f AS (
  SELECT * FROM feed_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1
), clean AS (
  SELECT *, lower(trim(regexp_replace(regexp_replace(line, '[^A-Za-z0-9 ]+', '', 'g'), ' {2,}', ' ', 'g'))) AS cl
  FROM f
), tokens AS (
  SELECT line_id, source_id, line_no, written_at, received_at, unnest(string_split(cl, ' ')) AS token
  FROM clean WHERE cl IS NOT NULL
), words AS (
  SELECT line_id, source_id, line_no, written_at, received_at, token AS word FROM tokens WHERE token <> ''
), hw AS (
  SELECT *, time_bucket(INTERVAL 1 HOUR, written_at) AS window_start FROM words
), accepted AS (
  SELECT * FROM hw WHERE received_at <= window_start + INTERVAL 2 HOUR
)
"""


def _lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """``line_id, columns...``, one row per ``line_id``; only those columns are read."""
    return distinct_lines(read_table(spark, data_dir, "feed_lines"), columns)


FEED_DAILY_WORD_COUNTS_SQL = FEED_CTES + """
SELECT (written_at AT TIME ZONE 'UTC')::DATE AS day, word, count(*)::BIGINT AS cnt FROM words GROUP BY 1, 2
"""


def feed_daily_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``day, word, cnt``: word counts per UTC day of writing, late lines included."""
    lines = _lines(spark, data_dir, "written_at", "line").withColumn("day", utc_day("written_at"))
    return word_counts(feed_words(lines, keep=["day"]), by=["day"])


FEED_SOURCE_TOP_WORDS_SQL = FEED_CTES + """
SELECT source_id, rank, word, cnt FROM (
  SELECT source_id, word, count(*)::BIGINT AS cnt,
         row_number() OVER (PARTITION BY source_id ORDER BY count(*) DESC, word)::BIGINT AS rank
  FROM words GROUP BY source_id, word
) WHERE rank <= 15
"""


def feed_source_top_words(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """``source_id, rank, word, cnt``: the ``k`` most frequent words of each source."""
    counts = word_counts(feed_words(_lines(spark, data_dir, "source_id", "line"), keep=["source_id"]), by=["source_id"])
    return top_counts_per_group(counts, ["source_id"], k)


FEED_WORDS_PER_SOURCE_SQL = FEED_CTES + """
SELECT f.source_id, count(*)::BIGINT AS lines,
       coalesce(max(w.words), 0)::BIGINT AS words, coalesce(max(w.distinct_words), 0)::BIGINT AS distinct_words,
       min(f.written_at) AS first_written, max(f.written_at) AS last_written
FROM f LEFT JOIN (
  SELECT source_id, count(*) AS words, count(DISTINCT word) AS distinct_words FROM words GROUP BY source_id
) w USING (source_id)
GROUP BY f.source_id
"""


def feed_words_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """``source_id, lines, words, distinct_words, first_written, last_written``.

    Line figures come from one aggregate over lines; word figures from a
    per-(source, word) count, so no distinct-count state holds a hot
    source's whole vocabulary in one task.
    """
    lines = _lines(spark, data_dir, "source_id", "written_at", "line")
    per_source = lines.groupBy("source_id").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"),
    )
    vocab = word_counts(feed_words(lines, keep=["source_id"]), by=["source_id"]).groupBy("source_id").agg(
        F.sum("cnt").cast("long").alias("words"), F.count(F.lit(1)).cast("long").alias("distinct_words")
    )
    zero = F.lit(0).cast("long")
    return per_source.join(vocab, "source_id", "left").select(
        "source_id",
        "lines",
        F.coalesce("words", zero).alias("words"),
        F.coalesce("distinct_words", zero).alias("distinct_words"),
        "first_written",
        "last_written",
    )


FEED_NUMBERED_LINES_SQL = """
WITH f AS (SELECT * FROM feed_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1)
SELECT line_id, source_id, line_no,
       (row_number() OVER (PARTITION BY source_id ORDER BY line_no) - 1)::BIGINT AS idx
FROM f
"""


def feed_numbered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, source_id, line_no, idx``: gap-free 0-based index within each source.

    A single source may write a large share of all lines, so lines are not
    grouped by source.  Instead every line gets its global position in
    (source_id, line_no) order from range partitions, and each source's
    smallest position -- one row per source -- is subtracted.
    """
    keys = _lines(spark, data_dir, "source_id", "line_no")
    placed = global_positions(keys, [F.col("source_id").asc(), F.col("line_no").asc()], out="_pos")
    firsts = placed.groupBy("source_id").agg(F.min("_pos").alias("_first"))
    return placed.join(firsts, "source_id").select(
        "line_id", "source_id", "line_no", (F.col("_pos") - F.col("_first")).alias("idx")
    )


FEED_TRENDING_WORDS_SQL = FEED_CTES + """
, c AS (SELECT (written_at AT TIME ZONE 'UTC')::DATE AS day, word, count(*) AS cnt FROM words GROUP BY ALL),
g AS (
  SELECT c.day, c.word, c.cnt, coalesce(p.cnt, 0) AS prev_cnt
  FROM c LEFT JOIN c p ON p.word = c.word AND p.day = c.day - 1
  WHERE c.day - 1 IN (SELECT (written_at AT TIME ZONE 'UTC')::DATE FROM f)
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY (cnt + 1) / (prev_cnt + 1)::DOUBLE DESC, cnt DESC, word)::BIGINT AS rank,
       word, cnt::BIGINT AS cnt, prev_cnt::BIGINT AS prev_cnt
FROM g WHERE cnt > prev_cnt QUALIFY rank <= 15
"""


def feed_trending_words(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """``day, rank, word, cnt, prev_cnt``: per UTC day, the ``k`` words that grew most against the day before.

    Growth is ``(cnt + 1) / (prev_cnt + 1)``.  Each day's counts are also passed
    on to the next day, where they meet that day's own in one sum; no join of
    counts is needed.  Days without a line on the day before are left out.
    """
    lines = _lines(spark, data_dir, "written_at", "line").withColumn("day", utc_day("written_at"))
    counts = word_counts(feed_words(lines, keep=["day"]), by=["day"])
    zero = F.lit(0).cast("long")
    both = counts.withColumn("prev_cnt", zero).unionByName(
        counts.select(F.date_add("day", 1).alias("day"), "word", zero.alias("cnt"), F.col("cnt").alias("prev_cnt"))
    )
    grown = both.groupBy("day", "word").agg(F.sum("cnt").alias("cnt"), F.sum("prev_cnt").alias("prev_cnt"))
    after = read_table(spark, data_dir, "feed_lines").select(F.date_add(utc_day("written_at"), 1).alias("day")).distinct()
    growth = (F.col("cnt") + 1) / (F.col("prev_cnt") + 1)
    order = [growth.desc(), F.col("cnt").desc(), F.col("word").asc()]
    best = top_k_per_group(grown.where("cnt > prev_cnt").join(after, "day", "left_semi"), ["day"], k, order)
    return best.select("day", "rank", "word", "cnt", "prev_cnt")


FEED_SOURCE_VOCABULARY_GROWTH_SQL = FEED_CTES + """
, d AS (SELECT DISTINCT source_id, (written_at AT TIME ZONE 'UTC')::DATE AS day FROM f),
n AS (
  SELECT source_id, day, count(*) AS n FROM (
    SELECT source_id, word, min((written_at AT TIME ZONE 'UTC')::DATE) AS day FROM words GROUP BY source_id, word
  ) GROUP BY source_id, day
)
SELECT source_id, day, coalesce(n, 0)::BIGINT AS new_words,
       (sum(coalesce(n, 0)) OVER (PARTITION BY source_id ORDER BY day))::BIGINT AS vocabulary
FROM d LEFT JOIN n USING (source_id, day)
"""


def feed_source_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """``source_id, day, new_words, vocabulary``: words first seen in a source on each day it wrote, and all so far.

    First days and days of writing do not change when lines are delivered
    twice, so copies stay in.  Days without a new word come from the lines, as
    rows without a word.
    """
    lines = read_table(spark, data_dir, "feed_lines").select("source_id", utc_day("written_at").alias("day"), "line")
    firsts = feed_words(lines, keep=["source_id", "day"]).groupBy("source_id", "word").agg(F.min("day").alias("day"))
    written = lines.select("source_id", F.lit(0).cast("long").alias("_new"), "day").distinct()
    per_day = firsts.select("source_id", F.lit(1).cast("long").alias("_new"), "day").unionByName(written)
    so_far = Window.partitionBy("source_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        per_day.groupBy("source_id", "day")
        .agg(F.sum("_new").alias("new_words"))
        .withColumn("vocabulary", F.sum("new_words").over(so_far))
    )


FEED_SOURCE_SESSIONS_SQL = FEED_CTES + """
, counted AS (SELECT f.line_id, f.source_id, f.written_at, count(w.word) AS n
  FROM f LEFT JOIN words w USING (line_id) GROUP BY ALL),
starts AS (
  SELECT *, CASE WHEN written_at <= lag(written_at) OVER p + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new FROM counted
  WINDOW p AS (PARTITION BY source_id ORDER BY written_at, line_id)
), numbered AS (SELECT *, sum(new) OVER (PARTITION BY source_id ORDER BY written_at, line_id) AS session FROM starts)
SELECT source_id, min(written_at) AS started_at, max(written_at) AS ended_at, count(*)::BIGINT AS lines, sum(n)::BIGINT AS words
FROM numbered GROUP BY source_id, session
"""

FEED_UNKNOWN_WORDS_SQL = FEED_CTES + r"""
, corpus AS (
  SELECT DISTINCT unnest(regexp_split_to_array(lower(regexp_replace(body, '[^A-Za-z0-9 \r\n]+', '', 'g')), '[ \r\n]+')) AS word
  FROM texts
)
SELECT word, count(*)::BIGINT AS cnt, count(DISTINCT source_id)::BIGINT AS sources, min(written_at) AS first_written
FROM words WHERE word NOT IN (SELECT word FROM corpus WHERE word IS NOT NULL) GROUP BY word
"""


SOURCE_KIND_TOP_WORDS_SQL = FEED_CTES + """
SELECT kind, rank, word, cnt FROM (
  SELECT s.kind, w.word, count(*)::BIGINT AS cnt,
         row_number() OVER (PARTITION BY s.kind ORDER BY count(*) DESC, w.word)::BIGINT AS rank
  FROM words w LEFT JOIN sources s USING (source_id) GROUP BY s.kind, w.word
) WHERE rank <= 15
"""


def source_kind_top_words(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """``kind, rank, word, cnt``: top words per kind of source (NULL kind for unknown sources).

    Words are counted per (source, word) before the join, so the join with
    ``sources`` sees one row per source and word instead of one per
    occurrence.
    """
    per_source = word_counts(feed_words(_lines(spark, data_dir, "source_id", "line"), keep=["source_id"]), by=["source_id"])
    kinds = read_table(spark, data_dir, "sources").select("source_id", "kind")
    per_kind = per_source.join(kinds, "source_id", "left").groupBy("kind", "word").agg(
        F.sum("cnt").cast("long").alias("cnt")
    )
    return top_counts_per_group(per_kind, ["kind"], k)


FEED_MOST_COMMON_WORDS_SQL = FEED_CTES + """
SELECT row_number() OVER (ORDER BY cnt DESC, word)::BIGINT AS rank, word, cnt FROM (
  SELECT word, count(*)::BIGINT AS cnt FROM words GROUP BY word
) ORDER BY cnt DESC, word LIMIT 15
"""

FEED_WORD_COUNTS_SQL = FEED_CTES + "SELECT word, count(*)::BIGINT AS cnt FROM words GROUP BY word"

FEED_HOURLY_WORD_COUNTS_SQL = FEED_CTES + """
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, word, count(*)::BIGINT AS cnt
FROM accepted GROUP BY window_start, word
"""

FEED_HOURLY_VOCABULARY_SQL = FEED_CTES + """
, acc_lines AS (
  SELECT DISTINCT time_bucket(INTERVAL 1 HOUR, written_at) AS window_start FROM f
  WHERE received_at <= time_bucket(INTERVAL 1 HOUR, written_at) + INTERVAL 2 HOUR
)
SELECT l.window_start, coalesce(count(a.word), 0)::BIGINT AS words, count(DISTINCT a.word)::BIGINT AS distinct_words
FROM acc_lines l LEFT JOIN accepted a USING (window_start) GROUP BY l.window_start
"""

FEED_LATE_LINES_SQL = """
WITH f AS (SELECT * FROM feed_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1)
SELECT line_id, source_id, line_no, written_at, received_at FROM f
WHERE received_at > time_bucket(INTERVAL 1 HOUR, written_at) + INTERVAL 2 HOUR
"""

FEED_CLEAN_LINES_SQL = FEED_CTES + "SELECT line_id, source_id, line_no, cl AS line FROM clean"

FEED_DEDUP_LINES_SQL = """
SELECT line_id, source_id, line_no, line, written_at, received_at
FROM feed_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1
"""


def hourly_vocabulary(lines: DataFrame) -> DataFrame:
    """``window_start, words, distinct_words`` per window holding an accepted line."""
    accepted = with_window(lines).where(~F.col("late"))
    windows = accepted.select("window_start").distinct()
    per_word = word_counts(feed_words(accepted, keep=["window_start"]), by=["window_start"])
    vocab = per_word.groupBy("window_start").agg(
        F.sum("cnt").cast("long").alias("words"), F.count(F.lit(1)).cast("long").alias("distinct_words")
    )
    zero = F.lit(0).cast("long")
    return windows.join(vocab, "window_start", "left").select(
        "window_start", F.coalesce("words", zero).alias("words"), F.coalesce("distinct_words", zero).alias("distinct_words")
    )
