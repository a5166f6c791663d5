"""Batch jobs about loads and revisions of text files, and checked loading.

A path may be loaded several times; its loads are its distinct ``text_id``s
ordered by ``loaded_at``, then ``text_id``; the last one is current.  The
continuously updated versions of the current-file jobs are in
:mod:`wordtally.streaming.texts`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.functions.text import utc_day
from wordtally.operators.corpus import distinct_rows, last_rows, with_few, words
from wordtally.operators.counts import word_counts
from wordtally.plans.corpus import CORPUS_CTES
from wordtally.sources.tables import TEXTS, read_table
from wordtally.work import job_dir

CURRENT_ROW = "SELECT * FROM texts QUALIFY row_number() OVER (PARTITION BY path ORDER BY loaded_at DESC, text_id DESC) = 1"
DEDUP_ROW = "SELECT * FROM texts QUALIFY row_number() OVER (PARTITION BY text_id) = 1"

CURRENT_TEXTS_SQL = """
WITH d AS (SELECT DISTINCT path, text_id, loaded_at FROM texts),
r AS (
  SELECT path, text_id, loaded_at,
         row_number() OVER (PARTITION BY path ORDER BY loaded_at DESC, text_id DESC) AS rn,
         count(*) OVER (PARTITION BY path) AS loads
  FROM d
)
SELECT path, text_id, loaded_at, loads::BIGINT AS loads FROM r WHERE rn = 1
"""

CURRENT_SEARCH_INDEX_SQL = CORPUS_CTES.replace(DEDUP_ROW, CURRENT_ROW) + """
SELECT word, path, text_id, count(*)::BIGINT AS cnt, list_sort(list(DISTINCT line_no::BIGINT)) AS line_nos
FROM words GROUP BY word, path, text_id
"""

CURRENT_CORPUS_WORD_COUNTS_SQL = CORPUS_CTES.replace(DEDUP_ROW, CURRENT_ROW) + "SELECT word, cnt FROM counts"


def current_texts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, text_id, loaded_at, loads`` computed from the whole table at once.

    Only ``path, text_id, loaded_at`` are read; loads are counted per
    (path, text_id) with partial aggregates, so a path loaded very often never
    gathers its rows in one place.
    """
    loads = read_table(spark, data_dir, "texts").groupBy("path", "text_id").agg(F.max("loaded_at").alias("loaded_at"))
    per_path = loads.groupBy("path").agg(
        F.count(F.lit(1)).cast("long").alias("loads"),
        F.max(F.struct("loaded_at", "text_id")).alias("cur"),
    )
    return per_path.select("path", F.col("cur.text_id").alias("text_id"), F.col("cur.loaded_at").alias("loaded_at"), "loads")


TEXT_REVISION_WORD_CHANGES_SQL = CORPUS_CTES + """
, loads AS (
  SELECT path, text_id, row_number() OVER (PARTITION BY path ORDER BY loaded_at DESC, text_id DESC) AS rn FROM t
), pick AS (
  SELECT path, max(CASE WHEN rn = 1 THEN text_id END) AS new_id, max(CASE WHEN rn = 2 THEN text_id END) AS old_id
  FROM loads GROUP BY path HAVING count(*) >= 2
), c AS (
  SELECT text_id, word, count(*) AS cnt FROM words GROUP BY text_id, word
), o AS (
  SELECT p.path, c.word, c.cnt FROM pick p JOIN c ON c.text_id = p.old_id
), n AS (
  SELECT p.path, c.word, c.cnt FROM pick p JOIN c ON c.text_id = p.new_id
)
SELECT coalesce(o.path, n.path) AS path, coalesce(o.word, n.word) AS word,
       coalesce(o.cnt, 0)::BIGINT AS old_cnt, coalesce(n.cnt, 0)::BIGINT AS new_cnt
FROM o FULL JOIN n ON o.path = n.path AND o.word = n.word
WHERE coalesce(o.cnt, 0) <> coalesce(n.cnt, 0)
"""


def text_revision_word_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, word, old_cnt, new_cnt`` for paths loaded twice or more, where counts differ.

    The last two loads of each path are picked from one row per load
    (``path, text_id, loaded_at`` only) with a top-2 window that Spark limits
    per task before shuffling.  Only those texts are then read and counted, per
    (path, word), and the two sides are compared with a full outer join.
    """
    texts = read_table(spark, data_dir, "texts")
    order = Window.partitionBy("path").orderBy(F.col("loaded_at").desc(), F.col("text_id").desc())
    loads = texts.select("path", "text_id", "loaded_at").distinct()
    last_two = loads.withColumn("rn", F.row_number().over(order)).where(F.col("rn") <= 2)
    multi = last_two.groupBy("path").agg(F.max("rn").alias("n")).where(F.col("n") >= 2).select("path")
    picked = last_two.join(multi, "path", "left_semi").select("text_id", "rn")
    chosen = with_few(last_rows(texts, "text_id", ["text_id", "path", "body"]), picked, "text_id")
    counts = word_counts(words(chosen, keep=["path", "rn"]), by=["path", "rn"])
    new = counts.where(F.col("rn") == 1).select("path", "word", F.col("cnt").alias("new_cnt"))
    old = counts.where(F.col("rn") == 2).select("path", "word", F.col("cnt").alias("old_cnt"))
    zero = F.lit(0).cast("long")
    return (
        old.join(new, ["path", "word"], "full_outer")
        .select("path", "word", F.coalesce("old_cnt", zero).alias("old_cnt"), F.coalesce("new_cnt", zero).alias("new_cnt"))
        .where(F.col("old_cnt") != F.col("new_cnt"))
    )


NEW_WORDS_BY_DAY_SQL = CORPUS_CTES + """
, firsts AS (SELECT word, min((loaded_at AT TIME ZONE 'UTC')::DATE) AS day FROM words GROUP BY word)
SELECT day, count(*)::BIGINT AS new_words,
       (sum(count(*)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS vocabulary
FROM firsts GROUP BY day
"""


def new_words_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """``day, new_words, vocabulary``: words first seen on each UTC loading day.

    A word's first day is a ``min``, which repeated rows cannot change, so
    copies of a text need no de-duplication here.  The running total runs
    over one row per day.
    """
    texts = read_table(spark, data_dir, "texts").withColumn("day", utc_day("loaded_at"))
    firsts = words(texts, keep=["day"]).groupBy("word").agg(F.min("day").alias("day"))
    per_day = firsts.groupBy("day").agg(F.count(F.lit(1)).cast("long").alias("new_words"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("vocabulary", F.sum("new_words").over(running).cast("long"))


LOAD_TEXTS_CHECKED_SQL = """
SELECT text_id, path, collection, lang, title, body, loaded_at
FROM texts WHERE body IS NOT NULL QUALIFY row_number() OVER (PARTITION BY text_id) = 1
"""


def load_texts_checked(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Usable texts, one row per ``text_id``, with unusable rows quarantined.

    The stored schema must equal the declared one (else
    :class:`wordtally.sources.tables.SchemaMismatch`).  Rows with a NULL body
    go to ``<work>/quarantine`` with a ``reason``; usable rows, copies merged,
    go to ``<work>/texts``, which is returned.  ``work`` (default: a new
    folder under the session's checkpoint folder) must not hold either table
    yet; nothing is overwritten.
    """
    folder = (work or job_dir(spark, "load_texts_checked")).rstrip("/")
    texts = read_table(spark, data_dir, "texts", strict=True)
    bad = texts.where(F.col("body").isNull()).withColumn("reason", F.lit("body is NULL"))
    bad.write.mode("errorifexists").parquet(f"{folder}/quarantine")
    good = distinct_rows(texts.where(F.col("body").isNotNull()), "text_id")
    good.write.mode("errorifexists").parquet(f"{folder}/texts")
    return spark.read.schema(TEXTS).parquet(f"{folder}/texts")

