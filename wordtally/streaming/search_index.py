"""A search index of the current corpus: in which files, and on which lines, each word stands.

``texts`` is read as a stream.  A micro-batch adds the entries of the loads that
are new to it, and one entry without a word for each load, which tells that the
load has been indexed.  Of a path's loads only the newest counts: the greatest
``loaded_at``, then the greatest ``text_id``.  Entries of replaced loads are left
out when the index is read, and dropped for good when it is folded.

To index a text, all its words have to meet.  So bodies move once, by
``text_id``; splitting, counting and gathering lines then happen in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtally.functions.text import line_words
from wordtally.operators.corpus import distinct_rows, split_text_lines
from wordtally.streaming.feed import run_to_end
from wordtally.streaming.sources import stream_table
from wordtally.streaming.storage import FoldedTable
from wordtally.work import job_dir, work_partitions

ENTRY_SCHEMA = "word string, path string, text_id long, loaded_at timestamp, cnt long, line_nos array<long>"
LOAD = ["path", "text_id", "loaded_at"]


def index_entries(texts: DataFrame) -> DataFrame:
    """One row per word of each text (see :data:`ENTRY_SCHEMA`), and one with a NULL word per text.

    ``texts`` holds ``text_id, path, loaded_at, body``, each text once, and should
    be partitioned by ``text_id``: then no further shuffle is needed.
    """
    none = F.array(F.lit(None).cast("string"))
    lines = split_text_lines(texts, keep=LOAD).select(*LOAD, "line_no", F.explode(line_words("line")).alias("word"))
    marks = texts.select(*LOAD, F.lit(None).cast("long").alias("line_no"), F.explode(none).alias("word"))
    per_line = lines.groupBy(*LOAD, "word", "line_no").agg(F.count(F.lit(1)).alias("cnt"))
    per_word = per_line.groupBy(*LOAD, "word").agg(
        F.sum("cnt").alias("cnt"), F.sort_array(F.collect_list("line_no")).alias("line_nos")
    )
    marks = marks.select(*LOAD, "word", F.lit(0).cast("long").alias("cnt"), F.array().cast("array<long>").alias("line_nos"))
    return per_word.unionByName(marks).select("word", "path", "text_id", "loaded_at", "cnt", "line_nos")


def current_entries(entries: DataFrame) -> DataFrame:
    """The entries of each path's newest load."""
    loads = entries.where(F.col("word").isNull()).groupBy("path").agg(F.max(F.struct("loaded_at", "text_id")).alias("newest"))
    newest = loads.select("path", F.col("newest.text_id").alias("text_id"))
    return entries.join(newest, ["path", "text_id"], "left_semi")


class SearchIndex:
    """The index under one folder: its table and the progress of the job that keeps it."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self.table = FoldedTable(f"{self.folder}/index", ENTRY_SCHEMA, current_entries, sort=["word", "path"])

    def apply(self, batch: DataFrame, epoch: int) -> None:
        """Add the loads of one micro-batch.  A load that is there already adds nothing."""
        spark = batch.sparkSession
        texts = distinct_rows(batch, "text_id", ["path", "loaded_at", "body"], work_partitions(spark))
        known = self.table.read(spark, below=epoch).where(F.col("word").isNull()).select("text_id")
        fresh = texts.join(known.hint("shuffle_hash"), "text_id", "left_anti")
        self.table.write(index_entries(fresh).sortWithinPartitions("word", "path"), epoch)

    def start(self, texts: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Keep the index up to date with a stream of ``texts``."""
        writer = texts.writeStream.foreachBatch(self.apply).option("checkpointLocation", f"{self.folder}/checkpoint")
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def read(self, spark: SparkSession) -> DataFrame:
        """``word, path, text_id, cnt, line_nos`` for every word of every current text."""
        entries = self.table.read(spark).where(F.col("word").isNotNull())
        return entries.select("word", "path", "text_id", "cnt", "line_nos")


def current_search_index(
    spark: SparkSession, data_dir: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """``word, path, text_id, cnt, line_nos``: index the loads that have come since the last call with the same ``work``."""
    index = SearchIndex(work or job_dir(spark, "current_search_index"))
    run_to_end(index.start(stream_table(spark, data_dir, "texts", max_files_per_trigger)))
    return index.read(spark)
