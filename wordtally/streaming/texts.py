"""Keep the current revision of every file, and the corpus counts over it, up to date.

Text files are loaded again and again: a new load of a path (a later
``loaded_at``, then a larger ``text_id``) replaces the earlier one.

* :func:`current_texts` reads no bodies.  A micro-batch adds its loads to a table;
  each path's newest load and number of loads follow from that.
* :func:`current_corpus_word_counts` also keeps the words of every load that was
  current once.  If a micro-batch makes another load current, it adds that load's
  counts to the corpus counts, and takes off those of the load it replaces.

What a micro-batch writes is computed only from its own rows and from what
earlier ones wrote.  So replaying it after a stop changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators.corpus import distinct_rows, words
from wordtally.operators.counts import word_counts
from wordtally.streaming.feed import add_up, run_to_end
from wordtally.streaming.sources import stream_table
from wordtally.streaming.storage import EpochLog, FoldedTable
from wordtally.work import job_dir, work_partitions

LOADS_SCHEMA = "path string, text_id long, loaded_at timestamp"
CONTENT_SCHEMA = "text_id long, word string, cnt long"
COUNTS_SCHEMA = "word string, cnt long"
#: Up to so many replaced loads are looked up by their ids, which skips most of the stored words.
MAX_LISTED_LOADS = 10_000


class LoadTables:
    """The tables of one job under its folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.loads = FoldedTable(f"{self.root}/loads", LOADS_SCHEMA, lambda parts: parts.distinct())
        self.contents = EpochLog(f"{self.root}/contents", CONTENT_SCHEMA)
        self.totals = FoldedTable(f"{self.root}/totals", COUNTS_SCHEMA, lambda parts: add_up(parts, "word").where("cnt <> 0"))

    def current(self, spark: SparkSession) -> DataFrame:
        """``path, text_id, loaded_at, loads``: each path's current load and its number of loads."""
        return newest_loads(self.loads.read(spark)).select("path", "text_id", "loaded_at", "loads")

    def counts(self, spark: SparkSession) -> DataFrame:
        """``word, cnt`` over the current load of every path."""
        return self.totals.read(spark)


def newest_loads(loads: DataFrame) -> DataFrame:
    """``path, text_id, loaded_at, loads`` from one row per load."""
    best = F.max(F.struct("loaded_at", "text_id")).alias("best")
    return loads.groupBy("path").agg(best, F.count(F.lit(1)).alias("loads")).select("path", "best.*", "loads")


def apply_loads(tables: LoadTables, batch: DataFrame, epoch: int) -> None:
    """Add the loads of one micro-batch to the table of loads."""
    tables.loads.write(batch.select("path", "text_id", "loaded_at").distinct(), epoch)


def apply_texts(tables: LoadTables, batch: DataFrame, epoch: int) -> None:
    """Add the loads of one micro-batch, and bring the corpus counts in line with those that became current."""
    spark = batch.sparkSession
    apply_loads(tables, batch, epoch)
    paths = batch.select("path").distinct()
    then, now = (
        newest_loads(tables.loads.read(spark, below).join(paths, "path", "left_semi")).select("path", "text_id")
        for below in (epoch, epoch + 1)
    )
    changed = (
        now.join(then.withColumnRenamed("text_id", "old_id"), "path", "left")
        .where(F.col("old_id").isNull() | (F.col("old_id") != F.col("text_id")))
        .persist()
    )
    texts = distinct_rows(batch, "text_id", ["body"], work_partitions(spark)).join(changed.select("text_id"), "text_id", "left_semi")
    added = word_counts(words(texts, keep=["text_id"]), by=["text_id"]).persist()
    try:
        tables.contents.write(added.sortWithinPartitions("text_id"), epoch)
        replaced = changed.where(F.col("old_id").isNotNull()).select(F.col("old_id").alias("text_id"))
        removed = tables.contents.read(spark, below=epoch)
        listed = [r.text_id for r in replaced.limit(MAX_LISTED_LOADS + 1).collect()]
        if len(listed) <= MAX_LISTED_LOADS:
            removed = removed.where(F.col("text_id").isin(listed))
        else:
            removed = removed.join(replaced, "text_id", "left_semi")
        change = added.select("word", "cnt").unionByName(removed.select("word", (-F.col("cnt")).alias("cnt")))
        tables.totals.write(add_up(change, "word"), epoch)
    finally:
        added.unpersist()
        changed.unpersist()


def run_revisions(
    spark: SparkSession,
    data_dir: str,
    name: str,
    apply: Callable[[LoadTables, DataFrame, int], None],
    columns: list[str],
    work: str | None = None,
    max_files_per_trigger: int | None = None,
) -> LoadTables:
    """Call ``apply`` for every micro-batch of ``<data_dir>/texts.parquet``, to the end of its input."""
    tables = LoadTables(work or job_dir(spark, name))
    stream = stream_table(spark, data_dir, "texts", max_files_per_trigger).select(columns)
    writer = stream.writeStream.foreachBatch(lambda batch, epoch: apply(tables, batch, epoch))
    run_to_end(writer.option("checkpointLocation", f"{tables.root}/checkpoint").trigger(availableNow=True).start())
    return tables


def current_texts(
    spark: SparkSession, data_dir: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """``path, text_id, loaded_at, loads``: each path's current load and its number of loads."""
    columns = ["path", "text_id", "loaded_at"]
    return run_revisions(spark, data_dir, "current_texts", apply_loads, columns, work, max_files_per_trigger).current(spark)


def current_corpus_word_counts(
    spark: SparkSession, data_dir: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """``word, cnt`` over the current load of every path, kept up to date by the job."""
    columns = ["path", "text_id", "loaded_at", "body"]
    return run_revisions(spark, data_dir, "current_words", apply_texts, columns, work, max_files_per_trigger).counts(spark)
