"""Fold batches of partial ``(word, n)`` counts into running totals, each batch once.

``word_pairs`` is read as a file stream.  For micro-batch ``n`` the job keeps
the first delivery of every ``batch_id`` in it (see
:func:`wordtally.operators.pairs.first_deliveries`), drops batch ids already
applied by earlier micro-batches, records the newly applied ids in the
``applied`` log, and upserts the batch sums into the totals table by word.
A delivery may run on from one micro-batch into the next: the ``ends`` log
tells which batch the last row belonged to and whether that row counted.
All writes for micro-batch ``n`` land in folders of their own and are
computed from earlier micro-batches only, so a replay after a stop changes
nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtally.operators.pairs import FILE, ROW, batch_totals, first_deliveries, with_file_order
from wordtally.streaming.feed import run_to_end
from wordtally.streaming.sources import stream_table
from wordtally.streaming.storage import EpochLog, VersionedTable
from wordtally.work import job_dir

TOTALS_SCHEMA = "word string, cnt long"


class PairTables:
    """Folder layout of one merge job."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.applied = EpochLog(f"{self.root}/applied", "batch_id long")
        self.ends = EpochLog(f"{self.root}/ends", "batch_id long, counted boolean")
        self.totals = VersionedTable(f"{self.root}/totals")
        self.checkpoint = f"{self.root}/checkpoint"


def _edge(rows: DataFrame, pick: Callable[[Column], Column]) -> Row | None:
    """Place and batch of the first or last row."""
    return rows.agg(pick(F.struct(FILE, ROW, "batch_id"))).first()[0]


def _open_delivery(tables: PairTables, batch: DataFrame, epoch: int) -> int | None:
    """The batch whose first delivery was cut by the last micro-batch and goes on with the first row of this one."""
    end = tables.ends.read(batch.sparkSession, below=epoch).orderBy(F.desc("epoch")).first()
    start = _edge(batch, F.min)
    return end.batch_id if end and start and end.counted and end.batch_id == start.batch_id else None


def apply_pairs(spark: SparkSession, tables: PairTables, batch: DataFrame, epoch: int) -> None:
    """Apply one micro-batch of ``word_pairs`` rows carrying ``_file`` and ``_row``."""
    batch = batch.persist()
    single_file = batch.select(FILE).distinct().limit(2).count() <= 1
    rows = first_deliveries(batch, single_file=single_file).persist()
    try:
        done = tables.applied.read(spark, below=epoch).select("batch_id")
        going_on = _open_delivery(tables, batch, epoch)
        if going_on is not None:
            done = done.where(F.col("batch_id") != going_on)
        fresh = rows.join(done, "batch_id", "left_anti")
        last, counted = (_edge(df, F.max) for df in (batch, fresh))
        ends = [(last.batch_id, last == counted)] if last else []
        tables.ends.write(spark.createDataFrame(ends, tables.ends.schema), epoch)
        tables.applied.write(fresh.select("batch_id").distinct(), epoch)
        sums = batch_totals(fresh).withColumnRenamed("cnt", "add")
        old = tables.totals.read(spark, tables.totals.latest(below=epoch), schema=TOTALS_SCHEMA)
        totals = old.join(sums, "word", "full_outer").select(
            "word", (F.coalesce("cnt", F.lit(0)) + F.coalesce("add", F.lit(0))).cast("long").alias("cnt")
        )
        tables.totals.write(totals, epoch)
    finally:
        rows.unpersist()
        batch.unpersist()


def start_merge(spark: SparkSession, pairs_stream: DataFrame, tables: PairTables, trigger: dict | None = None) -> StreamingQuery:
    """Start the merge job over a stream of ``word_pairs`` rows."""

    def each(batch: DataFrame, epoch: int) -> None:
        apply_pairs(spark, tables, batch, epoch)

    stream = with_file_order(pairs_stream)
    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", tables.checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def merge_word_pairs(
    spark: SparkSession, data_dir: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """``word, cnt``: run the merge over ``<data_dir>/word_pairs.parquet`` and return the totals."""
    tables = PairTables(work or job_dir(spark, "merge_word_pairs"))
    stream = stream_table(spark, data_dir, "word_pairs", max_files_per_trigger)
    run_to_end(start_merge(spark, stream, tables))
    return tables.totals.read(spark, schema=TOTALS_SCHEMA).where(F.col("word").isNotNull())
