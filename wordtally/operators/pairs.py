"""Partial ``(word, n)`` counts delivered in batches, possibly more than once.

Upstream counters send a batch as a run of consecutive rows sharing a
``batch_id``; a batch may be delivered again later as an exact copy.  Only
the first delivery of each batch counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.operators.corpus import with_few
from wordtally.operators.ranking import prefix_offsets

FILE = "_file"
ROW = "_row"


def with_file_order(df: DataFrame) -> DataFrame:
    """Add each row's place in its Parquet file: ``_file`` and ``_row`` (0-based).

    Must be applied directly to a Parquet scan, whose hidden ``_metadata``
    column carries the file path and row index.
    """
    return df.withColumn(FILE, F.col("_metadata.file_path")).withColumn(ROW, F.col("_metadata.row_index"))


def _global_rows(df: DataFrame, single_file: bool | None = None) -> DataFrame:
    """Add ``_g``: each row's position in (file path, row) order over all files.

    A file's first position is the number of rows in all files with a
    smaller path: a distributed prefix sum over one row per file.  With a single
    input file (``single_file``, or else known from the plan without running
    a job) the row index already is the position.
    """
    if single_file is None:
        single_file = len(df.inputFiles()) == 1
    if single_file:
        return df.withColumn("_g", F.col(ROW))
    files = df.groupBy(FILE).agg(F.count(F.lit(1)).alias("_n"))
    bases = prefix_offsets(files, FILE, "_n", out="_base").select(FILE, "_base")
    return with_few(df, bases, FILE).withColumn("_g", F.col("_base") + F.col(ROW)).drop("_base")


def first_deliveries(df: DataFrame, batch: str = "batch_id", single_file: bool | None = None) -> DataFrame:
    """Keep only the rows of the first delivery of every batch.

    ``df`` must carry ``_file`` and ``_row`` (see :func:`with_file_order`);
    files are taken in path order, so a delivery may run on from the end of
    one file into the next.  A batch whose rows fill all places from its first
    to its last was delivered once.  Only the rows of the other batches are
    joined, with themselves shifted by one place, to find where the first
    delivery ends; that spreads evenly over all tasks whatever the batch
    sizes.  The rows after these ends are then left out.  ``single_file`` tells
    that all rows come from one file, when the caller knows it.
    """
    placed = _global_rows(df, single_file).where(F.col(batch).isNotNull())
    spans = placed.groupBy(batch).agg(F.min("_g").alias("_first"), F.max("_g").alias("_last"), F.count(F.lit(1)).alias("_n"))
    broken = spans.where("_last - _first >= _n").select(batch)
    places = with_few(placed.select(batch, "_g"), broken, batch, "left_semi")
    after = places.select(batch, (F.col("_g") - 1).alias("_g"))
    ends = places.join(after.hint("merge"), [batch, "_g"], "left_anti").groupBy(batch).agg(F.min("_g").alias("_end"))
    return with_few(placed, ends, batch, "left").where("_end IS NULL OR _g <= _end").drop("_end", "_g")


def batch_totals(pairs: DataFrame, word: str = "word", n: str = "n", out: str = "cnt") -> DataFrame:
    """``word, cnt``: 64-bit sums of ``n`` per word, ignoring NULL words or counts."""
    return (
        pairs.where(F.col(word).isNotNull() & F.col(n).isNotNull())
        .groupBy(word)
        .agg(F.sum(F.col(n).cast("long")).alias(out))
    )
