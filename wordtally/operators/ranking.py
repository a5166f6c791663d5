"""Top-k, ranks and gap-free positions.

* Global top-k uses ``orderBy(...).limit(k)``, which Spark runs as
  ``TakeOrderedAndProject``: every task keeps only its best k rows.
* Top-k per group filters a ``row_number`` window at k; Spark inserts a
  partial ``WindowGroupLimit`` before the shuffle, so at most k rows per group
  and task are moved even for a group that holds most of the data.
* Whole-table positions (:func:`global_positions`) never pull the table into
  one partition: rows are range-partitioned and sorted, materialised once in
  the session's checkpoint folder, and each partition's offset comes from a
  table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtally.work import ensure_checkpoint_dir


def count_order(cnt: str = "cnt", word: str = "word") -> list[Column]:
    """Highest count first, ties to the smaller word in binary order."""
    return [F.col(cnt).desc(), F.col(word).asc()]


def top_k(
    df: DataFrame, k: int, order: Sequence[Column], out: str = "rank"
) -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position as ``out``."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_counts(
    counts: DataFrame, k: int = 15, cnt: str = "cnt", word: str = "word", out: str = "rank"
) -> DataFrame:
    """``rank, word, cnt`` for the ``k`` most frequent words."""
    return top_k(counts, k, count_order(cnt, word), out).select(out, word, cnt)


def top_k_per_group(
    df: DataFrame, by: Sequence[str], k: int, order: Sequence[Column], out: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered from 1."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w).cast("long")).where(F.col(out) <= k)


def top_counts_per_group(
    counts: DataFrame,
    by: Sequence[str],
    k: int = 15,
    cnt: str = "cnt",
    word: str = "word",
    out: str = "rank",
) -> DataFrame:
    """``by..., rank, word, cnt``: the ``k`` most frequent words of each group."""
    ranked = top_k_per_group(counts, by, k, count_order(cnt, word), out)
    return ranked.select(*by, out, word, cnt)


def global_positions(
    df: DataFrame,
    order: Sequence[Column],
    out: str = "pos",
    base: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the gap-free position of each row in ``order`` (from ``base``).

    ``order`` must be a total order (ties broken) for positions to be
    deterministic.  The table is range-partitioned on ``order``, sorted inside
    each partition and checkpointed; a row's position is then its partition's
    offset plus its index inside the partition.  The offsets table has one
    row per partition, so broadcasting it is bounded by the partition count.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id().cast("long"))
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select("_pid", (F.sum("_n").over(before) - F.col("_n")).alias("_off"))
    local = F.col("_rid") - F.shiftleft(F.col("_pid"), 33)
    return (
        staged.join(F.broadcast(offsets), "_pid")
        .withColumn(out, (F.col("_off") + local + F.lit(base)).cast("long"))
        .drop("_pid", "_rid", "_off")
    )


def prefix_offsets(
    df: DataFrame,
    key: str,
    weight: str,
    out: str = "offset",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows with a smaller ``key``.

    ``key`` must be unique.  Works like :func:`global_positions` with weights:
    range partitioning and a checkpoint, then a running sum inside each
    partition plus the partition's offset.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = (
        df.repartitionByRange(n, F.col(key))
        .withColumn("_pid", F.spark_partition_id().cast("long"))
        .checkpoint(eager=True)
    )
    totals = staged.groupBy("_pid").agg(F.sum(weight).alias("_tot"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    part_off = totals.select("_pid", (F.sum("_tot").over(before) - F.col("_tot")).alias("_poff"))
    inside = Window.partitionBy("_pid").orderBy(key).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        staged.withColumn("_cum", F.sum(weight).over(inside) - F.col(weight))
        .join(F.broadcast(part_off), "_pid")
        .withColumn(out, (F.col("_poff") + F.col("_cum")).cast("long"))
        .drop("_pid", "_cum", "_poff")
    )


def number_lines(lines: DataFrame, order: Sequence[Column], out: str = "idx") -> DataFrame:
    """Add ``out``: the gap-free 0-based index of every line in ``order``.

    ``order`` must identify each line, such as ``(text_id, line_no)``.  See
    :func:`global_positions`; blank lines are numbered like any other.
    """
    return global_positions(lines, order, out=out, base=0)


def top_lexical(df: DataFrame, k: int = 5, column: str = "token", out: str = "pos") -> DataFrame:
    """``out, column``: the ``k`` greatest values in binary order, duplicates kept."""
    return top_k(df.select(column), k, [F.col(column).desc()], out=out).select(out, column)


def sort_by_word(counts: DataFrame, word: str = "word") -> DataFrame:
    """A keyed table in ascending binary key order (a full sort; use for reports)."""
    return counts.orderBy(F.col(word).asc())
