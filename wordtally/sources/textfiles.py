"""Scan folders of plain text files into numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.sources.tables import spread


def read_text_lines(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """``file_path STRING, idx BIGINT, line STRING``: one row per line of every file.

    Lines end at ``\\n``, ``\\r\\n`` or ``\\r``; a final terminator adds no
    line and an empty file has none (Spark's text reader).  ``idx`` is the
    0-based position of the line in its file, whatever the file splits.

    Large files are read as several splits (*chunks*).  Inside a scan task the
    rows of one chunk are contiguous and ``monotonically_increasing_id`` is
    consecutive, so a line's position in its chunk is its id minus the
    chunk's smallest id.  A small table with one row per chunk (its first id,
    its line count) gives each chunk's offset in its file through a running
    sum; it is joined back to the lines, which never leave their scan task
    unless the chunk table outgrows the broadcast threshold.

    ``min_partitions`` spreads the numbered lines over at least that many
    tasks when the files gave fewer splits (a few large files).
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_chunk"),
        F.monotonically_increasing_id().alias("_rid"),
        F.col("value").alias("line"),
    )
    chunks = raw.groupBy("file_path", "_chunk").agg(
        F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    in_file = Window.partitionBy("file_path").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    chunks = chunks.withColumn("_offset", F.sum("_n").over(in_file) - F.col("_n"))
    numbered = raw.join(chunks, ["file_path", "_chunk"]).select(
        "file_path",
        (F.col("_offset") + F.col("_rid") - F.col("_first")).alias("idx"),
        "line",
    )
    return spread(numbered, min_partitions) if min_partitions else numbered


def file_stem_id(file_path: str | F.Column = "file_path") -> F.Column:
    """BIGINT parsed from a file name of the form ``<digits>.txt``."""
    path = F.col(file_path) if isinstance(file_path, str) else file_path
    return F.regexp_extract(path, r"([0-9]+)\.txt$", 1).cast("long")
