"""Jobs over a folder of plain text files, scanned line by line.

Files are read with Spark's text reader: ``\\n``, ``\\r\\n`` and ``\\r`` end
a line, a final terminator adds no line and an empty file has none.  Files
named ``<digits>.txt`` carry their id in the name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.text import line_words
from wordtally.operators.counts import word_counts
from wordtally.operators.ranking import top_counts
from wordtally.sources.textfiles import file_stem_id, read_text_lines


def text_lines_in_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``text_id, idx, line``: every line of every ``<text_id>.txt`` file with its position."""
    lines = read_text_lines(spark, folder)
    return lines.select(file_stem_id("file_path").alias("text_id"), "idx", "line")


def most_common_words_in_folder(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    """``rank, word, cnt``: the ``k`` most frequent cleaned words of all files in ``folder``.

    Each scanned line is cleaned and tokenized on its own; no positions are
    needed, so this is a plain scan, partial count, exchange and top-k.
    """
    ws = spark.read.text(folder).select(F.explode(line_words("value")).alias("word"))
    return top_counts(word_counts(ws), k)


def word_counts_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """``text_id, word, cnt``: the frequency table of every ``<text_id>.txt`` file in ``folder``.

    Counted per (file, word) with a map-side partial count, so a very large
    file costs one partial row per word and task, never one row per line.
    """
    lines = spark.read.text(folder).select(
        file_stem_id(F.col("_metadata.file_path")).alias("text_id"), F.explode(line_words("value")).alias("word")
    )
    return word_counts(lines, by=["text_id"])
