"""Distribute a literal word list as a table, keeping order and duplicates."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def words_from_list(spark: SparkSession, words: Iterable[str | None]) -> DataFrame:
    """``pos BIGINT, word STRING``: one row per element, ``pos`` its 0-based index.

    Meant for small literal inputs (examples, tests); large inputs belong in a
    table read with :mod:`wordtally.sources.tables`.
    """
    rows = [(i, w) for i, w in enumerate(words)]
    return spark.createDataFrame(rows, "pos long, word string")
