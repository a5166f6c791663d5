"""Keyed counting, grouping and summary statistics.

Counting always goes through Spark's two-phase aggregate (partial counts per
map task, then a shuffle of one row per key and task), never through gathered
lists, so a very common word such as ``the`` costs no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.functions.text import floor_ratio, safe_ratio


def pair_with_one(df: DataFrame, out: str = "n") -> DataFrame:
    """Give every row the weight 1 (BIGINT)."""
    return df.withColumn(out, F.lit(1).cast("long"))


def word_counts(
    df: DataFrame, word: str = "word", by: Sequence[str] = (), out: str = "cnt"
) -> DataFrame:
    """``by..., word, cnt``: occurrences of each distinct value of ``word``.

    Values count as given; NULL rows are skipped.
    """
    return (
        df.where(F.col(word).isNotNull())
        .groupBy(*by, word)
        .agg(F.count(F.lit(1)).alias(out))
    )


def sum_by_key(
    df: DataFrame, key: str = "word", value: str = "n", by: Sequence[str] = (), out: str = "cnt"
) -> DataFrame:
    """``by..., key, out``: 64-bit sum of ``value`` per key; 0 when all values are NULL."""
    return df.groupBy(*by, key).agg(
        F.coalesce(F.sum(F.col(value).cast("long")), F.lit(0).cast("long")).alias(out)
    )


def group_values(
    df: DataFrame, key: str | Sequence[str] = "word", value: str = "n", out: str = "ns"
) -> DataFrame:
    """``key..., ns``: every non-NULL value of a key in one ascending list.

    Values are first counted per (key, value) with a map-side partial
    aggregate, so what crosses the shuffle is one row per distinct value and
    task rather than one per input row.  The list itself is rebuilt from those
    (value, multiplicity) pairs; only the final row of a key holds it whole.
    Never count through these lists: use :func:`sum_by_key` or
    :func:`word_counts`, which stay two-phase.
    """
    keys = [key] if isinstance(key, str) else list(key)
    runs = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_times"))
    gathered = runs.groupBy(*keys).agg(
        F.sort_array(
            F.collect_list(F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("v"), "_times")))
        ).alias("_runs")
    )
    return gathered.select(
        *keys,
        F.flatten(
            F.transform("_runs", lambda r: F.array_repeat(r["v"], r["_times"].cast("int")))
        ).alias(out),
    )


def sum_groups(
    df: DataFrame, key: str | Sequence[str] = "word", value: str = "n", out: str = "cnt"
) -> DataFrame:
    """``key..., out``: the 64-bit sum of each key's values, grouped as in :func:`group_values` but without lists.

    A value that a key has many times is multiplied, so a very common key costs
    one row for each of its different values.
    """
    keys = [key] if isinstance(key, str) else list(key)
    runs = df.groupBy(*keys, F.col(value).cast("long").alias(value)).agg(F.count(F.lit(1)).alias("_times"))
    total = F.coalesce(F.sum(F.col(value) * F.col("_times")), F.lit(0)).cast("long")
    return runs.groupBy(*keys).agg(total.alias(out))


def sum_grouped(df: DataFrame, values: str = "ns", out: str = "cnt", keep_list: bool = False) -> DataFrame:
    """Add ``out``, the 64-bit sum of a list column (0 for an empty list)."""
    summed = df.withColumn(out, F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x))
    return summed if keep_list else summed.drop(values)


def distinct_values(df: DataFrame, column: str = "word") -> DataFrame:
    """Each distinct non-NULL value once."""
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def vocabulary_stats(
    counts: DataFrame,
    by: Sequence[str] = (),
    cnt: str = "cnt",
    occurrences: str = "words",
    vocabulary: str = "vocabulary",
) -> DataFrame:
    """Totals of a frequency table: occurrences, vocabulary, mean and floored mean.

    ``mean`` is occurrences / vocabulary as a double and ``mean_trunc`` that
    mean floored to two decimals on integers; both are NULL with no words.
    Without ``by`` the result always has exactly one row.
    """
    agg = [
        F.coalesce(F.sum(cnt), F.lit(0)).cast("long").alias(occurrences),
        F.count(F.col(cnt)).cast("long").alias(vocabulary),
    ]
    totals = counts.groupBy(*by).agg(*agg)
    return totals.select(
        *by,
        occurrences,
        vocabulary,
        safe_ratio(occurrences, vocabulary).alias("mean"),
        floor_ratio(occurrences, vocabulary).alias("mean_trunc"),
    )


def project_counts(counts: DataFrame, cnt: str = "cnt") -> DataFrame:
    """Only the count column of a frequency table, duplicates kept."""
    return counts.select(cnt)


def row_count(df: DataFrame, out: str = "rows") -> DataFrame:
    """One row: the number of rows of ``df`` (tokens before or after :func:`drop_empty`)."""
    return df.agg(F.count(F.lit(1)).cast("long").alias(out))


def vocabulary_size(df: DataFrame, column: str = "word", out: str = "vocabulary") -> DataFrame:
    """One row: the exact number of distinct non-NULL values of ``column``."""
    return df.agg(F.count_distinct(column).cast("long").alias(out))


def total_count(counts: DataFrame, cnt: str = "cnt", out: str = "total") -> DataFrame:
    """One row: the sum of a frequency table's counts; 0 for an empty table."""
    return counts.agg(F.coalesce(F.sum(cnt), F.lit(0)).cast("long").alias(out))


def mean_frequency(counts: DataFrame, cnt: str = "cnt", out: str = "mean") -> DataFrame:
    """One row: occurrences per distinct word as a double; NULL for an empty table."""
    return counts.agg(safe_ratio(F.sum(cnt), F.count(F.col(cnt))).alias(out))
