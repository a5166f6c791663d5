"""Jobs over partial ``(word, n)`` counts (``word_pairs``).

Words are keys as given: case and spaces matter and ``''`` is a key.  Rows
with a NULL word are ignored everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators.counts import group_values, sum_by_key, sum_groups
from wordtally.operators.pairs import batch_totals, first_deliveries, with_file_order
from wordtally.operators.ranking import top_counts
from wordtally.sources.tables import read_table

TOP_K = 15


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_pairs").where(F.col("word").isNotNull())


GROUP_PAIR_VALUES_SQL = """
SELECT word, coalesce(list(n ORDER BY n) FILTER (WHERE n IS NOT NULL), [])::BIGINT[] AS ns
FROM word_pairs WHERE word IS NOT NULL GROUP BY word
"""


def group_pair_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, ns``: each word's non-NULL partial counts, ascending, duplicates kept."""
    return group_values(_pairs(spark, data_dir), "word", "n")


SUM_PAIRS_BY_WORD_SQL = """
SELECT word, coalesce(sum(n), 0)::BIGINT AS cnt FROM word_pairs WHERE word IS NOT NULL GROUP BY word
"""


def sum_pairs_by_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, cnt``: 64-bit sum of partial counts per word (0 when all are NULL)."""
    return sum_by_key(_pairs(spark, data_dir), "word", "n")


GROUPED_PAIR_SUMS_SQL = SUM_PAIRS_BY_WORD_SQL


def grouped_pair_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, cnt``: the sum of each word's group of partial counts.

    Same result as :func:`sum_pairs_by_word`, reached through the different
    values of each group and how often they occur.
    """
    return sum_groups(_pairs(spark, data_dir), "word", "n")


MERGED_PAIRS_CTE = """
WITH p AS (SELECT *, row_number() OVER () AS r FROM word_pairs),
s AS (SELECT *, lag(batch_id) OVER (ORDER BY r) AS prev FROM p),
starts AS (SELECT batch_id, r FROM s WHERE prev IS NULL OR prev <> batch_id),
b AS (SELECT batch_id, min(r) AS first FROM starts GROUP BY batch_id),
b2 AS (
  SELECT b.batch_id, b.first,
         (SELECT min(x.r) FROM starts x WHERE x.batch_id = b.batch_id AND x.r > b.first) AS second
  FROM b
),
kept AS (
  SELECT p.* FROM p JOIN b2 USING (batch_id)
  WHERE p.r >= b2.first AND (b2.second IS NULL OR p.r < b2.second)
),
merged AS (
  SELECT word, sum(n)::BIGINT AS cnt FROM kept WHERE word IS NOT NULL AND n IS NOT NULL GROUP BY word
)
"""

MERGE_WORD_PAIRS_SQL = MERGED_PAIRS_CTE + "SELECT word, cnt FROM merged"


def merged_pair_totals(pairs: DataFrame) -> DataFrame:
    """``word, cnt`` from a Parquet scan of pairs: first deliveries only, summed."""
    return batch_totals(first_deliveries(with_file_order(pairs)))


def merge_word_pairs_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, cnt``: running totals with every batch applied exactly once (batch form).

    The streaming form, which upserts each micro-batch into a totals table
    and records applied batches, is
    :func:`wordtally.streaming.pairs.merge_word_pairs`.
    """
    return merged_pair_totals(read_table(spark, data_dir, "word_pairs"))


PAIR_TOTAL_TOP_WORDS_SQL = MERGED_PAIRS_CTE + """
SELECT row_number() OVER (ORDER BY cnt DESC, word)::BIGINT AS rank, word, cnt
FROM merged ORDER BY cnt DESC, word LIMIT 15
"""


def pair_total_top_words(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """``rank, word, cnt``: the ``k`` words with the largest merged totals."""
    return top_counts(merged_pair_totals(read_table(spark, data_dir, "word_pairs")), k)
