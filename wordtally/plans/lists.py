"""Jobs over literal word lists (``word_lists``: list_id, pos, word).

Elements count as given -- case, spaces and punctuation matter and ``''`` is
a word -- unless a job says it cleans them.  NULL elements are skipped by
every count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.mapping import map_column as map_column_op
from wordtally.functions.text import append_suffix, char_length, clean_line
from wordtally.operators.corpus import drop_empty
from wordtally.operators.counts import group_values, pair_with_one, vocabulary_stats, word_counts
from wordtally.operators.ranking import top_counts
from wordtally.sources.tables import read_table

TOP_K = 15


def _lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_lists")


ORDERED_LIST_WORDS_SQL = "SELECT list_id, pos, word FROM word_lists"


def ordered_list_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``list_id, pos, word``: every element as given, sorted by list then position."""
    return _lists(spark, data_dir).select("list_id", "pos", "word").orderBy("list_id", "pos")


WORD_LIST_COUNTS_SQL = """
SELECT list_id, word, count(*)::BIGINT AS cnt FROM word_lists WHERE word IS NOT NULL GROUP BY list_id, word
"""


def word_list_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``list_id, word, cnt``: occurrences of each element within its list."""
    return word_counts(_lists(spark, data_dir), by=["list_id"])


RAW_WORD_COUNTS_SQL = "SELECT word, count(*)::BIGINT AS cnt FROM word_lists WHERE word IS NOT NULL GROUP BY word"


def raw_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, cnt``: occurrences of each element over all lists, uncleaned."""
    return word_counts(_lists(spark, data_dir))


TOP_LIST_WORDS_SQL = """
SELECT row_number() OVER (ORDER BY cnt DESC, word)::BIGINT AS rank, word, cnt FROM (
  SELECT word, count(*)::BIGINT AS cnt FROM word_lists WHERE word IS NOT NULL GROUP BY word
) ORDER BY cnt DESC, word LIMIT 15
"""


def top_list_words(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """``rank, word, cnt``: the ``k`` most frequent elements over all lists."""
    return top_counts(word_counts(_lists(spark, data_dir)), k)


WORD_LIST_STATS_SQL = """
SELECT list_id, count(word)::BIGINT AS elements, count(DISTINCT word)::BIGINT AS vocabulary,
       CASE WHEN count(DISTINCT word) > 0 THEN count(word)::DOUBLE / count(DISTINCT word) END AS mean,
       CASE WHEN count(DISTINCT word) > 0
            THEN ((count(word) * 100) // count(DISTINCT word))::DOUBLE / 100 END AS mean_trunc
FROM word_lists GROUP BY list_id
"""


def word_list_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """``list_id, elements, vocabulary, mean, mean_trunc`` for every list.

    Counted per (list, element) first -- NULL elements form a group with
    count 0 so a list of only NULLs still gets its row of zeros -- then
    summarised per list with :func:`vocabulary_stats`.
    """
    per_word = _lists(spark, data_dir).groupBy("list_id", "word").agg(F.count("word").alias("cnt"))
    per_word = per_word.withColumn("cnt", F.when(F.col("word").isNotNull(), F.col("cnt")))
    return vocabulary_stats(per_word, by=["list_id"], occurrences="elements")


WORD_LIST_PLURALS_SQL = """
SELECT list_id, pos, word || 's' AS plural, length(word || 's')::BIGINT AS length FROM word_lists
"""


def word_list_plurals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``list_id, pos, plural, length``: each element with ``s`` appended, and its length."""
    plural = _lists(spark, data_dir).select("list_id", "pos", append_suffix("word").alias("plural"))
    return plural.withColumn("length", char_length("plural")).orderBy("list_id", "pos")


LIST_WORD_PAIRS_SQL = "SELECT list_id, pos, word, 1::BIGINT AS n FROM word_lists WHERE word IS NOT NULL"


def list_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``list_id, pos, word, n``: every non-NULL element paired with the weight 1."""
    lists = _lists(spark, data_dir).where(F.col("word").isNotNull())
    return pair_with_one(lists).select("list_id", "pos", "word", "n")


LIST_WORD_GROUPS_SQL = """
SELECT list_id, word, list_transform(range(count(*)), lambda x: 1::BIGINT) AS ns, count(*)::BIGINT AS total
FROM word_lists WHERE word IS NOT NULL GROUP BY list_id, word
"""


def list_word_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """``list_id, word, ns, total``: per list and element, its weights gathered.

    ``ns`` holds one 1 per occurrence and ``total`` is its length.  The lists
    are rebuilt from per-key counts, so the shuffle carries counts, not ones.
    """
    pairs = pair_with_one(_lists(spark, data_dir).where(F.col("word").isNotNull()))
    groups = group_values(pairs, ["list_id", "word"], "n")
    return groups.withColumn("total", F.size("ns").cast("long"))


CLEAN_WORD_LIST_COUNTS_SQL = """
SELECT list_id, w AS word, count(*)::BIGINT AS cnt FROM (
  SELECT list_id,
         lower(trim(regexp_replace(regexp_replace(word, '[^A-Za-z0-9 ]+', '', 'g'), ' {2,}', ' ', 'g'))) AS w
  FROM word_lists
) WHERE w <> '' GROUP BY list_id, w
"""


def clean_word_list_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``list_id, word, cnt``: counts of cleaned elements per list, empties dropped.

    An element with inner spaces stays one word (``'a  b'`` gives ``'a b'``).
    """
    cleaned = drop_empty(_lists(spark, data_dir).withColumn("word", clean_line("word")))
    return word_counts(cleaned, by=["list_id"])


MAP_COLUMN_SQL = "SELECT list_id, pos, word, word || 's' AS mapped FROM word_lists"


def map_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """``list_id, pos, word, mapped``: a caller's function applied to every element.

    The job applies the named function :func:`append_suffix` to each element
    through :func:`wordtally.functions.mapping.map_column`, which accepts any
    Column function or lambda (run in the JVM) or a plain Python function
    with a return type (run as a vectorised pandas UDF).
    """
    return map_column_op(_lists(spark, data_dir), "word", append_suffix, out="mapped").select(
        "list_id", "pos", "word", "mapped"
    )
