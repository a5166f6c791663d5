"""Jobs over the shared ``documents`` table (doc_id, text, ...)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtally.operators.corpus import words
from wordtally.operators.counts import word_counts
from wordtally.operators.ranking import top_counts
from wordtally.plans.corpus import CORPUS_CTES
from wordtally.sources.tables import read_table, spread

DOCUMENTS_MOST_COMMON_WORDS_SQL = (
    CORPUS_CTES.replace("SELECT * FROM texts QUALIFY row_number() OVER (PARTITION BY text_id) = 1",
                        "SELECT doc_id AS text_id, NULL AS path, NULL AS collection, lang, NULL AS loaded_at, "
                        "text AS body FROM documents")
    + """
SELECT row_number() OVER (ORDER BY cnt DESC, word)::BIGINT AS rank, word, cnt
FROM counts ORDER BY cnt DESC, word LIMIT 15
"""
)


def documents_most_common_words(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """``rank, word, cnt``: the ``k`` most frequent words of ``documents.text``; every row counts.

    ``doc_id`` is unique, so there is no de-duplication shuffle; when the scan
    yields fewer splits than the cluster has cores (one large row group) the
    rows are spread first so the tokenizing runs on every core.
    """
    docs = spread(read_table(spark, data_dir, "documents"))
    return top_counts(word_counts(words(docs, body="text")), k)
