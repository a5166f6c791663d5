"""Turn raw documents into packed training sequences, in stages.

Toxic documents go; passages that an earlier document has go; of near
duplicates, one document stays; sources are mixed by weight; the result is
packed into sequences of 2048 tokens.  Every stage is written as Parquet before
the next one reads it, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtally.llm.line_dedup import drop_repeated_passages
from wordtally.llm.mixing import mix_sources
from wordtally.llm.ngram_join import keep_one_of_each_group
from wordtally.llm.packing import pack_sequences
from wordtally.llm.tables import read
from wordtally.llm.toxicity import drop_toxic
from wordtally.work import job_dir

#: Each function takes (spark, documents, data_dir).  All but the last return the columns of ``documents``.
STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("ngram_join", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the place of every piece in the packed sequences."""
    documents, folder = read(spark, data_dir, "documents"), job_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, documents, data_dir).write.parquet(f"{folder}/{name}")
        documents = spark.read.parquet(f"{folder}/{name}")
    return documents
