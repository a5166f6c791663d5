"""Learn topics: groups of words that tend to occur in the same texts.

Each text is taken as a mix of topics, and each topic as a distribution over
words.  Both are fitted by expectation maximisation: every occurrence of a word
in a text is shared out among the topics by how well they explain it, and the
shares are added up per word and per text.

The counts are packed once into blocks of whole texts, which stay where they
are.  A pass shares out a block's counts in arrays and returns one sum for each
of its texts and different words, so only these are shuffled, not a row for each
word of each text.  What the driver sees is one total for each topic.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.work import ensure_checkpoint_dir, work_partitions

PASSES = 12
#: Counts in a block, and counts that are shared out at a time.
_BLOCK, _HELD = 2_000_000, 1 << 17


def _ranks(values: pa.ChunkedArray) -> np.ndarray:
    """The place of each value among the distinct ones in order."""
    coded = values.combine_chunks().dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    rank = np.empty(len(order), dtype=np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    return rank[coded.indices.to_numpy()]


def _pack(counts: pa.Table) -> pa.Table:
    """One row for a block: for each count, the places of its text and word among those of the block."""
    columns = {"texts": _ranks(counts["text_id"]), "words": _ranks(counts["word"]), "counts": counts["cnt"].to_numpy()}
    return pa.table({"block": counts["block"][:1], **{k: pa.array([v.tobytes()], pa.binary()) for k, v in columns.items()}})


def _share_out(packed: pd.DataFrame, fits: pd.DataFrame) -> pd.DataFrame:
    """``fits``, the weights of a block's texts and words in each topic, replaced by the sums of their shares."""
    shares = [c for c in fits if c not in ("block", "text_id", "word")]
    texts = fits[fits["word"].isna()].sort_values("text_id")
    words = fits[fits["word"].notna()].sort_values("word")
    of_text, of_word = texts[shares].to_numpy(), words[shares].to_numpy()
    text, word = (np.frombuffer(packed[c][0], np.int32) for c in ("texts", "words"))
    count = np.frombuffer(packed["counts"][0], np.int64)
    text_sums, word_sums = np.zeros_like(of_text), np.zeros_like(of_word)
    for start in range(0, len(count), _HELD):
        part = slice(start, start + _HELD)
        share = of_text[text[part]] * of_word[word[part]]
        share *= (count[part] / np.maximum(share.sum(axis=1), 1e-300))[:, None]
        for k in range(len(shares)):
            text_sums[:, k] += np.bincount(text[part], share[:, k], len(texts))
            word_sums[:, k] += np.bincount(word[part], share[:, k], len(words))
    texts[shares], words[shares] = text_sums, word_sums
    return pd.concat([texts, words])


def learn_topics(counts: DataFrame, topics: int = 10, passes: int = PASSES, block: int = _BLOCK) -> DataFrame:
    """``topic, word, weight``: each topic's probability of every word.

    ``counts`` holds ``text_id, word, cnt``.  Texts start with half their weight
    in a topic picked by a hash of ``text_id``, so reruns agree.  Without words
    there is no topic.  ``block`` is about how many counts a task holds; a text
    is never split.
    """
    spark = counts.sparkSession
    ensure_checkpoint_dir(spark)
    counts = counts.select("text_id", "word", F.col("cnt").cast("long").alias("cnt")).checkpoint()
    blocks = max(counts.count() // block + 1, spark.sparkContext.defaultParallelism)
    tasks = max(blocks, work_partitions(spark))
    blocked = counts.withColumn("block", F.pmod(F.xxhash64("text_id"), F.lit(blocks)).cast("int"))
    shares = [f"s{k}" for k in range(topics)]
    packed = blocked.groupBy("block").applyInArrow(_pack, "block int, texts binary, words binary, counts binary")
    packed = packed.repartition(tasks, "block").checkpoint()

    start = F.pmod(F.xxhash64("text_id"), F.lit(topics))
    mixes = [(F.lit(0.5 / topics) + F.when(start == k, 0.5).otherwise(0.0)).alias(s) for k, s in enumerate(shares)]
    of_text = blocked.select("block", "text_id").distinct().select("block", "text_id", F.lit(None).cast("string").alias("word"), *mixes)
    no_text = F.lit(None).cast(counts.schema["text_id"].dataType).alias("text_id")
    of_word = blocked.select("block", "word").distinct().select("block", no_text, "word", *(F.lit(1.0).alias(s) for s in shares))
    for left in reversed(range(passes)):
        fits = of_text.union(of_word).repartition(tasks, "block")
        fitted = packed.groupBy("block").cogroup(fits.groupBy("block")).applyInPandas(_share_out, fits.schema).checkpoint()
        of_text, sums = fitted.where("word IS NULL"), fitted.where("word IS NOT NULL")
        total = sums.agg(*(F.sum(s).alias(s) for s in shares)).first()
        if total[0] is None:
            return spark.createDataFrame([], "topic long, word string, weight double")
        if left:
            everywhere = Window.partitionBy("word")
            of_word = sums.select("block", "text_id", "word", *((F.sum(s).over(everywhere) / total[s]).alias(s) for s in shares))
    weights = sums.groupBy("word").agg(F.array(*(F.sum(s) / total[s] for s in shares)).alias("weights"))
    return weights.select("word", F.posexplode("weights").alias("topic", "weight")).select(F.col("topic").cast("long").alias("topic"), "word", "weight")
