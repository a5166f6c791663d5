"""Words that follow each other directly in a line: pairs, and phrases of any length that recur.

Positions count the words of a text in order, with a gap at each end of a line,
so a phrase is a run of positions and never crosses lines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.functions.text import marked_words
from wordtally.work import ensure_checkpoint_dir, work_partitions


def word_positions(texts: DataFrame, body: str = "body") -> DataFrame:
    """``text_id, at, word, next_word``: each word with the next of its line, NULL after the last."""
    marked = texts.select("text_id", marked_words(body).alias("_w"))
    pairs = F.posexplode(F.arrays_zip(F.col("_w").alias("a"), F.slice("_w", 2, F.greatest(F.size("_w"), F.lit(1))).alias("b")))
    placed = marked.select("text_id", pairs.alias("at", "_p")).where("_p.a <> '\\n'")
    return placed.select(
        "text_id", "at", F.col("_p.a").alias("word"), F.when(F.col("_p.b") != "\n", F.col("_p.b")).alias("next_word")
    )


def pair_counts(texts: DataFrame, body: str = "body") -> DataFrame:
    """``first_word, second_word, cnt, lift``: neighbouring words, and how much likelier they meet than by chance."""
    pairs = word_positions(texts, body).where("next_word IS NOT NULL")
    counts = pairs.groupBy(F.col("word").alias("first_word"), F.col("next_word").alias("second_word")).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    firsts = counts.groupBy("first_word").agg(F.sum("cnt").alias("_a"))
    seconds = counts.groupBy("second_word").agg(F.sum("cnt").alias("_b"))
    total = firsts.agg(F.sum("_a").cast("double")).scalar()
    lift = F.col("cnt") * total / (F.col("_a").cast("double") * F.col("_b"))
    return counts.join(firsts, "first_word").join(seconds, "second_word").select(
        "first_word", "second_word", "cnt", lift.alias("lift")
    )


#: About how many words a block of texts has.
_BLOCK = 4_000_000
#: What a block returns: one row with the places that are left and the phrase at each (and, at first, its text), and one
#: row for each different phrase, with its first place, how often it is there, and the word or the two phrases it is made of.
_FOUND = "block int, at int, word string, a long, b long, n long, places binary, phrases binary, text string"


def _found(block: pa.Scalar, places: np.ndarray, phrases: np.ndarray, text: pa.Scalar | None = None, **made_of: np.ndarray) -> pa.Table:
    """Rows of ``_FOUND`` for ``places`` and the phrases there, told apart by numbers; ``made_of`` has a value for each place."""
    _, first, number, n = np.unique(phrases, return_index=True, return_inverse=True, return_counts=True)
    whole = {"block": block, "places": np.diff(places, prepend=0).astype(np.int32).tobytes(), "phrases": number.astype(np.int32).tobytes(), "text": text}
    each = {"block": np.full(len(n), block.as_py()), "at": places[first], "n": n, **{k: v[first] for k, v in made_of.items()}}
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    columns = {}
    for name, kind in (c.split() for c in _FOUND.split(", ")):
        rest = pa.array(each[name]).cast(kinds[kind]) if name in each else pa.nulls(len(n), kinds[kind])
        columns[name] = pa.concat_arrays([pa.array([whole.get(name)], kinds[kind]), rest])
    return pa.table(columns)


def _single_words(texts: pa.Table) -> pa.Table:
    """The words of a block's texts, each text with a gap behind it, as phrases of one word."""
    words = texts["words"].combine_chunks().flatten()
    coded = words.dictionary_encode()
    number = coded.indices.to_numpy()
    places = np.flatnonzero(pc.not_equal(words, "\n").to_numpy(zero_copy_only=False))
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), " ")[0]
    names = coded.dictionary.to_numpy(zero_copy_only=False)
    return _found(texts["block"][0], places, number[places], joined, word=names[number[places]])


def _grow(left: pa.Table, often: pa.Table) -> pa.Table:
    """The phrases of a block that are one word longer, where two that occur ``often`` follow each other."""
    places, phrases = (np.frombuffer(left[c][0].as_py() if len(left) else b"", np.int32) for c in ("places", "phrases"))
    places = np.cumsum(places, dtype=np.int64)  # kept as distances, which pack well
    if not len(places) or not len(often):
        nothing = np.zeros(0, np.int64)
        return _found(pa.scalar(0, pa.int32()), nothing, nothing)[:0]
    known = np.full(phrases.max() + 1, -1)
    known[phrases[np.searchsorted(places, often["at"].to_numpy())]] = often["phrase"].to_numpy()
    kept = known[phrases] >= 0
    places, phrases = places[kept], phrases[kept].astype(np.int64)
    at = np.flatnonzero(places[1:] == places[:-1] + 1)
    a, b = phrases[at], phrases[at + 1]
    return _found(left["block"][0], places[at], a << 32 | b, a=known[a], b=known[b])


def _written_out(texts: pa.Table, longest: pa.Table) -> pa.Table:
    """``phrase, words, cnt`` for phrases given by a place in the block's text and a number of words."""
    text = texts["text"][0].as_py().encode()
    ends = np.r_[-1, np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" ")), len(text)]
    at, words = longest["at"].to_numpy(), longest["words"].to_numpy()
    phrases = [text[a + 1 : b].decode() for a, b in zip(ends[at], ends[at + words], strict=True)]
    return pa.table({"phrase": pa.array(phrases, pa.string()), "words": longest["words"], "cnt": longest["cnt"]})


def longest_repeated_phrases(texts: DataFrame, least: int = 10, body: str = "body", block: int = _BLOCK) -> DataFrame:
    """``phrase, words, cnt``: phrases of two or more words standing in ``least`` places, but in no longer such phrase.

    Phrases grow by one word at a time.  A phrase can only be repeated if it is
    without its last word, and without its first.  So each step looks only at
    places where two phrases that are left follow each other, and few are left
    after the first steps.  A phrase is among the longest if no repeated one of
    one word more is made of it.

    Texts are dealt out to blocks of about ``block`` words.  A block counts its
    own phrases, so one row for each different phrase is shuffled, not one for
    each place.  Phrases are known by one of their places, not by their words.
    """
    spark = texts.sparkSession
    ensure_checkpoint_dir(spark)
    characters = texts.agg(F.sum(F.length(body))).first()[0] or 0
    blocks = max(characters // (7 * block) + 1, spark.sparkContext.defaultParallelism)
    tasks = max(blocks, work_partitions(spark))
    number = F.pmod(F.xxhash64("text_id"), F.lit(blocks)).cast("int").alias("block")
    dealt = texts.where(F.col(body).isNotNull()).select(number, F.concat(marked_words(body), F.array(F.lit("\n"))).alias("words"))
    found = dealt.groupBy("block").applyInArrow(_single_words, _FOUND).checkpoint()
    whole = found.where("text IS NOT NULL").select("block", "text")

    same = Window.partitionBy("word", "a", "b")
    # in this order, the first places of phrases are spread over all blocks, which write the phrases out in the end
    place = F.shiftleft(F.col("at").cast("long"), 32) + F.col("block")
    longest = shorter = None
    words = 1
    while True:
        counted = found.where("n IS NOT NULL").select(
            "block", "at", "a", "b", F.sum("n").over(same).alias("cnt"), F.min(place).over(same).alias("phrase")
        )
        often = counted.where(F.col("cnt") >= least).checkpoint()
        once = often.where(F.col("phrase") == place)
        if shorter is not None:
            within = once.select(F.explode(F.array("a", "b")).alias("phrase")).distinct()
            ended = shorter.join(within.hint("merge"), "phrase", "left_anti").select("block", "at", F.lit(words - 1).cast("long").alias("words"), "cnt")
            longest = (longest.union(ended) if longest else ended).checkpoint()
        if often.isEmpty():
            break
        shorter = once if words > 1 else None
        left = found.where("places IS NOT NULL").select("block", "places", "phrases").repartition(tasks, "block")
        asked = often.select("block", "at", "phrase").repartition(tasks, "block")
        found = left.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(_grow, _FOUND).checkpoint()
        words += 1
    if longest is None:
        return spark.createDataFrame([], "phrase string, words long, cnt long")
    return whole.groupBy("block").cogroup(longest.groupBy("block")).applyInArrow(_written_out, "phrase string, words long, cnt long")
