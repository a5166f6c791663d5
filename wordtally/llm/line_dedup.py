"""Remove passages that repeat across documents, in whole lines.

Lines are hashed, and rolling hashes over the line hashes find chunks: a chunk
opens at a line that its content selects and closes as soon as it holds enough
words.  Both ends depend on the chunk's own lines only, so text put in front of
a passage does not shift them, and equal passages give equal chunks in every
document.  A chunk that several documents hold stays in the document with the
smallest id and is removed from the others, once its bytes are found equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from wordtally.llm.arrays import SPACE, U64, PrefixHash, Texts, runs, text_slices
from wordtally.llm.tables import free_name, read, with_columns, with_fields, with_length
from wordtally.work import ensure_checkpoint_dir

MIN_WORDS = 51
NEWLINE = ord("\n")


def _lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line, and each row's first line with the total at the end."""
    breaks = np.flatnonzero(texts.data == NEWLINE)
    start = np.sort(np.r_[texts.offsets[:-1], breaks + 1], kind="stable")
    end = np.sort(np.r_[texts.offsets[1:], breaks], kind="stable")
    first = np.searchsorted(breaks, texts.offsets) + np.arange(len(texts.offsets))
    return start, end, first


def _apart(opens: np.ndarray, closes: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Which chunks are enough where a line repeats many times: equal chunks that start line by line need not overlap."""
    if not len(key):
        return np.zeros(0, dtype=bool)
    goes_on = np.r_[False, (key[1:] == key[:-1]) & (opens[1:] == opens[:-1] + 1)]
    at = np.arange(len(key))
    since = at - np.maximum.accumulate(np.where(goes_on, 0, at))
    return (since % (closes - opens + 1) == 0) | ~np.r_[goes_on[1:], False]


def _chunks(min_words: int, every: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch["text"]):
            start, end, first = _lines(texts)
            hashes = PrefixHash(texts.data)(start, end)
            words = np.r_[0, np.searchsorted(runs(~SPACE[texts.data], texts.offsets)[0], end)]
            row = np.repeat(np.arange(len(first) - 1), np.diff(first))
            line = np.arange(len(start))
            # the shortest chunks of enough words that start at a line, and those that end at one
            last = np.searchsorted(words, words[:-1] + min_words) - 1
            opening = np.searchsorted(words, words[1:] - min_words, side="right") - 1
            forward, backward = last < first[row + 1], opening >= first[row]
            pairs = np.unique(
                np.r_[np.c_[line, last][forward], np.c_[opening, line][backward]].astype(np.int64), axis=0
            )
            opens, closes = pairs[:, 0], pairs[:, 1]
            key = PrefixHash(hashes)(opens, closes + 1)
            chosen = (key % U64(every) == 0) & _apart(opens, closes, key)
            opens, closes, key = opens[chosen], closes[chosen], key[chosen]
            of = row[opens]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(pa.array(texts.first + of)),
                    "first": pa.array((opens - first[of]).astype(np.int32)),
                    "last": pa.array((closes - first[of]).astype(np.int32)),
                    "chunk": pa.array(key.view(np.int64)),
                }
            )


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of lines ``first`` to ``last``."""
    for batch in batches:
        found = [
            "\n".join(text.split("\n")[first : last + 1])
            for text, first, last in zip(*(batch[c].to_pylist() for c in ("text", "from_first", "from_last")), strict=True)
        ]
        kept = batch.select(["from_doc", "from_first", "from_last"])
        yield with_columns(kept, passage=pa.array(found, pa.string()))


def _removal(out: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = [], []
        for text, claims in zip(batch["text"].to_pylist(), batch["_claims"].to_pylist(), strict=True):
            gone: set[int] = set()
            if claims and text is not None:
                lines = text.split("\n")
                for claim in claims:
                    span = range(claim["first"], claim["last"] + 1)
                    if "\n".join(lines[span.start : span.stop]) == claim["passage"]:
                        gone.update(span)
                text = "\n".join(line for k, line in enumerate(lines) if k not in gone)
            texts.append(text)
            removed.append(sorted(gone))
        at = batch.schema.get_field_index("text")
        kept = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
        kept = kept.select([c for c in kept.schema.names if c != "_claims"])
        yield with_columns(kept, **{out: pa.array(removed, pa.list_(pa.int64()))})


def remove_repeated_passages(
    documents: DataFrame, min_words: int = MIN_WORDS, every: int = 1, out: str = "removed_lines"
) -> DataFrame:
    """``documents`` with ``text`` freed of passages that a document of smaller id holds too.

    A passage is a run of whole lines of at least ``min_words`` words.  Repeats
    within one document stay.  ``out`` lists the zero-based lines that
    went (a column of that name is replaced).  A text that is a copy of another
    one ends up empty.  NULL texts, short texts and rows without an id are
    returned as they are; rows that share an id count as one document.

    ``every`` thins the index: a chunk counts only if its rolling hash is a
    multiple of it.  At 1, no repeated passage is missed; at n, only passages
    that hold many chunks are sure to be found.
    """
    documents = documents.drop(out)
    chunks = (
        documents.where("doc_id is not null and text is not null")
        .select("doc_id", "text")
        .mapInArrow(lambda b: _chunks(min_words, every, b), "doc_id long, first int, last int, chunk long")
    )
    origin = (
        chunks.groupBy("chunk")
        .agg(F.min(F.struct("doc_id", "first")).alias("origin"), F.max("doc_id").alias("other"))
        .where("origin.doc_id < other")
        .select("chunk", F.col("origin.doc_id").alias("from_doc"), F.col("origin.first").alias("from_first"))
    )
    # chunks of one passage overlap: join them to one claim for each passage and origin
    repeats = chunks.join(origin, "chunk").where("doc_id > from_doc").withColumn("shift", F.expr("from_first - first"))
    along = Window.partitionBy("doc_id", "from_doc", "shift").orderBy("first", "last")
    reach = F.max("last").over(along.rowsBetween(Window.unboundedPreceding, -1))
    claims = (
        repeats.withColumn("opens", F.when(F.col("first") <= reach + 1, 0).otherwise(1))
        .withColumn("passage_no", F.sum("opens").over(along.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "from_doc", "shift", "passage_no")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .select(
            "doc_id", "first", "last", "from_doc",
            F.expr("first + shift").alias("from_first"), F.expr("last + shift").alias("from_last"),
        )
        .checkpoint()
    )
    texts = documents.where("text is not null").select(F.col("doc_id").alias("from_doc"), "text")
    passages = (
        texts.join(claims.select("from_doc", "from_first", "from_last").distinct(), "from_doc")
        .mapInArrow(_passages, "from_doc long, from_first int, from_last int, passage string")
    )
    found = (
        claims.join(passages, ["from_doc", "from_first", "from_last"])
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("first", "last", "passage")).alias("_claims"))
    )
    columns = documents.columns
    return (
        documents.join(found, "doc_id", "left")
        .select(*columns, "_claims")
        .mapInArrow(lambda b: _removal(out, b), with_fields(documents.schema, **{out: ArrayType(LongType())}))
    )


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages of over 50 words that an earlier document has.

    Returns ``doc_id``, ``text`` and ``removed_lines``.
    """
    ensure_checkpoint_dir(spark)
    return remove_repeated_passages(read(spark, data_dir, "documents").select("doc_id", "text"))


def drop_repeated_passages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents without repeated passages; a document of which nothing is left goes."""
    ensure_checkpoint_dir(spark)
    out = free_name(documents, "removed_lines")
    cleaned = remove_repeated_passages(documents, out=out)
    emptied = (F.size(out) > 0) & ~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    return with_length(cleaned.where(~emptied).select(documents.columns))
