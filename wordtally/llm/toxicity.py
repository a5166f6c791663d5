"""Score texts for toxicity with a classifier learned from toxic examples and unlabelled text.

Confirmed toxic documents are few, and most clean ones were never labelled.
Non-negative positive-unlabelled learning needs no clean examples: it corrects
the risk over unlabelled text by the share of toxic documents expected in it
(the class prior), and never lets the corrected part fall below zero, which
would mean that the model had learned the examples by heart.

The model is linear over words and word beginnings.  A document's score does
not depend on the order of rows or on other documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from wordtally.llm.arrays import LETTER, U64, PrefixHash, Texts, rows_of, runs, text_slices
from wordtally.llm.tables import free_name, read, with_columns, with_fields

BITS = 20
PREFIXES = range(3, 10)
FEATURES = 2048
STEPS = 400
THRESHOLD = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """``slots[feature]`` is the position of its weight, 0 for features that the model ignores."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Words of each row, and a feature matrix: for each word the word itself and its beginnings of
    3 to 9 bytes (0 where the word is not longer)."""
    start, end = runs(LETTER[texts.data], texts.offsets)
    of = PrefixHash(texts.data)
    shift, one = U64(64 - BITS), U64(1)
    found = np.zeros((len(start), 1 + len(PREFIXES)), dtype=np.int32)
    found[:, 0] = (of(start, end) >> shift) | one
    for k, width in enumerate(PREFIXES, 1):
        longer = np.flatnonzero(end - start > width)
        at = start[longer]
        found[longer, k] = ((of(at, at + width) >> shift) | one) ^ one
    return np.diff(rows_of(start, texts.offsets)), found


def _counts(words: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and value of each feature that occurs; values damp repeats and long texts."""
    key = np.repeat(np.arange(len(words)), words)[:, None] << BITS | found
    key, times = np.unique(key[found > 0], return_counts=True)
    row = key >> BITS
    return row, key & ((1 << BITS) - 1), np.log1p(times) * (20 / np.maximum(words[row], 1)) ** 0.25


def _sigmoid(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-x))


def fit(positive: list, unlabelled: list, prior: float) -> ToxicityModel:
    """Minimise the non-negative positive-unlabelled risk of a logistic model.

    Each example is a pair of arrays, features and values.  Only the features
    most over-represented in the toxic examples get a weight.  Without toxic
    examples every text scores 0.
    """
    size = 1 << BITS
    slots = np.zeros(size, dtype=np.int16)
    if not positive or not unlabelled or prior <= 0:
        return ToxicityModel(slots, np.zeros(1), -np.inf)
    sets = []
    for examples in (positive, unlabelled):
        row = np.repeat(np.arange(len(examples)), [len(f) for f, _ in examples])
        sets.append((row, np.concatenate([f for f, _ in examples]), np.concatenate([v for _, v in examples]), len(examples)))
    share = [np.bincount(f, minlength=size) / n for _, f, _, n in sets]
    z = (share[0] - share[1]) / np.sqrt(share[0] / len(positive) + share[1] / len(unlabelled) + 1e-9)
    best = np.argsort(-z, kind="stable")[:FEATURES]
    slots[best] = np.arange(1, len(best) + 1)
    (pr, pf, pv, pn), (ur, uf, uv, un) = [
        (row[known], slots[f[known]], v[known], n) for row, f, v, n in sets for known in [slots[f] > 0]
    ]

    width = len(best) + 1
    weights = np.zeros(width)  # position 0 is the bias
    weights[0] = np.log(prior)
    mean, square = np.zeros(width), np.zeros(width)
    for step in range(1, STEPS + 1):
        zp = weights[0] + np.bincount(pr, weights[pf] * pv, pn)
        zu = weights[0] + np.bincount(ur, weights[uf] * uv, un)
        negative = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        if negative >= 0:
            gp, gu = np.full(pn, -prior / pn), _sigmoid(zu) / un
        else:  # overfitted: step back up the negative risk
            gp, gu = prior * _sigmoid(zp) / pn, -_sigmoid(zu) / un
        slope = np.bincount(pf, gp[pr] * pv, width) + np.bincount(uf, gu[ur] * uv, width) + 1e-5 * weights
        slope[0] = gp.sum() + gu.sum()
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    bias, weights[0] = weights[0], 0.0
    return ToxicityModel(slots, weights, float(bias))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(pc.utf8_lower(batch["text"])):
            words, found = _features(texts)
            row, feature, value = _counts(words, found)
            cut = np.searchsorted(row, np.arange(1, len(words)))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].slice(texts.first, len(words)),
                    "toxic": batch["toxic"].slice(texts.first, len(words)),
                    "features": pa.array([x.tobytes() for x in np.split(feature.astype(np.int32), cut)], pa.binary()),
                    "values": pa.array([x.tobytes() for x in np.split(value.astype(np.float32), cut)], pa.binary()),
                }
            )


def train(documents: DataFrame, labels: DataFrame, max_positive: int = 2000, max_unlabelled: int = 4000) -> ToxicityModel:
    """Learn from documents ``(doc_id, text)`` and labels ``(doc_id, toxic)``.

    The model is fitted on a bounded sample, chosen by a hash of the id: at most
    ``max_positive`` documents labelled toxic and ``max_unlabelled`` documents
    whose labels are not looked at.  The class prior is the toxic share over all
    labels.  Rows with a NULL id or label teach nothing.
    """
    known = labels.where("doc_id is not null and toxic is not null")
    prior = known.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0

    def pick(ids: DataFrame, toxic: bool, n: int) -> DataFrame:
        return ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(n).withColumn("toxic", F.lit(toxic))

    chosen = pick(known.where("toxic = 1"), True, max_positive).union(
        pick(documents.where("doc_id is not null"), False, max_unlabelled)
    )
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .mapInArrow(_examples, "doc_id long, toxic boolean, features binary, values binary")
        .collect()
    )
    rows.sort(key=lambda r: (r.doc_id, r.toxic, r.features))
    read_back = [(r.toxic, np.frombuffer(r.features, np.int32), np.frombuffer(r["values"], np.float32)) for r in rows]
    return fit([x[1:] for x in read_back if x[0]], [x[1:] for x in read_back if not x[0]], prior)


def score(documents: DataFrame, model: ToxicityModel, out: str = "score") -> DataFrame:
    """Add ``out``, a score from 0 to 1, to every row of ``documents``; whole texts are read.

    A column of that name is replaced.  A NULL or empty text gets the score of a
    text without any known feature.  Very long texts are read in one piece, and
    repeated rows get equal scores.  An empty table gives no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model.slots, model.weights, model.bias))
    kept = documents.drop(out)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, weights, bias = shared.value
        for batch in batches:
            total = np.zeros(len(batch))
            for texts in text_slices(pc.utf8_lower(batch["text"])):
                words, found = _features(texts)
                found[slots[found] == 0] = 0
                row, feature, value = _counts(words, found)
                total[texts.first : texts.last] = np.bincount(row, weights[slots[feature]] * value, len(words))
            yield with_columns(batch, **{out: pa.array(_sigmoid(total + bias))})

    return kept.mapInArrow(scores, with_fields(kept.schema, **{out: DoubleType()}))


def _held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def _trained(spark: SparkSession, documents: DataFrame, data_dir: str) -> ToxicityModel:
    labels = read(spark, data_dir, "labels").select("doc_id", "toxic")
    return train(documents.where(~_held_out()), labels.where(~_held_out()))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with a third of the ids held out of training to measure it.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.7).
    A NULL id counts as not held out, but teaches nothing.
    """
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = score(documents, _trained(spark, documents, data_dir))
    return scored.select(
        "doc_id",
        F.coalesce(_held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def drop_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents scored below the threshold, unchanged."""
    out = free_name(documents, "score")
    return score(documents, _trained(spark, documents, data_dir), out).where(F.col(out) < THRESHOLD).select(documents.columns)
