"""Tell the language of texts, word by word, with a linear-chain conditional random field.

Texts may switch languages.  Every word is scored for each language by its
beginning and end (affixes), its letter triples (n-grams) and the word itself
(lexicon); learned transitions say how likely the next word stays in the same
language.  Forward-backward sums over all labellings of the words, which gives
each word a probability for every language, and a text the mean of its words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from wordtally.llm.arrays import LETTER, U64, PrefixHash, Texts, rows_of, runs, text_slices
from wordtally.llm.tables import read, with_columns, with_fields

WORD_BITS = 18
TRIPLE_BITS = 16
AFFIXES = (1, 2, 3, 4)
#: Words of a training excerpt, and of the runs that are labelled side by side.
EXCERPT = 24
RUN = 128
#: Bytes that are labelled at a time; longer texts are cut between words, and what one piece says is passed on to the others.
PIECE = 1 << 19
STEPS = 60
UNKNOWN = "und"


class Words(NamedTuple):
    """Words of each row; features of each word and each byte triple; each word's first triple, the end of its triples, and its own end."""

    per_row: np.ndarray
    features: np.ndarray
    triples: np.ndarray
    start: np.ndarray
    end: np.ndarray
    stop: np.ndarray


def _words(texts: Texts) -> Words:
    data = texts.data
    start, end = runs(LETTER[data], texts.offsets)
    of, size = PrefixHash(data), end - start
    columns = [of(start, end)]
    for k in AFFIXES:
        width = np.minimum(size, k)
        columns += [of(start, start + width) ^ U64(2 * k), of(end - width, end) ^ U64(2 * k + 1)]
    features = np.stack([(c * U64(0x9E3779B97F4A7C15) >> U64(64 - WORD_BITS)).astype(np.int32) for c in columns], axis=1)
    wide = np.r_[data, 0, 0].astype(np.uint32)
    triples = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(0x9E3779B1) >> np.uint32(32 - TRIPLE_BITS)
    return Words(np.diff(rows_of(start, texts.offsets)), features, triples.astype(np.int32), start, np.maximum(start, end - 2), end)


def _potentials(words: Words, of_word: np.ndarray, of_triple: np.ndarray) -> np.ndarray:
    """How well each language fits each word, on its own."""
    out = np.zeros((len(words.start), of_word.shape[1]))
    for k in range(words.features.shape[1]):
        out += of_word[words.features[:, k]]
    sums = np.zeros((len(words.triples) + 1, of_word.shape[1]))
    np.cumsum(of_triple[words.triples], axis=0, out=sums[1:])
    return out + sums[words.end] - sums[words.start]


def forward_backward(
    potentials: np.ndarray,
    there: np.ndarray,
    transitions: np.ndarray,
    expect: bool = False,
    entering: np.ndarray | None = None,
    leaving: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each word and, if asked for, the expected number of transitions.

    ``potentials`` are (run, word, label); ``there`` marks the words of each run, which come first.
    ``entering`` and ``leaving`` (run, label) weigh the labels of a run's first and last word by what lies outside it.
    """
    length, labels = potentials.shape[1:]
    fits = np.exp(potentials - potentials.max(axis=2, keepdims=True))
    moves = np.exp(transitions)
    entering, leaving = (np.ones((len(fits), labels)) if x is None else x for x in (entering, leaving))
    forward, backward = np.empty_like(fits), np.repeat(leaving[:, None], length, axis=1)
    step = entering * fits[:, 0]
    forward[:, 0] = step / step.sum(axis=1, keepdims=True)
    for t in range(1, length):
        step = forward[:, t - 1] @ moves * fits[:, t]
        forward[:, t] = step / step.sum(axis=1, keepdims=True)
    expected = np.zeros((labels, labels))
    for t in range(length - 2, -1, -1):
        ahead = fits[:, t + 1] * backward[:, t + 1]
        step = ahead @ moves.T
        backward[:, t] = np.where(there[:, t + 1, None], step / step.sum(axis=1, keepdims=True), leaving)
        if expect:
            pair = forward[:, t, :, None] * moves * ahead[:, None, :]
            pair /= pair.sum(axis=(1, 2), keepdims=True)
            expected += pair[there[:, t + 1]].sum(axis=0)
    each = forward * backward
    return each / each.sum(axis=2, keepdims=True), expected


def _passages(potentials: np.ndarray, there: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """For each run, how weights of its first word's labels turn into weights of its last word's labels."""
    fits = np.exp(potentials - potentials.max(axis=2, keepdims=True))
    out = np.eye(len(moves)) * fits[:, 0, None, :]
    for t in range(1, fits.shape[1]):
        step = out @ moves * fits[:, t, None, :]
        out = np.where(there[:, t, None, None], step / step.sum(axis=(1, 2), keepdims=True), out)
    return out


def _surroundings(
    passages: np.ndarray, opens: np.ndarray, moves: np.ndarray, before: np.ndarray, after: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """What the words around each stretch of text say about its first and its last word.

    ``opens`` marks stretches that begin a text; ``before`` and ``after`` hold for the first and the last stretch.
    """
    entering, leaving = np.ones((2, len(passages), len(moves)))
    entering[0], leaving[-1] = before, after
    for k in range(1, len(passages)):
        if not opens[k]:
            step = entering[k - 1] @ passages[k - 1] @ moves
            entering[k] = step / step.sum()
    for k in range(len(passages) - 1, 0, -1):
        if not opens[k]:
            step = moves @ (passages[k] @ leaving[k])
            leaving[k - 1] = step / step.sum()
    return entering, leaving


def fit(excerpts: list[tuple[str, int]], labels: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Learn word, triple and transition weights from monolingual excerpts put behind one another."""
    order = np.random.default_rng(5).permutation(len(excerpts))
    texts = next(text_slices(pa.array([excerpts[k][0] for k in order]), limit=1 << 30))
    words = _words(texts)
    label = np.repeat([excerpts[k][1] for k in order], words.per_row)
    length = min(4 * EXCERPT, len(label))
    n = len(label) // length * length
    one_hot = np.eye(labels)[label]
    observed = np.zeros((labels, labels))
    runs_of = label[:n].reshape(-1, length)
    np.add.at(observed, (runs_of[:, :-1].ravel(), runs_of[:, 1:].ravel()), 1)
    there = np.ones(runs_of.shape, dtype=bool)

    size = np.maximum(words.end - words.start, 0)
    holder = np.repeat(np.arange(len(size)), size)
    triple = words.triples[np.repeat(words.start - np.r_[0, np.cumsum(size)[:-1]], size) + np.arange(len(holder))]
    weights = [np.zeros((1 << WORD_BITS, labels)), np.zeros((1 << TRIPLE_BITS, labels)), np.zeros((labels, labels))]
    squares = [np.full_like(w, 1e-8) for w in weights]
    for _ in range(STEPS):
        scores = _potentials(words, weights[0], weights[1])
        each, expected = forward_backward(scores[:n].reshape(-1, length, labels), there, weights[2], expect=True)
        miss = np.zeros_like(scores)
        miss[:n] = each.reshape(-1, labels) - one_hot[:n]
        slopes = [np.empty_like(weights[0]), np.empty_like(weights[1]), expected - observed]
        for k in range(labels):
            by_word = np.repeat(miss[:, k], words.features.shape[1])
            slopes[0][:, k] = np.bincount(words.features.ravel(), by_word, 1 << WORD_BITS)
            slopes[1][:, k] = np.bincount(triple, miss[holder, k], 1 << TRIPLE_BITS)
        for w, g, s in zip(weights, slopes, squares, strict=True):
            g += 0.01 * w
            s += g * g
            w -= 0.1 * g / np.sqrt(s)
    return weights[0].astype(np.float32), weights[1].astype(np.float32), weights[2]


def _excerpts(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            words = text.split()
            at = zlib.crc32(str(doc_id).encode()) % max(1, len(words) - length)
            found.append(" ".join(words[at : at + length]))
        yield with_columns(batch.select(["doc_id", "lang"]), excerpt=pa.array(found, pa.string()))


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: tuple[np.ndarray, np.ndarray, np.ndarray] | None


def train(documents: DataFrame, max_documents: int = 4000, excerpt_words: int = EXCERPT) -> LanguageModel:
    """Learn from ``documents (doc_id, text, lang)``.

    The model is fitted on one excerpt, of ``excerpt_words`` words, of each of at
    most ``max_documents`` documents, both chosen by a hash of the id.  Rows with a NULL teach nothing.
    """
    known = documents.where("doc_id is not null and text is not null and lang is not null")
    chosen = known.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    rows = (
        known.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id")
        .mapInArrow(lambda b: _excerpts(excerpt_words, b), "doc_id long, lang string, excerpt string").collect()
    )
    rows.sort()
    languages = sorted({r.lang for r in rows})
    excerpts = [(r.excerpt.lower(), languages.index(r.lang)) for r in rows if any(c.isalpha() for c in r.excerpt)]
    return LanguageModel(languages, fit(excerpts, len(languages)) if excerpts else None)


class _Runs(NamedTuple):
    """The words of some rows in runs of equal length: each word's row, run and place in it, and its potentials there."""

    words: Words
    row: np.ndarray
    run: np.ndarray
    place: np.ndarray
    opens: np.ndarray
    potentials: np.ndarray
    there: np.ndarray


def _in_runs(texts: Texts, weights: tuple[np.ndarray, np.ndarray, np.ndarray]) -> _Runs:
    words = _words(texts)
    row = np.repeat(np.arange(len(words.per_row)), words.per_row)
    place = np.arange(len(row)) - np.repeat(np.cumsum(words.per_row) - words.per_row, words.per_row)
    first = place % RUN == 0
    run = np.cumsum(first) - 1
    potentials = np.zeros((np.count_nonzero(first), RUN, len(weights[2])))
    there = np.zeros(potentials.shape[:2], dtype=bool)
    potentials[run, place % RUN] = _potentials(words, weights[0], weights[1])
    there[run, place % RUN] = True
    return _Runs(words, row, run, place % RUN, place[first] == 0, potentials, there)


def _pieces(texts: Texts) -> Iterator[Texts]:
    """A row of more than ``PIECE`` bytes in pieces that hold words, none of them cut; other rows as they are."""
    if len(texts.data) <= PIECE or len(texts.offsets) > 2:
        yield texts
        return
    inside, begin = LETTER[texts.data], 0
    while begin < len(inside):
        end = min(begin + PIECE, len(inside))
        if end < len(inside):
            end += int(np.argmin(inside[end:]))
            end = len(inside) if inside[end] else end
        if inside[begin:end].any():
            yield Texts(texts.first, texts.last, texts.data[begin:end], np.array([0, end - begin]))
        begin = end


def _labelled(
    texts: Texts, weights: tuple[np.ndarray, np.ndarray, np.ndarray]
) -> Iterator[tuple[Texts, _Runs, np.ndarray]]:
    """The label probabilities of every word, as if each text were one run, with one piece in memory at a time."""
    moves = np.exp(weights[2])
    even = np.ones(len(moves))
    pieces = list(_pieces(texts))
    ends = [(even, even)] * len(pieces)
    if len(pieces) > 1:
        whole = []
        for piece in pieces:
            each = _in_runs(piece, weights)
            passage = None
            for step in _passages(each.potentials, each.there, moves):
                passage = step if passage is None else passage @ moves @ step
                passage = passage / passage.sum()
            whole.append(passage)
        ends = zip(*_surroundings(np.array(whole), np.arange(len(whole)) == 0, moves, even, even), strict=True)
    for piece, (before, after) in zip(pieces, ends, strict=True):
        each = _in_runs(piece, weights)
        if not len(each.run):
            continue
        passages = each.potentials[:, 0, :, None]
        if not each.opens.all():
            passages = _passages(each.potentials, each.there, moves)
        entering, leaving = _surroundings(passages, each.opens, moves, before, after)
        found = forward_backward(each.potentials, each.there, weights[2], entering=entering, leaving=leaving)[0]
        yield piece, each, found[each.run, each.place]


def _label(texts: Texts, weights: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """Mean label probabilities of each row's words; 0 for rows without words."""
    out, count = np.zeros((texts.last - texts.first, len(weights[2]))), np.zeros(texts.last - texts.first)
    for _, each, found in _labelled(texts, weights):
        count += each.words.per_row
        for k in range(out.shape[1]):
            out[:, k] += np.bincount(each.row, found[:, k], len(out))
    return out / np.maximum(count, 1)[:, None]


def label_words(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of each word of ``documents (doc_id, text)``, for texts that switch languages.

    Returns ``doc_id``, ``word_no`` (from 0), ``word`` in lower case, ``lang`` and
    ``score``, its probability given the whole text.  Words are runs of letters.
    NULL texts and texts without letters give no rows, and neither does a model
    that had nothing to learn from.
    """
    schema = "doc_id long, word_no long, word string, lang string, score double"
    languages, weights = model
    if weights is None:
        return documents.sparkSession.createDataFrame([], schema)
    shared = documents.sparkSession.sparkContext.broadcast(tuple(weights))

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(pc.utf8_lower(batch["text"]), limit=PIECE):
                before = 0  # words in earlier pieces; only a text by itself has several
                for piece, each, found in _labelled(texts, shared.value):
                    data, per_row = piece.data.tobytes(), each.words.per_row
                    number = np.arange(len(found)) - np.repeat(np.cumsum(per_row) - per_row, per_row) + before
                    spans = zip(each.words.start.tolist(), each.words.stop.tolist(), strict=True)
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"].take(pa.array(piece.first + each.row)),
                            "word_no": pa.array(number),
                            "word": pa.array([data[a:b].decode() for a, b in spans], pa.string()),
                            "lang": pa.array([languages[k] for k in found.argmax(axis=1)], pa.string()),
                            "score": pa.array(found.max(axis=1)),
                        }
                    )
                    before += len(found)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(labelled, schema)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the mean probability of that language over the words of the whole text.

    Columns of those names are replaced.  A NULL text or one without a letter is
    ``und``, with score 0, as is every text if the model had nothing to learn from.
    Texts of any length are labelled as a whole, half a megabyte at a time.  An
    empty table gives an empty one; rows that share an id are labelled each by itself.
    """
    languages, weights = model
    documents = documents.drop("lang_pred", "score")
    if weights is None:
        return documents.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    shared = documents.sparkSession.sparkContext.broadcast(tuple(weights))

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = [_label(texts, shared.value) for texts in text_slices(pc.utf8_lower(batch["text"]), limit=PIECE)]
            each = np.concatenate(each) if each else np.zeros((0, len(languages)))
            names = pa.array([languages[k] for k in each.argmax(axis=1)], pa.string())
            yield with_columns(batch, lang_pred=names, score=pa.array(np.minimum(each.max(axis=1, initial=0), 1.0)))

    found = documents.mapInArrow(labelled, with_fields(documents.schema, lang_pred=StringType(), score=DoubleType()))
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return found.withColumns(
        {"lang_pred": F.when(letters, F.col("lang_pred")).otherwise(UNKNOWN), "score": F.when(letters, F.col("score")).otherwise(0.0)}
    )


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, with a fifth of the ids held out of training to measure it.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.
    """
    documents = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify(documents.select("doc_id", "text"), train(documents.where(~held_out)))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
