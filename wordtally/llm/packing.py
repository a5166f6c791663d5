"""Pack tokenized documents into training sequences of a fixed length.

Only longer documents are cut.  How pieces share sequences depends on their
lengths alone, so the packing is worked out on a table with the number of
pieces of each length, and its size does not grow with the corpus.  A sequence
starts with the longest piece left.  Where one, two or three lengths fill its
gap exactly, they are taken; where none do, the longest piece that fits goes in
and the search goes on with the smaller gap.  Each combination is used as often
as there are pieces for it.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from wordtally.llm.arrays import LOWER, SPACE, PrefixHash, Texts, rows_of, runs, text_slices
from wordtally.llm.tables import read, with_fields
from wordtally.work import ensure_checkpoint_dir

LENGTH = 2048
TOKENIZER = "word_bpe_49k.json"
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED = 400_000
ASCII_LETTER = np.zeros(256, dtype=bool)
ASCII_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


def _encode(tokenizer, ends: np.ndarray, words: list[str]) -> dict[str, bytes]:
    """Ids of words without white space.

    A word of letters alone is one unit for the tokenizer.  Such words of ASCII
    letters go to its merge rules directly; others go through all of it in one
    string, cut where an id ends a unit.  The rest are encoded one by one.
    """
    plain, letters, rest = [], [], []
    for word in words:
        kind = rest if not word.isalpha() else plain if word.isascii() and word.islower() else letters
        kind.append(word)
    found = {w: array("I", [t.id for t in tokenizer.model.tokenize(w)]).tobytes() for w in plain}
    together = np.array(tokenizer.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0].ids, "<u4")
    last = np.flatnonzero(ends[together]) + 1
    if len(last) == len(letters):
        found.update((w, together[a:b].tobytes()) for w, a, b in zip(letters, np.r_[0, last], last, strict=False))
    else:  # a letter whose lower case is more than letters
        rest += letters
    encoded = tokenizer.encode_batch_fast(rest, add_special_tokens=False)
    found.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(rest, encoded, strict=True))
    return found


def _units(texts: Texts, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word; a full stop or comma behind an ASCII letter is a unit of its own."""
    start, end = runs(~SPACE[data], texts.offsets)
    long = np.flatnonzero(end - start > 1)
    tail = end[long] - 1
    tail = tail[((data[tail] == ord(".")) | (data[tail] == ord(","))) & ASCII_LETTER[data[tail - 1]]]
    return np.sort(np.r_[start, tail]), np.sort(np.r_[end, tail])


def _tokens(tokenizer, ends: np.ndarray, ids: dict[int, bytes], texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, and where each text's begin, with the total at the end."""
    data = texts.data
    if b"<|" not in data.tobytes():  # that could open a special token, whose letters must stay as they are
        data = LOWER[data]
    start, end = _units(texts, data)
    keys, first, which = np.unique(PrefixHash(data)(start, end), return_index=True, return_inverse=True)
    keys = keys.tolist()
    if len(ids) > REMEMBERED:
        ids.clear()
    new = [k for k, key in enumerate(keys) if key not in ids]
    raw = data.tobytes()
    words = [raw[a:b].decode() for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist(), strict=True)]
    if words:
        encoded = _encode(tokenizer, ends, words)
        ids.update((keys[k], encoded[word]) for k, word in zip(new, words, strict=True))
    found = [ids[key] for key in keys]
    flat = np.frombuffer(b"".join(found), "<u4")
    size = np.fromiter(map(len, found), np.int64, len(found)) // 4
    begin, size = (np.cumsum(size) - size)[which], size[which]
    upto = np.r_[0, np.cumsum(size)]
    return flat[np.repeat(begin - upto[:-1], size) + np.arange(upto[-1])], upto[rows_of(start, texts.offsets)]


def _pieces(kept: dict, length: int, with_ids: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenize by words: white space ends a token, so a word's ids do not depend on its neighbours.

    ``kept`` holds the tokenizer's ``json``.  A Python worker keeps it for all tasks of a job, so the
    ids of words go there too.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(kept["json"])
    ends = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    ends[[k for token, k in tokenizer.get_vocab(with_added_tokens=False).items() if token.endswith("</w>")]] = True
    ids = kept.setdefault("ids", {})
    for batch in batches:
        for texts in text_slices(batch["text"]):
            tokens, begin = _tokens(tokenizer, ends, ids, texts)
            rows = []
            for row, (a, b) in enumerate(zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True), texts.first):
                own = tokens[a:b].tobytes() + b"\0\0\0\0"
                for piece, at in enumerate(range(0, len(own), 4 * length)):
                    part = own[at : at + 4 * length]
                    rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part), part if with_ids else None))
            row, piece, start, size, crc, part = zip(*rows, strict=True)
            columns = {
                "doc_id": batch["doc_id"].take(pa.array(row, pa.int64())),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()),
                "length": pa.array(size, pa.int64()),
                "ids_crc32": pa.array(crc, pa.int64()),
            }
            if with_ids:
                columns["ids"] = pa.array([np.frombuffer(p, "<i4") for p in part], pa.list_(pa.int32()))
            yield pa.record_batch(columns)


def plan(counts: dict[int, int], length: int = LENGTH) -> list[tuple[int, list[int]]]:
    """Sequences for ``counts`` of pieces by length: how often each combination of lengths is used."""
    left = np.zeros(length + 1, dtype=np.int64)
    for size, n in counts.items():
        left[size] = n
    plans = []
    while left.any():
        sequence = [int(np.flatnonzero(left)[-1])]
        free = left.copy()
        free[sequence[0]] -= 1
        gap = length - sequence[0]
        while gap and (fit := _fill(free, gap)):
            sequence += fit
            for size in fit:
                free[size] -= 1
                gap -= size
        times = min(int(left[size]) // n for size, n in Counter(sequence).items())
        for size, n in Counter(sequence).items():
            left[size] -= times * n
        plans.append((times, sorted(sequence, reverse=True)))
    return plans


def _fill(free: np.ndarray, gap: int) -> list[int]:
    """One, two or three available lengths that add up to ``gap``, or else the longest that fits, or none."""
    if free[gap]:
        return [gap]
    if pair := _pair(free, gap):
        return pair
    fitting = np.flatnonzero(free[:gap])
    for size in fitting[::-1].tolist():
        if 3 * size < gap:
            break
        free[size] -= 1
        pair = _pair(free, gap - size)
        free[size] += 1
        if pair:
            return [size, *pair]
    return fitting[-1:].tolist()


def _pair(free: np.ndarray, total: int) -> list[int]:
    """Two available lengths that add up to ``total``, the first as long as possible."""
    upper = np.arange(total - 1, (total - 1) // 2, -1)
    ok = np.flatnonzero((free[upper] > 0) & (free[total - upper] > (upper * 2 == total)))
    return [int(upper[ok[0]]), int(total - upper[ok[0]])] if len(ok) else []


def _slots(plans: list[tuple[int, list[int]]]) -> np.ndarray:
    """For each run of equal lengths in a combination: length, rank of the first piece that goes there,
    times the combination is used, its first sequence, and the offset; by length and rank."""
    rows, ranks, sequence = [], Counter(), 0
    for times, sizes in plans:
        offset = 0
        for size, n in Counter(sizes).items():
            rows.append((size, ranks[size], times, sequence, offset))
            ranks[size] += times * n
            offset += size * n
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces (doc_id, piece, length)`` of at most ``length`` tokens.

    Sequences are filled from offset 0 without gaps.  Pieces of equal length are
    interchangeable; they are ranked within partitions, so that no task sorts all
    pieces of a frequent length.  Columns of those two names are replaced.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    # ranks build on the partition of a piece, which must not change when a task runs again
    fixed = pieces.drop("sequence_id", "offset").checkpoint().withColumn("_partition", F.spark_partition_id())
    counts = fixed.groupBy("length", "_partition").agg(F.count("*").alias("n")).checkpoint()
    by_length = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = pieces.sparkSession.sparkContext.broadcast(_slots(plan(by_length, length)))
    before = Window.partitionBy("length").orderBy("_partition").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.withColumn("_before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    local = Window.partitionBy("length", "_partition").orderBy("doc_id", "piece")
    ranked = (
        fixed.withColumn("_local", F.row_number().over(local)).join(ranks, ["length", "_partition"])
        .select(*[c for c in fixed.columns if c != "_partition"], F.expr("_before + _local - 1").alias("_rank"))
    )

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, first, times, sequence, offset = slots.value.T
        index = size << 48 | first
        for batch in batches:
            own, rank = (np.asarray(batch[c]).astype(np.int64) for c in ("length", "_rank"))
            at = np.searchsorted(index, own << 48 | rank, side="right") - 1
            turn, place = divmod(rank - first[at], times[at])
            kept = batch.select([c for c in batch.schema.names if c != "_rank"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(sequence[at] + place), pa.array(offset[at] + turn * own)],
                names=[*kept.schema.names, "sequence_id", "offset"],
            )

    return ranked.mapInArrow(places, with_fields(ranked.drop("_rank").schema, sequence_id=LongType(), offset=LongType()))


def tokenize(documents: DataFrame, tokenizer_dir: str | None = None, length: int = LENGTH, with_ids: bool = True) -> DataFrame:
    """Token ids of ``documents (doc_id, text)``, each document ending with id 0, in pieces of at most ``length``.

    Returns ``doc_id``, ``piece``, ``start`` (ids of the document before the piece),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers) and, if
    asked for, ``ids``.  A NULL or empty text is the id 0 alone.  ``tokenizer_dir``
    defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast({"json": file.read()})
    kind = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: _pieces(shared.value, length, with_ids, batches), kind
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document goes in sequences of 2048 tokens."""
    return pack(tokenize(read(spark, data_dir, "documents"), with_ids=False))


def pack_sequences(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The packed corpus without its ids: the place of every piece of ``documents``."""
    return pack(tokenize(documents, with_ids=False))
