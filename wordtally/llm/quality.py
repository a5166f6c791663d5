"""Judge document quality by simple rules and an isolation forest over their statistics.

Fixed rules drop texts that are too short or mostly repeat themselves.  Among
the rest, documents whose statistics are unlike the others' are isolated by few
random splits.  How few make a document bad is read off labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.llm.arrays import SPACE, U64, PrefixHash, mix, rows_of, runs, text_slices, window_hashes
from wordtally.llm.tables import read
from wordtally.work import ensure_checkpoint_dir

WINDOW = 8
SYMBOL = np.zeros(256, dtype=bool)
SYMBOL[list(b"#*$%&|<>")] = True
TREES = 100
SAMPLE = 256
DEPTH = 8
#: What the forest looks at; rates, so that the length of a text does not count.  Repeats are left to the fixed
#: rules: few good texts have any, so the forest would take them for the oddest of all.
RATES = {
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
}


def _repeated(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries occur more than once in their row, and which of them are not the first."""
    key = mix(hashes ^ mix(row.astype(U64) + U64(1)))
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    again, some = np.zeros(len(key), bool), np.zeros(len(key), bool)
    again[order[1:]] = same
    some[order[1:]] = same
    some[order[:-1]] |= same
    return some, again


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch["text"]):
            data, offsets = texts.data, texts.offsets
            n = len(offsets) - 1

            def per_row(flags: np.ndarray, offsets: np.ndarray = offsets) -> np.ndarray:
                return np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][offsets])

            of = PrefixHash(data)
            start, end = runs(~SPACE[data], offsets)
            first = rows_of(start, offsets)
            words = np.diff(first)
            row = np.repeat(np.arange(n), words)

            windows = window_hashes(of(start, end), WINDOW)
            inside = np.flatnonzero(np.arange(len(windows)) + WINDOW <= first[row[: len(windows)] + 1])
            twice = inside[_repeated(windows[inside], row[inside])[0]]
            cover = np.zeros(len(start) + 1, dtype=np.int64)
            np.add.at(cover, twice, 1)
            np.add.at(cover, twice + WINDOW, -1)

            breaks = np.flatnonzero(data == ord("\n"))
            opens = np.sort(np.r_[offsets[:-1], breaks + 1], kind="stable")
            closes = np.sort(np.r_[offsets[1:], breaks], kind="stable")
            line_row = np.repeat(np.arange(n), np.diff(np.searchsorted(breaks, offsets)) + 1)
            full = np.searchsorted(start, closes) > np.searchsorted(start, opens)
            again = _repeated(of(opens[full], closes[full]), line_row[full])[1]

            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].slice(texts.first, n),
                    "n_words": pa.array(words.astype(np.int64)),
                    "word_chars": pa.array(per_row(~SPACE[data] & (data & 0xC0 != 0x80))),
                    "n_symbols": pa.array(per_row(SYMBOL[data])),
                    "n_dup_lines": pa.array(np.bincount(line_row[full][again], minlength=n)),
                    "n_repeat_words": pa.array(np.diff(np.r_[0, np.cumsum(np.cumsum(cover[:-1]) > 0)][first])),
                }
            )


def statistics(documents: DataFrame) -> DataFrame:
    """Rule statistics of whole texts ``(doc_id, text)``; all are 0 for a NULL or empty text.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, any of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words inside runs of eight words that the text has at
    least twice.  ``base_failed`` is true under 20 words, or if more than 30 % of
    the words are repeated.
    """
    counts = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(_statistics, counts)
        .withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"))
    )


def _expected_depth(n: np.ndarray) -> np.ndarray:
    """Mean depth at which random splits isolate one of ``n`` rows."""
    n = np.maximum(n, 1.0)
    return np.where(n < 2, 0.0, np.where(n < 3, 1.0, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n))


def _nodes(rows: np.ndarray, tree: np.ndarray, feature: np.ndarray, split: np.ndarray, depth: int) -> np.ndarray:
    """The node of its ``tree`` that each row reaches after ``depth`` splits; -1 if it stays in a leaf before that."""
    node, every = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
    for _ in range(depth):
        f = np.where(node < 0, -1, feature[tree, node])
        node = np.where(f < 0, -1, 2 * node + 1 + (rows[every, f] > split[tree, node]))
    return node


def grow_forest(rates: DataFrame, seed: int = 3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trees of random splits over all rows of ``rates (doc_id, ...)``: for each tree and node its feature (-1: leaf),
    split point, and path length as a share of the mean one.  Node k has the children 2k+1 and 2k+2.

    The rows are dealt out to the trees by a hash of their id.  Each row is in one tree, or in as many as it
    takes for a tree to have about ``SAMPLE`` rows.  All trees grow by one level at a time: tasks find the range
    and number of the rows in each node, and only these figures are collected.
    """
    random = np.random.default_rng(seed)
    nodes = 2 ** (DEPTH + 1) - 1
    feature = np.full((TREES, nodes), -1)
    split, length = np.zeros((TREES, nodes)), np.zeros((TREES, nodes))
    copies = int(np.clip(np.ceil(TREES * SAMPLE / max(1, rates.count())), 1, TREES))
    names = [c for c in rates.columns if c != "doc_id"]
    dealt = rates.select(F.pmod(F.xxhash64("doc_id"), F.lit(TREES)).cast("int").alias("tree"), *names)
    ends = [f"{end}_{c}" for end in ("min", "max") for c in names]
    size = np.ones(TREES)

    for depth in range(DEPTH + 1):
        shared = rates.sparkSession.sparkContext.broadcast((feature, split))

        def ranges(batches: Iterator[pd.DataFrame], depth: int = depth, shared: Broadcast = shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = np.tile(batch[names].to_numpy(), (copies, 1))
                tree = (batch["tree"].to_numpy() + np.arange(copies)[:, None]).ravel() % TREES
                found = pd.DataFrame(rows, columns=names).assign(tree=tree, node=_nodes(rows, tree, *shared.value, depth))
                groups = found[found["node"] >= 0].groupby(["tree", "node"])
                part = pd.concat([groups.min(), groups.max(), groups.size()], axis=1)
                yield part.set_axis([*ends, "n"], axis=1).reset_index()

        parts = dealt.mapInPandas(ranges, f"tree long, node long, {', '.join(f'{c} double' for c in ends)}, n long")
        both = [(F.min if c.startswith("min") else F.max)(c) for c in ends]
        for tree, node, n, *range_ in sorted(map(tuple, parts.groupBy("tree", "node").agg(F.sum("n"), *both).collect())):
            low, high = np.reshape(range_, (2, -1))
            varied = np.flatnonzero(low < high)
            if not depth:
                size[tree] = n
            if depth == DEPTH or not len(varied):
                length[tree, node] = (depth + _expected_depth(np.array(float(n)))) / max(1.0, _expected_depth(np.array(size[tree])))
                continue
            f = random.choice(varied)
            feature[tree, node], split[tree, node] = f, random.uniform(low[f], high[f])
    return feature, split, length


def anomaly(rows: np.ndarray, forest: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """From 0 to 1; a row that few splits isolate has a high value."""
    total, every = np.zeros(len(rows)), np.arange(len(rows))
    for feature, split, length in zip(*forest, strict=True):
        node = np.zeros(len(rows), dtype=np.int64)
        for _ in range(DEPTH):
            f = feature[node]
            node = np.where(f < 0, node, 2 * node + 1 + (rows[every, f] > split[node]))
        total += length[node]
    return 2 ** (-total / TREES)


def calibrate(known: DataFrame) -> float:
    """The anomaly up to which documents are kept: the one that puts the fewest rows of ``known (anomaly, good)``
    on the wrong side.

    Halfway to the next value seen.  Without labels of both kinds, everything is kept.
    """
    if known.select("good").distinct().count() < 2:
        return 1.0
    # if the rows up to a value are kept, each bad one among them is one more on the wrong side, each good one is one less
    more = known.groupBy("anomaly").agg(F.sum(F.when(F.col("good"), -1).otherwise(1)).alias("more"))
    more = more.withColumn("range", F.floor(F.col("anomaly") * 1000)).checkpoint()
    ranges = more.groupBy("range").agg(F.sum("more").alias("whole"))
    before = F.sum("whole").over(Window.orderBy("range")) - F.col("whole")
    within = F.sum("more").over(Window.partitionBy("range").orderBy("anomaly"))
    wrong = more.join(ranges.select("range", before.alias("before")), "range").select((F.col("before") + within).alias("wrong"), "anomaly")
    best = wrong.agg(F.min(F.struct("wrong", "anomaly"))).first()[0].anomaly
    after = more.where(F.col("anomaly") > best).agg(F.min("anomaly")).first()[0]
    return (best + (1.0 if after is None else after)) / 2


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of every document, with ``anomaly`` and ``kept``.

    The forest is grown from all documents that pass the fixed rules, and its
    threshold set by all of them that ``labels (doc_id, quality)`` mark as good
    (1) or bad (0).  NULL ids and labels teach nothing.  ``kept`` is false if the
    fixed rules fail, or if the document is more anomalous than the threshold.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    counted = statistics(documents).checkpoint()
    passed = counted.where("not base_failed and doc_id is not null")
    forest = grow_forest(passed.selectExpr("doc_id", *(f"{v} as {k}" for k, v in RATES.items())))
    shared = documents.sparkSession.sparkContext.broadcast(forest)

    def scores(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(anomaly(np.column_stack(batch), shared.value))

    value = F.pandas_udf(scores, "double")
    scored = counted.withColumn("anomaly", value(*(F.expr(v) for v in RATES.values()))).checkpoint()
    known = scored.where("not base_failed").join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
    threshold = calibrate(known.select("anomaly", (F.col("quality") == 1).alias("good")))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= threshold))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is good enough to keep."""
    labels = read(spark, data_dir, "labels")
    return judge(read(spark, data_dir, "documents"), labels)
