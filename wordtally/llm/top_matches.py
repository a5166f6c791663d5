"""Exact search for the vectors with the highest inner products, by the threshold algorithm.

The vectors that a task reads are held in blocks.  In each block, every
dimension has a list of the vectors sorted by their component.  The search reads
all lists from both ends at once and scores each vector that it meets.  What it
has not met yet lies, in every dimension, between the places reached; so no such
vector can score more than the sum of its largest possible products.  A query is
done with a block once this bound is below the lowest of its best scores, which
go on from block to block.

Vectors are dealt out to groups and queries to chunks; each task searches one
group for one chunk, so memory depends on neither table's size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.llm.vectors import whole_vectors
from wordtally.llm.tables import read
from wordtally.operators.ranking import top_k_per_group

K = 5
QUERIES_IN_A_CHUNK = 4096
VECTORS_IN_A_GROUP = 1 << 17
BLOCK = 8192
FIRST_DEPTH = 32
QUERIES_AT_ONCE = 256
MAX_TASKS = 20_000
NOTHING = np.iinfo(np.int64).min


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all rows of ``b``; beyond 64 bits, the nearest 64-bit number."""
    largest = [max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0)))) for x in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    exact = a.astype(object) @ b.astype(object).T if a.shape[1] else np.zeros((len(a), len(b)), object)
    return np.clip(exact, NOTHING + 1, np.iinfo(np.int64).max).astype(np.int64)


class Search:
    """The best scores so far of some queries of one length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.scores = np.full((len(ids), k), NOTHING)
        self.found = np.zeros((len(ids), k), np.int64)

    def look_through(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Search one block."""
        n = len(ids)
        lists = np.argsort(vectors, axis=0)
        unseen, depth, going = np.ones(n, bool), 0, np.arange(len(self.ids))
        while len(going) and unseen.any():
            further = min(2 * depth or FIRST_DEPTH, n)
            met = np.zeros(n, bool)
            met[lists[depth:further]] = met[lists[n - further : n - depth]] = True
            if 2 * further >= n or not vectors.shape[1]:
                met[:] = True
            new = np.flatnonzero(met & unseen)
            self._score(going, ids[new], vectors[new])
            unseen[new], depth = False, further
            if unseen.any():
                least, most = (np.take_along_axis(vectors, lists[[at]], 0) for at in (depth, n - 1 - depth))
                queries = self.vectors[going]
                bound = inner_products(np.maximum(queries, 0), most) + inner_products(np.minimum(queries, 0), least)
                going = going[bound[:, 0] >= self.scores[going, -1]]  # an equal score may belong to a smaller id

    def _score(self, going: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        for part in np.split(going, range(QUERIES_AT_ONCE, len(going), QUERIES_AT_ONCE)):
            scores = inner_products(self.vectors[part], vectors)
            scores[self.ids[part][:, None] == ids] = NOTHING
            floor = np.maximum(self.scores[part, -1], NOTHING + 1)
            if len(ids) > self.k:
                floor = np.maximum(floor, np.partition(scores, len(ids) - self.k, axis=1)[:, len(ids) - self.k])
            query, at = np.nonzero(scores >= floor[:, None])
            query = np.r_[query, np.repeat(np.arange(len(part)), self.k)]
            score = np.r_[scores[query[: len(at)], at], self.scores[part].ravel()]
            found = np.r_[ids[at], self.found[part].ravel()]
            order = np.lexsort((found, ~score, query))
            query = query[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            best = rank < self.k
            self.scores[part[query[best]], rank[best]] = score[order][best]
            self.found[part[query[best]], rank[best]] = found[order][best]

    def result(self) -> pa.RecordBatch:
        query, rank = np.nonzero(self.scores > NOTHING)
        columns = self.ids[query], self.found[query, rank], self.scores[query, rank]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    """Runs of rows with the same task, length and kind: that key, their ids and their vectors."""
    for batch in batches:
        keys = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("task", "length", "kind")])
        edges = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for start, end in zip([0, *edges], [*edges, batch.num_rows]):
            for first in range(start, end, BLOCK):
                rows = batch.slice(first, min(BLOCK, end - first))
                values = rows["vector"].flatten().to_numpy(zero_copy_only=False)
                yield tuple(keys[:, first]), rows["vec_id"].to_numpy(), values.reshape(rows.num_rows, keys[1, first])


def _search(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Queries come before the vectors of their task and length."""
    search, at, waiting = None, None, []
    for (task, length, kind), ids, vectors in _blocks(batches):
        if at != (task, length):
            if search:
                yield search.result()
            search, at, waiting = None, (task, length), []
        if kind == 0:
            waiting.append((ids, vectors))
        elif waiting or search:
            search = search or Search(*(np.concatenate(x) for x in zip(*waiting)), k)
            waiting = []
            search.look_through(ids, vectors)
    if search:
        yield search.result()


def best_matches(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` vectors with the highest inner products.

    Both tables hold ``vec_id`` and ``vector``, an array of whole numbers without
    NULLs; other columns are ignored.  A query never finds the vector with its
    own id.  Equal scores go to the smaller id.  Vectors of another length than
    the query's are no candidates; with fewer than ``k`` candidates, all are
    returned.  A query row that is there twice counts once.  If either table is empty, so is the result.
    """
    spark = vectors.sparkSession
    chunks = max(1, -(-queries.count() // QUERIES_IN_A_CHUNK))
    groups = max(-(-vectors.count() // VECTORS_IN_A_GROUP), -(-2 * spark.sparkContext.defaultParallelism // chunks))
    tasks = min(chunks * groups, MAX_TASKS)
    own, all_of = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40)), lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    copies = queries.select("vec_id", "vector").dropDuplicates(["vec_id"]).select(
        "vec_id", "vector", F.lit(0).alias("kind"), (own % chunks).alias("chunk"), all_of(groups).alias("group")
    )
    dealt = vectors.select(
        "vec_id", "vector", F.lit(1).alias("kind"), all_of(chunks).alias("chunk"), (own % groups).alias("group")
    )
    both = copies.union(dealt).select(
        (F.col("chunk") * groups + F.col("group")).alias("task"), F.size("vector").alias("length"), "kind", "vec_id", "vector"
    )
    found = (
        both.repartitionById(tasks, (F.col("task") % tasks).cast("int"))
        .sortWithinPartitions("task", "length", "kind")
        .mapInArrow(lambda batches: _search(batches, k), "query_id long, vec_id long, score long")
    )
    order = [F.col("score").desc(), F.col("vec_id")]
    return top_k_per_group(found, ["query_id"], k, order).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"
    )


def match_embeddings(spark, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector of the ``embeddings`` table among all others."""
    vectors = whole_vectors(read(spark, data_dir, "embeddings"))
    return best_matches(vectors, vectors.where(F.pmod("vec_id", F.lit(50)) == 0))
