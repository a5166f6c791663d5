"""Whiten vectors: turn them so that their components are uncorrelated and vary equally.

The covariance of two dimensions is half of what the variance of their sum has
beyond the two variances.  So the job adds up squares only: of every centred
dimension and of every sum of two.  Vectors hold whole numbers, which makes all
of these sums exact, whatever the order in which tasks finish.  What reaches the
driver is one number for each pair of dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordtally.llm.tables import read, stored
from wordtally.llm.vectors import whole_vectors

COMPONENTS = 4
LIMB = 60  # sums pass between tasks in two parts of so many bits, and so never overflow
ROWS_AT_ONCE = 1024
FLAT = 1e-12  # a direction with less than this share of all variance counts as constant


class Whitening(NamedTuple):
    """What turns the vectors of one length into uncorrelated ones."""

    n: int
    sums: list[int]
    turned: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - np.array([s / self.n for s in self.sums])) @ self.turned

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Exact sum over all dimensions of the squares of ``n * x - sum``; None if it needs more than 64 bits."""
        most = self.n * _size(vectors) + max(map(abs, self.sums), default=0)
        kind = np.int64 if most**2 * len(self.sums) < 1 << 63 else object
        centred = vectors.astype(kind) * self.n - np.array(self.sums, dtype=kind)
        return [int(d) if d < 1 << 63 else None for d in (centred * centred).sum(axis=1)]


def _size(values: np.ndarray) -> int:
    """The largest absolute value."""
    return max(abs(int(values.max(initial=0))), abs(int(values.min(initial=0))))


def _by_length(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Pieces of the batches with the vectors of one length as a matrix; empty vectors are left out."""
    for batch in batches:
        lengths = pa.compute.list_value_length(batch["vector"]).to_numpy(zero_copy_only=False)
        for length in np.unique(lengths[lengths > 0]):
            own = batch.take(pa.array(np.flatnonzero(lengths == length)))
            for first in range(0, own.num_rows, ROWS_AT_ONCE):
                rows = own.slice(first, ROWS_AT_ONCE)
                yield rows, rows["vector"].flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, length)


def sums(vectors: np.ndarray) -> dict[tuple[int, int], int]:
    """Number of vectors, and the sum of each dimension."""
    total = vectors.sum(axis=0, dtype=np.int64 if _size(vectors) < 1 << 52 else object)
    return {(-1, -1): len(vectors)} | {(i, i): int(t) for i, t in enumerate(total)}


def squares(vectors: np.ndarray, centre: list[int]) -> dict[tuple[int, int], int]:
    """Sum of the squares of each centred dimension ``(i, i)`` and of each sum of two ``(i, j)``."""
    small = _size(vectors) + max(map(abs, centre)) < 1 << 25
    kind = np.int64 if small else object
    x = vectors.astype(kind) - np.array(centre, dtype=kind)
    found = {(i, i): int(t) for i, t in enumerate((x * x).sum(axis=0))}
    for i in range(x.shape[1] - 1):
        pairs = x[:, i : i + 1] + x[:, i + 1 :]
        total = np.einsum("ij,ij->j", pairs, pairs) if small else (pairs * pairs).sum(axis=0)
        found |= {(i, i + 1 + j): int(t) for j, t in enumerate(total)}
    return found


def _added_up(vectors: DataFrame, part: Callable[[np.ndarray], dict[tuple[int, int], int]]) -> dict[int, dict]:
    """``part`` of all vectors, added up exactly for each length: first within tasks, then between them."""

    def within_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int, int], int] = {}
        for _, x in _by_length(batches):
            for at, value in part(x).items():
                key = (x.shape[1], *at)
                totals[key] = totals.get(key, 0) + value
        if totals:
            limbs = zip(*((value >> LIMB, value & (1 << LIMB) - 1) for value in totals.values()))
            keys = [pa.array(c, pa.int32()) for c in zip(*totals)]
            yield pa.RecordBatch.from_arrays(
                [*keys, *(pa.array(c, pa.decimal128(38, 0)) for c in limbs)], ["length", "i", "j", "high", "low"]
            )

    parts = vectors.mapInArrow(within_task, "length int, i int, j int, high decimal(38,0), low decimal(38,0)")
    found: dict[int, dict] = {}
    for r in parts.groupBy("length", "i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect():
        found.setdefault(r.length, {})[r.i, r.j] = (int(r.high) << LIMB) + int(r.low)
    return found


def covariance(n: int, rest: list[int], squared: dict[tuple[int, int], int]) -> np.ndarray:
    """Covariances from the squares of dimensions and of their sums; ``rest`` is what each centred dimension adds up to."""
    d = len(rest)

    def variance(i: int, j: int) -> int:  # times n * n
        left = rest[i] if i == j else rest[i] + rest[j]
        return n * squared[i, j] - left * left

    alone, out = [variance(i, i) for i in range(d)], np.empty((d, d))
    for i in range(d):
        out[i, i] = alone[i] / n**2
        for j in range(i + 1, d):
            out[i, j] = out[j, i] = (variance(i, j) - alone[i] - alone[j]) / (2 * n**2)
    return out


def fit(vectors: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """By length of vector, the directions in which the rows of ``vectors`` (column ``vector``) vary most."""
    totals = _added_up(vectors, sums)
    count = {length: t.pop((-1, -1)) for length, t in totals.items()}
    total = {length: [t[i, i] for i in range(length)] for length, t in totals.items()}
    centre = {length: [(2 * s + count[length]) // (2 * count[length]) for s in t] for length, t in total.items()}
    squared = _added_up(vectors, lambda x: squares(x, centre[x.shape[1]]))
    models = {}
    for length, n in count.items():
        rest = [s - n * c for s, c in zip(total[length], centre[length])]
        v = covariance(n, rest, squared[length])
        values, directions = (a[..., ::-1][..., :components] for a in np.linalg.eigh(v))
        varies = values > FLAT * max(v.trace(), np.finfo(float).tiny)
        scale = np.where(varies, 1 / np.sqrt(np.where(varies, values, 1)), 0)
        explained = np.where(varies, values, 0) / (v.trace() or 1)
        models[length] = Whitening(n, total[length], directions * scale, explained)
    errors = _identity_errors(vectors, models)
    return {length: m._replace(identity_error=errors[length]) for length, m in models.items()}


def _identity_errors(vectors: DataFrame, models: dict[int, Whitening]) -> dict[int, float]:
    """How far the covariance of the whitened vectors is from the identity, at most, over directions that vary."""

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, x in _by_length(batches):
            white = models[x.shape[1]].apply(x)
            i, j = np.triu_indices(white.shape[1])
            columns = np.full(len(i), x.shape[1]), i, j, (white.T @ white)[i, j]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["length", "i", "j", "product"])

    parts = vectors.mapInArrow(products, "length long, i long, j long, product double")
    errors = dict.fromkeys(models, 0.0)
    for r in parts.groupBy("length", "i", "j").agg(F.sum("product").alias("product")).collect():
        m = models[r.length]
        if m.explained[r.i] and m.explained[r.j]:
            errors[r.length] = max(errors[r.length], abs(r["product"] / m.n - (r.i == r.j)))
    return errors


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for each row and leading component.

    ``vectors`` holds ``vec_id`` and ``vector``, an array of whole numbers
    without NULLs; other columns are left out.  The fit takes every distinct
    vector once, however many rows repeat it; ``n`` is their number.
    ``deviation`` is the exact squared distance from the mean, times ``n``
    squared, or NULL beyond 64 bits.  Vectors of each length are whitened by
    themselves, and empty ones have no component.  A direction in which nothing
    varies gives 0.  An empty table gives no rows.
    """
    models = fit(stored(vectors.select("vector").distinct(), "distinct_vectors"), components)
    rest = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    schema = StructType([vectors.schema["vec_id"], *StructType.fromDDL(rest).fields])

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, x in _by_length(batches):
            m = models[x.shape[1]]
            white, k = m.apply(x), m.turned.shape[1]
            each = pa.array(np.repeat(np.arange(len(x)), k))
            columns = [
                rows["vec_id"].take(each),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), m.n)),
                pa.array(m.deviations(x), pa.int64()).take(each),
                pa.array(white.ravel()),
                pa.array(np.tile(m.explained, len(x))),
                pa.array(np.full(len(each), m.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return vectors.select("vec_id", "vector").mapInArrow(apply, schema)


def whiten_embeddings(spark, data_dir: str) -> DataFrame:
    """The four leading components of every vector of the ``embeddings`` table, in steps of 1/256."""
    return whiten(whole_vectors(read(spark, data_dir, "embeddings")))
