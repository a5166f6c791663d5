"""Vectors of whole numbers made from embeddings, so that sums and products of them are exact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """True for a vector that is not NULL and holds only finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~odd


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, vector``: each component of ``embedding`` times ``scale``, rounded down; vectors that are not finite go.

    Components beyond 64 bits take the nearest 64-bit number.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where(is_finite("embedding")).select("vec_id", whole.alias("vector"))
