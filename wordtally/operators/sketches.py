"""Approximate summaries that merge across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quantile_rows(values: DataFrame, column: str, qs: list[float], out: str, accuracy: int = 10_000) -> DataFrame:
    """``q, out``: approximate quantiles of ``column`` (rank error <= 1/accuracy).

    One row per requested ``q``; ``out`` is NULL when ``values`` is empty.
    """
    est = values.agg(
        F.percentile_approx(F.col(column), F.array(*[F.lit(q) for q in qs]), accuracy).alias("_v")
    )
    return est.select(
        F.explode(
            F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.coalesce("_v", F.array(*[F.lit(None).cast("long") for _ in qs])).alias("v"))
        ).alias("_z")
    ).select(F.col("_z.q").cast("double").alias("q"), F.col("_z.v").cast("long").alias(out))
