"""Groups of rows that links connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id in ``links`` ``(a, b)``: the smallest id it can reach.

    Every round points each id at the smallest id near it, first along links to
    larger ids and then along links to smaller ones, until only stars are left.
    The number of rounds grows with the logarithm of the longest chain.  Links
    of an id to itself and repeated links change nothing; no link gives no row.
    """
    edges = _ordered(links.select("a", "b")).checkpoint()
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        out = both.join(least, "a").where("b > a").select("b", "m")
        down = _ordered(out.toDF("a", "b")).persist()
        least = down.groupBy("b").agg(F.min("a").alias("m"))
        joined = down.join(least, "b").select(F.col("a").alias("x"), "m")
        after = _ordered(joined.toDF("a", "b").union(least.select(F.col("b").alias("a"), F.col("m").alias("b")))).checkpoint()
        down.unpersist()
        # edges hold (smaller, larger); done when no larger id has two smaller ones and no centre has one
        tangled = after.groupBy("b").count().where("count > 1").select("b").union(after.select("a").intersect(after.select("b")))
        edges = after
        if tangled.isEmpty():
            return edges.select(F.col("b").alias("id"), F.col("a").alias("component_id")).union(
                edges.select("a", "a").distinct()
            )


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the smaller id in ``a``."""
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
