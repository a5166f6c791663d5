"""Place rows on shards with a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size.  The shards take turns, each claiming the first free slot of its order,
until the table is full.  A row's key is hashed to a slot, and the slot names
the shard.  Shards get equally many slots, give or take one, and when a shard
is added or leaves, most slots keep their shard.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.tables import read

SLOTS = 65537
SHARDS = 64


def lookup_table(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """For each slot, the position in ``shards`` of the shard that holds it.  ``slots`` must be prime."""
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"slots must be prime, not {slots}")
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, at least one and at most one for each slot")
    draws = [hashlib.sha256(name.encode()).digest() for name in shards]
    position = [int.from_bytes(d[:8], "big") % slots for d in draws]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in draws]
    table, left = np.full(slots, -1, dtype=np.int32), slots
    while True:
        for k in range(len(shards)):
            while table[position[k]] >= 0:
                position[k] = (position[k] + step[k]) % slots
            table[position[k]] = k
            left -= 1
            if not left:
                return table


def place(rows: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row; columns of those names are replaced.

    Rows with equal keys share a shard.  Rows whose key is NULL are spread by the
    hash of all their columns.  The table has one row for each slot, whatever the
    size of the input, so it is broadcast.
    """
    spark = rows.sparkSession
    table = lookup_table(shards, slots)
    held = spark.createDataFrame([(k, shards[s]) for k, s in enumerate(table.tolist())], "slot int, shard string")
    rows = rows.drop("slot", "shard")
    spread = F.when(F.col(key).isNull(), F.xxhash64(*rows.columns)).otherwise(F.xxhash64(key))
    return rows.withColumn("slot", F.pmod(spread, F.lit(slots)).cast("int")).join(F.broadcast(held), "slot").select(*rows.columns, "slot", "shard")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document among 64, with the size of its text."""
    documents = read(spark, data_dir, "documents").select("doc_id", F.octet_length("text").cast("long").alias("text_bytes"))
    return place(documents, [f"shard-{k:03d}" for k in range(SHARDS)])
