"""Mix sources in given proportions.

The mix is dealt out in blocks of equally many words.  Sainte-Laguë
apportionment gives every source a whole number of blocks: the next block goes
to the source with the highest quotient of target and twice its blocks plus one.
In the same way, each source's blocks are dealt out to its shards.

A shard holds its documents in a seeded order, as a ring of words cut into
blocks.  The seed also draws the block to begin with.  From the document there
on, the shard's quota of blocks is taken, going round again where it is larger
than the shard.  So at most one document of a source and shard is cut.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.llm.arrays import SPACE, runs, text_slices
from wordtally.llm.tables import read, stored, with_length

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
#: Words in a block.  Sources miss their targets by half a block at most, apart from what the limit on repeats takes.
BLOCK = 64
#: Shards of each source.  Other numbers of shards or words in a block give other mixes.
SHARDS = 64
SEED = 7
ADDED = ["size", "source_size", "target", "taken"]


def capped_shares(weights: list[float], total: float, caps: list[float]) -> list[float]:
    """Share ``total`` by ``weights``; what goes over a cap is shared again among the others."""
    shares, free = [0.0] * len(weights), [k for k in range(len(weights)) if caps[k] > 0]
    while free:
        unit = total / sum(weights[k] for k in free)
        over = [k for k in free if weights[k] * unit > caps[k]]
        if not over:
            for k in free:
                shares[k] = weights[k] * unit
            break
        for k in over:
            shares[k] = caps[k]
            total -= caps[k]
        free = [k for k in free if k not in set(over)]
    return shares


def apportion(targets: list[float], blocks: int) -> list[int]:
    """Deal ``blocks`` out by highest quotients; ties go to the earlier target."""
    whole, n = sum(targets), len(targets)
    quota = [0] * n
    if whole <= 0 or blocks <= 0:
        return quota
    if blocks > n:  # a divisor this large deals out no block too many; the last ones follow one by one
        divisor = whole / (blocks - n / 2)
        quota = [int(t / divisor + 0.5) for t in targets]
    queue = [(-t / (2 * q + 1), k) for k, (t, q) in enumerate(zip(targets, quota, strict=True)) if t > 0]
    heapq.heapify(queue)
    for _ in range(blocks - sum(quota)):
        k = queue[0][1]
        quota[k] += 1
        heapq.heapreplace(queue, (-targets[k] / (2 * quota[k] + 1), k))
    return quota


class Quota(NamedTuple):
    """What the mix takes of one shard: ``words`` in all, of a ``length`` of words there are."""

    of_source: str | None
    of_shard: int
    length: int
    source_size: int
    target: float
    words: int


def quotas(
    lengths: dict[tuple[str | None, int], int], weights: tuple[float, ...], share: float, most_repeats: int, block: int
) -> list[Quota]:
    """Quotas for all shards, by source and shard, from their numbers of words."""
    shards: dict[str | None, list[int]] = {}
    for source, shard in sorted(lengths, key=lambda k: (k[0] is None, k)):
        shards.setdefault(source, []).append(shard)
    sizes = [sum(lengths[source, k] for k in own) for source, own in shards.items()]
    targets = capped_shares(
        [weights[k % len(weights)] for k in range(len(sizes))], share * sum(sizes), [most_repeats * n for n in sizes]
    )
    blocks, plan = apportion(targets, round(sum(targets) / block)), []
    for (source, own), size, target, won in zip(shards.items(), sizes, targets, blocks, strict=True):
        whole = target >= most_repeats * size  # then nothing is left to choose
        for k, q in zip(own, apportion([lengths[source, k] for k in own], won), strict=True):
            n = lengths[source, k]
            plan.append(Quota(source, k, n, size, float(target), most_repeats * n if whole else min(q * block, most_repeats * n)))
    return plan


def _sized(documents: DataFrame, seed: int) -> DataFrame:
    """``source, size, order`` of each document: its words, and its place in the seeded order."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return documents.select("source", size.alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("order"), F.struct("*").alias("row"))


def _taken(
    sized: DataFrame,
    sizes: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most_repeats: int = MOST_REPEATS,
    seed: int = SEED,
    shards: int = SHARDS,
    block: int = BLOCK,
) -> DataFrame:
    """Add ``source_size, target, taken`` to ``source, size, order, row``.

    ``sizes`` holds ``source, size, order`` alone, from which all quotas follow.
    So texts pass through a single running sum.
    """
    spark, own = sizes.sparkSession, Window.partitionBy("source", "shard")

    def along(rows: DataFrame, *ties: str) -> DataFrame:
        """Add ``at``: the words before each document in its shard."""
        upto = F.sum("size").over(own.orderBy("order", "size", *ties).rowsBetween(Window.unboundedPreceding, 0))
        shard = F.pmod("order", F.lit(shards)).cast("int")
        return rows.withColumn("shard", shard).withColumn("at", upto - F.col("size"))

    placed = along(sizes)
    ends = placed.groupBy("source", "shard").agg(F.sum("size").alias("length"))
    blocks = F.greatest(F.ceil(F.col("length") / block), F.lit(1))
    drawn = ends.select(
        F.col("source").alias("of_source"), F.col("shard").alias("of_shard"), "length",
        (F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), blocks) * block).alias("drawn"),
    )
    here = F.col("source").eqNullSafe(F.col("of_source")) & (F.col("shard") == F.col("of_shard"))
    firsts = placed.join(drawn, here).where("at <= drawn").groupBy("source", "shard", "length").agg(F.max("at").alias("first"))
    found = {(r.source, r.shard): r for r in firsts.collect()}
    plan = [
        (*q, found[q.of_source, q.of_shard].first)
        for q in quotas({k: r.length for k, r in found.items()}, weights, share, most_repeats, block)
    ]
    types = "of_source string, of_shard int, length long, source_size long, target double, words long, first long"
    return (
        along(sized, "row")
        .join(spark.createDataFrame(plan, types), here)
        .withColumn("on", F.when(F.col("length") > 0, F.pmod(F.col("at") - F.col("first"), F.greatest("length", F.lit(1)))))
        .withColumn("rounds", F.expr("if(length > 0, words div length, 0)"))
        .withColumn("taken", F.expr("size * rounds + greatest(0, least(size, words - rounds * length - on))"))
        .select("row", "size", "source_size", "target", F.when(F.col("size") > 0, F.col("taken")).otherwise(0).alias("taken"))
    )


def mix(
    documents: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most_repeats: int = MOST_REPEATS,
    seed: int = SEED,
    shards: int = SHARDS,
    block: int = BLOCK,
) -> DataFrame:
    """Add to each of ``documents (doc_id, text, source)`` how many of its words the mix takes.

    Sources in the order of their code points, NULL last, have the ``weights`` in
    turn and share ``share`` times all words; none goes beyond ``most_repeats``
    times its size, and the rest is shared again.  Added columns, which replace
    columns of those names: ``size`` (words), ``source_size``, ``target`` and
    ``taken`` (words, repeats counted).  NULL and empty texts have size 0 and
    nothing taken.  Every run takes the same, on any cluster; only rows that are
    equal in all columns may swap places.  An empty table gives no rows.  The
    driver holds one row for each source and shard.
    """
    sized = _sized(documents, seed)
    mixed = _taken(sized, stored(sized.drop("row"), "mixing"), weights, share, most_repeats, seed, shards, block)
    return mixed.select(*(F.col("row")[c].alias(c) for c in documents.columns if c not in ADDED), *ADDED)


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From ``row`` and ``part``: the rows' own columns, each text cut behind its first ``part`` words."""
    for batch in batches:
        rows, part, cut = batch["row"], batch["part"].to_pylist(), []
        names, columns = [f.name for f in rows.type], rows.flatten()
        at = names.index("text")
        for texts in text_slices(columns[at], limit=1):
            end = runs(~SPACE[texts.data], texts.offsets)[1][part[texts.first] - 1]
            cut.append(texts.data[:end].tobytes().decode())
        columns[at] = pa.array(cut, columns[at].type)
        yield pa.RecordBatch.from_arrays(columns, names=names)


def write_out(documents: DataFrame) -> DataFrame:
    """The mix itself: a row of ``documents`` for each time that it is taken, with its own columns only.

    Where a quota ends inside a document, its last copy holds the beginning only.
    """
    sized = _sized(documents, SEED)
    mixed = _taken(sized, stored(sized.drop("row"), "mixing"))
    copies = F.concat(
        F.expr("array_repeat(cast(0 as long), cast(taken div size as int))"), F.expr("filter(array(taken % size), x -> x > 0)")
    )
    taken = mixed.where("taken > 0").select("row", F.explode(copies).alias("part"))
    whole = taken.where("part = 0").select("row.*")
    return whole.union(taken.where("part > 0").mapInArrow(_beginnings, whole.schema))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text", "source")
    # words are counted once, and texts are not read again
    sizes = stored(_sized(documents, SEED).withColumn("row", F.struct("row.doc_id")), "mixing")
    mixed = _taken(sizes, sizes)
    return mixed.select("row.doc_id", *ADDED)


def mix_sources(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The mixed corpus: documents are left out, kept or repeated as their source's quota has it."""
    return with_length(write_out(documents))
