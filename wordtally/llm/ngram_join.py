"""Find near-duplicate texts: an exact Jaccard join over sets of word n-grams.

The order of all n-grams (by hash) is cut into vertical fragments.  Each task
sees one fragment of every document's set, so no task needs a whole set or a
whole corpus, and overlaps counted in the fragments add up to the overlap of a
pair.  The join runs in two steps:

1. Every fragment reports which of its n-grams several documents hold.  Summed
   over the fragments, this bounds the overlap that a document can have with
   any other; most documents are out after this step.
2. The rest are compared by their rarest shared n-grams.  Within the documents
   that share an n-gram, everyone is compared with one leader first: the one
   with the smallest share of n-grams of its own, which edited copies resemble
   most.  Of documents that this leaves in different groups, two are compared
   only if enough n-grams follow the first that they share.  So a large group of
   near copies costs links in proportion to its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.llm.arrays import LOWER, SPACE, U64, PrefixHash, mix, rows_of, runs, text_slices, window_hashes
from wordtally.llm.links import components
from wordtally.llm.tables import read, stored
from wordtally.work import ensure_checkpoint_dir, work_partitions

WIDTH = 5
PERCENT = 80
#: Fragments of the second step; a set is compared in so many parts.
PARTS = 4
#: Bytes sent for an n-gram; its fragment stands for the rest of the hash.
SENT = 5
#: Bytes of text for each task that holds fragments, which bounds its memory.
TASK_BYTES = 64 << 20
#: Sizes within a band differ by at most this factor.
BAND = 1.05

_ABOUT = "doc_id long, size int, low long, high long"
_FRAGMENTS = f"fragment int, batch long, row binary, grams binary, {_ABOUT}"
_SHARED = f"batch long, row binary, grams binary, holders binary, {_ABOUT}"
_DOCUMENTS = f"{_ABOUT}, grams array<long>, holders array<int>"


def _sets(width: int, fragments: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's n-gram sets, by fragment, and a line with size and signature for each document."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        ids = batch["doc_id"]
        for texts in text_slices(batch["text"]):
            low = LOWER[texts.data]
            start, end = runs(~SPACE[low], texts.offsets)
            words = PrefixHash(low)(start, end)
            first = rows_of(start, texts.offsets)
            grams = window_hashes(words, width)
            sets = []
            for a, b in zip(first[:-1], first[1:], strict=True):
                if b - a >= width:
                    sets.append(np.unique(grams[a : b - width + 1]))
                else:  # too short: the whole sequence is the only n-gram
                    sets.append(window_hashes(words[a:b], int(b - a)) ^ U64(b - a) if b > a else words[:0])
            size = np.array([len(s) for s in sets])
            every = np.concatenate(sets)
            short = every.view(np.uint8).reshape(-1, 8)[:, :SENT]
            row = np.repeat(np.arange(len(sets), dtype=np.int32), size)
            fragment = ((every >> U64(32)) * U64(fragments) >> U64(32)).astype(np.int32)
            order = np.argsort(fragment, kind="stable")
            cut = np.searchsorted(fragment[order], np.arange(fragments + 1))
            full = np.flatnonzero(np.diff(cut))
            yield _rows(
                len(full), fragment=pa.array(full.astype(np.int32)), batch=pa.array(np.full(len(full), number)),
                row=pa.array([row[order[cut[f] : cut[f + 1]]].tobytes() for f in full], pa.binary()),
                grams=pa.array([short[order[cut[f] : cut[f + 1]]].tobytes() for f in full], pa.binary()),
            )
            whole = np.flatnonzero(size)
            begin = np.r_[0, np.cumsum(size)[:-1]][whole]
            sums = [np.add.reduceat(x, begin) if len(whole) else x for x in (mix(every), mix(every ^ U64(WIDTH)))]
            yield _rows(
                len(sets), fragment=pa.array((np.arange(len(sets)) % fragments).astype(np.int32)),
                batch=pa.array(np.full(len(sets), number)),
                row=pa.array([int(r).to_bytes(4, "little") for r in range(len(sets))], pa.binary()),
                doc_id=ids.slice(texts.first, len(sets)), size=pa.array(size.astype(np.int32)),
                **{k: _spread(s, whole, len(sets)) for k, s in zip(("low", "high"), sums, strict=True)},
            )
            number += 1


def _spread(values: np.ndarray, at: np.ndarray, n: int) -> pa.Array:
    out = np.zeros(n, dtype=np.int64)
    out[at] = values.view(np.int64)
    return pa.array(out)


_KINDS = {
    "fragment": pa.int32(), "batch": pa.int64(), "row": pa.binary(), "grams": pa.binary(), "holders": pa.binary(),
    "doc_id": pa.int64(), "size": pa.int32(), "low": pa.int64(), "high": pa.int64(),
}


def _rows(n: int, names: str = _FRAGMENTS, **columns: pa.Array) -> pa.RecordBatch:
    wanted = [c.split()[0] for c in names.split(", ")]
    return pa.record_batch({c: columns[c].cast(_KINDS[c]) if c in columns else pa.nulls(n, _KINDS[c]) for c in wanted})


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one task's fragments, the n-grams that several documents hold and how many do, by batch of documents."""
    grams, rows, numbers = [], [], []
    for batch in batches:
        for fragment, number, row, some in zip(*(batch[c].to_pylist() for c in ("fragment", "batch", "row", "grams")), strict=True):
            if some is not None:
                whole = np.zeros((len(some) // SENT, 8), dtype=np.uint8)
                whole[:, :SENT] = np.frombuffer(some, np.uint8).reshape(-1, SENT)
                grams.append(whole.view(U64).ravel() | U64(fragment << 8 * SENT))
                rows.append(np.frombuffer(row, np.int32))
                numbers.append(np.full(len(rows[-1]), number))
        about = batch.filter(pa.compute.is_valid(batch["size"]))
        yield _rows(len(about), _SHARED, **{c: about[c] for c in ("batch", "row", "doc_id", "size", "low", "high")})
    if not grams:
        return
    gram, row, number = np.concatenate(grams), np.concatenate(rows), np.concatenate(numbers)
    del grams, rows, numbers
    order = np.argsort(gram, kind="stable")
    begin = np.flatnonzero(np.r_[True, gram[order[1:]] != gram[order[:-1]]])
    times = np.diff(np.r_[begin, len(gram)])
    holders = np.repeat(times, times).astype(np.int32)
    order, holders = order[holders > 1], holders[holders > 1]
    back = np.argsort(number[order], kind="stable")
    order, holders = order[back], holders[back]
    each, begin = np.unique(number[order], return_index=True)
    parts = [np.split(x, begin[1:]) if len(each) else [] for x in (row[order], gram[order], holders)]
    row, gram, holders = (pa.array([x.tobytes() for x in part], pa.binary()) for part in parts)
    yield _rows(len(each), _SHARED, batch=pa.array(each), row=row, grams=gram, holders=holders)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document; those that share enough n-grams to have a partner come with what they share."""
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None or not len(table):
        return
    for number in pa.compute.unique(table["batch"]):
        own = table.filter(pa.compute.equal(table["batch"], number))
        about = own.filter(pa.compute.is_valid(own["size"])).combine_chunks()
        some = own.filter(pa.compute.is_valid(own["grams"]))
        row, gram, holders = (
            np.frombuffer(b"".join(some[c].to_pylist()), t) for c, t in (("row", np.int32), ("grams", np.int64), ("holders", np.int32))
        )
        place = np.frombuffer(b"".join(about["row"].to_pylist()), np.int32)
        size = np.zeros(len(place), dtype=np.int64)
        size[place] = np.asarray(about["size"])
        able = (count := np.bincount(row, minlength=len(size))) * 100 >= size * PERCENT
        able &= size > 0
        order = np.argsort(row, kind="stable")
        order = order[able[row[order]]]
        begin = np.r_[0, np.cumsum(np.where(able, count, 0))]
        offsets = pa.array(begin.astype(np.int32), mask=np.r_[~able, False])
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x[order])).take(pa.array(place)) for x in (gram, holders)]
        about = about.select(["doc_id", "size", "low", "high"])
        yield from about.append_column("grams", lists[0]).append_column("holders", lists[1]).to_batches()


def _needed(size: str) -> F.Column:
    """The least overlap that a set of this size needs with a similar one."""
    return F.ceil(F.col(size) * PERCENT / 100)


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of ``pairs (a, size_a, b, size_b)``, those similar enough; partial overlaps are summed over the parts."""
    parts = sets.groupBy("id", (F.pmod("gram", F.lit(PARTS))).alias("part")).agg(F.collect_list("gram").alias("grams"))
    return (
        pairs.join(parts.select(F.col("id").alias("a"), "part", F.col("grams").alias("grams_a")), "a")
        .join(parts.select(F.col("id").alias("b"), "part", F.col("grams").alias("grams_b")), ["b", "part"])
        .groupBy("a", "b", "size_a", "size_b")
        .agg(F.sum(F.size(F.array_intersect("grams_a", "grams_b"))).alias("overlap"))
        .where(F.expr(f"100 * overlap >= {PERCENT} * (size_a + size_b - overlap)"))
        .select("a", "b")
    )


def _enough_left(a: str, b: str) -> F.Column:
    """Whether two sets can be similar if they share nothing before this n-gram: ``rest`` counts it and those after it.

    Holds for the first n-gram that two similar sets share, so no link is lost.
    """
    return F.expr(f"{100 + PERCENT} * least({a}.rest, {b}.rest) >= {PERCENT}L * ({a}.size + {b}.size)")


def _band(size: F.Column) -> F.Column:
    return F.floor(F.log(size) / math.log(BAND)).cast("int")


def _candidates(held: DataFrame) -> DataFrame:
    """Pairs ``(a, size_a, b, size_b)`` of different groups that may be similar.

    ``held (gram, id, size, rest, group, outside)`` has the rarest n-grams of each
    set.  Each row meets those of its n-gram and a band of sizes.  The smaller set
    of a pair needs more n-grams in common, for its size, than the larger one, so
    fewer of its rows take part.  Two sets inside the largest group never meet.
    """
    small = held.where(f"{100 + PERCENT} * rest >= {2 * PERCENT}L * size").withColumn("band", _band(F.col("size")))
    least, most = _needed("size"), F.expr(f"least(size, (({100 + PERCENT} * rest) div {PERCENT}) - size)")
    large = held.where(least <= most).withColumn("band", F.explode(F.sequence(_band(least), _band(most))))
    pairs = [
        x.alias("x").join(y.alias("y"), ["gram", "band"])
        .where("x.group <> y.group and (y.size < x.size or (y.size = x.size and y.id < x.id))")
        .where(_enough_left("x", "y"))
        .select(F.col("x.id").alias("a"), F.col("x.size").alias("size_a"), F.col("y.id").alias("b"), F.col("y.size").alias("size_b"))
        for x, y in ((large.where("outside"), small), (large.where("not outside"), small.where("outside")))
    ]
    return pairs[0].union(pairs[1]).distinct()


def near_duplicates(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """Group documents ``(doc_id, text)`` whose sets of word n-grams have a Jaccard similarity of 0.8 or more.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that
    links reach.  Case of A-Z is ignored; words are cut at ASCII white space.  A
    text of fewer than ``width`` words has its whole sequence as its only n-gram.
    Texts without words link with nothing.  Rows without an id come back with
    their size and no component.  Rows that share an id share a component; if their
    texts differ, all count as copies of equal texts, but only one as similar to others.
    N-grams are compared by 64-bit hashes, whole sets also by a 128-bit sum.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    text_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(work_partitions(spark), math.ceil(text_bytes / TASK_BYTES))
    fragments = 4 * tasks
    found = stored(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(lambda b: _sets(width, fragments, b), _FRAGMENTS)
        .repartition(tasks, "fragment").mapInArrow(_shared, _SHARED)
        .repartition(tasks, "batch").mapInArrow(_gathered, _DOCUMENTS),
        "ngrams",
    )

    # one document stands for all with the same set; it needs enough n-grams that others than its copies hold
    full = found.where("size > 0 and doc_id is not null")
    equal = full.groupBy("size", "low", "high").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    stand_in = full.select("doc_id", "size", "low", "high").join(equal, ["size", "low", "high"])
    sets = (
        full.where("grams is not null").join(equal.withColumnRenamed("id", "doc_id"), ["size", "low", "high", "doc_id"])
        .select(F.col("doc_id").alias("id"), "size", F.expr("filter(grams, (g, k) -> holders[k] > copies)").alias("grams"))
        .where(F.size("grams") >= _needed("size")).dropDuplicates(["id"])
    )
    grams = sets.select("id", "size", F.explode("grams").alias("gram"))
    held = grams.groupBy("gram").agg(F.count("*").alias("holders")).where("holders > 1")
    sets = grams.join(held, "gram").checkpoint()

    # of a set's n-grams, those that no other holds come first; one of the next few must be shared
    rarest = Window.partitionBy("id").orderBy("holders", "gram")
    ranked = sets.withColumn("place", F.row_number().over(rarest)).withColumn("shared", F.count("*").over(Window.partitionBy("id")))
    index = ranked.where(F.col("place") <= F.col("shared") - _needed("size") + 1).select(
        "gram", "id", "size", F.expr("shared - place + 1").alias("rest"), F.expr("1 - shared / size").alias("own")
    ).checkpoint()

    leaders = index.groupBy("gram").agg(F.min(F.struct("own", "id", "size", "rest")).alias("lead")).select("gram", "lead.*")
    to_leader = (
        index.alias("x").join(leaders.alias("y"), "gram").where("x.id <> y.id").where(_enough_left("x", "y"))
        .groupBy(F.col("x.id").alias("a"), F.col("x.size").alias("size_a"))
        .agg(F.min(F.struct("y.own", F.col("y.id").alias("b"), F.col("y.size").alias("size_b"))).alias("lead"))
        .select("a", "size_a", "lead.b", "lead.size_b")
    )
    links = _linked(to_leader, sets).checkpoint()
    grouped = index.drop("own").join(components(links), "id", "left")
    grouped = grouped.withColumn("group", F.coalesce("component_id", "id")).drop("component_id")
    # only n-grams whose holders are in several groups
    by_group = grouped.groupBy("gram", "group").count().groupBy("gram").agg(
        F.max(F.struct("count", "group")).getField("group").alias("largest"), F.count("*").alias("groups")
    )
    mixed = grouped.join(by_group.where("groups > 1"), "gram").withColumn("outside", F.expr("group <> largest")).checkpoint()
    across = _candidates(mixed)
    groups = components(links.union(_linked(across, sets)))
    members = stand_in.select("doc_id", "id").distinct().join(groups, "id", "left")
    members = members.select(F.col("doc_id").alias("member"), F.coalesce("component_id", "id").alias("component_id"))
    # rows that share an id have one component: the least of theirs
    members = members.groupBy("member").agg(F.min("component_id").alias("component_id"))
    return found.select("doc_id", "size").join(members, F.col("doc_id") == F.col("member"), "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document's set of five-word shingles, and the group of near duplicates it belongs to."""
    return near_duplicates(read(spark, data_dir, "documents"))


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest id stays."""
    groups = near_duplicates(documents)
    others = groups.where("component_id < doc_id").select("doc_id").distinct()
    return documents.join(others, "doc_id", "left_anti").select(documents.columns)
