"""Link all vectors whose cosine reaches a threshold, exactly, with cover trees.

On unit vectors, a cosine threshold is a distance.  Vectors are cut into blocks
around pivots, and every block becomes a cover tree: nested levels of nodes,
each node with a centre and the radius that covers its vectors, radii halving
from level to level.  Two trees are joined from their roots down.  Node pairs
further apart than the distance plus both radii are dropped; pairs so close that
all their vectors must link are counted as a whole, so a large group of near
copies is not compared vector by vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from wordtally.llm.links import components
from wordtally.llm.tables import read
from wordtally.work import ensure_checkpoint_dir

COSINE = 0.95
BLOCK = 4096
#: Distances are compared in single precision with this much room; what decides a link is computed in double.
ROOM = 1e-3

_TREE = "tree_of int, ids binary, copies binary, vectors binary, nodes binary, centre binary, radius double"


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1, computed so that neither very large nor very small numbers are lost."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the unit ``vectors`` and the tree over it.

    Nodes are rows of begin, end, radius, first child and end of children; a
    node's centre is its first vector.  Nodes without children hold one vector,
    or vectors that cannot be told apart.
    """
    order = np.arange(len(vectors))
    away = np.linalg.norm(vectors - vectors[0], axis=1)
    nodes = [[0, len(vectors), float(away.max()), 0, 0]]
    level = 0
    while level < len(nodes):
        begin, end, radius = nodes[level][:3]
        if end - begin > 1 and radius > 1e-9:
            nodes[level][3] = len(nodes)
            rest, at = order[begin:end].copy(), begin
            while len(rest):
                away = np.sqrt(np.maximum(0, 2 - 2 * (vectors[rest] @ vectors[rest[0]])))
                away[0] = 0
                near = away <= radius / 2
                order[at : at + near.sum()] = rest[near]
                nodes.append([at, at + int(near.sum()), float(away[near].max()), 0, 0])
                at, rest = nodes[-1][1], rest[~near]
            nodes[level][4] = len(nodes)
        level += 1
    return order, np.array(nodes)


class Tree:
    def __init__(self, row: dict, kind: type):
        self.ids, self.copies = (np.frombuffer(row[c], np.int64) for c in ("ids", "copies"))
        self.vectors = unit(np.frombuffer(row["vectors"], kind).reshape(len(self.ids), -1))
        self.single = self.vectors.astype(np.float32)
        nodes = np.frombuffer(row["nodes"]).reshape(-1, 5)
        self.begin, self.end, self.child, self.last = nodes[:, [0, 1, 3, 4]].astype(np.int64).T
        self.radius = nodes[:, 2]

    def below(self, node: int) -> np.ndarray:
        """The children of a node, or itself if it has none."""
        return np.arange(self.child[node], self.last[node]) if self.child[node] else np.array([node])


def join(a: Tree, b: Tree, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """All links between two trees, as pairs of vector ranges that link as a whole: begin and end in ``a``, then in ``b``."""
    reach = np.sqrt(2 - 2 * cosine)
    found, todo = [], [(0, 0)]
    while todo:
        node_a, node_b = todo.pop()
        all_a, all_b = a.below(node_a), b.below(node_b)
        for k in range(0, len(all_a), 512):
            below_a = all_a[k : k + 512]
            dots = a.single[a.begin[below_a]] @ b.single[b.begin[all_b]].T
            # the least cosine that centres of such radii can have if a link is below them
            widest = np.minimum(reach + a.radius[below_a].max() + b.radius[all_b].max() + ROOM, 2)
            x, y = np.nonzero(dots >= 1 - widest**2 / 2 - ROOM)
            i, j = below_a[x], all_b[y]
            apart = np.sqrt(np.maximum(0, 2 - 2 * dots[x, y].astype(np.float64)))
            radii = a.radius[i] + b.radius[j]
            near = apart <= reach + radii + 2 * ROOM
            i, j, radii = i[near], j[near], radii[near]
            exact = np.einsum("ij,ij->i", a.vectors[a.begin[i]], b.vectors[b.begin[j]])
            apart = np.sqrt(np.maximum(0, 2 - 2 * exact))
            points = (a.child[i] == 0) & (b.child[j] == 0)
            whole = np.where(points, exact >= cosine, apart + radii < reach - 1e-9)
            found.append(np.stack([a.begin[i], a.end[i], b.begin[j], b.end[j]], axis=1)[whole])
            open_ = ~whole & ~points & (apart <= reach + radii + 1e-9)
            todo += zip(i[open_].tolist(), j[open_].tolist(), strict=True)
    return np.concatenate(found)


def _link(cosine: float, kind: type, sides: list[dict]) -> pa.RecordBatch:
    """Links of one pair of blocks: for each vector how many, and the smallest id that links of this pair reach."""
    a = Tree(sides[0], kind)
    b = Tree(sides[1], kind) if len(sides) > 1 else a
    found = join(a, b, cosine)
    n = len(a.ids)
    ids = np.r_[a.ids, b.ids] if b is not a else a.ids
    shift = n if b is not a else 0
    count = np.zeros(len(ids), dtype=np.int64)

    def add(begin: np.ndarray, end: np.ndarray, held: np.ndarray, size: int) -> np.ndarray:
        change = np.zeros(size + 1, dtype=np.int64)
        np.add.at(change, begin, held)
        np.add.at(change, end, -held)
        return np.cumsum(change[:-1])

    sum_a, sum_b = (np.r_[0, np.cumsum(t.copies)] for t in (a, b))
    count[:n] = add(found[:, 0], found[:, 1], sum_b[found[:, 3]] - sum_b[found[:, 2]], n)
    if b is a:
        count -= 1  # every vector also meets itself
    else:
        count[n:] = add(found[:, 2], found[:, 3], sum_a[found[:, 1]] - sum_a[found[:, 0]], len(b.ids))

    # a star for each pair of ranges: everyone with the first vector of the other side
    spans = [(found[:, 0], found[:, 1], found[:, 2] + shift), (found[:, 2] + shift, found[:, 3] + shift, found[:, 0])]
    left, right = [], []
    for begin, end, other in spans:
        size = end - begin
        left.append(np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum()))
        right.append(np.repeat(other, size))
    left, right = np.concatenate(left), np.concatenate(right)
    least = ids.copy()
    while True:
        before = least.copy()
        np.minimum.at(least, left, before[right])
        np.minimum.at(least, right, least[left])
        if (least == before).all():
            break
    linked = count > 0
    return pa.record_batch({"id": pa.array(ids[linked]), "links": pa.array(count[linked]), "least": pa.array(least[linked])})


def _plain(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as a matrix."""
    return np.asarray(vectors.flatten()).reshape(len(vectors), -1)


def similar_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Exact links between ``vectors (vec_id, embedding)`` whose cosine is at least ``cosine``, of 0 or more.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id that links reach) and ``kept`` (its own
    component's smallest).  Vectors link with others of their own length only.
    Those that are NULL, zero, or hold NULL, NaN or infinity link with nothing.
    Equal vectors are compared once.  Rows that share an id count as vectors of
    their own; other columns are ignored; an empty table gives no rows.  The
    driver and every task hold about one pivot for each 4096 vectors, and one more
    for each length.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    number = vectors.schema["embedding"].dataType.elementType
    kind = np.float32 if isinstance(number, FloatType) else np.float64
    held = "array<float>" if kind is np.float32 else "array<double>"
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(held).alias("embedding"))
    fine = F.expr(
        "vec_id is not null and exists(embedding, x -> x <> 0) and "
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    distinct = vectors.where(fine).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()

    length = F.size("embedding")
    drawn = distinct.where(F.pmod(F.xxhash64("id", length), F.lit(BLOCK)) == 0).select("id", "embedding")
    firsts = distinct.groupBy(length.alias("size")).agg(F.min(F.struct("id", "embedding")).alias("first")).select("first.*")
    chosen = sorted(drawn.union(firsts).distinct().collect(), key=lambda r: (len(r.embedding), r.id))
    by_length: dict[int, list[int]] = {}
    for k, r in enumerate(chosen):
        by_length.setdefault(len(r.embedding), []).append(k)
    pivots = spark.sparkContext.broadcast(
        {n: (np.array(own), unit(np.array([chosen[k].embedding for k in own]))) for n, own in by_length.items()}
    )

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector's cell: the nearest pivot of its length."""
        for batch in batches:
            lengths = np.asarray(batch["embedding"].value_lengths())
            cell = np.zeros(len(batch), np.int32)
            for n in np.unique(lengths):
                own = np.flatnonzero(lengths == n)
                numbers, at = pivots.value[n]
                cell[own] = numbers[(unit(_plain(batch["embedding"].take(pa.array(own)))) @ at.T).argmax(axis=1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], names=[*batch.schema.names, "cell"])

    placed = distinct.select("id", "copies", "embedding").mapInArrow(nearest, f"id long, copies long, embedding {held}, cell int").checkpoint()
    # a crowded cell makes several blocks
    first, parts = 0, []
    for r in placed.groupBy("cell").count().orderBy("cell").collect():
        parts.append((r["cell"], first, -(-r["count"] // BLOCK)))
        first += parts[-1][2]
    parts = spark.createDataFrame(parts, "cell int, first int, parts int")
    blocked = placed.join(F.broadcast(parts), "cell").select("id", "copies", "embedding", F.expr("first + cast(pmod(xxhash64(id), parts) as int)").alias("tree_of"))

    def tree(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("id")
        plain = _plain(table["embedding"].combine_chunks())
        order, nodes = build(unit(plain))
        row = {
            "tree_of": table["tree_of"][0].as_py(), "ids": np.asarray(table["id"])[order].tobytes(),
            "copies": np.asarray(table["copies"])[order].tobytes(), "vectors": plain[order].tobytes(),
            "nodes": nodes.tobytes(), "centre": unit(plain[order[:1]]).tobytes(), "radius": float(nodes[0, 2]),
        }
        kinds = [pa.int32(), *[pa.binary()] * 5, pa.float64()]
        return pa.table({k: pa.array([v], t) for (k, v), t in zip(row.items(), kinds, strict=True)})

    trees = blocked.groupBy("tree_of").applyInArrow(tree, _TREE).checkpoint()
    roots: dict[int, list] = {}
    for r in trees.select("tree_of", "centre", "radius").orderBy("tree_of").collect():
        roots.setdefault(len(r.centre), []).append(r)
    roots = spark.sparkContext.broadcast(
        {
            size: (np.array([r.tree_of for r in own]), np.array([np.frombuffer(r.centre) for r in own]), np.array([r.radius for r in own]))
            for size, own in roots.items()
        }
    )

    def partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A copy of each tree for every tree of vectors of its length that is near enough to hold a link."""
        for batch in batches:
            for k in range(len(batch)):
                own = batch.slice(k, 1)
                here, me = own["centre"][0].as_py(), own["tree_of"][0].as_py()
                number, centre, radius = roots.value[len(here)]
                apart = np.linalg.norm(centre - np.frombuffer(here), axis=1)
                for other in number[apart <= np.sqrt(2 - 2 * cosine) + radius + own["radius"][0].as_py() + ROOM].tolist():
                    pair = {"low": pa.array([min(me, other)], pa.int32()), "high": pa.array([max(me, other)], pa.int32())}
                    yield pa.RecordBatch.from_arrays([*own.columns, *pair.values()], names=[*own.schema.names, *pair])

    def link(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_link(cosine, kind, table.sort_by("tree_of").to_pylist())])

    links = (
        trees.mapInArrow(partners, f"{_TREE}, low int, high int").groupBy("low", "high")
        .applyInArrow(link, "id long, links long, least long").checkpoint()
    )
    degree = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(links.select(F.col("id").alias("a"), F.col("least").alias("b")))
    found = (
        distinct.join(degree, "id", "left").join(groups, "id", "left")
        .select("embedding", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component_id", "id").alias("component_id"))
    )
    return (
        vectors.withColumn("_key", F.when(fine, F.col("embedding"))).join(found.withColumnRenamed("embedding", "_key"), "_key", "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.95."""
    return similar_vectors(read(spark, data_dir, "embeddings"))
