"""The mix of sources, against a walk over every single word.  All documents are made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordtally.llm import mixing

#: Names that the mix uses for columns of its own.
CLASHING = ["shard", "start", "words", "quota", "named", "from_source", "size", "taken", "row", "order", "on", "at", "_part"]


def corpus(spark, docs: int = 400):
    random = np.random.default_rng(2)
    rows = [
        (k, " ".join(f"w{k}x{i}" for i in range(int(random.integers(0, 60)))), ("a", "b", None, "d", "a")[k % 5], *["own"] * len(CLASHING))
        for k in range(docs)
    ]
    rows += [(9001, None, "a", *["own"] * len(CLASHING)), (9002, "", "only-empty", *["own"] * len(CLASHING))]
    rows += [(9003, "long " * 20_000, "long", *["own"] * len(CLASHING))] + [(9004, "twice the same row", "b", *["own"] * len(CLASHING))] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in CLASHING))


def walked(documents, shards: int, block: int) -> dict:
    """Words taken of each document: go round each shard's ring of words, one word at a time."""
    order = F.xxhash64(F.lit(mixing.SEED), "doc_id", "text").alias("place")
    rows = [(r.doc_id, len((r.text or "").split()), r.source, r.place) for r in documents.select("doc_id", "text", "source", order).collect()]
    start = F.xxhash64(F.lit(mixing.SEED), "source", "ring").alias("draw")
    rings: dict = {}
    for doc_id, size, source, place in sorted(rows, key=lambda r: (r[3], r[1])):
        rings.setdefault((source, place % shards), []).append((doc_id, size))
    keys = documents.sparkSession.createDataFrame(list(rings), "source string, ring int")
    draws = {(r.source, r.ring): r.draw for r in keys.select("source", "ring", start).collect()}
    lengths = {k: sum(n for _, n in ring) for k, ring in rings.items()}
    taken = dict.fromkeys((r[0] for r in rows), 0)
    for q in mixing.quotas(lengths, mixing.WEIGHTS, mixing.SHARE, mixing.MOST_REPEATS, block):
        words = [(at, doc_id) for at, (doc_id, n) in enumerate(rings[q.of_source, q.of_shard]) for _ in range(n)]
        if not words:
            continue
        at = words[draws[q.of_source, q.of_shard] % -(-len(words) // block) * block][0]
        first = next(k for k, (place, _) in enumerate(words) if place == at)
        for k in range(q.words):
            taken[words[(first + k) % len(words)][1]] += 1
    return taken


@pytest.mark.parametrize("shards,block", [(1, 10), (7, 64)])
def test_every_word_taken_is_on_the_way_round(spark, shards, block):
    documents = corpus(spark)
    found: dict = {}
    for r in mixing.mix(documents, shards=shards, block=block).collect():
        assert 0 <= r.taken <= 2 * r["size"] and r.shard == r.quota == "own"
        found[r.doc_id] = found.get(r.doc_id, 0) + r.taken
    assert found == walked(documents, shards, block)


def test_sources_come_near_their_targets_on_any_cluster(spark):
    documents, runs = corpus(spark), []
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("8", "16", "3"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            runs.append(sorted((r.doc_id, r.taken, r.source_size, r.target) for r in mixing.mix(documents.repartition(5)).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert runs[0] == runs[1] == runs[2]
    for source in ("a", "b", None, "d", "long", "only-empty"):
        own = [r for r in mixing.mix(documents).collect() if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= mixing.BLOCK + 0.02 * own[0].target


def test_the_written_mix_has_the_words_taken_and_the_columns_given(spark):
    documents = corpus(spark)
    written = mixing.mix_sources(spark, documents, "")
    assert written.columns == documents.columns
    words: dict = {}
    for r in written.collect():
        assert r["size"] == r["_part"] == "own"
        words[r.doc_id] = words.get(r.doc_id, 0) + len(r.text.split())
    taken: dict = {}
    for r in mixing.mix(documents).collect():
        taken[r.doc_id] = taken.get(r.doc_id, 0) + r.taken
    assert words == {k: n for k, n in taken.items() if n}


def test_a_mix_of_nothing(spark):
    documents = corpus(spark, 1).limit(0)
    assert mixing.mix(documents).count() == mixing.write_out(documents).count() == 0
