"""Write-once snapshot tables and epoch logs behind the exactly-once streaming sinks."""

import os

from wordtally.streaming.storage import EpochLog, VersionedTable


def test_versioned_table_keeps_first_finished_snapshot(spark, scratch):
    table = VersionedTable(os.path.join(scratch, "totals"))
    assert table.latest() is None
    assert table.read(spark, schema="word string, cnt long").count() == 0
    table.write(spark.createDataFrame([("a", 1)], "word string, cnt long"), 0)
    # A replay of micro-batch 0 with other rows must not change what was recorded.
    table.write(spark.createDataFrame([("a", 99)], "word string, cnt long"), 0)
    table.write(spark.createDataFrame([("a", 3), ("b", 1)], "word string, cnt long"), 2)
    assert table.versions() == [0, 2]
    assert table.latest(below=2) == 0
    assert sorted(tuple(r) for r in table.read(spark, 0).collect()) == [("a", 1)]
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [("a", 3), ("b", 1)]


def test_unfinished_attempt_is_ignored(spark, scratch):
    root = os.path.join(scratch, "totals")
    table = VersionedTable(root)
    # An attempt folder without _SUCCESS, as left by a write that died half-way.
    broken = os.path.join(root, "v=5", "attempt=dead")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "wb") as fh:
        fh.write(b"not parquet")
    assert table.versions() == []
    table.write(spark.createDataFrame([("z", 2)], "word string, cnt long"), 5)
    assert table.versions() == [5]
    assert [tuple(r) for r in table.read(spark).collect()] == [("z", 2)]


def test_epoch_log_reads_each_epoch_once(spark, scratch):
    log = EpochLog(os.path.join(scratch, "applied"), "batch_id long")
    assert log.read(spark).count() == 0
    log.write(spark.createDataFrame([(1,), (2,)], "batch_id long"), 0)
    log.write(spark.createDataFrame([(1,), (2,), (3,)], "batch_id long"), 0)
    log.write(spark.createDataFrame([(7,)], "batch_id long"), 1)
    assert sorted(tuple(r) for r in log.read(spark).collect()) == [(1, 0), (2, 0), (7, 1)]
    assert sorted(tuple(r) for r in log.read(spark, below=1).collect()) == [(1, 0), (2, 0)]
