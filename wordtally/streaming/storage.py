"""Write-once tables for exactly-once sinks, on any storage that Spark can reach.

A *versioned table* is a folder of complete snapshots, one per micro-batch
``n``.  An *epoch log* is an append-only table with one part per micro-batch.  A
*folded table* is a log whose parts are folded into one snapshot now and then,
so that reading it never opens more than a few parts.

Nothing is ever overwritten or deleted.  Each write goes to a fresh attempt
folder and counts once it holds ``_SUCCESS``; a micro-batch replayed after a
failure finds its finished attempt and writes nothing, and one that died
half-way leaves an unfinished attempt that readers ignore.  Either way every
micro-batch is applied exactly once.

Folders are listed through Spark's own file systems.  A folder that is not there
yet is empty; any other failure to read one is raised.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Parts that a folded table may have before they are folded.
FOLD_AFTER = 16


def _place(path: str):
    """The file system of a path, and the path in it.  An unknown scheme is an error."""
    sc = SparkContext.getOrCreate()
    place = sc._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(sc._jsc.hadoopConfiguration()), place


def is_file(path: str) -> bool:
    files, place = _place(path)
    return files.exists(place) and files.getFileStatus(place).isFile()


def _folders(path: str) -> list[str]:
    """Names of the folders in ``path``, in order."""
    files, place = _place(path)
    if not files.exists(place):
        return []
    return sorted(s.getPath().getName() for s in files.listStatus(place) if s.isDirectory())


def _finished_attempts(root: str, prefix: str, above: int = -1, below: int | None = None) -> dict[int, str]:
    """``{n: path}`` of the first finished ``<prefix><n>/attempt=<id>`` folder of each ``above < n < below``."""
    found: dict[int, str] = {}
    for name in _folders(root):
        m = re.fullmatch(rf"{re.escape(prefix)}(\d+)", name)
        if not m or int(m[1]) <= above or (below is not None and int(m[1]) >= below):
            continue
        attempts = (f"{root}/{name}/{a}" for a in _folders(f"{root}/{name}") if a.startswith("attempt="))
        done = next((a for a in attempts if is_file(f"{a}/_SUCCESS")), None)
        if done:
            found[int(m[1])] = done
    return found


def _write_once(df: DataFrame, root: str, prefix: str, n: int) -> None:
    """Write ``df`` as a new attempt for ``n`` unless one is already finished."""
    if n not in _finished_attempts(root, prefix, n - 1, n + 1):
        df.write.mode("errorifexists").parquet(f"{root}/{prefix}{n}/attempt={uuid.uuid4().hex}")


class VersionedTable:
    """A table kept as numbered, complete snapshots under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        return sorted(_finished_attempts(self.root, "v="))

    def latest(self, below: int | None = None) -> int | None:
        """The newest snapshot (below ``below``); older ones are not looked into."""
        names = [int(f[2:]) for f in _folders(self.root) if re.fullmatch(r"v=\d+", f)]
        newest = sorted((v for v in names if below is None or v < below), reverse=True)
        return next((v for v in newest if _finished_attempts(self.root, "v=", v - 1, v + 1)), None)

    def read(self, spark: SparkSession, version: int | None = None, schema=None) -> DataFrame | None:
        v = self.latest() if version is None else version
        if v is None:
            if schema is None:
                return None
            return spark.createDataFrame([], schema)
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(_finished_attempts(self.root, "v=", v - 1, v + 1)[v])

    def read_below(self, spark: SparkSession, epoch: int, schema) -> DataFrame:
        """The table as micro-batches before ``epoch`` left it; empty before the first."""
        before = self.latest(below=epoch)
        return spark.createDataFrame([], schema) if before is None else self.read(spark, before, schema)

    def write(self, df: DataFrame, version: int) -> None:
        """Record ``df`` as snapshot ``version``; a no-op when it is already recorded."""
        _write_once(df, self.root, "v=", version)


class EpochLog:
    """An append-only table with one part per micro-batch.

    Writing epoch ``n`` twice keeps the first finished write, so a replayed
    micro-batch adds nothing; readers of a micro-batch look only at epochs
    below their own.
    """

    def __init__(self, root: str, schema: str):
        self.root = root.rstrip("/")
        self.schema = schema

    def read(self, spark: SparkSession, below: int | None = None, above: int = -1) -> DataFrame:
        """All finished epochs (between ``above`` and ``below``) with an ``epoch`` column."""
        parts = _finished_attempts(self.root, "epoch=", above, below)
        full = f"{self.schema}, epoch long"
        if not parts:
            return spark.createDataFrame([], full)
        df = spark.read.schema(self.schema).parquet(*parts.values())
        file_epoch = F.regexp_extract(F.col("_metadata.file_path"), r"/epoch=(\d+)/attempt=", 1).cast("long")
        return df.withColumn("epoch", file_epoch)

    def write(self, df: DataFrame, epoch: int) -> None:
        _write_once(df, self.root, "epoch=", epoch)


class FoldedTable:
    """A table that every micro-batch adds a part to, with ``fold`` making its rows out of all parts.

    ``fold`` must give the same rows whether it sees all parts or some of them
    already folded, as sums do.  What a micro-batch writes follows its own part;
    the whole table is rewritten once in :data:`FOLD_AFTER` micro-batches, in the
    order of ``sort``, so that a filter on those columns reads only a few row groups.
    """

    def __init__(self, root: str, schema: str, fold: Callable[[DataFrame], DataFrame], sort: Sequence[str] = ()):
        self.parts = EpochLog(f"{root.rstrip('/')}/parts", schema)
        self.folded = VersionedTable(f"{root.rstrip('/')}/folded")
        self.fold, self.sort = fold, list(sort)

    def read(self, spark: SparkSession, below: int | None = None) -> DataFrame:
        """The table as the last finished micro-batch (before ``below``) left it."""
        at = self.folded.latest(below)
        parts = self.parts.read(spark, below, -1 if at is None else at).drop("epoch")
        return self.fold(parts if at is None else self.folded.read(spark, at, self.parts.schema).unionByName(parts))

    def write(self, df: DataFrame, epoch: int) -> None:
        self.parts.write(df, epoch)
        at = self.folded.latest(epoch + 1)
        if epoch - (-1 if at is None else at) >= FOLD_AFTER:
            table = self.read(df.sparkSession, epoch + 1)
            if self.sort:
                table = table.repartitionByRange(*self.sort).sortWithinPartitions(*self.sort)
            self.folded.write(table, epoch)
