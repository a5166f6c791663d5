"""Declared schemas and readers for the word-frequency input tables.

Each table lives in its own Parquet file or folder ``<data_dir>/<name>.parquet``.
Readers pass the declared schema so nothing is inferred from data; with
``strict=True`` the file's own schema is checked against it first and a
mismatch raises instead of silently producing NULL columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


TEXTS = _schema(
    ("text_id", LongType(), False),
    ("path", StringType(), False),
    ("collection", StringType(), True),
    ("lang", StringType(), True),
    ("title", StringType(), True),
    ("body", StringType(), True),
    ("loaded_at", TimestampType(), False),
)

FEED_LINES = _schema(
    ("line_id", LongType(), False),
    ("source_id", LongType(), False),
    ("line_no", LongType(), False),
    ("line", StringType(), True),
    ("written_at", TimestampType(), False),
    ("received_at", TimestampType(), False),
)

SOURCES = _schema(
    ("source_id", LongType(), False),
    ("name", StringType(), True),
    ("kind", StringType(), True),
    ("lang", StringType(), True),
    ("opened_at", TimestampType(), True),
)

WORD_LISTS = _schema(
    ("list_id", LongType(), False),
    ("pos", LongType(), False),
    ("word", StringType(), True),
)

WORD_PAIRS = _schema(
    ("batch_id", LongType(), False),
    ("word", StringType(), True),
    ("n", LongType(), True),
    ("emitted_at", TimestampType(), False),
)

STOP_WORDS = _schema(
    ("word", StringType(), False),
    ("lang", StringType(), False),
)

DOCUMENTS = _schema(
    ("doc_id", LongType(), True),
    ("text", StringType(), True),
    ("lang", StringType(), True),
    ("source", StringType(), True),
    ("n_chars", LongType(), True),
)

SCHEMAS: dict[str, StructType] = {
    "texts": TEXTS,
    "feed_lines": FEED_LINES,
    "sources": SOURCES,
    "word_lists": WORD_LISTS,
    "word_pairs": WORD_PAIRS,
    "stop_words": STOP_WORDS,
    "documents": DOCUMENTS,
}


class SchemaMismatch(ValueError):
    """A table's stored schema differs from its declared one."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: StructType, declared: StructType, name: str = "table") -> None:
    """Raise :class:`SchemaMismatch` unless names and types agree (nullability aside)."""
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: stored schema {got} differs from declared {want}")


def read_table(spark: SparkSession, data_dir: str, name: str, strict: bool = False) -> DataFrame:
    """Read ``name`` from ``data_dir`` with its declared schema.

    ``strict`` compares the stored schema with the declared one first; this
    reads only the Parquet footers.
    """
    declared = SCHEMAS[name]
    path = table_path(data_dir, name)
    if strict:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks when its scan has fewer.

    A table stored as one large row group is scanned by a single task, which
    would then do all the per-row text work alone.  When the scan already has
    enough splits -- the normal case for large inputs -- nothing changes and
    no shuffle is added.  Default: the cluster's default parallelism.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)
