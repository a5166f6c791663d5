"""Read the input tables, and pass Arrow batches on with more columns."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from wordtally.work import job_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet``, a file or a folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def with_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """``batch`` with ``columns`` behind its own."""
    return pa.RecordBatch.from_arrays([*batch.columns, *columns.values()], names=[*batch.schema.names, *columns])


def with_fields(schema: StructType, **types: DataType) -> StructType:
    """``schema`` with nullable fields of ``types`` behind its own."""
    return StructType([*schema.fields, *(StructField(name, kind) for name, kind in types.items())])


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the like, for a new column of ``df`` that replaces none of its own."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def lowest_hashes(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """The rows with the lowest hashes of ``key``: somewhat more than ``limit`` of them, however many there are.

    Put in front of a sorted limit, it gives the same rows, but keeps each task
    from sending ``limit`` rows of its own.
    """
    share = min(1.0, 1.2 * limit / max(1, rows.count()) + 1e-9)
    highest = min(2**63 - 1, int(-(2**63) + share * 2**64))
    return rows.where(F.xxhash64(key) <= highest)


def with_length(documents: DataFrame) -> DataFrame:
    """``documents`` with ``n_chars``, if there is such a column, brought in line with a changed text."""
    if "n_chars" not in documents.columns:
        return documents
    return documents.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared job folder and read back: lineage ends here, and columns are packed."""
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
