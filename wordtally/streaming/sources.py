"""Streaming readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtally.sources.tables import SCHEMAS, table_path
from wordtally.streaming.storage import is_file


def stream_path(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet files under ``path`` as a stream with a declared schema.

    A file stream watches a folder (or glob) and picks up new files as they
    land.  When ``path`` names one file, it is watched through a glob that
    matches exactly that file.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    target = path.rstrip("/")
    if is_file(target):
        target = f"{target[:-1]}[{target[-1]}]"
    return reader.parquet(target)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream ``<data_dir>/<name>.parquet`` with the table's declared schema."""
    return stream_path(spark, table_path(data_dir, name), SCHEMAS[name], max_files_per_trigger)
