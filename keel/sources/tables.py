"""Scan the raw input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keel.sources.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the declared schema of ``name``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def read_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of table ``name`` as a stream."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)
