"""Reading the corpus tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keel.session import run_folder


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared root and read it back.

    What follows then starts from files that every executor sees, so a lost
    executor repeats only its own tasks, and nothing before is computed twice.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_count(df: DataFrame) -> int:
    """How many tasks to deal ``df`` out to: as many as read it, and no fewer
    than the session's shuffle partitions, so that a task's share stays the
    same size however large the input is."""
    return max(df.rdd.getNumPartitions(), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
