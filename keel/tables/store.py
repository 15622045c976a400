"""Range-partitioned catalog tables.

A partitioned table is an ordinary catalog table stored as Parquet and
partitioned by ``range_end`` (see ``keel.operators.ranges``).  Its spec,
boundary list and clustering columns are table properties, because an empty
partition has no files to remember it by.

Rewrites never overwrite what is being read: changed partitions are first
written to a staging table of the same run, counted, and then copied over
with a dynamic partition overwrite, which replaces only the partitions
present in the staged rows.  Partitions that must disappear are dropped
with ``ALTER TABLE ... DROP PARTITION``.  One writer per table is assumed;
a change to several partitions is not atomic, but every writer is ordered
so that rerunning it after a failure finishes the change.
"""

from __future__ import annotations

import json
import uuid
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keel.operators.ranges import (
    OPEN_END,
    RangeSpec,
    assign_ranges,
    decode_bound,
    encode_bound,
    partition_number_of,
)

PARTITION_COLUMN = "range_end"
ROWS_PER_WRITE_TASK = 1_000_000  # where the number of rows is known before they are written
_PROP = "keel.range"


@dataclass(frozen=True)
class PartitionedTable:
    name: str
    key: str
    unit: str
    bounds: tuple
    cluster_by: tuple = ()
    interval: int = 1

    @property
    def ends(self) -> list[int]:
        return [encode_bound(b) for b in self.bounds] + [OPEN_END]


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def is_range_partitioned(spark: SparkSession, name: str) -> bool:
    return _PROP in _properties(spark, name)


def _properties(spark: SparkSession, name: str) -> dict:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def has_partition_columns(spark: SparkSession, name: str) -> bool:
    return any(c.isPartition for c in spark.catalog.listColumns(name))


def load(spark: SparkSession, name: str) -> PartitionedTable:
    props = _properties(spark, name)
    if _PROP not in props:
        raise ValueError(f"{name} is not a range-partitioned table")
    meta = json.loads(props[_PROP])
    key_type = spark.table(name).schema[meta["key"]].dataType
    bounds = tuple(decode_bound(b, meta["unit"], key_type) for b in meta["bounds"])
    return PartitionedTable(name, meta["key"], meta["unit"], bounds, tuple(meta.get("cluster_by", ())),
                            meta.get("interval", 1))


def save_bounds(spark: SparkSession, table: PartitionedTable, bounds, notes: dict[str, str] | None = None) -> PartitionedTable:
    """Record a new boundary list with the table, and ``notes`` in the same step."""
    meta = {
        "key": table.key, "unit": table.unit, "interval": table.interval,
        "cluster_by": list(table.cluster_by),
        "bounds": [b if isinstance(b, int) else b.isoformat() for b in bounds],
    }
    set_properties(spark, table.name, {_PROP: json.dumps(meta)} | (notes or {}))
    return PartitionedTable(table.name, table.key, table.unit, tuple(bounds), table.cluster_by, table.interval)


def set_properties(spark: SparkSession, name: str, values: dict[str, str]) -> None:
    """Set properties of a table, all in one step."""
    quote = lambda text: text.replace("\\", "\\\\").replace("'", "\\'")
    listed = ", ".join(f"'{quote(key)}' = '{quote(value)}'" for key, value in values.items())
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({listed})")


def get_property(spark: SparkSession, name: str, key: str) -> str | None:
    return _properties(spark, name).get(key)


def data_columns(spark: SparkSession, name: str) -> list[str]:
    return [f.name for f in spark.table(name).schema.fields if f.name != PARTITION_COLUMN]


def with_ranges(df: DataFrame, table: PartitionedTable) -> DataFrame:
    """Rows with their ``range_end`` under the table's current boundaries."""
    return assign_ranges(df, table.key, list(table.bounds)).drop("partition_number", "lower_bound", "upper_bound")


def layout_for_write(df: DataFrame, table: PartitionedTable, sort: bool = True, row_count: int | None = None) -> DataFrame:
    """Order rows for writing: range-partitioned on (range_end, cluster
    keys), so a hot range is split across tasks, and sorted inside each task
    so every file holds its partition's rows in clustered order.  With a known
    ``row_count``, few rows go to few tasks: a single one needs no shuffle and
    leaves one file in each partition."""
    keys = [PARTITION_COLUMN, *table.cluster_by]
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if row_count is not None:
        n = max(1, -(-row_count // ROWS_PER_WRITE_TASK))
    out = df.coalesce(1) if row_count is not None and n == 1 else df.repartitionByRange(n, *keys)
    return out.sortWithinPartitions(*keys) if sort else out


def create(spark: SparkSession, name: str, like: DataFrame, spec: RangeSpec, cluster_by=(),
           location: str | None = None) -> PartitionedTable:
    """Create an empty range-partitioned table with the columns of ``like``, and
    their defaults if it is a table.  A table with a ``location`` of its own
    stays there when renamed."""
    if table_exists(spark, name):
        raise ValueError(f"{name} already exists")
    spec.check_key_type(like.schema[spec.key].dataType)
    empty = like.limit(0).withColumn(PARTITION_COLUMN, F.lit(None).cast("bigint"))
    writer = empty.write.format("parquet").partitionBy(PARTITION_COLUMN)
    (writer.option("path", location) if location else writer).saveAsTable(name)
    table = PartitionedTable(name, spec.key, spec.unit, (), tuple(cluster_by), spec.interval)
    return save_bounds(spark, table, spec.boundaries())


def append(spark: SparkSession, table: PartitionedTable, rows: DataFrame, row_count: int | None = None) -> None:
    """Append rows into their range partitions.  Columns that ``rows`` lacks take
    their defaults, or NULL.  Give ``row_count`` where it is known."""
    cols = [c for c in data_columns(spark, table.name) if c in rows.columns]
    append_ranged(spark, table, with_ranges(rows.select(*cols), table), row_count)


def append_ranged(spark: SparkSession, table: PartitionedTable, rows: DataFrame, row_count: int | None = None) -> None:
    """``append`` for rows of the table's columns that have their ``range_end`` already."""
    out = layout_for_write(rows, table, row_count=row_count)
    view = f"rows_{uuid.uuid4().hex}"
    out.createOrReplaceTempView(view)
    try:
        named = ", ".join(f"`{c}`" for c in out.columns)
        spark.sql(f"INSERT INTO {table.name} ({named}) SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


@contextmanager
def _dynamic_overwrite(spark: SparkSession):
    """Overwrite only the partitions a write touches.  ``insertInto`` reads
    the mode from the session, not from writer options, so it is set for
    the duration of the write and restored afterwards."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def overwrite_partitions(spark: SparkSession, table: PartitionedTable, rows: DataFrame,
                         laid_out: bool = False) -> None:
    """Replace exactly the partitions present in ``rows`` (which carry
    ``range_end``) with those rows; no other partition changes."""
    cols = data_columns(spark, table.name)
    out = rows if laid_out else layout_for_write(rows, table)
    with _dynamic_overwrite(spark):
        out.select(*cols, PARTITION_COLUMN).write.mode("overwrite").insertInto(table.name)


def put_partitions(spark: SparkSession, name: str, rows: DataFrame, keys: list[str]) -> None:
    """Write ``rows``, which end in the partition columns ``keys``, to table
    ``name``, created when missing, in place of the same partitions there."""
    if not table_exists(spark, name):
        rows.limit(0).write.format("parquet").partitionBy(*keys).saveAsTable(name)
    with _dynamic_overwrite(spark):
        rows.write.mode("overwrite").insertInto(name)


def drop_partitions(spark: SparkSession, table: PartitionedTable, ends) -> None:
    for end in ends:
        spark.sql(f"ALTER TABLE {table.name} DROP IF EXISTS PARTITION ({PARTITION_COLUMN} = {int(end)})")


def stage(spark: SparkSession, rows: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a new staging table of this run and read it back,
    cutting the lineage to the table about to be rewritten."""
    writer = rows.write.format("parquet")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.saveAsTable(name)
    return spark.table(name)


def drop_staged(spark: SparkSession, name: str) -> None:
    """Drop a table that the same run has made."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


@contextmanager
def staged(spark: SparkSession, rows: DataFrame, name: str, partition_by: str | None = None):
    """``stage`` for as long as the block runs; the table is dropped after it."""
    try:
        yield stage(spark, rows, name, partition_by)
    finally:
        drop_staged(spark, name)


def read(spark: SparkSession, name: str) -> DataFrame:
    """The table's rows with ``partition_number`` under its current bounds."""
    table = load(spark, name)
    df = spark.table(name)
    cols = [c for c in df.columns if c != PARTITION_COLUMN]
    return df.select(*cols, partition_number_of(F.col(PARTITION_COLUMN), list(table.bounds)).alias("partition_number"))


def partition_frame(spark: SparkSession, table: PartitionedTable, key_type: T.DataType) -> DataFrame:
    """One row per partition, empty ones included: number, bounds and
    ``range_end``.  Built from the boundary list, whose length is set by the
    spec, not by the data."""
    b = list(table.bounds)
    rows = []
    for i in range(len(b) + 1):
        rows.append((i + 1, b[i - 1] if i >= 1 else None, b[i] if i < len(b) else None, table.ends[i]))
    schema = T.StructType([
        T.StructField("partition_number", T.IntegerType()),
        T.StructField("lower_bound", key_type),
        T.StructField("upper_bound", key_type),
        T.StructField(PARTITION_COLUMN, T.LongType()),
    ])
    return spark.createDataFrame(rows, schema)


def location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def file_sizes(spark: SparkSession, name: str, partition_col: str) -> DataFrame:
    """One row per data file of a partitioned table: its partition value and
    size in bytes.  A file listing: no data is read, and the row count is the
    number of files, not of rows."""
    table = spark.table(name)
    if not table.inputFiles():
        kind = table.schema[partition_col].dataType.simpleString()
        return spark.createDataFrame([], f"{partition_col} {kind}, path string, file_size bigint")
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .option("recursiveFileLookup", "false").load(location(spark, name)))
    return files.select(F.col(partition_col), F.col("path"), F.col("length").alias("file_size"))
