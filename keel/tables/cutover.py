"""Replace a live table by a range-partitioned copy while rows keep arriving.

``start_copy`` creates the copy and loads it in batches; this takes long, and
the live table goes on taking rows meanwhile.  ``swap_in`` carries those over,
compares both tables and exchanges their names.  The old table stays as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keel.operators.constraints import Rule, count_broken_rules
from keel.operators.ranges import RangeSpec
from keel.tables import lifecycle, store
from keel.tables.history import History, split_name

FILE, WRITTEN = "_metadata.file_path", "_metadata.file_modification_time"


def _copied_files(copy: str) -> str:
    return f"{copy}_copied_files"


def _files(rows: DataFrame) -> DataFrame:
    return rows.select(F.col(FILE).alias("file"), F.col(WRITTEN).alias("written")).distinct()


def start_copy(spark: SparkSession, live: str, copy: str, spec: RangeSpec, key: str, batch_size: int = 100_000,
               cluster_by=(), rules: list[Rule] = (), history: History | None = None) -> DataFrame:
    """Create ``copy`` with the columns and column defaults of ``live``, and load
    the rows that ``live`` has now, in logged batches by ``key``.

    Returns how many rows break each of ``rules``; they are copied all the same.
    If this breaks off, drop the copy and begin again.
    """
    # The frame keeps the list of files of this moment, whatever is added later.
    rows = spark.table(live)
    # Outside the catalog's own folder, so that a new name moves no partition.
    store.create(spark, copy, rows, spec, cluster_by, location=f"{store.location(spark, live)}-{uuid.uuid4().hex}")
    lifecycle.batch_load(spark, rows, copy, key, batch_size, history=history)
    store.append(spark, store.load(spark, copy), rows.where(F.col(key).isNull()))
    _files(rows).write.format("parquet").saveAsTable(_copied_files(copy))
    return count_broken_rules(rows, rules)


def carry_over(spark: SparkSession, live: str, copy: str) -> None:
    """Append to ``copy`` what ``live`` has received since it was last read.

    Rows only ever arrive in new files; of the others nothing is read.
    """
    spark.catalog.refreshTable(live)
    copied = spark.table(_copied_files(copy))
    last = copied.agg(F.max("written")).first()[0]
    recent = spark.table(live)
    if last is not None:
        recent = recent.where(F.col(WRITTEN) >= F.lit(last))  # a filter on files, before any is opened
    with store.staged(spark, _files(recent).join(copied, "file", "left_anti"), f"{copy}_new_files") as new:
        rows = recent.withColumn("_file", F.col(FILE)).join(new, F.col("_file") == new["file"], "left_semi").drop("_file")
        store.append(spark, store.load(spark, copy), rows)
        new.select("file", "written").write.insertInto(_copied_files(copy))


def swap_in(spark: SparkSession, live: str, copy: str, old: str, spec: RangeSpec, history: History | None = None) -> DataFrame:
    """Carry over late rows, compare row counts in every partition, and give
    ``copy`` the name ``live``.  The former table keeps its rows under ``old``.

    If the counts differ, nothing is swapped.  Writers must pause for this
    step.  A run that stopped between the two renames is finished by the next.
    """
    schema_name, table_name = split_name(live)
    if store.table_exists(spark, live):
        if store.table_exists(spark, old):
            raise ValueError(f"{old} already exists")
        carry_over(spark, live, copy)
        differing = lifecycle.load_reconcile(spark.table(live), spark.table(copy), spec).where("difference <> 0")
        if not differing.isEmpty():
            numbers = [r["partition_number"] for r in differing.orderBy("partition_number").limit(10).collect()]
            if history:
                history.log("TABLE_CUTOVER_ERROR", schema_name, table_name, succeeded=False, error_message=f"row counts differ in partitions {numbers}")
            raise RuntimeError(f"{live} and {copy} differ in partitions {numbers}; nothing was swapped")
        spark.sql(f"ALTER TABLE {live} RENAME TO {old}")
    spark.sql(f"ALTER TABLE {copy} RENAME TO {live}")
    if history:
        history.log("TABLE_CUTOVER", schema_name, table_name, rows_affected=spark.table(live).count(), command_text=f"the former table is {old}")
    return store.read(spark, live)
