"""The append-only maintenance history.

Every writer records what it did as rows with the columns of the
maintenance history: one run id per run, a rising history id, the action,
the table and partition, the boundary, the statement, rows affected and,
on failure, the error.
"""

from __future__ import annotations

import datetime as dt
import itertools
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keel.sources.schemas import MAINT_HISTORY

_sequence = itertools.count()


def _next_id() -> int:
    # Microseconds since the epoch, times 1000, plus a per-process counter:
    # rising with time and unique for one writer.
    return time.time_ns() // 1000 * 1000 + next(_sequence) % 1000


class History:
    """Appends history rows to a catalog table, creating it when missing."""

    def __init__(self, spark: SparkSession, table: str, run_id: str | None = None, config_id: int | None = None):
        self.spark = spark
        self.table = table
        self.run_id = run_id or str(uuid.uuid4())
        self.config_id = config_id

    def log(self, action: str, schema_name: str, table_name: str, *, partition_number=None,
            boundary_value=None, command_text=None, rows_affected=None, succeeded=True,
            error_number=None, error_message=None) -> None:
        row = (
            _next_id(), self.config_id, self.run_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
            action, schema_name, table_name, partition_number,
            None if boundary_value is None else str(boundary_value), command_text,
            None if rows_affected is None else int(rows_affected), bool(succeeded), error_number, error_message,
        )
        # Literals, since a frame made of Python rows starts a Python worker for each task.
        columns = [column.split() for column in MAINT_HISTORY.split(", ")]
        values = [F.lit(str(v) if isinstance(v, dt.datetime) else v).cast(kind).alias(name) for v, (name, kind) in zip(row, columns, strict=True)]
        self.spark.range(0, 1, 1, 1).select(*values).write.mode("append").format("parquet").saveAsTable(self.table)

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)


def split_name(name: str) -> tuple[str, str]:
    """(schema, table) of a possibly qualified catalog name."""
    parts = name.split(".")
    return (parts[-2], parts[-1]) if len(parts) > 1 else ("default", parts[-1])
