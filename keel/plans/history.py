"""Reports over the maintenance history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = (
    "history_id", "config_id", "run_id", "event_time", "action", "schema_name", "table_name",
    "partition_number", "boundary_value", "command_text", "rows_affected", "succeeded",
    "error_number", "error_message",
)


def maintenance_history_recent(history: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` most recent actions, newest first (ties: higher id)."""
    order = [F.col("event_time").desc(), F.col("history_id").desc()]
    top = history.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *HISTORY_COLUMNS)


def maintenance_resume_points(history: DataFrame) -> DataFrame:
    """Per table, the last successful initial-load batch (latest time, ties
    to the greatest history id): where an interrupted load resumes."""
    batches = history.where((F.col("action") == "INITIAL_LOAD_BATCH") & F.col("succeeded"))
    last = F.max_by(
        F.struct("history_id", "run_id", "event_time", "boundary_value", "rows_affected"),
        F.struct("event_time", "history_id"),
    )
    return batches.groupBy("schema_name", "table_name").agg(last.alias("b")).select(
        "schema_name", "table_name", "b.*"
    )


def maintenance_run_summary(history: DataFrame) -> DataFrame:
    """Per run: time span, actions, failures, rows affected and tables touched."""
    return history.groupBy("run_id").agg(
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        F.count(F.lit(1)).alias("actions"),
        F.count_if(~F.col("succeeded")).alias("failures"),
        F.sum("rows_affected").alias("rows_affected"),
        F.count_distinct("schema_name", "table_name").alias("tables_touched"),
    )


# DuckDB statements of what the history reports return, over maint_history.

MAINTENANCE_HISTORY_RECENT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY event_time DESC, history_id DESC) AS INTEGER) AS rank,
       history_id, config_id, run_id, event_time, action, schema_name, table_name, partition_number,
       boundary_value, command_text, rows_affected, succeeded, error_number, error_message
FROM maint_history
ORDER BY event_time DESC, history_id DESC
LIMIT 100
"""

MAINTENANCE_RESUME_POINTS_SQL = """
SELECT schema_name, table_name, history_id, run_id, event_time, boundary_value, rows_affected
FROM (
    SELECT *, row_number() OVER (PARTITION BY schema_name, table_name
                                 ORDER BY event_time DESC, history_id DESC) AS rn
    FROM maint_history
    WHERE action = 'INITIAL_LOAD_BATCH' AND succeeded
)
WHERE rn = 1
"""

MAINTENANCE_RUN_SUMMARY_SQL = """
SELECT run_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS actions,
       count(*) FILTER (WHERE NOT succeeded) AS failures, sum(rows_affected) AS rows_affected,
       count(DISTINCT (schema_name, table_name)) AS tables_touched
FROM maint_history
GROUP BY run_id
"""
