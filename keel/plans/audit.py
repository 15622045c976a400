"""Object change audit over catalog snapshots and exported trace rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keel.operators.nearest import rows_near, rows_near_sql
from keel.sources import telemetry as T
from keel.sources.schemas import K, KD

TRACE_KEY = ("source_server", "start_time", "event_class", "database_name", "object_type_name",
             "schema_name", "object_name", "login_name")

OBJECT_DROPPED = 47
CATALOG_LOGIN = "N/A (from sys.objects)"


def object_change_audit(object_catalog: DataFrame, trace_events: DataFrame, db_captures: DataFrame,
                        hours: int = 24, fill_login: bool = True) -> DataFrame:
    """CREATE, MODIFY and DROP events in the ``hours`` before each snapshot.
    An object created and then altered in the interval gives both rows."""
    cutoff = F.timestamp_add("HOUR", F.lit(-hours), F.col("captured_at"))
    created = F.col("create_date") >= cutoff
    modified = (F.col("modify_date") >= cutoff) & (F.col("modify_date") > F.col("create_date"))
    placeholder = F.lit(CATALOG_LOGIN) if fill_login else F.lit(None).cast("string")

    # One pass over the catalog: each object yields its CREATE and MODIFY
    # events from one generator, and objects with neither are dropped before
    # the database names are joined.
    events = F.filter(F.array(
        F.when(created, F.struct(F.col("create_date").alias("event_time"), F.lit("CREATE").alias("event_type"))),
        F.when(modified, F.struct(F.col("modify_date").alias("event_time"), F.lit("MODIFY").alias("event_type"))),
    ), lambda e: e.isNotNull())
    objects = object_catalog.where(~F.col("is_ms_shipped") & (created | modified))
    objects = objects.join(rows_near(T.db_names(db_captures), object_catalog), list(KD), "left")
    catalog = objects.select(
        *K, "database_name", F.col("type_desc").alias("object_type"), "schema_name",
        F.col("name").alias("object_name"), placeholder.alias("login_name"), F.inline(events),
    ).select(*K, "event_time", "event_type", "database_name", "object_type", "schema_name", "object_name",
             "login_name")
    dropped = trace_events.where(
        (F.col("event_class") == OBJECT_DROPPED) & (F.col("start_time") >= cutoff)
    ).select(
        *K, F.col("start_time").alias("event_time"), F.lit("DROP").alias("event_type"), "database_name",
        F.col("object_type_name").alias("object_type"), "schema_name", "object_name",
        (F.coalesce(F.col("login_name"), placeholder) if fill_login else F.col("login_name")).alias("login_name"),
    )
    return catalog.unionByName(dropped)


def trace_event_history(trace_events: DataFrame) -> DataFrame:
    """Each trace event once, with the first capture that saw it and the
    number of exported rows that carried it (NULLs compare equal, as
    grouping keys do)."""
    return trace_events.groupBy(*TRACE_KEY).agg(
        F.min("captured_at").alias("first_captured_at"), F.count(F.lit(1)).alias("sightings"),
    )


# DuckDB statement of what object_change_audit returns.
OBJECT_CHANGE_AUDIT_SQL = """
WITH objects AS (
    SELECT o.*, d.name AS database_name
    FROM object_catalog o
    LEFT JOIN """ + rows_near_sql("db_captures", "object_catalog") + """ d
      ON d.source_server = o.source_server AND d.captured_at = o.captured_at AND d.database_id = o.database_id
    WHERE NOT o.is_ms_shipped
)
SELECT source_server, captured_at, create_date AS event_time, 'CREATE' AS event_type, database_name,
       type_desc AS object_type, schema_name, name AS object_name, 'N/A (from sys.objects)' AS login_name
FROM objects
WHERE create_date >= captured_at - INTERVAL 24 HOUR
UNION ALL
SELECT source_server, captured_at, modify_date, 'MODIFY', database_name, type_desc, schema_name, name,
       'N/A (from sys.objects)'
FROM objects
WHERE modify_date >= captured_at - INTERVAL 24 HOUR AND modify_date > create_date
UNION ALL
SELECT source_server, captured_at, start_time, 'DROP', database_name, object_type_name, schema_name, object_name,
       coalesce(login_name, 'N/A (from sys.objects)')
FROM trace_events
WHERE event_class = 47 AND start_time >= captured_at - INTERVAL 24 HOUR
"""
