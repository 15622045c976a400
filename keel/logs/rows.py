"""Turn raw error and DDL events into error-log rows.

Both builders are pure DataFrame transformations, usable on a batch or a
streaming DataFrame.  Repeated arrivals of one event are identical copies,
so removing repeats is a ``distinct`` over the projected row; filters on
``error_date`` can therefore be applied before or after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keel.functions.columns import week_start
from keel.functions.constants import (
    DDL_COMMAND_CHARS,
    DDL_ERROR_NUMBER,
    DDL_SEVERITY,
    DDL_STATE,
)

ERROR_FIELDS = (
    "error_number", "error_severity", "error_state",
    "error_procedure", "error_line", "error_message",
)

LOG_COLUMNS = (
    "error_id", "source_server", "error_date", *ERROR_FIELDS,
    "user_name", "host_name", "database_name", "application_name", "week_start",
)


def error_rows(events: DataFrame) -> DataFrame:
    """Log rows of raw error events, one per event (not yet de-duplicated).

    Each error field takes the event's own value, else the same field of the
    caught error; the other columns are copied unchanged.
    """
    filled = [F.coalesce(F.col(f), F.col("caught").getField(f)).alias(f) for f in ERROR_FIELDS]
    return events.select(
        "error_id", "source_server", "error_date", *filled,
        "user_name", "host_name", "database_name", "application_name",
        week_start("error_date").alias("week_start"),
    )


def error_log_ingest_rows(events: DataFrame) -> DataFrame:
    """One log row per distinct ``error_id`` of raw error events."""
    return error_rows(events).distinct()


# Shape of an EVENT_INSTANCE document as far as the log reads it.  Elements
# are read as arrays so that the first of repeated elements can be taken.
_DDL_XML_SCHEMA = (
    "EventType array<string>, ObjectName array<string>, "
    "TSQLCommand array<struct<CommandText: array<string>>>, _malformed string"
)
_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_malformed",
    "ignoreSurroundingSpaces": "false",
    "valueTag": "_text",
}


def _root_element(document):
    """Name of a document's root element; NULL unless it is well-formed.

    Spark's XML functions read the first element and ignore what follows it, so
    text or a second root after it would pass unseen.  The strict parser that
    Spark's runtime brings along fails on these, and on a DOCTYPE, which could
    name outside files.
    """
    strict = F.try_reflect(F.lit("scala.xml.XML"), F.lit("loadString"), document)
    return F.regexp_extract(strict, r"^<([^\s/>]+)", 1)


def parse_ddl(events: DataFrame) -> DataFrame:
    """Parse each DDL event document; adds ``doc`` (the parsed struct) and
    ``reject_reason`` (NULL for a usable document).  Events that have both
    already stay as they are."""
    if "reject_reason" in events.columns:
        return events
    xml = F.col("event_xml")
    parsed = events.withColumn(
        "doc", F.when(xml.isNotNull() & (F.length(F.trim(xml)) > 0), F.from_xml(xml, _DDL_XML_SCHEMA, _XML_OPTIONS))
    )
    reason = (
        F.when(xml.isNull(), F.lit("null document"))
        .when(F.length(F.trim(xml)) == 0, F.lit("empty document"))
        .when(F.col("doc._malformed").isNotNull() | F.col("_root").isNull(), F.lit("malformed document"))
        .when(F.col("_root") != "EVENT_INSTANCE", F.lit("root is not EVENT_INSTANCE"))
    )
    return parsed.withColumn("_root", _root_element(xml)).withColumn("reject_reason", reason).drop("_root")


def _first_text(values):
    """Text of the first of repeated elements: NULL when the element is
    absent, '' when it is present but empty."""
    return F.when(values.isNotNull(), F.coalesce(F.try_element_at(values, F.lit(1)), F.lit("")))


def _ddl_log_columns(parsed: DataFrame) -> DataFrame:
    event_type = _first_text(F.col("doc.EventType"))
    object_name = _first_text(F.col("doc.ObjectName"))
    command = _first_text(F.try_element_at(F.col("doc.TSQLCommand"), F.lit(1)).getField("CommandText"))
    message = F.concat(
        F.lit("DDL Event: "), event_type, F.lit("\r\n"),
        F.lit("Command: "), F.left(command, F.lit(DDL_COMMAND_CHARS)),
    )
    return parsed.select(
        "error_id", "source_server", "error_date",
        F.lit(DDL_ERROR_NUMBER).alias("error_number"),
        F.lit(DDL_SEVERITY).alias("error_severity"),
        F.lit(DDL_STATE).alias("error_state"),
        object_name.alias("error_procedure"),
        F.lit(None).cast("int").alias("error_line"),
        message.alias("error_message"),
        "user_name", "host_name", "database_name", "application_name",
        week_start("error_date").alias("week_start"),
    )


def ddl_event_rows(events: DataFrame) -> DataFrame:
    """Log rows of well-formed DDL event documents (not yet de-duplicated)."""
    parsed = parse_ddl(events)
    return _ddl_log_columns(parsed.where(F.col("reject_reason").isNull()))


def ddl_event_extract_rows(events: DataFrame) -> DataFrame:
    """One log row per distinct ``error_id`` of well-formed DDL documents."""
    return ddl_event_rows(events).distinct()


def ddl_quarantine_rows(events: DataFrame) -> DataFrame:
    """DDL events whose document cannot be logged, with the reason."""
    parsed = parse_ddl(events)
    return (
        parsed.where(F.col("reject_reason").isNotNull())
        .select("error_id", "source_server", "error_date", "event_xml", F.col("reject_reason").alias("reason"))
        .distinct()
    )


def log_rows(error_events: DataFrame, ddl_events: DataFrame, columns=None, dedupe: bool = True) -> DataFrame:
    """The whole error log: error rows (origin 'error') and DDL rows (origin
    'ddl'), one row per (origin, error_id).

    ``columns`` narrows the rows to what a report reads.  Repeated arrivals
    are identical, so removing repeats over (origin, error_id) and those
    columns is exact, and the shuffle that removes them carries only them.
    ``dedupe=False`` leaves repeats to a writer that removes them anyway.
    """
    errors = error_rows(error_events).withColumn("origin", F.lit("error"))
    ddl = ddl_event_rows(ddl_events).withColumn("origin", F.lit("ddl"))
    rows = errors.unionByName(ddl)
    if columns is not None:
        rows = rows.select(*dict.fromkeys(["origin", "error_id", *columns]))
    return rows.distinct() if dedupe else rows


# DuckDB statement of the rows error_log_ingest leaves in the log: one per
# distinct error event, error fields filled from the caught error, and the
# Monday that starts the week of error_date.
ERROR_LOG_INGEST_SQL = """
SELECT DISTINCT error_id, source_server, error_date,
       coalesce(error_number, caught.error_number) AS error_number,
       coalesce(error_severity, caught.error_severity) AS error_severity,
       coalesce(error_state, caught.error_state) AS error_state,
       coalesce(error_procedure, caught.error_procedure) AS error_procedure,
       coalesce(error_line, caught.error_line) AS error_line,
       coalesce(error_message, caught.error_message) AS error_message,
       user_name, host_name, database_name, application_name,
       CAST(date_trunc('week', error_date) AS TIMESTAMP) AS week_start
FROM error_events
"""
