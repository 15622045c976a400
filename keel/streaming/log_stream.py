"""The error-log job running continuously.

Error and DDL events arrive as two streams; they are unioned into one
envelope so one query, with one checkpoint, feeds the log.  Each
micro-batch builds log rows exactly as the batch job does and appends only
rows not already in the log, so a micro-batch replayed after a failure adds
nothing: together with the checkpoint this gives exactly-once content.
A malformed DDL payload is set aside in the quarantine table and never
stops the stream.  The job keeps no state besides the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keel.logs import rows as R
from keel.logs import store as S


def envelope(error_events: DataFrame, ddl_events: DataFrame) -> DataFrame:
    """Both event streams in one: every column of either, plus ``origin``."""
    return error_events.withColumn("origin", F.lit("error")).unionByName(
        ddl_events.withColumn("origin", F.lit("ddl")), allowMissingColumns=True
    )


def write_batch(spark: SparkSession, batch: DataFrame, log: str, quarantine: str) -> None:
    batch = batch.persist()
    weeks = batch.select(F.to_date(R.week_start("error_date")).alias("week"))
    parsed = None
    try:
        errors = batch.where(F.col("origin") == "error").drop("origin", "event_xml")
        ddl = batch.where(F.col("origin") == "ddl").select(
            "error_id", "source_server", "error_date", "received_at", "event_xml",
            "user_name", "host_name", "database_name", "application_name",
        )
        # Documents are slow to parse, and both tables need them.
        ddl = parsed = R.parse_ddl(ddl).persist()
        rows = R.error_rows(errors).withColumn("origin", F.lit("error")).unionByName(
            R.ddl_event_rows(ddl).withColumn("origin", F.lit("ddl")))
        S.append_new(spark, log, rows, weeks)
        rejects = R.ddl_quarantine_rows(ddl).withColumn("week", F.to_date(R.week_start("error_date")))
        if spark.catalog.tableExists(quarantine):
            rejects = rejects.join(S.existing_in_weeks(spark, quarantine, rejects, ["week", "error_id"]),
                                   ["week", "error_id"], "left_anti")
        rejects.write.mode("append").format("parquet").partitionBy("week").saveAsTable(quarantine)
    finally:
        if parsed is not None:
            parsed.unpersist()
        batch.unpersist()


def start_error_log_stream(spark: SparkSession, error_events: DataFrame, ddl_events: DataFrame, log: str,
                           quarantine: str, checkpoint: str, available_now: bool = True,
                           processing_time: str | None = None) -> StreamingQuery:
    """Start the stream; ``log`` must exist (see ``keel.logs.store.create_log``)."""
    stream = envelope(error_events, ddl_events)
    writer = stream.writeStream.foreachBatch(lambda b, _id: write_batch(spark, b, log, quarantine)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.queryName(f"error_log_{log.replace('.', '_')}").start()
