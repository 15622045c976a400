"""Bursts of errors per host and user: runs of errors no more than a gap
(30 minutes) apart.

A burst is found by gaps and islands over each (host, user) group in
error-date order.  Rows are first pre-aggregated into one-minute buckets
(min and max time, count, set of error numbers): rows of one minute are
never more than a gap apart, so this is exact, and it bounds the rows a
hot group sends to its window task by the minutes it spans, not by its
row count.

On a stream, late rows (up to days late) can extend or merge bursts, and
Spark supports session windows only in append mode, which would hold back
every open burst at the end of the input.  So each micro-batch instead
recomputes, from the de-duplicated log, just the bursts its rows can touch:
per group, the span from its earliest to its latest new row, widened to the
stored bursts within a gap of it.  Outside that span the nearest rows lie
more than a gap away, so the recomputed bursts are complete.  Stored bursts
of the span are replaced; replaying a micro-batch recomputes the same
bursts, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keel.logs import store as S
from keel.tables.upsert import replace_rows

GROUP = ("host_name", "user_name")
GAP_MINUTES = 30
KEYS = (*GROUP, "burst_start")


def _gap():
    return F.expr(f"INTERVAL {GAP_MINUTES} MINUTES")


def bursts(log_rows: DataFrame) -> DataFrame:
    """Bursts of the given log rows (those with error_number > 0)."""
    rows = log_rows.where(F.col("error_number") > 0)
    buckets = rows.groupBy(*GROUP, F.date_trunc("minute", "error_date").alias("minute")).agg(
        F.min("error_date").alias("lo"), F.max("error_date").alias("hi"),
        F.count(F.lit(1)).alias("n"), F.collect_set("error_number").alias("numbers"),
    )
    w = Window.partitionBy(*GROUP).orderBy("lo")
    prev_hi = F.lag("hi").over(w)
    starts = buckets.withColumn(
        "new", F.when(prev_hi.isNull() | (F.col("lo") > prev_hi + _gap()), 1).otherwise(0)
    ).withColumn("burst", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    out = starts.groupBy(*GROUP, "burst").agg(
        F.min("lo").alias("burst_start"), F.max("hi").alias("last"), F.sum("n").alias("error_count"),
        F.size(F.array_distinct(F.flatten(F.collect_list("numbers")))).cast("bigint").alias("distinct_numbers"),
    )
    return out.select(
        *GROUP, F.col("burst_start").cast("timestamp_ntz").alias("burst_start"),
        (F.col("last") + _gap()).cast("timestamp_ntz").alias("burst_end"),
        F.col("error_count").cast("bigint").alias("error_count"), "distinct_numbers",
    )


def _span_frame(df: DataFrame) -> DataFrame:
    """Spans with their group columns renamed, so joins back to the tables
    they came from stay unambiguous."""
    return df.select(F.col("host_name").alias("g_host"), F.col("user_name").alias("g_user"),
                     F.col("lo").alias("g_lo"), F.col("hi").alias("g_hi"))


def _same_group():
    return F.col("host_name").eqNullSafe(F.col("g_host")) & F.col("user_name").eqNullSafe(F.col("g_user"))


def update_bursts(spark: SparkSession, log: str, result: str, new_rows: DataFrame) -> None:
    """Recompute, from ``log``, the bursts that ``new_rows`` (log rows just
    appended) can change, and replace them in ``result``."""
    new = new_rows.where(F.col("error_number") > 0)
    dirty = _span_frame(new.groupBy(*GROUP).agg(F.min("error_date").alias("lo"), F.max("error_date").alias("hi")))
    stale = None
    if spark.catalog.tableExists(result):
        stored = spark.table(result)
        near = stored.join(dirty, _same_group()).where(
            (F.col("burst_start") <= F.col("g_hi") + _gap()) & (F.col("burst_end") >= F.col("g_lo"))
        ).select(F.col("host_name").alias("g_host"), F.col("user_name").alias("g_user"),
                 F.col("burst_start").alias("g_lo"), (F.col("burst_end") - _gap()).alias("g_hi"))
        spans = near.unionByName(dirty).groupBy("g_host", "g_user").agg(
            F.min("g_lo").alias("g_lo"), F.max("g_hi").alias("g_hi")).checkpoint()
        stale = spark.table(result).join(spans, _same_group()).where(
            (F.col("burst_start") >= F.col("g_lo")) & (F.col("burst_start") <= F.col("g_hi"))
        ).select(*GROUP, "burst_start", "day")
    else:
        spans = dirty.checkpoint()
    bounds = spans.agg(F.min("g_lo"), F.max("g_hi")).collect()[0]
    if bounds[0] is None:
        return
    inside = S.read_log(spark, log, bounds[0], bounds[1]).join(spans, _same_group()).where(
        (F.col("error_date") >= F.col("g_lo")) & (F.col("error_date") <= F.col("g_hi"))
    ).select(*GROUP, "error_date", "error_number")
    fresh = bursts(inside).withColumn("day", F.to_date("burst_start"))
    replace_rows(spark, result, fresh, KEYS, "day", removed=stale)


def start_burst_stream(spark: SparkSession, log: str, result: str, checkpoint: str,
                       available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Follow the log table as a stream and keep ``result`` up to date."""
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.table(log)

    def step(batch: DataFrame, _id: int) -> None:
        # Of the log's wide rows only these columns are read and held.
        rows = batch.select(*GROUP, "error_date", "error_number").persist()
        try:
            update_bursts(spark, log, result, rows)
        finally:
            rows.unpersist()

    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_bursts(spark: SparkSession, result: str) -> DataFrame:
    return spark.table(result).drop("day")

