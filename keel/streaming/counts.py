"""Error counts per event-time window over the log stream.

The log stream carries only de-duplicated rows, so the windowed count is
the single stateful operator.  It runs in update mode: each micro-batch
emits the windows whose counts changed, and the sink replaces those rows by
(window_start, error_number) in a result table partitioned by day.  The
emitted counts are totals from the state store, so a replayed micro-batch
writes the same values again.  Rows later than the allowed lateness behind
the largest event time seen may be left out; all others are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keel.tables.upsert import replace_rows

KEYS = ("window_start", "error_number")


def window_counts(log_rows: DataFrame, window: str = "1 hour", slide: str | None = None,
                  lateness: str = "1 hour") -> DataFrame:
    """Rows per positive error number per event-time window, tumbling by
    default and sliding when ``slide`` is given."""
    # Watermarks need a zoned timestamp; the session zone maps wall-clock
    # values one to one, and results are cast back.
    t = F.col("error_date").cast("timestamp")
    rows = log_rows.where(F.col("error_number") > 0).select(t.alias("t"), "error_number").withWatermark("t", lateness)
    w = F.window("t", window, slide) if slide else F.window("t", window)
    agg = rows.groupBy(w.alias("w"), "error_number").agg(F.count(F.lit(1)).alias("error_count"))
    return agg.select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "error_number", "error_count",
    )


def start_window_counts(spark: SparkSession, counts: DataFrame, result: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    def upsert(batch: DataFrame, _id: int) -> None:
        replace_rows(spark, result, batch.withColumn("day", F.to_date("window_start")), KEYS, "day")

    writer = counts.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
