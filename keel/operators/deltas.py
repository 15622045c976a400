"""Differences of cumulative counters between consecutive captures.

Counters in a capture are totals since the server (or plan) started, so
work done between two captures is the later value minus the earlier one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keel.sources.schemas import K


def previous_captures(captures: DataFrame) -> DataFrame:
    """(source_server, captured_at, previous_captured_at) for every capture
    after a server's first.  The capture list holds one row per capture, so
    the per-server window is small whatever the size of the data."""
    distinct = captures.select(*K).distinct()
    prev = F.lag("captured_at").over(Window.partitionBy("source_server").orderBy("captured_at"))
    return distinct.withColumn("previous_captured_at", prev).where(F.col("previous_captured_at").isNotNull())


def pair_with_previous_capture(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                               captures: DataFrame | None = None) -> DataFrame:
    """Rows of every capture after a server's first, each with
    ``previous_captured_at`` and ``prev_<value>`` columns taken from the row
    with the same ``keys`` in the previous capture (NULL when absent)."""
    pairs = previous_captures(df if captures is None else captures)
    later = df.join(pairs, list(K), "inner")
    earlier = df.select(
        "source_server", F.col("captured_at").alias("previous_captured_at"), *keys,
        *[F.col(v).alias(f"prev_{v}") for v in values],
        F.lit(True).alias("_seen_before"),
    )
    return later.join(earlier, ["source_server", "previous_captured_at", *keys], "left")
