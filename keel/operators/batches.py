"""Cut a table into load batches by key, never splitting rows that share a key.

Batches are cut in key order: each starts after the previous batch's upper
key and ends at the smallest key k for which the rows in (previous upper, k]
number at least ``batch_size``, or at the largest key.  Each cut depends on
the one before, and ties shift every later cut, so neither ``ntile`` nor
``ceil(rank / batch_size)`` is right.

The cut sequence is computed on Spark without sending keys to the driver:

1. count rows per key (map-side partial aggregation);
2. prefix sums over keys in key order: range-partition the counts, add each
   partition's offset (one number per partition) to its running sum;
3. name every key by its inclusive running count ``S``; from each position
   ``s`` the next cut is the key whose interval ``(S - count, S]`` holds
   ``s + batch_size`` -- an as-of lookup, done as a sort within coarse
   position buckets;
4. follow those next-cut pointers from position 0 by pointer doubling:
   ``log2(number of batches)`` rounds of joins, each checkpointed.

Steps 3 and 4 need only keys where a cut can fall.  A batch has less than one
key's rows more than ``batch_size``, so the i-th cut lies at most i times the
largest key's rows beyond position ``i * batch_size``.  Where no key has very
many rows, few keys are left, and the rounds cost little.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

# Width, in row positions, of the buckets inside which the as-of lookup
# sorts.  A bucket holds at most two events per position, so this bounds the
# rows any one window task sorts, whatever the data size.
POSITION_BUCKET = 1 << 22


def _prefix_sums(counts: DataFrame, key: str, partitions: int) -> tuple[DataFrame, int, int]:
    """Add ``S``, the inclusive running row count in key order.  Also returns
    the number of all rows and the largest of one key."""
    ordered = counts.repartitionByRange(partitions, key).sortWithinPartitions(key).checkpoint()
    totals = ordered.groupBy(F.spark_partition_id().alias("pid")).agg(F.sum("cnt").alias("n"), F.max("cnt").alias("largest")).collect()
    per_partition = {r["pid"]: r["n"] for r in totals}
    offsets, running = {}, 0
    for pid in range(partitions):
        offsets[pid] = running
        running += per_partition.get(pid, 0) or 0

    schema = StructType([*ordered.schema.fields, StructField("S", LongType())])

    def running_sum(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = offsets.get(TaskContext.get().partitionId(), 0)
        for b in batches:
            s = b["cnt"].cumsum() + carry
            if len(s):
                carry = int(s.iloc[-1])
            yield b.assign(S=s)

    return ordered.mapInPandas(running_sum, schema).checkpoint(), running, max((r["largest"] for r in totals), default=0)


def _asof_interval(intervals: DataFrame, lookups: DataFrame) -> DataFrame:
    """For each lookup ``(src, pos)``, the ``interval_id`` of the interval
    ``[first, last]`` holding ``pos``; intervals tile the positions.

    The lookup sorts intervals and lookups together within buckets of
    ``POSITION_BUCKET`` positions.  An interval opens a run at its first
    position and again at the start of every later bucket it spans, so each
    bucket is self-contained and no task sorts more than two events per
    position of its bucket.
    """
    width = F.lit(POSITION_BUCKET)
    b0 = F.floor((F.col("first") - 1) / width)
    b1 = F.floor((F.col("last") - 1) / width)
    copies = F.transform(
        F.when(b1 > b0, F.sequence(b0 + 1, b1)).otherwise(F.array().cast("array<bigint>")),
        lambda b: b * width + 1,
    )
    starts = intervals.select(
        F.explode(F.concat(F.array(F.col("first").cast("bigint")), copies.cast("array<bigint>"))).alias("pos"),
        F.lit(0).alias("kind"), "interval_id", F.lit(None).cast("bigint").alias("src"),
    )
    probes = lookups.select("pos", F.lit(1).alias("kind"), F.lit(None).cast("bigint").alias("interval_id"), "src")
    events = starts.unionByName(probes).withColumn("bucket", F.floor((F.col("pos") - 1) / width))
    w = Window.partitionBy("bucket").orderBy("pos", "kind").rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("hit", F.last("interval_id", ignorenulls=True).over(w))
    return found.where(F.col("kind") == 1).select("src", F.col("hit").alias("interval_id"))


def _possible_cuts(keys: DataFrame, batch_size: int, largest: int) -> DataFrame:
    """The keys at which a batch can end, if no key has more than ``largest`` rows:
    the i-th cut lies from ``i * batch_size`` to ``i * (batch_size + largest - 1)``."""
    widest = batch_size + largest - 1
    return keys.where(F.ceil(F.col("S") / F.lit(widest)) * F.lit(batch_size) <= F.col("S"))


def _batch_of_keys(keys: DataFrame, key: str, spans: DataFrame, batch_size: int) -> DataFrame:
    """Each key with the batch whose positions ``(prev_pos, pos]`` hold its running
    count.  Both sides meet in stretches of ``batch_size`` positions, which few
    batches share, as none but the last is shorter."""
    stretch = lambda position: F.floor((position - 1) / F.lit(batch_size))
    held = spans.select("prev_pos", "pos", F.col("depth").cast("int").alias("batch_number"),
                        F.explode(F.sequence(stretch(F.col("prev_pos") + 1), stretch(F.col("pos")))).alias("stretch"))
    found = keys.withColumn("stretch", stretch(F.col("S"))).join(held, "stretch")
    return found.where((F.col("S") > F.col("prev_pos")) & (F.col("S") <= F.col("pos"))).select(key, "batch_number")


def _next_cuts(keys: DataFrame, batch_size: int, total: int) -> DataFrame:
    """For position 0 and the position S of each of ``keys``: the position of the next
    cut, NULL when fewer than ``batch_size`` rows remain."""
    intervals = keys.select((F.col("S") - F.col("cnt") + 1).alias("first"), F.col("S").alias("last"),
                            F.col("S").alias("interval_id"))
    nodes = keys.select(F.col("S").alias("src")).unionByName(
        keys.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("src"))
    )
    lookups = nodes.select("src", (F.col("src") + F.lit(batch_size)).alias("pos")).where(F.col("pos") <= F.lit(total))
    found = _asof_interval(intervals, lookups).withColumnRenamed("interval_id", "nxt")
    return nodes.join(found, "src", "left")


@dataclass(frozen=True)
class BatchPlan:
    """``batches``: batch_number, upper_key, row_count per batch.
    ``key_batches``: each non-NULL key in range with its batch_number."""

    batches: DataFrame
    key_batches: DataFrame


def batch_cuts(df: DataFrame, key: str, batch_size: int = 100000, start=None, end=None,
               partitions: int | None = None) -> BatchPlan:
    """The batches of ``df`` by ``key`` and each key's batch.

    Rows with a NULL key are skipped; ``start`` (exclusive) and ``end``
    (inclusive) bound the keys when given.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    spark = df.sparkSession
    rows = df.where(F.col(key).isNotNull())
    if start is not None:
        rows = rows.where(F.col(key) > F.lit(start))
    if end is not None:
        rows = rows.where(F.col(key) <= F.lit(end))
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))
    schema = f"batch_number int, upper_key {df.schema[key].dataType.simpleString()}, row_count bigint"
    total = rows.count()
    if total == 0:
        empty_keys = spark.createDataFrame([], f"{key} {df.schema[key].dataType.simpleString()}, batch_number int")
        return BatchPlan(spark.createDataFrame([], schema), empty_keys)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys, total, largest = _prefix_sums(counts, key, parts)

    jump = _next_cuts(_possible_cuts(keys, batch_size, largest), batch_size, total).checkpoint()  # (src, nxt)
    # Pointer doubling from position 0: after round i, ``chain`` holds the
    # cuts at depths 0 .. 2^(i+1) - 1 of the chain, each with its depth.
    chain = spark.range(1).select(F.lit(0).cast("bigint").alias("pos"), F.lit(0).alias("depth"))
    step = 1
    while True:
        reached = chain.join(jump.withColumnRenamed("src", "pos"), "pos").where(F.col("nxt").isNotNull())
        new = reached.select(F.col("nxt").alias("pos"), (F.col("depth") + step).alias("depth"))
        new = new.join(chain, "pos", "left_anti").checkpoint()
        if new.isEmpty():
            break
        chain = chain.unionByName(new).checkpoint()
        hop = jump.alias("a").join(jump.alias("b"), F.col("a.nxt") == F.col("b.src"), "left")
        jump = hop.select(F.col("a.src").alias("src"), F.col("b.nxt").alias("nxt")).checkpoint()
        step *= 2
    cuts = chain.where(F.col("depth") > 0)
    # A remainder of fewer than batch_size rows is the last batch.
    last = cuts.agg(F.max("pos").alias("p"), F.max("depth").alias("d"))
    tail = last.select(F.lit(total).cast("bigint").alias("pos"), (F.coalesce("d", F.lit(0)) + 1).alias("depth")).where(
        F.coalesce(F.col("p"), F.lit(0)) < F.lit(total)
    )
    cuts = cuts.unionByName(tail)
    prev = cuts.select((F.col("depth") + 1).alias("depth"), F.col("pos").alias("prev_pos"))
    spans = cuts.join(prev, "depth", "left").withColumn("prev_pos", F.coalesce("prev_pos", F.lit(0).cast("bigint")))
    out = spans.join(keys.select(F.col("S").alias("pos"), F.col(key).alias("upper_key")), "pos")
    plan = out.select(
        F.col("depth").cast("int").alias("batch_number"), "upper_key",
        (F.col("pos") - F.col("prev_pos")).alias("row_count"),
    )
    return BatchPlan(plan, _batch_of_keys(keys, key, spans, batch_size))


def assign_batches(df: DataFrame, key: str, plan: BatchPlan) -> DataFrame:
    """Rows of ``df`` inside the planned key range, each with its
    ``batch_number`` (an equi-join on the key; a hot key is split by
    adaptive skew-join handling, and a small key table is broadcast by
    adaptive execution after its size is measured)."""
    return df.join(plan.key_batches, key, "inner")
