"""Helpers for tables of vectors: whole-number vectors, sums over tasks, and joins to distinct values."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keel.llm.corpus import keep, split_count

SUMMERS = 8  # tasks that add up what all others return; the driver gets one array from each


def scaled(vector: str, scale: int, below: float) -> Column:
    """Each component x of ``vector`` as floor(scale * x), computed in doubles.

    Null where the vector is null, or holds a component that is null, not
    finite, or whose result reaches ``below`` in size.
    """
    taken = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double") * float(scale)) < below))
    return F.when(taken, F.transform(vector, lambda x: F.floor(x.cast("double") * float(scale)).cast("bigint")))


def even_vectors(rows: DataFrame, name: str, multiple: int = 1) -> tuple[DataFrame, int]:
    """``rows`` without null ``vector`` values, written out, and the width of all vectors.

    Shorter vectors are filled up with zeros; the width is rounded up to ``multiple``.
    """
    rows = rows.where("vector is not null")
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-longest // multiple) * multiple
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("vector")))
    return keep(rows.withColumn("vector", filled), name), width


def matrix(batch: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    """A batch's vectors as the rows of a matrix."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, width)


def total_of(rows: DataFrame, share: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...], kind: type) -> np.ndarray:
    """The sum over all rows of the array that ``share`` gives for a batch of them."""
    def add(batches: Iterator[pa.RecordBatch], of: Callable[[pa.RecordBatch], np.ndarray]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(shape, kind)
        for batch in batches:
            if batch.num_rows:
                held += of(batch)
        yield pa.RecordBatch.from_pydict({"sums": [held.tobytes()]})

    def again(batch: pa.RecordBatch) -> np.ndarray:
        return sum(np.frombuffer(b, kind).reshape(shape) for b in batch.column("sums").to_pylist())

    by_task = rows.mapInArrow(lambda batches: add(batches, share), "sums binary").repartition(SUMMERS)
    found = by_task.mapInArrow(lambda batches: add(batches, again), "sums binary").collect()
    return sum((np.frombuffer(r["sums"], kind).reshape(shape) for r in found), np.zeros(shape, kind))


def join_distinct(rows: DataFrame, table: DataFrame, key: str, copies: str, total: int) -> DataFrame:
    """Join ``rows`` to ``table``, which holds each value of ``key`` once, nulls
    included, and in ``copies`` how many of the ``total`` rows have it.

    With p tasks, fewer than p values can each have more than one p-th of all
    rows.  Only those are broadcast, so that no task gets all rows of a frequent value.
    """
    parts = split_count(rows)
    frequent = F.col(copies) * parts > total
    table = table.withColumnRenamed(key, "_key")
    often, others = table.where(frequent), table.where(~frequent)
    same = rows[key].eqNullSafe(F.col("_key"))
    left = rows.join(F.broadcast(often.select("_key")), same, "left_anti")
    return rows.join(F.broadcast(often), same).drop("_key").unionByName(left.join(others, left[key].eqNullSafe(F.col("_key"))).drop("_key"))
