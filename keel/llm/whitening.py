"""Whitening embeddings: new components without correlation, each of variance one.

Equal vectors are grouped first.  Their number weighs in the covariance, and
each distinct vector is centred, multiplied and whitened once, however many
rows share it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keel.llm.corpus import keep, read_corpus
from keel.llm.vectors import even_vectors, join_distinct, matrix, scaled, total_of

LONG = 1 << 63


def deviations(vectors: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """For each vector x the exact sum over dimensions of (n x - sums) squared;
    None where a long can't hold it."""
    base = sums // n  # near x, which keeps the products small
    near, rest = vectors - base, sums - n * base
    if (np.abs(near).max(initial=0) + 1.0) ** 2 * float(n) ** 2 * vectors.shape[1] < LONG:
        return ((n * near - rest) ** 2).sum(1).tolist()
    exact = ((near.astype(object) * n - rest.astype(object)) ** 2).sum(1)
    return [int(d) if d < LONG else None for d in exact]


def covariance(distinct: DataFrame, column: str, width: int, n: int, whole: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """The covariance of ``column`` with divisor ``n``, each row counted ``copies``
    times.  The mean is ``whole + rest``; taken off in two steps it costs no digits."""
    def share(batch: pa.RecordBatch) -> np.ndarray:
        centred = (matrix(batch, column, width) - whole) - rest
        return (centred * batch.column("copies").to_numpy()[:, None]).T @ centred

    return total_of(distinct, share, (width, width), np.float64) / n


def column_sums(distinct: DataFrame, column: str, width: int, kind: type) -> np.ndarray:
    """The sum of ``column`` in each dimension, each row counted ``copies`` times."""
    return total_of(distinct, lambda b: (matrix(b, column, width) * b.column("copies").to_numpy()[:, None]).sum(0), (width,), kind)


WHITENED = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, most: int = 32, by_copies: bool = True) -> DataFrame:
    """The first ``most`` whitened components of each row of ``vectors``
    (``vec_id``, ``vector`` of whole numbers), a row each.

    The fit counts every row, or with ``by_copies`` off every distinct vector
    once.  ``n`` is that count.  ``deviation`` is the sum over dimensions of
    (n x - column sum) squared, exact, and null where a long can't hold it.
    ``explained`` is the component's share of all variance, ``identity_error``
    the largest entry by which the whitened covariance differs from the identity.

    Rows without a vector are left out; missing ids stay null, repeated rows
    stay repeated, other columns are ignored.  Of vectors of unequal length the
    shorter ends in zeros.  A component without variance has null in ``whitened``.
    """
    rows, width = even_vectors(vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "vector"), "vectors")
    groups = rows.groupBy("vector").agg(F.count("*").alias("rows"))
    distinct = keep(groups.withColumn("copies", F.col("rows") if by_copies else F.lit(1).cast("bigint")), "distinct-vectors")
    n, n_rows = distinct.agg(F.coalesce(F.sum("copies"), F.lit(0)), F.coalesce(F.sum("rows"), F.lit(0))).first()
    if not n or not width:
        return rows.sparkSession.createDataFrame([], WHITENED)
    sums = column_sums(distinct, "vector", width, np.int64)
    whole, rest = sums // n, (sums % n) / n
    spread = covariance(distinct, "vector", width, n, whole, rest)
    values, basis = np.linalg.eigh(spread)
    values, basis = values[::-1][:most], np.ascontiguousarray(basis[:, ::-1][:, :most])
    varies = values > max(values.max(), 0) * width * np.finfo(float).eps
    scale = np.where(varies, 1 / np.sqrt(np.where(varies, values, 1)), 0.0)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch, "vector", width)
            turned = ((x - whole) - rest) @ basis * scale
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * turned.shape[1], turned.ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vector"), batch.column("rows"), batch.column("copies"), pa.array(deviations(x, n, sums), pa.int64()), lists],
                ["vector", "rows", "copies", "deviation", "whitened"])

    turned = keep(distinct.mapInArrow(turn, "vector array<bigint>, rows bigint, copies bigint, deviation bigint, whitened array<double>"), "whitened")
    means = column_sums(turned, "whitened", len(values), np.float64) / n
    error = covariance(turned, "whitened", len(values), n, np.zeros(len(values)), means) - np.diag(varies.astype(float))
    explained = np.where(varies, values, 0.0) / (np.trace(spread) if varies.any() else 1.0)
    back = join_distinct(rows, turned.drop("copies"), "vector", "rows", n_rows)
    one = F.posexplode(F.arrays_zip("whitened", F.lit(explained.tolist()).alias("explained"), F.lit(varies.tolist()).alias("varies"))).alias("at", "c")
    return back.select("vec_id", "deviation", one).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(int(n)).cast("bigint").alias("n"), "deviation",
        F.when(F.col("c.varies"), F.col("c.whitened")).alias("whitened"), F.col("c.explained").alias("explained"),
        F.lit(float(np.abs(error).max())).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's first 32 whitened components.

    A component c counts as floor(64 c) + 1,000,000.  Vectors with a component
    that is null, not finite or beyond 2**50 in that unit take no part.
    """
    x = F.transform(scaled("embedding", 64, 2.0**50), lambda c: c + 1_000_000)
    return whiten(read_corpus(spark, base_dir, "embeddings").select("vec_id", x.alias("vector")))
