"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(rows: DataFrame, group: str, bucket: str, order: list[Column | str], totals: dict[str, str]) -> DataFrame:
    """Add to each row what comes before it in its ``group``: for each name in
    ``totals`` the sum of that column over all earlier rows.

    Rows come in order of ``bucket`` (not null), then of ``order``.  The caller
    chooses buckets small enough for one task each; a group may have any number
    of them.  ``rows`` is read twice; nulls in ``group`` are a group.
    """
    filled = rows.groupBy(group, bucket).agg(*[F.sum(column).alias(f"_{name}_sum") for name, column in totals.items()])
    before = Window.partitionBy(group).orderBy(bucket)  # over one row a bucket
    bases = filled.select(F.col(group).alias("_group"), F.col(bucket).alias("_bucket"),
                          *[(F.sum(f"_{name}_sum").over(before) - F.col(f"_{name}_sum")).alias(f"_{name}_base") for name in totals])
    within = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = rows.select("*", *[(F.sum(column).over(within) - F.col(column)).alias(f"_{name}") for name, column in totals.items()])
    joined = summed.join(bases, F.col(group).eqNullSafe(F.col("_group")) & (F.col(bucket) == F.col("_bucket")))
    return joined.select(*rows.columns, *[(F.col(f"_{name}_base") + F.col(f"_{name}")).alias(name) for name in totals])
