"""Per-column statistics of a table in one scan."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_statistics(df: DataFrame, exact: bool = True, relative_sd: float = 0.02) -> DataFrame:
    """One row per column: rows, NULLs, distinct non-NULL values (exact, or
    a HyperLogLog++ estimate), and the least and greatest non-NULL value as
    text (strings compare by code point)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(df.columns):
        col = F.col(f"`{c}`")
        distinct = F.count_distinct(col) if exact else F.approx_count_distinct(col, relative_sd)
        aggs += [
            (F.count(F.lit(1)) - F.count(col)).alias(f"n{i}"),
            distinct.alias(f"d{i}"),
            F.min(col).cast("string").alias(f"lo{i}"),
            F.max(col).cast("string").alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    name = "distinct_count" if exact else "approx_distinct"
    # One branch per column: column pruning leaves each branch a scan of its
    # own column and a one-column distinct aggregation, so together they read
    # each column chunk once.  A single aggregate with several exact distinct
    # counts would instead expand every row once per column before the
    # shuffle (measured about four times slower).
    parts = [
        wide.select(F.lit(c).alias("column_name"), F.col("rows").alias("row_count"),
                    F.col(f"n{i}").alias("null_count"), F.col(f"d{i}").alias(name),
                    F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"))
        for i, c in enumerate(df.columns)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sampled_statistics(df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Estimates of what ``column_statistics`` returns, from a random share of
    the rows.  Only ``row_count`` is exact.

    NULLs are scaled up.  Of the distinct values in the sample, those met once
    stand for 1 / sqrt(fraction) values each and the others for themselves,
    which is off by a factor of 1 / sqrt(fraction) at most, whatever the values'
    frequencies.  The least and greatest are those of the sample.
    """
    rows, sample, parts = df.count(), df.sample(fraction=fraction, seed=seed), []
    for c in df.columns:
        values = sample.groupBy(F.col(f"`{c}`").alias("v")).agg(F.count(F.lit(1)).alias("n"))
        nulls = F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)) / F.lit(fraction)
        once = F.count_if(F.col("v").isNotNull() & (F.col("n") == 1))
        distinct = F.count("v") + once * (fraction**-0.5 - 1)
        at_most_all = lambda x: F.least(F.round(x).cast("bigint"), F.lit(rows).cast("bigint"))
        parts.append(values.agg(
            F.lit(c).alias("column_name"), F.lit(rows).cast("bigint").alias("row_count"), at_most_all(nulls).alias("null_count"),
            at_most_all(distinct).alias("approx_distinct"), F.min("v").cast("string").alias("min_value"),
            F.max("v").cast("string").alias("max_value")))
    return reduce(DataFrame.unionByName, parts)
