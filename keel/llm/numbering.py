"""Gapless numbers within a few large groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keel.llm.corpus import split_count


def number_within(rows: DataFrame, group: str, sizes: dict[int, int], unique: list[Column | str], name: str) -> DataFrame:
    """Number the rows of each ``group`` value from 0, without gaps, in column ``name``.

    ``sizes`` gives the rows of each group; the groups must be few, the rows in
    one may be any number.  Each group is dealt out to buckets by the hash of
    the ``unique`` columns, as many as its share of all rows asks for, so no
    task holds a whole large group.  ``rows`` is read twice.
    """
    total, parts = max(1, sum(sizes.values())), 4 * split_count(rows)
    buckets = rows.sparkSession.createDataFrame(
        [(g, -(-n * parts // total)) for g, n in sizes.items()], f"{group} int, _buckets long")
    dealt = (rows.join(F.broadcast(buckets), group)
             .withColumn("_bucket", F.pmod(F.xxhash64(*unique), F.col("_buckets"))).drop("_buckets"))
    filled = dealt.groupBy(group, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_bucket")
    # At most as many rows as groups and buckets together.
    bases = filled.select(group, "_bucket", (F.sum("_n").over(before) - F.col("_n")).alias("_base"))
    place = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*unique)) - 1
    return (dealt.withColumn("_place", place).join(F.broadcast(bases), [group, "_bucket"])
            .withColumn(name, F.col("_base") + F.col("_place")).drop("_bucket", "_place", "_base"))
