"""Match captures of one table to those of another.

The collectors of a server run one after another, so the tables captured in
one run carry slightly different times.  A capture belongs with that capture
of the other table which is nearest in time on the same server.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keel.functions.time import epoch_second
from keel.sources.schemas import K

HOURS = 1  # captures further apart than this do not belong together


def rows_near(table: DataFrame, moments: DataFrame, hours: int = HOURS) -> DataFrame:
    """The rows of ``table`` as seen from the captures of ``moments``.

    Each capture of ``moments`` gets the rows of the nearest capture of ``table``
    on its server, at most ``hours`` away, the earlier if two are equally near.
    ``captured_at`` becomes that of ``moments``.  Only the two lists of captures
    are compared, in stretches of ``hours``; a server's captures never all meet.
    """
    stretch = F.floor(epoch_second("captured_at") / (3600 * hours))
    ours = moments.select(*K).distinct().withColumn("stretch", F.explode(F.array(stretch - 1, stretch, stretch + 1)))
    theirs = table.select("source_server", F.col("captured_at").alias("found_at"), stretch.alias("stretch")).distinct()
    apart = F.abs(F.timestamp_diff("MICROSECOND", F.col("captured_at"), F.col("found_at")))
    nearest = (ours.join(theirs, ["source_server", "stretch"]).where(apart <= hours * 3_600_000_000)
               .groupBy(*K).agg(F.min(F.struct(apart.alias("apart"), "found_at"))["found_at"].alias("found_at")))
    found = table.withColumnRenamed("captured_at", "found_at").join(nearest, ["source_server", "found_at"])
    return found.select(*table.columns)


def rows_near_sql(table: str, moments: str) -> str:
    """The same as a DuckDB subquery over two tables."""
    return f"""(
    SELECT t.* REPLACE (n.captured_at AS captured_at)
    FROM {table} t
    JOIN (SELECT m.source_server, m.captured_at, c.captured_at AS found_at
          FROM (SELECT DISTINCT source_server, captured_at FROM {moments}) m
          JOIN (SELECT DISTINCT source_server, captured_at FROM {table}) c
            ON c.source_server = m.source_server
           AND c.captured_at BETWEEN m.captured_at - INTERVAL {HOURS} HOUR AND m.captured_at + INTERVAL {HOURS} HOUR
          QUALIFY row_number() OVER (PARTITION BY m.source_server, m.captured_at
                                     ORDER BY abs(epoch_us(c.captured_at) - epoch_us(m.captured_at)), c.captured_at) = 1) n
      ON n.source_server = t.source_server AND n.found_at = t.captured_at)"""
