"""Load raw telemetry captures into flat snapshot child tables.

Each raw capture table is read with its declared schema, its nested lists
are flattened (a narrow ``inline`` per row, no shuffle), and every child
table is written partitioned by source server and capture time.  Writes
replace only the (server, capture) partitions present in the input, so
loading the same captures again leaves the tables unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keel.sources import telemetry as T
from keel.sources.schemas import K, KD
from keel.sources.tables import read_table
from keel.tables.store import ROWS_PER_WRITE_TASK, _dynamic_overwrite

CAPTURES_PER_WRITE_TASK = 40  # each is a folder with a file of its own, however few its rows


def child_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The flat snapshot tables of the raw captures."""
    db, oc, ss = tables["db_captures"], tables["object_catalog"], tables["session_samples"]
    sc, bs, pr = tables["server_captures"], tables["backup_sets"], tables["principals"]
    jobs = T.capture_jobs(sc)
    linked = T.capture_linked_servers(sc)
    return {
        "databases": db.drop("files", "log_segments"),
        "files": T.db_files(db),
        "log_segments": T.db_log_segments(db),
        "objects": T.catalog_objects(oc),
        "indexes": T.catalog_indexes(oc).drop("partitions"),
        "partitions": T.catalog_partitions(oc),
        "missing_indexes": T.catalog_missing_indexes(oc),
        "sessions": ss.drop("request"),
        "requests": T.session_requests(ss),
        "query_stats": tables["query_stats"],
        "trace_events": tables["trace_events"],
        "snapshots": sc.select(*K, "snapshot_id"),
        "waits": T.capture_waits(sc),
        "jobs": jobs.drop("schedules", "history"),
        "job_schedules": jobs.select(*K, "job_id", F.inline("schedules")),
        "job_history": jobs.select(*K, "job_id", F.inline("history")),
        "servers": linked.drop("logins"),
        "linked_logins": linked.select(*K, "server_id", F.inline("logins")),
        "backups": bs.drop("devices"),
        "backup_media": bs.select(*K, "media_set_id", F.posexplode("devices").alias("device_index", "physical_device_name")),
        "principals": pr.drop("permissions", "role_ids"),
        "permissions": T.principal_permissions(pr).drop("principal_name", "principal_type", "type_desc",
                                                        "create_date", "modify_date"),
        "role_members": pr.select(*KD, F.col("principal_id").alias("member_principal_id"),
                                  F.explode("role_ids").alias("role_principal_id")),
    }


def write_size(rows: DataFrame) -> tuple[int, int]:
    """The number of ``rows``, and how many tasks should write them: by that number,
    and by that of their captures, since many small files take long as well."""
    n, captures = rows.agg(F.count(F.lit(1)), F.approx_count_distinct(F.xxhash64(*K))).first()
    return n, max(1, -(-n // ROWS_PER_WRITE_TASK), -(-captures // CAPTURES_PER_WRITE_TASK))


RAW = ("db_captures", "object_catalog", "trace_events", "session_samples", "query_stats",
       "server_captures", "backup_sets", "principals")


def load_snapshots(spark: SparkSession, base_dir: str, database: str) -> DataFrame:
    """Flatten every raw capture table under ``base_dir`` into child tables
    of ``database``; returns one row per child table with its row count."""
    raw = {n: read_table(spark, base_dir, n) for n in RAW}
    counts = []
    for name, df in child_tables(raw).items():
        table = f"{database}.{name}"
        # Range-partitioned on the snapshot key and a hash of the whole row:
        # each task writes few (server, capture) folders, and one large
        # capture is split over several tasks.  The hash is deterministic,
        # so a recomputed task after an executor loss routes rows the same way.
        n, tasks = write_size(df)
        out = df.repartitionByRange(tasks, *K, F.xxhash64(*df.columns))
        if spark.catalog.tableExists(table):
            with _dynamic_overwrite(spark):
                out.select(*spark.table(table).columns).write.mode("overwrite").insertInto(table)
            n = spark.table(table).count()  # with the captures that were there before
        else:
            out.write.format("parquet").partitionBy(*K).saveAsTable(table)
        counts.append((name, n))
    return spark.createDataFrame(counts, "table_name string, rows bigint")
