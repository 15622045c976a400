"""The snapshot loader: child tables hold every nested element once, and a
second load of the same captures changes nothing."""

import os

import duckdb
from pyspark.sql import functions as F

from keel.session import run_database
from keel.sources.snapshot_load import load_snapshots, write_size

# Rows each child table must hold, counted by DuckDB from the raw tables.
EXPECTED = {
    "databases": "SELECT count(*) FROM db_captures",
    "files": "SELECT sum(len(files)) FROM db_captures",
    "log_segments": "SELECT sum(len(log_segments)) FROM db_captures",
    "partitions": "SELECT sum(len(i.partitions)) FROM (SELECT unnest(indexes) AS i FROM object_catalog)",
    "missing_indexes": "SELECT sum(len(missing_indexes)) FROM object_catalog",
    "requests": "SELECT count(request) FROM session_samples",
    "waits": "SELECT sum(len(waits)) FROM server_captures",
    "job_history": "SELECT sum(len(j.history)) FROM (SELECT unnest(jobs) AS j FROM server_captures)",
    "backup_media": "SELECT sum(len(devices)) FROM backup_sets",
    "permissions": "SELECT sum(len(permissions)) FROM principals",
    "role_members": "SELECT sum(len(role_ids)) FROM principals",
}


def test_loader_counts_and_reload(spark, sf0001):
    con = duckdb.connect()
    for t in ("db_captures", "object_catalog", "session_samples", "server_captures", "backup_sets", "principals"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf0001, t + '.parquet')}')")
    db = run_database(spark, "test_snapshots")
    first = dict(load_snapshots(spark, sf0001, db).collect())
    for table, sql in EXPECTED.items():
        assert first[table] == (con.execute(sql).fetchone()[0] or 0), table
    again = dict(load_snapshots(spark, sf0001, db).collect())
    assert again == first


def test_many_small_captures_are_written_by_several_tasks(spark):
    captures = spark.range(400).select(F.lit("a").alias("source_server"), F.col("id").alias("captured_at"))
    n, tasks = write_size(captures)
    assert n == 400 and 8 <= tasks <= 12
    assert write_size(captures.limit(3)) == (3, 1)
    assert write_size(captures.limit(0)) == (0, 1)
