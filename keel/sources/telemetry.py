"""Flatten the nested telemetry captures into snapshot child tables.

Every capture row carries the snapshot key K = (source_server, captured_at);
each child row keeps K (and database_id where the parent has one), so all
later joins, groupings and windows can include it.  Flattening is a
per-row ``inline`` (a narrow transformation, no shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keel.sources.schemas import K, KD


def db_files(db_captures: DataFrame) -> DataFrame:
    """One row per database file: KD + the file's fields."""
    return db_captures.select(*KD, F.inline("files"))


def db_log_segments(db_captures: DataFrame) -> DataFrame:
    return db_captures.select(*KD, F.inline("log_segments"))


def db_names(db_captures: DataFrame) -> DataFrame:
    """KD -> database name, the lookup behind every database-name column."""
    return db_captures.select(*KD, F.col("name").alias("database_name"))


def catalog_objects(object_catalog: DataFrame) -> DataFrame:
    return object_catalog.drop("indexes", "missing_indexes")


def catalog_indexes(object_catalog: DataFrame) -> DataFrame:
    """One row per index of a table: the object's fields prefixed by
    ``object_`` where they would clash, plus the index's fields."""
    return object_catalog.select(
        *KD, "object_id", "schema_id", "schema_name",
        F.col("name").alias("table_name"), F.col("type").alias("object_type"),
        "is_ms_shipped", F.explode("indexes").alias("ix"),
    ).select("*", "ix.*").drop("ix")


def catalog_partitions(object_catalog: DataFrame) -> DataFrame:
    """One row per partition of every index of every table."""
    idx = catalog_indexes(object_catalog)
    return idx.select(
        *KD, "object_id", "schema_name", "table_name", "object_type", "is_ms_shipped",
        "index_id", F.inline("partitions"),
    )


def catalog_missing_indexes(object_catalog: DataFrame) -> DataFrame:
    return object_catalog.select(
        *KD, "object_id", "schema_name", F.col("name").alias("table_name"),
        F.inline("missing_indexes"),
    )


def capture_waits(server_captures: DataFrame) -> DataFrame:
    return server_captures.select(*K, F.inline("waits"))


def capture_jobs(server_captures: DataFrame) -> DataFrame:
    return server_captures.select(*K, F.inline("jobs"))


def capture_linked_servers(server_captures: DataFrame) -> DataFrame:
    return server_captures.select(*K, F.inline("linked_servers"))


def session_requests(session_samples: DataFrame) -> DataFrame:
    """Sessions that have a request, with the request's fields."""
    return session_samples.where(F.col("request").isNotNull()).select(
        *K, "session_id", "login_name", "host_name", "is_user_process", "is_collector",
        F.col("status").alias("session_status"), "request.*",
    )


def server_principals(principals: DataFrame) -> DataFrame:
    return principals.where(F.col("database_id").isNull())


def database_principals(principals: DataFrame) -> DataFrame:
    return principals.where(F.col("database_id").isNotNull())


def principal_permissions(principals: DataFrame) -> DataFrame:
    """One row per permission of a principal."""
    return principals.select(
        *KD, "principal_id", F.col("name").alias("principal_name"),
        F.col("type").alias("principal_type"), "type_desc", "create_date", "modify_date",
        F.inline("permissions"),
    )
