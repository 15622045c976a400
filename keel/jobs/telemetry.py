"""Fleet telemetry jobs over the raw capture tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keel.plans import access, audit, blocking, capacity, health, scripts, workload
from keel.session import run_database, run_folder
from keel.sources.snapshot_load import load_snapshots
from keel.sources.tables import read_table
from keel.tables import merges


def _t(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def active_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return workload.active_requests(*_t(spark, base_dir, "session_samples", "db_captures"))


def idle_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return workload.idle_sessions(*_t(spark, base_dir, "session_samples"))


def blocking_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    return blocking.blocking_chains(*_t(spark, base_dir, "session_samples"))


def job_last_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return workload.job_last_run(*_t(spark, base_dir, "server_captures"))


def wait_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return workload.wait_stats(*_t(spark, base_dir, "server_captures"))


def wait_stats_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    return workload.wait_stats_delta(*_t(spark, base_dir, "server_captures"))


def fleet_wait_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return workload.fleet_wait_profile(*_t(spark, base_dir, "server_captures"))


def expensive_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    return workload.expensive_queries(*_t(spark, base_dir, "query_stats", "db_captures"), order_by="CPU")


def expensive_queries_by_reads(spark: SparkSession, base_dir: str) -> DataFrame:
    return workload.expensive_queries(*_t(spark, base_dir, "query_stats", "db_captures"), order_by="Reads")


def query_elapsed_percentiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return workload.query_elapsed_percentiles_approx(*_t(spark, base_dir, "query_stats"))


def query_stats_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    return workload.query_stats_delta(*_t(spark, base_dir, "query_stats"))


def missing_indexes(spark: SparkSession, base_dir: str) -> DataFrame:
    return workload.missing_indexes(*_t(spark, base_dir, "object_catalog", "db_captures"))


def unused_indexes(spark: SparkSession, base_dir: str) -> DataFrame:
    return workload.unused_indexes(*_t(spark, base_dir, "object_catalog", "db_captures"))


def unused_indexes_persistent(spark: SparkSession, base_dir: str) -> DataFrame:
    return workload.unused_indexes_persistent(*_t(spark, base_dir, "object_catalog", "db_captures"))


def index_fragmentation(spark: SparkSession, base_dir: str) -> DataFrame:
    return workload.index_fragmentation(*_t(spark, base_dir, "object_catalog", "db_captures"))


def fragmented_indexes_all(spark: SparkSession, base_dir: str) -> DataFrame:
    return workload.fragmented_indexes_all(*_t(spark, base_dir, "object_catalog", "db_captures"))


def database_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return capacity.database_overview(*_t(spark, base_dir, "db_captures", "backup_sets"))


def backup_gap_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    return capacity.backup_gap_alert(*_t(spark, base_dir, "db_captures", "backup_sets"))


def file_io_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return capacity.file_io_stats(*_t(spark, base_dir, "db_captures"))


def file_io_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    return capacity.file_io_delta(*_t(spark, base_dir, "db_captures"))


def log_segment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return capacity.log_segment_counts(*_t(spark, base_dir, "db_captures"))


def volume_space(spark: SparkSession, base_dir: str) -> DataFrame:
    return capacity.volume_space(*_t(spark, base_dir, "db_captures"))


def largest_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return capacity.largest_tables(*_t(spark, base_dir, "object_catalog"))


def largest_tables_per_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return capacity.largest_tables_per_table(*_t(spark, base_dir, "object_catalog"))


def backup_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return capacity.backup_history(*_t(spark, base_dir, "backup_sets"))


def config_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return capacity.config_check(*_t(spark, base_dir, "db_captures"))


def database_growth_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return capacity.database_growth_forecast(*_t(spark, base_dir, "db_captures"))


def login_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    return access.login_roles(*_t(spark, base_dir, "principals"))


def object_permissions(spark: SparkSession, base_dir: str) -> DataFrame:
    return access.object_permissions(*_t(spark, base_dir, "principals", "object_catalog"))


def user_grants(spark: SparkSession, base_dir: str) -> DataFrame:
    return access.user_grants(*_t(spark, base_dir, "principals", "object_catalog"))


def linked_server_logins(spark: SparkSession, base_dir: str) -> DataFrame:
    return access.linked_server_logins(*_t(spark, base_dir, "server_captures", "principals"))


def linked_server_options(spark: SparkSession, base_dir: str) -> DataFrame:
    return access.linked_server_options(*_t(spark, base_dir, "server_captures"))


def mapped_login_permissions(spark: SparkSession, base_dir: str) -> DataFrame:
    return access.mapped_login_permissions(
        *_t(spark, base_dir, "server_captures", "principals", "object_catalog", "db_captures")
    )


def permission_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return access.permission_changes(*_t(spark, base_dir, "principals"))


def object_change_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.object_change_audit(*_t(spark, base_dir, "object_catalog", "trace_events", "db_captures"))


def backup_catalog_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge every capture's backup export into a catalog, twice: the
    second merge changes nothing."""
    db = run_database(spark, "backups")
    for _ in range(2):
        out = merges.backup_catalog_merge(spark, read_table(spark, base_dir, "backup_sets"), f"{db}.backup_catalog")
    return out


def job_run_history_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    db = run_database(spark, "job_runs")
    for _ in range(2):
        out = merges.job_run_history_merge(spark, read_table(spark, base_dir, "server_captures"), f"{db}.job_runs")
    return out


def trace_event_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    db = run_database(spark, "trace")
    for _ in range(2):
        out = merges.trace_event_dedupe(spark, read_table(spark, base_dir, "trace_events"), f"{db}.trace_history")
    return out.drop("day")


def telemetry_snapshot_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_snapshots(spark, base_dir, run_database(spark, "snapshots"))


def privileged_access(spark: SparkSession, base_dir: str) -> DataFrame:
    return access.privileged_access(*_t(spark, base_dir, "principals"))


def health_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    return health.health_incidents(*_t(spark, base_dir, "db_captures", "backup_sets"))


def restore_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return health.restore_plan(*_t(spark, base_dir, "backup_sets"))


TELEMETRY_TABLES = ("db_captures", "object_catalog", "trace_events", "session_samples", "query_stats", "server_captures", "backup_sets", "principals")


def capture_coverage(spark: SparkSession, base_dir: str, as_of: dt.datetime = dt.datetime(2026, 3, 31)) -> DataFrame:
    tables = dict(zip(TELEMETRY_TABLES, _t(spark, base_dir, *TELEMETRY_TABLES)))
    return health.capture_coverage(read_table(spark, base_dir, "capture_schedules"), tables, as_of)


def user_refresh_script(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one script per server and database, users first; return its statements."""
    statements = scripts.user_refresh_script(*_t(spark, base_dir, "principals", "object_catalog"))
    scripts.write_scripts(statements, run_folder(spark, "user_scripts"), ["source_server", "database_id"],
                          [(F.col("kind") != "user"), "principal_id", "statement"])
    return statements


def linked_server_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one script per server, in the order of its parts; return its statements."""
    statements = scripts.linked_server_recovery(*_t(spark, base_dir, "server_captures", "principals", "object_catalog", "db_captures"))
    parts = F.array(*[F.lit(part) for part in scripts.RECOVERY_PARTS])
    scripts.write_scripts(statements, run_folder(spark, "linked_server_scripts"), ["source_server"], [F.array_position(parts, F.col("part")), "server_id", "statement"])
    return statements
