"""Declared schemas of the raw input tables.

Inputs are always read with these schemas rather than inferred, so a file
with a drifting or missing column fails loudly at the scan, and the scan
reads only the columns a plan needs.  Timestamps are wall-clock UTC values
without a zone (``timestamp_ntz``).
"""

from __future__ import annotations

ERROR_FIELDS = (
    "error_number int, error_severity int, error_state int, "
    "error_procedure string, error_line int, error_message string"
)

ERROR_EVENTS = (
    "error_id bigint, source_server string, error_date timestamp_ntz, "
    "received_at timestamp_ntz, error_number int, error_severity int, error_state int, "
    "error_procedure string, error_line int, error_message string, user_name string, "
    "host_name string, database_name string, application_name string, "
    f"caught struct<{ERROR_FIELDS.replace(' int', ': int').replace(' string', ': string')}>"
)

DDL_EVENTS = (
    "error_id bigint, source_server string, error_date timestamp_ntz, "
    "received_at timestamp_ntz, event_xml string, user_name string, host_name string, "
    "database_name string, application_name string"
)

ORDER_EVENTS = (
    "event_id bigint, order_id bigint, event_date date, event_time timestamp_ntz, "
    "customer_id int, amount decimal(19,4), status string, note string"
)

MAINT_HISTORY = (
    "history_id bigint, config_id int, run_id string, event_time timestamp_ntz, "
    "action string, schema_name string, table_name string, partition_number int, "
    "boundary_value string, command_text string, rows_affected bigint, "
    "succeeded boolean, error_number int, error_message string"
)

_FILE = (
    "struct<file_id: int, name: string, physical_name: string, type_desc: string, "
    "size_pages: bigint, used_pages: bigint, num_of_reads: bigint, num_of_writes: bigint, "
    "num_of_bytes_read: bigint, num_of_bytes_written: bigint, io_stall_read_ms: bigint, "
    "io_stall_write_ms: bigint, volume_mount_point: string, volume_total_bytes: bigint, "
    "volume_available_bytes: bigint>"
)
_LOG_SEGMENT = (
    "struct<file_id: int, f_seq_no: int, status: smallint, file_size: bigint, "
    "create_lsn: decimal(25,0)>"
)
DB_CAPTURES = (
    "source_server string, captured_at timestamp_ntz, database_id int, name string, "
    "state_desc string, recovery_model_desc string, is_auto_close_on boolean, "
    "is_auto_shrink_on boolean, page_verify_option_desc string, compatibility_level int, "
    f"files array<{_FILE}>, log_segments array<{_LOG_SEGMENT}>"
)

_PARTITION = (
    "struct<partition_number: int, rows: bigint, total_pages: bigint, used_pages: bigint, "
    "data_pages: bigint>"
)
_INDEX = (
    "struct<index_id: int, name: string, type_desc: string, is_primary_key: boolean, "
    "is_unique_constraint: boolean, user_seeks: bigint, user_scans: bigint, "
    "user_lookups: bigint, user_updates: bigint, avg_fragmentation_in_percent: double, "
    f"page_count: bigint, partitions: array<{_PARTITION}>>"
)
_MISSING_INDEX = (
    "struct<index_handle: int, group_handle: int, equality_columns: string, "
    "inequality_columns: string, included_columns: string, user_seeks: bigint, "
    "user_scans: bigint, avg_total_user_cost: double, avg_user_impact: double>"
)
OBJECT_CATALOG = (
    "source_server string, captured_at timestamp_ntz, database_id int, object_id int, "
    "schema_id int, schema_name string, name string, type string, type_desc string, "
    "is_ms_shipped boolean, create_date timestamp_ntz, modify_date timestamp_ntz, "
    f"indexes array<{_INDEX}>, missing_indexes array<{_MISSING_INDEX}>"
)

TRACE_EVENTS = (
    "source_server string, captured_at timestamp_ntz, start_time timestamp_ntz, "
    "event_class int, database_name string, object_type_name string, schema_name string, "
    "object_name string, login_name string"
)

_REQUEST = (
    "struct<status: string, blocking_session_id: int, command: string, database_id: int, "
    "start_time: timestamp_ntz, wait_type: string, wait_time: int, total_elapsed_time: int, "
    "sql_handle: string, plan_handle: string, statement_start_offset: int, "
    "statement_end_offset: int, sql_text: string, query_plan: string>"
)
SESSION_SAMPLES = (
    "source_server string, captured_at timestamp_ntz, session_id int, login_name string, "
    "host_name string, program_name string, is_user_process boolean, is_collector boolean, "
    f"status string, last_batch timestamp_ntz, request {_REQUEST}"
)

QUERY_STATS = (
    "source_server string, captured_at timestamp_ntz, sql_handle string, plan_handle string, "
    "statement_start_offset int, statement_end_offset int, dbid int, execution_count bigint, "
    "total_worker_time bigint, total_elapsed_time bigint, total_logical_reads bigint, "
    "total_logical_writes bigint, sql_text string, query_plan string"
)

_WAIT = (
    "struct<wait_type: string, wait_time_ms: bigint, signal_wait_time_ms: bigint, "
    "waiting_tasks_count: bigint>"
)
_JOB = (
    "struct<job_id: string, name: string, enabled: boolean, "
    "schedules: array<struct<schedule_id: int, next_run_date: int, next_run_time: int>>, "
    "history: array<struct<instance_id: int, run_status: int, run_date: int, run_time: int, "
    "run_duration: int>>>"
)
_LINKED_SERVER = (
    "struct<server_id: int, name: string, is_linked: boolean, product: string, "
    "provider: string, data_source: string, location: string, provider_string: string, "
    "catalog: string, connect_timeout: int, query_timeout: int, "
    "is_data_access_enabled: boolean, is_rpc_out_enabled: boolean, "
    "is_remote_login_enabled: boolean, is_collation_compatible: boolean, "
    "uses_remote_collation: boolean, lazy_schema_validation: boolean, "
    "is_remote_proc_transaction_promotion_enabled: boolean, "
    "logins: array<struct<local_principal_id: int, uses_self_credential: boolean, "
    "remote_name: string>>>"
)
SERVER_CAPTURES = (
    "source_server string, captured_at timestamp_ntz, snapshot_id string, "
    f"waits array<{_WAIT}>, jobs array<{_JOB}>, linked_servers array<{_LINKED_SERVER}>"
)

BACKUP_SETS = (
    "source_server string, captured_at timestamp_ntz, database_name string, type string, "
    "backup_start_date timestamp_ntz, backup_finish_date timestamp_ntz, "
    "backup_size decimal(20,0), media_set_id int, devices array<string>"
)

PRINCIPALS = (
    "source_server string, captured_at timestamp_ntz, database_id int, principal_id int, "
    "name string, type string, type_desc string, is_disabled boolean, "
    "create_date timestamp_ntz, modify_date timestamp_ntz, role_ids array<int>, "
    "permissions array<struct<class: int, major_id: int, minor_id: int, "
    "permission_name: string, state: string, state_desc: string>>"
)

CAPTURE_SCHEDULES = (
    "schedule_id bigint, source_server string, starts_at timestamp_ntz, ends_at timestamp_ntz, "
    "interval_hours int, grace_minutes int, enabled boolean"
)

TABLES = {
    "error_events": ERROR_EVENTS,
    "ddl_events": DDL_EVENTS,
    "order_events": ORDER_EVENTS,
    "maint_history": MAINT_HISTORY,
    "db_captures": DB_CAPTURES,
    "object_catalog": OBJECT_CATALOG,
    "trace_events": TRACE_EVENTS,
    "session_samples": SESSION_SAMPLES,
    "query_stats": QUERY_STATS,
    "server_captures": SERVER_CAPTURES,
    "backup_sets": BACKUP_SETS,
    "principals": PRINCIPALS,
    "capture_schedules": CAPTURE_SCHEDULES,
}

# Snapshot key of every telemetry table, and the same plus the database.
K = ("source_server", "captured_at")
KD = ("source_server", "captured_at", "database_id")
