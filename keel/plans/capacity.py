"""Capacity, backup and configuration reports over snapshot telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keel.functions.columns import (
    bytes_to_gb,
    bytes_to_mb,
    idiv,
    pages_to_mb,
)
from keel.functions.constants import BACKUP_TYPES, SUPPORTED_COMPATIBILITY
from keel.functions.time import days_between, whole_hours
from keel.operators.deltas import pair_with_previous_capture
from keel.operators.nearest import rows_near, rows_near_sql
from keel.sources import telemetry as T
from keel.sources.schemas import K, KD


def _last_backups(backup_sets: DataFrame) -> DataFrame:
    """Per snapshot and database name: the latest finish of full (D),
    differential (I) and log (L) backups, in one conditional aggregate."""
    finish, kind = F.col("backup_finish_date"), F.col("type")
    return backup_sets.groupBy(*K, "database_name").agg(
        F.max(F.when(kind == "D", finish)).alias("last_full_backup"),
        F.max(F.when(kind == "I", finish)).alias("last_diff_backup"),
        F.max(F.when(kind == "L", finish)).alias("last_log_backup"),
    )


def _sql_sum(values):
    """SUM over an array column as SQL sums a column: NULLs are skipped, and
    no non-NULL value gives NULL."""
    present = F.filter(values, lambda v: v.isNotNull())
    return F.when(F.size(present) > 0,
                  F.aggregate(present, F.lit(0).cast("bigint"), lambda acc, v: acc + v))


def database_overview(db_captures: DataFrame, backup_sets: DataFrame) -> DataFrame:
    """State, recovery model, sizes and last backups per database and snapshot.
    Sizes sum the files as SQL does: a log size counts non-LOG files as 0,
    and free space is NULL when no file reports its used pages."""
    files = F.coalesce(F.col("files"), F.array())
    size = _sql_sum(F.transform(files, lambda f: f["size_pages"]))
    log_size = _sql_sum(F.transform(
        files, lambda f: F.when(f["type_desc"] == "LOG", f["size_pages"]).otherwise(F.lit(0).cast("bigint"))))
    used = _sql_sum(F.transform(files, lambda f: f["used_pages"]))
    has_files = F.size(files) > 0
    dbs = db_captures.select(
        *KD, F.col("name").alias("database_name"),
        F.col("state_desc").alias("database_state"),
        F.col("recovery_model_desc").alias("recovery_model"),
        F.when(has_files, pages_to_mb(size)).alias("total_size_mb"),
        F.when(has_files, pages_to_mb(log_size)).alias("log_size_mb"),
        F.when(has_files, pages_to_mb(size - used)).alias("free_space_mb"),
    )
    return dbs.join(_last_backups(rows_near(backup_sets, db_captures)), [*K, "database_name"], "left").select(
        *KD, "database_name", "database_state", "recovery_model", "total_size_mb", "log_size_mb",
        "free_space_mb", "last_full_backup", "last_diff_backup", "last_log_backup",
    )


def backup_gap_alert(db_captures: DataFrame, backup_sets: DataFrame, full_hours: int = 168,
                     log_hours: int = 24) -> DataFrame:
    """Online user databases whose newest full backup, or (under FULL or
    BULK_LOGGED recovery) newest log backup, is missing or too old."""
    ov = database_overview(db_captures, backup_sets).where(
        (F.col("database_id") > 4) & (F.col("database_state") == "ONLINE")
    )
    since_full = whole_hours("last_full_backup", "captured_at")
    since_log = whole_hours("last_log_backup", "captured_at")
    full_overdue = F.col("last_full_backup").isNull() | (since_full > full_hours)
    logged = F.col("recovery_model").isin("FULL", "BULK_LOGGED")
    log_overdue = logged & (F.col("last_log_backup").isNull() | (since_log > log_hours))
    out = ov.select(
        *KD, "database_name", "recovery_model", "last_full_backup", "last_log_backup",
        since_full.alias("hours_since_full"), since_log.alias("hours_since_log"),
        full_overdue.alias("full_overdue"), F.coalesce(log_overdue, F.lit(False)).alias("log_overdue"),
    )
    return out.where(F.col("full_overdue") | F.col("log_overdue"))


def file_io_stats(db_captures: DataFrame) -> DataFrame:
    """Reads, writes, megabytes moved and average stalls per database file."""
    files = T.db_files(db_captures)
    names = T.db_names(db_captures)
    files = files.join(names, list(KD), "left")
    reads, writes = F.col("num_of_reads"), F.col("num_of_writes")
    return files.select(
        *KD, "file_id", "database_name",
        F.col("name").alias("logical_file_name"), F.col("physical_name").alias("physical_file_name"),
        reads.alias("number_of_reads"), writes.alias("number_of_writes"),
        bytes_to_mb("num_of_bytes_read").alias("mb_read"),
        bytes_to_mb("num_of_bytes_written").alias("mb_written"),
        F.when(reads == 0, F.lit(0)).otherwise(idiv("io_stall_read_ms", reads)).cast("decimal(18,2)").alias("avg_read_stall_ms"),
        F.when(writes == 0, F.lit(0)).otherwise(idiv("io_stall_write_ms", writes)).cast("decimal(18,2)").alias("avg_write_stall_ms"),
        (F.col("io_stall_read_ms") + F.col("io_stall_write_ms")).alias("total_stall_ms"),
    )


_IO_COUNTERS = ["num_of_reads", "num_of_writes", "num_of_bytes_read", "num_of_bytes_written",
                "io_stall_read_ms", "io_stall_write_ms"]


def file_io_delta(db_captures: DataFrame) -> DataFrame:
    """I/O of each database file between consecutive captures of its server;
    a file missing earlier, or any counter that fell (a restart), counts whole."""
    files = T.db_files(db_captures).select(*KD, "file_id", *_IO_COUNTERS)
    paired = pair_with_previous_capture(files, ["database_id", "file_id"], _IO_COUNTERS,
                                        captures=db_captures)
    fell = F.lit(False)
    for c in _IO_COUNTERS:
        fell = fell | F.coalesce(F.col(c) < F.col(f"prev_{c}"), F.lit(False))
    absent = F.col("_seen_before").isNull()
    # A NULL counter on either side of a pair is unknown, restart or not.
    deltas = {
        c: F.when(absent, F.col(c)).when(F.col(f"prev_{c}").isNull(), F.lit(None))
        .when(fell, F.col(c)).otherwise(F.col(c) - F.col(f"prev_{c}"))
        for c in _IO_COUNTERS
    }
    d = paired.select(*K, "previous_captured_at", "database_id", "file_id",
                      *[v.alias(c) for c, v in deltas.items()])
    r, w = F.col("num_of_reads"), F.col("num_of_writes")
    return d.select(
        "*",
        F.when(r == 0, F.lit(0).cast("bigint")).otherwise(idiv("io_stall_read_ms", r)).alias("avg_read_stall_ms"),
        F.when(w == 0, F.lit(0).cast("bigint")).otherwise(idiv("io_stall_write_ms", w)).alias("avg_write_stall_ms"),
    )


def log_segment_counts(db_captures: DataFrame) -> DataFrame:
    """Virtual log file count per online database, labelled High, Warning or OK."""
    n = F.size("log_segments").cast("bigint")
    return db_captures.where(
        (F.col("state_desc") == "ONLINE") & F.col("log_segments").isNotNull()
    ).select(
        *KD, F.col("name").alias("database_name"), n.alias("vlf_count"),
        F.when(n > 1000, F.lit("High")).when(n > 200, F.lit("Warning")).otherwise(F.lit("OK")).alias("status"),
    )


def volume_space(db_captures: DataFrame) -> DataFrame:
    """Total, free and percent free space of every volume holding a database
    file; distinct after rounding, so differing readings stay."""
    files = T.db_files(db_captures)
    total, avail = F.col("volume_total_bytes"), F.col("volume_available_bytes")
    pct = F.try_divide(avail.cast("decimal(20,0)") * F.lit(100).cast("decimal(3,0)"),
                       F.when(total != 0, total).cast("decimal(20,0)")).cast("decimal(18,2)")
    return files.select(
        *K, "volume_mount_point",
        bytes_to_gb(total).alias("total_gb"), bytes_to_gb(avail).alias("free_gb"), pct.alias("percent_free"),
    ).distinct()


def _user_table_partitions(object_catalog: DataFrame) -> DataFrame:
    return T.catalog_partitions(object_catalog).where(
        (F.col("object_type") == "U") & ~F.col("is_ms_shipped") & (F.col("object_id") > 255)
    )


def _rank_top(df: DataFrame, limit: int, ties: list[str]) -> DataFrame:
    order = Window.partitionBy(*KD).orderBy(pages_to_mb("total_pages").desc(), *ties)
    return df.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= limit)


def _sizes():
    return [pages_to_mb("total_pages").alias("total_mb"), pages_to_mb("used_pages").alias("used_mb"),
            pages_to_mb("data_pages").alias("data_mb")]


def largest_tables(object_catalog: DataFrame, limit: int = 20) -> DataFrame:
    """Top user tables by total space per database and snapshot, grouped by
    table, schema and partition row count."""
    parts = _user_table_partitions(object_catalog)
    grouped = parts.groupBy(*KD, "table_name", "schema_name", F.col("rows").alias("row_count")).agg(
        F.sum("total_pages").alias("total_pages"), F.sum("used_pages").alias("used_pages"),
        F.sum("data_pages").alias("data_pages"),
    )
    top = _rank_top(grouped, limit, ["schema_name", "table_name", "row_count"])
    return top.select(*KD, "rank", "schema_name", "table_name", "row_count", *_sizes())


def largest_tables_per_table(object_catalog: DataFrame, limit: int = 20) -> DataFrame:
    """Top user tables by total space, one row per table; rows are counted
    once, from the heap or clustered index."""
    parts = _user_table_partitions(object_catalog)
    grouped = parts.groupBy(*KD, "object_id", "schema_name", "table_name").agg(
        F.sum("total_pages").alias("total_pages"), F.sum("used_pages").alias("used_pages"),
        F.sum("data_pages").alias("data_pages"),
        F.sum(F.when(F.col("index_id").isin(0, 1), F.col("rows"))).alias("row_count"),
    )
    top = _rank_top(grouped, limit, ["schema_name", "table_name", "row_count"])
    return top.select(*KD, "rank", "object_id", "schema_name", "table_name", "row_count", *_sizes())


def _backup_label(kind):
    expr = F.lit(None).cast("string")
    for code, label in BACKUP_TYPES.items():
        expr = F.when(kind == code, F.lit(label)).otherwise(expr)
    return expr


def backup_history(backup_sets: DataFrame, days: int = 30, limit: int = 100,
                   database: str | None = None) -> DataFrame:
    """The newest backups per database and snapshot started in the last
    ``days`` (strictly), one row per backup device."""
    cutoff = F.timestamp_add("DAY", F.lit(-days), F.col("captured_at"))
    rows = backup_sets.where(F.col("backup_start_date") > cutoff)
    if database is not None:
        rows = rows.where(F.col("database_name") == database)
    rows = rows.select("*", F.explode("devices").alias("physical_device_name"))
    order = Window.partitionBy(*K, "database_name").orderBy(
        F.col("backup_start_date").desc(), F.col("media_set_id").desc(), F.col("physical_device_name").asc()
    )
    top = rows.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= limit)
    return top.select(
        *K, "database_name", "rank", "media_set_id", _backup_label(F.col("type")).alias("backup_type"),
        "backup_start_date", "backup_finish_date", bytes_to_mb("backup_size").alias("backup_size_mb"),
        "physical_device_name",
    )


def config_check(db_captures: DataFrame) -> DataFrame:
    """Risky settings of user databases: auto-close, auto-shrink, page
    verification and old compatibility levels."""
    level = F.col("compatibility_level")
    compat = F.concat(level.cast("string"), F.lit(" - Consider upgrading"))
    for value, label in SUPPORTED_COMPATIBILITY.items():
        compat = F.when(level == value, F.lit(label)).otherwise(compat)
    verify = F.col("page_verify_option_desc")
    return db_captures.where(F.col("database_id") > 4).select(
        *KD, F.col("name").alias("database_name"),
        F.when(F.col("is_auto_close_on"), F.lit("Yes - BAD")).otherwise(F.lit("No - GOOD")).alias("auto_close"),
        F.when(F.col("is_auto_shrink_on"), F.lit("Yes - BAD")).otherwise(F.lit("No - GOOD")).alias("auto_shrink"),
        F.when(verify == "CHECKSUM", F.lit("CHECKSUM - GOOD")).otherwise(F.concat(verify, F.lit(" - BAD"))).alias("page_verify"),
        compat.alias("compatibility"),
    )


def database_growth_forecast(db_captures: DataFrame) -> DataFrame:
    """Least-squares growth of each database's allocated size over its
    captures with files, and the days until its data volume fills at that
    rate.  A database with captures but no files keeps one row of NULLs."""
    files = F.coalesce(F.col("files"), F.array())
    has_files = F.size(files) > 0
    # Pages are summed exactly (NULL sizes skipped, as SUM does) before the
    # conversion to double megabytes.
    size_mb = F.when(has_files, _sql_sum(F.transform(files, lambda f: f["size_pages"])).cast("double") * 8 / 1024)
    free = F.array_min(F.transform(
        F.filter(files, lambda f: (f["type_desc"] == "ROWS") & f["volume_available_bytes"].isNotNull()),
        lambda f: f["volume_available_bytes"],
    ))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    caps = db_captures.select(
        "source_server", "database_id", "captured_at", "name", has_files.alias("has_files"),
        size_mb.alias("size_mb"), (free / F.lit(1048576.0)).alias("free_mb"),
        F.when(has_files, days_between(epoch, "captured_at")).alias("x"),
    )
    sized = F.when(F.col("has_files"), F.struct("size_mb", "free_mb"))
    agg = caps.groupBy("source_server", "database_id").agg(
        F.count_if("has_files").cast("int").alias("captures"),
        F.regr_slope("size_mb", "x").alias("slope"),
        F.max_by(sized, F.when(F.col("has_files"), F.col("captured_at"))).alias("last"),
        F.max_by("name", "captured_at").alias("database_name"),
    )
    slope = F.when(F.col("captures") >= 2, F.col("slope"))
    return agg.select(
        "source_server", "database_id", "database_name", "captures",
        F.col("last.size_mb").alias("latest_size_mb"), slope.alias("slope_mb_per_day"),
        F.col("last.free_mb").alias("free_mb"),
        F.when(slope > 0, F.col("last.free_mb") / slope).alias("days_to_full"),
    )


def backup_catalog_rows(backup_sets: DataFrame) -> DataFrame:
    """One row per backup (source_server, media_set_id) with the values of
    the latest capture listing it and the first and last capture seen."""
    latest = F.max_by(
        F.struct("database_name", "type", "backup_start_date", "backup_finish_date", "backup_size", "devices"),
        "captured_at",
    )
    agg = backup_sets.groupBy("source_server", "media_set_id").agg(
        latest.alias("v"), F.min("captured_at").alias("first_seen"), F.max("captured_at").alias("last_seen"),
    )
    return agg.select("source_server", "media_set_id", "v.*", "first_seen", "last_seen")


# DuckDB statements of what some reports return, over the raw tables
# registered as views under their names; tests compare the reports with them.

CONFIG_CHECK_SQL = """
SELECT source_server, captured_at, database_id, name AS database_name,
       CASE WHEN is_auto_close_on THEN 'Yes - BAD' ELSE 'No - GOOD' END AS auto_close,
       CASE WHEN is_auto_shrink_on THEN 'Yes - BAD' ELSE 'No - GOOD' END AS auto_shrink,
       CASE WHEN page_verify_option_desc = 'CHECKSUM' THEN 'CHECKSUM - GOOD'
            ELSE page_verify_option_desc || ' - BAD' END AS page_verify,
       CASE compatibility_level WHEN 150 THEN 'SQL 2019 - OK' WHEN 140 THEN 'SQL 2017 - OK'
            WHEN 130 THEN 'SQL 2016 - OK'
            ELSE CAST(compatibility_level AS VARCHAR) || ' - Consider upgrading' END AS compatibility
FROM db_captures
WHERE database_id > 4
"""

LOG_SEGMENT_COUNTS_SQL = """
SELECT source_server, captured_at, database_id, name AS database_name,
       CAST(len(log_segments) AS BIGINT) AS vlf_count,
       CASE WHEN len(log_segments) > 1000 THEN 'High' WHEN len(log_segments) > 200 THEN 'Warning'
            ELSE 'OK' END AS status
FROM db_captures
WHERE state_desc = 'ONLINE' AND log_segments IS NOT NULL
"""

BACKUP_HISTORY_SQL = """
WITH per_device AS (
    SELECT *, unnest(devices) AS physical_device_name
    FROM backup_sets
    WHERE backup_start_date > captured_at - INTERVAL 30 DAY
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source_server, captured_at, database_name
                                 ORDER BY backup_start_date DESC, media_set_id DESC,
                                          physical_device_name ASC) AS rn
    FROM per_device
)
SELECT source_server, captured_at, database_name, CAST(rn AS INTEGER) AS rank, media_set_id,
       CASE type WHEN 'D' THEN 'Full' WHEN 'I' THEN 'Differential' WHEN 'L' THEN 'Log' END AS backup_type,
       backup_start_date, backup_finish_date,
       CAST(CAST(backup_size AS DOUBLE) / 1048576 AS DECIMAL(18, 2)) AS backup_size_mb,
       physical_device_name
FROM ranked
WHERE rn <= 100
"""

# DuckDB statement of what file_io_stats returns.  Megabytes are rounded
# half up from the exact quotient, in integers: round(100 * b / 2^20).
FILE_IO_STATS_SQL = """
WITH f AS (
    SELECT source_server, captured_at, database_id, name AS database_name, unnest(files, recursive := true)
    FROM db_captures
)
SELECT source_server, captured_at, database_id, file_id, database_name, name AS logical_file_name,
       physical_name AS physical_file_name, num_of_reads AS number_of_reads, num_of_writes AS number_of_writes,
       CAST(CAST((200 * CAST(num_of_bytes_read AS HUGEINT) + 1048576) // 2097152 AS DECIMAL(38, 0)) * 0.01
            AS DECIMAL(18, 2)) AS mb_read,
       CAST(CAST((200 * CAST(num_of_bytes_written AS HUGEINT) + 1048576) // 2097152 AS DECIMAL(38, 0)) * 0.01
            AS DECIMAL(18, 2)) AS mb_written,
       CAST(CASE WHEN num_of_reads = 0 THEN 0 ELSE io_stall_read_ms // num_of_reads END AS DECIMAL(18, 2))
            AS avg_read_stall_ms,
       CAST(CASE WHEN num_of_writes = 0 THEN 0 ELSE io_stall_write_ms // num_of_writes END AS DECIMAL(18, 2))
            AS avg_write_stall_ms,
       io_stall_read_ms + io_stall_write_ms AS total_stall_ms
FROM f
"""

# DuckDB statement of what volume_space returns: round(100 * b / 2^30) and
# round(10000 * available / total) in integers, distinct after rounding.
VOLUME_SPACE_SQL = """
WITH f AS (
    SELECT source_server, captured_at, unnest(files, recursive := true) FROM db_captures
)
SELECT DISTINCT source_server, captured_at, volume_mount_point,
       CAST(CAST((200 * CAST(volume_total_bytes AS HUGEINT) + 1073741824) // 2147483648 AS DECIMAL(38, 0)) * 0.01
            AS DECIMAL(18, 2)) AS total_gb,
       CAST(CAST((200 * CAST(volume_available_bytes AS HUGEINT) + 1073741824) // 2147483648 AS DECIMAL(38, 0))
            * 0.01 AS DECIMAL(18, 2)) AS free_gb,
       CASE WHEN volume_total_bytes <> 0 THEN
           CAST(CAST((20000 * CAST(volume_available_bytes AS HUGEINT) + volume_total_bytes)
                     // (2 * CAST(volume_total_bytes AS HUGEINT)) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(18, 2))
       END AS percent_free
FROM f
"""

# DuckDB statement of what database_overview returns: list_sum skips NULLs
# and gives NULL for no values, as SUM does; MB = pages / 128 exactly.
DATABASE_OVERVIEW_SQL = """
WITH sizes AS (
    SELECT source_server, captured_at, database_id, name, state_desc, recovery_model_desc,
           list_sum(list_transform(files, lambda f: f.size_pages)) AS total_pages,
           list_sum(list_transform(files, lambda f: CASE WHEN f.type_desc = 'LOG' THEN f.size_pages ELSE 0 END))
               AS log_pages,
           list_sum(list_transform(files, lambda f: f.used_pages)) AS used_pages
    FROM db_captures
), backups AS (
    SELECT source_server, captured_at, database_name,
           max(backup_finish_date) FILTER (WHERE type = 'D') AS last_full_backup,
           max(backup_finish_date) FILTER (WHERE type = 'I') AS last_diff_backup,
           max(backup_finish_date) FILTER (WHERE type = 'L') AS last_log_backup
    FROM """ + rows_near_sql("backup_sets", "db_captures") + """
    GROUP BY ALL
)
SELECT s.source_server, s.captured_at, s.database_id, s.name AS database_name, s.state_desc AS database_state,
       s.recovery_model_desc AS recovery_model,
       CAST(CAST(s.total_pages AS DECIMAL(20, 0)) * 0.0078125 AS DECIMAL(18, 2)) AS total_size_mb,
       CAST(CAST(s.log_pages AS DECIMAL(20, 0)) * 0.0078125 AS DECIMAL(18, 2)) AS log_size_mb,
       CAST(CAST(s.total_pages - s.used_pages AS DECIMAL(20, 0)) * 0.0078125 AS DECIMAL(18, 2)) AS free_space_mb,
       b.last_full_backup, b.last_diff_backup, b.last_log_backup
FROM sizes s
LEFT JOIN backups b
  ON b.source_server = s.source_server AND b.captured_at = s.captured_at AND b.database_name = s.name
"""

_USER_TABLE_PARTITIONS_SQL = """
WITH ix AS (
    SELECT source_server, captured_at, database_id, object_id, schema_name, name AS table_name,
           unnest(indexes) AS i
    FROM object_catalog
    WHERE type = 'U' AND NOT is_ms_shipped AND object_id > 255
), parts AS (
    SELECT source_server, captured_at, database_id, object_id, schema_name, table_name, i.index_id AS index_id,
           unnest(i.partitions, recursive := true)
    FROM ix
)
"""

# DuckDB statement of what largest_tables returns.
LARGEST_TABLES_SQL = _USER_TABLE_PARTITIONS_SQL + """
, grouped AS (
    SELECT source_server, captured_at, database_id, table_name, schema_name, rows AS row_count,
           sum(total_pages) AS total_pages, sum(used_pages) AS used_pages, sum(data_pages) AS data_pages
    FROM parts
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source_server, captured_at, database_id
                                 ORDER BY CAST(CAST(total_pages AS DECIMAL(20, 0)) * 0.0078125 AS DECIMAL(18, 2)) DESC NULLS LAST,
                                          schema_name NULLS FIRST,
                                          table_name NULLS FIRST, row_count NULLS FIRST) AS rn
    FROM grouped
)
SELECT source_server, captured_at, database_id, CAST(rn AS INTEGER) AS rank, schema_name, table_name, row_count,
       CAST(CAST(total_pages AS DECIMAL(20, 0)) * 0.0078125 AS DECIMAL(18, 2)) AS total_mb,
       CAST(CAST(used_pages AS DECIMAL(20, 0)) * 0.0078125 AS DECIMAL(18, 2)) AS used_mb,
       CAST(CAST(data_pages AS DECIMAL(20, 0)) * 0.0078125 AS DECIMAL(18, 2)) AS data_mb
FROM ranked
WHERE rn <= 20
"""

# DuckDB statement of what largest_tables_per_table returns.
LARGEST_TABLES_PER_TABLE_SQL = _USER_TABLE_PARTITIONS_SQL + """
, grouped AS (
    SELECT source_server, captured_at, database_id, object_id, schema_name, table_name,
           sum(total_pages) AS total_pages, sum(used_pages) AS used_pages, sum(data_pages) AS data_pages,
           sum(rows) FILTER (WHERE index_id IN (0, 1)) AS row_count
    FROM parts
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source_server, captured_at, database_id
                                 ORDER BY CAST(CAST(total_pages AS DECIMAL(20, 0)) * 0.0078125 AS DECIMAL(18, 2)) DESC NULLS LAST,
                                          schema_name NULLS FIRST,
                                          table_name NULLS FIRST, row_count NULLS FIRST) AS rn
    FROM grouped
)
SELECT source_server, captured_at, database_id, CAST(rn AS INTEGER) AS rank, object_id, schema_name, table_name,
       row_count,
       CAST(CAST(total_pages AS DECIMAL(20, 0)) * 0.0078125 AS DECIMAL(18, 2)) AS total_mb,
       CAST(CAST(used_pages AS DECIMAL(20, 0)) * 0.0078125 AS DECIMAL(18, 2)) AS used_mb,
       CAST(CAST(data_pages AS DECIMAL(20, 0)) * 0.0078125 AS DECIMAL(18, 2)) AS data_mb
FROM ranked
WHERE rn <= 20
"""

# DuckDB statement of what file_io_delta returns.
FILE_IO_DELTA_SQL = """
WITH files AS (
    SELECT source_server, captured_at, database_id, unnest(files, recursive := true) FROM db_captures
), pairs AS (
    SELECT * FROM (
        SELECT source_server, captured_at,
               lag(captured_at) OVER (PARTITION BY source_server ORDER BY captured_at) AS previous_captured_at
        FROM (SELECT DISTINCT source_server, captured_at FROM db_captures))
    WHERE previous_captured_at IS NOT NULL
), joined AS (
    SELECT l.source_server, l.captured_at, p.previous_captured_at, l.database_id, l.file_id,
           e.file_id IS NULL AS absent,
           coalesce(l.num_of_reads < e.num_of_reads, false) OR coalesce(l.num_of_writes < e.num_of_writes, false)
           OR coalesce(l.num_of_bytes_read < e.num_of_bytes_read, false)
           OR coalesce(l.num_of_bytes_written < e.num_of_bytes_written, false)
           OR coalesce(l.io_stall_read_ms < e.io_stall_read_ms, false)
           OR coalesce(l.io_stall_write_ms < e.io_stall_write_ms, false) AS fell,
           l.num_of_reads AS r, e.num_of_reads AS pr, l.num_of_writes AS w, e.num_of_writes AS pw,
           l.num_of_bytes_read AS br, e.num_of_bytes_read AS pbr,
           l.num_of_bytes_written AS bw, e.num_of_bytes_written AS pbw,
           l.io_stall_read_ms AS sr, e.io_stall_read_ms AS psr, l.io_stall_write_ms AS sw, e.io_stall_write_ms AS psw
    FROM files l
    JOIN pairs p ON p.source_server = l.source_server AND p.captured_at = l.captured_at
    LEFT JOIN files e
      ON e.source_server = l.source_server AND e.captured_at = p.previous_captured_at
     AND e.database_id = l.database_id AND e.file_id = l.file_id
), deltas AS (
    SELECT source_server, captured_at, previous_captured_at, database_id, file_id,
           CASE WHEN absent OR fell THEN r ELSE r - pr END AS num_of_reads,
           CASE WHEN absent OR fell THEN w ELSE w - pw END AS num_of_writes,
           CASE WHEN absent OR fell THEN br ELSE br - pbr END AS num_of_bytes_read,
           CASE WHEN absent OR fell THEN bw ELSE bw - pbw END AS num_of_bytes_written,
           CASE WHEN absent OR fell THEN sr ELSE sr - psr END AS io_stall_read_ms,
           CASE WHEN absent OR fell THEN sw ELSE sw - psw END AS io_stall_write_ms,
           absent, pr, pw, pbr, pbw, psr, psw
    FROM joined
), known AS (
    SELECT source_server, captured_at, previous_captured_at, database_id, file_id,
           CASE WHEN absent OR pr IS NOT NULL THEN num_of_reads END AS num_of_reads,
           CASE WHEN absent OR pw IS NOT NULL THEN num_of_writes END AS num_of_writes,
           CASE WHEN absent OR pbr IS NOT NULL THEN num_of_bytes_read END AS num_of_bytes_read,
           CASE WHEN absent OR pbw IS NOT NULL THEN num_of_bytes_written END AS num_of_bytes_written,
           CASE WHEN absent OR psr IS NOT NULL THEN io_stall_read_ms END AS io_stall_read_ms,
           CASE WHEN absent OR psw IS NOT NULL THEN io_stall_write_ms END AS io_stall_write_ms
    FROM deltas
)
SELECT *,
       CASE WHEN num_of_reads = 0 THEN 0 ELSE io_stall_read_ms // num_of_reads END AS avg_read_stall_ms,
       CASE WHEN num_of_writes = 0 THEN 0 ELSE io_stall_write_ms // num_of_writes END AS avg_write_stall_ms
FROM known
"""

# DuckDB statement of what backup_gap_alert returns, over database_overview.
BACKUP_GAP_ALERT_SQL = """
WITH overview AS (""" + DATABASE_OVERVIEW_SQL + """), flagged AS (
    SELECT source_server, captured_at, database_id, database_name, recovery_model, last_full_backup, last_log_backup,
           CAST(floor((epoch_us(captured_at) - epoch_us(last_full_backup)) / 3600000000) AS BIGINT)
               AS hours_since_full,
           CAST(floor((epoch_us(captured_at) - epoch_us(last_log_backup)) / 3600000000) AS BIGINT)
               AS hours_since_log
    FROM overview
    WHERE database_id > 4 AND database_state = 'ONLINE'
), alerts AS (
    SELECT *, last_full_backup IS NULL OR hours_since_full > 168 AS full_overdue,
           coalesce(recovery_model IN ('FULL', 'BULK_LOGGED') AND (last_log_backup IS NULL OR hours_since_log > 24),
                    false) AS log_overdue
    FROM flagged
)
SELECT * FROM alerts WHERE full_overdue OR log_overdue
"""
