"""Workload reports over snapshot telemetry.

Every join, grouping, window and top-k includes the snapshot key K (and the
database where the table has one), because ids repeat across servers and
captures.  Snapshot groups are bounded by what one server holds, so windows
partitioned by K never gather an unbounded group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keel.functions.columns import (
    idiv,
    millis_to_seconds,
    packed_date_time,
    packed_duration_text,
    percent,
    quote_name,
    statement_slice,
)
from keel.functions.constants import BENIGN_WAITS, JOB_RUN_STATUS
from keel.functions.time import day_boundaries, second_boundaries
from keel.operators.deltas import pair_with_previous_capture
from keel.operators.nearest import rows_near, rows_near_sql
from keel.sources import telemetry as T
from keel.sources.schemas import K, KD


def _with_database_name(df: DataFrame, db_captures: DataFrame, db_col: str = "database_id",
                        name: str = "database_name") -> DataFrame:
    """Left join the name of the database with the same id in the nearest capture."""
    names = rows_near(T.db_names(db_captures), df).withColumnRenamed("database_id", db_col).withColumnRenamed("database_name", name)
    return df.join(names, [*K, db_col], "left")


def active_requests(session_samples: DataFrame, db_captures: DataFrame) -> DataFrame:
    """Requests of user sessions other than the collector's own, longest
    running first within each snapshot."""
    req = T.session_requests(session_samples).where(
        F.col("is_user_process") & ~F.col("is_collector")
    ).dropDuplicates([*K, "session_id"])
    req = _with_database_name(req, db_captures)
    order = Window.partitionBy(*K).orderBy(F.col("total_elapsed_time").desc(), F.col("session_id").asc())
    return req.select(
        *K,
        F.row_number().over(order).cast("int").alias("rank"),
        "session_id", "status", "blocking_session_id", "login_name", "host_name", "database_name",
        "command",
        F.concat(second_boundaries("start_time", "captured_at").cast("string"), F.lit("s")).alias("duration"),
        "wait_type",
        F.col("wait_time").alias("wait_time_ms"),
        statement_slice("sql_text", "statement_start_offset", "statement_end_offset").alias("current_statement"),
        "query_plan",
    )


def idle_sessions(session_samples: DataFrame, days: int = 1) -> DataFrame:
    """Sleeping sessions whose last batch lies more than ``days`` midnights
    before the snapshot."""
    return session_samples.where(
        (F.col("status") == "sleeping") & (day_boundaries("last_batch", "captured_at") > days)
    ).select(*K, "session_id", "status", "login_name", "last_batch").distinct()


def _status_label(code):
    expr = F.lit("Unknown")
    for value, label in sorted(JOB_RUN_STATUS.items(), reverse=True):
        expr = F.when(code == value, F.lit(label)).otherwise(expr)
    return expr


def job_last_run(server_captures: DataFrame) -> DataFrame:
    """Each job and schedule with the outcome, start and duration of the
    job's latest run (the history element with the greatest instance id)."""
    jobs = T.capture_jobs(server_captures)
    latest = F.array_max(F.transform("history", lambda h: F.struct(h["instance_id"].alias("k"), h.alias("run"))))
    jobs = jobs.withColumn("last", latest.getField("run")).withColumn("schedule", F.explode_outer("schedules"))
    return jobs.select(
        *K, "job_id",
        F.col("schedule.schedule_id").alias("schedule_id"),
        F.col("name").alias("job_name"),
        F.col("enabled").alias("is_enabled"),
        _status_label(F.col("last.run_status")).alias("last_run_status"),
        packed_date_time("last.run_date", "last.run_time").alias("last_run_time"),
        packed_duration_text("last.run_duration").alias("last_run_duration"),
        F.col("schedule.next_run_date").alias("next_run_date"),
        F.col("schedule.next_run_time").alias("next_run_time"),
    )


def kept_waits(server_captures: DataFrame, ignore=BENIGN_WAITS) -> DataFrame:
    """Waits of every capture, without the benign idle types."""
    return T.capture_waits(server_captures).where(~F.col("wait_type").isin(*ignore))


def wait_stats(server_captures: DataFrame, ignore=BENIGN_WAITS) -> DataFrame:
    """Total, resource and signal seconds and share of the snapshot's total
    per non-benign wait type."""
    waits = kept_waits(server_captures, ignore)
    total = F.sum("wait_time_ms").over(Window.partitionBy(*K))
    return waits.select(
        *K, "wait_type",
        millis_to_seconds("wait_time_ms").alias("wait_s"),
        millis_to_seconds(F.col("wait_time_ms") - F.col("signal_wait_time_ms")).alias("resource_s"),
        millis_to_seconds("signal_wait_time_ms").alias("signal_s"),
        F.col("waiting_tasks_count").alias("wait_count"),
        percent("wait_time_ms", F.when(total != 0, total)).alias("percentage"),
    )


def wait_stats_delta(server_captures: DataFrame, ignore=BENIGN_WAITS) -> DataFrame:
    """Waits accrued between consecutive captures of each server.  A type
    missing from the earlier capture, or whose wait time fell (a restart),
    counts whole."""
    waits = kept_waits(server_captures, ignore)
    counters = ["wait_time_ms", "signal_wait_time_ms", "waiting_tasks_count"]
    # Pairs come from the capture list itself, so a capture without kept
    # waits still stands between its neighbours.
    paired = pair_with_previous_capture(waits, ["wait_type"], counters, captures=server_captures)
    restart = F.col("_seen_before").isNull() | (F.col("wait_time_ms") < F.col("prev_wait_time_ms"))
    return paired.select(
        *K, "previous_captured_at", "wait_type",
        *[F.when(restart, F.col(c)).otherwise(F.col(c) - F.col(f"prev_{c}")).alias(c) for c in counters],
    )


def latest_captures(df: DataFrame) -> DataFrame:
    """Rows of each source server's latest capture."""
    latest = df.groupBy("source_server").agg(F.max("captured_at").alias("captured_at"))
    return df.join(latest, list(K), "left_semi")


def fleet_wait_profile(server_captures: DataFrame, ignore=BENIGN_WAITS) -> DataFrame:
    """Share of each wait type in the fleet's wait time, from every server's
    latest capture (cumulative counters are never summed across captures)."""
    waits = kept_waits(latest_captures(server_captures), ignore)
    per_type = waits.groupBy("wait_type").agg(
        F.count_distinct("source_server").alias("servers"),
        F.sum("wait_time_ms").alias("wait_time_ms"),
    )
    # One row per wait type: the fleet total is a window over a result whose
    # size is bounded by the number of wait types, not by the data.
    total = F.sum("wait_time_ms").over(Window.partitionBy())
    return per_type.select(
        "wait_type", "servers", "wait_time_ms",
        percent("wait_time_ms", F.when(total != 0, total)).alias("percentage"),
    )


_ORDER_COLUMNS = {
    "CPU": "total_worker_time",
    "READS": "total_logical_reads",
    "WRITES": "total_logical_writes",
    "DURATION": "total_elapsed_time",
}


def expensive_queries(query_stats: DataFrame, db_captures: DataFrame, order_by: str = "CPU",
                      limit: int = 50) -> DataFrame:
    """Top ``limit`` cached statements per snapshot by CPU, Reads, Writes or
    Duration (any other name means CPU)."""
    metric = _ORDER_COLUMNS.get(str(order_by).upper(), "total_worker_time")
    stats = query_stats.where(F.col("sql_text").isNotNull() & F.col("query_plan").isNotNull())
    order = Window.partitionBy(*K).orderBy(
        F.col(metric).desc(), "sql_handle", "plan_handle", "statement_start_offset", "statement_end_offset"
    )
    # rank <= limit over a K window is planned as a per-task group limit
    # before the shuffle, so only the top rows of each snapshot move.
    top = stats.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= limit)
    top = _with_database_name(top, db_captures, db_col="dbid")
    return top.select(
        *K, "rank", "execution_count",
        idiv("total_worker_time", 1000).alias("total_cpu_ms"),
        idiv("total_elapsed_time", 1000).alias("total_duration_ms"),
        "total_logical_reads", "total_logical_writes",
        statement_slice("sql_text", "statement_start_offset", "statement_end_offset").alias("query_text"),
        "database_name", "query_plan",
    )


def _index_name_part(columns):
    cleaned = F.replace(F.coalesce(columns, F.lit("")), F.lit(", "), F.lit("_"))
    return F.replace(F.replace(cleaned, F.lit("["), F.lit("")), F.lit("]"), F.lit(""))


def missing_indexes(object_catalog: DataFrame, db_captures: DataFrame) -> DataFrame:
    """Missing-index suggestions ranked by improvement score, each with a
    generated create statement."""
    mi = T.catalog_missing_indexes(object_catalog)
    eq, ineq, inc = F.col("equality_columns"), F.col("inequality_columns"), F.col("included_columns")
    both = eq.isNotNull() & ineq.isNotNull()
    statement = F.concat(
        F.lit("CREATE NONCLUSTERED INDEX [IX_"), F.col("table_name"), F.lit("_"),
        _index_name_part(eq), F.when(both, F.lit("_")).otherwise(F.lit("")), _index_name_part(ineq),
        F.lit("] ON "), quote_name("schema_name"), F.lit("."), quote_name("table_name"),
        F.lit(" ("), F.coalesce(eq, F.lit("")), F.when(both, F.lit(",")).otherwise(F.lit("")),
        F.coalesce(ineq, F.lit("")), F.lit(")"),
        F.coalesce(F.concat(F.lit(" INCLUDE ("), inc, F.lit(");")), F.lit(";")),
    )
    score = F.round((F.col("user_seeks") + F.col("user_scans")) * F.col("avg_total_user_cost") * F.col("avg_user_impact"), 2)
    mi = _with_database_name(mi, db_captures)
    return mi.select(
        *K, "database_name", "schema_name", "table_name", "index_handle",
        "equality_columns", "inequality_columns", "included_columns",
        "user_seeks", "user_scans", "avg_total_user_cost", "avg_user_impact",
        score.alias("improvement_score"), statement.alias("create_index_statement"),
    )


def unused_indexes(object_catalog: DataFrame, db_captures: DataFrame) -> DataFrame:
    """Nonclustered, non-key indexes of user tables with no seeks, scans or
    lookups; an index without a usage row (NULL counters) is not listed."""
    ix = T.catalog_indexes(object_catalog).where(
        (F.col("object_type") == "U") & (F.col("type_desc") == "NONCLUSTERED")
        & ~F.col("is_primary_key") & ~F.col("is_unique_constraint")
        & (F.col("user_seeks") == 0) & (F.col("user_scans") == 0) & (F.col("user_lookups") == 0)
    )
    ix = _with_database_name(ix, db_captures)
    drop = F.concat(
        F.lit("DROP INDEX ["), F.col("name"), F.lit("] ON ["), F.col("schema_name"),
        F.lit("].["), F.col("table_name"), F.lit("];"),
    )
    return ix.select(
        *KD, "database_name", "schema_name", "table_name", "object_id", "index_id",
        F.col("name").alias("index_name"), "user_seeks", "user_scans", "user_lookups",
        F.col("user_updates").alias("write_count"),
        (F.col("user_seeks") + F.col("user_scans") + F.col("user_lookups")).alias("total_read_count"),
        drop.alias("drop_statement"),
    )


def unused_indexes_persistent(object_catalog: DataFrame, db_captures: DataFrame) -> DataFrame:
    """Indexes reported unused by every capture of their server in which
    their table appears, and by at least two."""
    unused = unused_indexes(object_catalog, db_captures)
    key = ["source_server", "database_id", "object_id", "index_id"]
    # Captures in which each table appears (its denominator).
    appearances = (
        object_catalog.where(F.col("type") == "U")
        .select("source_server", "captured_at", "database_id", "object_id").distinct()
        .groupBy("source_server", "database_id", "object_id").agg(F.count(F.lit(1)).alias("appearances"))
    )
    latest = F.max_by(
        F.struct("captured_at", "database_name", "schema_name", "table_name", "index_name", "write_count"),
        "captured_at",
    )
    per_index = unused.groupBy(*key).agg(
        F.count_distinct("captured_at").alias("captures"), latest.alias("last")
    )
    kept = per_index.join(appearances, ["source_server", "database_id", "object_id"]).where(
        (F.col("captures") == F.col("appearances")) & (F.col("captures") >= 2)
    )
    return kept.select(
        *key, "last.database_name", "last.schema_name", "last.table_name", "last.index_name",
        F.col("captures").cast("int").alias("captures"),
        F.col("last.captured_at").alias("latest_captured_at"), "last.write_count",
    )


def _named_table_indexes(object_catalog: DataFrame) -> DataFrame:
    return T.catalog_indexes(object_catalog).where(
        (F.col("object_type") == "U") & F.col("name").isNotNull()
    )


def index_fragmentation(object_catalog: DataFrame, db_captures: DataFrame) -> DataFrame:
    """Named indexes over 10% fragmented and 100 pages, with advice: REBUILD
    above 30%, else REORGANIZE."""
    frag = F.col("avg_fragmentation_in_percent")
    ix = _named_table_indexes(object_catalog).where((frag > 10) & (F.col("page_count") > 100))
    ix = _with_database_name(ix, db_captures)
    advice = F.when(frag > 30, F.lit("REBUILD")).otherwise(F.lit("REORGANIZE"))
    script = F.concat(
        F.lit("ALTER INDEX ["), F.col("name"), F.lit("] ON ["), F.col("schema_name"), F.lit("].["),
        F.col("table_name"), F.lit("] "), advice, F.lit(";"),
    )
    return ix.select(
        *KD, "database_name", "schema_name", "table_name", "object_id", "index_id",
        F.col("name").alias("index_name"), F.col("type_desc").alias("index_type"),
        "avg_fragmentation_in_percent", "page_count",
        advice.alias("recommendation"), script.alias("maintenance_script"),
    )


def fragmented_indexes_all(object_catalog: DataFrame, db_captures: DataFrame) -> DataFrame:
    """Named indexes over 5% fragmented and 1,000 pages in every database."""
    frag = F.col("avg_fragmentation_in_percent")
    ix = _named_table_indexes(object_catalog).where((frag > 5) & (F.col("page_count") > 1000))
    ix = _with_database_name(ix, db_captures, name="db_name")
    return ix.select(
        *KD, "db_name", "schema_name", F.col("table_name").alias("object_name"), "object_id", "index_id",
        F.col("name").alias("index_name"), frag.alias("fragmentation"), "page_count",
    )


def query_elapsed_percentiles_approx(query_stats: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of average elapsed
    milliseconds per execution, per snapshot.  ``percentile_approx`` keeps a
    mergeable sketch, so the aggregation is partial before the shuffle."""
    v = F.col("total_elapsed_time") / F.col("execution_count") / F.lit(1000.0)
    rows = query_stats.where(F.col("execution_count") != 0).select(*K, v.alias("v"))
    agg = rows.groupBy(*K).agg(
        F.count(F.lit(1)).alias("statements"),
        F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return agg.select(
        *K, "statements",
        F.col("p")[0].alias("p50_ms"), F.col("p")[1].alias("p90_ms"), F.col("p")[2].alias("p99_ms"),
    )


def query_stats_delta(query_stats: DataFrame) -> DataFrame:
    """Work of each cached plan between consecutive captures of its server.
    A plan missing earlier, or whose execution count fell (evicted and cached
    again), counts whole."""
    counters = ["execution_count", "total_worker_time", "total_elapsed_time",
                "total_logical_reads", "total_logical_writes"]
    per_plan = query_stats.groupBy(*K, "plan_handle").agg(*[F.sum(c).alias(c) for c in counters])
    paired = pair_with_previous_capture(per_plan, ["plan_handle"], counters)
    restart = F.col("prev_execution_count").isNull() | (F.col("execution_count") < F.col("prev_execution_count"))
    return paired.select(
        *K, "previous_captured_at", "plan_handle",
        *[F.when(restart, F.col(c)).otherwise(F.col(c) - F.col(f"prev_{c}")).alias(c) for c in counters],
    )


# DuckDB statement of what idle_sessions returns, over the raw table.
IDLE_SESSIONS_SQL = """
SELECT DISTINCT source_server, captured_at, session_id, status, login_name, last_batch
FROM session_samples
WHERE status = 'sleeping'
  AND date_diff('day', CAST(last_batch AS DATE), CAST(captured_at AS DATE)) > 1
"""


# DuckDB statement of what wait_stats returns.  Decimals are rounded half up
# from exact values: milliseconds scale exactly by 0.001, and the share is
# round(10000 * part / total) in integers.
WAIT_STATS_SQL = """
WITH waits AS (
    SELECT source_server, captured_at, unnest(waits, recursive := true)
    FROM server_captures
), kept AS (
    SELECT *, sum(wait_time_ms) OVER (PARTITION BY source_server, captured_at) AS total
    FROM waits
    WHERE wait_type NOT IN (%s)
)
SELECT source_server, captured_at, wait_type,
       CAST(CAST(wait_time_ms AS DECIMAL(20, 0)) * 0.001 AS DECIMAL(14, 2)) AS wait_s,
       CAST(CAST(wait_time_ms - signal_wait_time_ms AS DECIMAL(20, 0)) * 0.001 AS DECIMAL(14, 2)) AS resource_s,
       CAST(CAST(signal_wait_time_ms AS DECIMAL(20, 0)) * 0.001 AS DECIMAL(14, 2)) AS signal_s,
       waiting_tasks_count AS wait_count,
       CASE WHEN total <> 0 THEN CAST(CAST((20000 * CAST(wait_time_ms AS HUGEINT) + total) // (2 * total)
                                           AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(14, 2)) END AS percentage
FROM kept
""" % ", ".join(f"'{w}'" for w in BENIGN_WAITS)


# The current statement of a batch as UTF-16 code units, as two query
# steps over ``{src}`` (columns txt, s, e): every character is expanded to
# its units (B: one unit; H, L: the halves of a pair), the units of
# [s/2, s/2 + (e - s)/2] are kept, and a half pair left at an edge reads as
# U+FFFD.  NULL text or offsets give NULL.
_STATEMENT_STEPS_SQL = """
{name}_units AS (
    SELECT *, flatten(list_transform(string_split(txt, ''), lambda c:
               CASE WHEN unicode(c) >= 65536 THEN ['H' || c, 'L' || c] ELSE ['B' || c] END)) AS units
    FROM {src}
), {name} AS (
    SELECT *, CASE WHEN txt IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL THEN
              list_slice(units, s // 2 + 1,
                         s // 2 + greatest(((CASE WHEN e = -1 THEN 2 * len(units) ELSE e END) - s) // 2 + 1, 0))
              END AS piece
    FROM {name}_units
)"""

_STATEMENT_TEXT_SQL = """array_to_string(list_transform(generate_series(1, len(piece)), lambda i:
           CASE left(piece[i], 1)
               WHEN 'B' THEN substr(piece[i], 2)
               WHEN 'H' THEN CASE WHEN i < len(piece) THEN substr(piece[i], 2) ELSE '�' END
               ELSE CASE WHEN i = 1 THEN '�' ELSE '' END
           END), '')"""

_TOP_STATEMENTS_SQL = """
WITH ranked AS (
    SELECT *, sql_text AS txt, statement_start_offset AS s, statement_end_offset AS e,
           row_number() OVER (PARTITION BY source_server, captured_at
                              ORDER BY {metric} DESC, sql_handle, plan_handle,
                                       statement_start_offset, statement_end_offset) AS rn
    FROM query_stats
    WHERE sql_text IS NOT NULL AND query_plan IS NOT NULL
), top AS (
    SELECT * FROM ranked WHERE rn <= 50
), """ + _STATEMENT_STEPS_SQL.format(name="cut", src="top") + """
SELECT q.source_server, q.captured_at, CAST(q.rn AS INTEGER) AS rank, q.execution_count,
       q.total_worker_time // 1000 AS total_cpu_ms, q.total_elapsed_time // 1000 AS total_duration_ms,
       q.total_logical_reads, q.total_logical_writes, """ + _STATEMENT_TEXT_SQL + """ AS query_text,
       d.name AS database_name, q.query_plan
FROM cut q
LEFT JOIN """ + rows_near_sql("db_captures", "query_stats") + """ d
  ON d.source_server = q.source_server AND d.captured_at = q.captured_at AND d.database_id = q.dbid
"""

# DuckDB statements of what expensive_queries returns, by CPU and by reads.
EXPENSIVE_QUERIES_SQL = _TOP_STATEMENTS_SQL.replace("{metric}", "total_worker_time")
EXPENSIVE_QUERIES_BY_READS_SQL = _TOP_STATEMENTS_SQL.replace("{metric}", "total_logical_reads")

_TABLE_INDEXES_SQL = """
WITH ix AS (
    SELECT source_server, captured_at, database_id, object_id, schema_name, name AS table_name, type,
           unnest(indexes, recursive := true)
    FROM object_catalog
)
"""

_DATABASE_NAME_JOIN = """
LEFT JOIN """ + rows_near_sql("db_captures", "object_catalog") + """ d
  ON d.source_server = ix.source_server AND d.captured_at = ix.captured_at AND d.database_id = ix.database_id
"""

# DuckDB statement of what unused_indexes returns.
UNUSED_INDEXES_SQL = _TABLE_INDEXES_SQL + """
SELECT ix.source_server, ix.captured_at, ix.database_id, d.name AS database_name, ix.schema_name, ix.table_name,
       ix.object_id, ix.index_id, ix.name AS index_name, ix.user_seeks, ix.user_scans, ix.user_lookups,
       ix.user_updates AS write_count, ix.user_seeks + ix.user_scans + ix.user_lookups AS total_read_count,
       'DROP INDEX [' || ix.name || '] ON [' || ix.schema_name || '].[' || ix.table_name || '];' AS drop_statement
FROM ix""" + _DATABASE_NAME_JOIN + """
WHERE ix.type = 'U' AND ix.type_desc = 'NONCLUSTERED' AND NOT ix.is_primary_key AND NOT ix.is_unique_constraint
  AND ix.user_seeks = 0 AND ix.user_scans = 0 AND ix.user_lookups = 0
"""

# DuckDB statement of what index_fragmentation returns.
INDEX_FRAGMENTATION_SQL = _TABLE_INDEXES_SQL + """
SELECT ix.source_server, ix.captured_at, ix.database_id, d.name AS database_name, ix.schema_name, ix.table_name,
       ix.object_id, ix.index_id, ix.name AS index_name, ix.type_desc AS index_type,
       ix.avg_fragmentation_in_percent, ix.page_count,
       CASE WHEN ix.avg_fragmentation_in_percent > 30 THEN 'REBUILD' ELSE 'REORGANIZE' END AS recommendation,
       'ALTER INDEX [' || ix.name || '] ON [' || ix.schema_name || '].[' || ix.table_name || '] '
       || CASE WHEN ix.avg_fragmentation_in_percent > 30 THEN 'REBUILD' ELSE 'REORGANIZE' END || ';'
       AS maintenance_script
FROM ix""" + _DATABASE_NAME_JOIN + """
WHERE ix.type = 'U' AND ix.name IS NOT NULL AND ix.avg_fragmentation_in_percent > 10 AND ix.page_count > 100
"""

# DuckDB statement of what fragmented_indexes_all returns.
FRAGMENTED_INDEXES_ALL_SQL = _TABLE_INDEXES_SQL + """
SELECT ix.source_server, ix.captured_at, ix.database_id, d.name AS db_name, ix.schema_name,
       ix.table_name AS object_name, ix.object_id, ix.index_id, ix.name AS index_name,
       ix.avg_fragmentation_in_percent AS fragmentation, ix.page_count
FROM ix""" + _DATABASE_NAME_JOIN + """
WHERE ix.type = 'U' AND ix.name IS NOT NULL AND ix.avg_fragmentation_in_percent > 5 AND ix.page_count > 1000
"""

# DuckDB statement of what active_requests returns.
ACTIVE_REQUESTS_SQL = """
WITH req AS (
    SELECT source_server, captured_at, session_id, login_name, host_name,
           request.status AS status, request.blocking_session_id AS blocking_session_id,
           request.command AS command, request.database_id AS database_id, request.start_time AS start_time,
           request.wait_type AS wait_type, request.wait_time AS wait_time_ms,
           request.total_elapsed_time AS total_elapsed_time, request.query_plan AS query_plan,
           request.sql_text AS txt, request.statement_start_offset AS s, request.statement_end_offset AS e
    FROM session_samples
    WHERE is_user_process AND NOT is_collector AND request IS NOT NULL
), """ + _STATEMENT_STEPS_SQL.format(name="cut", src="req") + """
SELECT r.source_server, r.captured_at,
       CAST(row_number() OVER (PARTITION BY r.source_server, r.captured_at
                               ORDER BY r.total_elapsed_time DESC NULLS LAST, r.session_id) AS INTEGER) AS rank,
       r.session_id, r.status, r.blocking_session_id, r.login_name, r.host_name, d.name AS database_name,
       r.command, CAST(date_diff('second', r.start_time, r.captured_at) AS VARCHAR) || 's' AS duration,
       r.wait_type, r.wait_time_ms, """ + _STATEMENT_TEXT_SQL + """ AS current_statement, r.query_plan
FROM cut r
LEFT JOIN """ + rows_near_sql("db_captures", "session_samples") + """ d
  ON d.source_server = r.source_server AND d.captured_at = r.captured_at AND d.database_id = r.database_id
"""

_KEPT_WAITS_SQL = """
WITH waits AS (
    SELECT source_server, captured_at, unnest(waits, recursive := true) FROM server_captures
), kept AS (
    SELECT * FROM waits WHERE wait_type NOT IN (%s)
)""" % ", ".join(f"'{w}'" for w in BENIGN_WAITS)

# DuckDB statement of what wait_stats_delta returns.
WAIT_STATS_DELTA_SQL = _KEPT_WAITS_SQL + """
, pairs AS (
    SELECT * FROM (
        SELECT source_server, captured_at,
               lag(captured_at) OVER (PARTITION BY source_server ORDER BY captured_at) AS previous_captured_at
        FROM (SELECT DISTINCT source_server, captured_at FROM server_captures))
    WHERE previous_captured_at IS NOT NULL
), joined AS (
    SELECT l.*, p.previous_captured_at, e.wait_type IS NOT NULL AS seen,
           e.wait_time_ms AS prev_ms, e.signal_wait_time_ms AS prev_signal, e.waiting_tasks_count AS prev_tasks
    FROM kept l
    JOIN pairs p ON p.source_server = l.source_server AND p.captured_at = l.captured_at
    LEFT JOIN kept e
      ON e.source_server = l.source_server AND e.captured_at = p.previous_captured_at AND e.wait_type = l.wait_type
)
SELECT source_server, captured_at, previous_captured_at, wait_type,
       CASE WHEN NOT seen OR wait_time_ms < prev_ms THEN wait_time_ms ELSE wait_time_ms - prev_ms END
           AS wait_time_ms,
       CASE WHEN NOT seen OR wait_time_ms < prev_ms THEN signal_wait_time_ms
            ELSE signal_wait_time_ms - prev_signal END AS signal_wait_time_ms,
       CASE WHEN NOT seen OR wait_time_ms < prev_ms THEN waiting_tasks_count
            ELSE waiting_tasks_count - prev_tasks END AS waiting_tasks_count
FROM joined
"""

# DuckDB statement of what fleet_wait_profile returns.
FLEET_WAIT_PROFILE_SQL = """
WITH latest AS (
    SELECT source_server, max(captured_at) AS captured_at FROM server_captures GROUP BY source_server
), waits AS (
    SELECT c.source_server, unnest(c.waits, recursive := true)
    FROM server_captures c JOIN latest USING (source_server, captured_at)
), per_type AS (
    SELECT wait_type, count(DISTINCT source_server) AS servers, CAST(sum(wait_time_ms) AS BIGINT) AS wait_time_ms
    FROM waits
    WHERE wait_type NOT IN (%s)
    GROUP BY wait_type
), shares AS (
    SELECT *, sum(wait_time_ms) OVER () AS total FROM per_type
)
SELECT wait_type, servers, wait_time_ms,
       CASE WHEN total <> 0 THEN CAST(CAST((20000 * CAST(wait_time_ms AS HUGEINT) + total) // (2 * total)
                                           AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(14, 2)) END AS percentage
FROM shares
""" % ", ".join(f"'{w}'" for w in BENIGN_WAITS)

# DuckDB statement of what job_last_run returns.  History structs start with
# instance_id, so the largest struct is the run with the greatest id.
JOB_LAST_RUN_SQL = """
WITH jobs AS (
    SELECT source_server, captured_at, unnest(jobs, recursive := true) FROM server_captures
), runs AS (
    SELECT *, list_sort(history, 'DESC', 'NULLS LAST')[1] AS last,
           unnest(CASE WHEN len(schedules) > 0 THEN schedules ELSE [NULL] END) AS sched
    FROM jobs
)
SELECT source_server, captured_at, job_id, sched.schedule_id AS schedule_id, name AS job_name,
       enabled AS is_enabled,
       CASE last.run_status WHEN 0 THEN 'Failed' WHEN 1 THEN 'Succeeded' WHEN 2 THEN 'Retry'
            WHEN 3 THEN 'Canceled' WHEN 4 THEN 'In Progress' ELSE 'Unknown' END AS last_run_status,
       try_strptime(lpad(CAST(last.run_date AS VARCHAR), 8, '0') || lpad(CAST(last.run_time AS VARCHAR), 6, '0'),
                    '%Y%m%d%H%M%S') AS last_run_time,
       printf('%02d:%02d:%02d', last.run_duration // 10000, last.run_duration // 100 % 100,
              last.run_duration % 100) AS last_run_duration,
       sched.next_run_date AS next_run_date, sched.next_run_time AS next_run_time
FROM runs
"""

# DuckDB statement of what missing_indexes returns.
MISSING_INDEXES_SQL = """
WITH mi AS (
    SELECT source_server, captured_at, database_id, schema_name, name AS table_name,
           unnest(missing_indexes, recursive := true)
    FROM object_catalog
), parts AS (
    SELECT *, equality_columns IS NOT NULL AND inequality_columns IS NOT NULL AS both_lists,
           replace(replace(replace(coalesce(equality_columns, ''), ', ', '_'), '[', ''), ']', '') AS e_part,
           replace(replace(replace(coalesce(inequality_columns, ''), ', ', '_'), '[', ''), ']', '') AS i_part
    FROM mi
)
SELECT p.source_server, p.captured_at, d.name AS database_name, p.schema_name, p.table_name, p.index_handle,
       p.equality_columns, p.inequality_columns, p.included_columns, p.user_seeks, p.user_scans,
       p.avg_total_user_cost, p.avg_user_impact,
       round((p.user_seeks + p.user_scans) * p.avg_total_user_cost * p.avg_user_impact, 2) AS improvement_score,
       'CREATE NONCLUSTERED INDEX [IX_' || p.table_name || '_' || p.e_part
       || CASE WHEN p.both_lists THEN '_' ELSE '' END || p.i_part || '] ON '
       || '[' || replace(p.schema_name, ']', ']]') || '].[' || replace(p.table_name, ']', ']]') || ']'
       || ' (' || coalesce(p.equality_columns, '') || CASE WHEN p.both_lists THEN ',' ELSE '' END
       || coalesce(p.inequality_columns, '') || ')'
       || coalesce(' INCLUDE (' || p.included_columns || ');', ';') AS create_index_statement
FROM parts p
LEFT JOIN """ + rows_near_sql("db_captures", "object_catalog") + """ d
  ON d.source_server = p.source_server AND d.captured_at = p.captured_at AND d.database_id = p.database_id
"""

# DuckDB statement of what query_stats_delta returns.
QUERY_STATS_DELTA_SQL = """
WITH per_plan AS (
    SELECT source_server, captured_at, plan_handle,
           CAST(sum(execution_count) AS BIGINT) AS execution_count,
           CAST(sum(total_worker_time) AS BIGINT) AS total_worker_time,
           CAST(sum(total_elapsed_time) AS BIGINT) AS total_elapsed_time,
           CAST(sum(total_logical_reads) AS BIGINT) AS total_logical_reads,
           CAST(sum(total_logical_writes) AS BIGINT) AS total_logical_writes
    FROM query_stats
    GROUP BY ALL
), pairs AS (
    SELECT * FROM (
        SELECT source_server, captured_at,
               lag(captured_at) OVER (PARTITION BY source_server ORDER BY captured_at) AS previous_captured_at
        FROM (SELECT DISTINCT source_server, captured_at FROM query_stats))
    WHERE previous_captured_at IS NOT NULL
), joined AS (
    SELECT l.*, p.previous_captured_at,
           e.plan_handle IS NULL OR l.execution_count < e.execution_count AS whole,
           e.execution_count AS p_ec, e.total_worker_time AS p_wt, e.total_elapsed_time AS p_et,
           e.total_logical_reads AS p_lr, e.total_logical_writes AS p_lw
    FROM per_plan l
    JOIN pairs p ON p.source_server = l.source_server AND p.captured_at = l.captured_at
    LEFT JOIN per_plan e
      ON e.source_server = l.source_server AND e.captured_at = p.previous_captured_at
     AND e.plan_handle = l.plan_handle
)
SELECT source_server, captured_at, previous_captured_at, plan_handle,
       CASE WHEN whole THEN execution_count ELSE execution_count - p_ec END AS execution_count,
       CASE WHEN whole THEN total_worker_time ELSE total_worker_time - p_wt END AS total_worker_time,
       CASE WHEN whole THEN total_elapsed_time ELSE total_elapsed_time - p_et END AS total_elapsed_time,
       CASE WHEN whole THEN total_logical_reads ELSE total_logical_reads - p_lr END AS total_logical_reads,
       CASE WHEN whole THEN total_logical_writes ELSE total_logical_writes - p_lw END AS total_logical_writes
FROM joined
"""

# DuckDB statement of what unused_indexes_persistent returns, over the rows
# of unused_indexes.
UNUSED_INDEXES_PERSISTENT_SQL = """
WITH unused AS (""" + UNUSED_INDEXES_SQL + """), appearances AS (
    SELECT source_server, database_id, object_id, count(DISTINCT captured_at) AS appearances
    FROM object_catalog
    WHERE type = 'U'
    GROUP BY ALL
), per_index AS (
    SELECT source_server, database_id, object_id, index_id, count(DISTINCT captured_at) AS captures,
           max(captured_at) AS latest_captured_at,
           arg_max({'database_name': database_name, 'schema_name': schema_name, 'table_name': table_name,
                    'index_name': index_name, 'write_count': write_count}, captured_at) AS v
    FROM unused
    GROUP BY ALL
)
SELECT i.source_server, i.database_id, i.object_id, i.index_id, i.v.database_name AS database_name,
       i.v.schema_name AS schema_name, i.v.table_name AS table_name, i.v.index_name AS index_name,
       CAST(i.captures AS INTEGER) AS captures, i.latest_captured_at, i.v.write_count AS write_count
FROM per_index i
JOIN appearances a USING (source_server, database_id, object_id)
WHERE i.captures = a.appearances AND i.captures >= 2
"""
