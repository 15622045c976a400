"""Partitioned-table jobs over the ``order_events`` user table and the
maintenance history.

Every writer job works in a fresh catalog database under the session's
shared folder: it copies ``order_events`` into a table there, runs the
lifecycle step and returns the resulting table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keel.operators.batches import batch_cuts
from keel.operators.constraints import Rule
from keel.operators.constraints import constraint_violations as violations_of
from keel.operators.ranges import RangeSpec, range_partition_assign as assign
from keel.plans import history as history_reports
from keel.session import run_database
from keel.sources.tables import read_table
from keel.tables import lifecycle as L
from keel.tables import store
from keel.tables.history import History
from keel.tables.quarantine import load_valid_rows

AS_OF = dt.date(2026, 3, 31)
MONTHLY = RangeSpec("event_date", "MONTH", dt.date(2024, 1, 1), dt.date(2026, 6, 1))
MONTHLY_TO_2026_01 = RangeSpec("event_date", "MONTH", dt.date(2024, 1, 1), dt.date(2026, 1, 1))
MONTHLY_TO_2026_07 = RangeSpec("event_date", "MONTH", dt.date(2024, 1, 1), dt.date(2026, 7, 1))
BY_ORDER = RangeSpec("order_id", "INTEGER", 0, 10_000_000, 100_000)
CLUSTER = ("event_id",)
BATCH = 100_000


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_events")


def _workspace(spark: SparkSession, base_dir: str, name: str):
    """A fresh database holding a copy of order_events, and its history."""
    db = run_database(spark, name)
    _events(spark, base_dir).write.format("parquet").saveAsTable(f"{db}.order_events")
    return db, History(spark, f"{db}.maintenance_history")


def _converted(spark, base_dir, name, spec=MONTHLY):
    db, hist = _workspace(spark, base_dir, name)
    L.partition_convert(spark, f"{db}.order_events", f"{db}.order_events_p", spec, CLUSTER, history=hist)
    return db, hist, f"{db}.order_events_p"


def range_partition_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    return assign(_events(spark, base_dir), MONTHLY)


def range_partition_assign_integer(spark: SparkSession, base_dir: str) -> DataFrame:
    return assign(_events(spark, base_dir), BY_ORDER)


def partition_convert(spark: SparkSession, base_dir: str) -> DataFrame:
    return store.read(spark, _converted(spark, base_dir, "convert")[2])


def partition_info(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.partition_info(spark, _converted(spark, base_dir, "info")[2])


def batch_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return batch_cuts(_events(spark, base_dir), "order_id", BATCH).batches


def _empty_target(spark, db, source):
    return store.create(spark, f"{db}.order_events_target", source, MONTHLY, CLUSTER)


def batch_load(spark: SparkSession, base_dir: str) -> DataFrame:
    db, hist = _workspace(spark, base_dir, "load")
    source = spark.table(f"{db}.order_events")
    _empty_target(spark, db, source)
    return L.batch_load(spark, source, f"{db}.order_events_target", "order_id", BATCH, history=hist)


def batch_load_resume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load two of about ten batches and stop, then resume from the load history."""
    db, hist = _workspace(spark, base_dir, "resume")
    source = spark.table(f"{db}.order_events")
    target = f"{db}.order_events_target"
    _empty_target(spark, db, source)
    size = max(1, -(-source.count() // 10))
    L.batch_load(spark, source, target, "order_id", size, max_batches=2, history=hist)
    start = L.resume_point(hist.rows(), db, "order_events_target")
    return L.batch_load(spark, source, target, "order_id", size, start=start and int(start), resume=start is not None, history=hist)


def _rules(df: DataFrame) -> DataFrame:
    return violations_of(df, primary_key="event_id",
                         checks=[("ck_amount_nonnegative", F.col("amount") >= 0)], not_null=["event_date"])


def constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _rules(_events(spark, base_dir))


# What a row of order_events must keep to be loaded.
ORDER_EVENT_RULES = (
    Rule("pk_event_id", unique=("event_id",)),
    Rule("ck_amount_nonnegative", holds="amount >= 0"),
    Rule("nn_event_date", holds="event_date IS NOT NULL"),
    Rule("ux_delivered", unique=("order_id", "customer_id"), where="status = 'DELIVERED'"),
)


def order_events_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the order events that keep every rule; return the others with the rules they break."""
    db = run_database(spark, "quarantine")
    source = _events(spark, base_dir)
    target = store.create(spark, f"{db}.order_events", source, MONTHLY, CLUSTER)
    return load_valid_rows(spark, source, target.name, f"{db}.order_events_quarantine", ORDER_EVENT_RULES, History(spark, f"{db}.maintenance_history"))


# DuckDB statement of what order_events_quarantine returns.
ORDER_EVENTS_QUARANTINE_SQL = """
WITH judged AS (
    SELECT *, count(*) OVER (PARTITION BY event_id) AS same_id,
           count(*) OVER (PARTITION BY order_id, customer_id, status = 'DELIVERED') AS same_delivery
    FROM order_events
), marked AS (
    SELECT event_id, order_id, event_date, event_time, customer_id, amount, status, note,
           list_filter([CASE WHEN same_id > 1 THEN 'pk_event_id' END, CASE WHEN amount < 0 THEN 'ck_amount_nonnegative' END,
                        CASE WHEN event_date IS NULL THEN 'nn_event_date' END,
                        CASE WHEN status = 'DELIVERED' AND same_delivery > 1 THEN 'ux_delivered' END], lambda x: x IS NOT NULL) AS broken_rules
    FROM judged
)
SELECT * FROM marked WHERE len(broken_rules) > 0
"""


def _created(spark, base_dir, name):
    db, hist = _workspace(spark, base_dir, name)
    source = spark.table(f"{db}.order_events")
    rows, _ = L.create_and_load(
        spark, source, f"{db}.order_events_copy", MONTHLY, batch_size=BATCH, cluster_by=CLUSTER,
        primary_key="event_id", checks=[("ck_amount_nonnegative", F.col("amount") >= 0)],
        not_null=["event_date"], history=hist,
    )
    return source, rows


def create_and_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return _created(spark, base_dir, "create")[1]


def load_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    source, rows = _created(spark, base_dir, "reconcile")
    return L.load_reconcile(source, rows, MONTHLY)


def partition_extend(spark: SparkSession, base_dir: str) -> DataFrame:
    _, hist, table = _converted(spark, base_dir, "extend", MONTHLY_TO_2026_01)
    return L.partition_extend(spark, table, AS_OF, future=4, history=hist)


PURGE_POLICY = L.Policy(future=4, retention=24, auto_delete=True)


def partition_purge(spark: SparkSession, base_dir: str) -> DataFrame:
    _, hist, table = _converted(spark, base_dir, "purge", MONTHLY_TO_2026_07)
    return L.partition_purge(spark, table, PURGE_POLICY, AS_OF, history=hist)


def partition_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    db, hist, table = _converted(spark, base_dir, "archive", MONTHLY_TO_2026_07)
    policy = L.Policy(future=4, retention=24, auto_delete=True, archive=f"{db}.order_events_archive")
    return L.partition_archive(spark, table, policy, AS_OF, history=hist)


def _fragmented(spark, base_dir, name):
    """The monthly table written by many small unclustered tasks, so every
    partition holds several small files."""
    db, hist = _workspace(spark, base_dir, name)
    source = spark.table(f"{db}.order_events")
    table = store.create(spark, f"{db}.order_events_p", source, MONTHLY, CLUSTER)
    cols = store.data_columns(spark, table.name)
    rows = store.with_ranges(source, table).repartition(8)
    rows.select(*cols, store.PARTITION_COLUMN).write.insertInto(table.name)
    return hist, table.name


def layout_health(spark: SparkSession, base_dir: str) -> DataFrame:
    _, table = _fragmented(spark, base_dir, "layout")
    return L.layout_health(spark, table, L.Policy())


def partition_compact(spark: SparkSession, base_dir: str) -> DataFrame:
    hist, table = _fragmented(spark, base_dir, "compact")
    L.partition_compact(spark, table, L.Policy(reorganize_at=10, rebuild_at=30, min_pages=0), history=hist)
    return store.read(spark, table)


def partition_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite every partition in event order, however little it is fragmented."""
    hist, table = _fragmented(spark, base_dir, "rebuild")
    L.partition_compact(spark, table, L.Policy(index_action="REBUILD", min_pages=0), history=hist)
    return L.clustering(spark, table, "event_id")


def table_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    db, hist = _workspace(spark, base_dir, "stats")
    return L.table_statistics(spark, f"{db}.order_events", "FULLSCAN", history=hist)


def table_statistics_auto(spark: SparkSession, base_dir: str) -> DataFrame:
    db, hist = _workspace(spark, base_dir, "stats_auto")
    return L.table_statistics(spark, f"{db}.order_events", "AUTO", history=hist)


def table_statistics_sampled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of the whole table, estimated from a quarter of its rows."""
    db, hist = _workspace(spark, base_dir, "stats_sampled")
    return L.table_statistics(spark, f"{db}.order_events", "SAMPLE", 25, history=hist)


def maintain_table(spark: SparkSession, base_dir: str) -> DataFrame:
    _, hist, table = _converted(spark, base_dir, "maintain", MONTHLY_TO_2026_01)
    return L.maintain_table(spark, table, PURGE_POLICY, AS_OF, history=hist)


def maintenance_history_recent(spark: SparkSession, base_dir: str) -> DataFrame:
    return history_reports.maintenance_history_recent(read_table(spark, base_dir, "maint_history"))


def maintenance_resume_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return history_reports.maintenance_resume_points(read_table(spark, base_dir, "maint_history"))


def maintenance_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return history_reports.maintenance_run_summary(read_table(spark, base_dir, "maint_history"))


# DuckDB statements of what two jobs return, over order_events.

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'pk_event_id' AS rule, CAST(coalesce(sum(n), 0) AS BIGINT) AS violating_rows,
       count(*) AS violating_keys
FROM (SELECT event_id, count(*) AS n FROM order_events GROUP BY event_id
      HAVING count(*) > 1 OR event_id IS NULL)
UNION ALL
SELECT 'ck_amount_nonnegative', count(*) FILTER (WHERE amount < 0),
       count(DISTINCT event_id) FILTER (WHERE amount < 0)
FROM order_events
UNION ALL
SELECT 'nn_event_date', count(*) FILTER (WHERE event_date IS NULL),
       count(DISTINCT event_id) FILTER (WHERE event_date IS NULL)
FROM order_events
"""

# DuckDB statement of what batch_plan returns: starting from nothing, each
# batch ends at the first key whose running row count reaches the previous
# end's count plus 100,000, or at the last key.
BATCH_PLAN_SQL = """
WITH RECURSIVE running AS (
    SELECT k, sum(n) OVER (ORDER BY k) AS cum
    FROM (SELECT order_id AS k, count(*) AS n FROM order_events WHERE order_id IS NOT NULL GROUP BY order_id)
), cuts(batch_number, upper_key, upper_cum, lower_cum) AS (
    SELECT 0, CAST(NULL AS BIGINT), CAST(0 AS HUGEINT), CAST(0 AS HUGEINT)
    UNION ALL
    SELECT c.batch_number + 1, nxt.k, nxt.cum, c.upper_cum
    FROM cuts c,
         LATERAL (SELECT k, cum FROM running
                  WHERE cum >= c.upper_cum + 100000 OR cum = (SELECT max(cum) FROM running)
                  ORDER BY k LIMIT 1) nxt
    WHERE c.upper_cum < (SELECT max(cum) FROM running)
)
SELECT CAST(batch_number AS INTEGER) AS batch_number, upper_key, CAST(upper_cum - lower_cum AS BIGINT) AS row_count
FROM cuts
WHERE batch_number > 0
"""

# DuckDB statement of what table_statistics returns: one row per column of
# order_events, values written as text.
TABLE_STATISTICS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count,
       count(DISTINCT {c}) AS distinct_count, CAST(min({c}) AS VARCHAR) AS min_value,
       CAST(max({c}) AS VARCHAR) AS max_value
FROM order_events"""
    for c in ("event_id", "order_id", "event_date", "event_time", "customer_id", "amount", "status", "note")
)

# DuckDB statement of what load_reconcile returns.  The loaded copy holds
# every source row whose batch key, event_date, is not NULL, so the target
# count of a monthly partition is its count of non-NULL dates.
LOAD_RECONCILE_SQL = """
WITH placed AS (
    SELECT event_date,
           CAST(CASE WHEN event_date IS NULL THEN 0
                     ELSE least(greatest((year(event_date) - 2024) * 12 + month(event_date), 0), 30)
                END + 1 AS INTEGER) AS partition_number
    FROM order_events
)
SELECT partition_number, count(*) AS source_rows, count(event_date) AS target_rows,
       count(*) - count(event_date) AS difference
FROM placed
GROUP BY partition_number
"""

def _monthly_partition_sql(boundaries: int) -> str:
    """Partition number under ``boundaries`` monthly boundaries from
    2024-01-01: one more than the boundaries on or before event_date."""
    return (f"CAST(CASE WHEN event_date IS NULL THEN 0 ELSE least(greatest((year(event_date) - 2024) * 12 "
            f"+ month(event_date), 0), {boundaries}) END + 1 AS INTEGER)")


_EVENT_COLUMNS_SQL = "event_id, order_id, event_date, event_time, customer_id, amount, status, note"

# DuckDB statements of the tables the writers leave.  partition_convert
# keeps every row; create_and_load copies rows with an event_date, and the
# batch loads (resumed or not) rows with an order_id; all under the 30
# monthly boundaries 2024-01-01 .. 2026-06-01.
PARTITION_CONVERT_SQL = f"""
SELECT {_EVENT_COLUMNS_SQL}, {_monthly_partition_sql(30)} AS partition_number FROM order_events
"""
CREATE_AND_LOAD_SQL = PARTITION_CONVERT_SQL + "WHERE event_date IS NOT NULL\n"
BATCH_LOAD_SQL = PARTITION_CONVERT_SQL + "WHERE order_id IS NOT NULL\n"

# partition_archive moves the rows of the two oldest of 31 boundaries
# (2024-01-01 .. 2026-07-01): dates before 2024-02-01 and NULL dates.
PARTITION_ARCHIVE_SQL = f"""
SELECT {_EVENT_COLUMNS_SQL} FROM order_events WHERE event_date IS NULL OR event_date < DATE '2024-02-01'
"""

# partition_purge removes the same two ranges and reports them oldest first.
PARTITION_PURGE_SQL = """
SELECT 1 AS ordinal, DATE '2024-01-01' AS upper_bound,
       count(*) FILTER (WHERE event_date IS NULL OR event_date < DATE '2024-01-01') AS rows_removed
FROM order_events
UNION ALL
SELECT 2, DATE '2024-02-01',
       count(*) FILTER (WHERE event_date >= DATE '2024-01-01' AND event_date < DATE '2024-02-01')
FROM order_events
"""

# partition_extend adds 2026-02-01 .. 2026-07-01 after a last boundary of
# 2026-01-01, each counting the rows of the month before it.
PARTITION_EXTEND_SQL = """
WITH added AS (
    SELECT CAST(i AS INTEGER) AS ordinal, CAST(DATE '2026-01-01' + to_months(i) AS DATE) AS boundary
    FROM range(1, 7) t(i)
)
SELECT a.ordinal, a.boundary,
       (SELECT count(*) FROM order_events
        WHERE event_date >= a.boundary - INTERVAL 1 MONTH AND event_date < a.boundary) AS row_count
FROM added a
"""

# maintain_table extends 25 boundaries to 31 (2024-01-01 .. 2026-07-01) and
# expires the two oldest ranges: rows before 2024-02-01 and NULL dates go,
# and the remaining 29 boundaries, 2024-03-01 .. 2026-07-01, number the rest.
MAINTAIN_TABLE_SQL = f"""
SELECT {_EVENT_COLUMNS_SQL},
       CAST(least(greatest((year(event_date) - 2024) * 12 + month(event_date) - 2, 0), 29) + 1 AS INTEGER)
           AS partition_number
FROM order_events
WHERE event_date >= DATE '2024-02-01'
"""

# DuckDB statement of what range_partition_assign returns: 30 monthly
# boundaries from 2024-01-01, so the count of boundaries on or before a date
# is its month number since 2023-12, clamped to 0 and 30.
RANGE_PARTITION_ASSIGN_SQL = """
WITH counted AS (
    SELECT *, CAST(CASE WHEN event_date IS NULL THEN 0
                        ELSE least(greatest((year(event_date) - 2024) * 12 + month(event_date), 0), 30)
                   END AS INTEGER) AS below
    FROM order_events
)
SELECT event_id, order_id, event_date, event_time, customer_id, amount, status, note,
       below + 1 AS partition_number,
       CASE WHEN below >= 1 THEN CAST(DATE '2024-01-01' + to_months(below - 1) AS DATE) END AS lower_bound,
       CASE WHEN below < 30 THEN CAST(DATE '2024-01-01' + to_months(below) AS DATE) END AS upper_bound
FROM counted
"""

RANGE_PARTITION_ASSIGN_INTEGER_SQL = """
WITH counted AS (
    SELECT *, CAST(least(greatest(floor(order_id / 100000) + 1, 0), 101) AS INTEGER) AS below
    FROM order_events
)
SELECT event_id, order_id, event_date, event_time, customer_id, amount, status, note,
       below + 1 AS partition_number,
       CASE WHEN below >= 1 THEN CAST((below - 1) * 100000 AS BIGINT) END AS lower_bound,
       CASE WHEN below < 101 THEN CAST(below * 100000 AS BIGINT) END AS upper_bound
FROM counted
"""
