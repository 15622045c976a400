"""The partitioned-table lifecycle: convert, load, extend, expire, archive,
compact, refresh statistics and report.

Each writer returns a DataFrame describing its result and appends rows to
the maintenance history.  Reads of single partitions filter on the
``range_end`` partition column, so only those directories are listed and
scanned.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keel.operators.batches import assign_batches, batch_cuts
from keel.operators.constraints import constraint_violations
from keel.operators.ranges import OPEN_END, RangeSpec, add_units, assign_ranges, encode_bound, partition_number_of
from keel.operators.statistics import column_statistics, sampled_statistics
from keel.tables import store
from keel.tables.history import History, split_name
from keel.tables.store import PARTITION_COLUMN, PartitionedTable

PAGE_BYTES = 8192
SAMPLED = "column_name string, row_count bigint, null_count bigint, approx_distinct bigint, min_value string, max_value string"


@dataclass(frozen=True)
class Policy:
    """Maintenance policy of one table."""

    future: int = 4
    retention: int = 52
    auto_delete: bool = False
    archive: str | None = None
    index_action: str = "AUTO"
    stats_action: str = "AUTO"
    sample_percent: float | None = None
    reorganize_at: float = 10
    rebuild_at: float = 30
    min_pages: int = 1000
    enabled: bool = True

    def __post_init__(self):
        if self.future < 1:
            raise ValueError("future must be at least 1")
        if self.retention < 0:
            raise ValueError("retention must not be negative")
        if not 0 <= self.reorganize_at < self.rebuild_at:
            raise ValueError("need 0 <= reorganize_at < rebuild_at")
        if self.sample_percent is not None and not 1 <= self.sample_percent <= 100:
            raise ValueError("sample_percent must lie in 1..100")


def _staging_name(table: str, what: str) -> str:
    from keel.session import new_run_id
    return f"{table}__{what}_{new_run_id()}"


# ---------------------------------------------------------------- convert

def partition_convert(spark: SparkSession, source: str, target: str, spec: RangeSpec,
                      cluster_by=(), history: History | None = None) -> DataFrame:
    """Write the unpartitioned table ``source`` as the range-partitioned
    table ``target``, every row kept, files sorted by ``cluster_by`` inside
    each partition.  A partitioned source, or an existing target, is
    refused.  A conversion that fails leaves no target behind."""
    schema_name, table_name = split_name(source)
    try:
        if store.has_partition_columns(spark, source) or store.is_range_partitioned(spark, source):
            raise ValueError(f"{source} is already partitioned")
        if store.table_exists(spark, target):
            raise ValueError(f"{target} already exists")
        src = spark.table(source)
        spec.check_key_type(src.schema[spec.key].dataType)
        table = PartitionedTable(target, spec.key, spec.unit, tuple(spec.boundaries()), tuple(cluster_by), spec.interval)
        rows = store.layout_for_write(store.with_ranges(src, table), table)
        # The catalog entry is created only after every task has committed.
        rows.write.format("parquet").partitionBy(PARTITION_COLUMN).saveAsTable(target)
        try:
            store.save_bounds(spark, table, table.bounds)
            written, expected = spark.table(target).count(), src.count()
            if written != expected:
                raise RuntimeError(f"converted {written} rows of {expected}")
        except Exception:
            store.drop_staged(spark, target)  # this run has just made it
            raise
    except Exception as exc:
        if history:
            history.log("CONVERT_ERROR", schema_name, table_name, succeeded=False, error_message=str(exc))
        raise
    if history:
        history.log("CONVERT_TABLE", schema_name, table_name, rows_affected=written,
                    boundary_value=f"{len(table.bounds)} boundaries", command_text=f"converted into {target}")
    return store.read(spark, target)


# ------------------------------------------------------------------- load

def _commit_batch(spark, table, staged, batch):
    rows = staged.where(F.col("batch_number") == batch["batch_number"]).drop("batch_number")
    store.append_ranged(spark, table, rows, batch["row_count"])


def _repair_unlogged(spark: SparkSession, table: PartitionedTable, key: str, start) -> int:
    """Remove rows a crashed run committed after the last logged batch: the
    partitions holding keys above ``start`` are rewritten without them."""
    target = spark.table(table.name)
    extra = target.where(F.col(key) > F.lit(start))
    if extra.isEmpty():
        return 0
    ends = [r[0] for r in extra.select(PARTITION_COLUMN).distinct().collect()]
    # Rows without a key came from elsewhere and stay.
    keep = target.where(F.col(PARTITION_COLUMN).isin(ends) & ~F.coalesce(F.col(key) > F.lit(start), F.lit(False)))
    removed = extra.count()
    with store.staged(spark, keep, _staging_name(table.name, "repair")) as staged:
        kept_ends = {r[0] for r in staged.select(PARTITION_COLUMN).distinct().collect()}
        if kept_ends:
            store.overwrite_partitions(spark, table, staged)
        store.drop_partitions(spark, table, [e for e in ends if e not in kept_ends])
    return removed


def batch_load(spark: SparkSession, source: DataFrame, target: str, key: str, batch_size: int = 100000,
               start=None, end=None, resume: bool = False, keep_identity: bool = True,
               identity: str | None = None, max_batches: int = 0, history: History | None = None,
               stop_before_log: int | None = None) -> DataFrame:
    """Copy the columns ``source`` shares with ``target`` in key batches, each
    committed and then logged on its own; a batch is logged while the next one
    is being written.  The target must be
    range-partitioned, and empty unless resuming; on resume ``start`` (the
    last logged upper key, exclusive) is required, and rows a crashed run
    committed beyond it are replaced rather than duplicated.

    ``stop_before_log`` simulates a crash: the given batch is committed and
    the run stops before logging it.
    """
    schema_name, table_name = split_name(target)
    if not store.is_range_partitioned(spark, target):
        raise ValueError(f"{target} is not range-partitioned")
    table = store.load(spark, target)
    if resume and start is None:
        raise ValueError("resume needs start")
    if not resume and not spark.table(target).isEmpty():
        raise ValueError(f"{target} is not empty")
    shared = [c for c in store.data_columns(spark, target) if c in source.columns]
    src = source.select(*shared)
    if not keep_identity and identity:
        src = src.drop(identity)
    if resume:
        _repair_unlogged(spark, table, key, start)

    plan = batch_cuts(src, key, batch_size, start=start, end=end)
    # Stage once, partitioned by batch, so each commit reads only its batch.
    # Rows are brought together by batch first: a task writes the files of the
    # few batches it holds, not one of each.  They get their range partitions
    # here, once for all batches.
    rows = store.with_ranges(assign_batches(src, key, plan), table)
    if not keep_identity and identity:
        rows = _with_new_identity(spark, target, rows.repartitionByRange("batch_number", key).sortWithinPartitions("batch_number", key), identity)
    else:
        # Unlike ranges, this needs no sample, for which all rows would be joined
        # once more; a batch with a very frequent key is split over tasks.
        rows = rows.hint("rebalance", "batch_number")
    batches = plan.batches.orderBy("batch_number").collect()
    done, logged = 0, None
    with store.staged(spark, rows, _staging_name(target, "batches"), partition_by="batch_number") as staged, ThreadPoolExecutor(1) as logger:
        for b in batches:
            if max_batches and done >= max_batches:
                break
            _commit_batch(spark, table, staged, b)
            if stop_before_log == b["batch_number"]:
                return store.read(spark, target)
            if history:
                if logged:
                    logged.result()  # no batch is logged unless those before it are
                logged = logger.submit(history.log, "INITIAL_LOAD_BATCH", schema_name, table_name, boundary_value=b["upper_key"],
                                       rows_affected=b["row_count"], command_text=f"batch {b['batch_number']}")
            done += 1
        if logged:
            logged.result()
    if history:
        complete = done == len(batches)
        history.log("INITIAL_LOAD_COMPLETE" if complete else "INITIAL_LOAD_PARTIAL", schema_name, table_name,
                    rows_affected=sum(b["row_count"] for b in batches[:done]),
                    command_text=f"{done} of {len(batches)} batches")
    return store.read(spark, target)


def _with_new_identity(spark, target, rows, identity):
    """Regenerate the identity column above the target's current maximum:
    unique and increasing in the order of ``rows``, with gaps, as an identity
    allocator gives."""
    base = spark.table(target).agg(F.max(identity)).collect()[0][0] or 0
    return rows.withColumn(identity, F.monotonically_increasing_id() + F.lit(base + 1))


def resume_point(history: DataFrame, schema_name: str, table_name: str):
    """Upper key of the table's last successful INITIAL_LOAD_BATCH (ties by
    history id), or None."""
    from keel.plans.history import maintenance_resume_points
    row = maintenance_resume_points(history).where(
        (F.col("schema_name") == schema_name) & (F.col("table_name") == table_name)
    ).collect()
    return row[0]["boundary_value"] if row else None


def create_and_load(spark: SparkSession, source: DataFrame, target: str, spec: RangeSpec,
                    batch_key: str | None = None, batch_size: int = 100000, cluster_by=(),
                    primary_key=None, checks=(), not_null=(), history: History | None = None):
    """Create a range-partitioned copy of ``source``, report its constraint
    violations, load it in logged batches on ``batch_key`` (default: the
    partition key) and refresh its statistics.  Returns (table rows,
    violations)."""
    schema_name, table_name = split_name(target)
    if store.table_exists(spark, target):
        raise ValueError(f"{target} already exists")
    key = batch_key or spec.key
    try:
        table = store.create(spark, target, source, spec, cluster_by)
        violations = constraint_violations(source, primary_key=primary_key, checks=checks, not_null=not_null)
        violations = store.stage(spark, violations, _staging_name(target, "violations"))
        skipped = source.where(F.col(key).isNull()).count()
        batch_load(spark, source, target, key, batch_size, history=history)
        table_statistics(spark, target, "AUTO")
    except Exception as exc:
        if history:
            history.log("CREATE_AND_INITIAL_LOAD_ERROR", schema_name, table_name, succeeded=False,
                        error_message=str(exc))
        raise
    if history:
        history.log("CREATE_AND_INITIAL_LOAD", schema_name, table_name, rows_affected=spark.table(target).count(),
                    command_text=f"skipped {skipped} rows with NULL {key}")
    del table
    return store.read(spark, target), violations


def load_reconcile(source: DataFrame, target: DataFrame, spec: RangeSpec) -> DataFrame:
    """Rows per partition on each side and their difference, for partitions
    with rows on either side."""
    bounds = spec.boundaries()
    count = lambda df, name: assign_ranges(df.select(spec.key), spec.key, bounds, spec).groupBy(
        "partition_number").agg(F.count(F.lit(1)).alias(name))
    both = count(source, "source_rows").join(count(target, "target_rows"), "partition_number", "full")
    return both.select(
        "partition_number",
        F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
        F.coalesce("target_rows", F.lit(0)).alias("target_rows"),
    ).withColumn("difference", F.col("source_rows") - F.col("target_rows"))


# --------------------------------------------------------------- partition info

def partition_info(spark: SparkSession, name: str, min_rows: int | None = None) -> DataFrame:
    """One row per partition, empty ones included: bounds, rows, size in MB
    and KB per row (0 when empty)."""
    table = store.load(spark, name)
    key_type = spark.table(name).schema[table.key].dataType
    parts = store.partition_frame(spark, table, key_type)
    rows = spark.table(name).groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("row_count"))
    files = store.file_sizes(spark, name, PARTITION_COLUMN).groupBy(PARTITION_COLUMN).agg(
        F.sum("file_size").alias("bytes"))
    info = parts.join(rows, PARTITION_COLUMN, "left").join(files, PARTITION_COLUMN, "left")
    n, b = F.coalesce("row_count", F.lit(0)).cast("bigint"), F.coalesce("bytes", F.lit(0))
    out = info.select(
        "partition_number", "lower_bound", "upper_bound", n.alias("row_count"),
        (b.cast("decimal(24,0)") / F.lit(1048576).cast("decimal(7,0)")).cast("decimal(18,2)").alias("size_mb"),
        F.when(n == 0, F.lit(0)).otherwise(F.try_divide(b.cast("decimal(24,0)") / F.lit(1024), n))
        .cast("decimal(18,2)").alias("kb_per_row"),
    )
    return out.where(F.col("row_count") > min_rows) if min_rows is not None else out


# ---------------------------------------------------------------- extend

def _unit_start(as_of: dt.date, unit: str):
    d = as_of if not isinstance(as_of, dt.datetime) else as_of.date()
    if unit == "DAY":
        return d
    if unit == "WEEK":
        return d - dt.timedelta(days=d.weekday())
    if unit == "MONTH":
        return d.replace(day=1)
    if unit == "QUARTER":
        return d.replace(month=(d.month - 1) // 3 * 3 + 1, day=1)
    return d.replace(month=1, day=1)


def planned_extension(table: PartitionedTable, as_of, future: int, add: int | None = None,
                      max_key=None) -> list:
    """Boundaries to append: ``add`` of them when given; else until the last
    reaches the start of ``as_of``'s unit plus ``interval * future`` units
    (for integers: until ``future`` boundaries lie above ``max_key``)."""
    if not table.bounds:
        raise ValueError("extending needs one existing boundary")
    last, out = table.bounds[-1], []
    if add is not None:
        for _ in range(add):
            last = add_units(last, table.unit, table.interval)
            out.append(last)
        return out
    if table.unit == "INTEGER":
        top = max_key if max_key is not None else last
        while len([b for b in (*table.bounds, *out) if b > top]) < future:
            last = add_units(last, table.unit, table.interval)
            out.append(last)
        return out
    goal = add_units(_unit_start(as_of, table.unit), table.unit, table.interval * future)
    if isinstance(last, dt.datetime) and not isinstance(goal, dt.datetime):
        goal = dt.datetime(goal.year, goal.month, goal.day)
    while last < goal:
        last = add_units(last, table.unit, table.interval)
        out.append(last)
    return out


def partition_extend(spark: SparkSession, name: str, as_of, future: int = 4, add: int | None = None,
                     history: History | None = None) -> DataFrame:
    """Append boundaries and move the rows of the old open last partition
    into the new ranges; other partitions are not touched.  The new boundary
    list is recorded last, so a rerun after a failure redoes the move."""
    schema_name, table_name = split_name(name)
    table = store.load(spark, name)
    max_key = None
    if table.unit == "INTEGER" and add is None:
        max_key = spark.table(name).agg(F.max(table.key)).collect()[0][0]
    new = planned_extension(table, as_of, future, add, max_key)
    extended = PartitionedTable(table.name, table.key, table.unit, (*table.bounds, *new), table.cluster_by,
                                table.interval)
    if new:
        open_rows = spark.table(name).where(F.col(PARTITION_COLUMN) == F.lit(OPEN_END))
        if not open_rows.isEmpty():
            moved = store.with_ranges(open_rows.drop(PARTITION_COLUMN), extended)
            with store.staged(spark, moved, _staging_name(name, "extend")) as staged:
                store.overwrite_partitions(spark, extended, staged)
                if staged.where(F.col(PARTITION_COLUMN) == F.lit(OPEN_END)).isEmpty():
                    store.drop_partitions(spark, extended, [OPEN_END])
        store.save_bounds(spark, extended, extended.bounds)
    counts = spark.table(name).where(F.col(PARTITION_COLUMN).isin([encode_bound(b) for b in new] or [None])) \
        .groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("row_count")).collect()
    per_end = {r[0]: r[1] for r in counts}
    key_type = spark.table(name).schema[table.key].dataType
    rows = [(i + 1, b, per_end.get(encode_bound(b), 0)) for i, b in enumerate(new)]
    if history:
        for ordinal, b, n in rows:
            history.log("ADD_BOUNDARY", schema_name, table_name, partition_number=len(table.bounds) + ordinal,
                        boundary_value=b, rows_affected=n)
    return spark.createDataFrame(rows, f"ordinal int, boundary {key_type.simpleString()}, row_count bigint")


# ---------------------------------------------------------- purge / archive

def expired_partitions(spark: SparkSession, table: PartitionedTable, policy: Policy, as_of) -> int:
    """How many of the oldest partitions expire: ``n - (retention + future + 1)``
    of n boundaries, never the partition holding ``as_of`` (for integer keys,
    the largest key)."""
    n = len(table.bounds)
    k = max(0, n - (policy.retention + policy.future + 1))
    if table.unit == "INTEGER":
        as_of = spark.table(table.name).agg(F.max(table.key)).collect()[0][0]
        if as_of is None:
            return k
    elif isinstance(table.bounds[0], dt.date) and not isinstance(table.bounds[0], dt.datetime) \
            and isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    # Removing partitions 1..k removes every key below bound k; the
    # partition holding as_of survives when bound k <= as_of.
    safe = sum(1 for b in table.bounds if b <= as_of)
    return min(k, safe)


def _expiry_report(spark, table, k, key_type):
    ends = table.ends[:k]
    counts = spark.table(table.name).where(F.col(PARTITION_COLUMN).isin(ends or [None])) \
        .groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("n")).collect()
    per_end = {r[0]: r[1] for r in counts}
    rows = [(i + 1, table.bounds[i], per_end.get(ends[i], 0)) for i in range(k)]
    return rows, spark.createDataFrame(rows, f"ordinal int, upper_bound {key_type.simpleString()}, rows_removed bigint")


def partition_purge(spark: SparkSession, name: str, policy: Policy, as_of,
                    history: History | None = None) -> DataFrame:
    """Remove the oldest partitions beyond retention and future counts and
    merge their boundaries away.  Does nothing unless ``auto_delete``."""
    schema_name, table_name = split_name(name)
    table = store.load(spark, name)
    key_type = spark.table(name).schema[table.key].dataType
    k = expired_partitions(spark, table, policy, as_of) if policy.auto_delete else 0
    rows, report = _expiry_report(spark, table, k, key_type)
    if k:
        store.drop_partitions(spark, table, table.ends[:k])
        store.save_bounds(spark, table, table.bounds[k:])
        if history:
            for ordinal, bound, n in rows:
                history.log("REMOVE_PARTITION", schema_name, table_name, partition_number=ordinal,
                            boundary_value=bound, rows_affected=n)
    return report


MOVING = "keel.moving"  # what an archiving run has begun to move, until it is done


def partition_archive(spark: SparkSession, name: str, policy: Policy, as_of,
                      history: History | None = None) -> DataFrame:
    """Move the partitions that expiry selects into ``policy.archive``, checking
    the counts before removing them.  Does nothing unless ``auto_delete``.

    The archive is created when missing; each run has partitions of its own
    there (``moved_by``), so none replaces what another has archived.  A run
    that breaks off anywhere is finished by the next one, which first reads from the table's
    properties what was being moved:

    * Until the new boundaries are saved, the table still holds every row,
      and all partitions are copied again, with any rows that came since.
    * Saving the new boundaries and noting the copy as complete is one step.
      From then on late rows go to partitions that stay, and what is left is
      to remove the old ones.

    Returns the moved rows."""
    if not policy.archive:
        raise ValueError("the policy names no archive table")
    cols = store.data_columns(spark, name)
    moving = json.loads(store.get_property(spark, name, MOVING) or "{}")
    if not moving:
        table = store.load(spark, name)
        k = expired_partitions(spark, table, policy, as_of) if policy.auto_delete else 0
        if not k:
            return spark.table(name).select(*cols).limit(0)
        moving = {"run": uuid.uuid4().hex, "archive": policy.archive, "partitions": k, "copied": None}
        store.set_properties(spark, name, {MOVING: json.dumps(moving)})
    if moving["copied"] is None:
        moving = _copy_to_archive(spark, name, cols, moving)
    store.drop_partitions(spark, store.load(spark, name), [end for end, *_ in moving["copied"]])
    if history:
        schema_name, table_name = split_name(name)
        for _, ordinal, bound, n in moving["copied"]:
            history.log("REMOVE_PARTITION", schema_name, table_name, partition_number=ordinal,
                        boundary_value=bound, rows_affected=n, command_text=f"archived to {moving['archive']}")
    store.set_properties(spark, name, {MOVING: "{}"})
    return spark.table(moving["archive"]).where(F.col("moved_by") == moving["run"]).select(*cols)


def _copy_to_archive(spark: SparkSession, name: str, cols: list[str], moving: dict) -> dict:
    """Copy the partitions being moved, compare their counts, and save the new boundaries."""
    table, k = store.load(spark, name), moving["partitions"]
    ends = table.ends[:k]
    selected = spark.table(name).where(F.col(PARTITION_COLUMN).isin(ends))
    store.put_partitions(spark, moving["archive"], selected.select(*cols, F.lit(moving["run"]).alias("moved_by"), PARTITION_COLUMN),
                         ["moved_by", PARTITION_COLUMN])
    archived = spark.table(moving["archive"]).where(F.col("moved_by") == moving["run"])
    counts = [{r[PARTITION_COLUMN]: r["count"] for r in rows.groupBy(PARTITION_COLUMN).count().collect()} for rows in (selected, archived)]
    if counts[0] != counts[1]:
        raise RuntimeError(f"the archive holds {counts[1]} of the moved rows by partition, expected {counts[0]}")
    rows, _ = _expiry_report(spark, table, k, spark.table(name).schema[table.key].dataType)
    done = moving | {"copied": [(end, ordinal, None if bound is None else str(bound), n) for end, (ordinal, bound, n) in zip(ends, rows)]}
    store.save_bounds(spark, table, table.bounds[k:], {MOVING: json.dumps(done)})
    return done


# --------------------------------------------------------- layout / compact

def layout_health(spark: SparkSession, name: str, policy: Policy, target_file_bytes: int = 128 << 20) -> DataFrame:
    """Small-file fragmentation per partition, from file metadata only:
    ``max(0, 100 * (1 - ceil(bytes / target) / files))``.  Partitions under
    ``min_pages`` 8 KB pages are skipped; REBUILD from ``rebuild_at``, else
    REORGANIZE from ``reorganize_at``.  A policy that forces one of the two
    asks for it whatever the fragmentation."""
    table = store.load(spark, name)
    files = store.file_sizes(spark, name, PARTITION_COLUMN)
    per = files.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"))
    ideal = F.ceil(F.col("bytes") / F.lit(target_file_bytes))
    frag = F.greatest(F.lit(0.0), 100.0 * (1 - ideal / F.col("files")))
    pages = F.ceil(F.col("bytes") / F.lit(PAGE_BYTES))
    action = (
        F.when(pages < policy.min_pages, F.lit("NONE"))
        .when(F.lit(policy.index_action in ("REBUILD", "REORGANIZE")), F.lit(policy.index_action))
        .when(frag >= policy.rebuild_at, F.lit("REBUILD"))
        .when(frag >= policy.reorganize_at, F.lit("REORGANIZE"))
        .otherwise(F.lit("NONE"))
    )
    return per.select(
        partition_number_of(F.col(PARTITION_COLUMN), list(table.bounds)).alias("partition_number"),
        PARTITION_COLUMN, "files", "bytes", pages.cast("bigint").alias("pages"),
        frag.alias("fragmentation"), action.alias("action"),
    )


def partition_compact(spark: SparkSession, name: str, policy: Policy, target_file_bytes: int = 128 << 20,
                      history: History | None = None) -> DataFrame:
    """Rewrite only the partitions layout_health flags: REORGANIZE merges
    small files; REBUILD also restores clustered order.  Rows never change
    or move between partitions.  Returns the health rows acted on.

    All partitions that fit one file are rewritten by one job, the larger ones
    each by a job of its own."""
    schema_name, table_name = split_name(name)
    table = store.load(spark, name)
    health = layout_health(spark, name, policy, target_file_bytes)
    if policy.index_action == "NONE":
        return health.limit(0)
    flagged = health.where(F.col("action") != "NONE").collect()
    files = {row[PARTITION_COLUMN]: max(1, math.ceil(row["bytes"] / target_file_bytes)) for row in flagged}
    small = [row for row in flagged if files[row[PARTITION_COLUMN]] == 1]
    for rows in ([small] if small else []) + [[row] for row in flagged if row not in small]:
        ends = [row[PARTITION_COLUMN] for row in rows]
        with store.staged(spark, spark.table(name).where(F.col(PARTITION_COLUMN).isin(ends)), _staging_name(name, "compact")) as staged:
            if rows is small:
                # A partition lies in one task, which writes it as one file.
                out = staged.repartition(PARTITION_COLUMN).sortWithinPartitions(PARTITION_COLUMN, *table.cluster_by)
            elif rows[0]["action"] == "REBUILD" and table.cluster_by:
                # The writer keeps this order, as it begins with the partition.
                out = (staged.repartitionByRange(files[ends[0]], *table.cluster_by)
                       .sortWithinPartitions(PARTITION_COLUMN, *table.cluster_by))
            else:
                out = staged.coalesce(files[ends[0]])
            store.overwrite_partitions(spark, table, out, laid_out=True)
            if history:
                counts = {r[PARTITION_COLUMN]: r["count"] for r in staged.groupBy(PARTITION_COLUMN).count().collect()}
                for row in rows:
                    end = row[PARTITION_COLUMN]
                    history.log("INDEX_MAINTENANCE", schema_name, table_name, partition_number=row["partition_number"],
                                command_text=f"{row['action']} into {files[end]} files", rows_affected=counts.get(end, 0))
    # The files that the health rows were read from are gone by now.
    return spark.createDataFrame(flagged, health.schema)


def clustering(spark: SparkSession, name: str, column: str) -> DataFrame:
    """How well each partition that holds rows is stored in order of ``column``:
    its rows, the least and greatest value, and ``misplaced_rows``, those stored
    somewhere after a greater value when its files are read in order of their
    least, then greatest value.  The order is followed within each file and
    between files, never over a whole partition at once."""
    table = store.load(spark, name)
    rows = spark.table(name).select(PARTITION_COLUMN, F.col(column).alias("value"), F.col("_metadata.file_path").alias("file"),
                                    F.col("_metadata.row_index").alias("row"))
    files = rows.groupBy(PARTITION_COLUMN, "file").agg(F.min("value").alias("least"), F.max("value").alias("greatest"))
    earlier = Window.partitionBy(PARTITION_COLUMN).orderBy("least", "greatest", "file").rowsBetween(Window.unboundedPreceding, -1)
    before = files.select("file", F.max("greatest").over(earlier).alias("before"))
    above = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("above", F.max("value").over(above)).join(before, "file")
    return placed.groupBy(PARTITION_COLUMN).agg(
        F.count(F.lit(1)).alias("row_count"), F.min("value").alias(f"first_{column}"), F.max("value").alias(f"last_{column}"),
        F.count_if(F.greatest("above", "before") > F.col("value")).alias("misplaced_rows"),
    ).select(partition_number_of(F.col(PARTITION_COLUMN), list(table.bounds)).alias("partition_number"),
             "row_count", f"first_{column}", f"last_{column}", "misplaced_rows")


# ------------------------------------------------------------- statistics

def table_statistics(spark: SparkSession, name: str, action: str = "AUTO",
                     sample_percent: float | None = None, history: History | None = None) -> DataFrame:
    """Refresh the catalog statistics of ``name`` (AUTO, FULLSCAN, SAMPLE or
    NONE; SAMPLE without a percentage acts as AUTO) and return rows, NULLs,
    distinct values, minimum and maximum per column.

    SAMPLE estimates the whole table's numbers from a share of its rows.  The
    catalog takes no estimates, so it gets the exact row count alone, and the
    estimates are stored as the table's property ``keel.statistics``."""
    action = action.upper()
    if action == "SAMPLE" and sample_percent is None:
        action = "AUTO"
    df = spark.table(name)
    if action == "SAMPLE":
        spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS")
    elif action != "NONE":
        spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")
    if history:
        schema_name, table_name = split_name(name)
        history.log("STATISTICS_UPDATE", schema_name, table_name, command_text=f"mode {action}")
    cols = [c for c in df.columns if c != PARTITION_COLUMN]
    exact = action == "FULLSCAN"
    if action == "SAMPLE":
        found = sampled_statistics(df.select(*cols), sample_percent / 100.0).collect()  # a row for each column
        store.set_properties(spark, name, {"keel.statistics": json.dumps([r.asDict() for r in found])})
        return spark.createDataFrame(found, SAMPLED)
    return column_statistics(df.select(*cols), exact=exact)


# ---------------------------------------------------------------- weekly run

def maintain_table(spark: SparkSession, name: str, policy: Policy, as_of, target_file_bytes: int = 128 << 20,
                   history: History | None = None) -> DataFrame:
    """Extend, expire (or archive), compact and refresh statistics, in that
    order, under one run id; the first failure is logged and stops the run.
    A disabled policy changes nothing.  Returns the table's rows."""
    schema_name, table_name = split_name(name)
    if not policy.enabled:
        return store.read(spark, name)
    steps = [
        ("ADD_ERROR", lambda: partition_extend(spark, name, as_of, policy.future, history=history)),
        ("REMOVE_ERROR", lambda: (partition_archive if policy.archive else partition_purge)(
            spark, name, policy, as_of, history=history)),
        ("INDEX_ERROR", lambda: partition_compact(spark, name, policy, target_file_bytes, history=history)),
        ("STATISTICS_ERROR", lambda: table_statistics(spark, name, policy.stats_action, policy.sample_percent,
                                                      history=history)),
    ]
    for error_action, step in steps:
        try:
            step()
        except Exception as exc:
            if history:
                history.log(error_action, schema_name, table_name, succeeded=False, error_message=str(exc))
            raise
    return store.read(spark, name)
