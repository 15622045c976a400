import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from keel.operators.ranges import RangeSpec
from keel.session import run_database
from keel.tables import lifecycle as L
from keel.tables import store
from keel.tables.history import History


def _sales(spark, db, days=900, start=dt.date(2024, 1, 1)):
    """A small sales table: one row per day, a repeated row and a NULL date."""
    df = spark.range(days).select(
        F.col("id").alias("sale_id"),
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("sale_date"),
        (F.col("id") % 13).alias("customer_id"),
    )
    odd = spark.createDataFrame([(5, dt.date(2024, 1, 6), 5), (10_000, None, 1)], "sale_id bigint, sale_date date, customer_id bigint")
    df.unionByName(odd).write.format("parquet").saveAsTable(f"{db}.sales")
    return f"{db}.sales"


def _rows(df):
    return sorted(tuple(r) for r in df.drop("partition_number").collect())


def test_convert_keeps_every_row_and_refuses_partitioned_tables(spark):
    db = run_database(spark, "t_convert")
    src = _sales(spark, db)
    spec = RangeSpec("sale_date", "MONTH", dt.date(2024, 1, 1), dt.date(2025, 12, 1))
    out = L.partition_convert(spark, src, f"{db}.sales_p", spec, ("sale_id",), History(spark, f"{db}.h"))
    assert _rows(out) == _rows(spark.table(src))
    assert out.where("sale_date IS NULL").first().partition_number == 1
    with pytest.raises(ValueError):
        L.partition_convert(spark, f"{db}.sales_p", f"{db}.again", spec)
    assert [r.action for r in spark.table(f"{db}.h").collect()] == ["CONVERT_TABLE"]


def test_extend_adds_until_four_months_ahead_and_is_idempotent(spark):
    db = run_database(spark, "t_extend")
    src = _sales(spark, db, days=120)
    spec = RangeSpec("sale_date", "MONTH", dt.date(2024, 1, 1), dt.date(2024, 3, 1))
    L.partition_convert(spark, src, f"{db}.p", spec)
    before = _rows(store.read(spark, f"{db}.p"))
    added = L.partition_extend(spark, f"{db}.p", dt.date(2024, 2, 15), future=4).collect()
    assert [r.boundary for r in added] == [dt.date(2024, 4, 1), dt.date(2024, 5, 1), dt.date(2024, 6, 1)]
    assert [r.row_count for r in added] == [31, 29, 0]  # 120 days end on 29 April
    assert L.partition_extend(spark, f"{db}.p", dt.date(2024, 2, 15), future=4).count() == 0
    assert _rows(store.read(spark, f"{db}.p")) == before
    assert store.read(spark, f"{db}.p").where("sale_date = '2024-04-10'").first().partition_number == 5


def test_purge_removes_the_oldest_ranges(spark):
    db = run_database(spark, "t_purge")
    src = _sales(spark, db, days=1300)
    spec = RangeSpec("sale_date", "MONTH", dt.date(2024, 1, 1), dt.date(2027, 12, 1))
    L.partition_convert(spark, src, f"{db}.p", spec)
    policy = L.Policy(future=6, retention=24, auto_delete=True)
    report = L.partition_purge(spark, f"{db}.p", policy, dt.date(2027, 6, 15)).orderBy("ordinal").collect()
    assert len(report) == 17 and report[-1].upper_bound == dt.date(2025, 5, 1)
    left = store.read(spark, f"{db}.p")
    assert left.where("sale_date < '2025-05-01' OR sale_date IS NULL").count() == 0
    assert left.count() == spark.table(src).where("sale_date >= '2025-05-01'").count()
    assert len(store.load(spark, f"{db}.p").bounds) == 31
    off = L.Policy(future=6, retention=24, auto_delete=False)
    assert L.partition_purge(spark, f"{db}.p", off, dt.date(2027, 6, 15)).count() == 0


def test_archive_keeps_table_plus_archive_equal_to_input(spark):
    db = run_database(spark, "t_archive")
    src = _sales(spark, db, days=400)
    spec = RangeSpec("sale_date", "MONTH", dt.date(2024, 1, 1), dt.date(2025, 3, 1))
    L.partition_convert(spark, src, f"{db}.p", spec)
    policy = L.Policy(future=1, retention=6, auto_delete=True, archive=f"{db}.arch")
    moved = L.partition_archive(spark, f"{db}.p", policy, dt.date(2025, 1, 20))
    kept = store.read(spark, f"{db}.p").drop("partition_number")
    assert sorted(map(tuple, kept.unionByName(spark.table(f"{db}.arch").drop("moved_by", "range_end")).collect())) == sorted(
        map(tuple, spark.table(src).collect()))
    assert moved.count() == spark.table(f"{db}.arch").count() > 0


def test_archive_needs_auto_delete(spark):
    db = run_database(spark, "t_archive_off")
    src = _sales(spark, db, days=400)
    L.partition_convert(spark, src, f"{db}.p", RangeSpec("sale_date", "MONTH", dt.date(2024, 1, 1), dt.date(2025, 3, 1)))
    off = L.Policy(future=1, retention=6, auto_delete=False, archive=f"{db}.arch")
    assert L.partition_archive(spark, f"{db}.p", off, dt.date(2025, 1, 20)).count() == 0
    assert spark.table(f"{db}.p").count() == 402


@pytest.mark.parametrize("step", ["begun", "half copied", "copied", "new boundaries", "half dropped", "dropped", "logged"])
def test_archive_finishes_a_run_that_broke_off(spark, monkeypatch, step):
    """Stop after each step, let a late row arrive, and run again."""
    db = run_database(spark, f"t_archive_{step.replace(' ', '_')}")
    src = _sales(spark, db, days=400)
    L.partition_convert(spark, src, f"{db}.p", RangeSpec("sale_date", "MONTH", dt.date(2024, 1, 1), dt.date(2025, 3, 1)))
    policy = L.Policy(future=1, retention=6, auto_delete=True, archive=f"{db}.arch")
    history = History(spark, f"{db}.history")

    def then_stop(module, name, work=None):
        done = getattr(module, name)

        def stopped(*args, **kwargs):
            (work or done)(*args, **kwargs)
            raise InterruptedError(step)

        broken.setattr(module, name, stopped)

    drop, put = store.drop_partitions, store.put_partitions
    with monkeypatch.context() as broken:
        if step == "half copied":
            then_stop(store, "put_partitions", lambda s, n, rows, keys: put(s, n, rows.where("day(sale_date) < 9"), keys))
        elif step == "half dropped":
            then_stop(store, "drop_partitions", lambda s, table, ends: drop(s, table, ends[:2]))
        else:
            then_stop(*{"begun": (store, "set_properties"), "copied": (store, "put_partitions"), "new boundaries": (store, "save_bounds"),
                        "dropped": (store, "drop_partitions"), "logged": (History, "log")}[step])
        with pytest.raises(InterruptedError):
            L.partition_archive(spark, f"{db}.p", policy, dt.date(2025, 1, 20), history)
    late = spark.table(src).where("sale_date is not null").orderBy("sale_date").limit(1)
    late = spark.createDataFrame(late.collect(), late.schema)
    store.append(spark, store.load(spark, f"{db}.p"), late)
    for _ in range(2):
        L.partition_archive(spark, f"{db}.p", policy, dt.date(2025, 1, 20), history)
    kept = store.read(spark, f"{db}.p").drop("partition_number")
    archived = spark.table(f"{db}.arch").drop("moved_by", "range_end")
    assert archived.count() > 100
    assert _rows(kept.unionByName(archived)) == _rows(spark.table(src).unionByName(late))


@pytest.mark.parametrize("crash", [False, True])
def test_resumed_load_equals_one_uninterrupted_load(spark, crash):
    db = run_database(spark, "t_resume")
    src = spark.table(_sales(spark, db, days=300))
    spec = RangeSpec("sale_date", "MONTH", dt.date(2024, 1, 1), dt.date(2024, 12, 1))
    full = store.create(spark, f"{db}.full", src, spec)
    L.batch_load(spark, src, full.name, "sale_id", 40)
    part = store.create(spark, f"{db}.part", src, spec)
    hist = History(spark, f"{db}.h")
    L.batch_load(spark, src, part.name, "sale_id", 40, max_batches=2, history=hist)
    if crash:
        # Batch 3 committed, then the run died before logging it.
        start = int(L.resume_point(hist.rows(), db, "part"))
        L.batch_load(spark, src, part.name, "sale_id", 40, start=start, resume=True, stop_before_log=1)
    start = int(L.resume_point(hist.rows(), db, "part"))
    L.batch_load(spark, src, part.name, "sale_id", 40, start=start, resume=True, history=hist)
    assert _rows(store.read(spark, part.name)) == _rows(store.read(spark, full.name))
    assert _rows(store.read(spark, full.name)) == sorted(tuple(r) for r in src.where("sale_id IS NOT NULL").collect())
    actions = [r.action for r in hist.rows().orderBy("history_id").collect()]
    assert actions.count("INITIAL_LOAD_PARTIAL") == 1 and actions[-1] == "INITIAL_LOAD_COMPLETE"


def test_each_batch_leaves_one_file_in_a_partition(spark):
    db = run_database(spark, "t_files")
    source = spark.table(_sales(spark, db))
    spec = RangeSpec("sale_date", "YEAR", dt.date(2024, 1, 1), dt.date(2026, 1, 1))
    store.create(spark, f"{db}.p", source, spec, ("customer_id",))
    out = L.batch_load(spark, source, f"{db}.p", "sale_id", 500)
    assert _rows(out) == _rows(source)
    # The first 500 days lie in two years, the others in two, and the row without a date in partition 1.
    assert len(spark.table(f"{db}.p").inputFiles()) == 5


def test_load_refuses_a_full_target(spark):
    db = run_database(spark, "t_refuse")
    src = spark.table(_sales(spark, db, days=10))
    spec = RangeSpec("sale_date", "MONTH", dt.date(2024, 1, 1), dt.date(2024, 3, 1))
    t = store.create(spark, f"{db}.t", src, spec)
    L.batch_load(spark, src, t.name, "sale_id", 100)
    with pytest.raises(ValueError):
        L.batch_load(spark, src, t.name, "sale_id", 100)


def test_second_maintenance_run_changes_nothing(spark):
    db = run_database(spark, "t_maintain")
    src = _sales(spark, db, days=800)
    spec = RangeSpec("sale_date", "MONTH", dt.date(2024, 1, 1), dt.date(2025, 6, 1))
    L.partition_convert(spark, src, f"{db}.p", spec, ("sale_id",))
    policy = L.Policy(future=4, retention=12, auto_delete=True)
    hist = History(spark, f"{db}.h")
    first = _rows(L.maintain_table(spark, f"{db}.p", policy, dt.date(2026, 1, 15), history=hist))
    bounds = store.load(spark, f"{db}.p").bounds
    second = _rows(L.maintain_table(spark, f"{db}.p", policy, dt.date(2026, 1, 15), history=hist))
    assert first == second and store.load(spark, f"{db}.p").bounds == bounds
    assert len({r.run_id for r in hist.rows().collect()}) == 1
    disabled = L.Policy(future=4, retention=1, auto_delete=True, enabled=False)
    assert _rows(L.maintain_table(spark, f"{db}.p", disabled, dt.date(2026, 1, 15))) == first


def test_layout_decisions(spark):
    db = run_database(spark, "t_layout")
    src = spark.table(_sales(spark, db, days=60))
    spec = RangeSpec("sale_date", "MONTH", dt.date(2024, 1, 1), dt.date(2024, 3, 1))
    t = store.create(spark, f"{db}.t", src, spec)
    for _ in range(4):
        store.append(spark, t, src)
    health = {r.partition_number: r for r in L.layout_health(spark, t.name, L.Policy(min_pages=0), 1 << 30).collect()}
    assert all(r.action == "REBUILD" for r in health.values() if r.files > 1)
    before = _rows(store.read(spark, t.name))
    L.partition_compact(spark, t.name, L.Policy(min_pages=0), 1 << 30)
    assert _rows(store.read(spark, t.name)) == before
    after = L.layout_health(spark, t.name, L.Policy(min_pages=0), 1 << 30).collect()
    assert all(r.files == 1 for r in after)


def _tables(spark, db):
    return {t.name for t in spark.catalog.listTables(db)}


def test_failed_conversion_leaves_no_table(spark, monkeypatch):
    db = run_database(spark, "t_convert_broken")
    src = _sales(spark, db, days=40)
    spec = RangeSpec("sale_date", "MONTH", dt.date(2024, 1, 1), dt.date(2024, 3, 1))
    with monkeypatch.context() as broken:
        broken.setattr(store, "save_bounds", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            L.partition_convert(spark, src, f"{db}.p", spec)
    assert _tables(spark, db) == {"sales"}
    assert L.partition_convert(spark, src, f"{db}.p", spec).count() == 42


def test_load_numbers_rows_anew_and_leaves_no_staging_table(spark):
    db = run_database(spark, "t_identity")
    src = spark.table(_sales(spark, db, days=200))
    target = store.create(spark, f"{db}.t", src, RangeSpec("sale_date", "MONTH", dt.date(2024, 1, 1), dt.date(2024, 9, 1)))
    rows = L.batch_load(spark, src, target.name, "sale_date", 50, keep_identity=False, identity="sale_id").collect()
    ordered = sorted(rows, key=lambda r: r.sale_id)
    assert len({r.sale_id for r in rows}) == len(rows) == 201  # the row without a date has no batch
    assert [r.sale_date for r in ordered] == sorted(r.sale_date for r in rows)
    assert _tables(spark, db) == {"sales", "t"}


def test_forced_rebuild_restores_order_over_several_files(spark):
    db = run_database(spark, "t_rebuild")
    src = spark.table(_sales(spark, db, days=60))
    t = store.create(spark, f"{db}.t", src, RangeSpec("sale_date", "MONTH", dt.date(2024, 1, 1), dt.date(2024, 3, 1)), ("sale_id",))
    for part in range(3):
        store.append(spark, t, src.where(F.col("sale_id") % 3 == part))
    before = _rows(store.read(spark, t.name))
    assert L.clustering(spark, t.name, "sale_id").agg(F.sum("misplaced_rows")).first()[0] > 0
    L.partition_compact(spark, t.name, L.Policy(index_action="REBUILD", min_pages=0), target_file_bytes=1500)
    found = L.clustering(spark, t.name, "sale_id").collect()
    assert sum(r.row_count for r in found) == len(before) and not any(r.misplaced_rows for r in found)
    assert _rows(store.read(spark, t.name)) == before
    assert max(r.files for r in L.layout_health(spark, t.name, L.Policy()).collect()) > 1


def test_sampled_statistics_describe_the_whole_table(spark):
    db = run_database(spark, "t_sampled")
    spark.range(20_000).select("id", (F.col("id") % 1500).alias("k"), F.when(F.col("id") % 4 > 0, F.lit("it's")).alias("s")) \
        .write.format("parquet").saveAsTable(f"{db}.t")
    found = {r.column_name: r for r in L.table_statistics(spark, f"{db}.t", "SAMPLE", 25).collect()}
    assert {r.row_count for r in found.values()} == {20_000}
    assert 20_000 / 3 <= found["id"].approx_distinct <= 20_000 and 500 <= found["k"].approx_distinct <= 4500
    assert abs(found["s"].null_count - 5000) <= 6 * (3 * 5000) ** 0.5 and found["id"].null_count == 0
    assert found["s"].min_value == found["s"].max_value == "it's"


def test_compaction_leaves_one_sorted_file_in_each_small_partition(spark):
    db = run_database(spark, "t_compact_many")
    rows = spark.range(3000).select((F.col("id") * 7 % 3000).alias("k"), F.col("id").alias("v"))
    t = store.create(spark, f"{db}.t", rows, RangeSpec("k", "INTEGER", 0, 3000, 500), ("k",))
    store.with_ranges(rows, t).repartition(6).select("k", "v", "range_end").write.insertInto(t.name)
    before, history = _rows(store.read(spark, t.name)), History(spark, f"{db}.h")
    flagged = L.partition_compact(spark, t.name, L.Policy(min_pages=0), history=history)
    assert flagged.count() == 6 and {r["rows_affected"] for r in history.rows().collect()} == {500}
    assert _rows(store.read(spark, t.name)) == before
    assert {r["count"] for r in store.file_sizes(spark, t.name, "range_end").groupBy("range_end").count().collect()} == {1}
    assert L.partition_compact(spark, t.name, L.Policy(min_pages=0)).count() == 0
    order = [r["k"] for r in spark.table(t.name).where("k between 500 and 999").collect()]
    assert order == sorted(order)


def test_a_small_batch_is_written_without_a_shuffle(spark):
    rows = spark.range(100).withColumn(store.PARTITION_COLUMN, F.col("id") % 3)
    table = store.PartitionedTable("t", "id", "INTEGER", (), ("id",))
    out = store.layout_for_write(rows, table, row_count=100)
    assert "Exchange" not in out._jdf.queryExecution().executedPlan().toString()
    assert [r["id"] for r in out.collect()] == sorted(range(100), key=lambda i: (i % 3, i))


def test_a_history_row_is_one_file_and_keeps_its_values(spark):
    from keel.session import run_database
    from keel.sources.schemas import MAINT_HISTORY
    from keel.tables.history import History

    history = History(spark, f"{run_database(spark, 'history')}.h")
    history.log("LOAD", "s", "it's", boundary_value="a\\b", rows_affected=5, succeeded=False)
    assert len(history.rows().inputFiles()) == 1
    assert history.rows().schema == spark.createDataFrame([], MAINT_HISTORY).schema
    row = history.rows().first()
    assert (row["table_name"], row["boundary_value"], row["rows_affected"], row["succeeded"], row["error_number"]) == ("it's", "a\\b", 5, False, None)


def test_a_batch_is_logged_while_the_next_one_is_written(spark, monkeypatch):
    db = run_database(spark, "t_overlap")
    source = spark.table(_sales(spark, db, days=30)).where("sale_date IS NOT NULL")
    store.create(spark, f"{db}.copy", source, RangeSpec("sale_date", "MONTH", dt.date(2024, 1, 1), dt.date(2024, 3, 1)))
    second_begun, overlapped, commit = threading.Event(), [], L._commit_batch

    def committing(spark, table, staged, batch):
        if batch["batch_number"] == 2:
            second_begun.set()
        commit(spark, table, staged, batch)

    class SlowHistory(History):
        def log(self, action, *args, **values):
            if values.get("command_text") == "batch 1":
                overlapped.append(second_begun.wait(30))
            super().log(action, *args, **values)

    monkeypatch.setattr(L, "_commit_batch", committing)
    history = SlowHistory(spark, f"{db}.h")
    loaded = L.batch_load(spark, source, f"{db}.copy", "sale_id", 10, history=history)
    assert overlapped == [True] and _rows(loaded) == _rows(source)
    logged = [r["command_text"] for r in history.rows().orderBy("history_id").collect()]
    assert logged == ["batch 1", "batch 2", "batch 3", "batch 4", "4 of 4 batches"]
