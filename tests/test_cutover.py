"""Cutover and quarantine on small rows made up for these tests."""

from collections import Counter

import pytest

from keel.operators.constraints import Rule, count_broken_rules, with_broken_rules
from keel.operators.ranges import RangeSpec
from keel.session import run_database
from keel.tables import cutover, quarantine, store
from keel.tables.history import History

SPEC = RangeSpec("k", "INTEGER", 0, 100, 20)


def _live(spark, name):
    db = run_database(spark, name)
    spark.sql(f"CREATE TABLE {db}.t (k BIGINT, batch INT, state STRING DEFAULT 'new') USING parquet")
    spark.sql(f"INSERT INTO {db}.t SELECT id, if(id % 9 = 0, NULL, id % 5), 'old' FROM range(100)")
    spark.sql(f"INSERT INTO {db}.t VALUES (NULL, 3, NULL), (7, 2, 'old'), (7, 2, 'old')")
    return db


def test_cutover_carries_late_rows_over_and_keeps_the_old_table(spark):
    db = _live(spark, "t_cutover")
    live, copy, old, history = f"{db}.t", f"{db}.c", f"{db}.old", History(spark, f"{db}.h")
    broken = cutover.start_copy(spark, live, copy, SPEC, "batch", 30, ("k",), [Rule("uq", unique=("k",)), Rule("low", holds="k < 99")], history)
    assert {r["rule"]: r["violating_rows"] for r in broken.collect()} == {"uq": 3, "low": 1}
    spark.sql(f"INSERT INTO {live} SELECT id, 1, 'late' FROM range(95, 130)")
    cutover.carry_over(spark, live, copy)
    spark.sql(f"INSERT INTO {live} VALUES (5, NULL, 'later')")
    before = Counter(spark.table(live).collect())
    cutover.swap_in(spark, live, copy, old, SPEC, history)
    assert Counter(spark.table(old).collect()) == before == Counter(spark.table(live).drop("range_end").collect())
    store.append(spark, store.load(spark, live), spark.createDataFrame([(3, 4)], "k long, batch int"))
    assert spark.table(live).where("k = 3 and batch = 4").collect()[0]["state"] == "new"
    assert history.rows().where("action = 'TABLE_CUTOVER'").count() == 1


def test_cutover_swaps_nothing_when_counts_differ(spark, monkeypatch):
    db = _live(spark, "t_cutover_differs")
    live, copy = f"{db}.t", f"{db}.c"
    cutover.start_copy(spark, live, copy, SPEC, "batch")
    before = Counter(spark.table(live).collect())
    store.append(spark, store.load(spark, copy), spark.createDataFrame([(3, 4, "x")], "k long, batch int, state string"))
    with pytest.raises(RuntimeError, match="nothing was swapped"):
        cutover.swap_in(spark, live, copy, f"{db}.old", SPEC)
    assert Counter(spark.table(live).collect()) == before and not store.table_exists(spark, f"{db}.old")


def test_cutover_finishes_a_swap_that_stopped_halfway(spark):
    db = _live(spark, "t_cutover_half")
    live, copy = f"{db}.t", f"{db}.c"
    cutover.start_copy(spark, live, copy, SPEC, "batch")
    spark.sql(f"ALTER TABLE {live} RENAME TO {db}.old")
    assert cutover.swap_in(spark, live, copy, f"{db}.old", SPEC).count() == 103


ROWS = [(1, 5, "D"), (1, 6, None), (2, 5, "D"), (3, None, "D"), (4, None, "D"), (5, 6, "x"), (6, 6, "x"), (7, -1, None), (None, 1, "x"), (None, 2, "x"), (8, 8, "x"), (8, 8, "x")]
RULES = [Rule("pk", unique=("id",)), Rule("positive", holds="v > 0"), Rule("one_d", unique=("v",), where="s = 'D'")]


def _expected():
    for i, v, s in ROWS:
        broken = ["pk"] if sum(r[0] == i for r in ROWS) > 1 else []
        broken += ["positive"] if v is not None and v <= 0 else []
        broken += ["one_d"] if s == "D" and sum(r[1:] == (v, "D") for r in ROWS) > 1 else []
        yield i, v, s, tuple(broken)


def test_each_row_is_judged_on_the_whole_input(spark):
    rows = spark.createDataFrame(ROWS, "id long, v int, s string")
    found = Counter((*r[:3], tuple(r[3])) for r in with_broken_rules(rows, RULES).collect())
    assert found == Counter(_expected())
    assert {r[0]: r[1] for r in count_broken_rules(rows, RULES).collect()} == Counter(name for *_, broken in _expected() for name in broken)
    assert all(r["broken_rules"] == [] for r in with_broken_rules(rows, []).collect())


def test_rows_are_loaded_or_set_aside(spark):
    db = run_database(spark, "t_quarantine")
    rows = spark.createDataFrame(ROWS, "id long, v int, s string")
    target = store.create(spark, f"{db}.t", rows, RangeSpec("id", "INTEGER", 0, 100, 20))
    aside = quarantine.load_valid_rows(spark, rows, target.name, f"{db}.q", RULES)
    loaded = spark.table(target.name).drop("range_end")
    assert Counter(loaded.unionByName(aside.drop("broken_rules")).collect()) == Counter(rows.collect())
    assert Counter((*r[:3], tuple(r[3])) for r in aside.collect()) == Counter(r for r in _expected() if r[3])
    with pytest.raises(ValueError):
        quarantine.load_valid_rows(spark, rows, target.name, f"{db}.q", RULES)
