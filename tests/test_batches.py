import random
from collections import Counter

import pytest

import keel.operators.batches as B


def brute_force(keys, size):
    """Greedy cuts in key order: a batch ends at the first key whose running
    count reaches the batch size, taking every row tied with it."""
    out, acc, n = [], 0, 0
    items = sorted(Counter(k for k in keys if k is not None).items())
    for k, c in items:
        acc += c
        if acc >= size:
            n += 1
            out.append((n, k, acc))
            acc = 0
    if acc:
        out.append((n + 1, items[-1][0], acc))
    return out


def test_ties_stay_in_one_batch(spark):
    df = spark.createDataFrame([(k,) for k in [1, 1, 1, 2, 3, 4, 5, None]], "k long")
    plan = B.batch_cuts(df, "k", 2)
    assert sorted(tuple(r) for r in plan.batches.collect()) == [(1, 1, 3), (2, 3, 2), (3, 5, 2)]


@pytest.mark.parametrize("size", [1, 37, 500])
def test_matches_brute_force_with_a_hot_key(spark, monkeypatch, size):
    # Tiny position buckets make intervals span many buckets.
    monkeypatch.setattr(B, "POSITION_BUCKET", 64)
    rnd = random.Random(size)
    keys = [rnd.randint(1, 200) for _ in range(2000)] + [7] * 700 + [None] * 5
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    plan = B.batch_cuts(df, "k", size)
    got = sorted(tuple(r) for r in plan.batches.collect())
    assert got == brute_force(keys, size)
    per_batch = dict(B.assign_batches(df, "k", plan).groupBy("batch_number").count().collect())
    assert per_batch == {n: c for n, _, c in got}


def test_start_is_exclusive_and_end_inclusive(spark):
    df = spark.createDataFrame([(k,) for k in [1, 1, 1, 2, 3, 4, 5]], "k long")
    got = sorted(tuple(r) for r in B.batch_cuts(df, "k", 10, start=3, end=4).batches.collect())
    assert got == [(1, 4, 1)]


def test_batches_of_many_rows_match_the_expected_sql(spark, sf001):
    import os

    import duckdb
    from pyspark.sql import functions as F

    from keel.jobs.lifecycle import BATCH_PLAN_SQL

    # Sixty copies of every row make several batches of 100,000 and many
    # keys tied at each cut.
    path = os.path.join(sf001, "order_events.parquet")
    events = spark.read.parquet(path).select("order_id").withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(60))))
    got = [tuple(r) for r in B.batch_cuts(events, "order_id", 100000).batches.orderBy("batch_number").collect()]
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_events AS SELECT order_id FROM read_parquet('{path}'), range(60)")
    want = con.execute(BATCH_PLAN_SQL + " ORDER BY batch_number").fetchall()
    assert len(want) > 2 and got == want


def test_the_search_for_cuts_leaves_out_keys_where_none_can_fall(spark):
    rnd = random.Random(3)
    keys = [k for k in range(6000) for _ in range(rnd.randint(1, 3))]
    counted = spark.createDataFrame(sorted(Counter(keys).items()), "k long, cnt long")
    summed, total, largest = B._prefix_sums(counted, "k", 4)
    assert (total, largest) == (len(keys), 3)
    possible = {r["k"] for r in B._possible_cuts(summed, 1000, largest).collect()}
    cuts = {k for _, k, n in brute_force(keys, 1000) if n >= 1000}
    assert cuts <= possible and len(possible) < 300
