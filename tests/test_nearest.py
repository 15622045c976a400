"""Matching captures in time, on made-up captures."""

import datetime as dt

import duckdb

from keel.operators.nearest import rows_near, rows_near_sql

DAY = dt.datetime(2026, 1, 5, 12)


def _at(minutes):
    return DAY + dt.timedelta(minutes=minutes)


def test_each_capture_gets_the_nearest_within_an_hour(spark):
    # Captures at 0 and 20 minutes, one alone at 200, and one on another server.
    table = [("a", _at(0), "x0"), ("a", _at(0), "y0"), ("a", _at(20), "x20"), ("a", _at(200), "x200"), ("b", _at(10), "b10")]
    expected = {-60: ["x0", "y0"], -61: [], 9: ["x0", "y0"], 10: ["x0", "y0"], 11: ["x20"], 80: ["x20"], 81: [], 139: [], 140: ["x200"],
                260: ["x200"], 261: []}
    moments = [("a", _at(m)) for m in expected] * 2 + [("c", _at(0))]
    rows = spark.createDataFrame(table, "source_server string, captured_at timestamp_ntz, name string")
    near = spark.createDataFrame(moments, "source_server string, captured_at timestamp_ntz")
    found = sorted((r["captured_at"], r["name"]) for r in rows_near(rows, near).collect())
    assert found == sorted((_at(m), name) for m, names in expected.items() for name in names)
    con = duckdb.connect()
    con.register("rows_table", rows.toPandas())
    con.register("near_table", near.toPandas())
    stated = con.execute("SELECT captured_at, name FROM " + rows_near_sql("rows_table", "near_table")).fetchall()
    assert sorted(stated) == found
