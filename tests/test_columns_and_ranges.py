import datetime as dt

import pytest
from pyspark.sql import functions as F

from keel.functions.columns import (
    packed_date_time,
    packed_duration_seconds,
    packed_duration_text,
    pages_to_mb,
    quote_name,
    statement_slice,
)
from keel.operators.ranges import RangeSpec, assign_ranges, range_partition_assign


def test_statement_slice_by_utf16_offsets(spark):
    rows = [("SELECT 1; SELECT 2", 0, 14), ("SELECT 1; SELECT 2", 20, -1),
            ("😀 SELECT 3", 6, -1), (None, 0, -1)]
    df = spark.createDataFrame(rows, "t string, s int, e int")
    got = [r[0] for r in df.select(statement_slice("t", "s", "e")).collect()]
    # The emoji counts as two UTF-16 units, so unit 3 is where SELECT starts.
    assert got == ["SELECT 1", "SELECT 2", "SELECT 3", None]


def test_statement_slice_cutting_a_surrogate_pair(spark):
    # Offsets that split an emoji (two UTF-16 units) must not fail the decode.
    text = "ab😀cd😀"
    cases = [(2, 5, "b�"), (6, 9, "�c"), (4, 4, "�"), (4, 7, "😀"), (0, -1, text), (20, 30, "")]
    df = spark.createDataFrame([(text, s, e) for s, e, _ in cases], "t string, s int, e int")
    got = [r[0] for r in df.select(statement_slice("t", "s", "e")).collect()]
    assert got == [want for _, _, want in cases]


def test_packed_job_fields(spark):
    df = spark.createDataFrame([(13005, 20260102, 93000), (1000000, 20261340, 0), (None, None, None)],
                               "d int, rd int, rt int")
    got = df.select(packed_duration_text("d"), packed_duration_seconds("d"), packed_date_time("rd", "rt")).collect()
    assert got[0][0] == "01:30:05" and got[0][1] == 5405 and got[0][2] == dt.datetime(2026, 1, 2, 9, 30)
    assert got[1][0] == "100:00:00" and got[1][2] is None
    assert got[2] == (None, None, None)


def test_decimal_and_names(spark):
    df = spark.createDataFrame([(64, "a]b"), (1, None)], "p bigint, n string")
    got = df.select(pages_to_mb("p").cast("string"), quote_name("n")).collect()
    assert got[0] == ("0.50", "[a]]b]")
    assert got[1] == ("0.01", None)


def test_partition_numbers_with_null_key(spark):
    df = spark.createDataFrame([(None,), (9,), (10,), (19,), (20,)], "k int")
    got = [r.partition_number for r in assign_ranges(df, "k", [10, 20]).collect()]
    assert got == [1, 1, 2, 2, 3]


def test_month_boundaries_step_from_the_previous_one():
    spec = RangeSpec("d", "MONTH", dt.date(2024, 1, 31), dt.date(2024, 4, 30))
    assert spec.boundaries() == [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 29), dt.date(2024, 4, 29)]


def test_integer_boundaries_and_rejections(spark):
    assert RangeSpec("k", "INTEGER", 0, 25, 10).boundaries() == [0, 10, 20]
    with pytest.raises(ValueError):
        RangeSpec("k", "INTEGER", 5, 5)
    with pytest.raises(ValueError):
        RangeSpec("d", "INTEGER", dt.date(2024, 1, 1), dt.date(2024, 2, 1))
    df = spark.createDataFrame([(dt.date(2024, 1, 1),)], "d date")
    with pytest.raises(ValueError):
        range_partition_assign(df.withColumnRenamed("d", "k"), RangeSpec("k", "INTEGER", 0, 10))


def test_integer_closed_form_matches_the_case_tree(spark):
    spec = RangeSpec("k", "INTEGER", 0, 1000, 100)
    df = spark.range(-150, 1250, 7).select(F.col("id").alias("k"))
    closed = assign_ranges(df, "k", spec.boundaries(), spec)
    tree = assign_ranges(df, "k", spec.boundaries())  # no spec: the CASE tree
    assert sorted(closed.collect()) == sorted(tree.collect())
    row = closed.where("k = 158").first()
    assert (row.partition_number, row.lower_bound, row.upper_bound) == (3, 100, 200)
