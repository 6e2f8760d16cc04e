"""Operators and column functions on small made-up rows, odd cases included."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from encore.functions import calendar_parts, epoch_ms_to_timestamp, lenient_int
from encore.functions import fill_null_int, sentinel_to_null, weekday_monday0
from encore.operators import constraints, relational
from encore.operators.keys import with_sequence
from encore.operators.sequences import with_previous


def test_lenient_int_keeps_every_digit(spark):
    cases = [("69", 69), ("69.0", 69), (" 69.9 ", 69), ("-0.5", 0), ("+5", 5), ("", None), ("abc", None),
             ("1e3", None), ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None),
             ("1234567890123456789.0", 1234567890123456789), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r.v for r in df.select(lenient_int("s").alias("v")).collect()]
    assert got == [v for _, v in cases]


def test_zero_fill_and_back(spark):
    df = spark.createDataFrame([(None,), (0,), (7,)], "v bigint")
    rows = df.select(fill_null_int(F.col("v")).alias("f")).select("f", sentinel_to_null(F.col("f")).alias("b")).collect()
    assert [(r.f, r.b) for r in rows] == [(0, None), (0, None), (7, 7)]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_calendar_parts_at_year_and_week_boundaries(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        ms = [1541894400000, 1541990217796, 1542499199999, 1546214400000, 1609459200000, 1672531200000]
        df = spark.createDataFrame([(m,) for m in ms], "ts bigint").select(epoch_ms_to_timestamp("ts").alias("t"))
        rows = df.select("t", *calendar_parts("t"), weekday_monday0("t").alias("mon0")).collect()
        assert [(r.hour, r.day, r.week, r.month, r.year, r.weekday, r.mon0) for r in rows] == [
            (0, 11, 45, 11, 2018, 0, 6), (2, 12, 46, 11, 2018, 1, 0), (23, 17, 46, 11, 2018, 6, 5),
            (0, 31, 1, 12, 2018, 1, 0), (0, 1, 53, 1, 2021, 5, 4), (0, 1, 52, 1, 2023, 0, 6)]
        assert rows[1].t == dt.datetime(2018, 11, 12, 2, 36, 57, 796000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")


def test_first_per_key_orders_with_nulls_last_and_ties(spark):
    rows = [(1, 10, "b", "x"), (1, 10, "a", None), (1, 9, "a", "z"), (2, None, "c", "y"), (2, 3, None, "w"),
            (3, 5, "q", "q"), (3, 5, "q", "q")]
    df = spark.createDataFrame(rows, "k int, ts bigint, n string, v string")
    got = sorted(map(tuple, relational.first_per_key(df, ["k"], [("ts", "desc"), ("n", "asc")]).collect()))
    assert got == [(1, 10, "a", None), (2, 3, None, "w"), (3, 5, "q", "q")]


def test_null_compare_folds_to_nothing(spark):
    df = spark.createDataFrame([(1,), (None,)], "u bigint")
    assert relational.filter_null_compare(df, "u").count() == 0
    assert relational.filter_not_null(df, "u").count() == 1
    plan = relational.filter_null_compare(df, "u")._jdf.queryExecution().optimizedPlan().toString()
    assert "LocalRelation <empty>" in plan or "Empty" in plan


def test_sequence_equals_global_row_number_with_a_hot_value(spark):
    rng = random.Random(5)
    # Made-up rows: a third share one time, with NULLs and exact duplicates.
    rows = [(1000 if i % 3 == 0 else rng.randrange(0, 5000), rng.choice([None, "a", "b"]), rng.randrange(3))
            for i in range(3000)]
    rows += [(None, "z", 1)] * 5 + rows[:20]
    df = spark.createDataFrame(rows, "t bigint, s string, x int")
    got = with_sequence(df, "id", ["t", "s", "x"], start=7, num_partitions=9)
    order = Window.orderBy(*[F.col(c).asc_nulls_last() for c in ["t", "s", "x"]])
    want = df.select((F.row_number().over(order) + 6).alias("id"), "t", "s", "x")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_previous_row_across_chunks_equals_plain_lag(spark):
    rng = random.Random(9)
    rows = [(rng.randrange(4), rng.randrange(0, 10 * 3_600_000), rng.choice(["free", "paid"])) for _ in range(2000)]
    df = spark.createDataFrame(rows, "u int, ts bigint, level string").distinct()
    got = with_previous(df, ["u"], "ts", ["ts", "level"], ["ts", "level"], chunk_ms=600_000).drop("_chunk")
    w = Window.partitionBy("u").orderBy("ts", "level")
    want = df.select("*", F.lag("ts").over(w).alias("_prev_ts"), F.lag("level").over(w).alias("_prev_level"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_violation_counts_and_guard(spark):
    df = spark.createDataFrame([(1, "F"), (None, "FM"), (3, None)], "id int, g string")
    rules = constraints.not_null_rules(["id", "g"]) + constraints.width_rules({"g": 1})
    got = {(r.column_name, r.rule): r.violations for r in constraints.violation_counts(df, "t", rules).collect()}
    assert got == {("id", "not_null"): 1, ("g", "not_null"): 1, ("g", "max_length"): 1}
    with pytest.raises(Exception, match="constraint violated"):
        constraints.guard(df, "t", ["id"], {"g": 1}).collect()
    assert constraints.guard(df.where("id = 1"), "t", ["id"], {"g": 1}).count() == 1


def test_crowded_leading_value_is_split_by_the_second_column(spark):
    rng = random.Random(2)
    # Made-up rows: a third of them share one time; user ids spread them out.
    rows = [(1000 if i % 3 == 0 else rng.randrange(0, 5000), rng.randrange(0, 10_000), "x") for i in range(6000)]
    df = spark.createDataFrame(rows, "t bigint, u bigint, s string")
    got = with_sequence(df, "id", ["t", "u", "s"], num_partitions=12)
    order = Window.orderBy(*[F.col(c).asc_nulls_last() for c in ["t", "u", "s"]])
    want = df.select((F.row_number().over(order) - 1).alias("id"), "t", "u", "s")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_split_crowded_value_keeps_nulls_of_the_second_column_last(spark):
    rng = random.Random(4)
    # Made-up rows: half share one time, some of them without a user id; other times may be NULL too.
    rows = [(500 if i % 2 == 0 else rng.choice([None, rng.randrange(0, 1000)]),
             None if i % 7 == 0 else rng.randrange(0, 300), i % 3) for i in range(4000)]
    df = spark.createDataFrame(rows, "t bigint, u bigint, x int")
    got = with_sequence(df, "id", ["t", "u", "x"], start=1, num_partitions=10)
    order = Window.orderBy(*[F.col(c).asc_nulls_last() for c in ["t", "u", "x"]])
    want = df.select(F.row_number().over(order).alias("id"), "t", "u", "x")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
