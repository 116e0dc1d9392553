"""Edge cases of the column functions, filters, joins and sorts, on small frames built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.functions import cast_category, cast_integer, concat_label, parse_timestamp, to_day, to_month, truncate_to_day
from farebox.operators.relational import (
    drop_zero_keep_null,
    filter_date_range,
    filter_nonzero,
    orphan_keys,
    route_rows,
    sort_by_keys,
)


def values(df, col):
    return [r[col] for r in df.collect()]


def test_zero_passenger_filter_keeps_unknown(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (None,)], "p double")
    assert sorted(values(drop_zero_keep_null(df, "p"), "p"), key=lambda v: (v is None, v)) == [1.0, None]


def test_nonzero_filter_drops_null(spark):
    df = spark.createDataFrame([(0.0,), (-5.0,), (1.0,), (None,)], "f double")
    assert sorted(values(filter_nonzero(df, "f"), "f")) == [-5.0, 1.0]


def test_date_range_counts_whole_end_day(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 31, 23, 59, 59, 999999),), (dt.datetime(2024, 2, 1),)],
                               "ts timestamp_ntz")
    kept = values(filter_date_range(df, "ts", "2024-01-01", "2024-01-31"), "ts")
    assert kept == [dt.datetime(2024, 1, 31, 23, 59, 59, 999999)]


def test_date_range_on_month_partitions_keeps_rest_of_month(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 20, 8),), (dt.datetime(2024, 1, 5, 8),)], "ts timestamp_ntz")
    df = df.withColumn("pickup_month", to_month("ts"))
    kept = values(filter_date_range(df, "ts", "2024-01-15", "2024-01-31", "pickup_month", "month"), "ts")
    assert kept == [dt.datetime(2024, 1, 20, 8)]


def test_label_treats_null_part_as_empty(spark):
    df = spark.createDataFrame([(None, "a"), ("b", None), ("b ", "Élan")], "borough string, zone string")
    assert values(df.select(concat_label("borough", "zone").alias("l")), "l") == [" / a", "b / ", "b  / Élan"]


def test_integer_cast_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.5,), (2.5,), (-2.5,), (None,)], "x double")
    assert values(df.select(cast_integer("x").alias("y")), "y") == [2, 3, -3, None]


def test_category_cast_has_no_decimal_point(spark):
    df = spark.createDataFrame([(1.0,), (None,)], "x double")
    assert values(df.select(cast_category("x").alias("y")), "y") == ["1", None]


def test_timestamp_parse_keeps_wall_time_and_rejects_garbage(spark):
    df = spark.createDataFrame([("2021-03-14 02:30:00",), (None,)], "t string")
    assert values(df.select(parse_timestamp("t").alias("ts")), "ts") == [dt.datetime(2021, 3, 14, 2, 30), None]
    with pytest.raises(Exception):
        spark.createDataFrame([("x",)], "t string").select(parse_timestamp("t")).collect()


def test_day_columns_keep_wall_clock_day(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 50),)], "ts timestamp_ntz")
    row = df.select(truncate_to_day("ts").alias("start"), to_day("ts").alias("day")).first()
    assert row["start"] == dt.datetime(2024, 1, 1) and row["day"] == dt.date(2024, 1, 1)
    assert dict(df.select(truncate_to_day("ts").alias("s")).dtypes)["s"] == "timestamp_ntz"


def test_not_in_null_rules(spark):
    fact = spark.createDataFrame([(1,), (9,), (None,)], "k long")
    def run(dim_rows):
        dim = spark.createDataFrame(dim_rows, "id long")
        return sorted(values(orphan_keys(fact, "k", dim, "id"), "k"), key=lambda v: (v is None, v))
    assert run([(1,)]) == [9]
    assert run([(1,), (None,)]) == []
    assert run([]) == [1, 9, None]


def test_sort_puts_nulls_last(spark):
    df = spark.createDataFrame([(2,), (None,), (1,)], "k long")
    assert values(sort_by_keys(df, "k"), "k") == [1, 2, None]


def test_route_null_condition_takes_false_branch(spark):
    df = spark.createDataFrame([(50.0,), (None,), (3.0,)], "d double")
    out = df.select(route_rows(F.col("d") > 30, F.lit("long"), F.lit("short")).alias("r"))
    assert values(out, "r") == ["long", "short", "short"]
