"""A feed of changes applied to a small day table; all trips are made up for the test."""

from __future__ import annotations

import datetime as dt
import glob

from farebox.plans.corrections import apply_changes
from farebox.session import new_run_dir
from tests.test_streams import local

TABLE = "trip_id long, payment_type long, pickup_date date"
FEED = f"{TABLE}, change int, deleted boolean"


def day(n: int) -> dt.date:
    return dt.date(2024, 3, n)


def test_last_change_counts_and_only_days_that_differ_are_written(spark):
    path = f"{new_run_dir(spark, 'corrections_test')}/t"
    first = [(1, 1, day(1)), (2, 1, day(1)), (3, 1, day(2)), (4, 1, day(3)), (5, 1, None), (None, 1, day(1)), (None, 1, day(3)), (9, 1, day(5))]
    spark.createDataFrame(first, TABLE).write.partitionBy("pickup_date").parquet(path)
    feed = [
        (1, 2, day(1), 1, False), (1, 3, day(2), 2, False),    # moves to another day
        (3, 1, day(2), 7, False),                              # as it is already
        (4, 1, day(3), 2, True), (4, 2, day(3), 1, False),     # cancelled, whatever came before
        (6, 1, None, 1, False), (7, 1, day(4), 1, False),      # new, one without a day
        (8, 1, day(5), 1, True), (None, 9, day(5), 1, False),  # unknown, and without a trip
    ]
    changes = spark.createDataFrame(feed + feed[::-1], FEED)
    read = lambda: sorted(map(tuple, spark.read.parquet(path).select("trip_id", "payment_type", "pickup_date").collect()), key=repr)
    files = lambda n: sorted(glob.glob(f"{local(path)}/pickup_date={day(n)}/*.parquet"))
    untouched = files(5)
    assert apply_changes(path, changes) == 5
    expected = sorted([(1, 3, day(2)), (2, 1, day(1)), (3, 1, day(2)), (5, 1, None), (6, 1, None), (7, 1, day(4)), (9, 1, day(5)),
                       (None, 1, day(1)), (None, 1, day(3))], key=repr)
    assert read() == expected and files(5) == untouched
    assert all(f.endswith(".snappy.parquet") for n in range(1, 6) for f in files(n))  # as the table was written
    before = [files(n) for n in range(1, 6)]
    assert apply_changes(path, changes) == 0
    assert read() == expected and [files(n) for n in range(1, 6)] == before
    assert apply_changes(path, spark.createDataFrame([(7, None, None, 3, True)], "trip_id long, payment_type long, pickup_date date, change int, deleted boolean")) == 1
    assert read() == [r for r in expected if r[0] != 7]
