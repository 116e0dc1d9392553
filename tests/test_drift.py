"""Requests compared with training rows, against shares and means worked out by hand; all values are made up for the test."""

from __future__ import annotations

from math import sqrt

import pytest

from farebox.ml.drift import compare_features

SCHEMA = "passenger_count double, trip_distance double, fare_amount double, tolls_amount double, PULocationID string, DOLocationID string, payment_type string, feature string"
TRAINING = [(1.0, 2.0, 5.0, None, "7", "1", "1", "x"), (3.0, 4.0, 5.0, None, "7", "007", "1", "x"), (None, 6.0, 5.0, None, None, "2", "2", "x"), (2.0, 8.0, 5.0, None, "8", "2", "2", "x")]
LIVE = [(None, 1.0, 6.0, 1.0, "7", "7", "3", "x"), (4.0, 1.0, None, None, None, "1", "3", "x")]


def found(spark, training, live):
    rows = compare_features(spark.createDataFrame(training, SCHEMA), spark.createDataFrame(live, SCHEMA)).collect()
    assert len(rows) == 7
    return {r.feature: tuple(r)[1:] for r in rows}


def test_features_equal_a_hand_calculation(spark):
    rows = found(spark, TRAINING, LIVE)
    assert rows["passenger_count"] == pytest.approx((0.25, 0.5, 2.0, 4.0, 2.0, None))
    assert rows["trip_distance"] == pytest.approx((0.0, 0.0, 5.0, 1.0, -4.0 / sqrt(20 / 3), None))
    assert rows["fare_amount"] == (0.0, 0.5, 5.0, 6.0, None, None)
    assert rows["tolls_amount"] == (1.0, 0.5, None, 1.0, None, None)
    assert rows["PULocationID"] == (0.25, 0.5, None, None, None, 0.25)
    assert rows["DOLocationID"] == (0.0, 0.0, None, None, None, 0.75)
    assert rows["payment_type"] == (0.0, 0.0, None, None, None, 1.0)


def test_sides_without_rows_leave_their_columns_empty(spark):
    assert found(spark, TRAINING, [])["PULocationID"] == (0.25, None, None, None, None, None)
    assert found(spark, [], LIVE)["trip_distance"] == (None, 0.0, None, 1.0, None, None)
    assert set(found(spark, [], []).values()) == {(None,) * 6}
