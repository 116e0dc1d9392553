"""Cab flows, peaks and zone history on small made-up trips, against plain Python."""

from __future__ import annotations

import datetime as dt

import pytest

from farebox.ml.history import zone_history
from farebox.plans.demand import cab_shares, peaks_per_day, rank_zones_by_cab_flow

START = dt.datetime(2024, 3, 1)
TRIPS = "trip_id long, PULocationID long, pickup timestamp_ntz, dropoff timestamp_ntz, tip_amount double"


def at(**time) -> dt.datetime:
    return START + dt.timedelta(**time)


def test_cab_shares_equal_a_long_walk():
    flows, zones = [(1, 2, 30), (2, 2, 1), (2, 3, 3), (3, 1, 5), (5, 1, 1)], [1, 2, 3, 4, 5]
    share = dict.fromkeys(zones, 0.2)
    for _ in range(400):
        nxt = dict.fromkeys(zones, 0.0)
        for zone, s in share.items():
            begun = sum(n for a, _, n in flows if a == zone)
            for other in zones:
                nxt[other] += s * (0.15 if begun else 1) / len(zones)
            for a, b, n in flows:
                nxt[b] += 0.85 * s * n / begun if a == zone else 0
        share = nxt
    found = cab_shares(flows, zones)
    assert [s for _, s, _ in found] == pytest.approx([share[z] for z in zones], rel=1e-9)
    assert [p for _, _, p in found] == [0.75, 0.1, 0.125, 0.0, 0.025]
    assert cab_shares([], [7]) == [(7, 1.0, 0.0)] and cab_shares([], []) == []


def test_every_zone_of_the_lookup_has_a_share(spark, small):
    rows = rank_zones_by_cab_flow(spark, small).collect()
    assert len(rows) == 265 and all(r["cab_share"] > 0 for r in rows)
    assert sum(r["cab_share"] for r in rows) == pytest.approx(1) and sum(r["pickup_share"] for r in rows) == pytest.approx(1)


def test_peaks_include_days_that_a_trip_only_passes(spark):
    trips = [("a", at(hours=23), at(days=4)), ("a", at(hours=22), at(hours=23)), ("a", at(days=2, hours=1), at(days=2, hours=2)),
             ("a", at(days=2, hours=5), at(days=2, hours=6)), ("a", at(days=9), at(days=9)), ("b", at(days=1), at(hours=1)), ("b", at(days=1), at(days=1, hours=1))]
    rows = peaks_per_day(spark.createDataFrame(trips, "service string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")).collect()
    assert sorted((r["service"], r["day"].day, r["peak_trips"], r["peak_at"]) for r in rows) == [
        ("a", 1, 1, at(hours=22)), ("a", 2, 1, at(days=1)), ("a", 3, 2, at(days=2, hours=1)), ("a", 4, 1, at(days=3)), ("b", 2, 1, at(days=1))]


def test_history_counts_what_was_known_and_never_the_trip_itself(spark):
    trips = [
        (1, 7, at(hours=10), at(hours=11), 1.0), (2, 7, at(hours=11), at(hours=12), 2.5), (3, 7, at(hours=11), at(hours=9), -4.0),
        (4, 7, at(days=7, hours=11), at(days=7, hours=12), 1.0), (5, 8, at(hours=11), at(hours=12), None), (6, None, at(hours=11), at(hours=12), 1.0),
        (7, 8, at(hours=12), at(hours=13), 0.0), (8, None, at(hours=12, minutes=1), at(hours=13), 0.0), (9, 8, at(days=1), at(days=1), 3.0),
    ]
    rows = zone_history(spark.createDataFrame(trips, TRIPS)).collect()
    expected = {}
    for key, zone, t, end, tip in trips:
        others = [o for o in trips if o[0] != key and o[1] == zone]
        tips = [o[4] for o in others if o[4] is not None and t - dt.timedelta(days=7) <= o[3] < t]
        expected[key] = (sum(t - dt.timedelta(hours=1) <= o[2] < t for o in others), len(tips), round(sum(tips), 2) / len(tips) if tips else None)
    assert {r["trip_id"]: tuple(r)[1:] for r in rows} == expected
    assert expected[4] == (0, 2, 1.75) and expected[3][1] == 0


def test_history_of_trips_without_a_key_or_a_time(spark):
    """Trips made up for the test: they have no row of their own without a key or a pickup time, but others count what is known of them."""
    trips = [(None, 7, at(hours=10), at(hours=10, minutes=5), 2.0), (1, 7, None, at(hours=10, minutes=10), 4.0), (2, 7, at(hours=10, minutes=20), None, 8.0),
             (3, 7, at(hours=10, minutes=30), at(hours=11), None), (4, 7, at(hours=10, minutes=30), None, None)]
    rows = zone_history(spark.createDataFrame(trips, TRIPS)).collect()
    assert {r["trip_id"]: tuple(r)[1:] for r in rows} == {2: (1, None, None), 3: (2, 2, 3.0), 4: (2, 2, 3.0)}


def test_history_needs_no_join_of_trips(spark):
    """Only steps are sent: once to their zone and day, and as totals of these days."""
    plan = zone_history(spark.createDataFrame([], TRIPS))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 3
