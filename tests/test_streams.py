"""File sources and streams: line numbering over real files, restart safety, streaming summaries."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F
from farebox.operators.summaries import daily_zone_summary
from farebox.session import new_run_dir
from farebox.streaming.summaries import hourly_borough_revenue, keep_current, summarise_stream

HEADER = "VendorID,tpep_pickup_datetime,passenger_count,PULocationID"


def write_file(folder: str, name: str, lines: list[str]) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    data = "\n".join(lines) + "\n"
    if name.endswith(".gz"):
        with gzip.open(path, "wt") as f:
            f.write(data)
    else:
        with open(path, "w") as f:
            f.write(data)
    return path


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


@pytest.fixture
def small_pieces(spark):
    """Let little data count as enough for several tasks."""
    name = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set(name, "1k")
    yield
    spark.conf.unset(name)


def large_gzip_file(root: str) -> int:
    """One gzip file of trips made up for the test, with a malformed line; returns its well-formed lines."""
    lines = [f"{i % 3},2024-01-{1 + i % 28:02d} 10:{i % 60:02d}:00,{i % 7},{i}" for i in range(20000)]
    write_file(f"{root}/landing", "yellow_tripdata_2024-01.csv.gz", [HEADER, *lines, "1,bad,1,1"])
    return len(lines)


def test_streaming_summary_equals_batch(spark, small):
    root = new_run_dir(spark, "summary")
    trips = spark.read.parquet(f"{small}/yellow_trips.parquet")
    for k in range(3):
        trips.where(F.abs(F.xxhash64("trip_id")) % 3 == k).write.mode("overwrite").parquet(f"{root}/parts/{k}")
    schema = trips.schema
    summarise_stream(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
                     .option("recursiveFileLookup", "true").parquet(f"{root}/parts"), f"{root}/out", f"{root}/cp")
    got = sorted(map(tuple, spark.read.parquet(f"{root}/out").collect()), key=repr)
    expected = sorted(map(tuple, daily_zone_summary(trips).collect()), key=repr)
    assert got == expected


def test_zone_load_keeps_text_and_replaces_on_rerun(spark):
    from farebox.plans.ingest import load_zone_file
    folder = local(new_run_dir(spark, "zones"))
    # Zone rows made up for the test: a trailing blank, an accent, and missing names.
    write_file(folder, "zones.csv", ["LocationID,Borough,Zone,service_zone", "1,North ,Élan,Airports",
                                     "2,,Elan,", "3,Unknown,,"])
    first = sorted(map(tuple, load_zone_file(spark, folder, "zone_test").collect()))
    again = sorted(map(tuple, load_zone_file(spark, folder, "zone_test").collect()))
    assert first == again == [(1, "North ", "Élan", "Airports"), (2, None, "Elan", None), (3, "Unknown", None, None)]


def test_revenue_of_two_feeds_counts_copies_once_across_a_restart(spark):
    root = new_run_dir(spark, "revenue")
    schema = "trip_id long, pickup timestamp_ntz, PULocationID long, total_amount double"
    zones = spark.createDataFrame([(1, "North"), (2, "North"), (3, None)], "location_id long, borough string")
    at = lambda hour, minute=0: dt.datetime(2024, 1, 1, hour, minute)
    # Trips made up for the test: each service numbers its own, and an old hour comes last.
    first = {"yellow": [(1, at(9), 1, 0.1), (2, at(9, 59), 2, 0.2), (1, at(9), 1, 0.1)], "green": [(1, at(9, 30), 1, 5.0), (4, at(20), 3, 1.0)]}
    second = {"yellow": [(2, at(9, 59), 2, 0.2), (3, at(2), 9, 7.0), (5, at(2), None, 7.0), (6, at(2), 2, -1.0)], "green": [(4, at(20), 3, 1.0), (7, at(20), 3, 2.5)]}
    for landed in (first, second):
        for service, rows in landed.items():
            spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{root}/{service}")
        feeds = {s: (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/{s}"), "pickup") for s in landed}
        keep_current(hourly_borough_revenue(feeds, zones), f"{root}/out", f"{root}/checkpoint")
    expected = {(at(9), "North", 3, 5.3), (at(20), None, 2, 3.5), (at(2), "North", 1, -1.0)}
    assert set(map(tuple, spark.read.parquet(f"{root}/out").collect())) == expected
    batch = hourly_borough_revenue({s: (spark.read.parquet(f"{root}/{s}"), "pickup") for s in first}, zones)
    assert set(map(tuple, batch.collect())) == expected
