"""The downloader and the end-to-end backfill runner, on files and ledgers made here."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from farebox.plans.lake import read_lake, run_backfills
from farebox.session import new_run_dir
from farebox.sources.fetch import fetch_manifest
from tests.test_streams import local, write_file

YELLOW_HEADER = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,"
                 "store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount,"
                 "tolls_amount,improvement_surcharge,total_amount,congestion_surcharge,airport_fee")
TRIP = "1,2024-0{m}-05 10:00:00,2024-0{m}-05 10:20:00,1,2.5,1,N,132,7,1,12.5,0,0.5,2,0,1,16,2.5,0"


def test_missing_source_fails_after_retries_without_partial_file(spark):
    root = local(new_run_dir(spark, "fetch"))
    source = write_file(f"{root}/site", "a.csv.gz", [YELLOW_HEADER, TRIP.format(m=1)])
    manifest = spark.createDataFrame([(f"file://{source}", "a.csv.gz"), (f"file://{root}/site/missing.csv.gz", "missing.csv.gz")],
                                     "url string, file_name string")
    results = {os.path.basename(r["url"]): r
               for r in fetch_manifest(manifest, f"{root}/landing", retries=3, backoff=0.0).collect()}
    assert results["a.csv.gz"]["status"] == "ok" and results["a.csv.gz"]["attempts"] == 1
    assert os.path.getsize(f"{root}/landing/a.csv.gz") == results["a.csv.gz"]["bytes"]
    missing = results["missing.csv.gz"]
    assert missing["status"].startswith("failed") and missing["attempts"] == 4 and missing["path"] is None
    assert sorted(os.listdir(f"{root}/landing")) == ["a.csv.gz"]


def test_backfill_runner_skips_fresh_files_and_loads_the_rest(spark):
    root = local(new_run_dir(spark, "runner"))
    site = f"{root}/site"
    for m in (1, 2):
        write_file(site, f"yellow_tripdata_2024-0{m}.csv.gz", [YELLOW_HEADER, TRIP.format(m=m), TRIP.format(m=m)])
    manifest = spark.createDataFrame(
        [(f"file://{site}/yellow_tripdata_2024-0{m}.csv.gz", "yellow", 2024, m, f"yellow_tripdata_2024-0{m}.csv.gz")
         for m in (1, 2, 3)], "url string, colour string, year long, month long, file_name string")
    as_of = dt.datetime(2024, 5, 1)
    attempts = spark.createDataFrame([(f"file://{site}/yellow_tripdata_2024-02.csv.gz", as_of - dt.timedelta(hours=2), 200, None)],
                                     "url string, attempted_at timestamp_ntz, status_code long, error string")
    requests = spark.createDataFrame([(1, " Yellow", None, [1, 2, 3, 3, 13])], "run_id long, colour string, year long, months array<long>")
    report = {r["month"]: r["action"] for r in run_backfills(requests, manifest, attempts, f"{root}/lake", f"{root}/landing",
                                                               f"{root}/quarantine", as_of).collect()}
    assert report == {1: "loaded", 2: "fresh_skipped", 3: "fetch_failed"}
    lake = read_lake(spark, f"{root}/lake")
    assert lake.groupBy("month").count().collect() == [(1, 2)]
    assert lake.where(F.col("colour") == "yellow").count() == 2


def test_ledger_entries_continue_attempt_ids(spark):
    from farebox.plans.lake import append_fetch_results

    ledger = spark.createDataFrame(
        [(7, "u1", dt.datetime(2024, 1, 1), 1, 500, None, "HTTP 500"), (7, "u1", dt.datetime(2024, 1, 1), 1, 500, None, "HTTP 500")],
        "attempt_id long, url string, attempted_at timestamp_ntz, attempt long, status_code long, bytes_received long, error string")
    results = spark.createDataFrame(
        [("u2", "/x/u2", 10, 1, "ok", dt.datetime(2024, 5, 1)), ("u1", None, None, 4, "failed: gone", dt.datetime(2024, 5, 1))],
        "url string, path string, bytes long, attempts long, status string, fetched_at timestamp_ntz")
    out = append_fetch_results(results, ledger, f"{local(new_run_dir(spark, 'ledger'))}/ledger")
    new = sorted((r["attempt_id"], r["url"], r["status_code"], r["bytes_received"], r["error"])
                 for r in out.where("attempt_id > 7").collect())
    assert new == [(8, "u1", None, None, "failed: gone"), (9, "u2", 200, 10, None)]
    assert out.count() == 4 and out.schema == ledger.schema
