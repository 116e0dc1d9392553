"""Strict reads, single downloads and repeatable lake loads, on small files made here."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from farebox.plans.lake import backfill_lines_to_lake, read_lake
from farebox.session import new_run_dir
from farebox.sources.fetch import fetch_manifest
from tests.test_fetch import TRIP, YELLOW_HEADER
from tests.test_streams import local, write_file


def numbered(spark, **files):
    rows = [(f"yellow_tripdata_2024-{m[1:]}.csv.gz", i, line) for m, lines in files.items() for i, line in enumerate([YELLOW_HEADER, *lines])]
    return spark.createDataFrame(rows, "file_name string, line_number long, line string")


def test_lake_rerun_changes_nothing_and_clears_a_month_without_valid_rows(spark):
    root = new_run_dir(spark, "rerun")
    load = lambda **files: backfill_lines_to_lake(numbered(spark, **files), f"{root}/lake", f"{root}/quarantine")
    counts = lambda: (dict(read_lake(spark, f"{root}/lake").groupBy("month").count().collect()), spark.read.parquet(f"{root}/quarantine").count())
    for _ in range(2):
        load(m01=[TRIP.format(m=1), "cut,short"], m02=[TRIP.format(m=2)] * 2)
        assert counts() == ({1: 1, 2: 2}, 1)
    load(m02=["cut,short", "cut"])
    assert counts() == ({1: 1}, 3)
    load(m01=[TRIP.format(m=1)])
    assert counts() == ({1: 1}, 2)


def test_results_are_read_again_without_another_download(spark):
    root = local(new_run_dir(spark, "once"))
    source = write_file(f"{root}/site", "a.csv.gz", ["a", "1"])
    results = fetch_manifest(spark.createDataFrame([(f"file://{source}", "a.csv.gz")], "url string, file_name string"), f"{root}/landing")
    assert results.first()["fetched_at"] == results.collect()[0]["fetched_at"]
    with pytest.raises(ValueError, match="plain path"):
        fetch_manifest(results, "hdfs://store/landing")
