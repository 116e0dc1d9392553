"""Late months applied to day partitions, and conversion without unwanted columns, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from farebox.plans.refinement import apply_file_to_days, convert_lines_without
from farebox.session import new_run_dir


def test_applying_a_file_again_changes_nothing_and_a_shorter_one_replaces_it(spark):
    path = f"{new_run_dir(spark, 'apply_test')}/t"
    day = lambda n: dt.date(2024, 3, n)
    frame = lambda rows: spark.createDataFrame(rows, "trip_id long, source_file string, pickup_date date")
    frame([(1, "feb", day(1)), (2, "feb", day(2)), (3, None, day(1))]).write.partitionBy("pickup_date").parquet(path)
    read = lambda: sorted((r["trip_id"], r["source_file"], r["pickup_date"]) for r in spark.read.parquet(path).collect())
    march = [(4, "mar", day(1)), (4, "mar", day(1)), (5, "mar", day(3))]
    for _ in range(2):
        apply_file_to_days(path, frame(march), "mar")
        assert read() == [(1, "feb", day(1)), (2, "feb", day(2)), (3, None, day(1)), *march]
    apply_file_to_days(path, frame(march[:1]), "mar")
    assert [r for r in read() if r[1] == "mar"] == march[:1]


def test_dropped_column_still_decides_which_lines_are_malformed(spark):
    rows = ["VendorID,passenger_count,store_and_fwd_flag,PULocationID", "1,2,N,007", "1,2,N,007", "2,,,5", "", "1,2,3", "x,1,N,1"]
    lines = spark.createDataFrame([("yellow_tripdata_2024-01.csv.gz", i, t) for i, t in enumerate(rows)], "file_name string, line_number long, line string")
    folder = new_run_dir(spark, "narrow_test")
    kept = convert_lines_without(lines, folder, (2,))
    assert kept.columns == ["VendorID", "passenger_count", "PULocationID"]
    assert sorted(map(tuple, kept.collect()), key=repr) == [(1, 2.0, 7), (1, 2.0, 7), (2, None, 5)]
    assert spark.read.parquet(f"{folder}/quarantine").count() == 2
