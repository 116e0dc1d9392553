"""Request parsing, late requests, differing headers and missing months; all bodies are made up for the test."""

from __future__ import annotations
from farebox.plans.lake import backfill_months_to_lake
from farebox.plans.raw_files import union_monthly_files


def test_months_without_a_file_give_no_rows(spark, small):
    assert backfill_months_to_lake(spark, small, months=[7]).count() == 0


def test_union_keeps_columns_of_any_month_and_text_as_it_is(spark, tmp_path):
    header = "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,store_and_fwd_flag"
    rows = [("yellow_tripdata_2024-01.csv.gz", header, "1,2024-01-01 00:00:00,2024-01-01 00:10:00,007"),
            ("yellow_tripdata_2024-02.csv.gz", f"{header},tip_amount", "2,2024-02-01 00:00:00,2024-02-01 00:10:00,N,1.25")]
    lines = [(name, i, line) for name, *texts in rows for i, line in enumerate(texts)]
    spark.createDataFrame(lines, "file_name string, line_number long, line string").write.parquet(f"{tmp_path}/trip_csv_lines.parquet")
    found = {(r.VendorID, r.store_and_fwd_flag, r.tip_amount) for r in union_monthly_files(spark, str(tmp_path)).collect()}
    assert found == {(1, "007", None), (2, "N", 1.25)}
