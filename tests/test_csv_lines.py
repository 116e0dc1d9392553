"""Parsing raw trip CSV lines: hand-made odd lines, and a brute-force check over a whole table."""

from __future__ import annotations

import datetime as dt
import os
import re

from farebox.plans import lake, raw_files
from farebox.schemas import csv_type
from farebox.session import kept
from farebox.sources.csv_lines import parse_trip_lines
from farebox.sources.inference import infer_types, mixed_type_audit
from tests.conftest import duck

HEADER = "VendorID,tpep_pickup_datetime,passenger_count,store_and_fwd_flag,PULocationID"


def lines_frame(spark, rows, name="yellow_tripdata_2024-01.csv.gz"):
    return spark.createDataFrame([(name, i, text) for i, text in enumerate(rows)], "file_name string, line_number long, line string")


def test_odd_lines_are_loaded_or_quarantined(spark):
    rows = [
        HEADER,
        "1,2024-01-05 10:00:00,1,N,007",            # zero-padded code
        "2,2024-01-05 10:00:00,1.0,Y,7\r",          # trailing carriage return
        "",                                          # blank line
        "1,2024/01/05 10:00:00,1,N,7",              # malformed timestamp
        "1,2024-01-05 10:00:00,1",                   # cut short
        "1.0,2024-01-05 10:00:00,1,N,7",             # decimal in an integer column
        "2,,,,",                                     # every value missing
        "1,2024-02-30 10:00:00,1,N,7",              # impossible date
    ]
    parsed = parse_trip_lines(lines_frame(spark, rows))
    good = sorted(parsed.rows.collect(), key=lambda r: (r["VendorID"], r["PULocationID"] is None))
    assert [(r["VendorID"], r["PULocationID"], r["passenger_count"]) for r in good] == [(1, 7, 1.0), (2, 7, 1.0), (2, None, None)]
    assert good[0]["tpep_pickup_datetime"] == dt.datetime(2024, 1, 5, 10)
    bad = {r["line_number"]: r["reason"] for r in parsed.malformed.collect()}
    assert bad == {4: "bad_value", 5: "field_count", 6: "bad_value", 8: "bad_value"}


def test_overrides_keep_code_text(spark):
    rows = [HEADER, "1,2024-01-05 10:00:00,1,N,007"]
    parsed = parse_trip_lines(lines_frame(spark, rows), overrides={4: "string"})
    assert parsed.rows.first()["PULocationID"] == "007"


def _brute_force(rows):
    headers = {f: line.rstrip("\r") for f, n, line in rows if n == 0}
    patterns = {"long": r"-?[0-9]+", "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
                "timestamp_ntz": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "string": r"[^,]*"}

    def ok(value, kind):
        if value is None or kind == "string":
            return True
        if not re.fullmatch(patterns[kind], value):
            return False
        if kind == "timestamp_ntz":
            try:
                dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                return False
        return True

    bad, good = [], 0
    for f, n, line in rows:
        text = line[:-1] if line.endswith("\r") else line
        if n == 0 or text.strip() == "":
            continue
        names = headers[f].split(",")
        fields = text.split(",")
        if len(fields) != len(names):
            bad.append((f, n, "field_count", line))
        elif not all(ok(v if v != "" else None, csv_type(c)) for v, c in zip(fields, names)):
            bad.append((f, n, "bad_value", line))
        else:
            good += 1
    return sorted(bad), good


def test_parser_matches_brute_force(spark, medium):
    rows = duck(medium).execute("SELECT file_name, line_number, line FROM trip_csv_lines").fetchall()
    bad, good = _brute_force(rows)
    parsed = parse_trip_lines(raw_files.raw_lines(spark, medium))
    assert sorted(tuple(r) for r in parsed.malformed.collect()) == bad
    assert parsed.rows.count() == good


def test_inference_and_audit_kinds(spark):
    rows = ["a,b,c", "1,1,x", "1.5,2,", "N,3,", ",,"]
    lines = lines_frame(spark, rows)
    types = {r["column"]: (r["spark_type"], r["sql_type"]) for r in infer_types(lines, "a,b,c").collect()}
    assert types == {"a": ("string", "TEXT"), "b": ("long", "BIGINT"), "c": ("string", "TEXT")}
    audit = {r["column"]: (r["nulls"], r["integers"], r["floats"], r["texts"]) for r in mixed_type_audit(lines).collect()}
    assert audit["a"] == (1, 1, 1, 1)


def test_union_of_months_reads_counts_as_double(spark, medium):
    union = raw_files.union_monthly_files(spark, medium)
    assert dict(union.dtypes)["passenger_count"] == "double"
    assert union.count() == raw_files.read_csv_with_type_overrides(spark, medium).count()


def test_parser_matches_brute_force_on_random_lines(spark):
    import random

    rng = random.Random(11)
    header = "VendorID,tpep_pickup_datetime,passenger_count,store_and_fwd_flag,PULocationID,fare_amount"

    def field(kind):
        roll = rng.random()
        if roll < 0.08:
            return ""
        if roll < 0.12:  # deliberately broken values, made up for the test
            return rng.choice(["x", "1.0.0", "2024/01/05 10:00:00", " 7", "1e", "-", "2024-02-30 10:00:00", "+"])
        if kind == "long":
            return rng.choice(["1", "-3", "007", "42", "1.0"])
        if kind == "double":
            return rng.choice(["1", "2.5", "-0.75", ".5", "3.", "1e3", "12.34"])
        if kind == "timestamp_ntz":
            return f"2024-0{rng.randint(1, 3)}-{rng.randint(1, 28):02d} {rng.randint(0, 23):02d}:{rng.randint(0, 59):02d}:00"
        return rng.choice(["N", "Y", "", "é"])

    kinds = [csv_type(c) for c in header.split(",")]
    rows = [("f.csv", 0, header)]
    for n in range(1, 3000):
        fields = [field(k) for k in kinds]
        if rng.random() < 0.05:
            fields = fields[: rng.randint(1, len(fields) - 1)]
        elif rng.random() < 0.03:
            fields.append("extra")
        text = ",".join(fields)
        if rng.random() < 0.03:
            text = ""
        elif rng.random() < 0.05:
            text += "\r"
        rows.append(("f.csv", n, text))
    bad, good = _brute_force(rows)
    lines = spark.createDataFrame(rows, "file_name string, line_number long, line string")
    parsed = parse_trip_lines(lines)
    assert sorted(tuple(r) for r in parsed.malformed.collect()) == bad
    assert parsed.rows.count() == good


def test_a_month_without_a_file_has_no_rows(spark, small):
    assert lake.convert_month_to_parquet(spark, small, month=12).count() == 0
