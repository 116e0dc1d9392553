"""Table sinks and layouts: replace and append, row index, external tables, backfill months."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from farebox.operators.indexing import with_row_index
from farebox.operators.layout import append_table, create_namespace, replace_table
from farebox.plans import lake, warehouse
from farebox.session import new_run_dir
from farebox.sources.tables import external_table, table_scan


def test_replace_then_append_twice_keeps_duplicates(spark):
    create_namespace(spark, "sink_tests", f"{new_run_dir(spark, 'tests')}/sink_tests.db")
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k long, v string")
    assert replace_table(df, "sink_tests.t").count() == 0
    append_table(df, "sink_tests.t")
    append_table(df, "sink_tests.t")
    assert sorted(spark.table("sink_tests.t").collect()) == sorted(df.collect() * 2)
    assert replace_table(df, "sink_tests.t").count() == 0


def test_row_index_is_gapless_and_ignores_partitioning(spark):
    rows = [(k % 7, f"r{k % 5}") for k in range(200)] + [(3, "r3")] * 70  # a hot key with many copies
    df = spark.createDataFrame(rows, "k long, v string")
    results = []
    for parts in (1, 8):
        indexed = with_row_index(df.repartition(parts), "k")
        got = sorted((r["index"], r["k"], r["v"]) for r in indexed.collect())
        assert [g[0] for g in got] == list(range(len(rows)))
        assert [g[1] for g in got] == sorted(r[0] for r in rows)
        results.append(sorted((g[0], g[1]) for g in got))
    assert results[0] == results[1]


def test_external_table_sees_files_added_later(spark):
    folder = new_run_dir(spark, "external")
    spark.range(3).write.parquet(f"{folder}/a")
    table = external_table(spark, "ext_test", f"{folder}/*")
    assert table.count() == 3
    spark.range(5).write.parquet(f"{folder}/b")
    assert table_scan(spark, "ext_test").count() == 8
    spark.range(2).write.parquet(f"{folder}/c")
    time.sleep(1.5)  # the test session's listings expire after a second
    assert spark.sql("SELECT count(*) FROM ext_test").first()[0] == 10
    spark.sql("DROP TABLE ext_test")
    assert os.path.exists(f"{folder}/a")


def test_layouts_agree_and_prune(spark, medium):
    counts = {r["layout"]: r for r in warehouse.compare_layout_counts(spark, medium).collect()}
    assert len({r["trips"] for r in counts.values()}) == 1 and all(r["agrees"] for r in counts.values())
    root = new_run_dir(spark, "prune")
    table = warehouse.build_day_partitioned(spark, warehouse.trips(spark, medium), f"{root}/t")
    plan = warehouse.zone_trips_in_range(table, dt.date(2024, 1, 1), dt.date(2024, 1, 31), partition_col="pickup_date")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in text


def test_clustered_files_cover_narrow_zone_ranges(spark, medium):
    root = new_run_dir(spark, "clustered")
    table = warehouse.build_clustered(spark, warehouse.trips(spark, medium), f"{root}/t")
    assert table.count() == warehouse.trips(spark, medium).count()
    place = F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    before = F.lag("PULocationID").over(Window.partitionBy("pickup_date").orderBy(place))
    steps = table.select("pickup_date", "PULocationID", before.alias("before")).where("before IS NOT NULL")
    assert steps.where("PULocationID < before").count() == 0  # zones rise through a day's files, so the files' ranges don't overlap
    assert steps.where("PULocationID > before").count() > 0


def test_backfill_replaces_only_requested_months(spark, medium):
    root = new_run_dir(spark, "backfill")
    lines = lake.raw_lines(spark, medium)
    def load(months):
        wanted = [lake.file_name("yellow", 2024, m) for m in months]
        lake.backfill_lines_to_lake(lines.where(F.col("file_name").isin(*wanted)), f"{root}/lake", f"{root}/q")
        return lake.read_lake(spark, f"{root}/lake")
    first = load([1, 2])
    january = sorted(map(tuple, first.where("month = 1").collect()))
    february_rows = first.where("month = 2").count()
    again = load([2])
    assert sorted(map(tuple, again.where("month = 1").collect())) == january
    assert again.where("month = 2").count() == february_rows
    late = again.where("month = 2").where(F.month("tpep_pickup_datetime") == 1).count()
    assert late > 0


def test_stale_sources_edges(spark):
    as_of = dt.datetime(2024, 5, 1)
    manifest = spark.createDataFrame([("u1",), ("u2",), ("u3",)], "url string")
    attempts = spark.createDataFrame([
        ("u1", as_of - dt.timedelta(hours=23), 200, None),
        ("u2", as_of - dt.timedelta(hours=25), 200, None),
        ("u3", as_of - dt.timedelta(hours=1), 500, "HTTP 500"),
        ("u1", as_of + dt.timedelta(hours=1), 200, None),
    ], "url string, attempted_at timestamp_ntz, status_code long, error string")
    got = {r["url"]: r["stale"] for r in lake.stale_sources(manifest, attempts, as_of, dt.timedelta(hours=24)).collect()}
    assert got == {"u1": False, "u2": True, "u3": True}


def test_every_lake_month_reconciles(spark, medium):
    rows = lake.lake_month_reconciliation(spark, medium).collect()
    assert rows and all(r["matches"] for r in rows)
    assert {r["colour"] for r in rows} == {"yellow", "green"}


def test_reruns_replace_instead_of_appending(spark, small):
    first = warehouse.copy_trip_table(spark, small).count()
    assert warehouse.copy_trip_table(spark, small).count() == first
    root = new_run_dir(spark, "rerun")
    source = warehouse.trips(spark, small)
    once = warehouse.build_clustered(spark, source, f"{root}/c", "rerun_clustered").count()
    assert warehouse.build_clustered(spark, source, f"{root}/c", "rerun_clustered").count() == once == source.count()
    assert warehouse.register_external_trip_table(spark, small, "rerun_external").count() == first
    assert warehouse.register_external_trip_table(spark, small, "rerun_external").count() == first


def test_scan_stats_show_pruning(spark, small):
    stats = {r["layout"]: r for r in warehouse.layout_scan_stats(spark, small).collect()}
    assert len({r["trips"] for r in stats.values()}) == 1
    assert stats["plain"]["files_read"] >= 1
    days = warehouse.trips(spark, small).select(F.to_date("tpep_pickup_datetime")).distinct().count()
    assert 0 < stats["partitioned"]["files_read"] < days
