"""Warehouse jobs: external and managed trip tables, day/month partitioned and clustered
layouts, partition statistics, and the range queries that compare layouts.

Table files go below a fresh folder of the shared root (see
:func:`farebox.session.new_run_dir`); catalog names point at them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators.indexing import with_row_index
from farebox.operators.layout import (
    append_table,
    create_namespace,
    ctas,
    ctas_clustered,
    ctas_partitioned,
    replace_table,
)
from farebox.operators.relational import filter_date_range, filter_equals
from farebox.operators.summaries import count_trips, partition_stats
from farebox.session import new_run_dir, read_table, table_path
from farebox.sources.tables import external_table, table_scan

PICKUP = "tpep_pickup_datetime"
RANGE_START = dt.date(2024, 1, 1)
RANGE_END = dt.date(2024, 3, 31)
RANGE_LOCATION = 1


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "yellow_trips")


def register_external_trip_table(spark: SparkSession, tables_dir: str, name: str = "trips_external",
                                 pattern: str | None = None) -> DataFrame:
    """Name the Parquet trip files as a table, copying nothing, and read it back.

    Registering again replaces the definition; the files are never touched.
    """
    pattern = pattern or table_path(tables_dir, "yellow_trips")
    return external_table(spark, name, pattern)


def _namespace(spark: SparkSession, namespace: str) -> None:
    if not spark.catalog.databaseExists(namespace):
        create_namespace(spark, namespace, f"{new_run_dir(spark, 'namespace')}/{namespace}.db")


def copy_trip_table(spark: SparkSession, tables_dir: str, namespace: str = "trip_warehouse",
                    table: str = "trips_copy") -> DataFrame:
    """Create or replace an unpartitioned managed copy of the trips inside a namespace."""
    _namespace(spark, namespace)
    return ctas(trips(spark, tables_dir), f"{namespace}.{table}")


def create_empty_trip_table(spark: SparkSession, tables_dir: str, namespace: str = "trip_warehouse",
                            table: str = "trips_loaded") -> DataFrame:
    """Drop and recreate an empty table with the trips' columns and types."""
    _namespace(spark, namespace)
    return replace_table(trips(spark, tables_dir), f"{namespace}.{table}")


def append_trip_rows(spark: SparkSession, tables_dir: str, namespace: str = "trip_warehouse",
                     table: str = "trips_appended", times: int = 2) -> DataFrame:
    """Start from an empty trips table and append the trips ``times`` times, keeping duplicates."""
    _namespace(spark, namespace)
    name = f"{namespace}.{table}"
    replace_table(trips(spark, tables_dir), name)
    for _ in range(times):
        append_table(trips(spark, tables_dir), name)
    return table_scan(spark, name)


def number_trip_rows(spark: SparkSession, tables_dir: str, order_by: str = "trip_id") -> DataFrame:
    """Every trip with a gapless zero-based index in ``order_by`` order."""
    return with_row_index(trips(spark, tables_dir), order_by)


def build_day_partitioned(spark: SparkSession, source: DataFrame, path: str, name: str | None = None) -> DataFrame:
    """Write ``source`` partitioned by pickup day at ``path``; optionally name it in the catalog."""
    ctas_partitioned(source, path, PICKUP, "day", "pickup_date")
    return external_table(spark, name, path) if name else spark.read.parquet(path)


def build_month_partitioned(spark: SparkSession, source: DataFrame, path: str, name: str | None = None) -> DataFrame:
    """Write ``source`` partitioned by pickup month at ``path``; optionally name it in the catalog."""
    ctas_partitioned(source, path, PICKUP, "month", "pickup_month")
    return external_table(spark, name, path) if name else spark.read.parquet(path)


def build_clustered(spark: SparkSession, source: DataFrame, path: str, name: str | None = None) -> DataFrame:
    """Write ``source`` by pickup day, clustered by pickup zone; optionally name it in the catalog."""
    ctas_clustered(source, path, PICKUP, "PULocationID", "pickup_date")
    return external_table(spark, name, path) if name else spark.read.parquet(path)


def build_day_partitioned_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips written partitioned by pickup day, read back."""
    path = f"{new_run_dir(spark, 'trips_partitioned')}/trips_partitioned"
    return build_day_partitioned(spark, trips(spark, tables_dir), path, "trips_partitioned")


def build_month_partitioned_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips written partitioned by the first day of the pickup month, read back."""
    path = f"{new_run_dir(spark, 'trips_by_month')}/trips_by_month"
    return build_month_partitioned(spark, trips(spark, tables_dir), path, "trips_by_month")


def build_clustered_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips partitioned by pickup day with files clustered by pickup zone, read back."""
    path = f"{new_run_dir(spark, 'trips_clustered')}/trips_clustered"
    return build_clustered(spark, trips(spark, tables_dir), path, "trips_clustered")


def rows_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in each day partition of the day-partitioned trips, largest first."""
    path = f"{new_run_dir(spark, 'trips_partitioned')}/trips_partitioned"
    table = build_day_partitioned(spark, trips(spark, tables_dir), path, "trips_partitioned")
    return partition_stats(table, "pickup_date", "trips_partitioned", "yyyyMMdd")


def rows_per_month_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in each month partition of the month-partitioned trips, largest first."""
    path = f"{new_run_dir(spark, 'trips_by_month')}/trips_by_month"
    table = build_month_partitioned(spark, trips(spark, tables_dir), path, "trips_by_month")
    return partition_stats(table, "pickup_month", "trips_by_month", "yyyyMM")


ROWS_PER_PARTITION_SQL = """
SELECT strftime(CAST(tpep_pickup_datetime AS DATE), '%Y%m%d') AS partition_id, 'trips_partitioned' AS table_name,
       count(*) AS total_rows
FROM yellow_trips GROUP BY 1 ORDER BY total_rows DESC, partition_id
"""

ROWS_PER_MONTH_PARTITION_SQL = """
SELECT strftime(tpep_pickup_datetime, '%Y%m') AS partition_id, 'trips_by_month' AS table_name, count(*) AS total_rows
FROM yellow_trips GROUP BY 1 ORDER BY total_rows DESC, partition_id
"""


def zone_trips_in_range(table: DataFrame, start=RANGE_START, end=RANGE_END, location: int = RANGE_LOCATION,
                        partition_col: str | None = None, grain: str = "day") -> DataFrame:
    """Trips picked up in one zone on days from ``start`` to ``end``, on any layout."""
    in_range = filter_date_range(table, PICKUP, start, end, partition_col, grain)
    return count_trips(filter_equals(in_range, PULocationID=location))


def count_zone_trips_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of trips from zone 1 picked up between 2024-01-01 and 2024-03-31."""
    return zone_trips_in_range(trips(spark, tables_dir))


COUNT_ZONE_TRIPS_IN_RANGE_SQL = """
SELECT count(*) AS trips FROM yellow_trips
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31' AND PULocationID = 1
"""


def vendors_in_range(table: DataFrame, start, end, partition_col: str | None = None) -> DataFrame:
    return filter_date_range(table, PICKUP, start, end, partition_col).select("VendorID").distinct()


def distinct_vendors_in_range(spark: SparkSession, tables_dir: str, start=dt.date(2024, 1, 1),
                              end=dt.date(2024, 1, 31)) -> DataFrame:
    """Distinct vendors with pickups from ``start`` to ``end``, both days in full."""
    return vendors_in_range(trips(spark, tables_dir), start, end)


DISTINCT_VENDORS_IN_RANGE_SQL = """
SELECT DISTINCT VendorID FROM yellow_trips
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
"""


COMPARE_LAYOUT_COUNTS_SQL = """
WITH c AS (""" + COUNT_ZONE_TRIPS_IN_RANGE_SQL + """)
SELECT layout, trips, true AS agrees FROM c, (VALUES ('plain'), ('partitioned'), ('clustered')) v(layout)
"""


def _layouts(spark: SparkSession, tables_dir: str) -> dict[str, tuple[DataFrame, str | None]]:
    root = new_run_dir(spark, "layouts")
    source = trips(spark, tables_dir)
    plain_path = f"{root}/trips_plain"
    source.write.mode("overwrite").parquet(plain_path)
    return {
        "plain": (spark.read.parquet(plain_path), None),
        "partitioned": (build_day_partitioned(spark, source, f"{root}/trips_partitioned"), "pickup_date"),
        "clustered": (build_clustered(spark, source, f"{root}/trips_clustered"), "pickup_date"),
    }


def compare_layout_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone-range trip count on the plain, day-partitioned and clustered tables, and whether they agree."""
    parts = []
    for name, (table, partition_col) in _layouts(spark, tables_dir).items():
        parts.append(zone_trips_in_range(table, partition_col=partition_col).select(F.lit(name).alias("layout"), "trips"))
    counts = parts[0].unionByName(parts[1]).unionByName(parts[2])
    everything = Window.partitionBy(F.lit(0))
    agree = F.min("trips").over(everything) == F.max("trips").over(everything)
    return counts.select("layout", "trips", agree.alias("agrees"))


def layout_scan_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes each layout reads for the zone-range count, from the scan's own metrics.

    The count runs once per layout; the Parquet scan node of its executed
    plan reports how many files survived partition pruning and their size,
    and how many rows the scan returned after row-group skipping.
    """
    results = []
    for name, (table, partition_col) in _layouts(spark, tables_dir).items():
        query = zone_trips_in_range(table, partition_col=partition_col)
        trips_found = query.collect()[0]["trips"]
        files, size, rows = _scan_metrics(query)
        results.append((name, trips_found, files, size, rows))
    return spark.createDataFrame(results, "layout string, trips long, files_read long, bytes_read long, rows_scanned long")


def _scan_metrics(df: DataFrame) -> tuple[int, int, int]:
    plan = df._jdf.queryExecution().executedPlan()
    files = size = rows = 0
    stack = [plan]
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
            continue
        if name.endswith("QueryStage"):
            stack.append(node.plan())
            continue
        if name.startswith("Scan parquet"):
            metrics = node.metrics()
            files += _metric(metrics, "numFiles")
            size += _metric(metrics, "filesSize")
            rows += _metric(metrics, "numOutputRows")
        children = node.children()
        for i in range(children.size()):
            stack.append(children.apply(i))
    return files, size, rows


def _metric(metrics, key: str) -> int:
    return int(metrics.apply(key).value()) if metrics.contains(key) else 0
