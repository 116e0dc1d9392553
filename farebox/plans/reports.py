"""Trip reports: zone labels, orphan zones, daily and per-zone drop-off summaries.

Each job takes a session and the folder holding the trip tables and returns
a lazy DataFrame.  The ``*_SQL`` constants state the same results in plain
SQL over tables of the same names; the test suite runs them in DuckDB and
compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.columns import concat_label, to_day, to_month, truncate_to_day
from farebox.operators.relational import (
    drop_zero_keep_null,
    join_zones,
    join_zones_implicit,
    orphan_keys,
    preview,
    route_rows,
    sort_by_keys,
    sort_by_measure,
)
from farebox.operators.summaries import daily_summary, daily_zone_summary, profile_table, row_count, zero_value_audit
from farebox.session import read_table


def trips_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "yellow_trips")


def zones_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "taxi_zones")


def dropoff_zone_report(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Valid trips per drop-off day and zone, with the zone's label.

    Valid trips have a passenger count other than 0 (unknown counts stay).
    The trips are aggregated first and only the small per-day-and-zone result
    meets the zone lookup, so the inner join that drops unknown and null
    zones costs nothing at scale.
    """
    valid = drop_zero_keep_null(trips, "passenger_count")
    summary = daily_zone_summary(valid, count_name="trips")
    labels = zones.select(F.col("location_id"), concat_label("borough", "zone").alias("dropoff_zone"))
    return (
        summary.join(labels, summary["DOLocationID"] == labels["location_id"], "inner")
        .select("day", "DOLocationID", "dropoff_zone", "trips", "max_total_amount", "max_passenger_count")
    )


def dropoff_day_zone_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each drop-off day and zone: valid trips, the largest total and the largest party."""
    return dropoff_zone_report(trips_table(spark, tables_dir), zones_table(spark, tables_dir))


DROPOFF_DAY_ZONE_REPORT_SQL = """
SELECT CAST(t.tpep_dropoff_datetime AS DATE) AS day, t.DOLocationID,
       concat(coalesce(z.borough, ''), ' / ', coalesce(z.zone, '')) AS dropoff_zone,
       count(*) AS trips, max(t.total_amount) AS max_total_amount, max(t.passenger_count) AS max_passenger_count
FROM yellow_trips t JOIN taxi_zones z ON t.DOLocationID = z.location_id
WHERE t.passenger_count IS DISTINCT FROM 0
GROUP BY 1, 2, 3
"""


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of trip rows, repeated rows counted each time."""
    return row_count(trips_table(spark, tables_dir), "rows")


COUNT_ROWS_SQL = "SELECT count(*) AS rows FROM yellow_trips"


def trips_with_zone_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip with pickup and drop-off zone labels, via the two-role zone join."""
    joined = join_zones(trips_table(spark, tables_dir), zones_table(spark, tables_dir))
    return joined.select("trip_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "total_amount",
                         "pickup_location", "dropoff_location")


def trips_with_zone_names_comma_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same rows as :func:`trips_with_zone_names`, written as a comma join."""
    return join_zones_implicit(trips_table(spark, tables_dir), zones_table(spark, tables_dir))


TRIPS_WITH_ZONE_NAMES_SQL = """
SELECT t.trip_id, t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.total_amount,
       concat(coalesce(zpu.borough, ''), ' / ', coalesce(zpu.zone, '')) AS pickup_location,
       concat(coalesce(zdo.borough, ''), ' / ', coalesce(zdo.zone, '')) AS dropoff_location
FROM yellow_trips t
JOIN taxi_zones zpu ON t.PULocationID = zpu.location_id
JOIN taxi_zones zdo ON t.DOLocationID = zdo.location_id
"""


def orphan_dropoff_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose drop-off zone is NOT IN the zone lookup, with SQL null rules."""
    orphans = orphan_keys(trips_table(spark, tables_dir), "DOLocationID", zones_table(spark, tables_dir), "location_id")
    return orphans.select("trip_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "total_amount",
                          "DOLocationID", "PULocationID")


ORPHAN_DROPOFF_ZONES_SQL = """
SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, total_amount, DOLocationID, PULocationID
FROM yellow_trips
WHERE DOLocationID NOT IN (SELECT location_id FROM taxi_zones)
"""


def dropoff_day_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip's drop-off day as a midnight timestamp and as a date."""
    return trips_table(spark, tables_dir).select(
        "trip_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "total_amount",
        truncate_to_day("tpep_dropoff_datetime").alias("dropoff_day_start"),
        to_day("tpep_dropoff_datetime").alias("dropoff_date"),
    )


DROPOFF_DAY_COLUMNS_SQL = """
SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, total_amount,
       CAST(date_trunc('day', tpep_dropoff_datetime) AS TIMESTAMP) AS dropoff_day_start,
       CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date
FROM yellow_trips
"""


def daily_dropoff_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off day: trips, largest total and largest party, busiest days first."""
    return sort_by_measure(daily_summary(trips_table(spark, tables_dir)), "count", "day")


DAILY_DROPOFF_SUMMARY_SQL = """
SELECT CAST(tpep_dropoff_datetime AS DATE) AS day, count(*) AS count,
       max(total_amount) AS max_total_amount, max(passenger_count) AS max_passenger_count
FROM yellow_trips GROUP BY 1 ORDER BY count DESC, day
"""


def daily_dropoff_zone_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off day and zone code: trips, largest total and largest party."""
    return sort_by_keys(daily_zone_summary(trips_table(spark, tables_dir)), "day", "DOLocationID")


DAILY_DROPOFF_ZONE_SUMMARY_SQL = """
SELECT CAST(tpep_dropoff_datetime AS DATE) AS day, DOLocationID, count(*) AS count,
       max(total_amount) AS max_total_amount, max(passenger_count) AS max_passenger_count
FROM yellow_trips GROUP BY 1, 2 ORDER BY day, DOLocationID NULLS LAST
"""


def preview_earliest_trips(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` trips by pickup time, then trip id: a reproducible look at the data."""
    return preview(trips_table(spark, tables_dir), n, [F.col("tpep_pickup_datetime").asc(), F.col("trip_id").asc()])


PREVIEW_EARLIEST_TRIPS_SQL = "SELECT * FROM yellow_trips ORDER BY tpep_pickup_datetime, trip_id LIMIT 100"


def route_trips_by_distance(spark: SparkSession, tables_dir: str, threshold: float = 30.0) -> DataFrame:
    """Each trip sent to the 'long' or 'short' branch by ``trip_distance > threshold``."""
    trips = trips_table(spark, tables_dir)
    route = route_rows(F.col("trip_distance") > F.lit(threshold), F.lit("long"), F.lit("short"))
    return trips.select("trip_id", "trip_distance", route.alias("route"))


ROUTE_TRIPS_BY_DISTANCE_SQL = """
SELECT trip_id, trip_distance, CASE WHEN trip_distance > 30 THEN 'long' ELSE 'short' END AS route FROM yellow_trips
"""


def rows_outside_file_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose pickup month differs from the month named in their source file."""
    trips = trips_table(spark, tables_dir)
    file_month = F.to_date(F.concat(F.regexp_extract("source_file", r"_(\d{4}-\d{2})\.csv", 1), F.lit("-01")))
    return (
        trips.groupBy("source_file", to_month("tpep_pickup_datetime").alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("file_month", file_month)
        .where(F.col("pickup_month") != F.col("file_month"))
        .select("source_file", "pickup_month", "file_month", "rows")
    )


ROWS_OUTSIDE_FILE_MONTH_SQL = """
SELECT source_file, pickup_month, file_month, count(*) AS rows FROM (
  SELECT source_file, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month,
         CAST(regexp_extract(source_file, '_(\\d{4}-\\d{2})\\.csv', 1) || '-01' AS DATE) AS file_month
  FROM yellow_trips) t
WHERE pickup_month <> file_month
GROUP BY 1, 2, 3
"""


def audit_zero_values(spark: SparkSession, tables_dir: str, column: str = "passenger_count") -> DataFrame:
    """Zeros and nulls of a column before and after removing zero-passenger trips."""
    return zero_value_audit(trips_table(spark, tables_dir), column)


AUDIT_ZERO_VALUES_SQL = """
SELECT count(*) AS rows_before,
       count(*) FILTER (WHERE passenger_count = 0) AS zeros_before,
       count(*) FILTER (WHERE passenger_count IS NULL) AS nulls_before,
       count(*) FILTER (WHERE passenger_count IS DISTINCT FROM 0) AS rows_after,
       0::BIGINT AS zeros_after,
       count(*) FILTER (WHERE passenger_count IS NULL) AS nulls_after
FROM yellow_trips
"""


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each column's type and the row count of the trips without zero-passenger rows."""
    return profile_table(drop_zero_keep_null(trips_table(spark, tables_dir), "passenger_count"))


def green_as_trips(green: DataFrame) -> DataFrame:
    """Green trips under the yellow column names the reports use."""
    return (green.withColumnRenamed("lpep_pickup_datetime", "tpep_pickup_datetime")
            .withColumnRenamed("lpep_dropoff_datetime", "tpep_dropoff_datetime"))


def green_dropoff_day_zone_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drop-off day and zone report over the booked street-hail (green) trips."""
    green = green_as_trips(read_table(spark, tables_dir, "green_trips"))
    return dropoff_zone_report(green, zones_table(spark, tables_dir))


GREEN_DROPOFF_DAY_ZONE_REPORT_SQL = """
SELECT CAST(t.lpep_dropoff_datetime AS DATE) AS day, t.DOLocationID,
       concat(coalesce(z.borough, ''), ' / ', coalesce(z.zone, '')) AS dropoff_zone,
       count(*) AS trips, max(t.total_amount) AS max_total_amount, max(t.passenger_count) AS max_passenger_count
FROM green_trips t JOIN taxi_zones z ON t.DOLocationID = z.location_id
WHERE t.passenger_count IS DISTINCT FROM 0
GROUP BY 1, 2, 3
"""


def pickup_zone_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup zone with their share of all trips, busiest first, to size hot keys.

    The zone counts come from one partial aggregation; the total is their
    sum over the (small) per-zone result, so the trips are read once.
    """
    trips = trips_table(spark, tables_dir)
    per_zone = trips.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips"))
    everything = Window.partitionBy(F.lit(0))
    labels = zones_table(spark, tables_dir).select(
        F.col("location_id").alias("PULocationID"), concat_label("borough", "zone").alias("pickup_zone"))
    return (per_zone.join(labels, "PULocationID", "left")
            .select("PULocationID", "pickup_zone", "trips",
                    (F.col("trips") / F.sum("trips").over(everything)).alias("share"))
            .orderBy(F.col("trips").desc(), F.col("PULocationID").asc()))


PICKUP_ZONE_SKEW_SQL = """
SELECT t.PULocationID, concat(coalesce(z.borough, ''), ' / ', coalesce(z.zone, '')) AS pickup_zone, t.trips,
       t.trips / sum(t.trips) OVER () AS share
FROM (SELECT PULocationID, count(*) AS trips FROM yellow_trips GROUP BY 1) t
LEFT JOIN taxi_zones z ON z.location_id = t.PULocationID
"""
