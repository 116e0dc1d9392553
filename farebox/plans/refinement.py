"""Refining trips: both services cleaned and summed up together, late months applied, files without unwanted columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import concat_label
from farebox.operators.layout import empty_partition, parquet_sink, replace_partitions, with_partition_column
from farebox.operators.relational import drop_columns
from farebox.plans.raw_files import colour_lines
from farebox.schemas import TRIP_KEY
from farebox.session import cut_lineage, new_run_dir, read_table
from farebox.sources.csv_lines import parsed_once

SERVICES = {"yellow": "tpep", "green": "lpep"}  # each service's prefix of its timestamp columns
MONEY = ("fare_amount", "tip_amount", "total_amount")


def unify_service(trips: DataFrame, service: str) -> DataFrame:
    """One service's trips under the common column names, copies of a trip once."""
    prefix = SERVICES[service]
    renamed = trips.withColumnsRenamed({f"{prefix}_{end}_datetime": f"{end}_datetime" for end in ("pickup", "dropoff")})
    return renamed.dropDuplicates([TRIP_KEY]).select(F.lit(service).alias("service"), "*")


def route_to_layer(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips with their ``layer``: silver if pickup and drop-off are both in the lookup, else quarantine, also for null codes."""
    keys = zones.select(F.col("location_id").alias("_zone")).where("_zone IS NOT NULL").distinct()
    for end in ("PU", "DO"):
        role = keys.select(F.col("_zone").alias(f"_{end}"))
        trips = trips.join(role, trips[f"{end}LocationID"] == role[f"_{end}"], "left")
    known = F.col("_PU").isNotNull() & F.col("_DO").isNotNull()
    return trips.withColumn("layer", F.when(known, "silver").otherwise("quarantine")).drop("_PU", "_DO")


def monthly_zone_revenue(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and money per service, pickup month and pickup zone, summed up before the zone's name is looked up."""
    sums = silver.groupBy("service", F.trunc(F.col("pickup_datetime").cast("date"), "month").alias("pickup_month"), "PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), *[F.round(F.sum(c), 2).alias(c) for c in MONEY])
    names = zones.groupBy(F.col("location_id").alias("PULocationID")).agg(F.min(concat_label("borough", "zone")).alias("pickup_zone"))
    return sums.join(names, "PULocationID").select("service", "pickup_month", "PULocationID", "pickup_zone", "trips", *MONEY)


def refine_trips_bronze_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per pickup zone of both services, refined through three tables of the lake.

    Bronze holds the trips as delivered, silver both services under one schema
    without copies, gold the sums.  Trips without known zones go to a quarantine
    beside silver, written in the same pass.
    """
    root = new_run_dir(spark, "refinement")
    zones = read_table(spark, tables_dir, "taxi_zones")
    for service in SERVICES:
        read_table(spark, tables_dir, f"{service}_trips").write.parquet(f"{root}/bronze/{service}")
    unified = [unify_service(spark.read.parquet(f"{root}/bronze/{service}"), service) for service in SERVICES]
    routed = route_to_layer(unified[0].unionByName(unified[1], allowMissingColumns=True), zones)
    routed.write.partitionBy("layer").parquet(f"{root}/refined")
    silver = spark.read.parquet(f"{root}/refined").where("layer = 'silver'")
    monthly_zone_revenue(silver, zones).write.parquet(f"{root}/gold")
    return spark.read.parquet(f"{root}/gold")


REFINE_TRIPS_BRONZE_TO_GOLD_SQL = """
WITH both_services AS (
    SELECT DISTINCT 'yellow' AS service, trip_id, tpep_pickup_datetime AS picked_up, PULocationID, DOLocationID, fare_amount, tip_amount, total_amount
    FROM yellow_trips
    UNION ALL
    SELECT DISTINCT 'green', trip_id, lpep_pickup_datetime, PULocationID, DOLocationID, fare_amount, tip_amount, total_amount FROM green_trips
),
zones AS (SELECT location_id, min(coalesce(borough, '') || ' / ' || coalesce(zone, '')) AS pickup_zone FROM taxi_zones GROUP BY 1)
SELECT service, CAST(date_trunc('month', picked_up) AS DATE) AS pickup_month, PULocationID, pickup_zone, count(*) AS trips,
       round(sum(fare_amount), 2) AS fare_amount, round(sum(tip_amount), 2) AS tip_amount, round(sum(total_amount), 2) AS total_amount
FROM both_services JOIN zones ON PULocationID = location_id
WHERE DOLocationID IN (SELECT location_id FROM zones WHERE location_id IS NOT NULL)
GROUP BY ALL
"""


def route_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles of the minutes, and the median price, of every route between two zones.

    Copies of a trip count once; trips without a drop-off zone or a positive
    duration are left out.  The quartiles are values that occur.  They come from
    counts per distinct second and cent, summed in the tasks before the
    shuffle, so a busy route costs no more than its distinct values.
    """
    trips = read_table(spark, tables_dir, "yellow_trips").select(
        TRIP_KEY, "PULocationID", "DOLocationID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "total_amount").dropDuplicates([TRIP_KEY])
    seconds = F.expr("timestampdiff(MICROSECOND, tpep_pickup_datetime, tpep_dropoff_datetime)") / 1e6
    timed = trips.where("DOLocationID IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime").withColumn("minutes", seconds / 60)
    share = lambda of, column: F.expr(f"percentile_disc({of}) WITHIN GROUP (ORDER BY {column})")
    return timed.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"), share(0.25, "minutes").alias("minutes_q1"), share(0.5, "minutes").alias("minutes_median"),
        share(0.75, "minutes").alias("minutes_q3"), share(0.5, "total_amount").alias("total_median"))


ROUTE_TRAVEL_TIMES_SQL = """
WITH trips AS (
    SELECT DISTINCT trip_id, PULocationID, DOLocationID, total_amount,
           date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 1e6 / 60 AS minutes
    FROM yellow_trips WHERE DOLocationID IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime
)
SELECT PULocationID, DOLocationID, count(*) AS trips, quantile_disc(minutes, 0.25) AS minutes_q1, quantile_disc(minutes, 0.5) AS minutes_median,
       quantile_disc(minutes, 0.75) AS minutes_q3, quantile_disc(total_amount, 0.5) AS total_median
FROM trips GROUP BY ALL
"""


def apply_file_to_days(table_path: str, delivered: DataFrame, source_file: str) -> None:
    """Put a file's rows into the day partitions of a table, in place of those it already has from that file.

    Only the days that the file has, or had, rows for are written again.  Their
    new contents are kept in the shared folder first, since they come from the partitions that they replace.
    """
    spark = delivered.sparkSession
    table = spark.read.parquet(table_path)
    from_file = F.col("source_file").eqNullSafe(source_file)
    touched = delivered.select("pickup_date").union(table.where(from_file).select("pickup_date")).distinct().withColumnRenamed("pickup_date", "_day")
    others = table.where(~from_file).join(touched, table["pickup_date"].eqNullSafe(touched["_day"]), "left_semi")
    contents = cut_lineage(others.unionByName(delivered))
    filled = contents.select("pickup_date").distinct()
    emptied = touched.join(filled, F.col("_day").eqNullSafe(F.col("pickup_date")), "left_anti").collect()  # some days of one file
    replace_partitions(contents, table_path, ("pickup_date",))
    for row in emptied:
        empty_partition(contents, table_path, {"pickup_date": row["_day"] or "__HIVE_DEFAULT_PARTITION__"})


def apply_month_to_day_table(spark: SparkSession, tables_dir: str, source_file: str = "yellow_tripdata_2024-03.csv.gz") -> DataFrame:
    """Rows per day before and after a new monthly file is applied to the day-partitioned trips."""
    path = f"{new_run_dir(spark, 'day_table')}/trips"
    trips = with_partition_column(read_table(spark, tables_dir, "yellow_trips"), "tpep_pickup_datetime", "day", "pickup_date")
    from_file = F.col("source_file").eqNullSafe(source_file)
    trips.where(~from_file).repartitionByRange("pickup_date", TRIP_KEY).write.partitionBy("pickup_date").parquet(path)
    before = cut_lineage(spark.read.parquet(path).groupBy("pickup_date").agg(F.count(F.lit(1)).alias("n")))
    apply_file_to_days(path, trips.where(from_file), source_file)
    after = spark.read.parquet(path).groupBy("pickup_date").agg(F.count_if(from_file).alias("rows_added"), F.count(F.lit(1)).alias("rows_after"))
    joined = after.join(before.withColumnRenamed("pickup_date", "_day"), F.col("pickup_date").eqNullSafe(F.col("_day")), "left")
    return joined.select("pickup_date", F.coalesce("n", F.lit(0)).alias("rows_before"), "rows_added", "rows_after")


APPLY_MONTH_TO_DAY_TABLE_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) FILTER (source_file IS DISTINCT FROM 'yellow_tripdata_2024-03.csv.gz') AS rows_before,
       count(*) FILTER (source_file = 'yellow_tripdata_2024-03.csv.gz') AS rows_added, count(*) AS rows_after
FROM yellow_trips GROUP BY 1
"""


def convert_lines_without(lines: DataFrame, folder: str, positions: tuple[int, ...]) -> DataFrame:
    """Trip lines as gzip Parquet without the columns at ``positions``; malformed lines go to a quarantine, judged on all columns."""
    with parsed_once(lines) as parsed:
        parquet_sink(drop_columns(parsed.rows, *[parsed.rows.columns[p] for p in positions]), f"{folder}/trips")
        parsed.malformed.write.parquet(f"{folder}/quarantine")
    return lines.sparkSession.read.parquet(f"{folder}/trips")


def convert_trips_dropping_columns(spark: SparkSession, tables_dir: str, positions: tuple[int, ...] = (6,)) -> DataFrame:
    """The yellow trip files as Parquet without the store-and-forward flag, whose mixed types nobody needs."""
    return convert_lines_without(colour_lines(spark, tables_dir, "yellow"), new_run_dir(spark, "narrow"), positions)
