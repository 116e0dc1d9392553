"""Streaming trip reports: the per-day-and-zone summary and orphan drop-off zones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.summaries import daily_zone_summary


def trip_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Trip rows from Parquet files landing in ``landing``, in whatever order they come."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def summarise_stream(trips: DataFrame, target: str, checkpoint: str) -> None:
    """Keep the per drop-off day and zone summary in ``target`` current with the stream.

    The running aggregate lives in the checkpointed state store: one row
    per day and zone, so its size follows the calendar and the zone list,
    not the number of trips.  No watermark is set because late trips must
    still update old days.  Each batch rewrites the whole (small) summary,
    which makes a replayed batch harmless.
    """
    keep_current(daily_zone_summary(trips), target, checkpoint)


def hourly_borough_revenue(feeds: dict[str, tuple[DataFrame, str]], zones: DataFrame) -> DataFrame:
    """Trips and revenue per pickup hour and borough, over the feeds of several services together.

    ``feeds`` has each service's trips and the name of their pickup time.  Rows of a service with equal ``trip_id`` are one record and count once,
    however far apart they come.  Trips of unknown zones drop out, and a zone without a borough counts for null.
    Amounts are added as decimals, so the sums do not depend on the order of arrival.  The same code serves tables and streams.
    """
    narrow = [
        trips.select(F.lit(service).alias("service"), "trip_id", F.date_trunc("hour", pickup).cast("timestamp_ntz").alias("pickup_hour"),
                     F.col("PULocationID").alias("location_id"), F.col("total_amount").cast("decimal(20,6)").alias("amount"))
        for service, (trips, pickup) in feeds.items()
    ]
    records = reduce(DataFrame.unionByName, narrow).dropDuplicates(["service", "trip_id"])
    return records.join(zones.select("location_id", "borough"), "location_id").groupBy("pickup_hour", "borough").agg(
        F.count(F.lit(1)).alias("trips"), F.round(F.sum("amount"), 2).cast("double").alias("total_amount"))


def keep_current(summary: DataFrame, target: str, checkpoint: str) -> None:
    """Write the whole summary to ``target`` after each batch of its streams, until their input is used up.

    The checkpoint holds which records have been counted and the sums so far, so a later run goes on where
    this one stops, and a replayed batch writes the same summary again.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    query = (summary.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def orphan_zone_stream(trips: DataFrame, zones: DataFrame, key: str = "DOLocationID", zone_key: str = "location_id") -> DataFrame:
    """Streamed trips whose ``key`` is NOT IN the static zone lookup, with SQL null rules.

    The lookup is static, so its null and emptiness cases are settled once
    before the stream starts; the stream itself is a stateless anti join
    against the key set.
    """
    stats = zones.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(zone_key).isNull()).alias("nulls")).first()
    if stats["nulls"] > 0:
        return trips.where(F.lit(False))
    if stats["n"] == 0:
        return trips
    keys = zones.select(F.col(zone_key).alias("_zone_key")).distinct()
    return trips.where(F.col(key).isNotNull()).join(keys, F.col(key) == F.col("_zone_key"), "left_anti")


def append_stream(rows: DataFrame, target: str, checkpoint: str) -> None:
    """Append a stateless stream to Parquet files with exactly-once file-sink commits."""
    query = (rows.writeStream.format("parquet").outputMode("append").option("path", target)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


HOURLY_BOROUGH_REVENUE_SQL = """
WITH records AS (
    SELECT DISTINCT trip_id, 'yellow' AS service, tpep_pickup_datetime AS pickup, PULocationID, total_amount FROM yellow_trips
    UNION ALL
    SELECT DISTINCT trip_id, 'green', lpep_pickup_datetime, PULocationID, total_amount FROM green_trips)
SELECT date_trunc('hour', pickup) AS pickup_hour, borough, count(*) AS trips, CAST(round(sum(CAST(total_amount AS DECIMAL(20, 6))), 2) AS DOUBLE) AS total_amount
FROM records JOIN taxi_zones ON location_id = PULocationID GROUP BY ALL
"""
