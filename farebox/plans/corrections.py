"""Corrected, new and cancelled trips merged into the day-partitioned trips table, record by record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.layout import empty_partition, replace_partitions
from farebox.schemas import TRIP_KEY
from farebox.session import stored

DAY = "pickup_date"


def last_changes(feed: DataFrame) -> DataFrame:
    """The change with the highest number for every trip: ``trip_id``, ``deleted`` and the whole ``row``."""
    row = F.struct(*[c for c in feed.columns if c not in ("change", "deleted")])
    return feed.where(F.col(TRIP_KEY).isNotNull()).groupBy(TRIP_KEY).agg(F.max_by(F.struct("deleted", row.alias("row")), "change").alias("_last")).select(
        TRIP_KEY, "_last.*")


def apply_changes(table_path: str, feed: DataFrame) -> int:
    """Apply a feed of changes to a table partitioned by ``pickup_date``; returns the number of days written again.

    ``feed`` has the table's columns, the number of the ``change`` and whether the trip is ``deleted``.  Its order and repeated changes don't
    matter.  An upsert adds its trip or replaces it, also when the trip moves to another day.  Deleting an unknown trip does nothing, and changes without
    a ``trip_id`` are left out.

    The table is searched by trip, since a trip's old day is not in the feed.  Only days that then differ are written again, so a
    second application writes nothing.  Their new contents are stored first, since they come from the partitions that they replace.
    """
    spark = feed.sparkSession
    table = spark.read.parquet(table_path)
    columns = table.columns
    changes = stored(last_changes(feed.select(*columns, "change", "deleted")))
    present = table.select(TRIP_KEY, F.struct(*columns).alias("old"))
    met = changes.join(present, TRIP_KEY, "left").groupBy(TRIP_KEY).agg(
        F.first("deleted").alias("deleted"), F.first("row").alias("row"), F.count("old").alias("copies"), F.collect_set(F.when(F.col("old").isNotNull(), F.struct(f"old.{DAY}"))).alias("old_days"),
        F.count_if(F.col("old").isNull() | ~F.col("old").eqNullSafe(F.col("row"))).alias("different"))
    as_wanted = F.when(F.col("deleted"), F.col("copies") == 0).otherwise((F.col("copies") == 1) & (F.col("different") == 0))
    open_changes = stored(met.where(~as_wanted))
    new_day = F.filter(F.array(F.struct(f"row.{DAY}")), lambda _: ~F.col("deleted"))
    days = stored(open_changes.select(F.explode(F.concat("old_days", new_day)).alias("_d")).select(F.col(f"_d.{DAY}").alias("_day")).distinct())
    if days.isEmpty():
        return 0

    same_day = F.col(DAY).eqNullSafe(F.col("_day"))
    others = table.join(days, same_day, "left_semi").join(open_changes, TRIP_KEY, "left_anti")
    contents = stored(others.select(*columns).unionByName(open_changes.where("NOT deleted").select("row.*")))
    emptied = days.join(contents, same_day, "left_anti").collect()  # some days of one feed
    replace_partitions(contents.repartitionByRange(DAY, TRIP_KEY), table_path, (DAY,), "snappy")
    for row in emptied:
        empty_partition(contents, table_path, {DAY: row["_day"] or "__HIVE_DEFAULT_PARTITION__"})
    return days.count()


APPLY_TRIP_CORRECTIONS_SQL = """
WITH trips AS (SELECT DISTINCT * FROM yellow_trips),
changed AS (
    SELECT * REPLACE (4 AS payment_type, tpep_pickup_datetime + INTERVAL 1 DAY AS tpep_pickup_datetime, tpep_dropoff_datetime + INTERVAL 1 DAY AS tpep_dropoff_datetime)
    FROM trips WHERE source_file = 'yellow_tripdata_2024-03.csv.gz' AND trip_id % 5 = 0 AND trip_id % 15 <> 0
    UNION ALL
    SELECT * FROM trips WHERE source_file IS DISTINCT FROM 'yellow_tripdata_2024-03.csv.gz' OR trip_id % 5 <> 0)
SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM changed
"""
