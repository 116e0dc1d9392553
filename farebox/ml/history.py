"""What was known about a trip's pickup zone when the trip began, as features without a look into the future."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.schemas import LABEL, TRIP_KEY
from farebox.session import new_run_dir, read_table

HOUR = 3_600_000_000  # microseconds
WEEK = 168 * HOUR
DAY = 24 * HOUR
TIP = "decimal(18,6)"  # of one tip, and of all tips that a zone knows at one time


def zone_history(trips: DataFrame) -> DataFrame:
    """Per trip: pickups of its zone in the hour before, and tips known from the week before.

    ``trips`` have a unique ``trip_id``, ``PULocationID``, ``pickup``, ``dropoff`` and ``tip_amount``.  Both spans include their start and not
    the trip's own pickup time.  A tip is known from the drop-off on.  A trip never counts itself.

    Every pickup enters its zone's count when it happens and leaves it an hour later.  Every tip enters at the drop-off and leaves a week later.
    The running sum of these steps at its own pickup time is what a trip asks for, so no trip meets the trips of its past.  The sums
    are taken day by day within a zone, and each day starts with a step that holds what the days before left, which spreads a busy zone
    over as many tasks as it has days.
    """
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    trips = trips.select(TRIP_KEY, F.col("PULocationID").alias("zone"), micros("pickup").alias("begin"), micros("dropoff").alias("end"),
                         F.col(LABEL).cast(TIP).alias("tip"))
    begin, end, tip = F.col("begin"), F.col("end"), F.col("tip")
    no_trip = F.lit(None).cast(trips.schema[TRIP_KEY].dataType)

    def step(moment: Column, pickups: int = 0, tips: Column = F.lit(0), tip: Column = F.lit(None).cast(TIP), trip: Column = no_trip) -> Column:
        return F.struct(moment.alias("moment"), F.lit(pickups).alias("pickups"), tips.alias("tips"), tip.alias("tip"), trip.alias(TRIP_KEY))

    # A drop-off noted before the pickup would make a trip's own tip known to it, so the pickup's step notes that tip, without counting it.
    own = tip.isNotNull() & (end < begin) & (end >= begin - WEEK)
    one = F.when(tip.isNotNull(), 1)
    steps = trips.select("zone", F.explode(F.array(
        step(begin, pickups=1, tips=F.when(own.isNotNull(), 0), tip=F.when(own, tip), trip=F.col(TRIP_KEY)), step(begin + HOUR, pickups=-1),
        step(end, tips=one, tip=tip), step(end + WEEK, tips=-one, tip=-tip))).alias("_s"))
    steps = steps.select("zone", "_s.*").where("moment IS NOT NULL").withColumn("day", F.floor(F.col("moment") / DAY))

    sums = {"pickups": F.sum("pickups"), "tips": F.sum("tips"), "tip": F.sum(F.when(F.col("tips") != 0, F.col("tip")))}
    earlier_days = Window.partitionBy("zone").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    left = {name: F.sum(name).over(earlier_days) for name in sums} | {"moment": (F.col("day") - 1) * DAY, TRIP_KEY: no_trip}  # before all steps of the day
    starts = steps.groupBy("zone", "day").agg(*[s.alias(name) for name, s in sums.items()]).withColumns(left).withColumn("tip", F.col("tip").cast(TIP))

    earlier_that_day = Window.partitionBy("zone", "day").orderBy("moment").rangeBetween(Window.unboundedPreceding, -1)
    so_far = {f"{name}_so_far": F.coalesce(s.over(earlier_that_day), F.lit(0)) for name, s in sums.items()}
    asked = steps.unionByName(starts).withColumns(so_far).where(F.col(TRIP_KEY).isNotNull())
    tips = F.col("tips_so_far") - F.when(F.col("tips").isNotNull(), F.col("tip").isNotNull().cast("long"))
    tipped = F.col("tip_so_far") - F.coalesce("tip", F.lit(0))
    return asked.select(TRIP_KEY, F.col("pickups_so_far").alias("pickups_last_hour"), tips.alias("tips_last_week"),
                        F.when(tips > 0, F.round(tipped, 2).cast("double") / tips).alias("mean_tip_last_week"))


def build_zone_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent demand and tips of the pickup zone for every trip of the tip model, stored as a feature table."""
    path = f"{new_run_dir(spark, 'zone_history')}/features"
    trips = read_table(spark, tables_dir, "yellow_trips").where("fare_amount <> 0").dropDuplicates([TRIP_KEY])
    named = trips.withColumnsRenamed({"tpep_pickup_datetime": "pickup", "tpep_dropoff_datetime": "dropoff"})
    zone_history(named).write.parquet(path)
    return spark.read.parquet(path)


BUILD_ZONE_HISTORY_FEATURES_SQL = """
WITH t AS (SELECT DISTINCT trip_id, PULocationID AS zone, tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b, CAST(tip_amount AS DECIMAL(18, 6)) AS tip
           FROM yellow_trips WHERE fare_amount <> 0),
hour AS (SELECT x.trip_id, count(*) AS n FROM t x JOIN t y ON x.zone = y.zone AND y.a >= x.a - INTERVAL 1 HOUR AND y.a < x.a GROUP BY 1),
week AS (SELECT x.trip_id, count(*) AS n, sum(y.tip) AS tips FROM t x JOIN t y ON x.zone = y.zone AND y.b >= x.a - INTERVAL 7 DAY AND y.b < x.a
         WHERE y.tip IS NOT NULL AND x.trip_id <> y.trip_id GROUP BY 1)
SELECT t.trip_id, coalesce(hour.n, 0) AS pickups_last_hour, coalesce(week.n, 0) AS tips_last_week, CAST(round(week.tips, 2) AS DOUBLE) / week.n AS mean_tip_last_week
FROM t LEFT JOIN hour USING (trip_id) LEFT JOIN week USING (trip_id)
"""
