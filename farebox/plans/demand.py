"""Where and when cabs are wanted: weekly forecasts, cabs in use at once, and where empty cabs gather."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.plans.refinement import SERVICES, unify_service
from farebox.schemas import TRIP_KEY
from farebox.session import read_table

WEEK_HOURS = 168


def both_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of both services under common column names, copies of a trip once."""
    yellow, green = (unify_service(read_table(spark, tables_dir, f"{service}_trips"), service) for service in SERVICES)
    return yellow.unionByName(green, allowMissingColumns=True)


def forecast_week(trips: DataFrame, zones: DataFrame, week_start: dt.datetime, weeks: int = 4) -> DataFrame:
    """Per zone and hour of the week from ``week_start``: the forecast and the trips that really began.

    The forecast is the mean of the same hour of the ``weeks`` weeks before, where an hour without trips counts as 0.
    Every zone has all 168 hours.  Trips are summed up per zone and hour of the week before anything is joined, so
    the join sees 168 rows a zone, however many trips there are.
    """
    start = F.lit(week_start).cast("timestamp_ntz")
    pickup = F.col("pickup_datetime")
    near = trips.where((pickup >= F.lit(week_start - dt.timedelta(weeks=weeks)).cast("timestamp_ntz"))
                       & (pickup < F.lit(week_start + dt.timedelta(weeks=1)).cast("timestamp_ntz")))
    hour = F.pmod(F.floor((F.unix_micros(pickup.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))) / 3_600_000_000), F.lit(WEEK_HOURS))
    counts = near.groupBy(F.col("PULocationID").alias("location_id"), hour.cast("int").alias("hour")).agg(
        F.count_if(pickup < start).alias("before"), F.count_if(pickup >= start).alias("trips"))
    grid = zones.where("location_id IS NOT NULL").select("location_id").distinct().withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))))
    return grid.join(counts, ["location_id", "hour"], "left").select(
        "location_id", (start + F.make_dt_interval(hours="hour")).alias("pickup_hour"),
        (F.coalesce("before", F.lit(0)) / F.lit(float(weeks))).alias("forecast"), F.coalesce("trips", F.lit(0)).alias("trips"))


def forecast_zone_demand(spark: SparkSession, tables_dir: str, week_start: dt.datetime = dt.datetime(2024, 3, 25)) -> DataFrame:
    """Forecast and real pickups of every zone for each hour of a week, both services together."""
    return forecast_week(both_services(spark, tables_dir), read_table(spark, tables_dir, "taxi_zones"), week_start)


FORECAST_ZONE_DEMAND_SQL = """
WITH pickups AS (
    SELECT DISTINCT 'yellow' AS service, trip_id, PULocationID AS zone, tpep_pickup_datetime AS t FROM yellow_trips
    UNION ALL SELECT DISTINCT 'green', trip_id, PULocationID, lpep_pickup_datetime FROM green_trips),
hourly AS (SELECT zone, date_trunc('hour', t) AS hour, count(*) AS n FROM pickups GROUP BY ALL),
hours AS (SELECT location_id, TIMESTAMP '2024-03-25' + to_hours(h) AS pickup_hour FROM taxi_zones, range(168) r(h))
SELECT location_id, pickup_hour, coalesce(sum(n) FILTER (hour < pickup_hour), 0) / 4 AS forecast,
       CAST(coalesce(sum(n) FILTER (hour = pickup_hour), 0) AS BIGINT) AS trips
FROM hours LEFT JOIN hourly ON zone = location_id AND hour IN (pickup_hour, pickup_hour - to_days(7), pickup_hour - to_days(14),
    pickup_hour - to_days(21), pickup_hour - to_days(28))
GROUP BY ALL
"""


def peaks_per_day(trips: DataFrame) -> DataFrame:
    """Per service and day, the most trips under way at one moment, and the first such moment.

    A trip is under way from its pickup up to, but not at, its drop-off.  Days that trips merely last through count too.

    Pickups and drop-offs become steps up and down, summed per moment in the tasks.  Each day's steps are then
    added up by themselves, from the level that the sums of the earlier days give.  No task gets more than
    the distinct moments of one day, or one row for each day of a service.
    """
    going = trips.where("dropoff_datetime > pickup_datetime")
    steps = going.select("service", F.explode(F.array(
        F.struct(F.col("pickup_datetime").alias("moment"), F.lit(1).alias("step")),
        F.struct(F.col("dropoff_datetime").alias("moment"), F.lit(-1).alias("step")))).alias("_s"))
    steps = steps.groupBy("service", F.col("_s.moment").alias("moment")).agg(F.sum("_s.step").alias("step")).withColumn("day", F.to_date("moment"))
    along = Window.partitionBy("service", "day").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    levels = steps.withColumn("level", F.sum("step").over(along))
    highest = F.min(F.struct((-F.col("level")).alias("lowered"), "moment"))
    days = levels.groupBy("service", "day").agg(F.sum("step").alias("step"), F.min("moment").alias("first"), highest.alias("top"))
    by_day = Window.partitionBy("service").orderBy("day")
    days = days.withColumns({"carried": F.sum("step").over(by_day.rowsBetween(Window.unboundedPreceding, 0)), "next": F.lead("day").over(by_day)})
    midnight = F.col("day").cast("timestamp_ntz")
    opening = F.col("carried") - F.col("step")
    peak = opening - F.col("top.lowered")
    at_opening = (F.col("first") > midnight) & (opening >= peak)
    own = days.select("service", "day", F.when(at_opening, opening).otherwise(peak).alias("peak_trips"),
                      F.when(at_opening, midnight).otherwise(F.col("top.moment")).alias("peak_at"))
    # Days between two days with steps: the level stays as it was.
    between = days.where("carried > 0 AND next > date_add(day, 1)").select(
        "service", F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next", 1))).alias("day"), F.col("carried").alias("peak_trips"))
    through = between.select("*", F.col("day").cast("timestamp_ntz").alias("peak_at"))
    return own.where("peak_trips > 0").unionByName(through)


def peak_trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many cabs each service needs at once on every day."""
    return peaks_per_day(both_services(spark, tables_dir))


PEAK_TRIPS_UNDER_WAY_SQL = """
WITH trips AS (
    SELECT DISTINCT 'yellow' AS service, trip_id, tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM yellow_trips WHERE b > a
    UNION ALL SELECT DISTINCT 'green', trip_id, lpep_pickup_datetime, lpep_dropoff_datetime FROM green_trips WHERE lpep_dropoff_datetime > lpep_pickup_datetime),
touched AS (SELECT DISTINCT service, unnest(range(date_trunc('day', a), b, INTERVAL 1 DAY)) AS midnight FROM trips),
moments AS (SELECT service, midnight AS moment FROM touched UNION SELECT service, a FROM trips),
begun AS (SELECT service, a AS moment, sum(count(*)) OVER (PARTITION BY service ORDER BY a) AS n FROM trips GROUP BY service, a),
ended AS (SELECT service, b AS moment, sum(count(*)) OVER (PARTITION BY service ORDER BY b) AS n FROM trips GROUP BY service, b),
levels AS (
    SELECT m.service, m.moment, coalesce(x.n, 0) - coalesce(y.n, 0) AS level
    FROM moments m ASOF LEFT JOIN begun x ON m.service = x.service AND m.moment >= x.moment
    ASOF LEFT JOIN ended y ON m.service = y.service AND m.moment >= y.moment)
SELECT service, CAST(moment AS DATE) AS day, CAST(max(level) AS BIGINT) AS peak_trips, arg_min(moment, (-level, moment)) AS peak_at
FROM levels GROUP BY ALL
"""


def cab_shares(flows: list[tuple[int, int, int]], zones: list[int], fare: float = 0.85) -> list[tuple[int, float, float]]:
    """Per zone, the long-run chance of finding a cab there and the share of trips that begin there.

    ``flows`` are trips from one zone to another.  With chance ``fare`` a cab takes a trip, as likely as the trips of its zone are; otherwise, and
    always where no trip begins, it goes to any zone.  The shares solve one linear equation for each zone.
    """
    if not zones:
        return []
    place = {zone: i for i, zone in enumerate(zones)}
    trips = np.zeros((len(zones), len(zones)))
    for start, end, n in flows:
        trips[place[start], place[end]] = n
    begun = trips.sum(axis=1)
    busy = begun > 0
    moves = np.full_like(trips, 1 / len(zones))
    moves[busy] = fare * trips[busy] / begun[busy, None] + (1 - fare) / len(zones)
    # shares @ moves = shares, and they sum to 1: the last equation follows from the others, so the sum takes its place.
    system = moves.T - np.eye(len(zones))
    system[-1:] = 1
    shares = np.linalg.solve(system, np.eye(len(zones))[-1])
    total = max(begun.sum(), 1)
    return [(zone, float(share), float(n / total)) for zone, share, n in zip(zones, shares, begun)]


def rank_zones_by_cab_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where cabs gather when each takes its next fare where the last one ended.

    Spark counts the trips between each two zones.  These counts, at most the square of the number of
    zones in the lookup and none for a single trip, are what is solved on the driver.
    """
    known = read_table(spark, tables_dir, "taxi_zones").where("location_id IS NOT NULL").select("location_id").distinct()
    trips = read_table(spark, tables_dir, "yellow_trips").select(TRIP_KEY, "PULocationID", "DOLocationID").dropDuplicates([TRIP_KEY])
    flows = trips.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("n"))
    for end in ("PULocationID", "DOLocationID"):
        flows = flows.join(known.withColumnRenamed("location_id", end), end, "left_semi")
    zones = sorted(r[0] for r in known.collect())
    shares = cab_shares([tuple(r) for r in flows.select("PULocationID", "DOLocationID", "n").collect()], zones)
    return spark.createDataFrame(shares, "location_id long, cab_share double, pickup_share double")
