"""Projections, filters, joins, sorts, limits and unions over trip frames."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import concat_label, to_day


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project(df: DataFrame, *cols) -> DataFrame:
    """Column list with ``*`` and aliases, as a SELECT list."""
    return df.select(*cols)


def drop_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Remove columns that are not wanted downstream."""
    return df.drop(*cols)


def drop_zero_keep_null(df: DataFrame, column: str) -> DataFrame:
    """Remove rows whose value equals 0 and keep rows whose value is missing."""
    return df.where(~F.col(column).eqNullSafe(0))


def filter_nonzero(df: DataFrame, column: str) -> DataFrame:
    """SQL ``column <> 0``: zero and missing values are both removed."""
    return df.where(F.col(column) != 0)


def filter_nulls(df: DataFrame, column: str, is_null: bool = False) -> DataFrame:
    """Keep rows whose value is null (``is_null``) or not null."""
    return df.where(F.col(column).isNull() if is_null else F.col(column).isNotNull())


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def filter_date_range(df: DataFrame, ts: str, start, end, partition_col: str | None = None, grain: str = "day") -> DataFrame:
    """Rows whose ``ts`` falls on a day from ``start`` to ``end``, both days in full.

    The predicate is written as a half-open timestamp range so that Parquet
    statistics can skip row groups.  When the table is partitioned by a
    derived day or month column, the same range is repeated on that column so
    that whole partitions are pruned; Spark does not derive it by itself.
    """
    lo, hi = _as_date(start), _as_date(end)
    lo_ts = dt.datetime.combine(lo, dt.time())
    hi_ts = dt.datetime.combine(hi + dt.timedelta(days=1), dt.time())
    cond = (F.col(ts) >= F.lit(lo_ts).cast("timestamp_ntz")) & (F.col(ts) < F.lit(hi_ts).cast("timestamp_ntz"))
    if partition_col is not None:
        part_lo = lo.replace(day=1) if grain == "month" else lo
        cond = cond & F.col(partition_col).between(F.lit(part_lo), F.lit(hi))
    return df.where(cond)


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Equality tests on several columns, combined with AND."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def route_rows(condition: Column, if_true, if_false) -> Column:
    """Pick one of two expressions per row; a null condition takes the false branch."""
    return F.when(condition, if_true).otherwise(if_false)


def join_zones(trips: DataFrame, zones: DataFrame, pickup_key: str = "PULocationID", dropoff_key: str = "DOLocationID",
               zone_key: str = "location_id", borough: str = "borough", zone: str = "zone") -> DataFrame:
    """Inner join of trips to the zone lookup in its pickup and drop-off roles.

    Adds ``pickup_location`` and ``dropoff_location`` labels.  A trip whose key
    is null or unknown drops out.  The planner broadcasts the lookup while its
    bytes are below the session's limit, so the trips are not shuffled for the join.
    """
    labels = zones.select(F.col(zone_key).alias("_zone_key"), concat_label(borough, zone).alias("_label"))
    pu = labels.select(F.col("_zone_key").alias("_pu_key"), F.col("_label").alias("pickup_location"))
    do = labels.select(F.col("_zone_key").alias("_do_key"), F.col("_label").alias("dropoff_location"))
    return (
        trips.join(pu, trips[pickup_key] == pu["_pu_key"], "inner")
        .join(do, trips[dropoff_key] == do["_do_key"], "inner")
        .drop("_pu_key", "_do_key")
    )


def join_zones_implicit(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """The two-role zone join written as a comma join with a WHERE clause.

    Catalyst turns the comma join into the same broadcast equi-joins as
    :func:`join_zones`; there is no Cartesian product in the plan.
    """
    spark = trips.sparkSession
    return spark.sql(
        """
        SELECT t.trip_id, t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.total_amount,
               concat(coalesce(zpu.borough, ''), ' / ', coalesce(zpu.zone, '')) AS pickup_location,
               concat(coalesce(zdo.borough, ''), ' / ', coalesce(zdo.zone, '')) AS dropoff_location
        FROM {trips} t, {zones} zpu, {zones} zdo
        WHERE t.PULocationID = zpu.location_id AND t.DOLocationID = zdo.location_id
        """,
        trips=trips,
        zones=zones,
    )


def orphan_keys(fact: DataFrame, key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Rows of ``fact`` whose ``key`` is NOT IN the set of ``dim_key`` values.

    SQL null rules apply: a null key is never returned, a null anywhere in the
    set empties the result, and an empty set returns every row.  The two
    special cases are decided by one small aggregate over the dimension; the
    general case is a plain anti join on non-null keys, which Spark can run
    as a broadcast or a shuffle join and which, unlike a null-aware anti join,
    never needs the whole dimension in one task's memory.
    """
    stats = dim.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(dim_key).isNull()).alias("nulls")).first()
    if stats["nulls"] > 0:
        return fact.where(F.lit(False))
    if stats["n"] == 0:
        return fact
    keys = dim.select(F.col(dim_key).alias("_dim_key")).where(F.col("_dim_key").isNotNull()).distinct()
    return fact.where(F.col(key).isNotNull()).join(keys, F.col(key) == F.col("_dim_key"), "left_anti")


def preview(df: DataFrame, n: int, order_by: Iterable | None = None) -> DataFrame:
    """First ``n`` rows; with an order this is a distributed top-k, without one any rows."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def sort_by_measure(df: DataFrame, column: str, *then) -> DataFrame:
    """Largest values first, with nulls last, then any tie-breaking keys ascending."""
    return df.orderBy(F.col(column).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in then])


def sort_by_keys(df: DataFrame, *cols: str) -> DataFrame:
    """Ascending on each key with nulls last, as SQL databases that treat null as largest do."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in cols])


def union_months(frames: Iterable[DataFrame], schema) -> DataFrame:
    """UNION ALL of frames read with different types, cast by name to one schema."""
    out = None
    for frame in frames:
        cast = frame.select(*[
            (F.col(f.name).cast(f.dataType) if f.name in frame.columns else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ])
        out = cast if out is None else out.unionByName(cast, allowMissingColumns=True)
    if out is None:
        raise ValueError("no frames to combine")
    return out


def day_of(ts: str) -> Column:
    """Calendar day of a timestamp column, named ``day``."""
    return to_day(ts).alias("day")
