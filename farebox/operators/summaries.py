"""Counts, daily summaries, audits and data checks.

Every aggregate here is algebraic (count, max, sum), so Spark computes a
partial result in each task before the shuffle; a hot key therefore costs
one small partial row per task, not a third of the data in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import to_day


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row holding the number of rows, repeated rows counted each time."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_trips(df: DataFrame, name: str = "trips") -> DataFrame:
    """``count(*) AS trips`` over an already filtered frame."""
    return row_count(df, name)


def zero_value_audit(df: DataFrame, column: str, keep=None) -> DataFrame:
    """Rows, zeros and nulls of ``column`` before and after a cleaning step, in one scan.

    ``keep`` is the cleaning predicate (by default: the value is not 0, nulls
    kept).  Both sides are conditional counts of the same pass over ``df``.
    """
    c = F.col(column)
    kept = (~c.eqNullSafe(0)) if keep is None else keep
    return df.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(c == 0).alias("zeros_before"),
        F.count_if(c.isNull()).alias("nulls_before"),
        F.count_if(kept).alias("rows_after"),
        F.count_if(kept & (c == 0)).alias("zeros_after"),
        F.count_if(kept & c.isNull()).alias("nulls_after"),
    )


def daily_summary(trips: DataFrame, ts: str = "tpep_dropoff_datetime", count_name: str = "count") -> DataFrame:
    """Per calendar day of ``ts``: trips, largest total and largest party."""
    return trips.groupBy(to_day(ts).alias("day")).agg(
        F.count(F.lit(1)).alias(count_name),
        F.max("total_amount").alias("max_total_amount"),
        F.max("passenger_count").alias("max_passenger_count"),
    )


def daily_zone_summary(trips: DataFrame, ts: str = "tpep_dropoff_datetime", zone_key: str = "DOLocationID",
                       count_name: str = "count") -> DataFrame:
    """Per day and zone code (a null code is its own group): trips, largest total and party."""
    return trips.groupBy(to_day(ts).alias("day"), F.col(zone_key)).agg(
        F.count(F.lit(1)).alias(count_name),
        F.max("total_amount").alias("max_total_amount"),
        F.max("passenger_count").alias("max_passenger_count"),
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column; null is one of them when present."""
    return df.select(column).distinct()


def partition_stats(df: DataFrame, partition_col: str, table_name: str, id_format: str) -> DataFrame:
    """Rows per partition value, largest first, to spot skew.

    ``partition_id`` is the partition value formatted with ``id_format``
    (``yyyyMMdd`` for days, ``yyyyMM`` for months).  Only the partition
    column is read, so a partitioned table answers this from its folder
    listing and file footers.
    """
    return (
        df.groupBy(F.date_format(F.col(partition_col), id_format).alias("partition_id"))
        .agg(F.count(F.lit(1)).alias("total_rows"))
        .select("partition_id", F.lit(table_name).alias("table_name"), "total_rows")
        .orderBy(F.col("total_rows").desc(), F.col("partition_id").asc())
    )


def simple_type_name(data_type) -> str:
    """Short type name; both timestamp kinds report as ``timestamp``."""
    name = data_type.typeName()
    return "timestamp" if name.startswith("timestamp") else name


def profile_table(df: DataFrame) -> DataFrame:
    """Each column, in table order, with its simple type name and the table's row count."""
    entries = [
        F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column"), F.lit(simple_type_name(f.dataType)).alias("spark_type"))
        for i, f in enumerate(df.schema.fields)
    ]
    return (
        df.agg(F.count(F.lit(1)).alias("rows"))
        .select(F.explode(F.array(*entries)).alias("c"), "rows")
        .select("c.position", "c.column", "c.spark_type", "rows")
        .orderBy("position")
        .drop("position")
    )


def _tagged_count(df: DataFrame, tag: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(tag).alias("tag"), "n")


def reconcile_load(source_rows: DataFrame, loaded: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Do loaded plus quarantined rows add up to the source's data lines?"""
    counts = _tagged_count(source_rows, "source").unionByName(_tagged_count(loaded, "loaded")).unionByName(
        _tagged_count(quarantined, "quarantined"))
    return counts.agg(
        F.sum(F.when(F.col("tag") == "source", F.col("n"))).alias("source_rows"),
        F.sum(F.when(F.col("tag") == "loaded", F.col("n"))).alias("loaded_rows"),
        F.sum(F.when(F.col("tag") == "quarantined", F.col("n"))).alias("quarantined_rows"),
    ).withColumn("matches", F.col("source_rows") == F.col("loaded_rows") + F.col("quarantined_rows"))
