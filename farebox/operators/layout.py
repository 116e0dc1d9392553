"""Sinks and table layouts: replace, append, Parquet, lake months, partitioned and clustered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.columns import to_day, to_month
from farebox.sources.tables import quote_name


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create a catalog namespace if it does not exist yet."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{where}")


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Drop any table of that name and recreate it empty with ``df``'s columns and types."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")
    df.limit(0).write.mode("overwrite").saveAsTable(name)
    return spark.table(name)


def append_table(df: DataFrame, name: str) -> None:
    """Append rows to an existing table, matching columns by name and keeping duplicates."""
    df.write.mode("append").saveAsTable(name)


def ctas(df: DataFrame, name: str) -> DataFrame:
    """``CREATE OR REPLACE TABLE name AS <df>``: an unpartitioned managed table."""
    df.write.mode("overwrite").saveAsTable(name)
    return df.sparkSession.table(name)


def bind_by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``df``'s columns, in order, to a declared column list and cast each."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{len(df.columns)} columns for {len(schema.fields)} declared")
    return df.toDF(*schema.names).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def ctas_typed(df: DataFrame, name: str, schema: T.StructType) -> DataFrame:
    """A managed table with a declared column list, bound by position."""
    return ctas(bind_by_position(df, schema), name)


def parquet_sink(df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write gzip Parquet, replacing whatever the job wrote there before."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)


def with_partition_column(df: DataFrame, ts: str, grain: str, partition_col: str) -> DataFrame:
    """Add the day or the first day of the month of ``ts`` as a date column."""
    bucket = to_day(ts) if grain == "day" else to_month(ts)
    return df.withColumn(partition_col, bucket)


def write_partitioned(df: DataFrame, path: str, partition_col: str, sort_cols: tuple[str, ...],
                      max_records_per_file: int = 0) -> None:
    """Write ``df`` partitioned by ``partition_col`` with files sorted by ``sort_cols``.

    Rows are range-partitioned on the partition column and the sort keys,
    so each task holds a contiguous slice: a day's rows go to a few tasks
    (never all days to every task, which would make tasks x days tiny files)
    and a very large day or hot key is split between several tasks instead
    of landing in one.  Each file is sorted, so its Parquet min/max
    statistics cover a narrow key range and filters skip the rest.
    """
    keys = (partition_col, *sort_cols)
    laid = df.repartitionByRange(*[F.col(k) for k in keys]).sortWithinPartitions(*keys)
    writer = laid.write.mode("overwrite").partitionBy(partition_col)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def ctas_partitioned(df: DataFrame, path: str, ts: str, grain: str, partition_col: str) -> None:
    """Partition a table by the day or month of ``ts``, files ordered by time within each."""
    write_partitioned(with_partition_column(df, ts, grain, partition_col), path, partition_col, (ts,))


def ctas_clustered(df: DataFrame, path: str, ts: str, cluster_by: str, partition_col: str,
                   max_records_per_file: int = 0) -> None:
    """Partition by the day of ``ts`` and cluster each day's files by ``cluster_by``.

    The timestamp is a third range key so that a hot cluster value (one
    airport zone holding a tenth of all trips) spreads over several files.
    """
    write_partitioned(with_partition_column(df, ts, "day", partition_col), path, partition_col, (cluster_by, ts),
                      max_records_per_file)


def publish_month(df: DataFrame, lake_root: str, colour: str, year: int, month: int, compression: str = "gzip") -> str:
    """Write one colour-month of trips into the lake folder for that month, replacing it.

    Executors write the month's folder straight to the lake's URI; nothing
    is staged on a local disk.
    """
    path = f"{lake_root.rstrip('/')}/colour={colour}/year={year}/month={month}"
    parquet_sink(df, path, compression)
    return path


def write_lake_months(df: DataFrame, lake_root: str, compression: str = "gzip") -> None:
    """Write rows carrying colour, year and month into the lake, replacing only those months.

    Dynamic partition overwrite replaces exactly the (colour, year, month)
    folders present in ``df`` and leaves every other month untouched.  Rows
    are range-partitioned on the month and a hash of the row, so a month
    far larger than the rest is split over many tasks rather than one.
    """
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    laid = df.repartitionByRange(F.col("colour"), F.col("year"), F.col("month"), spread)
    replace_partitions(laid, lake_root, ("colour", "year", "month"), compression)


def replace_partitions(df: DataFrame, path: str, keys: tuple[str, ...], compression: str = "gzip") -> None:
    """Write ``df`` partitioned by ``keys``, replacing the partitions that it has rows for and no others."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", compression)
     .partitionBy(*keys).parquet(path))


def empty_partition(df: DataFrame, path: str, place: dict) -> None:
    """Leave the partition at ``place`` (key to value) with no rows, but with the columns of ``df``."""
    folder = "/".join([path.rstrip("/"), *[f"{k}={v}" for k, v in place.items()]])
    df.drop(*place).limit(0).write.mode("overwrite").parquet(folder)
