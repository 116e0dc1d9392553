"""Catalog and database tables as sources: external tables, table scans, JDBC reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def quote_name(name: str) -> str:
    """Back-quote each part of a possibly qualified table name."""
    return ".".join(f"`{part}`" for part in name.split("."))


def external_table(spark: SparkSession, name: str, pattern: str, fmt: str = "parquet") -> DataFrame:
    """Create or replace a named table over files matching ``pattern``; nothing is copied.

    The table keeps only the path, so files added later appear: at once through
    :func:`table_scan`, and to plain SQL when the session's file listing expires
    (``spark.sql.metadataCacheTTLSeconds``, which ``build_session`` sets; without it SQL needs a
    ``REFRESH TABLE``).  Dropping the table never deletes the files.
    """
    escaped = pattern.replace("'", "\\'")
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")
    spark.sql(f"CREATE TABLE {quote_name(name)} USING {fmt} OPTIONS (path '{escaped}')")
    return table_scan(spark, name)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table, listing its files (and partition folders) afresh."""
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def jdbc_scan(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int, partitions: int,
              properties: dict | None = None) -> DataFrame:
    """Read a database table in ``partitions`` parallel ranges of a numeric key.

    Spark splits ``[lower, upper]`` into equal strides and the first and last
    ranges are open-ended, so every row is read exactly once whatever the
    bounds; timestamps without zone stay without zone.
    """
    options = {"preferTimestampNTZ": "true", **(properties or {})}
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=options)
