"""Loading trip files into catalog tables: parse, quarantine, replace then append, audit, reconcile.

A load judges the file's lines once; rows, quarantine and audit read the result.
Rows go to the target table in one distributed append: every task writes
its own slice, the Spark form of chunk-by-chunk inserts.  The first write
replaces the table with an empty one of the right columns, so a rerun
yields the same table instead of duplicates.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.layout import append_table, create_namespace, ctas, replace_table
from farebox.operators.relational import drop_zero_keep_null
from farebox.operators.summaries import reconcile_load, zero_value_audit
from farebox.plans.raw_files import DEFAULT_FILE, colour_lines, file_lines
from farebox.plans.reports import dropoff_zone_report, zones_table
from farebox.session import new_run_dir
from farebox.sources.csv_lines import data_lines, parse_trip_lines, parsed_once
from farebox.sources.tables import table_scan
from farebox.sources.text_files import csv_scan

NAMESPACE = "trip_warehouse"


class LoadResult(NamedTuple):
    table: str
    quarantine: str


def ensure_namespace(spark: SparkSession, namespace: str = NAMESPACE) -> None:
    """Create the namespace, with its files below a fresh folder of the shared root, if missing."""
    if not spark.catalog.databaseExists(namespace):
        create_namespace(spark, namespace, f"{new_run_dir(spark, 'namespace')}/{namespace}.db")


def table_name_for(file_name: str) -> str:
    """A catalog-safe table name for a source file: ``yellow_tripdata_2024_01``."""
    stem = file_name.split(".")[0]
    return "".join(ch if ch.isalnum() else "_" for ch in stem)


def load_lines(lines: DataFrame, target: str, quarantine: str, keep: tuple[str, ...] = (), clean=None) -> LoadResult:
    """Parse trip lines into ``target`` and their malformed lines into ``quarantine``.

    ``clean`` optionally transforms the parsed rows before they are written.
    """
    with parsed_once(lines, keep=keep) as parsed:
        rows = parsed.rows if clean is None else clean(parsed.rows)
        replace_table(rows, target)
        append_table(rows, target)
        ctas(parsed.malformed, quarantine)
    return LoadResult(target, quarantine)


def load_trip_file(spark: SparkSession, tables_dir: str, file: str = DEFAULT_FILE, clean=None,
                   suffix: str = "") -> LoadResult:
    """Load one raw file into its table and quarantine, then reconcile the counts.

    The reconciliation (source lines = loaded + quarantined, before any
    cleaning) is stored beside the table; a load that lost lines raises.
    """
    ensure_namespace(spark)
    base = f"{NAMESPACE}.{table_name_for(file)}{suffix}"
    lines = file_lines(spark, tables_dir, file)
    result = load_lines(lines, base, f"{base}_quarantine", clean=clean)
    if clean is None:
        check = ctas(reconcile_load(data_lines(lines), table_scan(spark, result.table), table_scan(spark, result.quarantine)),
                     f"{base}_reconciliation")
        if not check.first()["matches"]:
            raise RuntimeError(f"load of {file} does not reconcile with its source lines")
    return result


def load_trip_csv_to_table(spark: SparkSession, tables_dir: str, file: str = DEFAULT_FILE) -> DataFrame:
    """Load one monthly trip file into a catalog table, malformed lines quarantined; read it back."""
    return table_scan(spark, load_trip_file(spark, tables_dir, file).table)


def reconcile_row_counts(spark: SparkSession, tables_dir: str, file: str = DEFAULT_FILE) -> DataFrame:
    """Load a file, then check that loaded plus quarantined rows equal its data lines."""
    result = load_trip_file(spark, tables_dir, file)
    return table_scan(spark, f"{result.table}_reconciliation")


def load_trips_without_zero_passengers(spark: SparkSession, tables_dir: str, file: str = DEFAULT_FILE) -> DataFrame:
    """Load a file without zero-passenger trips (unknown counts kept) and audit zeros before and after."""
    ensure_namespace(spark)

    def clean(rows: DataFrame) -> DataFrame:
        ctas(zero_value_audit(rows, "passenger_count"), f"{NAMESPACE}.{table_name_for(file)}_cleaned_zero_audit")
        return drop_zero_keep_null(rows, "passenger_count")

    return table_scan(spark, load_trip_file(spark, tables_dir, file, clean=clean, suffix="_cleaned").table)


def csv_to_dropoff_report(spark: SparkSession, tables_dir: str, colour: str = "yellow") -> DataFrame:
    """From the raw monthly files of one colour to the drop-off day and zone report, stored as a table."""
    ensure_namespace(spark)
    parsed = parse_trip_lines(colour_lines(spark, tables_dir, colour))
    ctas(parsed.malformed, f"{NAMESPACE}.{colour}_report_quarantine")
    report = dropoff_zone_report(parsed.rows, zones_table(spark, tables_dir))
    return ctas(report, f"{NAMESPACE}.{colour}_dropoff_day_zone_report")


def load_zone_file(spark: SparkSession, path: str, target: str = f"{NAMESPACE}.zone_lookup") -> DataFrame:
    """Load the zone lookup CSV with declared types into a table that replaces any earlier copy.

    Text is kept exactly (no trimming), empty fields become null, and the
    loaded row count is checked against the file's data lines.
    """
    from farebox.schemas import ZONE_CSV_SCHEMA

    ensure_namespace(spark)
    zones = csv_scan(spark, path, ZONE_CSV_SCHEMA)
    table = ctas(zones, target)
    lines = spark.read.text(path).where(F.trim("value") != "").count() - _files_in(spark, path)
    loaded = table.count()
    if loaded != lines:
        raise RuntimeError(f"zone load kept {loaded} rows of {lines} data lines")
    return table


def _files_in(spark: SparkSession, path: str) -> int:
    """Number of files (hence header lines) behind a CSV path."""
    return spark.read.text(path).select(F.col("_metadata.file_path")).distinct().count()
