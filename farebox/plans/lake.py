"""The Parquet lake: monthly conversion, backfills, request expansion and fetch bookkeeping.

The lake is laid out as ``colour=/year=/month=`` folders of gzip Parquet.
A month's place comes from its source file's name, never from the rows'
timestamps: a February file's late January pickups stay in February, so
reloading February can never overwrite January.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.columns import dataset_name
from farebox.operators.layout import empty_partition, publish_month, replace_partitions, write_lake_months
from farebox.plans.raw_files import raw_lines
from farebox.schemas import YELLOW_CSV_SCHEMA, csv_schema
from farebox.session import kept, new_run_dir, read_table
from farebox.sources.csv_lines import FILE, distinct_headers, header_lines, parsed_once

DEFAULT_COLOUR = "yellow"
DEFAULT_YEAR = 2024
DEFAULT_MONTHS = (1, 2)
# A file name's colour, year and month: yellow_tripdata_2024-02.csv.gz.
FILE_NAME_PATTERN = r"^([a-z]+)_tripdata_([0-9]{4})-([0-9]{2})\.csv"

LAKE_PARTITIONS = T.StructType([
    T.StructField("colour", T.StringType(), True),
    T.StructField("year", T.LongType(), True),
    T.StructField("month", T.LongType(), True),
])


def file_name(colour: str, year: int, month: int) -> str:
    return f"{colour}_tripdata_{year}-{month:02d}.csv.gz"


def with_file_partitions(rows: DataFrame, file_col: str = FILE) -> DataFrame:
    """Add colour, year and month parsed from each row's source file name."""
    return rows.select(
        *[c for c in rows.columns if c != file_col],
        F.regexp_extract(file_col, FILE_NAME_PATTERN, 1).alias("colour"),
        F.regexp_extract(file_col, FILE_NAME_PATTERN, 2).cast("long").alias("year"),
        F.regexp_extract(file_col, FILE_NAME_PATTERN, 3).cast("long").alias("month"),
    )


def read_lake(spark: SparkSession, lake_root: str, schema: T.StructType = YELLOW_CSV_SCHEMA) -> DataFrame:
    """The lake read back with declared column types and long partition values."""
    full = T.StructType(schema.fields + LAKE_PARTITIONS.fields)
    return spark.read.schema(full).option("basePath", lake_root).parquet(lake_root)


def convert_lines_to_lake(lines: DataFrame, lake_root: str, quarantine_path: str, colour: str, year: int,
                          month: int) -> str:
    """One colour-month of raw lines into its lake folder; malformed lines to a quarantine."""
    with parsed_once(lines) as parsed:
        path = publish_month(parsed.rows, lake_root, colour, year, month)
        parsed.malformed.write.mode("overwrite").parquet(quarantine_path)
    return path


def convert_month_to_parquet(spark: SparkSession, tables_dir: str, colour: str = DEFAULT_COLOUR,
                             year: int = DEFAULT_YEAR, month: int = 1) -> DataFrame:
    """Convert one colour-month file to gzip Parquet in the lake, keeping every well-formed row.

    A month without a file gives no rows and writes nothing.
    """
    root = new_run_dir(spark, "lake")
    lines = raw_lines(spark, tables_dir).where(F.col(FILE) == file_name(colour, year, month))
    headers = distinct_headers(lines)
    if not headers:
        return spark.createDataFrame([], YELLOW_CSV_SCHEMA)
    path = convert_lines_to_lake(lines, f"{root}/lake", f"{root}/quarantine/{colour}-{year}-{month:02d}",
                                 colour, year, month)
    return spark.read.schema(csv_schema(headers[0].split(","))).parquet(path)


def backfill_lines_to_lake(lines: DataFrame, lake_root: str, quarantine_root: str) -> None:
    """Convert the files present in ``lines`` into the lake, replacing exactly their months.

    The files of each layout (colour) are parsed in one scan and written in
    one job with dynamic partition overwrite, so every lake file carries
    exactly its own colour's columns.  The quarantine is partitioned by file and
    replaced in the same way, so a rerun leaves both as they were.  A file
    without valid rows leaves its month empty.
    """
    files: dict[str, list[str]] = {}
    for file, header in header_lines(lines).distinct().collect():  # one row per monthly file
        files.setdefault(header, []).append(file)
    for header in distinct_headers(lines):
        with parsed_once(lines, keep=(FILE,), headers=[header]) as parsed:
            months = with_file_partitions(parsed.rows)
            write_lake_months(months, lake_root)
            replace_partitions(parsed.malformed, quarantine_root, (FILE,))
            loaded, rejected = ({r[0] for r in df.select(FILE).distinct().collect()} for df in (parsed.rows, parsed.malformed))
            for file in files.get(header, []):
                if file not in loaded:
                    colour, year, month = re.match(FILE_NAME_PATTERN, file).groups()
                    empty_partition(months, lake_root, {"colour": colour, "year": int(year), "month": int(month)})
                if file not in rejected:
                    empty_partition(parsed.malformed, quarantine_root, {FILE: file})


def backfill_months_to_lake(spark: SparkSession, tables_dir: str, months=DEFAULT_MONTHS, year: int = DEFAULT_YEAR,
                            colour: str = DEFAULT_COLOUR) -> DataFrame:
    """Convert a list of months of one colour and year into the lake, then read the lake back."""
    root = new_run_dir(spark, "lake")
    wanted = [file_name(colour, year, m) for m in sorted(set(months)) if 1 <= m <= 12]
    lines = raw_lines(spark, tables_dir).where(F.col(FILE).isin(*wanted))
    if lines.isEmpty():  # no requested month has a file
        return spark.createDataFrame([], T.StructType(YELLOW_CSV_SCHEMA.fields + LAKE_PARTITIONS.fields))
    backfill_lines_to_lake(lines, f"{root}/lake", f"{root}/quarantine")
    return read_lake(spark, f"{root}/lake")


def expand_requests(requests: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per request and month: colour, year, file name and manifest URL.

    Colour is trimmed and lower-cased (null means yellow), a null year means
    2024 and a null month list means January and February; months outside
    1..12 are dropped and repeats count once.  The manifest is small and
    fixed, so it is broadcast after a size check.
    """
    colour = F.coalesce(F.lower(F.trim("colour")), F.lit(DEFAULT_COLOUR))
    year = F.coalesce(F.col("year"), F.lit(DEFAULT_YEAR).cast("long"))
    months = F.coalesce(F.col("months"), F.array(*[F.lit(m).cast("long") for m in DEFAULT_MONTHS]))
    valid = F.array_distinct(F.filter(months, lambda m: m.between(1, 12)))
    expanded = requests.select("run_id", colour.alias("colour"), year.alias("year"), F.explode(valid).alias("month"))
    named = expanded.withColumn("file_name", dataset_name("colour", "year", "month"))
    urls = manifest.groupBy("file_name").agg(F.min("url").alias("url"))
    return named.join(urls, "file_name", "left").select("run_id", "month", "colour", "year", "file_name", "url")


def expand_backfill_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill requests turned into the monthly source files to load."""
    return expand_requests(read_table(spark, tables_dir, "backfill_requests"), read_table(spark, tables_dir, "source_files"))


def successful(attempts: DataFrame) -> F.Column:
    return (F.col("status_code") == 200) & F.col("error").isNull()


def stale_sources(manifest: DataFrame, attempts: DataFrame, as_of: dt.datetime, ttl: dt.timedelta) -> DataFrame:
    """Manifest URLs without a successful fetch within ``ttl`` before ``as_of``.

    The ledger is aggregated per URL first (one partial row per task and
    URL), and only that small result meets the manifest.
    """
    as_of_lit = F.lit(as_of).cast("timestamp_ntz")
    last = (
        attempts.where(successful(attempts) & (F.col("attempted_at") <= as_of_lit))
        .groupBy("url").agg(F.max("attempted_at").alias("last_success_at"))
    )
    fresh_after = F.lit(as_of - ttl).cast("timestamp_ntz")
    return (
        manifest.select("url").join(last, "url", "left")
        .select("url", "last_success_at", (~F.coalesce(F.col("last_success_at") > fresh_after, F.lit(False))).alias("stale"))
    )


def find_stale_sources(spark: SparkSession, tables_dir: str, as_of: dt.datetime = dt.datetime(2024, 5, 1),
                       ttl: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Which manifest files need fetching: no successful download in the day before ``as_of``."""
    return stale_sources(read_table(spark, tables_dir, "source_files"), read_table(spark, tables_dir, "fetch_attempts"),
                         as_of, ttl)


def fetch_status(attempts: DataFrame) -> DataFrame:
    """Per URL: distinct attempts and the outcome of the latest one.

    "Latest" is the largest (attempted_at, attempt_id) pair, found with a
    max over structs: an algebraic aggregate, so a URL with a third of all
    attempts is still combined task by task rather than sorted in one place.
    """
    latest = F.max(F.struct("attempted_at", "attempt_id", "status_code", "error"))
    latest_ok = F.max(F.when(successful(attempts), F.struct("attempted_at", "attempt_id", "bytes_received")))
    return attempts.groupBy("url").agg(
        F.count_distinct("attempt_id").alias("attempts"), latest.alias("_last"), latest_ok.alias("_ok")
    ).select(
        "url", "attempts",
        F.col("_last.attempted_at").alias("last_attempted_at"),
        F.col("_last.status_code").alias("last_status_code"),
        F.col("_last.error").alias("last_error"),
        F.col("_ok.bytes_received").alias("last_success_bytes"),
    )


def latest_fetch_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source URL: attempts made and the outcome of the latest one."""
    return fetch_status(read_table(spark, tables_dir, "fetch_attempts"))


LATEST_FETCH_STATUS_SQL = """
WITH a AS (SELECT DISTINCT * FROM fetch_attempts),
ranked AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY attempted_at DESC, attempt_id DESC) AS r FROM a),
ok AS (SELECT url, bytes_received, row_number() OVER (PARTITION BY url ORDER BY attempted_at DESC, attempt_id DESC) AS r
       FROM a WHERE status_code = 200 AND error IS NULL)
SELECT ranked.url, (SELECT count(DISTINCT attempt_id) FROM a WHERE a.url = ranked.url) AS attempts,
       ranked.attempted_at AS last_attempted_at, ranked.status_code AS last_status_code, ranked.error AS last_error,
       ok.bytes_received AS last_success_bytes
FROM ranked LEFT JOIN ok ON ok.url = ranked.url AND ok.r = 1
WHERE ranked.r = 1
"""

FIND_STALE_SOURCES_SQL = """
SELECT s.url, l.last_success_at, NOT coalesce(l.last_success_at > TIMESTAMP '2024-04-30 00:00:00', false) AS stale
FROM source_files s LEFT JOIN (
  SELECT url, max(attempted_at) AS last_success_at FROM fetch_attempts
  WHERE status_code = 200 AND error IS NULL AND attempted_at <= TIMESTAMP '2024-05-01 00:00:00' GROUP BY url) l
ON s.url = l.url
"""

EXPAND_BACKFILL_REQUESTS_SQL = """
WITH r AS (
  SELECT run_id, coalesce(lower(trim(colour)), 'yellow') AS colour, coalesce(year, 2024) AS year,
         coalesce(months, [1, 2]) AS months FROM backfill_requests),
e AS (SELECT DISTINCT run_id, colour, year, unnest(months) AS month FROM r)
SELECT e.run_id, e.month, e.colour, e.year,
       printf('%s_tripdata_%d-%02d.csv.gz', e.colour, e.year, e.month) AS file_name, s.url
FROM e LEFT JOIN (SELECT file_name, min(url) AS url FROM source_files GROUP BY 1) s
  ON s.file_name = printf('%s_tripdata_%d-%02d.csv.gz', e.colour, e.year, e.month)
WHERE e.month BETWEEN 1 AND 12
"""


def run_backfills(requests: DataFrame, manifest: DataFrame, attempts: DataFrame, lake_root: str, landing: str,
                  quarantine_root: str, as_of: dt.datetime, ttl: dt.timedelta = dt.timedelta(hours=24),
                  fetch=None) -> DataFrame:
    """Serve backfill requests end to end and report what happened to each requested month.

    Requests expand to monthly files; files fetched successfully within
    ``ttl`` before ``as_of`` are skipped as fresh; the rest are downloaded
    with ``fetch`` (``(manifest slice, landing) -> fetch results``) and every
    file that arrived is converted into the lake in one backfill.  Returns
    one row per request and month with the file's decision and fetch status.
    """
    from farebox.sources.fetch import fetch_manifest
    from farebox.sources.text_files import read_text_lines

    fetch = fetch or (lambda files, folder: fetch_manifest(files, folder))
    wanted = expand_requests(requests, manifest)
    stale = stale_sources(manifest, attempts, as_of, ttl)
    decided = wanted.join(stale, "url", "left")
    to_fetch = decided.where(F.col("url").isNotNull() & F.col("stale")).select("url", "file_name").distinct()
    fetched = fetch(to_fetch, landing)
    arrived = [r["path"] for r in fetched.where(F.col("status") == "ok").select("path").collect()]
    if arrived:
        with kept(read_text_lines(requests.sparkSession, *arrived)) as lines:
            backfill_lines_to_lake(lines, lake_root, quarantine_root)
    action = (F.when(F.col("url").isNull(), F.lit("no_source"))
              .when(~F.col("stale"), F.lit("fresh_skipped"))
              .when(F.col("status") == "ok", F.lit("loaded"))
              .otherwise(F.lit("fetch_failed")))
    report = decided.join(fetched.select("url", "status", "attempts"), "url", "left")
    return report.select("run_id", "month", "colour", "year", "file_name", "url", "last_success_at",
                         action.alias("action"), "attempts", "status")


def reconcile_lake_months(lines: DataFrame, lake_root: str, quarantine_root: str) -> DataFrame:
    """Per lake month: the file's data lines against the rows loaded plus the lines quarantined."""
    from farebox.sources.csv_lines import data_lines

    spark = lines.sparkSession
    keys = ["colour", "year", "month"]
    source = with_file_partitions(data_lines(lines).select(FILE)).groupBy(*keys).agg(F.count(F.lit(1)).alias("source_rows"))
    lake = (spark.read.option("basePath", lake_root).parquet(lake_root).select(*keys)
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("lake_rows")))
    quarantined = (with_file_partitions(spark.read.parquet(quarantine_root).select(FILE))
                   .groupBy(*keys).agg(F.count(F.lit(1)).alias("quarantined_rows")))
    joined = source.join(lake, keys, "full").join(quarantined, keys, "full").fillna(0, ["source_rows", "lake_rows", "quarantined_rows"])
    return joined.withColumn("matches", F.col("source_rows") == F.col("lake_rows") + F.col("quarantined_rows"))


def lake_month_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every raw trip file into a fresh lake and check each month's rows against its file."""
    root = new_run_dir(spark, "lake_check")
    lines = raw_lines(spark, tables_dir)
    backfill_lines_to_lake(lines, f"{root}/lake", f"{root}/quarantine")
    return reconcile_lake_months(lines, f"{root}/lake", f"{root}/quarantine")


def ledger_entries(results: DataFrame, ledger: DataFrame) -> DataFrame:
    """Fetch results as new ledger rows, numbered after the ledger's largest attempt id.

    A fetched file is logged as status 200 with its bytes; a failed one
    with no status and the error text.  Attempt ids are gapless in URL order.
    """
    from farebox.operators.indexing import with_row_index

    start = ledger.agg(F.coalesce(F.max("attempt_id"), F.lit(0))).first()[0]
    ok = F.col("status") == "ok"
    rows = results.select(
        "url", F.col("fetched_at").alias("attempted_at"), F.col("attempts").alias("attempt"),
        F.when(ok, F.lit(200).cast("long")).alias("status_code"),
        F.when(ok, F.col("bytes")).cast("long").alias("bytes_received"),
        F.when(~ok, F.col("status")).alias("error"),
    )
    numbered = with_row_index(rows, "url", "_n")
    return numbered.select((F.col("_n") + F.lit(start) + 1).cast("long").alias("attempt_id"),
                           *[c for c in ledger.columns if c != "attempt_id"])


def append_fetch_results(results: DataFrame, ledger: DataFrame, target: str) -> DataFrame:
    """Write the ledger with the new fetch results appended to ``target`` and read it back."""
    ledger.unionByName(ledger_entries(results, ledger)).write.mode("overwrite").parquet(target)
    return ledger.sparkSession.read.parquet(target)
