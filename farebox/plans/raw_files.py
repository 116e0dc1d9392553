"""Jobs over the raw text of the monthly trip files: quarantine, audits, inference, samples.

The raw lines table holds each file as ``(file_name, line_number, line)``;
the same jobs run on real files through
:func:`farebox.sources.text_files.read_text_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.relational import preview, union_months
from farebox.schemas import YELLOW_CSV_COLUMNS, csv_schema
from farebox.sources.csv_lines import FILE, NUMBER, distinct_headers, parse_trip_lines, text_fields
from farebox.sources.inference import infer_types, mixed_type_audit
from farebox.session import read_table

DEFAULT_FILE = "yellow_tripdata_2024-01.csv.gz"


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_csv_lines")


def file_lines(spark: SparkSession, tables_dir: str, *names: str) -> DataFrame:
    return raw_lines(spark, tables_dir).where(F.col(FILE).isin(*names))


def colour_lines(spark: SparkSession, tables_dir: str, colour: str) -> DataFrame:
    return raw_lines(spark, tables_dir).where(F.col(FILE).startswith(f"{colour}_tripdata_"))


def find_malformed_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line of every raw file that no loader can parse, with the reason."""
    return parse_trip_lines(raw_lines(spark, tables_dir)).malformed


def audit_mixed_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and column: how many values are null, integer, float or other text."""
    return mixed_type_audit(raw_lines(spark, tables_dir))


def infer_table_schema(spark: SparkSession, tables_dir: str, colour: str = "yellow") -> DataFrame:
    """Column types for a CREATE TABLE, from every line of one colour's files."""
    lines = colour_lines(spark, tables_dir, colour)
    headers = distinct_headers(lines)
    if len(headers) != 1:
        raise ValueError(f"expected one header layout for {colour} files, found {len(headers)}")
    return infer_types(lines, headers[0])


def sample_csv_rows(spark: SparkSession, tables_dir: str, file: str = DEFAULT_FILE, n: int = 100) -> DataFrame:
    """The first ``n`` data lines of one file, split into its columns as text."""
    lines = file_lines(spark, tables_dir, file)
    headers = distinct_headers(lines)
    if not headers:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in YELLOW_CSV_COLUMNS))
    fields = text_fields(lines, headers[0], keep=(NUMBER,))
    return preview(fields, n, [F.col(NUMBER)]).drop(NUMBER)


def read_csv_with_type_overrides(spark: SparkSession, tables_dir: str, overrides: dict | None = None) -> DataFrame:
    """The yellow files with chosen columns, by position, forced to a type; malformed lines left out."""
    overrides = {6: "string", 7: "string"} if overrides is None else overrides
    return parse_trip_lines(colour_lines(spark, tables_dir, "yellow"), overrides=overrides).rows


def union_monthly_files(spark: SparkSession, tables_dir: str, colour: str = "yellow") -> DataFrame:
    """All months of one colour under one schema, although each month's inferred types differ.

    Each file is first typed by its own values (an integer column with a
    ``1.0`` somewhere comes out double in that month only): one aggregation
    pass decides the types of every file at once.  Files with the same
    inferred types are read together, each group is cast by name to the
    declared trip schema, and the groups are combined.  Lines that are
    malformed under the declared types are left out.
    """
    lines = colour_lines(spark, tables_dir, colour)
    headers = distinct_headers(lines)
    if not headers:
        return spark.createDataFrame([], csv_schema(YELLOW_CSV_COLUMNS))
    texts = {f.name for f in csv_schema([c for h in headers for c in h.split(",")]).fields if f.dataType.simpleString() == "string"}

    def declared(column: str, inferred: dict[str, str]) -> str:
        """A file's own type for a column; one that is declared as text stays text, with its leading zeros."""
        return "string" if column in texts else inferred.get(column, "string")

    frames = []
    for header in headers:
        inferred: dict[str, dict[str, str]] = {}
        for r in infer_types(lines, header, by_file=True).collect():
            inferred.setdefault(r[FILE], {})[r["column"]] = r["spark_type"]
        groups: dict[tuple, list[str]] = {}
        for name, types in inferred.items():
            groups.setdefault(tuple(sorted(types.items())), []).append(name)
        for signature, names in sorted(groups.items(), key=lambda g: g[1]):
            types = dict(signature)
            group = lines.where(F.col(FILE).isin(*names))
            # Lines are judged by the declared types and valued by the group's own types.
            typed = parse_trip_lines(group, headers=[header], value_type_of=lambda c, m=types: declared(c, m))
            frames.append(typed.rows)
    columns = list(dict.fromkeys(c for header in headers for c in header.split(",")))
    return union_months(frames, csv_schema(columns))
