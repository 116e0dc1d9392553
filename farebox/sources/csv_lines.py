"""Parsing trip CSV text with Spark expressions.

A trip file arrives as lines: ``(file_name, line_number, line)``, where line 0
of each file is its header.  The same frame comes from a table of raw lines
or from :func:`farebox.sources.text_files.read_text_lines` over real files.

Rules shared by every loader:

* a trailing carriage return ends the line and is not part of the last field;
* blank lines are skipped, the header never counts as data;
* fields are split on commas (the files use no quoting), an empty field is null;
* a data line is malformed when its field count differs from its header's or
  when a field does not parse as its column's type.  Malformed lines are
  quarantined with a reason instead of being loaded.

Parsing is pure column expressions (``split``, ``rlike``, ``try_cast``) so it
runs inside whole-stage code generation; nothing is parsed in Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.schemas import csv_type
from farebox.session import stored, temporary_dir

FILE = "file_name"
NUMBER = "line_number"
TEXT = "line"


class ParsedLines(NamedTuple):
    """Typed rows of well-formed lines and the quarantine of malformed ones."""

    rows: DataFrame
    malformed: DataFrame


def clean_text(c: Column | str = TEXT) -> Column:
    """Line text without its trailing carriage return."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, "\r$", "")


def is_blank(c: Column) -> Column:
    return F.trim(c) == ""


def split_fields(text: Column) -> Column:
    """Comma-separated fields, keeping empty trailing ones."""
    return F.split(text, ",", -1)


def header_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, header)`` for every file: the text of its line 0."""
    return lines.where(F.col(NUMBER) == 0).select(F.col(FILE), clean_text().alias("_header"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines after each file's header, with the header text attached.

    The header table has one row per file.  It is stored first, so that the
    planner knows its real size and need not shuffle the lines to attach it.
    """
    headers = stored(header_lines(lines))
    body = lines.where(F.col(NUMBER) != 0).withColumn("_text", clean_text()).where(~is_blank(F.col("_text")))
    return body.join(headers, FILE, "inner")


def distinct_headers(lines: DataFrame) -> list[str]:
    """The distinct header texts among the files: one per file layout.

    This is schema discovery, not data: its size is the number of layouts.
    """
    return sorted(r[0] for r in header_lines(lines).select("_header").distinct().collect())


# Shape of one field of each type, for the whole-line pattern (fields never hold a comma).
FIELD_PATTERNS = {
    "long": r"-?[0-9]+",
    "double": r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?",
    "timestamp_ntz": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "string": r"[^,]*",
}


def line_pattern(types: list[str]) -> str:
    """One anchored pattern that a well-formed line of these column types matches.

    Checking a line with a single pattern keeps the generated code small and
    reads each line once, however many columns the layout has.
    """
    return "^" + ",".join(f"(?:{FIELD_PATTERNS[t]})?" for t in types) + "$"


def _typed(raw: Column, spark_type: str) -> Column:
    return raw if spark_type == "string" else raw.try_cast(spark_type)


def _parse_layout(body: DataFrame, header: str, type_of: Callable[[str], str], keep: tuple[str, ...],
                  overrides: Mapping[int, str] | None, value_type_of: Callable[[str], str] | None,
                  folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    columns = header.split(",")
    types = [overrides.get(i, type_of(c)) if overrides else type_of(c) for i, c in enumerate(columns)]
    value_types = [value_type_of(c) for c in columns] if value_type_of else types
    part = body.where(F.col("_header") == header).withColumn("_fields", split_fields(F.col("_text")))
    raw = [F.nullif(F.try_element_at(F.col("_fields"), F.lit(i + 1)), F.lit("")) for i in range(len(columns))]
    # The pattern checks shapes; casts then catch impossible dates and overflowing integers.
    out_of_range = F.lit(False)
    for r, t in zip(raw, types):
        if t in ("long", "timestamp_ntz"):
            out_of_range = out_of_range | (r.isNotNull() & _typed(r, t).isNull())
    reason = (
        F.when(F.size("_fields") != len(columns), F.lit("field_count"))
        .when(~F.col("_text").rlike(line_pattern(types)) | out_of_range, F.lit("bad_value"))
    )
    part = part.withColumn("_reason", reason)
    if folder:
        # Only malformed lines are needed as text; values of the others are typed here.
        good = F.col("_reason").isNull()
        judged = part.select(*[F.col(k) for k in dict.fromkeys((*keep, FILE, NUMBER))], F.when(~good, F.col(TEXT)).alias(TEXT), "_reason",
                             *[F.when(good, _typed(r, t)).alias(f"_v{i}") for i, (r, t) in enumerate(zip(raw, value_types))])
        judged.write.parquet(folder)
        part = judged.sparkSession.read.schema(judged.schema).parquet(folder)
        values = [F.col(f"_v{i}") for i in range(len(columns))]
    else:
        values = [_typed(r, t) for r, t in zip(raw, value_types)]
    rows = part.where(F.col("_reason").isNull()).select(
        *[F.col(k) for k in keep],
        *[v.alias(c) for v, c in zip(values, columns)],
    )
    malformed = part.where(F.col("_reason").isNotNull()).select(FILE, NUMBER, F.col("_reason").alias("reason"), TEXT)
    return rows, malformed


def parse_trip_lines(lines: DataFrame, keep: tuple[str, ...] = (), type_of: Callable[[str], str] = csv_type,
                     overrides: Mapping[int, str] | None = None, headers: list[str] | None = None,
                     value_type_of: Callable[[str], str] | None = None, folder: str | None = None) -> ParsedLines:
    """Typed rows and quarantined lines of trip files given as lines.

    ``keep`` lists columns of ``lines`` to carry into the rows (for example
    the file name).  ``overrides`` forces columns, by zero-based position, to a
    type; a column forced to ``string`` keeps its text exactly, so a code
    like ``007`` survives.  Files with different headers are parsed each by
    their own header and combined by column name.  ``value_type_of``, when
    given, types the values of well-formed lines differently from the types
    used to judge them (each month's own inferred types, say).  With a
    ``folder`` every line is judged once, now, and both results read what is
    written there; see :func:`parsed_once`.
    """
    body = data_lines(lines)
    layouts = headers if headers is not None else distinct_headers(lines)
    if not layouts:
        empty = body.where(F.lit(False))
        return ParsedLines(empty.select(*keep), empty.select(FILE, NUMBER, F.lit(None).cast("string").alias("reason"), TEXT))
    parts = [_parse_layout(body, h, type_of, keep, overrides, value_type_of, folder and f"{folder}/{i}") for i, h in enumerate(layouts)]
    rows, malformed = parts[0]
    for r, m in parts[1:]:
        rows = rows.unionByName(r, allowMissingColumns=True)
        malformed = malformed.unionByName(m)
    return ParsedLines(rows, malformed)


@contextmanager
def parsed_once(lines: DataFrame, **options) -> Iterator[ParsedLines]:
    """:func:`parse_trip_lines` for loads that write both results: one copy of the judged lines serves both.

    The copy lies in the shared folder, where lost executors don't matter, and
    is removed at the end of the block.  Write every result before that.
    """
    with temporary_dir(lines.sparkSession, "judged") as folder:
        yield parse_trip_lines(lines, folder=folder, **options)


def text_fields(lines: DataFrame, header: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Data lines split into the header's columns as text, padded with nulls.

    Missing trailing fields and empty fields are null; extra fields are dropped.
    """
    columns = header.split(",")
    body = data_lines(lines).where(F.col("_header") == header).withColumn("_fields", split_fields(F.col("_text")))
    return body.select(
        *[F.col(k) for k in keep],
        *[F.nullif(F.try_element_at(F.col("_fields"), F.lit(i + 1)), F.lit("")).alias(c) for i, c in enumerate(columns)],
    )


def padded_fields(lines: DataFrame) -> DataFrame:
    """Every data line with its header's column names and its fields padded to them.

    Returns ``(file_name, line_number, _names, _values)``: two arrays of the
    header's length, so per-column audits can run over files of any layout.
    """
    body = data_lines(lines)
    names = split_fields(F.col("_header"))
    fields = split_fields(F.col("_text"))
    padded = F.slice(F.concat(fields, F.array_repeat(F.lit(None).cast("string"), F.size(names))), 1, F.size(names))
    values = F.transform(padded, lambda v: F.nullif(v, F.lit("")))
    return body.select(FILE, NUMBER, names.alias("_names"), values.alias("_values"))
