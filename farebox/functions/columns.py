"""Column expressions used across the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of timestamps in the monthly trip files.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Text to a timestamp without time zone; malformed text raises under ANSI mode."""
    return F.to_timestamp_ntz(_col(c), F.lit(fmt))


def truncate_to_day(c) -> Column:
    """Midnight of the timestamp's wall-clock day, still a ``timestamp_ntz``.

    Going through the date keeps the value free of any session time zone.
    """
    return F.to_date(_col(c)).cast("timestamp_ntz")


def to_day(c) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(c))


def to_month(c) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def concat_label(first, second, separator: str = " / ") -> Column:
    """``first || separator || second`` where a null part counts as empty text."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(separator), F.coalesce(_col(second), F.lit("")))


def cast_integer(c) -> Column:
    """Round half away from zero, then make a long (1.5 -> 2, -2.5 -> -3); null stays null."""
    return F.round(_col(c)).cast("long")


def cast_category(c) -> Column:
    """A numeric code as its integer's decimal text ('1', never '1.0'); null stays null."""
    return _col(c).cast("long").cast("string")


def dataset_name(colour, year, month) -> Column:
    """Monthly source file name ``{colour}_tripdata_{year}-{month:02}.csv.gz``."""
    return F.format_string("%s_tripdata_%d-%02d.csv.gz", _col(colour), _col(year).cast("int"), _col(month).cast("int"))


# Shapes a field must have to count as a value of its type.  The cast that
# follows the pattern rejects impossible values (a 13th month, an overflow).
INTEGER_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^-?[0-9]+\.[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_field(text, spark_type: str) -> Column:
    """Typed value of a text field, or null when the text is not of that type."""
    t = _col(text)
    if spark_type == "string":
        return t
    if spark_type == "long":
        return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("long"))
    if spark_type == "double":
        return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    if spark_type == "timestamp_ntz":
        return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))
    raise ValueError(f"unsupported field type {spark_type}")


def field_is_bad(text, spark_type: str) -> Column:
    """True when a non-null text field does not parse as ``spark_type``."""
    t = _col(text)
    return t.isNotNull() & parse_field(t, spark_type).isNull()
