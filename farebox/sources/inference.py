"""Type inference and mixed-type audits over CSV text, computed over all rows.

Both run as one aggregation pass over the lines: per column, conditional
counts of the values that parse as each candidate type.  The pass reads
every line, so a single odd value anywhere decides a column's type, which a
sample-based inference would miss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import DECIMAL_PATTERN, INTEGER_PATTERN, parse_field
from farebox.sources.csv_lines import FILE, padded_fields, text_fields

# Candidate types in the order they are tried, with the SQL database type each maps to.
CANDIDATE_TYPES = ("long", "double", "timestamp_ntz")
SQL_TYPES = {
    "long": "BIGINT",
    "double": "FLOAT(53)",
    "timestamp_ntz": "TIMESTAMP WITHOUT TIME ZONE",
    "string": "TEXT",
}


def infer_types(lines: DataFrame, header: str, by_file: bool = False) -> DataFrame:
    """``(position, column, spark_type, sql_type)`` for each header column.

    A column's type is the first of long, double, timestamp_ntz that every
    non-null value parses as; a column with no values, or with any value that
    fits none of them, is string.  With ``by_file`` the types are decided per
    file in the same single pass, and each row also carries ``file_name``.
    """
    columns = header.split(",")
    fields = text_fields(lines, header, keep=(FILE,) if by_file else ())
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(f"`{c}`")
        aggs.append(F.count(v).alias(f"n{i}"))
        for t in CANDIDATE_TYPES:
            aggs.append(F.count(parse_field(v, t)).alias(f"{t}{i}"))
    counts = fields.groupBy(FILE).agg(*aggs) if by_file else fields.agg(*aggs)

    def chosen(i: int):
        n = F.col(f"n{i}")
        expr = F.when(n == 0, F.lit("string"))
        for t in CANDIDATE_TYPES:
            expr = expr.when(F.col(f"{t}{i}") == n, F.lit(t))
        return expr.otherwise(F.lit("string"))

    entries = [F.struct(F.lit(i).cast("long").alias("position"), F.lit(c).alias("column"), chosen(i).alias("spark_type"))
               for i, c in enumerate(columns)]
    sql_map = F.create_map(*[x for k, v in SQL_TYPES.items() for x in (F.lit(k), F.lit(v))])
    keys = [FILE] if by_file else []
    return (
        counts.select(*keys, F.explode(F.array(*entries)).alias("e"))
        .select(*keys, "e.position", "e.column", "e.spark_type")
        .withColumn("sql_type", sql_map[F.col("spark_type")])
    )


def mixed_type_audit(lines: DataFrame) -> DataFrame:
    """Per file and header position: counts of null, integer, float and text values.

    Integers are an optional minus and digits (``007`` included); floats an
    optional minus, digits, a point and digits; anything else non-empty is
    text.  Works across file layouts because each line carries its header.
    """
    fields = padded_fields(lines)
    cells = fields.select(FILE, F.posexplode(F.arrays_zip(F.col("_names").alias("column"), F.col("_values").alias("value"))))
    v = F.col("col.value")
    is_int = v.rlike(INTEGER_PATTERN)
    is_float = v.rlike(DECIMAL_PATTERN) & ~is_int
    return cells.groupBy(F.col(FILE), F.col("pos").cast("long").alias("position"), F.col("col.column").alias("column")).agg(
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(v.isNotNull() & is_int).alias("integers"),
        F.count_if(v.isNotNull() & is_float).alias("floats"),
        F.count_if(v.isNotNull() & ~is_int & ~is_float).alias("texts"),
    )
