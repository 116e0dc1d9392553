"""Scalar column functions: timestamps, day and month buckets, labels, casts, names."""

from farebox.functions.columns import (
    cast_category,
    cast_integer,
    concat_label,
    dataset_name,
    parse_timestamp,
    to_day,
    to_month,
    truncate_to_day,
)

__all__ = [
    "cast_category",
    "cast_integer",
    "concat_label",
    "dataset_name",
    "parse_timestamp",
    "to_day",
    "to_month",
    "truncate_to_day",
]
