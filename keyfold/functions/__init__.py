"""Column-level helpers for delimited text and output formatting."""

from keyfold.functions.columns import (
    bracketed,
    collection_size,
    equals_ignore_case,
    event_time,
    fail_on,
    flatten_rows,
    format_fields,
    format_list,
    hour_start,
    is_decimal_text,
    is_int32_text,
    parse_double,
    parse_int32,
    parse_number,
    parse_typed,
    split_fields,
    text_or_null,
    trim_ascii,
)

__all__ = [
    "bracketed",
    "collection_size",
    "equals_ignore_case",
    "event_time",
    "fail_on",
    "flatten_rows",
    "format_fields",
    "format_list",
    "hour_start",
    "is_decimal_text",
    "is_int32_text",
    "parse_double",
    "parse_int32",
    "parse_number",
    "parse_typed",
    "split_fields",
    "text_or_null",
    "trim_ascii",
]
