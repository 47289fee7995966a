"""Inputs and outputs: Parquet tables, text files with line numbers, and delimited parsing."""

from keyfold.sources.delimited import (
    COUNTS_LAYOUT,
    SCORES_LAYOUT,
    SERIES_LAYOUT,
    TRANSACTIONS_LAYOUT,
    USERS_LAYOUT,
    Field,
    apply_schema,
    good_rows,
    header_line,
    parse_delimited,
    quarantined,
    scan_csv,
    scan_delimited,
    scan_tsv,
    stage_parsed,
)
from keyfold.sources.tables import read_lines_of, read_table, table_path
from keyfold.sources.text import read_lines, scan_text, write_formatted, write_lines
from keyfold.sources.workspace import fresh_folder, shared_root

__all__ = [
    "COUNTS_LAYOUT",
    "SCORES_LAYOUT",
    "SERIES_LAYOUT",
    "TRANSACTIONS_LAYOUT",
    "USERS_LAYOUT",
    "Field",
    "apply_schema",
    "fresh_folder",
    "good_rows",
    "header_line",
    "parse_delimited",
    "quarantined",
    "read_lines",
    "read_lines_of",
    "read_table",
    "scan_csv",
    "scan_delimited",
    "scan_text",
    "scan_tsv",
    "shared_root",
    "stage_parsed",
    "table_path",
    "write_formatted",
    "write_lines",
]
