"""Reading the input tables.

Tables are Parquet files or folders named ``<folder>/<name>.parquet``. Reads are lazy, so
Catalyst prunes columns and pushes filters into the Parquet scan of whatever query uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read the table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_lines_of(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """The lines of one text source from a lines table: ``file, line_no, line``.

    The lines table holds one row per line of a set of text files, with the source each file
    belongs to; it stands for a folder of files read with :func:`keyfold.sources.text.scan_text`,
    which yields the same three columns.
    """
    lines = read_table(spark, folder, "raw_lines")
    return lines.where(lines.source == source).select("file", "line_no", "line")
