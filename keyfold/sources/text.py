"""Line-oriented text files: reading with file names and line numbers, and writing lines.

``scan_text`` keeps Spark's splittable line reader, so one large file is still read by many
tasks. Line numbers come from each split's start offset and the row position inside the task;
only one small row per input split is aggregated, never a whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The UTF-8 byte-order mark. Hadoop's line reader drops it from the first line of a file;
# ``scan_text`` puts it back so that lines are returned exactly as stored.
BYTE_ORDER_MARK = "\ufeff"

# Files whose size says nothing about the bytes of their text.
COMPRESSED = r"(?i)\.(gz|bz2|zst|lz4|snappy|deflate|xz)$"


def _relative(path: Column, root: str) -> Column:
    """The part of a file URI after ``root`` (given with or without a scheme)."""
    bare = root.split(":", 1)[1] if "://" in root or root.startswith("file:") else root
    bare = bare.lstrip("/").rstrip("/")
    # URIs escape spaces and other characters; a plus sign stands for itself in them.
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(plain, "^.*?\\Q" + bare + "\\E/", "")


def scan_text(
    spark: SparkSession,
    path: str | list[str],
    max_partitions: int | None = None,
    relative_to: str | None = None,
) -> DataFrame:
    """One row per line of a file, a folder or a glob: ``file, line_no, line``.

    Lines are split at '\\n' only, so carriage returns, spaces and byte-order marks stay in the
    line. ``line_no`` is 1-based within each file. ``file`` is the file's URI, or its path below
    ``relative_to`` when given. ``max_partitions`` caps the partition count without a shuffle;
    it never changes the rows. In compressed files a byte-order mark is left out of the first line.

    The text is read twice: once to count the lines and bytes of every split, once to number
    the lines. Jobs that need the lines more than once stage them as Parquet after one parse.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    located = raw.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_size").alias("_size"),
        F.col("_metadata.file_block_start").alias("_block"),
        # Consecutive within one task, and one split is read by one task in order.
        F.monotonically_increasing_id().alias("_pos"),
    )
    blocks = located.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_pos").alias("_first"),
        F.sum(F.octet_length("line")).alias("_bytes"),
        F.max("_size").alias("_size"),
    )
    in_file = Window.partitionBy("_path")
    earlier = in_file.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "_path",
        "_block",
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        # Bytes not accounted for by lines and their '\n' separators: 3 (or 2 when the last
        # line has no '\n') when the file starts with a byte-order mark, else 0 or -1.
        (
            (F.max("_size").over(in_file) - F.sum("_bytes").over(in_file) - F.sum("_n").over(in_file) >= 2)
            & ~F.col("_path").rlike(COMPRESSED)
        ).alias("_bom"),
    )
    numbered = located.join(blocks, ["_path", "_block"]).select(
        (_relative(F.col("_path"), relative_to) if relative_to else F.col("_path")).alias("file"),
        (F.col("_before") + F.col("_pos") - F.col("_first") + 1).alias("line_no"),
        "line",
        "_bom",
    )
    restored = numbered.select(
        "file",
        "line_no",
        F.when(
            (F.col("line_no") == 1) & F.col("_bom"), F.concat(F.lit(BYTE_ORDER_MARK), "line")
        )
        .otherwise(F.col("line"))
        .alias("line"),
    )
    if max_partitions is not None:
        restored = restored.coalesce(max_partitions)
    return restored


def write_lines(df: DataFrame, line: Column | str, path: str, order_by: list | None = None) -> None:
    """Write one text line per row to ``path``, a folder that must not exist yet.

    A value with a newline would read back as two lines, so it fails the write.

    With ``order_by`` the rows are range-partitioned and sorted, so reading the part files in
    name order gives the lines in that order.
    """
    out = df.orderBy(*order_by) if order_by else df
    line_col = F.col(line) if isinstance(line, str) else line
    broken = F.raise_error(F.concat(F.lit("a line must not contain a newline: "), line_col))
    line_col = F.when(line_col.contains("\n"), broken).otherwise(line_col)
    out.select(line_col.alias("value")).write.mode("errorifexists").text(path)


def write_formatted(
    df: DataFrame, template: str, cols: list, path: str, order_by: list | None = None
) -> None:
    """Write one line per row, filling a ``%s`` template with ``cols`` ('null' for a missing
    value), for example ``write_formatted(top, "%s--%s", ["total", "key"], out)``."""
    from keyfold.functions.columns import format_fields

    write_lines(df, format_fields(template, *cols), path, order_by)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read back text written by :func:`write_lines`: one ``line`` per text line."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))
