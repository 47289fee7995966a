"""Tables as tab-separated text that reads back exactly, for exchange with other programs.

Every row is one line. A backslash, TAB, line feed or carriage return inside a value is written as a
backslash and a letter, and a null as ``\\N``, so any text survives and null differs from empty. Numbers
are written with all digits they need, times to the microsecond.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.functions.columns import parse_typed
from keyfold.sources.text import scan_text, write_lines

NULL = "\\N"
#: Characters that would break a line apart, with the letter that stands for them after a backslash.
ESCAPES = {"\t": "t", "\n": "n", "\r": "r"}
#: Doubles that are no decimal numbers.
SPECIAL_DOUBLES = ["NaN", "Infinity", "-Infinity"]


def escape(text: Column) -> Column:
    """Text without TABs and line breaks; null as the null mark."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for raw, letter in ESCAPES.items():
        out = F.replace(out, F.lit(raw), F.lit("\\" + letter))
    return F.coalesce(out, F.lit(NULL))


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""

    def restore(part: Column) -> Column:
        for raw, letter in ESCAPES.items():
            part = F.replace(part, F.lit("\\" + letter), F.lit(raw))
        return part

    # Doubled backslashes are taken apart first, so that what remains of a backslash begins an escape.
    plain = F.array_join(F.transform(F.split(text, r"\\\\", -1), restore), "\\")
    return F.when(text != NULL, F.when(text.contains("\\"), plain).otherwise(text))


def write_exchange(df: DataFrame, path: str) -> None:
    """Write every row as a line of tab-separated fields below ``path``, in the order of the table."""
    fields = [escape(F.col(f"`{name}`").cast("string")) for name in df.columns]
    write_lines(df, F.concat_ws("\t", *fields), path)


def _value(text: Column, kind: str) -> Column:
    if kind in ("double", "float"):
        number = F.when(text.isin(SPECIAL_DOUBLES), text.try_cast("double")).otherwise(parse_typed(text, "double"))
        return number.cast(kind)
    return parse_typed(text, kind)


def parse_exchange(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Lines (``file, line_no, line``) as typed columns with ``reason`` and ``field``, null for good lines.

    A line breaks the schema if it has too few fields, if a value is none of its field's type, or if a
    required field is null. ``field`` names the first field at fault. Further fields are ignored.
    """
    raw = F.split("line", "\t", -1)
    read = lines.select("file", "line_no", "line", F.transform(raw, unescape).alias("_raw"))
    typed = read.withColumns({f.name: _value(F.get("_raw", F.lit(i)), f.dataType.simpleString()) for i, f in enumerate(schema)})
    fault = F.when(F.size("_raw") < len(schema), F.struct(F.lit(f"fewer than {len(schema)} fields").alias("reason"), F.lit(None).cast("string").alias("field")))
    for i, f in enumerate(schema):
        given, name = F.get("_raw", F.lit(i)).isNotNull(), F.lit(f.name).alias("field")
        fault = fault.when(given & F.col(f.name).isNull(), F.struct(F.lit(f"{f.name}: not a {f.dataType.simpleString()}").alias("reason"), name))
        if not f.nullable:
            fault = fault.when(~given, F.struct(F.lit(f"{f.name}: missing").alias("reason"), name))
    return typed.withColumn("_fault", fault).select(
        "file", "line_no", "line", *schema.names, F.col("_fault.reason").alias("reason"), F.col("_fault.field").alias("field")
    )


def read_exchange(spark, path: str, schema: T.StructType) -> DataFrame:
    """Load files of :func:`write_exchange` by a declared schema; see :func:`parse_exchange`."""
    return parse_exchange(scan_text(spark, path), schema)
