"""Positional parsing of delimited lines with a quarantine for bad lines.

A line is split at a literal separator with trailing empty fields dropped, fields are picked by
position, extra fields are ignored and quotes are literal. Numeric fields must be exact: a
32-bit integer is an optional '-' and digits, a double is a finite decimal number, both allowed
surrounding ASCII white space. Each line either becomes one typed row or one quarantine row with
the reason; nothing is silently lost. Other types have their usual text form.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.functions.columns import fail_on, parse_typed, split_fields

TAB = "\t"
COMMA = ","

# The layouts of the text sources: separator and field names in file order.
USERS_LAYOUT = (TAB, ["userId", "location"])
TRANSACTIONS_LAYOUT = (TAB, ["transactionId", "productId", "userId", "quantity", "price"])
SCORES_LAYOUT = (COMMA, ["id", "name", "score"])
COUNTS_LAYOUT = (COMMA, ["key", "count"])
SERIES_LAYOUT = (COMMA, ["name", "time", "value"])


def header_line(layout: tuple[str, list[str]]) -> str:
    """The header line a file of this layout may start with."""
    sep, names = layout
    return sep.join(names)


@dataclass(frozen=True)
class Field:
    """A field taken by position: ``kind`` is a simple type name such as 'string', 'int' or 'date'."""

    index: int
    name: str
    kind: str = "string"


def _wrong_type(kind: str) -> str:
    """The reason given for text that is no value of ``kind``."""
    return {"int": "not a 32-bit integer", "double": "not a finite number"}.get(kind, f"not a {kind}")


def parse_delimited(
    lines: DataFrame,
    sep: str,
    fields: list[Field],
    *,
    min_fields: int | None = None,
    header: str | None = None,
    on_error: str = "drop",
    keep: list[str] | None = None,
    keep_fields: bool = False,
) -> DataFrame:
    """Parse a ``line`` column into typed fields and a ``reason`` column.

    Good lines have a null ``reason``; bad lines keep their text and the first rule they break,
    with the offending field in ``field``. ``keep`` columns (default ``file, line_no``) are
    carried through. ``on_error="fail"`` makes the query fail on the first bad line instead.
    Use :func:`good_rows` and :func:`quarantined` to take the two parts.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    keep = ["file", "line_no"] if keep is None else keep
    split = lines.select(*keep, "line", split_fields("line", sep).alias("_fields"))
    arr = F.col("_fields")
    reason = broken_rule(arr, F.col("line"), fields, min_fields=min_fields, header=header)
    parsed = split.select(
        *keep,
        "line",
        *([arr.alias("fields")] if keep_fields else []),
        *[parse_typed(F.get(arr, f.index), f.kind).alias(f.name) for f in fields],
        reason.alias("reason"),
    )
    parsed = parsed.withColumn("field", _failing_field(fields))
    if on_error == "fail":
        where = F.concat_ws(":", F.coalesce(F.col("file"), F.lit("?")), F.col("line_no"))
        msg = F.concat(F.lit("bad line "), where, F.lit(": "), F.col("reason"))
        parsed = parsed.where(fail_on(F.col("reason").isNotNull(), msg))
    return parsed


def broken_rule(
    fields_array: Column,
    line: Column,
    fields: list[Field],
    *,
    min_fields: int | None = None,
    header: str | None = None,
) -> Column:
    """The first rule a split line breaks, or null for a good line.

    Rules in order: the header line, too few fields, then each numeric field in position order.
    """
    need = min_fields if min_fields is not None else max(f.index for f in fields) + 1
    rules = []
    if header is not None:
        rules.append((line == header, "header line"))
    rules.append((F.size(fields_array) < need, f"fewer than {need} fields"))
    for f in fields:
        if f.kind != "string":
            value = parse_typed(F.get(fields_array, f.index), f.kind)
            rules.append((value.isNull(), f"{f.name}: {_wrong_type(f.kind)}"))
    # One flat CASE WHEN: the first rule that holds names the reason.
    reason = F.when(rules[0][0], F.lit(rules[0][1]))
    for condition, text in rules[1:]:
        reason = reason.when(condition, F.lit(text))
    return reason


def _failing_field(fields: list[Field]) -> Column:
    """The name of the field named in ``reason``, or null for line-level reasons."""
    out = F.lit(None).cast("string")
    for f in reversed(fields):
        out = F.when(F.col("reason").startswith(f.name + ":"), F.lit(f.name)).otherwise(out)
    return out


def good_rows(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """The typed rows of good lines."""
    return parsed.where(F.col("reason").isNull()).select(*columns)


def quarantined(parsed: DataFrame) -> DataFrame:
    """The bad lines with their location, text and reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "file", "line_no", "line", "reason", "field"
    )


def schema_fields(schema: T.StructType) -> list[Field]:
    """Positional fields for a declared schema: field ``i`` of a line is column ``schema[i]``."""
    return [Field(i, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]


def declare_required(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Mark the schema's required columns non-nullable on rows of good lines.

    Good lines have passed every check, so their required values are present; coalescing with
    a literal records that in the plan, and the columns become non-nullable.
    """
    moment = dt.datetime(1970, 1, 1)
    stand_in = {"string": "", "boolean": False, "date": moment.date(), "timestamp": moment, "timestamp_ntz": moment}
    out = []
    for f, spec in zip(schema_fields(schema), schema.fields):
        c = F.col(f.name)
        if not spec.nullable:
            c = F.coalesce(c, F.lit(stand_in.get(f.kind, Decimal(0) if f.kind.startswith("decimal") else 0)).cast(f.kind))
        out.append(c.alias(f.name))
    return rows.select(
        F.coalesce(F.col("file"), F.lit("")).alias("file"),
        F.coalesce(F.col("line_no"), F.lit(0)).alias("line_no"),
        *out,
    )


def apply_schema(
    lines: DataFrame,
    sep: str,
    schema: T.StructType,
    *,
    header: str | None = None,
    on_error: str = "drop",
) -> tuple[DataFrame, DataFrame]:
    """Give positional fields the names, types and required flags of ``schema``.

    Field ``i`` of each line becomes column ``schema[i]``. Returns ``(rows, quarantine)``:
    rows of good lines carry ``file, line_no`` and the typed fields, with non-nullable columns
    where the schema says so; quarantine rows carry the line, the reason and the failing field.
    """
    fields = schema_fields(schema)
    parsed = parse_delimited(
        lines, sep, fields, min_fields=len(fields), header=header, on_error=on_error
    )
    rows = declare_required(parsed.where(F.col("reason").isNull()), schema)
    return rows, quarantined(parsed)


def stage_parsed(parsed: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write parsed lines once, split into good and quarantined parts, and read both back.

    One scan of the input feeds both outputs; later stages read typed Parquet instead of
    re-parsing text, and the written table cuts the lineage.
    """
    part = F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("quarantine"))
    staged = parsed.withColumn("part", part)
    staged.write.mode("errorifexists").partitionBy("part").parquet(folder)
    spark = parsed.sparkSession
    # The known schema lets an input without any lines read back as an empty table.
    back = spark.read.schema(staged.schema).parquet(folder)
    good = back.where(F.col("part") == "good").drop("part")
    bad = back.where(F.col("part") == "quarantine").select(
        "file", "line_no", "line", "reason", "field"
    )
    return good, bad


def scan_delimited(
    spark,
    path: str | list[str],
    sep: str,
    fields: list[Field],
    *,
    on_error: str = "fail",
    header: str | None = None,
    min_fields: int | None = None,
) -> DataFrame:
    """Read delimited text files (a file, a folder or a glob) into typed columns by position.

    Rows carry ``file`` and ``line_no``. With ``on_error="fail"`` a bad line fails the query;
    with ``"drop"`` bad lines are left out (use :func:`parse_delimited` on
    :func:`keyfold.sources.text.scan_text` output to keep them as a quarantine).
    """
    from keyfold.sources.text import scan_text

    parsed = parse_delimited(
        scan_text(spark, path), sep, fields, on_error=on_error, header=header, min_fields=min_fields
    )
    return good_rows(parsed, ["file", "line_no", *[f.name for f in fields]])


def scan_csv(spark, path: str | list[str], fields: list[Field], on_error: str = "fail") -> DataFrame:
    """Comma-separated text files to typed columns picked by position; extra fields ignored."""
    return scan_delimited(spark, path, COMMA, fields, on_error=on_error)


def scan_tsv(spark, path: str | list[str], fields: list[Field], on_error: str = "fail") -> DataFrame:
    """Tab-separated text files to typed columns picked by position; extra fields ignored."""
    return scan_delimited(spark, path, TAB, fields, on_error=on_error)
