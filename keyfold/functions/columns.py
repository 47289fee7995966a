"""Column expressions: splitting delimited text, strict number parsing, formatting, and
wall-clock time helpers that never depend on the session time zone.

Every function returns a ``Column`` built from Spark's own expressions, so the work stays
inside whole-stage code generation and never enters a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed around a numeric field before it is read: space, tab, CR and LF.
ASCII_SPACE = " \t\r\n"

# An optional minus sign followed by decimal digits; the 32-bit range is checked by the cast.
INTEGER_PATTERN = r"^-?[0-9]+$"

# Optional sign, digits, an optional fraction and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quoted(sep: str) -> str:
    """A Java regular expression matching ``sep`` literally."""
    return "\\Q" + sep + "\\E"


def split_fields(text: Column | str, sep: str, index: int | None = None) -> Column:
    """Split ``text`` at every literal ``sep`` and drop trailing empty fields.

    An empty line, or a line of separators only, gives an empty array; a null line gives null.
    With ``index`` the 0-based field is returned instead, null when the line is shorter.
    """
    text = _col(text)
    # \z anchors at the very end, so a final carriage return stays part of the last field.
    stripped = F.regexp_replace(text, "(?:" + _quoted(sep) + ")+\\z", "")
    fields = F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, _quoted(sep), -1)
    )
    if index is None:
        return fields
    return F.get(fields, index)


def trim_ascii(text: Column | str) -> Column:
    """Remove spaces, tabs, carriage returns and line feeds from both ends."""
    return F.btrim(_col(text), F.lit(ASCII_SPACE))


def is_int32_text(text: Column | str) -> Column:
    """True when the trimmed text is an optional '-' and digits inside the 32-bit range."""
    trimmed = trim_ascii(text)
    return F.coalesce(
        trimmed.rlike(INTEGER_PATTERN) & trimmed.try_cast("int").isNotNull(), F.lit(False)
    )


def parse_int32(text: Column | str) -> Column:
    """Read text as a 32-bit integer, or null when it is not exactly one.

    Accepts surrounding ASCII white space; rejects '+', decimals, exponents, hex, words,
    empty text and values outside the 32-bit range.
    """
    trimmed = trim_ascii(text)
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("int"))


def is_decimal_text(text: Column | str) -> Column:
    """True when the trimmed text is a finite decimal number."""
    return F.coalesce(parse_double(text).isNotNull(), F.lit(False))


def parse_double(text: Column | str) -> Column:
    """Read text as a finite double, or null when it is not a plain decimal number."""
    trimmed = trim_ascii(text)
    value = trimmed.try_cast("double")
    finite = ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(trimmed.rlike(DECIMAL_PATTERN) & finite, value)


#: Text that a declared type accepts, besides 32-bit integers and doubles. Decimals are checked apart.
TYPED_PATTERNS = {
    "tinyint": INTEGER_PATTERN,
    "smallint": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "boolean": r"^(?i:true|false)$",
    "date": r"^[+-]?[0-9]{4,6}-[0-9]{2}-[0-9]{2}$",
    "timestamp": r"^[+-]?[0-9]{4,6}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$",
}
TYPED_PATTERNS["timestamp_ntz"] = TYPED_PATTERNS["timestamp"]


def parse_typed(text: Column | str, kind: str) -> Column:
    """Read text as a value of the Spark type ``kind``, or null when it does not hold exactly one.

    ``kind`` is a simple type name such as ``bigint``, ``decimal(12,2)``, ``date``, ``timestamp_ntz`` or
    ``boolean``. Surrounding ASCII white space is accepted; a decimal with more digits after the point
    than its type keeps is not, unless they are zeros.
    """
    if kind == "string":
        return _col(text)
    if kind == "int":
        return parse_int32(text)
    if kind == "double":
        return parse_double(text)
    trimmed = trim_ascii(text)
    if kind.startswith("decimal"):
        scale = kind.rstrip(")").split(",")[1]
        pattern = r"^[+-]?[0-9]+(\.[0-9]{0," + scale + r"}0*)?$"
    elif kind in TYPED_PATTERNS:
        pattern = TYPED_PATTERNS[kind]
    else:
        raise ValueError(f"text cannot be read as {kind}")
    return F.when(trimmed.rlike(pattern), trimmed.try_cast(kind))


def fail_on(condition: Column, message: Column | str) -> Column:
    """A predicate that is true, or fails the query when ``condition`` holds.

    Used inside ``where`` so that column pruning cannot skip the check.
    """
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(condition, F.raise_error(msg).cast("boolean")).otherwise(F.lit(True))


def text_or_null(c: Column | str) -> Column:
    """Decimal text of a value, with the word 'null' for a missing one."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def format_fields(template: str, *cols: Column | str) -> Column:
    """Fill a ``%s`` template with the columns' text, 'null' for a missing value; for example
    ``format_fields("%s--%s", "total", "key")``. Pass lists through :func:`format_list`."""
    return F.format_string(template, *[text_or_null(c) for c in cols])


def format_list(c: Column | str) -> Column:
    """An array's elements joined with commas, for use in :func:`format_fields`."""
    return F.array_join(_col(c), ",")


def parse_number(text: Column | str, kind: str = "int", on_error: str = "null") -> Column:
    """Read text as a 32-bit integer (``kind="int"``) or a finite double (``kind="double"``).

    With ``on_error="null"`` text that is not such a number gives null; with
    ``on_error="fail"`` it fails the query.
    """
    value = parse_int32(text) if kind == "int" else parse_double(text)
    if on_error == "null":
        return value
    if on_error != "fail":
        raise ValueError("on_error must be 'null' or 'fail'")
    bad = _col(text).isNotNull() & value.isNull()
    what = "32-bit integer" if kind == "int" else "finite number"
    message = F.concat(F.lit(f"not a {what}: "), _col(text))
    return F.when(bad, F.raise_error(message).cast(kind)).otherwise(value)


def flatten_rows(c: Column | str) -> Column:
    """Concatenate an array of arrays into one array."""
    return F.flatten(_col(c))


def collection_size(c: Column | str) -> Column:
    """Number of elements of an array, as an int."""
    return F.size(_col(c))


def equals_ignore_case(a: Column | str, b: Column | str) -> Column:
    """Case-insensitive equality of two strings (Unicode lower case); null never matches."""
    return F.lower(_col(a)) == F.lower(_col(b))


def bracketed(c: Column | str) -> Column:
    """A string array written as '[a, b]'."""
    return F.concat(F.lit("["), F.array_join(_col(c), ", "), F.lit("]"))


def event_time(c: Column | str) -> Column:
    """A wall-clock timestamp without time zone as the zoned timestamp watermarks need.

    The wall time is read as UTC, so the result never depends on the session time zone and
    never jumps at a daylight-saving change.
    """
    col = F.col(c) if isinstance(c, str) else c
    seconds = F.date_part(F.lit("SECOND"), col)
    return F.make_timestamp_ltz(
        F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.minute(col), seconds, F.lit("UTC")
    )


def hour_start(c: Column | str) -> Column:
    """A wall-clock timestamp truncated to its hour, computed without any time zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp_ntz(
        F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.lit(0), F.lit(0)
    )
