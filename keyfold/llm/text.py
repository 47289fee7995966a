"""Words and match positions as Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of characters other than space and the ASCII controls tab to carriage return.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.array_remove(F.split(text_or_empty(text), WORD_BREAK), "")


def match_spans(
    text: Column,
    pattern: str,
    kind: str,
    keep: Callable[[Column], Column] | None = None,
    hint: Column | None = None,
) -> Column:
    """Leftmost non-overlapping matches as ``array<struct<kind, start, end, value>>``.

    Positions count code points and ``end`` is exclusive. ``keep`` drops matches by their value
    after matching. ``hint`` is a cheaper condition that holds for every text with a match. A null
    text gives an empty array. ``pattern`` must not match the empty string.
    """
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.char_length(gap))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # Gaps and values alternate, so a match starts after the gaps and values before it.
    parts = F.zip_with(gaps, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.char_length(part["value"])
        span = F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), part["value"].alias("value")
        )
        wanted = keep(part["value"]) if keep else F.lit(True)
        return F.struct(
            end.alias("at"),
            F.when(wanted, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    found = F.aggregate(
        F.filter(parts, lambda part: part["value"].isNotNull()),
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        step,
        lambda state: state["spans"],
    )
    has_match = text.rlike(pattern) if hint is None else hint & text.rlike(pattern)
    return F.when(has_match, found).otherwise(none)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span in order, joined with commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def overlaps_any(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))
