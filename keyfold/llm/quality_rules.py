"""Rule-based quality filter run as a short-circuit cascade.

Rules run one after another and the first that rejects a document ends its evaluation. Their order
comes from a sample: the share of documents a rule rejects divided by the time it takes, so cheap
rules that reject much run first. The order changes the work done, never the verdict.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.samples import in_sample
from keyfold.llm.text import text_or_empty, words
from keyfold.sources.tables import read_table

#: Documents drawn to estimate what the rules cost and reject, and how often a timed run goes through them.
SAMPLE_DOCS = 500
SAMPLE_PASSES = 5
#: Windows of this many words are compared to find repetition inside a text.
REPEAT_WORDS = 3
SYMBOLS = r"[#*$%&|<>]"


def measured(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document row: its id, its text and the counts that the rules look at.

    ``n_repeat_words`` counts words inside 3-word windows found at least twice in the text, the
    first occurrence included. A null text counts as empty and has zero everywhere.
    """
    w = REPEAT_WORDS
    last = F.size("tokens") - w
    counted = (
        docs.select(F.col(id_column).alias("doc_id"), text_or_empty(F.col(text_column)).alias("text"))
        .withColumn("tokens", words(F.col("text")))
        .withColumn(
            "windows",
            F.when(
                last >= 0,
                F.transform(
                    F.sequence(F.lit(0), last),
                    lambda i: F.xxhash64(*[F.get("tokens", i + k) for k in range(w)]),
                ),
            ),
        )
        # Equal windows become neighbours; texts without any skip the sort.
        .withColumn(
            "placed",
            F.when(
                F.size(F.array_distinct("windows")) < F.size("windows"),
                F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))),
            ),
        )
        .withColumn(
            "repeats",
            F.sort_array(
                F.array_compact(
                    F.transform(
                        "placed",
                        lambda p, i: F.when(
                            p["h"].eqNullSafe(F.get("placed", i - 1)["h"])
                            | p["h"].eqNullSafe(F.get("placed", i + 1)["h"]),
                            p["at"],
                        ),
                    )
                )
            ),
        )
    )
    covered = F.aggregate(
        "repeats",
        F.struct(F.lit(-w).alias("last"), F.lit(0).alias("total")),
        lambda s, at: F.struct(at.alias("last"), (s["total"] + F.least(F.lit(w), at - s["last"])).alias("total")),
        lambda s: s["total"],
    )
    return counted.withColumn(
        "lines",
        F.transform(
            F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")), lambda line: F.xxhash64(line)
        ),
    ).select(
        "doc_id",
        "text",
        F.size("tokens").cast("long").alias("n_words"),
        F.char_length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def base_failed() -> Column:
    """Too short, or mostly made of repeated passages."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def rules() -> dict[str, Column]:
    """Name and rejecting condition of every rule of the cascade."""
    return {
        "symbols": 10 * F.col("n_symbols") > F.col("n_words"),
        "word_length": (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 20 * F.col("n_words")),
        "repeated_lines": 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
        "few_letters": 2 * F.char_length(F.regexp_replace("text", r"\P{L}+", "")) < F.col("word_chars"),
        "cut_lines": 10 * F.regexp_count("text", F.lit(r"(?m)(?:\.\.\.|…)$")) > 3 * F.col("n_lines"),
        "list_lines": 10 * F.regexp_count("text", F.lit(r"(?m)^\s*[-*•] ")) > 9 * F.col("n_lines"),
    }


def cascade_order(sample: DataFrame, conditions: dict[str, Column]) -> list[str]:
    """Rule names by rejections per second on a small measured sample, the best first.

    ``sample`` should be cached. Every rule runs twice over many passes of it and the faster run counts, less
    the time of a run without a rule, so neither the first reading, nor compiling, nor starting a job is
    taken for the cost of a rule.
    """
    passes = sample.withColumn("_pass", F.explode(F.sequence(F.lit(1), F.lit(SAMPLE_PASSES))))

    def timed(condition: Column) -> tuple[float, float]:
        seconds = []
        for _ in range(2):
            began = time.perf_counter()
            share = passes.agg(F.avg(condition.cast("int"))).first()[0] or 0.0
            seconds.append(time.perf_counter() - began)
        return share, min(seconds)

    sample.count()
    idle = timed(F.col("n_words") < 0)[1]
    gain = {}
    for name, condition in conditions.items():
        share, seconds = timed(condition)
        # Differences below a tenth of an idle run are noise.
        gain[name] = share / max(seconds - idle, idle / 10)
    return sorted(gain, key=lambda name: -gain[name])


def filter_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document row with its counts, ``base_failed`` and ``kept``.

    ``kept`` is false when the base test fails or any rule rejects. Null and empty texts are too
    short and fail. Repeated rows each get a row; an empty table gives an empty result; columns
    other than the two named are ignored.
    """
    conditions = rules()
    drawn = docs.where(in_sample(id_column, min(1.0, SAMPLE_DOCS / max(1, docs.count()))))
    sample = measured(drawn, id_column, text_column).cache()
    order = cascade_order(sample, conditions)
    sample.unpersist()
    # Each later rule stands in the ELSE branch of the one before, so it runs only if needed.
    kept = reduce(
        lambda rest, name: F.when(conditions[name], F.lit(False)).otherwise(rest), reversed(order), F.lit(True)
    )
    return measured(docs, id_column, text_column).withColumn("base_failed", base_failed()).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        F.when(F.col("base_failed"), F.lit(False)).otherwise(kept).alias("kept"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The cascade over every whole text of ``documents``."""
    return filter_quality(read_table(spark, folder, "documents"))
