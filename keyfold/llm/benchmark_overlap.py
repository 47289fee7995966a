"""Finds benchmark passages in training text, tolerating substituted words.

A spaced seed hashes the words at fixed places of a window and ignores the others, so a window still
matches when a word in an ignored place was changed. A hit aligns a text with a benchmark item; the
words of both are then compared along the alignment, and one passage with enough equal words is a leak,
whatever stands around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.components import stored
from keyfold.llm.text import words
from keyfold.sources.tables import read_table

#: Places that count (1) within a window of words. Together they hit every passage of PASSAGE_WORDS
#: with AGREEMENT, wherever its changed words are.
MASKS = ("1000111", "1011001")
SPAN = len(MASKS[0])
#: A leak repeats this many words of an item, or the whole of a shorter one, save for substitutions.
PASSAGE_WORDS = 13
#: Share of a passage's words that must agree.
AGREEMENT = 0.75
#: Items of fewer words must agree in all of them.
TOLERANT_WORDS = 8


def offsets(mask: str) -> list[int]:
    return [i for i, place in enumerate(mask) if place == "1"]


def word_hashes(text: str) -> Column:
    return F.transform(words(F.lower(text)), lambda w: F.xxhash64(w))


def seeds(hashes: str, masks: tuple[str, ...]) -> Column:
    """The seeds of a column of word hashes, mask by mask; none for texts shorter than the masks."""
    starts = F.sequence(F.lit(0), F.size(hashes) - len(masks[0]))

    def masked(number: int, mask: str) -> Column:
        return F.transform(
            starts, lambda i: F.xxhash64(F.lit(number), *[F.get(hashes, i + o) for o in offsets(mask)])
        )

    per_mask = [masked(number, mask) for number, mask in enumerate(masks)]
    return F.when(F.size(hashes) >= len(masks[0]), F.concat(*per_mask)).otherwise(F.array().cast("array<bigint>"))


def seeded(texts: DataFrame, key: str, masks: tuple[str, ...]) -> DataFrame:
    """One row per seed of ``text``: the key, ``seed`` and its word position ``at``; masks are equally long."""
    hashed = texts.select(key, word_hashes("text").alias("hashes"))
    windows = hashed.select(key, F.size("hashes").alias("n_words"), seeds("hashes", masks).alias("seeds"))
    # The outer form keeps Spark from evaluating the seeds a second time in a filter of its own; the
    # null seed it gives texts without any matches nothing.
    return windows.select(key, "n_words", F.posexplode_outer("seeds").alias("nth", "seed")).select(
        key, "seed", (F.col("nth") % (F.col("n_words") - len(masks[0]) + 1)).alias("at")
    )


def alignments(texts: DataFrame, items: DataFrame) -> DataFrame:
    """``text_hash, item_hash, shift`` wherever a text and an item share a seed.

    Items too short for the masks are looked up whole, each length that occurs by a mask of its own.
    """
    length = F.size(words("text"))
    short = items.where(length.between(1, SPAN - 1)).select(length.alias("n")).distinct().collect()
    found = None
    for masks in [MASKS, *[("1" * row["n"],) for row in short]]:
        n = len(masks[0])
        sought = items.where(length >= SPAN if masks == MASKS else length == n)
        right = seeded(sought, "item_hash", masks).withColumnRenamed("at", "item_at")
        hits = seeded(texts, "text_hash", masks).join(right, "seed")
        hits = hits.select("text_hash", "item_hash", (F.col("at") - F.col("item_at")).alias("shift"))
        found = hits if found is None else found.unionByName(hits)
    return found.distinct()


def agreeing_words(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_matched``, the equal words in passages that agree; others are left out.

    Takes ``text_words, item_words, shift``.
    """
    equal = F.transform(
        "item_words", lambda w, i: F.coalesce(F.get("text_words", i + F.col("shift")) == w, F.lit(False)).cast("int")
    )
    n = F.size("item_words")
    width = F.least(F.lit(PASSAGE_WORDS), n)
    needed = F.when(n < TOLERANT_WORDS, n).otherwise(F.ceil(width * AGREEMENT))
    total = lambda values: F.aggregate(values, F.lit(0), lambda a, b: a + b)
    agrees = F.transform(F.sequence(F.lit(0), n - width), lambda i: total(F.slice("equal", i + 1, width)) >= needed)
    # A word is part of the passages that start at most width - 1 words before it.
    first = lambda i: F.greatest(F.lit(0), i - width + 1)
    within = lambda i: F.exists(F.slice("agrees", first(i) + 1, i - first(i) + 1), lambda passage: passage)
    matched = F.transform("equal", lambda e, i: F.when(within(i), e).otherwise(0))
    judged = aligned.withColumn("equal", equal).withColumn("agrees", agrees)
    return judged.where(F.array_contains("agrees", True)).withColumn("n_matched", total(matched).cast("long"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, text_hash, item_id, n_matched`` for every document that repeats a benchmark item.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``. Null and empty texts match
    nothing; repeated rows give one result row. Items under TOLERANT_WORDS words are found where all
    their words follow each other; one of 8 or 9 words with two of them changed may be missed.
    The joins leave it to Spark whether a side is small enough to broadcast.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    named = benchmark.select("item_id", "text", F.xxhash64("text").alias("item_hash"))
    items = named.select("item_hash", "text").distinct()
    found = stored(alignments(texts, items), "alignments")
    # Copies of a text are compared once.
    hit = texts.join(found.select("text_hash").distinct(), "text_hash", "left_semi")
    compared = hit.groupBy("text_hash").agg(F.first("text").alias("text")).select("text_hash", word_hashes("text").alias("text_words"))
    aligned = found.join(compared, "text_hash").join(items.select("item_hash", word_hashes("text").alias("item_words")), "item_hash")
    leaks = agreeing_words(aligned).groupBy("text_hash", "item_hash").agg(F.max("n_matched").alias("n_matched"))
    leaks = stored(leaks, "leaks").join(named.select("item_id", "item_hash").distinct(), "item_hash")
    return (
        texts.select("doc_id", "text_hash")
        .join(leaks, "text_hash")
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(F.max("n_matched").alias("n_matched"))
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that repeat no benchmark item, unchanged."""
    leaks = find_leaks(docs, benchmark).select(F.col("doc_id").alias("leak_id"), "text_hash").distinct()
    rows = docs.select(F.struct("*").alias("record"), F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("row_hash"))
    leaked = F.col("row_id").eqNullSafe(F.col("leak_id")) & (F.col("row_hash") == F.col("text_hash"))
    return rows.join(leaks, leaked, "left_anti").select("record.*")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that repeats an item of ``benchmark``, with the item and the words that agree."""
    leaks = find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return leaks.select("doc_id", "item_id", "n_matched")
