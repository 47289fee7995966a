"""Groups spelling variants of words: rare words one letter away from a much more frequent one.

All words of a corpus are counted, then pairs one edit apart are found by asymmetric chunks. The longer
word of a pair gives two disjoint chunks, its first and its last half. An edit can damage only one of
them, so the other stands in the shorter word, moved by one place at most. The shorter word gives its
grams of the same length at the places where such a chunk can lie. The half with the edit is cut the same
way once more, so that words meet only if about three quarters of their letters agree and a common
prefix or ending brings no crowds together. Words that meet are verified by their edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.components import stored
from keyfold.llm.text import text_or_empty

#: A word is a maximal run of these letters.
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Shortest word and least number of occurrences that count.
MIN_LENGTH, MIN_COUNT = 6, 5
#: A word is a variant of one that occurs at least this many times as often.
RATIO = 5


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``word, n`` for all words of the texts, A-Z in lower case, that are long and frequent enough."""
    runs = F.regexp_extract_all(text_or_empty(F.col(text_column)), F.lit(LETTERS), F.lit(0))
    return (
        docs.select(F.explode(runs).alias("word"))
        .where(F.char_length("word") >= MIN_LENGTH)
        .groupBy(F.translate("word", UPPER, LOWER).alias("word"))
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= MIN_COUNT)
    )


def chunk_keys(word: Column, longer: Column, shorter: Column) -> Column:
    """What a word may share with another, if the longer has ``longer`` letters and the other ``shorter``.

    One key for each half that may be intact and each part of the damaged half that may be.
    """
    half = F.floor(longer / 2).cast("int")
    part = F.floor((longer - half) / 2).cast("int")
    first = lambda text, size: F.substring(text, F.lit(1), size)
    last = lambda text, size: F.right(text, size)
    rest = F.char_length(word) - half
    keys = []
    for side, chunk, damaged in (("<", first(word, half), last(word, rest)), (">", last(word, half), first(word, rest))):
        for place, inner in (("<", first(damaged, part)), (">", last(damaged, part))):
            keys.append(F.concat_ws(" ", longer, shorter, F.lit(side + place), chunk, inner))
    return F.array(*keys)


def near_pairs(words: DataFrame) -> DataFrame:
    """Each pair of distinct words one inserted, deleted or replaced letter apart, once, as ``a, b``."""
    size = F.char_length("word")
    longer = words.select(
        F.col("word").alias("a"),
        F.explode(F.array_distinct(F.concat(chunk_keys(F.col("word"), size, size), chunk_keys(F.col("word"), size, size - 1)))).alias("key"),
    )
    shorter = words.select(
        F.col("word").alias("b"),
        F.explode(F.array_distinct(F.concat(chunk_keys(F.col("word"), size, size), chunk_keys(F.col("word"), size + 1, size)))).alias("key"),
    )
    same_size = F.char_length("a") == F.char_length("b")
    return (
        longer.join(shorter, "key")
        .where(~same_size | (F.col("a") < F.col("b")))
        .where(F.levenshtein("a", "b", 1) == 1)
        .select("a", "b")
        .distinct()
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for every ``word, form``: the last form reached.

    Each form is more frequent than its word, so chains end. A round doubles the steps taken.
    """
    found = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if found.join(further, "root", "left_semi").isEmpty():
            return found
        found = stored(found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def group_spellings(words: DataFrame) -> DataFrame:
    """``words`` (distinct ``word``, ``n``) with their spelling: ``form, root, n_near, form_n``.

    ``form`` is the most frequent word one edit away (ties: the smallest) if it occurs at least RATIO
    times as often, else null; ``form_n`` is its count. ``root`` is where following forms ends, the word
    itself if it has none. ``n_near`` counts all words one edit away. Words have at least two letters; null words
    are left out. An empty table gives an empty table.
    """
    words = stored(words.select("word", "n").where(F.col("word").isNotNull()), "words")
    pairs = stored(near_pairs(words), "near_words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = (
        both.join(words.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b")
        .groupBy(F.col("a").alias("word"))
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("order"), "b")).alias("best"))
    )
    common = -F.col("best.order") >= RATIO * F.col("n")
    judged = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(common, F.col("best.b")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, -F.col("best.order")).alias("form_n"),
        ),
        "forms",
    )
    roots = follow_forms(judged.where(F.col("form").isNotNull()))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Spelling groups of all words of the texts; null texts have none and repeated rows count each time."""
    return group_spellings(count_words(docs, text_column))
