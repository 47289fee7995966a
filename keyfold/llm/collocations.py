"""Finds phrases of two to four words that occur together far more often than their parts apart.

Phrases are counted exactly by sorting suffixes. Every word begins a suffix, the next four words of its
piece of text.

1. Each block of documents sends its distinct suffixes with their counts to a partition chosen by
   their leading word, so that all occurrences of a phrase meet. The few words that make up a large share
   of the corpus are spread by their second word as well, and such pairs of words by their third; how often
   the word or pair itself occurs then travels separately.
2. A partition sorts its suffixes by multikey three-way quicksort: suffixes are split into those with a
   smaller, the same and a greater word than a pivot, and the middle part goes on with the next word. The
   size of a middle part is the count of a phrase. Parts below the least count are abandoned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.llm.components import stored
from keyfold.llm.hot_hashes import block_counts, hot_hashes, hot_share
from keyfold.llm.shingles import mix
from keyfold.sources.tables import read_table

#: Longest phrase in words, and least number of occurrences.
LONGEST, LEAST = 4, 30
#: Phrases returned for each language.
BEST = 2000
#: A phrase goes if a longer one around it has at least this percentage of its occurrences.
COVERED = 80
#: Scores are whole numbers: this is the highest, for parts that never occur apart.
SCALE = 1_000_000
#: Language of documents without one.
UNKNOWN = "und"
#: A block or buffer closes at this many words or suffixes, which bounds a task's memory.
BLOCK_WORDS = 1_000_000

#: Marks that end a piece of text become a line break, tabs become spaces.
MARKS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n\n\n\n\n\n\n\n\n ")
TOKEN = re.compile(rb"\n|[^ \n]+")
SUFFIXES = "route bigint, lang string, least_words int, lead string, tails string, counts array<int>"
PHRASES = "lang string, words int, phrase string, n bigint"


class Block:
    """Words of whole documents as numbers, 0 where a piece of text ends."""

    def __init__(self, tokens: list[bytes], langs: list[str], sizes: list[int]) -> None:
        coded = pa.array(tokens, pa.binary()).dictionary_encode()
        self.vocabulary = coded.dictionary
        # The first token is always the end of a piece.
        self.codes = np.asarray(coded.indices).astype(np.int64)
        self.langs, lang = np.unique(np.array(langs, object), return_inverse=True)
        self.lang = np.repeat(lang, sizes)
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.vocabulary.to_pylist()), np.uint64, len(self.vocabulary))
        self.lang_hashes = np.fromiter((xxhash.xxh3_64_intdigest(x) for x in self.langs), np.uint64, len(self.langs))

    def word(self, after: int) -> np.ndarray:
        """For every place the word so many places on, 0 if the piece ends before."""
        found = np.concatenate([self.codes[after:], np.zeros(after, np.int64)])
        return found if after == 0 else np.where(self.word(after - 1) > 0, found, 0)

    def route(self, lang: np.ndarray, *words: np.ndarray) -> np.ndarray:
        total = self.lang_hashes[lang]
        for word in words:
            total = mix(total, self.hashes[word])
        return total


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    tokens, langs, sizes = [b"\n"], [UNKNOWN], [1]
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for lang, text in zip(batch.column("lang").to_pylist(), texts, strict=True):
            found = TOKEN.findall((text.as_py() or b"").lower().translate(MARKS))
            tokens += found
            tokens.append(b"\n")
            langs.append(lang)
            sizes.append(len(found) + 1)
            if len(tokens) >= BLOCK_WORDS:
                yield Block(tokens, langs, sizes)
                tokens, langs, sizes = [b"\n"], [UNKNOWN], [1]
    if len(tokens) > 1:
        yield Block(tokens, langs, sizes)


def count_leads(texts: DataFrame, share: float) -> DataFrame:
    """Per block: how many words each language has, and hashes of words and pairs with ``share`` of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            first, second = block.word(0), block.word(1)
            words = np.bincount(block.lang[first > 0], minlength=len(block.langs))
            word, pair = first > 0, second > 0
            leads = [
                block_counts(block.route(block.lang[word], first[word]), share),
                block_counts(block.route(block.lang[pair], first[pair], second[pair]), share),
            ]
            found, counts = map(np.concatenate, zip(*leads, strict=True))
            langs = pa.array([*block.langs, *[None] * len(found)], pa.string())
            hashes = np.concatenate([np.zeros(len(words), np.int64), found.view(np.int64)])
            yield pa.RecordBatch.from_arrays([langs, pa.array(hashes), pa.array(np.concatenate([words, counts]))], ["lang", "hash", "n"])

    return texts.mapInArrow(run, "lang string, hash bigint, n bigint")


def dealt(block: Block, at: np.ndarray, least: int, depth: int, led_by: int) -> pa.RecordBatch:
    """SUFFIXES of ``depth`` words that begin ``at`` the given places, packed by their ``led_by`` first words."""
    words = [block.word(k)[at] for k in range(depth)]
    key = block.lang[at]
    for word in words:
        _, key = np.unique(key * len(block.vocabulary) + word, return_inverse=True)
    _, places, counts = np.unique(key, return_index=True, return_counts=True)
    lang, words = block.lang[at][places], [word[places] for word in words]

    # Distinct suffixes are in order, so those with the same lead are neighbours.
    new = np.ones(len(places), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in (lang, *words[:led_by])])
    first = np.flatnonzero(new)
    offsets = pa.array(np.append(first, len(places)).astype(np.int32))

    def joined(columns: list[np.ndarray], rows: slice | np.ndarray) -> pa.Array:
        if not columns:
            return pa.array([""] * len(places), pa.string())
        texts = [pc.take(block.vocabulary, pa.array(c[rows], mask=c[rows] == 0)) for c in columns]
        # A suffix that has ended has an empty rest.
        texts[0] = pc.fill_null(texts[0], b"")
        return pc.binary_join_element_wise(*texts, pa.scalar(b" ", pa.binary()), null_handling="skip").cast(pa.string())

    lang = lang[first]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(block.route(lang, *(word[first] for word in words[:led_by])).view(np.int64)),
            pa.array(block.langs[lang], pa.string()),
            pa.array(np.full(len(first), least, np.int32)),
            joined(words[:led_by], first),
            pc.binary_join(pa.ListArray.from_arrays(offsets, joined(words[led_by:], slice(None))), "\n"),
            pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int32))),
        ],
        ["route", "lang", "least_words", "lead", "tails", "counts"],
    )


def deal_suffixes(texts: DataFrame, hot: np.ndarray) -> DataFrame:
    """Distinct suffixes of every block with their counts, as SUFFIXES.

    Phrases of fewer than ``least_words`` words are not to be counted from a suffix.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            first, second, third = (block.word(k) for k in range(3))
            hot_word = (first > 0) & np.isin(block.route(block.lang, first), hot)
            hot_pair = hot_word & (second > 0) & np.isin(block.route(block.lang, first, second), hot)
            yield dealt(block, np.flatnonzero((first > 0) & ~hot_word), 1, LONGEST, 1)
            yield dealt(block, np.flatnonzero(hot_word), 1, 1, 1)
            yield dealt(block, np.flatnonzero(hot_word & (second > 0) & ~hot_pair), 2, LONGEST, 2)
            yield dealt(block, np.flatnonzero(hot_pair), 2, 2, 2)
            yield dealt(block, np.flatnonzero(hot_pair & (third > 0)), 3, LONGEST, 3)

    return texts.mapInArrow(run, SUFFIXES)


def quicksort_counts(words: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Phrases that begin at least ``least`` suffixes, as ``(a suffix, number of words, count)``.

    ``words`` holds one row of word numbers for each suffix, -1 after its end; ``counts`` says how often
    each occurs. A suffix is a pointer to its row.
    """
    columns = np.ascontiguousarray(words.T)
    parts = [(np.arange(len(words)), 0)]
    while parts:
        pointers, depth = parts.pop()
        column = columns[depth][pointers]
        pivot = column[len(column) // 2]
        middle = column == pivot
        for side in (column < pivot, column > pivot):
            rest = pointers[side]
            if len(rest) and counts[rest].sum() >= least:
                parts.append((rest, depth))
        same = pointers[middle]
        total = int(counts[same].sum())
        if pivot < 0 or total < least:
            continue
        yield int(same[0]), depth + 1, total
        if depth + 1 < len(columns):
            parts.append((same, depth + 1))


def phrases_of(suffixes: pa.Table, least: int) -> pa.RecordBatch:
    """Counts of the frequent phrases among all suffixes of some routes, as PHRASES."""
    suffixes = suffixes.combine_chunks()
    column = lambda name: suffixes[name].chunk(0)
    tails, counts = pc.split_pattern(column("tails"), "\n"), column("counts")
    row = np.repeat(np.arange(len(suffixes)), np.diff(np.asarray(tails.offsets)))
    tail = tails.flatten()
    tail = pc.if_else(pc.equal(tail, ""), None, tail)
    suffix = pc.binary_join_element_wise(column("lead").take(pa.array(row)), tail, " ", null_handling="skip")

    split = pc.split_pattern(suffix, " ")
    flat = split.flatten().dictionary_encode()
    sizes = np.diff(np.asarray(split.offsets))
    words = np.full((len(sizes), LONGEST + 2), -1, np.int64)
    # Language and least number of words come first, so that suffixes which differ in them stay apart.
    words[:, 0] = np.asarray(column("lang").dictionary_encode().indices)[row]
    words[:, 1] = np.asarray(column("least_words"))[row]
    nth = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    words[np.repeat(np.arange(len(sizes)), sizes), 2 + nth] = np.asarray(flat.indices)
    found = quicksort_counts(words, np.asarray(counts.flatten()).astype(np.int64), least)
    kept = [(at, depth - 2, n) for at, depth, n in found if depth - 2 >= words[at, 1]]
    at, depth, n = (list(column) for column in zip(*kept, strict=True)) if kept else ([], [], [])
    texts = suffix.take(pa.array(at, pa.int64())).to_pylist()
    phrases = [" ".join(text.split(" ")[:size]) for text, size in zip(texts, depth, strict=True)]
    langs = column("lang").take(pa.array(row[at] if at else [], pa.int64()))
    return pa.RecordBatch.from_arrays([langs, pa.array(depth, pa.int32()), pa.array(phrases, pa.string()), pa.array(n, pa.int64())], ["lang", "words", "phrase", "n"])


def frequent_phrases(suffixes: DataFrame, least: int) -> DataFrame:
    """PHRASES of up to LONGEST words with at least ``least`` occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            if not len(batch):
                continue
            routes = np.asarray(batch.column("route"))
            # A full buffer closes where the next route begins.
            if size >= BLOCK_WORDS and (routes != last).any():
                cut = int(np.argmax(routes != last))
                yield phrases_of(pa.Table.from_batches([*held, batch.slice(0, cut)]), least)
                held, size, batch = [], 0, batch.slice(cut)
            held.append(batch)
            size += len(batch.column("counts").flatten())
            last = routes[-1]
        if held:
            yield phrases_of(pa.Table.from_batches(held), least)

    return suffixes.repartition("route").sortWithinPartitions("route").mapInArrow(run, PHRASES)


def without_covered(candidates: DataFrame) -> DataFrame:
    """``candidates`` (``lang, words, phrase, n``) that no longer candidate around them nearly always extends."""
    parts = F.split("phrase", " ")

    def inner(size: int) -> DataFrame:
        starts = F.sequence(F.lit(1), F.col("words") - size + 1)
        phrases = F.transform(starts, lambda at: F.array_join(F.slice(parts, at, size), " "))
        return candidates.where(F.col("words") > size).select("lang", "n", F.explode(phrases).alias("phrase"))

    around = reduce(DataFrame.unionByName, map(inner, range(2, LONGEST)))
    around = around.groupBy("lang", "phrase").agg(F.max("n").alias("longer_n"))
    covered = F.col("longer_n") * 100 >= F.col("n") * COVERED
    return candidates.join(around, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False))).drop("longer_n")


def score_phrases(phrases: DataFrame) -> DataFrame:
    """Phrases of two words or more with the counts of their weakest cut: ``lang, phrase, a, l, r, score``.

    A cut leaves a first part and a rest that occur ``l`` and ``r`` times. Its score is 2 * SCALE * a / (l + r)
    rounded down, in exact decimals; the lowest counts, ties going to the shortest first part.
    """
    parts = F.split("phrase", " ")
    cuts = without_covered(phrases.where("words > 1")).select(
        "lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    )
    cuts = cuts.select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice(parts, 1, F.col("k")), " ").alias("first"),
        F.array_join(F.slice(parts, F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("rest"),
    )
    count_of = lambda part, name: phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    score = F.floor(exact("a") * (2 * SCALE) / (exact("l") + exact("r"))).cast("long")
    return (
        cuts.join(count_of("first", "l"), ["lang", "first"])
        .join(count_of("rest", "r"), ["lang", "rest"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )


def mine_collocations(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The BEST phrases of every language by score: ``lang, rank, phrase, a, l, r, n, score``.

    Words are cut at spaces and tabs, A-Z in lower case, and phrases never cross a punctuation mark or
    line break. ``a`` counts the phrase, ``l`` and ``r`` its parts and ``n`` all words of the language.
    Ties go to the more frequent phrase, then to the smaller one. A null language counts as UNKNOWN, null
    and empty texts have no words, and repeated rows count each time. An empty table gives an empty table.
    """
    texts = docs.select(F.coalesce(F.col(lang_column), F.lit(UNKNOWN)).alias("lang"), F.col(text_column).alias("text"))
    share = 2 * hot_share(docs.sparkSession)
    counted = stored(count_leads(texts, share), "leads")
    totals = counted.where(F.col("lang").isNotNull()).groupBy("lang").agg(F.sum("n").alias("n"))
    total = totals.agg(F.sum("n")).first()[0] or 0
    hot = hot_hashes(counted.where(F.col("lang").isNull()), total, share)
    phrases = stored(frequent_phrases(deal_suffixes(texts, hot), LEAST), "phrases")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = score_phrases(phrases).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= BEST)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language of ``documents``."""
    return mine_collocations(read_table(spark, folder, "documents"))
