"""Removes passages that occur earlier in the corpus, however few words of a document they are.

A window is 20 consecutive words. A window repeats if the same words also start earlier: in a document
with a smaller id, or before it in the same document. Every word that a repeating window covers goes.

1. Each window has a minimiser, the least hash among its grams of six words. Consecutive windows with
   the same one form a run. Grams that make up a large share of the corpus rank last as minimisers, so the
   windows around a common phrase spread over many partitions.
2. Minimisers are counted alone first. Only runs whose minimiser stands in the corpus again can repeat.
3. Such a run travels as one packed string to the minimiser's partition, about three words for each word
   of text instead of twenty. Runs that a block of documents holds more than once travel once; the later
   ones repeat in any case.
4. A partition sorts its windows, minimiser by minimiser. The first of equal ones stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.llm.hot_hashes import block_counts, hot_hashes, hot_share
from keyfold.llm.shingles import mix
from keyfold.llm.text import text_or_empty
from keyfold.sources.tables import read_table

#: Words of a window, and of the grams among which its minimiser is chosen.
WINDOW, GRAM = 20, 6
#: A block or buffer closes at this many words, which bounds a task's memory.
BLOCK_WORDS = 1_000_000
#: Odd multipliers of two independent sequence hashes.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
LAST = np.uint64(1 << 63)

RUNS = "minimiser bigint, doc bigint, twin bigint, start int, windows int, packed binary"
RANGES = "doc bigint, twin bigint, start int, end int"


def split_words(text: bytes | None) -> list[bytes]:
    """Words of UTF-8 text: bytes split exactly at space and the controls tab to carriage return."""
    return (text or b"").split()


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class SequenceHash:
    """Hashes of any stretches of a word sequence from one running sum."""

    def __init__(self, hashes: np.ndarray, base: int) -> None:
        power = np.full(len(hashes) + 1, base, np.uint64)
        power[0] = 1
        self.inverse = np.full(len(hashes) + 1, pow(base, -1, 1 << 64), np.uint64)
        self.inverse[0] = 1
        np.cumprod(power, out=power)
        np.cumprod(self.inverse, out=self.inverse)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * power[:-1], dtype=np.uint64)])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]


def grams(hashes: np.ndarray) -> np.ndarray:
    """The hash of the gram at every place that has one."""
    places = np.arange(max(0, len(hashes) - GRAM + 1))
    return mix(SequenceHash(hashes, BASES[0])(places, places + GRAM), np.uint64(GRAM))


def minimisers(hashes: np.ndarray, hot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least gram of the window at every place, and where it stands; ``hot`` grams come last."""
    found = grams(hashes)
    if len(found) < WINDOW - GRAM + 1:
        return found[:0], np.zeros(0, np.int64)
    rank = found >> np.uint64(1)
    if len(hot):
        at = np.minimum(np.searchsorted(hot, found), len(hot) - 1)
        rank[hot[at] == found] |= LAST
    windows = np.lib.stride_tricks.sliding_window_view(rank, WINDOW - GRAM + 1)
    at = np.arange(len(windows)) + windows.argmin(axis=1)
    return rank[at], at


@dataclass
class Block:
    """Words of whole documents, with the ids, twin marks and sizes of those documents.

    ``shared`` holds, where given, the minimisers of each document that the corpus has again.
    """

    words: list[bytes]
    doc: np.ndarray
    twin: np.ndarray
    sizes: np.ndarray
    shared: list[np.ndarray]


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Cut a task's batches of ``doc, twin, text`` and maybe ``shared`` into blocks."""
    words, rows, shared = [], [], []
    pack = lambda: Block(words, *(np.array(column, np.int64) for column in zip(*rows, strict=True)), shared)
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        lists = batch.column("shared") if "shared" in batch.schema.names else None
        for row, (doc, twin) in enumerate(zip(batch.column("doc").to_pylist(), batch.column("twin").to_pylist(), strict=True)):
            found = split_words(texts[row].as_py())
            if len(found) < WINDOW:
                continue
            words += found
            rows.append((doc, twin, len(found)))
            if lists is not None:
                shared.append(np.asarray(lists[row].values))
            if len(words) >= BLOCK_WORDS:
                yield pack()
                words, rows, shared = [], [], []
    if words:
        yield pack()


def common_grams(texts: DataFrame) -> np.ndarray:
    """Grams that make up a large share of all grams of the corpus."""
    share = hot_share(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found, counts = block_counts(grams(hash_words(block.words)), share)
            columns = [np.append(found.view(np.int64), 0), np.append(counts, len(block.words)), np.append(np.zeros(len(found), bool), True)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["hash", "n", "is_total"])

    counted = texts.mapInArrow(run, "hash bigint, n bigint, is_total boolean").persist()
    total = counted.where("is_total").agg(F.sum("n")).first()[0] or 0
    found = hot_hashes(counted.where("not is_total"), total, share)
    counted.unpersist()
    return found


@dataclass
class Runs:
    """Runs of a block: their minimisers, documents (as places in the block), first words and windows."""

    least: np.ndarray
    doc: np.ndarray
    begin: np.ndarray
    windows: np.ndarray

    @classmethod
    def of(cls, block: Block, hashes: np.ndarray, hot: np.ndarray) -> Runs:
        least, at = minimisers(hashes, hot)
        place = np.arange(len(least))
        doc = np.repeat(np.arange(len(block.sizes)), block.sizes)[: len(least)]
        inside = place + WINDOW <= np.cumsum(block.sizes)[doc]
        place, doc, least, at = place[inside], doc[inside], least[inside], at[inside]
        first = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (doc[1:] != doc[:-1])]))
        return cls(least[first], doc[first], place[first], np.diff(np.append(first, len(least))))

    def take(self, kept: np.ndarray) -> Runs:
        return Runs(self.least[kept], self.doc[kept], self.begin[kept], self.windows[kept])


def shared_minimisers(texts: DataFrame, hot: np.ndarray) -> DataFrame:
    """``twin, shared``: the minimisers of each document that some run of the corpus has again.

    Those that one block has several times are known to be shared and need no partner: they go anywhere,
    and one row without a document stands for them at their minimiser's place.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            runs = Runs.of(block, hash_words(block.words), hot)
            values, inverse, counts = np.unique(runs.least, return_inverse=True, return_counts=True)
            known = counts[inverse] > 1
            twin = block.twin[runs.doc]
            route = np.where(known, mix(runs.least, twin.view(np.uint64)), runs.least)
            stand_ins = values[counts > 1]
            none = np.zeros(len(stand_ins), np.int64)
            columns = [
                pa.array(np.concatenate([route, stand_ins]).view(np.int64)),
                pa.array(np.concatenate([runs.least, stand_ins]).view(np.int64)),
                pa.array(np.concatenate([twin, none]), mask=np.arange(len(twin) + len(none)) >= len(twin)),
                pa.array(np.concatenate([known, none.astype(bool)])),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["route", "minimiser", "twin", "known"])

    rows = texts.mapInArrow(run, "route bigint, minimiser bigint, twin bigint, known boolean")
    beside = Window.partitionBy("route").orderBy("route")
    met = F.lag("route").over(beside).isNotNull() | F.lead("route").over(beside).isNotNull()
    found = rows.withColumn("met", met).where((F.col("met") | F.col("known")) & F.col("twin").isNotNull())
    return found.groupBy("twin").agg(F.collect_list("minimiser").alias("shared"))


def pack_runs(records: DataFrame, text_column: str, hot: np.ndarray) -> DataFrame:
    """The runs of ``records`` with ``shared`` minimisers, as RUNS; known repeats have no packed words."""

    def texts(batch: pa.RecordBatch) -> pa.RecordBatch:
        text = pc.struct_field(batch.column("record"), text_column)
        return pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("twin"), text, batch.column("shared")], ["doc", "twin", "text", "shared"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(map(texts, batches)):
            hashes = hash_words(block.words)
            runs = Runs.of(block, hashes, hot)
            lists = np.concatenate(block.shared).view(np.uint64)
            owner = np.repeat(np.arange(len(block.shared)), [len(x) for x in block.shared])
            runs = runs.take(np.isin(mix(runs.least, runs.doc.astype(np.uint64)), mix(lists, owner.astype(np.uint64))))
            if len(runs.least):
                yield packed_rows(block, hashes, runs)

    return records.mapInArrow(run, RUNS)


def packed_rows(block: Block, hashes: np.ndarray, runs: Runs) -> pa.RecordBatch:
    """RUNS of a block. Of equal runs only the first carries its words."""
    end = runs.begin + runs.windows + WINDOW - 1
    doc, twin = block.doc[runs.doc], block.twin[runs.doc]
    start = runs.begin - (np.cumsum(block.sizes) - block.sizes)[runs.doc]
    content = [*(SequenceHash(hashes, base)(runs.begin, end) for base in BASES), runs.windows]
    order = np.lexsort((start, twin, doc, *content))
    equals_previous = lambda columns: np.logical_and.reduce([c[order][1:] == c[order][:-1] for c in columns])
    later, copy = np.zeros((2, len(order)), bool)
    later[order[1:]] = equals_previous(content)
    # A repeated row of the table is no repeat: it has the place of the one before it.
    copy[order[1:]] = equals_previous([*content, doc, twin, start])
    # Known repeats have nothing to meet and go anywhere.
    route = np.where(later, mix(doc.view(np.uint64), start.astype(np.uint64)), runs.least)
    packed = [
        None if seen else b" ".join(block.words[a:b])
        for seen, a, b in zip(later.tolist(), runs.begin.tolist(), end.tolist(), strict=True)
    ]
    columns = [pa.array(c) for c in (route.view(np.int64), doc, twin, start.astype(np.int32), runs.windows.astype(np.int32))]
    rows = pa.RecordBatch.from_arrays([*columns, pa.array(packed, pa.binary())], ["minimiser", "doc", "twin", "start", "windows", "packed"])
    return rows.filter(pa.array(~copy))


def repeats_of(runs: pa.Table) -> pa.RecordBatch:
    """Word ranges of repeating windows among all runs of some minimisers, as RANGES."""
    known = runs.filter(pc.is_null(runs["packed"]))
    runs = runs.filter(pc.is_valid(runs["packed"])).sort_by([(c, "ascending") for c in ("doc", "twin", "start")])
    doc, twin, start, windows = (np.asarray(runs[c]) for c in ("doc", "twin", "start", "windows"))
    packed = runs["packed"].to_pylist()
    if packed:
        # Rows of the table that repeat a whole row give the same runs again.
        fresh = np.concatenate([[True], (doc[1:] != doc[:-1]) | (twin[1:] != twin[:-1]) | (start[1:] != start[:-1])])
        doc, twin, start, windows = doc[fresh], twin[fresh], start[fresh], windows[fresh]
        packed = [p for p, keep in zip(packed, fresh.tolist(), strict=True) if keep]
        hashes = hash_words(b" ".join(packed).split())
        sizes = windows + WINDOW - 1
        row = np.repeat(np.arange(len(windows)), windows)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        place = np.repeat(np.cumsum(sizes) - sizes, windows) + offset
        keys = [SequenceHash(hashes, base)(place, place + WINDOW) for base in BASES]
        order = np.lexsort(keys)
        equal = np.ones(len(order) - 1, bool)
        for key in keys:
            equal &= key[order][1:] == key[order][:-1]
        repeats = np.zeros(len(order), bool)
        repeats[order[1:]] = equal
        # Neighbouring repeats of one run make one range.
        row, offset = row[repeats], offset[repeats]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (offset[1:] != offset[:-1] + 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(row))[: len(first)] - 1
        row, begin, end = row[first], start[row[first]] + offset[first], start[row[first]] + offset[last] + WINDOW
        doc, twin = doc[row], twin[row]
    else:
        begin = end = start
    known_end = np.asarray(known["start"]) + np.asarray(known["windows"]) + WINDOW - 1
    columns = [(known["doc"], doc), (known["twin"], twin), (known["start"], begin), (known_end, end)]
    joined = [np.concatenate([np.asarray(a), b]) for a, b in columns]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(joined, types, strict=True)], ["doc", "twin", "start", "end"])


def find_repeats(runs: DataFrame) -> DataFrame:
    """RANGES of words to remove. Partitions are read in order of minimiser, a buffer at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, words, last = [], 0, None
        for batch in batches:
            if not len(batch):
                continue
            keys = np.asarray(batch.column("minimiser"))
            # A full buffer closes where the next minimiser begins.
            if words >= BLOCK_WORDS and (keys != last).any():
                cut = int(np.argmax(keys != last))
                yield repeats_of(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held, words, batch = [], 0, batch.slice(cut)
            held.append(batch)
            words += int(np.asarray(batch.column("windows")).sum()) + (WINDOW - 1) * len(batch)
            last = keys[-1]
        if held:
            yield repeats_of(pa.Table.from_batches(held))

    return runs.repartition("minimiser").sortWithinPartitions("minimiser").mapInArrow(run, RANGES)


def cut_ranges(text: pa.Array, ranges: pa.Array) -> pa.Array:
    """A text without the words of the ranges, those left joined by one space."""
    kept, sizes, removed = [], [], []
    for value, gaps in zip(text.cast(pa.binary()), ranges.to_pylist(), strict=True):
        words = split_words(value.as_py())
        sizes.append(len(words))
        if gaps:
            left, at = [], 0
            for gap in sorted(gaps, key=lambda g: g["start"]):
                if gap["start"] > at:
                    left += words[at : gap["start"]]
                at = max(at, gap["end"])
            words = left + words[at:]
        removed.append(sizes[-1] - len(words))
        kept.append(b" ".join(words))
    columns = [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])


def mark_repeats(docs: DataFrame, text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` as ``record``, with ``kept``: its ``text`` without repeated passages (words
    joined by one space), ``n_words`` before and ``n_removed``.

    Null and empty texts have no words and stay as empty texts. Documents are ordered by their integer
    id, a null id first; rows that share an id are ordered by a hash of their texts, and rows equal in both
    count as one document and get the same result. An empty table gives an empty table.
    """
    doc = F.coalesce(F.col(id_column).cast("long"), F.lit(-(2**63)))
    # Both joins need the same columns, so Spark moves the texts once and reads them twice.
    records = docs.select(
        F.xxhash64(doc, text_or_empty(F.col(text_column))).alias("twin"), doc.alias("doc"), F.struct("*").alias("record")
    )
    texts = records.select("doc", "twin", F.col("record")[text_column].alias("text"))
    hot = common_grams(texts)
    joined = records.join(shared_minimisers(texts, hot), "twin")
    runs = pack_runs(joined, text_column, hot)
    ranges = find_repeats(runs).groupBy("twin").agg(F.collect_list(F.struct("doc", "start", "end")).alias("ranges"))
    cut = F.arrow_udf(cut_ranges, "text string, n_words bigint, n_removed bigint")
    own = F.filter("ranges", lambda r: r["doc"] == F.col("doc"))
    return records.join(ranges, "twin", "left").select("record", cut(F.col("record")[text_column], own).alias("kept"))


def without_repeats(docs: DataFrame, text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``docs`` with repeated passages removed from the texts; texts without any stay as they are."""
    record = F.col("record")
    text = F.when(F.col("kept.n_removed") > 0, F.col("kept.text")).otherwise(record[text_column])
    return mark_repeats(docs, text_column, id_column).select(
        *[(text if c == text_column else record[c]).alias(c) for c in docs.columns]
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every text of ``documents``, how many repeat earlier passages, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return mark_repeats(docs).select(
        "record.doc_id", "kept.n_words", "kept.n_removed", F.sha2("kept.text", 256).alias("kept_sha256")
    )
