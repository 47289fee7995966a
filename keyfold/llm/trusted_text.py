"""Text quality by perplexity under a language model of trusted text.

The model is an interpolated modified Kneser-Ney model of word pairs, counted over all trusted documents
but those held back for the thresholds. A document is kept when its perplexity is no higher than nearly all trusted documents of
its language reach.

Pair counts grow with the trusted text, so they stay in shards. Each document's pairs are dealt to the
same shards, joined there with the counts, and come back as one sum per document and shard. Words that
make up less than one part in SYMBOLS of the trusted text share one symbol, which bounds what every task
holds: the weight of each context and the probability of each single word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.backoff_model import count_words, tokens
from keyfold.llm.char_models import discounts
from keyfold.llm.components import stored
from keyfold.llm.shingles import Block, blocks, by_shard, mix
from keyfold.sources.tables import read_table

#: There are at most this many words with a symbol of their own.
SYMBOLS = 1 << 18
#: Ids of trusted documents are sent to the texts, about this many at once, so that no text has to move. With
#: more of them the texts are read once for each such part and the counts added up.
IDS_AT_ONCE = 2_000_000
#: Share of trusted documents that a language's threshold lets through.
TRUSTED_SHARE = 0.995
#: One in this many trusted texts is kept from learning and sets the thresholds.
HELD_BACK = 5
#: Language name of documents without one.
NO_LANGUAGE = "und"


@dataclass
class PairModel:
    """What a task needs beside the pair counts; arrays are by symbol, the last two rare and start."""

    known: np.ndarray
    rare_words: int
    discounts: np.ndarray
    totals: np.ndarray
    left: np.ndarray
    word_p: np.ndarray

    def log_p(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Natural log of each pair's second word given its first, from the pairs' counts."""
        context, symbol = np.divmod(pairs, len(self.known) + 2)
        own = (counts - self.discounts[np.minimum(counts, 3)]) / np.maximum(self.totals[context], 1)
        p = own + self.left[context] * self.word_p[symbol]
        # The rare symbol's probability is shared evenly among the words behind it.
        return np.log(p) - np.where(symbol == len(self.known), np.log(max(1, self.rare_words)), 0)


def word_pairs(block: Block, known: np.ndarray) -> np.ndarray:
    """For each token of a block the number of the pair that it forms with the token before."""
    symbol = np.searchsorted(known, block.hashes)
    found = symbol < len(known)
    found[found] = known[symbol[found]] == block.hashes[found]
    symbol[~found] = len(known)
    context = np.roll(symbol, 1)
    context[np.cumsum(block.sizes) - block.sizes] = len(known) + 1
    return context * (len(known) + 2) + symbol


def packed(ascending: np.ndarray) -> bytes:
    """Differences of ascending integers by byte position, which the shuffle's compression shrinks well."""
    return np.diff(ascending, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel().cumsum()


def pair_hashes(pairs: np.ndarray) -> np.ndarray:
    return mix(pairs.astype(np.uint64), np.uint64(0))


def count_pairs(texts: DataFrame, known: np.ndarray, shards: int) -> DataFrame:
    """``shard, pair, n`` over all ``texts``, added up within tasks first."""
    sent = texts.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, tokens, []):
            pairs, n = np.unique(word_pairs(block, sent.value), return_counts=True)
            for shard, at in by_shard(pair_hashes(pairs), shards):
                columns = [np.full(len(at), shard, np.int32), pairs[at], n[at]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shard", "pair", "n"])

    counted = texts.select("text").mapInArrow(run, "shard int, pair bigint, n bigint")
    return counted.groupBy("shard", "pair").agg(F.sum("n").alias("n"))


def added_up(counts: Iterator[DataFrame], label: str) -> DataFrame:
    """The sum of ``n`` over tables of counts, which are written one after the other."""
    tables = [stored(table, label) for table in counts]
    if len(tables) == 1:
        return tables[0]
    keys = [c for c in tables[0].columns if c != "n"]
    return stored(reduce(DataFrame.unionByName, tables).groupBy(*keys).agg(F.sum("n").alias("n")), label)


def fit_pairs(parts: list[DataFrame], shards: int) -> tuple[PairModel, DataFrame]:
    """The model of the texts of all ``parts`` and its table of pair counts."""
    words = added_up(map(count_words, parts), "words")
    types, total = words.agg(F.count("*"), F.sum("n")).first()
    common = words.where(F.col("n") * SYMBOLS >= (total or 0)).select("word").toArrow()
    known = np.sort(np.asarray(common["word"]).astype(np.int64).view(np.uint64))
    size = len(known) + 2
    pairs = added_up((count_pairs(texts, known, shards) for texts in parts), "pairs")

    seen = [F.count_if(F.col("n") == r) for r in (1, 2, 3, 4)]
    taken = discounts(np.array(pairs.agg(*seen).first(), float))
    by_context = pairs.groupBy(F.expr(f"pair div {size}").alias("context")).agg(
        F.sum("n").alias("total"), seen[0].alias("n1"), seen[1].alias("n2"), F.count_if(F.col("n") > 2).alias("n3")
    )
    found = {name: np.asarray(column).astype(np.int64) for name, column in zip(by_context.columns, by_context.toArrow(), strict=True)}
    totals, left = np.zeros(size), np.ones(size)
    totals[found["context"]] = found["total"]
    given = taken[1] * found["n1"] + taken[2] * found["n2"] + taken[3] * found["n3"]
    left[found["context"]] = given / found["total"]

    # Single words count by how many different words they follow.
    follows = pairs.groupBy((F.col("pair") % size).alias("symbol")).agg(F.count("*").alias("n")).toArrow()
    after = np.zeros(size, np.int64)
    after[np.asarray(follows["symbol"]).astype(np.int64)] = np.asarray(follows["n"])
    less = discounts(np.bincount(np.minimum(after, 5), minlength=6)[1:5])[np.minimum(after, 3)]
    everywhere = max(1, after.sum())
    evenly = (less.sum() / everywhere if after.any() else 1.0) / (size - 1)
    return PairModel(known, types - len(known), taken, totals, left, (after - less) / everywhere + evenly), pairs


HEAD = "ids array<bigint>, langs array<string>, held array<boolean>, sizes array<bigint>"
DEALT = f"shard int, block bigint, pairs binary, repeats binary, docs binary, {HEAD}"
SUMS = f"block bigint, docs binary, sums binary, {HEAD}"
HEAD_FIELDS = [
    ("ids", pa.list_(pa.int64())), ("langs", pa.list_(pa.string())), ("held", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int64()))
]
DEALT_SCHEMA = pa.schema(
    [("shard", pa.int32()), ("block", pa.int64()), ("pairs", pa.binary()), ("repeats", pa.binary()), ("docs", pa.binary()), *HEAD_FIELDS]
)
SUMS_SCHEMA = pa.schema([("block", pa.int64()), ("docs", pa.binary()), ("sums", pa.binary()), *HEAD_FIELDS])


def score_texts(docs: DataFrame, model: PairModel, pairs: DataFrame, shards: int) -> DataFrame:
    """``doc_id, lang, held, n_tokens, log_p`` per row of ``docs`` (``doc_id, text, lang, held``)."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value.known
        for block in blocks(batches, tokens, ["doc_id", "lang", "held"]):
            ids, langs, held = map(list, zip(*block.rows, strict=True))
            rows = [{"shard": block.number % shards, "block": block.number, "ids": ids, "langs": langs, "held": held, "sizes": block.sizes.tolist()}]
            found = word_pairs(block, known)
            order = np.argsort(found, kind="stable")
            found, docs_ = found[order], block.docs[order]
            for shard, at in by_shard(pair_hashes(found), shards):
                own, repeats = np.unique(found[at], return_counts=True)
                rows.append({
                    "shard": shard, "block": block.number, "pairs": packed(own),
                    "repeats": repeats.astype(np.uint32).tobytes(), "docs": docs_[at].tobytes(),
                })
            yield from pa.Table.from_pylist(rows, DEALT_SCHEMA).to_batches()

    def look_up(dealt: pa.Table, counted: pa.Table) -> pa.Table:
        counted = counted.sort_by("pair")
        # A last pair that no text has keeps every search inside the table.
        pairs_, counts = (np.append(np.asarray(counted[c]).astype(np.int64), end) for c, end in (("pair", 1 << 62), ("n", 0)))
        rows = []
        for row in (row for batch in dealt.to_batches(max_chunksize=64) for row in batch.to_pylist()):
            if row["ids"] is not None:
                rows.append({name: row[name] for name in ("block", "ids", "langs", "held", "sizes")})
                continue
            own = unpacked(row["pairs"])
            at = np.searchsorted(pairs_, own)
            value = sent.value.log_p(own, np.where(pairs_[at] == own, counts[at], 0))
            present, place = np.unique(np.frombuffer(row["docs"], np.uint16), return_inverse=True)
            sums = np.bincount(place, np.repeat(value, np.frombuffer(row["repeats"], np.uint32)))
            rows.append({"block": row["block"], "docs": present.tobytes(), "sums": sums.astype(np.float32).tobytes()})
        return pa.Table.from_pylist(rows, SUMS_SCHEMA)

    def add_up(table: pa.Table) -> pa.Table:
        is_head = pa.compute.is_valid(table["ids"])
        head, parts = table.filter(is_head), table.filter(pa.compute.invert(is_head))
        columns = [head[name].combine_chunks().flatten() for name in ("ids", "langs", "held", "sizes")]
        log_p = np.zeros(len(columns[0]))
        for docs_, sums in zip(parts["docs"].to_pylist(), parts["sums"].to_pylist(), strict=True):
            log_p[np.frombuffer(docs_, np.uint16)] += np.frombuffer(sums, np.float32)
        return pa.table([*columns, pa.array(log_p)], names=["doc_id", "lang", "held", "n_tokens", "log_p"])

    dealt = docs.select("doc_id", "text", "lang", "held").mapInArrow(deal, DEALT)
    sums = dealt.groupBy("shard").cogroup(pairs.groupBy("shard")).applyInArrow(look_up, SUMS)
    return sums.groupBy("block").applyInArrow(add_up, "doc_id bigint, lang string, held boolean, n_tokens bigint, log_p double")


def filter_by_perplexity(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text, lang``): ``lang, perplexity, threshold, kept``.

    ``trusted`` lists the ``doc_id`` of trusted documents. A fifth of their texts is held back from
    learning and sets each language's threshold; a language with none held back uses all its trusted
    texts, and one without trusted text, or null, the highest threshold. Null and empty texts have
    perplexity null and are not kept, and nothing is kept when there is no trusted text. Repeated rows
    each get a row.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
        F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"),
        # By text, so that copies of a learned text do not lower the thresholds.
        (F.pmod(F.xxhash64("text"), F.lit(HELD_BACK)) == 0).alias("held"),
    )
    ids = trusted.select("doc_id").where(F.col("doc_id").isNotNull()).distinct()
    n_parts = max(1, -(-ids.count() // IDS_AT_ONCE))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(n_parts))
    to_learn = docs.where("not held and text is not null")
    learned = [to_learn.join(F.broadcast(ids.where(part == k)), "doc_id", "left_semi") for k in range(n_parts)]
    model, pairs = fit_pairs(learned, shards)
    scored = score_texts(docs, model, pairs, shards).withColumn(
        "perplexity", F.when(F.col("n_tokens") > 1, F.exp(-F.col("log_p") / F.col("n_tokens")))
    )
    scored = stored(scored, "perplexity")

    limit = lambda value: F.percentile_approx(value, TRUSTED_SHARE, 10_000)
    limits = (
        scored.join(ids, "doc_id", "left_semi")
        .groupBy("lang")
        .agg(F.coalesce(limit(F.when(F.col("held"), F.col("perplexity"))), limit("perplexity")).alias("threshold"))
    )
    highest = limits.agg(F.max("threshold")).first()[0]
    threshold = F.coalesce("threshold", F.lit(highest).cast("double"))
    # One row per language.
    return scored.join(F.broadcast(limits), "lang", "left").select(
        "doc_id",
        "lang",
        "perplexity",
        threshold.alias("threshold"),
        F.coalesce(F.col("perplexity") <= threshold, F.lit(False)).alias("kept"),
    )


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Every text of ``documents`` against those that ``labels`` marks as good."""
    labels = read_table(spark, folder, "labels").where("quality = 1")
    return filter_by_perplexity(read_table(spark, folder, "documents"), labels)
