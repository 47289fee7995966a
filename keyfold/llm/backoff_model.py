"""Katz backoff language model over words, with every text scored by shards of its n-grams.

Good-Turing discounts take a little from n-grams seen up to five times; what a context gives up goes
to the words never seen after it, in proportion to their own probability and exactly normalised.

Every word is a context of its own. A word that makes up at least one part in SYMBOLS of all tokens is
a *symbol*: its count is known to every task, and there is a proven number of them. Counts of all rarer
words, and of all pairs, grow with the corpus and stay in shards.

The corpus is dealt to shards once. A pair with a rare word goes where that word's occurrences are
counted, or else where its rare context's pairs are; pairs of symbols are spread evenly. A shard counts
the pairs of training texts and returns sums per document. What no shard knows by itself is added at the
end: the discounts, and for pairs never seen the weight that their context leaves to other words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.components import stored
from keyfold.llm.shingles import blocks, by_shard, mix, word_hashes
from keyfold.sources.tables import read_table

#: A word with at least this part of all tokens is a symbol, so there are no more symbols than this, but
#: for the end of a text, which always is one.
SYMBOLS = 1 << 18
#: Counts up to this one are discounted by Good-Turing; larger ones give up half an occurrence.
DISCOUNTED = 5
END = np.array([xxhash.xxh3_64_intdigest(b"\n")], np.uint64)
#: Set in a document's place when the model must not learn from it.
HELD_OUT = np.uint16(1 << 15)
#: Set in the hash of a rare word, which tells it from the number of a symbol. As a signed number it is negative.
RARE = np.uint64(1 << 63)


def tokens(text: str | None) -> np.ndarray:
    """Word hashes and one end token."""
    return np.concatenate([word_hashes(text), END])


def good_turing(times: np.ndarray) -> np.ndarray:
    """Share of its count that an event seen r times keeps, for r from 0 to DISCOUNTED.

    ``times[r]`` is how many events were seen r times, up to DISCOUNTED + 1. Where the estimate is out
    of range, as in small corpora, the event gives up half an occurrence.
    """
    r = np.arange(1, DISCOUNTED + 1)
    keep = np.concatenate([[1.0], (r - 0.5) / r])
    if times[1] > 0:
        top = (DISCOUNTED + 1) * times[DISCOUNTED + 1] / times[1]
        for c in r:
            if times[c] > 0 and top < 1:
                value = ((c + 1) * times[c + 1] / times[c] / c - top) / (1 - top)
                if 0 < value < 1:
                    keep[c] = value
    return keep


def kept_count(counts: np.ndarray, keep: np.ndarray) -> np.ndarray:
    """Discounted counts."""
    small = np.minimum(counts, DISCOUNTED).astype(np.int64)
    return np.where(counts > DISCOUNTED, counts - 0.5, counts * keep[small])


class Vocabulary:
    """Symbols and the probabilities of single words, from the corpus's word counts."""

    def __init__(self, words: DataFrame):
        n_times = [F.count_if(F.col("n") == r).alias(f"t{r}") for r in range(DISCOUNTED + 2)]
        large = F.col("n") > DISCOUNTED
        totals = words.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count("*").alias("types"), F.count_if(large).alias("large"), *n_times
        ).first()
        self.total, self.types = int(totals["total"]), int(totals["types"])
        self.keep = good_turing(np.array([totals[f"t{r}"] for r in range(DISCOUNTED + 2)], float))
        small = sum(totals[f"t{r}"] * r * (1 - self.keep[r]) for r in range(1, DISCOUNTED + 1))
        #: Mass that known words give up: the chance of an unknown word.
        self.unknown = (small + 0.5 * totals["large"]) / self.total if self.total else 1.0
        is_end = F.col("word") == int(END.view(np.int64)[0])
        common = words.where((F.col("n") * SYMBOLS >= self.total) | is_end).toArrow()
        hashes = np.asarray(common["word"]).astype(np.int64).view(np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.counts = hashes[order], np.asarray(common["n"]).astype(np.int64)[order]
        self.symbol_p = self.word_p(self.counts)
        #: The number that stands before a text's first word, and how often each symbol and it were followed.
        self.start = len(hashes)
        self.followed = np.maximum(np.append(self.counts, self.counts[self.hashes == END[0]].sum()), 1)

    def word_p(self, counts: np.ndarray) -> np.ndarray:
        if not self.total:
            return np.full(len(counts), self.unknown)
        return np.where(counts > 0, kept_count(counts, self.keep) / self.total, self.unknown)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's symbol, or its marked hash when it is rare."""
        if not len(self.hashes):
            return hashes | RARE
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at.astype(np.uint64), hashes | RARE)


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: every distinct token hash with its number of occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, tokens, []):
            found, n = np.unique(block.hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


HEAD = [("ids", pa.list_(pa.int64())), ("base_common", pa.list_(pa.float64())), ("known_common", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("held", pa.list_(pa.bool_()))]
HEAD_DDL = "ids array<bigint>, base_common array<double>, known_common array<bigint>, sizes array<bigint>, held array<boolean>"
DEALT = f"shard int, block bigint, contexts binary, words binary, docs binary, {HEAD_DDL}"
DEALT_SCHEMA = pa.schema([("shard", pa.int32()), ("block", pa.int64()), ("contexts", pa.binary()), ("words", pa.binary()), ("docs", pa.binary()), *HEAD])


def packed(numbers: np.ndarray) -> bytes:
    """Numbers by byte position, which the shuffle's compression shrinks well."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpacked(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of packed ones, and where those of each row end; nulls are left out."""
    size = np.dtype(kind).itemsize
    rows = [np.frombuffer(data.as_buffer(), np.uint8).reshape(size, -1).T for data in column if data.is_valid]
    ends = np.cumsum([len(row) for row in rows])
    numbers = np.empty(ends[-1], kind)
    np.concatenate(rows, out=numbers.view(np.uint8).reshape(-1, size))
    return numbers, ends


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct key one place where it is, and for each key its number among them.

    Like np.unique, with half the memory.
    """
    order = np.argsort(keys)
    keys = keys[order]
    is_new = np.append(True, keys[1:] != keys[:-1])
    del keys
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(is_new) - 1
    return order[is_new], number


def deal_tokens(docs: DataFrame, vocabulary: Vocabulary, shards: int) -> DataFrame:
    """Per block and shard the words dealt to it, each with the word before and the place of its document."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = sent.value
        log_count = np.log10(vocabulary.counts + 0.5)
        for block in blocks(batches, tokens, ["doc_id", "held_out"]):
            places = block.docs
            word = vocabulary.numbers(block.hashes)
            common = word < RARE
            ids, held = map(list, zip(*block.rows, strict=True))
            rows = [{
                "shard": block.number % shards, "block": block.number, "ids": ids, "held": held, "sizes": block.sizes,
                "base_common": np.bincount(places[common], log_count[word[common]], len(ids)),
                "known_common": np.bincount(places[common], minlength=len(ids)),
            }]
            context = np.roll(word, 1)
            context[np.cumsum(block.sizes) - block.sizes] = vocabulary.start
            places = places | np.where(held, HELD_OUT, np.uint16(0))[places]
            counted_at = np.where(common, context, word)
            # A frequent context's pairs are too many for one shard.
            spread = np.where(counted_at < RARE, word, np.uint64(0))
            for shard, at in by_shard(mix(counted_at, spread), shards):
                # Like numbers side by side compress best.
                at = at[np.lexsort((counted_at[at], common[at]))]
                rows.append({"shard": shard, "block": block.number, "contexts": packed(context[at]), "words": packed(word[at]), "docs": packed(places[at])})
            yield from pa.Table.from_pylist(rows, DEALT_SCHEMA).to_batches()

    return docs.select("doc_id", "text", "held_out").mapInArrow(run, DEALT)


#: Sums of a shard per document of a block.
SUMS = [("docs", np.uint16), ("score", np.float32), ("base", np.float32), ("known", np.uint32), ("times", np.uint32)]
#: Beside the sums, a shard returns for each context how many pairs were seen so many times and the summed
#: probability of their words, and for each pair never seen the place of its document and the context.
PARTIAL = (
    "block bigint, " + ", ".join(f"{name} binary" for name, _ in SUMS)
    + f", {HEAD_DDL}, context bigint, seen int, pairs bigint, p double, place int"
)
PARTIAL_SCHEMA = pa.schema(
    [("block", pa.int64()), *[(name, pa.binary()) for name, _ in SUMS], *HEAD]
    + [("context", pa.int64()), ("seen", pa.int32()), ("pairs", pa.int64()), ("p", pa.float64()), ("place", pa.int32())]
)


def partial_rows(columns: dict) -> pa.Table:
    """A table of PARTIAL with the given columns; the others are null."""
    n = len(next(iter(columns.values())))
    return pa.table([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in PARTIAL_SCHEMA], schema=PARTIAL_SCHEMA)


def shard_scorer(sent):
    """The function that turns one shard of :func:`deal_tokens` into rows of PARTIAL."""

    def run(table: pa.Table) -> pa.Table:
        vocabulary = sent.value
        is_head = pa.compute.is_valid(table["ids"])
        heads, numbers = table.filter(is_head), np.asarray(table["block"].filter(pa.compute.invert(is_head))).astype(np.int64)
        found = [partial_rows({name: heads[name].combine_chunks() for name in ["block", *[n for n, _ in HEAD]]})]
        if not len(numbers):
            return found[0]
        (context, _), (word, _), (docs, ends) = (unpacked(table[n], t) for n, t in (("contexts", np.uint64), ("words", np.uint64), ("docs", np.uint16)))

        # From here on context and word are those of distinct pairs, and pair is the place of each token's pair.
        first, pair = distinct(mix(context, word))
        context, word = context[first], word[first]
        counts = np.bincount(pair, docs < HELD_OUT, len(first)).astype(np.int64)
        rare, rare_context = word >= RARE, context >= RARE
        _, same = np.unique(word[rare], return_inverse=True)
        word_counts = np.bincount(same, counts[rare])[same].astype(np.int64)
        p = np.empty(len(word))
        p[~rare], p[rare] = vocabulary.symbol_p[word[~rare]], vocabulary.word_p(word_counts)
        value = np.log(np.where(counts > 0, np.where(counts > DISCOUNTED, counts - 0.5, counts), p))
        # Each pair's value is divided by its context's count: here for symbols, while a rare word's count
        # is known where the word itself is and counts there for the word after it.
        value[~rare_context] -= np.log(vocabulary.followed[context[~rare_context]])
        value[rare] -= np.log(np.maximum(word_counts, 1))
        base, known = np.zeros(len(word)), np.zeros(len(word))
        base[rare], known[rare] = np.log10(word_counts + 0.5), word_counts > 0

        learned = counts > 0
        for seen in range(1, DISCOUNTED + 3):  # the last for all larger counts
            such = np.flatnonzero(np.minimum(counts, DISCOUNTED + 2) == seen)
            if len(such):
                one, number = distinct(context[such])
                found.append(partial_rows({
                    "context": context[such[one]].view(np.int64), "seen": np.full(len(one), seen, np.int32),
                    "pairs": np.bincount(number), "p": np.bincount(number, p[such]),
                }))

        places = docs & (HELD_OUT - np.uint16(1))
        missed = np.flatnonzero(~learned[pair])
        found.append(partial_rows({"block": numbers[np.searchsorted(ends, missed, side="right")], "place": places[missed].astype(np.int32), "context": context[pair[missed]].view(np.int64)}))

        sums: dict[str, list] = {"block": numbers, **{name: [] for name, _ in SUMS}}
        for start, end in zip(np.append(0, ends[:-1]), ends, strict=True):
            own = pair[start:end]
            present, place = np.unique(places[start:end], return_inverse=True)
            total = lambda weights, place=place, n=len(present): np.bincount(place, weights, n)
            times = np.stack([total(counts[own] == r) for r in range(1, DISCOUNTED + 1)], axis=1)
            for (name, kind), column in zip(SUMS, (present, total(value[own]), total(base[own]), total(known[own]), times), strict=True):
                sums[name].append(column.astype(kind).tobytes())
        return pa.concat_tables([*found, partial_rows(sums)])

    return run


def context_weights(contexts: DataFrame, keep: np.ndarray) -> DataFrame:
    """``context, weight``: log of what a context's pairs give up over the probability of words not seen after it."""
    gives = [float(r * (1 - keep[r])) for r in range(1, DISCOUNTED + 1)] + [0.5, 0.5]
    given = F.sum(F.element_at(F.array(*map(F.lit, gives)), F.col("seen")) * F.col("pairs"))
    weight = F.log(given) - F.log(F.greatest(1 - F.sum("p"), F.lit(1e-12)))
    return contexts.groupBy("context").agg(weight.alias("weight"))


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (``doc_id, text, held_out``) by a model of those not held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. Scores are log10
    probabilities of the whole text with its end. ``base_score`` is that of a smoothed word count.
    Null texts count as empty; a null ``held_out`` counts as false.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    vocabulary = Vocabulary(stored(count_words(docs.where(~F.col("held_out"))), "words"))
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    scorer = shard_scorer(spark.sparkContext.broadcast(vocabulary))
    partial = stored(deal_tokens(docs, vocabulary, shards).groupBy("shard").applyInArrow(scorer, PARTIAL), "sums")

    contexts = partial.where("seen is not null").select("context", "seen", "pairs", "p")
    times = dict(contexts.groupBy("seen").agg(F.sum("pairs")).collect())
    keep = good_turing(np.array([times.get(r, 0) for r in range(DISCOUNTED + 2)], float))
    weights = context_weights(contexts, keep)
    missed = partial.where("place is not null").select("block", "place", "context")
    # A context never seen leaves all to the word itself, so it needs no weight. Symbols may be missed very
    # often, but there are few of them.
    symbols, rare = F.col("context") >= 0, F.col("context") < 0
    weighted = missed.where(symbols).join(F.broadcast(weights.where(symbols)), "context")
    weighted = weighted.unionByName(missed.where(rare).join(weights.where(rare), "context"))
    weighted = weighted.groupBy("block", "place").agg(F.sum("weight").alias("weight"))
    log_keep, total, types = np.log(keep[1:]), vocabulary.total, vocabulary.types

    def finish(table: pa.Table) -> pa.Table:
        head = table.filter(pa.compute.is_valid(table["ids"])).to_pylist()[0]
        score, base = np.zeros(len(head["ids"])), np.array(head["base_common"])
        known = np.array(head["known_common"], np.int64)
        for row in table.filter(pa.compute.is_valid(table["docs"])).select([n for n, _ in SUMS]).to_pylist():
            v = {n: np.frombuffer(row[n], t) for n, t in SUMS}
            score[v["docs"]] += v["score"] + v["times"].reshape(-1, DISCOUNTED) @ log_keep
            base[v["docs"]] += v["base"]
            known[v["docs"]] += v["known"]
        left = table.filter(pa.compute.is_valid(table["place"]))
        score[np.asarray(left["place"]).astype(np.int64)] += np.asarray(left["weight"]).astype(float)
        n = np.array(head["sizes"], np.int64)
        base = base - n * np.log10(total + 0.5 * (types + 1))
        return pa.table(
            [pa.array(head["ids"], pa.int64()), pa.array(head["held"]), pa.array(n), pa.array(known), pa.array(np.full(len(n), total, np.int64)), pa.array(base), pa.array(score / np.log(10))],
            names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )

    sums = partial.where("seen is null and place is null").select("block", *[n for n, _ in SUMS + HEAD])
    return sums.unionByName(weighted, allowMissingColumns=True).groupBy("block").applyInArrow(
        finish,
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all ``documents``; rows whose ``crc32(doc_id) % 5`` is 1 are held out from learning."""
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(read_table(spark, folder, "documents").withColumn("held_out", held))
