"""Interpolated modified Kneser-Ney language models over the characters of words.

Spark counts the n-grams of a bounded training sample, and one task per variant turns its counts into
probabilities. The finished model is a pair of hash arrays in sorted order, small enough to send to
every task, where each distinct word of a batch is scored once.

A model covers several named variants, such as one per language. A word is framed by a start and an
end mark and n-grams never cross words, so a text's log probability is the sum over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.text import words

START, END = "\x02", "\x03"
#: Distinct words a task remembers before it starts afresh.
REMEMBERED_WORDS = 200_000
#: Documents and new words that a task works on at once, which bounds its memory.
SLICE_DOCS, SLICE_WORDS = 500, 20_000


def sample_per_group(docs: DataFrame, key: str, group: str, limit: int) -> DataFrame:
    """About ``limit`` rows of each group, chosen by a hash of the key; smaller groups stay whole.

    Groups are few: each gets a model of its own that every task holds. So their sizes are broadcast,
    and no text moves.
    """
    sizes = docs.groupBy(F.col(group).alias("_group")).agg(F.count("*").alias("_rows"))
    return (
        docs.join(F.broadcast(sizes), F.col(group) == F.col("_group"))
        .where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) * F.col("_rows") < limit * 1_000_000)
        .drop("_group", "_rows")
    )


def discounts(t: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and 3 or more.

    ``t`` says how many n-grams were counted once, twice, three and four times.
    """
    out = np.array([0.0, 0.5, 1.0, 1.5])
    if t[0] and t[1]:
        ratio = t[0] / (t[0] + 2 * t[1])
        for r in (1, 2, 3):
            # Small samples can lack a count; half the count stays as the discount then.
            if t[r - 1] and 0 < (value := r - (r + 1) * ratio * t[r] / t[r - 1]) < r:
                out[r] = value
    return out


def estimate(counts: pd.DataFrame, order: int) -> pd.DataFrame:
    """Interpolated probabilities of one variant from its counts of n-grams (``variant, gram, n``).

    Gives rows ``variant, size, text, value``: for an n-gram of ``size`` characters its probability,
    and, with ``size`` 0, for a context the share it leaves to the order below.
    """
    top = counts.set_index("gram")["n"]
    sizes = top.index.str.len()
    # Grams at the start of a word have nothing to their left, so their plain counts stand; all
    # other lower orders count the distinct characters seen to the left.
    levels = {order: top[sizes == order]}
    for size in range(order - 1, 0, -1):
        continued = levels[size + 1].index.str[1:].value_counts()
        levels[size] = pd.concat([continued, top[sizes == size]])
    lower, parts = None, []
    for size in range(1, order + 1):
        n = levels[size]
        times = np.bincount(np.minimum(n, 5), minlength=6)[1:5]
        taken = discounts(times)[np.minimum(n.to_numpy(), 3)]
        level = pd.DataFrame({"n": n.to_numpy(), "taken": taken, "context": n.index.str[:-1]}, index=n.index)
        totals = level.groupby("context")[["n", "taken"]].sum()
        rest = totals["taken"] / totals["n"]
        if lower is None:
            # Below single characters every known one, and one unknown, is equally likely.
            rest = rest / (len(n) + 1)
            below = np.ones(len(n))
        else:
            below = lower.reindex(n.index.str[1:]).fillna(0).to_numpy()
        total = totals["n"].reindex(level["context"]).to_numpy()
        p = (level["n"] - level["taken"]) / total + rest.reindex(level["context"]).to_numpy() * below
        lower = p
        parts.append(pd.DataFrame({"size": size, "text": p.index, "value": p.to_numpy()}))
        parts.append(pd.DataFrame({"size": 0, "text": rest.index, "value": rest.to_numpy()}))
    return pd.concat(parts).assign(variant=counts["variant"].iloc[0])[["variant", "size", "text", "value"]]


def gram_counts(texts: DataFrame, order: int) -> DataFrame:
    """``variant, gram, n``: n-grams of ``order`` characters, and shorter ones that start a word."""
    framed = (
        texts.select("variant", F.explode_outer(words(F.lower("text"))).alias("word"))
        .where(F.col("word").isNotNull())
        .groupBy("variant", "word")
        .agg(F.count("*").alias("n"))
        .select("variant", "n", F.concat(F.lit(START), "word", F.lit(END)).alias("word"))
    )
    ends = framed.select("variant", "n", "word", F.explode(F.sequence(F.lit(2), F.char_length("word"))).alias("end"))
    first = F.greatest(F.lit(1), F.col("end") - order + 1)
    return ends.groupBy("variant", F.substring("word", first, F.col("end") - first + 1).alias("gram")).agg(
        F.sum("n").alias("n")
    )


def character_hashes(points: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` code points ending at each position; the first ones wrap and are unused."""
    total = np.full(len(points), size, np.uint64)
    for back in range(size - 1, -1, -1):
        total = (total ^ np.roll(points, back)) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


def string_hashes(strings: list[str]) -> np.ndarray:
    """:func:`character_hashes` of whole strings."""
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    points, last = code_points("".join(strings)), np.cumsum(sizes) - 1
    out = np.zeros(len(strings), np.uint64)
    for size in np.unique(sizes[sizes > 0]):
        chosen = sizes == size
        out[chosen] = character_hashes(points, int(size))[last[chosen]]
    return out


@dataclass
class CharModel:
    """Sorted hash arrays of n-gram and context log weights, one pair per variant."""

    variants: list[str]
    order: int
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]

    @staticmethod
    def fit(texts: DataFrame, order: int) -> CharModel:
        """Fit on a sample of ``(variant, text)`` whose size the caller bounds."""
        weights = (
            gram_counts(texts, order)
            .groupBy("variant")
            .applyInPandas(lambda counts: estimate(counts, order), "variant string, size int, text string, value double")
            .toArrow()
            .to_pandas()
        )
        variants = sorted(weights["variant"].unique())

        def arrays(frame: pd.DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
            out = []
            for variant in variants:
                own = frame[frame["variant"] == variant]
                keys = string_hashes(own["text"].tolist())
                place = np.argsort(keys)
                out.append((keys[place], np.log(own["value"].to_numpy())[place].astype(np.float32)))
            return out

        is_gram = weights["size"] > 0
        return CharModel(variants, order, arrays(weights[is_gram]), arrays(weights[~is_gram]))

    def word_scores(self, found: list[str]) -> np.ndarray:
        """Natural log probability of each word under each variant."""
        scores = np.zeros((len(found), len(self.variants)))
        if not found:
            return scores
        sizes = np.fromiter(map(len, found), np.int64, len(found)) + 2
        points = code_points("".join(START + word + END for word in found))
        word = np.repeat(np.arange(len(found)), sizes)
        place = np.arange(len(points)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        hashes = [np.zeros(len(points), np.uint64)] + [character_hashes(points, k) for k in range(1, self.order + 1)]
        for v in range(len(self.variants)):
            value = np.zeros(len(points))
            open_ = np.flatnonzero(place > 0)
            for size in range(self.order, 0, -1):
                # A position near the start of its word enters at the longest n-gram that fits.
                fits = place[open_] + 1 >= size
                at = open_[fits]
                hit, p = look_up(self.grams[v], hashes[size][at])
                value[at[hit]] += p[hit]
                missed = at[~hit]
                # The context ends one character earlier.
                known, rest = look_up(self.contexts[v], hashes[size - 1][missed - 1])
                value[missed[known]] += rest[known]
                open_ = np.concatenate([open_[~fits], missed])
            scores[:, v] = np.bincount(word, value, len(found))
        return scores


def look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys a sorted hash array holds, and their values."""
    known, values = table
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return known[at] == keys, values[at]


class WordScores(dict):
    """Numbers words in order of first use; ``table`` has each one's scores, then its length."""

    def __init__(self, model: CharModel):
        super().__init__()
        self.model = model
        self.new: list[str] = []
        self.table = np.zeros((0, len(model.variants) + 1))

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def totals(self, texts: list[str | None]) -> np.ndarray:
        """Per text the sum of its words' rows."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self.table = self.table[:0]
        ids = [np.fromiter(map(self.__getitem__, (text or "").lower().split()), np.int64) for text in texts]
        parts = [self.table]
        for start in range(0, len(self.new), SLICE_WORDS):
            new = self.new[start : start + SLICE_WORDS]
            lengths = np.fromiter(map(len, new), np.float64, len(new)) + 1
            parts.append(np.column_stack([self.model.word_scores(new), lengths]))
        self.table, self.new = np.concatenate(parts), []
        return np.stack([self.table[i].sum(axis=0) for i in ids])


def score_texts(docs: DataFrame, model: CharModel, text_column: str = "text") -> DataFrame:
    """``docs`` without its text, with ``log_p`` (an array in order of the variants) and ``n_scored``.

    ``log_p`` is the natural log probability of the whole text and ``n_scored`` the number of
    characters predicted, word ends included. Null and empty texts have zeros.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    rest = [f for f in docs.schema.fields if f.name != text_column]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordScores(sent.value)
        for batch in batches:
            for start in range(0, len(batch), SLICE_DOCS):
                part = batch.slice(start, SLICE_DOCS)
                totals = words.totals(part.column(text_column).to_pylist())
                columns = [part.column(f.name) for f in rest]
                columns += [
                    pa.array(list(totals[:, :-1]), pa.list_(pa.float64())),
                    pa.array(totals[:, -1].astype(np.int64)),
                ]
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in rest] + ["log_p", "n_scored"])

    schema = docs.drop(text_column).withColumns({"log_p": F.array(F.lit(0.0)), "n_scored": F.lit(0).cast("long")}).schema
    return docs.mapInArrow(score, schema)
