"""Word and shingle hashes of whole batches of texts, in numpy inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext

#: Words of a shingle.
SHINGLE_WORDS = 5
#: A block closes at this many words or documents, which bounds a task's memory.
BLOCK_WORDS, BLOCK_DOCS = 1_500_000, 30_000


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's words, A-Z in lower case; bytes split exactly at the word breaks."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def mix(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """Combine two hash arrays, order mattering."""
    with np.errstate(over="ignore"):
        x = (a ^ (a >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + b
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingle_set(hashes: np.ndarray) -> np.ndarray:
    """Distinct shingles of a word sequence; a shorter sequence counts as one shingle."""
    if not len(hashes):
        return hashes
    size = min(SHINGLE_WORDS, len(hashes))
    last = len(hashes) - size + 1
    total = np.full(last, size, np.uint64)
    for k in range(size):
        total = mix(total, hashes[k : k + last])
    return np.unique(total)


@dataclass
class Block:
    """Some documents of one task, with the position of their first hash in ``hashes``."""

    number: int
    rows: list
    sizes: np.ndarray
    hashes: np.ndarray

    @property
    def docs(self) -> np.ndarray:
        """For each hash the place of its document in the block."""
        return np.repeat(np.arange(len(self.sizes), dtype=np.uint16), self.sizes)


def blocks(batches: Iterator[pa.RecordBatch], of_text, columns: list[str]) -> Iterator[Block]:
    """Cut a task's batches (``text`` and ``columns``) into blocks of ``of_text`` hashes.

    Numbers depend only on the partition and the order in it, so a repeated task gives them again.
    """
    number, rows, parts, total = TaskContext.get().partitionId() << 24, [], [], 0
    for batch in batches:
        texts = batch.column("text")
        kept = [batch.column(c).to_pylist() for c in columns]
        for row, text in zip(zip(*kept, strict=True) if kept else [()] * len(texts), texts, strict=True):
            hashes = of_text(text.as_py())
            rows.append(row)
            parts.append(hashes)
            total += len(hashes)
            if total >= BLOCK_WORDS or len(rows) >= BLOCK_DOCS:
                yield Block(number, rows, np.fromiter(map(len, parts), np.int64, len(parts)), np.concatenate(parts))
                number, rows, parts, total = number + 1, [], [], 0
    if rows:
        yield Block(number, rows, np.fromiter(map(len, parts), np.int64, len(parts)), np.concatenate(parts))


def by_shard(hashes: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard number with the positions of the hashes that belong to it."""
    shard = ((hashes >> np.uint64(32)) % np.uint64(shards)).astype(np.uint32)
    order = np.argsort(shard, kind="stable")
    ends = np.cumsum(np.bincount(shard, minlength=shards))
    for number, (start, end) in enumerate(zip(np.concatenate([[0], ends[:-1]]), ends, strict=True)):
        if end > start:
            yield number, order[start:end]
