"""Packs documents into training sequences next to lexically similar ones.

Texts become token ids once. Shards of documents each build a BM25 inverted index over their rarer
tokens. A seed document opens a sequence, its best unused neighbours fill it, and the neighbour that
crosses the end is cut there and goes on as the seed of the next sequence. So only the last sequence
of a shard needs padding.
"""

from __future__ import annotations

import base64
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.sources.tables import read_table

SEQUENCE_TOKENS = 2048
#: Closes every document.
END_ID = 1
#: Documents that one index holds.
SHARD_DOCS = 8192
#: Byte-pair ids are numbered roughly by frequency; those below are too common to tell texts apart.
FIRST_TERM = 5000
#: Rarest terms of a seed that make its query.
QUERY_TERMS = 24
#: BM25's term saturation and length weight.
K1, B = 1.2, 0.75
#: Split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
#: The same tokenizer with the tokens that were added to it, such as document separators.
TOKENIZER = "byte_bpe_50k.json"
REMEMBERED_UNITS = 400_000


class UnitIds(dict):
    """Ids, as bytes, of the pieces of text between spaces, encoded once each.

    The split pattern never joins a space to a visible character before it, so a text may be cut
    there and its pieces encoded alone.
    """

    def __init__(self, folder: str):
        super().__init__()
        with open(os.path.join(folder, RANKS), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file)}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        with open(os.path.join(folder, TOKENIZER), encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        self.added = {content: array("H", [number]).tobytes() for content, number in added.items()}
        longest_first = sorted(map(re.escape, added), key=len, reverse=True)
        self.added_token = re.compile(f"({'|'.join(longest_first)})") if added else None

    def __missing__(self, unit: str) -> bytes:
        self[unit] = ids = array("H", self.encoding.encode_ordinary(unit)).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text; added tokens in it have their own id and split it."""
        if not any(content in text for content in self.added):
            return self.encode_plain(text)
        parts = self.added_token.split(text)
        return b"".join(self.added[part] if i % 2 else self.encode_plain(part) for i, part in enumerate(parts) if part)

    def encode_plain(self, text: str) -> bytes:
        if len(self) > REMEMBERED_UNITS:
            self.clear()
        if "  " in text or SPACE_AFTER_SPACE.search(text):
            units = VISIBLE_THEN_SPACE.split(text)
        else:
            first, *others = text.split(" ")
            units = [first, *map(" ".__add__, others)]
        return b"".join(map(self.__getitem__, units))


SPACE_AFTER_SPACE = re.compile(r"[^\S ] ")
VISIBLE_THEN_SPACE = re.compile(r"(?<=\S)(?= )")
_encoders: dict[str, UnitIds] = {}


def encoder(folder: str) -> UnitIds:
    """One encoder per worker process, kept between its tasks."""
    if folder not in _encoders:
        _encoders[folder] = UnitIds(folder)
    return _encoders[folder]


def token_ids(docs: DataFrame, tokenizer_folder: str) -> DataFrame:
    """``row, doc_id, ids``: each row's number and its 16-bit ids with the end id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, row = encoder(tokenizer_folder), TaskContext.get().partitionId() << 40
        end = array("H", [END_ID]).tobytes()
        for batch in batches:
            for part in (batch.slice(start, 1000) for start in range(0, len(batch), 1000)):
                ids = [units.encode(text or "") + end for text in part.column("text").to_pylist()]
                rows = pa.array(range(row, row + len(ids)), pa.int64())
                row += len(ids)
                yield pa.RecordBatch.from_arrays([rows, part.column("doc_id"), pa.array(ids, pa.binary())], ["row", "doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "row bigint, doc_id bigint, ids binary")


class LexicalIndex:
    """BM25 inverted index over the rarer tokens of some documents."""

    def __init__(self, texts: list[np.ndarray]):
        lengths = np.array([len(t) for t in texts])
        ids = np.concatenate(texts).astype(np.int64)
        docs = np.repeat(np.arange(len(texts)), lengths)
        rare = ids >= FIRST_TERM
        postings, counts = np.unique((ids[rare] << 32) | docs[rare], return_counts=True)
        self.docs, terms = postings & 0xFFFFFFFF, postings >> 32
        self.terms, self.starts, held = np.unique(terms, return_index=True, return_counts=True)
        self.ends = self.starts + held
        self.idf = np.log(1 + (len(texts) - held + 0.5) / (held + 0.5))
        norm = K1 * (1 - B + B * lengths / max(1.0, lengths.mean()))
        self.weights = np.repeat(self.idf, held) * counts * (K1 + 1) / (counts + norm[self.docs])
        by_doc = np.argsort(self.docs, kind="stable")
        self.own = np.split(np.repeat(np.arange(len(self.terms)), held)[by_doc], np.cumsum(np.bincount(self.docs, minlength=len(texts)))[:-1])

    def neighbours(self, doc: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share a query term, the most similar first."""
        query = self.own[doc]
        if len(query) > QUERY_TERMS:
            query = query[np.argpartition(-self.idf[query], QUERY_TERMS)[:QUERY_TERMS]]
        if not len(query):
            return query
        found = [slice(self.starts[t], self.ends[t]) for t in query]
        docs = np.concatenate([self.docs[s] for s in found])
        score = np.bincount(docs, np.concatenate([self.weights[s] for s in found]), len(unused)) * unused
        hits = np.flatnonzero(score)
        return hits[np.argsort(-score[hits], kind="stable")]


def reading_order(texts: list[np.ndarray]) -> Iterator[int]:
    """Every document once: a seed, then its neighbours until its sequence is full, and so on."""
    index, unused = LexicalIndex(texts), np.ones(len(texts), bool)
    filled, seed, next_seed = 0, None, 0
    while True:
        if seed is None:
            while next_seed < len(texts) and not unused[next_seed]:
                next_seed += 1
            if next_seed == len(texts):
                return
            seed = next_seed
            unused[seed] = False
            filled += len(texts[seed])
            yield seed
        room, last = -filled % SEQUENCE_TOKENS, None
        for doc in index.neighbours(seed, unused) if room else ():
            unused[doc] = False
            filled += len(texts[doc])
            room -= len(texts[doc])
            yield int(doc)
            if room <= 0:
                last = int(doc)
                break
        # The document cut at the end of the sequence is the next one's seed.
        seed = last


#: Least text for a shard of its own: about a hundred sequences.
SHARD_BYTES = 100 * SEQUENCE_TOKENS * 4

PACKED = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def pack_documents(docs: DataFrame, tokenizer_folder: str) -> DataFrame:
    """Pieces of all rows of ``docs`` (``doc_id, text``) placed in sequences of SEQUENCE_TOKENS.

    A piece has its ``ids`` (little-endian 32-bit), its ``start`` in the document and its ``offset`` in
    the sequence. Null and empty texts are a single end id. Rows are dealt to shards by their position,
    so copies and repeated ids spread evenly.
    """

    def pack(texts: list[np.ndarray], ids: list, first: int) -> tuple[pa.RecordBatch, int]:
        rows, filled = [], 0
        for doc in reading_order(texts):
            start, text = 0, texts[doc]
            while start < len(text):
                sequence, offset = divmod(filled, SEQUENCE_TOKENS)
                piece = text[start : start + SEQUENCE_TOKENS - offset]
                rows.append((ids[doc], start, len(piece), piece.astype("<u4").tobytes(), len(text), first + sequence, offset))
                start += len(piece)
                filled += len(piece)
        names = [f.split()[0] for f in PACKED.split(", ")]
        types = [pa.binary() if name == "ids" else pa.int64() for name in names]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
        return pa.RecordBatch.from_arrays(columns, names), first + -(-filled // SEQUENCE_TOKENS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, texts, ids = TaskContext.get().partitionId() << 32, [], []
        for batch in batches:
            texts += [np.frombuffer(b, np.uint16) for b in batch.column("ids").to_pylist()]
            ids += batch.column("doc_id").to_pylist()
            while len(texts) >= SHARD_DOCS:
                packed, first = pack(texts[:SHARD_DOCS], ids[:SHARD_DOCS], first)
                texts, ids = texts[SHARD_DOCS:], ids[SHARD_DOCS:]
                yield packed
        if texts:
            yield pack(texts, ids, first)[0]

    # Each shard pads its last sequence, so it gets enough text for that to be little.
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    most = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(1, min(most, text_bytes // SHARD_BYTES))
    return token_ids(docs, tokenizer_folder).repartition(shards, "row").mapInArrow(run, PACKED)


def packed_pieces(packed: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their ids."""
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed with the tokenizer that TOKENIZER_DIR holds."""
    return packed_pieces(pack_documents(read_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"]))
