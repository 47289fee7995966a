"""Near-duplicate texts by exact Jaccard similarity of their word shingles.

Two texts link when their sets of 5-word shingles have a Jaccard similarity of at least 0.8. Nothing
is estimated; each step only leaves out what provably cannot link:

1. Shingles are dealt to shards by hash. A shard keeps those that at least two texts hold. A text
   whose kept shingles make up less than 0.8 of its set has no partner.
2. Texts with the same set become one. The rest fall into regions that share a shingle among the
   rarest fifth of each set, which every linked pair does.
3. Within a region similar texts form groups, and a matrix says which group's token union holds which
   shingle. A text's overlap with a union bounds its overlap with every member, so only groups that
   reach the needed overlap are opened and compared text by text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.components import connected_components, stored
from keyfold.llm.shingles import blocks, by_shard, shingle_set, word_hashes
from keyfold.sources.tables import read_table

#: Similarity in percent from which texts link.
PERCENT = 80
#: Texts of a region that one task compares; larger regions are split into pairs of parts.
PART_TEXTS = 6000
DEALT = "shard int, block bigint, keys binary, docs binary, counts binary, ids array<bigint>"


def deal_shingles(docs: DataFrame, shards: int) -> DataFrame:
    """Per block and shard the shingles (``keys``) and their documents' places (``docs``).

    One more row per block carries its ``ids`` and, in ``counts``, the sizes of the sets.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("shard", pa.int32()), ("block", pa.int64()), ("keys", pa.binary()), ("docs", pa.binary()), ("counts", pa.binary()), ("ids", pa.list_(pa.int64()))]
        )
        for block in blocks(batches, lambda text: shingle_set(word_hashes(text)), ["doc_id"]):
            places = block.docs
            ids = [row[0] for row in block.rows]
            rows = [(block.number % shards, block.number, None, None, block.sizes.astype(np.int32).tobytes(), ids)]
            for shard, at in by_shard(block.hashes, shards):
                keys = block.hashes[at].astype(np.uint32)
                rows.append((shard, block.number, keys.tobytes(), places[at].tobytes(), None, None))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(run, DEALT)


def keep_shared(table: pa.Table) -> pa.Table:
    """Of one shard, the shingles that at least two documents hold, with how many do."""
    heads = table.filter(pa.compute.is_valid(table["ids"]))
    dealt = table.filter(pa.compute.is_null(table["ids"]))
    if not len(dealt):
        return heads
    parts = [np.frombuffer(k, np.uint32) for k in dealt["keys"].to_pylist()]
    keys = np.concatenate(parts)
    docs = np.frombuffer(b"".join(dealt["docs"].to_pylist()), np.uint16)
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    held = counts[inverse].astype(np.int32)
    ends = np.cumsum([len(p) for p in parts])
    rows = []
    for shard, block, start, end in zip(dealt["shard"].to_pylist(), dealt["block"].to_pylist(), [0, *ends[:-1]], ends, strict=True):
        at = start + np.flatnonzero(held[start:end] > 1)
        if len(at):
            rows.append((shard, block, keys[at].tobytes(), docs[at].tobytes(), held[at].tobytes(), None))
    columns = zip(*rows, strict=True) if rows else [[]] * 6
    shared = pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, table.schema, strict=True)], schema=table.schema)
    return pa.concat_tables([heads, shared])


PROFILE = "doc_id bigint, row bigint, n_shingles bigint, twin bigint, tokens array<bigint>"


def profiles(table: pa.Table) -> pa.Table:
    """Per document of a block its set size and, if it may have a partner, its shared shingles.

    Shingles are in one global order, the rarest first. ``twin`` is equal for equal sets.
    """
    is_head = pa.compute.is_valid(table["ids"])
    head, dealt = table.filter(is_head), table.filter(pa.compute.invert(is_head))
    ids, sizes = head["ids"][0].as_py(), np.frombuffer(head["counts"][0].as_py(), np.int32).astype(np.int64)
    shards = dealt["shard"].to_numpy()
    lengths = [len(k) // 4 for k in dealt["keys"].to_pylist()]
    join = lambda name, kind: np.frombuffer(b"".join(dealt[name].to_pylist()), kind).astype(np.int64)
    tokens = (np.repeat(shards.astype(np.int64), lengths) << 32) | join("keys", np.uint32)
    docs, held = join("docs", np.uint16), join("counts", np.int32)
    shared = np.bincount(docs, minlength=len(ids))
    may_link = (shared > 0) & (100 * shared >= PERCENT * sizes)
    chosen = may_link[docs]
    order = np.lexsort((tokens[chosen], held[chosen], docs[chosen]))
    tokens = tokens[chosen][order]
    kept = np.where(may_link, shared, 0)
    starts = np.concatenate([[0], np.cumsum(kept)])
    rows = (int(table["block"][0].as_py()) << 16) + np.arange(len(ids))
    sets = [tokens[starts[i] : starts[i + 1]] if may_link[i] else None for i in range(len(ids))]
    # A text with a shingle of its own equals no other; its row number marks it as single.
    twins = [
        None if s is None else xxhash.xxh3_64_intdigest(s.tobytes()) >> 1 if len(s) == n else -int(row) - 1
        for s, n, row in zip(sets, sizes, rows, strict=True)
    ]
    return pa.table(
        [pa.array(ids, pa.int64()), pa.array(rows), pa.array(sizes), pa.array(twins, pa.int64()), pa.array(sets, pa.list_(pa.int64()))],
        names=["doc_id", "row", "n_shingles", "twin", "tokens"],
    )


def link_texts(texts: pd.DataFrame) -> pd.DataFrame:
    """Edges that connect all linked texts of one part, found through the token-group matrix.

    Texts enter one by one. Each is compared only with groups it is not yet connected to, and a group
    is left at the first link, so the edges form a forest rather than all pairs.
    """
    texts = texts.assign(shared=texts["tokens"].str.len()).sort_values(["shared", "row"], ascending=[False, True])
    rows, sizes = texts["row"].to_numpy(), texts["n_shingles"].to_numpy()
    lengths = texts["shared"].to_numpy()
    _, numbers = np.unique(np.concatenate(texts["tokens"].to_list()), return_inverse=True)
    sets = np.split(numbers, np.cumsum(lengths)[:-1])
    matrix: list[list[int]] = [[] for _ in range(int(numbers.max()) + 1)]
    in_union: list[set[int]] = []
    members: list[list[int]] = []
    smallest: list[int] = []
    parent: list[int] = []
    marked = np.zeros(len(matrix), bool)
    edges = []

    def root(group: int) -> int:
        while parent[group] != group:
            parent[group] = group = parent[parent[group]]
        return group

    def partner(text: int, group: int) -> int | None:
        """The first member that links to the text, looking at ever larger slices."""
        start, width = 0, 16
        while start < len(members[group]):
            slice_ = members[group][start : start + width]
            counts = np.add.reduceat(
                marked[np.concatenate([sets[m] for m in slice_])], np.cumsum([0, *lengths[slice_[:-1]]]), dtype=np.int64
            )
            hit = np.flatnonzero(100 * counts >= PERCENT * (sizes[text] + sizes[slice_] - counts))
            if len(hit):
                return slice_[hit[0]]
            start, width = start + width, width * 4
        return None

    for text, own in enumerate(sets):
        listed = [matrix[t] for t in own]
        overlap = np.bincount(np.fromiter((g for groups in listed for g in groups), np.int64), minlength=len(members))
        marked[own] = True
        home = None
        for group in np.argsort(-overlap, kind="stable"):
            if 100 * overlap[group] < PERCENT * sizes[text]:
                break
            if home is not None and root(group) == root(home):
                continue
            # With sizes a and b, a similarity of s needs an overlap of s / (1 + s) * (a + b).
            if (100 + PERCENT) * overlap[group] < PERCENT * (sizes[text] + smallest[group]):
                continue
            if (found := partner(text, group)) is not None:
                edges.append((rows[text], rows[found]))
                if home is None:
                    home = int(group)
                else:
                    parent[root(group)] = root(home)
        marked[own] = False
        if home is None:
            home = len(members)
            members.append([])
            in_union.append(set())
            smallest.append(int(sizes[text]))
            parent.append(home)
        members[home].append(text)
        smallest[home] = min(smallest[home], int(sizes[text]))
        for token in set(own.tolist()) - in_union[home]:
            in_union[home].add(token)
            matrix[token].append(home)
    return pd.DataFrame(edges, columns=["a", "b"], dtype="int64")


def similar_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` per row of ``docs`` (``doc_id, text``).

    ``component_id`` is the least ``doc_id`` reachable by links. Null and empty texts have no shingles
    and stand alone, as does any text without a partner; their component is their own id. Rows with a
    null id take part and never name a component unless all of it has null ids.
    """
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = deal_shingles(docs, shards).groupBy("shard").applyInArrow(keep_shared, DEALT)
    found = stored(shared.groupBy("block").applyInArrow(profiles, PROFILE), "shingles")

    twins = found.where("twin is not null").groupBy("twin").agg(F.min("row").alias("row"))
    single = found.where("tokens is not null").join(twins.select("row"), "row", "left_semi")
    single = stored(single.select("row", "n_shingles", "tokens"), "sets")
    # Shingles held by one text only come first in the order, so they use up part of the prefix.
    size = F.col("n_shingles")
    prefix = size - F.ceil(size * PERCENT / 100) + 1 - (size - F.size("tokens"))
    probes = single.select("row", F.explode(F.slice("tokens", F.lit(1), prefix.cast("int"))).alias("token"))
    hubs = probes.groupBy("token").agg(F.min("row").alias("hub"), F.count("*").alias("n")).where("n > 1")
    near = probes.join(hubs, "token").select(F.col("row").alias("a"), F.col("hub").alias("b")).distinct()
    regions = connected_components(near)
    regions = regions.unionByName(regions.select(F.col("root").alias("node"), "root").distinct())

    parts = regions.groupBy("root").agg(F.ceil(F.count("*") / PART_TEXTS).cast("int").alias("parts"))
    placed = regions.join(parts, "root").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    cells = placed.select("root", F.col("node").alias("row"), "part", other).select(
        "root", "row", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")
    )
    links = cells.join(single, "row").groupBy("root", "i", "j").applyInPandas(link_texts, "a bigint, b bigint")
    joined = connected_components(links)

    # From texts back to documents: copies share their twin's component.
    classes = twins.join(joined, F.col("row") == F.col("node"), "left").select("twin", F.coalesce("root", "row").alias("root"))
    members = found.where("twin is not null").join(classes, "twin")
    names = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    linked = members.join(names, "root").select("doc_id", "n_shingles", "component_id")
    alone = found.where("twin is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone)


def one_per_component(docs: DataFrame) -> DataFrame:
    """One row of every component of ``docs``: that with the least ``doc_id``, null ids last.

    Rows are told apart by a number of their own, so repeated and null ids are judged row by row. The
    numbered rows are written once, which keeps their numbers fixed.
    """
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("_row"), F.struct("*").alias("record")), "numbered")
    found = similar_texts(numbered.select(F.col("_row").alias("doc_id"), "record.text"))
    found = stored(found.select(F.col("doc_id").alias("_row"), "component_id"), "components")
    joined = found.where("_row <> component_id")
    grouped = joined.unionByName(joined.select(F.col("component_id").alias("_row"), "component_id").distinct())
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    ranked = grouped.join(numbered.select("_row", "record.doc_id"), "_row")
    kept = ranked.groupBy("component_id").agg(F.min(order)["_row"].alias("_row"))
    dropped = grouped.select("_row").join(kept, "_row", "left_anti")
    return numbered.join(dropped, "_row", "left_anti").select("record.*")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all ``documents``."""
    return similar_texts(read_table(spark, folder, "documents"))
