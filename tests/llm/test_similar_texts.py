"""Similarity, benchmark overlap, packing and the whole pipeline against brute force."""

from __future__ import annotations

import importlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from keyfold.llm.benchmark_overlap import find_leaks, without_leaks
from keyfold.llm.packing import SEQUENCE_TOKENS, pack_documents
from keyfold.llm.similar_texts import one_per_component, similar_texts


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: families of edited copies at many distances, shared passages and odd rows."""
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [(0, None), (1, ""), (2, "one two"), (3, "ONE  two"), (4, "one two three"), (None, "null id here now ok")]
    passage = " ".join(draw.choices(vocabulary, k=40))
    for _ in range(12):
        base = draw.choices(vocabulary, k=draw.choice([30, 80, 150]))
        for edits in (0, 0, 1, 1, 2, 2, 3, 4, 5, 6, 8):
            text = list(base)
            for _ in range(edits):
                text[draw.randrange(len(text))] = draw.choice(vocabulary)
            rows.append((len(rows) * 7 % 1000, " ".join(text)))
    rows += [(2000 + i, passage + " " + " ".join(draw.choices(vocabulary, k=draw.choice([2, 9, 60])))) for i in range(30)]
    return spark.createDataFrame(rows, "doc_id long, text string")


def components(rows):
    sets = []
    for row in rows:
        found = (row.text or "").lower().split()
        size = min(5, len(found))
        sets.append({tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if found else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = {}
    for r, row in zip(root, rows, strict=True):
        least[r] = min([x for x in (least.get(r), row.doc_id) if x is not None], default=None)
    return Counter((row.doc_id, len(s), least[r]) for row, s, r in zip(rows, sets, root, strict=True))


def test_components_equal_all_pairs(docs):
    got = similar_texts(docs).collect()
    assert Counter(map(tuple, got)) == components(docs.collect())
    assert similar_texts(docs.limit(0)).count() == 0
    kept = {r.doc_id for r in one_per_component(docs).collect()}
    assert kept == {r.component_id for r in got}


def test_one_row_per_component(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(5, text("a")), (5, text("a")), (5, text("b")), (3, text("a") + " more"), (None, text("c")), (None, text("c")), (9, None), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = [(3, text("a") + " more"), (5, text("b")), (None, text("c")), (9, None), (9, None)]
    assert Counter(map(tuple, one_per_component(docs).collect())) == Counter(expected)


def test_leaks_survive_substitutions(spark):
    item = " ".join(f"q{i}" for i in range(30))
    changed = item.replace("q12", "zz").replace("q20", "yy")
    rows = [(1, f"before {item} after"), (2, f"x {changed} y"), (3, "q1 q2 q3 q4 q5 q6 other words follow here"), (4, None), (1, f"before {item} after")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == {(1, 7), (2, 7)}
    assert {r.doc_id for r in without_leaks(docs, benchmark).collect()} == {3, 4}


def test_leaks_are_judged_by_passage(spark):
    item = [f"q{i}" for i in range(59)]
    ends = " ".join(w if i < 20 or i >= 39 else f"z{i}" for i, w in enumerate(item))
    every_fourth = " ".join(w if i % 4 else f"z{i}" for i, w in enumerate(item))
    scattered = " ".join(w if i % 3 else f"z{i}" for i, w in enumerate(item))
    rows = [(1, ends), (2, "a " + every_fourth), (3, scattered), (4, "so one Two three four"), (5, "one two four three")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "one two three")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.n_matched) for r in find_leaks(docs, benchmark).collect()} == {(1, 7, 40), (2, 7, 44), (4, 8, 3)}


def test_packing_is_a_round_trip(spark, docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    odd = ["two  spaces   three \n\n x", "tab\t y  z 　 q", " don't it's ", "\n \n", "é😀  😀", "long " * 5000, "end <|endoftext|> start<|endoftext|>"]
    texts = docs.unionByName(spark.createDataFrame(list(enumerate(odd, 5000)), docs.schema)).where("doc_id is not null")
    texts = texts.dropDuplicates(["doc_id"])
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(texts, folder).collect():
        pieces[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for row in texts.collect():
        ids = np.frombuffer(b"".join(part for _, part in sorted(pieces[row.doc_id])), "<u4")
        assert ids.tolist() == [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1]
    for placed in sequences.values():
        ends = np.cumsum([length for _, length in sorted(placed)])
        assert [offset for offset, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= SEQUENCE_TOKENS


def test_pipeline_keeps_clean_documents(spark):
    pipeline = importlib.import_module("corpus_pipeline")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in pipeline.STAGES[:-1]:
        before, docs = docs.count(), pipeline.stored(stage(spark, docs, folder), name)
        assert docs.columns == columns and 0.8 * before < docs.count() <= before


def test_columns_may_have_any_name(spark):
    """Columns of the tables may be called what the operators call theirs."""
    names = ["_id", "_row", "record", "text_hash", "item_id", "component_id"]
    passage = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(i, passage, *names) for i in range(2)] + [(2, "a clean text", *names)], ["doc_id", "text", *names])
    benchmark = spark.createDataFrame([(1, passage, "x")], "item_id long, text string, _id string")
    one = one_per_component(docs)
    assert one.columns == docs.columns
    assert [tuple(r)[2:] for r in one.collect()] == [tuple(names)] * 2
    clean = without_leaks(docs, benchmark)
    assert clean.columns == docs.columns
    assert [tuple(r) for r in clean.collect()] == [(2, "a clean text", *names)]


def test_packing_pads_little(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    used = pack_documents(docs, os.environ["TOKENIZER_DIR"]).groupBy("sequence_id").sum("length").collect()
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sum(r[1] for r in used) > 0.95 * SEQUENCE_TOKENS * len(used)
