"""Repeated passages, spelling variants and collocations against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from keyfold.llm import collocations
from keyfold.llm.collocations import mine_collocations
from keyfold.llm.repeated_passages import WINDOW, mark_repeats, without_repeats
from keyfold.llm.spelling_variants import count_words, group_spellings, spelling_variants


def made_texts(seed: int, count: int, words: list[str], longest: int) -> list[str]:
    """Random texts that share whole stretches, made up for the test."""
    draw = random.Random(seed)
    pool = [draw.choices(words, k=longest) for _ in range(6)]
    texts = []
    for _ in range(count):
        parts = []
        for _ in range(draw.randint(0, 5)):
            source = draw.choice(pool) if draw.random() < 0.7 else draw.choices(words, k=longest)
            start = draw.randint(0, longest - 1)
            parts += source[start : start + draw.randint(1, longest)]
        texts.append("".join(word + draw.choice([" ", " ", " ", "\n", "\t", "  ", ". "]) for word in parts))
    return texts


def plain_repeats(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, str]]:
    seen, out = set(), {}
    for doc, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for at in range(len(words) - WINDOW + 1):
            window = tuple(words[at : at + WINDOW])
            if window in seen:
                gone[at : at + WINDOW] = [True] * WINDOW
            seen.add(window)
        left = " ".join(word for word, is_gone in zip(words, gone, strict=True) if not is_gone)
        out[doc] = (len(words), sum(gone), left)
    return out


@pytest.mark.parametrize("partitions", [1, 7])
def test_repeats_match_plain_search(spark, partitions):
    texts = made_texts(3, 300, [f"w{i}" for i in range(400)], 60)
    long = " ".join(f"x{i % 5000}" for i in range(120_000))
    texts += [None, "", " \n", "one two", "again " * 300, long, long + " end", "same " * 19]
    rows = list(enumerate(texts, start=-5))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    found = {r.record.doc_id: tuple(r.kept) for r in mark_repeats(docs).collect()}
    want = plain_repeats(rows)
    assert {k: (v[1], v[2], v[0]) for k, v in found.items()} == want
    assert sum(v[1] for v in want.values()) > 120_000


def test_repeats_in_odd_tables(spark):
    passage = " ".join(f"p{i}" for i in range(25))
    rows = [(None, passage, 1), (4, passage, 2), (4, passage, 3), (4, "new\n" + passage, 4), (1, "short  text", 5)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, start int").withColumn("doc", F.lit("x"))
    kept = without_repeats(docs)
    assert kept.columns == docs.columns
    # The null id comes first; the other rows lose the passage, texts without repeats keep their spaces.
    assert {r.start: r.text for r in kept.collect()} == {1: passage, 2: "", 3: "", 4: "new", 5: "short  text"}
    twice = docs.where("start in (2, 3)")
    assert [r.text for r in without_repeats(twice).collect()] == [passage, passage]
    assert without_repeats(docs.where("false")).collect() == []


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spellings_match_all_pairs(spark):
    draw = random.Random(5)
    stems = ["".join(draw.choices("abé", k=draw.randint(5, 9))) for _ in range(60)]
    words = set(stems)
    for stem in stems:
        at = draw.randrange(len(stem))
        words |= {stem[:at] + stem[at + 1 :], stem[:at] + "b" + stem[at:], stem[:at] + "é" + stem[at + 1 :]}
    counts = {word: draw.choice([5, 5, 30, 200, 1500, 10**12]) for word in sorted(words)}
    rows = group_spellings(spark.createDataFrame([*counts.items(), (None, 7)], "word string, n long")).collect()
    assert len(rows) == len(counts)
    forms = {}
    for word, n in counts.items():
        near = [other for other in counts if one_edit(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        forms[word] = (best if best and counts[best] >= 5 * n else None, len(near))
    for r in rows:
        root = r.word
        while forms[root][0]:
            root = forms[root][0]
        form, near = forms[r.word]
        assert (r.form, r.n_near, r.root, r.n, r.form_n) == (form, near, root, counts[r.word], counts.get(form))


def test_word_counts_and_empty_tables(spark):
    texts = ["Éclair éclair ÉCLAIR1 garden-Garden", "GARDEN garden_garden", None, "", "x" * 100_000 + " short"] * 5
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    # Only A-Z changes case, so the accented capital stays apart.
    found = {r.word: r.n for r in count_words(docs).collect()}
    assert found == {"Éclair": 10, "éclair": 5, "garden": 25, "x" * 100_000: 5}
    assert spelling_variants(docs.where("false")).collect() == []


def plain_collocations(rows: list[tuple[str | None, str | None]], least: int, best: int) -> list[tuple]:
    small = {upper: upper + 32 for upper in range(65, 91)}
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(small)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                for at in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[at : at + size])] += 1
    out = []
    for lang, found in counts.items():
        known = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        covered = {
            p[i : i + k] for p, a in known.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
            if 100 * a >= 80 * known[p[i : i + k]]
        }
        scored = []
        for p, a in known.items():
            if p not in covered:
                parts = [(found[p[:k]], found[p[k:]]) for k in range(1, len(p))]
                score, _, (l, r) = min((2_000_000 * a // (l + r), k, (l, r)) for k, (l, r) in enumerate(parts))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("words", [12, 60])
def test_collocations_match_plain_counts(spark, monkeypatch, words):
    monkeypatch.setattr(collocations, "BEST", 50)
    texts = made_texts(words, 500, [f"{'Ab'[i % 2]}{i}é" for i in range(words)], 30)
    # One pair of words makes up a large share of all text.
    texts += ["of the " * 400 + f"of the a{i % 7} b" for i in range(40)]
    rows = [(("en", "de", None)[i % 3], text) for i, text in enumerate(texts)]
    rows += [("en", None), ("fr", ""), ("fr", "," * 50), (None, "z" * 100_000)]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("n", F.lit(1)).repartition(5)
    found = sorted(tuple(r) for r in mine_collocations(docs).collect())
    assert found == plain_collocations(rows, collocations.LEAST, 50)
    assert mine_collocations(docs.where("false")).collect() == []
