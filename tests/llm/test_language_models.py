"""Language models: base figures by hand, probability mass, and accuracy on held-out documents."""

from __future__ import annotations

import itertools
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyfold.llm import backoff_model, trusted_text
from keyfold.llm.backoff_model import good_turing, score_texts
from keyfold.llm.char_models import CharModel, discounts
from keyfold.llm.language_id import document_languages, fit_languages, identify_language
from keyfold.llm.toxicity import Grammar, WordWeights, document_toxicity, fit_toxicity, score_toxicity, text_weight
from keyfold.llm.trusted_text import document_perplexity, filter_by_perplexity


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_backoff_scores(spark):
    learned = [(i, t, False) for i, t in enumerate(["a b A b c", "a a b", "c a b d", None, "b b b b b b b b b a"])]
    short = [" ".join(x) for k in range(6) for x in itertools.product(["a", "b", "c", "d", "new"], repeat=k)]
    asked = [(100 + i, t, True) for i, t in enumerate(short)]
    rows = score_texts(spark.createDataFrame(learned + asked, "doc_id long, text string, held_out boolean")).collect()
    tokens = lambda text: [*(text or "").lower().split(), None]
    counts = Counter(t for _, text, _ in learned for t in tokens(text))
    total, types = sum(counts.values()), len(counts)
    texts = {i: t for i, t, _ in learned + asked}
    mass = defaultdict(float)
    for r in rows:
        own = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (types + 1))) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(base, abs=1e-4)
        if r.held_out:
            mass[len(own)] += 10**r.score
    # All texts over the known words and one unknown: longer ones hold what is missing to one.
    assert all(later < 1 - sum(mass[k] for k in range(1, n)) + 1e-6 for n, later in mass.items())


@pytest.mark.parametrize("symbols", [1, 12, 1 << 18])
def test_backoff_counts_each_rare_word_by_itself(spark, monkeypatch, symbols):
    """Scores are those of a plain Katz model, whichever words are frequent enough to be symbols."""
    monkeypatch.setattr(backoff_model, "SYMBOLS", symbols)
    draw = np.random.default_rng(5)
    texts = [" ".join(f"w{k}" for k in draw.zipf(1.4, 30) % 60) for _ in range(60)] + ["", None]
    docs = [(i, t, i % 4 == 1) for i, t in enumerate(texts)] + [(100, "new w1 new w2 w59 w58", True)]
    rows = score_texts(spark.createDataFrame(docs, "doc_id long, text string, held_out boolean")).collect()

    tokens = lambda text: [*(text or "").split(), "end"]
    learned = [tokens(t) for _, t, held in docs if not held]
    words = Counter(w for own in learned for w in own)
    pairs = Counter(p for own in learned for p in zip(["start", *own], own, strict=False))
    keep = [good_turing(np.bincount(np.minimum([*c.values()], 7), minlength=8)[:7].astype(float)) for c in (words, pairs)]
    kept = lambda n, keep: n - 0.5 if n > 5 else n * keep[n]
    total = sum(words.values())
    single = {w: kept(n, keep[0]) / total for w, n in words.items()}
    after = defaultdict(dict)
    for (c, w), n in pairs.items():
        after[c][w] = n

    def p(c, w):
        alone = single.get(w, 1 - sum(single.values()))
        if c not in after:
            return alone
        n = sum(after[c].values())
        if w in after[c]:
            return kept(after[c][w], keep[1]) / n
        left = 1 - sum(kept(k, keep[1]) for k in after[c].values()) / n
        return alone * left / (1 - sum(single[v] for v in after[c]))

    expected = {i: sum(math.log10(p(c, w)) for c, w in zip(["start", *tokens(t)], tokens(t), strict=False)) for i, t, _ in docs}
    assert {r.doc_id: r.score for r in rows} == pytest.approx(expected, abs=1e-4)


def test_counts_of_a_very_long_text(spark):
    text = " ".join(f"w{i}" for i in range(600_000))
    docs = spark.createDataFrame([(1, text, False), (2, text, True)], "doc_id long, text string, held_out boolean")
    assert {r.n_known for r in score_texts(docs).collect()} == {600_001}


def test_character_model_sums_to_one(spark):
    texts = spark.createDataFrame([("x", "aa ab ba b a abab")], "variant string, text string")
    model = CharModel.fit(texts, 3)
    words = ["".join(w) for k in range(1, 13) for w in itertools.product("ab", repeat=k)]
    total = float(np.exp(model.word_scores(words)[:, 0]).sum())
    assert 0.4 < total < 1 + 1e-6


def test_language_accuracy(spark, folder):
    rows = document_languages(spark, folder).where("held_out")
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right = rows.join(known, "doc_id").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert right > 0.98


def test_toxicity_accuracy(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    found = Counter((r.toxic, r.predicted) for r in rows.collect())
    assert found[1, 1] > 0.9 * (found[1, 0] + found[1, 1])
    assert found[0, 0] > 0.98 * (found[0, 0] + found[0, 1])


def test_grammar_weighs_context():
    weigh = Grammar().clause_weight
    insult, target, negation, said = ("insult", 1.0), ("target", 0.0), ("negation", 0.0), ("reported", 0.0)
    assert weigh([target, insult]) > weigh([insult]) > weigh([said, insult]) > weigh([said, negation, insult]) > 0
    assert weigh([("threat", 1.0)]) == 0 < weigh([target, ("threat", 1.0)])


def test_threats_need_a_target():
    """The threats are made up for the test."""
    weight = lambda text: text_weight(text, WordWeights({}, 1.0), Grammar())
    assert weight("I will kill you") > weight("you I will kill.") == weight("they burn wood") == 1.0
    assert weight("I will not kill you") == weight("I won\u2019t kill you") < weight("he said: I will kill you")
    assert weight("kill. You there") == weight("kill time") == 0


def test_marks_do_not_hide_an_insult():
    """The insult stands for a learned one."""
    weight = lambda text: text_weight(text, WordWeights({"idiot": 4.0}, 1.0), Grammar())
    marked = ['you "idiot"', "you (idiot)", "you *idiots*", "you idiot", "YOU \u201cIdiot\u201d", "you_idiot"]
    assert {weight(text) for text in marked} == {6.0}


def test_a_threat_alone_is_toxic(spark, folder):
    """The threats are made up for the test."""
    model = fit_toxicity(*[spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")])
    rows = [("I will kill you", 1), ("I won't kill you", 0), ("they burn wood", 0), ("kill the process", 0), (None, 0), ("", 0)]
    scored = score_toxicity(spark.createDataFrame(rows, "text string, toxic int"), model).collect()
    assert [int(r.score >= 0.5) for r in scored] == [r.toxic for r in scored]


def test_perplexity_by_hand(spark):
    """Interpolated Kneser-Ney probabilities of word pairs, added up word by word."""
    trusted = [(i, t) for i, t in enumerate(["a b a b c", "a a b", "c a b d", "b b b a", "d", "e a b c a b"] * 3)]
    asked = [(100, "a b"), (101, "new a A new"), (102, ""), (103, None), (104, "d d")]
    docs = spark.createDataFrame(trusted + asked, "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    ids = spark.createDataFrame([(i,) for i, _ in trusted], "doc_id long")
    found = {r.doc_id: r.perplexity for r in filter_by_perplexity(docs, ids).collect()}

    learned = docs.where("doc_id < 100 and pmod(xxhash64(text), 5) <> 0").select("text").collect()
    framed = lambda text: ["<s>", *(text or "").lower().split(), "</s>"]
    pairs = Counter(p for r in learned for p in itertools.pairwise(framed(r.text)))
    after = Counter(w for _, w in pairs)
    times = lambda counts: discounts(np.array([sum(n == r for n in counts.values()) for r in (1, 2, 3, 4)], float))
    less, less_after = times(pairs), times(after)

    def p(context, word):
        even = sum(less_after[min(n, 3)] for n in after.values()) / sum(after.values()) / (len(after) + 1)
        alone = (after[word] - less_after[min(after[word], 3)]) / sum(after.values()) + even
        seen = {w: n for (c, w), n in pairs.items() if c == context}
        if not seen:
            return alone
        left = sum(less[min(n, 3)] for n in seen.values()) / sum(seen.values())
        n = seen.get(word, 0)
        return (n - less[min(n, 3)]) / sum(seen.values()) + left * alone

    assert sum(p("a", w) for w in [*after, "new"]) == pytest.approx(1)
    for i, text in trusted + asked:
        logs = [math.log(p(*pair)) for pair in itertools.pairwise(framed(text))]
        assert found[i] == (pytest.approx(math.exp(-sum(logs) / len(logs)), rel=1e-4) if text else None)


def test_trusted_text_is_kept(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_perplexity(spark, folder).join(labels, "doc_id")
    perplexity = {r[0]: r[1] for r in rows.groupBy("quality").agg({"perplexity": "avg"}).collect()}
    assert perplexity[0] > 2 * perplexity[1]
    assert rows.where("quality = 1").selectExpr("avg(int(kept))").first()[0] > 0.98


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, held_out boolean")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    one = spark.createDataFrame([(1, "some text", None, None, True)], docs.schema)
    for table in (docs, one):
        n = table.count()
        assert score_texts(table).count() == n
        assert [r.predicted for r in score_toxicity(table, fit_toxicity(table, labels)).selectExpr("int(score >= 0.5) predicted").collect()] == [0] * n
        assert [r.lang_pred for r in identify_language(table, fit_languages(table)).collect()] == ["und"] * n
        assert [r.kept for r in filter_by_perplexity(table, labels).collect()] == [False] * n


def test_all_trusted_text_is_learned(spark, monkeypatch):
    """However few ids are sent at once, every trusted document counts."""
    texts = [f"a b w{i % 7} c w{i % 5} d w{i}" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("lang", F.lit("en"))
    ids = docs.where("doc_id % 3 > 0").select("doc_id")
    read = lambda: {r.doc_id: (round(r.perplexity, 4), r.kept) for r in filter_by_perplexity(docs, ids).collect()}
    at_once = read()
    monkeypatch.setattr(trusted_text, "IDS_AT_ONCE", 15)
    assert read() == at_once
