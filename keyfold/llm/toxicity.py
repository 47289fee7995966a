"""Toxicity of text from clauses matched by a weighted finite-state grammar.

Every word gets a class: insult, threat, target, negation, reported speech or none. Small weighted
transducers read a clause's classes and raise or lower what an insult or threat in it weighs: aimed
at somebody it counts more, negated or quoted less. They are composed into one machine. Insults are
word beginnings learned from labelled text, so inflected forms and any language count; the other
classes are short closed lists. What a threat weighs is learned too. A document's total is turned into a
probability fitted on labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.samples import in_sample
from keyfold.sources.tables import read_table

#: Labelled documents that the insults and the final curve are fitted on.
TRAINING_DOCS = 5_000
#: Lengths of the word beginnings that can mark an insult.
STEM_LENGTHS = range(3, 9)
#: Distinct toxic texts that must hold a beginning, and how much likelier than in others it must be.
STEM_TEXTS, STEM_ODDS = 5, 30.0
#: A threat weighs as much as a middling insult until this many labelled texts say otherwise.
THREAT_TEXTS = 10
#: Words a task remembers before it starts afresh.
REMEMBERED_WORDS = 500_000

INSULT, THREAT, TARGET, NEGATION, REPORTED = "insult", "threat", "target", "negation", "reported"
#: Closed word classes in English, German, Spanish and French.
CLASSES = {
    THREAT: "kill hurt shoot stab burn destroy töten umbringen matar quemar tuer brûler",
    TARGET: "you your he him she they them du dich ihr sie tú usted ustedes ellos tu toi vous ils elles",
    NEGATION: "not never no cannot nicht nie kein keine nunca jamás ne pas jamais",
    REPORTED: "said says wrote called quoted sagte schrieb nannte dijo escribió llamó dit écrit appelé",
}
WORD_CLASS = {word: name for name, listed in CLASSES.items() for word in listed.split()}
CLAUSE_END = re.compile(r"[.!?;:,\n]+")
#: Runs of letters, so quotes, brackets and asterisks around a word do not hide it; "won't" is one word.
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)*")


@dataclass(frozen=True)
class Transducer:
    """Moves ``(state, word class) -> (state, factor)``; anything else keeps the state at factor 1."""

    moves: dict[tuple[int, str], tuple[int, float]]

    def step(self, state: int, word_class: str) -> tuple[int, float]:
        return self.moves.get((state, word_class), (state, 1.0))


AIMED = Transducer({(0, TARGET): (1, 1.0), (1, INSULT): (1, 1.5)})
NEGATED = Transducer({(0, NEGATION): (1, 1.0), (1, INSULT): (0, 0.6), (1, THREAT): (0, 0.3)})
QUOTED = Transducer({(0, REPORTED): (1, 1.0), (1, INSULT): (1, 0.7), (1, THREAT): (1, 0.5)})


#: A threat counts this much more if its target is the next word: "kill you", but not "they burn wood".
DIRECT = 2.0


@dataclass
class Grammar:
    """The composition of several transducers, its states built when first reached."""

    parts: tuple[Transducer, ...] = (AIMED, NEGATED, QUOTED)
    moves: dict = field(default_factory=dict)

    def clause_weight(self, tokens: list[tuple[str, float]]) -> float:
        """Sum of the adjusted weights of a clause's ``(class, weight)`` tokens.

        Threats count once the clause has named a target, before or after them.
        """
        state, total, waiting, aimed, latest = (0,) * len(self.parts), 0.0, 0.0, False, 0.0
        for word_class, weight in tokens:
            if (state, word_class) not in self.moves:
                steps = [part.step(s, word_class) for part, s in zip(self.parts, state, strict=True)]
                self.moves[state, word_class] = tuple(s for s, _ in steps), float(np.prod([f for _, f in steps]))
            state, factor = self.moves[state, word_class]
            if word_class == THREAT:
                latest = weight * factor
                waiting += latest
                continue
            if word_class == TARGET:
                aimed = True
                waiting += latest * (DIRECT - 1)
            latest = 0.0
            total += weight * factor
        return total + waiting if aimed else total


class WordWeights(dict):
    """``word -> (class, weight)``, worked out once per distinct word."""

    def __init__(self, stems: dict[str, float], threat: float):
        super().__init__()
        self.stems, self.threat = stems, threat

    def __missing__(self, word: str) -> tuple[str, float]:
        weight = max((self.stems.get(word[:n], 0.0) for n in STEM_LENGTHS), default=0.0)
        kind = INSULT if weight else NEGATION if word.endswith("n't") else WORD_CLASS.get(word, "")
        self[word] = found = (kind, self.threat if kind == THREAT else weight)
        return found


def text_weight(text: str, lexicon: WordWeights, grammar: Grammar) -> float:
    text = text.lower().replace("\u2019", "'")
    # Most texts have no insult or threat; only the others are cut into clauses.
    if not any(lexicon[word][1] for word in set(WORD.findall(text))):
        return 0.0
    return sum(grammar.clause_weight([lexicon[w] for w in WORD.findall(clause)]) for clause in CLAUSE_END.split(text))


def weigh(docs: DataFrame, stems: dict[str, float], threat: float, text_column: str = "text") -> DataFrame:
    """``docs`` with its text replaced by ``weight``, the sum over its clauses, where ``threat`` is what a
    threat weighs."""
    sent = docs.sparkSession.sparkContext.broadcast(stems)
    rest = [f.name for f in docs.schema.fields if f.name != text_column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, grammar = WordWeights(sent.value, threat), Grammar()
        for batch in batches:
            if len(lexicon) > REMEMBERED_WORDS:
                lexicon.clear()
            weights = [text_weight(t or "", lexicon, grammar) for t in batch.column(text_column).to_pylist()]
            columns = [batch.column(name) for name in rest] + [pa.array(weights, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*rest, "weight"])

    return docs.mapInArrow(run, docs.drop(text_column).withColumn("weight", F.lit(0.0)).schema)


def learn_stems(sample: DataFrame) -> dict[str, float]:
    """Word beginnings typical of toxic texts, each with its log odds."""
    texts = sample.groupBy("text").agg(F.max("toxic").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return {}
    stems_of = lambda word: F.array(*[F.substring(word, 1, n) for n in STEM_LENGTHS])
    stems = F.array_distinct(F.flatten(F.transform(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")), stems_of)))
    counted = (
        texts.repartition(16)
        .select("toxic", F.explode_outer(stems).alias("stem"))
        .groupBy("stem")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    )
    odds = (F.col("bad") + 0.5) / (sizes[1] + 1) / ((F.col("good") + 0.5) / (sizes[0] + 1))
    kept = counted.where((F.col("bad") >= STEM_TEXTS) & (odds >= STEM_ODDS) & F.col("stem").rlike(r"^\p{L}+$"))
    return {r["stem"]: r["weight"] for r in kept.select("stem", F.log(odds).alias("weight")).collect()}


def threat_weight(sample: DataFrame, stems: dict[str, float]) -> float:
    """What a threat weighs: its log odds in the labelled texts that aim one at somebody, drawn towards the
    median insult, which stands for THREAT_TEXTS texts."""
    usual = float(np.median(list(stems.values()))) if stems else 0.0
    threatens = F.col("weight") > 0.5
    texts = weigh(sample.select("text", "toxic"), {}, 1.0).groupBy("toxic").agg(
        F.count("*").alias("n"), F.sum(threatens.cast("int")).alias("hits")
    )
    found = {r["toxic"]: (r["hits"], r["n"]) for r in texts.collect()}
    (bad, all_bad), (good, all_good) = found.get(1, (0, 0)), found.get(0, (0, 0))
    odds = (bad + 0.5) / (all_bad + 1) / ((good + 0.5) / (all_good + 1))
    return max(0.0, float((bad + good) * np.log(odds) + THREAT_TEXTS * usual) / (bad + good + THREAT_TEXTS))


def fit_curve(x: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve, by Newton's method with a little shrinkage."""
    if not toxic.any():
        return -10.0, 0.0  # nothing is known to be toxic
    beta = np.zeros(2)
    inputs = np.column_stack([np.ones(len(x)), x])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(inputs @ beta, -30, 30)))
        slope = inputs.T @ (toxic - p) - 0.01 * beta
        bend = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.01 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(bend, slope), -3, 3)
    return float(beta[0]), float(beta[1])


@dataclass
class ToxicityModel:
    stems: dict[str, float]
    threat: float
    intercept: float
    slope: float


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on ``docs`` (``doc_id, text``) joined to ``labels`` (``doc_id, toxic``), about TRAINING_DOCS rows."""
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    share = min(1.0, TRAINING_DOCS / max(1, labels.count()))
    drawn = in_sample("doc_id", share)
    # Both sides shrink before the join, so no full text moves.
    sample = (
        docs.select("doc_id", "text").where(drawn & F.col("text").isNotNull()).join(labels.where(drawn), "doc_id")
    ).persist()
    stems = learn_stems(sample)
    threat = threat_weight(sample, stems)
    weighed = weigh(sample.select("text", "toxic"), stems, threat).toArrow()
    sample.unpersist()
    x, toxic = (np.asarray(weighed.column(name)) for name in ("weight", "toxic"))
    return ToxicityModel(stems, threat, *fit_curve(np.minimum(x, 1e3) ** 0.5, toxic))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` (with ``text``) without its text, with ``score`` from 0 to 1.

    Null and empty texts score as texts without any match. Texts are read whole; repeated rows each get the
    same score, and an empty table stays empty.
    """
    z = model.intercept + model.slope * F.sqrt(F.least("weight", F.lit(1e3)))
    return weigh(docs, model.stems, model.threat).withColumn("score", 1 / (1 + F.exp(-z))).drop("weight")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below 0.5, unchanged; all other columns pass through the model."""
    model = fit_toxicity(docs, labels)
    scored = score_toxicity(docs.select(F.struct("*").alias("record"), "text"), model)
    return scored.where("score < 0.5").select("record.*")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text of ``documents``, learned from four fifths of the labelled ones.

    Rows whose ``crc32(doc_id) % 5`` is 0 are held out from learning.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_toxicity(docs, read_table(spark, folder, "labels").where(~held))
    return score_toxicity(docs, model).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
