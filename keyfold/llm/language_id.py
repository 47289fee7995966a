"""Language identification with one character language model per language.

The language whose model gives a text the lowest cross-entropy per character wins. The confidence is
the winner's share after scaling, and texts whose winner is no better than chance can be rejected
below a threshold calibrated on training texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.char_models import CharModel, sample_per_group, score_texts
from keyfold.sources.tables import read_table

ORDER = 4
#: Training texts per language.
TRAINING_DOCS = 500
#: Characters after which more text adds no confidence: neighbouring characters are not independent.
EVIDENCE = 40
#: Training texts of the right language fall below the rejection threshold this often.
REJECTED_SHARE = 0.01


@dataclass
class LanguageModel:
    characters: CharModel
    threshold: float


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Fit on ``doc_id, text, lang`` rows; about TRAINING_DOCS of each language are used."""
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sample = sample_per_group(known, "doc_id", "lang", TRAINING_DOCS)
    sample = sample.select(F.col("lang").alias("variant"), "text").persist()
    characters = CharModel.fit(sample, ORDER)
    if not characters.variants:
        sample.unpersist()
        return LanguageModel(characters, 0.0)
    right = predicted(score_texts(sample, characters), characters).where(F.col("lang_pred") == F.col("variant"))
    threshold = right.agg(F.percentile_approx("score", REJECTED_SHARE, 1000)).first()[0]
    sample.unpersist()
    return LanguageModel(characters, threshold or 0.0)


def predicted(scored: DataFrame, model: CharModel) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to scored texts."""
    names = F.array(*[F.lit(v) for v in model.variants])
    scale = F.least(F.lit(EVIDENCE), F.col("n_scored")) / F.greatest(F.lit(1), F.col("n_scored"))
    best: Column = F.array_max("log_p")
    share = 1 / F.aggregate("log_p", F.lit(0.0), lambda total, p: total + F.exp((p - best) * scale))
    return scored.withColumns({"lang_pred": F.get(names, F.array_position("log_p", best).cast("int") - 1), "score": share})


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): ``lang_pred, score, rejected``.

    Null texts and texts without a letter are ``und`` with score 0, as is every text when the model
    has learned no language. Ties go to the first language in alphabetical order.
    """
    if not model.characters.variants:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    marked = docs.select(
        "doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    )
    found = predicted(score_texts(marked, model.characters), model.characters)
    score = F.when(F.col("has_letter"), F.col("score")).otherwise(0.0)
    return found.select(
        "doc_id",
        F.when(F.col("has_letter"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
        score.alias("score"),
        (score < model.threshold).alias("rejected"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every text of ``documents``, learned from three quarters of them.

    Rows whose ``crc32(doc_id) % 4`` is 2 are held out from learning.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.where(~held))
    return identify_language(docs, model).select("doc_id", held.alias("held_out"), "lang_pred", "score", "rejected")
