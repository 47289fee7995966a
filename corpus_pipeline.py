"""Turns raw documents into packed training sequences.

Each stage takes the documents that the one before kept and a folder with the other tables. All but
the last return the columns of ``documents``; results are written as Parquet between stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.benchmark_overlap import without_leaks
from keyfold.llm.components import stored
from keyfold.llm.packing import pack_documents
from keyfold.llm.secrets import redact_secrets
from keyfold.llm.similar_texts import one_per_component
from keyfold.llm.toxicity import without_toxic
from keyfold.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not, judged by a model of the labelled ones."""
    return without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of every group of near-duplicates."""
    return one_per_component(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace live-looking credentials in the texts and bring ``n_chars`` up to date."""
    masked = redact_secrets(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences. ``ids`` holds the token ids of each piece as
    little-endian 32-bit numbers, ``ids_crc32`` their checksum."""
    packed = pack_documents(docs, os.environ["TOKENIZER_DIR"])
    return packed.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
