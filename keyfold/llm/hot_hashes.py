"""Finds the hashes that make up a large share of a corpus, so that they can be spread over tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def hot_share(spark: SparkSession) -> float:
    """The share from which a hash is hot: a quarter of an average shuffle partition."""
    return 1 / (4 * int(spark.conf.get("spark.sql.shuffle.partitions")))


def block_counts(hashes: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Hashes that reach ``share`` of one block, with their counts there."""
    found, counts = np.unique(hashes, return_counts=True)
    kept = counts >= max(2, share * len(hashes))
    return found[kept], counts[kept]


def hot_hashes(counted: DataFrame, total: int, share: float) -> np.ndarray:
    """Sorted hashes of ``counted`` (``hash, n`` per block) whose counts reach ``share`` of ``total``.

    At most ``1 / share`` hashes can, which bounds what comes to the driver and goes to every task.
    Every hash with twice that share in the corpus is found, since blocks hide less than one share.
    """
    sums = counted.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= max(2, share * total))
    found = np.asarray(sums.select("hash").toArrow()["hash"], dtype=np.int64)
    return np.sort(found.view(np.uint64))
