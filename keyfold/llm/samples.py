"""Samples that every task draws alike."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_sample(key: Column | str, share: float) -> Column:
    """True for about ``share`` of all keys, by their 64-bit hash, however small the share is."""
    return F.xxhash64(key) <= F.lit(min(2**63 - 1, int(share * 2**64) - 2**63))
