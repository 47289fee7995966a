"""Connected components of an edge table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.sources.workspace import fresh_folder


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write to the shared folder and read back, which ends the lineage."""
    folder = fresh_folder(frame.sparkSession, label)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``a, b`` edges except the roots; the root is the least node.

    Each round points all neighbours of a node at the least of them; the number of rounds grows with
    the logarithm of the longest path.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        # Larger neighbours now hang on the least node; do the same for the smaller ones.
        large = large.unionByName(edges.join(least, "a").where("root <> b").select(F.col("b").alias("a"), F.col("root").alias("b")))
        large = large.unionByName(edges.join(least, "a").select("a", F.col("root").alias("b")))
        edges = stored(large.where("a <> b").distinct(), "edges")
        # Settled when every node hangs on one root and no root hangs on another node.
        rows, nodes = edges.agg(F.count("*"), F.count_distinct("a")).first()
        if rows == nodes and edges.join(edges.select(F.col("b").alias("a")), "a", "left_semi").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
