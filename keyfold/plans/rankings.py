"""Rankings over the scored records and the per-key count rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.columns import text_or_null
from keyfold.operators.ranking import (
    bottom_n_totals,
    sort_by_key,
    top_n_distinct,
    top_n_rows,
    top_n_totals,
    top_n_totals_distinct,
    top_n_totals_with_ties,
    top_n_with_ties,
)
from keyfold.sources.tables import read_table


def scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scores").select("id", "name", "score")


def key_counts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "key_counts").select("item", "amount")


def top_scores_distinct(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` highest distinct scores ascending, each with the row of the greatest id."""
    return top_n_distinct(scores(spark, folder), "score", n, pick_by="id", payload=["id", "name"])


TOP_SCORES_DISTINCT_SQL = """
SELECT score, max(id) AS id, arg_max_null(name, id) AS name FROM scores
WHERE score IN (SELECT DISTINCT score FROM scores WHERE score IS NOT NULL ORDER BY score DESC LIMIT 10)
GROUP BY score ORDER BY score
"""


def top_scores_with_ties(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Every row at the ``n`` highest distinct scores, grouped by score, descending."""
    return top_n_with_ties(
        scores(spark, folder), "score", n, collect="id", alias="ids", count_alias="n_rows"
    ).select("score", "n_rows", "ids")


TOP_SCORES_WITH_TIES_SQL = """
SELECT score, count(*) AS n_rows, list(id ORDER BY id) AS ids FROM scores
WHERE score IN (SELECT DISTINCT score FROM scores WHERE score IS NOT NULL ORDER BY score DESC LIMIT 10)
GROUP BY score ORDER BY score DESC
"""


def top_item_totals_distinct(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Per-item totals, then the ``n`` highest distinct totals with the greatest item each."""
    return top_n_totals_distinct(key_counts(spark, folder), "item", "amount", n).select("total", "item")


ITEM_TOTALS_SQL = """
totals AS (
  SELECT item, CAST(sum(amount) AS BIGINT) AS total FROM key_counts
  GROUP BY item HAVING sum(amount) IS NOT NULL
)"""

TOP_ITEM_TOTALS_DISTINCT_SQL = f"""
WITH {ITEM_TOTALS_SQL}
SELECT * FROM (SELECT total, max(item) AS item FROM totals GROUP BY total ORDER BY total DESC LIMIT 10)
ORDER BY total
"""


def top_item_totals_with_ties(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Per-item totals, then every item at the ``n`` highest distinct totals, descending."""
    return top_n_totals_with_ties(key_counts(spark, folder), "item", "amount", n, alias="items")


TOP_ITEM_TOTALS_WITH_TIES_SQL = f"""
WITH {ITEM_TOTALS_SQL}
SELECT total, list(item ORDER BY item) AS items FROM totals
GROUP BY total ORDER BY total DESC LIMIT 10
"""


def top_item_totals(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` items with the highest totals, ranked; ties go to the smaller item."""
    return top_n_totals(key_counts(spark, folder), "item", "amount", n).select("rank", "item", "total")


TOP_ITEM_TOTALS_SQL = f"""
WITH {ITEM_TOTALS_SQL}
SELECT CAST(row_number() OVER (ORDER BY total DESC, item) AS INTEGER) AS rank, item, total
FROM totals ORDER BY total DESC, item LIMIT 5
"""


def bottom_item_totals(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` items with the lowest totals, ranked; ties go to the smaller item."""
    return bottom_n_totals(key_counts(spark, folder), "item", "amount", n).select("rank", "item", "total")


BOTTOM_ITEM_TOTALS_SQL = f"""
WITH {ITEM_TOTALS_SQL}
SELECT CAST(row_number() OVER (ORDER BY total, item) AS INTEGER) AS rank, item, total
FROM totals ORDER BY total, item LIMIT 5
"""


def scores_sorted_desc(spark: SparkSession, folder: str) -> DataFrame:
    """All score rows in one order of descending score across partitions, nulls last.

    The id is added as a second sort key: the order among equal scores is free, and the extra
    key lets range partitioning split a heavily repeated score over several partitions.
    """
    return sort_by_key(scores(spark, folder), F.desc_nulls_last("score"), F.asc("id"))


SCORES_SORTED_DESC_SQL = "SELECT id, name, score FROM scores ORDER BY score DESC NULLS LAST, id"


def first_scores(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` score rows by descending score (nulls last), then ascending id."""
    ranked = top_n_rows(scores(spark, folder), [F.desc_nulls_last("score"), F.asc("id")], n, "position")
    return ranked.select("position", "id", "name", "score")


FIRST_SCORES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, id) AS INTEGER) AS position,
       id, name, score
FROM scores ORDER BY score DESC NULLS LAST, id LIMIT 10
"""


def format_score_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every score row as the text line 'score---name' ('null' for a missing value)."""
    rows = scores(spark, folder)
    return rows.select(
        "id", F.concat(text_or_null("score"), F.lit("---"), text_or_null("name")).alias("line")
    )


FORMAT_SCORE_LINES_SQL = """
SELECT id, coalesce(CAST(score AS VARCHAR), 'null') || '---' || coalesce(name, 'null') AS line
FROM scores
"""
