"""Reports that merge fine keys into coarser ones: folders of page paths and spellings of locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.columns import trim_ascii
from keyfold.plans.common import shoppers
from keyfold.sources.tables import read_table


def path_section_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Hits and distinct items of every folder level of the page paths, from ``/`` down to single pages.

    Anything from a question mark on is not part of the path. Amounts are added up per item before its
    sections are listed, so the repeats of a busy page never multiply; every section is then reduced
    inside each task, as ``/`` holds everything.
    """
    items = read_table(spark, folder, "key_counts").groupBy("item").agg(F.sum(F.col("amount").cast("bigint")).alias("total"))
    names = F.filter(F.split(F.substring_index("item", "?", 1), "/"), lambda name: name != "")
    depths = F.sequence(F.lit(0), F.size("names"))
    sections = F.transform(
        depths, lambda k: F.struct(F.concat(F.lit("/"), F.array_join(F.slice("names", 1, k), "/")).alias("section"), k.alias("depth"))
    )
    return (
        items.withColumn("names", names)
        .select(F.explode(sections).alias("at"), "total")
        .groupBy("at.section", "at.depth")
        .agg(F.count("*").alias("n_items"), F.sum("total").alias("total"))
    )


PATH_SECTION_TOTALS_SQL = """
WITH items AS (
  SELECT item, sum(amount) AS total, [x FOR x IN string_split(string_split(item, '?')[1], '/') IF x <> ''] AS names
  FROM key_counts GROUP BY item),
sections AS (SELECT item, total, names, unnest(range(len(names) + 1)) AS depth FROM items)
SELECT '/' || array_to_string(names[1:depth], '/') AS section, CAST(depth AS INTEGER) AS depth,
       count(*) AS n_items, CAST(sum(total) AS BIGINT) AS total
FROM sections GROUP BY 1, 2
"""


def location_spelling_map(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored spelling of a location with the spelling that its place agrees on.

    Spellings that differ only in outer white space or letter case name the same place. The trimmed
    spelling with the most records wins; ties go to the smallest. Repeated records count once.
    """
    records = shoppers(spark, folder).where(F.col("location").isNotNull()).select("seq", "location").distinct()
    stored = records.groupBy("location").agg(F.count("*").alias("n_records"))
    placed = stored.withColumn("form", trim_ascii("location")).withColumn("place", F.lower("form"))
    forms = placed.groupBy("place", "form").agg(F.sum("n_records").alias("n"))
    agreed = forms.groupBy("place").agg(F.min(F.struct((-F.col("n")).alias("order"), "form")).alias("best"))
    return placed.join(agreed, "place").select("location", F.col("best.form").alias("agreed"), "n_records")


LOCATION_SPELLING_MAP_SQL = r"""
WITH stored AS (
  SELECT location, count(DISTINCT seq) AS n_records, trim(location, E' \t\r\n') AS form FROM shoppers
  WHERE location IS NOT NULL GROUP BY location),
forms AS (SELECT form, sum(n_records) AS n FROM stored GROUP BY form),
agreed AS (
  SELECT lower(form) AS place, form AS agreed FROM forms
  QUALIFY row_number() OVER (PARTITION BY lower(form) ORDER BY n DESC, form) = 1)
SELECT location, agreed, n_records FROM stored JOIN agreed ON lower(form) = place
"""
