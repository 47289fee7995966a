"""Who holds which credential in stored documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.sources.tables import read_table

#: A naming word and, looked at without being used up, the quoted value assigned to it. The end of one value
#: can so be the word before the next.
ASSIGNED = (
    r"""(?i:token|secret|password|api_key)(?=["']?[\x20\t]*[=:][\x20\t]*(["'])([A-Za-z0-9_-]{16,}+)\1)"""
)


def credentials_in(text: Column) -> Column:
    """The distinct credentials of a text: quoted values of at least 16 characters with a letter and a digit
    that are assigned to a word such as ``token``. A null text has none."""
    values = F.array_distinct(F.regexp_extract_all(text, F.lit(ASSIGNED), F.lit(2)))
    return F.filter(values, lambda v: v.rlike("[A-Za-z]") & v.rlike("[0-9]"))


def secret_owner_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every credential with each repository that holds it in any stored version, and since when."""
    versions = read_table(spark, folder, "repo_documents").select("repository", "stored_at", "text")
    held = versions.select("repository", "stored_at", F.explode(credentials_in(F.col("text"))).alias("credential"))
    return held.groupBy("credential", "repository").agg(F.min("stored_at").alias("since"))


SECRET_OWNER_REPORT_SQL = r"""
WITH found AS (
  SELECT repository, stored_at, unnest(
           regexp_extract_all(text, '(?:[Tt][Oo][Kk][Ee][Nn]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Aa][Pp][Ii]_[Kk][Ee][Yy])["'']?[ \t]*[=:][ \t]*("[A-Za-z0-9_-]{16,}"|''[A-Za-z0-9_-]{16,}'')', 1)
         ) AS quoted
  FROM repo_documents)
SELECT quoted[2:-2] AS credential, repository, min(stored_at) AS since
FROM found WHERE regexp_matches(quoted, '[A-Za-z]') AND regexp_matches(quoted, '[0-9]')
GROUP BY 1, 2
"""
