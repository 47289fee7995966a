"""Where jobs put the tables and files they write.

Jobs write into a fresh folder beneath the shared folder that the cluster names in
``spark.checkpoint.dir``, so every executor can read what another one wrote and a lost
executor never takes results with it. The setting is read from the session, never set here.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return base.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/keyfold/{label}-{uuid.uuid4().hex}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder and read it back, for results that are used several times."""
    folder = fresh_folder(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _bare(path: str) -> str:
    """A path without scheme, host, escapes and outer slashes, for comparing locations."""
    return unquote(urlparse(path).path if ":" in path.split("/", 1)[0] else path).strip("/")


def reads_from(df, folder: str) -> bool:
    """True when ``df`` reads any file below ``folder``."""
    root = _bare(folder) + "/"
    return any(_bare(f).startswith(root) for f in df.inputFiles())


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return it without its lineage."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint(eager=True)
