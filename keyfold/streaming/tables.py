"""Stream inputs and keyed output tables for Structured Streaming jobs.

Output tables are written one folder per micro-batch, ``<table>/epoch=<batch id>/``. A replayed
batch (after a failure between writing and committing its offsets) rewrites its own folder with
the same rows, so every batch lands exactly once. Keyed tables that take upserts are read
through :func:`latest_rows`, which keeps, for every key, the row of the newest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from keyfold.functions.columns import event_time, hour_start


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder (or glob) of Parquet files as a stream, files taken oldest first.

    The schema is read once from the files' footers, as a streaming file source needs it fixed.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def write_epoch(batch: DataFrame, path: str, epoch_id: int) -> None:
    """Write one micro-batch's rows to its own folder of the output table."""
    batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")


def epoch_writer(path: str):
    """A ``foreachBatch`` function writing every batch with :func:`write_epoch`."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, path, epoch_id)

    return write


def latest_rows(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The upserted table: for every key, the row written by the newest batch.

    Before the first batch there is no table yet; the result is then empty, with ``schema``.
    """
    try:
        rows = spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    values = [c for c in rows.columns if c not in keys and c != "epoch"]
    newest = F.max_by(F.struct(*values), F.col("epoch")).alias("_row")
    return rows.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])


__all__ = [
    "appended_rows",
    "epoch_writer",
    "event_time",
    "hour_start",
    "latest_rows",
    "latest_snapshot",
    "snapshot_before",
    "table_stream",
    "write_epoch",
]


def snapshot_before(
    spark: SparkSession, path: str, epoch_id: int, schema: StructType
) -> DataFrame | None:
    """The snapshot written by the batch just before ``epoch_id``, or None for the first batch.

    Batch ids are consecutive and a batch is committed only after its snapshot is written, so
    batch ``epoch_id - 1`` always has one; the known schema also reads an empty one.
    """
    if epoch_id == 0:
        return None
    return spark.read.schema(schema).parquet(f"{path}/epoch={epoch_id - 1}")


def latest_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest snapshot of a table written whole by every batch."""
    with_epoch = StructType([*schema.fields, StructField("epoch", LongType())])
    rows = spark.read.schema(with_epoch).parquet(path)
    # A literal batch id prunes the other snapshots' folders from the scan.
    newest = rows.agg(F.max("epoch")).first()[0]
    return rows.where(F.col("epoch") == F.lit(newest)).drop("epoch")


def appended_rows(spark: SparkSession, path: str) -> DataFrame:
    """The append-only table: every row written by any batch."""
    return spark.read.parquet(path).drop("epoch")
