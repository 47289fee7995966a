"""Continuously maintained versions of the purchase, count and reading queries.

Each ``start_*`` function wires a streaming DataFrame to its output and returns the started
query; each ``run_*`` function reads a folder of Parquet files as a stream, processes everything
available (``availableNow``), stops, and returns the output table as a batch DataFrame. Running
a ``run_*`` function again with the same ``out`` folder resumes from its checkpoint: files seen
before are skipped, state is restored, and nothing is counted twice.

Layout of ``out``: ``table/`` (the output), ``checkpoint/`` (offsets and state) and, where a
job has one, ``late/`` and ``late_checkpoint/`` for the side output.

The final results never depend on how the input is cut into micro-batches: aggregates and first
arrivals live in Spark's checkpointed state store (use the RocksDB provider for large state),
and output rows are upserted per key or appended once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from keyfold.operators.ranking import top_n_rows
from keyfold.operators.reports import UNKNOWN
from keyfold.streaming.tables import (
    appended_rows,
    epoch_writer,
    hour_start,
    latest_rows,
    latest_snapshot,
    snapshot_before,
    table_stream,
    write_epoch,
)


# Process what is available, then stop; pass for example {"processingTime": "1 minute"} to a
# ``start_*`` function to keep a query running.
AVAILABLE_NOW = {"availableNow": True}


def _upsert_query(updates: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Run an update-mode aggregate, writing each batch's changed keys to ``out/table``."""
    return (
        updates.writeStream.outputMode("update")
        .foreachBatch(epoch_writer(f"{out}/table"))
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def _finish(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


# Running units per product -------------------------------------------------------------------


def product_units_updates(purchases: DataFrame) -> DataFrame:
    """Per transaction, the product and quantity of its first arrival so far, with the batch
    times that first and last saw it (see :func:`first_arrival_updates`).

    Every transaction id stays in the state store, so a resend arriving at any later time adds
    nothing, whatever values it carries.
    """
    rows = purchases.select("transaction_id", "product_id", "quantity", "received_at")
    return first_arrival_updates(rows)


# Columns of the running product units table.
PRODUCT_UNITS_SCHEMA = StructType(
    [
        StructField("product_id", StringType()),
        StructField("units", LongType()),
        StructField("n_transactions", LongType()),
    ]
)


def product_units_writer(path: str):
    """A ``foreachBatch`` function keeping running units and transactions per product.

    Every batch writes a whole snapshot: the previous batch's totals plus the transactions first
    seen in this batch. A batch reads only the snapshot before it, so its cost follows the number
    of products, not the length of the stream; a replayed batch reads the same snapshot and
    rewrites its own folder, so it counts once.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        firsts = batch.where(F.col("_first_seen") == F.col("_last_seen")).select("_first.*")
        added = (
            firsts.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(
                F.sum(F.col("quantity").cast("bigint")).alias("units"),
                F.count(F.lit(1)).alias("n_transactions"),
            )
        )
        before = snapshot_before(batch.sparkSession, path, epoch_id, PRODUCT_UNITS_SCHEMA)
        if before is not None:
            old = before.select(
                "product_id", F.col("units").alias("_units"), F.col("n_transactions").alias("_n")
            )
            units = F.when(
                F.col("units").isNull() & F.col("_units").isNull(), F.lit(None).cast("bigint")
            ).otherwise(F.coalesce(F.col("units"), F.lit(0)) + F.coalesce(F.col("_units"), F.lit(0)))
            added = added.join(old, "product_id", "full").select(
                "product_id",
                units.alias("units"),
                (F.coalesce(F.col("n_transactions"), F.lit(0)) + F.coalesce(F.col("_n"), F.lit(0))).alias(
                    "n_transactions"
                ),
            )
        write_epoch(added, path, epoch_id)

    return write


def start_product_units(purchases: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    return (
        product_units_updates(purchases)
        .writeStream.outputMode("update")
        .foreachBatch(product_units_writer(f"{out}/table"))
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def run_product_units(
    spark: SparkSession,
    source: str,
    out: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running units and transactions per product over a purchase feed folder."""
    stream = table_stream(spark, source, max_files_per_trigger)
    _finish(start_product_units(stream, out))
    return latest_snapshot(spark, f"{out}/table", PRODUCT_UNITS_SCHEMA)


# Top item totals ------------------------------------------------------------------------------


def item_total_updates(counts: DataFrame) -> DataFrame:
    """Per item, the 64-bit total of every count row seen so far (repeats included)."""
    return counts.groupBy("item").agg(F.sum(F.col("amount").cast("bigint")).alias("total"))


def start_item_totals(counts: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    return _upsert_query(item_total_updates(counts), out, trigger)


def top_item_totals_of(spark: SparkSession, out: str, n: int = 5) -> DataFrame:
    """The ``n`` items with the highest maintained totals, ties to the smaller item."""
    totals = latest_rows(spark, f"{out}/table", ["item"], "item string, total bigint").where(F.col("total").isNotNull())
    return top_n_rows(totals, [F.desc("total"), F.asc("item")], n).select("rank", "item", "total")


def run_top_item_totals(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None, n: int = 5) -> DataFrame:
    """Maintain per-item totals over a count feed folder; return the current top ``n``."""
    _finish(start_item_totals(table_stream(spark, source, max_files_per_trigger), out))
    return top_item_totals_of(spark, out, n)


# Distinct buyer locations per product ---------------------------------------------------------


def product_location_updates(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per product, the number of distinct buyer locations over a fan-out join of each batch to
    the shopper table ('unknown' for unmatched buyers and null locations)."""
    directory = shoppers.select("user_id", "location")
    joined = purchases.select("product_id", "user_id").join(directory, "user_id", "left")
    located = joined.select(
        "product_id", F.coalesce(F.col("location"), F.lit(UNKNOWN)).alias("location")
    ).where(F.col("product_id").isNotNull())
    return (
        located.dropDuplicates(["product_id", "location"])
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n_locations"))
    )


def start_product_location_counts(
    purchases: DataFrame, shoppers: DataFrame, out: str, trigger: dict | None = None
) -> StreamingQuery:
    return _upsert_query(product_location_updates(purchases, shoppers), out, trigger)


def run_product_location_counts(
    spark: SparkSession, source: str, shoppers: DataFrame, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Distinct buyer locations per product over a purchase feed folder and a shopper table."""
    stream = table_stream(spark, source, max_files_per_trigger)
    _finish(start_product_location_counts(stream, shoppers, out))
    return latest_rows(spark, f"{out}/table", ["product_id"], "product_id string, n_locations bigint")


# Hourly rows per product with a late side output ---------------------------------------------


def is_late(lateness: str = "1 hour"):
    """True for a purchase that arrived more than ``lateness`` after it was made."""
    return F.col("received_at") > F.col("purchased_at") + F.expr(f"INTERVAL {lateness}")


def hourly_updates(purchases: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Per product and event-time hour, rows and units of on-time purchases.

    Lateness is decided per row, so neither the split nor the counts depend on the order in which
    files are read. State holds one row per product and hour, as many as the result has; a
    watermark would drop on-time rows of files read after newer ones.
    """
    on_time = purchases.where(~is_late(lateness) & F.col("product_id").isNotNull())
    hours = on_time.withColumn("hour_start", hour_start("purchased_at"))
    return hours.groupBy("product_id", "hour_start").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("quantity").cast("bigint")).alias("units")
    )


def start_hourly_product_rows(
    purchases: DataFrame, out: str, lateness: str = "1 hour", trigger: dict | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the hourly aggregate and the late side output (an exactly-once file sink)."""
    rows = _upsert_query(hourly_updates(purchases, lateness), out, trigger)
    late = (
        purchases.where(is_late(lateness))
        .writeStream.format("parquet")
        .option("path", f"{out}/late")
        .option("checkpointLocation", f"{out}/late_checkpoint")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    return rows, late


def run_hourly_product_rows(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly rows and units per product over a purchase feed folder; late rows go to ``late/``."""
    stream = table_stream(spark, source, max_files_per_trigger)
    _finish(*start_hourly_product_rows(stream, out))
    return latest_rows(
        spark,
        f"{out}/table",
        ["product_id", "hour_start"],
        "product_id string, hour_start timestamp_ntz, n_rows bigint, units bigint",
    )


def late_rows(spark: SparkSession, out: str) -> DataFrame:
    """The side output of late purchases."""
    return spark.read.parquet(f"{out}/late")


# Newest reading per (series, tick) ------------------------------------------------------------


def series_point_updates(readings: DataFrame) -> DataFrame:
    """Per (name, tick), the reading of the record with the greatest seq seen so far."""
    kept = readings.where(F.col("tick").isNotNull() & F.col("reading").isNotNull())
    return kept.groupBy("name", "tick").agg(
        F.max_by(F.col("reading"), F.struct("seq", "reading")).alias("reading")
    )


def start_series_points(readings: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    return _upsert_query(series_point_updates(readings), out, trigger)


def run_series_points(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Newest reading per (name, tick) over a readings feed folder."""
    _finish(start_series_points(table_stream(spark, source, max_files_per_trigger), out))
    return latest_rows(spark, f"{out}/table", ["name", "tick"], "name string, tick int, reading int")


# Clean purchase table, one row per transaction ------------------------------------------------


def first_arrival_updates(purchases: DataFrame) -> DataFrame:
    """Per transaction, its first arrival so far and the batch times that first and last saw it.

    The state store keeps one row per transaction, so a batch costs a lookup per arriving row
    instead of a scan of everything written before. The earliest ``received_at`` wins inside a
    batch as well, so the result never depends on how rows are cut into batches.
    ``current_timestamp()`` is the micro-batch time, recorded in the offset log and reused on
    replay, so the batch marks are stable; two batches never start within the same millisecond.
    """
    others = [c for c in purchases.columns if c != "transaction_id"]
    marked = purchases.withColumn("_batch_time", F.current_timestamp())
    return marked.groupBy("transaction_id").agg(
        F.min_by(F.struct(*others), F.struct("received_at", *others)).alias("_first"),
        F.min("_batch_time").alias("_first_seen"),
        F.max("_batch_time").alias("_last_seen"),
    )


def first_arrival_writer(path: str):
    """A ``foreachBatch`` function appending the transactions first seen in the batch.

    Update mode hands over every transaction touched by the batch; those whose first sighting
    is this batch are new and are written, the rest are resends or repeats and are skipped.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        new = batch.where(F.col("_first_seen") == F.col("_last_seen"))
        write_epoch(new.select("transaction_id", "_first.*"), path, epoch_id)

    return write


def start_dedup_purchases(purchases: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    return (
        first_arrival_updates(purchases)
        .writeStream.outputMode("update")
        .foreachBatch(first_arrival_writer(f"{out}/table"))
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def run_dedup_purchases(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The clean purchase table, one row per transaction, from a purchase feed folder."""
    _finish(start_dedup_purchases(table_stream(spark, source, max_files_per_trigger), out))
    return appended_rows(spark, f"{out}/table")

