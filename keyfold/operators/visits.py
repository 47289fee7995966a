"""Cutting the events of each owner into visits at long pauses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfold.functions.columns import event_time


def with_visit(events: DataFrame, owner: str, time: str, minutes: int = 30) -> DataFrame:
    """``events`` with ``started_at``, the start of the visit that each row belongs to.

    A pause of more than ``minutes`` begins a new visit. Rows without owner or time are left out.

    Time is cut into slots as long as the pause. The rows of one slot always share a visit, so only the
    first and last moment of each owner's slots pass through the ordered window. An owner with a large part
    of all rows is reduced inside the tasks, and their rows are joined back slot by slot.
    """
    width = minutes * 60_000_000
    micros = F.unix_micros(event_time(time))
    rows = events.where(F.col(owner).isNotNull() & F.col(time).isNotNull()).withColumn("_slot", micros - F.pmod(micros, F.lit(width)))
    in_order = Window.partitionBy(owner).orderBy("_slot")
    pause_ends = F.lag("_last").over(in_order) + F.expr(f"INTERVAL {minutes} MINUTES")
    slots = (
        rows.groupBy(owner, "_slot")
        .agg(F.min(time).alias("_first"), F.max(time).alias("_last"))
        .withColumn("_begins", F.when(F.coalesce(F.col("_first") > pause_ends, F.lit(True)), F.col("_first")))
        .select(owner, "_slot", F.last("_begins", ignorenulls=True).over(in_order).alias("started_at"))
    )
    return rows.join(slots, [owner, "_slot"]).drop("_slot")
