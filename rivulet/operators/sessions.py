"""Periods of activity per sensor, separated by silences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.time import valid_event_second


def sessions(readings: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """(id, session_start, last_reading, cnt): a silence of `gap_seconds` or more starts a new session.

    Rows of a sensor within one gap-wide slot of time always share a session, so they are combined
    first; only one row per sensor and slot is put in order, however many readings a sensor has.
    """
    t = F.col("timestamp")
    slots = (
        readings.where(F.col("id").isNotNull() & valid_event_second(t))
        .groupBy("id", F.floor(t / F.lit(gap_seconds)).alias("_slot"))
        .agg(F.min(t).alias("_lo"), F.max(t).alias("_hi"), F.count(F.lit(1)).alias("_n"))
    )
    order = Window.partitionBy("id").orderBy("_slot")
    starts = F.coalesce(F.col("_lo") - F.lag("_hi").over(order) >= gap_seconds, F.lit(True)).cast("int")
    numbered = slots.withColumn("_starts", starts).withColumn("_session", F.sum("_starts").over(order))
    return numbered.groupBy("id", "_session").agg(
        F.timestamp_seconds(F.min("_lo")).alias("session_start"),
        F.timestamp_seconds(F.max("_hi")).alias("last_reading"),
        F.sum("_n").alias("cnt"),
    ).drop("_session")
