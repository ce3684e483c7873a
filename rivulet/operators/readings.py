"""Parsing raw sensor lines into typed readings, with invalid lines set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.parsing import parse_lines
from rivulet.functions.time import epoch_to_timestamp

READING_COLUMNS = ("id", "timestamp", "temperature")


def tag_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """All input columns plus `_valid` and the parsed id, timestamp, temperature."""
    return parse_lines(lines, line_col)


def parse_readings(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("seq",)):
    """Split lines into (readings, quarantine).

    readings: `keep` columns + id, timestamp, temperature for every valid line.
    quarantine: `keep` columns + the raw line, unchanged, for every invalid line.
    Every input row lands in exactly one of the two.
    """
    tagged = tag_lines(lines, line_col)
    # Each line yields zero or one reading (a flat map). Written as a generator rather than a
    # filter, so the planner has no predicate to push below the staged parse and every parse
    # expression runs once per line.
    reading = F.struct(*[F.col(c) for c in READING_COLUMNS])
    readings = tagged.select(*keep, F.inline(F.when(F.col("_valid"), F.array(reading))))
    raw = F.struct(F.col(line_col).alias(line_col))
    quarantine = tagged.select(*keep, F.inline(F.when(~F.col("_valid"), F.array(raw))))
    return readings, quarantine


def with_event_time(readings: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add the event time `ts` (UTC instant of `timestamp` seconds; null when out of range)."""
    return readings.withColumn(ts_col, epoch_to_timestamp(F.col("timestamp")))
