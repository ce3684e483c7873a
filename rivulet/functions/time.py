"""Event time from epoch seconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch second of 10000-01-01T00:00:00Z; event times at or beyond it (or negative) have no timestamp.
MAX_EPOCH_SECONDS = 253402300800


def valid_event_second(col: Column) -> Column:
    """True where epoch seconds give a representable event time (0 <= t < year 10000)."""
    return col.isNotNull() & (col >= 0) & (col < MAX_EPOCH_SECONDS)


def epoch_to_timestamp(col: Column) -> Column:
    """UTC instant of epoch seconds; null outside [0, 253402300800)."""
    return F.when(valid_event_second(col), F.timestamp_seconds(col))
