"""The reading parse rule, as native column expressions.

A sensor line is `id,timestamp,temperature`. The line is split at every comma and empty
fields at the end are dropped; at least three fields must remain and later ones are ignored.

* id: the first field verbatim (case, spaces and Unicode kept, possibly empty).
* timestamp: an optional sign and ASCII digits only, within the signed 64-bit range.
* temperature: the third field after trimming characters up to U+0020 at both ends; an optional
  sign, then digits with an optional point (or a point and digits), an optional exponent and an
  optional d/D/f/F suffix, or exactly `NaN` / `Infinity` with an optional sign. Its value is the
  nearest double.

Everything else is invalid. `\\z` anchors are used because `$` also matches before a final
line terminator such as a carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_PATTERN = r"^[+-]?[0-9]+\z"
NUMBER_PATTERN = r"^[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?)\z"
EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def _number_value(text: Column) -> Column:
    return F.regexp_replace(text, r"[fFdD]\z", "").try_cast("double")


def parse_lines(df, line_col: str = "line"):
    """The parse rule: all input columns plus `_valid`, id, timestamp and
    temperature.

    The split and the trimmed temperature text are computed in projections of their own, so
    each is evaluated once per line rather than once per use.
    """
    line = F.col(line_col)
    staged = df.select("*", F.split(F.regexp_replace(line, r",+\z", ""), ",", -1).alias("_parts"))
    staged = staged.select(
        "*",
        F.get("_parts", 1).alias("_ts_text"),
        F.regexp_replace(F.get("_parts", 2), EDGE_CONTROL, "").alias("_temp_text"),
    )
    ts_text, temp_text = F.col("_ts_text"), F.col("_temp_text")
    timestamp = F.when(ts_text.rlike(LONG_PATTERN), ts_text.try_cast("bigint"))
    temperature = F.when(temp_text.rlike(NUMBER_PATTERN), _number_value(temp_text))
    parts = F.col("_parts")
    # An empty stripped line splits into one empty field, so the size test covers it.
    valid = line.isNotNull() & (F.size(parts) >= 3) & timestamp.isNotNull() & temperature.isNotNull()
    out = staged.select(
        *df.columns,
        F.coalesce(valid, F.lit(False)).alias("_valid"),
        F.get(parts, 0).alias("id"),
        timestamp.alias("timestamp"),
        temperature.alias("temperature"),
    )
    return out


def csv_lines(df, line_col: str = "line"):
    """Lines read as headerless CSV records `id STRING, timestamp BIGINT, temperature DOUBLE`.

    Adds `_accepted`, `_empty`, id, timestamp and temperature. Comma separator, no quote character, exactly
    three fields. Both number fields must match their pattern with no white space at all, so a trailing
    carriage return rejects the line. The first field is kept verbatim, an empty one as the empty string.
    """
    line = F.col(line_col)
    staged = df.select("*", F.split(line, ",", -1).alias("_parts"))
    parts = F.col("_parts")
    ts_text, temp_text = F.get(parts, 1), F.get(parts, 2)
    timestamp = F.when(ts_text.rlike(LONG_PATTERN), ts_text.try_cast("bigint"))
    temperature = F.when(temp_text.rlike(NUMBER_PATTERN), _number_value(temp_text))
    accepted = (F.size(parts) == 3) & timestamp.isNotNull() & temperature.isNotNull()
    return staged.select(
        *df.columns,
        F.coalesce(accepted, F.lit(False)).alias("_accepted"),
        (line == "").alias("_empty"),
        F.get(parts, 0).alias("id"),
        timestamp.alias("timestamp"),
        temperature.alias("temperature"),
    )
