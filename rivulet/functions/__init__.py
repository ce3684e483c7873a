"""Column functions. Each is a native Spark expression except `double_text`, which needs
the shortest round-trip decimal form and runs as a vectorised pandas UDF."""

from rivulet.functions.parsing import csv_lines, parse_lines
from rivulet.functions.strings import (
    double_text,
    scaled_hash,
    scaled_hash_sql,
    split_text,
    split_text_sql,
    utf16_length,
)
from rivulet.functions.time import epoch_to_timestamp

__all__ = [
    "csv_lines",
    "double_text",
    "epoch_to_timestamp",
    "parse_lines",
    "scaled_hash",
    "scaled_hash_sql",
    "split_text",
    "split_text_sql",
    "utf16_length",
]
