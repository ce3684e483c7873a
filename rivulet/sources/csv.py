"""Headerless CSV tables with a declared schema.

Reading applies the acceptance rule of `rivulet.functions.parsing.csv_lines` to each line of
the files (comma separator, no quoting, exactly the declared number of fields, numbers without
white space). Lines that fail are returned separately rather than silently dropped. Empty lines
are skipped.

Writing uses Spark's CSV writer with white-space trimming switched off, `\\n` line ends and
standard quoting (so an empty string and null stay distinct), and `errorifexists`, so a job
never writes into an existing target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.functions.parsing import csv_lines

CSV_OPTIONS = {
    "sep": ",",
    "header": "false",
    "lineSep": "\n",
    # Quoting lets an empty string ("") be told apart from null (an empty field).
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}

# Reading: an unquoted empty field is null and a quoted one ("") the empty string; the null
# marker is set to a character that never occurs so that "" is not taken for null.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0001", "mode": "FAILFAST"}


def csv_scan(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("seq",)):
    """Parse a DataFrame of CSV lines into (rows, rejected).

    rows: `keep` columns + id, timestamp, temperature for accepted lines.
    rejected: `keep` columns + the raw line for every other non-empty line.
    """
    tagged = csv_lines(lines.select(*keep, line_col), line_col)
    # Zero or one row per line, as a generator so that the parse runs once per line.
    row = F.struct(F.col("id"), F.col("timestamp"), F.col("temperature"))
    rows = tagged.select(*keep, F.inline(F.when(F.col("_accepted"), F.array(row))))
    bad = F.struct(F.col(line_col).alias(line_col))
    rejected = tagged.select(*keep, F.inline(F.when(~F.col("_accepted") & ~F.col("_empty"), F.array(bad))))
    return rows, rejected


def read_csv_table(spark: SparkSession, path: str):
    """Read headerless CSV files as a declared `id STRING, timestamp BIGINT, temperature DOUBLE` table.

    Returns (rows, rejected); files carry no line numbers, so rows come without `seq`.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return csv_scan(lines, "value", keep=())


def write_csv_table(df: DataFrame, schema: StructType, path: str) -> None:
    """Cast columns by position to `schema` and write a new headerless CSV folder."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
    typed = df.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)])
    typed.write.options(**CSV_OPTIONS).mode("errorifexists").csv(path)


def read_written_csv(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Read back a folder written by `write_csv_table` with its declared schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
