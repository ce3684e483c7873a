"""Named input tables, read with their declared schema.

A table lives at `<table_dir>/<name>.parquet` (a file or a folder of part files). The stream
form reads the same files through Spark's file source, so a job written against a stream runs
unchanged on a replay of a stored table; arrival order is carried by the `seq` and `batch`
columns, never by file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.config import is_directory
from rivulet.schemas import TABLES


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Batch read of a named table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(table_dir, name))


def read_table_stream(
    spark: SparkSession, table_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of a named table's parquet files with the declared schema.

    A table stored as a folder of part files is watched as that folder; a table stored as one
    file is picked out of `table_dir` by name. All present files form one micro-batch unless
    `max_files_per_trigger` is given, which suits only files that were published in arrival order:
    state that depends on that order would otherwise follow the order of the files.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(table_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(table_dir)
