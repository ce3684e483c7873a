"""Intermediate tables in the shared folder, and Arrow batches of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.config import work_path

# Texts sent to a Python worker at once. A single longer text still travels whole.
BATCH_BYTES = "8m"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new table under the shared checkpoint folder and read it back.

    The lineage ends at the table, so a lost executor costs the tasks it ran and nothing before.
    """
    return stored_at(df, work_path(df.sparkSession, name))


def stored_at(df: DataFrame, path: str) -> DataFrame:
    """`stored` in a folder of the caller's, who can remove it when nothing reads it any more."""
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_batches(spark: SparkSession) -> None:
    """Limit Arrow batches by bytes, so that long texts do not fill a Python worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """The table stored at `<table_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{name}.parquet")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself and that nothing reads any more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
