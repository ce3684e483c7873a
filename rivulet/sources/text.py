"""Text files: one row per line. Lines end at a newline only, so a carriage return stays
part of its line, both when reading and when writing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Batch read: one row `value` per line."""
    return spark.read.option("lineSep", "\n").text(path)


def text_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of text files as they arrive in a folder: `value` for each line, with the `path` of its file
    and the byte `start` at which the piece of the file that holds it begins.

    In each micro-batch `rivulet.operators.text.numbered_lines` turns the place of a line into a running number.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    place = [F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start")]
    return reader.text(path).select(*place, "value")


def write_text_lines(df: DataFrame, line: Column, path: str) -> None:
    """Write one text line per row to a new folder; fails if the folder exists."""
    df.select(line.alias("value")).write.option("lineSep", "\n").mode("errorifexists").text(path)


def labelled_line(label: str, *fields: Column) -> Column:
    """`label> a,b,c`: a label, '> ' and the fields joined by commas."""
    return F.concat(F.lit(f"{label}> "), F.concat_ws(",", *fields))


def start_labelled_text_stream(df: DataFrame, label: str, fields: list[Column], path: str, checkpoint: str,
                               available_now: bool = True):
    """Stream rows as `label> a,b,c` lines into a text folder (append mode, checkpointed)."""
    lines = df.select(labelled_line(label, *fields).alias("value"))
    writer = (
        lines.writeStream.outputMode("append").format("text").option("lineSep", "\n")
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)
