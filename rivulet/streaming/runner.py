"""Running streaming queries to durable outputs.

* Append output goes to Spark's file sink, which commits each micro-batch exactly once through
  its metadata log, so a restart from the checkpoint neither loses nor repeats rows.
* Update output goes through `foreachBatch`, writing micro-batch `n` to `<path>/epoch=n` with
  overwrite: replaying a micro-batch after a failure rewrites the same folder.

`available_now=True` processes everything present and stops (finite input, tests, backfills);
otherwise the query keeps running on the given processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rivulet.config import path_exists
from rivulet.streaming.updates import Updates


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_append(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", options: dict | None = None,
                 available_now: bool = True, interval: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start an append-mode query writing files of `fmt` to `path`."""
    w = df.writeStream.outputMode("append").format(fmt).option("checkpointLocation", checkpoint)
    if options:
        w = w.options(**options)
    if name:
        w = w.queryName(name)
    return _trigger(w, available_now, interval).start(path)


def start_epochs(df: DataFrame | Updates, path: str, checkpoint: str, mode: str = "update",
                 available_now: bool = True, interval: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start a query whose every micro-batch is written to `<path>/epoch=<id>` (idempotent).

    The values that `Updates` carry from one micro-batch to the next are kept beside the checkpoint.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        target = f"{path}/epoch={epoch_id}"
        if isinstance(df, Updates):
            df.write(batch, epoch_id, target, f"{checkpoint}-state")
        else:
            batch.write.mode("overwrite").parquet(target)

    w = (df.rows if isinstance(df, Updates) else df).writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return _trigger(w, available_now, interval).start()


def finish(*queries: StreamingQuery) -> None:
    """Wait for queries started with `available_now` and surface any failure."""
    for q in queries:
        q.awaitTermination()
        err = q.exception()
        if err is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {err}")


def read_output(spark: SparkSession, path: str, like: DataFrame, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read what a query wrote; an output that never received a row reads as empty."""
    schema = like.schema
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema)
    if options:
        reader = reader.options(**options)
    return reader.format(fmt).load(path)


def read_epochs(spark: SparkSession, path: str, like: DataFrame | Updates) -> DataFrame:
    """Rows written by `start_epochs`, with the micro-batch id as `epoch`."""
    if not path_exists(spark, path):
        from pyspark.sql import functions as F

        return spark.createDataFrame([], like.schema).withColumn("epoch", F.lit(0).cast("bigint"))
    return spark.read.option("basePath", path).parquet(f"{path}/epoch=*")
