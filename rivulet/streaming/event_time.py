"""Tumbling windows on a stream under a watermark.

Watermark rule: during arrival batch b (one micro-batch per arrival batch) the watermark is
the greatest event time of earlier batches minus the delay. Spark filters late input with the
previous batch's watermark when several stateful operators may be chained; the window jobs
here turn that off (`spark.sql.streaming.statefulOperator.allowMultiple=false`) for their own
queries, so a row is dropped exactly when its window ends at or before the current watermark.

Windows are emitted in append mode as they close. Windows still open when the input ends are
read from the query's state store with Spark's state data source and emitted as a final flush.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.time import valid_event_second
from rivulet.streaming import runner

ALLOW_MULTIPLE = "spark.sql.streaming.statefulOperator.allowMultiple"


def _watermarked(readings: DataFrame, delay_seconds: int) -> DataFrame:
    """Rows with an id and event time, under a watermark that rows without an id move as well.

    The condition on the id is written so that it also needs the event time: a plain filter on the id
    would be pushed below the watermark.
    """
    second = F.when(valid_event_second(F.col("timestamp")), F.col("timestamp"))
    rows = readings.withColumn("ts", F.timestamp_seconds(second)).withWatermark("ts", f"{int(delay_seconds)} seconds")
    return rows.where(F.when(F.col("ts").isNotNull(), F.col("id").isNotNull()))


def window_stats_stream(readings: DataFrame, size: str = "10 minutes", delay_seconds: int = 1,
                        stats: bool = False) -> DataFrame:
    """Streaming count (and with `stats`, average and maximum temperature) per sensor and
    tumbling window, dropping rows whose window the watermark has closed."""
    rows = _watermarked(readings, delay_seconds)
    aggs = [F.count(F.lit(1)).alias("cnt")]
    if stats:
        aggs += [F.sum("temperature").alias("_sum"), F.count("temperature").alias("_n"), F.max("temperature").alias("max_temperature")]
    grouped = rows.groupBy("id", F.window("ts", size).alias("window")).agg(*aggs)
    out = grouped.select("id", F.col("window.end").alias("window_end"), "cnt", *(
        [(F.col("_sum") / F.col("_n")).alias("avg_temperature"), "max_temperature"] if stats else []))
    return out


WINDOW_COUNT_SQL = """
SELECT id, window(ts, '{size}').end AS window_end, count(1) AS cnt
FROM {{rows}}
GROUP BY id, window(ts, '{size}')
"""


def window_count_stream_sql(spark: SparkSession, readings: DataFrame, size: str = "10 seconds",
                            delay_seconds: int = 1) -> DataFrame:
    """`window_stats_stream` counts written in SQL over a streaming view that carries the watermark."""
    rows = _watermarked(readings, delay_seconds)
    return spark.sql(WINDOW_COUNT_SQL.format(size=size), rows=rows)


def start_window_job(spark: SparkSession, rows: DataFrame, out: str, checkpoint: str, **kw):
    """Start an append-mode window query with the exact late-row rule."""
    previous = spark.conf.get(ALLOW_MULTIPLE, "true")
    spark.conf.set(ALLOW_MULTIPLE, "false")
    try:
        return runner.start_append(rows, out, checkpoint, **kw)
    finally:
        spark.conf.set(ALLOW_MULTIPLE, previous)


def open_windows(spark: SparkSession, checkpoint: str, stats: bool = False) -> DataFrame:
    """Windows still held in the state store of a finished window query."""
    st = spark.read.format("statestore").load(checkpoint)
    # Buffer fields may share names (two counts), so they are renamed by position.
    fields = st.schema["value"].dataType.fields
    positional = "struct<" + ",".join(f"f{i}:{f.dataType.simpleString()}" for i, f in enumerate(fields)) + ">"
    value = F.col("value").cast(positional)
    v = [value.getField(f"f{i}") for i in range(len(fields))]
    cols = [F.col("key.id").alias("id"), F.col("key.window.end").alias("window_end"), v[0].alias("cnt")]
    if stats:
        # Aggregation buffers in order: count(1), sum(temperature), count(temperature), max(temperature).
        cols += [(v[1] / v[2]).alias("avg_temperature"), v[3].alias("max_temperature")]
    return st.select(*cols)


def window_job(spark: SparkSession, readings: DataFrame, out: str, checkpoint: str, size: str,
               stats: bool = False, delay_seconds: int = 1, sql: bool = False) -> DataFrame:
    """Run a window query over all present input; return closed windows plus the final flush.
    With `sql`, the counts come from the SQL form (`window_count_stream_sql`)."""
    if sql:
        rows = window_count_stream_sql(spark, readings, size, delay_seconds)
    else:
        rows = window_stats_stream(readings, size, delay_seconds, stats)
    runner.finish(start_window_job(spark, rows, out, checkpoint))
    closed = runner.read_output(spark, out, rows)
    return closed.unionByName(open_windows(spark, checkpoint, stats))
