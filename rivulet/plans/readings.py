"""Batch jobs over sensor lines and typed sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.config import work_path
from rivulet.functions.strings import double_text
from rivulet.functions.time import valid_event_second
from rivulet.operators import changelog, relational, watermark, windows
from rivulet.operators.readings import parse_readings as parse_lines
from rivulet.operators.sessions import sessions
from rivulet.plans import streams
from rivulet.sources.csv import csv_scan
from rivulet.sources.tables import read_table, read_table_stream
from rivulet.sources.text import labelled_line, read_text_lines, write_text_lines
from rivulet.streaming import event_time, runner, state
from rivulet.streaming.over import Frame, over_job


def _readings(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "sensor_readings")


def parsed_readings(spark: SparkSession, table_dir: str) -> tuple[DataFrame, DataFrame]:
    """(readings, quarantine) of the sensor_lines table under the parse rule."""
    return parse_lines(read_table(spark, table_dir, "sensor_lines"), "line", keep=("seq",))


def parse_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed readings (seq, id, timestamp, temperature) of every valid sensor line."""
    return parsed_readings(spark, table_dir)[0]


def reading_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw lines (seq, line) that fail the parse rule, unchanged."""
    return parsed_readings(spark, table_dir)[1]


def csv_table_scan(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sensor lines read as a headerless CSV table id STRING, timestamp BIGINT, temperature DOUBLE."""
    rows, _rejected = csv_scan(read_table(spark, table_dir, "sensor_lines"), "line", keep=("seq",))
    return rows


def csv_table_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    """Non-empty sensor lines the CSV table rejects, with their seq."""
    return csv_scan(read_table(spark, table_dir, "sensor_lines"), "line", keep=("seq",))[1]


def group_max(spark: SparkSession, table_dir: str) -> DataFrame:
    """Highest temperature per sensor (NaN above every number; null when all are null)."""
    return relational.group_max(_readings(spark, table_dir))


def avg_per_sensor(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count of non-null temperatures and their average per sensor, through the named aggregate."""
    return relational.avg_per_sensor(_readings(spark, table_dir))


def top2_per_key(spark: SparkSession, table_dir: str) -> DataFrame:
    """The two highest temperatures per sensor as (rank, temp), padded with the lowest double."""
    return relational.top2_per_key(_readings(spark, table_dir), pad=True)


def top2_per_key_unpadded(spark: SparkSession, table_dir: str) -> DataFrame:
    """The two highest temperatures per sensor, without padding rows."""
    return relational.top2_per_key(_readings(spark, table_dir), pad=False)


def over_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per reading: count and average over it and the two readings of its sensor before it."""
    return windows.over_rows(_readings(spark, table_dir), preceding=2)


def over_rows_sql(spark: SparkSession, table_dir: str) -> DataFrame:
    """`over_rows` written as an SQL named window."""
    return windows.over_rows_sql(spark, _readings(spark, table_dir), preceding=2)


def over_rows_10(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per reading: count and average over it and the ten readings of its sensor before it."""
    return windows.over_rows(_readings(spark, table_dir), preceding=10)


def over_unbounded_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per reading: running count and average over all earlier readings of its sensor."""
    return windows.over_unbounded_rows(_readings(spark, table_dir))


def over_unbounded_range(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per reading: count and average over readings of its sensor at or before its time."""
    return windows.over_unbounded_range(_readings(spark, table_dir))


def over_time_range(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per reading: count and average over its sensor's readings in the trailing minute."""
    return windows.over_time_range(_readings(spark, table_dir), range_seconds=60)


def tumble_count_10min(spark: SparkSession, table_dir: str) -> DataFrame:
    """Readings per sensor per 10-minute tumbling window, with the window end."""
    return windows.tumble_count(_readings(spark, table_dir), "10 minutes")


def tumble_count_10s(spark: SparkSession, table_dir: str) -> DataFrame:
    """Readings per sensor per 10-second tumbling window, as an SQL group-by over a view."""
    return windows.tumble_count_sql(spark, _readings(spark, table_dir), "10 seconds")


def tumble_stats_10min(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count, average and maximum temperature per sensor per 10-minute window."""
    return windows.tumble_stats(_readings(spark, table_dir), "10 minutes")


def window_top2_10min(spark: SparkSession, table_dir: str) -> DataFrame:
    """The two highest temperatures per sensor and 10-minute window, padded."""
    return windows.window_top2(_readings(spark, table_dir), "10 minutes", pad=True)


def max_changelog(spark: SparkSession, table_dir: str) -> DataFrame:
    """Retract-and-insert changelog of each sensor's running maximum, in seq order."""
    return changelog.max_changelog(_readings(spark, table_dir))


def avg_changelog(spark: SparkSession, table_dir: str) -> DataFrame:
    """Retract-and-insert changelog of each sensor's running average, in seq order."""
    return changelog.avg_changelog(_readings(spark, table_dir))


def top2_changelog(spark: SparkSession, table_dir: str) -> DataFrame:
    """For every reading, retraction of its sensor's previous top-2 and insertion of the new."""
    return changelog.top2_changelog(_readings(spark, table_dir))


def change_line(is_insert, key, value):
    """Printed form of a changelog row: (true,(sensor_1,35.8))."""
    return F.concat(
        F.lit("("), F.when(is_insert, F.lit("true")).otherwise(F.lit("false")), F.lit(",("), key, F.lit(","),
        double_text(value), F.lit("))"),
    )


def max_changelog_text(spark: SparkSession, table_dir: str) -> DataFrame:
    """The running-maximum changelog printed as change lines, written to a text folder."""
    changes = changelog.max_changelog(_readings(spark, table_dir))
    rendered = changes.select(
        "seq", "step", change_line(F.col("is_insert"), F.col("id"), F.col("max_temperature")).alias("line")
    )
    out = work_path(spark, "max_changelog_text")
    write_text_lines(rendered.sortWithinPartitions("seq", "step"), F.col("line"), out)
    return rendered


def reading_text(readings: DataFrame) -> DataFrame:
    """id, timestamp and temperature as text columns in their printed form."""
    return readings.select(
        "*",
        F.col("timestamp").cast("string").alias("_ts_text"),
        double_text(F.col("temperature")).alias("_temp_text"),
    )


def labelled_readings_text(spark: SparkSession, table_dir: str, label: str = "result") -> DataFrame:
    """Readings rendered as 'label> id,timestamp,temperature' lines, written and read back."""
    readings = reading_text(parse_readings(spark, table_dir))
    out = work_path(spark, "labelled_readings_text")
    write_text_lines(readings, labelled_line(label, F.col("id"), F.col("_ts_text"), F.col("_temp_text")), out)
    return read_text_lines(spark, out).select(F.col("value").alias("line"))


def readings_as_messages(readings: DataFrame) -> DataFrame:
    """Messages for valid readings: key is the id, value 'id,timestamp,temperature'."""
    r = reading_text(readings)
    return r.select(
        "seq",
        F.col("id").alias("key"),
        F.concat_ws(",", F.col("id"), F.col("_ts_text"), F.col("_temp_text")).alias("value"),
    )


def readings_to_kafka(spark: SparkSession, table_dir: str, brokers: str | None = None, topic: str = "sensor-readings") -> DataFrame:
    """Encode parsed readings as keyed text messages; produce them when a broker list is given."""
    messages = readings_as_messages(parse_readings(spark, table_dir))
    if brokers:
        from rivulet.sources.kafka import write_kafka_batch

        write_kafka_batch(messages, brokers, topic)
    return messages


def watermark_late_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per reading: the 1-second watermark of its arrival batch and its lateness flags."""
    return watermark.late_flags(_readings(spark, table_dir), delay_seconds=1).select(
        "seq", "id", "timestamp", "watermark", "late_row", "late_10s", "late_10m"
    )


# --- streams under a 1-second watermark ----------------------------------------------------
#
# The stored table is read as a stream. The watermark of each arrival batch is known from the
# table, so many arrival batches can share a micro-batch and still lose exactly their late rows.
# `job_dir` holds the checkpoint and the output of a job; a later run on the same folder goes on
# where the last one ended.


def _stream_job(spark: SparkSession, table_dir: str, flag: str, job_dir: str | None) -> tuple[DataFrame, str, str]:
    """The on-time rows of the readings stream, and where its output and checkpoint go."""
    stream = read_table_stream(spark, table_dir, "sensor_readings")
    kept = watermark.drop_late(stream, flag, delay_seconds=1, history=_readings(spark, table_dir))
    folder = job_dir or work_path(spark, "event-time")
    return kept, f"{folder}/output", f"{folder}/checkpoint"


def tumble_count_10min_stream(spark: SparkSession, table_dir: str, job_dir: str | None = None) -> DataFrame:
    """10-minute window counts of the stream under a 1-second watermark."""
    return event_time.window_job(spark, *_stream_job(spark, table_dir, "late_10m", job_dir), "10 minutes")


def tumble_count_10s_stream(spark: SparkSession, table_dir: str, job_dir: str | None = None) -> DataFrame:
    """10-second window counts (SQL) of the stream under a 1-second watermark."""
    return event_time.window_job(spark, *_stream_job(spark, table_dir, "late_10s", job_dir), "10 seconds", sql=True)


def tumble_stats_10min_stream(spark: SparkSession, table_dir: str, job_dir: str | None = None) -> DataFrame:
    """10-minute window statistics of the stream under a 1-second watermark."""
    return event_time.window_job(spark, *_stream_job(spark, table_dir, "late_10m", job_dir), "10 minutes", stats=True)


def _over_stream(spark: SparkSession, table_dir: str, job_dir: str | None, frame: Frame) -> DataFrame:
    kept, out, checkpoint = _stream_job(spark, table_dir, "late_row", job_dir)
    return over_job(kept, frame, out, f"{checkpoint}-state", checkpoint)


def stream_over_rows(spark: SparkSession, table_dir: str, job_dir: str | None = None) -> DataFrame:
    """Three-row OVER results of the stream for the readings its watermark keeps."""
    return _over_stream(spark, table_dir, job_dir, Frame("rows", 2))


def stream_over_time_range(spark: SparkSession, table_dir: str, job_dir: str | None = None) -> DataFrame:
    """Trailing-minute OVER results of the stream for the readings its watermark keeps."""
    return _over_stream(spark, table_dir, job_dir, Frame("range", 60))


def stream_over_unbounded_rows(spark: SparkSession, table_dir: str, job_dir: str | None = None) -> DataFrame:
    """Running OVER results of the stream for the readings its watermark keeps."""
    return _over_stream(spark, table_dir, job_dir, Frame("unbounded"))


def stream_over_unbounded_range(spark: SparkSession, table_dir: str, job_dir: str | None = None) -> DataFrame:
    """Running OVER results of the stream in which readings with equal event time share one result."""
    return _over_stream(spark, table_dir, job_dir, Frame("unbounded_range"))


def tumble_count_10min_stream_updates(spark: SparkSession, table_dir: str, job_dir: str | None = None) -> DataFrame:
    """After each arrival batch, the count so far of every 10-minute window that grew in it."""
    kept, out, checkpoint = _stream_job(spark, table_dir, "late_10m", job_dir)
    # The running counts have one text as their key: the window's end, then the id.
    end = watermark.window_end_seconds(F.col("timestamp"), 600).cast("string")
    counts = state.count_updates_stream(kept.select("batch", F.concat_ws(":", end, "id").alias("window")), "window")
    runner.finish(runner.start_epochs(counts, out, checkpoint))
    return runner.read_epochs(spark, out, counts).select(
        "batch",
        F.expr("substr(window, instr(window, ':') + 1)").alias("id"),
        F.timestamp_seconds(F.substring_index("window", ":", 1).cast("long")).alias("window_end"),
        F.col("count").alias("cnt"),
    )


def sensor_sessions(spark: SparkSession, table_dir: str, gap_seconds: int = 3600) -> DataFrame:
    """Each sensor's periods of activity, separated by silences of an hour or more."""
    return sessions(_readings(spark, table_dir), gap_seconds)


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct (id, timestamp, temperature): the copy with the lowest seq, and how many there are."""
    first = F.min(F.struct("seq", "temperature"))
    day = F.when(valid_event_second(F.col("timestamp")), F.floor(F.col("timestamp") / F.lit(86400)).cast("int"))
    return (
        readings.groupBy("id", "timestamp", F.col("temperature").alias("_value"))
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
        .select("_first.seq", "id", "timestamp", "_first.temperature",
                F.date_add(F.lit("1970-01-01").cast("date"), day).alias("event_date"), "copies")
    )


def readings_dedup_job(spark: SparkSession, table_dir: str, target: str | None = None) -> DataFrame:
    """A clean readings table without re-sent readings, partitioned by event day, read back.

    It is written to the new folder `target`, with the invalid lines beside it in `<target>-quarantine`.
    """
    target = (target or work_path(spark, "clean-readings")).rstrip("/")
    readings, quarantine = parsed_readings(spark, table_dir)
    clean = distinct_readings(readings)
    # Rebalancing keeps a day's rows together in few files and still splits a day that is too large.
    clean.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(target)
    quarantine.write.parquet(f"{target}-quarantine")
    return spark.read.schema(clean.schema).parquet(target).select(clean.columns)


REPORT_COLUMNS = ["report", "id", "seq", "ts", "window_end", "cnt", "avg_temperature"]


def window_report_job(spark: SparkSession, table_dir: str, job_dir: str | None = None) -> DataFrame:
    """Parsed sensor lines under a 1-second watermark: 10-minute and 10-second tumbling counts
    and three-row OVER counts and averages (DataFrame and SQL forms), tagged by report."""
    history = parse_lines(read_table(spark, table_dir, "sensor_lines"), "line", keep=("seq", "batch"))[0]
    lines = read_table_stream(spark, table_dir, "sensor_lines")
    return streams.window_report_stream(spark, lines, job_dir or work_path(spark, "window-report"), history)


def temperature_jump_alert_job(
    spark: SparkSession, table_dir: str, job_dir: str | None = None, degrees: float = 10.0
) -> DataFrame:
    """An alert for every reading that differs by `degrees` or more from its sensor's reading before it in event time.

    Late readings are dropped under a 1-second watermark. NaN and infinite temperatures are skipped: the readings
    around them are compared with each other. Invalid lines go to a quarantine. Run again on the same `job_dir`, the
    job compares new readings with the last ones it has seen.
    """
    folder = job_dir or work_path(spark, "temperature-jumps")
    readings, quarantine = parse_lines(read_table_stream(spark, table_dir, "sensor_lines"), "line", keep=("seq", "batch"))
    history = parse_lines(read_table(spark, table_dir, "sensor_lines"), "line", keep=("seq", "batch"))[0]
    on_time = watermark.drop_late(readings, "late_row", delay_seconds=1, history=history)
    runner.finish(runner.start_append(quarantine, f"{folder}/quarantine", f"{folder}/checkpoint-quarantine"))
    finite = "abs(temperature) < double('Infinity')"  # false for NaN too, which is above every number
    return over_job(on_time, Frame("jumps", degrees), f"{folder}/output", f"{folder}/state", f"{folder}/checkpoint", take=finite)
