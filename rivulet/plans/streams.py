"""Streaming jobs over the sensor line, reading and text tables.

Each job reads its table as a stream (Spark's file source over the table's parquet files),
and returns what its sinks hold once all present input is processed. `job_dir` names the folder for
its checkpoint and output: run again on the same folder, a job continues with the input that is new.
Without one, each run starts afresh in a new folder below `spark.checkpoint.dir`. `*_stream` builders return the
streaming DataFrames, so the same plans run against live sources (text folders, Kafka).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.config import matching_paths, path_exists, work_path
from rivulet.functions.sql import register_scaled_hash, register_split_function
from rivulet.functions.strings import scaled_hash
from rivulet.operators import text as text_ops
from rivulet.operators.readings import parse_readings, with_event_time
from rivulet.sources.csv import CSV_OPTIONS, csv_scan, read_written_csv
from rivulet.sources.kafka import write_kafka_batch
from rivulet.sources.tables import read_table_stream
from rivulet.sources.text import text_line_stream
from rivulet.streaming import runner, running, state
from rivulet.streaming.updates import Updates

HASH_FACTOR = 1.23


def _paths(spark: SparkSession, job: str, job_dir: str | None = None) -> dict[str, str]:
    root = job_dir.rstrip("/") if job_dir else work_path(spark, job)
    return {name: f"{root}/{name}" for name in ("out", "out2", "quarantine", "state", "ck", "ck2", "ckq")}


def parsed_line_stream(spark: SparkSession, table_dir: str) -> tuple[DataFrame, DataFrame]:
    """(readings, quarantine) streams of the sensor_lines table; readings keep seq and batch."""
    lines = read_table_stream(spark, table_dir, "sensor_lines")
    return parse_readings(lines, "line", keep=("seq", "batch"))


def _with_quarantine(quarantine: DataFrame, p: dict) -> list:
    return [runner.start_append(quarantine, p["quarantine"], p["ckq"], name=None)]


def ingest_sensor_lines(spark: SparkSession, table_dir: str, job_dir: str | None = None) -> DataFrame:
    """Typed readings with event time appended to a readings table; invalid lines to a quarantine table."""
    p = _paths(spark, "ingest_sensor_lines", job_dir)
    readings, quarantine = parsed_line_stream(spark, table_dir)
    out = with_event_time(readings).select("seq", "batch", "id", "timestamp", "temperature", "ts")
    runner.finish(runner.start_append(out, p["out"], p["ck"]), *_with_quarantine(quarantine, p))
    return runner.read_output(spark, p["out"], out)


def csv_table_id_job(spark: SparkSession, table_dir: str, job_dir: str | None = None) -> DataFrame:
    """Declare sensor lines as a CSV table, select its id column in SQL, append."""
    p = _paths(spark, "csv_table_id_job", job_dir)
    rows, _rejected = csv_scan(read_table_stream(spark, table_dir, "sensor_lines"), "line", keep=("seq",))
    ids = spark.sql("SELECT seq, id FROM {sensor_csv}", sensor_csv=rows)
    runner.finish(runner.start_append(ids, p["out"], p["ck"]))
    return runner.read_output(spark, p["out"], ids)


def readings_select_all_job(spark: SparkSession, table_dir: str, job_dir: str | None = None) -> DataFrame:
    """Parsed reading stream as a named table, `SELECT *` in SQL, appended."""
    p = _paths(spark, "readings_select_all_job", job_dir)
    readings, quarantine = parsed_line_stream(spark, table_dir)
    table = readings.select("seq", "id", "timestamp", "temperature")
    rows = spark.sql("SELECT * FROM {readings}", readings=table)
    runner.finish(runner.start_append(rows, p["out"], p["ck"]), *_with_quarantine(quarantine, p))
    return runner.read_output(spark, p["out"], rows)


SENSOR_1_SCHEMA = "id STRING, temperature DOUBLE"


def readings_filter_sink_job(spark: SparkSession, table_dir: str, target: str | None = None, job_dir: str | None = None) -> DataFrame:
    """Readings of sensor_1 written as a new headerless CSV table (id, temperature), read back.

    An existing target is an error, unless `job_dir` holds the checkpoint of the run that began it.
    """
    from pyspark.sql.types import _parse_datatype_string

    p = _paths(spark, "readings_filter_sink_job", job_dir)
    target = target or p["out"]
    if path_exists(spark, target) and not path_exists(spark, p["ck"]):
        raise FileExistsError(f"target exists: {target}")
    readings, quarantine = parsed_line_stream(spark, table_dir)
    kept = readings.where(F.col("id") == "sensor_1").select("id", "temperature")
    runner.finish(
        runner.start_append(kept, target, p["ck"], fmt="csv", options=CSV_OPTIONS),
        *_with_quarantine(quarantine, p),
    )
    return read_written_csv(spark, _parse_datatype_string(SENSOR_1_SCHEMA), target)


def max_temperature_changelog_job(spark: SparkSession, table_dir: str, job_dir: str | None = None) -> DataFrame:
    """Successive maxima per sensor (inserts of the changelog); also sensor_1's readings."""
    p = _paths(spark, "max_temperature_changelog_job", job_dir)
    readings, quarantine = parsed_line_stream(spark, table_dir)
    maxima = state.max_changelog_stream(readings, ["seq"], inserts_only=True).select("seq", "id", "max_temperature")
    sensor_1 = readings.where(F.col("id") == "sensor_1").select("id", "temperature")
    runner.finish(
        runner.start_append(maxima, p["out"], p["ck"]),
        runner.start_append(sensor_1, p["out2"], p["ck2"]),
        *_with_quarantine(quarantine, p),
    )
    return runner.read_output(spark, p["out"], maxima)


def avg_temperature_changelog_job(spark: SparkSession, table_dir: str, job_dir: str | None = None) -> DataFrame:
    """Retract-and-insert changelog of each sensor's running average temperature."""
    p = _paths(spark, "avg_temperature_changelog_job", job_dir)
    readings, quarantine = parsed_line_stream(spark, table_dir)
    changes = state.avg_changelog_stream(readings, ["seq"])
    runner.finish(runner.start_append(changes, p["out"], p["ck"]), *_with_quarantine(quarantine, p))
    return runner.read_output(spark, p["out"], changes)


def top2_temperature_changelog_job(spark: SparkSession, table_dir: str, job_dir: str | None = None) -> DataFrame:
    """For every reading, retractions of the sensor's previous top-2 and insertions of the new."""
    p = _paths(spark, "top2_temperature_changelog_job", job_dir)
    readings, quarantine = parsed_line_stream(spark, table_dir)
    runner.finish(
        running.start_top2_changelog(readings, ["seq"], p["out"], p["state"], p["ck"]), *_with_quarantine(quarantine, p)
    )
    return running.read_rows(spark, p["out"], "seq bigint, step int, is_insert boolean, id string, temp double, rank int")


def hashed_readings(readings: DataFrame, factor: float = HASH_FACTOR) -> DataFrame:
    """seq, id, event time and the scaled id hash, from the column function."""
    return with_event_time(readings).select("seq", "id", "ts", scaled_hash("id", factor).alias("hash"))


def hashed_readings_sql(spark: SparkSession, readings: DataFrame, factor: float = HASH_FACTOR) -> DataFrame:
    """The same rows through the function registered by name and called in SQL."""
    name = register_scaled_hash(spark, "hash_code", factor)
    return spark.sql(f"SELECT seq, id, ts, {name}(id) AS hash FROM {{r}}", r=with_event_time(readings))


def scalar_hash_job(spark: SparkSession, table_dir: str, job_dir: str | None = None) -> DataFrame:
    """Parsed readings with event time and the scaled hash of their id.

    Written twice, from the column function and from the function registered for SQL; the rows are equal.
    """
    p = _paths(spark, "scalar_hash_job", job_dir)
    readings, quarantine = parsed_line_stream(spark, table_dir)
    rows = hashed_readings(readings)
    runner.finish(
        runner.start_append(rows, p["out"], p["ck"]),
        runner.start_append(hashed_readings_sql(spark, readings), p["out2"], p["ck2"]),
        *_with_quarantine(quarantine, p),
    )
    return runner.read_output(spark, p["out"], rows)


def split_readings(readings: DataFrame, sep: str = "_") -> DataFrame:
    """Readings paired with the labelled pieces of their id (DataFrame lateral form)."""
    pieces = text_ops.labelled_pieces(with_event_time(readings), "id", sep, keep=("seq", "id", "ts"))
    return pieces.select("seq", "pos", "id", "ts", "word", "length")


def split_readings_sql(spark: SparkSession, readings: DataFrame, sep: str = "_") -> DataFrame:
    """The same rows through the registered lateral table function in SQL."""
    name = register_split_function(spark, "split_id", sep)
    return spark.sql(
        f"SELECT r.seq, p.pos, r.id, r.ts, p.word, p.length FROM {{r}} AS r, LATERAL {name}(r.id) AS p",
        r=with_event_time(readings),
    )


def lateral_split_job(spark: SparkSession, table_dir: str, job_dir: str | None = None) -> DataFrame:
    """Readings paired with the labelled pieces of their id split at underscores.

    Written twice, from the column functions and from the table function registered for SQL; the rows are equal.
    """
    p = _paths(spark, "lateral_split_job", job_dir)
    readings, quarantine = parsed_line_stream(spark, table_dir)
    rows = split_readings(readings)
    runner.finish(
        runner.start_append(rows, p["out"], p["ck"]),
        runner.start_append(split_readings_sql(spark, readings), p["out2"], p["ck2"]),
        *_with_quarantine(quarantine, p),
    )
    return runner.read_output(spark, p["out"], rows)


def readings_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table_stream(spark, table_dir, "sensor_readings")


def _updates(spark: SparkSession, job: str, rows: Updates, job_dir: str | None) -> DataFrame:
    p = _paths(spark, job, job_dir)
    runner.finish(runner.start_epochs(rows, p["out"], p["ck"], mode="update"))
    return runner.read_epochs(spark, p["out"], rows).drop("epoch")


def group_max_updates(spark: SparkSession, table_dir: str, job_dir: str | None = None) -> DataFrame:
    """Per arrival batch: the running maximum of every sensor seen in it (update mode)."""
    return _updates(spark, "group_max_updates", state.max_updates_stream(readings_stream(spark, table_dir)), job_dir)


def avg_per_sensor_updates(spark: SparkSession, table_dir: str, job_dir: str | None = None) -> DataFrame:
    """Per arrival batch: running count and average of every sensor seen in it (update mode)."""
    return _updates(spark, "avg_per_sensor_updates", state.avg_updates_stream(readings_stream(spark, table_dir)), job_dir)


def top2_per_key_updates(spark: SparkSession, table_dir: str, job_dir: str | None = None) -> DataFrame:
    """Per arrival batch: the current top-2 of every sensor seen in it (update mode)."""
    return _updates(spark, "top2_per_key_updates", state.top2_updates_stream(readings_stream(spark, table_dir)), job_dir)


def text_tokens_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """Non-empty tokens (seq, batch, pos, word) of the text_lines table read as a stream."""
    lines = read_table_stream(spark, table_dir, "text_lines")
    return text_ops.words(text_ops.tokenize(lines, "value", keep=("seq", "batch")))


def word_count_updates(spark: SparkSession, table_dir: str, job_dir: str | None = None) -> DataFrame:
    """Per arrival batch: the running total of every word seen in it (update mode)."""
    return _updates(spark, "word_count_updates", state.count_updates_stream(text_tokens_stream(spark, table_dir)), job_dir)


RUNNING_COUNTS = "seq bigint, pos int, word string, count bigint"


def word_count_stream_job(
    spark: SparkSession, table_dir: str, job_dir: str | None = None, text_dir: str | None = None
) -> DataFrame:
    """Each non-empty token occurrence with its word's running count, appended; restartable.

    Reads the text_lines table or, with `text_dir`, the text files that arrive in that folder; `seq` is then the
    number of the line, counted through all files in the order of their names.
    """
    p = _paths(spark, "word_count_stream_job", job_dir)
    if text_dir:
        query = running.start_numbered_counts(text_line_stream(spark, text_dir), p["out"], p["state"], p["ck"])
    else:
        query = running.start_running_counts(text_tokens_stream(spark, table_dir), p["out"], p["state"], p["ck"])
    runner.finish(query)
    return running.read_rows(spark, p["out"], RUNNING_COUNTS)


def word_counts_to_kafka(spark: SparkSession, table_dir: str, brokers: str | None = None, topic: str = "word-counts",
                         job_dir: str | None = None) -> DataFrame:
    """Running word counts as messages keyed by word with value 'word,count'; produced when a broker list is given."""
    p = _paths(spark, "word_counts_to_kafka", job_dir)

    def produce(counts: DataFrame) -> None:
        write_kafka_batch(count_messages(counts), brokers, topic)

    runner.finish(running.start_running_counts(
        text_tokens_stream(spark, table_dir), p["out"], p["state"], p["ck"], emit=produce if brokers else None
    ))
    return count_messages(running.read_rows(spark, p["out"], RUNNING_COUNTS))


def count_messages(counts: DataFrame) -> DataFrame:
    value = F.concat_ws(",", F.col("word"), F.col("count").cast("string"))
    return counts.select("seq", "pos", F.col("word").alias("key"), value.alias("value"))


def sensor_max_upsert(spark: SparkSession, table_dir: str, target: str | None = None, job_dir: str | None = None) -> DataFrame:
    """Keep a table of each sensor's maximum current by merging every micro-batch's changes.

    Each micro-batch writes the next version `v=n` of the table; readers take the highest complete one.
    Merging keeps the greater maximum, so a replayed batch changes nothing, and a target that earlier runs
    or other tables filled is only ever raised.
    """
    p = _paths(spark, "sensor_max_upsert", job_dir)
    target = target or p["out"]
    changes = (
        readings_stream(spark, table_dir)
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max("temperature").alias("max_temperature"))
    )

    def merge(batch: DataFrame, epoch_id: int) -> None:
        merge_version(spark, target, batch, max(complete_versions(spark, target), default=-1) + 1)

    q = (
        changes.writeStream.outputMode("update").foreachBatch(merge)
        .option("checkpointLocation", p["ck"]).trigger(availableNow=True).start()
    )
    runner.finish(q)
    table = latest_version(spark, target)
    return table if table is not None else spark.createDataFrame([], changes.schema)


def merge_version(spark: SparkSession, target: str, changes: DataFrame, version: int) -> None:
    """Write version `version` of the table of maxima: the latest earlier version raised by `changes`.
    Writing the same version again from the same changes gives the same rows."""
    current = latest_version(spark, target, below=version)
    merged = changes if current is None else current.unionByName(changes)
    merged = merged.groupBy("id").agg(F.max("max_temperature").alias("max_temperature"))
    merged.write.mode("overwrite").parquet(f"{target}/v={version}")


def complete_versions(spark: SparkSession, target: str) -> list[int]:
    """Numbers of the versions whose writing has finished."""
    return [int(path.split("/")[-2][2:]) for path in matching_paths(spark, f"{target}/v=*/_SUCCESS")]


def latest_version(spark: SparkSession, target: str, below: int | None = None) -> DataFrame | None:
    """Highest completely written version `v=n` of an upserted table (optionally below n), or None."""
    top = max((v for v in complete_versions(spark, target) if below is None or v < below), default=None)
    return None if top is None else spark.read.parquet(f"{target}/v={top}")


def window_report_stream(
    spark: SparkSession, lines: DataFrame, root: str, history: DataFrame | None = None
) -> DataFrame:
    """The window report as a streaming job over a stream of sensor lines (seq, batch, line).

    Four append-only queries under a 1-second watermark: 10-minute and 10-second window counts,
    and the three-row OVER frame from the DataFrame form ('over_rows') and from SQL ('over_rows_sql').
    Invalid lines go to a quarantine. When the input ends, windows and rows still held in state are flushed.
    Returns the rows of all four reports. With `history`, the stored readings of the same lines, late rows
    are found by arrival batch, so many arrival batches may share a micro-batch.
    """
    from rivulet.functions.time import valid_event_second
    from rivulet.operators import watermark
    from rivulet.streaming import event_time
    from rivulet.streaming.over import Frame, over_job

    readings, quarantine = parse_readings(lines, "line", keep=("seq", "batch"))
    readings = readings.where(valid_event_second(F.col("timestamp")))
    null_ts = F.lit(None).cast("timestamp")
    flagged = readings if history is None else watermark.late_flags(readings, delay_seconds=1, history=history)

    def on_time(flag: str) -> DataFrame:
        return flagged if history is None else flagged.where(~F.col(flag)).select(readings.columns)

    tumble_10m = event_time.window_job(spark, on_time("late_10m"), f"{root}/tumble_10m", f"{root}/ck_10m", "10 minutes")
    tumble_10s = event_time.window_job(spark, on_time("late_10s"), f"{root}/tumble_10s", f"{root}/ck_10s", "10 seconds", sql=True)
    over = {
        kind: over_job(on_time("late_row"), Frame(kind, 2), f"{root}/over_{kind}", f"{root}/state_{kind}", f"{root}/ck_{kind}")
        for kind in ("rows", "rows_sql")
    }
    runner.finish(runner.start_append(quarantine, f"{root}/quarantine", f"{root}/ck_q"))

    def windows_report(df: DataFrame, report: str) -> DataFrame:
        return df.select(F.lit(report).alias("report"), "id", F.lit(None).cast("bigint").alias("seq"),
                         null_ts.alias("ts"), "window_end", "cnt", F.lit(None).cast("double").alias("avg_temperature"))

    def over_report(kind: str) -> DataFrame:
        return over[kind].select(F.lit(f"over_{kind}").alias("report"), "id", "seq", F.timestamp_seconds("timestamp").alias("ts"),
                           null_ts.alias("window_end"), "cnt", "avg_temperature")

    return (
        windows_report(tumble_10m, "tumble_10m")
        .unionByName(windows_report(tumble_10s, "tumble_10s"))
        .unionByName(over_report("rows"))
        .unionByName(over_report("rows_sql"))
    )
