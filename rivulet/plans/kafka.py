"""Jobs over Kafka topics.

Messages arrive in the shape of Spark's Kafka source (key, value, topic, partition, offset,
timestamp, timestampType). `message_stream` replays a stored capture of a topic through the
file source; `rivulet.sources.kafka.kafka_source` gives the same shape from live brokers, and
every function here takes either. Reading order within a sensor is (message timestamp,
partition, offset). A job run again on the same `job_dir` continues after the messages it has read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.config import path_exists, work_path
from rivulet.operators import text as text_ops
from rivulet.operators import watermark
from rivulet.operators.readings import parse_readings, tag_lines
from rivulet.schemas import READING
from rivulet.sources.csv import CSV_OPTIONS, read_written_csv
from rivulet.sources.kafka import decoded_text, write_kafka_batch
from rivulet.sources.tables import read_table, read_table_stream
from rivulet.streaming import event_time, runner, running, state
from rivulet.streaming.over import Frame, over_job

READINGS_TOPIC = "sensor-readings"
TEXT_TOPIC = "text-lines"
MESSAGE_ORDER = ["msg_time", "partition", "offset"]


def message_stream(spark: SparkSession, table_dir: str, brokers: str | None = None,
                   topic: str | None = None, group_id: str | None = None) -> DataFrame:
    """Messages as a stream: from the brokers when a broker list is given (subscribing to
    `topic` with consumer group `group_id`, from the earliest offsets), otherwise from the
    captured topic table in `table_dir`."""
    if brokers:
        from rivulet.sources.kafka import kafka_source

        return kafka_source(spark, brokers, topic or READINGS_TOPIC, group_id)
    return read_table_stream(spark, table_dir, "kafka_messages")


def messages(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "kafka_messages")


def decode_readings(msgs: DataFrame, topic: str = READINGS_TOPIC) -> tuple[DataFrame, DataFrame]:
    """(readings, quarantine) of one topic's messages.

    Values are decoded as UTF-8 (invalid sequences become U+FFFD) and parsed as one reading
    line each. readings: partition, offset, msg_time, id, timestamp, temperature.
    quarantine: partition, offset and the decoded text of null or invalid messages.
    """
    decoded = msgs.where(F.col("topic") == topic).select(
        "partition", "offset", F.col("timestamp").alias("msg_time"), decoded_text(F.col("value")).alias("line")
    )
    readings, quarantine = parse_readings(decoded, "line", keep=("partition", "offset", "msg_time"))
    return readings, quarantine.select("partition", "offset", "line")


def kafka_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed readings keyed by message position (partition, offset)."""
    readings, _ = decode_readings(messages(spark, table_dir))
    return readings.select("partition", "offset", "id", "timestamp", "temperature")


def kafka_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Messages of the readings topic that are null or not a valid reading line."""
    return decode_readings(messages(spark, table_dir))[1]


def _paths(spark: SparkSession, job: str, job_dir: str | None) -> dict[str, str]:
    root = job_dir.rstrip("/") if job_dir else work_path(spark, job)
    return {n: f"{root}/{n}" for n in ("out", "text", "quarantine", "state", "ck", "ck2", "ckq")}


def kafka_echo_job(spark: SparkSession, table_dir: str, topic: str = READINGS_TOPIC,
                   brokers: str | None = None, group_id: str | None = None, job_dir: str | None = None) -> DataFrame:
    """Each message value of one topic as a text line; offsets checkpointed.

    Writes the text lines and, beside them, (partition, offset, value) records; returns the latter.
    """
    p = _paths(spark, "kafka_echo_job", job_dir)
    values = message_stream(spark, table_dir, brokers, topic, group_id).where(F.col("topic") == topic).select(
        "partition", "offset", decoded_text(F.col("value")).alias("value")
    )
    runner.finish(
        runner.start_append(values, p["out"], p["ck"]),
        runner.start_append(values.where(F.col("value").isNotNull()).select("value"), p["text"], p["ck2"],
                            fmt="text", options={"lineSep": "\n"}),
    )
    return runner.read_output(spark, p["out"], values)


def _changelog_job(spark, table_dir, job, build, columns, brokers=None, group_id=None, job_dir=None):
    p = _paths(spark, job, job_dir)
    readings, quarantine = decode_readings(message_stream(spark, table_dir, brokers, READINGS_TOPIC, group_id))
    rows = build(readings).select(*columns)
    runner.finish(runner.start_append(rows, p["out"], p["ck"]), runner.start_append(quarantine, p["quarantine"], p["ckq"]))
    return runner.read_output(spark, p["out"], rows)


def kafka_max_changelog(spark: SparkSession, table_dir: str, brokers: str | None = None,
                        group_id: str | None = None, job_dir: str | None = None) -> DataFrame:
    """One row per message that changes its sensor's running maximum, with the new maximum."""
    return _changelog_job(
        spark, table_dir, "kafka_max_changelog",
        lambda r: state.max_changelog_stream(r, MESSAGE_ORDER, inserts_only=True),
        ["partition", "offset", "id", "max_temperature"], brokers, group_id, job_dir,
    )


def kafka_avg_changelog(spark: SparkSession, table_dir: str, brokers: str | None = None,
                        group_id: str | None = None, job_dir: str | None = None) -> DataFrame:
    """Retract-and-insert changelog of each sensor's running average over the topic."""
    return _changelog_job(
        spark, table_dir, "kafka_avg_changelog",
        lambda r: state.avg_changelog_stream(r, MESSAGE_ORDER),
        ["partition", "offset", "step", "is_insert", "id", "avg_temperature"], brokers, group_id, job_dir,
    )


def kafka_top2_changelog(spark: SparkSession, table_dir: str, brokers: str | None = None,
                         group_id: str | None = None, job_dir: str | None = None) -> DataFrame:
    """For every reading of the topic, retract the sensor's old top-2 and insert the new."""
    p = _paths(spark, "kafka_top2_changelog", job_dir)
    readings, quarantine = decode_readings(message_stream(spark, table_dir, brokers, READINGS_TOPIC, group_id))
    runner.finish(
        running.start_top2_changelog(readings, MESSAGE_ORDER, p["out"], p["state"], p["ck"]),
        runner.start_append(quarantine, p["quarantine"], p["ckq"]),
    )
    columns = "partition int, offset bigint, step int, is_insert boolean, id string, temp double, rank int"
    return running.read_rows(spark, p["out"], columns)


def kafka_word_count_stream(spark: SparkSession, table_dir: str, brokers: str | None = None,
                            group_id: str | None = None, job_dir: str | None = None) -> DataFrame:
    """Running count per non-empty word of the text topic; returns the final totals."""
    p = _paths(spark, "kafka_word_count_stream", job_dir)
    lines = message_stream(spark, table_dir, brokers, TEXT_TOPIC, group_id).where(F.col("topic") == TEXT_TOPIC).select(
        "partition", "offset", decoded_text(F.col("value")).alias("value")
    ).where(F.col("value").isNotNull())
    tokens = text_ops.words(text_ops.tokenize(lines, "value", keep=("partition", "offset")))
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    runner.finish(runner.start_epochs(counts, p["out"], p["ck"], mode="update"))
    # Counts only grow, so each word's latest update is its greatest.
    return runner.read_epochs(spark, p["out"], counts).groupBy("word").agg(F.max("count").alias("count"))


def kafka_readings_csv_sink(spark: SparkSession, table_dir: str, target: str | None = None,
                            brokers: str | None = None, group_id: str | None = None, job_dir: str | None = None) -> DataFrame:
    """Readings of the topic written as a new headerless CSV table (id, timestamp, temperature), read back.

    An existing target is an error, unless `job_dir` holds the checkpoint of the run that began it.
    """
    p = _paths(spark, "kafka_readings_csv_sink", job_dir)
    target = target or p["out"]
    if path_exists(spark, target) and not path_exists(spark, p["ck"]):
        raise FileExistsError(f"target exists: {target}")
    readings, quarantine = decode_readings(message_stream(spark, table_dir, brokers, READINGS_TOPIC, group_id))
    rows = readings.select("id", "timestamp", "temperature")
    runner.finish(
        runner.start_append(rows, target, p["ck"], fmt="csv", options=CSV_OPTIONS),
        runner.start_append(quarantine, p["quarantine"], p["ckq"]),
    )
    return read_written_csv(spark, READING, target)


# A message position as one ordered, reversible long: partition in the high bits, offset below.
OFFSET_BITS = 40


def arrival_minutes(readings: DataFrame) -> DataFrame:
    """Readings with `batch`, the minute of producer time (standing in for one-minute
    micro-batches of the topic), and `seq`, the message position as one long."""
    return readings.select(
        F.floor(F.expr("unix_micros(msg_time)") / F.lit(60_000_000)).alias("batch"),
        (F.col("partition").cast("bigint") * F.lit(1 << OFFSET_BITS) + F.col("offset")).alias("seq"),
        "partition",
        "offset",
        "id",
        "timestamp",
        "temperature",
    )


def _on_time(spark: SparkSession, table_dir: str, flag: str, brokers: str | None, group_id: str | None) -> DataFrame:
    """The stream of readings in arrival minutes, without the late rows of a captured topic.

    For live topics Spark's own watermark drops late rows as the minutes arrive.
    """
    rows = arrival_minutes(decode_readings(message_stream(spark, table_dir, brokers, READINGS_TOPIC, group_id))[0])
    if brokers:
        return rows
    history = arrival_minutes(decode_readings(messages(spark, table_dir))[0])
    return watermark.drop_late(rows, flag, delay_seconds=1, history=history)


def kafka_window_counts(spark: SparkSession, table_dir: str, brokers: str | None = None,
                        group_id: str | None = None, job_dir: str | None = None) -> DataFrame:
    """Readings per sensor per 10-second event-time window under a 1-second watermark, with
    one-minute arrival batches by producer time; late rows for closed windows are dropped."""
    folder = job_dir or work_path(spark, "kafka_window_counts")
    kept = _on_time(spark, table_dir, "late_10s", brokers, group_id)
    return event_time.window_job(spark, kept, f"{folder}/output", f"{folder}/checkpoint", "10 seconds")


def kafka_over_rows(spark: SparkSession, table_dir: str, brokers: str | None = None,
                    group_id: str | None = None, job_dir: str | None = None) -> DataFrame:
    """Count and average over each reading and the two before it per sensor, under a
    1-second watermark with one-minute arrival batches by producer time. Readings with equal
    event time are ordered by message position."""
    folder = job_dir or work_path(spark, "kafka_over_rows")
    kept = _on_time(spark, table_dir, "late_row", brokers, group_id)
    out = over_job(kept, Frame("rows", 2), f"{folder}/output", f"{folder}/state", f"{folder}/checkpoint")
    return out.select(
        F.shiftright(F.col("seq"), OFFSET_BITS).cast("int").alias("partition"),
        (F.col("seq") % F.lit(1 << OFFSET_BITS)).alias("offset"),
        "id",
        "timestamp",
        "cnt",
        "avg_temperature",
    )


LAST_MESSAGE = "partition int, offset bigint, key binary, value binary"


def without_retries(msgs: DataFrame, before: DataFrame) -> DataFrame:
    """Messages (partition, offset, key, value) that do not repeat the key and value of the offset before them.

    `before` holds the last message of each partition that came earlier. Only the first of a run of copies is left.
    """
    previous = msgs.unionByName(before).select(
        "partition", (F.col("offset") + 1).alias("offset"), F.struct("key", "value").alias("_previous")
    )
    same = F.col("_previous").isNotNull() & F.struct("key", "value").eqNullSafe(F.col("_previous"))
    return msgs.join(previous, ["partition", "offset"], "left").where(~same).drop("_previous")


def kafka_clean_topic_job(
    spark: SparkSession, table_dir: str, brokers: str | None = None, group_id: str | None = None,
    clean_topic: str = "sensor-readings-clean", rejected_topic: str = "sensor-readings-rejected", job_dir: str | None = None,
) -> DataFrame:
    """Forward the readings topic without producer retries: valid readings to one topic, all other messages to another.

    Returns the forwarded messages with their `route`, 'clean' or 'rejected'; key and value keep their bytes. They are
    produced when a broker list is given, each key's in offset order.
    """
    p = _paths(spark, "kafka_clean_topic_job", job_dir)
    msgs = message_stream(spark, table_dir, brokers, READINGS_TOPIC, group_id).where(F.col("topic") == READINGS_TOPIC)
    last = running.KeyedTotals(p["state"], "partition", LAST_MESSAGE)

    def step(rows: DataFrame, before: DataFrame) -> tuple[DataFrame, DataFrame]:
        first = without_retries(rows, before).withColumn("line", decoded_text(F.col("value")))
        route = F.when(F.col("_valid"), "clean").otherwise("rejected").alias("route")
        newest = F.max_by(F.struct("offset", "key", "value"), "offset").alias("_last")
        after = rows.unionByName(before).groupBy("partition").agg(newest).select("partition", "_last.*")
        return tag_lines(first, "line").select("partition", "offset", route, "key", "value"), after

    def produce(forwarded: DataFrame) -> None:
        for route, topic in (("clean", clean_topic), ("rejected", rejected_topic)):
            write_kafka_batch(forwarded.where(F.col("route") == route).withColumnRenamed("offset", "seq"), brokers, topic)

    rows = msgs.select("partition", "offset", "key", "value")
    runner.finish(running.start_running(rows, last, step, p["out"], p["ck"], emit=produce if brokers else None))
    return running.read_rows(spark, p["out"], "partition int, offset bigint, route string, key binary, value binary")
