"""Sources and sinks: CSV tables, text folders and Kafka-shaped messages, with odd rows built here."""

import math

import pytest
from pyspark.sql import functions as F


from rivulet.config import work_path
from rivulet.plans import kafka as kafka_plans
from rivulet.plans.readings import readings_as_messages
from rivulet.schemas import READING
from rivulet.sources.csv import read_written_csv, write_csv_table
from rivulet.sources.kafka import decoded_text
from rivulet.sources.text import labelled_line, read_text_lines, write_text_lines

SCHEMA = READING


def test_csv_round_trip_keeps_odd_values(spark):
    rows = [("sensor_1", 1, 39.0), ("", 2, float("nan")), (" spaced ", 3, float("inf")), ("q\"uote", 4, float("-inf")),
            ("tab\tid", 5, -0.0), ("cr\r", 6, 1e-300), ("温度", 7, 2.82879384806159e17)]
    df = spark.createDataFrame(rows, SCHEMA)
    path = work_path(spark, "csv-test")
    write_csv_table(df, SCHEMA, path)
    back = sorted(read_written_csv(spark, SCHEMA, path).collect(), key=lambda r: r.timestamp)
    assert [r.id for r in back] == [r[0] for r in rows]
    for r, (_, _, t) in zip(back, rows):
        assert (math.isnan(r.temperature) and math.isnan(t)) or r.temperature == t


def test_csv_sink_refuses_existing_target(spark):
    df = spark.createDataFrame([("a", 1, 1.0)], SCHEMA)
    path = work_path(spark, "csv-exists")
    write_csv_table(df, SCHEMA, path)
    with pytest.raises(Exception):
        write_csv_table(df, SCHEMA, path)


def test_text_lines_keep_carriage_returns(spark):
    df = spark.createDataFrame([("a\r",), ("",), ("b c",)], "v string")
    path = work_path(spark, "text-test")
    write_text_lines(df, F.col("v"), path)
    assert sorted(r.value for r in read_text_lines(spark, path).collect()) == sorted(["a\r", "", "b c"])


def test_labelled_line_and_messages(spark):
    df = spark.createDataFrame([(1, "sensor_1", 1547718209, 39.0), (2, "s", -5, 1e7)],
                               "seq long, id string, timestamp long, temperature double")
    lines = [r[0] for r in df.orderBy("seq").select(labelled_line("result", F.col("id"), F.col("timestamp").cast("string"))).collect()]
    assert lines == ["result> sensor_1,1547718209", "result> s,-5"]
    msgs = {r.seq: (r.key, r.value) for r in readings_as_messages(df).collect()}
    assert msgs == {1: ("sensor_1", "sensor_1,1547718209,39.0"), 2: ("s", "s,-5,1.0E7")}


def test_decode_and_parse_messages(spark):
    # Made-up messages: valid, invalid UTF-8, a tombstone, a retry at the next offset, another topic.
    rows = [
        (None, b"sensor_1,100,1.5", "sensor-readings", 0, 0),
        (None, b"sensor_\xff,100,2.5", "sensor-readings", 0, 1),
        (None, None, "sensor-readings", 0, 2),
        (None, b"sensor_1,100,1.5", "sensor-readings", 0, 3),
        (None, b"hello world", "text-lines", 1, 0),
        (None, b"bad line", "sensor-readings", 1, 7),
    ]
    df = spark.createDataFrame(
        [(k, v, t, p, o, None, 0) for k, v, t, p, o in rows],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    texts = {r.offset: r.t for r in df.where("partition = 0").select("offset", decoded_text(F.col("value")).alias("t")).collect()}
    assert texts == {0: "sensor_1,100,1.5", 1: "sensor_\ufffd,100,2.5", 2: None, 3: "sensor_1,100,1.5"}
    readings, quarantine = kafka_plans.decode_readings(df)
    got = {(r.partition, r.offset): r.id for r in readings.collect()}
    assert got == {(0, 0): "sensor_1", (0, 1): "sensor_�", (0, 3): "sensor_1"}
    assert {(r.partition, r.offset) for r in quarantine.collect()} == {(0, 2), (1, 7)}


def test_sink_jobs_refuse_existing_target(spark, sf0001):
    from rivulet.plans import kafka as kafka_jobs
    from rivulet.plans import streams

    target = work_path(spark, "existing-target")
    spark.createDataFrame([("x",)], "v string").write.text(target)
    before = sorted(r.value for r in read_text_lines(spark, target).collect())
    with pytest.raises(FileExistsError):
        streams.readings_filter_sink_job(spark, sf0001, target=target)
    with pytest.raises(FileExistsError):
        kafka_jobs.kafka_readings_csv_sink(spark, sf0001, target=target)
    assert sorted(r.value for r in read_text_lines(spark, target).collect()) == before


def test_labelled_text_stream(spark, sf0001):
    from rivulet.functions.strings import double_text
    from rivulet.plans.streams import parsed_line_stream
    from rivulet.sources.text import start_labelled_text_stream
    from rivulet.streaming.runner import finish

    readings, _ = parsed_line_stream(spark, sf0001)
    root = work_path(spark, "labelled-stream")
    q = start_labelled_text_stream(
        readings, "result", [F.col("id"), F.col("timestamp").cast("string"), double_text(F.col("temperature"))],
        f"{root}/out", f"{root}/ck")
    finish(q)
    lines = read_text_lines(spark, f"{root}/out")
    batch = spark.read.parquet(f"{sf0001}/sensor_lines.parquet")
    from rivulet.operators.readings import parse_readings

    expected, _ = parse_readings(batch)
    assert lines.count() == expected.count()
    assert lines.where(~F.col("value").startswith("result> ")).count() == 0


def test_table_stream_reads_a_folder_of_part_files(spark, sf0001):
    from rivulet.plans import streams

    # The same table stored as a folder of several part files.
    root = work_path(spark, "folder-tables")
    spark.read.parquet(f"{sf0001}/sensor_readings.parquet").repartition(4).write.parquet(
        f"{root}/sensor_readings.parquet")
    from_folder = streams.group_max_updates(spark, root)
    from_file = streams.group_max_updates(spark, sf0001)
    cols = ["batch", "id", "max_temperature"]
    from tests.compare import assert_same_rows

    assert_same_rows(from_folder, from_file, cols, rel=0.0)


def test_cli_runs_a_job_into_a_new_table(spark, sf0001):
    from rivulet.cli import jobs, main

    assert {"group_max", "word_count_stream_job", "kafka_readings"} <= set(jobs())
    out = work_path(spark, "cli") + "/group_max"
    assert main(["group_max", sf0001, out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf0001}/sensor_readings.parquet").where(
        "id is not null").select("id").distinct().count()


def test_kafka_source_stops_only_at_the_missing_connector(spark):
    from rivulet.sources.kafka import kafka_source

    # No broker is contacted: resolving the "kafka" format fails first when the connector jar is
    # absent. With the connector on the classpath this returns a streaming DataFrame.
    try:
        df = kafka_source(spark, "broker-a:9092,broker-b:9092", "sensor-readings", "rivulet-test")
    except Exception as e:
        assert "kafka" in str(e).lower()
    else:
        assert df.isStreaming and "value" in df.columns
