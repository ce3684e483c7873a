"""Whole streaming jobs, run again on the same folder after more input arrived, equal one run over everything."""

import pytest
from pyspark.sql import functions as F

from rivulet.plans import kafka, readings, streams
from tests.compare import assert_same_rows

ORDER = {"sensor_lines": "seq", "sensor_readings": "seq", "text_lines": "seq", "kafka_messages": "timestamp"}
JOBS = [
    streams.ingest_sensor_lines,
    streams.readings_filter_sink_job,
    streams.max_temperature_changelog_job,
    streams.avg_temperature_changelog_job,
    streams.top2_temperature_changelog_job,
    streams.lateral_split_job,
    streams.group_max_updates,
    streams.word_count_stream_job,
    streams.sensor_max_upsert,
    kafka.kafka_echo_job,
    kafka.kafka_max_changelog,
    kafka.kafka_word_count_stream,
    kafka.kafka_readings_csv_sink,
    kafka.kafka_top2_changelog,
    kafka.kafka_clean_topic_job,
    readings.stream_over_rows,
    readings.stream_over_unbounded_range,
    readings.temperature_jump_alert_job,
]


@pytest.fixture(scope="module")
def halves(spark, sf0001, tmp_path_factory):
    """Functions that add the earlier and the later rows of every table to a folder."""
    tables = {}
    for name, order in ORDER.items():
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        key = F.col(order).cast("double")
        cut, last = rows.select(F.percentile(key, F.array(F.lit(0.1), F.lit(0.2)))).first()[0]
        tables[name] = (rows.where(key <= cut), rows.where((key > cut) & (key <= last)))

    def add(folder, half):
        for name, parts in tables.items():
            parts[half].coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")

    whole = str(tmp_path_factory.mktemp("whole"))
    add(whole, 0)
    add(whole, 1)
    return add, whole


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_continues_on_its_folder(spark, halves, tmp_path, job):
    add, whole = halves
    tables, job_dir = f"{tmp_path}/tables", f"{tmp_path}/job"
    add(tables, 0)
    before = job(spark, tables, job_dir=job_dir).count()
    add(tables, 1)
    got = job(spark, tables, job_dir=job_dir)
    assert before > 0
    assert_same_rows(got, job(spark, whole), got.columns)


def test_existing_csv_target_of_another_run_is_an_error(spark, halves, tmp_path):
    _, whole = halves
    target = f"{tmp_path}/target"
    kafka.kafka_readings_csv_sink(spark, whole, target=target)
    with pytest.raises(FileExistsError):
        kafka.kafka_readings_csv_sink(spark, whole, target=target)


def test_upsert_goes_on_from_the_maxima_in_its_target(spark, halves, tmp_path):
    """The second run brings the same readings, made a thousand degrees hotter for the test."""
    _, whole = halves
    target, hotter = f"{tmp_path}/target", f"{tmp_path}/hotter"
    first = streams.sensor_max_upsert(spark, whole, target=target).count()
    rows = spark.read.parquet(f"{whole}/sensor_readings.parquet").where("not isnan(temperature) and abs(temperature) < 900")
    rows.withColumn("temperature", F.col("temperature") + 1000).write.parquet(f"{hotter}/sensor_readings.parquet")
    second = streams.sensor_max_upsert(spark, hotter, target=target)
    assert second.count() == first
    ids = rows.where("id is not null").select("id").distinct()
    assert second.join(ids, "id").where("max_temperature < 100").count() == 0
