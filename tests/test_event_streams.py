"""Event-time streams over stored tables equal a batch replay, however many files a table has."""

import pytest
from pyspark.sql import functions as F

from rivulet.operators import windows
from rivulet.plans import readings, streams
from rivulet.sources.kafka import in_key_order
from rivulet.sources.tables import read_table
from tests.compare import assert_same_rows

JOBS = [
    (readings.tumble_count_10min_stream, "late_10m", lambda df: windows.tumble_count(df, "10 minutes")),
    (readings.tumble_count_10s_stream, "late_10s", lambda df: windows.tumble_count(df, "10 seconds")),
    (readings.tumble_stats_10min_stream, "late_10m", lambda df: windows.tumble_stats(df, "10 minutes")),
    (readings.stream_over_rows, "late_row", lambda df: windows.over_rows(df, 2)),
    (readings.stream_over_time_range, "late_row", lambda df: windows.over_time_range(df, 60)),
    (readings.stream_over_unbounded_rows, "late_row", windows.over_unbounded_rows),
]


def test_results_do_not_depend_on_the_number_of_files(spark, sf0001, tmp_path):
    rows = read_table(spark, sf0001, "sensor_readings")
    rows.repartition(100, F.hash("seq")).write.parquet(str(tmp_path / "sensor_readings.parquet"))
    expected = streams.group_max_updates(spark, sf0001)
    assert_same_rows(streams.group_max_updates(spark, str(tmp_path)), expected, expected.columns)


def test_time_range_at_the_ends_of_the_number_range(spark):
    rows = [(1, 1, "a", -(2**63), 1.0), (2, 1, "a", 0, 2.0), (3, 1, "a", 30, 4.0), (4, 1, "a", 2**63 - 1, 3.0)]
    df = spark.createDataFrame(rows, "seq long, batch long, id string, timestamp long, temperature double")
    assert {r.seq: r.cnt for r in windows.over_time_range(df, 60).collect()} == {1: 1, 2: 1, 3: 2, 4: 1}


def test_messages_keep_their_order_within_a_key(spark):
    df = spark.range(1000).select((F.col("id") % 7).cast("string").alias("key"), (1000 - F.col("id")).alias("seq"))
    parts = in_key_order(df.repartition(5)).withColumn("part", F.spark_partition_id()).collect()
    assert len({(r.key, r.part) for r in parts}) == 7
    for key in "0123456":
        order = [r.seq for r in parts if r.key == key]
        assert order == sorted(order)
