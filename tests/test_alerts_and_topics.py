"""Jump alerts and the cleaned topic against plain statements of their rules."""

import math

import pytest
from pyspark.sql import functions as F

from rivulet.operators import windows
from rivulet.plans import kafka
from rivulet.sources.tables import read_table


def plain_jumps(rows, degrees):
    last, found = {}, set()
    for r in sorted(rows, key=lambda r: (r.timestamp, r.seq)):
        if not math.isfinite(r.temperature):
            continue
        before = last.get(r.id)
        if before is not None and abs(r.temperature - before) >= degrees:
            found.add((r.seq, r.id, r.timestamp, before, r.temperature))
        last[r.id] = r.temperature
    return found


def test_jumps_across_buckets(spark):
    rows = [(i, "a", i // 3, float((i * 37) % 23)) for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, id string, timestamp long, temperature double")
    assert {tuple(r) for r in windows.temperature_jumps(df, 10.0, target_rows=7).collect()} == plain_jumps(df.collect(), 10.0)


def test_clean_topic_follows_the_plain_rule(spark, sf0001):
    rows = read_table(spark, sf0001, "kafka_messages").where(F.col("topic") == kafka.READINGS_TOPIC).collect()
    valid = {(r.partition, r.offset) for r in kafka.kafka_readings(spark, sf0001).collect()}
    at = {(r.partition, r.offset): (r.key, r.value) for r in rows}
    expected = {
        (p, o, "clean" if (p, o) in valid else "rejected", *message)
        for (p, o), message in at.items() if at.get((p, o - 1)) != message
    }
    got = {(r.partition, r.offset, r.route, r.key, r.value) for r in kafka.kafka_clean_topic_job(spark, sf0001).collect()}
    assert got == expected and len(expected) < len(at)
