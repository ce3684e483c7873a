"""Laws that tie the jobs together, over the small tables with nulls, repeated rows and keys."""

import os

import pytest
from pyspark.sql import functions as F

from rivulet.operators import changelog, relational
from rivulet.plans import readings, text
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the scale folders")
    return path


def test_every_line_is_parsed_or_quarantined(spark, odd):
    lines = spark.read.parquet(f"{odd}/sensor_lines.parquet")
    good = readings.parse_readings(spark, odd).select("seq")
    bad = readings.reading_quarantine(spark, odd).select("seq")
    both = good.unionByName(bad)
    assert both.count() == lines.count() == both.distinct().count()
    assert both.join(lines, "seq", "left_anti").count() == 0


def test_changelog_laws(spark, odd):
    r = spark.read.parquet(f"{odd}/sensor_readings.parquet")
    ch = changelog.max_changelog(r)
    # Each retraction equals the previous insertion of its id.
    ins = ch.where("is_insert").select("id", "seq", F.col("max_temperature").alias("v"))
    ret = ch.where("not is_insert").select("id", "seq", F.col("max_temperature").alias("v"))
    prev = ins.join(ret.select("id", F.col("seq").alias("rseq")), "id").where("seq < rseq").groupBy("id", "rseq").agg(
        F.max_by("v", "seq").alias("v"))
    assert_same_rows(prev.withColumnRenamed("rseq", "seq"), ret, ["id", "seq", "v"], rel=0.0)
    # The final state of the top-2 changelog equals top2_per_key for ids with a non-null reading.
    top = changelog.top2_changelog(r).where("is_insert")
    last = top.groupBy("id", "rank").agg(F.max_by("temp", "seq").alias("temp"))
    keyed = r.where("temperature is not null")
    assert_same_rows(last, relational.top2_per_key(keyed), ["id", "rank", "temp"], rel=0.0)


def test_word_counts_sum_to_tokens(spark, odd):
    tokens = text.tokenize(spark, odd)
    counts = text.word_count_batch_job(spark, odd)
    assert counts.agg(F.sum("count")).first()[0] == tokens.count()
    running = text.running_word_count_batch(spark, odd)
    top = running.groupBy("word").agg(F.max("count").alias("count"))
    assert_same_rows(top, counts.where("word <> ''"), ["word", "count"], rel=0.0)


def test_window_counts_agree(spark, odd):
    a = readings.tumble_count_10min(spark, odd)
    b = readings.tumble_stats_10min(spark, odd).select("id", "window_end", "cnt")
    assert_same_rows(a, b, ["id", "window_end", "cnt"], rel=0.0)
    s = readings.tumble_count_10min_stream(spark, odd).withColumnRenamed("cnt", "scnt")
    assert s.join(a, ["id", "window_end"]).where("scnt > cnt").count() == 0
