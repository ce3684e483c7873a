"""Operators on the seven-reading trace and on edge cases built here."""

import math

from pyspark.sql import functions as F

from rivulet.operators import changelog, relational, windows
from rivulet.operators import text as text_ops
from rivulet.operators.sessions import sessions
from rivulet.plans.streams import split_readings, split_readings_sql
from tests.compare import assert_same_rows
from tests.fixtures import MIN, sensor_readings


def test_max_changelog_trace(spark):
    got = changelog.max_changelog(sensor_readings(spark)).orderBy("seq", "step").collect()
    trace = [(r.seq, r.is_insert, r.id, r.max_temperature) for r in got]
    assert trace == [
        (1, True, "sensor_1", 35.8), (2, True, "sensor_6", 15.4), (3, True, "sensor_7", 6.7),
        (4, True, "sensor_10", 38.1), (5, False, "sensor_1", 35.8), (5, True, "sensor_1", 37.9),
        (7, False, "sensor_1", 37.9), (7, True, "sensor_1", 39.0),
    ]


def test_top2_changelog_trace(spark):
    got = changelog.top2_changelog(sensor_readings(spark)).orderBy("seq", "step").collect()
    trace = [(r.seq, r.is_insert, r.temp, r.rank) for r in got if r.id == "sensor_1"]
    assert trace == [
        (1, True, 35.8, 1), (1, True, MIN, 2),
        (5, False, 35.8, 1), (5, False, MIN, 2), (5, True, 37.9, 1), (5, True, 35.8, 2),
        (6, False, 37.9, 1), (6, False, 35.8, 2), (6, True, 37.9, 1), (6, True, 35.8, 2),
        (7, False, 37.9, 1), (7, False, 35.8, 2), (7, True, 39.0, 1), (7, True, 37.9, 2),
    ]
    assert len(got) == 20


def test_avg_and_top2_per_key(spark):
    avg = {r.id: r.avg_temperature for r in relational.avg_per_sensor(sensor_readings(spark)).collect()}
    assert math.isclose(avg["sensor_1"], 36.275) and avg["sensor_10"] == 38.1
    top = {(r.id, r.rank): r.temp for r in relational.top2_per_key(sensor_readings(spark)).collect()}
    assert top[("sensor_1", 1)] == 39.0 and top[("sensor_1", 2)] == 37.9 and top[("sensor_6", 2)] == MIN


def test_top2_ties_and_non_entering(spark):
    rows = [(1, "a", 5.0), (2, "a", 5.0), (3, "a", 3.0), (4, "b", float("nan")), (5, "b", 1.0),
            (6, "c", float("nan")), (7, "c", float("-inf")), (8, "d", None), (9, None, 4.0)]
    df = spark.createDataFrame(rows, "seq long, id string, temperature double")
    padded = {(r.id, r.rank): r.temp for r in relational.top2_per_key(df).collect()}
    assert padded == {("a", 1): 5.0, ("a", 2): 5.0, ("b", 1): 1.0, ("b", 2): MIN,
                      ("c", 1): MIN, ("c", 2): MIN, ("d", 1): MIN, ("d", 2): MIN}
    unpadded = {(r.id, r.rank): r.temp for r in relational.top2_per_key(df, pad=False).collect()}
    assert unpadded == {("a", 1): 5.0, ("a", 2): 5.0, ("b", 1): 1.0}


def test_over_rows_trace_and_sql_form(spark):
    got = windows.over_rows(sensor_readings(spark)).where("id = 'sensor_1'").orderBy("seq").collect()
    assert [r.cnt for r in got] == [1, 2, 3, 3]
    assert [round(r.avg_temperature, 4) for r in got] == [35.8, 36.85, 35.3667, 36.4333]
    assert_same_rows(windows.over_rows_sql(spark, sensor_readings(spark)), windows.over_rows(sensor_readings(spark)),
                     windows.OUT)


def test_unbounded_rows_vs_range_ties(spark):
    rows = [(1, "a", 10, 1.0), (2, "a", 10, 3.0), (3, "a", 20, 5.0)]
    df = spark.createDataFrame(rows, "seq long, id string, timestamp long, temperature double")
    by_rows = {r.seq: r.cnt for r in windows.over_unbounded_rows(df).collect()}
    by_range = {r.seq: r.cnt for r in windows.over_unbounded_range(df).collect()}
    assert by_rows == {1: 1, 2: 2, 3: 3} and by_range == {1: 2, 2: 2, 3: 3}


def test_tumble_boundaries(spark):
    rows = [(1, "s", 1547718200, 1.0), (2, "s", 1547718199, 2.0), (3, "s", -5, 1.0), (4, None, 1547718200, 1.0)]
    df = spark.createDataFrame(rows, "seq long, id string, timestamp long, temperature double")
    got = {r.window_end.isoformat(): r.cnt for r in windows.tumble_count(df, "10 seconds").collect()}
    assert got == {"2019-01-17T09:43:30": 1, "2019-01-17T09:43:20": 1}


def _readings(spark, table_dir):
    return spark.read.parquet(f"{table_dir}/sensor_readings.parquet")


def test_bucketed_frames_equal_whole_key_frames(spark, sf001):
    # A tiny target cuts every sensor into many buckets; a huge one keeps one bucket per sensor.
    r = _readings(spark, sf001)
    for fn in [
        lambda t: windows.over_rows(r, 2, target_rows=t),
        lambda t: windows.over_rows(r, 10, target_rows=t),
        lambda t: windows.over_time_range(r, 60, target_rows=t),
        lambda t: windows.over_unbounded_rows(r, target_rows=t),
        lambda t: windows.over_unbounded_range(r, target_rows=t),
    ]:
        assert_same_rows(fn(3), fn(10**9), windows.OUT)


def test_two_level_scans_equal_single_bucket(spark, sf001):
    r = _readings(spark, sf001)
    cols = ["seq", "step", "is_insert", "id", "max_temperature"]
    assert_same_rows(changelog.max_changelog(r, target_rows=3), changelog.max_changelog(r, target_rows=10**9), cols)
    cols = ["seq", "step", "is_insert", "id", "temp", "rank"]
    assert_same_rows(changelog.top2_changelog(r, target_rows=3), changelog.top2_changelog(r, target_rows=10**9), cols)
    tokens = text_ops.words(text_ops.tokenize(spark.read.parquet(f"{sf001}/text_lines.parquet")))
    assert_same_rows(text_ops.running_word_count(tokens, 3), text_ops.running_word_count(tokens, 10**9),
                     ["seq", "pos", "word", "count"])


def test_changelog_laws(spark, sf001):
    r = _readings(spark, sf001)
    last = changelog.max_changelog(r).where("is_insert").groupBy("id").agg(F.max_by("max_temperature", "seq").alias("m"))
    assert_same_rows(last.withColumnRenamed("m", "max_temperature"), relational.group_max(r).where("max_temperature is not null"),
                     ["id", "max_temperature"])
    avg_last = changelog.avg_changelog(r).where("is_insert").groupBy("id").agg(F.max_by("avg_temperature", "seq").alias("avg_temperature"))
    expected = relational.avg_per_sensor(r).where("avg_temperature is not null").select("id", "avg_temperature")
    assert_same_rows(avg_last, expected, ["id", "avg_temperature"], rel=1e-9)


def test_lateral_split_forms_agree(spark):
    rows = [(1, "sensor_10", 1547718205), (2, "_", 1), (3, "", 2), (4, "a__b_", 3), (5, "x_\U0001F600", 4)]
    df = spark.createDataFrame(rows, "seq long, id string, timestamp long")
    cols = ["seq", "pos", "id", "ts", "word", "length"]
    a = split_readings(df)
    assert_same_rows(a, split_readings_sql(spark, df), cols)
    got = {(r.seq, r.pos): (r.word, r.length) for r in a.collect()}
    assert got[(1, 0)] == ("word_splitsensor", "word_length=6")
    assert got[(1, 1)] == ("word_split10", "word_length=2")
    assert (2, 0) not in got
    assert got[(3, 0)] == ("word_split", "word_length=0")
    assert got[(5, 1)] == ("word_split\U0001F600", "word_length=2")
    assert sorted(k for k in got if k[0] == 4) == [(4, 0), (4, 1), (4, 2)]


def test_avg_temp_sql_aggregate_equals_native(spark, sf001):
    r = _readings(spark, sf001)
    name = relational.register_avg_temp(spark, "avg_temp_test")
    by_sql = spark.sql(
        f"SELECT id, {name}(temperature) AS avg_temperature FROM {{r}} WHERE id IS NOT NULL GROUP BY id", r=r)
    assert_same_rows(by_sql, relational.avg_per_sensor(r), ["id", "avg_temperature"], rel=1e-12)


def test_flat_aggregate_may_return_any_number_of_rows(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("b", 2)], "id string, n int")

    def repeat(group):
        return group.loc[group.index.repeat(group["n"]), ["id", "n"]]

    got = relational.flat_aggregate(df, ["id"], repeat, "id string, n int").collect()
    assert sorted(map(tuple, got)) == [("a", 1), ("a", 3), ("a", 3), ("a", 3), ("b", 2), ("b", 2)]


def test_sessions_end_after_a_silence_of_one_gap(spark):
    times = [0, 3599, 3600, 7199, 10799, 10800, 10800, 20000]
    rows = [("a", t) for t in times] + [("b", 5), (None, 5), ("b", None), ("b", -1)]
    got = sessions(spark.createDataFrame(rows, "id string, timestamp long")).selectExpr(
        "id", "unix_seconds(session_start)", "unix_seconds(last_reading)", "cnt")
    assert sorted(map(tuple, got.collect())) == [("a", 0, 7199, 4), ("a", 10799, 10800, 3), ("a", 20000, 20000, 1), ("b", 5, 5, 1)]
