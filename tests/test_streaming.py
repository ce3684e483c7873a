"""Streaming state functions equal their batch forms, for several micro-batch cuts and after
a restart from the checkpoint."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from rivulet.operators import changelog, relational
from rivulet.operators import text as text_ops
from rivulet.schemas import SENSOR_READINGS, TEXT_LINES
from rivulet.streaming import runner, running, state
from tests.compare import assert_same_rows


def stage(spark, df, folder, cuts):
    """Write rows as one parquet file per arrival-batch range, files ordered by modification time."""
    os.makedirs(folder)
    bounds = [None, *cuts, None]
    paths = []
    for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
        part = df
        if lo is not None:
            part = part.where(F.col("batch") >= lo)
        if hi is not None:
            part = part.where(F.col("batch") < hi)
        p = f"{folder}/part-{i:03d}"
        part.coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def move_in(paths, folder, t0=1_700_000_000):
    """Publish staged files into the watched folder, each newer than the last."""
    for i, p in enumerate(paths):
        for name in sorted(os.listdir(p)):
            if name.endswith(".parquet"):
                target = f"{folder}/{os.path.basename(p)}-{name}"
                os.link(f"{p}/{name}", target)
                os.utime(target, (t0 + i, t0 + i))


def scratch(tmp_path_factory):
    return str(tmp_path_factory.mktemp(f"s{uuid.uuid4().hex[:6]}"))


def run_stream(spark, folder, schema, build, out, ck, mode="append"):
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(folder)
    rows = build(src)
    if mode == "append":
        runner.finish(runner.start_append(rows, out, ck))
        return runner.read_output(spark, out, rows)
    runner.finish(runner.start_epochs(rows, out, ck, mode=mode))
    return runner.read_epochs(spark, out, rows).drop("epoch")


@pytest.fixture(scope="module")
def readings(spark, sf0001):
    return spark.read.schema(SENSOR_READINGS).parquet(f"{sf0001}/sensor_readings.parquet")


CHANGELOGS = {
    "max": (lambda s: state.max_changelog_stream(s, ["seq"]), changelog.max_changelog,
            ["seq", "step", "is_insert", "id", "max_temperature"]),
    "avg": (lambda s: state.avg_changelog_stream(s, ["seq"]), changelog.avg_changelog,
            ["seq", "step", "is_insert", "id", "avg_temperature"]),
}


@pytest.mark.parametrize("name", sorted(CHANGELOGS))
def test_changelog_stream_with_restart_equals_batch(spark, readings, tmp_path_factory, name):
    build, batch_fn, cols = CHANGELOGS[name]
    root = scratch(tmp_path_factory)
    staged = stage(spark, readings, f"{root}/staged", [300, 900, 2000])
    watched = f"{root}/in"
    os.makedirs(watched)
    # First run sees two files, then stops; the restart from the same checkpoint sees the rest.
    move_in(staged[:2], watched)
    run_stream(spark, watched, SENSOR_READINGS, build, f"{root}/out", f"{root}/ck").count()
    move_in(staged[2:], watched, t0=1_700_000_100)
    got = run_stream(spark, watched, SENSOR_READINGS, build, f"{root}/out", f"{root}/ck")
    assert_same_rows(got, batch_fn(readings), cols, rel=0.0)


def _updates_expected(spark, readings, agg):
    """Batch replay: for each (batch, id) present, the aggregate over that id's rows of batches up to it."""
    keys = readings.where("id is not null").select("batch", "id").distinct()
    r = readings.where("id is not null").withColumnRenamed("batch", "b2")
    joined = keys.join(r, "id").where(F.col("b2") <= F.col("batch"))
    return joined.groupBy("batch", "id").agg(*agg)


def test_update_streams_equal_replay(spark, readings, tmp_path_factory):
    root = scratch(tmp_path_factory)
    staged = stage(spark, readings, f"{root}/staged", [100, 500, 1500])
    watched = f"{root}/in"
    os.makedirs(watched)
    move_in(staged, watched)
    got = run_stream(spark, watched, SENSOR_READINGS, state.max_updates_stream, f"{root}/o1", f"{root}/c1", "update")
    exp = _updates_expected(spark, readings, [F.max("temperature").alias("max_temperature")])
    assert_same_rows(got, exp, ["batch", "id", "max_temperature"])
    got = run_stream(spark, watched, SENSOR_READINGS, state.avg_updates_stream, f"{root}/o2", f"{root}/c2", "update")
    exp = _updates_expected(spark, readings, [F.count("temperature").alias("cnt"),
                                              relational.avg_temp("temperature").alias("avg_temperature")])
    assert_same_rows(got, exp, ["batch", "id", "cnt", "avg_temperature"], rel=1e-9)
    got = run_stream(spark, watched, SENSOR_READINGS, state.top2_updates_stream, f"{root}/o3", f"{root}/c3", "update")
    keys = readings.where("id is not null").select("batch", "id").distinct()
    r = readings.where("id is not null").withColumnRenamed("batch", "b2")
    upto = keys.join(r, "id").where(F.col("b2") <= F.col("batch"))
    exp = relational.top2(upto, ["batch", "id"])
    assert_same_rows(got, exp, ["batch", "id", "rank", "temp"])


def run_twice(spark, df, schema, cuts, start, columns, root):
    """Rows of a query that stops after the first files and goes on with the rest, one file a micro-batch."""
    staged = stage(spark, df, f"{root}/staged", cuts)
    watched = f"{root}/in"
    os.makedirs(watched)
    for part, t0 in ((staged[:2], 1_700_000_000), (staged[2:], 1_700_000_100)):
        move_in(part, watched, t0=t0)
        source = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(watched)
        runner.finish(start(source, f"{root}/out", f"{root}/state", f"{root}/ck"))
    return running.read_rows(spark, f"{root}/out", columns)


def start_word_counts(lines, *paths):
    return running.start_running_counts(text_ops.words(text_ops.tokenize(lines)), *paths)


def test_running_word_count_stream_equals_batch(spark, sf0001, tmp_path_factory, monkeypatch):
    monkeypatch.setattr(running, "SNAPSHOT_EVERY", 2)
    lines = spark.read.schema(TEXT_LINES).parquet(f"{sf0001}/text_lines.parquet")
    columns = "seq bigint, pos int, word string, count bigint"
    got = run_twice(spark, lines, TEXT_LINES, [1000, 2500, 4000, 6000], start_word_counts, columns, scratch(tmp_path_factory))
    expected = text_ops.running_word_count(text_ops.words(text_ops.tokenize(lines)))
    assert_same_rows(got, expected, ["seq", "pos", "word", "count"], rel=0.0)


def test_top2_changelog_stream_equals_batch(spark, readings, tmp_path_factory):
    def start(source, *paths):
        return running.start_top2_changelog(source, ["seq"], *paths)

    columns = "seq bigint, step int, is_insert boolean, id string, temp double, rank int"
    got = run_twice(spark, readings, SENSOR_READINGS, [300, 900, 2000], start, columns, scratch(tmp_path_factory))
    assert_same_rows(got, changelog.top2_changelog(readings), got.columns, rel=0.0)


def test_a_micro_batch_run_again_gives_the_same_totals(spark, tmp_path):
    totals = running.KeyedTotals(str(tmp_path), "word", "word string, count bigint")
    for epoch, rows in enumerate([[("a", 1)], [("a", 2), ("b", 5)], [("a", 3)]]):
        totals.write(spark.createDataFrame(rows, totals.schema), epoch)
    assert sorted(map(tuple, totals.before(spark, 2).collect())) == [("a", 2), ("b", 5)]
    totals.write(spark.createDataFrame([("a", 4)], totals.schema), 2)
    assert sorted(map(tuple, totals.before(spark, 3).collect())) == [("a", 4), ("b", 5)]


def test_text_folder_counts_go_on_after_a_restart(spark, tmp_path):
    """Files of made-up lines, one of them without a last newline and one empty."""
    from rivulet.plans.streams import word_count_stream_job

    files = {"a.txt": "b  a\n\na b a \n", "b.txt": "", "c.txt": "a\r\nlast", "d.txt": "b a\n", "e.txt": "last a\n\nb"}
    folder, job_dir = tmp_path / "in", str(tmp_path / "job")
    folder.mkdir()
    seen, expected, lines = {}, [], []
    for names in (["c.txt", "a.txt", "b.txt"], ["e.txt", "d.txt"]):
        for name in names:
            (folder / name).write_text(files[name], newline="")
        got = word_count_stream_job(spark, "unused", job_dir, str(folder)).collect()
    for name in sorted(files):
        parts = files[name].split("\n")
        lines += parts[:-1] if parts[-1] == "" else parts
    for seq, line in enumerate(lines):
        for pos, word in enumerate(line.split(" ")):
            if word:
                seen[word] = seen.get(word, 0) + 1
                expected.append((seq, pos, word, seen[word]))
    assert sorted(map(tuple, got)) == expected


def test_drop_dominated_keeps_only_rows_that_can_raise_the_maximum(spark):
    from rivulet.streaming import doubles

    # Made-up readings: repeats, ties, NaN, several keys, spread over small Arrow batches.
    rows = [(1, "a", 1.0), (2, "a", 0.5), (3, "b", 2.0), (4, "a", 1.0), (5, "a", 3.0), (6, "b", float("nan")),
            (7, "b", 5.0), (8, "a", 3.0), (9, "c", -1.0), (10, "a", 4.0)]
    df = spark.createDataFrame(rows, "seq long, id string, temperature double").coalesce(1)
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        kept = state.drop_dominated(doubles.split_column(df, "temperature"), ["seq"], "id", "temperature")
        assert sorted(r.seq for r in kept.collect()) == [1, 3, 5, 6, 9, 10]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)


def test_upsert_versions_are_idempotent(spark, tmp_path_factory):
    from rivulet.plans.streams import latest_version, merge_version

    target = str(tmp_path_factory.mktemp("upsert")) + "/table"
    schema = "id string, max_temperature double"
    merge_version(spark, target, spark.createDataFrame([("a", 1.0), ("b", 2.0)], schema), 0)
    second = spark.createDataFrame([("b", 5.0), ("c", float("nan"))], schema)
    merge_version(spark, target, second, 1)
    once = sorted(map(repr, latest_version(spark, target).collect()))
    # A replay of micro-batch 1 after a failure rewrites the same version.
    merge_version(spark, target, second, 1)
    again_rows = latest_version(spark, target).collect()
    again = sorted(map(repr, again_rows))
    assert once == again
    got = {r.id: r.max_temperature for r in again_rows}
    assert got["a"] == 1.0 and got["b"] == 5.0 and got["c"] != got["c"] and len(got) == 3


def test_drop_dominated_with_unsorted_partition(spark):
    from rivulet.streaming import doubles

    # Made-up readings whose partition is not in arrival order across Arrow batches: the later
    # batch holds the earlier readings, which must survive.
    rows = [(10, "a", 5.0), (11, "a", 6.0), (12, "a", 7.0), (1, "a", 3.0), (2, "a", 4.0), (3, "a", 1.0)]
    df = spark.createDataFrame(rows, "seq long, id string, temperature double").coalesce(1)
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        kept = state.drop_dominated(doubles.split_column(df, "temperature"), ["seq"], "id", "temperature")
        assert sorted(r.seq for r in kept.collect()) == [1, 2, 10, 11, 12]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
