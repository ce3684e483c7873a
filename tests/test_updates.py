"""Running values after each arrival batch, for keys present in so many batches that several tasks share them."""

from dataclasses import replace

from pyspark.sql.pandas.group_ops import PandasGroupedOpsMixin

from rivulet.operators.relational import LOWEST_DOUBLE
from rivulet.plans import streams
from rivulet.schemas import SENSOR_READINGS
from rivulet.streaming import runner, state
from rivulet.streaming.running import KeyedTotals


def updates_in_two_runs(spark, folder, build, rows):
    """The updates of a query that stops after the first half of `rows` (seq, batch, id, timestamp, temperature)
    and goes on with the rest. No task takes more than about 4 rows of a key."""
    half = len(rows) // 2
    for part in (rows[:half], rows[half:]):
        spark.createDataFrame(part, SENSOR_READINGS).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        updates = replace(build(spark.readStream.schema(SENSOR_READINGS).parquet(f"{folder}/in")), target_rows=4)
        runner.finish(runner.start_epochs(updates, f"{folder}/out", f"{folder}/checkpoint"))
    return {tuple(row) for row in runner.read_epochs(spark, f"{folder}/out", updates).drop("epoch").collect()}


def readings(temperatures):
    """Two readings of sensor `a` in each of many arrival batches, and one of `b` in every tenth."""
    rows = [(n, n // 2, "a", n, t) for n, t in enumerate(temperatures)]
    return sorted(rows + [(1000 + n, n // 2, "b", n, t) for n, t in enumerate(temperatures) if n % 20 == 0], key=lambda r: r[1])


def replayed(rows, value):
    """(batch, id, value of all temperatures so far) for every batch and sensor in it."""
    seen = {(batch, key) for _, batch, key, _, _ in rows}
    return {(b, k, *value([t for _, batch, key, _, t in rows if key == k and batch <= b])) for b, k in seen}


def test_running_counts_of_common_keys(spark, tmp_path):
    rows = readings([float(n) for n in range(80)])
    got = updates_in_two_runs(spark, tmp_path, lambda df: state.count_updates_stream(df, "id"), rows)
    assert got == replayed(rows, lambda values: (len(values),))


def test_words_need_no_state_function(spark, tmp_path, monkeypatch):
    """A call of one for every word is slow when there are many."""
    monkeypatch.delattr(PandasGroupedOpsMixin, "applyInPandasWithState")
    for run in (1, 2):
        words = spark.range(50_000).selectExpr(f"id + {run}000000 seq", f"id % 3 + {run}0 batch", "'s' source", "concat('w', id) value")
        words.write.mode("append").parquet(f"{tmp_path}/text_lines.parquet")
        counts = streams.word_count_updates(spark, str(tmp_path), job_dir=f"{tmp_path}/job")
        assert counts.where(f"batch >= {run}0 and count = {run}").count() == 50_000


def test_running_top2_of_common_keys(spark, tmp_path):
    rows = readings([float(n * 37 % 50) for n in range(80)])
    got = updates_in_two_runs(spark, tmp_path, state.top2_updates_stream, rows)
    low = LOWEST_DOUBLE
    expected = replayed(rows, lambda values: sorted([*values, low, low], reverse=True)[:2])
    assert got == {(b, k, rank, pair[rank - 1]) for b, k, *pair in expected for rank in (1, 2)}


def test_running_maxima_of_common_keys(spark, tmp_path):
    rows = readings([None if n < 5 else float(n * 37 % 50) for n in range(80)])
    got = updates_in_two_runs(spark, tmp_path, state.max_updates_stream, rows)
    assert got == replayed(rows, lambda values: (max((t for t in values if t is not None), default=None),))


def test_first_values_need_no_python_workers(spark, tmp_path):
    before = KeyedTotals(str(tmp_path), "id", "id string, max_temperature double").before(spark, 0)
    assert before.dtypes == [("id", "string"), ("max_temperature", "double")] and before.isEmpty()
    assert "ExistingRDD" not in before._jdf.queryExecution().toString()
