"""Jobs without reference SQL against plain-Python statements of their rules (sf0.001)."""

import pandas as pd

from rivulet.plans import kafka, readings, streams
from tests import brute
from tests.compare import assert_same_rows
from tests.test_functions import java_hash


def frame(rows, columns):
    return pd.DataFrame(rows, columns=columns, dtype=object)


def test_kafka_readings(spark, sf0001):
    expected = [(p, o, i, t, v) for p, o, _, i, t, v in brute.kafka_readings(sf0001)]
    cols = ["partition", "offset", "id", "timestamp", "temperature"]
    assert_same_rows(kafka.kafka_readings(spark, sf0001), frame(expected, cols), cols, rel=0.0)


def test_kafka_changelogs(spark, sf0001):
    rows = [((p, o), i, v) for p, o, _, i, t, v in brute.kafka_readings(sf0001)]
    maxes = [(pos[0], pos[1], k, m) for pos, step, ins, k, m in brute.max_changes(rows) if ins]
    cols = ["partition", "offset", "id", "max_temperature"]
    assert_same_rows(kafka.kafka_max_changelog(spark, sf0001), frame(maxes, cols), cols, rel=0.0)
    avgs = [(pos[0], pos[1], s, ins, k, a) for pos, s, ins, k, a in brute.avg_changes(rows)]
    cols = ["partition", "offset", "step", "is_insert", "id", "avg_temperature"]
    assert_same_rows(kafka.kafka_avg_changelog(spark, sf0001), frame(avgs, cols), cols, rel=0.0)
    tops = [(pos[0], pos[1], s, ins, k, t, r) for pos, s, ins, k, t, r in brute.top2_changes(rows)]
    cols = ["partition", "offset", "step", "is_insert", "id", "temp", "rank"]
    assert_same_rows(kafka.kafka_top2_changelog(spark, sf0001), frame(tops, cols), cols, rel=0.0)


def test_kafka_word_count_and_echo(spark, sf0001):
    counts, echoed = {}, []
    for m in brute.table(sf0001, "kafka_messages"):
        text = None if m["value"] is None else m["value"].decode("utf-8", errors="replace")
        if m["topic"] == "sensor-readings":
            echoed.append((m["partition"], m["offset"], text))
        elif text is not None:
            pieces = text.split(" ")
            while pieces and pieces[-1] == "":
                pieces.pop()
            for w in pieces:
                if w:
                    counts[w] = counts.get(w, 0) + 1
    cols = ["word", "count"]
    assert_same_rows(kafka.kafka_word_count_stream(spark, sf0001), frame(list(counts.items()), cols), cols)
    cols = ["partition", "offset", "value"]
    assert_same_rows(kafka.kafka_echo_job(spark, sf0001), frame(echoed, cols), cols)


def test_sensor_changelogs(spark, sf0001):
    rows = [r for r in brute.table(sf0001, "sensor_readings") if r["id"] is not None and r["temperature"] is not None]
    ordered = sorted(((r["seq"], r["id"], r["temperature"]) for r in rows))
    cols = ["seq", "step", "is_insert", "id", "avg_temperature"]
    assert_same_rows(readings.avg_changelog(spark, sf0001), frame(brute.avg_changes(ordered), cols), cols, rel=0.0)
    cols = ["seq", "step", "is_insert", "id", "temp", "rank"]
    assert_same_rows(readings.top2_changelog(spark, sf0001), frame(brute.top2_changes(ordered), cols), cols, rel=0.0)


def test_line_changelog_jobs(spark, sf0001):
    parsed = []
    for r in brute.table(sf0001, "sensor_lines"):
        p = brute.parse(r["line"])
        if p is not None:
            parsed.append((r["seq"], p[0], p[2]))
    parsed.sort()
    cols = ["seq", "step", "is_insert", "id", "avg_temperature"]
    assert_same_rows(streams.avg_temperature_changelog_job(spark, sf0001), frame(brute.avg_changes(parsed), cols), cols, rel=0.0)
    cols = ["seq", "step", "is_insert", "id", "temp", "rank"]
    assert_same_rows(streams.top2_temperature_changelog_job(spark, sf0001), frame(brute.top2_changes(parsed), cols), cols, rel=0.0)


def test_scalar_hash_job_both_forms(spark, sf0001):
    got = streams.scalar_hash_job(spark, sf0001)
    rows = [(r.seq, r.id, r.hash) for r in got.collect()]
    assert all(h == java_hash(i, 1.23) for _, i, h in rows)
    parsed, _ = readings.parsed_readings(spark, sf0001)
    cols = ["seq", "id", "ts", "hash"]
    assert_same_rows(streams.hashed_readings(parsed), streams.hashed_readings_sql(spark, parsed), cols, rel=0.0)
    assert len(rows) == parsed.count()


def test_rendered_readings(spark, sf0001):
    from rivulet.functions.strings import jvm_double_text

    parsed = [(r["seq"], brute.parse(r["line"])) for r in brute.table(sf0001, "sensor_lines")]
    parsed = [(s, p) for s, p in parsed if p is not None]
    lines = [(f"result> {i},{t},{jvm_double_text(v)}",) for _, (i, t, v) in parsed]
    assert_same_rows(readings.labelled_readings_text(spark, sf0001), frame(lines, ["line"]), ["line"])
    msgs = [(s, i, f"{i},{t},{jvm_double_text(v)}") for s, (i, t, v) in parsed]
    cols = ["seq", "key", "value"]
    assert_same_rows(readings.readings_to_kafka(spark, sf0001), frame(msgs, cols), cols)


def test_csv_sinks_round_trip(spark, sf0001):
    cols = ["id", "timestamp", "temperature"]
    expected = [(i, t, v) for _, _, _, i, t, v in brute.kafka_readings(sf0001)]
    assert_same_rows(kafka.kafka_readings_csv_sink(spark, sf0001), frame(expected, cols), cols, rel=0.0)
    kept = []
    for r in brute.table(sf0001, "sensor_lines"):
        p = brute.parse(r["line"])
        if p is not None and p[0] == "sensor_1":
            kept.append(("sensor_1", p[2]))
    assert_same_rows(streams.readings_filter_sink_job(spark, sf0001), frame(kept, ["id", "temperature"]),
                     ["id", "temperature"], rel=0.0)


def test_max_changelog_text_lines(spark, sf0001):
    from rivulet.functions.strings import jvm_double_text

    rows = [r for r in brute.table(sf0001, "sensor_readings") if r["id"] is not None and r["temperature"] is not None]
    ordered = sorted((r["seq"], r["id"], r["temperature"]) for r in rows)
    expected = [(seq, step, f"({'true' if ins else 'false'},({key},{jvm_double_text(v)}))")
                for seq, step, ins, key, v in brute.max_changes(ordered)]
    cols = ["seq", "step", "line"]
    assert_same_rows(readings.max_changelog_text(spark, sf0001), frame(expected, cols), cols)
