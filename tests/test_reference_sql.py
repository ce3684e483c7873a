"""Each job with reference SQL returns the same rows as DuckDB running that SQL.

Batch jobs run over sf0.01; streaming jobs over sf0.001 to keep the suite short.
"""

import pytest

from rivulet.plans import readings, reference_sql, streams, text
from tests.compare import assert_same_rows, duck

BATCH = {
    "parse_readings": readings.parse_readings,
    "reading_quarantine": readings.reading_quarantine,
    "csv_table_scan": readings.csv_table_scan,
    "group_max": readings.group_max,
    "avg_per_sensor": readings.avg_per_sensor,
    "top2_per_key": readings.top2_per_key,
    "top2_per_key_unpadded": readings.top2_per_key_unpadded,
    "over_rows": readings.over_rows,
    "over_rows_10": readings.over_rows_10,
    "over_unbounded_rows": readings.over_unbounded_rows,
    "over_unbounded_range": readings.over_unbounded_range,
    "over_time_range": readings.over_time_range,
    "tumble_count_10min": readings.tumble_count_10min,
    "tumble_count_10s": readings.tumble_count_10s,
    "tumble_stats_10min": readings.tumble_stats_10min,
    "window_top2_10min": readings.window_top2_10min,
    "max_changelog": readings.max_changelog,
    "watermark_late_rows": readings.watermark_late_rows,
    "tumble_count_10min_stream": readings.tumble_count_10min_stream,
    "tumble_count_10s_stream": readings.tumble_count_10s_stream,
    "tumble_stats_10min_stream": readings.tumble_stats_10min_stream,
    "stream_over_rows": readings.stream_over_rows,
    "stream_over_time_range": readings.stream_over_time_range,
    "stream_over_unbounded_rows": readings.stream_over_unbounded_rows,
    "tokenize": text.tokenize,
    "word_count_batch_job": text.word_count_batch_job,
    "running_word_count_batch": text.running_word_count_batch,
    "lateral_split_text": text.lateral_split_text,
    "window_report_job": readings.window_report_job,
    "stream_over_unbounded_range": readings.stream_over_unbounded_range,
    "tumble_count_10min_stream_updates": readings.tumble_count_10min_stream_updates,
    "sensor_sessions": readings.sensor_sessions,
    "readings_dedup_job": readings.readings_dedup_job,
    "hourly_top_words_job": text.hourly_top_words_job,
}

STREAMING = {
    "ingest_sensor_lines": streams.ingest_sensor_lines,
    "csv_table_id_job": streams.csv_table_id_job,
    "readings_select_all_job": streams.readings_select_all_job,
    "readings_filter_sink_job": streams.readings_filter_sink_job,
    "max_temperature_changelog_job": streams.max_temperature_changelog_job,
    "lateral_split_job": streams.lateral_split_job,
    "group_max_updates": streams.group_max_updates,
    "avg_per_sensor_updates": streams.avg_per_sensor_updates,
    "word_count_updates": streams.word_count_updates,
    "word_count_stream_job": streams.word_count_stream_job,
    "word_counts_to_kafka": streams.word_counts_to_kafka,
    "sensor_max_upsert": streams.sensor_max_upsert,
}


@pytest.mark.parametrize("name", sorted(BATCH))
def test_batch_job_matches_reference_sql(spark, sf001, name):
    actual = BATCH[name](spark, sf001)
    expected = duck(reference_sql.BY_QUERY[name], sf001)
    assert_same_rows(actual, expected, actual.columns)


@pytest.mark.parametrize("name", sorted(STREAMING))
def test_streaming_job_matches_reference_sql(spark, sf0001, name):
    actual = STREAMING[name](spark, sf0001)
    expected = duck(reference_sql.BY_QUERY[name], sf0001)
    assert_same_rows(actual, expected, actual.columns)


@pytest.mark.parametrize("name", sorted(BATCH))
def test_batch_job_matches_reference_sql_on_odd_tables(spark, data_root, name):
    import os

    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables beside the scale folders")
    actual = BATCH[name](spark, odd)
    expected = duck(reference_sql.BY_QUERY[name], odd)
    assert_same_rows(actual, expected, actual.columns)
