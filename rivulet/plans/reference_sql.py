"""Reference SQL for DuckDB over the input tables registered as views under their names.

Each constant states, in plain SQL, what the job of the same name in `rivulet.plans` returns;
tests run both and compare. Jobs whose result SQL cannot state exactly (approximate sketches,
UTF-16 and JVM hash semantics) have no entry here.
"""

# Split a column at single spaces with trailing empty pieces dropped (JVM String.split).
_JAVA_SPLIT_SPACE = """
CASE WHEN value = '' THEN ['']
     WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim(value, ' '), ' ') END
"""

TOKENS_SQL = f"""
SELECT seq, CAST(i - 1 AS INTEGER) AS pos, pieces[i] AS word
FROM (SELECT seq, {_JAVA_SPLIT_SPACE} AS pieces FROM text_lines) t,
     LATERAL (SELECT unnest(range(1, len(pieces) + 1)) AS i) r
"""

GROUP_MAX_SQL = """
SELECT id, max(temperature) AS max_temperature
FROM sensor_readings WHERE id IS NOT NULL GROUP BY id
"""

AVG_PER_SENSOR_SQL = """
SELECT id, CAST(count(temperature) AS BIGINT) AS cnt,
       sum(temperature) / count(temperature) AS avg_temperature
FROM sensor_readings WHERE id IS NOT NULL GROUP BY id
"""

TOP2_PER_KEY_SQL = """
WITH v AS (
  SELECT id, CASE WHEN temperature IS NOT NULL AND NOT isnan(temperature)
                   AND temperature > '-Infinity'::DOUBLE THEN temperature
              ELSE -1.7976931348623157e308 END AS t
  FROM sensor_readings WHERE id IS NOT NULL),
r AS (SELECT id, t, row_number() OVER (PARTITION BY id ORDER BY t DESC) AS rn FROM v),
ids AS (SELECT DISTINCT id FROM v),
ranks AS (SELECT id, CAST(k AS INTEGER) AS rank FROM ids, (VALUES (1), (2)) AS x(k))
SELECT ranks.id, ranks.rank, coalesce(r.t, -1.7976931348623157e308) AS temp
FROM ranks LEFT JOIN r ON r.id = ranks.id AND r.rn = ranks.rank
"""

TOP2_PER_KEY_UNPADDED_SQL = f"""
SELECT * FROM ({TOP2_PER_KEY_SQL}) WHERE temp <> -1.7976931348623157e308
"""

_EVENT_ROWS = "FROM sensor_readings WHERE id IS NOT NULL AND timestamp IS NOT NULL"


def _over(frame: str, order: str = "timestamp, seq") -> str:
    return f"""
SELECT seq, id, timestamp,
       count(*) OVER (PARTITION BY id ORDER BY {order} {frame}) AS cnt,
       avg(temperature) OVER (PARTITION BY id ORDER BY {order} {frame}) AS avg_temperature
{_EVENT_ROWS}
"""


OVER_ROWS_SQL = _over("ROWS BETWEEN 2 PRECEDING AND CURRENT ROW")
OVER_ROWS_10_SQL = _over("ROWS BETWEEN 10 PRECEDING AND CURRENT ROW")
OVER_UNBOUNDED_ROWS_SQL = _over("ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW")
OVER_UNBOUNDED_RANGE_SQL = _over("RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW", "timestamp")
OVER_TIME_RANGE_SQL = _over("RANGE BETWEEN 60 PRECEDING AND CURRENT ROW", "timestamp")

_WINDOW_ROWS = "FROM sensor_readings WHERE id IS NOT NULL AND timestamp >= 0 AND timestamp < 253402300800"


def _window_end(size: int) -> str:
    return f"make_timestamp((floor(timestamp / {size})::BIGINT + 1) * {size} * 1000000)"


TUMBLE_COUNT_10MIN_SQL = f"""
SELECT id, {_window_end(600)} AS window_end, count(*) AS cnt {_WINDOW_ROWS} GROUP BY ALL
"""

TUMBLE_COUNT_10S_SQL = f"""
SELECT id, {_window_end(10)} AS window_end, count(*) AS cnt {_WINDOW_ROWS} GROUP BY ALL
"""

TUMBLE_STATS_10MIN_SQL = f"""
SELECT id, {_window_end(600)} AS window_end, count(*) AS cnt,
       avg(temperature) AS avg_temperature, max(temperature) AS max_temperature
{_WINDOW_ROWS} GROUP BY ALL
"""

MAX_CHANGELOG_SQL = """
WITH r AS (
  SELECT seq, id,
         max(temperature) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS cur,
         max(temperature) OVER (PARTITION BY id ORDER BY seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM sensor_readings WHERE id IS NOT NULL AND temperature IS NOT NULL),
c AS (SELECT * FROM r WHERE prev IS NULL OR cur IS DISTINCT FROM prev)
SELECT seq, 0 AS step, false AS is_insert, id, prev AS max_temperature FROM c WHERE prev IS NOT NULL
UNION ALL
SELECT seq, 1 AS step, true AS is_insert, id, cur AS max_temperature FROM c
"""

WATERMARK_LATE_ROWS_SQL = """
WITH ev AS (SELECT * FROM sensor_readings WHERE timestamp >= 0 AND timestamp < 253402300800),
b AS (SELECT batch, max(timestamp) AS m FROM ev GROUP BY batch),
w AS (SELECT batch, max(m) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm FROM b)
SELECT seq, id, timestamp, wm AS watermark,
       coalesce(timestamp < wm, false) AS late_row,
       coalesce((floor(timestamp / 10) + 1) * 10 <= wm, false) AS late_10s,
       coalesce((floor(timestamp / 600) + 1) * 600 <= wm, false) AS late_10m
FROM ev JOIN w USING (batch) WHERE id IS NOT NULL
"""

TOKENIZE_SQL = TOKENS_SQL

WORD_COUNT_BATCH_SQL = f"""
SELECT word, count(*) AS count FROM ({TOKENS_SQL}) GROUP BY word
"""

RUNNING_WORD_COUNT_SQL = f"""
SELECT seq, pos, word, count(*) OVER (PARTITION BY word ORDER BY seq, pos ROWS UNBOUNDED PRECEDING) AS count
FROM ({TOKENS_SQL}) WHERE word <> ''
"""

_NUMBER = r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)"

PARSE_READINGS_SQL = rf"""
WITH f AS (
  SELECT seq, line, string_split(regexp_replace(line, ',+$', ''), ',') AS p,
         regexp_replace(line, ',+$', '') AS stripped
  FROM sensor_lines),
g AS (
  SELECT seq, line, p, stripped, p[1] AS id, p[2] AS ts_text,
         regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS temp_text
  FROM f),
h AS (
  SELECT *, CASE WHEN regexp_full_match(ts_text, '[+-]?[0-9]+') THEN TRY_CAST(ts_text AS BIGINT) END AS timestamp,
         CASE WHEN regexp_full_match(temp_text, '{_NUMBER}')
              THEN TRY_CAST(regexp_replace(temp_text, '[fFdD]$', '') AS DOUBLE) END AS temperature
  FROM g)
SELECT seq, id, timestamp, temperature FROM h
WHERE stripped <> '' AND len(p) >= 3 AND timestamp IS NOT NULL AND temperature IS NOT NULL
"""

PARSED_WITH_BATCH_SQL = f"""
SELECT l.seq, l.batch, r.id, r.timestamp, r.temperature
FROM sensor_lines l JOIN ({PARSE_READINGS_SQL}) r USING (seq)
"""

READING_QUARANTINE_SQL = f"""
SELECT seq, line FROM sensor_lines WHERE seq NOT IN (SELECT seq FROM ({PARSE_READINGS_SQL}))
"""

CSV_TABLE_SCAN_SQL = rf"""
WITH f AS (SELECT seq, string_split(line, ',') AS p FROM sensor_lines WHERE line <> ''),
h AS (
  SELECT seq, p[1] AS id,
         CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS timestamp,
         CASE WHEN regexp_full_match(p[3], '{_NUMBER}')
              THEN TRY_CAST(regexp_replace(p[3], '[fFdD]$', '') AS DOUBLE) END AS temperature
  FROM f WHERE len(p) = 3)
SELECT seq, id, timestamp, temperature FROM h WHERE timestamp IS NOT NULL AND temperature IS NOT NULL
"""

_TOKENS_WITH_BATCH = f"""
SELECT seq, batch, CAST(i - 1 AS INTEGER) AS pos, pieces[i] AS word
FROM (SELECT seq, batch, {_JAVA_SPLIT_SPACE} AS pieces FROM text_lines) t,
     LATERAL (SELECT unnest(range(1, len(pieces) + 1)) AS i) r
"""


def _utf16_length(col: str) -> str:
    # Characters beyond U+FFFF take two UTF-16 units.
    return f"(length({col}) + length(regexp_replace({col}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"


LATERAL_SPLIT_TEXT_SQL = f"""
SELECT seq, pos, 'word_split' || word AS word, 'word_length=' || CAST({_utf16_length('word')} AS VARCHAR) AS length
FROM ({TOKENS_SQL})
"""

WINDOW_TOP2_10MIN_SQL = f"""
WITH v AS (
  SELECT id, {_window_end(600)} AS window_end,
         CASE WHEN temperature IS NOT NULL AND NOT isnan(temperature) AND temperature > '-Infinity'::DOUBLE
              THEN temperature ELSE -1.7976931348623157e308 END AS t
  {_WINDOW_ROWS}),
r AS (SELECT *, row_number() OVER (PARTITION BY id, window_end ORDER BY t DESC) AS rn FROM v),
k AS (SELECT DISTINCT id, window_end FROM v),
ranks AS (SELECT id, window_end, CAST(x AS INTEGER) AS rank FROM k, (VALUES (1), (2)) AS c(x))
SELECT ranks.id, ranks.window_end, ranks.rank, coalesce(r.t, -1.7976931348623157e308) AS temp
FROM ranks LEFT JOIN r ON r.id = ranks.id AND r.window_end = ranks.window_end AND r.rn = ranks.rank
"""

def _flagged(source: str) -> str:
    """CTEs ending in `flagged`: rows of `source` with event time and id, and their lateness."""
    return f"""
WITH ev AS (SELECT * FROM {source} WHERE timestamp >= 0 AND timestamp < 253402300800),
b AS (SELECT batch, max(timestamp) AS m FROM ev GROUP BY batch),
w AS (SELECT batch, max(m) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm FROM b),
flagged AS (
  SELECT ev.*, coalesce(timestamp < wm, false) AS late_row,
         coalesce((floor(timestamp / 10) + 1) * 10 <= wm, false) AS late_10s,
         coalesce((floor(timestamp / 600) + 1) * 600 <= wm, false) AS late_10m
  FROM ev JOIN w USING (batch) WHERE id IS NOT NULL)
"""




_FLAGGED = _flagged("sensor_readings")

TUMBLE_COUNT_10MIN_STREAM_SQL = _FLAGGED + f"""
SELECT id, {_window_end(600)} AS window_end, count(*) AS cnt FROM flagged WHERE NOT late_10m GROUP BY ALL
"""

TUMBLE_COUNT_10S_STREAM_SQL = _FLAGGED + f"""
SELECT id, {_window_end(10)} AS window_end, count(*) AS cnt FROM flagged WHERE NOT late_10s GROUP BY ALL
"""

TUMBLE_STATS_10MIN_STREAM_SQL = _FLAGGED + f"""
SELECT id, {_window_end(600)} AS window_end, count(*) AS cnt,
       avg(temperature) AS avg_temperature, max(temperature) AS max_temperature
FROM flagged WHERE NOT late_10m GROUP BY ALL
"""


def _stream_over(frame: str, order: str = "timestamp, seq") -> str:
    return _FLAGGED + f"""
SELECT seq, id, timestamp,
       count(*) OVER (PARTITION BY id ORDER BY {order} {frame}) AS cnt,
       avg(temperature) OVER (PARTITION BY id ORDER BY {order} {frame}) AS avg_temperature
FROM flagged WHERE NOT late_row
"""


STREAM_OVER_ROWS_SQL = _stream_over("ROWS BETWEEN 2 PRECEDING AND CURRENT ROW")
STREAM_OVER_TIME_RANGE_SQL = _stream_over("RANGE BETWEEN 60 PRECEDING AND CURRENT ROW", "timestamp")
STREAM_OVER_UNBOUNDED_ROWS_SQL = _stream_over("ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW")

_EVENT_TS = "CASE WHEN timestamp >= 0 AND timestamp < 253402300800 THEN make_timestamp(timestamp * 1000000) END"

INGEST_SENSOR_LINES_SQL = f"""
SELECT seq, batch, id, timestamp, temperature, {_EVENT_TS} AS ts FROM ({PARSED_WITH_BATCH_SQL})
"""

CSV_TABLE_ID_JOB_SQL = f"SELECT seq, id FROM ({CSV_TABLE_SCAN_SQL})"

READINGS_FILTER_SINK_JOB_SQL = f"SELECT id, temperature FROM ({PARSE_READINGS_SQL}) WHERE id = 'sensor_1'"

MAX_TEMPERATURE_CHANGELOG_JOB_SQL = f"""
WITH r AS (
  SELECT seq, id,
         max(temperature) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS cur,
         max(temperature) OVER (PARTITION BY id ORDER BY seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM ({PARSE_READINGS_SQL}))
SELECT seq, id, cur AS max_temperature FROM r WHERE prev IS NULL OR cur IS DISTINCT FROM prev
"""

LATERAL_SPLIT_JOB_SQL = f"""
WITH r AS (
  SELECT seq, id, {_EVENT_TS} AS ts,
         CASE WHEN id = '' THEN [''] WHEN rtrim(id, '_') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(id, '_'), '_') END AS pieces
  FROM ({PARSE_READINGS_SQL})),
p AS (SELECT seq, id, ts, CAST(i - 1 AS INTEGER) AS pos, pieces[i] AS piece
      FROM r, LATERAL (SELECT unnest(range(1, len(pieces) + 1)) AS i) x)
SELECT seq, pos, id, ts, 'word_split' || piece AS word,
       'word_length=' || CAST({_utf16_length('piece')} AS VARCHAR) AS length
FROM p
"""

GROUP_MAX_UPDATES_SQL = """
SELECT DISTINCT batch, id,
       max(temperature) OVER (PARTITION BY id ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_temperature
FROM sensor_readings WHERE id IS NOT NULL
"""

AVG_PER_SENSOR_UPDATES_SQL = """
SELECT DISTINCT batch, id,
       count(temperature) OVER w AS cnt,
       sum(temperature) OVER w / count(temperature) OVER w AS avg_temperature
FROM sensor_readings WHERE id IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

WORD_COUNT_UPDATES_SQL = f"""
SELECT DISTINCT batch, word,
       count(*) OVER (PARTITION BY word ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM ({_TOKENS_WITH_BATCH}) WHERE word <> ''
"""

WINDOW_REPORT_JOB_SQL = _flagged(f"({PARSED_WITH_BATCH_SQL})") + f"""
SELECT 'tumble_10m' AS report, id, NULL::BIGINT AS seq, NULL::TIMESTAMP AS ts, {_window_end(600)} AS window_end,
       count(*) AS cnt, NULL::DOUBLE AS avg_temperature
FROM flagged WHERE NOT late_10m GROUP BY id, window_end
UNION ALL
SELECT 'tumble_10s', id, NULL, NULL, {_window_end(10)}, count(*), NULL
FROM flagged WHERE NOT late_10s GROUP BY id, {_window_end(10)}
UNION ALL
SELECT r.report, id, seq, make_timestamp(timestamp * 1000000), NULL,
       count(*) OVER w, avg(temperature) OVER w
FROM flagged, (VALUES ('over_rows'), ('over_rows_sql')) AS r(report)
WHERE NOT late_row
WINDOW w AS (PARTITION BY r.report, id ORDER BY timestamp, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

WORD_COUNTS_TO_KAFKA_SQL = f"""
SELECT seq, pos, word AS key, word || ',' || CAST(count AS VARCHAR) AS value FROM ({RUNNING_WORD_COUNT_SQL})
"""

STREAM_OVER_UNBOUNDED_RANGE_SQL = _FLAGGED + """
SELECT seq, id, timestamp, count(*) OVER w AS cnt, avg(temperature) OVER w AS avg_temperature
FROM flagged WHERE NOT late_row
WINDOW w AS (PARTITION BY id ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

TUMBLE_COUNT_10MIN_STREAM_UPDATES_SQL = _FLAGGED + f"""
SELECT batch, id, window_end, CAST(sum(n) OVER (PARTITION BY id, window_end ORDER BY batch) AS BIGINT) AS cnt
FROM (SELECT r.batch, f.id, {_window_end(600).replace("timestamp /", "f.timestamp /")} AS window_end, count(*) AS n
      FROM flagged f JOIN sensor_readings r USING (seq) WHERE NOT late_10m GROUP BY ALL)
"""

SENSOR_SESSIONS_SQL = f"""
WITH r AS (SELECT id, timestamp AS t {_WINDOW_ROWS}),
s AS (SELECT id, t, coalesce(t - lag(t) OVER (PARTITION BY id ORDER BY t) >= 3600, true)::INT AS starts FROM r),
n AS (SELECT id, t, sum(starts) OVER (PARTITION BY id ORDER BY t ROWS UNBOUNDED PRECEDING) AS session FROM s)
SELECT id, make_timestamp(min(t) * 1000000) AS session_start, make_timestamp(max(t) * 1000000) AS last_reading,
       count(*) AS cnt
FROM n GROUP BY id, session
"""

READINGS_DEDUP_SQL = f"""
SELECT min(seq) AS seq, id, timestamp, arg_min(temperature, seq) AS temperature,
       CASE WHEN timestamp >= 0 AND timestamp < 253402300800
            THEN DATE '1970-01-01' + (timestamp // 86400)::INT END AS event_date,
       count(*) AS copies
FROM ({PARSE_READINGS_SQL}) GROUP BY id, timestamp, temperature + 0.0
"""

HOURLY_TOP_WORDS_SQL = f"""
WITH c AS (
  SELECT make_timestamp((1709510400 + batch // 60 * 3600) * 1000000) AS hour_start, word, count(*) AS cnt
  FROM ({TOKENS_SQL}) JOIN text_lines USING (seq) WHERE word <> '' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY cnt DESC, word) AS rank FROM c)
SELECT hour_start, CAST(rank AS INTEGER) AS rank, word, cnt FROM r WHERE rank <= 10
"""

BY_QUERY = {
    "parse_readings": PARSE_READINGS_SQL,
    "reading_quarantine": READING_QUARANTINE_SQL,
    "csv_table_scan": CSV_TABLE_SCAN_SQL,
    "group_max": GROUP_MAX_SQL,
    "avg_per_sensor": AVG_PER_SENSOR_SQL,
    "top2_per_key": TOP2_PER_KEY_SQL,
    "top2_per_key_unpadded": TOP2_PER_KEY_UNPADDED_SQL,
    "over_rows": OVER_ROWS_SQL,
    "over_rows_10": OVER_ROWS_10_SQL,
    "over_unbounded_rows": OVER_UNBOUNDED_ROWS_SQL,
    "over_unbounded_range": OVER_UNBOUNDED_RANGE_SQL,
    "over_time_range": OVER_TIME_RANGE_SQL,
    "tumble_count_10min": TUMBLE_COUNT_10MIN_SQL,
    "tumble_count_10s": TUMBLE_COUNT_10S_SQL,
    "tumble_stats_10min": TUMBLE_STATS_10MIN_SQL,
    "max_changelog": MAX_CHANGELOG_SQL,
    "watermark_late_rows": WATERMARK_LATE_ROWS_SQL,
    "tokenize": TOKENIZE_SQL,
    "word_count_batch_job": WORD_COUNT_BATCH_SQL,
    "running_word_count_batch": RUNNING_WORD_COUNT_SQL,
    "lateral_split_text": LATERAL_SPLIT_TEXT_SQL,
    "window_top2_10min": WINDOW_TOP2_10MIN_SQL,
    "tumble_count_10min_stream": TUMBLE_COUNT_10MIN_STREAM_SQL,
    "tumble_count_10s_stream": TUMBLE_COUNT_10S_STREAM_SQL,
    "tumble_stats_10min_stream": TUMBLE_STATS_10MIN_STREAM_SQL,
    "stream_over_rows": STREAM_OVER_ROWS_SQL,
    "stream_over_time_range": STREAM_OVER_TIME_RANGE_SQL,
    "stream_over_unbounded_rows": STREAM_OVER_UNBOUNDED_ROWS_SQL,
    "ingest_sensor_lines": INGEST_SENSOR_LINES_SQL,
    "csv_table_id_job": CSV_TABLE_ID_JOB_SQL,
    "readings_select_all_job": PARSE_READINGS_SQL,
    "readings_filter_sink_job": READINGS_FILTER_SINK_JOB_SQL,
    "max_temperature_changelog_job": MAX_TEMPERATURE_CHANGELOG_JOB_SQL,
    "lateral_split_job": LATERAL_SPLIT_JOB_SQL,
    "group_max_updates": GROUP_MAX_UPDATES_SQL,
    "avg_per_sensor_updates": AVG_PER_SENSOR_UPDATES_SQL,
    "word_count_updates": WORD_COUNT_UPDATES_SQL,
    "word_count_stream_job": RUNNING_WORD_COUNT_SQL,
    "word_counts_to_kafka": WORD_COUNTS_TO_KAFKA_SQL,
    "sensor_max_upsert": GROUP_MAX_SQL,
    "window_report_job": WINDOW_REPORT_JOB_SQL,
    "stream_over_unbounded_range": STREAM_OVER_UNBOUNDED_RANGE_SQL,
    "tumble_count_10min_stream_updates": TUMBLE_COUNT_10MIN_STREAM_UPDATES_SQL,
    "sensor_sessions": SENSOR_SESSIONS_SQL,
    "readings_dedup_job": READINGS_DEDUP_SQL,
    "hourly_top_words_job": HOURLY_TOP_WORDS_SQL,
}
