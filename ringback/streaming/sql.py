"""DuckDB reference queries for the streaming jobs' output once all input is processed."""

from ringback.operators.sql import (
    ATTEMPT_LINE,
    EVENT_COLUMNS,
    INTERVAL_US,
    IS_ATTEMPT,
    RECORD_COLUMNS,
    RELEASE_TIMEOUT_US,
    SIGNALS_CTE,
    calls,
    parse_micros_sql,
    parsed_lines_cte,
    probe,
    strip_filler_sql,
)

ATTEMPTS_WITH_STATUS = f"""
WITH lines AS (
    SELECT source_file, frame_number, {ATTEMPT_LINE} AS line_text FROM packets WHERE {IS_ATTEMPT}),
{parsed_lines_cte("lines")}
SELECT source_file, frame_number, 'loaded' AS status, {RECORD_COLUMNS}
FROM parsed WHERE good AND bad_field IS NULL
UNION ALL BY NAME
SELECT source_file, frame_number, CASE WHEN good THEN 'bad_type' ELSE 'bad_shape' END AS status
FROM parsed WHERE NOT good OR bad_field IS NOT NULL
"""

LINE_QUALITY_BY_PROBE_AND_HOUR = f"""
WITH {parsed_lines_cte()}
SELECT {probe("file_path")} AS probe,
       date_trunc('hour', make_timestamp({parse_micros_sql("f[1]")})) AS hour_start,
       count(*) AS lines, count(*) FILTER (good) AS good_record,
       count(*) FILTER (len(f) = 6 AND NOT good) AS too_short,
       count(*) FILTER (len(f) IN (7, 8)) AS dropped,
       count(*) FILTER (len(f) NOT IN (6, 7, 8)) AS too_long,
       count(*) FILTER (good AND strlen({strip_filler_sql("f[2]")}) NOT IN (10, 11))
       + count(*) FILTER (good AND strlen({strip_filler_sql("f[3]")}) NOT IN (10, 11)) AS bad_numbers
FROM parsed GROUP BY ALL
"""

HOURLY_CALLS = f"""
WITH {calls()}
SELECT date_trunc('hour', make_timestamp(us)) AS hour_start, count(*) AS calls,
       count(DISTINCT calling_number) AS callers,
       count(*) FILTER (calling_number = called_number) AS self_calls,
       count(*) FILTER ('77777777777' IN (calling_number, called_number)) AS placeholder_calls
FROM calls_paired GROUP BY ALL
"""

CALLER_RATE_ALERTS = f"""
WITH {calls()},
windowed AS (
    SELECT *, (us // 300000000 - unnest(range(6))) * 300000000 AS start_us
    FROM calls_paired WHERE calling_number <> '77777777777')
SELECT calling_number, make_timestamp(start_us) AS window_start, count(*) AS calls,
       count(DISTINCT called_number) AS callees
FROM windowed GROUP BY ALL HAVING count(*) >= 10
"""

RECIPROCAL_PAIRS = f"""
WITH {calls()},
firsts AS (
    SELECT calling_number AS a, called_number AS b, min(us) AS us FROM calls_paired GROUP BY ALL)
SELECT up.a AS low_number, up.b AS high_number,
       CASE WHEN up.us <= down.us THEN up.a ELSE up.b END AS opener,
       make_timestamp(least(up.us, down.us)) AS first_ts,
       make_timestamp(greatest(up.us, down.us)) AS reciprocal_since
FROM firsts up JOIN firsts down ON up.a = down.b AND up.b = down.a WHERE up.a < up.b
"""

REPEATS_WITH_PREDECESSOR = f"""
WITH {calls()}
SELECT {EVENT_COLUMNS}, make_timestamp(us - gap_us) AS previous_ts FROM calls WHERE is_repeat
"""

REPEATS_AFTER_PACKET_LOAD = f"""
WITH grown AS (
    SELECT {RECORD_COLUMNS} FROM call_events
    UNION ALL SELECT {RECORD_COLUMNS} FROM ({ATTEMPTS_WITH_STATUS}) WHERE status = 'loaded'),
{calls(table="grown")}
SELECT {EVENT_COLUMNS}, make_timestamp(us - gap_us) AS previous_ts FROM calls WHERE is_repeat
"""

REDIAL_BURSTS = f"""
WITH {calls()},
tries AS (
    SELECT calling_number, called_number, us,
           us - lag(us) OVER (PARTITION BY calling_number, called_number ORDER BY us) AS gap_us
    FROM calls_paired WHERE low_number <> high_number GROUP BY calling_number, called_number, us),
bursts AS (
    SELECT *, count(*) FILTER (gap_us >= {INTERVAL_US})
        OVER (PARTITION BY calling_number, called_number ORDER BY us) AS burst
    FROM tries)
SELECT calling_number, called_number,
       make_timestamp(min(us)) AS start_ts, make_timestamp(max(us)) AS end_ts, count(*) AS tries
FROM bursts GROUP BY calling_number, called_number, burst HAVING count(*) >= 3
"""

UNRELEASED_ATTEMPTS = f"""
WITH {SIGNALS_CTE}
SELECT source_file, frame_number, call_reference, make_timestamp(us) AS start_ts
FROM attempts a
WHERE call_reference IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM reports r
    WHERE r.call_reference = a.call_reference AND r.us - a.us BETWEEN 0 AND {RELEASE_TIMEOUT_US})
"""
