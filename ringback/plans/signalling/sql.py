"""DuckDB SQL equivalents of the signalling jobs."""

from ringback.functions.packets import ATTEMPT_FIELDS
from ringback.functions.times import HOUR_US
from ringback.operators.sql import (
    INTERVAL_US,
    IS_CAPTURE,
    RELEASE_TIMEOUT_US,
    SIGNALS_CTE,
    cause,
    elements,
    parse_micros_sql,
    normalize_number_sql,
    probe,
)

_ATTEMPT_LIST_EXPRESSIONS = [elements(field) for field in ATTEMPT_FIELDS[1:]]

PACKET_CLASSES_BY_CAPTURE = f"""
WITH classed AS (
    SELECT source_file, CASE
        WHEN NOT list_contains({elements("event_type_bcsm")}, 2) THEN 1
        WHEN NOT list_contains({elements("service_key")}, 2) THEN 2
        WHEN NOT list_contains({elements("operation_local")}, 0) THEN 3
        WHEN len({elements("event_type_sms")}) > 0 THEN 4
        WHEN {" OR ".join(f"len({values}) > 1" for values in _ATTEMPT_LIST_EXPRESSIONS)} THEN 5
        WHEN {" AND ".join(f"len({values}[1]::VARCHAR) > 0" for values in _ATTEMPT_LIST_EXPRESSIONS)} THEN 7
        ELSE 6 END AS step
    FROM packets)
SELECT source_file, count(*) AS packets,
       count(*) FILTER (step = 1) AS wrong_event, count(*) FILTER (step = 2) AS wrong_service,
       count(*) FILTER (step = 3) AS wrong_operation, count(*) FILTER (step = 4) AS short_message,
       count(*) FILTER (step = 5) AS multi_valued, count(*) FILTER (step = 6) AS incomplete,
       count(*) FILTER (step = 7) AS usable
FROM classed GROUP BY ALL
"""

PROBE_SILENCES = f"""
WITH {SIGNALS_CTE},
times AS (
    SELECT DISTINCT {probe("source_file")} AS probe, us FROM signals
    WHERE us IS NOT NULL AND {IS_CAPTURE}),
steps AS (SELECT *, lag(us) OVER (PARTITION BY probe ORDER BY us) AS previous_us FROM times)
SELECT probe, make_timestamp(previous_us) AS silent_from, make_timestamp(us) AS silent_until,
       us - previous_us AS silence_us
FROM steps WHERE us - previous_us >= {INTERVAL_US}
"""

RELEASE_CAUSES = f"""
WITH listed AS (
    SELECT source_file, frame_number, generate_subscripts(release_cause, 1)::INT AS position,
           unnest(release_cause) AS raw_cause
    FROM packets),
decoded AS (SELECT *, {cause("raw_cause")} AS cause FROM listed WHERE raw_cause IS NOT NULL)
SELECT *, CASE WHEN cause IS NULL THEN 'rejected'
               WHEN split_part(raw_cause, ':', 2) = '' THEN 'empty' ELSE 'ok' END AS status
FROM decoded
"""

ATTEMPT_OUTCOMES = f"""
WITH {SIGNALS_CTE}
SELECT a.source_file, a.frame_number, a.call_reference, make_timestamp(a.us) AS start_ts,
       make_timestamp(r.us) AS release_ts, {cause("r.raw_cause")} AS cause
FROM attempts a LEFT JOIN reports r
    ON r.call_reference = a.call_reference AND r.us - a.us BETWEEN 0 AND {RELEASE_TIMEOUT_US}
QUALIFY row_number() OVER (
    PARTITION BY a.source_file, a.frame_number ORDER BY r.us, r.source_file, r.frame_number) = 1
"""

REDIALS_BY_CAUSE = f"""
WITH {SIGNALS_CTE},
dialled AS (
    SELECT *, {normalize_number_sql("raw_calling")} AS caller, {normalize_number_sql("raw_called")} AS callee FROM signals
    WHERE us IS NOT NULL AND raw_calling IS NOT NULL AND raw_called IS NOT NULL),
classed AS (
    SELECT coalesce({cause("raw_cause")}, -1) AS cause, EXISTS (
        SELECT 1 FROM dialled a WHERE a.is_attempt AND a.caller = r.caller AND a.callee = r.callee
        AND a.us > r.us AND a.us < r.us + {INTERVAL_US}) AS again
    FROM dialled r WHERE raw_cause IS NOT NULL)
SELECT cause, count(*) AS reports, count(*) FILTER (again) AS redialled FROM classed GROUP BY ALL
"""

RINGING_BY_CAUSE = f"""
WITH {SIGNALS_CTE},
rung AS (
    SELECT coalesce({cause("raw_cause")}, -1) AS cause, CASE
        WHEN TRY_CAST(raw_elapsed AS DOUBLE) BETWEEN 0 AND 1e308 AND NOT contains(raw_elapsed, '_')
        THEN TRY_CAST(raw_elapsed AS DOUBLE)
        END AS seconds
    FROM reports)
SELECT cause, count(*) AS reports, count(seconds) AS timed_reports,
       count(*) FILTER (seconds <= 2) AS brief_rings, sum(seconds) / count(seconds) AS mean_seconds,
       max(seconds) AS longest_seconds
FROM rung GROUP BY ALL
"""

ORPHAN_REPORTS = f"""
WITH {SIGNALS_CTE},
classed AS (
    SELECT {probe("source_file")} AS probe, make_timestamp(us)::DATE AS report_date, NOT EXISTS (
        SELECT 1 FROM attempts a
        WHERE a.call_reference = r.call_reference
        AND r.us - a.us BETWEEN 0 AND {RELEASE_TIMEOUT_US}) AS lone, call_reference IS NULL AS bare
    FROM reports r)
SELECT probe, report_date, count(*) AS reports, count(*) FILTER (lone AND NOT bare) AS orphans,
       count(*) FILTER (bare) AS unreferenced
FROM classed GROUP BY ALL
"""

DUPLICATE_FRAMES = f"""
WITH timed AS (
    SELECT {probe("source_file")} AS probe,
           make_timestamp({parse_micros_sql("time_epoch")})::DATE AS frame_date, * EXCLUDE (frame_number)
    FROM packets WHERE frame_date IS NOT NULL),
by_capture AS (SELECT DISTINCT * FROM timed),
by_probe AS (SELECT DISTINCT * EXCLUDE (source_file) FROM timed)
SELECT probe, frame_date, a.n AS frames, a.n - b.n AS copies_within_capture,
       b.n - c.n AS copies_across_captures
FROM (SELECT probe, frame_date, count(*) AS n FROM timed GROUP BY ALL) a
JOIN (SELECT probe, frame_date, count(*) AS n FROM by_capture GROUP BY ALL) b
    USING (probe, frame_date)
JOIN (SELECT probe, frame_date, count(*) AS n FROM by_probe GROUP BY ALL) c
    USING (probe, frame_date)
"""

HOURLY_LOAD = f"""
WITH {SIGNALS_CTE},
spans AS (
    SELECT a.us AS start_us, min(r.us) AS end_us
    FROM attempts a JOIN reports r
        ON r.call_reference = a.call_reference AND r.us - a.us BETWEEN 0 AND {RELEASE_TIMEOUT_US}
    GROUP BY a.call_reference, a.us HAVING end_us > start_us),
pieces AS (
    SELECT hour_us, greatest(start_us, hour_us) AS enters,
           least(end_us, hour_us + {HOUR_US}) AS leaves
    FROM (SELECT *, unnest(range(start_us - start_us % {HOUR_US}, end_us, {HOUR_US})) AS hour_us
          FROM spans)),
peaks AS (
    SELECT i.hour_us, i.enters AS us, count(*) AS peak_calls
    FROM (SELECT DISTINCT hour_us, enters FROM pieces) i JOIN pieces p
        ON p.hour_us = i.hour_us AND p.enters <= i.enters AND i.enters < p.leaves
    GROUP BY i.hour_us, i.enters
    QUALIFY row_number() OVER (PARTITION BY i.hour_us ORDER BY count(*) DESC, i.enters) = 1)
SELECT make_timestamp(hour_us) AS hour_start, count(*) AS calls,
       sum(leaves - enters)::BIGINT AS busy_us, peak_calls, make_timestamp(us) AS peak_ts
FROM pieces JOIN peaks USING (hour_us) GROUP BY ALL
"""
