"""DuckDB SQL for the expected output of the maintenance jobs."""

from ringback.defaults import CUTOFF_DATE
from ringback.operators.sql import (
    CODE_COLUMNS,
    EVENT_COLUMNS,
    INTERVAL_US,
    calls,
    events,
)
from ringback.schemas import NUMBER_COLUMNS, RECORD_COLUMNS

EVENTS_WITH_DUPLICATE_COUNTS = f"""
WITH {events("call_event")}
SELECT {EVENT_COLUMNS}, make_timestamp(us)::DATE AS call_date, count(*) AS copies
FROM call_event_rows GROUP BY us, calling_number, called_number, {CODE_COLUMNS}
"""

PAIR_STATE = f"""
WITH {calls()}
SELECT low_number, high_number,
       count(*) FILTER (calling_number = low_number) AS calls_from_low,
       count(*) FILTER (calling_number = high_number) AS calls_from_high,
       make_timestamp(min(us)) AS first_ts, make_timestamp(max(us)) AS last_ts,
       count(*) FILTER (is_repeat) AS repeats
FROM calls WHERE low_number <> high_number GROUP BY ALL
"""

SERVICE_SILENCES = f"""
WITH {events("call_event")},
dated AS (
    SELECT *, min(us) OVER (PARTITION BY service_key, us // {INTERVAL_US}) AS period_us
    FROM call_event_rows WHERE us IS NOT NULL AND service_key IS NOT NULL),
steps AS (
    SELECT *, lag(us) OVER w AS previous_us, lag(period_us) OVER w AS previous_period_us
    FROM dated WINDOW w AS (PARTITION BY service_key ORDER BY us)
    QUALIFY us - previous_us >= {INTERVAL_US})
SELECT service_key, make_timestamp(previous_us) AS silent_from,
       make_timestamp(s.us) AS silent_until, s.us - previous_us AS silence_us,
       floor(least(
           count(*) FILTER (
               d.period_us - previous_period_us + 86400000000 BETWEEN 0 AND 7199999999),
           count(*) FILTER (d.period_us - s.period_us - 79200000000 BETWEEN 0 AND 7199999999)
       ) * (least(silence_us, 86400000000) / 7200000000))::BIGINT AS expected_rows
FROM steps s JOIN dated d USING (service_key) GROUP BY service_key, previous_us, s.us
"""


def _profile_column_sql(column: str) -> str:
    is_string = column in NUMBER_COLUMNS
    value_expr = column if is_string else f"nullif({column}::DOUBLE, 'NaN')"
    numeric_expr, text_expr = (
        ("NULL::DOUBLE", "v") if is_string else ("v", "NULL::VARCHAR")
    )
    return f"""
    SELECT '{column}' AS column_name, count(*) AS total_rows, count(*) - count(v) AS null_rows,
           min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value,
           min({text_expr}) AS min_text, max({text_expr}) AS max_text,
           coalesce(max(n), 0) AS top_value_rows, count(DISTINCT v) AS distinct_values
    FROM (SELECT v, count(v) OVER (PARTITION BY v) AS n
          FROM (SELECT {value_expr} AS v FROM call_events))"""


COLUMN_PROFILES = " UNION ALL ".join(map(_profile_column_sql, RECORD_COLUMNS))

CALLS_RETAINED_AFTER_ARCHIVE = f"""
WITH timed AS (
    SELECT *, CASE WHEN idp_recieved >= 0 AND idp_recieved < 1e10 THEN whole::BIGINT
        + (scaled - whole > 0.5 OR (scaled - whole = 0.5 AND whole % 2 = 1))::INT END AS us
    FROM (SELECT *, idp_recieved * 1e6 AS scaled, floor(scaled) AS whole FROM call_events)),
aged AS (SELECT *, coalesce(us < epoch_us(DATE '{CUTOFF_DATE}'), false) AS is_old FROM timed)
SELECT {", ".join(RECORD_COLUMNS)},
       coalesce(is_old AND calling_number <> called_number
           AND us = max(us) OVER (PARTITION BY calling_number, called_number, is_old), false)
           AS witness
FROM aged QUALIFY witness OR NOT is_old
"""
