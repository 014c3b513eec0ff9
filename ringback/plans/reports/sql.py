"""DuckDB reference queries for the report jobs."""

from ringback.operators.sql import (
    CODE_ORDER,
    CODE_COLUMNS,
    EVENT_COLUMNS,
    INTERVAL_US,
    RECORD_COLUMNS,
    calls,
    events,
    sum_of_squares_sql,
)
from ringback.plans.ingest.sql import CALL_TABLE_AFTER_LOAD, RECORDS_OF_NEW_CAPTURES

_EVENT_KEY_COLUMNS = f"us, calling_number, called_number, {CODE_COLUMNS}"
_REPORT_LINE = """concat_ws(',',
    coalesce(replace(strftime(make_timestamp(us), '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')
        || '+00:00', 'None'),
    coalesce(calling_number, 'None'), coalesce(called_number, 'None'),
    coalesce(event_type_bscm::VARCHAR, 'None'), coalesce(service_key::VARCHAR, 'None'),
    coalesce(ext_basic_service_code::VARCHAR, 'None'))"""


def _grouped_events_cte(table: str = "call_events") -> str:
    return f"""{events("call_event_set", table)},
    keyed AS (
        SELECT *, {sum_of_squares_sql("calling_number", "called_number")} AS group_num
        FROM call_event_set e
        WHERE calling_number <> called_number AND EXISTS (
            SELECT 1 FROM {table} back
            WHERE back.calling_number = e.called_number AND back.called_number = e.calling_number)),
    grouped AS (
        SELECT *, us - lag(us) OVER (PARTITION BY group_num
            ORDER BY us NULLS LAST, calling_number, called_number, {CODE_ORDER}) AS gap_us
        FROM keyed WHERE group_num IS NOT NULL),
    flagged AS (SELECT {_EVENT_KEY_COLUMNS} FROM grouped WHERE gap_us < {INTERVAL_US}),
    unflagged AS (SELECT {_EVENT_KEY_COLUMNS} FROM call_event_set EXCEPT SELECT {_EVENT_KEY_COLUMNS} FROM flagged)"""


FLAGS_BY_GROUP = f"""
WITH {_grouped_events_cte()}
SELECT {EVENT_COLUMNS}, group_num, gap_us < {INTERVAL_US} AS deny_period FROM grouped
"""

FLAGGED_CALL_COUNT = (
    f"WITH {_grouped_events_cte()} SELECT count(*) AS repeat_calls FROM flagged"
)

FLAGGED_CALL_LINES = f"WITH {_grouped_events_cte()} SELECT {EVENT_COLUMNS}, {_REPORT_LINE} AS line FROM flagged"

UNFLAGGED_CALL_LINES = f"WITH {_grouped_events_cte()} SELECT {EVENT_COLUMNS}, {_REPORT_LINE} AS line FROM unflagged"

REQUEST_RESPONSES = f"""
WITH {_grouped_events_cte()},
checked AS (
    SELECT *, CASE
        WHEN request_kind IS NULL THEN 'missing'
        WHEN request_kind NOT IN ('count', 'changedir', 'all') THEN 'bad_kind'
        WHEN interval_text IS NULL THEN 'missing'
        WHEN NOT regexp_full_match(trim(interval_text, ' '), '[+-]?[0-9]{{1,9}}')
            THEN 'bad_interval'
        WHEN TRY_CAST(trim(interval_text, ' ') AS INT) = 0 THEN 'no_op'
        ELSE 'ok' END AS status
    FROM report_requests),
valid AS (
    SELECT request_id, request_kind, TRY_CAST(trim(interval_text, ' ') AS INT) AS interval_seconds
    FROM checked WHERE status = 'ok'),
counted AS (
    SELECT *, (SELECT count(*) FROM grouped WHERE gap_us < interval_seconds * 1000000::BIGINT) AS n
    FROM valid)
SELECT request_id, status, interval_seconds,
       CASE WHEN counted.request_kind = 'all' THEN (SELECT count(*) FROM call_event_set) - n
            ELSE n END AS result_count
FROM checked LEFT JOIN counted USING (request_id)
"""

REPORT_SIZES_AFTER_INGEST = f"""
WITH grown AS (
    SELECT {RECORD_COLUMNS} FROM call_events UNION ALL SELECT {RECORD_COLUMNS} FROM ({RECORDS_OF_NEW_CAPTURES})),
{_grouped_events_cte("grown")}
SELECT 'count' AS report, 1800 AS interval_seconds, count(*) AS calls FROM flagged
UNION ALL SELECT 'changedir', 1800, count(*) FROM flagged
UNION ALL SELECT 'all', 1800, count(*) FROM unflagged
"""

_BEFORE_AND_AFTER_LOAD_CTE = f"""
grown AS ({CALL_TABLE_AFTER_LOAD}), {calls("old_calls")}, {calls("new_calls", "grown")}"""

DAILY_REPEATS_AFTER_LOAD = f"""
WITH {_BEFORE_AND_AFTER_LOAD_CTE},
old_days AS (
    SELECT call_date, count(*) AS calls, count(*) FILTER (is_repeat) AS repeats
    FROM old_calls GROUP BY ALL),
new_days AS (
    SELECT call_date, count(*) AS calls, count(*) FILTER (is_repeat) AS repeats
    FROM new_calls GROUP BY ALL)
SELECT call_date, n.calls, n.repeats,
       coalesce(o.calls, 0) AS calls_before, coalesce(o.repeats, 0) AS repeats_before
FROM new_days n LEFT JOIN old_days o USING (call_date)
"""

REPEATS_ADDED_BY_LOAD = f"""
WITH {_BEFORE_AND_AFTER_LOAD_CTE},
added AS (
    SELECT {_EVENT_KEY_COLUMNS} FROM new_calls WHERE is_repeat
    EXCEPT SELECT {_EVENT_KEY_COLUMNS} FROM old_calls WHERE is_repeat)
SELECT {EVENT_COLUMNS}, true AS is_new FROM (SELECT * FROM added EXCEPT SELECT {_EVENT_KEY_COLUMNS} FROM old_calls)
UNION ALL
SELECT {EVENT_COLUMNS}, false FROM (SELECT * FROM added INTERSECT SELECT {_EVENT_KEY_COLUMNS} FROM old_calls)
"""
