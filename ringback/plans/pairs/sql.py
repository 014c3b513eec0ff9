"""DuckDB reference queries for the pair analyses."""

from ringback.operators.sql import (
    CODE_ORDER,
    EVENT_COLUMNS,
    INTERVAL_US,
    SUBSCRIBER_ROWS,
    calls,
)

_RUNS_CTE = f"""{calls()},
    runs AS (
        SELECT *, count(*) FILTER (gap_us IS NULL OR gap_us >= {INTERVAL_US})
            OVER (PARTITION BY low_number, high_number ORDER BY place) AS run
        FROM calls)"""

FLAGS_BY_PAIR = f"""
WITH {calls()}
SELECT {EVENT_COLUMNS}, low_number, high_number, gap_us, gap_us < {INTERVAL_US} AS deny_period
FROM calls WHERE reciprocal
"""

DIRECTION_CHANGES = f"""
WITH {calls()}
SELECT {EVENT_COLUMNS}, make_timestamp(us - gap_us) AS previous_ts, gap_us
FROM calls WHERE turned AND gap_us < {INTERVAL_US}
"""

REPEATS_WITH_LAST_REVERSE_CALL = f"""
WITH {calls()},
matched AS (
    SELECT own.*, back.us AS reverse_us
    FROM (SELECT * FROM calls WHERE is_repeat) own ASOF LEFT JOIN calls back
        ON back.calling_number = own.called_number AND back.called_number = own.calling_number
        AND own.us >= back.us)
SELECT {EVENT_COLUMNS}, make_timestamp(reverse_us) AS last_reverse_ts, reverse_us IS NOT NULL AS known,
       coalesce(us - reverse_us <= 604800000000, false) AS known_recently
FROM matched
"""

DENY_PERIODS = f"""
WITH {calls()},
chains AS (
    SELECT low_number, high_number, list_reduce(
        list([us] ORDER BY us),
        lambda kept, next: CASE WHEN next[1] - kept[-1] >= {INTERVAL_US}
                                THEN kept || next ELSE kept END) AS starts
    FROM calls WHERE reciprocal GROUP BY ALL),
periods AS (SELECT low_number, high_number, unnest(starts) AS start_us FROM chains)
SELECT {EVENT_COLUMNS},
       place = min(place) OVER (PARTITION BY c.low_number, c.high_number, start_us) AS allowed,
       make_timestamp(start_us) AS period_start
FROM calls c ASOF JOIN periods p
    ON p.low_number = c.low_number AND p.high_number = c.high_number AND c.us >= p.start_us
"""

BURSTS = f"""
WITH {_RUNS_CTE}
SELECT low_number, high_number,
       make_timestamp(min(us)) AS start_ts, make_timestamp(max(us)) AS end_ts,
       arg_min(calling_number, place) AS opener, arg_max(calling_number, place) AS closer,
       count(*) AS calls, count(*) FILTER (turned AND is_repeat) AS turns
FROM runs WHERE reciprocal GROUP BY low_number, high_number, run HAVING count(*) > 1
"""

ONE_WAY_REDIALS = f"""
WITH {_RUNS_CTE},
sized AS (
    SELECT *, count(*) OVER (PARTITION BY low_number, high_number, run) AS run_length
    FROM runs WHERE NOT reciprocal AND low_number <> high_number)
SELECT calling_number, called_number, count(*) AS calls,
       count(*) FILTER (gap_us < {INTERVAL_US}) AS redials,
       min(gap_us) AS shortest_gap_us, max(run_length) AS longest_run
FROM sized GROUP BY ALL HAVING redials > 0
"""

CALLBACK_DELAYS = f"""
WITH {calls()},
tries AS (
    SELECT calling_number, called_number, us, row_number()
        OVER (PARTITION BY calling_number, called_number ORDER BY us DESC) AS from_end
    FROM calls WHERE low_number <> high_number GROUP BY calling_number, called_number, us),
answered AS (
    SELECT own.*, back.us AS callback_us FROM tries own ASOF LEFT JOIN tries back
        ON back.calling_number = own.called_number AND back.called_number = own.calling_number
        AND own.us < back.us)
SELECT own.calling_number, own.called_number, make_timestamp(own.us) AS ce_ts,
       make_timestamp(callback_us) AS callback_ts, callback_us - own.us AS delay_us,
       own.from_end - 1 - coalesce(beyond.from_end, 0) AS tries_until_callback
FROM answered own ASOF LEFT JOIN tries beyond
    ON beyond.calling_number = own.calling_number AND beyond.called_number = own.called_number
    AND own.callback_us <= beyond.us
"""

REPEATS_BY_INTERVAL = f"""
WITH {calls()},
candidates AS (
    SELECT unnest([1, 10, 60, 300, 900, 1800, 3600, 21600, 86400]) AS interval_seconds),
mutual AS (SELECT * FROM calls WHERE reciprocal)
SELECT interval_seconds, (SELECT count(*) FROM mutual) AS reciprocal_calls, count(us) AS repeats,
       count(DISTINCT (low_number, high_number)) FILTER (us IS NOT NULL) AS pairs,
       count(DISTINCT calling_number) AS callers, count(*) FILTER (turned) AS turned
FROM candidates LEFT JOIN mutual ON gap_us < interval_seconds * 1000000::BIGINT
GROUP BY interval_seconds
"""

REPEAT_SHARES = f"""
WITH {calls()}
SELECT CASE grouping(call_date, ext_basic_service_code)
           WHEN 0 THEN 'service' WHEN 1 THEN 'day' ELSE 'total' END AS level,
       call_date, ext_basic_service_code, count(*) AS calls,
       count(*) FILTER (reciprocal) AS reciprocal_calls, count(*) FILTER (is_repeat) AS repeats,
       count(*) FILTER (is_repeat) / count(*) AS repeat_share
FROM calls GROUP BY ROLLUP (call_date, ext_basic_service_code) HAVING count(*) > 0
"""

TOP_PAIRS_BY_DAY = f"""
WITH {calls(table=SUBSCRIBER_ROWS)},
pair_days AS (
    SELECT call_date, low_number, high_number, count(*) AS calls,
           count(*) FILTER (is_repeat) AS repeats
    FROM calls GROUP BY ALL HAVING repeats > 0)
SELECT call_date, row_number() OVER (
           PARTITION BY call_date ORDER BY repeats DESC, low_number, high_number)::INT AS place,
       low_number, high_number, calls, repeats
FROM pair_days QUALIFY place <= 10
"""

DAILY_REPEATS_WITHOUT_ECHOES = f"""
WITH {calls()},
sighted AS (
    SELECT *, coalesce(us - lag(us) OVER (PARTITION BY calling_number, called_number
        ORDER BY us, {CODE_ORDER}) < 1000000, false) AS echo
    FROM calls),
cleaned AS (
    SELECT *, us - lag(us) OVER (PARTITION BY low_number, high_number, echo ORDER BY us) AS clean_us
    FROM sighted)
SELECT call_date, count(*) AS calls, count(*) FILTER (echo) AS echoes,
       count(*) FILTER (is_repeat) AS repeats,
       count(*) FILTER (reciprocal AND NOT echo AND clean_us < {INTERVAL_US}) AS clean_repeats
FROM cleaned GROUP BY ALL
"""

PAIR_SUMMARIES = f"""
WITH {calls()}
SELECT low_number, high_number,
       count(*) FILTER (calling_number = low_number) AS calls_from_low,
       count(*) FILTER (calling_number = high_number) AS calls_from_high,
       count(*) FILTER (is_repeat) AS repeats, count(*) FILTER (turned) AS turns,
       count(DISTINCT call_date) AS active_days,
       list(gap_us ORDER BY gap_us NULLS LAST)[count(*) // 2] AS median_gap_us
FROM calls WHERE reciprocal GROUP BY ALL
"""

SUBSCRIBER_PROFILES = f"""
WITH {calls()},
sides AS (
    SELECT calling_number AS phone_number, called_number AS other, us, reciprocal, is_repeat,
           CASE WHEN low_number = high_number THEN 'self' ELSE 'out' END AS role
    FROM calls
    UNION ALL
    SELECT called_number, calling_number, us, reciprocal, false, 'in'
    FROM calls WHERE low_number <> high_number)
SELECT phone_number, count(*) FILTER (role = 'self') AS self_calls,
       count(*) FILTER (role = 'out') AS calls_out, count(*) FILTER (role = 'in') AS calls_in,
       count(DISTINCT other) FILTER (role = 'out') AS callees,
       count(DISTINCT other) FILTER (role = 'in') AS callers,
       count(DISTINCT other) FILTER (reciprocal) AS reciprocal_contacts,
       count(*) FILTER (is_repeat) AS repeats_placed,
       make_timestamp(min(us)) AS first_ts, make_timestamp(max(us)) AS last_ts
FROM sides GROUP BY ALL
"""

RELAYS = f"""
WITH {calls(table=SUBSCRIBER_ROWS)},
tries AS (
    SELECT DISTINCT calling_number, called_number, us FROM calls_paired
    WHERE low_number <> high_number),
placed AS (SELECT calling_number, us, min(called_number) AS called_number FROM tries GROUP BY ALL)
SELECT got.called_number AS phone_number, count(*) AS received,
       count(*) FILTER (onward.us - got.us < 60000000
                        AND onward.called_number <> got.calling_number) AS relayed,
       relayed / received AS relayed_share
FROM tries got ASOF LEFT JOIN placed onward
    ON onward.calling_number = got.called_number AND got.us < onward.us
GROUP BY got.called_number HAVING relayed > 0
"""

WEEKLY_CHURN = f"""
WITH {calls()},
weeks AS (
    SELECT low_number, high_number, date_trunc('week', call_date)::DATE AS week_start, count(*) AS n
    FROM calls WHERE is_repeat GROUP BY ALL),
classed AS (
    SELECT *, week_start - (
        SELECT max(old.week_start) FROM weeks old WHERE old.week_start < own.week_start
        AND old.low_number = own.low_number AND old.high_number = own.high_number) AS days
    FROM weeks own)
SELECT week_start, count(*) FILTER (days IS NULL) AS new_pairs,
       count(*) FILTER (days = 7) AS continuing_pairs,
       count(*) FILTER (days > 7) AS returning_pairs, sum(n)::BIGINT AS repeats,
       coalesce(sum(n) FILTER (days = 7), 0)::BIGINT AS repeats_of_continuing
FROM classed GROUP BY ALL
"""
