"""DuckDB reference queries for the observed (non-estimated) columns of the model outputs."""

from ringback.defaults import CUTOFF_DATE
from ringback.functions.times import HOUR_US, WEEK_US, midnight_micros
from ringback.operators.sql import (
    INTERVAL_US,
    SIGNALS_CTE,
    SUBSCRIBER_ROWS,
    calls,
    probe,
)

_CUT_OFF_US = midnight_micros(CUTOFF_DATE)
_CALLS = f"""{calls("every_call", SUBSCRIBER_ROWS)},
    calls AS (SELECT * FROM every_call WHERE low_number <> high_number)"""

FOLLOWED_MOMENTS = f"""
WITH {_CALLS}
SELECT low_number, high_number, make_timestamp(us) AS ce_ts,
       coalesce(lead(us) OVER pair - us < {INTERVAL_US}, false) AS followed
FROM calls WHERE us >= {_CUT_OFF_US} GROUP BY low_number, high_number, us
WINDOW pair AS (PARTITION BY low_number, high_number ORDER BY us)
"""

ONE_WAY_PAIRS_AT_CUT_OFF = f"""
WITH {_CALLS},
ways AS (
    SELECT calling_number, called_number, min(us) AS first_us,
           count(*) FILTER (us < {_CUT_OFF_US}) AS calls_before
    FROM calls GROUP BY ALL)
SELECT own.* EXCLUDE (first_us),
       coalesce(back.first_us < {_CUT_OFF_US + WEEK_US}, false) AS called_back
FROM ways own LEFT JOIN ways back
    ON back.calling_number = own.called_number AND back.called_number = own.calling_number
WHERE own.calls_before > 0 AND coalesce(back.calls_before, 0) = 0
"""

CALLER_TRAITS = f"""
WITH {_CALLS},
spaced AS (
    SELECT *, us - lag(us) OVER (PARTITION BY calling_number, called_number ORDER BY us) AS since_us
    FROM calls)
SELECT calling_number, count(*) AS calls, count(DISTINCT called_number) AS callees,
       count(*) FILTER (since_us < {INTERVAL_US}) / count(*) AS redial_share,
       count(DISTINCT called_number) FILTER (reciprocal) / callees AS returned_share
FROM spaced GROUP BY calling_number
"""

PAIR_TRAITS = f"""
WITH {_CALLS}
SELECT low_number, high_number, count(*) AS calls,
       count(*) FILTER (is_repeat) / count(gap_us) AS repeat_share,
       count(*) FILTER (turned) / count(gap_us) AS turn_share
FROM calls WHERE reciprocal GROUP BY ALL
"""

HOURLY_PACKETS = f"""
WITH {SIGNALS_CTE}
SELECT {probe("source_file")} AS probe, us - us % {HOUR_US} AS us, count(*) AS packets
FROM signals WHERE us IS NOT NULL GROUP BY ALL
"""

PACKETS_IN_FORECAST_WEEK = f"""
WITH hourly AS ({HOURLY_PACKETS}),
hours AS (
    SELECT DISTINCT probe, {_CUT_OFF_US} + unnest(range(168)) * {HOUR_US} AS us
    FROM hourly WHERE us < {_CUT_OFF_US})
SELECT probe, make_timestamp(us) AS hour_start, coalesce(packets, 0) AS actual
FROM hours LEFT JOIN hourly USING (probe, us)
"""
