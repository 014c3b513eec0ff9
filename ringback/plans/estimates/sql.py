"""DuckDB reference queries that compute the exact results used to validate the estimates."""

from ringback.operators.sql import SUBSCRIBER_ROWS, calls

SORTED_GAPS_BY_HOUR = f"""
WITH {calls(table=SUBSCRIBER_ROWS)}
SELECT hour(make_timestamp(us)) AS hour_of_day, list(gap_us ORDER BY gap_us) AS gaps
FROM calls WHERE reciprocal AND gap_us IS NOT NULL GROUP BY ALL
"""

HEAVY_HITTERS = """
WITH known AS (
    SELECT calling_number AS a, called_number AS b FROM call_events
    WHERE calling_number IS NOT NULL AND called_number IS NOT NULL),
items AS (
    SELECT 'caller' AS kind, a AS item FROM known
    UNION ALL SELECT 'callee', b FROM known
    UNION ALL SELECT 'pair', least(a, b) || ',' || greatest(a, b) FROM known),
counted AS (
    SELECT kind, item, count(*) AS estimated_rows, (SELECT count(*) FROM known) AS total_rows
    FROM items GROUP BY kind, item)
SELECT * FROM counted WHERE estimated_rows * 1000 >= total_rows
"""
