"""DuckDB SQL for the expected output of the ingest jobs."""

from ringback.operators.sql import (
    ATTEMPT_LINE,
    IS_ATTEMPT,
    IS_CAPTURE,
    RECORD_COLUMNS,
    format_line_sql,
    loaded_records_cte,
    parsed_lines_cte,
)

_EXTRACT_PATH = "'/extracts/' || regexp_extract(source_file, '[^/]*$') || '.txt'"
_RELEASE_LINE = format_line_sql(
    "calling_party_digits",
    "called_party_digits",
    "called_bcd_num",
    "call_reference_number",
    "call_attempt_elapsed",
    "release_cause",
)

ATTEMPT_LINES = f"""
SELECT {_EXTRACT_PATH} AS file_path, frame_number, {ATTEMPT_LINE} AS line_text
FROM packets WHERE {IS_CAPTURE} AND {IS_ATTEMPT}
"""

RELEASE_LINES = f"""
SELECT {_EXTRACT_PATH} AS file_path, frame_number, {_RELEASE_LINE} AS line_text
FROM packets
WHERE {IS_CAPTURE} AND (list_has_all(event_type_bcsm, [2, 17])
    OR (list_has_all(event_type_bcsm, [2, 9]) AND list_contains(operation_local, 44)))
"""

RECORDS_OF_NEW_CAPTURES = f"""
WITH extracted AS ({ATTEMPT_LINES}), {loaded_records_cte("extracted")} SELECT * FROM pending
"""

CALL_TABLE_AFTER_LOAD = f"""
WITH {loaded_records_cte()}
SELECT {RECORD_COLUMNS} FROM call_events UNION ALL SELECT {RECORD_COLUMNS} FROM pending
"""

RECORDS_MISSING_FROM_CALL_TABLE = f"""
WITH {loaded_records_cte()}
SELECT {RECORD_COLUMNS}, min(file_path) AS file_path, count(*) AS lines
FROM accepted ANTI JOIN call_events USING ({RECORD_COLUMNS})
GROUP BY ALL
"""

LANDING_FILE_KINDS = """
WITH named AS (
    SELECT file_path, regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder,
           regexp_extract(file_path, '[^/]*$') AS file_name
    FROM landing_files),
sorted AS (
    SELECT *, CASE
        WHEN folder = '/captures' AND file_name LIKE '%.pcap' AND file_name NOT LIKE '.%'
            THEN 'capture'
        WHEN folder = '/extracts' AND file_name LIKE '.%' THEN 'marker'
        WHEN folder = '/extracts' AND file_name LIKE '%.txt' THEN 'extract'
        ELSE 'other' END AS kind
    FROM named),
targets AS (
    SELECT *, CASE kind WHEN 'extract' THEN file_name WHEN 'capture' THEN file_name || '.txt' END
        AS extract_name
    FROM sorted)
SELECT *, CASE WHEN extract_name IS NOT NULL THEN
    '/extracts/' || extract_name NOT IN (SELECT file_path FROM load_ledger)
    AND '/extracts/.' || extract_name NOT IN (SELECT file_path FROM landing_files) END AS pending
FROM targets
"""

LEDGER_WITH_MARKERS = """
WITH entries AS (
    SELECT file_path, loaded_at, 'ledger' AS origin FROM load_ledger
    UNION ALL
    SELECT '/extracts/' || file_path[12:], modified_at, 'marker' FROM landing_files
    WHERE regexp_full_match(file_path, '/extracts/[.][^/]+'))
SELECT file_path, make_timestamp(min(epoch_us(loaded_at))) AS loaded_at,
       CASE count(DISTINCT origin) WHEN 2 THEN 'both' ELSE min(origin) END AS origin,
       count(*) FILTER (origin = 'ledger') AS ledger_rows
FROM entries GROUP BY file_path
"""

EXTRACT_STATUSES = f"""
WITH {parsed_lines_cte()},
counted AS (
    SELECT file_path, count(*) FILTER (good) AS good_lines, count(bad_field) AS failing_lines
    FROM parsed GROUP BY ALL),
settled AS (
    SELECT file_path, good_lines, CASE
        WHEN file_path IN (SELECT file_path FROM load_ledger)
            OR '/extracts/.' || file_path[11:] IN (SELECT file_path FROM landing_files)
            THEN 'skipped'
        WHEN good_lines IS NULL THEN 'empty'
        WHEN failing_lines > 0 THEN 'rejected'
        ELSE 'loaded' END AS status
    FROM landing_files LEFT JOIN counted USING (file_path)
    WHERE regexp_full_match(file_path, '/extracts/[^./][^/]*[.]txt'))
SELECT file_path, status, CASE status WHEN 'loaded' THEN good_lines ELSE 0 END AS rows_appended,
       status IN ('empty', 'loaded') AS recorded
FROM settled
"""
