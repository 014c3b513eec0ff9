"""DuckDB reference queries for the data quality jobs."""

from ringback.operators.sql import (
    CODE_ORDER,
    INTERVAL_US,
    RECORD_COLUMNS,
    calls,
    parse_micros_sql,
    normalize_number_sql,
    number_to_double_sql,
    parsed_lines_cte,
    probe,
    sum_of_squares_sql,
    strip_filler_sql,
)

_RAW_NUMBERS_CTE = f"""{parsed_lines_cte()},
    sides AS (
        SELECT file_path, f[2] AS raw, f[3] AS other, true AS placed FROM parsed WHERE good
        UNION ALL SELECT file_path, f[3], f[2], false FROM parsed WHERE good),
    raw_numbers AS (
        SELECT *, {normalize_number_sql("raw")} AS normal_number,
               CASE WHEN strlen({strip_filler_sql("raw")}) NOT IN (10, 11) THEN 'bad'
                    WHEN {normalize_number_sql("raw")} = {strip_filler_sql("raw")} THEN 'no_need'
                    ELSE 'normalized' END AS number_class
        FROM sides)"""

COUNTERS_BY_FILE = f"""
WITH {_RAW_NUMBERS_CTE},
line_counts AS (
    SELECT file_path, count(*) AS lines, count(*) FILTER (good) AS good_record,
           count(*) FILTER (len(f) = 6 AND NOT good) AS bad_record_too_short,
           count(*) FILTER (len(f) NOT IN (6, 7, 8)) AS bad_record_too_long,
           count(*) FILTER (len(f) = 7) AS dropped_7, count(*) FILTER (len(f) = 8) AS dropped_8
    FROM parsed GROUP BY ALL)
SELECT line_counts.*, count(*) FILTER (number_class = 'normalized') AS normalized_numbers,
       count(*) FILTER (number_class = 'no_need') AS no_need_normalization,
       count(*) FILTER (number_class = 'bad') AS bad_numbers
FROM line_counts LEFT JOIN raw_numbers USING (file_path) GROUP BY ALL
"""

QUARANTINED_LINES = f"""
WITH {parsed_lines_cte()}
SELECT file_path, line_no, line_text, len(f)::INT AS field_count,
       CASE WHEN good THEN 'bad_type' WHEN len(f) = 6 THEN 'too_short'
            WHEN len(f) IN (7, 8) THEN 'dropped_' || len(f) ELSE 'too_long' END AS reason
FROM parsed WHERE NOT good OR bad_field IS NOT NULL
"""

FILE_VALIDATION_RESULTS = f"""
WITH {parsed_lines_cte()}
SELECT file_path, count(*) FILTER (good) AS good_lines, count(bad_field) AS ill_typed_lines,
       count(bad_field) = 0 AS accepted,
       min(line_no) FILTER (bad_field IS NOT NULL) AS first_bad_line,
       arg_min(bad_field, line_no) FILTER (bad_field IS NOT NULL) AS first_bad_field,
       arg_min(f[bad_field], line_no) FILTER (bad_field IS NOT NULL) AS first_bad_value
FROM parsed GROUP BY file_path
"""

REPAIRED_LINES = f"""
WITH {parsed_lines_cte()},
seven AS (
    SELECT *, CASE len(f) WHEN 8 THEN f[1:2] || f[4:8] ELSE f END AS g
    FROM parsed WHERE len(f) IN (7, 8)),
six AS (SELECT *, g[1:3] || g[5:7] AS h FROM seven)
SELECT file_path, line_no, len(f)::INT AS field_count, NOT list_contains(h, '') AS recovered,
       CASE WHEN NOT list_contains(h, '') THEN
           concat_ws(',', h[1], {normalize_number_sql("h[2]")}, {normalize_number_sql("h[3]")}, h[4], h[5], h[6])
       END AS repaired_line
FROM six
"""

DAILY_GAIN_FROM_REPAIR = f"""
WITH repaired AS (SELECT repaired_line AS line_text FROM ({REPAIRED_LINES}) WHERE recovered),
sound AS (WITH {parsed_lines_cte()} SELECT {RECORD_COLUMNS} FROM parsed WHERE good AND bad_field IS NULL),
mended AS (
    WITH {parsed_lines_cte("repaired")} SELECT {RECORD_COLUMNS} FROM parsed WHERE good AND bad_field IS NULL),
together AS (SELECT * FROM sound UNION ALL SELECT * FROM mended),
{calls("old_calls", "sound")}, {calls("new_calls", "together")},
versions AS (
    SELECT call_date, is_repeat, -1 AS sign FROM old_calls
    UNION ALL SELECT call_date, is_repeat, 1 FROM new_calls)
SELECT call_date, count(*) FILTER (sign < 0) AS calls,
       count(*) FILTER (sign < 0 AND is_repeat) AS repeats, sum(sign)::BIGINT AS calls_gained,
       sum(sign * is_repeat::INT)::BIGINT AS repeats_gained
FROM versions GROUP BY ALL
"""

NUMBER_FORMAT_VARIANTS = f"""
WITH {_RAW_NUMBERS_CTE}
SELECT raw AS raw_number, normal_number, number_class,
       count(*) FILTER (placed) AS as_caller, count(*) FILTER (NOT placed) AS as_callee
FROM raw_numbers GROUP BY ALL
"""

NON_NUMERIC_NUMBERS = f"""
WITH numbers AS (
    SELECT calling_number AS phone_number FROM call_events
    UNION SELECT called_number FROM call_events),
mutual AS (
    SELECT calling_number, called_number FROM call_events WHERE calling_number <> called_number
    INTERSECT SELECT called_number, calling_number FROM call_events)
SELECT phone_number,
       (SELECT count(*) FROM call_events WHERE calling_number = phone_number) AS as_caller,
       (SELECT count(*) FROM call_events WHERE called_number = phone_number) AS as_callee,
       (SELECT count(*) FROM mutual WHERE calling_number = phone_number) AS reciprocal_contacts
FROM numbers WHERE phone_number IS NOT NULL AND {number_to_double_sql("phone_number")} IS NULL
"""

PLACEHOLDER_PAIRS = f"""
WITH {_RAW_NUMBERS_CTE},
mixed AS (
    SELECT normal_number AS phone_number, {strip_filler_sql("other")} AS unusable, placed FROM raw_numbers
    WHERE number_class <> 'bad' AND strlen({strip_filler_sql("other")}) NOT IN (10, 11)),
counted AS (
    SELECT phone_number,
           count(*) FILTER (placed) AS lines_out, count(*) FILTER (NOT placed) AS lines_in,
           count(DISTINCT unusable) FILTER (placed) AS unusable_callees,
           count(DISTINCT unusable) FILTER (NOT placed) AS unusable_callers,
           count(DISTINCT (unusable, placed)) - count(DISTINCT unusable) AS unusable_both
    FROM mixed GROUP BY ALL)
SELECT *, unusable_both = 0 AS false_pair FROM counted WHERE lines_out > 0 AND lines_in > 0
"""

COLLIDING_PAIRS = f"""
WITH {calls()},
keyed AS (
    SELECT *, {sum_of_squares_sql("low_number", "high_number")} AS group_num FROM calls WHERE reciprocal),
grouped AS (
    SELECT *, us - lag(us) OVER (PARTITION BY group_num
        ORDER BY us, calling_number, called_number, {CODE_ORDER}) AS group_gap_us
    FROM keyed WHERE group_num IS NOT NULL)
SELECT low_number, high_number, group_num, count(*) OVER (PARTITION BY group_num) AS pairs_in_group,
       count(*) AS calls, count(*) FILTER (is_repeat) AS repeats_alone,
       count(*) FILTER (group_gap_us < {INTERVAL_US}) AS repeats_in_group
FROM grouped GROUP BY low_number, high_number, group_num QUALIFY pairs_in_group > 1
"""

LOAD_STATUS_BY_FILE = f"""
WITH {parsed_lines_cte()},
stored AS (SELECT {RECORD_COLUMNS}, count(*) AS n FROM call_events GROUP BY ALL),
matched AS (
    SELECT file_path, good AND bad_field IS NULL AS is_record, n
    FROM parsed LEFT JOIN stored USING ({RECORD_COLUMNS})),
counted AS (
    SELECT file_path, count(*) FILTER (is_record) AS records,
           count(*) FILTER (is_record AND n > 0) AS found,
           count(*) FILTER (is_record AND n > 1) AS found_twice,
           (SELECT count(*) FROM load_ledger l WHERE l.file_path = m.file_path) AS ledger_rows
    FROM matched m GROUP BY file_path)
SELECT *, CASE WHEN ledger_rows > 0 AND found = records THEN 'complete'
               WHEN ledger_rows > 0 THEN 'missing_rows'
               WHEN found = records AND found > 0 THEN 'unrecorded' ELSE 'pending' END AS status
FROM counted
"""

DUPLICATE_FILES = """
WITH contents AS (
    SELECT file_path, list(line_text ORDER BY line_no) AS content,
           file_path IN (SELECT file_path FROM load_ledger) AS loaded
    FROM extract_lines GROUP BY file_path),
families AS (
    SELECT *, min(file_path) OVER same AS first_path, count(*) OVER same AS copies,
           count(*) FILTER (loaded) OVER same AS loaded_copies
    FROM contents WINDOW same AS (PARTITION BY content))
SELECT file_path, first_path, copies, len(content) AS lines, loaded_copies,
       NOT loaded AND (loaded_copies > 0 OR file_path <> first_path) AS would_double
FROM families WHERE copies > 1
"""

ARRIVAL_DELAYS = f"""
WITH {parsed_lines_cte()},
files AS (
    SELECT file_path, {probe("file_path")} AS probe, epoch_us(modified_at) AS arrival_us,
           min({parse_micros_sql("f[1]")}) AS first_us, max({parse_micros_sql("f[1]")}) AS last_us
    FROM parsed JOIN landing_files USING (file_path) GROUP BY ALL HAVING first_us IS NOT NULL)
SELECT file_path, probe, make_timestamp(first_us) AS first_ts, make_timestamp(last_us) AS last_ts,
       arrival_us - last_us AS delay_us,
       EXISTS (SELECT 1 FROM files rival WHERE rival.probe = own.probe
               AND rival.first_us > own.first_us AND rival.arrival_us < own.arrival_us) AS overtaken
FROM files own
"""
