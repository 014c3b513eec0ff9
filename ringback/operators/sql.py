"""DuckDB SQL fragments that mirror the operators' shared logic.

The ``sql`` module in each job package builds on these. The SQL is deliberately simple, using
self-joins and unsegmented windows, so that tests compare the jobs against an independent
reference implementation.
"""

CODE_COLUMNS = "event_type_bscm, service_key, ext_basic_service_code"
RECORD_COLUMNS = f"idp_recieved, calling_number, called_number, {CODE_COLUMNS}"
EVENT_COLUMNS = (
    f"make_timestamp(us) AS ce_ts, calling_number, called_number, {CODE_COLUMNS}"
)
CODE_ORDER = "event_type_bscm NULLS LAST, service_key NULLS LAST, ext_basic_service_code NULLS LAST"
INTERVAL_US = 1_800_000_000
RELEASE_TIMEOUT_US = 7_200_000_000
WHITESPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def strip_filler_sql(raw_number: str) -> str:
    """Return SQL that strips the trailing ``F`` filler from a raw phone number."""
    return f"regexp_replace({raw_number}, 'F$', '')"


def normalize_number_sql(raw_number: str) -> str:
    """Return SQL that normalizes a raw phone number."""
    number = strip_filler_sql(raw_number)
    return f"""CASE strlen({number}) WHEN 11 THEN regexp_replace({number}, '^8', '7')
        WHEN 10 THEN '7' || {number} ELSE '77777777777' END"""


def number_to_double_sql(number: str) -> str:
    """Return SQL that casts a stored phone number to a double, or null if not a valid bigint."""
    return f"""CASE WHEN regexp_full_match({number}, ' *[+-]?[0-9]+ *')
        THEN TRY_CAST(trim({number}) AS BIGINT)::DOUBLE END"""


def sum_of_squares_sql(first: str, second: str) -> str:
    """Return SQL for the sum-of-squares key of two phone numbers."""
    return f"({number_to_double_sql(first)} * {number_to_double_sql(first)} + {number_to_double_sql(second)} * {number_to_double_sql(second)})"


def parse_micros_sql(text: str) -> str:
    """Return SQL that parses a probe's epoch timestamp string into microseconds."""
    return rf"""CASE WHEN regexp_full_match({text}, '[0-9]{{1,10}}\.[0-9]+') THEN TRY_CAST(
        split_part({text}, '.', 1) || rpad(split_part({text}, '.', 2), 6, '0') AS BIGINT) END"""


def probe(path: str) -> str:
    """Return SQL that extracts the probe name from a file path."""
    return f"split_part(regexp_extract({path}, '[^/]*$'), '_', 1)"


def elements(field: str) -> str:
    """Return SQL for the non-null elements of a packet's list field."""
    return f"list_filter(coalesce({field}, []), lambda x: x IS NOT NULL)"


def format_line_sql(*fields: str) -> str:
    """Return SQL that formats a packet's timestamp and the given list fields as an extract line."""
    field_exprs = (
        f"coalesce(array_to_string({elements(field)}, ','), '')" for field in fields
    )
    return " || ',' || ".join(["time_epoch", *field_exprs])


def cause(raw_cause: str) -> str:
    """Return SQL that extracts the seven-bit code from a raw release cause."""
    hex_field = f"string_split({raw_cause}, ':')[2]"
    digits = f"regexp_replace(lower({hex_field}), '^0x', '')"
    return f"""CASE WHEN {hex_field} = '' THEN 0
        WHEN regexp_full_match({hex_field}, '(0[xX])?[0-9a-fA-F]+')
        THEN TRY_CAST('0x' || right({digits}, 4) AS INT) % 128 END"""


def events(name: str = "events", table: str = "call_events") -> str:
    """Return CTEs that deduplicate a call table, with the time in microseconds as ``us``."""
    return f"""
    {name}_rows AS (
        SELECT CASE WHEN idp_recieved >= 0 AND idp_recieved < 1e10 THEN whole::BIGINT
                   + (scaled - whole > 0.5 OR (scaled - whole = 0.5 AND whole % 2 = 1))::INT
               END AS us, calling_number, called_number, {CODE_COLUMNS}
        FROM (SELECT *, idp_recieved * 1e6 AS scaled, floor(idp_recieved * 1e6) AS whole
              FROM {table})),
    {name} AS (SELECT DISTINCT * FROM {name}_rows)"""


def calls(name: str = "calls", table: str = "call_events") -> str:
    """Return CTEs that compare each complete call event with the previous one for its pair."""
    return f"""{events(f"{name}_events", table)},
    {name}_paired AS (
        SELECT *, least(calling_number, called_number) AS low_number,
               greatest(calling_number, called_number) AS high_number,
               make_timestamp(us)::DATE AS call_date
        FROM {name}_events
        WHERE us IS NOT NULL AND calling_number IS NOT NULL AND called_number IS NOT NULL),
    {name}_gaps AS (
        SELECT *, row_number() OVER pair AS place, us - lag(us) OVER pair AS gap_us,
               calling_number <> lag(calling_number) OVER pair AS turned,
               calling_number <> called_number AND EXISTS (
                   SELECT 1 FROM {name}_paired back WHERE back.calling_number = c.called_number
                   AND back.called_number = c.calling_number) AS reciprocal
        FROM {name}_paired c
        WINDOW pair AS (
            PARTITION BY low_number, high_number ORDER BY us, calling_number, {CODE_ORDER})),
    {name} AS (
        SELECT *, coalesce(reciprocal AND gap_us < {INTERVAL_US}, false) AS is_repeat
        FROM {name}_gaps)"""


def parsed_lines_cte(table: str = "extract_lines") -> str:
    """Return CTEs for ``parsed``: each line's fields ``f``, ``good`` flag and typed values."""

    def parse_code_sql(field_index: int) -> str:
        text = f"trim(f[{field_index}], {WHITESPACE})"
        return f"""CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+')
            THEN TRY_CAST({text} AS SMALLINT) END"""

    seconds = f"trim(f[1], {WHITESPACE})"
    return rf"""
    fielded AS (SELECT *, string_split(trim(line_text, {WHITESPACE}), ',') AS f FROM {table}),
    typed AS (
        SELECT *, len(f) = 6 AND NOT list_contains(f, '') AS good,
               CASE WHEN isfinite(TRY_CAST({seconds} AS DOUBLE)) AND regexp_full_match(
                   {seconds}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               THEN TRY_CAST({seconds} AS DOUBLE) END AS idp_recieved,
               {normalize_number_sql("f[2]")} AS calling_number, {normalize_number_sql("f[3]")} AS called_number,
               {parse_code_sql(4)} AS event_type_bscm, {parse_code_sql(5)} AS service_key,
               {parse_code_sql(6)} AS ext_basic_service_code
        FROM fielded),
    parsed AS (
        SELECT *, CASE WHEN NOT good THEN NULL WHEN idp_recieved IS NULL THEN 1
                       WHEN event_type_bscm IS NULL THEN 4 WHEN service_key IS NULL THEN 5
                       WHEN ext_basic_service_code IS NULL THEN 6 END AS bad_field
        FROM typed)"""


def loaded_records_cte(table: str = "extract_lines") -> str:
    """Return CTEs for ``accepted`` (valid files' records) and ``pending`` (not in the ledger)."""
    return f"""{parsed_lines_cte(table)},
    accepted AS (
        SELECT file_path, {RECORD_COLUMNS} FROM parsed
        WHERE good AND file_path NOT IN (SELECT file_path FROM parsed WHERE bad_field IS NOT NULL)),
    pending AS (
        SELECT * FROM accepted WHERE file_path NOT IN (SELECT file_path FROM load_ledger))"""


SUBSCRIBER_ROWS = """(SELECT * FROM call_events
    WHERE calling_number <> '77777777777' AND called_number <> '77777777777')"""

IS_CAPTURE = r"regexp_full_match(source_file, '/captures/[^./][^/]*\.pcap')"

IS_ATTEMPT = f"""coalesce(list_contains(event_type_bcsm, 2) AND list_contains(service_key, 2)
    AND list_contains(operation_local, 0) AND len({elements("event_type_sms")}) = 0, false)"""

ATTEMPT_LINE = format_line_sql(
    "calling_party_digits",
    "called_bcd_num",
    "event_type_bcsm",
    "service_key",
    "ext_basic_service_code",
)

SIGNALS_CTE = f"""
    signals AS (
        SELECT source_file, frame_number, {parse_micros_sql("time_epoch")} AS us, {IS_ATTEMPT} AS is_attempt,
               {elements("call_reference_number")}[1] AS call_reference,
               {elements("release_cause")}[1] AS raw_cause,
               {elements("call_attempt_elapsed")}[1] AS raw_elapsed,
               {elements("calling_party_digits")}[1] AS raw_calling,
               {elements("called_bcd_num")}[1] AS raw_called
        FROM packets),
    attempts AS (SELECT * FROM signals WHERE us IS NOT NULL AND is_attempt),
    reports AS (SELECT * FROM signals WHERE us IS NOT NULL AND raw_cause IS NOT NULL)"""
