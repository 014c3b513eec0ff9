"""Input table schemas and column groups shared across jobs."""

# The misspellings ``idp_recieved`` and ``event_type_bscm`` match the existing call tables.
CODE_COLUMNS = ("event_type_bscm", "service_key", "ext_basic_service_code")
NUMBER_COLUMNS = ("calling_number", "called_number")
PAIR_COLUMNS = ("low_number", "high_number")
RECORD_COLUMNS = ("idp_recieved", *NUMBER_COLUMNS, *CODE_COLUMNS)
EVENT_COLUMNS = ("ce_ts", *NUMBER_COLUMNS, *CODE_COLUMNS)
FRAME_COLUMNS = ("source_file", "frame_number")

CODE_FIELDS = ", ".join(f"{code} smallint" for code in CODE_COLUMNS)
NUMBER_FIELDS = "calling_number string, called_number string"
PAIR_FIELDS = "low_number string, high_number string"
EVENT_FIELDS = f"ce_ts timestamp_ltz, {NUMBER_FIELDS}, {CODE_FIELDS}"

CALL_EVENTS_SCHEMA = f"idp_recieved double, {NUMBER_FIELDS}, {CODE_FIELDS}"
EXTRACT_LINES_SCHEMA = "file_path string, line_no bigint, line_text string"
INDEXED_LINES_SCHEMA = """
    file_path string, line_no bigint, byte_offset bigint, line_text string, breaks_file boolean
"""
PACKETS_SCHEMA = """
    source_file string,
    frame_number bigint,
    time_epoch string,
    calling_party_digits array<string>,
    called_bcd_num array<string>,
    event_type_bcsm array<int>,
    service_key array<int>,
    ext_basic_service_code array<string>,
    operation_local array<int>,
    event_type_sms array<int>,
    called_party_digits array<string>,
    call_reference_number array<string>,
    call_attempt_elapsed array<string>,
    release_cause array<string>
"""
LANDING_FILES_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp_ltz"
LOAD_LEDGER_SCHEMA = "file_path string, loaded_at timestamp_ltz"
REPORT_REQUESTS_SCHEMA = "request_id bigint, request_kind string, interval_text string"

TABLE_SCHEMAS = {
    "call_events": CALL_EVENTS_SCHEMA,
    "extract_lines": EXTRACT_LINES_SCHEMA,
    "packets": PACKETS_SCHEMA,
    "landing_files": LANDING_FILES_SCHEMA,
    "load_ledger": LOAD_LEDGER_SCHEMA,
    "report_requests": REPORT_REQUESTS_SCHEMA,
}
