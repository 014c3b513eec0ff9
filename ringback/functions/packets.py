"""Predicates and field accessors for decoded packets.

A frame can carry several messages, so each field is an array with one element per occurrence. Null
arrays are treated as empty and null elements are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_max,
    array_size,
    coalesce,
    concat_ws,
    conv,
    get,
    lit,
    regexp_extract,
    right,
    split,
    when,
)

from ringback.functions.lines import SEPARATOR

# Signalling codes for call events, the monitored network service and operations.
EVENT_OUTGOING_CALL = 2
EVENT_CALLER_SIDE_ENDED = 9
EVENT_CALLED_SIDE_ENDED = 17
WATCHED_SERVICE = 2
OPERATION_ATTEMPT = 0
OPERATION_REPORT = 44

# Fields of the two extract layouts, in output order.
ATTEMPT_FIELDS = (
    "time_epoch",
    "calling_party_digits",
    "called_bcd_num",
    "event_type_bcsm",
    "service_key",
    "ext_basic_service_code",
)
RELEASE_FIELDS = (
    "time_epoch",
    "calling_party_digits",
    "called_party_digits",
    "called_bcd_num",
    "call_reference_number",
    "call_attempt_elapsed",
    "release_cause",
)

_CAUSE_CODES = 128
_HEX_PATTERN = r"\A(?:0[xX])?([0-9a-fA-F]+)\z"


def field_contains(name: str, value: int) -> Column:
    """Check whether a field contains ``value``; never null."""
    return array_contains(name, value).eqNullSafe(True)


def is_present(name: str) -> Column:
    """Check whether a field has at least one non-null value; never null."""
    return array_max(name).isNotNull()


def occurrences(name: str) -> Column:
    """Count the non-null values of a field; never null."""
    return coalesce(array_size(array_compact(name)), lit(0))


def first_text_value(name: str) -> Column:
    """Return the first non-null value of a string field, or null if there is none."""
    # Unlike array_compact, array_except does not break whole-stage code generation.
    non_null_values = array_except(name, array(lit(None).cast("string")))
    return coalesce(get(name, 0), get(non_null_values, 0))


def field_text(name: str) -> Column:
    """Format a field for an extract by joining its values with commas."""
    return concat_ws(SEPARATOR, name)


def format_extract_line(field_names: Sequence[str]) -> Column:
    """Format a packet as an extract line. Repeated values add fields; missing fields are empty."""
    return concat_ws(SEPARATOR, *map(field_text, field_names))


def attempt_rejection_rules() -> dict[str, Column]:
    """Return the predicates that rule out a call attempt, keyed by reason in evaluation order."""
    return {
        "wrong_event": ~field_contains("event_type_bcsm", EVENT_OUTGOING_CALL),
        "wrong_service": ~field_contains("service_key", WATCHED_SERVICE),
        "wrong_operation": ~field_contains("operation_local", OPERATION_ATTEMPT),
        "short_message": is_present("event_type_sms"),
    }


def is_attempt() -> Column:
    """Check whether a packet starts an outgoing voice call on the monitored service."""
    is_valid = lit(True)
    for is_rejected in attempt_rejection_rules().values():
        is_valid &= ~is_rejected
    return is_valid


def is_call_ending() -> Column:
    """Check whether a packet ends an outgoing call. Caller-side events need a report operation."""
    has_report = field_contains("operation_local", OPERATION_REPORT)
    caller_ended = (
        field_contains("event_type_bcsm", EVENT_CALLER_SIDE_ENDED) & has_report
    )
    callee_ended = field_contains("event_type_bcsm", EVENT_CALLED_SIDE_ENDED)
    return field_contains("event_type_bcsm", EVENT_OUTGOING_CALL) & (
        callee_ended | caller_ended
    )


def is_report() -> Column:
    """Check whether a packet contains a release cause."""
    return is_present("release_cause")


def extract_cause_hex(raw_cause: Column) -> Column:
    """Extract the hex part of a ``prefix:hex`` release cause; null if there is no colon."""
    return get(split(raw_cause, ":", 3), 1)


def cause_code(raw_cause: Column) -> Column:
    """Parse the 7-bit release cause code; 0 if the hex part is empty, null if it is malformed."""
    hex_part = extract_cause_hex(raw_cause)
    # Only the last byte is needed, and converting just that byte avoids overflow.
    last_byte = right(regexp_extract(hex_part, _HEX_PATTERN, 1), lit(2))
    return when(hex_part == "", 0).otherwise(
        conv(last_byte, 16, 10).cast("int") % _CAUSE_CODES
    )
