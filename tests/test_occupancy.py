"""Tests for hourly concurrent call load against hand-computed values."""

from ringback.plans.signalling.occupancy import concurrent_call_load
from tests.comparing import rows_of
from tests.tables import make_attempt


def test_concurrent_calls_by_hour(spark, make_tables):
    call_intervals = [
        ("ends as the next begins", 10, 20),
        ("retransmitted", 20, 40),
        ("retransmitted", 20, 40),
        ("first peak", 30.25, 30.5),
        ("equal peak", 30.75, 35),
        ("ends on the hour", 3000, 3600),
        ("no length", 4000, 4000),
        ("longest", 9000, 16200),
        ("released too late", 9000, 16200.5),
        ("begins on the hour", 14400, 14401),
    ]
    release_fields = {"operation_local": [44], "release_cause": ["80:90"]}
    packets = [
        make_attempt(
            "/captures/a.pcap",
            2 * index + frame_offset,
            ts,
            call_reference_number=[call_ref],
            **fields
        )
        for index, (call_ref, start, end) in enumerate(call_intervals)
        for frame_offset, ts, fields in ((1, start, {}), (2, end, release_fields))
    ]
    hourly_rows = sorted(
        rows_of(concurrent_call_load(spark, make_tables(packets=packets)))
    )
    assert [
        (hour_us / 1e6, calls, busy_us / 1e6, peak, peak_at_us / 1e6)
        for hour_us, calls, busy_us, peak, peak_at_us in hourly_rows
    ] == [
        (0, 5, 634.5, 2, 30.25),
        (7200, 1, 1800, 1, 9000),
        (10800, 1, 3600, 1, 10800),
        (14400, 2, 1801, 2, 14400),
    ]
