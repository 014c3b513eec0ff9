"""Test jobs on small synthetic datasets against hand-computed results.

The inputs cover boundary cases: gaps of exactly 1800 and 7200 seconds, ties and nulls.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime

import pytest

from ringback.cli import find_jobs
from ringback.functions.numbers import PLACEHOLDER_NUMBER
from tests.comparing import assert_same_rows, rows_of
from tests.tables import make_attempt, make_call, extract, number, write_tables

DAY = 86400
WEEK = 7 * 86400
FIRST_DAY = date(1970, 1, 1)
FILE = "/extracts/p_1.txt"
CAPTURE = "/captures/p_1.pcap"


def to_micros(seconds):
    return round(seconds * 1e6)


def make_call_row(seconds, caller, callee):
    return (seconds, caller, callee, 2, 2, 17)


def make_event_row(seconds, caller, callee):
    return make_call_row(to_micros(seconds), caller, callee)


def report(frame_number, seconds, call_reference, causes, elapsed):
    release_fields = {
        "release_cause": causes,
        "call_attempt_elapsed": [elapsed],
        "operation_local": [44],
    }
    return make_attempt(
        CAPTURE,
        frame_number,
        seconds,
        call_reference_number=call_reference,
        **release_fields
    )


def make_file_metadata_row(path, seconds=0):
    return (path, 1, datetime.fromtimestamp(seconds, UTC))


# Five ordered calls for a reciprocal pair, five for a one-way pair, and rows the pair jobs exclude.
PAIR_CALLS = [
    (100, *"12"),
    (100.5, *"12"),
    (1900.5, *"21"),
    (2000, *"12"),
    (2000, *"21"),
]
ONE_WAY_TIMES = (10, 20, 1820, 1825, 1830)
E1, E2, E3, E4, E5 = (make_event_row(*row) for row in PAIR_CALLS)
CONVERSATION_TABLES = {
    "call_events": [
        *(make_call_row(*row) for row in reversed(PAIR_CALLS)),
        *(make_call_row(ts, *"34") for ts in ONE_WAY_TIMES),
        make_call_row(3600, *"55"),
        make_call_row(100, *"12"),
        make_call_row(None, *"43"),
        make_call_row(50, None, "2"),
    ]
}
CONVERSATION_RESULTS = {
    "flag_repeats_by_pair": [
        (*E1, *"12", None, None),
        (*E2, *"12", to_micros(0.5), True),
        (*E3, *"12", to_micros(1800), False),
        (*E4, *"12", to_micros(99.5), True),
        (*E5, *"12", 0, True),
    ],
    "direction_changes": [
        (*E4, to_micros(1900.5), to_micros(99.5)),
        (*E5, to_micros(2000), 0),
    ],
    "repeats_known_at_call_time": [
        (*E2, None, False, False),
        (*E4, to_micros(2000), True, True),
        (*E5, to_micros(2000), True, True),
    ],
    "enforce_deny_period": [
        (*E1, True, to_micros(100)),
        (*E2, False, to_micros(100)),
        (*E3, True, to_micros(1900.5)),
        (*E4, False, to_micros(1900.5)),
        (*E5, False, to_micros(1900.5)),
    ],
    "call_bursts": [
        (*"12", to_micros(100), to_micros(100.5), *"11", 2, 0),
        (*"12", to_micros(1900.5), to_micros(2000), *"22", 3, 2),
    ],
    "one_way_redials": [(*"34", 5, 3, to_micros(5), 3)],
    "callback_delays": [
        (*"12", to_micros(100), to_micros(1900.5), to_micros(1800.5), 1),
        (*"12", to_micros(100.5), to_micros(1900.5), to_micros(1800), 0),
        (*"21", to_micros(1900.5), to_micros(2000), to_micros(99.5), 0),
        (*"12", to_micros(2000), None, None, 0),
        (*"21", to_micros(2000), None, None, 0),
        *(
            (*"34", to_micros(ts), None, None, 4 - n)
            for n, ts in enumerate(ONE_WAY_TIMES)
        ),
    ],
    "repeat_interval_sweep": [
        *((interval, 5, 2, 1, 2, 1) for interval in (1, 10, 60)),
        *((interval, 5, 3, 1, 2, 2) for interval in (300, 900, 1800)),
        *((interval, 5, 4, 1, 2, 3) for interval in (3600, 21600, 86400)),
    ],
    "repeat_share_by_service": [
        ("service", FIRST_DAY, 17, 11, 5, 3, 3 / 11),
        ("day", FIRST_DAY, None, 11, 5, 3, 3 / 11),
        ("total", None, None, 11, 5, 3, 3 / 11),
    ],
    "top_repeat_pairs": [(FIRST_DAY, 1, *"12", 5, 3)],
    "repeats_without_echoes": [(FIRST_DAY, 11, 1, 3, 2)],
    "reciprocal_pair_summary": [(*"12", 3, 2, 3, 3, 1, to_micros(0.5))],
    "subscriber_profiles": [
        ("1", 0, 3, 2, 1, 1, 1, 2, to_micros(100), to_micros(2000)),
        ("2", 0, 2, 3, 1, 1, 1, 1, to_micros(100), to_micros(2000)),
        ("3", 0, 5, 0, 1, 0, 0, 0, to_micros(10), to_micros(1830)),
        ("4", 0, 0, 5, 0, 1, 0, 0, to_micros(10), to_micros(1830)),
        ("5", 1, 0, 0, 0, 0, 0, 0, to_micros(3600), to_micros(3600)),
    ],
    "upsert_pair_state": [
        (*"12", 3, 2, to_micros(100), to_micros(2000), 3),
        (*"34", 5, 0, to_micros(10), to_micros(1830), 0),
    ],
    "call_table_statistics": [
        ("idp_recieved", 14, 1, 10, 3600, None, None, 2, 11),
        ("calling_number", 14, 1, None, None, "1", "5", 5, 5),
        ("called_number", 14, 0, None, None, "1", "5", 5, 5),
        ("event_type_bscm", 14, 0, 2, 2, None, None, 14, 1),
        ("service_key", 14, 0, 2, 2, None, None, 14, 1),
        ("ext_basic_service_code", 14, 0, 17, 17, None, None, 14, 1),
    ],
    "stream_hourly_calls": [(0, 10, 3, 0, 0), (to_micros(3600), 1, 1, 1, 0)],
    "stream_reciprocal_pairs": [(*"12", "1", to_micros(100), to_micros(1900.5))],
}

# Two components: a triangle with a leaf, and one edge. One-way and placeholder calls don't link them.
EDGES = [
    "ab",
    "bc",
    "ac",
    "cd",
    "ef",
    ("a", PLACEHOLDER_NUMBER),
    ("e", PLACEHOLDER_NUMBER),
]
RECIPROCAL_CALLS = [
    make_call_row(None, *edge[::direction]) for edge in EDGES for direction in (1, -1)
]
GRAPH_TABLES = {"call_events": [*RECIPROCAL_CALLS, make_call_row(1, *"ae")]}
GRAPH_RESULTS = {
    "reciprocal_circles": [
        *((n, "a", 4, 4) for n in "abcd"),
        *((n, "e", 2, 1) for n in "ef"),
    ],
    "reciprocal_communities": [
        *((n, "a", 4) for n in "abcd"),
        *((n, "e", 2) for n in "ef"),
    ],
    "pair_shared_contacts": [
        (*"ab", 2, 2, 1, 1),
        (*"ac", 2, 3, 1, 0.5),
        (*"bc", 2, 3, 1, 0.5),
        (*"cd", 3, 1, 0, 0),
        (*"ef", 1, 1, 0, 0),
    ],
}

RAW_LINES = {
    1: "10.0,9160000001F,89160000002,2,2,17\r",
    2: "3600.0,79160000001,112,2,2,17",
    3: "20.0,900F,79160000001,2,32768,x",
    4: "30.0,,1,2,2,17",
    5: "",
    6: "40.0,79160000002,79160000001,12,2,2,17",
    7: "50.0,1,2,,12,2,2,17",
}
LINE_TABLES = {
    "extract_lines": extract(FILE, *RAW_LINES.values()),
    "call_events": [make_call(10, 1, 2)] * 2,
    "load_ledger": [(FILE, None)],
}
LINE_RESULTS = {
    "ingest_counters": [(FILE, 7, 3, 1, 1, 1, 1, 2, 2, 2)],
    "quarantine_lines": [
        (FILE, 3, RAW_LINES[3], 6, "bad_type"),
        (FILE, 4, RAW_LINES[4], 6, "too_short"),
        (FILE, 5, RAW_LINES[5], 1, "too_long"),
        (FILE, 6, RAW_LINES[6], 7, "dropped_7"),
        (FILE, 7, RAW_LINES[7], 8, "dropped_8"),
    ],
    "validate_extract_files": [(FILE, 3, 1, False, 3, 5, "32768")],
    "repair_wide_lines": [
        (FILE, 6, 7, True, "40.0,79160000002,79160000001,2,2,17"),
        (FILE, 7, 8, False, None),
    ],
    "repeats_gained_by_repair": [(FIRST_DAY, 2, 0, 1, 1)],
    "normalize_numbers": [
        ("9160000001F", number(1), "normalized", 1, 0),
        ("89160000002", number(2), "normalized", 0, 1),
        (number(1), number(1), "no_need", 1, 1),
        ("112", PLACEHOLDER_NUMBER, "bad", 0, 1),
        ("900F", PLACEHOLDER_NUMBER, "bad", 1, 0),
    ],
    "placeholder_false_pairs": [(number(1), 1, 1, 1, 1, 0, True)],
    "reconcile_loads": [(FILE, 2, 1, 1, 1, "missing_rows")],
    "stream_line_quality": [
        ("p", 0, 5, 2, 1, 2, 0, 1),
        ("p", to_micros(3600), 1, 1, 0, 0, 0, 1),
        ("p", None, 1, 0, 0, 0, 1, 0),
    ],
}

SIGNALLING_TABLES = {
    "packets": [
        make_attempt(CAPTURE, 1, 100, call_reference_number=["a"]),
        report(2, 7300, ["a"], ["80:90"], "2"),
        make_attempt(CAPTURE, 3, 200, call_reference_number=["b"]),
        report(4, 7400.000001, ["b"], ["80:"], "1234567"),
        make_attempt(CAPTURE, 5, 9100),
        report(6, 10900, None, [None, "zz"], "1.5"),
    ]
}
SIGNALLING_RESULTS = {
    "call_outcomes": [
        (CAPTURE, 1, "a", to_micros(100), to_micros(7300), 16),
        (CAPTURE, 3, "b", to_micros(200), None, None),
        (CAPTURE, 5, None, to_micros(9100), None, None),
    ],
    "stream_unreleased_calls": [(CAPTURE, 3, "b", to_micros(200))],
    "decode_release_causes": [
        (CAPTURE, 2, 1, "80:90", 16, "ok"),
        (CAPTURE, 4, 1, "80:", 0, "empty"),
        (CAPTURE, 6, 2, "zz", None, "rejected"),
    ],
    "redials_by_release_cause": [(16, 1, 0), (0, 1, 1), (-1, 1, 0)],
    "ringing_by_release_cause": [
        (16, 1, 1, 1, 2, 2),
        (0, 1, 1, 0, 1234567, 1234567),
        (-1, 1, 1, 1, 1.5, 1.5),
    ],
    "orphan_release_reports": [("p", FIRST_DAY, 3, 1, 1)],
    "probe_silences": [
        ("p", to_micros(200), to_micros(7300), to_micros(7100)),
        ("p", to_micros(9100), to_micros(10900), to_micros(1800)),
    ],
}

# Each packet built from these values fails one more filter check than the next.
INVALID_FIELD_VALUES = [
    ("event_type_bcsm", None),
    ("service_key", [3]),
    ("operation_local", [None]),
    ("event_type_sms", [1]),
    ("called_bcd_num", ["1", "1"]),
    ("calling_party_digits", [""]),
]

# One call per minute for three days with a four-hour outage, plus two outliers and a sparse service.
STEADY_CALL_TIMES = [
    ts for ts in range(100 * DAY, 103 * DAY, 60) if not 0 < ts - 101.5 * DAY < 4 * 3600
]
OUTAGE_CALLS = [
    *(make_call_row(ts, *"12") for ts in (1, 2, *STEADY_CALL_TIMES)),
    *((ts, *"12", 2, 9, 17) for ts in (0, 1800)),
]

EXAMPLES = {
    **{
        name: (CONVERSATION_TABLES, rows) for name, rows in CONVERSATION_RESULTS.items()
    },
    **{name: (GRAPH_TABLES, rows) for name, rows in GRAPH_RESULTS.items()},
    **{name: (LINE_TABLES, rows) for name, rows in LINE_RESULTS.items()},
    **{name: (SIGNALLING_TABLES, rows) for name, rows in SIGNALLING_RESULTS.items()},
    "call_table_outages": (
        {"call_events": OUTAGE_CALLS},
        [
            (
                2,
                to_micros(101.5 * DAY),
                to_micros(101.5 * DAY + 4 * 3600),
                to_micros(4 * 3600),
                240,
            ),
            (2, to_micros(2), to_micros(100 * DAY), to_micros(100 * DAY - 2), 0),
            (9, 0, to_micros(1800), to_micros(1800), 0),
        ],
    ),
    "relayed_calls": (
        {
            "call_events": [
                make_call_row(ts, *parties)
                for ts, parties in zip(
                    (0, 59, 1000, 1060, 2000, 2001), "ar rb ar rb ar ra".split()
                )
            ]
        },
        [("r", 3, 1, 1 / 3)],
    ),
    "weekly_repeat_pair_turnover": (
        {
            "call_events": [
                make_call_row(4 * DAY + week * WEEK + offset, *parties)
                for week in (0, 1, 3)
                for offset, parties in ((-1, "12"), (0, "21"))
            ]
        },
        [
            (date(1970, 1, 5), 1, 0, 0, 1, 0),
            (date(1970, 1, 12), 0, 1, 0, 1, 1),
            (date(1970, 1, 26), 0, 0, 1, 1, 0),
        ],
    ),
    "retransmitted_frames": (
        {
            "packets": [
                *(make_attempt(CAPTURE, frame_number, 5) for frame_number in (1, 2, 3)),
                make_attempt(CAPTURE, 4, 5, service_key=[3]),
                make_attempt("/captures/p_2.pcap", 1, 5),
                make_attempt("/captures/q_1.pcap", 1, 5),
            ]
        },
        [("p", FIRST_DAY, 5, 2, 1), ("q", FIRST_DAY, 1, 0, 0)],
    ),
    "packet_filter_funnel": (
        {
            "packets": [
                make_attempt(CAPTURE, n, 1, **dict(INVALID_FIELD_VALUES[n:]))
                for n in range(8)
            ]
        },
        [(CAPTURE, 8, 1, 1, 1, 1, 1, 1, 2)],
    ),
    "stream_ingest_packets": (
        {
            "packets": [
                make_attempt(CAPTURE, 1, 1),
                make_attempt(CAPTURE, 2, 2, called_bcd_num=[]),
                make_attempt(CAPTURE, 3, 3, ext_basic_service_code=["0x11"]),
            ]
        },
        [
            (CAPTURE, 1, "loaded", *make_call(1, 1, 2)),
            (CAPTURE, 2, "bad_shape", *[None] * 6),
            (CAPTURE, 3, "bad_type", *[None] * 6),
        ],
    ),
    "group_key_collisions": (
        {
            "call_events": [
                make_call_row(0, *"18"),
                make_call_row(900, *"47"),
                make_call_row(1800, *"81"),
                make_call_row(3600, *"74"),
            ]
        },
        [(*"18", 65, 2, 2, 0, 1), (*"47", 65, 2, 2, 0, 1)],
    ),
    "rank_called_numbers": (
        {
            "call_events": [
                make_call_row(1, *"xy"),
                make_call_row(2, *"xy"),
                make_call_row(3, *"yy"),
            ]
        },
        [("x", 0, 0.5 / 1.425), ("y", 1, 0.925 / 1.425)],
    ),
    "approx_heavy_numbers": (
        {
            "call_events": [
                make_call_row(None, *"21"),
                make_call_row(None, *"21"),
                make_call_row(1, None, "1"),
            ]
        },
        [("caller", "2", 2, 2), ("callee", "1", 2, 2), ("pair", "1,2", 2, 2)],
    ),
    "stream_caller_rate_alerts": (
        {
            "call_events": [
                make_call_row(ts, caller, str(ts % 2))
                for caller, last_ts in (
                    ("a", 4799),
                    ("b", 4800),
                    (PLACEHOLDER_NUMBER, 3009),
                )
                for ts in (*range(3000, 3009), last_ts, last_ts)
            ]
        },
        [("a", to_micros(3000), 10, 2)],
    ),
    "resent_extract_files": (
        {
            "extract_lines": [
                *extract("a", "x", "y"),
                *extract("b", "x", "y"),
                ("c", 5, "x"),
                ("c", 9, "y"),
                *extract("d", "y", "x"),
            ],
            "load_ledger": [("b", None)] * 2,
        },
        [
            ("a", "a", 3, 2, 1, True),
            ("b", "a", 3, 2, 1, False),
            ("c", "a", 3, 2, 1, True),
        ],
    ),
    "late_extract_files": (
        {
            "extract_lines": [
                *extract("p_1", "20.0", "10.0,x", "5"),
                *extract("p_2", "30.0"),
            ],
            "landing_files": [
                make_file_metadata_row("p_1", 100),
                make_file_metadata_row("p_2", 25),
            ],
        },
        [
            ("p_1", "p", to_micros(10), to_micros(20), to_micros(80), True),
            ("p_2", "p", to_micros(30), to_micros(30), to_micros(-5), False),
        ],
    ),
    "scan_landing_folders": (
        {
            "landing_files": [
                make_file_metadata_row(path)
                for path in (CAPTURE, FILE, "/extracts/.p_1.txt", "log")
            ]
        },
        [
            (CAPTURE, "/captures", "p_1.pcap", "capture", "p_1.pcap.txt", True),
            (FILE, "/extracts", "p_1.txt", "extract", "p_1.txt", False),
            ("/extracts/.p_1.txt", "/extracts", ".p_1.txt", "marker", None, None),
            ("log", "", "log", "other", None, None),
        ],
    ),
}


def round_floats(rows):
    return [
        tuple(round(x, 6) if isinstance(x, float) else x for x in row) for row in rows
    ]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected job. Jobs run concurrently as query planning is single-threaded."""
    jobs = find_jobs()

    def run_job(name, tables_dir):
        return rows_of(
            jobs[name](
                spark.newSession(), write_tables(tables_dir, **EXAMPLES[name][0])
            )
        )

    test_items = (
        item for item in request.session.items if item.module is request.module
    )
    job_names = [item.callspec.params["name"] for item in test_items]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(
        round_floats(results[name].result()), round_floats(EXAMPLES[name][1])
    )
