"""Small input tables covering many edge cases.

All data is synthetic, including the phone numbers and the deliberately corrupted text.
"""

from __future__ import annotations

import math
from datetime import UTC, datetime
from random import Random

from ringback.functions.numbers import PLACEHOLDER_NUMBER
from tests.tables import make_attempt, make_call, extract, line, number

# 2024-03-10 00:00 UTC: North American DST starts that day, and the default cut-off is after it.
START_EPOCH_SECONDS = 1_710_028_800

TRUNK_NUMBER = "72000000100"
EDGE_CASE_NUMBERS = [
    *(
        "",
        " ",
        "0",
        "-0",
        "+5",
        "5",
        " 5",
        "5 ",
        "\t5",
        "05",
        "-5",
        "1",
        "8",
        "4",
        "7",
        "1.0",
    ),
    *(
        "0" * 120 + "7",
        "9" * 19,
        "9223372036854775807",
        "7A000000001",
        "７９１",
        "a,b",
        "None",
    ),
]
EDGE_CASE_TIMES = [
    None,
    math.nan,
    math.inf,
    -1.0,
    -0.0,
    0.0,
    5e-7,
    1.5e-6,
    2.5e-6,
    9999999999.5,
    1e10,
]
RAW_NUMBERS = [
    *(
        "9160000001",
        "89160000001",
        "89160000002F",
        "9160000002F",
        "79160000003FF",
        "7916000000f",
    ),
    *(
        "112",
        "112F",
        "F",
        " ",
        "8abcdefghij",
        "89160000９",
        "9160000９",
        PLACEHOLDER_NUMBER,
        TRUNK_NUMBER,
    ),
]
VALID_TIMES = ["1e3", "+.5", "5.", " 1.25E+3 ", "-3", "1e-999", "-0", "12345678901.5"]
VALID_CODES = ["-32768", "32767", "+7", " 2 ", "\t2", "0" * 30 + "2"]
INVALID_TIMES = ["1d", "NaN", "Infinity", "0x1p3", "1e999", ".", "1 2", " ", "１.0"]
INVALID_CODES = ["32768", "0x11", "1.0", "-", " ", "2\x01", "２"]


def tables() -> dict[str, list]:
    """Generate deterministic rows for every input table."""
    rng = Random(7)
    line_rows = extract_lines(rng)
    packet_rows = packets(rng)
    paths = sorted(
        {row[0] for row in line_rows}
        | {packet["source_file"] for packet in packet_rows}
    )
    return {
        "call_events": call_events(rng),
        "extract_lines": line_rows,
        "packets": packet_rows,
        "landing_files": landing_files(rng, paths),
        "load_ledger": load_ledger(),
        "report_requests": report_requests(),
    }


def call_events(rng: Random) -> list[tuple]:
    def random_codes():
        return [rng.choice([default] * 6 + [3, None]) for default in (2, 2, 17)]

    def random_time(num_slots):
        # Use 10-minute slots so that ties and gaps of exactly the interval are common.
        offset = rng.choice([0, 0, 0, 0, 4e-7, 1e-6, 0.4, 1])
        return START_EPOCH_SECONDS + 600 * rng.randrange(num_slots) + offset

    rows = [
        (
            random_time(330),
            *rng.sample([TRUNK_NUMBER, PLACEHOLDER_NUMBER], 2),
            *random_codes(),
        )
        for _ in range(500)
    ]
    rows += [
        (random_time(20), TRUNK_NUMBER, number(90), *random_codes()) for _ in range(120)
    ]
    rows += [
        (random_time(9), TRUNK_NUMBER, number(rng.randrange(40)), *random_codes())
        for _ in range(60)
    ]
    for _ in range(500):
        calling = rng.randrange(30)
        called = max(0, calling + rng.randint(-3, 3))
        day_offset = rng.choice([0, 0, 0, 1, -7, -8, -21])
        rows.append(
            (
                random_time(12) + day_offset * 86400 - 3600,
                number(calling),
                number(called),
                *random_codes(),
            )
        )
    rows += [
        (random_time(8), *rng.choices([*EDGE_CASE_NUMBERS, None], k=2), *random_codes())
        for _ in range(500)
    ]
    for seconds in EDGE_CASE_TIMES:
        rows += [
            (seconds, TRUNK_NUMBER, PLACEHOLDER_NUMBER, *random_codes()),
            make_call(seconds, 70, 71),
            make_call(seconds, 71, 70),
        ]
    # Add a pair whose only reverse call has a null timestamp, and records duplicated in the extracts.
    rows += [
        make_call(START_EPOCH_SECONDS, 80, 81),
        make_call(START_EPOCH_SECONDS + 5, 80, 81),
        make_call(None, 81, 80),
    ]
    rows += [make_call(START_EPOCH_SECONDS + 1.5, 60, 61)] * 2 + [
        make_call(START_EPOCH_SECONDS + 2.5, 60, 61)
    ]
    rows += rng.sample(rows, 150) + [make_call(START_EPOCH_SECONDS, 50, 51)] * 200
    rng.shuffle(rows)
    return rows


def extract_lines(rng: Random) -> list[tuple]:
    def random_fields():
        numbers = [
            rng.choice(RAW_NUMBERS) if rng.random() < 0.4 else number(rng.randrange(6))
            for _ in range(2)
        ]
        seconds = f"{START_EPOCH_SECONDS + 450 * rng.randrange(-9, 30)}.{rng.choice(['0', '123456789'])}"
        if rng.random() < 0.15:
            return [rng.choice(VALID_TIMES), *numbers, *rng.choices(VALID_CODES, k=3)]
        return [seconds, *numbers, "2", "2", "17"]

    def random_line():
        values = random_fields()
        for _ in range(rng.choice([0, 0, 0, 0, 1, 2, 3])):
            values.insert(rng.choice([2, 3]), rng.choice(["2", "", number(4)]))
        if rng.random() < 0.1:
            values[rng.randrange(6)] = ""
        return (
            rng.choice(["", "", " \t"])
            + ",".join(values)
            + rng.choice(["", "", "\r", "\x0b\x0c"])
        )

    rows = []
    for file_index, line_count in enumerate([200, 40, 40, 30, 20, 20, 5, 1]):
        path = f"/extracts/probe{file_index % 2}_{file_index}.pcap.txt"
        rows += extract(path, *(random_line() for _ in range(line_count)))
    for file_index, (field_index, value) in enumerate(
        [(0, time) for time in INVALID_TIMES]
        + [(rng.choice([3, 4, 5]), code) for code in INVALID_CODES]
    ):
        malformed_fields = random_fields()
        malformed_fields[field_index] = value
        rows += extract(
            f"/extracts/probe2_bad{file_index}.txt",
            random_line(),
            ",".join(malformed_fields),
            "x,1,2,y,2,z",
        )

    malformed_lines = [
        "",
        " ",
        "\r",
        ",,,,,",
        "a,b",
        "," * 1200,
        "decoder: frame cut short",
        "\xa01,2,3,4,5",
    ]
    rows += extract("/extracts/junk.txt", *malformed_lines)
    first = line(START_EPOCH_SECONDS + 1.5, 60, 61)
    second = line(START_EPOCH_SECONDS + 2.5, 60, 61)
    for path in (
        "/extracts/a.txt",
        "/extracts/a copy+%41*.txt",
        "/other/_é:1.gz",
        "bare",
        "",
    ):
        rows += extract(path, first, second, second)
    rows += extract("/extracts/reordered.txt", second, first, second)
    rows += [
        ("/extracts/gapped.txt", line_no, text)
        for line_no, text in zip((-4, 7, 2**40), (first, second, second))
    ]
    rows += extract(
        "/extracts/turning.txt",
        line(START_EPOCH_SECONDS + 900, 61, 60),
        line(START_EPOCH_SECONDS + 9, 81, 80),
    )
    rows += extract(
        "/extracts/.hidden.txt",
        line(START_EPOCH_SECONDS + 900, 61, 60),
        line(START_EPOCH_SECONDS + 9, 81, 80),
    )
    rng.shuffle(rows)
    return rows


def packets(rng: Random) -> list[dict]:
    def fuzz(default, *alternatives):
        return (
            default
            if rng.random() < 0.8
            else rng.choice([None, [], [None], *alternatives])
        )

    def random_packet(source_file, frame_number):
        ends_call = rng.random() < 0.45
        calling, called = (
            rng.choice([TRUNK_NUMBER] * 4 + RAW_NUMBERS) for _ in range(2)
        )
        call_ref = rng.choice(["00:00"] * 12 + [f"00:{n:02x}" for n in range(30)])
        cause = rng.choice(
            [
                "80:90",
                "80:9F",
                "02:0X9",
                "02:0x",
                "80:",
                "80",
                "80:zz",
                "80: 9",
                ":ff:11",
                "8:" + "fe" * 20,
            ]
        )
        packet = make_attempt(
            source_file,
            frame_number,
            START_EPOCH_SECONDS
            + 900 * rng.randrange(130)
            + rng.choice([0, 0, 0, 0.25]),
            calling_party_digits=fuzz(
                [calling], [None, calling], [calling, calling], [""], ["1,2"]
            ),
            called_bcd_num=fuzz([called], [called, "112"]),
            event_type_bcsm=fuzz(
                [2, rng.choice([9, 17])] if ends_call else [2], [None, 2], [12]
            ),
            service_key=fuzz([2], [3], [3, 2]),
            ext_basic_service_code=fuzz(
                ["17"], [" 26 "], ["0x11"] if "bad" in source_file else []
            ),
            operation_local=fuzz([44] if ends_call else [0], [0, 44], [60]),
            event_type_sms=fuzz([], [1]),
            called_party_digits=fuzz([called]),
            call_reference_number=fuzz([call_ref], [None, call_ref], ["", call_ref]),
            call_attempt_elapsed=fuzz([str(rng.randrange(9))], ["-1"], ["9" * 12]),
            release_cause=fuzz([cause] if ends_call else [], [None, cause, "80:91"]),
        )
        if rng.random() < 0.04:
            packet["time_epoch"] = rng.choice(
                [str(START_EPOCH_SECONDS), "12345678901.0", "5.9999999", " 7.5"]
            )
        return packet

    packet_counts = {
        "/captures/probe0_1.pcap": 300,
        "/captures/probe0_0.pcap": 40,
        "/captures/probe1_a b%20é.pcap": 60,
        "/captures/probe1_bad.pcap": 120,
        "/captures/_plain.pcap": 20,
        "/captures/.probe0_2.pcap": 10,
        "/captures/old/probe0_3.pcap": 10,
        "/captures/probe0_4.PCAP": 10,
        "/captures2/probe0_5.pcap": 10,
    }
    rows = [
        random_packet(path, n)
        for path, count in packet_counts.items()
        for n in range(1, count + 1)
    ]
    rows += [
        {**row, "frame_number": 1000 + n} for n, row in enumerate(rng.sample(rows, 40))
    ]
    shared_fields = {"call_reference_number": ["00:00"]}
    rows += [
        make_attempt(
            f"/captures/probe3_{n % 2}.pcap", n, START_EPOCH_SECONDS, **shared_fields
        )
        for n in range(80)
    ]
    rows.append(
        make_attempt(
            "/captures/probe4_quiet.pcap", 1, START_EPOCH_SECONDS, event_type_bcsm=[12]
        )
    )
    rng.shuffle(rows)
    return rows


def landing_files(rng: Random, paths: list[str]) -> list[tuple]:
    markers = [
        "/extracts/.",
        "/extracts/..x",
        "/extracts/.a.txt",
        "/extracts/.probe1_1.pcap.txt",
    ]
    markers += [
        "/extracts/._plain.pcap.txt",
        "/extracts/.sub/x.txt",
        "/captures/.pcap",
        "/top",
    ]
    return [
        (path, rng.randrange(99), _offset_to_datetime(600 * rng.randrange(5)))
        for path in sorted({*paths, *markers} - {"/extracts/reordered.txt"})
    ]


def load_ledger() -> list[tuple]:
    return [
        ("/extracts/a.txt", _offset_to_datetime(900)),
        ("/extracts/a.txt", _offset_to_datetime(900)),
        ("/extracts/a.txt", None),
        ("/extracts/probe0_0.pcap.txt", _offset_to_datetime(5)),
        ("/extracts/probe0_2.pcap.txt ", _offset_to_datetime(5)),
        ("/extracts/junk.txt", None),
        ("/extracts/deleted.txt", _offset_to_datetime(7)),
    ]


def report_requests() -> list[tuple]:
    intervals = [
        "1800",
        " +0601 ",
        "-5",
        "0",
        "-00",
        "",
        "1.5",
        "\t60",
        "1234567890",
        "999999999",
        None,
    ]
    requests = [
        (kind, interval)
        for kind in ("count", "changedir", "all")
        for interval in intervals
    ]
    requests += [("COUNT", "60"), ("all ", None), (None, "60"), ("count", "1800")]
    return [(request_id, *request) for request_id, request in enumerate(requests, -12)]


def _offset_to_datetime(seconds: int) -> datetime:
    return datetime.fromtimestamp(START_EPOCH_SECONDS + seconds, UTC)
