"""Test column expressions against hand-computed values. All inputs are synthetic."""

import math

import pytest
from pyspark.sql.functions import array, col, concat_ws

from ringback.functions import lines, numbers, packets, paths, times
from ringback.sources.literals import create_literal_df

PLACEHOLDER = numbers.PLACEHOLDER_NUMBER


@pytest.fixture
def check(spark):
    def assert_cases(expression, cases, input_type="string"):
        input_df = create_literal_df(
            spark, [(value,) for value in cases], f"given {input_type}"
        )
        results = [
            row[0] for row in input_df.select(expression(col("given"))).collect()
        ]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def test_numbers_are_normalized_by_length_only(check):
    check(
        lambda raw: array(numbers.normal_number(raw), numbers.number_class(raw)),
        {
            "9161234567": ["79161234567", "normalized"],
            "8161234567": ["78161234567", "normalized"],
            "89161234567": ["79161234567", "normalized"],
            "89161234567F": ["79161234567", "normalized"],
            "8abcdefghij": ["7abcdefghij", "normalized"],
            "89161234５": ["79161234５", "normalized"],
            "79161234567": ["79161234567", "no_need"],
            "39161234567": ["39161234567", "no_need"],
            "79161234567F": ["79161234567", "no_need"],
            "9161234567f": ["9161234567f", "no_need"],
            "79161234567FF": [PLACEHOLDER, "bad"],
            "7916123456７": [PLACEHOLDER, "bad"],
            "112": [PLACEHOLDER, "bad"],
            "F": [PLACEHOLDER, "bad"],
            None: [None, None],
        },
    )


def test_numeric_value_accepts_only_integers_with_optional_space_padding(check):
    valid_cases = {
        "79161234567": 79161234567,
        " +007 ": 7,
        "-5": -5,
        "0" * 120 + "1": 1,
    }
    invalid_inputs = [
        "",
        " ",
        "+",
        "\t5",
        "\t7916123456",
        "7916123456\n",
        "1.0",
        "5 5",
        "9" * 19,
        "５",
    ]
    check(numbers.numeric_value, valid_cases | dict.fromkeys(invalid_inputs))


def test_line_classification(check):
    check(
        lambda text: lines.classify_line(lines.split_fields(text)),
        {
            "1.5,a,b,2,2,17": "good",
            " \x0b1.5,a,b,2,2,17\t\r\x0c": "good",
            "1.5,a, ,2,2,17": "good",
            "1.5,a,,2,2,17": "too_short",
            "1.5,a,b,2,2, ": "too_short",
            "1.5,a,b,c,2,2,17": "dropped_7",
            ",,,,,,,": "dropped_8",
            "1.5,a,b,2,2": "too_long",
            "": "too_long",
            "," * 8: "too_long",
        },
    )


def test_extra_fields_are_dropped_from_wide_lines(check):
    check(
        lambda text: concat_ws("", lines.drop_extra_fields(lines.split_fields(text))),
        {"1,2,3,4,5,6,7": "123567", "1,2,3,4,5,6,7,8": "124678"},
    )


def test_timestamps_must_be_finite_decimals(check):
    valid_cases = {"1.5": 1.5, " -.5e1\t": -5.0, "5.": 5.0, "1e-999": 0.0}
    check(
        lines.parse_seconds,
        valid_cases | dict.fromkeys(["1d", "NaN", "inf", "0x1p3", "1e999", ".", " "]),
    )


def test_codes_must_fit_a_smallint(check):
    valid_cases = {"17": 17, " +02\t": 2, "-32768": -32768}
    check(
        lines.parse_code,
        valid_cases | dict.fromkeys(["32768", "0x11", "1.0", "2\x01", "-"]),
    )


def test_epoch_micros_rounds_half_to_even(check):
    valid_cases = {
        0.0: 0,
        5e-7: 0,
        1.5e-6: 2,
        2.5e-6: 2,
        1709280309.1234567: 1709280309123457,
    }
    check(
        times.epoch_micros,
        valid_cases | dict.fromkeys([-1e-9, 1e10, math.nan, None]),
        "double",
    )


def test_probe_timestamps_are_truncated_to_microseconds(check):
    valid_cases = {"1.5": 1_500_000, "1709280309.999999999": 1709280309999999}
    invalid_inputs = [
        "15",
        ".5",
        "1.",
        "12345678901.0",
        "9" * 30 + ".0",
        "1.5\n",
        "-1.5",
    ]
    check(times.parse_epoch_text, valid_cases | dict.fromkeys(invalid_inputs))


def test_format_utc_is_unaffected_by_local_dst_gap(check):
    check(
        times.format_utc,
        {
            0: "1970-01-01 00:00:00+00:00",
            1709280309120000: "2024-03-01 08:05:09.120000+00:00",
            1710037800000001: "2024-03-10 02:30:00.000001+00:00",
            None: None,
        },
        "bigint",
    )


def test_release_causes_are_masked_to_seven_bits(check):
    valid_cases = {
        "02:8090": 16,
        "02:ff": 127,
        "02:0X9": 9,
        "02:90:11": 16,
        "2:" + "F" * 40: 127,
        "02:": 0,
    }
    check(
        packets.cause_code,
        valid_cases | dict.fromkeys(["02", "02:zz", "02:0x", "02: 90", "02:-1"]),
    )


def test_is_capture_follows_shell_glob_semantics(check):
    non_capture_paths = [
        "/in/.a.pcap",
        "/in/old/a.pcap",
        "/in/a.PCAP",
        "/in/a.pcap.tmp",
        "/inner/a.pcap",
        "a.pcap",
    ]
    check(
        lambda path: paths.is_capture(path, "/in/"),
        {"/in/a b.pcap": True} | dict.fromkeys(non_capture_paths, False),
    )


def test_path_components_are_extracted(check):
    check(
        lambda path: array(
            paths.folder_name(path), paths.file_name(path), paths.probe_name(path)
        ),
        {
            "/a_b/p1_x_y": ["/a_b", "p1_x_y", "p1"],
            "/top": ["", "top", "top"],
            "bare": ["", "bare", "bare"],
        },
    )
