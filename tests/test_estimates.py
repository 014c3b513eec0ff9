"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta

import pytest

from ringback.plans.estimates import sketches, sql
from tests.comparing import run_sql, rows_of
from tests.tables import make_call, number


@pytest.fixture(params=["sample_tables", "odd_tables", "empty_tables"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_active_number_estimates_are_close_to_exact_counts(spark, tables_dir, tmp_path):
    calls_by_day = defaultdict(list)
    valid_time_query = (
        "SELECT * FROM call_events WHERE idp_recieved >= 0 AND idp_recieved < 1e10"
    )
    for seconds, calling, called, *_ in rows_of(run_sql(tables_dir, valid_time_query)):
        if None not in (calling, called):
            calls_by_day[date(1970, 1, 1) + timedelta(seconds // 86400)].append(
                (calling, called)
            )

    def compute_expected_counts(last_day, window_days):
        rows = [
            row
            for offset in range(window_days)
            for row in calls_by_day.get(last_day - timedelta(offset), [])
        ]
        counts = [
            len({row[0] for row in rows}),
            len({frozenset(r) for r in rows if r[0] != r[1]}),
        ]
        return pytest.approx(counts, rel=0.05, abs=2)

    estimates = rows_of(
        sketches.approx_active_numbers(spark, tables_dir, output_dir=str(tmp_path))
    )
    assert sorted(row[:2] for row in estimates) == sorted(
        (d, len(r)) for d, r in calls_by_day.items()
    )
    for day, _, *counts in estimates:
        assert counts[:2] == compute_expected_counts(day, 1)
        assert counts[2:] == compute_expected_counts(day, 7)
    [range_counts] = rows_of(
        sketches.approx_active_between(spark, str(tmp_path), "2024-03-01", "2024-03-10")
    )
    assert list(range_counts) == compute_expected_counts(date(2024, 3, 10), 10)


def test_gap_quantiles_are_within_rank_tolerance(spark, tables_dir):
    gaps_by_hour = dict(rows_of(run_sql(tables_dir, sql.SORTED_GAPS_BY_HOUR)))
    estimates = sorted(rows_of(sketches.approx_gap_quantiles(spark, tables_dir)))

    assert [row[:3] for row in estimates] == [
        (hour, percentile, len(gaps))
        for hour, gaps in sorted(gaps_by_hour.items())
        for percentile in sketches.GAP_PERCENTILES
    ]
    assert estimates == sorted(estimates, key=lambda row: (row[0], row[3]))
    for hour, percentile, count, gap_us in estimates:
        gaps, tolerance = gaps_by_hour[hour], count / 100 + 1
        first_rank = bisect_left(gaps, gap_us) + 1
        last_rank = bisect_right(gaps, gap_us)
        assert first_rank <= last_rank
        assert (
            first_rank - tolerance <= count * percentile / 100 <= last_rank + tolerance
        )


def test_heavy_hitters_are_found_with_sampling(spark, make_tables):
    rows = [
        make_call(1, 1 if n % 5 == 0 else 1000 + n, 2 if n % 6 == 0 else 9000 + n)
        for n in range(6000)
    ]
    heavy_hitters_df = sketches.approx_heavy_numbers(
        spark, make_tables(call_events=rows), one_in=5
    )
    assert rows_of(heavy_hitters_df) == [("caller", number(1), 1200, 6000)]
