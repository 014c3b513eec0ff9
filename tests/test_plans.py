"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from ringback.plans.pairs import flags, profiles, runs, totals
from ringback.plans.quality import lines, numbers
from ringback.plans.signalling import releases
from ringback.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        flags.flag_repeats_by_pair,
        flags.enforce_deny_period,
        runs.call_bursts,
        runs.one_way_redials,
        runs.callback_delays,
        profiles.reciprocal_pair_summary,
        numbers.group_key_collisions,
        releases.call_outcomes,
        lines.ingest_counters,
    ],
    ids=lambda job: job.__name__,
)
def test_unskewed_keys_need_one_shuffle_and_no_joins(
    spark, sample_tables, plan_of, job
):
    plan = plan_of(job(spark, sample_tables))
    assert plan.count("Exchange") == 1
    assert not re.search("Join|Cartesian|EvalPython", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_tables, plan_of):
    plan = plan_of(runs.callback_delays(spark, sample_tables), "formatted")
    assert "GreaterThanOrEqual(idp_recieved,0.0)" in plan
    assert "service_key" not in plan


def test_daily_top_pairs_apply_group_limit_before_shuffle(
    spark, sample_tables, plan_of
):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(totals.top_repeat_pairs(spark, sample_tables)),
    )


def test_each_line_is_split_once(spark, sample_tables, plan_of):
    assert (
        plan_of(lines.validate_extract_files(spark, sample_tables)).count("split(") == 1
    )
