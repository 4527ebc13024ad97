"""Check the physical plan properties that scalability depends on."""

from __future__ import annotations

import re

import pytest

from tests.made_up import make_df
from tickwarden.operators.ingest import decode_valid_quotes
from tickwarden.operators.monitor import Monitor
from tickwarden.plans.catalog import QUERIES
from tickwarden.sources import schemas
from tickwarden.sources.tables import Tables


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def shuffle_keys(plan):
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    ]


def test_monitor_has_three_shuffles_and_no_python_udfs(rough, plan_of):
    plan = plan_of(Monitor(rough.raw_quotes, rough.rules).alarms)
    assert shuffle_keys(plan) == [["entityname"], ["shard"], ["record_key"]]
    assert plan.index("Generate inline") < plan.index(
        "Exchange"
    ), "rules should multiply rows after the last shuffle"
    assert "PushedFilters: [IsNotNull(record_key)" in plan and "received_at" not in plan
    assert not re.search("Python|Arrow|Pandas|Join|SinglePartition", plan)


def test_hot_entities_and_stored_baselines_add_no_extra_shuffle(
    splitting, rough_dir, plan_of
):
    tables = Tables(splitting, rough_dir)
    baselines = make_df(splitting, schemas.BASELINES, [("hot", 5, 1.0, 0)])
    plan = plan_of(Monitor(tables.raw_quotes, tables.rules, baselines=baselines).alarms)
    assert shuffle_keys(plan) == [["entityname", "_block"]]


def test_global_clock_avoids_single_partition(spark, rough_dir, plan_of):
    assert "SinglePartition" not in plan_of(
        QUERIES["legacy_alarm_replay"](spark, rough_dir)
    )


def test_each_record_is_parsed_once(rough, plan_of):
    assert plan_of(decode_valid_quotes(rough.quote_log)).count("from_json(") == 1


@pytest.mark.parametrize("name", ["daily_top_movers", "alarm_review_sample"])
def test_top_n_limit_is_applied_before_shuffle(spark, rough_dir, plan_of, name):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(QUERIES[name](spark, rough_dir))
    )


@pytest.mark.parametrize("name", ["changing_tolerance_alarms", "alarm_follow_through"])
def test_as_of_lookups_avoid_joins(spark, rough_dir, plan_of, name):
    assert "Join" not in plan_of(QUERIES[name](spark, rough_dir))
