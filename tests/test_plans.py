"""Physical plans: no Python in the hot path, no cartesian products, pruned and pushed-down scans."""

import os
import re

import pytest

from fleetwh.plans import balances, facts, fleet_load, quality, reports, summaries
from fleetwh.sources.tables import read_source


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        facts.fact_rides_load, reports.rep_drivers_payments_load,
        quality.waybill_conflicts, summaries.car_version_at_ride,
        reports.rep_drivers_overtime_load, balances.client_current_balance, fleet_load.fleet_peak_load,
    ],
)
def test_no_python_udf_or_cartesian_product(spark, data_root, job):
    plan = plan_of(job(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


@pytest.fixture()
def no_broadcasts(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_replays_and_shifts_share_a_shuffle_of_the_facts(spark, data_root, no_broadcasts):
    plan = plan_of(facts.fact_rides_load(spark, os.path.join(data_root, "sf0.001")))
    assert re.search(r"SortMergeJoin \[car_plate_num#\d+, _hr#", plan)
    assert not re.search(r"Exchange hashpartitioning\(car_plate_num#\d+, _hr#", plan)


def test_events_are_sorted_once_and_not_remembered(spark, data_root, no_broadcasts):
    folder = os.path.join(data_root, "sf0.001")
    plan = plan_of(facts.ride_event_sequences(spark, folder))
    assert "Aggregate" not in plan and plan.count("Sort [ride#") == 1
    plan = plan_of(quality.event_sequences(read_source(spark, folder, "movement")))
    assert "Aggregate" not in plan and plan.count("Sort [") == 1


def test_overlaps_are_counted_over_parsed_waybills(spark, data_root):
    assert "from_xml" not in plan_of(quality.waybill_conflicts(spark, os.path.join(data_root, "sf0.001")))
