"""What moves between tasks: plans as large tables would get them, without broadcasts."""

from __future__ import annotations

import re

import pytest

from airmart.operators import groups
from airmart.plans import analytics, quality
from airmart.sources.model import load_model


@pytest.fixture
def plan(spark):
    """The physical plan of a frame as text, with neither broadcasts nor adaptive changes."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield lambda df: df._jdf.queryExecution().executedPlan().toString()
    for name, value in before.items():
        spark.conf.set(name, value)


def test_legs_are_reduced_before_they_look_for_their_flight(spark, small_dir, plan):
    m = load_model(spark, small_dir)
    text = plan(quality.flights_without_passengers(m.flights, m.raw("ticket_flights")))
    join, right = text.split("SortMergeJoin", 1)[1], text.rsplit("Exchange", 1)[1]
    assert "LeftAnti" in join and "HashAggregate" in right  # partial, before the shuffle


def parts_by_size(text: str) -> list[int]:
    """Numbers of parts that a plan takes from the size of a table."""
    return [int(n) for n in re.findall(r"hashpartitioning\([^)]*, (\d+)\), REPARTITION_BY_NUM", text)]


@pytest.mark.parametrize("run", [
    analytics.run_fare_class_revenue_by_month,
    analytics.run_repeated_party_rosters,
    analytics.run_overbooked_flights,
])
def test_a_larger_table_is_spread_over_more_tasks(spark, small_dir, plan, monkeypatch, run):
    monkeypatch.setattr(groups, "ROWS_IN_PART", 100)
    assert min(parts_by_size(plan(run(spark, small_dir))), default=0) > 4
