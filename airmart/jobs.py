"""Every job by name, as a function of (spark, source folder) returning a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airmart.plans import (airborne, analytics, commercial, copies, delay_model, disruption, estimates,
                           facts, itineraries, load, mart, network_graph, people, pseudonyms, quality, rolling,
                           rotation, timetable, views)
from airmart.plans.reports import bookings, fleet, network, operations, passengers
from airmart.streaming import departures, revenue

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (views, bookings, passengers, network, fleet, operations, mart, quality, analytics,
            itineraries, copies, load, network_graph, estimates, delay_model, commercial,
            people, disruption, facts, revenue, departures, rotation, airborne, timetable, rolling,
            pseudonyms)


def all_jobs() -> dict[str, Job]:
    """``run_<name>`` functions of the job modules, keyed by ``<name>``."""
    jobs: dict[str, Job] = {}
    for module in _MODULES:
        for attr, value in vars(module).items():
            if (attr.startswith("run_") and callable(value)
                    and getattr(value, "__module__", None) == module.__name__):
                jobs[attr[4:]] = value
    return dict(sorted(jobs.items()))
