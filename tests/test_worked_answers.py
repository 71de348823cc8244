"""Jobs over the small airline of ``tests.world``, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from airmart.plans import (commercial, disruption, facts)
from tests.builders import T0, flight, frame
from tests.helpers import bag
from tests.world import world

JAN, MAY = dt.date(2026, 1, 1), dt.date(2026, 5, 1)
BOOKED = dt.datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def airline(spark):
    return world(spark)


def test_leg_facts_keep_every_leg(airline):
    rows = {(r.ticket_no, r.flight_id): r for r in facts.leg_facts(airline).collect()}
    assert len(rows) == 7
    assert rows["t9", 1].book_ref is None and rows["t9", 1].departure_city == "Alpha"
    assert rows["t4", 1].passenger_id == "P3" and rows["t4", 1].book_date is None
    assert rows["t3", 99].model is None and rows["t3", 99].book_date == BOOKED


def test_rotation_of_one_aircraft(spark):
    hour = dt.timedelta(hours=1)
    flights = frame(spark, "flights", [
        flight(1), flight(2, sched_dep=T0 + 3 * hour), flight(3, sched_dep=T0 + 4 * hour),
        flight(4, "AAA", "BBB", "Cancelled", act_delay_h=None), flight(5, sched_dep=T0 + 9 * hour)])
    tails = spark.createDataFrame([(1, "a"), (2, "a"), (3, "a"), (4, "a"), (5, None)],
                                  "flight_id bigint, tail_number string")
    assert bag(disruption.fleet_rotation_gaps(flights, tails).collect()) == bag(
        [("a", 1, 2, 3600), ("a", 2, 3, -3600)])


def test_route_economics_on_the_equator(spark, airline):
    places = spark.createDataFrame([("AAA", 0.0, 0.0), ("BBB", 0.0, 90.0), ("CCC", 0.0, 1.0)],
                                   "airport_code string, latitude double, longitude double")
    rows = {(r.departure_airport, r.arrival_airport): r for r in commercial.route_economics(
        airline.flights, airline.ticket_flights, airline.seats, places).collect()}
    quarter = rows["AAA", "BBB"]
    assert quarter.distance_km == pytest.approx(10_007.5, abs=2)
    assert quarter.ask == pytest.approx(2 * quarter.distance_km)
    assert quarter.rpk == pytest.approx(4 * quarter.distance_km) and quarter.load_factor == 2.0
