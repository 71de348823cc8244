"""Rotation delays, flights in the air, journeys, hubs and rolling passenger counts."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from airmart.plans import airborne, network_graph, rolling, rotation, timetable
from airmart.sources.model import load_model
from airmart.sources.schemas import SIDE_SCHEMAS
from tests.builders import T0, airport, flight, model

HOUR = dt.timedelta(hours=1)


def test_delay_passes_from_flight_to_flight(spark):
    def leg(fid, dep, planned, left, landed, tail="A"):
        return (fid, "", T0 + planned * HOUR, T0, dep, "X", "Arrived", "X01",
                None if left is None else T0 + left * HOUR, None if landed is None else T0 + landed * HOUR, tail)
    rows = [
        leg(1, "P", 0, 1, 3),            # an hour late, all its own
        leg(2, "Q", 2, 3.5, 5),          # 90 minutes late; ready at 3:25, so 85 are inherited
        leg(3, "R", 9, 9.5, 11),         # the aircraft was there in time
        leg(4, "R", 11.5, 11, 12),       # left early: no delay
        leg(5, "Q", 12, 12, 11.5),       # lands before it leaves, so its landing doesn't count
        leg(6, "Q", 12, 12.5, None),     # ready at 12:25: 25 of 30 minutes
        leg(7, "Q", 0, 9, 10, None), leg(8, "Q", 0, None, 1), leg(9, "Q", 0, 0.25, 20, "B")]
    flights = spark.createDataFrame(rows, SIDE_SCHEMAS["shuttle_flights"])
    found = {r.flight_id: (round(r.inherited, 6), round(r.own, 6)) for r in rotation.split_delays(flights).collect()}
    assert found == {1: (0, 60), 2: (85, 5), 3: (0, 30), 4: (0, 0), 5: (0, 0), 6: (25, 5), 9: (0, 15)}
    total = rotation.inbound_delay_propagation(flights).collect()
    assert all(abs(r.inherited_minutes + r.own_minutes - r.delay_minutes) < 1e-9 for r in total)


def test_flights_in_the_air_minute_by_minute(spark):
    rng, day = random.Random(8), dt.timedelta(days=1)
    start = dt.datetime(2026, 5, 1)
    spans = [(start + dt.timedelta(minutes=a), start + dt.timedelta(minutes=a + n))
             for a, n in ((rng.randrange(4000), rng.choice([-5, 0, 60, 400, 1500, 3000])) for _ in range(60))]
    spans += [(start + 6 * day - HOUR, start + 6 * day), (start + 6 * day, start + 6 * day + HOUR)]
    rows = [flight(i, sched_dep=a, act_hours=(z - a) / HOUR) for i, (a, z) in enumerate(spans)]
    m = model(spark, flights=[*rows, flight(99, act_delay_h=None)])
    expected = {}
    for minute in range(8 * 1440):
        at = start + dt.timedelta(minutes=minute)
        n = sum(a <= at < z for a, z in spans)
        if n > expected.get(at.date(), (0,))[0]:
            expected[at.date()] = (n, at)
    found = {r.day: (r.peak, r.peak_from) for r in airborne.peak_flights_in_the_air(m.flights).collect()}
    assert found == expected


def journeys_by_hand(flights, start, minutes):
    """Every chain of up to six flights, longest first forgotten only when another is no worse."""
    best, open_ = {}, [(c, c, start, 0) for c in {f[0] for f in flights}]
    while open_:
        nxt = set()
        for origin, city, ready, n in open_:
            for dep, arr, leaves, lands in flights:
                if dep == city and leaves >= ready:
                    nxt.add((origin, arr, lands + dt.timedelta(minutes=minutes), n + 1))
                    if origin != arr:
                        best[origin, arr] = min(best.get((origin, arr), (dt.datetime.max, 0)), (lands, n + 1))
        open_ = [x for x in nxt if x[3] < 6]
    return best


@pytest.mark.parametrize("seed", [1, 2])
def test_earliest_arrivals_against_all_chains(spark, seed):
    rng = random.Random(seed)
    cities = {"A": "Alpha", "B": "Beta", "C": "Gamma", "D": "Delta", "E": "Epsilon", "F": "Beta", "G": None}
    rows = [flight(i, *rng.sample(sorted(cities), 2), rng.choice(["Scheduled", "Arrived", "Cancelled", None, "Arrived"]),
                   T0 + rng.randrange(60) * HOUR / 2, rng.choice([1, 1.5, 2, 4, 0])) for i in range(45)]
    m = model(spark, airports=[airport(*c) for c in cities.items()], flights=rows)
    start = T0 + HOUR
    usable = [(cities[r[4]], cities[r[5]], r[2], r[3]) for r in rows
              if r[6] not in (None, "Cancelled") and cities[r[4]] and cities[r[5]] and r[3] > r[2] and r[2] >= start]
    found = timetable.earliest_arrival_between_cities(m.flights_view, start).collect()
    assert {(r.from_city, r.to_city): (r.arrival, r.flights) for r in found} == journeys_by_hand(usable, start, 60)
    assert len(found) > 5 and max(r.flights for r in found) > 1


def test_rolling_passengers_from_kept_days(spark, mid_dir, tmp_dir):
    m = load_model(spark, mid_dir)
    source, target = (m.flights, m.raw("ticket_flights"), m.raw("tickets")), f"{tmp_dir}/days"
    last = dt.date(2026, 7, 10)
    rolling.keep_days(rolling.day_sketches(*source, last=last - dt.timedelta(days=1)), target)
    def read():
        return spark.read.schema("sketch binary, day date").parquet(target)

    before = {r.day: r.passengers for r in rolling.rolling_distinct_passengers(read()).collect()}
    # The new day is added twice, as a repeated run would.
    for _ in range(2):
        rolling.keep_days(rolling.day_sketches(*source, first=last, last=last), target)
    after = {r.day: r.passengers for r in rolling.rolling_distinct_passengers(read()).collect()}
    assert {d: n for d, n in after.items() if d != last} == before
    one = rolling.rolling_distinct_passengers(read(), first=last).collect()
    assert [(r.day, r.passengers) for r in one] == [(last, after[last])]
    rows = {(f.actual_departure.date(), f.passenger_id) for f in m.flights.where(
        "status in ('Arrived', 'Departed') and actual_departure is not null").join(m.leg_keys, "flight_id").join(
        m.ticket_owners, "ticket_no").select("actual_departure", "passenger_id").collect()}
    for day in after:
        exact = len({p for d, p in rows if day - dt.timedelta(days=30) < d <= day})
        assert abs(after[day] - exact) <= 0.05 * exact


def test_hub_importance_against_linear_equations(spark, small_dir):
    def check(flights_v):
        counts = {}
        for r in flights_v.collect():
            if r.status not in (None, "Cancelled") and None not in (r.departure_city, r.arrival_city) \
                    and r.departure_city != r.arrival_city:
                pair = r.departure_city, r.arrival_city
                counts[pair] = counts.get(pair, 0) + 1
        cities = sorted({c for pair in counts for c in pair})
        m = np.zeros((len(cities), len(cities)))
        for (a, b), n in counts.items():
            m[cities.index(b), cities.index(a)] = n
        m[:, m.sum(0) == 0] = 1
        m /= m.sum(0)
        expected = np.linalg.solve(np.eye(len(m)) - 0.85 * m, np.full(len(m), 0.15 / len(m)))
        found = {r.city: r.importance for r in network_graph.hub_importance(flights_v).collect()}
        assert sorted(found) == cities and abs(sum(found.values()) - 1) < 1e-9
        assert all(abs(found[c] / e - 1) < 1e-3 for c, e in zip(cities, expected, strict=True))

    check(load_model(spark, small_dir).flights_view)
    # Nothing leaves Gamma; Alpha flies to Beta twice.
    m = model(spark, airports=[airport("A", "Alpha"), airport("B", "Beta"), airport("C", "Gamma")],
              flights=[flight(1, "A", "B"), flight(2, "A", "B"), flight(3, "A", "C"), flight(4, "B", "A")])
    check(m.flights_view)
    assert network_graph.hub_importance(m.flights_view.where("false")).count() == 0
