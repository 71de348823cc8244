"""Hand-worked cases for analytics and itineraries."""

from __future__ import annotations

import datetime as dt

from airmart.plans import analytics, itineraries
from tests.builders import airport, flight, leg, model

AP = [airport("AAA", "A"), airport("BBB", "B"), airport("CCC", "C"), airport("AA2", "A"),
      airport("NUL", None)]


def test_tight_connections_same_airport_and_negative(spark):
    f1 = flight(1, "AAA", "BBB", sched_dep=dt.datetime(2026, 5, 1, 8), sched_hours=2)
    f2 = flight(2, "BBB", "CCC", sched_dep=dt.datetime(2026, 5, 1, 10, 30))      # 30 min later
    f3 = flight(3, "CCC", "AAA", sched_dep=dt.datetime(2026, 5, 1, 11, 45))      # overlaps f2
    f4 = flight(4, "BBB", "AAA", sched_dep=dt.datetime(2026, 5, 1, 14))          # other airport
    legs = [leg("t1", 1), leg("t1", 2), leg("t1", 3), leg("t2", 1), leg("t2", 4)]
    m = model(spark, airports=AP, flights=[f1, f2, f3, f4], ticket_flights=legs)
    got = sorted(tuple(r) for r in itineraries.tight_connections(m.ticket_flights, m.flights_view)
                 .collect())
    assert got == [("t1", 1, 2, 30), ("t1", 2, 3, -45)]


def test_round_trips_need_two_legs_and_a_known_city(spark):
    out_ = flight(1, "AAA", "BBB", sched_dep=dt.datetime(2026, 5, 1, 8))
    back = flight(2, "BBB", "AA2", sched_dep=dt.datetime(2026, 5, 2, 8))   # other airport, same city
    n1 = flight(3, "NUL", "BBB", sched_dep=dt.datetime(2026, 5, 1, 8))
    n2 = flight(4, "BBB", "NUL", sched_dep=dt.datetime(2026, 5, 2, 8))
    legs = [leg("rt", 1), leg("rt", 2), leg("one", 1), leg("nul", 3), leg("nul", 4)]
    m = model(spark, airports=AP, flights=[out_, back, n1, n2], ticket_flights=legs)
    got = [tuple(r) for r in itineraries.round_trip_tickets(m.ticket_flights, m.flights_view)
           .collect()]
    assert got == [("rt", "A", 2)]
    paths = {r.ticket_no: list(r.path) for r in
             itineraries.ticket_itineraries(m.ticket_flights, m.flights_view).collect()}
    assert paths == {"rt": ["A", "B", "A"], "one": ["A", "B"], "nul": [None, "B", None]}


def test_city_pairs_fold_directions_and_skip_same_city(spark):
    flights = [flight(1, "AAA", "BBB"), flight(2, "BBB", "AAA"), flight(3, "AAA", "AA2"),
               flight(4, "NUL", "BBB")]
    legs = [leg("t1", 1), leg("t2", 1), leg("t3", 2), leg("t4", 3)]
    m = model(spark, airports=AP, flights=flights, ticket_flights=legs)
    got = [tuple(r) for r in analytics.city_pair_traffic(m.flights_view, m.ticket_flights)
           .collect()]
    assert got == [("A", "B", 2, 3)]


def test_load_factor_and_overbooking_with_missing_seats(spark):
    seats = [("X01", "1A", "Economy"), ("X01", "1B", "Economy"), ("X01", "2A", "Business")]
    flights = [flight(1, aircraft="X01"), flight(2, aircraft="Z99")]
    legs = [leg("t1", 1), leg("t2", 1), leg("t3", 1), leg("t4", 1, fare="Comfort"),
            leg("t5", 2)]
    m = model(spark, flights=flights, ticket_flights=legs, seats=seats)
    load = {r.flight_id: (r.legs, r.seats, r.load_factor) for r in
            analytics.flight_load_factor(m.flights, m.ticket_flights, m.seats).collect()}
    assert load == {1: (4, 3, 4 / 3), 2: (1, 0, None)}
    over = sorted(tuple(r) for r in analytics.overbooked_flights(m.flights, m.ticket_flights,
                                                                  m.seats).collect())
    assert over == [(1, "Comfort", 1, 0), (1, "Economy", 3, 2), (2, "Economy", 1, 0)]


def test_on_time_grace_boundary(spark):
    base = dt.datetime(2026, 5, 1, 8)
    on = flight(1, sched_dep=base, sched_hours=2, act_delay_h=0.25, act_hours=2.0, flight_no="QX1")
    late = flight(2, sched_dep=base, sched_hours=2, act_delay_h=0.25, act_hours=2 + 1 / 60,
                  flight_no="QX1")
    early = flight(3, sched_dep=base, sched_hours=2, act_delay_h=-0.5, act_hours=2.0,
                   flight_no="QX1")
    m = model(spark, flights=[on, late, early])
    row = analytics.on_time_performance_by_flight_no(m.flights).first()
    assert (row.arrived, row.on_time) == (3, 2) and abs(row.on_time_share - 2 / 3) < 1e-12


def test_airport_traffic_counts_arrival_on_its_own_day(spark):
    f = flight(1, "AAA", "BBB", sched_dep=dt.datetime(2026, 5, 1, 23), sched_hours=2)
    c = flight(2, "AAA", "BBB", status="Cancelled", act_delay_h=None)
    m = model(spark, flights=[f, c])
    got = sorted(tuple(r) for r in analytics.airport_daily_traffic(m.flights).collect())
    assert got == [("AAA", dt.date(2026, 5, 1), 1, 0), ("BBB", dt.date(2026, 5, 2), 0, 1)]


def test_hub_degree_ties_kept(spark):
    flights = [flight(1, "AAA", "BBB"), flight(2, "BBB", "CCC"), flight(3, "CCC", "AAA"),
               flight(4, "AAA", "AA2")]
    m = model(spark, airports=AP, flights=flights)
    got = sorted(tuple(r) for r in analytics.hub_cities_by_degree(m.routes_view, k=1).collect())
    assert got == [("A", 2), ("B", 2), ("C", 2)]
