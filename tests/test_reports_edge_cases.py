"""Hand-worked cases for the reports: ties, NULLs, empty input and odd rows."""

from __future__ import annotations

import datetime as dt
from airmart.plans.reports import  operations
from tests.builders import airport, booking, flight, leg, model, ticket


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][0]


def _lists(spark):
    parties = {"B1": ["a", "b"], "B2": ["b", "a"], "B3": ["a", "b"], "B4": ["a", "c"],
               "B5": ["d"], "B6": ["d"]}
    tickets = [ticket(f"{ref}-{i}", ref, pid) for ref, ids in parties.items()
               for i, pid in enumerate(ids)]
    return model(spark, bookings=[booking(r) for r in parties], tickets=tickets)


def test_schedule_gap_cancels_and_spans_days(spark):
    f1 = flight(1, sched_hours=2.0, act_hours=2 + 10 / 60)
    f2 = flight(2, sched_hours=2.0, act_hours=2 - 4 / 60)
    m = model(spark, flights=[f1, f2])
    assert one(operations.schedule_gap_minutes(m.flights_view)) == 6
    long = model(spark, flights=[flight(1, sched_hours=1.0, act_hours=26 + 10 / 60)])
    assert one(operations.schedule_gap_minutes(long.flights_view)) == 1510


def test_destinations_on_day_clock_and_zone(spark):
    aps = [airport("AAA", "Origin"), airport("BBB", "There")]
    f = flight(1, "AAA", "BBB", sched_dep=dt.datetime(2026, 9, 12, 23, 50), act_delay_h=20 / 60)
    m = model(spark, airports=aps, flights=[f])
    day = dt.date(2026, 9, 13)

    def cities(**kw):
        return [r.arrival_city for r in operations.destinations_on_day(
            m.flights_view, "Origin", day, **kw).collect()]

    assert cities() == []
    assert cities(clock="actual") == ["There"]
    assert cities(clock="actual", source_tz="Europe/Moscow") == []


def test_average_daily_departures(spark):
    aps = [airport("AAA", "Origin"), airport("BBB", "There")]
    sept = [flight(i, "AAA", "BBB", sched_dep=dt.datetime(2026, 9, 1 + i % 29, 12)) for i in range(29)]
    late = flight(99, "AAA", "BBB", sched_dep=dt.datetime(2026, 9, 30, 23, 0), act_delay_h=2.0)
    m = model(spark, airports=aps, flights=sept + [late])
    assert one(operations.average_daily_departures(m.flights_view, "Origin", 2026, 9)) == 1
    assert one(operations.average_daily_departures(m.flights_view, "Origin", 2026, 9,
                                                   clock="actual")) == 0
    m59 = model(spark, airports=aps, flights=[
        flight(i, "AAA", "BBB", sched_dep=dt.datetime(2026, 9, 1 + i % 30, 8)) for i in range(59)])
    assert one(operations.average_daily_departures(m59.flights_view, "Origin", 2026, 9)) == 1
    empty = model(spark)
    assert one(operations.average_daily_departures(empty.flights_view)) == 0


def test_top_revenue_ties(spark):
    legs = [leg("t1", 1, "300.00"), leg("t2", 2, "300.00"), leg("t3", 3, None)]
    m = model(spark, flights=[flight(1), flight(2), flight(3)], ticket_flights=legs)
    assert [r.flight_id for r in operations.top_revenue_flight(m.flights, m.ticket_flights)
            .collect()] == [1]
    assert sorted(r.flight_id for r in operations.top_revenue_flight(
        m.flights, m.ticket_flights, keep_ties=True).collect()) == [1, 2]


def test_quietest_days_skip_null_departures(spark):
    flights = [flight(1, sched_dep=dt.datetime(2026, 5, 1, 10)),
               flight(2, sched_dep=dt.datetime(2026, 5, 1, 12)),
               flight(3, sched_dep=dt.datetime(2026, 5, 2, 1, 30)),
               flight(4, status="Scheduled", act_delay_h=None)]
    m = model(spark, flights=flights)
    assert [r.day for r in operations.quietest_days(m.flights).collect()] == [dt.date(2026, 5, 2)]
    moscow = sorted(r.day for r in operations.quietest_days(m.flights, source_tz="Europe/Moscow")
                    .collect())
    assert moscow == [dt.date(2026, 5, 1)]


def _haul(spark, hours):
    aps = [airport(f"A{i}", f"C{i}") for i in range(len(hours))] + [airport("ZZZ", "Z")]
    flights = [flight(i, f"A{i}", "ZZZ", act_hours=h) for i, h in enumerate(hours)]
    return model(spark, airports=aps, flights=flights)


def test_long_haul_top_k_with_and_without_ties(spark):
    m = _haul(spark, [9, 8, 7, 6, 5, 5, 4])
    plain = [r.departure_city for r in operations.long_haul_cities(m.flights_view).collect()]
    assert len(plain) == 5 and plain[:4] == ["C0", "C1", "C2", "C3"] and plain[4] == "C4"
    tied = operations.long_haul_cities(m.flights_view, keep_ties=True).collect()
    assert len(tied) == 6
    exact = _haul(spark, [3])
    assert operations.long_haul_cities(exact.flights_view).count() == 0


def test_fare_class_conflicts(spark):
    from airmart.plans import commercial
    tickets = [ticket("t1", "B1", "a"), ticket("t2", "B1", "b"), ticket("t3", "B2", "c")]
    legs = [leg("t1", 1, fare="Business"), leg("t2", 1, fare="Economy"),
            leg("t3", 1, fare="Economy"), leg("t3", 2, fare="Economy")]
    m = model(spark, tickets=tickets, ticket_flights=legs)
    rows = commercial.booking_fare_class_conflicts(m.tickets, m.ticket_flights).collect()
    assert [(r.book_ref, r.fare_classes, r.legs) for r in rows] == [("B1", 2, 2)]


def test_time_windows_ignore_the_session_zone(spark):
    aps = [airport("AAA", "Origin"), airport("BBB", "There")]
    flights = [flight(1, "AAA", "BBB", sched_dep=dt.datetime(2026, 9, 13, 0, 10)),
               flight(2, "AAA", "BBB", sched_dep=dt.datetime(2026, 9, 13, 23, 50)),
               flight(3, "AAA", "BBB", sched_dep=dt.datetime(2026, 9, 14, 0, 5))]
    m = model(spark, airports=aps, flights=flights)
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            days = sorted(r.day for r in operations.quietest_days(m.flights).collect())
            n = one(operations.average_daily_departures(m.flights_view, "Origin", 2026, 9, days=1))
            cities = operations.destinations_on_day(m.flights_view, "Origin",
                                                    dt.date(2026, 9, 13)).count()
            results.append((days, n, cities))
        finally:
            spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == ([dt.date(2026, 9, 14)], 3, 1)
    assert results[1] == results[0] and results[2] == results[0]
