"""Approximate answers within their stated error, and the delay model on held-out flights."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from airmart.plans import delay_model, estimates
from airmart.sources.model import load_model
from tests.builders import flight, leg, model, ticket
from tests.conftest import duck_for
from tests.helpers import bag


def test_distinct_passengers_within_ten_percent(spark, mid_dir):
    m = load_model(spark, mid_dir)
    got = {(r.departure_airport, r.arrival_airport): r.distinct_passengers for r in
           estimates.approx_distinct_passengers_per_route(
               m.flights, m.raw("ticket_flights"), m.raw("tickets")).collect()}
    exact = {(a, b): n for a, b, n in duck_for(mid_dir).execute(
        estimates.EXACT_DISTINCT_PASSENGERS_PER_ROUTE_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        if n == 0:
            assert got[key] == 0
        else:
            assert abs(got[key] - n) <= 0.1 * n, key


def test_delay_quantiles_rank_error(spark, mid_dir):
    m = load_model(spark, mid_dir)
    got = {r.departure_airport: r for r in
           estimates.approx_delay_quantiles_by_airport(m.flights).collect()}
    rows = m.flights.where(F.col("actual_departure").isNotNull()).select(
        "departure_airport", "scheduled_departure", "actual_departure").collect()
    delays: dict[str, list[float]] = {}
    for r in rows:
        delays.setdefault(r.departure_airport, []).append(
            (r.actual_departure - r.scheduled_departure).total_seconds() / 60)
    assert got.keys() == delays.keys()
    for airport, values in delays.items():
        values.sort()
        n = len(values)
        assert got[airport].flights == n
        for q, v in ((0.5, got[airport].p50), (0.9, got[airport].p90), (0.99, got[airport].p99)):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (airport, q)


def test_frequent_passengers_brute_force(spark):
    # Made-up passengers: p0 holds half of all legs, p1 a quarter, others one leg each.
    tickets = [ticket(f"t{i}", "B", f"p{i}") for i in range(2, 40)]
    tickets += [ticket("h0", "B", "p0"), ticket("h1", "B", "p1")]
    legs = [leg("h0", f) for f in range(40)] + [leg("h1", f) for f in range(20)]
    legs += [leg(f"t{i}", 1) for i in range(2, 22)] + [leg("h0", 0)]
    m = model(spark, tickets=tickets, ticket_flights=legs)
    got = {r.passenger_id: r.legs for r in
           estimates.approx_frequent_passengers(m.tickets, m.ticket_flights, share=0.2).collect()}
    assert got == {"p0": 40.0, "p1": 20.0}


def test_frequent_passengers_match_exact_sql(spark, mid_dir):
    m = load_model(spark, mid_dir)
    got = bag(estimates.approx_frequent_passengers(m.tickets, m.ticket_flights).collect())
    assert got == bag(duck_for(mid_dir).execute(estimates.EXACT_FREQUENT_PASSENGERS_SQL).fetchall())


def _synthetic_flights(seed: int):
    """Made-up flights whose delays depend on the route, plus noise."""
    rng = random.Random(seed)
    routes = [(f"A{i}", f"B{i}", rng.uniform(-20, 60)) for i in range(12)]
    rows = []
    for fid in range(3000):
        dep, arr, effect = routes[fid % len(routes)]
        start = dt.datetime(2026, 3, 1) + dt.timedelta(hours=fid)
        delay_h = (effect + rng.gauss(0, 15)) / 60
        rows.append(flight(fid, dep, arr, sched_dep=start, sched_hours=2.0, act_delay_h=0.0,
                           act_hours=2.0 + delay_h, aircraft=f"K{fid % 3}"))
    return rows


def _holdout_errors(spark, flights_df, split):
    rows = delay_model.training_rows(flights_df)
    train = rows.where(F.col("scheduled_departure") < split)
    test = rows.where(F.col("scheduled_departure") >= split)
    fitted = delay_model.fit_delay_model(train)
    mean = train.agg(F.avg("delay")).first()[0]
    return fitted.contribution(test).agg(
        F.sqrt(F.avg((F.col("delay") - F.col("predicted_delay_minutes")) ** 2)),
        F.sqrt(F.avg((F.col("delay") - F.lit(mean)) ** 2))).first()


def test_delay_model_learns_route_effects(spark):
    m = model(spark, flights=_synthetic_flights(5))
    model_rmse, base_rmse = _holdout_errors(spark, m.flights, "2026-06-01")
    assert model_rmse < 0.6 * base_rmse


def test_delay_model_no_worse_than_mean_on_extract(spark, mid_dir):
    flights = load_model(spark, mid_dir).flights
    model_rmse, base_rmse = _holdout_errors(spark, flights, "2026-07-01")
    assert model_rmse <= 1.02 * base_rmse


def test_delay_model_predicts_every_unflown_flight(spark, mid_dir):
    flights = load_model(spark, mid_dir).flights
    out = delay_model.arrival_delay_model(flights)
    unflown = delay_model.not_yet_flown(flights)
    assert out.count() == unflown.count()
    assert out.where(F.col("predicted_delay_minutes").isNull()).count() == 0


def test_estimates_and_model_run_on_odd_rows(spark, odd_dir):
    """Nulls, repeats and unknown references in the odd extracts break nothing."""
    m = load_model(spark, odd_dir)
    routes = estimates.approx_distinct_passengers_per_route(
        m.flights, m.raw("ticket_flights"), m.raw("tickets"))
    assert routes.where(F.col("distinct_passengers").isNull()).count() == 0
    assert routes.count() == m.flights.select("departure_airport", "arrival_airport").distinct().count()
    quantiles = estimates.approx_delay_quantiles_by_airport(m.flights).collect()
    assert all(r.p50 <= r.p90 <= r.p99 for r in quantiles)
    predicted = delay_model.arrival_delay_model(m.flights)
    assert predicted.count() == delay_model.not_yet_flown(m.flights).count()
