"""A small airline whose answers can be worked out by hand; all values are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from airmart.sources.model import AirlineModel
from tests.builders import T0, airport, booking, flight, leg, model, ticket

DAY = dt.timedelta(days=1)


def world(spark: SparkSession) -> AirlineModel:
    """Five flights between three cities, three bookings and seven legs.

    Flight 1 has four legs, flight 2 leaves 30 minutes late, flight 3 is cancelled, flight 4
    is yet to come and flight 5 has no status.  One ticket has no booking, one leg no ticket
    and one no flight.
    """
    never = {"act_delay_h": None}
    return model(
        spark,
        airports=[airport("AAA", "Alpha"), airport("BBB", "Beta"), airport("CCC", "Gamma")],
        aircrafts=[("X01", "Model One", 5000), ("X02", "Model Two", 100)],
        seats=[("X01", "1A", "Economy"), ("X01", "1B", "Economy")],
        flights=[
            flight(1, "AAA", "BBB"),
            flight(2, "BBB", "AAA", sched_dep=T0 + DAY, act_delay_h=0.5),
            flight(3, "AAA", "BBB", "Cancelled", sched_dep=T0 + 2 * DAY, **never),
            flight(4, "AAA", "CCC", "Scheduled", sched_dep=T0 + 9 * DAY, **never),
            flight(5, "AAA", "BBB", None, **never)],
        bookings=[booking("B1", "400.00"), booking("B2", "100.00"), booking("B3", None)],
        tickets=[ticket("t1", "B1", "P1", "ANN", '{"phone": "1", "email": "a@b"}'),
                 ticket("t2", "B1", "P2", "BOB", None),
                 ticket("t3", "B2", "P1", "Ann", '{"phone": "2"}'), ticket("t4", "B9", "P3")],
        ticket_flights=[leg("t1", 1), leg("t1", 2, "200.00"), leg("t2", 1), leg("t3", 3, "50.00"),
                        leg("t4", 1, None), leg("t9", 1, "70.00"), leg("t3", 99, "10.00")])
