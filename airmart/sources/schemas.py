"""Declared schemas of the seven raw airline tables and of the results table.

Timestamps are wall-clock values without a zone (TIMESTAMP_NTZ); money is
DECIMAL(10,2).  Declaring the schema keeps a job from silently changing type
when an extract is re-exported with different inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


AIRPORTS = _struct(("airport_code", _S), ("airport_name", _S), ("city", _S),
                   ("longitude", T.DoubleType()), ("latitude", T.DoubleType()),
                   ("timezone", _S))
AIRCRAFTS = _struct(("aircraft_code", _S), ("model", _S), ("range", T.IntegerType()))
SEATS = _struct(("aircraft_code", _S), ("seat_no", _S), ("fare_conditions", _S))
FLIGHTS = _struct(("flight_id", T.LongType()), ("flight_no", _S),
                  ("scheduled_departure", _TS), ("scheduled_arrival", _TS),
                  ("departure_airport", _S), ("arrival_airport", _S), ("status", _S),
                  ("aircraft_code", _S), ("actual_departure", _TS), ("actual_arrival", _TS))
BOOKINGS = _struct(("book_ref", _S), ("book_date", _TS), ("total_amount", _MONEY))
TICKETS = _struct(("ticket_no", _S), ("book_ref", _S), ("passenger_id", _S),
                  ("passenger_name", _S), ("contact_data", _S))
TICKET_FLIGHTS = _struct(("ticket_no", _S), ("flight_id", T.LongType()),
                         ("fare_conditions", _S), ("amount", _MONEY))

RESULTS = _struct(("id", T.IntegerType()), ("response", _S))

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "airports": AIRPORTS,
    "aircrafts": AIRCRAFTS,
    "seats": SEATS,
    "flights": FLIGHTS,
    "bookings": BOOKINGS,
    "tickets": TICKETS,
    "ticket_flights": TICKET_FLIGHTS,
}

# Delivered beside the model, not part of it: which aircraft flies a flight, and the
# flights of the shuttle fleet with their aircraft.
SIDE_SCHEMAS: dict[str, T.StructType] = {
    "flight_tails": _struct(("flight_id", T.LongType()), ("tail_number", _S)),
    "shuttle_flights": T.StructType([*FLIGHTS.fields, T.StructField("tail_number", _S)]),
}

# Tables whose extracts may carry exact repeated rows, with their keys.  Rows
# that agree on the key are copies of each other, so the distinct rows of any
# columns that include the key are one per row of the clean table.
# The other tables are keyed and arrive without repeats.
REPEAT_KEYS: dict[str, tuple[str, ...]] = {
    "bookings": ("book_ref",),
    "tickets": ("ticket_no",),
    "ticket_flights": ("ticket_no", "flight_id"),
}
