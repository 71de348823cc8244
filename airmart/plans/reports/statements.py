"""Shared SQL building blocks for the statements that cross-check the jobs.

The statements run over the raw tables registered under their own names, so
they remove exact repeats themselves, and they build flights_view the same
way the library does: cities of both airports, durations in whole seconds.
"""

# flights_view and routes_view as common table expressions.
VIEWS_CTE = """
fv AS (
  SELECT f.flight_id, f.flight_no, f.scheduled_departure, f.scheduled_arrival,
         f.departure_airport, da.city AS departure_city,
         f.arrival_airport, aa.city AS arrival_city,
         f.status, f.aircraft_code, f.actual_departure, f.actual_arrival,
         CAST(trunc((epoch_us(f.scheduled_arrival) - epoch_us(f.scheduled_departure)) / 1000000.0) AS BIGINT) AS scheduled_duration,
         CAST(trunc((epoch_us(f.actual_arrival) - epoch_us(f.actual_departure)) / 1000000.0) AS BIGINT) AS actual_duration
  FROM flights f
  LEFT JOIN airports da ON da.airport_code = f.departure_airport
  LEFT JOIN airports aa ON aa.airport_code = f.arrival_airport
),
routes AS (
  SELECT DISTINCT departure_airport, arrival_airport, departure_city, arrival_city FROM fv
),
b AS (SELECT DISTINCT * FROM bookings),
t AS (SELECT DISTINCT * FROM tickets),
tf AS (SELECT DISTINCT * FROM ticket_flights)
"""


def with_views(body: str) -> str:
    """Prefix a statement with the shared views; ``body`` may add CTEs after a comma."""
    body = body.strip()
    if body.upper().startswith("WITH RECURSIVE "):
        return "WITH RECURSIVE " + VIEWS_CTE + ",\n" + body[15:]
    if body.upper().startswith("WITH "):
        return "WITH " + VIEWS_CTE + ",\n" + body[5:]
    return "WITH " + VIEWS_CTE + "\n" + body
