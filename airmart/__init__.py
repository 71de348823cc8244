"""airmart: airline booking analytics on Spark DataFrames.

The library turns the raw extracts of an airline booking database (airports,
aircrafts, seats, flights, bookings, tickets, ticket_flights) into reports,
data-quality checks, warehouse copies and a published results table.  Every
job is a function from DataFrames to a DataFrame, so it runs on whatever
SparkSession the caller supplies, from ``local[*]`` to a large cluster.
"""

__version__ = "0.1.0"
