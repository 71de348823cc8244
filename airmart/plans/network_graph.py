"""Multi-hop questions about the route network: reachability, transfers, islands.

The graph's nodes are cities; a directed edge joins the cities of every
routes_view row, any status, timing ignored, rows with a NULL city left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmart.functions.status import not_cancelled
from airmart.operators.graph import connected_components, importance, shortest_hops
from airmart.plans.reports.statements import with_views
from airmart.sources.model import load_model


def city_edges(routes: DataFrame) -> DataFrame:
    dep, arr = F.col("departure_city"), F.col("arrival_city")
    return routes.where(dep.isNotNull() & arr.isNotNull()).select(
        dep.alias("src"), arr.alias("dst")).distinct()


def busiest_city(flights_v: DataFrame) -> DataFrame:
    """The city that most flights leave from, the smallest of equals, as ``source``; or no row."""
    counts = (flights_v.where(F.col("departure_city").isNotNull()).groupBy("departure_city")
              .agg(F.count("*").alias("n")))
    return (counts.agg(F.min_by("departure_city", F.struct(-F.col("n"), "departure_city"))
                       .alias("source")).where(F.col("source").isNotNull()))


def cities_reachable_from_origin(flights_v: DataFrame, routes: DataFrame,
                                 origin: str | None = None) -> DataFrame:
    """Cities other than ``origin`` reachable from it, with the least number of flights.

    Without an ``origin`` the search starts from the busiest city.
    """
    sources = busiest_city(flights_v) if origin is None else \
        routes.sparkSession.createDataFrame([(origin,)], "source string")
    hops = shortest_hops(city_edges(routes), sources)
    return hops.where(F.col("node") != F.col("source")).select(F.col("node").alias("city"), "hops")


def min_transfers_between_cities(routes: DataFrame) -> DataFrame:
    """For every ordered pair of distinct cities with a path, the least number of flights."""
    edges = city_edges(routes)
    sources = edges.select(F.col("src").alias("source")).distinct()
    hops = shortest_hops(edges, sources)
    return hops.where(F.col("source") != F.col("node")).select(
        F.col("source").alias("from_city"), F.col("node").alias("to_city"), "hops")


def route_network_components(airports: DataFrame, routes: DataFrame) -> DataFrame:
    """Each airport city with the smallest city of its island of the network."""
    nodes = airports.where(F.col("city").isNotNull()).select(F.col("city").alias("node"))
    return connected_components(nodes, city_edges(routes)).select(
        F.col("node").alias("city"), "component")


def hub_importance(flights_v: DataFrame, damping: float = 0.85) -> DataFrame:
    """How important each city is as a hub: flights from important cities count for more.

    The weight of a connection is its number of flights that were not cancelled.
    """
    edges = flights_v.where(not_cancelled()).where("departure_city != arrival_city").groupBy(
        F.col("departure_city").alias("src"), F.col("arrival_city").alias("dst")).agg(F.count("*").alias("weight"))
    return importance(edges, damping).withColumnRenamed("node", "city")


def run_cities_reachable_from_origin(spark: SparkSession, source_dir: str) -> DataFrame:
    m = load_model(spark, source_dir)
    return cities_reachable_from_origin(m.flights_view, m.routes_view)


def run_min_transfers_between_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return min_transfers_between_cities(load_model(spark, source_dir).routes_view)


def run_route_network_components(spark: SparkSession, source_dir: str) -> DataFrame:
    m = load_model(spark, source_dir)
    return route_network_components(m.airports, m.routes_view)


def run_hub_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    return hub_importance(load_model(spark, source_dir).flights_view)


_EDGES = """
WITH RECURSIVE e AS (SELECT DISTINCT departure_city AS s, arrival_city AS d FROM routes
                     WHERE departure_city IS NOT NULL AND arrival_city IS NOT NULL),
n AS (SELECT count(DISTINCT city) AS cities FROM airports)
"""

CITIES_REACHABLE_FROM_ORIGIN_SQL = with_views(_EDGES + """,
o AS (SELECT departure_city AS origin FROM fv WHERE departure_city IS NOT NULL
      GROUP BY departure_city ORDER BY count(*) DESC, departure_city LIMIT 1),
r(city, hops) AS (SELECT origin, 0 FROM o
                  UNION SELECT e.d, r.hops + 1 FROM r JOIN e ON e.s = r.city
                  WHERE r.hops < (SELECT cities FROM n))
SELECT city, CAST(min(hops) AS INTEGER) AS hops FROM r WHERE city <> (SELECT origin FROM o) GROUP BY city""")

MIN_TRANSFERS_BETWEEN_CITIES_SQL = with_views(_EDGES + """,
r(src, city, hops) AS (SELECT DISTINCT s, s, 0 FROM e
                       UNION SELECT r.src, e.d, r.hops + 1 FROM r JOIN e ON e.s = r.city
                       WHERE r.hops < (SELECT cities FROM n))
SELECT src AS from_city, city AS to_city, CAST(min(hops) FILTER (WHERE hops > 0) AS INTEGER) AS hops
FROM r WHERE src <> city GROUP BY src, city""")

ROUTE_NETWORK_COMPONENTS_SQL = with_views("""
WITH RECURSIVE l AS (SELECT departure_city AS s, arrival_city AS d FROM routes
                     WHERE departure_city IS NOT NULL AND arrival_city IS NOT NULL
                     UNION SELECT arrival_city, departure_city FROM routes
                     WHERE departure_city IS NOT NULL AND arrival_city IS NOT NULL),
r(c, x) AS (SELECT DISTINCT city, city FROM airports WHERE city IS NOT NULL
            UNION SELECT r.c, l.d FROM r JOIN l ON l.s = r.x)
SELECT c AS city, min(x) AS component FROM r GROUP BY c""")
