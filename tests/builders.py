"""Small airline models built row by row for edge-case tests.

All names, codes and contact values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from airmart.sources.model import AirlineModel
from airmart.sources.schemas import TABLE_SCHEMAS


def frame(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def model(spark: SparkSession, **tables: list[tuple]) -> AirlineModel:
    """A model whose missing tables are empty."""
    frames = {name: frame(spark, name, tables.get(name, [])) for name in TABLE_SCHEMAS}
    return AirlineModel.from_frames(spark, **frames)


T0 = dt.datetime(2026, 5, 1, 10, 0)


def flight(fid: int, dep: str = "AAA", arr: str = "BBB", status: str | None = "Arrived",
           sched_dep: dt.datetime = T0, sched_hours: float = 2.0, act_delay_h: float | None = 0.0,
           act_hours: float | None = 2.0, aircraft: str = "X01", flight_no: str | None = None):
    """A flights row; actual times are set when both offsets are given."""
    act_dep = sched_dep + dt.timedelta(hours=act_delay_h) if act_delay_h is not None else None
    act_arr = act_dep + dt.timedelta(hours=act_hours) if (act_dep and act_hours is not None) else None
    return (fid, flight_no or f"QX{fid:04d}", sched_dep, sched_dep + dt.timedelta(hours=sched_hours),
            dep, arr, status, aircraft, act_dep, act_arr)


def airport(code: str, city: str | None):
    return (code, f"{code} field", city, 0.0, 0.0, "UTC")


def booking(ref: str, total: str | None = "100.00"):
    return (ref, dt.datetime(2026, 1, 1), Decimal(total) if total is not None else None)


def ticket(no: str, ref: str, pid: str, name: str | None = None, contact: str | None = "{}"):
    return (no, ref, pid, name or f"NAME {pid}", contact)


def leg(no: str, fid: int, amount: str | None = "100.00", fare: str = "Economy"):
    return (no, fid, fare, Decimal(amount) if amount is not None else None)
