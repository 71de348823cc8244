"""Second document numbers of one person, and boardings matched with departures."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from airmart.plans.linkage import probable_same_passenger
from airmart.sources.schemas import TICKETS
from airmart.streaming.boardings import flown_legs, start_flown_legs_stream

BOARDINGS = "ticket_no string, flight_id bigint, amount decimal(10,2), boarded_at timestamp_ntz"
DEPARTURES = "flight_id bigint, departure_airport string, actual_departure timestamp_ntz"
START = dt.datetime(2026, 5, 1)


def test_people_are_linked_by_phone_and_name(spark):
    # All names and numbers are made up.
    def person(pid, name, phone):
        return (f"t{pid}{name}", "B", pid, name, None if phone is None else f'{{"phone": "{phone}"}}')
    rows = [
        person("1", "ANN  LEE", "+0 900 111-22-33"), person("2", "Ann Le", "09001112233"),
        person("3", "ANN REE", "0900-111-22-33"), person("4", "BOB LEE", "+0 900 111-22-33"),
        person("5", "ANN LEE", "+0 900 999-99-99"), person("6", "ANN LEE", None), person("7", "ANN LEE", "12"),
        person("8", "ANN LEE", "12"), person("1", "ANNA LEE", "+0 900 111-22-33"),
        # An agency's phone: many people, two of them the same.
        *(person(f"a{i}", f"{i:03d}" * 4, "5550001111") for i in range(200)),
        person("b7", "007007007O07", "555 000 11 11")]
    found = probable_same_passenger(spark.createDataFrame(rows * 2, TICKETS)).collect()
    assert sorted(map(tuple, found)) == [("1", "2"), ("1", "3"), ("a7", "b7")]


def test_streams_in_any_batches_equal_the_tables(spark, tmp_dir):
    rng, hour = random.Random(3), dt.timedelta(hours=1)
    departures = [(i, f"P{i % 5}", START + i * hour) for i in range(240)]
    boardings = [(f"t{k}", i, Decimal(k), left - rng.choice([0, 0.3, 5, 24, 24.5, 30]) * hour)
                 for k, (i, _, left) in enumerate(rng.choices(departures, k=500))]
    boardings += boardings[::9] + [("late", 5, None, departures[5][2] + hour), ("lost", 999, None, START)]
    whole = flown_legs(spark.createDataFrame(boardings, BOARDINGS), spark.createDataFrame(departures, DEPARTURES))
    expected = sorted(map(str, whole.collect()))
    by_id = {i: left for i, _, left in departures}
    assert len(expected) == len({b[0] for b in boardings if b[1] in by_id
                                 and dt.timedelta(0) <= by_id[b[1]] - b[3] <= 24 * hour})

    # Each row comes up to two hours late.  The boardings run a day ahead at first, then the departures do.
    def arriving(rows, time):
        return sorted(rows, key=lambda r: r[time] + rng.uniform(0, 2) * hour)
    sides = (("boardings", BOARDINGS, arriving(boardings, 3), 3), ("departures", DEPARTURES, arriving(departures, 2), 2))
    kept = []
    for day in range(-2, 14, 3):
        for k, (name, schema, rows, time) in enumerate(sides):
            ahead = (1 if day < 5 else -1) * (1 - 2 * k)
            until = START + (day + 3 + ahead) * 24 * hour
            done = next((i for i, r in enumerate(rows) if r[time] > until), len(rows))
            spark.createDataFrame(rows[:done], schema).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/{name}")
            del rows[:done]
        streams = [spark.readStream.schema(schema).parquet(f"{tmp_dir}/{name}") for name, schema, _, _ in sides]
        query = start_flown_legs_stream(*streams, f"{tmp_dir}/legs", f"{tmp_dir}/checkpoint")
        query.awaitTermination()
        kept.append(sum(s.numRowsTotal for s in query.lastProgress.stateOperators))
    assert not sides[0][2] and not sides[1][2]
    assert sorted(map(str, spark.read.parquet(f"{tmp_dir}/legs").select(whole.columns).collect())) == expected
    assert kept[-1] < 200 < len(boardings)
