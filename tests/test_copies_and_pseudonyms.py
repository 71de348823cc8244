"""The incremental bookings copy, the check of the flights copy, and tickets without personal data."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from airmart.operators import groups
from airmart.plans import bookings_copy, copies, copy_check, pseudonyms
from airmart.sources.jdbc import read_jdbc
from airmart.sources.model import load_model
from tests.builders import airport, flight, frame, leg, model, ticket
from tests.helpers import bag

DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"
DAYS = [dt.datetime(2026, 5, d) for d in (1, 10, 20)]


def tables() -> bookings_copy.CopyTables:
    run = uuid.uuid4().hex[:8]
    return bookings_copy.CopyTables(*(f"{t}_{run}" for t in ("b", "t", "l", "r")))


def state(spark, bookings, tickets=(), legs=()):
    rows = [(ref, day, None if total is None else Decimal(total)) for ref, day, total in bookings]
    return (frame(spark, "bookings", rows), frame(spark, "tickets", list(tickets)),
            frame(spark, "ticket_flights", list(legs)))


def states(spark):
    """The database at three moments: B gets its total and loses a ticket, C appears late."""
    a, b = ("A", dt.datetime(2026, 4, 1), "10"), ("B", dt.datetime(2026, 4, 30), None)
    first = state(spark, [a, a, b], [ticket("1", "A", "P"), ticket("2", "B", "P"), ticket("3", "B", "Q"),
                                     ticket("9", "none", "Q")], [leg("1", 1), leg("1", 1), leg("1", 2), leg("2", 1)])
    later = [ticket("1", "A", "P"), ticket("2", "B", "P"), ticket("4", "C", "Q")]
    second = state(spark, [a, ("B", b[1], "20"), ("C", dt.datetime(2026, 4, 29), "5")], later, [leg("2", 1), leg("4", 1)])
    # A changes long after it was booked, which the copy doesn't look for.
    third = state(spark, [("A", a[1], "99"), ("B", b[1], "77"), ("D", dt.datetime(2026, 5, 19), "1")])
    return [first, second, third]


EXPECTED = [("A", dt.datetime(2026, 4, 1), Decimal(10), 1, 2, DAYS[0]),
            ("B", dt.datetime(2026, 4, 30), Decimal(20), 1, 1, DAYS[0]),
            ("C", dt.datetime(2026, 4, 29), Decimal(5), 1, 1, DAYS[1]),
            ("D", dt.datetime(2026, 5, 19), Decimal(1), 0, 0, DAYS[2])]


def test_incremental_copy_replaces_and_repeats_nothing(spark):
    names = tables()
    for day, tables_then in zip(DAYS, states(spark), strict=True):
        for _ in range(2):
            bookings_copy.copy_bookings(*tables_then, day, names)
    bookings_copy.copy_bookings(*states(spark)[0], DAYS[0], names)
    assert bag(bookings_copy.copy_summary(spark, names).collect()) == bag(EXPECTED)
    assert spark.table(names.runs).count() == 3


def test_incremental_copy_spreads_many_rows_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(groups, "ROWS_IN_PART", 0.25)
    names = tables()
    for day, tables_then in zip(DAYS, states(spark), strict=True):
        bookings_copy.copy_bookings(*tables_then, day, names)
    summary = bookings_copy.copy_summary(spark, names)
    assert "REPARTITION_BY_NUM" in summary._jdf.queryExecution().executedPlan().toString()
    assert bag(summary.collect()) == bag(EXPECTED)


@pytest.mark.parametrize("stop", ["bookings", "tickets", "ticket_flights"])
@pytest.mark.parametrize("restart_later", [False, True])
def test_incremental_copy_continues_after_a_stop(spark, monkeypatch, stop, restart_later):
    names, write = tables(), bookings_copy._write_run
    first, second, third = states(spark)
    bookings_copy.copy_bookings(*first, DAYS[0], names)
    before = bag(bookings_copy.copy_summary(spark, names).collect())

    def stopping(rows, name, *rest):
        written = write(rows, name, *rest)
        if name == stop:
            raise KeyboardInterrupt
        return written

    monkeypatch.setattr(bookings_copy, "_write_run", stopping)
    with pytest.raises(KeyboardInterrupt):
        bookings_copy.copy_bookings(*second, DAYS[1] - dt.timedelta(hours=restart_later), names)
    monkeypatch.undo()
    assert bag(bookings_copy.copy_summary(spark, names).collect()) == before
    bookings_copy.copy_bookings(*second, DAYS[1], names)
    bookings_copy.copy_bookings(*third, DAYS[2], names)
    assert bag(bookings_copy.copy_summary(spark, names).collect()) == bag(EXPECTED)


def test_incremental_copy_from_a_database(spark):
    names = tables()
    for day, tables_then in zip(DAYS, states(spark), strict=True):
        url = f"jdbc:derby:memory:bookings_{uuid.uuid4().hex[:8]};create=true"
        for name, rows in zip(("bookings", "tickets", "ticket_flights"), tables_then, strict=True):
            keys = ", ".join(f"{c} VARCHAR(20)" for c in ("book_ref", "ticket_no") if c in rows.columns)
            rows.write.option("createTableColumnTypes", keys).jdbc(url, name, properties={"driver": DRIVER})
        bookings_copy.copy_bookings_from_database(spark, url, day, names, driver=DRIVER, num_partitions=3)
    assert bag(bookings_copy.copy_summary(spark, names).collect()) == bag(EXPECTED)


def test_database_reads_split_by_time(spark):
    url = f"jdbc:derby:memory:days_{uuid.uuid4().hex[:8]};create=true"
    for kind, dates in (("date", [d.date() for d in DAYS]), ("timestamp_ntz", DAYS)):
        rows = spark.createDataFrame([(d,) for d in [*dates, None]], f"day {kind}")
        rows.write.jdbc(url, f"days_{kind}", properties={"driver": DRIVER})
        options = {"driver": DRIVER, "partition_column": "day", "options": {"preferTimestampNTZ": "true"}}
        found = read_jdbc(spark, url, f"days_{kind}", num_partitions=4, **options)
        assert found.rdd.getNumPartitions() == 4 and bag(found.collect()) == bag(rows.collect())
        narrow = read_jdbc(spark, url, f"days_{kind}", num_partitions=4, bounds=(dates[1], dates[1]), **options)
        assert bag(narrow.collect()) == bag(rows.collect())


def test_flights_copy_check(spark, odd_dir, tmp_dir):
    view = load_model(spark, odd_dir).flights_view.distinct()
    copies.copy_flights_by_departure_date(view, f"{tmp_dir}/copy")
    assert copy_check.compare_flights(view, copies.read_flights_copy(spark, f"{tmp_dir}/copy")).count() == 0

    m = model(spark, airports=[airport("AAA", None), airport("BBB", "B")], flights=[flight(i) for i in range(1, 6)])
    good = copies.with_departure_date(m.flights_view)
    changed = good.where("flight_id = 4").withColumns({"status": F.lit(None).cast("string"), "flight_no": F.lit("x")})
    copy = (good.where("flight_id in (2, 3)").unionByName(good.where("flight_id = 3")).unionByName(changed)
            .unionByName(good.where("flight_id = 4"))
            .unionByName(good.where("flight_id = 5").withColumn("flight_id", F.lit(-5).cast("long"))))
    assert bag(copy_check.compare_flights(m.flights_view, copy).collect()) == bag([
        (1, "missing", None), (3, "repeated", None), (4, "repeated", None), (4, "different", "flight_no,status"),
        (5, "missing", None), (-5, "extra", None)])


def test_pseudonyms(spark, small_dir, tmp_dir):
    people = load_model(spark, small_dir).table("tickets", "book_ref", "passenger_id").collect()
    found = pseudonyms.run_pseudonymised_tickets(spark, small_dir, "made-up secret", f"{tmp_dir}/tickets")
    assert found.columns == ["ticket_no", "book_ref", "passenger"]
    expected = {(r.ticket_no, r.book_ref, hmac.new(b"made-up secret", b"=" + r.passenger_id.encode(),
                                                  hashlib.sha256).hexdigest()) for r in people}
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)
    odd = spark.createDataFrame([("1", None), ("2", ""), ("3", None)], "ticket_no string, passenger_id string")
    a, b, c = (r[0] for r in odd.select(pseudonyms.pseudonym("passenger_id", "s")).collect())
    assert a == c != b
    plan = odd.select(pseudonyms.pseudonym("passenger_id", "made-up secret"))._jdf.queryExecution().toString()
    assert "made-up secret" not in plan
    with pytest.raises(ValueError, match="secret"):
        pseudonyms.pseudonym("passenger_id", "")
