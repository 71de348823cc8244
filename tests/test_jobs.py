"""Jobs that write tables: publishing, copies, loading, quarantine and streams."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airmart.plans import copies, history, load, quality
from airmart.plans.views import flights_view
from airmart.session import shared_dir
from airmart.sources.jdbc import read_jdbc
from airmart.sources.model import MissingColumnError, load_model, read_table
from airmart.streaming import departures, revenue
from tests.builders import airport, flight, frame, leg, model
from tests.helpers import bag


def test_strict_read_fails_on_missing_column(spark, tmp_dir):
    path = f"{tmp_dir}/seats.parquet"
    spark.createDataFrame([("X", "1A")], "aircraft_code string, seat_no string").write.parquet(path)
    with pytest.raises(MissingColumnError):
        read_table(spark, path, "seats")


def test_load_counts_and_rerun(spark, odd_dir, tmp_dir):
    out = {r.table_name: r for r in load.load_all(spark, odd_dir, tmp_dir).collect()}
    assert set(out) == {"airports", "aircrafts", "seats", "flights", "bookings", "tickets",
                        "ticket_flights"}
    t = out["ticket_flights"]
    assert t.rows_read == pq.ParquetFile(f"{odd_dir}/ticket_flights.parquet").metadata.num_rows
    assert t.repeated_rows == t.rows_read - t.rows_written and t.repeated_rows > 0
    again = {r.table_name: tuple(r) for r in load.load_all(spark, odd_dir, tmp_dir).collect()}
    assert again == {k: tuple(v) for k, v in out.items()}
    assert spark.read.parquet(f"{tmp_dir}/tickets").count() == out["tickets"].rows_written


def test_jdbc_copy_of_seats_replaces_whole_table(spark, small_dir, tmp_dir):
    url = f"jdbc:derby:memory:seats_{uuid.uuid4().hex[:8]};create=true"
    driver = "org.apache.derby.jdbc.EmbeddedDriver"
    seats = load_model(spark, small_dir).raw("seats")
    seats.write.jdbc(url, "seats", properties={"driver": driver})
    target = f"{tmp_dir}/seats_copy"
    spark.createDataFrame([("ZZZ", "99Z", "Economy")], seats.schema).write.parquet(target)
    copies.copy_jdbc_table(spark, url, "seats", target, driver=driver)
    copies.copy_jdbc_table(spark, url, "seats", target, driver=driver)
    assert bag(spark.read.parquet(target).collect()) == bag(seats.collect())


def test_jdbc_range_partitioned_read(spark, small_dir):
    url = f"jdbc:derby:memory:flights_{uuid.uuid4().hex[:8]};create=true"
    driver = "org.apache.derby.jdbc.EmbeddedDriver"
    ids = load_model(spark, small_dir).raw("flights").select("flight_id", "flight_no")
    ids.write.jdbc(url, "flights", properties={"driver": driver})
    df = read_jdbc(spark, url, "flights", driver=driver, partition_column="flight_id",
                   num_partitions=4)
    assert df.rdd.getNumPartitions() == 4
    assert bag(df.collect()) == bag(ids.collect())


def _copy_model(spark, days):
    aps = [airport("AAA", "A"), airport("BBB", "B")]
    flights = [flight(i, "AAA", "BBB", sched_dep=dt.datetime(2026, 5, d, 9)) for i, d in enumerate(days)]
    flights.append(flight(len(days), "AAA", "BBB", status="Scheduled", act_delay_h=None))
    return model(spark, airports=aps, flights=flights)


def _partitions(path):
    return sorted(d for d in os.listdir(path) if d.startswith(copies.PARTITION_COLUMN))


def test_flights_copy_partitions_and_rerun_drops_stale(spark, tmp_dir):
    target = f"{tmp_dir}/flights_copy"
    copies.copy_flights_by_departure_date(_copy_model(spark, [1, 2]).flights_view, target)
    assert len(_partitions(target)) == 3
    copies.copy_flights_by_departure_date(_copy_model(spark, [3]).flights_view, target)
    parts = _partitions(target)
    assert len(parts) == 2 and any("2026-05-03" in p for p in parts)
    back = copies.flights_copy_for_date(spark, target, "2026-05-03")
    assert dict(back.dtypes)[copies.PARTITION_COLUMN] == "date" and back.count() == 1
    assert copies.flights_copy_for_date(spark, target, None).count() == 1
    assert copies.flights_copy_for_date(spark, target, "2026-05-01").count() == 0


def test_upsert_moves_changed_rows_and_is_idempotent(spark, tmp_dir):
    target = f"{tmp_dir}/flights_copy"
    first = _copy_model(spark, [1, 2])
    copies.upsert_flights_copy(spark, copies.with_departure_date(first.flights_view), target)
    aps = [airport("AAA", "A"), airport("BBB", "B")]
    changed = model(spark, airports=aps, flights=[
        flight(2, "AAA", "BBB", sched_dep=dt.datetime(2026, 5, 4, 9))])
    current = copies.with_departure_date(changed.flights_view)
    copies.upsert_flights_copy(spark, current, target)
    after = copies.read_flights_copy(spark, target).collect()
    rows = {r.flight_id: r[copies.PARTITION_COLUMN] for r in after}
    assert rows == {0: dt.date(2026, 5, 1), 1: dt.date(2026, 5, 2), 2: dt.date(2026, 5, 4)}
    copies.upsert_flights_copy(spark, current, target)
    assert bag(copies.read_flights_copy(spark, target).collect()) == bag(after)


def test_upsert_rewrites_only_touched_dates(spark, tmp_dir):
    target = f"{tmp_dir}/flights_copy"
    first = copies.with_departure_date(_copy_model(spark, [1, 2, 3]).flights_view)
    copies.upsert_flights_copy(spark, first, target)
    untouched = [f for f in os.listdir(f"{target}/{copies.PARTITION_COLUMN}=2026-05-01")
                 if f.endswith(".parquet")]
    aps = [airport("AAA", "A"), airport("BBB", "B")]
    # Flight 1 changes status on its own date; flight 9 is new on an existing date.
    update = copies.with_departure_date(model(spark, airports=aps, flights=[
        flight(1, "AAA", "BBB", status="Arrived", sched_dep=dt.datetime(2026, 5, 2, 9),
               act_hours=3.0),
        flight(9, "AAA", "BBB", sched_dep=dt.datetime(2026, 5, 3, 7))]).flights_view)
    copies.upsert_flights_copy(spark, update, target)
    assert sorted(f for f in os.listdir(f"{target}/{copies.PARTITION_COLUMN}=2026-05-01")
                  if f.endswith(".parquet")) == untouched
    rows = {r.flight_id: (r[copies.PARTITION_COLUMN], r.actual_duration)
            for r in copies.read_flights_copy(spark, target).collect()}
    assert rows[1] == (dt.date(2026, 5, 2), 10800) and rows[9][0] == dt.date(2026, 5, 3)
    assert len(rows) == 5


def _update(spark):
    """Flight 1 moves to a date of its own, flight 9 is new."""
    aps = [airport("AAA", "A"), airport("BBB", "B")]
    return copies.with_departure_date(model(spark, airports=aps, flights=[
        flight(1, "AAA", "BBB", sched_dep=dt.datetime(2026, 5, 8, 9)),
        flight(9, "AAA", "BBB", sched_dep=dt.datetime(2026, 5, 3, 7))]).flights_view)


@pytest.mark.parametrize("lost", ["2026-05-02", "2026-05-03", "2026-05-08", None])
def test_upsert_rerun_after_stop_restores_every_flight(spark, tmp_dir, monkeypatch, lost):
    """A stop between deleting a date's folder and moving in the new one loses no flight."""
    first = copies.with_departure_date(_copy_model(spark, [1, 2, 3]).flights_view)
    whole, target = f"{tmp_dir}/whole", f"{tmp_dir}/copy"
    for t in (whole, target):
        copies.upsert_flights_copy(spark, first, t)
    copies.upsert_flights_copy(spark, _update(spark), whole)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(copies, "_apply_change", stop)
        copies.upsert_flights_copy(spark, _update(spark), target)
    folder = f"{target}/{copies.PARTITION_COLUMN}={lost}"
    for name in os.listdir(folder) if os.path.isdir(folder) else []:
        os.remove(f"{folder}/{name}")
    copies.upsert_flights_copy(spark, _update(spark), target)
    rows = bag(copies.read_flights_copy(spark, target).collect())
    assert rows == bag(copies.read_flights_copy(spark, whole).collect())
    assert len(rows) == 5


def test_upsert_refuses_data_without_marker_but_repeats_a_stopped_first_load(spark, tmp_dir,
                                                                          monkeypatch):
    first = copies.with_departure_date(_copy_model(spark, [1, 2]).flights_view)
    target = f"{tmp_dir}/copy"
    copies.upsert_flights_copy(spark, first, target)
    os.remove(f"{target}/_SUCCESS")
    with pytest.raises(copies.IncompleteCopyError):
        copies.upsert_flights_copy(spark, _update(spark), target)
    assert copies.read_flights_copy(spark, target).count() == 3

    second, write = f"{tmp_dir}/second", copies.write_flights_copy

    def stop(rows, to, fmt="parquet"):
        write(rows.limit(1), to, fmt)
        os.remove(f"{to}/_SUCCESS")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(copies, "write_flights_copy", stop)
        copies.upsert_flights_copy(spark, first, second)
    copies.upsert_flights_copy(spark, first, second)
    assert copies.read_flights_copy(spark, second).count() == 3


def test_upsert_into_a_catalog_table(spark, tmp_dir):
    table = f"flights_copy_{uuid.uuid4().hex[:8]}"
    first = copies.with_departure_date(_copy_model(spark, [1, 2, 3]).flights_view)
    copies.upsert_flights_copy(spark, first, table)
    copies.upsert_flights_copy(spark, _update(spark), table)
    rows = {r.flight_id: r[copies.PARTITION_COLUMN] for r in spark.table(table).collect()}
    assert len(rows) == 5 and rows[1] == dt.date(2026, 5, 8) and rows[9] == dt.date(2026, 5, 3)


def test_flights_view_of_a_database_with_text_durations(spark, tmp_dir):
    url = f"jdbc:derby:memory:view_{uuid.uuid4().hex[:8]};create=true"
    driver = "org.apache.derby.jdbc.EmbeddedDriver"
    source = _copy_model(spark, [1, 2, 3]).flights_view
    texts = {c: F.when(F.col(c).isNotNull(), F.lit(t)) for c, t in
             (("scheduled_duration", "02:00:00"), ("actual_duration", "1 day -22:00:00"))}
    zoned = {c: F.expr(f"timestamp_micros(timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01', {c}))")
             for c in source.columns if source.schema[c].dataType.typeName() == "timestamp_ntz"}
    source.withColumns({**texts, **zoned}).write.jdbc(url, "flights_v", properties={"driver": driver})
    target = f"{tmp_dir}/imported"
    copies.import_flights_from_database(spark, url, target, driver=driver, num_partitions=2)
    copy = copies.read_flights_copy(spark, target)
    assert bag(copy.collect()) == bag(copies.with_departure_date(source).collect())


def test_missing_column_is_noticed_on_every_load(spark, tmp_dir):
    path = f"{tmp_dir}/seats.parquet"
    rows = spark.createDataFrame([("X", "1A", "Economy")],
                                 "aircraft_code string, seat_no string, fare_conditions string")
    rows.write.parquet(path)
    assert read_table(spark, path, "seats").count() == 1
    rows.drop("fare_conditions").write.mode("overwrite").parquet(path)
    with pytest.raises(MissingColumnError):
        read_table(spark, path, "seats")


def test_history_keeps_versions_and_repeats_no_extract(spark):
    table = f"history_{uuid.uuid4().hex[:8]}"
    days = [dt.datetime(2026, 5, d) for d in (1, 2, 3, 4)]

    def extract(*statuses):
        return frame(spark, "flights", [flight(i, status=s) for i, s in enumerate(statuses)
                                        if s != "gone"])

    history.load_extract(extract("Scheduled", None, "On Time"), days[0], table)
    history.load_extract(extract("Arrived", None, "gone"), days[1], table)
    history.load_extract(extract("Arrived", "Delayed", "gone", "On Time"), days[2], table)
    last = extract("Scheduled", "Delayed", "On Time", "On Time")
    history.load_extract(last, days[3], table)
    expected = {(0, "Scheduled", days[0], days[1]), (0, "Arrived", days[1], days[3]),
                (0, "Scheduled", days[3], None), (1, None, days[0], days[2]),
                (1, "Delayed", days[2], None), (2, "On Time", days[0], days[1]),
                (2, "On Time", days[3], None), (3, "On Time", days[2], None)}
    for _ in range(2):
        rows = history.read_history(spark, table).collect()
        assert {(r.flight_id, r.status, r.valid_from, r.valid_to) for r in rows} == expected
        assert len(rows) == len(expected)
        history.load_extract(last, days[3], table)


def test_quarantine_splits_legs_without_overlap(spark, odd_dir, tmp_dir):
    m = load_model(spark, odd_dir)
    quality.quarantine_orphan_legs(m.ticket_flights, m.raw("tickets"), m.flights,
                                   f"{tmp_dir}/clean", f"{tmp_dir}/quarantine")
    clean = spark.read.parquet(f"{tmp_dir}/clean")
    held = spark.read.parquet(f"{tmp_dir}/quarantine")
    assert set(r.reason for r in held.collect()) <= {"unknown_ticket", "unknown_flight",
                                                     "unknown_ticket_and_flight"}
    both = bag(clean.collect() + held.drop("reason").collect())
    assert both == bag(m.raw("ticket_flights").distinct().collect())


def _split_files(spark, rows, schema_name, folder, parts, only=None):
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        if only is not None and i not in only:
            continue
        chunk = rows[i::parts]
        frame(spark, schema_name, chunk).coalesce(1).write.parquet(f"{folder}/part{i:02d}")
    return f"{folder}/part*"


def test_revenue_stream_survives_restart_and_counts_late_repeats_once(spark, tmp_dir):
    legs = [leg(f"t{i}", i % 5, "100.00" if i % 7 else None) for i in range(40)]
    legs += [legs[3], legs[11]]  # the same legs again, arriving late
    # The first three files arrive, the job stops, three more arrive, the job restarts.
    source = _split_files(spark, legs, "ticket_flights", f"{tmp_dir}/in", 6, only={0, 1, 2})
    target, cp = f"{tmp_dir}/totals", f"{tmp_dir}/cp"
    q = revenue.start_flight_revenue_stream(spark, source, target, cp, max_files_per_trigger=2)
    q.awaitTermination()
    _split_files(spark, legs, "ticket_flights", f"{tmp_dir}/in", 6, only={3, 4, 5})
    q = revenue.start_flight_revenue_stream(spark, source, target, cp, max_files_per_trigger=2)
    q.awaitTermination()
    got = bag(revenue.current_flight_revenue(spark, target).collect())
    assert len(got) == len({r[0] for r in got})
    distinct = frame(spark, "ticket_flights", legs).dropDuplicates(["ticket_no", "flight_id"])
    want = bag(distinct.groupBy("flight_id").agg(F.count("*"), F.sum("amount")).collect())
    assert got == want


def test_revenue_batch_repeated_after_a_stop(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(revenue, "BATCHES_PER_SNAPSHOT", 2)
    target = f"{tmp_dir}/totals"

    def totals(rows):
        return spark.createDataFrame(rows, "flight_id bigint, legs bigint, revenue decimal(20,2)")

    batches = [[(1, 1, None), (2, 1, None)], [(2, 5, None), (3, 1, None)], [(3, 2, None)]]
    for number, rows in enumerate(batches):
        revenue.write_totals(totals(rows), number, target)
        written = spark.read.parquet(f"{target}/whole=false/batch={number}")
        assert written.count() == len(rows)  # only what changed
    expected = {1: 1, 2: 5, 3: 2}
    assert {r.flight_id: r.legs for r in
            revenue.current_flight_revenue(spark, target).collect()} == expected
    # The last batches stopped while they were written, and come again.
    for folder in ("whole=true/batch=1", "whole=false/batch=1", "whole=false/batch=2"):
        for name in os.listdir(f"{target}/{folder}"):
            os.remove(f"{target}/{folder}/{name}")
    for number in (1, 2):
        revenue.write_totals(totals(batches[number]), number, target)
    assert {r.flight_id: r.legs for r in
            revenue.current_flight_revenue(spark, target).collect()} == expected


def test_shared_folder_is_required_on_a_cluster():
    class Context:
        master = "yarn"

        def getConf(self):
            return {}

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(Session())


def test_departures_stream_counts_late_rows_in_their_day(spark, tmp_dir):
    rows = [flight(i, sched_dep=dt.datetime(2026, 5, 1 + i % 3, 8)) for i in range(12)]
    rows.append(flight(50, sched_dep=dt.datetime(2026, 5, 1, 9)))  # a late row for day one
    rows.append(flight(51, status="Cancelled", act_delay_h=None))
    source = _split_files(spark, rows, "flights", f"{tmp_dir}/in", 4, only={0, 1})
    target, cp = f"{tmp_dir}/counts", f"{tmp_dir}/cp"
    departures.start_departures_stream(spark, source, target, cp).awaitTermination()
    _split_files(spark, rows, "flights", f"{tmp_dir}/in", 4, only={2, 3})
    departures.start_departures_stream(spark, source, target, cp).awaitTermination()
    got = {r.day: r.departures for r in spark.read.parquet(target).collect()}
    assert got == {dt.date(2026, 5, 1): 5, dt.date(2026, 5, 2): 4, dt.date(2026, 5, 3): 4}


def test_departures_stream_reads_small_files_in_one_batch(spark, tmp_dir):
    rows = [flight(i, sched_dep=dt.datetime(2026, 5, 1 + i % 3, 8)) for i in range(12)]
    source = _split_files(spark, rows, "flights", f"{tmp_dir}/in", 6, only=set(range(6)))
    query = departures.start_departures_stream(spark, source, f"{tmp_dir}/counts", f"{tmp_dir}/cp")
    query.awaitTermination()
    assert sum(p.numInputRows > 0 for p in query.recentProgress) == 1
    assert {r.departures for r in spark.read.parquet(f"{tmp_dir}/counts").collect()} == {4}


def test_copies_are_found_in_sorted_rows(spark):
    legs = [leg("t1", 1), leg("t1", 1), leg("t1", 2, None), leg("t1", 2, None), leg("t2", 1)]
    once = model(spark, ticket_flights=legs).leg_amounts
    assert sorted((r.ticket_no, r.flight_id, r.amount is None) for r in once.collect()) == [
        ("t1", 1, False), ("t1", 2, True), ("t2", 1, False)]
    # No hash table holds the rows of a task.
    assert "HashAggregate" not in once._jdf.queryExecution().executedPlan().toString()


def test_flights_view_unknown_airport_and_negative_duration(spark):
    aps = [airport("AAA", "A")]
    m = model(spark, airports=aps, flights=[flight(1, "AAA", "QQQ", act_hours=-0.5)])
    row = flights_view(m.flights, m.airports).first()
    assert row.departure_city == "A" and row.arrival_city is None
    assert row.scheduled_duration == 7200 and row.actual_duration == -1800


def test_hive_format_copy_in_own_session(small_dir, tmp_dir):
    import subprocess
    import sys
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-m", "tests.hive_copy_job", f"{small_dir}/seats.parquet",
                          tmp_dir], cwd=tmp_dir, capture_output=True, text=True, timeout=600,
                         env={**os.environ, "PYTHONPATH": repo})
    line = [ln for ln in out.stdout.splitlines() if ln.startswith("ROWS")]
    assert line, out.stderr[-2000:]
    _, copied, source, _, provider = line[0].split()
    assert copied == source and provider.lower() == "hive"


def test_checkpointing_job_without_configured_folder(small_dir, tmp_dir):
    import subprocess
    import sys
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    empty_conf = os.path.join(tmp_dir, "conf")
    os.makedirs(empty_conf)
    env = {**os.environ, "PYTHONPATH": repo, "SPARK_CONF_DIR": empty_conf}
    out = subprocess.run([sys.executable, "-m", "tests.unset_checkpoint_job", small_dir],
                         cwd=tmp_dir, capture_output=True, text=True, timeout=600, env=env)
    line = [ln for ln in out.stdout.splitlines() if ln.startswith("BEFORE")]
    assert line, out.stderr[-2000:]
    assert line[0].startswith("BEFORE None") and line[0].endswith("AFTER True")
