"""The payment stream, stopped mid-merge and restarted from its checkpoint,
ends equal to the batch latest-version table and its monthly revenue."""

from __future__ import annotations

import pytest

from mrrkit.operators import enrich, staging
from mrrkit.session import job_database, job_folder
from mrrkit.sources import tables
from mrrkit.streaming import payments
from mrrkit.streaming.arrivals import StreamStopped, read_arrivals
from tests.conftest import data_dir
from tests.oracle import spark_rows


@pytest.mark.parametrize("stop", [2, 3], ids=["before the payments change", "between payments and revenue"])
def test_payment_stream_survives_a_stop(spark, monkeypatch, stop):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/raw_payments.parquet")
    landing, checkpoint = job_folder(spark, "landing"), job_folder(spark, "checkpoint")
    raw.repartitionByRange(4, "updated_at").write.parquet(landing)
    database = job_database(spark, "stream-test")
    latest, revenue = f"{database}.latest", f"{database}.revenue"
    load = lambda: payments.payments_continuously(spark, read_arrivals(spark, landing, 1), latest, checkpoint, revenue)
    switch, calls = tables.switch_version, []

    def stop_once(*args):
        calls.append(args)
        if len(calls) == stop + 1:
            raise InterruptedError("stopped before a new version became current")
        return switch(*args)

    monkeypatch.setattr(tables, "switch_version", stop_once)
    with pytest.raises(StreamStopped):
        load()
    result = load()
    batch = enrich.latest_payments(staging.stage_payments(raw))
    assert spark_rows(result) == spark_rows(batch)
    assert spark_rows(tables.read_table(spark, revenue)) == spark_rows(payments.monthly_paid_revenue(batch))


def test_event_streams_end_equal_to_batch(spark):
    from mrrkit.operators import events as batch_events
    from mrrkit.streaming import events

    raw = spark.read.parquet(f"{data_dir('sf0.001')}/raw_events.parquet")
    out, database = job_folder(spark, "event-stream-test"), job_database(spark, "event-stream-test")
    landing = f"{out}/landing"
    raw.repartitionByRange(3, "updated_at").write.parquet(landing)
    dau = events.daily_active_users_continuously(
        spark, read_arrivals(spark, landing, 1), f"{database}.seen", f"{database}.dau", f"{out}/_checkpoint_dau"
    )
    staged = staging.stage_events(raw)
    assert spark_rows(dau) == spark_rows(batch_events.daily_active_users(staged))
    stored = events.stage_events_continuously(
        spark, read_arrivals(spark, landing, 1), f"{database}.events", f"{out}/_checkpoint_events"
    )
    ids = [r.event_id for r in stored.where("event_id <> '_SIN_EVENT'").select("event_id").collect()]
    assert len(ids) == len(set(ids)) == staged.where("event_id <> '_SIN_EVENT'").select("event_id").distinct().count()


EVENT_COLUMNS = "event_id user_id event_ts event_name session_id device_type page metadata updated_at".split()


def _events(spark, *rows):
    """Made-up deliveries: event id, account, event time and arrival time."""
    full = [(e, u, ts, "login", "s", "web", "/", None, at) for e, u, ts, at in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in EVENT_COLUMNS))


def test_daily_users_are_complete_after_a_stop_between_the_two_tables(spark, monkeypatch):
    from mrrkit.streaming import events

    database = job_database(spark, "daily-replay")
    batch = _events(spark, ("e1", "1", "2024-02-01 09:00:00", "2024-02-01"), ("e2", "2", "2024-02-01 10:00:00", "2024-02-01"))
    merge = tables.merge_into_table

    def stop_before_result(spark, rows, table, *more):
        if table.endswith(".days"):
            raise InterruptedError("stopped between the tables")
        return merge(spark, rows, table, *more)

    monkeypatch.setattr(tables, "merge_into_table", stop_before_result)
    with pytest.raises(InterruptedError):
        events.update_daily_active_users(spark, batch, f"{database}.seen", f"{database}.days")
    monkeypatch.undo()
    events.update_daily_active_users(spark, batch, f"{database}.seen", f"{database}.days")
    assert [(r.active_users, r.events) for r in tables.read_table(spark, f"{database}.days").collect()] == [(2, 2)]


def test_an_event_id_that_returns_in_another_month_keeps_its_first_row(spark):
    from mrrkit.streaming import events

    table = f"{job_database(spark, 'returned-event')}.events"
    events.merge_staged_events(spark, _events(spark, ("e1", "1", "2024-02-01 09:00:00", "2024-02-01")), table)
    events.merge_staged_events(spark, _events(spark, ("e1", "1", "2024-03-01 09:00:00", "2024-03-01")), table)
    assert [r.event_ts.month for r in tables.read_table(spark, table).collect()] == [2]


def test_an_earlier_delivery_that_arrives_later_replaces_its_row_and_leaves_other_months(spark, monkeypatch):
    from mrrkit.streaming import events

    table, write, kept_months = f"{job_database(spark, 'late-delivery')}.events", tables.write_version, []

    def noted(*args, kept=None, **more):
        kept_months.append(sorted(month.month for month in kept or {}))
        return write(*args, kept=kept, **more)

    monkeypatch.setattr(tables, "write_version", noted)
    events.merge_staged_events(spark, _events(
        spark, ("e1", "1", "2024-01-05 09:00:00", "2024-01-05"), ("e2", "1", "2024-02-01 09:00:00", "2024-02-09"),
        ("e3", "1", "2024-02-02 09:00:00", None), (None, "1", "2024-02-03 09:00:00", "2024-02-03"),
    ), table)
    events.merge_staged_events(spark, _events(
        spark, ("e2", "1", "2024-03-01 09:00:00", "2024-02-08"), ("e3", "1", "2024-03-02 09:00:00", "2024-03-02"),
        (None, "1", "2024-02-03 09:00:00", "2024-02-03"), ("e1", "1", "2024-04-01 09:00:00", "2024-04-01"),
    ), table)
    assert kept_months == [[], [1]]
    stored = {(r.event_id, r.event_ts.month) for r in tables.read_table(spark, table).collect()}
    assert stored == {("E1", 1), ("E2", 3), ("E3", 3), ("_SIN_EVENT", 2)}


def test_seen_events_are_kept_as_digest_bytes(spark):
    from mrrkit.streaming import events

    database = job_database(spark, "seen-events")
    events.update_daily_active_users(spark, _events(spark, ("e1", "1", "2024-02-01 09:00:00", "2024-02-01")), f"{database}.seen", f"{database}.days")
    assert [len(r._digest) for r in tables.read_table(spark, f"{database}.seen").select("_digest").collect()] == [32]


def test_newer_payments_are_computed_once_for_each_batch(spark, monkeypatch):
    merged = []
    monkeypatch.setattr(tables, "merge_into_table", lambda spark, rows, *more: merged.extend(rows.inputFiles()))
    batch = spark.read.parquet(f"{data_dir('sf0.001')}/raw_payments.parquet")
    payments.merge_payment_batch(spark, batch, 0, f"{job_database(spark, 'newer')}.latest")
    assert merged and all("/newer-payments-" in file for file in merged)


def test_a_merge_joins_only_months_with_rows_to_replace(spark, monkeypatch):
    name, write, plans = f"{job_database(spark, 'merge')}.days", tables.write_version, []

    def noted(spark, rows, *more, **kept):
        plans.append(rows._jdf.queryExecution().analyzed().toString())
        return write(spark, rows, *more, **kept)

    monkeypatch.setattr(tables, "write_version", noted)
    for key, day in (("a", "2024-02-01"), ("b", "2024-02-02"), ("a", "2024-02-03")):
        rows = spark.createDataFrame([(key, day)], "key string, day string").selectExpr("key", "cast(day as date) as day")
        tables.merge_into_table(spark, rows, name, ["key"], "day")
    assert ["LeftAnti" in plan for plan in plans] == [False, False, True]
    assert sorted((r.key, r.day.day) for r in tables.read_table(spark, name).collect()) == [("a", 3), ("b", 2)]
