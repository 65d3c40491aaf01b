"""Hand-worked rows for account, event and graph results."""

from __future__ import annotations

import datetime as dt

from mrrkit.operators import accounts, events, models
from mrrkit.operators.components import connected_components


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_subscription_canceled_before_its_start_never_runs(spark):
    rows = [(day("2024-01-10"), None), (day("2024-01-20"), day("2023-11-05")), (day("2024-02-01"), day("2024-02-20")), (day("2024-03-01"), None)]
    got = accounts.active_subscriptions_by_month(spark.createDataFrame(rows, "start_date date, cancel_date date")).orderBy("month").collect()
    assert [(r.running, r.started) for r in got] == [(1, 2), (2, 1), (2, 1)]


def test_events_one_microsecond_apart_are_two(spark):
    at = dt.datetime(2024, 1, 1, 12, 0, 0, 5)
    rows = [(1, at), (1, at), (1, at.replace(microsecond=6))]
    assert events.distinct_events(spark.createDataFrame(rows, "user_id long, event_ts timestamp_ntz"), "user_id").count() == 2


def test_forecast_uses_countries_without_recent_months(spark):
    rows = [("DE", day(f"2022-{m:02d}-01"), 100.0 + m) for m in range(1, 7)] + [("FR", day(f"2024-{m:02d}-01"), 50.0) for m in range(1, 7)]
    got = models.mrr_forecast(spark.createDataFrame(rows, "country string, mrr_month date, total_mrr_usd double")).collect()
    assert {r.country for r in got} == {"DE", "FR"} and len(got) == 12


def test_components_of_a_long_chain_and_of_a_star(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1050)] + [(7, 7)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), most_rounds=30).collect()
    assert {r.node: r.component for r in got} == {i: 0 for i in range(301)} | {i: 1000 for i in range(1000, 1050)}
    assert len(got) == 351
