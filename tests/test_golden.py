"""A small hand-worked case: every expected row below was worked out by hand
from the model definitions, so it catches a misreading that the Spark code
and the reference SQL could share.  All raw columns are loaded as text.
The accounts, emails and amounts are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from mrrkit.operators import metrics, quality, star
from mrrkit.plans import refresh
from mrrkit.plans.build import Models, Warehouse, report_views, store_facts
from mrrkit.session import job_database
from mrrkit.sources import tables
from mrrkit.sources.raw import RawTables

U = "user_id email full_name country signup_ts source is_employee updated_at".split()
PL = "plan_id plan_name billing_period list_price_usd is_active updated_at".split()
S = "subscription_id user_id plan_id start_date cancel_date status discount_pct updated_at".split()
P = "payment_id subscription_id user_id paid_date amount_usd tax_usd discount_usd payment_status updated_at".split()
E = "event_id user_id event_ts event_name session_id device_type page metadata updated_at".split()
T0 = "2024-01-01"

USERS = [
    ("1", " ana@example.com ", "Ana", "es", "2024-01-31 23:00:00", "ads", "false", "2024-02-01"),
    ("1", "ana@example.com", "Ana", "mx", "2024-01-31 23:00:00", "ads", "false", "2024-03-01"),
    ("2", None, "Bo", "  ", "2024-01-05 08:00:00", "organic", "true", "2024-01-05"),
    ("3", "cy@example.com", "Cy", "mx", "2024-03-10 08:00:00", None, "false", "2024-03-10"),
    ("4", "di@example.com", "Di", "us", "2024-01-20 08:00:00", "ads", "false", "2024-01-20"),
]
PLANS = [
    (" m ", "basic", "monthly", "10.00", "true", T0),
    ("y", "pro", "Yearly", "100.00", "true", T0),
    ("x", "legacy", None, "50.00", "false", T0),
]
SUBS = [
    ("s1", "1", "m", "2024-02-01", None, "active", "0.10", T0),
    ("s2", "2", "y", "2024-01-05", "2024-12-31", "active", None, T0),
    ("s3", "3", "m", "2024-02-10", "2024-04-30", "canceled", "0.00", T0),
    ("s4", "9", "m", "2024-02-20", None, "past_due", "0.40", T0),
    ("s5", "3", "x", "2024-03-15", None, "trial", None, T0),
]
PAYMENTS = [
    ("p1", "s2", "2", "2024-01-05", "100.00", "21.00", "0.00", "paid", T0),
    ("p2", "s1", "1", "2024-02-01", "10.00", "1.89", "1.00", "paid", T0),
    ("p3", "s1", "1", "2024-02-29", "10.00", "1.89", "1.00", " Paid", T0),
    ("p4", "s3", "3", "2024-02-10", "12.00", None, "0.00", "paid", T0),
    ("p5", "s4", "9", "2024-02-20", "10.00", "0.00", "4.00", "paid", T0),
    ("p6", "s5", "3", "2024-03-15", "50.00", "0.00", None, "paid", T0),
    ("p7", "s1", "1", "2024-04-01", "10.00", "1.89", "1.00", "failed", T0),
    ("p8", "s3", "3", "2024-04-10", "10.00", "0.00", "0.00", "refunded", T0),
]
EVENTS = [
    ("e1", "1", "2024-02-01 09:00:00", "login", "a", "web", "/home", '{"k": 1}', T0),
    ("", "2", "2024-02-01 09:05:00", None, None, " ", None, None, T0),
]
M = dt.date


def _df(spark, rows, cols):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))


def raw_tables(spark, payments=PAYMENTS) -> RawTables:
    return RawTables(
        users=_df(spark, USERS, U), plans=_df(spark, PLANS, PL), subscriptions=_df(spark, SUBS, S),
        payments=_df(spark, payments, P), events=_df(spark, EVENTS, E),
    )


@pytest.fixture(scope="module")
def golden(spark):
    models = Models(raw_tables(spark))
    wh = Warehouse(job_database(spark, "golden"))
    return models, store_facts(spark, models, wh), wh


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_staged_events(golden):
    models, _, _ = golden
    assert rows(models.stage_events, "event_id", "device_type", "page") == [
        ("E1", "WEB", "/HOME"), ("_SIN_EVENT", "_SIN_DEVICE", "_SIN_PAGE"),
    ]


def test_current_users(golden):
    models, _, _ = golden
    assert rows(models.current_users, "user_id", "country") == [
        (D(1), "MX"), (D(2), "_SIN_COUNTRY"), (D(3), "MX"), (D(4), "US"),
    ]


def test_subscription_base_multiplies_by_account_versions(golden):
    models, _, _ = golden
    got = rows(models.subscription_base, "subscription_id", "is_active_subscription")
    assert got == [("S1", True), ("S1", True), ("S2", False), ("S3", False), ("S4", False), ("S5", False)]


def test_subscription_base_carries_plan_and_account(golden):
    models, _, _ = golden
    got = rows(models.subscription_base.where("subscription_id in ('S1', 'S4')"),
               "subscription_id", "plan_name", "list_price_usd", "country", "acquisition_source")
    assert got == [("S1", "BASIC", D("10.00"), "ES", "ADS"), ("S1", "BASIC", D("10.00"), "MX", "ADS"),
                   ("S4", "BASIC", D("10.00"), None, None)]


def test_enriched_payments(golden):
    models, _, _ = golden
    got = rows(models.enriched_payments, "payment_id", "is_successful_payment", "net_amount_usd", "total_amount_usd",
               "plan_id", "discount_pct", "subscription_status", "plan_name", "billing_period", "list_price_usd")
    monthly, yearly = ("BASIC", "MONTHLY", D("10.00")), ("PRO", "YEARLY", D("100.00"))
    assert got == [
        ("P1", True, D("100.00"), D("121.00"), "Y", None, "ACTIVE", *yearly),
        ("P2", True, D("9.00"), D("10.89"), "M", D("0.10"), "ACTIVE", *monthly),
        ("P3", True, D("9.00"), D("10.89"), "M", D("0.10"), "ACTIVE", *monthly),
        ("P4", True, D("12.00"), None, "M", D("0.00"), "CANCELED", *monthly),
        ("P5", True, D("6.00"), D("6.00"), "M", D("0.40"), "PAST_DUE", *monthly),
        ("P6", True, None, None, "X", None, "TRIAL", "LEGACY", "_SIN_PERIOD", D("50.00")),
        ("P7", False, D("9.00"), D("10.89"), "M", D("0.10"), "ACTIVE", *monthly),
        ("P8", False, D("10.00"), D("10.00"), "M", D("0.00"), "CANCELED", *monthly),
    ]


MRR = [(M(2024, 1, 1), D(2), D("8.33")), (M(2024, 2, 1), D(1), D("18.00")),
       (M(2024, 2, 1), D(3), D("10.00")), (M(2024, 2, 1), D(9), D("6.00"))]


def test_user_mrr_and_mrr_fact(golden):
    models, facts, _ = golden
    assert rows(models.user_mrr, "mrr_month", "user_id", "mrr_net_usd") == MRR
    assert rows(facts.mrr_fact, "mrr_month", "user_id", "mrr_net_usd") == MRR


def test_date_dimension_holds_payment_days_only(golden):
    models, _, _ = golden
    days = [r[0] for r in rows(models.date_dimension, "date_day")]
    assert days == sorted(dt.date.fromisoformat(p[3]) for p in PAYMENTS)


def test_cohorts(golden):
    _, facts, _ = golden
    assert rows(facts.cohorts, "cohort_month", "activity_month", "months_since_signup", "active_users") == [
        (M(2024, 1, 1), M(2024, 1, 1), 0, 1), (M(2024, 1, 1), M(2024, 2, 1), 1, 1), (M(2024, 3, 1), M(2024, 2, 1), -1, 1),
    ]


def test_reports(golden):
    models, facts, _ = golden
    assert rows(metrics.mrr_by_country(facts.mrr_fact, models.user_dimension),
                "mrr_month", "country", "total_mrr_usd", "active_paying_users") == [
        (M(2024, 1, 1), "_SIN_COUNTRY", D("8.33"), 1), (M(2024, 2, 1), "MX", D("28.00"), 2),
        (M(2024, 2, 1), None, D("6.00"), 0),
    ]
    assert rows(metrics.monthly_revenue(facts.payments_fact),
                "revenue_month", "revenue_usd", "net_revenue_usd", "successful_payments") == [
        (M(2024, 1, 1), D("121.00"), D("100.00"), 1), (M(2024, 2, 1), D("27.78"), D("36.00"), 4),
        (M(2024, 3, 1), None, None, 1), (M(2024, 4, 1), D("0.00"), D("0.00"), 0),
    ]
    kpis = metrics.executive_kpis(facts.mrr_fact, facts.payments_fact)
    assert rows(kpis, "month", "total_mrr_usd", "revenue_usd", "net_revenue_usd", "active_paying_users", "arpu") == [
        (M(2024, 1, 1), D("8.33"), D("121.00"), D("100.00"), 1, D("8.330000")),
        (M(2024, 2, 1), D("34.00"), D("27.78"), D("36.00"), 3, D("11.333333")),
        (M(2024, 3, 1), D("0.00"), D("0.00"), D("0.00"), 0, D("0.000000")),
        (M(2024, 4, 1), D("0.00"), D("0.00"), D("0.00"), 0, D("0.000000")),
    ]
    seg = metrics.revenue_by_segment(facts.payments_fact, models.user_dimension, models.plan_dimension)
    assert rows(seg, "month", "country", "plan_name", "net_revenue", "gross_revenue") == [
        (M(2024, 1, 1), "_SIN_COUNTRY", "PRO", D("100.00"), D("121.00")),
        (M(2024, 2, 1), "MX", "BASIC", D("30.00"), D("21.78")),
        (M(2024, 2, 1), None, "BASIC", D("6.00"), D("6.00")),
        (M(2024, 3, 1), "MX", "LEGACY", None, None),
    ]


def test_orphans(golden):
    models, _, _ = golden
    assert rows(quality.orphan_subscriptions(models.stage_subscriptions, models.stage_users), "subscription_id") == [
        ("S4",)
    ]


def test_exactly_six_checks_fail(spark, golden):
    models, facts, _ = golden
    report = quality.quality_report(spark, quality.check_tables(models, facts, report_views(models, facts)))
    failing = rows(report.where("failures > 0"), "table_name", "column_name", "check_name", "failures")
    assert failing == sorted([
        ("stage_users", "user_id", "unique", 1),
        ("stage_subscriptions", "status", "accepted_values", 1),
        ("subscription_base", "subscription_id", "unique", 1),
        ("payments_fact", "user_sk", "not_null", 1),
        ("mrr_fact", "user_sk", "not_null", 1),
        ("monthly_revenue", "revenue_usd", "not_null", 1),
    ], key=lambda t: tuple(str(x) for x in t))
    assert report.count() == 50


def test_gate_stops_before_loading(spark):
    models = Models(raw_tables(spark))
    wh = Warehouse(job_database(spark, "golden-gate"))
    with pytest.raises(refresh.QualityGateError) as stopped:
        refresh.full_refresh(spark, models, wh, gate=True)
    assert stopped.value.report.where("failures > 0").count() == 6
    assert not tables.table_exists(spark, wh.payments_fact)
    report = refresh.full_refresh(spark, models, wh, gate=False)
    assert report.count() == 50 and tables.table_exists(spark, wh.payments_fact)


def test_a_value_that_cannot_convert_stops_the_load(spark):
    # A made-up amount that is no number.
    payments = [*PAYMENTS, ("p12", "s1", "1", "2024-05-01", "ten", "1.89", "1.00", "paid", T0)]
    models = Models(raw_tables(spark, payments))
    wh = Warehouse(job_database(spark, "golden-conformance"))
    with pytest.raises(quality.ConformanceError, match="raw_payments.amount_usd=1"):
        refresh.full_refresh(spark, models, wh, gate=False)
    with pytest.raises(quality.ConformanceError):
        refresh.load_staged_tables(spark, models, wh.database)
    assert not any(tables.table_exists(spark, p) for p in (wh.payments_fact, wh.mrr_fact, f"{wh.database}.stage_users"))


def second_run_payments():
    changed = {
        "p7": ("p7", "s1", "1", "2024-04-01", "10.00", "1.89", "1.00", "paid", T0),
        "p8": ("p8", "s3", "3", "2024-05-02", "10.00", "0.00", "0.00", "refunded", T0),
    }
    base = [changed.get(p[0], p) for p in PAYMENTS]
    return base + [
        ("p9", "s1", "1", "2024-04-10", "10.00", "1.89", "1.00", "paid", T0),
        ("p10", "s3", "3", "2024-02-25", "10.00", "1.89", "1.00", "paid", T0),
        ("p11", "s1", "1", "2024-05-01", "10.00", "1.89", "1.00", "paid", T0),
    ]


def test_second_incremental_run(spark, golden):
    models = Models(raw_tables(spark))
    wh = Warehouse(job_database(spark, "golden-incremental"))
    store_facts(spark, models, wh)
    assert tables.high_water_mark(spark, wh.payments_fact, "paid_date") == M(2024, 4, 10)
    assert tables.high_water_mark(spark, wh.mrr_fact, "mrr_month") == M(2024, 2, 1)
    second = Models(raw_tables(spark, second_run_payments()))
    refresh.incremental_refresh(spark, second, wh)
    pay = tables.read_table(spark, wh.payments_fact)
    mrr = tables.read_table(spark, wh.mrr_fact)
    assert pay.count() == 9 and mrr.count() == 6
    got = {r.payment_id: (r.paid_date, r.payment_status) for r in pay.collect()}
    assert got["P7"] == (M(2024, 4, 1), "FAILED")
    assert got["P8"] == (M(2024, 5, 2), "REFUNDED")
    assert "P9" not in got and "P10" not in got and "P11" in got
    assert rows(mrr, "mrr_month", "user_id", "mrr_net_usd") == sorted(
        MRR + [(M(2024, 4, 1), D(1), D("18.00")), (M(2024, 5, 1), D(1), D("9.00"))],
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )
    before = rows(pay, *star.PAYMENTS_FACT_COLUMNS), rows(mrr, *star.MRR_FACT_COLUMNS)
    refresh.incremental_refresh(spark, second, wh)
    after = (rows(tables.read_table(spark, wh.payments_fact), *star.PAYMENTS_FACT_COLUMNS),
             rows(tables.read_table(spark, wh.mrr_fact), *star.MRR_FACT_COLUMNS))
    assert before == after
    full = Warehouse(job_database(spark, "golden-full"))
    facts = store_facts(spark, second, full)
    assert facts.payments_fact.count() == 11 and facts.mrr_fact.count() == 6
    feb3 = facts.mrr_fact.where((F.col("user_id") == 3) & (F.col("mrr_month") == "2024-02-01")).first()
    assert feb3.mrr_net_usd == D("20.00")


def test_reports_on_stored_facts_follow_todays_accounts(spark):
    database = job_database(spark, "golden-reports")
    store_facts(spark, Models(raw_tables(spark)), Warehouse(database))
    moved = [(*u[:3], "us", *u[4:7], "2025-01-01") if u[0] == "1" else u for u in USERS]
    today = Models(replace(raw_tables(spark, []), users=_df(spark, moved, U)))
    seg = refresh.publish_reports(spark, today, Warehouse(database))["revenue_by_segment"]
    assert rows(seg.where("month = date'2024-02-01'"), "country", "plan_name", "net_revenue") == [
        ("MX", "BASIC", D("12.00")), ("US", "BASIC", D("18.00")), (None, "BASIC", D("6.00")),
    ]
