"""Billing, funnel and lifetime-value reports: against brute-force SQL on the
sample tables, and on a few made-up rows whose result is worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from mrrkit.operators import accounts, billing, billing_sql, enrich, events, privacy, revenue, staging
from mrrkit.plans import analysis, refresh
from mrrkit.session import job_database
from mrrkit.sources import tables
from tests.oracle import assert_same

CASES = [
    ("tax_report_by_country", billing_sql.TAX_REPORT_BY_COUNTRY_SQL),
    ("pricing_funnel", billing_sql.PRICING_FUNNEL_SQL),
    ("revenue_recognition_schedule", billing_sql.REVENUE_RECOGNITION_SCHEDULE_SQL),
    ("missing_charges", billing_sql.MISSING_CHARGES_SQL),
    ("channel_lifetime_value", billing_sql.CHANNEL_LIFETIME_VALUE_SQL),
    ("expiring_payment_methods", billing_sql.EXPIRING_PAYMENT_METHODS_SQL),
    ("account_overview", billing_sql.ACCOUNT_OVERVIEW_SQL),
    ("subscription_survival", billing_sql.SUBSCRIPTION_SURVIVAL_SQL),
    ("revenue_restatements", billing_sql.REVENUE_RESTATEMENTS_SQL),
]
DAY, D0 = dt.date, D("0.00")


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, source_dir, name, sql):
    assert assert_same(getattr(analysis, name)(spark, source_dir), duck, sql) > 0


def frame(spark, stage, columns: str, rows: list[tuple]):
    """Staged rows from text values; columns that are not given are NULL."""
    given = columns.split()
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in given))
    every = {
        staging.stage_users: staging.STAGED_USERS_COLUMNS, staging.stage_plans: staging.STAGED_PLANS_COLUMNS,
        staging.stage_subscriptions: staging.STAGED_SUBSCRIPTIONS_COLUMNS,
        staging.stage_payments: staging.STAGED_PAYMENTS_COLUMNS, staging.stage_events: staging.STAGED_EVENTS_COLUMNS,
    }.get(stage, given)
    return stage(raw.selectExpr("*", *[f"cast(null as string) as {c}" for c in every if c not in given]))


def found(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


PAY = "payment_id user_id paid_date amount_usd discount_usd tax_usd payment_status"


def test_tax_goes_to_the_country_of_the_day(spark):
    users = frame(spark, staging.stage_users, "user_id country updated_at", [
        ("1", "es", "2024-02-10 09:00:00"), ("1", "pt", "2024-02-10 18:00:00"), ("1", "mx", "2024-03-05 23:59:59"),
        ("1", "us", None), ("2", "us", None), ("2", "ca", None), ("1", "mx", "2024-03-05 23:59:59"),
    ])
    paid = frame(spark, staging.stage_payments, PAY, [
        ("a", "1", "2024-01-01", "10", "0", "1", "paid"),     # before the first version: its country
        ("b", "1", "2024-02-10", "10", "1", "2", "paid"),     # the last version of that day
        ("c", "1", "2024-03-05", "10", None, "3", "paid"),    # a version of the last second counts
        ("d", "2", "2024-03-05", "10", "0", "4", "paid"),     # no dated version: the smallest country
        ("e", "9", "2024-03-05", "10", "0", None, "paid"),    # unknown account, unknown tax
        ("f", "1", None, "10", "0", "5", "paid"),
        ("g", "1", "2024-03-05", "99", "0", "9", "failed"),
    ])
    assert found(billing.tax_report_by_country(paid, users)) == [
        (DAY(2024, 1, 1), "ES", 1, D("10.00"), D("1.00")),
        (DAY(2024, 2, 1), "PT", 1, D("9.00"), D("2.00")),
        (DAY(2024, 3, 1), "CA", 1, D("10.00"), D("4.00")),
        (DAY(2024, 3, 1), "MX", 1, None, D("3.00")),
        (DAY(2024, 3, 1), None, 1, D("10.00"), None),
        (None, None, 1, D("10.00"), D("5.00")),
    ]


def test_funnel_steps_follow_each_other_within_thirty_days(spark):
    steps = frame(spark, staging.stage_events, "user_id event_ts event_name page", [
        ("1", "2024-01-31 10:00:00", "page_view", "/pricing?ref=1"),
        ("1", "2024-02-05 10:00:00", "page_view", "/checkout"),
        ("1", "2024-03-01 10:00:00", "plan_changed", "/account"),   # 30 days to the second
        ("2", "2024-01-31 10:00:00", "page_view", "/pricing"),
        ("2", "2024-02-05 10:00:00", "page_view", "/checkout"),
        ("2", "2024-03-01 10:00:01", "plan_changed", None),         # a second too late
        ("3", "2024-01-10 10:00:00", "plan_changed", "/checkout"),  # no step follows itself
        ("3", "2024-01-10 10:00:00", "page_view", "/pricing"),
        ("4", "2024-01-01 10:00:00", "page_view", "/pricing"),      # the change came before the checkout
        ("4", "2024-01-02 10:00:00", "plan_changed", "/"),
        ("4", "2024-01-03 10:00:00", "click", "/checkout"),
        ("4", "2024-01-03 10:00:00", "click", "/checkout"),
        (None, "2024-01-03 10:00:00", "page_view", "/pricing"),
        ("5", "2024-02-03 10:00:00", "page_view", "/pricing/old"),
    ])
    assert found(events.pricing_funnel(steps)) == [(DAY(2024, 1, 1), 4, 3, 1, 0.25)]


def test_yearly_charges_are_earned_to_the_cent(spark):
    plans = frame(spark, staging.stage_plans, "plan_id billing_period", [("y", "yearly"), ("y", None), ("m", "monthly")])
    subs = frame(spark, staging.stage_subscriptions, "subscription_id plan_id", [("s1", "y"), ("s2", "m"), (None, "y")])
    paid = frame(spark, staging.stage_payments, "subscription_id " + PAY, [
        ("s1", "a", "1", "2024-01-31", "110", "10", "0", "paid"), ("s2", "b", "1", "2024-03-01", "7", "0", "0", "paid"),
        (None, "c", "1", "2024-03-01", "24", "0", "0", "paid"), ("s1", "d", "1", "2024-03-01", "24", None, "0", "paid"),
    ])
    got = found(billing.revenue_recognition_schedule(paid, subs, plans))
    assert len(got) == 12 and got[0] == (DAY(2024, 1, 1), D("100.00"), D("8.33"), D("91.67"))
    assert got[2] == (DAY(2024, 3, 1), D("31.00"), D("39.33"), D("75.01"))
    assert got[-1] == (DAY(2024, 12, 1), D0, D("8.37"), D0)


def test_negative_yearly_net_is_cut_toward_zero(spark):
    plans = frame(spark, staging.stage_plans, "plan_id billing_period", [("y", "yearly")])
    subs = frame(spark, staging.stage_subscriptions, "subscription_id plan_id", [("s1", "y")])
    paid = frame(spark, staging.stage_payments, "subscription_id " + PAY, [("s1", "a", "1", "2024-01-31", "0", "1", "0", "paid")])
    got = found(billing.revenue_recognition_schedule(paid, subs, plans))
    assert got[0][1:3] == (D("-1.00"), D("-0.08")) and got[-1][2:] == (D("-0.12"), D0)


def test_months_without_an_attempt_are_missing(spark):
    plans = frame(spark, staging.stage_plans, "plan_id billing_period", [("m", "monthly"), ("y", "yearly"), ("w", "weekly")])
    subs = frame(spark, staging.stage_subscriptions, "subscription_id user_id plan_id start_date cancel_date status", [
        ("s1", "1", "m", "2025-09-30", None, "active"), ("s2", "2", "m", "2025-10-01", "2025-12-01", "canceled"),
        ("s3", "3", "y", "2023-11-15", None, "active"), ("s4", "4", "m", "2025-01-01", None, "canceled"),
        ("s5", "5", "w", "2025-01-01", None, "active"), ("s6", "6", "m", "2025-10-01", "2025-10-31", "canceled"),
    ])
    tries = frame(spark, staging.stage_payments, "subscription_id " + PAY, [
        (" S1 ", "a", "1", "2025-10-31", "9", "0", "0", "failed"), ("s1", "b", "1", "2025-12-01", "9", "0", "0", "paid"),
        ("s3", "c", "3", "2024-11-01", "9", "0", "0", "paid"), ("s2", "d", "1", None, "9", "0", "0", "paid"),
    ])
    assert found(billing.missing_charges(subs, plans, tries, DAY(2025, 12, 1)).select("subscription_id", "due_month")) == [
        ("S1", DAY(2025, 9, 1)), ("S1", DAY(2025, 11, 1)), ("S2", DAY(2025, 10, 1)), ("S2", DAY(2025, 11, 1)),
        ("S3", DAY(2023, 11, 1)), ("S3", DAY(2025, 11, 1)),
    ]


def test_lifetime_value_counts_accounts_that_are_old_enough(spark):
    users = frame(spark, staging.stage_users, "user_id source signup_ts", [
        ("1", "ads", "2025-10-31"), ("2", "ads", "2025-11-01"), ("3", "ads", None), ("4", "ads", "2026-01-01"),
    ])
    paid = frame(spark, staging.stage_payments, PAY, [
        ("a", "1", "2025-09-01", "1", "0", "0", "paid"), ("b", "1", "2025-12-31", "4", "0", "0", "paid"),
        ("c", "2", "2025-11-30", "2", "0", "0", "paid"), ("d", "2", "2026-01-01", "50", "0", "0", "paid"),
        ("e", "3", "2025-11-30", "70", "0", "0", "paid"),
    ])
    assert found(revenue.channel_lifetime_value(users, paid, DAY(2025, 12, 1))) == [
        ("ADS", 0, 2, D("3.00"), 1.5), ("ADS", 1, 2, D("3.00"), 1.5), ("ADS", 2, 1, D("5.00"), 5.0),
    ]


def test_the_method_added_last_decides_who_is_dunned(spark):
    subs = frame(spark, staging.stage_subscriptions, "subscription_id user_id status cancel_date", [
        ("s1", "1", "active", None), ("s2", "2", "active", None), ("s3", "3", "active", "2026-05-01"), (None, "4", "active", None),
    ])
    methods = frame(spark, staging.stage_payment_methods,
                    "payment_method_id subscription_id method_type expires_on added_at updated_at", [
        ("1", "s1", "wallet", None, "2024-01-01", "2024-01-01"),
        ("2", "s1", " credit_card", "2025-11-30", "2025-01-01", "2025-01-01"),
        ("3", "s1", None, "2025-12-31", "2025-01-01", "2025-01-01"),         # same time, greater id
        ("4", "s2", "credit_card", "2025-01-31", "2025-01-01", "2025-01-01"),
        ("4", "s2", "credit_card", "2027-01-31", "2025-01-01", "2025-02-01"),  # renewed
        ("5", "s3", "credit_card", "2025-01-31", "2025-01-01", "2025-01-01"),
        ("6", None, "credit_card", "2025-01-31", "2025-01-01", "2025-01-01"),
    ])
    paid = frame(spark, staging.stage_payments, "subscription_id " + PAY, [
        ("s1", "a", "1", "2025-09-01", "1", "0", "0", "paid"), ("s1", "b", "1", "2025-09-01", "3", "0", "0", "paid"),
        ("s1", "c", "1", "2025-10-01", "9", "0", "0", "failed"),
    ])
    assert found(billing.expiring_payment_methods(subs, methods, paid, DAY(2025, 12, 31))) == [
        ("S1", D(1), 3, "_SIN_METHOD", DAY(2025, 12, 31), False, D("3.00")),
    ]


def test_purge_leaves_names_of_inactive_accounts_in_no_stored_copy(spark):
    # Made-up accounts: 1 paid lately, 2 did nothing since, 3 has a running subscription.
    users = frame(spark, staging.stage_users, "user_id email full_name country updated_at", [
        ("1", "a@example.com", "Ann", "us", "2020-01-01"), ("2", "b@example.com", "Bob", "us", "2020-01-01"),
        ("2", "b2@example.com", "Bob", "es", None), ("3", "c@example.com", "Cas", "us", "2020-01-01"),
    ])
    paid = frame(spark, staging.stage_payments, PAY, [("a", "1", "2024-01-01", "1", "0", "0", "failed"), ("b", "2", "2023-12-31", "1", "0", "0", "paid")])
    subs = frame(spark, staging.stage_subscriptions, "subscription_id user_id cancel_date", [("s", "3", None), ("t", "2", "2023-12-31")])
    seen = frame(spark, staging.stage_events, "event_id user_id event_ts", [("e", "2", "2023-12-31 23:59:59")])
    accounts = f"{job_database(spark, 'purge')}.accounts"
    tables.replace_table(spark, users, accounts)
    active = privacy.active_accounts(users, subs, paid, seen, DAY(2024, 1, 1))
    for _ in range(2):
        stored = refresh.purge_inactive_accounts(spark, accounts, active)
        assert found(stored.select("user_id", "email", "full_name", "country")) == [
            (D(1), "A@EXAMPLE.COM", "ANN", "US"), (D(2), "_SIN_EMAIL", "_SIN_NAME", "ES"),
            (D(2), "_SIN_EMAIL", "_SIN_NAME", "US"), (D(3), "C@EXAMPLE.COM", "CAS", "US"),
        ]
    folder = stored.inputFiles()[0].rsplit("/", 2)[0]
    files = spark.read.option("recursiveFileLookup", True).parquet(folder)
    assert files.where("full_name = 'BOB'").count() == 0 and files.count() == 4


def test_bridge_adds_up_to_net_revenue(spark):
    plans = frame(spark, staging.stage_plans, "plan_id plan_name billing_period list_price_usd", [
        ("m", "m", "monthly", "10"), ("y", "y", "yearly", "120"), ("w", "w", "weekly", "3"),
    ])
    subscriptions = frame(spark, staging.stage_subscriptions, "subscription_id user_id plan_id discount_pct", [
        ("s1", "1", "m", None), ("s2", "1", "y", "0.50"), ("s3", "2", "w", None),
    ])
    paid = frame(spark, staging.stage_payments, f"{PAY} subscription_id", [
        ("a", "1", "2024-01-05", "12", "1", "0", "paid", "s1"),     # 2 above the list price, 1 off
        ("b", "1", "2024-01-06", "120", "50", "0", "paid", "s2"),   # eleven months more than MRR, 10 less off than agreed
        ("c", "2", "2024-01-07", "3", "0", "0", "paid", "s3"),      # no monthly price
        ("d", "1", "2024-01-08", "10", None, "0", "paid", "s1"),    # net unknown, but in MRR
        ("e", "1", "2024-01-09", "10", "0", "0", "failed", "s1"),
        ("f", "1", None, "10", "0", "0", "paid", "s1"),
    ])
    enriched = enrich.enriched_payments(paid, subscriptions, plans)
    kpis = spark.sql("select date'2024-01-01' as month, 25.00bd as total_mrr_usd, 84.00bd as net_revenue_usd")
    [row] = found(revenue.mrr_revenue_bridge(enriched, kpis))
    assert row == (DAY(2024, 1, 1), D("25.00"), D("55.00"), D("2.00"), D("9.00"), D("3.00"), D("-10.00"), D0, D("84.00"))


def test_bridge_of_all_months_leaves_cents(spark, source_dir):
    rows = analysis.mrr_revenue_bridge(spark, source_dir).collect()
    assert len(rows) > 12 and all(sum(r[1:8]) == r.net_revenue_usd for r in rows)


def test_restatements_follow_versions_and_refunds(spark):
    columns = f"{PAY} updated_at"
    paid = frame(spark, staging.stage_payments, columns, [
        ("a", "1", "2024-01-05", "10", "1", "0", "paid", "2024-01-05 00:00:00"),
        ("a", "1", "2024-01-05", "10", "1", "0", "refunded", "2024-03-01 00:00:00"),  # known in March, not at February's end
        ("b", "1", "2024-01-31", "5", "0", "0", "paid", "2024-02-29 23:59:59"),       # late
        ("b", "1", "2024-01-31", "5", "0", "0", "paid", "2024-02-29 23:59:59"),
        ("c", "1", "2024-02-01", "7", None, "0", "paid", "2023-12-31 00:00:00"),      # known before its month; net unknown
    ])
    jan, feb, mar = DAY(2024, 1, 1), DAY(2024, 2, 1), DAY(2024, 3, 1)
    assert found(revenue.revenue_restatements(paid)) == [
        (jan, jan, 1, D("9.00"), D0), (jan, feb, 2, D("14.00"), D("5.00")), (jan, mar, 1, D("5.00"), D("-4.00")),
        (feb, feb, 1, D0, D0), (feb, mar, 1, D0, D0),
    ]


def test_survival_counts_running_ones_as_far_as_seen(spark):
    subscriptions = frame(spark, staging.stage_subscriptions, "subscription_id plan_id start_date cancel_date status", [
        ("a", "p", "2024-01-31", "2024-02-01", "canceled"), ("b", "p", "2024-01-10", None, "active"),
        ("c", "p", "2024-01-01", "2024-09-01", "canceled"),  # ends later, so it still runs
        ("d", "p", "2024-01-01", None, "canceled"), ("e", "p", "2024-02-01", "2024-01-01", "canceled"),
        ("f", "p", "2024-03-02", None, "active"), (None, "p", "2024-01-01", None, "active"),
    ])
    rows = found(accounts.subscription_survival(subscriptions, DAY(2024, 3, 31)))
    assert rows == [("P", 0, 4, 0, 1.0), ("P", 1, 3, 1, pytest.approx(2 / 3)), ("P", 2, 2, 0, pytest.approx(2 / 3))]
