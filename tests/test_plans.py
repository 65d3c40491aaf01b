"""Physical plans: no Python evaluation, no cartesian or nested-loop join, and
windows without a partition only where their input is bounded by design."""

from __future__ import annotations

import pytest

from mrrkit.operators import accounts, enrich, estimates, events, quality, revenue
from mrrkit.plans.reports import models_of

FORBIDDEN = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def lazy_queries(m):
    latest = enrich.latest_payments(m.stage_payments)
    subs = enrich.latest_subscriptions(m.stage_subscriptions)
    return {
        "stage_events": m.stage_events,
        "current_users": m.current_users,
        "subscription_base": m.subscription_base,
        "enriched_payments": m.enriched_payments,
        "user_mrr": m.user_mrr,
        "payments_fact": m.payments_fact(),
        "mrr_fact": m.mrr_fact(),
        "date_dimension": m.date_dimension,
        "orphans": quality.orphan_subscriptions(m.stage_subscriptions, m.stage_users),
        "mismatch": quality.payment_user_mismatch(m.stage_payments, m.stage_subscriptions),
        "quarantine": quality.split_payments(m.stage_payments)[1],
        "lifetime": revenue.user_lifetime_revenue(latest),
        "failure_rates": revenue.payment_failure_rates(latest),
        "recovery": revenue.failed_payment_recovery(latest),
        "yearly_spread": revenue.yearly_spread_mrr(m.enriched_payments),
        "mrr_by_plan": revenue.mrr_by_plan(m.enriched_payments),
        "snapshot": accounts.subscription_status_snapshot(subs),
        "history": accounts.account_history(m.stage_users),
        "conversion": accounts.signup_to_first_payment(m.user_dimension, m.stage_payments),
        "dau": events.daily_active_users(m.stage_events),
        "sessions": events.session_summary(m.stage_events),
        "page_views": events.page_views_by_month(m.stage_events),
        "approx_sessions": estimates.approx_distinct_sessions_by_day(m.stage_events),
        "quantiles": estimates.approx_payment_amount_quantiles(latest),
        "sample": estimates.sampled_revenue_estimate(m.stage_payments),
    }


# Windows over inputs bounded by the calendar or by a fixed k.
BOUNDED_GLOBAL_WINDOWS = {"top_accounts", "active_by_month"}


@pytest.fixture(scope="module")
def plans(spark, source_dir):
    m = models_of(spark, source_dir)
    found = {name: physical(df) for name, df in lazy_queries(m).items()}
    latest = enrich.latest_payments(m.stage_payments)
    found["top_accounts"] = physical(revenue.top_accounts_by_net_revenue(revenue.user_lifetime_revenue(latest)))
    found["active_by_month"] = physical(
        accounts.active_subscriptions_by_month(enrich.latest_subscriptions(m.stage_subscriptions))
    )
    return found


def test_no_python_or_cartesian_work(plans):
    for name, plan in plans.items():
        for word in FORBIDDEN:
            assert word not in plan, f"{name} uses {word}"


def test_windows_are_partitioned(plans):
    for name, plan in plans.items():
        if name in BOUNDED_GLOBAL_WINDOWS:
            continue
        for line in plan.splitlines():
            if "Window [" in line and "windowspecdefinition(" in line:
                spec = line.split("windowspecdefinition(", 1)[1]
                assert not spec.startswith(("specifiedwindowframe", "ROWS", "RANGE")), f"{name}: {line.strip()[:120]}"


def test_scans_read_only_needed_columns(plans):
    # Events carry kilobytes of metadata; a per-day session count must not read it.
    scans = [line for line in plans["approx_sessions"].splitlines() if "FileScan parquet" in line]
    assert scans and all("metadata" not in line.split("ReadSchema:", 1)[1] for line in scans)
    scans = [line for line in plans["user_mrr"].splitlines() if "FileScan parquet" in line and "raw_payments" in line]
    assert scans and all("amount_usd" not in line.split("ReadSchema:", 1)[1] for line in scans)
