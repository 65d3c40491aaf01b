"""Analytics jobs: exact ones against reference SQL, approximate and sampled
ones against exact counts computed in DuckDB."""

from __future__ import annotations

import decimal
import math

import pytest

from mrrkit.plans import analysis, analysis_sql
from mrrkit.plans.analysis_sql import LATEST_PAYMENTS_BODY
from mrrkit.operators.staging_sql import STAGE_EVENTS_SQL, STAGED_CTES, with_ctes
from mrrkit.operators.star_sql import STAR_CTES
from tests.oracle import assert_same

CASES = [
    ("user_lifetime_revenue", analysis_sql.USER_LIFETIME_REVENUE_SQL),
    ("top_accounts_by_net_revenue", analysis_sql.TOP_ACCOUNTS_BY_NET_REVENUE_SQL),
    ("payment_failure_rates", analysis_sql.PAYMENT_FAILURE_RATES_SQL),
    ("failed_payment_recovery", analysis_sql.FAILED_PAYMENT_RECOVERY_SQL),
    ("revenue_rollup", analysis_sql.REVENUE_ROLLUP_SQL),
    ("mrr_by_plan", analysis_sql.MRR_BY_PLAN_SQL),
    ("yearly_spread_mrr", analysis_sql.YEARLY_SPREAD_MRR_SQL),
    ("arpu_by_country", analysis_sql.ARPU_BY_COUNTRY_SQL),
    ("mrr_movements", analysis_sql.MRR_MOVEMENTS_SQL),
    ("subscription_status_snapshot", analysis_sql.SUBSCRIPTION_STATUS_SNAPSHOT_SQL),
    ("active_subscriptions_by_month", analysis_sql.ACTIVE_SUBSCRIPTIONS_BY_MONTH_SQL),
    ("account_history", analysis_sql.ACCOUNT_HISTORY_SQL),
    ("signup_to_first_payment", analysis_sql.SIGNUP_TO_FIRST_PAYMENT_SQL),
    ("cohort_retention_rates", analysis_sql.COHORT_RETENTION_RATES_SQL),
    ("account_identity_clusters", analysis_sql.ACCOUNT_IDENTITY_CLUSTERS_SQL),
    ("daily_active_users", analysis_sql.DAILY_ACTIVE_USERS_SQL),
    ("session_summary", analysis_sql.SESSION_SUMMARY_SQL),
    ("page_views_by_month", analysis_sql.PAGE_VIEWS_BY_MONTH_SQL),
    ("net_revenue_retention", analysis_sql.NET_REVENUE_RETENTION_SQL),
    ("plan_mix_by_month", analysis_sql.PLAN_MIX_BY_MONTH_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, source_dir, name, sql):
    df = getattr(analysis, name)(spark, source_dir)
    assert assert_same(df, duck, sql) > 0


def _within(approx: int, exact: int) -> bool:
    return approx == exact if exact < 100 else abs(approx - exact) <= 0.05 * exact


def test_approx_paying_users_close_to_exact(spark, duck, source_dir):
    got = {r[0]: r[1] for r in analysis.approx_paying_users_by_month(spark, source_dir).collect()}
    exact = dict(duck.sql(with_ctes(STAR_CTES, "select mrr_month, count(distinct user_id) from mrr_fact "
                                               "where mrr_month is not null group by 1")).fetchall())
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)


def test_approx_sessions_close_to_exact(spark, duck, source_dir):
    got = {r[0]: r[1] for r in analysis.approx_distinct_sessions_by_day(spark, source_dir).collect()}
    sql = with_ctes({"stage_events": STAGE_EVENTS_SQL}, "select cast(event_ts as date), count(distinct session_id) "
                    "from stage_events where session_id <> '_SIN_SESSION' group by 1")
    exact = dict(duck.sql(sql).fetchall())
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)


def test_quantiles_have_rank_within_tolerance(spark, duck, source_dir):
    rows = analysis.approx_payment_amount_quantiles(spark, source_dir).collect()
    sql = with_ctes({**STAGED_CTES, "latest_payments": LATEST_PAYMENTS_BODY},
                    "select cast(date_trunc('month', paid_date) as date) m, list(amount_usd order by amount_usd) "
                    "from latest_payments where payment_status = 'PAID' and paid_date is not null group by 1")
    values = dict(duck.sql(sql).fetchall())
    assert {r["month"] for r in rows} == set(values)
    for r in rows:
        v = values[r["month"]]
        n = len(v)
        assert r["rows"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(round(q * n, 9))
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks, "a quantile must be an amount of the month"
            if n <= 100:
                assert v[target - 1] == got
            else:
                assert min(abs(k - target) for k in ranks) <= 0.01 * n


def _exact_paid_revenue(duck):
    sql = with_ctes({**STAGED_CTES, "latest_payments": LATEST_PAYMENTS_BODY},
                    "select sum(amount_usd - discount_usd + tax_usd) from latest_payments where payment_status = 'PAID'")
    return duck.sql(sql).fetchall()[0][0]


def test_sampled_revenue_estimate_is_within_its_error(spark, duck, source_dir):
    rows = analysis.sampled_revenue_estimate(spark, source_dir).collect()
    exact = _exact_paid_revenue(duck)
    total = sum((r["estimated_revenue_usd"] or decimal.Decimal(0)) for r in rows)
    se = math.sqrt(sum((r["standard_error_usd"] or 0.0) ** 2 for r in rows))
    assert 0 < se < 0.2 * float(exact)
    assert abs(float(total) - float(exact)) <= 4 * se


def test_full_rate_sample_is_exact(spark, duck, source_dir):
    from mrrkit.operators import estimates
    from mrrkit.plans.reports import models_of

    rows = estimates.sampled_revenue_estimate(models_of(spark, source_dir).stage_payments, rate=1.0).collect()
    assert sum((r["estimated_revenue_usd"] or decimal.Decimal(0)) for r in rows) == _exact_paid_revenue(duck)
    assert all(r["standard_error_usd"] == 0 for r in rows if r["standard_error_usd"] is not None)
