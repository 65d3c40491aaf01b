"""Analytics jobs: each takes ``(spark, source_dir)`` and returns one report
over the raw tables of that folder (reports on the MRR fact first store it
with a full build)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.operators import accounts, billing, enrich, estimates, events, metrics, models, revenue, staging
from mrrkit.plans.reports import built, models_of
from mrrkit.sources.raw import read_source

LAST_DAY = dt.date(2025, 12, 31)  # end of the data; reports "as of now" stand on this day
LAST_MONTH = LAST_DAY.replace(day=1)


def user_lifetime_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime PAID revenue, charge count and first/last paid day per account, over the latest version of each payment."""
    m = models_of(spark, source_dir)
    return revenue.user_lifetime_revenue(enrich.latest_payments(m.stage_payments))


def top_accounts_by_net_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 accounts with the highest lifetime net paid revenue, ranked (ties by account id)."""
    m = models_of(spark, source_dir)
    return revenue.top_accounts_by_net_revenue(revenue.user_lifetime_revenue(enrich.latest_payments(m.stage_payments)))


def payment_failure_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charges per month by outcome (paid, failed, refunded, other) and the failed share, over latest payment versions."""
    m = models_of(spark, source_dir)
    return revenue.payment_failure_rates(enrich.latest_payments(m.stage_payments))


def failed_payment_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, failed charges and how many a PAID charge on the same subscription recovered within 14 days."""
    m = models_of(spark, source_dir)
    return revenue.failed_payment_recovery(enrich.latest_payments(m.stage_payments))


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid revenue by month, country and plan name with month-country, month and overall subtotals (full build first)."""
    models, facts = built(spark, source_dir, "revenue_rollup", "payments")
    rows = metrics.revenue_segment_rows(facts.payments_fact, models.user_dimension, models.plan_dimension)
    return revenue.revenue_rollup(rows)


def mrr_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """MRR and paying accounts per month and plan, by the account-MRR price rule."""
    return revenue.mrr_by_plan(models_of(spark, source_dir).enriched_payments)


def yearly_spread_mrr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account MRR with each yearly charge spread over the twelve months it pays for."""
    return revenue.yearly_spread_mrr(models_of(spark, source_dir).enriched_payments)


def arpu_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average MRR per paying account per month and current country (full build first)."""
    models, facts = built(spark, source_dir, "arpu_by_country", "mrr")
    return revenue.arpu_by_country(metrics.mrr_by_country(facts.mrr_fact, models.user_dimension))


def mrr_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly MRR bridge from the stored MRR fact: new, expansion, contraction, churn and reactivation."""
    _, facts = built(spark, source_dir, "mrr_movements", "mrr")
    last = facts.mrr_fact.where(F.col("user_id").isNotNull()).agg(F.max("mrr_month")).first()[0]
    return revenue.mrr_movements(facts.mrr_fact, last)


def subscription_status_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current subscriptions per plan and status, with how many are active."""
    m = models_of(spark, source_dir)
    return accounts.subscription_status_snapshot(enrich.latest_subscriptions(m.stage_subscriptions))


def active_subscriptions_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriptions running, started and canceled in every calendar month of the span."""
    m = models_of(spark, source_dir)
    return accounts.active_subscriptions_by_month(enrich.latest_subscriptions(m.stage_subscriptions))


def account_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of accounts: each distinct version with its validity interval and a current flag."""
    return accounts.account_history(models_of(spark, source_dir).stage_users)


def signup_to_first_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per signup cohort: accounts, accounts that ever paid, and the median days to the first paid charge."""
    m = models_of(spark, source_dir)
    return accounts.signup_to_first_payment(m.user_dimension, m.stage_payments)


def cohort_retention_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per signup cohort and age: cohort size, active accounts and their ratio (full build first)."""
    models, facts = built(spark, source_dir, "cohort_retention_rates", "mrr", "cohorts")
    return accounts.cohort_retention_rates(models.user_dimension, facts.cohorts)


def account_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts linked through shared email addresses, grouped into connected clusters."""
    return accounts.account_identity_clusters(spark, models_of(spark, source_dir).stage_users)


def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct active accounts and distinct events per day of the event time."""
    return events.daily_active_users(models_of(spark, source_dir).stage_events)


def session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per product session: accounts, events, first and last time and duration."""
    return events.session_summary(models_of(spark, source_dir).stage_events)


def page_views_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page views and distinct viewers per month and cleaned page."""
    return events.page_views_by_month(models_of(spark, source_dir).stage_events)


def approx_paying_users_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct paying accounts per month from the stored MRR fact (exact for small months)."""
    _, facts = built(spark, source_dir, "approx_paying_users_by_month", "mrr")
    return estimates.approx_paying_users_by_month(facts.mrr_fact)


def approx_distinct_sessions_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct sessions per day (exact for small days)."""
    return estimates.approx_distinct_sessions_by_day(models_of(spark, source_dir).stage_events)


def approx_payment_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of paid charge amounts per month."""
    m = models_of(spark, source_dir)
    return estimates.approx_payment_amount_quantiles(enrich.latest_payments(m.stage_payments))


def sampled_revenue_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly paid revenue estimated from a fixed 10% hash sample of payments, with its standard error."""
    return estimates.sampled_revenue_estimate(models_of(spark, source_dir).stage_payments)


CHURN_SCORE_MONTH = dt.date(2025, 11, 1)


def churn_risk_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn chance of each account paying in November 2025, trained on earlier months."""
    m = models_of(spark, source_dir)
    return models.churn_risk_scores(m.enriched_payments, m.stage_events, m.user_mrr, CHURN_SCORE_MONTH)


def mrr_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next six months of total MRR per country from a linear trend over its whole history."""
    m, facts = built(spark, source_dir, "mrr_forecast", "mrr")
    return models.mrr_forecast(metrics.mrr_by_country(facts.mrr_fact, m.user_dimension))


def payment_failure_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure probability of the last three months' charges from a model trained on earlier charges."""
    m = models_of(spark, source_dir)
    latest = enrich.latest_payments(m.stage_payments)
    subs = enrich.latest_subscriptions(m.stage_subscriptions)
    plans = enrich.latest_per_key(m.stage_plans, ["plan_id"], "updated_at", null_is_latest=False)
    return models.payment_failure_model(latest, subs, plans)


def account_usage_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """k-means usage segments of current accounts from product activity, MRR and lifetime revenue."""
    m = models_of(spark, source_dir)
    lifetime = revenue.user_lifetime_revenue(enrich.latest_payments(m.stage_payments))
    feats = models.account_usage_features(m.user_dimension, m.stage_events, m.user_mrr, lifetime)
    return models.account_usage_segments(feats)


def net_revenue_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """MRR kept by each revenue cohort relative to its starting MRR, per month since start."""
    _, facts = built(spark, source_dir, "net_revenue_retention", "mrr")
    return revenue.net_revenue_retention(facts.mrr_fact)


def plan_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """MRR, paying accounts and MRR share per month and billing period."""
    return revenue.plan_mix_by_month(models_of(spark, source_dir).enriched_payments)


def tax_report_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tax collected per month and country, by each account's country on the day it was charged."""
    m = models_of(spark, source_dir)
    return billing.tax_report_by_country(enrich.latest_payments(m.stage_payments), m.stage_users)


def pricing_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly conversion of accounts from the pricing page to the checkout to a changed plan."""
    return events.pricing_funnel(models_of(spark, source_dir).stage_events)


def revenue_recognition_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed, recognized and deferred revenue per month, yearly charges earned over twelve months."""
    m = models_of(spark, source_dir)
    return billing.revenue_recognition_schedule(
        enrich.latest_payments(m.stage_payments), enrich.latest_subscriptions(m.stage_subscriptions), m.stage_plans
    )


def missing_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing periods of subscriptions for which no charge was ever attempted."""
    m = models_of(spark, source_dir)
    return billing.missing_charges(
        enrich.latest_subscriptions(m.stage_subscriptions), m.stage_plans, m.stage_payments, LAST_MONTH
    )


def channel_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue per account by acquisition channel and months since signup."""
    m = models_of(spark, source_dir)
    return revenue.channel_lifetime_value(m.user_dimension, enrich.latest_payments(m.stage_payments), LAST_MONTH)


def expiring_payment_methods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active subscriptions whose payment method has expired or will within 30 days."""
    m = models_of(spark, source_dir)
    methods = staging.stage_payment_methods(read_source(spark, source_dir, "raw_payment_methods"))
    return billing.expiring_payment_methods(
        enrich.latest_subscriptions(m.stage_subscriptions), methods, enrich.latest_payments(m.stage_payments), LAST_DAY
    )


def account_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile, running plans, revenue, open payment failures and last activity of every account."""
    m = models_of(spark, source_dir)
    return accounts.account_overview(
        m.user_dimension, enrich.latest_subscriptions(m.stage_subscriptions), enrich.latest_payments(m.stage_payments), m.stage_events
    )


def subscription_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of subscriptions still running after each month of life, per plan."""
    m = models_of(spark, source_dir)
    return accounts.subscription_survival(enrich.latest_subscriptions(m.stage_subscriptions), LAST_DAY)


def mrr_revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """What lies between MRR and net revenue in each month (full build first)."""
    m, facts = built(spark, source_dir, "mrr_revenue_bridge", "payments", "mrr")
    return revenue.mrr_revenue_bridge(m.enriched_payments, metrics.executive_kpis(facts.mrr_fact, facts.payments_fact))


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's paid revenue as it stood at every later month's end."""
    return revenue.revenue_restatements(models_of(spark, source_dir).stage_payments)
