"""Report models over the stored facts and the live dimensions.

Each report aggregates its fact before any join to another monthly series, so
the joins that follow see one row per month (or month and segment), never
one row per payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.functions import columns as C


def _paid() -> F.Column:
    return F.col("payment_status") == F.lit(C.PAID)


def mrr_by_country(mrr_fact: DataFrame, users: DataFrame) -> DataFrame:
    """Total MRR and distinct paying accounts per month and current country.

    Today's country restates all past months.  Unknown accounts (NULL key)
    form a NULL-country group with zero paying accounts.
    """
    m = mrr_fact.select("user_sk", "mrr_month", "mrr_net_usd")
    u = users.select("user_sk", "country")
    return (
        m.join(u, "user_sk", "left")
        .groupBy("mrr_month", "country")
        .agg(
            C.sum_money("mrr_net_usd").alias("total_mrr_usd"),
            F.count_distinct("user_sk").alias("active_paying_users"),
        )
        .orderBy(F.col("mrr_month").asc_nulls_last(), F.col("country").asc_nulls_last())
    )


def monthly_revenue(payments_fact: DataFrame) -> DataFrame:
    """PAID gross revenue, net revenue and count per month of ``paid_date``.

    A month with only unpaid rows stays, with zero sums.  Refunds are left
    out, not subtracted; gross is after discount and includes tax.
    """
    return (
        payments_fact.groupBy(C.month_start("paid_date").alias("revenue_month"))
        .agg(
            C.sum_when(_paid(), "total_amount_usd").alias("revenue_usd"),
            C.sum_when(_paid(), "net_amount_usd").alias("net_revenue_usd"),
            F.count_if(_paid()).cast("bigint").alias("successful_payments"),
        )
        .orderBy(F.col("revenue_month").asc_nulls_last())
    )


def executive_kpis(mrr_fact: DataFrame, payments_fact: DataFrame) -> DataFrame:
    """Monthly MRR, revenue, net revenue, paying accounts and ARPU.

    Both facts are aggregated per month first; the full outer join then
    aligns two short monthly series.  A NULL month on both sides gives two
    rows, as NULL never equals NULL.  ARPU divides MRR, not revenue, by the
    distinct paying account ids (unknown accounts included).
    """
    mrr = mrr_fact.groupBy(F.col("mrr_month").alias("month")).agg(
        F.sum("mrr_net_usd").alias("mrr_total"),
        F.count_distinct("user_id").alias("mrr_users"),
    )
    rev = payments_fact.groupBy(C.month_start("paid_date").alias("month")).agg(
        C.sum_when(_paid(), "total_amount_usd").alias("rev_gross"),
        C.sum_when(_paid(), "net_amount_usd").alias("rev_net"),
    )
    joined = mrr.alias("m").join(rev.alias("r"), F.col("m.month") == F.col("r.month"), "full")
    total = C.zero_fill(F.col("m.mrr_total")).cast(C.REPORT_MONEY_TYPE)
    users = C.zero_fill(F.col("m.mrr_users")).cast("bigint")
    return joined.select(
        F.coalesce(F.col("m.month"), F.col("r.month")).alias("month"),
        total.alias("total_mrr_usd"),
        C.zero_fill(F.col("r.rev_gross")).cast(C.REPORT_MONEY_TYPE).alias("revenue_usd"),
        C.zero_fill(F.col("r.rev_net")).cast(C.REPORT_MONEY_TYPE).alias("net_revenue_usd"),
        users.alias("active_paying_users"),
        C.safe_ratio(total, users).alias("arpu"),
    )


def revenue_segment_rows(payments_fact: DataFrame, users: DataFrame, plans: DataFrame) -> DataFrame:
    """PAID fact rows with month, current country and plan name.  A plan key
    shared by two plan rows multiplies the fact row."""
    f = payments_fact.where(_paid()).select(
        C.month_start("paid_date").alias("month"), "user_sk", "plan_sk", "net_amount_usd", "total_amount_usd"
    )
    return (
        f.join(users.select("user_sk", "country"), "user_sk", "left")
        .join(plans.select("plan_sk", "plan_name"), "plan_sk", "left")
        .select("month", "country", "plan_name", "net_amount_usd", "total_amount_usd")
    )


def revenue_by_segment(payments_fact: DataFrame, users: DataFrame, plans: DataFrame) -> DataFrame:
    """PAID net and gross revenue per month, current country and plan name;
    plans that share a name merge."""
    return (
        revenue_segment_rows(payments_fact, users, plans)
        .groupBy("month", "country", "plan_name")
        .agg(
            C.sum_money("net_amount_usd").alias("net_revenue"),
            C.sum_money("total_amount_usd").alias("gross_revenue"),
        )
    )


def cohort_report(cohorts: DataFrame) -> DataFrame:
    """The cohort table without its activity month; nothing is regrouped."""
    return cohorts.select("cohort_month", "months_since_signup", "active_users")
