"""Account and subscription analytics: status snapshot, monthly running
subscriptions, account history, signup conversion, cohort retention, identity
clusters, account overview and subscription survival.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mrrkit.functions import columns as C
from mrrkit.operators.components import connected_components


def subscription_status_snapshot(latest_subscriptions: DataFrame) -> DataFrame:
    """Subscriptions per plan and status now, with how many are active."""
    return latest_subscriptions.groupBy("plan_id", "status").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.count_if(C.is_active_subscription("status", "cancel_date")).cast("bigint").alias("active_subscriptions"),
    )


def active_subscriptions_by_month(latest_subscriptions: DataFrame) -> DataFrame:
    """Running, started and canceled subscriptions in every calendar month
    from the first to the last start month, zeros included.

    A subscription runs in the months from its start month to its cancel
    month, so ``running`` is a running sum of +1 at each start month and -1
    after each cancel month.  Only per-month totals (one row per month) meet
    in the final single-partition running sum.
    """
    s = latest_subscriptions.select(
        C.month_start("start_date").alias("start_m"), C.month_start("cancel_date").alias("cancel_m")
    )
    span = s.agg(F.min("start_m").alias("lo"), F.max("start_m").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month"))
    # One canceled in a month before its start never runs: it is neither added nor taken off.
    runs = s.where(F.col("cancel_m").isNull() | (F.col("cancel_m") >= F.col("start_m")))
    deltas = runs.select(F.col("start_m").alias("month"), F.lit(1).alias("d")).unionByName(
        runs.where(F.col("cancel_m").isNotNull()).select(F.add_months("cancel_m", 1).alias("month"), F.lit(-1).alias("d"))
    ).groupBy("month").agg(F.sum("d").alias("delta"))
    started = s.groupBy(F.col("start_m").alias("month")).agg(F.count(F.lit(1)).alias("started"))
    canceled = (
        s.where(F.col("cancel_m").isNotNull())
        .groupBy(F.col("cancel_m").alias("month"))
        .agg(F.count(F.lit(1)).alias("canceled"))
    )
    running = F.sum(F.coalesce("delta", F.lit(0))).over(
        Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        calendar.join(deltas, "month", "left")
        .join(started, "month", "left")
        .join(canceled, "month", "left")
        .select(
            "month",
            running.cast("bigint").alias("running"),
            F.coalesce("started", F.lit(0)).cast("bigint").alias("started"),
            F.coalesce("canceled", F.lit(0)).cast("bigint").alias("canceled"),
        )
    )


HISTORY_TIE_COLUMNS = ["email", "full_name", "country", "signup_ts", "source", "is_employee"]


def account_history(stage_users: DataFrame) -> DataFrame:
    """Type-2 history: every distinct version of an account with its validity
    interval; the current version is the one ``current_users`` keeps."""
    versions = stage_users.distinct()
    asc = Window.partitionBy("user_id").orderBy(
        F.col("updated_at").asc_nulls_last(), *[F.col(c).asc_nulls_first() for c in HISTORY_TIE_COLUMNS]
    )
    desc = Window.partitionBy("user_id").orderBy(
        F.col("updated_at").desc_nulls_first(), *[F.col(c).desc_nulls_last() for c in HISTORY_TIE_COLUMNS]
    )
    return versions.select(
        *stage_users.columns,
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(asc).alias("valid_to"),
        (F.row_number().over(desc) == 1).alias("is_current"),
    )


def signup_to_first_payment(users: DataFrame, stage_payments: DataFrame) -> DataFrame:
    """Per signup cohort: accounts, accounts that ever paid, and the exact
    median days from signup to the first PAID charge.

    The median is read off a per-cohort histogram of day counts (bounded by
    the time span), so no cohort's values are ever gathered in one place.
    """
    first_paid = (
        stage_payments.where((F.col("payment_status") == F.lit(C.PAID)) & F.col("paid_date").isNotNull())
        .groupBy("user_id")
        .agg(F.min("paid_date").alias("first_paid"))
    )
    u = users.where(F.col("signup_ts").isNotNull()).select(
        "user_id", C.month_start("signup_ts").alias("cohort_month"), F.to_date("signup_ts").alias("signup_day")
    )
    joined = u.join(first_paid, "user_id", "left").withColumn("days", F.datediff("first_paid", "signup_day"))
    totals = joined.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("accounts"), F.count("first_paid").alias("converted")
    )
    hist = joined.where(F.col("days").isNotNull()).groupBy("cohort_month", "days").agg(F.count(F.lit(1)).alias("k"))
    w = Window.partitionBy("cohort_month").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = F.sum("k").over(Window.partitionBy("cohort_month"))
    ranked = hist.withColumn("cum", F.sum("k").over(w)).withColumn("n", n)
    lo_rank = F.floor((F.col("n") + 1) / 2)
    hi_rank = F.floor(F.col("n") / 2) + 1
    med = ranked.groupBy("cohort_month").agg(
        F.min(F.when(F.col("cum") >= lo_rank, F.col("days"))).alias("lo"),
        F.min(F.when(F.col("cum") >= hi_rank, F.col("days"))).alias("hi"),
    )
    return totals.join(med, "cohort_month", "left").select(
        "cohort_month",
        "accounts",
        "converted",
        ((F.col("lo") + F.col("hi")) / 2).cast("double").alias("median_days"),
    )


def cohort_retention_rates(users: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Cohort size, active accounts and their ratio per signup cohort and age."""
    sizes = (
        users.where(F.col("signup_ts").isNotNull())
        .groupBy(C.month_start("signup_ts").alias("cohort_month"))
        .agg(F.count(F.lit(1)).alias("cohort_size"))
    )
    c = cohorts.where(F.col("cohort_month").isNotNull() & F.col("activity_month").isNotNull())
    return c.join(sizes, "cohort_month", "left").select(
        "cohort_month",
        "months_since_signup",
        F.coalesce("cohort_size", F.lit(0)).cast("bigint").alias("cohort_size"),
        "active_users",
        (F.col("active_users") / F.col("cohort_size")).cast("double").alias("retention_rate"),
    )


def account_identity_clusters(spark: SparkSession, stage_users: DataFrame) -> DataFrame:
    """Connected components of accounts linked by a shared cleaned email.

    Each account links to the smallest one with its email (a grouped minimum,
    so a very common email is no hot spot); the number of rounds grows with the
    logarithm of the longest chain of shared emails.
    """
    links = stage_users.where(F.col("email") != F.lit(C.SIN_EMAIL)).select("user_id", "email").distinct()
    first = links.groupBy("email").agg(F.min("user_id").alias("first"))
    found = connected_components(links.join(first, "email"), "user_id", "first")
    labels = stage_users.select("user_id").distinct().join(found.withColumnRenamed("node", "user_id"), "user_id", "left")
    labels = labels.select("user_id", F.coalesce("component", "user_id").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "user_id", F.col("label").alias("cluster_id"), F.col("cluster_size").cast("bigint")
    )


def account_overview(
    users: DataFrame, latest_subscriptions: DataFrame, latest_payments: DataFrame, stage_events: DataFrame
) -> DataFrame:
    """One row per account for support and sales: profile, running plans, net
    revenue, charges failed since the last paid one, and the last activity.

    Subscriptions, payments and events are reduced to one row per account
    before they are joined.  Payments meet once per account and day first, so
    the list of days with failures is bounded by the time span.
    """
    running = C.is_active_subscription("status", "cancel_date")
    plans = latest_subscriptions.where(running).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("active_subscriptions"), F.array_sort(F.collect_set("plan_id")).alias("active_plans")
    )
    paid = C.is_successful_payment("payment_status")
    days = latest_payments.groupBy("user_id", "paid_date").agg(
        F.sum(F.when(paid, C.net_amount("amount_usd", "discount_usd"))).alias("net"),
        F.bool_or(paid).alias("paid"),
        F.count_if(F.col("payment_status") == F.lit(C.FAILED)).alias("failed"),
    )
    charges = days.groupBy("user_id").agg(
        C.sum_money("net").alias("net"),
        F.max(F.when(F.col("paid"), F.col("paid_date"))).alias("last_paid_date"),
        F.collect_list(
            F.when((F.col("failed") > 0) & F.col("paid_date").isNotNull(), F.struct("paid_date", "failed"))
        ).alias("failures"),
    )
    since = F.filter(
        "failures", lambda day: F.col("last_paid_date").isNull() | (day["paid_date"] > F.col("last_paid_date"))
    )
    failed = F.aggregate(since, F.lit(0).cast("bigint"), lambda total, day: total + day["failed"])
    charges = charges.select("user_id", "net", "last_paid_date", failed.alias("failed"))
    seen = stage_events.groupBy("user_id").agg(F.max("event_ts").alias("last_event_ts"))
    joined = users.join(plans, "user_id", "left").join(charges, "user_id", "left").join(seen, "user_id", "left")
    return joined.select(
        "user_id", "email", "full_name", "country",
        C.zero_fill("active_subscriptions").cast("bigint").alias("active_subscriptions"),
        F.coalesce("active_plans", F.array().cast("array<string>")).alias("active_plans"),
        C.zero_fill("net").cast(C.REPORT_MONEY_TYPE).alias("net_revenue_usd"),
        "last_paid_date",
        C.zero_fill("failed").cast("bigint").alias("failed_since_paid"),
        "last_event_ts",
    )


def subscription_survival(latest_subscriptions: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of subscriptions still running after each month of life, per plan.

    The Kaplan-Meier estimate: a subscription that still runs on ``as_of`` is
    at risk up to its present age and not counted as lost.  Subscriptions whose
    end is unknown (canceled without a date) or lies before their start are
    left out.  The windows run over one row per plan and month of life.
    """
    day = F.lit(as_of)
    ended = F.coalesce(F.col("cancel_date") <= day, F.lit(False))
    unclear = (F.col("status") == F.lit(C.CANCELED)) & F.col("cancel_date").isNull() | (F.col("cancel_date") < F.col("start_date"))
    counted = latest_subscriptions.where(
        (F.col("start_date") <= day) & (F.col("subscription_id") != F.lit(C.SIN_SUBSCRIPTION)) & ~F.coalesce(unclear, F.lit(False))
    )
    ages = counted.groupBy(
        "plan_id", C.month_diff("start_date", F.when(ended, F.col("cancel_date")).otherwise(day)).alias("months")
    ).agg(F.count(F.lit(1)).alias("subscriptions"), F.count_if(ended).alias("canceled"))
    every = ages.groupBy("plan_id").agg(F.max("months").alias("oldest"))
    every = every.select("plan_id", F.explode(F.sequence(F.lit(0), "oldest")).alias("months"))
    grid = every.alias("g").join(
        ages.alias("a"), F.col("g.plan_id").eqNullSafe(F.col("a.plan_id")) & (F.col("g.months") == F.col("a.months")), "left"
    ).select("g.plan_id", "g.months", C.zero_fill("subscriptions").alias("subscriptions"), C.zero_fill("canceled").alias("canceled"))
    life = Window.partitionBy("plan_id").orderBy("months")
    at_risk = grid.withColumn("at_risk", F.sum("subscriptions").over(life.rowsBetween(0, Window.unboundedFollowing)))
    survived = F.product(1 - F.col("canceled") / F.col("at_risk"))
    return at_risk.select(
        "plan_id", "months", "at_risk", "canceled",
        survived.over(life.rowsBetween(Window.unboundedPreceding, 0)).alias("survival"),
    )
