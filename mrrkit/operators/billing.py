"""Billing reports for finance: tax by country, revenue recognition, charges
that were never made and payment methods about to expire.

Money is added up per account and day, or per month, before it is joined or
spread, so a customer with very many charges costs no more than one row a day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions import columns as C
from mrrkit.operators import enrich


def country_periods(stage_users: DataFrame) -> DataFrame:
    """``user_id``, ``country`` and the days ``valid_from`` to before ``valid_to`` on which it held.

    A day belongs to the last version up to its end; the first dated version
    also covers all days before it, and NULL bounds are open.  Versions without
    ``updated_at`` count only for accounts that have no dated one.  Of versions
    with equal times the smallest country is taken.
    """
    per_day = (
        stage_users.groupBy("user_id", "updated_at")
        .agg(F.min("country").alias("country"))
        .groupBy("user_id", F.to_date("updated_at").alias("day"))
        .agg(
            F.min_by("country", "updated_at").alias("earliest"),
            F.max_by("country", "updated_at").alias("latest"),
            F.min("country").alias("undated"),
        )
    )
    by_day = Window.partitionBy("user_id").orderBy(F.col("day").asc_nulls_last())
    days = per_day.withColumn("nth", F.row_number().over(by_day)).withColumn("next_day", F.lead("day").over(by_day))
    period = lambda country, start, end: F.struct(
        country.alias("country"), start.cast("date").alias("valid_from"), end.cast("date").alias("valid_to")
    )
    always, day = F.lit(None), F.col("day")
    held = period(F.col("latest"), day, F.col("next_day"))
    periods = (
        F.when(day.isNull(), F.array(period(F.col("undated"), always, always)))
        .when(F.col("nth") == 1, F.array(period(F.col("earliest"), always, day), held))
        .otherwise(F.array(held))
    )
    return days.where(day.isNotNull() | (F.col("nth") == 1)).select("user_id", F.inline(periods))


def tax_report_by_country(latest_payments: DataFrame, stage_users: DataFrame) -> DataFrame:
    """PAID charges, their taxable amount and tax per month and the country
    that the charged account had on that day.

    Unknown accounts have a NULL country; charges without a date form one
    group with NULL month and country.
    """
    per_day = (
        latest_payments.where(F.col("payment_status") == F.lit(C.PAID))
        .groupBy("user_id", "paid_date")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            C.sum_money(C.net_amount("amount_usd", "discount_usd")).alias("taxable_usd"),
            C.sum_money("tax_usd").alias("tax_usd"),
        )
    )
    held = country_periods(stage_users).alias("held")
    on_that_day = (
        (per_day.user_id == F.col("held.user_id"))
        & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("paid_date")))
        & (F.col("valid_to").isNull() | (F.col("paid_date") < F.col("valid_to")))
        & F.col("paid_date").isNotNull()
    )
    return (
        per_day.join(held, on_that_day, "left")
        .groupBy(C.month_start("paid_date").alias("month"), "country")
        .agg(
            F.sum("payments").cast("bigint").alias("payments"),
            C.sum_money("taxable_usd").alias("taxable_usd"),
            C.sum_money("tax_usd").alias("tax_usd"),
        )
    )


def revenue_recognition_schedule(
    latest_payments: DataFrame, latest_subscriptions: DataFrame, stage_plans: DataFrame
) -> DataFrame:
    """Billed, recognized and deferred revenue of every month from the first
    charge to the last month in which one is earned.

    A yearly charge is earned over twelve months from the one it is paid in:
    eleven times a twelfth, cut to whole cents, then the rest.  All parts are
    sums over charges, so they are added up per paid month first and only those
    few rows are spread.
    """
    yearly_plans = stage_plans.where(F.col("billing_period") == F.lit(C.YEARLY)).select("plan_id").distinct()
    yearly = (
        latest_subscriptions.where(F.col("subscription_id") != F.lit(C.SIN_SUBSCRIPTION))
        .join(yearly_plans, "plan_id", "left_semi")
        .select("subscription_id", F.lit(True).alias("yearly"))
    )
    net = C.net_amount("amount_usd", "discount_usd")
    charges = latest_payments.where(
        (F.col("payment_status") == F.lit(C.PAID)) & F.col("paid_date").isNotNull() & net.isNotNull()
    ).select("subscription_id", C.month_start("paid_date").alias("paid_month"), (net * 100).cast("bigint").alias("cents"))
    twelfth = F.when(F.col("yearly"), F.expr("cents div 12")).otherwise(F.lit(0))
    per_month = (
        charges.join(yearly, "subscription_id", "left")
        .groupBy("paid_month", F.coalesce("yearly", F.lit(False)).alias("yearly"))
        .agg(F.sum(F.col("cents").cast("decimal(38,0)")).alias("billed"), F.sum(twelfth.cast("decimal(38,0)")).alias("twelfth"))
    )
    part = F.col("part")
    # The last part, the only one of other charges, takes what the parts before it left.
    earned = per_month.select("*", F.explode(F.expr("sequence(0, if(yearly, 11, 0))")).alias("part")).select(
        F.add_months("paid_month", part).alias("month"),
        F.when(part == 0, F.col("billed")).otherwise(F.lit(0)).alias("billed"),
        F.when(F.col("yearly") & (part < 11), F.col("twelfth")).otherwise(F.expr("billed - part * twelfth")).alias("recognized"),
    )
    by_month = earned.groupBy("month").agg(F.sum("billed").alias("billed"), F.sum("recognized").alias("recognized"))
    calendar = by_month.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month")
    )
    all_months = calendar.join(by_month, "month", "left").select(
        "month", C.zero_fill("billed").alias("billed"), C.zero_fill("recognized").alias("recognized")
    )
    # One row per calendar month is left here, so one task can run through them.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    usd = lambda cents: (cents.cast("decimal(36,0)") * F.lit(0.01).cast("decimal(2,2)")).cast(C.REPORT_MONEY_TYPE)
    return all_months.select(
        "month",
        usd(F.col("billed")).alias("billed_usd"),
        usd(F.col("recognized")).alias("recognized_usd"),
        usd(F.sum(F.col("billed") - F.col("recognized")).over(so_far)).alias("deferred_usd"),
    )


def missing_charges(
    latest_subscriptions: DataFrame, stage_plans: DataFrame, stage_payments: DataFrame, last_month: dt.date
) -> DataFrame:
    """Months up to ``last_month`` in which a subscription was due a charge and none was attempted.

    Due months start with the start date's and end before the cancel date's,
    every month on monthly plans and every twelfth on yearly ones.  A canceled
    subscription without a cancel date is left out.  The months with an attempt
    are gathered per subscription, at most one entry for each month of the
    data's time span, so both sides meet once per subscription.
    """
    plans = stage_plans.groupBy("plan_id").agg(
        F.max(F.col("billing_period") == F.lit(C.MONTHLY)).alias("monthly"),
        F.max(F.col("billing_period") == F.lit(C.YEARLY)).alias("yearly"),
    )
    first = C.month_start("start_date")
    last = F.least(F.lit(last_month), F.add_months(C.month_start("cancel_date"), -1))
    known = F.col("subscription_id") != F.lit(C.SIN_SUBSCRIPTION)
    due = (
        latest_subscriptions.where(known & ((F.col("status") != F.lit(C.CANCELED)) | F.col("cancel_date").isNotNull()))
        .join(plans.where("monthly or yearly"), "plan_id")
        .select("subscription_id", "user_id", "plan_id", "monthly", first.alias("first"), last.alias("last"))
        .where("first <= last")
        .withColumn("due", F.expr("if(monthly, sequence(first, last, interval 1 month), sequence(first, last, interval 12 month))"))
    )
    attempts = (
        stage_payments.where(known & F.col("paid_date").isNotNull())
        .groupBy("subscription_id")
        .agg(F.collect_set(C.month_start("paid_date")).alias("charged"))
    )
    missing = F.expr("if(charged is null, due, array_except(due, charged))")
    return due.join(attempts, "subscription_id", "left").select(
        "subscription_id", F.explode(missing).alias("due_month"), "user_id", "plan_id"
    )


def expiring_payment_methods(
    latest_subscriptions: DataFrame, stage_payment_methods: DataFrame, latest_payments: DataFrame,
    as_of: dt.date, days: int = 30,
) -> DataFrame:
    """Active subscriptions whose payment method has expired or will within
    ``days`` days of ``as_of``, with what they last paid.

    A subscription is charged to the method added last, by the latest version
    of each method.
    """
    known = F.col("subscription_id") != F.lit(C.SIN_SUBSCRIPTION)
    versions = enrich.latest_per_key(stage_payment_methods, ["payment_method_id"], "updated_at", null_is_latest=False)
    in_use = enrich.latest_per_key(
        versions.where(known).select("subscription_id", "added_at", "payment_method_id", "method_type", "expires_on"),
        ["subscription_id"], "added_at", null_is_latest=False,
    )
    expiring = in_use.where(F.col("expires_on") <= F.lit(as_of + dt.timedelta(days=days)))
    active = latest_subscriptions.where(C.is_active_subscription("status", "cancel_date")).select("subscription_id", "user_id")
    last_paid = (
        latest_payments.where(known & (F.col("payment_status") == F.lit(C.PAID)) & F.col("paid_date").isNotNull())
        .groupBy("subscription_id", "paid_date")
        .agg(F.max("amount_usd").alias("amount_usd"))
        .groupBy("subscription_id")
        .agg(F.max_by("amount_usd", "paid_date").alias("last_paid_usd"))
    )
    return (
        active.join(expiring, "subscription_id")
        .join(last_paid, "subscription_id", "left")
        .select(
            "subscription_id", "user_id", "payment_method_id", "method_type", "expires_on",
            (F.col("expires_on") < F.lit(as_of)).alias("expired"), "last_paid_usd",
        )
    )
