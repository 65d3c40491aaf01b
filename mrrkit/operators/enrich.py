"""Intermediate models: current accounts, enriched subscriptions and payments,
and account-month MRR.

All joins are equality joins on one column, written as DataFrame joins so
Catalyst can choose the strategy: the plan catalogue is tiny and is broadcast
by Spark's own size check, while subscriptions and accounts grow with the
data and are shuffled (adaptive execution splits skewed keys such as the
sentinel ids or the large customer accounts).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions import columns as C


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str = "updated_at",
    null_is_latest: bool = True,
) -> DataFrame:
    """Keep one row per key: the one with the greatest ``order`` value.

    A NULL ``order`` counts as the latest by default.  Ties are broken on the
    remaining columns, largest first, so every run and every partitioning
    picks the same whole row; identical repeats collapse into one.  The
    window is partitioned by the key, so the work spreads over all tasks.
    """
    others = [c for c in df.columns if c not in keys and c != order]
    o = F.col(order)
    ordering: list[Column] = [o.desc_nulls_first() if null_is_latest else o.desc_nulls_last()]
    ordering += [F.col(c).desc_nulls_last() for c in others]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_users(stage_users: DataFrame) -> DataFrame:
    """The most recently updated version of each account."""
    return latest_per_key(stage_users, ["user_id"], "updated_at", null_is_latest=True)


def latest_payments(stage_payments: DataFrame) -> DataFrame:
    """One row per payment_id: its latest version (rows tied on updated_at are copies)."""
    return latest_per_key(stage_payments, ["payment_id"], "updated_at", null_is_latest=False)


def latest_subscriptions(stage_subscriptions: DataFrame) -> DataFrame:
    """One row per subscription_id: its latest version."""
    return latest_per_key(stage_subscriptions, ["subscription_id"], "updated_at", null_is_latest=False)


def subscription_base(stage_subscriptions: DataFrame, stage_plans: DataFrame, stage_users: DataFrame) -> DataFrame:
    """Every subscription with its plan, its account and an active flag.

    Account versions are not reduced, so several versions of one account
    multiply the subscription's rows, as do plan codes that repeat.
    """
    s = stage_subscriptions.select(
        "subscription_id", "user_id", "plan_id", "start_date", "cancel_date", "status",
        C.is_active_subscription("status", "cancel_date").alias("is_active_subscription"),
        "discount_pct", F.col("updated_at").alias("subscription_updated_at"),
    )
    p = stage_plans.select(
        "plan_id", "plan_name", "billing_period", "list_price_usd",
        F.col("is_active").alias("plan_is_active"), F.col("updated_at").alias("plan_updated_at"),
    )
    u = stage_users.select(
        "user_id", "email", "full_name", "country", "signup_ts",
        F.col("source").alias("acquisition_source"), "is_employee", F.col("updated_at").alias("user_updated_at"),
    )
    joined = s.join(p, "plan_id", "left").join(u, "user_id", "left")
    return joined.select(
        "subscription_id", "user_id", "plan_id", "start_date", "cancel_date", "status", "is_active_subscription",
        "discount_pct", "subscription_updated_at", "plan_name", "billing_period", "list_price_usd",
        "plan_is_active", "plan_updated_at", "email", "full_name", "country", "signup_ts", "acquisition_source",
        "is_employee", "user_updated_at",
    )


ENRICHED_PAYMENTS_COLUMNS = [
    "payment_id", "subscription_id", "user_id", "paid_date", "payment_status", "is_successful_payment",
    "payment_updated_at", "amount_usd", "tax_usd", "discount_usd", "net_amount_usd", "total_amount_usd",
    "plan_id", "discount_pct", "subscription_status", "plan_name", "billing_period", "list_price_usd",
]


def enriched_payments(stage_payments: DataFrame, stage_subscriptions: DataFrame, stage_plans: DataFrame) -> DataFrame:
    """Every payment with its subscription's plan and discount, a success flag,
    net and total amounts.  A payment keeps its own account id; unmatched
    payments stay once with NULL attributes, repeated codes multiply rows."""
    pay = stage_payments.select(
        "payment_id", "subscription_id", "user_id", "paid_date", "payment_status",
        C.is_successful_payment("payment_status").alias("is_successful_payment"),
        F.col("updated_at").alias("payment_updated_at"), "amount_usd", "tax_usd", "discount_usd",
        C.net_amount("amount_usd", "discount_usd").alias("net_amount_usd"),
        C.total_amount("amount_usd", "discount_usd", "tax_usd").alias("total_amount_usd"),
    )
    subs = stage_subscriptions.select(
        "subscription_id", "plan_id", "discount_pct", F.col("status").alias("subscription_status")
    )
    plans = stage_plans.select("plan_id", "plan_name", "billing_period", "list_price_usd")
    joined = pay.join(subs, "subscription_id", "left").join(plans, "plan_id", "left")
    return joined.select(*ENRICHED_PAYMENTS_COLUMNS)


def mrr_contributions(enriched: DataFrame, keep: tuple[str, ...] = ("plan_id",)) -> DataFrame:
    """PAID rows with a monthly price, as (mrr_month, user_id, *keep, amount)
    where amount is the monthly price after discount, still unrounded."""
    price = C.monthly_price("billing_period", "list_price_usd")
    return (
        enriched.where(F.col("payment_status") == F.lit(C.PAID))
        .select(
            C.month_start("paid_date").alias("mrr_month"),
            "user_id",
            *keep,
            C.apply_discount(price, "discount_pct").alias("amount"),
        )
        .where(F.col("amount").isNotNull())
    )


def user_mrr(enriched: DataFrame) -> DataFrame:
    """MRR per (month, account) at the plan's current list price.

    MRR follows payments: each PAID payment in a month adds its plan's monthly
    price after discount; a yearly plan counts a twelfth, only in the month it
    is paid.  Rounded to cents once, after the sum.
    """
    return (
        mrr_contributions(enriched)
        .groupBy("mrr_month", "user_id")
        .agg(C.round_money(F.sum("amount")).alias("mrr_net_usd"))
    )
