"""Revenue analytics beyond the published reports: lifetime value, top
accounts, failure and recovery rates, roll-ups, MRR by plan, a yearly-spread
MRR and the monthly MRR bridge.

Per-account and per-subscription windows are partitioned by that key and
bounded by the time span (one row per month or per charge), so no task ever
holds more than one key's history; totals aggregate partially before the
shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions import columns as C
from mrrkit.operators import enrich


def _status_is(status: str) -> F.Column:
    return F.col("payment_status") == F.lit(status)


def user_lifetime_revenue(latest_payments: DataFrame) -> DataFrame:
    """Lifetime PAID revenue per account over the latest version of each payment."""
    paid = latest_payments.where(_status_is(C.PAID))
    return paid.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("paid_payments"),
        C.sum_money(C.total_amount("amount_usd", "discount_usd", "tax_usd")).alias("gross_revenue"),
        C.sum_money(C.net_amount("amount_usd", "discount_usd")).alias("net_revenue"),
        F.min("paid_date").alias("first_paid_date"),
        F.max("paid_date").alias("last_paid_date"),
    )


def top_accounts_by_net_revenue(lifetime: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` accounts with the highest lifetime net revenue, ties by id.

    The top-k is taken per partition before the merge, so only ``n`` rows
    per task move; the rank is numbered on those ``n`` rows.
    """
    top = (
        lifetime.where(F.col("user_id").isNotNull() & F.col("net_revenue").isNotNull())
        .orderBy(F.col("net_revenue").desc(), F.col("user_id").asc())
        .limit(n)
        .select("user_id", "net_revenue")
    )
    rank = F.row_number().over(Window.orderBy(F.col("net_revenue").desc(), F.col("user_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "user_id", "net_revenue")


def payment_failure_rates(latest_payments: DataFrame) -> DataFrame:
    """Charges by outcome per month of ``paid_date`` and the share that failed."""
    known = [C.PAID, C.FAILED, C.REFUNDED]
    return (
        latest_payments.groupBy(C.month_start("paid_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_if(_status_is(C.PAID)).cast("bigint").alias("paid"),
            F.count_if(_status_is(C.FAILED)).cast("bigint").alias("failed"),
            F.count_if(_status_is(C.REFUNDED)).cast("bigint").alias("refunded"),
            F.count_if(~F.col("payment_status").isin(known)).cast("bigint").alias("other"),
        )
        .withColumn("failure_rate", (F.col("failed") / F.col("payments")).cast("double"))
    )


def failed_payment_recovery(latest_payments: DataFrame, days: int = 14) -> DataFrame:
    """Share of failed charges followed by a PAID charge on the same
    subscription within ``days`` days (same day included).

    Charges are first collapsed to one row per subscription and day (failed
    count, any paid) with a partially aggregated group-by, so a subscription
    with very many charges costs at most one row per day.  The earliest PAID
    day on or after each day is then a running minimum over those rows in
    descending day order; no pairs of charges are formed.
    """
    rows = latest_payments.where(
        F.col("paid_date").isNotNull() & (F.col("subscription_id") != F.lit(C.SIN_SUBSCRIPTION))
        & F.col("payment_status").isin(C.PAID, C.FAILED)
    )
    per_day = rows.groupBy("subscription_id", "paid_date").agg(
        F.count_if(_status_is(C.FAILED)).alias("failed"),
        F.max(_status_is(C.PAID)).alias("any_paid"),
    )
    later = (
        Window.partitionBy("subscription_id")
        .orderBy(F.col("paid_date").desc())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    next_paid = F.min(F.when(F.col("any_paid"), F.col("paid_date"))).over(later)
    failed = per_day.withColumn("next_paid", next_paid).where(F.col("failed") > 0)
    recovered = F.col("next_paid").isNotNull() & (F.col("next_paid") <= F.date_add("paid_date", days))
    return (
        failed.groupBy(C.month_start("paid_date").alias("month"))
        .agg(
            F.sum("failed").cast("bigint").alias("failed"),
            F.sum(F.when(recovered, F.col("failed")).otherwise(0)).cast("bigint").alias("recovered"),
        )
        .withColumn("recovery_rate", (F.col("recovered") / F.col("failed")).cast("double"))
    )


def revenue_rollup(segment_rows: DataFrame) -> DataFrame:
    """Paid revenue by (month, country, plan name) with subtotals by month and
    country, by month, and overall; ``level`` 0 to 3 tells them apart."""
    gid = F.col("_gid")
    level = F.when(gid == 0, 0).when(gid == 1, 1).when(gid == 3, 2).otherwise(3).cast("int")
    return (
        segment_rows.rollup("month", "country", "plan_name")
        .agg(
            C.sum_money("net_amount_usd").alias("net_revenue"),
            C.sum_money("total_amount_usd").alias("gross_revenue"),
            F.grouping_id("month", "country", "plan_name").alias("_gid"),
        )
        .select(level.alias("level"), "month", "country", "plan_name", "net_revenue", "gross_revenue")
    )


def mrr_by_plan(enriched: DataFrame) -> DataFrame:
    """MRR per month and plan by the account-MRR rule, with paying accounts."""
    return (
        enrich.mrr_contributions(enriched)
        .groupBy("mrr_month", "plan_id")
        .agg(
            C.round_money(F.sum("amount")).alias("mrr_net_usd"),
            F.count_distinct("user_id").alias("paying_users"),
        )
    )


def yearly_spread_mrr(enriched: DataFrame) -> DataFrame:
    """Account MRR with each PAID yearly charge spread over the twelve months
    it covers (its own month and the eleven after); monthly charges count in
    their own month, and a charge without a date keeps a NULL month."""
    price = C.monthly_price("billing_period", "list_price_usd")
    rows = (
        enriched.where(_status_is(C.PAID))
        .select(
            C.month_start("paid_date").alias("paid_month"),
            "user_id",
            C.apply_discount(price, "discount_pct").alias("amount"),
            (F.col("billing_period") == F.lit(C.YEARLY)).alias("yearly"),
        )
        .where(F.col("amount").isNotNull())
    )
    spread = F.when(F.col("yearly") & F.col("paid_month").isNotNull(), F.sequence(F.lit(0), F.lit(11))).otherwise(
        F.array(F.lit(0))
    )
    return (
        rows.select("user_id", "amount", "paid_month", F.explode(spread).alias("k"))
        .select(F.add_months("paid_month", F.col("k")).alias("mrr_month"), "user_id", "amount")
        .groupBy("mrr_month", "user_id")
        .agg(C.round_money(F.sum("amount")).alias("mrr_net_usd"))
    )


def arpu_by_country(mrr_by_country: DataFrame) -> DataFrame:
    """Average MRR per paying account per month and country (0 without accounts)."""
    return mrr_by_country.select(
        "mrr_month", "country", "total_mrr_usd", "active_paying_users",
        C.safe_ratio("total_mrr_usd", "active_paying_users").alias("arpu"),
    )


def mrr_movements(mrr_fact: DataFrame, last_month: dt.date | None) -> DataFrame:
    """Monthly MRR bridge: new, expansion, contraction, churn and reactivation.

    Each account's MRR rows are read in month order with ``lag``/``lead``;
    a churn row is emitted for the month after a row that has no successor
    next month, up to ``last_month`` (the fact's last month).  Months with no
    change produce no row, so no account-by-month grid is built.
    """
    m = mrr_fact.where(F.col("user_id").isNotNull() & F.col("mrr_month").isNotNull()).select(
        "user_id", "mrr_month", F.col("mrr_net_usd").alias("cur")
    )
    w = Window.partitionBy("user_id").orderBy("mrr_month")
    m = (
        m.withColumn("prev_month", F.lag("mrr_month").over(w))
        .withColumn("prev", F.lag("cur").over(w))
        .withColumn("next_month", F.lead("mrr_month").over(w))
    )
    consecutive = F.col("prev_month") == F.add_months("mrr_month", -1)
    movement = (
        F.when(F.col("prev_month").isNull(), F.lit("new"))
        .when(~consecutive, F.lit("reactivation"))
        .when(F.col("cur") > F.col("prev"), F.lit("expansion"))
        .when(F.col("cur") < F.col("prev"), F.lit("contraction"))
    )
    change = F.col("cur") - F.when(consecutive, F.col("prev")).otherwise(F.lit(0))
    present = m.select(F.col("mrr_month").alias("month"), movement.alias("movement"), change.alias("change"))
    after = F.add_months("mrr_month", 1)
    churn_ok = F.col("next_month").isNull() | (F.col("next_month") > after)
    if last_month is None:
        churned = m.where(F.lit(False))
    else:
        churned = m.where(churn_ok & (after <= F.lit(last_month)))
    churn = churned.select(after.alias("month"), F.lit("churn").alias("movement"), (-F.col("cur")).alias("change"))
    return (
        present.where(F.col("movement").isNotNull())
        .unionByName(churn)
        .groupBy("month", "movement")
        .agg(F.count(F.lit(1)).alias("accounts"), C.sum_money("change").alias("mrr_change"))
    )


def net_revenue_retention(mrr_fact: DataFrame) -> DataFrame:
    """MRR kept by each revenue cohort (accounts by their first MRR month):
    per cohort and month since start, the cohort's MRR over its starting MRR.

    Expansion counts, so the ratio can exceed 1.  Only per-account first
    months and per-cohort totals are shuffled.
    """
    m = mrr_fact.where(F.col("user_id").isNotNull() & F.col("mrr_month").isNotNull()).select(
        "user_id", "mrr_month", "mrr_net_usd"
    )
    first = m.groupBy("user_id").agg(F.min("mrr_month").alias("cohort_month"))
    by_age = (
        m.join(first, "user_id")
        .groupBy("cohort_month", C.month_diff("cohort_month", "mrr_month").alias("months_since_start"))
        .agg(C.sum_money("mrr_net_usd").alias("mrr_usd"), F.count_distinct("user_id").alias("active_accounts"))
    )
    start = by_age.where(F.col("months_since_start") == 0).select(
        "cohort_month", F.col("mrr_usd").alias("starting_mrr_usd"), F.col("active_accounts").alias("cohort_accounts")
    )
    return by_age.join(start, "cohort_month").select(
        "cohort_month", "months_since_start", "cohort_accounts", "active_accounts", "mrr_usd", "starting_mrr_usd",
        F.when(F.col("starting_mrr_usd") != 0, F.col("mrr_usd").cast("double") / F.col("starting_mrr_usd").cast("double"))
        .alias("net_revenue_retention"),
    )


def plan_mix_by_month(enriched: DataFrame) -> DataFrame:
    """MRR and paying accounts per month and billing period, with each
    period's share of the month's MRR."""
    mix = (
        enrich.mrr_contributions(enriched, keep=("billing_period",))
        .groupBy("mrr_month", "billing_period")
        .agg(C.round_money(F.sum("amount")).alias("mrr_net_usd"), F.count_distinct("user_id").alias("paying_users"))
    )
    month_total = F.sum("mrr_net_usd").over(Window.partitionBy("mrr_month"))
    share = F.col("mrr_net_usd").cast("double") / month_total.cast("double")
    return mix.select("*", F.when(month_total != 0, share).alias("mrr_share"))


def channel_lifetime_value(users: DataFrame, latest_payments: DataFrame, last_month: dt.date) -> DataFrame:
    """Net paid revenue per account of each acquisition channel by whole months
    since signup, over the accounts that are that old by ``last_month``.

    Accounts and their revenue enter the running sums of their channel when
    they sign up and pay, and leave them after their age, so no account is
    repeated for each month.
    """
    last = F.lit(last_month)
    aged = users.where(F.col("signup_ts").isNotNull() & (C.month_start("signup_ts") <= last)).select(
        "user_id", "source", C.month_start("signup_ts").alias("signup"), C.month_diff("signup_ts", last).alias("age")
    )
    paid = (
        latest_payments.where(_status_is(C.PAID) & F.col("paid_date").isNotNull())
        .groupBy("user_id", C.month_start("paid_date").alias("paid"))
        .agg(C.sum_money(C.net_amount("amount_usd", "discount_usd")).alias("net"))
        .where(F.col("net").isNotNull() & (F.col("paid") <= last))
    )
    enters = lambda at, accounts, net: F.struct(at.alias("k"), accounts.alias("accounts"), net.alias("net"))
    leaves_at, none = F.col("age") + 1, F.lit(0).cast(C.REPORT_MONEY_TYPE)
    entries = aged.select("source", F.inline(F.array(
        enters(F.lit(0), F.lit(1), none), enters(leaves_at, F.lit(-1), none)
    )))
    revenue = aged.join(paid, "user_id").select("source", F.inline(F.array(
        enters(F.greatest(F.lit(0), C.month_diff("signup", "paid")), F.lit(0), F.col("net")),
        enters(leaves_at, F.lit(0), (-F.col("net")).cast(C.REPORT_MONEY_TYPE)),
    )))
    changes = entries.unionByName(revenue).groupBy("source", "k").agg(
        F.sum("accounts").alias("accounts"), C.sum_money("net").alias("net")
    )
    ages = aged.groupBy("source").agg(F.max("age").alias("oldest")).select(
        "source", F.explode(F.expr("sequence(0, oldest)")).alias("k")
    )
    so_far = Window.partitionBy("source").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ages.join(changes, ["source", "k"], "left")
        .select(
            "source", F.col("k").alias("months_since_signup"),
            F.sum("accounts").over(so_far).alias("accounts"),
            F.sum("net").over(so_far).cast(C.REPORT_MONEY_TYPE).alias("net_revenue_usd"),
        )
        .withColumn("value_per_account", F.col("net_revenue_usd").cast("double") / F.col("accounts"))
    )


def mrr_revenue_bridge(enriched: DataFrame, kpis: DataFrame) -> DataFrame:
    """Why a month's net revenue differs from its MRR.

    ``enriched`` are the enriched payments, ``kpis`` the executive KPIs of the
    same build.  From MRR to net revenue, each paid charge adds what a yearly
    bill holds beyond one month, what was charged beside the list price, and
    the discount expected less the one given; charges that MRR leaves out and
    those with unknown net revenue have parts of their own.  The remainder
    holds rounding and plan codes that repeat.
    """
    price, rate = F.col("list_price_usd"), F.coalesce("discount_pct", F.lit(0))
    monthly, net = C.monthly_price("billing_period", "list_price_usd"), F.col("net_amount_usd")
    both = monthly.isNotNull() & net.isNotNull()
    parts = {
        "yearly_billing_usd": F.when(both, (price - monthly) * (1 - rate)),
        "charged_price_usd": F.when(both, F.col("amount_usd") - price),
        "discount_gap_usd": F.when(both, price * rate - F.col("discount_usd")),
        "outside_mrr_usd": F.when(monthly.isNull(), net),
        "unknown_net_usd": F.when(net.isNull(), -monthly * (1 - rate)),
    }
    paid = enriched.where(_status_is(C.PAID) & F.col("paid_date").isNotNull())
    months = paid.groupBy(C.month_start("paid_date").alias("month")).agg(
        *[C.round_money(C.zero_fill(F.sum(part))).alias(name) for name, part in parts.items()]
    )
    explained = sum((F.col(name) for name in parts), F.col("total_mrr_usd"))
    return months.join(kpis.select("month", "total_mrr_usd", "net_revenue_usd"), "month").select(
        "month", "total_mrr_usd", *parts,
        (F.col("net_revenue_usd") - explained).cast(C.REPORT_MONEY_TYPE).alias("remainder_usd"), "net_revenue_usd",
    )


def revenue_restatements(stage_payments: DataFrame) -> DataFrame:
    """How each month's paid revenue looked at every later month's end.

    A payment counts with the last version known by then.  Each of its
    versions adds its amount in the month it became known and takes it back
    when the next one did, so one pass over the payments gives the changes, and
    a running sum over the calendar gives the standing at every month's end.
    """
    known = stage_payments.withColumn("known", C.month_start("updated_at"))
    last = known.agg(F.max("known").alias("last"))
    months = known.select(C.month_start("paid_date").alias("revenue_month")).where("revenue_month is not null").distinct()
    grid = months.join(F.broadcast(last), F.col("revenue_month") <= F.col("last")).select(
        "revenue_month", F.explode(F.sequence("revenue_month", "last", F.expr("interval 1 month"))).alias("as_of_month")
    )

    versions = enrich.latest_per_key(known.where("known is not null"), ["payment_id", "known"], null_is_latest=False)
    replaced = F.lead("known").over(Window.partitionBy("payment_id").orderBy("known"))
    counted = versions.select(
        "payment_status", C.month_start("paid_date").alias("revenue_month"), "known", replaced.alias("replaced"),
        C.zero_fill(C.net_amount("amount_usd", "discount_usd")).alias("net"),
    ).where(_status_is(C.PAID) & F.col("revenue_month").isNotNull())
    steps = F.array(F.struct(F.col("known").alias("month"), F.lit(1).alias("sign")), F.struct(F.col("replaced").alias("month"), F.lit(-1).alias("sign")))
    changes = (
        counted.select("revenue_month", "net", F.explode(steps).alias("step"))
        .where("step.month is not null")
        .groupBy("revenue_month", F.greatest("revenue_month", "step.month").alias("as_of_month"))
        .agg(F.sum("step.sign").alias("payments"), F.sum(F.col("net") * F.col("step.sign")).alias("net"))
    )
    so_far = Window.partitionBy("revenue_month").orderBy("as_of_month").rowsBetween(Window.unboundedPreceding, 0)
    standing = grid.join(changes, ["revenue_month", "as_of_month"], "left").select(
        "revenue_month", "as_of_month",
        F.sum(C.zero_fill("payments")).over(so_far).cast("bigint").alias("paid_payments"),
        F.sum(C.zero_fill("net")).over(so_far).cast(C.REPORT_MONEY_TYPE).alias("net_revenue_usd"),
    )
    first = F.first("net_revenue_usd").over(so_far)
    return standing.withColumn("restated_usd", (F.col("net_revenue_usd") - first).cast(C.REPORT_MONEY_TYPE))
