"""Star schema: account, plan and date dimensions; payments and MRR facts;
the signup-cohort table.

Surrogate keys are MD5 hashes of the cleaned natural key, so they are stable
across builds.  Facts fetch keys by joining the dimension: an account or plan
that the dimension does not know gets a NULL key, which the not-null checks
report (hashing the fact's own id would hide it).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrkit.functions import columns as C

PAYMENTS_FACT_COLUMNS = [
    "payment_id", "user_sk", "plan_sk", "subscription_id", "paid_date", "payment_status", "is_successful_payment",
    "amount_usd", "discount_usd", "tax_usd", "net_amount_usd", "total_amount_usd",
]
MRR_FACT_COLUMNS = ["user_sk", "user_id", "mrr_month", "mrr_net_usd"]
COHORT_COLUMNS = ["cohort_month", "activity_month", "months_since_signup", "active_users"]


def user_dimension(current_users: DataFrame) -> DataFrame:
    """Current accounts with ``user_sk`` = MD5 of the id's plain digits."""
    return current_users.select(
        C.surrogate_key("user_id").alias("user_sk"),
        "user_id", "email", "full_name", "country", "signup_ts", "source", "is_employee",
    )


def plan_dimension(stage_plans: DataFrame) -> DataFrame:
    """Every staged plan row, inactive ones too, keyed by MD5 of its code.
    Not deduplicated: two rows that share a code share a key."""
    return stage_plans.select(
        C.surrogate_key("plan_id").alias("plan_sk"),
        "plan_id", "plan_name", "billing_period", "list_price_usd", "is_active",
    )


def date_dimension(payments: DataFrame) -> DataFrame:
    """The days that carry at least one payment of any status (NULL once),
    with their parts.  Not a full calendar.  Reading the staged payments gives
    the same days as the enriched ones without their joins."""
    d = F.col("date_day")
    return (
        payments.select(F.col("paid_date").alias("date_day"))
        .distinct()
        .select(
            d,
            F.year(d).cast("int").alias("year"),
            F.month(d).cast("int").alias("month"),
            F.dayofmonth(d).cast("int").alias("day"),
            C.month_start(d).alias("month_start"),
        )
    )


def payments_fact(enriched: DataFrame, users: DataFrame, plans: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Payments of every status with account and plan keys.

    ``loaded_at`` is one value per load; by default the query's start time.
    """
    stamp = loaded_at if loaded_at is not None else F.current_timestamp()
    joined = enriched.join(users.select("user_id", "user_sk"), "user_id", "left").join(
        plans.select("plan_id", "plan_sk"), "plan_id", "left"
    )
    return joined.select(*PAYMENTS_FACT_COLUMNS, stamp.cast("timestamp").alias("loaded_at"))


def mrr_fact(user_mrr: DataFrame, users: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Account-month MRR with the account key (NULL for unknown accounts)."""
    stamp = loaded_at if loaded_at is not None else F.current_timestamp()
    joined = user_mrr.join(users.select("user_id", "user_sk"), "user_id", "left")
    return joined.select(*MRR_FACT_COLUMNS, stamp.cast("timestamp").alias("loaded_at"))


def cohort_activity(users: DataFrame, mrr_fact: DataFrame) -> DataFrame:
    """Distinct accounts with MRR per signup month and activity month.

    Counts only: empty cells are absent and ages can be negative.
    """
    u = users.select("user_id", C.month_start("signup_ts").alias("cohort_month"))
    m = mrr_fact.select("user_id", F.col("mrr_month").alias("activity_month"))
    return (
        u.join(m, "user_id", "inner")
        .groupBy(
            "cohort_month",
            "activity_month",
            C.month_diff("cohort_month", "activity_month").alias("months_since_signup"),
        )
        .agg(F.count_distinct("user_id").alias("active_users"))
        .select(*COHORT_COLUMNS)
    )


def sort_cohorts(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("cohort_month").asc_nulls_last(), F.col("activity_month").asc_nulls_last())
