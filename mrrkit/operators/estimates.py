"""Approximate and sampled metrics.

Distinct counts use HyperLogLog sketches and quantiles use Greenwald-Khanna
summaries, both merged across tasks, so a group of any size costs a fixed
amount of memory.  Groups too small for an approximation to be trusted are
counted exactly instead: they are small by definition, so the exact pass over
them is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions import columns as C
from mrrkit.operators.enrich import latest_payments


def approx_distinct_by(
    df: DataFrame, group: str, value: str, exact_below: int = 100, rsd: float = 0.01, out: str = "n"
) -> DataFrame:
    """Approximate distinct non-NULL ``value`` per ``group``; exact for groups
    whose estimate is under twice ``exact_below``."""
    est = df.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias("_est"))
    small = est.where(F.col("_est") < 2 * exact_below).select(group)
    exact = df.join(small, group, "left_semi").groupBy(group).agg(F.count_distinct(value).alias("_exact"))
    return est.join(exact, group, "left").select(
        group, F.coalesce("_exact", "_est").cast("bigint").alias(out)
    )


def approx_paying_users_by_month(mrr_fact: DataFrame) -> DataFrame:
    rows = mrr_fact.where(F.col("mrr_month").isNotNull()).select("mrr_month", "user_id")
    return approx_distinct_by(rows, "mrr_month", "user_id", out="paying_users")


def approx_distinct_sessions_by_day(stage_events: DataFrame) -> DataFrame:
    rows = stage_events.where(F.col("session_id") != F.lit(C.SIN_SESSION)).select(
        F.to_date("event_ts").alias("day"), "session_id"
    )
    return approx_distinct_by(rows, "day", "session_id", out="sessions")


# Quantile levels as exact fractions (numerator, denominator): median, 90th, 99th.
QUANTILES = ((1, 2), (9, 10), (99, 100))


def approx_payment_amount_quantiles(
    payments: DataFrame, exact_upto: int = 100, accuracy: int = 10000
) -> DataFrame:
    """Median, 90th and 99th percentile of PAID amounts per month.

    Each result is an amount that occurs in the month.  Months of at most
    ``exact_upto`` rows get the exact value of rank ceil(q * n); larger ones a
    summary whose rank error is at most n / ``accuracy``.
    """
    paid = payments.where(
        (F.col("payment_status") == F.lit(C.PAID)) & F.col("paid_date").isNotNull()
    ).select(C.month_start("paid_date").alias("month"), "amount_usd")
    qs = [num / den for num, den in QUANTILES]
    approx = paid.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("amount_usd", qs, accuracy).alias("q"),
    )
    small = approx.where(F.col("rows") <= exact_upto).select("month", "rows")
    ranked = paid.join(small, "month", "inner").withColumn(
        "r", F.row_number().over(Window.partitionBy("month").orderBy("amount_usd"))
    )
    # rank ceil(num * n / den) in integers
    picks = [
        F.max(F.when(F.col("r") == F.floor((F.col("rows") * num + den - 1) / den), F.col("amount_usd")))
        for num, den in QUANTILES
    ]
    exact = ranked.groupBy("month").agg(*[p.alias(f"e{i}") for i, p in enumerate(picks)])
    names = ["p50", "p90", "p99"]
    return approx.join(exact, "month", "left").select(
        "month",
        "rows",
        *[
            F.coalesce(F.col(f"e{i}"), F.col("q")[i]).cast("decimal(10,2)").alias(names[i])
            for i in range(len(QUANTILES))
        ],
    )


def sampled_revenue_estimate(stage_payments: DataFrame, rate: float = 0.1, salt: int = 0) -> DataFrame:
    """Estimate monthly PAID revenue (amount less discount plus tax) from a
    fixed-rate sample of payments.

    A payment is in the sample when a hash of its id falls under ``rate``, so
    all its versions are in or out together and the sample is the same on
    every run; only sampled payments are reduced to their latest version.
    The estimate scales sampled sums by 1 / ``rate`` (Horvitz-Thompson) and
    comes with its standard error.
    """
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.col("payment_id"), F.lit(salt)), F.lit(buckets))
    sample = stage_payments.where(h < F.lit(int(rate * buckets)))
    paid = latest_payments(sample).where(F.col("payment_status") == F.lit(C.PAID))
    total = C.total_amount("amount_usd", "discount_usd", "tax_usd")
    p = F.lit(rate)
    return (
        paid.select(C.month_start("paid_date").alias("month"), total.alias("x"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("sampled_payments"),
            F.sum("x").alias("sx"),
            F.sum(F.col("x").cast("double") * F.col("x").cast("double")).alias("sxx"),
        )
        .select(
            "month",
            F.lit(rate).alias("sample_rate"),
            "sampled_payments",
            F.round(F.col("sampled_payments") / p).cast("bigint").alias("estimated_payments"),
            (F.col("sx") / p).cast("decimal(38,2)").alias("estimated_revenue_usd"),
            F.sqrt(F.col("sxx") * (1 - p) / (p * p)).alias("standard_error_usd"),
        )
    )
