"""Predictive models: churn risk, MRR forecast, payment-failure risk and usage
segments.

Features are built with grouped aggregates and per-account windows bounded
by the time span (one row per account and month), so a very large account
costs one task a few dozen rows, never its raw history.  Models are fitted
with Spark MLlib (logistic regression, k-means) or with SQL regression
aggregates, all on the executors.  Fitting and scoring pass over the features
several times, so these are stored once in the shared folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions import columns as C
from mrrkit.operators.events import distinct_events
from mrrkit.operators import enrich
from mrrkit.session import computed_once


def _probability(predictions: DataFrame) -> F.Column:
    return vector_to_array(F.col("probability"))[1]


# --- churn -----------------------------------------------------------------

CHURN_FEATURES = [
    "mrr", "yearly_share", "had_prev", "mrr_change", "tenure_months", "months_last_6",
    "failed_charges", "refunded_charges", "events", "active_days",
]


def churn_features(enriched: DataFrame, stage_events: DataFrame, before: dt.date) -> DataFrame:
    """One row per (account, month) with an MRR row, from data dated before
    ``before``: the month's MRR and yearly share, the previous month's MRR,
    tenure, recent activity, failed and refunded charges and product usage."""
    pay = enriched.where(F.col("paid_date") < F.lit(before)).where(F.col("user_id").isNotNull())
    price = C.monthly_price("billing_period", "list_price_usd")
    amount = C.apply_discount(price, "discount_pct")
    month = C.month_start("paid_date")
    paid = (F.col("payment_status") == F.lit(C.PAID)) & amount.isNotNull()
    yearly = F.when(F.col("billing_period") == F.lit(C.YEARLY), amount).otherwise(0)
    mrr = pay.groupBy("user_id", month.alias("month")).agg(
        F.sum(F.when(paid, amount)).cast("double").alias("mrr"),
        F.sum(F.when(paid, yearly)).cast("double").alias("yearly"),
        F.count_if(F.col("payment_status") == F.lit(C.FAILED)).alias("failed_charges"),
        F.count_if(F.col("payment_status") == F.lit(C.REFUNDED)).alias("refunded_charges"),
    ).where(F.col("mrr").isNotNull())
    ev = (
        stage_events.where(F.col("event_ts") < F.lit(before).cast("timestamp_ntz"))
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id", C.month_start("event_ts").alias("month"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct(F.to_date("event_ts")).alias("active_days"))
    )
    w = Window.partitionBy("user_id").orderBy("month")
    idx = F.year("month") * 12 + F.month("month")
    last6 = Window.partitionBy("user_id").orderBy(idx).rangeBetween(-5, 0)
    rows = (
        mrr.withColumn("prev_month", F.lag("month").over(w))
        .withColumn("prev_mrr", F.lag("mrr").over(w))
        .withColumn("first_month", F.min("month").over(Window.partitionBy("user_id")))
        .withColumn("months_last_6", F.count(F.lit(1)).over(last6))
    )
    consecutive = F.coalesce(F.col("prev_month") == F.add_months("month", -1), F.lit(False))
    return (
        rows.join(ev, ["user_id", "month"], "left")
        .select(
            "user_id",
            "month",
            "mrr",
            (F.col("yearly") / F.when(F.col("mrr") != 0, F.col("mrr"))).alias("yearly_share"),
            consecutive.cast("double").alias("had_prev"),
            (F.col("mrr") - F.when(consecutive, F.col("prev_mrr")).otherwise(0)).alias("mrr_change"),
            C.month_diff("first_month", "month").cast("double").alias("tenure_months"),
            F.col("months_last_6").cast("double"),
            F.col("failed_charges").cast("double"),
            F.col("refunded_charges").cast("double"),
            F.coalesce("events", F.lit(0)).cast("double").alias("events"),
            F.coalesce("active_days", F.lit(0)).cast("double").alias("active_days"),
        )
        .na.fill(0.0, ["yearly_share"])
    )


def churn_labels(user_mrr: DataFrame) -> DataFrame:
    """(account, month, churned): churned when the account has no MRR row in
    the next month."""
    m = user_mrr.where(F.col("user_id").isNotNull() & F.col("mrr_month").isNotNull()).select(
        "user_id", F.col("mrr_month").alias("month")
    ).distinct()
    nxt = m.select("user_id", F.add_months("month", -1).alias("month"), F.lit(0.0).alias("_stays"))
    return m.join(nxt, ["user_id", "month"], "left").select(
        "user_id", "month", F.when(F.col("_stays").isNull(), 1.0).otherwise(0.0).alias("label")
    )


def churn_risk_scores(
    enriched: DataFrame, stage_events: DataFrame, user_mrr: DataFrame, score_month: dt.date,
    train_months: int = 12,
) -> DataFrame:
    """Chance that each account paying in ``score_month`` has no MRR next month.

    Trained by logistic regression on the ``train_months`` months before it,
    with only data dated before the month after ``score_month``; labels are
    whether each account had MRR the month after.
    """
    before = (score_month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    first_train = (F.add_months(F.lit(score_month), -train_months))
    labels = churn_labels(user_mrr.where(F.col("mrr_month") < F.lit(before)))
    feats = churn_features(enriched, stage_events, before).join(labels, ["user_id", "month"], "left")
    feats = computed_once(feats.where((F.col("month") <= F.lit(score_month)) & (F.col("month") >= first_train)), "churn-features")
    labelled = feats.where((F.col("month") < F.lit(score_month)) & F.col("label").isNotNull())
    assembler = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features")
    model = Pipeline(stages=[assembler, LogisticRegression(maxIter=100, regParam=0.0)]).fit(labelled)
    scored = model.transform(feats.where(F.col("month") == F.lit(score_month)))
    return scored.select("user_id", _probability(scored).alias("churn_probability"))


# --- MRR forecast ------------------------------------------------------------

def mrr_forecast(mrr_by_country: DataFrame, horizon: int = 6) -> DataFrame:
    """Total MRR per country for the ``horizon`` months after the last month,
    from a least-squares trend over each country's whole history (a flat
    forecast where there are too few points for a trend)."""
    series = mrr_by_country.where(F.col("mrr_month").isNotNull()).select(
        "country", "mrr_month", F.col("total_mrr_usd").cast("double").alias("y")
    )
    last = series.agg(F.max("mrr_month")).first()[0]
    if last is None:
        last = dt.date(1970, 1, 1)
    t = (F.year("mrr_month") * 12 + F.month("mrr_month")).cast("double")
    fit = series.groupBy("country").agg(
        F.regr_slope("y", t).alias("slope"),
        F.regr_intercept("y", t).alias("intercept"),
        F.avg("y").alias("mean"),
        F.count(F.lit(1)).alias("points"),
    ).withColumn("last", F.lit(last))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    month = F.add_months("last", F.col("step"))
    t_ahead = (F.year(month) * 12 + F.month(month)).cast("double")
    value = F.when(F.col("slope").isNotNull(), F.col("intercept") + F.col("slope") * t_ahead).otherwise(F.col("mean"))
    return ahead.select(
        "country",
        month.alias("forecast_month"),
        F.col("step").cast("int").alias("months_ahead"),
        F.round(value, 2).cast("decimal(38,2)").alias("forecast_mrr_usd"),
        F.col("points").cast("bigint").alias("history_points"),
    )


# --- payment failure ---------------------------------------------------------

FAILURE_FEATURES = [
    "is_monthly", "is_yearly", "list_price", "amount", "discount", "prior_charges", "prior_failures",
    "prior_failure_rate", "day_of_month",
]


def payment_failure_features(latest: DataFrame, subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Charges that ended PAID or FAILED, with plan terms and the account's
    charge and failure counts before the charge's month."""
    enriched = enrich.enriched_payments(latest, subscriptions, plans)
    charges = enriched.where(
        F.col("payment_status").isin(C.PAID, C.FAILED) & F.col("paid_date").isNotNull()
    ).select(
        "payment_id", "user_id", "paid_date",
        C.month_start("paid_date").alias("month"),
        (F.col("payment_status") == F.lit(C.FAILED)).cast("double").alias("label"),
        F.coalesce(F.col("billing_period") == F.lit(C.MONTHLY), F.lit(False)).cast("double").alias("is_monthly"),
        F.coalesce(F.col("billing_period") == F.lit(C.YEARLY), F.lit(False)).cast("double").alias("is_yearly"),
        F.coalesce(F.col("list_price_usd").cast("double"), F.lit(0.0)).alias("list_price"),
        F.col("amount_usd").cast("double").alias("amount"),
        F.coalesce(F.col("discount_pct").cast("double"), F.lit(0.0)).alias("discount"),
        F.dayofmonth("paid_date").cast("double").alias("day_of_month"),
    )
    monthly = charges.groupBy("user_id", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("f")
    )
    before = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    history = monthly.select(
        "user_id", "month",
        F.coalesce(F.sum("n").over(before), F.lit(0)).cast("double").alias("prior_charges"),
        F.coalesce(F.sum("f").over(before), F.lit(0)).cast("double").alias("prior_failures"),
    )
    filled = charges.join(history, ["user_id", "month"], "left").na.fill(0.0, ["prior_charges", "prior_failures"])
    return filled.withColumn(
        "prior_failure_rate", F.col("prior_failures") / F.greatest(F.col("prior_charges"), F.lit(1.0))
    )


def payment_failure_model(
    latest: DataFrame, subscriptions: DataFrame, plans: DataFrame, holdout_months: int = 3
) -> DataFrame:
    """Failure probability of the charges in the last ``holdout_months``
    months, from a logistic regression fitted on all earlier charges."""
    feats = computed_once(payment_failure_features(latest, subscriptions, plans), "payment-failure-features")
    last = feats.agg(F.max("month")).first()[0]
    if last is None:
        return feats.select("payment_id", "paid_date", F.lit(0.0).alias("failure_probability")).where(F.lit(False))
    cut = F.add_months(F.lit(last), -(holdout_months - 1))
    train = feats.where(F.col("month") < cut)
    upcoming = feats.where(F.col("month") >= cut)
    assembler = VectorAssembler(inputCols=FAILURE_FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features")
    model = Pipeline(stages=[assembler, scaler, LogisticRegression(maxIter=100)]).fit(train)
    scored = model.transform(upcoming)
    return scored.select(
        "payment_id", "user_id", "paid_date",
        _probability(scored).alias("failure_probability"),
        (F.col("label") == 1.0).alias("failed"),
    )


# --- usage segments ------------------------------------------------------------

SEGMENT_FEATURES = ["log_events", "log_sessions", "active_days", "api_share", "log_mrr", "log_revenue"]


def _zero_if_null(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("double")


def account_usage_features(
    users: DataFrame, stage_events: DataFrame, user_mrr: DataFrame, lifetime: DataFrame
) -> DataFrame:
    """Per current account: events, sessions, active days, share of API calls,
    average monthly MRR and lifetime net revenue (zeros where absent)."""
    used = distinct_events(
        stage_events.where(F.col("user_id").isNotNull()), "user_id", "session_id", "event_ts", "event_name"
    )
    # Distinct counts repeat their input for each counted column: count within sessions and days first.
    daily = used.groupBy("user_id", "session_id", F.to_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count("event_name").alias("named"),
        F.count_if(F.col("event_name") == F.lit("API_CALL")).alias("api_calls"),
    )
    ev = daily.groupBy("user_id").agg(
        F.sum("events").alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("day").alias("active_days"),
        (F.sum("api_calls") / F.nullif(F.sum("named"), F.lit(0))).alias("api_share"),
    )
    mrr = user_mrr.groupBy("user_id").agg(F.avg(F.col("mrr_net_usd").cast("double")).alias("mrr"))
    rev = lifetime.select("user_id", F.col("net_revenue").cast("double").alias("revenue"))
    base = users.select("user_id").join(ev, "user_id", "left").join(mrr, "user_id", "left").join(rev, "user_id", "left")
    return base.select(
        "user_id",
        *[_zero_if_null(c).alias(c) for c in ("events", "sessions", "active_days", "api_share", "mrr", "revenue")],
    ).select(
        "*",
        F.log1p("events").alias("log_events"), F.log1p("sessions").alias("log_sessions"),
        F.log1p(F.greatest("mrr", F.lit(0.0))).alias("log_mrr"),
        F.log1p(F.greatest("revenue", F.lit(0.0))).alias("log_revenue"),
    )


def account_usage_segments(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """k-means segments over standardized usage and revenue features."""
    assembler = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    features = computed_once(features.sortWithinPartitions("user_id"), "usage-features")  # one order, so one outcome
    model = Pipeline(stages=[assembler, scaler, KMeans(k=k, seed=seed, predictionCol="segment")]).fit(features)
    return model.transform(features).select(
        "user_id", F.col("segment").cast("int"), "events", "sessions", "active_days", "api_share", "mrr", "revenue"
    )
