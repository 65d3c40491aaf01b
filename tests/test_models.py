"""Predictive models: held-out quality, exact round trips and invariants."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mrrkit.plans import analysis
from mrrkit.plans.reports import models_of


def auc(y, p) -> float:
    y = np.asarray(y)
    ranks = pd.Series(np.asarray(p)).rank(method="average").to_numpy()
    pos = y == 1
    n1, n0 = pos.sum(), len(y) - pos.sum()
    return float((ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0))


def test_churn_scores_rank_and_calibrate(spark, source_dir):
    scores = analysis.churn_risk_scores(spark, source_dir)
    m = models_of(spark, source_dir)
    nov = m.user_mrr.where((F.col("mrr_month") == "2025-11-01") & F.col("user_id").isNotNull()).select("user_id")
    dec = m.user_mrr.where(F.col("mrr_month") == "2025-12-01").select("user_id", F.lit(1).alias("stays"))
    rows = scores.join(dec, "user_id", "left").toPandas()
    assert len(rows) == nov.distinct().count() == scores.select("user_id").distinct().count()
    assert rows.churn_probability.between(0, 1).all()
    churned = rows.stays.isna().astype(int)
    assert auc(churned, rows.churn_probability) >= 0.60
    assert abs(rows.churn_probability.mean() - churned.mean()) <= 0.05


def test_forecast_equals_least_squares(spark, source_dir):
    from mrrkit.operators import metrics
    from mrrkit.plans.reports import built

    models, facts = built(spark, source_dir, "forecast-test")
    history = metrics.mrr_by_country(facts.mrr_fact, models.user_dimension).toPandas()
    got = analysis.mrr_forecast(spark, source_dir).toPandas()
    history = history[history.mrr_month.notna()]
    last = max(history.mrr_month)
    t_last = last.year * 12 + last.month
    for country, g in got.groupby("country", dropna=False):
        h = history[(history.country.isna()) if pd.isna(country) else (history.country == country)]
        t = h.mrr_month.map(lambda d: d.year * 12 + d.month).to_numpy(float)
        y = h.total_mrr_usd.astype(float).to_numpy()
        for _, r in g.iterrows():
            ahead = t_last + r.months_ahead
            want = np.polyval(np.polyfit(t, y, 1), ahead) if len(t) >= 2 and np.ptp(t) > 0 else y.mean()
            assert abs(float(r.forecast_mrr_usd) - want) <= 0.01 + 1e-6 * abs(want)
    assert set(got.months_ahead) == {1, 2, 3, 4, 5, 6}


def test_failure_model_scores_each_upcoming_charge_once(spark, source_dir):
    scored = analysis.payment_failure_model(spark, source_dir).toPandas()
    assert len(scored) > 0 and scored.payment_id.is_unique
    assert scored.failure_probability.between(0, 1).all()
    # Held-out: the scored charges lie after every training charge.
    assert auc(scored.failed.astype(int), scored.failure_probability) > 0.5


def test_usage_segments_cover_every_account_once(spark, source_dir):
    seg = analysis.account_usage_segments(spark, source_dir).toPandas()
    users = models_of(spark, source_dir).user_dimension.count()
    assert len(seg) == users and seg.user_id.is_unique
    assert set(seg.segment) <= {0, 1, 2, 3} and len(set(seg.segment)) >= 2
    again = analysis.account_usage_segments(spark, source_dir).toPandas()
    merged = seg.merge(again, on="user_id")
    assert (merged.segment_x == merged.segment_y).all()


def reads_only(rows, features: str) -> bool:
    """Whether the rows come from stored features, so that nothing before them runs again."""
    files = rows.inputFiles()
    return bool(files) and all(f"/{features}-" in file for file in files)


def test_usage_features_are_computed_once(spark, source_dir):
    assert reads_only(analysis.account_usage_segments(spark, source_dir), "usage-features")


def test_failure_features_are_computed_once(spark, source_dir):
    assert reads_only(analysis.payment_failure_model(spark, source_dir), "payment-failure-features")


def test_churn_features_are_computed_once(spark, source_dir):
    assert reads_only(analysis.churn_risk_scores(spark, source_dir), "churn-features")
