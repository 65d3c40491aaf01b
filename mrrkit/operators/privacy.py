"""Data retention: personal data of accounts that are no longer in use."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.functions import columns as C


def active_accounts(
    stage_users: DataFrame, stage_subscriptions: DataFrame, stage_payments: DataFrame, stage_events: DataFrame,
    since: dt.date,
) -> DataFrame:
    """``user_id`` of every account with a sign of life on or after ``since``.

    Signs are a signup or profile change, a payment, a product event, or a
    subscription that runs or was canceled since then.  Each source is reduced
    to distinct accounts before they meet.
    """
    start = F.lit(since)
    signs = [
        stage_users.where((F.col("signup_ts") >= start) | (F.col("updated_at") >= start)),
        stage_subscriptions.where(F.col("cancel_date").isNull() | (F.col("cancel_date") >= start)),
        stage_payments.where(F.col("paid_date") >= start),
        stage_events.where(F.col("event_ts") >= start),
    ]
    return reduce(DataFrame.unionByName, [s.select("user_id").distinct() for s in signs]).distinct()


def anonymize_inactive(stage_users: DataFrame, active: DataFrame) -> DataFrame:
    """The accounts with email and name taken out of every row of those that
    are not in ``active``.  Rows without an account id count as inactive."""
    rows = stage_users.join(active.select("user_id", F.lit(True).alias("_active")), "user_id", "left")
    keep = F.col("_active").isNotNull()
    changed = {"email": C.SIN_EMAIL, "full_name": C.SIN_NAME}
    return rows.select(
        *[F.when(keep, F.col(c)).otherwise(F.lit(changed[c])).alias(c) if c in changed else c for c in stage_users.columns]
    )
