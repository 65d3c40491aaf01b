"""Staging: type and clean each raw table, keeping every row.

Each function is a single projection, so it fuses with whatever reads it and
never shuffles.  Text keys and labels are trimmed and upper-cased with a
sentinel for missing values; ids, money, dates and times are cast to their
staged types.  Casts are strict (ANSI): a value that cannot convert fails the
load rather than turning silently into NULL; ``raw_schema_conformance``
reports such values before a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.functions import columns as C

STAGED_USERS_COLUMNS = ["user_id", "email", "full_name", "country", "signup_ts", "source", "is_employee", "updated_at"]
STAGED_PLANS_COLUMNS = ["plan_id", "plan_name", "billing_period", "list_price_usd", "is_active", "updated_at"]
STAGED_SUBSCRIPTIONS_COLUMNS = [
    "subscription_id", "user_id", "plan_id", "start_date", "cancel_date", "status", "discount_pct", "updated_at",
]
STAGED_PAYMENTS_COLUMNS = [
    "payment_id", "subscription_id", "user_id", "paid_date", "amount_usd", "tax_usd", "discount_usd",
    "payment_status", "updated_at",
]
STAGED_EVENTS_COLUMNS = [
    "event_id", "user_id", "event_ts", "event_name", "session_id", "device_type", "page", "metadata", "updated_at",
]


def stage_users(raw_users: DataFrame) -> DataFrame:
    return raw_users.select(
        C.to_id("user_id").alias("user_id"),
        C.clean_text("email", C.SIN_EMAIL).alias("email"),
        C.clean_text("full_name", C.SIN_NAME).alias("full_name"),
        C.clean_text("country", C.SIN_COUNTRY).alias("country"),
        C.to_local_time("signup_ts").alias("signup_ts"),
        C.clean_text("source", C.SIN_SOURCE).alias("source"),
        C.to_flag("is_employee").alias("is_employee"),
        C.to_local_time("updated_at").alias("updated_at"),
    )


def stage_plans(raw_plans: DataFrame) -> DataFrame:
    return raw_plans.select(
        C.clean_text("plan_id", C.SIN_PLAN).alias("plan_id"),
        C.clean_text("plan_name", C.SIN_PLAN_NAME).alias("plan_name"),
        C.clean_text("billing_period", C.SIN_PERIOD).alias("billing_period"),
        C.to_money("list_price_usd").alias("list_price_usd"),
        C.to_flag("is_active").alias("is_active"),
        C.to_local_time("updated_at").alias("updated_at"),
    )


def stage_subscriptions(raw_subscriptions: DataFrame) -> DataFrame:
    return raw_subscriptions.select(
        C.clean_text("subscription_id", C.SIN_SUBSCRIPTION).alias("subscription_id"),
        C.to_id("user_id").alias("user_id"),
        C.clean_text("plan_id", C.SIN_PLAN).alias("plan_id"),
        C.to_day("start_date").alias("start_date"),
        C.to_day("cancel_date").alias("cancel_date"),
        C.clean_text("status", C.SIN_STATUS).alias("status"),
        C.to_rate("discount_pct").alias("discount_pct"),
        C.to_local_time("updated_at").alias("updated_at"),
    )


def stage_payments(raw_payments: DataFrame) -> DataFrame:
    return raw_payments.select(
        C.clean_text("payment_id", C.SIN_PAYMENT).alias("payment_id"),
        C.clean_text("subscription_id", C.SIN_SUBSCRIPTION).alias("subscription_id"),
        C.to_id("user_id").alias("user_id"),
        C.to_day("paid_date").alias("paid_date"),
        C.to_money("amount_usd").alias("amount_usd"),
        C.to_money("tax_usd").alias("tax_usd"),
        C.to_money("discount_usd").alias("discount_usd"),
        C.clean_text("payment_status", C.SIN_STATUS).alias("payment_status"),
        C.to_local_time("updated_at").alias("updated_at"),
    )


def stage_events(raw_events: DataFrame) -> DataFrame:
    return raw_events.select(
        C.clean_text("event_id", C.SIN_EVENT).alias("event_id"),
        C.to_id("user_id").alias("user_id"),
        C.to_local_time("event_ts").alias("event_ts"),
        C.clean_text("event_name", C.SIN_EVENT_NAME).alias("event_name"),
        C.clean_text("session_id", C.SIN_SESSION).alias("session_id"),
        C.clean_text("device_type", C.SIN_DEVICE).alias("device_type"),
        C.clean_text("page", C.SIN_PAGE).alias("page"),
        C.to_variant("metadata").alias("metadata"),
        C.to_local_time("updated_at").alias("updated_at"),
    )


def stage_payment_methods(raw_payment_methods: DataFrame) -> DataFrame:
    return raw_payment_methods.select(
        F.col("payment_method_id").cast("bigint").alias("payment_method_id"),
        C.clean_text("subscription_id", C.SIN_SUBSCRIPTION).alias("subscription_id"),
        C.clean_text("method_type", C.SIN_METHOD).alias("method_type"),
        C.to_day("expires_on").alias("expires_on"),
        C.to_local_time("added_at").alias("added_at"),
        C.to_local_time("updated_at").alias("updated_at"),
    )
