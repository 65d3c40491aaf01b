"""Reference SQL (DuckDB dialect) for the staging models, used by the tests to
check the Spark code on the raw tables registered as views under their names.

DuckDB's ``trim`` also strips no-break spaces and it upper-cases 'ß' to 'ẞ',
so the cleaning expression trims U+0020 only and spells 'ß' out as 'SS' the
way the JVM does.
"""

from __future__ import annotations


def clean(col: str, sentinel: str) -> str:
    """SQL for the text cleaning rule: trim spaces, upper-case, sentinel for NULL or blank."""
    return (
        f"coalesce(nullif(replace(upper(trim(cast({col} as varchar), ' ')), 'ẞ', 'SS'), ''), '{sentinel}')"
    )


def with_ctes(ctes: dict[str, str], body: str, recursive: bool = False) -> str:
    """``with name as (sql), ... body``."""
    parts = ",\n".join(f"{name} as (\n{sql}\n)" for name, sql in ctes.items())
    return f"with {'recursive ' if recursive else ''}{parts}\n{body}"


STAGE_USERS_SQL = f"""
select
    cast(user_id as decimal(38,0)) as user_id,
    {clean('email', '_SIN_EMAIL')} as email,
    {clean('full_name', '_SIN_NAME')} as full_name,
    {clean('country', '_SIN_COUNTRY')} as country,
    cast(signup_ts as timestamp) as signup_ts,
    {clean('source', '_SIN_SOURCE')} as source,
    cast(is_employee as boolean) as is_employee,
    cast(updated_at as timestamp) as updated_at
from raw_users
"""

STAGE_PLANS_SQL = f"""
select
    {clean('plan_id', '_SIN_PLAN')} as plan_id,
    {clean('plan_name', '_SIN_PLAN_NAME')} as plan_name,
    {clean('billing_period', '_SIN_PERIOD')} as billing_period,
    cast(list_price_usd as decimal(10,2)) as list_price_usd,
    cast(is_active as boolean) as is_active,
    cast(updated_at as timestamp) as updated_at
from raw_plans
"""

STAGE_SUBSCRIPTIONS_SQL = f"""
select
    {clean('subscription_id', '_SIN_SUBSCRIPTION')} as subscription_id,
    cast(user_id as decimal(38,0)) as user_id,
    {clean('plan_id', '_SIN_PLAN')} as plan_id,
    cast(start_date as date) as start_date,
    cast(cancel_date as date) as cancel_date,
    {clean('status', '_SIN_STATUS')} as status,
    cast(discount_pct as decimal(5,2)) as discount_pct,
    cast(updated_at as timestamp) as updated_at
from raw_subscriptions
"""

STAGE_PAYMENTS_SQL = f"""
select
    {clean('payment_id', '_SIN_PAYMENT')} as payment_id,
    {clean('subscription_id', '_SIN_SUBSCRIPTION')} as subscription_id,
    cast(user_id as decimal(38,0)) as user_id,
    cast(paid_date as date) as paid_date,
    cast(amount_usd as decimal(10,2)) as amount_usd,
    cast(tax_usd as decimal(10,2)) as tax_usd,
    cast(discount_usd as decimal(10,2)) as discount_usd,
    {clean('payment_status', '_SIN_STATUS')} as payment_status,
    cast(updated_at as timestamp) as updated_at
from raw_payments
"""

# Staged events with metadata kept as JSON text (DuckDB side of the check).
STAGE_EVENTS_SQL = f"""
select
    {clean('event_id', '_SIN_EVENT')} as event_id,
    cast(user_id as decimal(38,0)) as user_id,
    cast(event_ts as timestamp) as event_ts,
    {clean('event_name', '_SIN_EVENT_NAME')} as event_name,
    {clean('session_id', '_SIN_SESSION')} as session_id,
    {clean('device_type', '_SIN_DEVICE')} as device_type,
    {clean('page', '_SIN_PAGE')} as page,
    metadata,
    cast(updated_at as timestamp) as updated_at
from raw_events
"""

STAGED_CTES = {
    "stage_users": STAGE_USERS_SQL,
    "stage_plans": STAGE_PLANS_SQL,
    "stage_subscriptions": STAGE_SUBSCRIPTIONS_SQL,
    "stage_payments": STAGE_PAYMENTS_SQL,
}
