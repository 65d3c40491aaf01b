"""Reference SQL (DuckDB dialect) for the billing, funnel, account and
lifetime-value reports, written the brute-force way: versions, months and following events
are looked up row by row.
"""

from __future__ import annotations

from mrrkit.operators.enrich_sql import INTERMEDIATE_CTES
from mrrkit.operators.staging_sql import STAGE_EVENTS_SQL, STAGED_CTES, clean, with_ctes


def _latest(table: str, key: str) -> str:
    return f"select distinct on ({key}) * from {table} order by {key}, updated_at desc nulls last"


_LATEST = {
    **STAGED_CTES,
    "latest_payments": _latest("stage_payments", "payment_id"),
    "latest_subscriptions": _latest("stage_subscriptions", "subscription_id"),
}

TAX_REPORT_BY_COUNTRY_SQL = with_ctes(
    _LATEST,
    """
select cast(date_trunc('month', paid_date) as date) as month, country, count(*) as payments,
       cast(sum(amount_usd - discount_usd) as decimal(38,2)) as taxable_usd,
       cast(sum(tax_usd) as decimal(38,2)) as tax_usd
from (
    select p.*, case when paid_date is not null then (
        select u.country from stage_users u where u.user_id = p.user_id
        order by case when updated_at < p.paid_date + interval 1 day then 0 when updated_at is not null then 1 else 2 end,
                 case when updated_at < p.paid_date + interval 1 day then -epoch_us(updated_at) else epoch_us(updated_at) end,
                 u.country
        limit 1) end as country
    from latest_payments p where payment_status = 'PAID'
) group by all
""",
)

PRICING_FUNNEL_SQL = with_ctes(
    {
        "stage_events": STAGE_EVENTS_SQL,
        "looks": "select distinct user_id, event_ts from stage_events where user_id is not null and split_part(page, '?', 1) = '/PRICING'",
        "checkouts": "select distinct user_id, event_ts from stage_events where split_part(page, '?', 1) = '/CHECKOUT'",
        "changes": "select distinct user_id, event_ts from stage_events where event_name = 'PLAN_CHANGED'",
        "reached": """select distinct l.user_id, date_trunc('month', l.event_ts) as m from looks l join checkouts c
            on c.user_id = l.user_id and c.event_ts > l.event_ts and c.event_ts <= l.event_ts + interval 720 hour""",
        "changed": """select distinct l.user_id, date_trunc('month', l.event_ts) as m from looks l
            join checkouts c on c.user_id = l.user_id and c.event_ts > l.event_ts
            join changes d on d.user_id = l.user_id and d.event_ts > c.event_ts and d.event_ts <= l.event_ts + interval 720 hour""",
    },
    """
select cast(m as date) as month, count(*) as viewers,
       count(*) filter ((user_id, m) in (select (user_id, m) from reached)) as reached_checkout,
       count(*) filter ((user_id, m) in (select (user_id, m) from changed)) as changed_plan,
       changed_plan / count(*) as conversion_rate
from (select distinct user_id, date_trunc('month', event_ts) as m from looks) group by m
""",
)

REVENUE_RECOGNITION_SCHEDULE_SQL = with_ctes(
    {
        **_LATEST,
        "charges": """
select date_trunc('month', paid_date) as paid, cast((amount_usd - discount_usd) * 100 as bigint) as cents,
       subscription_id <> '_SIN_SUBSCRIPTION' and subscription_id in (
           select subscription_id from latest_subscriptions
           where plan_id in (select plan_id from stage_plans where billing_period = 'YEARLY')) as yearly
from latest_payments where payment_status = 'PAID' and paid_date is not null and discount_usd is not null""",
        "earned": """
select paid + to_months(cast(k as integer)) as month,
       case when not yearly then cents when k < 11 then trunc(cents / 12.0) else cents - 11 * trunc(cents / 12.0) end as cents
from charges, range(12) r(k) where yearly or k = 0""",
        "months": "select unnest(generate_series((select min(month) from earned), (select max(month) from earned), interval 1 month)) as month",
    },
    """
select cast(month as date) as month,
       cast(coalesce((select sum(cents) from charges where paid = month), 0) / 100 as decimal(38,2)) as billed_usd,
       cast(coalesce((select sum(cents) from earned e where e.month = m.month), 0) / 100 as decimal(38,2)) as recognized_usd,
       cast(((select sum(cents) from charges where paid <= month)
             - (select sum(cents) from earned e where e.month <= m.month)) / 100 as decimal(38,2)) as deferred_usd
from months m
""",
)

MISSING_CHARGES_SQL = with_ctes(
    {
        **_LATEST,
        "months": "select cast(unnest(generate_series(timestamp '2000-01-01', timestamp '2025-12-01', interval 1 month)) as date) as due_month",
    },
    """
select s.subscription_id, due_month, user_id, plan_id
from latest_subscriptions s join months on due_month >= date_trunc('month', start_date)
where subscription_id <> '_SIN_SUBSCRIPTION' and not (status = 'CANCELED' and cancel_date is null)
  and (cancel_date is null or due_month < date_trunc('month', cancel_date))
  and (plan_id in (select plan_id from stage_plans where billing_period = 'MONTHLY')
       or (plan_id in (select plan_id from stage_plans where billing_period = 'YEARLY') and month(due_month) = month(start_date)))
  and not exists (select 1 from stage_payments p where p.subscription_id = s.subscription_id
                  and date_trunc('month', paid_date) = due_month)
""",
)

CHANNEL_LIFETIME_VALUE_SQL = with_ctes(
    {
        **_LATEST,
        "accounts": """
select user_id, source, signup, datediff('month', signup, date '2025-12-01') as age from (
    select distinct on (user_id) user_id, source, date_trunc('month', signup_ts) as signup from stage_users
    order by user_id, updated_at desc nulls first, email desc nulls last, full_name desc nulls last,
             country desc nulls last, signup_ts desc nulls last, source desc nulls last, is_employee desc nulls last)
where signup < date '2026-01-01'""",
        "paid": """
select a.source, a.age, datediff('month', a.signup, p.paid_date) as k, amount_usd - discount_usd as net
from latest_payments p join accounts a using (user_id) where payment_status = 'PAID'""",
        "ages": "select source, unnest(range(max(age) + 1)) as k from accounts group by source",
    },
    """
select *, cast(net_revenue_usd as double) / accounts as value_per_account from (
    select source, cast(k as integer) as months_since_signup,
           (select count(*) from accounts a where a.source = g.source and a.age >= g.k) as accounts,
           cast(coalesce((select sum(net) from paid p where p.source = g.source and p.age >= g.k and p.k <= g.k), 0)
                as decimal(38,2)) as net_revenue_usd
    from ages g)
""",
)

EXPIRING_PAYMENT_METHODS_SQL = with_ctes(
    {
        **_LATEST,
        "methods": f"""
select distinct on (payment_method_id) payment_method_id, {clean('subscription_id', '_SIN_SUBSCRIPTION')} as subscription_id,
       {clean('method_type', '_SIN_METHOD')} as method_type, expires_on, added_at
from raw_payment_methods order by payment_method_id, updated_at desc""",
    },
    """
select s.subscription_id, s.user_id, m.payment_method_id, m.method_type, m.expires_on,
       m.expires_on < date '2025-12-31' as expired,
       (select amount_usd from latest_payments p
        where p.subscription_id = s.subscription_id and payment_status = 'PAID' and paid_date is not null
        order by paid_date desc, amount_usd desc limit 1) as last_paid_usd
from latest_subscriptions s join methods m using (subscription_id)
where s.subscription_id <> '_SIN_SUBSCRIPTION' and s.status = 'ACTIVE' and s.cancel_date is null
  and m.expires_on <= date '2026-01-30'
  and not exists (select 1 from methods n where n.subscription_id = m.subscription_id
                  and (n.added_at, n.payment_method_id) > (m.added_at, m.payment_method_id))
""",
)

ACCOUNT_OVERVIEW_SQL = with_ctes(
    {**INTERMEDIATE_CTES, **_LATEST, "stage_events": STAGE_EVENTS_SQL},
    """
select u.user_id, u.email, u.full_name, u.country,
       (select count(*) from latest_subscriptions s where s.user_id = u.user_id and s.status = 'ACTIVE' and s.cancel_date is null) as active_subscriptions,
       coalesce((select list(distinct plan_id order by plan_id) from latest_subscriptions s
                 where s.user_id = u.user_id and s.status = 'ACTIVE' and s.cancel_date is null), []) as active_plans,
       cast(coalesce((select sum(amount_usd - discount_usd) from latest_payments p
                      where p.user_id = u.user_id and p.payment_status = 'PAID'), 0) as decimal(38,2)) as net_revenue_usd,
       (select max(paid_date) from latest_payments p where p.user_id = u.user_id and p.payment_status = 'PAID') as last_paid_date,
       (select count(*) from latest_payments f where f.user_id = u.user_id and f.payment_status = 'FAILED' and f.paid_date > coalesce(
           (select max(paid_date) from latest_payments p where p.user_id = f.user_id and p.payment_status = 'PAID'), date '0001-01-01')) as failed_since_paid,
       (select max(event_ts) from stage_events e where e.user_id = u.user_id) as last_event_ts
from current_users u
""",
)

SUBSCRIPTION_SURVIVAL_SQL = with_ctes(
    {
        **_LATEST,
        "lives": """
select plan_id, coalesce(cancel_date <= date '2025-12-31', false) as ended,
       date_diff('month', start_date, case when ended then cancel_date else date '2025-12-31' end) as age
from latest_subscriptions
where start_date <= date '2025-12-31' and subscription_id <> '_SIN_SUBSCRIPTION'
  and not coalesce(cancel_date < start_date, false) and not (status = 'CANCELED' and cancel_date is null)""",
        "plans": "select plan_id, unnest(range(max(age) + 1)) as months from lives group by plan_id",
        "counts": """
select plan_id, months, (select count(*) from lives l where l.plan_id = p.plan_id and age >= months) as at_risk,
       (select count(*) from lives l where l.plan_id = p.plan_id and age = months and ended) as canceled
from plans p""",
    },
    """
select plan_id, cast(months as integer) as months, at_risk, canceled,
       (select product(1 - b.canceled / b.at_risk) from counts b where b.plan_id = c.plan_id and b.months <= c.months) as survival
from counts c
""",
)

REVENUE_RESTATEMENTS_SQL = with_ctes(
    {
        **STAGED_CTES,
        "ends": """
select unnest(generate_series((select least(min(date_trunc('month', paid_date)), min(date_trunc('month', updated_at))) from stage_payments),
                              (select date_trunc('month', max(updated_at)) from stage_payments), interval 1 month)) as as_of""",
        "known": """
select distinct on (as_of, payment_id) * from ends join stage_payments on updated_at < as_of + interval 1 month
order by as_of, payment_id, updated_at desc""",
        "standing": """
select m.revenue_month, as_of,
       (select count(*) from known k where k.as_of = e.as_of and payment_status = 'PAID' and date_trunc('month', paid_date) = m.revenue_month) as paid_payments,
       coalesce((select sum(amount_usd - discount_usd) from known k
                 where k.as_of = e.as_of and payment_status = 'PAID' and date_trunc('month', paid_date) = m.revenue_month), 0) as net
from (select distinct date_trunc('month', paid_date) as revenue_month from stage_payments where paid_date is not null) m
join ends e on as_of >= m.revenue_month""",
    },
    """
select cast(revenue_month as date) as revenue_month, cast(as_of as date) as as_of_month, paid_payments, cast(net as decimal(38,2)) as net_revenue_usd,
       cast(net - (select net from standing f where f.revenue_month = s.revenue_month and f.as_of = f.revenue_month) as decimal(38,2)) as restated_usd
from standing s
""",
)
