"""Reference SQL (DuckDB dialect) for the analytics jobs whose result is exact.

Several are written the brute-force way on purpose (a calendar checked
against every subscription, reachability by a recursive join) so that they
check the Spark code rather than restate it.
"""

from __future__ import annotations

from mrrkit.operators.staging_sql import STAGE_EVENTS_SQL, STAGED_CTES, with_ctes
from mrrkit.operators.star_sql import STAR_CTES

LATEST_PAYMENTS_BODY = """
select * exclude (rn) from (
    select *, row_number() over (partition by payment_id order by updated_at desc nulls last) as rn
    from stage_payments
) where rn = 1
"""

LATEST_SUBSCRIPTIONS_BODY = """
select * exclude (rn) from (
    select *, row_number() over (partition by subscription_id order by updated_at desc nulls last) as rn
    from stage_subscriptions
) where rn = 1
"""

_PAY = {**STAGED_CTES, "latest_payments": LATEST_PAYMENTS_BODY}

LIFETIME_BODY = """
select user_id, count(*) as paid_payments,
       cast(sum(amount_usd - discount_usd + tax_usd) as decimal(38,2)) as gross_revenue,
       cast(sum(amount_usd - discount_usd) as decimal(38,2)) as net_revenue,
       min(paid_date) as first_paid_date, max(paid_date) as last_paid_date
from latest_payments where payment_status = 'PAID'
group by user_id
"""

USER_LIFETIME_REVENUE_SQL = with_ctes(_PAY, LIFETIME_BODY)

TOP_ACCOUNTS_BY_NET_REVENUE_SQL = with_ctes(
    {**_PAY, "lifetime": LIFETIME_BODY},
    """
select cast(rank as integer) as rank, user_id, net_revenue from (
    select row_number() over (order by net_revenue desc, user_id asc) as rank, user_id, net_revenue
    from lifetime where user_id is not null and net_revenue is not null
) where rank <= 100
""",
)

PAYMENT_FAILURE_RATES_SQL = with_ctes(
    _PAY,
    """
select cast(date_trunc('month', paid_date) as date) as month,
       count(*) as payments,
       count(*) filter (where payment_status = 'PAID') as paid,
       count(*) filter (where payment_status = 'FAILED') as failed,
       count(*) filter (where payment_status = 'REFUNDED') as refunded,
       count(*) filter (where payment_status not in ('PAID', 'FAILED', 'REFUNDED')) as other,
       cast(count(*) filter (where payment_status = 'FAILED') as double) / count(*) as failure_rate
from latest_payments group by 1
""",
)

FAILED_PAYMENT_RECOVERY_SQL = with_ctes(
    _PAY,
    """
select cast(date_trunc('month', f.paid_date) as date) as month,
       count(*) as failed,
       count(*) filter (where exists (
           select 1 from latest_payments p
           where p.subscription_id = f.subscription_id and p.payment_status = 'PAID'
             and p.paid_date between f.paid_date and f.paid_date + interval 14 day
       )) as recovered,
       cast(count(*) filter (where exists (
           select 1 from latest_payments p
           where p.subscription_id = f.subscription_id and p.payment_status = 'PAID'
             and p.paid_date between f.paid_date and f.paid_date + interval 14 day
       )) as double) / count(*) as recovery_rate
from latest_payments f
where f.payment_status = 'FAILED' and f.paid_date is not null and f.subscription_id <> '_SIN_SUBSCRIPTION'
group by 1
""",
)

REVENUE_ROLLUP_SQL = with_ctes(
    STAR_CTES,
    """
select 0 as level, month, country, plan_name,
       cast(sum(net_amount_usd) as decimal(38,2)) as net_revenue, cast(sum(total_amount_usd) as decimal(38,2)) as gross_revenue
from revenue_segment_rows group by month, country, plan_name
union all
select 1, month, country, null, cast(sum(net_amount_usd) as decimal(38,2)), cast(sum(total_amount_usd) as decimal(38,2))
from revenue_segment_rows group by month, country
union all
select 2, month, null, null, cast(sum(net_amount_usd) as decimal(38,2)), cast(sum(total_amount_usd) as decimal(38,2))
from revenue_segment_rows group by month
union all
select 3, null, null, null, cast(sum(net_amount_usd) as decimal(38,2)), cast(sum(total_amount_usd) as decimal(38,2))
from revenue_segment_rows
""",
)

_PRICED = """
select cast(date_trunc('month', paid_date) as date) as paid_month, user_id, plan_id, billing_period,
       case when billing_period = 'MONTHLY' then cast(list_price_usd as decimal(14,6))
            when billing_period = 'YEARLY' then cast(list_price_usd / 12 as decimal(14,6)) end
       * (1 - coalesce(discount_pct, 0)) as amount
from enriched_payments where payment_status = 'PAID'
"""

MRR_BY_PLAN_SQL = with_ctes(
    {**STAR_CTES, "priced": _PRICED},
    """
select paid_month as mrr_month, plan_id, cast(round(sum(amount), 2) as decimal(38,2)) as mrr_net_usd,
       count(distinct user_id) as paying_users
from priced where amount is not null group by 1, 2
""",
)

YEARLY_SPREAD_MRR_SQL = with_ctes(
    {**STAR_CTES, "priced": _PRICED},
    """
select mrr_month, user_id, cast(round(sum(amount), 2) as decimal(38,2)) as mrr_net_usd from (
    select cast(paid_month + to_months(k) as date) as mrr_month, user_id, amount
    from priced, range(12) t(k)
    where amount is not null and billing_period = 'YEARLY' and paid_month is not null
    union all
    select paid_month, user_id, amount from priced
    where amount is not null and not (billing_period = 'YEARLY' and paid_month is not null)
) group by 1, 2
""",
)

# DuckDB divides decimals as doubles, so the ratio is taken in whole millionths,
# rounded half away from zero.
ARPU_BY_COUNTRY_SQL = """
select mrr_month, country, total_mrr_usd, active_paying_users,
       case when active_paying_users > 0
            then cast(sign(total_mrr_usd) * ((2 * abs(cast(total_mrr_usd * 100 as hugeint)) * 10000 + active_paying_users)
                      // (2 * active_paying_users)) as decimal(38,0)) * cast(0.000001 as decimal(7,6))
            else cast(0 as decimal(38,6)) end as arpu
from mrr_by_country
"""

MRR_MOVEMENTS_SQL = with_ctes(
    {
        **STAR_CTES,
        "m": "select user_id, mrr_month, mrr_net_usd as cur from mrr_fact where user_id is not null and mrr_month is not null",
        "last": "select max(mrr_month) as last_month from m",
        "seq": """select *, lag(mrr_month) over w as prev_month, lag(cur) over w as prev,
                         lead(mrr_month) over w as next_month
                  from m window w as (partition by user_id order by mrr_month)""",
    },
    """
select month, movement, count(*) as accounts, cast(sum(change) as decimal(38,2)) as mrr_change from (
    select mrr_month as month,
           case when prev_month is null then 'new'
                when prev_month <> cast(mrr_month - interval 1 month as date) then 'reactivation'
                when cur > prev then 'expansion'
                when cur < prev then 'contraction' end as movement,
           cur - case when prev_month = cast(mrr_month - interval 1 month as date) then prev else 0 end as change
    from seq
    union all
    select cast(mrr_month + interval 1 month as date), 'churn', -cur
    from seq, last
    where (next_month is null or next_month > cast(mrr_month + interval 1 month as date))
      and cast(mrr_month + interval 1 month as date) <= last_month
) where movement is not null
group by 1, 2
""",
)

_SUBS = {**STAGED_CTES, "latest_subscriptions": LATEST_SUBSCRIPTIONS_BODY}

SUBSCRIPTION_STATUS_SNAPSHOT_SQL = with_ctes(
    _SUBS,
    """
select plan_id, status, count(*) as subscriptions,
       count(*) filter (where status = 'ACTIVE' and cancel_date is null) as active_subscriptions
from latest_subscriptions group by 1, 2
""",
)

ACTIVE_SUBSCRIPTIONS_BY_MONTH_SQL = with_ctes(
    {
        **_SUBS,
        "calendar": """select cast(m as date) as month from (
            select unnest(generate_series(
                (select date_trunc('month', min(start_date)) from latest_subscriptions),
                (select date_trunc('month', max(start_date)) from latest_subscriptions),
                interval 1 month)) as m)""",
    },
    """
select c.month,
       count(*) filter (where s.start_date <= cast(c.month + interval 1 month - interval 1 day as date)
                          and (s.cancel_date is null or s.cancel_date >= c.month)) as running,
       count(*) filter (where date_trunc('month', s.start_date) = c.month) as started,
       count(*) filter (where date_trunc('month', s.cancel_date) = c.month) as canceled
from calendar c, latest_subscriptions s
group by c.month
""",
)

ACCOUNT_HISTORY_SQL = with_ctes(
    {**STAGED_CTES, "versions": "select distinct * from stage_users"},
    """
select *, updated_at as valid_from,
       lead(updated_at) over (partition by user_id order by updated_at asc nulls last, email asc nulls first,
            full_name asc nulls first, country asc nulls first, signup_ts asc nulls first,
            source asc nulls first, is_employee asc nulls first) as valid_to,
       row_number() over (partition by user_id order by updated_at desc nulls first, email desc nulls last,
            full_name desc nulls last, country desc nulls last, signup_ts desc nulls last,
            source desc nulls last, is_employee desc nulls last) = 1 as is_current
from versions
""",
)

SIGNUP_TO_FIRST_PAYMENT_SQL = with_ctes(
    STAR_CTES,
    """
select cast(date_trunc('month', u.signup_ts) as date) as cohort_month,
       count(*) as accounts,
       count(f.first_paid) as converted,
       cast(median(f.first_paid - cast(u.signup_ts as date)) as double) as median_days
from user_dimension u
left join (
    select user_id, min(paid_date) as first_paid from stage_payments
    where payment_status = 'PAID' and paid_date is not null group by 1
) f on u.user_id = f.user_id
where u.signup_ts is not null
group by 1
""",
)

COHORT_RETENTION_RATES_SQL = with_ctes(
    STAR_CTES,
    """
select c.cohort_month, c.months_since_signup, s.cohort_size, c.active_users,
       cast(c.active_users as double) / s.cohort_size as retention_rate
from cohort_activity c
left join (
    select cast(date_trunc('month', signup_ts) as date) as cohort_month, count(*) as cohort_size
    from user_dimension where signup_ts is not null group by 1
) s on c.cohort_month = s.cohort_month
where c.cohort_month is not null and c.activity_month is not null
""",
)

ACCOUNT_IDENTITY_CLUSTERS_SQL = with_ctes(
    {
        **STAGED_CTES,
        "links": "select distinct user_id, email from stage_users where email <> '_SIN_EMAIL'",
        "pairs": "select distinct a.user_id as u, b.user_id as v from links a join links b on a.email = b.email",
        "r(u, v)": "select u, v from pairs union select r.u, p.v from r join pairs p on r.v = p.u",
        "reach": "select u, min(v) as cluster_id from r group by u",
        "ids": "select distinct user_id from stage_users",
    },
    """
select i.user_id, coalesce(r.cluster_id, i.user_id) as cluster_id,
       count(*) over (partition by coalesce(r.cluster_id, i.user_id)) as cluster_size
from ids i left join reach r on i.user_id = r.u
""",
    recursive=True,
)

_EVENTS = {**STAGED_CTES, "stage_events": STAGE_EVENTS_SQL, "ev": "select distinct * from stage_events"}

DAILY_ACTIVE_USERS_SQL = with_ctes(
    _EVENTS,
    """
select cast(event_ts as date) as day, count(distinct user_id) as active_users, count(*) as events
from ev group by 1
""",
)

SESSION_SUMMARY_SQL = with_ctes(
    _EVENTS,
    """
select session_id, min(user_id) as user_id, count(distinct user_id) as accounts, count(*) as events,
       min(event_ts) as first_ts, max(event_ts) as last_ts,
       (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) // 1000000 as duration_seconds
from ev where session_id <> '_SIN_SESSION' group by 1
""",
)

PAGE_VIEWS_BY_MONTH_SQL = with_ctes(
    _EVENTS,
    """
select cast(date_trunc('month', event_ts) as date) as month, page, count(*) as views,
       count(distinct user_id) as viewers
from ev where event_name = 'PAGE_VIEW' group by 1, 2
""",
)

NET_REVENUE_RETENTION_SQL = with_ctes(
    {
        **STAR_CTES,
        "m": "select user_id, mrr_month, mrr_net_usd from mrr_fact where user_id is not null and mrr_month is not null",
        "first": "select user_id, min(mrr_month) as cohort_month from m group by 1",
        "by_age": """select f.cohort_month,
                        cast((year(m.mrr_month) - year(f.cohort_month)) * 12 + month(m.mrr_month) - month(f.cohort_month)
                             as integer) as months_since_start,
                        cast(sum(m.mrr_net_usd) as decimal(38,2)) as mrr_usd, count(distinct m.user_id) as active_accounts
                     from m join first f on m.user_id = f.user_id group by 1, 2""",
    },
    """
select a.cohort_month, a.months_since_start, s.active_accounts as cohort_accounts, a.active_accounts, a.mrr_usd,
       s.mrr_usd as starting_mrr_usd,
       case when s.mrr_usd <> 0 then cast(a.mrr_usd as double) / cast(s.mrr_usd as double) end as net_revenue_retention
from by_age a join by_age s on a.cohort_month = s.cohort_month and s.months_since_start = 0
""",
)

PLAN_MIX_BY_MONTH_SQL = with_ctes(
    {**STAR_CTES, "priced": _PRICED},
    """
select mrr_month, billing_period, mrr_net_usd, paying_users,
       case when sum(mrr_net_usd) over (partition by mrr_month) <> 0
            then cast(mrr_net_usd as double) / cast(sum(mrr_net_usd) over (partition by mrr_month) as double) end
           as mrr_share
from (
    select paid_month as mrr_month, billing_period, cast(round(sum(amount), 2) as decimal(38,2)) as mrr_net_usd,
           count(distinct user_id) as paying_users
    from priced where amount is not null group by 1, 2
)
""",
)
