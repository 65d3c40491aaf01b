"""Reference SQL (DuckDB dialect) for the dimensions and facts.

Facts are given without ``loaded_at``, which is the load's own time.
"""

from __future__ import annotations

from mrrkit.operators.enrich_sql import CURRENT_USERS_BODY, INTERMEDIATE_CTES
from mrrkit.operators.staging_sql import STAGED_CTES, with_ctes

USER_DIMENSION_BODY = """
select md5(cast(user_id as varchar)) as user_sk, user_id, email, full_name, country, signup_ts, source, is_employee
from current_users
"""

PLAN_DIMENSION_BODY = """
select md5(plan_id) as plan_sk, plan_id, plan_name, billing_period, list_price_usd, is_active
from stage_plans
"""

DATE_DIMENSION_BODY = """
select date_day,
       cast(year(date_day) as integer) as year,
       cast(month(date_day) as integer) as month,
       cast(day(date_day) as integer) as day,
       cast(date_trunc('month', date_day) as date) as month_start
from (select distinct paid_date as date_day from stage_payments)
"""

PAYMENTS_FACT_BODY = """
select e.payment_id, u.user_sk, p.plan_sk, e.subscription_id, e.paid_date, e.payment_status,
       e.is_successful_payment, e.amount_usd, e.discount_usd, e.tax_usd, e.net_amount_usd, e.total_amount_usd
from enriched_payments e
left join user_dimension u on e.user_id = u.user_id
left join plan_dimension p on e.plan_id = p.plan_id
"""

MRR_FACT_BODY = """
select u.user_sk, m.user_id, m.mrr_month, m.mrr_net_usd
from user_mrr m
left join user_dimension u on m.user_id = u.user_id
"""

STAR_CTES = {
    **INTERMEDIATE_CTES,
    "user_dimension": USER_DIMENSION_BODY,
    "plan_dimension": PLAN_DIMENSION_BODY,
    "payments_fact": PAYMENTS_FACT_BODY,
    "mrr_fact": MRR_FACT_BODY,
}

USER_DIMENSION_SQL = with_ctes({**STAGED_CTES, "current_users": CURRENT_USERS_BODY}, USER_DIMENSION_BODY)
PLAN_DIMENSION_SQL = with_ctes(STAGED_CTES, PLAN_DIMENSION_BODY)
DATE_DIMENSION_SQL = with_ctes(STAGED_CTES, DATE_DIMENSION_BODY)
PAYMENTS_FACT_ROWS_SQL = with_ctes(STAR_CTES, "select * from payments_fact")
MRR_FACT_ROWS_SQL = with_ctes(STAR_CTES, "select * from mrr_fact")
