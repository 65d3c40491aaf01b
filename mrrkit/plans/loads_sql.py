"""Reference SQL (DuckDB dialect) for the incremental-load jobs.

Each job replays a first load on snapshot A (raw rows updated before the
replay cut-off, or with no update time) and a second one on all rows (B).
The snapshot-A models are the same CTEs renamed with an ``_a`` suffix;
``enriched_payments_a`` and ``user_mrr_a`` are views of those models' rows on
snapshot A.
"""

from __future__ import annotations

import re

from mrrkit.operators.staging_sql import with_ctes
from mrrkit.operators.star_sql import PAYMENTS_FACT_BODY, STAR_CTES
from mrrkit.plans.loads import REPLAY_CUTOFF, REPLAY_FIRST_MONTH

RAW_NAMES = ("raw_users", "raw_plans", "raw_subscriptions", "raw_payments", "raw_events")


def snapshot_ctes(ctes: dict[str, str], suffix: str, cutoff: str) -> dict[str, str]:
    """The CTEs over the raw rows updated before ``cutoff`` (or never), each
    renamed with ``suffix``."""
    names = [*ctes, *RAW_NAMES, "enriched_payments", "user_mrr"]
    pattern = re.compile(r"\b(" + "|".join(map(re.escape, names)) + r")\b")
    out = {
        f"{raw}{suffix}": f"select * from {raw} where updated_at is null or updated_at < timestamp '{cutoff}'"
        for raw in RAW_NAMES
    }
    for name, body in ctes.items():
        out[f"{name}{suffix}"] = pattern.sub(lambda m: m.group(1) + suffix, body)
    return out


FACT_COLUMNS = (
    "payment_id, user_sk, plan_sk, subscription_id, paid_date, payment_status, is_successful_payment, "
    "amount_usd, discount_usd, tax_usd, net_amount_usd, total_amount_usd"
)

A_AND_B = {**snapshot_ctes(STAR_CTES, "_a", REPLAY_CUTOFF), **STAR_CTES}

PAYMENTS_AFTER_MARK_BODY = """
select * from payments_fact where paid_date > (select max(paid_date) from payments_fact_a)
"""

MRR_AFTER_MARK_BODY = """
select * from mrr_fact where mrr_month > (select max(mrr_month) from mrr_fact_a)
"""


def _merged(stored: str, batch: str, keys: list[str]) -> str:
    cond = " and ".join(f"b.{k} = s.{k}" for k in keys)
    return f"""
select s.* from {stored} s where not exists (select 1 from {batch} b where {cond})
union all
select * from {batch}
"""


_LATEST_ENRICHED = """
select * exclude (newest) from (
    select *, rank() over (partition by payment_id order by payment_updated_at desc nulls last) as newest
    from enriched_payments
) where newest = 1
"""

_CHANGED_FACT = PAYMENTS_FACT_BODY.replace("from enriched_payments e", "from changed_payments e")

PAYMENTS_AFTER_MARK_SQL = with_ctes(A_AND_B, PAYMENTS_AFTER_MARK_BODY)
MRR_AFTER_MARK_SQL = with_ctes(A_AND_B, MRR_AFTER_MARK_BODY)

INCREMENTAL_REFRESH_SQL = with_ctes(
    {**A_AND_B, "batch": PAYMENTS_AFTER_MARK_BODY}, _merged("payments_fact_a", "batch", ["payment_id"])
)
INCREMENTAL_MRR_REFRESH_SQL = with_ctes(
    {**A_AND_B, "batch": MRR_AFTER_MARK_BODY}, _merged("mrr_fact_a", "batch", ["user_id", "mrr_month"])
)

FACT_HIGH_WATER_MARKS_SQL = with_ctes(
    STAR_CTES,
    """
select 'payments' as fact_name, (select max(paid_date) from payments_fact) as high_water_mark
union all
select 'mrr', (select max(mrr_month) from mrr_fact)
""",
)

UPSERT_PAYMENTS_BY_KEY_SQL = with_ctes(
    {
        **A_AND_B,
        "changed_payments": f"select * from ({_LATEST_ENRICHED}) where payment_updated_at >= timestamp '{REPLAY_CUTOFF}'",
        "changed_fact": _CHANGED_FACT,
        "batch": "select distinct * from changed_fact",
    },
    _merged("payments_fact_a", "batch", ["payment_id"]),
)

UPSERT_MRR_BY_USER_MONTH_SQL = with_ctes(
    {**A_AND_B, "batch": f"select * from mrr_fact where mrr_month >= date '{REPLAY_FIRST_MONTH}'"},
    _merged("mrr_fact_a", "batch", ["user_id", "mrr_month"]),
)

LOOKBACK_RELOAD_LATE_PAYMENTS_SQL = with_ctes(
    {
        **A_AND_B,
        "changed_payments": f"""select * from ({_LATEST_ENRICHED})
            where paid_date > (select max(paid_date) from payments_fact_a) - interval 30 day""",
        "changed_fact": _CHANGED_FACT,
        "batch": "select distinct * from changed_fact",
    },
    _merged("payments_fact_a", "batch", ["payment_id"]),
)

SYNC_FACT_SCHEMA_SQL = with_ctes(
    {
        **A_AND_B,
        "batch": """select * exclude (tax_usd), coalesce(payment_status = 'REFUNDED', false) as refund_flag
                    from payments_fact where paid_date > (select max(paid_date) from payments_fact_a)""",
        "stored": "select * exclude (tax_usd), cast(null as boolean) as refund_flag from payments_fact_a",
    },
    _merged("stored", "batch", ["payment_id"]),
)

# Month by month, a payment's rows of a later month replace its earlier rows;
# rows without a paid date are never loaded.
BACKFILL_BY_MONTH_SQL = with_ctes(
    STAR_CTES,
    f"""
select {FACT_COLUMNS}
from (
    select *, date_trunc('month', paid_date) as load_month,
           max(date_trunc('month', paid_date)) over (partition by payment_id) as last_month
    from payments_fact where paid_date is not null
) where load_month = last_month
""",
)

RECONCILE_FACTS_SQL = with_ctes(
    {**A_AND_B, "batch": MRR_AFTER_MARK_BODY, "stored": _merged("mrr_fact_a", "batch", ["user_id", "mrr_month"])},
    """
select coalesce(s.user_id, f.user_id) as user_id, coalesce(s.mrr_month, f.mrr_month) as mrr_month,
       cast(s.mrr_net_usd as decimal(38,2)) as stored_mrr_usd, cast(f.mrr_net_usd as decimal(38,2)) as fresh_mrr_usd,
       cast(coalesce(f.mrr_net_usd, 0) - coalesce(s.mrr_net_usd, 0) as decimal(38,2)) as difference
from stored s
full outer join mrr_fact f on s.user_id = f.user_id and s.mrr_month = f.mrr_month
where s.user_id is null and s.mrr_month is null and s.mrr_net_usd is null
   or f.user_id is null and f.mrr_month is null and f.mrr_net_usd is null
   or s.mrr_net_usd is distinct from f.mrr_net_usd
""",
)

# A month without a date on the MRR side and one on the revenue side stay apart.
_KPI_MONTHS = """
select mrr_month as month, mrr_month is null as no_mrr_month, false as no_revenue_month from mrr_fact
union
select cast(date_trunc('month', paid_date) as date), false, paid_date is null from payments_fact
"""

PUBLISH_REPORT_VIEWS_SQL = with_ctes(
    STAR_CTES,
    f"""
select 'mrr_by_country' as view_name, cast(count(*) as bigint) as row_count from mrr_by_country
union all select 'monthly_revenue', count(*) from monthly_revenue
union all select 'executive_kpis', count(*) from ({_KPI_MONTHS})
union all select 'revenue_by_segment', count(*) from revenue_by_segment
union all select 'cohort_report', count(*) from cohort_activity
""",
)
