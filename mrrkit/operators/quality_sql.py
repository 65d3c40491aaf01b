"""Reference SQL (DuckDB dialect) for the data checks and integrity reports.

The checked tables are the models of one full build; the facts are given by
their rows (``loaded_at`` plays no part in any check).
"""

from __future__ import annotations

from mrrkit.operators.quality import (
    ACCEPTED_VALUES_CHECKS,
    NOT_NULL_CHECKS,
    REFERENCES,
    STAGED_TYPES,
    UNIQUE_CHECKS,
)
from mrrkit.operators.staging_sql import STAGE_EVENTS_SQL, STAGED_CTES, with_ctes
from mrrkit.operators.star_sql import DATE_DIMENSION_BODY, STAR_CTES

CHECKED_CTES = {
    **STAR_CTES,
    "stage_events": STAGE_EVENTS_SQL,
    "date_dimension": DATE_DIMENSION_BODY,
}


def _in_list(values: list[str]) -> str:
    return ", ".join(f"'{v}'" for v in values)


NOT_NULL_FAILURES_BODY = "\nunion all\n".join(
    f"select '{t}' as table_name, '{c}' as column_name, "
    f"cast(count(*) filter (where {c} is null) as bigint) as null_rows from {t}"
    for t, c in NOT_NULL_CHECKS
)

DUPLICATE_KEY_FAILURES_BODY = "\nunion all\n".join(
    f"select '{t}' as table_name, '{c}' as column_name, cast({c} as varchar) as value, "
    f"cast(count(*) as bigint) as occurrences from {t} where {c} is not null group by 3 having count(*) > 1"
    for t, c in UNIQUE_CHECKS
)

UNACCEPTED_VALUE_FAILURES_BODY = "\nunion all\n".join(
    f"select '{t}' as table_name, '{c}' as column_name, cast({c} as varchar) as value, "
    f"cast(count(*) as bigint) as occurrences from {t} where {c} not in ({_in_list(v)}) group by 3"
    for t, c, v in ACCEPTED_VALUES_CHECKS
)

_DECLARED = ", ".join(
    [f"('{t}', '{c}', 'not_null')" for t, c in NOT_NULL_CHECKS]
    + [f"('{t}', '{c}', 'unique')" for t, c in UNIQUE_CHECKS]
    + [f"('{t}', '{c}', 'accepted_values')" for t, c, _ in ACCEPTED_VALUES_CHECKS]
)

QUALITY_REPORT_BODY = f"""
select d.table_name, d.column_name, d.check_name, cast(coalesce(f.failures, 0) as bigint) as failures
from (values {_DECLARED}) d(table_name, column_name, check_name)
left join (
    select table_name, column_name, 'not_null' as check_name, null_rows as failures from not_null_failures
    union all
    select table_name, column_name, 'unique', count(*) from duplicate_key_failures group by 1, 2
    union all
    select table_name, column_name, 'accepted_values', count(*) from unaccepted_value_failures group by 1, 2
) f on d.table_name = f.table_name and d.column_name = f.column_name and d.check_name = f.check_name
"""

ORPHAN_SUBSCRIPTIONS_BODY = """
select s.subscription_id
from stage_subscriptions s
where s.user_id is null or not exists (select 1 from stage_users u where u.user_id = s.user_id)
"""

REFERENTIAL_INTEGRITY_BODY = "\nunion all\n".join(
    f"select '{ct}' as child_table, '{cc}' as child_column, '{pt}' as parent_table, "
    f"cast(count(*) as bigint) as child_rows, "
    f"cast(count(*) filter (where c.{cc} is null) as bigint) as null_rows, "
    f"cast(count(*) filter (where c.{cc} is not null and p.k is null) as bigint) as dangling_rows "
    f"from {ct} c left join (select distinct {pc} as k from {pt}) p on c.{cc} = p.k"
    for ct, cc, pt, pc in REFERENCES
)

PAYMENT_USER_MISMATCH_BODY = """
select distinct p.payment_id, p.subscription_id, p.user_id as payment_user_id, s.user_id as subscription_user_id
from stage_payments p
join stage_subscriptions s on p.subscription_id = s.subscription_id
where p.user_id <> s.user_id
"""

QUARANTINE_BODY = """
select payment_id, paid_date, payment_status, 'paid_date_null' as reason from flagged where r1
union all
select payment_id, paid_date, payment_status, 'status_not_accepted' from flagged where r2
union all
select payment_id, paid_date, payment_status, 'payment_id_repeated' from flagged where r3
"""

FLAGGED_PAYMENTS_BODY = """
select payment_id, paid_date, payment_status,
       paid_date is null as r1,
       payment_status not in ('PAID', 'FAILED', 'REFUNDED', '_SIN_STATUS') as r2,
       count(*) over (partition by payment_id) > 1 as r3
from stage_payments
"""


def _unconvertible_sql(col: str, staged: str) -> str:
    if staged == "variant":
        return f"not json_valid(cast({col} as varchar))"
    t = "timestamp" if staged == "timestamp_ntz" else staged
    if staged.startswith("decimal"):
        return f"(try_cast({col} as {t}) is null or try_cast({col} as {t}) <> {col})"
    return f"try_cast({col} as {t}) is null"


RAW_SCHEMA_CONFORMANCE_SQL = "\nunion all\n".join(
    f"select '{table}' as table_name, '{name}' as column_name, '{staged}' as staged_type, "
    f"cast(count(*) as bigint) as row_count, cast(count(*) filter (where {name} is null) as bigint) as null_count, "
    + (
        "cast(0 as bigint)"
        if cleaned
        else f"cast(count(*) filter (where {name} is not null and {_unconvertible_sql(name, staged)}) as bigint)"
    )
    + f" as unconvertible_count, false as missing from {table}"
    for table, cols in STAGED_TYPES.items()
    for name, staged, cleaned in cols
)

NOT_NULL_FAILURES_SQL = with_ctes(CHECKED_CTES, NOT_NULL_FAILURES_BODY)
DUPLICATE_KEY_FAILURES_SQL = with_ctes(CHECKED_CTES, DUPLICATE_KEY_FAILURES_BODY)
UNACCEPTED_VALUE_FAILURES_SQL = with_ctes(STAGED_CTES, UNACCEPTED_VALUE_FAILURES_BODY)
QUALITY_REPORT_SQL = with_ctes(
    {
        **CHECKED_CTES,
        "not_null_failures": NOT_NULL_FAILURES_BODY,
        "duplicate_key_failures": DUPLICATE_KEY_FAILURES_BODY,
        "unaccepted_value_failures": UNACCEPTED_VALUE_FAILURES_BODY,
    },
    QUALITY_REPORT_BODY,
)
ORPHAN_SUBSCRIPTIONS_SQL = with_ctes(STAGED_CTES, ORPHAN_SUBSCRIPTIONS_BODY)
REFERENTIAL_INTEGRITY_SQL = with_ctes({**STAGED_CTES, "stage_events": STAGE_EVENTS_SQL}, REFERENTIAL_INTEGRITY_BODY)
PAYMENT_USER_MISMATCH_SQL = with_ctes(STAGED_CTES, PAYMENT_USER_MISMATCH_BODY)
QUARANTINE_INVALID_PAYMENTS_SQL = with_ctes({**STAGED_CTES, "flagged": FLAGGED_PAYMENTS_BODY}, QUARANTINE_BODY)
