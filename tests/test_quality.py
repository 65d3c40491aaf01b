"""Data checks and integrity reports against reference SQL."""

from __future__ import annotations

import pytest

from mrrkit.operators import quality_sql
from mrrkit.plans import loads
from tests.oracle import assert_same

CASES = [
    ("not_null_failures", quality_sql.NOT_NULL_FAILURES_SQL),
    ("duplicate_key_failures", quality_sql.DUPLICATE_KEY_FAILURES_SQL),
    ("unaccepted_value_failures", quality_sql.UNACCEPTED_VALUE_FAILURES_SQL),
    ("quality_report", quality_sql.QUALITY_REPORT_SQL),
    ("full_refresh", quality_sql.QUALITY_REPORT_SQL),
    ("orphan_subscriptions", quality_sql.ORPHAN_SUBSCRIPTIONS_SQL),
    ("referential_integrity_report", quality_sql.REFERENTIAL_INTEGRITY_SQL),
    ("payment_user_mismatch", quality_sql.PAYMENT_USER_MISMATCH_SQL),
    ("quarantine_invalid_payments", quality_sql.QUARANTINE_INVALID_PAYMENTS_SQL),
    ("raw_schema_conformance", quality_sql.RAW_SCHEMA_CONFORMANCE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, source_dir, name, sql):
    df = getattr(loads, name)(spark, source_dir)
    assert assert_same(df, duck, sql) >= 0


def test_quality_report_has_every_declared_check(spark, source_dir):
    report = loads.quality_report(spark, source_dir)
    assert report.count() == 50
    assert report.select("table_name", "column_name", "check_name").distinct().count() == 50
