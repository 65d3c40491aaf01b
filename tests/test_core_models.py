"""The staging, intermediate, star-schema and report models against reference SQL."""

from __future__ import annotations

import pytest

from mrrkit.operators import metrics, staging_sql, star, star_sql
from mrrkit.plans.build import Models, Warehouse, store_facts
from mrrkit.session import job_database
from mrrkit.sources.raw import load_raw
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def build(spark, source_dir):
    models = Models(load_raw(spark, source_dir))
    facts = store_facts(spark, models, Warehouse(job_database(spark, "core-tests")))
    return models, facts


def test_stage_events_matches_reference_sql(build, duck):
    models, _ = build
    sql = staging_sql.STAGE_EVENTS_SQL.replace("    metadata,", "    cast(metadata as varchar) as metadata,")
    assert assert_same(models.stage_events, duck, sql) > 0


def test_stored_facts_match_reference_sql(build, duck):
    _, facts = build
    assert assert_same(facts.payments_fact, duck, star_sql.PAYMENTS_FACT_ROWS_SQL, ("loaded_at",)) > 0
    assert assert_same(facts.mrr_fact, duck, star_sql.MRR_FACT_ROWS_SQL, ("loaded_at",)) > 0
    assert facts.payments_fact.select("loaded_at").distinct().count() == 1


def test_reports_are_sorted(build):
    models, facts = build
    months = [r[0] for r in metrics.monthly_revenue(facts.payments_fact).collect()]
    present = [m for m in months if m is not None]
    assert present == sorted(present) and (None not in months or months[-1] is None)
    rows = [(r[0], r[1]) for r in star.sort_cohorts(facts.cohorts).collect()]
    key = [(a is None, a or 0, b is None, b or 0) for a, b in rows]
    assert key == sorted(key)
