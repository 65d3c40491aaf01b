"""Shared fixtures: one local Spark session and DuckDB views over the raw tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from mrrkit.operators import metrics, star
from mrrkit.plans.build import Models, StoredFacts, report_views
from mrrkit.plans.loads import REPLAY_CUTOFF
from mrrkit.session import job_folder, local_session
from mrrkit.sources.raw import as_of, load_raw

RAW = ("raw_users", "raw_plans", "raw_subscriptions", "raw_payments", "raw_events", "raw_payment_methods")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    return local_session(8, shuffle_partitions=8, app="mrrkit-tests")


@pytest.fixture(scope="session")
def source_dir() -> str:
    return data_dir("sf0.01")


def reference_database(spark, folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the raw tables in ``folder``, and the rows of the models on which reference SQL builds."""
    con = duckdb.connect()
    for name in RAW:
        con.execute(f"create view {name} as select * from read_parquet('{folder}/{name}.parquet')")
    raw, out = load_raw(spark, folder), job_folder(spark, "reference")
    models, first = Models(raw), Models(as_of(raw, REPLAY_CUTOFF))
    models.persist_enriched()
    facts = StoredFacts(models.payments_fact(), models.mrr_fact())
    facts.cohorts = star.cohort_activity(models.user_dimension, facts.mrr_fact)
    views = {
        "enriched_payments": models.enriched_payments,
        "enriched_payments_a": first.enriched_payments,
        "subscription_base": models.subscription_base,
        "user_mrr": models.user_mrr,
        "user_mrr_a": first.user_mrr,
        "cohort_activity": facts.cohorts,
        "revenue_segment_rows": metrics.revenue_segment_rows(
            facts.payments_fact, models.user_dimension, models.plan_dimension
        ),
        **{name: rows for name, rows in report_views(models, facts).items() if name != "executive_kpis"},
    }
    for name, rows in views.items():
        rows.coalesce(1).write.parquet(f"{out}/{name}")
        con.execute(f"create view {name} as select * from read_parquet('{out.removeprefix('file:')}/{name}/*.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(spark, source_dir):
    return reference_database(spark, source_dir)
