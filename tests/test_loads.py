"""Incremental loads, merges and restarts against reference SQL."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from mrrkit.plans import loads, loads_sql, refresh
from mrrkit.plans.build import Warehouse
from mrrkit.session import job_database
from mrrkit.sources import tables
from tests.oracle import assert_same

CASES = [
    ("payments_after_mark", loads_sql.PAYMENTS_AFTER_MARK_SQL),
    ("mrr_after_mark", loads_sql.MRR_AFTER_MARK_SQL),
    ("incremental_refresh", loads_sql.INCREMENTAL_REFRESH_SQL),
    ("incremental_mrr_refresh", loads_sql.INCREMENTAL_MRR_REFRESH_SQL),
    ("fact_high_water_marks", loads_sql.FACT_HIGH_WATER_MARKS_SQL),
    ("upsert_payments_by_key", loads_sql.UPSERT_PAYMENTS_BY_KEY_SQL),
    ("upsert_mrr_by_user_month", loads_sql.UPSERT_MRR_BY_USER_MONTH_SQL),
    ("lookback_reload_late_payments", loads_sql.LOOKBACK_RELOAD_LATE_PAYMENTS_SQL),
    ("sync_fact_schema", loads_sql.SYNC_FACT_SCHEMA_SQL),
    ("backfill_by_month", loads_sql.BACKFILL_BY_MONTH_SQL),
    ("reconcile_facts", loads_sql.RECONCILE_FACTS_SQL),
    ("rebuild_cohort_table", "select * from cohort_activity"),
    ("publish_report_views", loads_sql.PUBLISH_REPORT_VIEWS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, source_dir, name, sql):
    df = getattr(loads, name)(spark, source_dir)
    assert assert_same(df, duck, sql) >= 0


def test_strict_load_stores_every_row_of_sound_tables(spark, source_dir):
    rows = loads.strict_staging_load(spark, source_dir).collect()
    assert len(rows) == 5 and all(r.raw_rows == r.stored_rows > 0 and r.unconvertible_values == 0 for r in rows)


def test_rebuild_that_starts_again_takes_over_only_what_it_wrote_in_full(spark):
    name = f"{job_database(spark, 'started_again')}.numbers"
    broken = spark.range(5).select(F.expr("if(id < 4, id, raise_error('stopped while writing'))").cast("long").alias("id"))
    tables.replace_table(spark, spark.range(3), name)
    with pytest.raises(Exception, match="stopped while writing"):
        tables.replace_table(spark, broken, name, run="first")
    assert tables.finished_version(spark, name, "first") is None and tables.read_table(spark, name).count() == 3
    tables.write_version(spark, spark.range(5), name, run="first")  # stopped before it became current
    assert tables.read_table(spark, name).count() == 3
    assert tables.replace_table(spark, broken, name, run="first").count() == 5
    assert tables.replace_table(spark, spark.range(7), name, run="second").count() == 7


def test_merge_that_starts_again_is_not_taken_over_after_another_load(spark, monkeypatch):
    name = f"{job_database(spark, 'merged_again')}.days"
    rows = lambda *days: spark.createDataFrame([(d,) for d in days], "day string").selectExpr("day as key", "cast(day as date) as day")
    merge = lambda days, run: tables.merge_into_table(spark, days, name, ["key"], "day", run=run)
    merge(rows("2024-01-01"), "first")
    monkeypatch.setattr(tables, "switch_version", lambda *args: None)  # stopped before the new version became current
    merge(rows("2024-02-01"), "second")
    monkeypatch.undo()
    assert tables.read_table(spark, name).count() == 1 and tables.resume_merge(spark, name, "third") is None
    assert tables.resume_merge(spark, name, "second").count() == 2
    assert tables.resume_merge(spark, name, "second").count() == 2
    merge(rows("2024-03-01"), "third")
    assert tables.resume_merge(spark, name, "second") is None and tables.read_table(spark, name).count() == 3


def _backfilled(spark, monkeypatch, wh, *payments):
    """The payments stored by a back-fill, and the months that each merge searched."""
    rows = spark.createDataFrame(payments, "payment_id string, day string").selectExpr("payment_id", "cast(day as date) as paid_date")
    models = SimpleNamespace(payments_fact=lambda stamp: rows.withColumn("loaded_at", stamp))
    merge, searched = tables.merge_into_table, []

    def noted(*args, look_in=None, **more):
        searched.append(look_in and sorted(month.month for month in look_in))
        return merge(*args, look_in=look_in, **more)

    with monkeypatch.context() as patch:
        patch.setattr(tables, "merge_into_table", noted)
        stored = refresh.backfill_payments_by_month(spark, models, wh)
    return sorted((r.payment_id, str(r.paid_date)) for r in stored.collect()), searched


def test_backfill_searches_only_months_with_payments_that_return(spark, monkeypatch):
    wh = Warehouse(job_database(spark, "returning"))
    first = [("a", "2024-01-05"), ("b", "2024-01-06"), ("c", "2024-02-01"), ("c", "2024-02-01"), ("b", "2024-04-02"), ("d", None)]
    stored, searched = _backfilled(spark, monkeypatch, wh, *first)
    assert stored == [("a", "2024-01-05"), ("b", "2024-04-02"), ("c", "2024-02-01"), ("c", "2024-02-01")]
    assert searched == [set(), set(), set(), [1]]
    stored, searched = _backfilled(spark, monkeypatch, wh, ("a", "2024-05-05"), ("e", "2024-03-01"))
    assert stored == [("a", "2024-05-05"), ("b", "2024-04-02"), ("c", "2024-02-01"), ("c", "2024-02-01")]
    assert searched == [None, None, None]  # the table held payments before


def test_backfill_refuses_a_stored_payment_that_returns_twice(spark, monkeypatch):
    wh = Warehouse(job_database(spark, "returning_twice"))
    with pytest.raises(tables.MergeError):
        _backfilled(spark, monkeypatch, wh, ("b", "2024-01-06"), ("b", "2024-03-02"), ("b", "2024-03-02"))


def test_backfill_of_payments_without_dates_stores_an_empty_table(spark, monkeypatch):
    wh = Warehouse(job_database(spark, "no_dates"))
    assert _backfilled(spark, monkeypatch, wh, ("d", None)) == ([], [])
