"""Jobs around stored tables: checked full refresh, incremental loads, merges,
back-fills, restarts and the data-quality reports.  Each takes
``(spark, source_dir)`` and stores its tables in a new database in the
session's shared checkpoint folder.

Incremental jobs replay two loads: a first one that ran at ``REPLAY_CUTOFF``
and saw only the raw rows updated before it (snapshot A), and a second one
over all rows (snapshot B).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.operators import privacy, quality, star
from mrrkit.plans import refresh
from mrrkit.plans.build import Models, Warehouse, rebuild_cohorts, report_views, store_facts
from mrrkit.plans.reports import built, models_of
from mrrkit.session import job_database
from mrrkit.sources import tables
from mrrkit.sources.raw import as_of, load_raw

REPLAY_CUTOFF = "2025-06-15 00:00:00"
REPLAY_FIRST_MONTH = "2025-06-01"
RETENTION_START = dt.date(2024, 1, 1)  # accounts without activity since then are anonymized


def _drop_stamp(df: DataFrame) -> DataFrame:
    return df.drop("loaded_at")


def snapshots(spark: SparkSession, source_dir: str) -> tuple[Models, Models]:
    raw = load_raw(spark, source_dir)
    return Models(as_of(raw, REPLAY_CUTOFF)), Models(raw)


def first_run(spark: SparkSession, source_dir: str, name: str) -> tuple[Models, Models, Warehouse]:
    """Store the full facts of snapshot A; return both snapshots' models."""
    a, b = snapshots(spark, source_dir)
    wh = Warehouse(job_database(spark, name))
    store_facts(spark, a, wh)
    return a, b, wh


# --- checked full refresh and quality reports ------------------------------

def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The production build with the quality gate on; returns the check
    report whether or not the gate stopped the load."""
    models = models_of(spark, source_dir)
    wh = Warehouse(job_database(spark, "full_refresh"))
    try:
        return refresh.full_refresh(spark, models, wh, gate=True)
    except refresh.QualityGateError as stopped:
        return stopped.report


def _checked_tables(spark: SparkSession, source_dir: str, name: str) -> dict[str, DataFrame]:
    models, facts = built(spark, source_dir, name)
    return quality.check_tables(models, facts, report_views(models, facts))


def not_null_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows failing each of the 35 declared not-null checks after a full build."""
    return quality.not_null_failures(_checked_tables(spark, source_dir, "not_null_failures"))


def duplicate_key_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values repeated in each of the 12 declared unique columns after a full build."""
    return quality.duplicate_key_failures(_checked_tables(spark, source_dir, "duplicate_key_failures"))


def unaccepted_value_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values outside the three declared accepted-value lists, with their counts."""
    m = models_of(spark, source_dir)
    staged = {"stage_plans": m.stage_plans, "stage_subscriptions": m.stage_subscriptions,
              "stage_payments": m.stage_payments}
    return quality.unaccepted_value_failures(staged)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per declared check (50) with its number of failures after a full build."""
    return quality.quality_report(spark, _checked_tables(spark, source_dir, "quality_report"))


def orphan_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscription rows whose account is NULL or unknown."""
    m = models_of(spark, source_dir)
    return quality.orphan_subscriptions(m.stage_subscriptions, m.stage_users)


def referential_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows with NULL or dangling references, per reference between staged tables."""
    m = models_of(spark, source_dir)
    staged = {
        "stage_users": m.stage_users, "stage_plans": m.stage_plans, "stage_subscriptions": m.stage_subscriptions,
        "stage_payments": m.stage_payments, "stage_events": m.stage_events,
    }
    return quality.referential_integrity_report(staged)


def payment_user_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments charged to an account other than their subscription's owner."""
    m = models_of(spark, source_dir)
    return quality.payment_user_mismatch(m.stage_payments, m.stage_subscriptions)


def quarantine_invalid_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write clean staged payments and quarantined rows with reasons to two
    tables; return the quarantine as stored."""
    m = models_of(spark, source_dir)
    database = job_database(spark, "quarantine_invalid_payments")
    clean, quarantine = quality.split_payments(m.stage_payments)
    tables.replace_table(spark, clean, f"{database}.payments_clean", month_col="paid_date")
    return tables.replace_table(spark, quarantine, f"{database}.payments_quarantine", month_col="paid_date")


def raw_schema_conformance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw column: rows, NULLs and values that would not convert to the staged type."""
    return quality.raw_schema_conformance(load_raw(spark, source_dir).named())


def strict_staging_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the five staged tables, or none if a raw value cannot convert;
    per raw table its rows, unconvertible values and the rows stored."""
    models = models_of(spark, source_dir)
    report = quality.raw_schema_conformance(models.raw.named())
    try:
        stored = refresh.load_staged_tables(spark, models, job_database(spark, "strict_staging_load"))
    except quality.ConformanceError:
        stored = {}
    bad = {r[0]: r[1] for r in report.groupBy("table_name").agg(F.sum("unconvertible_count")).collect()}
    rows = [
        (name, raw.count(), bad[name], stored[staged].count() if (staged := name.replace("raw_", "stage_")) in stored else 0)
        for name, raw in models.raw.named().items()
    ]
    return spark.createDataFrame(rows, "table_name string, raw_rows bigint, unconvertible_values bigint, stored_rows bigint")


# --- incremental loads -------------------------------------------------------

def incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run 1 on snapshot A, run 2 incrementally on B; the payments fact after run 2."""
    _, b, wh = first_run(spark, source_dir, "incremental_refresh")
    refresh.incremental_refresh(spark, b, wh)
    return _drop_stamp(tables.read_table(spark, wh.payments_fact))


def incremental_mrr_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run 1 on snapshot A, run 2 incrementally on B; the MRR fact after run 2."""
    _, b, wh = first_run(spark, source_dir, "incremental_mrr_refresh")
    refresh.incremental_refresh(spark, b, wh)
    return _drop_stamp(tables.read_table(spark, wh.mrr_fact))


def payments_after_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The incremental filter alone: payments fact rows after the stored high-water day."""
    _, b, wh = first_run(spark, source_dir, "payments_after_mark")
    mark = tables.high_water_mark(spark, wh.payments_fact, "paid_date")
    return _drop_stamp(refresh.payments_batch_after(b, mark, F.current_timestamp()))


def mrr_after_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The incremental filter alone: MRR fact rows for months after the stored latest month."""
    _, b, wh = first_run(spark, source_dir, "mrr_after_mark")
    mark = tables.high_water_mark(spark, wh.mrr_fact, "mrr_month")
    return _drop_stamp(refresh.mrr_batch_after(b, mark, F.current_timestamp()))


def fact_high_water_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The marks an incremental run starts from: latest paid day and latest MRR month stored."""
    models = models_of(spark, source_dir)
    wh = Warehouse(job_database(spark, "fact_high_water_marks"))
    store_facts(spark, models, wh)
    rows = [
        ("payments", tables.high_water_mark(spark, wh.payments_fact, "paid_date")),
        ("mrr", tables.high_water_mark(spark, wh.mrr_fact, "mrr_month")),
    ]
    return spark.createDataFrame(rows, "fact_name string, high_water_mark date")


def upsert_payments_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge by payment id, with no date filter, every payment changed since the first load."""
    _, b, wh = first_run(spark, source_dir, "upsert_payments_by_key")
    return _drop_stamp(refresh.upsert_payments_changed_since(spark, b, wh, REPLAY_CUTOFF))


def upsert_mrr_by_user_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the MRR fact rows from the first load's month on, by account and month."""
    _, b, wh = first_run(spark, source_dir, "upsert_mrr_by_user_month")
    return _drop_stamp(refresh.upsert_mrr_from_month(spark, b, wh, REPLAY_FIRST_MONTH))


def lookback_reload_late_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incremental payments load that also reloads the 30 days before the mark."""
    _, b, wh = first_run(spark, source_dir, "lookback_reload_late_payments")
    return _drop_stamp(refresh.load_payments_lookback(spark, b, wh, days=30))


def sync_fact_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge a batch that drops ``tax_usd`` and adds ``refund_flag``; the
    stored table follows the batch's columns."""
    _, b, wh = first_run(spark, source_dir, "sync_fact_schema")
    mark = tables.high_water_mark(spark, wh.payments_fact, "paid_date")
    stamp = F.current_timestamp()
    batch = (
        refresh.payments_batch_after(b, mark, stamp)
        .drop("tax_usd")
        .withColumn("refund_flag", F.coalesce(F.col("payment_status") == F.lit("REFUNDED"), F.lit(False)))
    )
    cols = [c for c in batch.columns if c not in ("loaded_at", "refund_flag")] + ["refund_flag", "loaded_at"]
    merged = tables.merge_into_table(spark, batch.select(*cols), wh.payments_fact, refresh.PAYMENT_KEYS, "paid_date")
    return _drop_stamp(merged)


def backfill_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the payments fact month by month in calendar order through the incremental path."""
    models = models_of(spark, source_dir)
    wh = Warehouse(job_database(spark, "backfill_by_month"))
    return _drop_stamp(refresh.backfill_payments_by_month(spark, models, wh))


def read_reports_without_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts stored from A are read by the five reports with the accounts and
    plans of B; nothing is rebuilt.  Returns the revenue by segment."""
    _, b, wh = first_run(spark, source_dir, "read_reports_without_rebuild")
    return refresh.publish_reports(spark, b, wh)["revenue_by_segment"]


def reconcile_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the incrementally loaded MRR fact drifted from a full rebuild of the same data."""
    _, b, wh = first_run(spark, source_dir, "reconcile_facts")
    refresh.incremental_refresh(spark, b, wh)
    return refresh.reconcile_mrr(tables.read_table(spark, wh.mrr_fact), b.mrr_fact())


def rebuild_cohort_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full build (which writes the cohort table), then the cohort table is
    replaced once more from the stored MRR fact; read back."""
    models = models_of(spark, source_dir)
    wh = Warehouse(job_database(spark, "rebuild_cohort_table"))
    store_facts(spark, models, wh)
    rebuild_cohorts(spark, models, wh)
    return star.sort_cohorts(tables.read_table(spark, wh.cohorts))


def publish_report_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full build, then the five report views published by name; returns the
    number of rows each name returns."""
    models = models_of(spark, source_dir)
    wh = Warehouse(job_database(spark, "publish_report_views"))
    store_facts(spark, models, wh)
    refresh.publish_reports(spark, models, wh)
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("view_name"), "row_count")
        for name in refresh.REPORT_NAMES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def anonymize_inactive_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the staged accounts, then take names and email addresses of those
    inactive since the start of 2024 out of the table and its former versions."""
    m = models_of(spark, source_dir)
    accounts = f"{job_database(spark, 'anonymize_inactive_accounts')}.accounts"
    tables.replace_table(spark, m.stage_users, accounts)
    active = privacy.active_accounts(m.stage_users, m.stage_subscriptions, m.stage_payments, m.stage_events, RETENTION_START)
    return refresh.purge_inactive_accounts(spark, accounts, active)
