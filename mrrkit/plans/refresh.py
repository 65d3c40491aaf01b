"""Production loads: the checked full refresh and the incremental loads of
both facts.

A full refresh first makes sure that every raw value converts to its staged
type, then stages everything, writes new versions of both facts and the cohort
table, runs the 50 declared checks on them and only then, unless the quality
gate stops it, makes them current and publishes the report views.  An incremental load reads the stored high-water mark, builds
only the rows after it and merges them by key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.operators import enrich, privacy, quality, star
from mrrkit.plans.build import Models, StoredFacts, Warehouse, load_stamp, rebuild_cohorts, report_views
from mrrkit.sources import tables

PAYMENT_KEYS = ["payment_id"]
MRR_KEYS = ["user_id", "mrr_month"]
REPORT_NAMES = ["mrr_by_country", "monthly_revenue", "executive_kpis", "revenue_by_segment", "cohort_report"]


class QualityGateError(RuntimeError):
    """A declared check failed and the gate stopped the refresh before loading.
    ``report`` holds the check results."""

    def __init__(self, report: DataFrame, failed: int):
        super().__init__(f"{failed} declared checks failed; nothing was loaded")
        self.report = report


def publish_reports(spark: SparkSession, models: Models, wh: Warehouse) -> dict[str, DataFrame]:
    """Publish the five reports as views over the stored facts and the live
    dimensions; no report rows are stored."""
    facts = StoredFacts(
        payments_fact=tables.read_table(spark, wh.payments_fact),
        mrr_fact=tables.read_table(spark, wh.mrr_fact),
        cohorts=tables.read_table(spark, wh.cohorts),
    )
    views = report_views(models, facts)
    for name, df in views.items():
        tables.publish_view(df, name)
    return views


def full_refresh(spark: SparkSession, models: Models, wh: Warehouse, gate: bool = True) -> DataFrame:
    """The production build; returns the quality report.

    Raises ``ConformanceError``, with all columns concerned, if any raw value
    cannot convert to its staged type; nothing is stored then.

    With ``gate`` on and any check failing, raises ``QualityGateError``
    (carrying the report) before anything is stored.  Otherwise replaces
    both facts, rebuilds the cohort table and publishes the report views.
    """
    quality.assert_conforms(quality.raw_schema_conformance(models.raw.named()))
    stamp = load_stamp(spark)
    drafts: dict[str, str] = {}
    read = lambda name: spark.table(drafts[name]).drop(tables.PART_COL)
    models.persist_enriched()
    try:
        drafts[wh.payments_fact] = tables.write_version(spark, models.payments_fact(stamp), wh.payments_fact, "paid_date")
        drafts[wh.mrr_fact] = tables.write_version(spark, models.mrr_fact(stamp), wh.mrr_fact, "mrr_month")
        cohorts = star.cohort_activity(models.user_dimension, read(wh.mrr_fact))
        drafts[wh.cohorts] = tables.write_version(spark, cohorts, wh.cohorts)
        draft = StoredFacts(read(wh.payments_fact), read(wh.mrr_fact), read(wh.cohorts))
        checked = quality.check_tables(models, draft, report_views(models, draft))
        rows = quality.quality_report(spark, checked).collect()
    finally:
        models.release_enriched()
    report = spark.createDataFrame(rows, "table_name string, column_name string, check_name string, failures bigint")
    failed = sum(1 for r in rows if r["failures"] > 0)
    if gate and failed:
        for version in drafts.values():
            tables.discard_version(spark, version)
        raise QualityGateError(report, failed)
    for name, version in drafts.items():
        tables.switch_version(spark, name, version)
    publish_reports(spark, models, wh)
    return report


def load_staged_tables(spark: SparkSession, models: Models, database: str) -> dict[str, DataFrame]:
    """Store the five staged tables, all or none: raises ``ConformanceError``
    before anything is stored if any raw value cannot convert."""
    quality.assert_conforms(quality.raw_schema_conformance(models.raw.named()))
    names = [name.replace("raw_", "stage_") for name in models.raw.named()]
    return {name: tables.replace_table(spark, getattr(models, name), f"{database}.{name}") for name in names}


def payments_batch_after(models: Models, mark: dt.date | None, stamp: Column) -> DataFrame:
    """Payments fact rows dated strictly after ``mark``; none when there is no mark."""
    fact = models.payments_fact(stamp)
    if mark is None:
        return fact.where(F.lit(False))
    return fact.where(F.col("paid_date") > F.lit(mark))


def mrr_batch_after(models: Models, mark: dt.date | None, stamp: Column) -> DataFrame:
    """MRR fact rows for months strictly after ``mark``; none when there is no mark.

    The month test is applied to ``paid_date`` before the aggregation, as a
    range the Parquet scan can skip on: a month after ``mark`` is a paid date
    on or after the first day of the next month.
    """
    if mark is None:
        return models.mrr_fact(stamp).where(F.lit(False))
    after = models.enriched_payments.where(F.col("paid_date") >= F.add_months(F.lit(mark), 1))
    return star.mrr_fact(enrich.user_mrr(after), models.user_dimension, stamp)


def load_payments_incremental(spark: SparkSession, models: Models, wh: Warehouse, run: str | None = None) -> DataFrame:
    """Merge the payments fact rows after the stored high-water day.

    Without a stored table this is the first load and stores everything.
    Late rows, more rows for the last stored day and status changes of
    stored payments are not loaded (see ``load_payments_lookback``).
    """
    stamp = load_stamp(spark)
    if not tables.table_exists(spark, wh.payments_fact):
        return tables.replace_table(spark, models.payments_fact(stamp), wh.payments_fact, month_col="paid_date", run=run)
    if run and (resumed := tables.resume_merge(spark, wh.payments_fact, run)) is not None:
        return resumed
    mark = tables.high_water_mark(spark, wh.payments_fact, "paid_date")
    batch = payments_batch_after(models, mark, stamp)
    return tables.merge_into_table(spark, batch, wh.payments_fact, PAYMENT_KEYS, "paid_date", run=run)


def load_mrr_incremental(spark: SparkSession, models: Models, wh: Warehouse, run: str | None = None) -> DataFrame:
    """Merge the MRR fact rows for months after the stored latest month.
    A month already stored keeps its first, possibly partial, value."""
    stamp = load_stamp(spark)
    if not tables.table_exists(spark, wh.mrr_fact):
        return tables.replace_table(spark, models.mrr_fact(stamp), wh.mrr_fact, month_col="mrr_month", run=run)
    if run and (resumed := tables.resume_merge(spark, wh.mrr_fact, run)) is not None:
        return resumed
    mark = tables.high_water_mark(spark, wh.mrr_fact, "mrr_month")
    batch = mrr_batch_after(models, mark, stamp)
    return tables.merge_into_table(spark, batch, wh.mrr_fact, MRR_KEYS, "mrr_month", run=run)


def incremental_refresh(spark: SparkSession, models: Models, wh: Warehouse, run: str | None = None) -> None:
    """The incremental run: both facts, then the cohort table from the stored MRR fact.

    A run that was stopped and starts again under the same ``run`` name, over
    the same raw tables, makes current what it had written in full and goes on
    from there.  Tables that another load has changed since are loaded anew.
    """
    load_payments_incremental(spark, models, wh, run)
    load_mrr_incremental(spark, models, wh, run)
    rebuild_cohorts(spark, models, wh, run and f"{run} over {tables.current_version(spark, wh.mrr_fact)}")


def latest_payment_versions(models: Models) -> DataFrame:
    """Staged payments reduced to the latest version of each payment."""
    return enrich.latest_payments(models.stage_payments)


def payments_fact_from(models: Models, staged_payments: DataFrame, stamp: Column) -> DataFrame:
    """Payments fact rows built from a chosen set of staged payment rows."""
    enriched = enrich.enriched_payments(staged_payments, models.stage_subscriptions, models.stage_plans)
    return star.payments_fact(enriched, models.user_dimension, models.plan_dimension, stamp)


def load_payments_lookback(
    spark: SparkSession, models: Models, wh: Warehouse, days: int = 30
) -> DataFrame:
    """Incremental payments load that also reloads the last ``days`` days
    before the mark, built from the latest version of each payment, so late
    rows and status changes inside the window are caught."""
    stamp = load_stamp(spark)
    if not tables.table_exists(spark, wh.payments_fact):
        return tables.replace_table(spark, models.payments_fact(stamp), wh.payments_fact, month_col="paid_date")
    mark = tables.high_water_mark(spark, wh.payments_fact, "paid_date")
    if mark is None:
        batch = models.payments_fact(stamp).where(F.lit(False))
    else:
        since = mark - dt.timedelta(days=days)
        latest = latest_payment_versions(models).where(F.col("paid_date") > F.lit(since))
        batch = payments_fact_from(models, latest, stamp).distinct()
    return tables.merge_into_table(spark, batch, wh.payments_fact, PAYMENT_KEYS, "paid_date")


def upsert_payments_changed_since(
    spark: SparkSession, models: Models, wh: Warehouse, since: str
) -> DataFrame:
    """Merge, with no date filter, every payment whose latest version changed
    at or after ``since``, built from that version only."""
    stamp = load_stamp(spark)
    changed = latest_payment_versions(models).where(F.col("updated_at") >= F.lit(since).cast("timestamp_ntz"))
    batch = payments_fact_from(models, changed, stamp).distinct()
    return tables.merge_into_table(spark, batch, wh.payments_fact, PAYMENT_KEYS, "paid_date")


def upsert_mrr_from_month(spark: SparkSession, models: Models, wh: Warehouse, first_month: str) -> DataFrame:
    """Merge the MRR fact rows of ``first_month`` and later by (user_id, mrr_month)."""
    stamp = load_stamp(spark)
    start = F.lit(first_month).cast("date")
    after = models.enriched_payments.where(F.col("paid_date") >= start)
    batch = star.mrr_fact(enrich.user_mrr(after), models.user_dimension, stamp)
    return tables.merge_into_table(spark, batch, wh.mrr_fact, MRR_KEYS, "mrr_month")


def months_of_returning_payments(payments: DataFrame) -> dict[dt.date, set[dt.date]]:
    """For the months of a month-partitioned table that hold payments which an
    earlier month holds too: these earlier months."""
    months = payments.groupBy(*PAYMENT_KEYS).agg(F.collect_set(tables.PART_COL).alias("months")).where(F.size("months") > 1)
    pairs = (
        months.select("months", F.explode("months").alias("month"))
        .select("month", F.explode("months").alias("earlier"))
        .where(F.col("earlier") < F.col("month"))
        .distinct()
    )
    found: dict[dt.date, set[dt.date]] = {}
    for month, earlier in pairs.collect():
        found.setdefault(month, set()).add(earlier)
    return found


def backfill_payments_by_month(spark: SparkSession, models: Models, wh: Warehouse) -> DataFrame:
    """Load the payments fact month by month in calendar order through the
    incremental path: each month's load sees payments up to its last day and
    merges the rows after the stored high-water day.

    The full fact is built once, by month, so each monthly load reads only
    the months after the stored mark.  It also tells which payments return in
    a later month: a table that starts empty is searched for these only.
    """
    returning = None
    draft = tables.write_version(spark, models.payments_fact(F.lit(None).cast("timestamp")), wh.payments_fact, "paid_date")
    full = spark.table(draft)
    months = [month for month in tables.month_folders(full) if month]
    month, last = min(months, default=None), max(months, default=None)
    if month is None:
        tables.replace_table(spark, full.where(F.lit(False)).drop(tables.PART_COL), wh.payments_fact, month_col="paid_date")
    elif not tables.table_exists(spark, wh.payments_fact):
        returning = months_of_returning_payments(full)
    while month and month <= last:
        stamp = load_stamp(spark)
        mark = tables.high_water_mark(spark, wh.payments_fact, "paid_date")
        upto = full.where(F.col(tables.PART_COL) <= F.lit(month))
        if mark:
            upto = upto.where((F.col(tables.PART_COL) >= F.lit(mark.replace(day=1))) & (F.col("paid_date") > F.lit(mark)))
        elif tables.table_exists(spark, wh.payments_fact):
            upto = upto.where(F.lit(False))
        batch = upto.drop(tables.PART_COL).withColumn("loaded_at", stamp)
        look_in = None if returning is None else returning.get(month, set())
        tables.merge_into_table(spark, batch, wh.payments_fact, PAYMENT_KEYS, "paid_date", look_in=look_in)
        month = (month + dt.timedelta(days=32)).replace(day=1)
    tables.discard_version(spark, draft)
    return tables.read_table(spark, wh.payments_fact)


def reconcile_mrr(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Where a stored MRR fact drifted from a fresh build: keys present on one
    side only or with different values; NULL key parts match nothing."""
    s = stored.select("user_id", "mrr_month", F.col("mrr_net_usd").alias("stored_mrr_usd"), F.lit(True).alias("_s"))
    f = fresh.select(
        F.col("user_id").alias("f_user_id"), F.col("mrr_month").alias("f_mrr_month"),
        F.col("mrr_net_usd").alias("fresh_mrr_usd"), F.lit(True).alias("_f"),
    )
    cond = (F.col("user_id") == F.col("f_user_id")) & (F.col("mrr_month") == F.col("f_mrr_month"))
    j = s.join(f, cond, "full")
    money = "decimal(38,2)"
    return j.where(
        F.col("_s").isNull() | F.col("_f").isNull() | ~F.col("stored_mrr_usd").eqNullSafe(F.col("fresh_mrr_usd"))
    ).select(
        F.coalesce("user_id", "f_user_id").alias("user_id"),
        F.coalesce("mrr_month", "f_mrr_month").alias("mrr_month"),
        F.col("stored_mrr_usd").cast(money).alias("stored_mrr_usd"),
        F.col("fresh_mrr_usd").cast(money).alias("fresh_mrr_usd"),
        (F.coalesce("fresh_mrr_usd", F.lit(0)) - F.coalesce("stored_mrr_usd", F.lit(0))).cast(money).alias("difference"),
    )


def purge_inactive_accounts(spark: SparkSession, accounts: str, active: DataFrame) -> DataFrame:
    """Anonymize the accounts that are not in ``active`` in a stored table and
    empty its former versions, so no stored copy keeps what was removed.  A run
    that was stopped can simply run again."""
    cleaned = privacy.anonymize_inactive(tables.read_table(spark, accounts), active)
    stored = tables.replace_table(spark, cleaned, accounts)
    tables.empty_former_versions(spark, accounts)
    return stored
