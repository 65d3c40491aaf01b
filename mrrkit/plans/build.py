"""Assembling the models of one build.

``Models`` holds the lazy DataFrames of every staged, intermediate and
dimension model for one set of raw tables; nothing runs until a fact is
stored or a report is read.  ``Warehouse`` names the stored tables of
one deployment, and ``store_facts`` performs the storing part of a full
build: payments fact, MRR fact, then the cohort table from the stored MRR fact.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.operators import enrich, metrics, staging, star
from mrrkit.sources import tables
from mrrkit.sources.raw import RawTables


@dataclass
class Models:
    """Every model of one build, as lazy DataFrames over ``raw``."""

    raw: RawTables

    @cached_property
    def stage_users(self) -> DataFrame:
        return staging.stage_users(self.raw.users)

    @cached_property
    def stage_plans(self) -> DataFrame:
        return staging.stage_plans(self.raw.plans)

    @cached_property
    def stage_subscriptions(self) -> DataFrame:
        return staging.stage_subscriptions(self.raw.subscriptions)

    @cached_property
    def stage_payments(self) -> DataFrame:
        return staging.stage_payments(self.raw.payments)

    @cached_property
    def stage_events(self) -> DataFrame:
        return staging.stage_events(self.raw.events)

    @cached_property
    def current_users(self) -> DataFrame:
        return enrich.current_users(self.stage_users)

    @cached_property
    def subscription_base(self) -> DataFrame:
        return enrich.subscription_base(self.stage_subscriptions, self.stage_plans, self.stage_users)

    @cached_property
    def enriched_payments(self) -> DataFrame:
        return enrich.enriched_payments(self.stage_payments, self.stage_subscriptions, self.stage_plans)

    @cached_property
    def user_mrr(self) -> DataFrame:
        return enrich.user_mrr(self.enriched_payments)

    @cached_property
    def user_dimension(self) -> DataFrame:
        return star.user_dimension(self.current_users)

    @cached_property
    def plan_dimension(self) -> DataFrame:
        return star.plan_dimension(self.stage_plans)

    @cached_property
    def date_dimension(self) -> DataFrame:
        return star.date_dimension(self.stage_payments)

    def payments_fact(self, loaded_at: Column | None = None) -> DataFrame:
        return star.payments_fact(self.enriched_payments, self.user_dimension, self.plan_dimension, loaded_at)

    def persist_enriched(self) -> DataFrame:
        """Keep the enriched payments (read by both facts and several checks)
        on the executors until ``release_enriched``; models built after this
        call read the kept copy."""
        kept = self.enriched_payments.persist(StorageLevel.MEMORY_AND_DISK)
        self.__dict__["enriched_payments"] = kept
        self.__dict__.pop("user_mrr", None)
        return kept

    def release_enriched(self) -> None:
        self.enriched_payments.unpersist()

    def mrr_fact(self, loaded_at: Column | None = None) -> DataFrame:
        return star.mrr_fact(self.user_mrr, self.user_dimension, loaded_at)


@dataclass(frozen=True)
class Warehouse:
    """The stored tables of one deployment, in one database of the catalog."""

    database: str

    @property
    def payments_fact(self) -> str:
        return f"{self.database}.payments_fact"

    @property
    def mrr_fact(self) -> str:
        return f"{self.database}.mrr_fact"

    @property
    def cohorts(self) -> str:
        return f"{self.database}.cohort_activity"


@dataclass
class StoredFacts:
    """The stored tables of a build; None for those that were not asked for."""

    payments_fact: DataFrame | None = None
    mrr_fact: DataFrame | None = None
    cohorts: DataFrame | None = None


def load_stamp(spark: SparkSession) -> Column:
    """One load time for every row of a load, fixed when the load starts."""
    return F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")


def rebuild_cohorts(spark: SparkSession, models: Models, wh: Warehouse, run: str | None = None) -> DataFrame:
    """Replace the stored cohort table from the stored MRR fact."""
    mrr = tables.read_table(spark, wh.mrr_fact)
    cohorts = star.cohort_activity(models.user_dimension, mrr)
    return tables.replace_table(spark, cohorts, wh.cohorts, run=run)


def store_facts(
    spark: SparkSession,
    models: Models,
    wh: Warehouse,
    only: tuple[str, ...] = ("payments", "mrr", "cohorts"),
    run: str | None = None,
) -> StoredFacts:
    """Full build of the facts in ``only``; existing tables are replaced.

    The cohort table is made from the stored MRR fact.  Where both facts are
    built, the enriched payments that feed them are kept for the two writes
    and released afterwards.

    A build that was stopped and starts again under the same ``run`` name goes
    on with the tables that it had not written in full.  The name stands for
    one build of one state of the raw tables; the next build takes a new one.
    """
    stamp = load_stamp(spark)
    facts = StoredFacts()
    shared = {"payments", "mrr"} <= set(only) and not (run and tables.finished_version(spark, wh.payments_fact, run))
    if shared:
        models.persist_enriched()
    try:
        if "payments" in only:
            facts.payments_fact = tables.replace_table(spark, models.payments_fact(stamp), wh.payments_fact, "paid_date", run)
        if "mrr" in only:
            facts.mrr_fact = tables.replace_table(spark, models.mrr_fact(stamp), wh.mrr_fact, "mrr_month", run)
    finally:
        if shared:
            models.release_enriched()
    if "cohorts" in only:
        facts.cohorts = rebuild_cohorts(spark, models, wh, run)
    return facts


def report_views(models: Models, facts: StoredFacts) -> dict[str, DataFrame]:
    """The five published reports over the stored facts and live dimensions."""
    return {
        "mrr_by_country": metrics.mrr_by_country(facts.mrr_fact, models.user_dimension),
        "monthly_revenue": metrics.monthly_revenue(facts.payments_fact),
        "executive_kpis": metrics.executive_kpis(facts.mrr_fact, facts.payments_fact),
        "revenue_by_segment": metrics.revenue_by_segment(
            facts.payments_fact, models.user_dimension, models.plan_dimension
        ),
        "cohort_report": metrics.cohort_report(facts.cohorts),
    }
