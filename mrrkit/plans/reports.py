"""Jobs that read the raw tables of a source folder and return one model or
report.  Each takes ``(spark, source_dir)``; the ones whose input is a stored
fact first build that fact into a new database in the session's shared
checkpoint folder, then read the stored tables back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mrrkit.operators import metrics, star
from mrrkit.plans.build import Models, StoredFacts, Warehouse, store_facts
from mrrkit.session import job_database
from mrrkit.sources.raw import load_raw


def models_of(spark: SparkSession, source_dir: str) -> Models:
    """The lazy models of one build over the raw tables in ``source_dir``."""
    return Models(load_raw(spark, source_dir))


def built(spark: SparkSession, source_dir: str, name: str, *only: str) -> tuple[Models, StoredFacts]:
    """Build the source folder's facts (all, or those named) into a new database."""
    models = models_of(spark, source_dir)
    only = only or ("payments", "mrr", "cohorts")
    return models, store_facts(spark, models, Warehouse(job_database(spark, name)), only)


# --- staging and intermediate models --------------------------------------

def stage_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged accounts: typed and cleaned, every row kept."""
    return models_of(spark, source_dir).stage_users


def stage_plans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged plan catalogue: typed and cleaned, every row kept."""
    return models_of(spark, source_dir).stage_plans


def stage_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged subscriptions: typed and cleaned, every row kept."""
    return models_of(spark, source_dir).stage_subscriptions


def stage_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged payments: typed and cleaned, every row kept."""
    return models_of(spark, source_dir).stage_payments


def stage_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged product events with metadata parsed, every row kept."""
    return models_of(spark, source_dir).stage_events


def current_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most recently updated version of each account."""
    return models_of(spark, source_dir).current_users


def subscription_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every subscription with plan and account attributes and an active flag."""
    return models_of(spark, source_dir).subscription_base


def enriched_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every payment with subscription and plan attributes, success flag, net and total."""
    return models_of(spark, source_dir).enriched_payments


def user_mrr(spark: SparkSession, source_dir: str) -> DataFrame:
    """MRR per account and month from paid payments at the plan's current list price."""
    return models_of(spark, source_dir).user_mrr


def user_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current accounts with a stable hashed surrogate key."""
    return models_of(spark, source_dir).user_dimension


def plan_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every plan row with a hashed surrogate key."""
    return models_of(spark, source_dir).plan_dimension


def date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The days that carry a payment, with their parts."""
    return models_of(spark, source_dir).date_dimension


# --- stored facts -----------------------------------------------------------

def payments_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds what it reads; the payments fact as stored."""
    return built(spark, source_dir, "payments_fact", "payments")[1].payments_fact


def mrr_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds what it reads; the MRR fact as stored."""
    return built(spark, source_dir, "mrr_fact", "mrr")[1].mrr_fact


def cohort_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds what it reads; the cohort table as stored, sorted."""
    return star.sort_cohorts(built(spark, source_dir, "cohort_activity", "mrr", "cohorts")[1].cohorts)


# --- reports over the stored facts ----------------------------------------

def mrr_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds what it reads; total MRR and paying accounts per month and current country."""
    models, facts = built(spark, source_dir, "mrr_by_country", "mrr")
    return metrics.mrr_by_country(facts.mrr_fact, models.user_dimension)


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds what it reads; paid gross and net revenue and paid count per month."""
    _, facts = built(spark, source_dir, "monthly_revenue", "payments")
    return metrics.monthly_revenue(facts.payments_fact)


def executive_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds what it reads; monthly MRR, revenue, net revenue, paying accounts and ARPU."""
    _, facts = built(spark, source_dir, "executive_kpis", "payments", "mrr")
    return metrics.executive_kpis(facts.mrr_fact, facts.payments_fact)


def revenue_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds what it reads; paid net and gross revenue per month, country and plan name."""
    models, facts = built(spark, source_dir, "revenue_by_segment", "payments")
    return metrics.revenue_by_segment(facts.payments_fact, models.user_dimension, models.plan_dimension)


def cohort_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds what it reads; the published cohort table without its activity month."""
    _, facts = built(spark, source_dir, "cohort_report", "mrr", "cohorts")
    return metrics.cohort_report(facts.cohorts)
