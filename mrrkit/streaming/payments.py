"""Continuous payment loads: the latest version of every payment kept in a
stored table, and monthly paid revenue kept current from it.

Each micro-batch keeps, per payment, its newest row; a stored row is replaced
only by a strictly newer one, so late or replayed rows never overwrite newer
data.  The monthly revenue table is recomputed only for the months the batch
touched (a payment's old month and its new one) and rewritten whole, as it
holds one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.functions import columns as C
from mrrkit.operators import enrich, staging
from mrrkit.session import computed_once
from mrrkit.sources import tables
from mrrkit.streaming.arrivals import run_until_caught_up

PAYMENT_COLUMNS = staging.STAGED_PAYMENTS_COLUMNS


def newer_payments(spark: SparkSession, batch: DataFrame, table: str) -> DataFrame:
    """The batch's newest row per payment that is newer than the stored one."""
    latest = enrich.latest_payments(staging.stage_payments(batch))
    if not tables.table_exists(spark, table):
        return latest
    stored = tables.read_table(spark, table).select("payment_id", F.col("updated_at").alias("_old"))
    return (
        latest.join(stored, "payment_id", "left")
        .where(F.col("_old").isNull() | (F.col("updated_at") > F.col("_old")))
        .drop("_old")
    )


def monthly_paid_revenue(payments: DataFrame) -> DataFrame:
    """PAID rows per month of ``paid_date`` (NULL month included): count,
    amount less discount plus tax, and amount less discount."""
    paid = payments.where(F.col("payment_status") == F.lit(C.PAID))
    return paid.groupBy(C.month_start("paid_date").alias("month")).agg(
        F.count(F.lit(1)).alias("paid_payments"),
        C.sum_money(C.total_amount("amount_usd", "discount_usd", "tax_usd")).alias("revenue_usd"),
        C.sum_money(C.net_amount("amount_usd", "discount_usd")).alias("net_revenue_usd"),
    )


def _touched_months(spark: SparkSession, newer: DataFrame, table: str) -> DataFrame:
    """Months a merge of ``newer`` changes: its rows' months and the months
    where its payments are stored now (a payment's date may move)."""
    months = newer.select(C.month_start("paid_date").alias("month"))
    if tables.table_exists(spark, table):
        stored = tables.read_table(spark, table).join(newer.select("payment_id"), "payment_id", "left_semi")
        months = months.union(stored.select(C.month_start("paid_date").alias("month")))
    return months.distinct()


def merge_payment_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, table: str, revenue_table: str | None = None
) -> None:
    """Merge one micro-batch into the payments table (and the revenue table).

    The months that the batch changes are noted before the merge: a batch that
    is replayed, because it was stopped between the two tables, finds nothing
    newer any more but still refreshes those months.
    """
    newer = computed_once(newer_payments(spark, batch, table), "newer-payments")
    noted = f"{revenue_table}_changed_months"
    if revenue_table is not None:
        months = _touched_months(spark, newer, table).select(F.lit(batch_id).cast("long").alias("batch_id"), "month")
        months.write.format("parquet").mode("append").saveAsTable(noted)
        spark.catalog.refreshTable(noted)  # a micro-batch writes in a session of its own
    if not newer.isEmpty() or not tables.table_exists(spark, table):
        tables.merge_into_table(spark, newer, table, ["payment_id"], "paid_date")
    if revenue_table is not None:
        refresh_revenue(spark, table, revenue_table, spark.table(noted).where(F.col("batch_id") == batch_id).select("month"))


def refresh_revenue(spark: SparkSession, table: str, revenue_table: str, months: DataFrame) -> None:
    """Recompute monthly revenue for ``months`` (all when there is none yet)
    from the stored payments and rewrite the small revenue table."""
    if not tables.table_exists(spark, revenue_table):
        tables.replace_table(spark, monthly_paid_revenue(tables.read_table(spark, table)), revenue_table)
        return
    touched = {r[0] for r in months.distinct().collect()}
    payments = tables.read_table(spark, table, keep_partition=True).where(tables.in_months(touched))
    old = tables.read_table(spark, revenue_table).where(~tables.in_months(touched, "month"))
    tables.replace_table(spark, old.unionByName(monthly_paid_revenue(payments)), revenue_table)


def payments_continuously(
    spark: SparkSession, arrivals: DataFrame, table: str, checkpoint: str, revenue_table: str | None = None
) -> DataFrame:
    """Run the payment stream until it has caught up; return the stored
    latest payments."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_payment_batch(spark, batch, batch_id, table, revenue_table)

    run_until_caught_up(arrivals, handle, checkpoint)
    return tables.read_table(spark, table).select(*PAYMENT_COLUMNS)
