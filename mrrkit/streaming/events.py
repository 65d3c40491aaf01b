"""Continuous event loads: staging with re-deliveries removed, and daily
active accounts kept current as events arrive, late ones included.

Both are order-independent: a row that arrives out of order lands where it
would have landed in order, so replaying or reordering micro-batches gives
the same stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mrrkit.functions import columns as C
from mrrkit.operators import events, staging
from mrrkit.sources import tables
from mrrkit.streaming.arrivals import run_until_caught_up

STAGED_EVENT_COLUMNS = staging.STAGED_EVENTS_COLUMNS


def _stored_in_months(spark: SparkSession, table: str, months: list) -> DataFrame | None:
    if not tables.table_exists(spark, table):
        return None
    stored = tables.read_table(spark, table, keep_partition=True)
    return stored.where(F.col(tables.PART_COL).isin(months))


def merge_staged_events(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Merge one micro-batch of raw events into the staged events table.

    An event id keeps its earliest-arrived row (smallest ``updated_at``);
    rows without an id are kept once per distinct row.  An id may return with
    another event time, so its key is looked for in all stored months; this one
    look also tells the merge which of them hold rows to replace.
    """
    if batch.isEmpty():
        return
    staged = staging.stage_events(batch)
    digest = events.row_digest(staged)
    keyed = staged.select(
        "*",
        F.when(F.col("event_id") == F.lit(C.SIN_EVENT), digest).otherwise(F.col("event_id")).alias("_key"),
        F.unhex(digest).alias("_row"),
    )
    earliest = Window.partitionBy("_key").orderBy(F.col("updated_at").asc_nulls_last(), F.col("_row"))
    first = keyed.withColumn("_rank", F.row_number().over(earliest)).where(F.col("_rank") == 1)
    kept = [*STAGED_EVENT_COLUMNS, "_key"]
    if not tables.table_exists(spark, table):
        tables.merge_into_table(spark, first.select(*kept), table, ["_key"], "event_ts")
        return
    old = tables.read_table(spark, table, keep_partition=True).select(
        "_key", F.col("updated_at").alias("_old"), F.struct(tables.PART_COL).alias("_stored_in")
    )
    earlier = (
        first.select(*kept)
        .join(old, "_key", "left")
        .where(F.col("_old").isNull() | (F.col("updated_at") < F.col("_old")))
        .select(*kept, "_stored_in")  # a join puts its key first; the stored order stays
    )
    tables.merge_into_table(spark, earlier, table, ["_key"], "event_ts", stored_in="_stored_in")


def stage_events_continuously(
    spark: SparkSession, arrivals: DataFrame, table: str, checkpoint: str
) -> DataFrame:
    """Run the staging stream until it has caught up; return the stored
    staged events."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_staged_events(spark, batch, table)

    run_until_caught_up(arrivals, handle, checkpoint)
    return tables.read_table(spark, table).select(*STAGED_EVENT_COLUMNS)


def update_daily_active_users(spark: SparkSession, batch: DataFrame, seen_table: str, result_table: str) -> None:
    """Record the batch's distinct events and recompute the days it touched.

    ``seen`` holds (day, account, bytes of the row digest) of every distinct event so far;
    only the days in the batch are re-aggregated and replaced in the result.
    A batch that is replayed after a stop brings no new events, but its days
    are aggregated all the same, as the stop may have come before that.
    """
    staged = staging.stage_events(batch)
    rows = staged.select(
        F.to_date("event_ts").alias("day"), "user_id", F.unhex(events.row_digest(staged)).alias("_digest")
    ).distinct()
    days = [r[0] for r in staged.select(F.to_date("event_ts")).distinct().collect()]
    if not days:
        return
    stored = _stored_in_months(spark, seen_table, sorted({d.replace(day=1) for d in days}))
    if stored is not None:
        rows = rows.join(stored.select("_digest"), "_digest", "left_anti")
    tables.merge_into_table(spark, rows, seen_table, ["_digest"], "day")
    seen = tables.read_table(spark, seen_table, keep_partition=True).where(
        F.col(tables.PART_COL).isin(sorted({d.replace(day=1) for d in days})) & F.col("day").isin(days)
    )
    fresh = seen.groupBy("day").agg(
        F.count_distinct("user_id").alias("active_users"), F.count(F.lit(1)).alias("events")
    )
    tables.merge_into_table(spark, fresh, result_table, ["day"], "day")


def daily_active_users_continuously(
    spark: SparkSession, arrivals: DataFrame, seen_table: str, result_table: str, checkpoint: str
) -> DataFrame:
    def handle(batch: DataFrame, batch_id: int) -> None:
        update_daily_active_users(spark, batch, seen_table, result_table)

    run_until_caught_up(arrivals, handle, checkpoint)
    return tables.read_table(spark, result_table).select("day", "active_users", "events")
