"""Product-event analytics: daily active accounts, sessions and page views.

Events are the largest table and re-deliveries repeat rows exactly, so each
report first reduces the staged rows to one per distinct row.  Rather than
shuffling whole rows (metadata can be kilobytes), a row is represented by a
SHA-256 digest of all its columns, and only the digest and the few columns a
report needs are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mrrkit.functions import columns as C


def row_digest(df: DataFrame) -> F.Column:
    """SHA-256 of every column of a row (variants as JSON text, times to the
    microsecond) as hexadecimal text; equal rows, and only equal rows in
    practice, share a digest."""

    def part(f: T.StructField) -> F.Column:
        if isinstance(f.dataType, T.VariantType):
            return F.to_json(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.TimestampType | T.TimestampNTZType):
            return F.col(f.name).cast("string").alias(f.name)
        return F.col(f.name)

    parts = [part(f) for f in df.schema.fields]
    return F.sha2(F.to_json(F.struct(*parts)), 256)


def distinct_events(stage_events: DataFrame, *cols: str) -> DataFrame:
    """One row per distinct staged event, carrying ``cols`` and the digest's bytes."""
    return stage_events.select(*cols, F.unhex(row_digest(stage_events)).alias("_row")).distinct()


def daily_active_users(stage_events: DataFrame) -> DataFrame:
    """Distinct accounts and distinct events per day of ``event_ts``."""
    rows = distinct_events(stage_events, "event_ts", "user_id")
    return rows.groupBy(F.to_date("event_ts").alias("day")).agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count(F.lit(1)).alias("events"),
    )


def session_summary(stage_events: DataFrame) -> DataFrame:
    """One row per session: accounts, smallest account id, events, first and
    last time and whole seconds between them."""
    rows = distinct_events(
        stage_events.where(F.col("session_id") != F.lit(C.SIN_SESSION)), "session_id", "user_id", "event_ts"
    )
    return (
        rows.groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.count_distinct("user_id").alias("accounts"),
            F.count(F.lit(1)).alias("events"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
        .select(
            "session_id", "user_id", "accounts", "events", "first_ts", "last_ts",
            F.expr("timestampdiff(SECOND, first_ts, last_ts)").cast("bigint").alias("duration_seconds"),
        )
    )


def page_views_by_month(stage_events: DataFrame) -> DataFrame:
    """Page views and distinct viewers per month and cleaned page."""
    rows = distinct_events(
        stage_events.where(F.col("event_name") == F.lit("PAGE_VIEW")), "event_ts", "page", "user_id"
    )
    return rows.groupBy(C.month_start("event_ts").alias("month"), "page").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("viewers")
    )


def pricing_funnel(stage_events: DataFrame) -> DataFrame:
    """Per month, accounts that saw the pricing page, those that then reached
    the checkout and those that after it changed their plan, all within 30 days.

    For each look at the pricing page the next checkout after it and the next
    plan change after that are enough; both are carried backwards in time by
    one sorted window.  Windows span an account and 31 days plus the 31 that
    follow, so an account with very many events is spread over many tasks.
    """
    page = F.substring_index("page", "?", 1)
    steps = (
        stage_events.where(F.col("user_id").isNotNull())
        .select(
            "user_id", "event_ts",
            (page == F.lit("/PRICING")).alias("pricing"),
            (page == F.lit("/CHECKOUT")).alias("checkout"),
            (F.col("event_name") == F.lit("PLAN_CHANGED")).alias("changed"),
        )
        .where("pricing or checkout or changed")
        .groupBy("user_id", "event_ts")
        .agg(*[F.max(step).alias(step) for step in ("pricing", "checkout", "changed")])
    )
    span = F.floor(F.datediff(F.to_date("event_ts"), F.lit("1970-01-01").cast("date")) / 31)
    # A later step also serves the span before its own, where it is no look at the pricing page.
    spans = steps.withColumn("span", span).select(
        "*", F.explode(F.expr("if(checkout or changed, array(0, 1), array(0))")).alias("back")
    ).select("user_id", "event_ts", (F.col("span") - F.col("back")).alias("span"),
             (F.col("pricing") & (F.col("back") == 0)).alias("pricing"), "checkout", "changed")
    later = (
        Window.partitionBy("user_id", "span").orderBy(F.col("event_ts").desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    next_change = F.last(F.when(F.col("changed"), F.col("event_ts")), ignorenulls=True).over(later)
    next_checkout = F.last(F.when(F.col("checkout"), F.struct("event_ts", "next_change")), ignorenulls=True).over(later)
    in_time = lambda ts: F.coalesce(ts - F.col("event_ts") <= F.expr("interval 30 days"), F.lit(False))
    looks = spans.withColumn("next_change", next_change).withColumn("next_checkout", next_checkout).where("pricing")
    return (
        looks.groupBy(C.month_start("event_ts").alias("month"), "user_id")
        .agg(
            F.max(in_time(F.col("next_checkout.event_ts"))).alias("reached"),
            F.max(in_time(F.col("next_checkout.next_change"))).alias("changed"),
        )
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("viewers"),
            F.count_if("reached").cast("bigint").alias("reached_checkout"),
            F.count_if("changed").cast("bigint").alias("changed_plan"),
        )
        .withColumn("conversion_rate", F.col("changed_plan") / F.col("viewers"))
    )
