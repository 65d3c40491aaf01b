"""Data checks: the declared not-null, unique and accepted-values rules, and
reports built on them.

Each check family runs as few passes as it can: all not-null columns of a
table are counted in one aggregation, each unique column in one grouped
count, each accepted-values column in one grouped count.  Only the small
per-check counts ever come back to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# The declared checks: (table, column) for not-null and unique, and the
# accepted lists, in declaration order.
NOT_NULL_CHECKS = [
    ("stage_users", "user_id"), ("stage_users", "email"),
    ("stage_plans", "plan_id"),
    ("stage_subscriptions", "subscription_id"), ("stage_subscriptions", "user_id"),
    ("stage_subscriptions", "plan_id"),
    ("stage_payments", "payment_id"), ("stage_payments", "paid_date"),
    ("stage_events", "event_id"), ("stage_events", "user_id"), ("stage_events", "event_ts"),
    ("current_users", "user_id"),
    ("subscription_base", "subscription_id"), ("subscription_base", "user_id"), ("subscription_base", "plan_id"),
    ("enriched_payments", "payment_id"), ("enriched_payments", "user_id"),
    ("enriched_payments", "subscription_id"), ("enriched_payments", "paid_date"),
    ("user_mrr", "mrr_month"), ("user_mrr", "user_id"),
    ("user_dimension", "user_sk"),
    ("plan_dimension", "plan_sk"),
    ("date_dimension", "date_day"),
    ("payments_fact", "payment_id"), ("payments_fact", "user_sk"), ("payments_fact", "plan_sk"),
    ("mrr_fact", "user_sk"), ("mrr_fact", "mrr_month"),
    ("cohort_activity", "cohort_month"), ("cohort_activity", "activity_month"),
    ("mrr_by_country", "mrr_month"), ("mrr_by_country", "total_mrr_usd"),
    ("monthly_revenue", "revenue_month"), ("monthly_revenue", "revenue_usd"),
]

UNIQUE_CHECKS = [
    ("stage_users", "user_id"),
    ("stage_plans", "plan_id"),
    ("stage_subscriptions", "subscription_id"),
    ("stage_payments", "payment_id"),
    ("stage_events", "event_id"),
    ("current_users", "user_id"),
    ("subscription_base", "subscription_id"),
    ("enriched_payments", "payment_id"),
    ("user_dimension", "user_sk"),
    ("plan_dimension", "plan_sk"),
    ("date_dimension", "date_day"),
    ("payments_fact", "payment_id"),
]

ACCEPTED_VALUES_CHECKS = [
    ("stage_plans", "billing_period", ["MONTHLY", "YEARLY", "_SIN_PERIOD"]),
    ("stage_subscriptions", "status", ["ACTIVE", "CANCELED", "PAST_DUE", "_SIN_STATUS"]),
    ("stage_payments", "payment_status", ["PAID", "FAILED", "REFUNDED", "_SIN_STATUS"]),
]

CHECKED_TABLES = sorted({t for t, _ in NOT_NULL_CHECKS} | {t for t, _ in UNIQUE_CHECKS})


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL (the check passes when there are none)."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Each non-NULL value of ``col`` seen on more than one row, with its count."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, col: str, values: list[str]) -> DataFrame:
    """Each non-NULL value of ``col`` outside ``values``, with its count; NULL passes."""
    return (
        df.where(~F.col(col).isin(values))
        .groupBy(F.col(col).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def not_null_failures(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per declared not-null column: rows where it is NULL."""
    frames = []
    by_table: dict[str, list[str]] = {}
    for t, c in NOT_NULL_CHECKS:
        by_table.setdefault(t, []).append(c)
    for t, cols in by_table.items():
        counts = F.array(
            *[
                F.struct(
                    F.lit(t).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.count_if(F.col(c).isNull()).cast("bigint").alias("null_rows"),
                )
                for c in cols
            ]
        )
        frames.append(tables[t].agg(counts.alias("r")).select(F.inline("r")))
    return _union(frames)


def duplicate_key_failures(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each non-NULL value seen on more than one row of a declared unique column."""
    frames = [
        check_unique(tables[t], c).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "occurrences"
        )
        for t, c in UNIQUE_CHECKS
    ]
    return _union(frames)


def unaccepted_value_failures(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each non-NULL value outside a declared accepted list, with its row count."""
    frames = [
        check_accepted_values(tables[t], c, values).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "occurrences"
        )
        for t, c, values in ACCEPTED_VALUES_CHECKS
    ]
    return _union(frames)


def declared_checks(spark: SparkSession) -> DataFrame:
    """The 50 declared checks as rows of (table_name, column_name, check_name)."""
    rows = [(t, c, "not_null") for t, c in NOT_NULL_CHECKS]
    rows += [(t, c, "unique") for t, c in UNIQUE_CHECKS]
    rows += [(t, c, "accepted_values") for t, c, _ in ACCEPTED_VALUES_CHECKS]
    return spark.createDataFrame(rows, "table_name string, column_name string, check_name string")


def quality_report(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per declared check with its number of failures (0 passes):
    NULL rows for not-null, distinct repeated values for unique, distinct
    unaccepted values for accepted-values."""
    keys = ["table_name", "column_name", "check_name"]
    nn = not_null_failures(tables).select(
        "table_name", "column_name", F.lit("not_null").alias("check_name"), F.col("null_rows").alias("failures")
    )
    dup = (
        duplicate_key_failures(tables)
        .groupBy("table_name", "column_name")
        .agg(F.count(F.lit(1)).alias("failures"))
        .select("table_name", "column_name", F.lit("unique").alias("check_name"), "failures")
    )
    acc = (
        unaccepted_value_failures(tables)
        .groupBy("table_name", "column_name")
        .agg(F.count(F.lit(1)).alias("failures"))
        .select("table_name", "column_name", F.lit("accepted_values").alias("check_name"), "failures")
    )
    found = nn.unionByName(dup).unionByName(acc)
    return (
        declared_checks(spark)
        .join(found, keys, "left")
        .select(*keys, F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"))
    )


# --- integrity reports over the staged tables ------------------------------

def orphan_subscriptions(stage_subscriptions: DataFrame, stage_users: DataFrame) -> DataFrame:
    """Subscription rows whose account is NULL or unknown; repeats stay."""
    return stage_subscriptions.join(stage_users.select("user_id"), "user_id", "left_anti").select("subscription_id")


REFERENCES = [
    ("stage_payments", "subscription_id", "stage_subscriptions", "subscription_id"),
    ("stage_payments", "user_id", "stage_users", "user_id"),
    ("stage_subscriptions", "user_id", "stage_users", "user_id"),
    ("stage_events", "user_id", "stage_users", "user_id"),
    ("stage_subscriptions", "plan_id", "stage_plans", "plan_id"),
]


def referential_integrity_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per reference between staged tables: child rows, NULL references and
    dangling ones (non-NULL, equal to no parent value)."""
    frames = []
    for child, ccol, parent, pcol in REFERENCES:
        parents = tables[parent].select(F.col(pcol).alias("_ref")).distinct().withColumn("_hit", F.lit(True))
        kids = tables[child].select(F.col(ccol).alias("_ref"))
        joined = kids.join(parents, "_ref", "left")
        frames.append(
            joined.agg(
                F.count(F.lit(1)).alias("child_rows"),
                F.count_if(F.col("_ref").isNull()).cast("bigint").alias("null_rows"),
                F.count_if(F.col("_ref").isNotNull() & F.col("_hit").isNull()).cast("bigint").alias("dangling_rows"),
            ).select(
                F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"),
                F.lit(parent).alias("parent_table"), "child_rows", "null_rows", "dangling_rows",
            )
        )
    return _union(frames)


def payment_user_mismatch(stage_payments: DataFrame, stage_subscriptions: DataFrame) -> DataFrame:
    """Payments charged to an account other than their subscription's owner."""
    p = stage_payments.select("payment_id", "subscription_id", F.col("user_id").alias("payment_user_id")).distinct()
    s = stage_subscriptions.select("subscription_id", F.col("user_id").alias("subscription_user_id")).distinct()
    return (
        p.join(s, "subscription_id", "inner")
        .where(F.col("payment_user_id") != F.col("subscription_user_id"))
        .select("payment_id", "subscription_id", "payment_user_id", "subscription_user_id")
    )


PAYMENT_REASONS = ("paid_date_null", "status_not_accepted", "payment_id_repeated")


def flag_payments(stage_payments: DataFrame) -> DataFrame:
    """Staged payments with an array ``reasons`` of the declared payment
    checks each row fails (empty when it passes).

    Repeated ids are found with a partially aggregated count joined back, so
    an id repeated on a large share of rows is never buffered in one window.
    """
    accepted = ACCEPTED_VALUES_CHECKS[2][2]
    repeated = (
        stage_payments.groupBy("payment_id").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1).select("payment_id", F.lit(True).alias("_repeated"))
    )
    reasons = F.array(
        F.when(F.col("paid_date").isNull(), F.lit("paid_date_null")),
        F.when(~F.col("payment_status").isin(accepted), F.lit("status_not_accepted")),
        F.when(F.col("_repeated"), F.lit("payment_id_repeated")),
    )
    return (
        stage_payments.join(repeated, "payment_id", "left")
        .withColumn("reasons", F.filter(reasons, lambda r: r.isNotNull()))
        .select(*stage_payments.columns, "reasons")
    )


def split_payments(stage_payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, quarantine rows of payment_id, paid_date,
    payment_status and one reason each)."""
    flagged = flag_payments(stage_payments)
    clean = flagged.where(F.size("reasons") == 0).drop("reasons")
    quarantine = flagged.where(F.size("reasons") > 0).select(
        "payment_id", "paid_date", "payment_status", F.explode("reasons").alias("reason")
    )
    return clean, quarantine


# --- raw schema conformance ------------------------------------------------

# Staged column types per raw table; ``True`` marks cleaned text columns.
STAGED_TYPES: dict[str, list[tuple[str, str, bool]]] = {
    "raw_users": [
        ("user_id", "decimal(38,0)", False), ("email", "string", True), ("full_name", "string", True),
        ("country", "string", True), ("signup_ts", "timestamp_ntz", False), ("source", "string", True),
        ("is_employee", "boolean", False), ("updated_at", "timestamp_ntz", False),
    ],
    "raw_plans": [
        ("plan_id", "string", True), ("plan_name", "string", True), ("billing_period", "string", True),
        ("list_price_usd", "decimal(10,2)", False), ("is_active", "boolean", False),
        ("updated_at", "timestamp_ntz", False),
    ],
    "raw_subscriptions": [
        ("subscription_id", "string", True), ("user_id", "decimal(38,0)", False), ("plan_id", "string", True),
        ("start_date", "date", False), ("cancel_date", "date", False), ("status", "string", True),
        ("discount_pct", "decimal(5,2)", False), ("updated_at", "timestamp_ntz", False),
    ],
    "raw_payments": [
        ("payment_id", "string", True), ("subscription_id", "string", True), ("user_id", "decimal(38,0)", False),
        ("paid_date", "date", False), ("amount_usd", "decimal(10,2)", False), ("tax_usd", "decimal(10,2)", False),
        ("discount_usd", "decimal(10,2)", False), ("payment_status", "string", True),
        ("updated_at", "timestamp_ntz", False),
    ],
    "raw_events": [
        ("event_id", "string", True), ("user_id", "decimal(38,0)", False), ("event_ts", "timestamp_ntz", False),
        ("event_name", "string", True), ("session_id", "string", True), ("device_type", "string", True),
        ("page", "string", True), ("metadata", "variant", False), ("updated_at", "timestamp_ntz", False),
    ],
}


def _unconvertible(col: F.Column, raw_type: T.DataType, staged: str) -> F.Column:
    """True for a non-NULL raw value that cannot become ``staged`` without loss."""
    if staged == "variant":
        if isinstance(raw_type, T.VariantType):
            return F.lit(False)
        return F.try_parse_json(col.cast("string")).isNull()
    converted = col.try_cast(staged)
    lossy = F.lit(False)
    if isinstance(raw_type, (T.DecimalType, T.IntegralType, T.FractionalType)) and staged.startswith("decimal"):
        lossy = converted.cast(raw_type) != col
    return converted.isNull() | F.coalesce(lossy, F.lit(False))


def raw_schema_conformance(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table and staged column: rows, NULLs and values that would not
    convert to the staged type; a column missing from the raw table is
    flagged and counted as all NULL."""
    frames = []
    for table, cols in STAGED_TYPES.items():
        df = raw[table]
        present = {f.name: f.dataType for f in df.schema.fields}
        structs = []
        for name, staged, cleaned in cols:
            if name not in present:
                structs.append(
                    F.struct(
                        F.lit(name).alias("column_name"), F.lit(staged).alias("staged_type"),
                        F.count(F.lit(1)).alias("null_count"), F.lit(0).cast("bigint").alias("unconvertible_count"),
                        F.lit(True).alias("missing"),
                    )
                )
                continue
            c = F.col(name)
            bad = F.lit(0).cast("bigint") if cleaned else F.count_if(
                c.isNotNull() & _unconvertible(c, present[name], staged)
            ).cast("bigint")
            structs.append(
                F.struct(
                    F.lit(name).alias("column_name"), F.lit(staged).alias("staged_type"),
                    F.count_if(c.isNull()).cast("bigint").alias("null_count"), bad.alias("unconvertible_count"),
                    F.lit(False).alias("missing"),
                )
            )
        frames.append(
            df.agg(F.count(F.lit(1)).alias("row_count"), F.array(*structs).alias("r"))
            .select(F.lit(table).alias("table_name"), "row_count", F.inline("r"))
            .select(
                "table_name", "column_name", "staged_type", "row_count", "null_count", "unconvertible_count",
                "missing",
            )
        )
    return _union(frames)


class ConformanceError(RuntimeError):
    """Raw values that cannot convert to the staged types; the load stops."""


def assert_conforms(report: DataFrame) -> None:
    """Fail a strict load when any raw value cannot convert."""
    bad = report.where(F.col("unconvertible_count") > 0).collect()
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.column_name}={r.unconvertible_count}" for r in bad)
        raise ConformanceError(f"values that cannot convert: {detail}")


def check_tables(models, facts, reports: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables the declared checks read, from a build's models, its
    stored facts and its reports."""
    return {
        "stage_users": models.stage_users,
        "stage_plans": models.stage_plans,
        "stage_subscriptions": models.stage_subscriptions,
        "stage_payments": models.stage_payments,
        "stage_events": models.stage_events,
        "current_users": models.current_users,
        "subscription_base": models.subscription_base,
        "enriched_payments": models.enriched_payments,
        "user_mrr": models.user_mrr,
        "user_dimension": models.user_dimension,
        "plan_dimension": models.plan_dimension,
        "date_dimension": models.date_dimension,
        "payments_fact": facts.payments_fact,
        "mrr_fact": facts.mrr_fact,
        "cohort_activity": facts.cohorts,
        "mrr_by_country": reports["mrr_by_country"],
        "monthly_revenue": reports["monthly_revenue"],
    }
