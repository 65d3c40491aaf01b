"""Reading the five raw source tables.

The raw tables arrive as Parquet exactly as the loaders received them from
the app database and the product-analytics collector: nothing is cleaned.
A source folder holds one ``<name>.parquet`` per table; a catalog table of
the same name works as well.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = ("raw_users", "raw_plans", "raw_subscriptions", "raw_payments", "raw_events")


def read_source(spark: SparkSession, source_dir: str | None, name: str) -> DataFrame:
    """Scan one raw table: ``<source_dir>/<name>.parquet``, or the catalog
    table ``name`` when ``source_dir`` is None."""
    if source_dir is None:
        return spark.table(name)
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RawTables:
    """The five raw tables of one load."""

    users: DataFrame
    plans: DataFrame
    subscriptions: DataFrame
    payments: DataFrame
    events: DataFrame

    def named(self) -> dict[str, DataFrame]:
        return {f"raw_{f.name}": getattr(self, f.name) for f in fields(self)}

    def map(self, fn) -> "RawTables":
        return replace(self, **{f.name: fn(getattr(self, f.name)) for f in fields(self)})


def load_raw(spark: SparkSession, source_dir: str | None) -> RawTables:
    return RawTables(
        users=read_source(spark, source_dir, "raw_users"),
        plans=read_source(spark, source_dir, "raw_plans"),
        subscriptions=read_source(spark, source_dir, "raw_subscriptions"),
        payments=read_source(spark, source_dir, "raw_payments"),
        events=read_source(spark, source_dir, "raw_events"),
    )


def as_of(raw: RawTables, cutoff: str) -> RawTables:
    """The raw tables as they stood before ``cutoff``: rows updated strictly
    before it, plus rows with no update time.  Used to replay a load that ran
    at that moment."""
    limit = F.lit(cutoff).cast("timestamp_ntz")

    def keep(df: DataFrame) -> DataFrame:
        ts = F.col("updated_at").cast("timestamp_ntz")
        return df.where(ts.isNull() | (ts < limit))

    return raw.map(keep)
