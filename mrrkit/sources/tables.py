"""Stored tables that the session's catalog knows: full replace,
create-or-merge by key, schema following, high-water marks and views.

A stored table is a catalog view over one Parquet table, its current version,
partitioned by a month column (``_month``).  Every load writes a new version
and then points the view to it, which is a single change in the catalog:
readers see all old rows or all new ones, queries already running finish on
the old files, and a load that was stopped left the table as it was and can
simply run again.  A merge writes only the months it touches; for the others
the new version names the folders in which they lie already.

There is one writer per table.  Former versions stay until someone drops them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.functions import columns as C
from mrrkit.session import checkpoint_dir

PART_COL = "_month"
NULL_MONTH = "__HIVE_DEFAULT_PARTITION__"  # folder of rows without a month
RUN = "mrrkit.finished_by_run"  # property of versions that a named run has written in full
REPLACES = "mrrkit.replaces"  # property of the same versions: the version that was current then


class MergeError(RuntimeError):
    """A merge was refused; the stored table is unchanged."""


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def current_version(spark: SparkSession, name: str) -> str:
    """The table that the view ``name`` reads now."""
    text = spark.sql(f"describe extended {name}").where("col_name = 'View Text'").first()[1]
    return text.split()[-1]


def read_table(spark: SparkSession, name: str, keep_partition: bool = False) -> DataFrame:
    """The rows of a stored table, with their month column if asked for."""
    return spark.table(current_version(spark, name) if keep_partition else name)


def month_folders(version: DataFrame) -> dict[dt.date | None, str]:
    """The months of a month-partitioned version of a table and the folders that hold their rows."""
    folders = {file.rsplit("/", 1)[0] for file in version.inputFiles()}
    months = ((unquote(folder).rsplit("=", 1)[-1], unquote(folder)) for folder in folders)
    return {None if month == NULL_MONTH else dt.date.fromisoformat(month): folder for month, folder in months}


def in_months(months: set, col: str = PART_COL) -> F.Column:
    """Whether ``col`` is one of ``months``; a NULL month counts as one."""
    found = F.lit(False)
    for month in months:
        found = found | F.col(col).eqNullSafe(F.lit(month).cast("date"))
    return found


def write_version(
    spark: SparkSession, df: DataFrame, name: str, month_col: str | None = None,
    kept: dict[dt.date | None, str] | None = None, run: str | None = None,
) -> str:
    """Write rows to a new version of a table, partitioned by the month of
    ``month_col`` if given; it also takes over the folders of the months in
    ``kept``.  It is in the catalog before its first row is written, so that
    what a stopped load left behind can be found; once all rows are in it, it
    is marked with the name of its ``run``, if that has one."""
    rows = df.withColumn(PART_COL, C.month_start(month_col)) if month_col else df
    version = f"{name}__{uuid.uuid4().hex[:12]}"
    database, table = version.rsplit(".", 1)
    folder = f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{table}"
    by_month = PART_COL in rows.columns
    empty = spark.createDataFrame([], rows.schema).write.format("parquet").option("path", folder)
    (empty.partitionBy(PART_COL) if by_month else empty).saveAsTable(version)
    # Adaptive execution splits a large month over several tasks and packs small ones together.
    balanced = rows.hint("rebalance", PART_COL) if by_month else rows.hint("rebalance")
    balanced.write.insertInto(version)
    spark.catalog.refreshTable(version)  # the rows may come from another session, as in streams
    if kept:
        literal = lambda month: f"date'{month}'" if month else "null"
        quoted = lambda folder: folder.replace("\\", "\\\\").replace("'", "\\'")
        parts = [f"partition ({PART_COL} = {literal(month)}) location '{quoted(folder)}'" for month, folder in kept.items()]
        spark.sql(f"alter table {version} add {' '.join(parts)}")
    if run:
        replaced = current_version(spark, name) if table_exists(spark, name) else ""
        spark.sql(f"alter table {version} set tblproperties ('{RUN}' = '{run}', '{REPLACES}' = '{replaced}')")
    return version


def finished_version(spark: SparkSession, name: str, run: str) -> str | None:
    """The version of a table that the run of this name has written in full, if there is one."""
    database, table = name.rsplit(".", 1)
    for found in spark.catalog.listTables(database, f"{table}__*"):
        version = f"{database}.{found.name}"
        if (RUN, run) in {(r.key, r.value) for r in spark.sql(f"show tblproperties {version}").collect()}:
            return version
    return None


def resume_merge(spark: SparkSession, name: str, run: str) -> DataFrame | None:
    """Make current what the run of this name merged into a table before it was
    stopped; None if it has not written that in full, or if another load has
    changed the table since."""
    version = finished_version(spark, name, run)
    if version is None:
        return None
    replaced = {r.key: r.value for r in spark.sql(f"show tblproperties {version}").collect()}.get(REPLACES)
    return switch_version(spark, name, version) if current_version(spark, name) in (version, replaced) else None


def switch_version(spark: SparkSession, name: str, version: str) -> DataFrame:
    """Make ``version`` the rows of the table ``name``, in one change of the catalog."""
    columns = ", ".join(f"`{c}`" for c in spark.table(version).columns if c != PART_COL)
    spark.sql(f"{'alter' if table_exists(spark, name) else 'create'} view {name} as select {columns} from {version}")
    return spark.table(name)


def replace_table(
    spark: SparkSession, df: DataFrame, name: str, month_col: str | None = None, run: str | None = None
) -> DataFrame:
    """Rebuild a stored table in full from ``df`` and return it as read back.

    ``df`` may read the table itself.  With ``month_col`` the table is
    partitioned by that column's month, which merges need.  If the ``run`` was
    stopped after it had written all rows, they are made current and not
    written again.
    """
    written = finished_version(spark, name, run) if run else None
    return switch_version(spark, name, written or write_version(spark, df, name, month_col, run=run))


def high_water_mark(spark: SparkSession, name: str, col: str) -> dt.date | None:
    """Largest non-NULL value of a month-partitioned table's date column; None
    when the table is missing, empty or holds only NULLs.  Reads the newest
    month only."""
    if not table_exists(spark, name):
        return None
    stored = read_table(spark, name, keep_partition=True)
    months = [month for month in month_folders(stored) if month is not None]
    if not months:
        return None
    newest = stored.where(F.col(PART_COL) == F.lit(max(months)))
    return newest.agg(F.max(col)).first()[0]


def sync_schema(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Bring stored rows to the batch's columns: new columns are NULL for old
    rows, removed columns are dropped, changed types follow the batch."""
    have = set(stored.columns)
    return stored.select(
        *[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in batch.schema.fields]
    )


def merge_into_table(
    spark: SparkSession, batch: DataFrame, name: str, keys: Sequence[str], month_col: str, stored_in: str | None = None,
    run: str | None = None, look_in: set[dt.date] | None = None,
) -> DataFrame:
    """Create-or-merge: create the table from ``batch`` if it does not exist;
    otherwise replace stored rows whose key is in the batch by that key's
    batch rows and insert new keys.  Nothing is deleted; a NULL key part never
    matches.  A stored key that occurs twice in the batch refuses the merge
    and leaves the table unchanged.  Returns the table as read back.

    Only the months the batch touches are rewritten: the batch's months plus
    those where a batch key is stored now (a payment's date may move).  One
    look at the stored keys, which reads no other column, finds these and the
    refused ones.  A change of columns rewrites the whole table.

    A caller that has looked up the stored keys itself saves this look: its
    batch holds every key once, and its column ``stored_in``, which is not
    stored, has ``struct(_month)`` of the stored row with the key, NULL for a
    new key.  One that knows the only months in which keys of the batch can be
    stored gives them as ``look_in``; no other month is searched then.  With
    the name of a ``run``, ``resume_merge`` can finish the merge.
    """
    if not table_exists(spark, name):
        return replace_table(spark, batch, name, month_col, run)
    keys = list(keys)
    checkpoint_dir(spark)
    looked_up = batch.withColumn(PART_COL, C.month_start(month_col)).checkpoint()
    b = looked_up.drop(stored_in) if stored_in else looked_up
    stored = read_table(spark, name, keep_partition=True)
    columns = lambda df: [(f.name, f.dataType) for f in df.schema.fields]
    same_columns = columns(stored) == columns(b)
    months = looked_up.select(PART_COL, *[stored_in] * bool(stored_in)).distinct().collect()
    touched = {r[0] for r in months}
    if same_columns and not touched:
        return read_table(spark, name)

    if stored_in:
        batch_keys = looked_up.where(F.col(stored_in).isNotNull()).select(*keys)
        hit = {r[1][0] for r in months if r[1] is not None}
    else:
        batch_keys = b.dropna(subset=keys).groupBy(*keys).agg(F.count("*").alias("_times"))
        searched = stored if look_in is None else stored.where(in_months(look_in))
        hits = searched.select(*keys, PART_COL).join(batch_keys, keys).groupBy(PART_COL).agg(F.max("_times")).collect()
        if any(times > 1 for _, times in hits):
            raise MergeError("the batch holds a stored key more than once; nothing was merged")
        hit = {month for month, _ in hits}
    touched |= hit
    kept = {m: folder for m, folder in month_folders(stored).items() if m not in touched} if same_columns else {}
    changing = stored.where(in_months(touched)) if same_columns else sync_schema(stored, b)
    if hit:  # only these months hold rows to replace; those of the others are taken over without a join
        replaced = changing.where(in_months(hit)).join(batch_keys, keys, "left_anti")
        changing = replaced.unionByName(changing.where(~in_months(hit)))
    merged = changing.unionByName(b).select(*b.columns)
    return switch_version(spark, name, write_version(spark, merged, name, kept=kept, run=run))


def discard_version(spark: SparkSession, version: str) -> None:
    """Take back a version that never became current."""
    _overwrite_with_nothing(spark, version)
    spark.sql(f"drop table {version}")


def _overwrite_with_nothing(spark: SparkSession, version: str) -> None:
    spark.createDataFrame([], spark.table(version).schema).write.insertInto(version, overwrite=True)


def empty_former_versions(spark: SparkSession, name: str) -> None:
    """Overwrite all versions of a table but the current one with no rows, so
    that values removed from it are in no stored copy.

    For tables that are always replaced in full: versions made by merges share
    folders with each other.
    """
    database, table = name.rsplit(".", 1)
    current = current_version(spark, name)
    for found in spark.catalog.listTables(database, f"{table}__*"):
        version = f"{database}.{found.name}"
        if version == current:
            continue
        if PART_COL in spark.table(version).columns:
            raise ValueError(f"{name} is partitioned by month, so its versions may share folders")
        _overwrite_with_nothing(spark, version)


def publish_view(df: DataFrame, name: str) -> str:
    """Make a result queryable by name without storing its rows."""
    df.createOrReplaceTempView(name)
    return name
