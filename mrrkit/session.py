"""Spark session settings and the shared working folder.

Jobs that store tables or cut lineage write under the folder the cluster
names in ``spark.checkpoint.dir``.  On a cluster that folder must be shared
storage (HDFS, object store); only a local session without the setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every session of the library expects; a cluster may override any.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Month-partitioned tables have tens to hundreds of folders; list them on
    # the driver rather than with a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "mrrkit") -> SparkSession:
    """A local session for tests and timing runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and the session is local, a new folder is made and set;
    a cluster session without the setting is an error, since a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        configured = tempfile.mkdtemp(prefix="mrrkit-checkpoint-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark)}/mrrkit-jobs/{name}-{uuid.uuid4().hex[:12]}"


def computed_once(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` as read back from a new job folder, for readers that
    would otherwise compute them again on every pass."""
    folder = job_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def job_database(spark: SparkSession, name: str) -> str:
    """A new catalog database for the stored tables of one run of a job, in a
    folder of its own under the shared checkpoint folder."""
    folder = job_folder(spark, name)
    database = folder.rsplit("/", 1)[-1].replace("-", "_")
    spark.sql(f"create database {database} location '{folder}'")
    return database
