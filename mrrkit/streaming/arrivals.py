"""Streaming sources and the micro-batch runner.

Raw rows land as Parquet files in a folder as the loaders deliver them; a
stream reads the folder with a fixed schema, a bounded number of files per
micro-batch.  Each micro-batch is handed to a function that merges it into
stored tables through the resumable merge writer, so a batch that is run
again after a failure changes nothing that its first run already did.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession


class StreamStopped(RuntimeError):
    """The stream stopped on an error; its checkpoint lets it restart."""


def read_arrivals(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """A stream over the Parquet files landing in ``landing_dir``."""
    schema = spark.read.parquet(landing_dir).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def run_until_caught_up(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
) -> None:
    """Process everything that has landed, in micro-batches, then stop.

    Progress is kept in ``checkpoint``: a restarted run resumes after the
    last committed batch and re-runs a batch that did not commit.
    """
    writer = stream.writeStream.foreachBatch(handle_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        raise StreamStopped(str(error).splitlines()[0]) from error
