"""Working tables on shared storage, and samples of labelled texts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.session import job_folder


class Workspace:
    """A new folder below ``spark.checkpoint.dir``: what is saved there is computed once and survives lost executors."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.path, self._made = spark, job_folder(spark, name), 0

    def save(self, table: DataFrame) -> DataFrame:
        """Write the table and return it as read back."""
        self._made += 1
        path = f"{self.path}/{self._made}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)

    def remove(self) -> None:
        """Remove the folder and all that was saved in it."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def workspace(spark: SparkSession, name: str) -> Iterator[Workspace]:
    """A workspace for tables that are no longer needed once the block ends."""
    space = Workspace(spark, name)
    try:
        yield space
    finally:
        space.remove()


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, most: int | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``text`` and ``label`` of labelled documents; a null text reads as empty, rows without a label are left out.

    With ``most``, about so many rows of each label value are taken, chosen by
    a hash of their keys, so the labels can be sent to every executor.
    """
    chosen = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("label_key"), F.col(label).cast("int").alias("label"))
    texts = documents.select(F.col(key).alias("text_key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    if most:
        total = {r.label: r["count"] for r in chosen.groupBy("label").count().collect()}
        draw = F.pmod(F.xxhash64("label_key"), F.lit(1_000_000))
        within = F.lit(False)
        for value, n in total.items():
            within |= (F.col("label") == value) & (draw < int(1_000_000 * min(1.0, most / n)))
        chosen = F.broadcast(chosen.where(within))
    else:
        texts = only_listed(texts, chosen.withColumnRenamed("label_key", "text_key"), "text_key")
        chosen = chosen.hint("merge")
    return texts.join(chosen, F.col("text_key") == F.col("label_key")).select("text", "label")


def only_listed(rows: DataFrame, listing: DataFrame, key: str, listed: bool = True, bits: int = 1 << 23) -> DataFrame:
    """The rows whose long ``key`` may be in the listing, or those whose key is surely not.

    A bitmap of fixed size stands for the listing, so it can be sent to every
    executor; a few keys that are not listed pass as well.
    """
    bit = lambda: F.pmod(F.xxhash64(key), F.lit(bits))
    words = listing.select((bit() / 64).cast("int").alias("bitmap_word"), F.pmod(bit(), F.lit(64)).cast("int").alias("place"))
    words = words.groupBy("bitmap_word").agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("bitmap"))
    joined = rows.withColumn("bitmap_word", (bit() / 64).cast("int")).join(F.broadcast(words), "bitmap_word", "left")
    hit = F.coalesce(F.getbit("bitmap", F.pmod(bit(), F.lit(64)).cast("int")), F.lit(0)) == 1
    return joined.where(hit if listed else ~hit).drop("bitmap_word", "bitmap")
