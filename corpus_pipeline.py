"""Prepares a corpus of documents for training, stage by stage.

Toxic documents go, one document of each group of similar ones stays, long
repeated passages are cut, personal data is masked, and what is left is packed
into sequences.  Each stage takes what the one before has kept; its result is
written as Parquet and read again, so a stage never repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.llm import jobs, packing, personal_data, repeated_text, similarity_join, toxicity
from mrrkit.llm.tables import Workspace


PASSAGE_BYTES = 200  # 50 words hardly ever take less


def _counted(documents: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` as their text now is."""
    return documents.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else documents


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic, by a model of all labelled ones."""
    return toxicity.without_toxic(docs, toxicity.fit_toxicity(docs, jobs.read_table(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of similar ones."""
    return similarity_join.without_near_copies(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that occur elsewhere too."""
    return _counted(repeated_text.documents_cut(docs, PASSAGE_BYTES))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return _counted(personal_data.redact_documents(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, with their tokens, in sequences of 2048."""
    return packing.pack_texts(docs, jobs.tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    work = Workspace(spark, "corpus")
    for _, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir))
    return docs
