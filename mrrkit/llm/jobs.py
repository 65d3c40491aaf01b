"""Jobs over the stored corpus tables; each takes ``(spark, source_dir)``.

They apply the operators of this package with production parameters to whole
tables and add digests by which results can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.llm import byte_bpe, compression_quality, importance_sampling, language_profiles, line_quality, neighbours, packing, personal_data, repeated_text, similarity_join, toxicity, url_filter

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; a checksum stands for the tokens of each piece."""
    pieces = packing.pack_texts(read_table(spark, source_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Byte-level BPE ids of all documents and the texts decoded from them, as digests."""
    return byte_bpe.encoding_digests(read_table(spark, source_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    model = url_filter.fit_url_model(url_filter.labelled_urls(spark))
    return url_filter.judge_urls(read_table(spark, source_dir, "pages"), URL_RULES, model)


def documents_with_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in all documents: counts and a digest of the confirmed spans, and all spans as text."""
    found = personal_data.find_personal_data(read_table(spark, source_dir, "documents"))
    joined = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("confirmed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(joined("confirmed"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def _judged(scores: DataFrame, held_out, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance that each document is toxic; a third of the documents is held out of the fit."""
    documents, labels = (read_table(spark, source_dir, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit_toxicity(documents, labels.where(~held_out))
    return _judged(toxicity.score_toxicity(documents, model), held_out, 0.7)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance that each document is of good quality; a fifth of the documents is held out of the fit."""
    documents, labels = (read_table(spark, source_dir, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = compression_quality.fit_quality(documents, labels.where(~held_out))
    return _judged(compression_quality.score_quality(documents, model), held_out, 0.3)


def rule_checked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of the quality rules for each document, and whether it stays."""
    documents, labels = (read_table(spark, source_dir, t) for t in ("documents", "labels"))
    return line_quality.judge_texts(documents, line_quality.fit_line_model(documents, labels))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class and number of links of each document, by five-word n-grams at a similarity of 0.8 or more."""
    return similarity_join.similar_texts(read_table(spark, source_dir, "documents"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes or more that occur elsewhere too."""
    cut = repeated_text.remove_repeats(read_table(spark, source_dir, "documents").select("doc_id", "text"), digest=True)
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.lower(F.hex("kept")).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    table = read_table(spark, source_dir, "embeddings")
    return neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of each document by its letter sequences; a fifth of the documents is held out of the profiles."""
    documents = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    profiles = language_profiles.fit_profiles(documents.where(~held_out))
    return language_profiles.predict_language(documents, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_like_the_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn to resemble the benchmark texts."""
    drawn = importance_sampling.resample(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
