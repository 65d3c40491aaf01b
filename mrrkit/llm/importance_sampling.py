"""Importance resampling: draw texts so that they resemble a target corpus.

Runs of words are hashed into buckets.  A bucket gains what its logarithmic
frequency in the target texts exceeds that in all texts, and a text weighs as
much as its buckets.  With Gumbel noise added to the weights, taking the
highest scores draws texts in proportion to their importance, without
repetition.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mrrkit.llm.arrow_text import flat_bytes, record_batch, text_slices
from mrrkit.llm.tables import Workspace

BUCKETS = 10_000
SKETCH_ERROR = 0.001
SORTED_ROWS = 100_000  # rows in a bracket that one task may sort
RANGE_ROWS = 500_000  # drawn rows that are ranked in one task

_SPACED = np.full(256, 32, np.uint8)  # words in lower case, all other ASCII as spaces
_SPACED[48:58] = np.arange(48, 58)
_SPACED[97:123] = _SPACED[65:91] = np.arange(97, 123)
_SPACED[128:] = np.arange(128, 256)


def feature_buckets(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all runs of one to ``longest`` words, the row of each, and the number of words of each row.

    Words are runs of letters, digits and characters beyond ASCII, with A to Z in lower case.
    """
    raw, ends = flat_bytes(texts)
    spaced = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(_SPACED[raw])])
    split = pc.ascii_split_whitespace(spaced.view(pa.large_string()))
    coded = split.flatten().dictionary_encode()
    forms = [form.encode() for form in coded.dictionary.to_pylist()]
    word = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    real = np.array([bool(f) for f in forms], bool)[word] if len(word) else np.zeros(0, bool)
    word, row = word[real], row[real]
    hashed = np.array([zlib.crc32(f) for f in forms], np.int64)[word] if len(word) else word
    found, owner = [hashed % buckets], [row]
    for n in range(2, longest + 1):
        starts = np.flatnonzero(row[: len(row) - n + 1] == row[n - 1 :])
        runs = [zlib.crc32(b" ".join(forms[w] for w in word[s : s + n])) for s in starts]
        found.append(np.array(runs, np.int64) % buckets)
        owner.append(row[starts])
    return np.concatenate(found), np.concatenate(owner), np.bincount(row, minlength=len(texts))


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket.  Every task sends one row a bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, part in text_slices(batches):
            total += np.bincount(feature_buckets(part, longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield record_batch(pa.schema([("bucket", pa.int64()), ("n", pa.int64())]), used, total[used])

    counted = texts.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    result = np.zeros(buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        result[bucket] = n
    return result


def bucket_gains(counts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share in the target over its share in all texts, each count one higher, rounded down."""
    all_s, all_t = float(counts.sum() + len(counts)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_s / ((s + 1.0) * all_t))) for s, t in zip(counts.tolist(), target.tolist())], np.int64)


def importance_weights(documents: DataFrame, gains: np.ndarray, key: str = "doc_id", text: str = "text", longest: int = 1) -> DataFrame:
    """``key``, ``n_words``, ``n_features`` and ``weight``, the gains of all features added up, of every row; a null text has none."""
    rows = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    numbers = ["n_words", "n_features", "weight"]
    schema = T.StructType([T.StructField("key", rows.schema["key"].dataType), *[T.StructField(n, T.LongType()) for n in numbers]])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            bucket, row, words = feature_buckets(texts, longest, len(gains))
            weight = np.zeros(len(texts), np.int64)
            np.add.at(weight, row, gains[bucket])
            features = np.bincount(row, minlength=len(texts))
            yield pa.RecordBatch.from_arrays([part.column("key"), *[pa.array(v, pa.int64()) for v in (words, features, weight)]], names=["key", *numbers])

    return rows.mapInArrow(weigh, schema).withColumnRenamed("key", key)


def with_noise(weighted: DataFrame, seed: str, key: str = "doc_id") -> DataFrame:
    """Adds ``score``: the weight plus Gumbel noise (in thousandths) that depends on nothing but seed and key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return weighted.withColumn("score", (F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).cast("long"))


def cutoff(scored: DataFrame, take: int, score: str = "score", key: str = "doc_id", error: float = SKETCH_ERROR) -> tuple[int, object]:
    """Score and key of the row that comes ``take``-th, highest score first and ties by smaller key.

    A quantile sketch gives a bracket of scores around it.  Exact counts of the
    rows above and inside tell whether the bracket holds it; if not, it widens.
    Only the rows inside are sorted, after another bracket if they are many.
    """
    n = scored.count()
    while True:
        share = 1 - take / n
        low, high = scored.approxQuantile(score, [max(0.0, share - 2 * error), min(1.0, share + 2 * error)], error)
        low, high = (None if share <= 2 * error else low), (None if share + 2 * error >= 1 else high)
        above = F.lit(False) if high is None else F.col(score) > high
        inside = ~above if low is None else ~above & (F.col(score) >= low)
        n_above, n_inside = scored.agg(F.count_if(above), F.count_if(inside)).first()
        if n_above < take <= n_above + n_inside:
            break
        error *= 2
    if SORTED_ROWS < n_inside < n / 2:
        return cutoff(scored.where(inside), take - n_above, score, key)
    order = [F.desc(score), F.asc_nulls_first(key)]
    return tuple(scored.where(inside).select(score, key).orderBy(*order).offset(take - n_above - 1).limit(1).first())


def draw(scored: DataFrame, eligible: str, share: float, key: str = "doc_id") -> DataFrame:
    """Adds ``rank`` (from 1, highest score first, ties by smaller key) to the ``share`` of eligible rows with the
    highest scores; it is null for all others.

    ``eligible`` is a condition in SQL.  ``scored`` is read several times, so it
    should be stored.  Rows that repeat a key are drawn one by one.  An empty
    table and a share too small for one row draw nothing.
    """
    rows = scored.where(eligible)
    take = math.floor(share * rows.count() + 1e-9)
    if not take:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    last_score, last_key = cutoff(rows, take, key=key)
    tied = (F.col("score") == last_score) & (F.col(key).isNull() | (F.col(key) <= F.lit(last_key)) if last_key is not None else F.col(key).isNull())
    taken = F.expr(eligible) & ((F.col("score") > last_score) | tied)
    # Ranges of scores are ranked apart; a range starts after the rows of those above it.
    parts = max(1, math.ceil(take / RANGE_ROWS))
    bounds = sorted(set(rows.where(taken).approxQuantile("score", [i / parts for i in range(1, parts)], SKETCH_ERROR))) if parts > 1 else []
    part = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b > F.col("score"))) if bounds else F.lit(0)
    chosen = scored.withColumn("part", F.when(taken, part))
    sizes = dict(chosen.where("part is not null").groupBy("part").count().collect())
    before = F.element_at(F.array(*[F.lit(sum(sizes.get(p, 0) for p in range(i))) for i in range(parts)]), F.col("part") + 1)
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.desc("score"), F.asc_nulls_first(key)))
    ranked = chosen.where("part is not null").withColumn("rank", (before + place).cast("long"))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= take, F.col("rank")))
    others = chosen.where("part is null").withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).drop("part")


def resample(
    documents: DataFrame, target: DataFrame, share: float = 0.1, fewest_words: int = 20, seed: str = "2024",
    longest: int = 1, buckets: int = BUCKETS, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Weight, score and rank of every document, where the ``share`` with the highest scores is drawn from those of at least ``fewest_words`` words.

    Returns ``key``, ``n_words``, ``n_features``, ``weight``, ``score`` and
    ``rank`` (null if not drawn).  Null and empty texts have no features and a
    weight of 0; without target texts all weights favour rare features alone.
    Keys should be unique; rows that repeat one get the same noise.
    """
    gains = bucket_gains(bucket_counts(documents, text, longest, buckets), bucket_counts(target, text, longest, buckets))
    weighted = importance_weights(documents, gains, key, text, longest)
    scored = Workspace(documents.sparkSession, "importance").save(with_noise(weighted, seed, key))
    return draw(scored, f"n_words >= {int(fewest_words)}", share, key)
