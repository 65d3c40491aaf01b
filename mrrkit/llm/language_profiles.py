"""Language of texts by rank-order profiles of letter sequences.

A profile lists the most frequent sequences of up to three letters, most
frequent first.  A text belongs to the language in whose profile its own most
frequent sequences stand closest to where they stand in the text (the
"out-of-place" distance).  Language profiles are counted over all labelled
texts; scoring reads whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mrrkit.llm.arrow_text import record_batch, text_slices

LONGEST = 3  # letters in a sequence; three code points fit in 63 bits
PROFILE_SIZE = 300
UNKNOWN = "und"
PART = 1 << 20  # characters counted at once


@dataclass(frozen=True)
class LanguageProfiles:
    """``grams`` ascending, and each one's place in the profile of every language; places from the last one on are absent."""

    languages: list[str]
    grams: np.ndarray
    places: np.ndarray


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_sequences(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sequences of one to three characters in a text and how often they occur.

    Case is ignored; each run of other characters than letters reads as one
    space, as do both ends, and no sequence starts or ends in two words.
    """
    grams, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    last = np.array([32], np.int64)
    for at in range(0, len(text), PART):
        code = np.frombuffer(text[at : at + PART].lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        code[~_letters()[code]] = 32
        code = np.concatenate([last, code, [32] if at + PART >= len(text) else []]).astype(np.int64)
        code = code[np.append(True, (code[1:] != 32) | (code[:-1] != 32))]
        if not at:
            last = last[:0]
        found = [code[len(last) :]]
        for n in range(2, LONGEST + 1):
            starts = np.arange(max(0, len(last) - n + 1), len(code) - n + 1)
            gram = code[starts]
            for k in range(1, n):
                gram = gram << 21 | code[starts + k]
            # A space inside would join two words.
            found.append(gram if n < 3 else gram[code[starts + 1] != 32])
        new, times = np.unique(np.concatenate([g[g != 32] for g in found]), return_counts=True)
        grams, where = np.unique(np.concatenate([grams, new]), return_inverse=True)
        counts = np.bincount(where, np.concatenate([counts, times]), len(grams)).astype(np.int64)
        last = code[1 - LONGEST :]
    return grams, counts


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent sequences, most frequent first; ties by their characters."""
    return grams[np.lexsort((grams, -counts))[:size]]


def fit_profiles(documents: DataFrame, size: int = PROFILE_SIZE, text: str = "text", lang: str = "lang") -> LanguageProfiles:
    """Profiles of all languages in ``lang``; rows without text or language teach nothing.

    Every task adds up its texts, so a sequence leaves it once for each
    language.  What reaches the driver is ``size`` rows for each language.
    """
    schema = T.StructType([T.StructField("lang", T.StringType()), T.StructField("gram", T.LongType()), T.StructField("n", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for rows, texts in text_slices(batches):
            by_language: dict[str, list[str]] = {}
            for language, content in zip(rows.column("lang").to_pylist(), texts.to_pylist()):
                by_language.setdefault(language, []).append(content)
            for language, contents in by_language.items():
                grams, counts = letter_sequences(" ".join(contents))
                before = seen.get(language, (grams[:0], counts[:0]))
                grams, where = np.unique(np.concatenate([before[0], grams]), return_inverse=True)
                seen[language] = grams, np.bincount(where, np.concatenate([before[1], counts]), len(grams)).astype(np.int64)
        out = pa.schema([("lang", pa.string()), ("gram", pa.int64()), ("n", pa.int64())])
        for language, (grams, counts) in seen.items():
            yield record_batch(out, [language] * len(grams), grams, counts)

    labelled = documents.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    totals = labelled.mapInArrow(count, schema).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    rows = totals.withColumn("place", place).where(F.col("place") < size).select("lang", "gram", "place").collect()
    languages = sorted({r.lang for r in rows})
    grams = np.unique(np.array([r.gram for r in rows], np.int64))
    places = np.full((len(grams) + 1, len(languages)), size, np.int64)
    for r in rows:
        places[np.searchsorted(grams, r.gram), languages.index(r.lang)] = r.place
    return LanguageProfiles(languages, grams, places)


def closest_language(text: str, profiles: LanguageProfiles) -> tuple[str, float]:
    """The language of a text and how sure it is: 0 if another is as close, 1 if it fits in full."""
    size = int(profiles.places[-1].max(initial=1))
    own = most_frequent(*letter_sequences(text), size)
    if not len(own) or not profiles.languages:
        return UNKNOWN, 0.0
    at = np.searchsorted(profiles.grams, own)
    at[profiles.grams[np.minimum(at, len(profiles.grams) - 1)] != own] = len(profiles.grams)
    places = profiles.places[at]
    distance = np.where(places < size, np.abs(places - np.arange(len(own))[:, None]), size).sum(axis=0)
    order = np.argsort(distance, kind="stable")
    best = distance[order[0]]
    other = distance[order[1]] if len(order) > 1 else size * len(own)
    return profiles.languages[order[0]], float(1 - best / other) if other else 0.0


def predict_language(documents: DataFrame, profiles: LanguageProfiles, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (0 to 1) of every row.

    A null text and one without letters are ``und`` with a score of 0, as is
    every text if no language was learned.  Languages that are equally close
    go to the first by name.  Repeated rows are scored alike; an empty table
    gives no rows.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = T.StructType([T.StructField("key", rows.schema["key"].dataType), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            found = [closest_language(content.as_py(), profiles) for content in texts]
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=["key", "lang_pred", "score"],
            )

    return rows.mapInArrow(predict, schema).withColumnRenamed("key", key)
