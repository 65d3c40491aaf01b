"""Text quality by compression: which of two dictionaries makes a text smaller.

One zstandard dictionary is built from good labelled text and one from bad.  A
text is compressed whole with each; the difference of the two sizes, divided
by the root of the text's length, is calibrated as the chance that it is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.llm.arrow_text import text_slices
from mrrkit.llm.calibration import chance, fit_logistic
from mrrkit.llm.tables import labelled_texts

DICTIONARY_BYTES = 110 << 10
PART_BYTES, PARTS = 2000, 10  # of a text, for the dictionaries


@dataclass
class QualityModel:
    bad: bytes
    good: bytes
    slope: float = 0.0
    intercept: float = 0.0

    def differences(self, texts: list[bytes]) -> np.ndarray:
        """How much smaller the good dictionary makes each text, by the root of its length."""
        sizes = []
        for content in (self.bad, self.good):
            by = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(content), write_content_size=False, write_dict_id=False)
            sizes.append(np.array([len(by.compress(t)) for t in texts], float))
        return (sizes[0] - sizes[1]) / np.sqrt([max(1, len(t)) for t in texts])


def text_parts(text: bytes) -> list[bytes]:
    """The whole text in parts, or ``PARTS`` of them from places spread evenly over a longer one."""
    places = range(0, len(text), PART_BYTES)
    if len(places) > PARTS:
        places = np.linspace(0, len(text) - PART_BYTES, PARTS).astype(int)
    return [text[i : i + PART_BYTES] for i in places]


def build_dictionary(parts: list[bytes]) -> bytes:
    """A dictionary of parts of texts; with too few parts to choose from, their start is the dictionary."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(parts)[:DICTIONARY_BYTES]


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 3000, key: str = "doc_id", text: str = "text") -> QualityModel:
    """Fit on about ``sample`` labelled texts of either label (all, if fewer); a fifth of them only calibrates.

    Only the parts that can enter a dictionary, and whole texts' sizes, leave
    the executors.
    """
    rows = labelled_texts(documents, labels, label, sample, key, text).withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(5)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            parts = [text_parts(t.encode()) for t in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(parts, pa.list_(pa.binary()))], names=["label", "parts"])

    found = rows.where("fold > 0").select("text", "label").mapInArrow(cut, "label int, parts array<binary>")
    parts = sorted((r.label, [bytes(p) for p in r.parts]) for r in found.toLocalIterator())
    model = QualityModel(*(build_dictionary([p for label, own in parts if (label > 0) == good for p in own]) for good in (False, True)))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(shared.value.differences([t.encode() for t in texts.to_pylist()]))], names=["label", "x"])

    seen = np.array(sorted(map(tuple, rows.where("fold = 0").select("text", "label").mapInArrow(measure, "label int, x double").collect()))).reshape(-1, 2)
    model.slope, model.intercept = fit_logistic(seen[:, 1], (seen[:, 0] > 0).astype(float))
    return model


def score_quality(documents: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score``, the chance that the whole text is good.

    A null text is scored as an empty one.  Repeated rows stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch, texts in text_slices(batches):
            x = m.differences([t.encode() for t in texts.to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chance(x, m.slope, m.intercept))], names=["key", "score"])

    return rows.mapInArrow(score, f"key {rows.schema[0].dataType.simpleString()}, score double").withColumnRenamed("key", key)
