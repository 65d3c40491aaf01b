"""Personal data in texts: exact patterns, and a boosted-tree model for other ways to write the same.

Spans that an exact pattern confirms are always reported.  High-recall
generators propose further spans that look alike (numbers without a plus sign,
``name (at) host``, ...); boosted trees judge them by format and context, and
those above a threshold calibrated for precision are added.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mrrkit.llm.arrow_text import text_slices
from mrrkit.llm.boosted_trees import BoostedTrees

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number that fails from its first digit fails from the later ones too, so these start at first digits only.
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]")

GENERATORS = {
    "email": re.compile(r"[\w.+-]{1,64} ?(?:\(at\)|\[at\]|\{at\}|＠) ?[\w-]{1,63}(?: ?(?:\.|\(dot\)|\[dot\]|\{dot\}) ?[\w-]{1,63})+", re.I),
    "ip": re.compile(r"(?<![0-9.])[0-9]{1,3}(?: ?[.] ?[0-9]{1,3}){3}(?![0-9.])"),
    "card": re.compile(r"(?<![0-9])[0-9](?:[ .-]?[0-9]){12,18}(?![0-9])"),
    "phone": re.compile(r"(?<![\w+])\(?[0-9]{1,4}\)?(?:[ .()-]{1,2}[0-9]{2,4}){2,5}(?!\w)"),
}
OBFUSCATED = re.compile(r"[(\[{]at[)\]}]|＠", re.I)
CUES = [re.compile(p, re.I) for p in (r"\b(?:tel|phone|call|fax|mobile|cell|telefon|t[eé]l[eé]fono?)", r"\b(?:e-?mail|mail|contact|write)", r"\b(?:card|visa|credit|pay|karte|carte|tarjeta)", r"\b(?:ip|host|server|address)", r"\b(?:no|nr|id|order|invoice|version|isbn|page)\b")]
BEFORE = 32


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def confirmed_spans(text: str) -> list[Span]:
    """Spans that the exact patterns confirm, by kind and start; leftmost matches without overlaps within a kind."""
    out, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            last = domain.end()
            out.append(("email", start, last))
        at = text.find("@", max(at + 1, last))
    if not DIGITS.search(text):
        return out
    out += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p := g.lstrip("0")) < 3 or len(p) == 3 and p <= "255" for g in m.groups())]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := m.group().replace(" ", "").replace("-", "")) <= 19 and luhn(d):
            out.append(("card", *m.span()))
    if "+" in text:
        out += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(DIGITS.findall(m.group())) <= 15]
    return out


def candidate_spans(text: str) -> list[Span]:
    """Spans that look like personal data, of any kind; they may overlap."""
    kinds = (["email"] if OBFUSCATED.search(text) else []) + (["ip", "card", "phone"] if DIGITS.search(text) else [])
    return [(k, *m.span()) for k in kinds for m in GENERATORS[k].finditer(text)]


def features(kind: str, span: str, before: str, after: str) -> list[float]:
    """Format of a span, and its context."""
    groups = [len(g) for g in re.findall(r"[0-9]+", span)] or [0]
    digits = re.sub(r"[^0-9]", "", span)
    return [
        *(kind == k for k in KINDS), len(span), len(digits), len(set(digits)), len(groups), groups[0], groups[-1], max(groups), min(groups),
        span.count("."), span.count("-"), span.count(" "), span.count("("), "+" in span, kind == "card" and luhn(digits),
        before[-1:].isspace() or not before, before[-1:].isalnum(), after[:1].isspace() or not after, after[:1].isalnum(),
        *(bool(c.search(before)) for c in CUES),
    ]


def rewritten(kind: str, span: str, turn: int) -> str:
    """The same value written in a way that the exact patterns miss: still personal, so it teaches the model."""
    if kind == "email":
        name, host = span.split("@", 1)
        return f"{name} (at) {host.replace('.', ' (dot) ')}" if turn % 2 else f"{name}[at]{host}"
    if kind == "phone":
        return span.lstrip("+")
    return span.replace(".", " . ") if kind == "ip" else span.replace(" ", ".")


def training_rows(text: str) -> list[list[float]]:
    """Features and label of the spans of one text: confirmed ones, their other writings, and numbers that no pattern confirms.

    Disguised addresses in the text are left out: nothing says that they are not personal.
    """
    rows, known = [], confirmed_spans(text)
    for turn, (kind, a, b) in enumerate(known):
        before, after = text[max(0, a - BEFORE) : a], text[b : b + 1]
        rows += [[*features(kind, s, before, after), 1.0] for s in (text[a:b], rewritten(kind, text[a:b], turn))]
    for kind, a, b in outside([s for s in candidate_spans(text) if s[0] != "email"], known):
        rows.append([*features(kind, text[a:b], text[max(0, a - BEFORE) : a], text[b : b + 1]), 0.0])
    return rows


def outside(spans: list[Span], taken: list[Span]) -> list[Span]:
    """The spans that overlap none of ``taken``."""
    if not spans or not taken:
        return spans
    ranges = sorted((a, b) for _, a, b in taken)
    starts, ends = np.array([a for a, _ in ranges]), np.maximum.accumulate([b for _, b in ranges])
    return [s for s in spans if not (i := int(np.searchsorted(starts, s[2]))) or ends[i - 1] <= s[1]]


def fit_span_model(documents: DataFrame, text: str = "text", sample_texts: int = 20_000, sample_spans: int = 100_000, precision: float = 0.95) -> tuple[BoostedTrees, float]:
    """Fit the trees and their threshold on spans of about ``sample_texts`` texts (all texts, if fewer),
    at most ``sample_spans`` of them, drawn by a hash.

    The threshold is the lowest score at which, on spans kept out of the fit,
    at least ``precision`` of the spans above it are personal data.
    """
    rows = documents.select(F.col(text).cast("string").alias("text")).where("text is not null")
    total = documents.count()
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, sample_texts / max(1, total))))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            found = [r for t in texts.to_pylist() for r in training_rows(t)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64()))], names=["row"])

    table = np.array(sorted(r.row for r in chosen.mapInArrow(gather, "row array<double>").orderBy(F.xxhash64("row")).limit(sample_spans).collect()))
    if not len(table):
        return BoostedTrees(), 1.0
    held = np.arange(len(table)) % 4 == 0
    model = BoostedTrees().fit(table[~held, :-1], table[~held, -1])
    score, label = model.predict(table[held, :-1]), table[held, -1]
    order = np.argsort(-score, kind="stable")
    right = np.cumsum(label[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= precision)
    return model, max(0.5, float(score[order[good[-1]]])) if len(good) else 1.0


def personal_spans(text: str, model: BoostedTrees, threshold: float) -> tuple[list[Span], list[Span]]:
    """Confirmed spans, and all spans with those that the model adds; each by kind and start."""
    known = confirmed_spans(text)
    more = outside(candidate_spans(text), known)
    if more:
        score = model.predict(np.array([features(k, text[a:b], text[max(0, a - BEFORE) : a], text[b : b + 1]) for k, a, b in more], float))
        chosen: list[Span] = []
        for i in np.argsort(-score, kind="stable"):
            if score[i] > threshold:
                chosen += outside([more[i]], chosen)
        more = chosen
    return known, sorted([*known, *more], key=lambda s: (KINDS.index(s[0]), *s[1:]))


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span, or run of overlapping spans, replaced by its kind in square brackets."""
    out, at = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= at:
            out += [text[at:a], f"[{kind.upper()}]"]
        at = max(at, b)
    return "".join([*out, text[at:]])


def find_personal_data(documents: DataFrame, model: tuple[BoostedTrees, float] | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data in every whole text: ``key``, ``confirmed`` and ``spans`` (arrays of kind, start, end) and ``redacted``.

    Places count code points; ends are exclusive.  A null text has no spans and
    stays null; repeated rows stay; other columns are not read.  ``model``
    comes from ``fit_span_model`` and is fitted on the documents if not given.
    """
    model = model or fit_span_model(documents, text)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        as_structs = lambda spans: [dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans]
        for batch, texts in text_slices(batches):
            confirmed, every, clean = [], [], []
            for t in texts.to_pylist():
                known, spans = personal_spans(t, *shared.value)
                confirmed.append(as_structs(known))
                every.append(as_structs(spans))
                clean.append(redact(t, spans) if spans else t)
            clean = pa.array(clean, pa.string(), mask=batch.column(1).is_null().to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(confirmed, span), pa.array(every, span), clean], names=["key", "confirmed", "spans", "redacted"])

    spans = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([rows.schema["key"], T.StructField("confirmed", spans), T.StructField("spans", spans), T.StructField("redacted", T.StringType())])
    return rows.mapInArrow(find, schema).withColumnRenamed("key", key)


def redact_documents(documents: DataFrame, model: tuple[BoostedTrees, float] | None = None, text: str = "text") -> DataFrame:
    """The documents, with all their columns, and personal data in the text replaced by its kind."""
    model = model or fit_span_model(documents, text)
    others = [F.col(f"`{c}`") for c in documents.columns if c != text] or [F.lit(0).alias("none")]
    found = find_personal_data(documents.select(F.struct(*others).alias("row"), text), model, "row", text)
    return found.select(*(F.col("redacted").alias(c) if c == text else F.col(f"row.`{c}`") for c in documents.columns))
