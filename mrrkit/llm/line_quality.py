"""Quality rules for texts, and a line labeller that tells content from boilerplate.

Counts of words, symbols, repeated lines and repeated word windows give the
plain rules.  A linear-chain conditional random field then labels the lines of
each text; Viterbi decoding finds the best sequence, and the share of words in
content lines decides whether the text stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.llm.arrow_text import flat_bytes, ragged_take, text_slices
from mrrkit.llm.tables import labelled_texts

WINDOW = 8
BLANKS = (0x20, *range(0x09, 0x0E))
SYMBOLS = b"#*$%&|<>"
CONTENT = 1


def _table(members: bytes | tuple) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(members)] = True
    return out


IS_BLANK, IS_SYMBOL = _table(BLANKS), _table(SYMBOLS)
IS_UPPER, IS_DIGIT, IS_LOUD, IS_BAR = _table(range(65, 91)), _table(range(48, 58)), _table(b"!?"), _table(b"|")
IS_LETTER = _table((*range(65, 91), *range(97, 123), *range(128, 256)))


def _slices_as_binary(raw: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A number for each byte string ``raw[begin : begin + length]``; equal strings have equal numbers."""
    ends = np.append(0, np.cumsum(length)).astype(np.int64)
    data = ragged_take(raw, begin, length)
    parts = pa.Array.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])
    return parts.dictionary_encode().indices.to_numpy()


@dataclass
class Lines:
    """The lines of some texts, and what the rules count: per text the columns of ``counts``, per line ``words`` and ``features``."""

    counts: np.ndarray  # n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words
    text: np.ndarray  # of each line
    words: np.ndarray
    features: np.ndarray


def read_lines(texts: pa.Array) -> Lines:
    raw, ends = flat_bytes(texts)
    n = len(texts)
    # Words: runs of bytes that are not blank, cut at the texts' ends.
    inside = ~IS_BLANK[raw]
    starts_text = np.zeros(len(raw) + 1, bool)
    starts_text[ends] = True
    edge = np.diff(inside.astype(np.int8), prepend=0, append=0)
    begins = (edge[:-1] == 1) | (inside & starts_text[:-1])
    stops = (edge[1:] == -1) | (inside & starts_text[1:])
    word_at = np.flatnonzero(begins)
    word_size = np.flatnonzero(stops) + 1 - word_at
    text_of_word = np.searchsorted(ends, word_at, side="right") - 1
    word = _slices_as_binary(raw, word_at, word_size)
    n_words = np.bincount(text_of_word, minlength=n)
    total = lambda mask: np.diff(np.append(0, np.cumsum(mask))[ends])
    # Windows of words that a text has twice or more.
    repeated = np.zeros(len(word), bool)
    if len(word) >= WINDOW:
        size = len(word) - WINDOW + 1
        key = text_of_word[:size].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for i in range(WINDOW):
            key = (key ^ (word[i : i + size].astype(np.uint64) + np.uint64(1))) * np.uint64(0xBF58476D1CE4E5B9)
            key ^= key >> np.uint64(29)
        within = np.flatnonzero(text_of_word[:size] == text_of_word[WINDOW - 1 :])
        order = within[np.argsort(key[within], kind="stable")]
        same = key[order[1:]] == key[order[:-1]]
        twice = order[np.append(same, False) | np.append(False, same)] if len(order) else order
        cover = np.zeros(len(word) + 1, np.int64)
        np.add.at(cover, twice, 1)
        np.add.at(cover, twice + WINDOW, -1)
        repeated = np.cumsum(cover[:-1]) > 0
    # Lines: split at each newline, so a text has one more than newlines.
    newline = np.flatnonzero(raw == 10)
    line_at = np.sort(np.concatenate([ends[:-1], newline + 1]), kind="stable")
    text_of_line = np.repeat(np.arange(n), 1 + total(raw == 10))
    line_end = np.append(line_at[1:], len(raw)) - 1
    line_end[np.append(text_of_line[1:] != text_of_line[:-1], True)] += 1  # a text's last line has no newline
    length = line_end - line_at
    before = lambda mask: np.append(0, np.cumsum(mask))
    in_line = lambda mask: (c := before(mask))[line_end] - c[line_at]
    words = in_line(begins)
    line = _slices_as_binary(raw, line_at, length)
    key = text_of_line.astype(np.int64) * (int(line.max(initial=0)) + 1) + line
    first = np.zeros(len(key), bool)
    first[np.unique(key, return_index=True)[1]] = True
    again = ~first & (words > 0)
    counts = np.stack([n_words, total(inside & ((raw & 0xC0) != 0x80)), total(IS_SYMBOL[raw]), np.bincount(text_of_line, again, n), np.bincount(text_of_word, repeated, n)], axis=1).astype(np.int64)
    # Features of the lines; the share of distinct words needs each word's first use in its line.
    line_of_word = np.searchsorted(line_at, word_at, side="right") - 1
    fresh = np.bincount(line_of_word[np.unique(line_of_word.astype(np.int64) * (int(word.max(initial=0)) + 1) + word, return_index=True)[1]], minlength=len(line))
    some, chars = np.maximum(1, words), np.maximum(1, length)
    letters = np.maximum(1, in_line(IS_LETTER[raw]))
    last = np.where(length > 0, raw[np.maximum(line_end - 1, 0)] if len(raw) else 0, 0)
    features = np.stack([
        np.ones(len(line)), words == 0, np.log1p(words) / 4, in_line(IS_UPPER[raw]) / letters, np.minimum(2, in_line(IS_SYMBOL[raw]) / some), np.minimum(2, in_line(IS_LOUD[raw]) / some),
        np.minimum(1, in_line(IS_BAR[raw]) / some), in_line(IS_DIGIT[raw]) / chars, np.where(words > 3, 1 - fresh / some, 0), again, np.isin(last, list(b".!?")), np.minimum(3, chars / some / 8), np.bincount(line_of_word, repeated, len(line)) / some,
    ], axis=1)
    return Lines(counts, text_of_line, words, features)


def _steps(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First line and number of lines of each text, longest text first."""
    begin = np.flatnonzero(np.append(True, text[1:] != text[:-1])) if len(text) else np.zeros(0, np.int64)
    size = np.diff(np.append(begin, len(text)))
    order = np.argsort(-size, kind="stable")
    return begin[order], size[order]


@dataclass
class LineModel:
    """A conditional random field with two labels: weights of the features for content, and of each pair of neighbours."""

    weights: np.ndarray
    moves: np.ndarray

    def decode(self, lines: Lines) -> np.ndarray:
        """The best label of each line (1: content), by Viterbi over all texts side by side."""
        begin, size = _steps(lines.text)
        score = lines.features @ self.weights
        back, label = np.zeros((len(score), 2), np.int8), np.zeros(len(score), np.int8)
        best = np.stack([np.zeros(len(begin)), score[begin]], axis=1)
        for t in range(1, int(size.max(initial=0))):
            live = int(np.searchsorted(-size, -t, side="left"))  # texts with more than t lines come first
            path = best[:live, :, None] + self.moves
            at = begin[:live] + t
            back[at] = path.argmax(axis=1)
            best[:live] = path.max(axis=1)
            best[:live, 1] += score[at]
        now = best.argmax(axis=1).astype(np.int8)
        for t in range(int(size.max(initial=0)) - 1, -1, -1):
            live = int(np.searchsorted(-size, -t, side="left"))
            at = begin[:live] + t
            label[at] = now[:live]
            now[:live] = back[at, now[:live]]
        return label

    def gradient(self, features: np.ndarray, text: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of the log-likelihood of labels ``y``: what is seen less what the model expects, by forward and backward sums."""
        begin, size = _steps(text)
        score = np.stack([np.zeros(len(y)), features @ self.weights], axis=1)
        ahead, behind, pairs = score.copy(), np.zeros_like(score), np.zeros((2, 2))
        spans = [(t, int(np.searchsorted(-size, -t, side="left"))) for t in range(1, int(size.max(initial=0)))]
        for t, live in spans:
            at = begin[:live] + t
            ahead[at] += np.logaddexp.reduce(ahead[at - 1][:, :, None] + self.moves, axis=1)
        for t, live in reversed(spans):
            at = begin[:live] + t
            behind[at - 1] = np.logaddexp.reduce(self.moves + (score[at] + behind[at])[:, None, :], axis=2)
        whole = np.logaddexp.reduce(ahead + behind, axis=1)
        for t, live in spans:
            at = begin[:live] + t
            pairs += np.exp(ahead[at - 1][:, :, None] + self.moves + (score[at] + behind[at])[:, None, :] - whole[at][:, None, None]).sum(axis=0)
        follows = np.flatnonzero(text[1:] == text[:-1]) + 1
        seen = np.bincount(y[follows - 1] * 2 + y[follows], minlength=4).reshape(2, 2)
        return features.T @ (y - np.exp(ahead[:, 1] + behind[:, 1] - whole)), seen - pairs


def line_runs(begin: int, end: int, most: int, runs: int = 4) -> list[tuple[int, int]]:
    """All lines from ``begin`` to ``end``, or runs of neighbouring ones spread evenly from the first to the last, ``most`` in all."""
    if end - begin <= most:
        return [(begin, end)]
    size = max(1, most // runs)
    return [(int(a), int(a) + size) for a in np.linspace(begin, end - size, runs)]


def mixed_pages(bad: list, good: list) -> list[list[tuple[int, list]]]:
    """Runs of lines joined to pages, as (label, run): content between boilerplate, as web pages have it, and what is left over by itself."""
    n = min(len(good), len(bad) // 2)
    pages = [[(0, bad[2 * i]), (1, good[i]), (0, bad[2 * i + 1])] for i in range(n)]
    return pages + [[(0, run)] for run in bad[2 * n :]] + [[(1, run)] for run in good[n:]]


def fit_line_model(documents: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 1500, lines_each: int = 100, rounds: int = 150, key: str = "doc_id", text: str = "text") -> LineModel:
    """Fit on about ``sample`` labelled texts of either label (all, if fewer), with all
    lines of a text, or ``lines_each`` from all over it if it has more.

    The lines of a good text count as content and those of a bad one as
    boilerplate; lines that look alike in both pull the weights to neither side.
    Pages that mix runs of both teach where one kind ends and the other begins.
    """
    rows = labelled_texts(documents, labels, label, sample, key, text)

    def lines_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            lines, y = read_lines(texts), batch.column("label").to_pylist()
            ends = np.searchsorted(lines.text, np.arange(len(y) + 1))
            runs = [line_runs(a, b, lines_each) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            found = [[lines.features[a:b].ravel() for a, b in own] for own in runs]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.list_(pa.list_(pa.float64())))], names=["label", "runs"])

    found = sorted((int(r.label > 0), run) for r in rows.mapInArrow(lines_of, "label int, runs array<array<double>>").toLocalIterator() for run in r.runs)
    width = read_lines(pa.array([""], pa.large_string())).features.shape[1]
    model = LineModel(np.zeros(width), np.zeros((2, 2)))
    bad, good = ([run for y, run in found if y == label] for label in (0, 1))
    if not bad or not good:
        model.weights[0] = 1.0  # nothing to tell apart: every line is content
        return model
    pages = [[(y, np.array(lines).reshape(-1, width)) for y, lines in page] for page in mixed_pages(bad, good)]
    text_of = np.repeat(np.arange(len(pages)), [sum(len(lines) for _, lines in page) for page in pages])
    y = np.concatenate([np.full(len(lines), label) for page in pages for label, lines in page])
    x = np.concatenate([lines for page in pages for _, lines in page])
    squares = [np.full(width, 1e-8), np.full((2, 2), 1e-8)]
    for _ in range(rounds):  # ascent with a step of its own for each weight
        for part, g, s in zip((model.weights, model.moves), model.gradient(x, text_of, y), squares, strict=True):
            g = g / len(x) - 1e-4 * part
            s += g * g
            part += 0.5 * g / np.sqrt(s)
    return model


def judge_texts(documents: DataFrame, model: LineModel, content_share: float = 0.5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rules' counts and verdict for every whole text.

    Columns: ``key``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (fewer than 20 words,
    or over 30 % of them in repeated windows), ``content_share`` (of the words)
    and ``kept``.  A null text has no words and fails.  Repeated rows stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            lines = read_lines(texts)
            good = np.bincount(lines.text, lines.words * (shared.value.decode(lines) == CONTENT), len(texts))
            share = good / np.maximum(1, lines.counts[:, 0])
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, lines.counts.T.copy()), pa.array(share)], names=["key", *names, "content_share"])

    found = rows.mapInArrow(judge, f"key {rows.schema[0].dataType.simpleString()}, {', '.join(f'{n} long' for n in names)}, content_share double")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return found.select(F.col("key").alias(key), *names, failed.alias("base_failed"), "content_share", (~failed & (F.col("content_share") >= content_share)).alias("kept"))
