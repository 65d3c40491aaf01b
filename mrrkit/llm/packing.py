"""Packing of tokenized examples into training sequences by vector bin packing.

A sequence has three limits at once: tokens, segments and tokens that bear
loss.  Each sequence is filled greedily with the example whose demand has the
largest dot product with the room that is left; when nothing fits whole, an
example is cut to fill the rest.  Every partition packs what it reads from a
pool of bounded size, so nothing is shuffled and memory stays flat.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.llm.arrow_text import ragged_take, text_slices

POOL = 2048
KNOWN_WORDS = 400_000  # some 20 MB in a worker
WORDS = 100_000


@dataclass(frozen=True)
class Limits:
    """Limits of one sequence.  An example is cut only into pieces of ``shortest_cut`` tokens or more."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048
    shortest_cut: int = 8


class Pool:
    """Examples that wait for a sequence: number, start, end and first loss-bearing token of each."""

    def __init__(self, limits: Limits):
        self.limits, self.items = limits, np.zeros((0, 4), np.int64)

    def add(self, items: np.ndarray) -> None:
        self.items = np.concatenate([self.items, items])

    def _end(self, start: int, end: int, loss_from: int, tokens: int, loss: int) -> int:
        return min(end, start + tokens, max(start, loss_from) + loss)

    def sequence(self) -> list[tuple[int, int, int]]:
        """Fill one sequence: (example, start, end) of its pieces, in order."""
        most = self.limits
        number, start, end, loss_from = self.items.T.copy()
        tokens, loss = end - start, np.maximum(0, end - np.maximum(start, loss_from))
        room_tokens, room_segments, room_loss = most.tokens, most.segments, most.loss_tokens
        waiting, pieces = np.ones(len(number), bool), []
        while room_tokens and room_segments and waiting.any():
            fits = waiting & (tokens <= room_tokens) & (loss <= room_loss)
            whole = fits.any()
            match = tokens * (room_tokens / most.tokens**2) + room_segments / most.segments**2 + loss * (room_loss / most.loss_tokens**2)
            best = int(np.where(fits if whole else waiting, match, -1).argmax())
            to = end[best] if whole else self._end(start[best], end[best], loss_from[best], room_tokens, room_loss)
            if not whole and to - start[best] < min(most.shortest_cut, most.tokens):
                break
            pieces.append((int(number[best]), int(start[best]), int(to)))
            room_tokens -= to - start[best]
            room_loss -= max(0, to - max(start[best], loss_from[best]))
            room_segments -= 1
            start[best] = to
            tokens[best], loss[best] = end[best] - to, max(0, end[best] - max(to, loss_from[best]))
            waiting[best] = not whole
        self.items = np.stack([number, start, end, loss_from], axis=1)[waiting]
        return pieces


def form_ids(tokenizer, forms: pa.Array, mark: str = "|", together: int = 2000) -> tuple[np.ndarray, np.ndarray]:
    """Ids of words without white space, laid end to end, and their number per word.

    Many words are encoded in one call, with a mark between them; words that
    hold the mark themselves are encoded alone.
    """
    (mark_id,) = tokenizer.encode(mark, add_special_tokens=False).ids
    alone = pc.match_substring(forms, mark).to_numpy(zero_copy_only=False)
    count, found = np.zeros(len(forms), np.int64), []
    plain = forms.filter(pa.array(~alone)).to_pylist()
    for i in range(0, len(plain), together):  # one at a time: an encoding takes far more memory than its ids
        (e,) = tokenizer.encode_batch_fast([f" {mark} ".join([*plain[i : i + together], ""])], add_special_tokens=False)
        found.append(np.array(e.ids, np.int32))
    ids = np.concatenate([*found, np.zeros(0, np.int32)])
    marks = np.flatnonzero(ids == mark_id)
    count[~alone] = np.diff(marks, prepend=-1) - 1
    others = [e.ids for e in tokenizer.encode_batch_fast(forms.filter(pa.array(alone)).to_pylist(), add_special_tokens=False)]
    count[alone] = [len(x) for x in others]
    out, begin = np.zeros(int(count.sum()), np.int32), np.cumsum(count) - count
    every = np.arange(len(out))
    out[ragged_take(every, begin[~alone], count[~alone])] = np.delete(ids, marks)
    out[ragged_take(every, begin[alone], count[alone])] = [i for x in others for i in x]
    return out, count


class WordEncoder:
    """Encodes texts word by word, for tokenizers that drop white space; up to ``KNOWN_WORDS`` words are kept with their ids."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known, self.pool, self.count = pa.array([], pa.large_string()), np.zeros(0, np.int32), np.zeros(0, np.int64)

    def forms(self, forms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words: a pool, and where each word begins in it and how many ids it has."""
        place = pc.fill_null(pc.index_in(forms, value_set=self.known), -1).to_numpy()
        new = place < 0
        pool, fresh = form_ids(self.tokenizer, forms.filter(pa.array(new)))
        begin, count = np.zeros(len(forms), np.int64), np.zeros(len(forms), np.int64)
        begin[new], count[new] = len(self.pool) + np.cumsum(fresh) - fresh, fresh
        begin[~new], count[~new] = (np.cumsum(self.count) - self.count)[place[~new]], self.count[place[~new]]
        every = np.concatenate([self.pool, pool])
        room = KNOWN_WORDS - len(self.known)
        if room > 0 and len(fresh):
            self.known = pa.concat_arrays([self.known, forms.filter(pa.array(new))[:room]])
            self.count = np.append(self.count, fresh[:room])
            self.pool = every[: self.count.sum()]
        return every, begin, count


@lru_cache(1)
def word_encoder(spec: str) -> WordEncoder:
    """One encoder for all tasks of a worker."""
    return WordEncoder(spec)


def text_ids(encoder: WordEncoder, texts: pa.Array) -> Iterator[np.ndarray]:
    """Ids of each text in turn; each distinct word is encoded once, and about ``WORDS`` words are held as ids at a time."""
    split = pc.ascii_split_whitespace(texts)
    ends = np.append(0, np.cumsum(pc.list_value_length(split).to_numpy()))
    words = split.flatten().dictionary_encode()
    word, forms = words.indices.to_numpy(), words.dictionary
    del split, words
    pool, begin, count = encoder.forms(forms)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + WORDS, side="right")) - 1)
        some = word[ends[at] : ends[to]]
        ids = ragged_take(pool, begin[some], count[some])
        edges = np.append(0, np.cumsum(count[some]))[ends[at : to + 1] - ends[at]].tolist()
        yield from (ids[a:b] for a, b in pairwise(edges))
        at = to


def pack_texts(
    examples: DataFrame,
    tokenizer_file: str,
    limits: Limits = Limits(),
    end_id: int = 1,
    key: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize and pack every example; one row per piece.

    An example is the tokens of ``prompt`` (if given; they bear no loss), then
    those of ``text`` and ``end_id``.  Columns: ``key``, ``start`` (tokens of
    the example before the piece), ``length``, ``tokens`` (binary, 32-bit
    little-endian ids), ``doc_tokens`` (of the whole example), ``sequence_id``
    and ``offset`` (place in the sequence, without gaps from 0).

    A null or empty text is the end token alone.  Rows that repeat, or share a
    key, are packed each.  An empty table gives no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    shared = examples.sparkSession.sparkContext.broadcast(spec)
    before = F.col(prompt).cast("string") if prompt else F.lit("")
    rows = examples.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"), F.coalesce(before, F.lit("")).alias("prompt"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = word_encoder(shared.value)
        pool, waiting, made = Pool(limits), {}, [0, 0]  # waiting: ids, key and uses left of each example; made: examples, sequences
        first_sequence = TaskContext.get().partitionId() << 40

        def sequences(down_to: int) -> Iterator[pa.RecordBatch]:
            out = []
            while len(pool.items) > down_to:
                offset = 0
                for example, start, end in pool.sequence():
                    ids, name, used = waiting[example]
                    out.append((name, start, end - start, ids[start:end].tobytes(), len(ids), first_sequence + made[1], offset))
                    offset += end - start
                    if used + end - start == len(ids):
                        del waiting[example]
                    else:
                        waiting[example] = ids, name, used + end - start
                made[1] += 1
                if len(out) > 4000 or len(pool.items) <= down_to:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names=names)
                    out = []

        names, types = ["key", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"], None
        for batch, texts in text_slices(batches, max_bytes=6 << 20):  # more texts share more words
            types = types or [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            keys = batch.column(0).to_pylist()
            asked = text_ids(tokenizer, batch.column(2).cast(pa.large_string())) if prompt else repeat(np.zeros(0, np.int32), len(keys))
            items = []
            for i, (name, free, ids) in enumerate(zip(keys, asked, text_ids(tokenizer, texts), strict=True), 1):
                whole = np.concatenate([free, ids, [end_id]]).astype("<u4")
                waiting[made[0]] = whole, name, 0
                start = 0
                while start < len(whole):  # no piece is larger than a sequence
                    end = pool._end(start, len(whole), len(free), limits.tokens, limits.loss_tokens)
                    items.append((made[0], start, end, len(free)))
                    start = end
                made[0] += 1
                if i % POOL == 0 or i == len(keys):
                    pool.add(np.array(items, np.int64))
                    items = []
                    yield from sequences(POOL)
        yield from sequences(0)

    kind = rows.schema[0].dataType.simpleString()
    out = rows.mapInArrow(pack, f"key {kind}, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long")
    return out.withColumnRenamed("key", key)
