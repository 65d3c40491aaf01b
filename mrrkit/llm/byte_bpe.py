"""Byte-level BPE encoding and decoding with a transducer lexicon.

A first pass counts the words of the corpus and compiles the frequent ones,
with their token ids, into a minimal acyclic transducer (``lexicon``).  The
second pass splits each batch of texts into words, looks the distinct ones up,
merges the unseen ones exactly by the vocabulary's merge ranks, and decodes the
ids back.  Ids equal those of the ``tokenizers`` library for the same file.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.llm.arrow_text import flat_bytes, ragged_take, record_batch, text_slices
from mrrkit.llm.lexicon import Lexicon, compile_lexicon

LETTER, NUMBER, SPACE, SPECIAL = 1, 2, 3, 4
NO_RANK = np.iinfo(np.int32).max
LONGEST_SIDE_BY_SIDE = 48


@lru_cache(1)
def character_classes() -> np.ndarray:
    """Letter, number, white space or other (0), for every code point."""
    out = np.zeros(0x110000, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, every):
            skip = 0x800 * (m.start() >= 0xD800)
            out[m.start() + skip : m.end() + skip] = kind
    return out


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, mapped to the byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """Vocabulary, merge ranks and special tokens of a byte-level BPE file."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        vocabulary, symbols = model["model"]["vocab"], byte_symbols()
        self.special = {t["content"].encode(): t["id"] for t in model["added_tokens"]}
        special_ids = {i: text for text, i in self.special.items()}
        size = max([*vocabulary.values(), *self.special.values()]) + 1
        token_bytes = [b""] * size
        for token, i in vocabulary.items():
            token_bytes[i] = special_ids.get(i) or bytes(symbols[c] for c in token)
        for i, text in special_ids.items():
            token_bytes[i] = text
        self.token_bytes = pa.array(token_bytes, pa.large_binary())
        self.of_byte = np.zeros(256, np.int64)
        for c, b in symbols.items():
            self.of_byte[b] = vocabulary[c]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        key = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64)
        new = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        order = np.argsort(key)
        self.key, self.rank, self.new = key[order], order, new[order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rank (NO_RANK: none) and merged id of each pair; an id of -1 stands for the end of the word."""
        want = (left << 32) | (right & 0xFFFFFFFF)
        at = np.minimum(np.searchsorted(self.key, want), len(self.key) - 1)
        hit = (self.key[at] == want) & (left >= 0) & (right >= 0)
        return np.where(hit, self.rank[at], NO_RANK), self.new[at]

    def merge_long(self, ids: np.ndarray) -> list[int]:
        """Merge one long word: a heap of pairs by rank and place over a linked list of tokens."""
        ids, n = ids.tolist(), len(ids)
        after, before = [*range(1, n), -1], [-1, *range(n - 1)]
        rank, new = self.ranks(np.array(ids[:-1]), np.array(ids[1:]))
        heap = [(int(r), i, ids[i], ids[i + 1], int(m)) for i, (r, m) in enumerate(zip(rank, new, strict=True)) if r < NO_RANK]
        heapq.heapify(heap)
        while heap:
            _, i, a, b, merged = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = merged, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0:
                    r, m = self.ranks(np.array([ids[x]]), np.array([ids[y]]))
                    if r[0] < NO_RANK:
                        heapq.heappush(heap, (int(r[0]), x, ids[x], ids[y], int(m[0])))
        return [i for i in ids if i >= 0]

    def merge_words(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of each word, laid end to end, and their number per word: the lowest-ranked pair merges first."""
        count, found = np.zeros(len(starts), np.int64), []
        low = 0
        for high in (4, 8, 12, 20, LONGEST_SIDE_BY_SIDE):
            rows = np.flatnonzero((lengths > low) & (lengths <= high))
            low = high
            for part in np.array_split(rows, len(rows) // 100_000 + 1):
                if len(part):
                    found.append((part, *self._merge_block(data, starts[part], lengths[part], high)))
        for row in np.flatnonzero(lengths > LONGEST_SIDE_BY_SIDE):
            ids = self.merge_long(self.of_byte[data[starts[row] : starts[row] + lengths[row]]])
            found.append((np.array([row]), np.array(ids), np.array([len(ids)])))
        for rows, _, n in found:
            count[rows] = n
        out, begin = np.zeros(int(count.sum()), np.int64), np.cumsum(count) - count
        for rows, ids, n in found:
            out[ragged_take(np.arange(len(out)), begin[rows], n)] = ids
        return out, count

    def _merge_block(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        column = np.arange(width)
        inside = column < lengths[:, None]
        ids = np.where(inside, self.of_byte[data[np.where(inside, starts[:, None] + column, 0)]], -1)
        ids = np.concatenate([ids, np.full((len(ids), 1), -1)], axis=1)
        rank, new = self.ranks(ids[:, :-1], ids[:, 1:])
        result, rows = ids.copy(), np.arange(len(ids))
        while True:
            best = rank.argmin(axis=1)
            some = rank[np.arange(len(rank)), best] < NO_RANK
            if not some.all():
                result[rows[~some]] = ids[~some]
                ids, rank, new, best, rows = ids[some], rank[some], new[some], best[some], rows[some]
            if not len(rows):
                break
            every = np.arange(len(rows))
            ids[every, best] = new[every, best]
            for a in (ids, rank, new):  # close the gap that the right half leaves
                a[:, :-1] = np.where(np.arange(a.shape[1] - 1) > best[:, None], a[:, 1:], a[:, :-1])
            ids[:, -1] = -1
            rank[:, -1] = NO_RANK
            for place, valid in ((best, None), (best - 1, best > 0)):
                r = every if valid is None else every[valid]
                p = place if valid is None else place[valid]
                rank[r, p], new[r, p] = self.ranks(ids[r, p], ids[r, p + 1])
        kept = result >= 0
        return result[kept], kept.sum(axis=1)


def word_offsets(raw: np.ndarray, text_ends: np.ndarray, special: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which words start, and which of the words are special tokens.

    Words follow the split of byte-level BPE: contractions ('s 't 're 've 'm
    'll 'd), runs of letters, of numbers and of other characters with the space
    before them, and white space otherwise.  ``text_ends`` has the n + 1
    offsets of the texts; no word crosses them.
    """
    n_bytes = len(raw)
    blob = raw.tobytes()
    code = np.frombuffer(blob.decode("utf-8").encode("utf-32-le"), np.uint32)
    n = len(code)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, bool)
    lead = (raw & 0xC0) != 0x80
    byte_at = np.append(np.flatnonzero(lead), n_bytes)
    kind = character_classes()[code]
    first = np.zeros(n + 1, bool)  # a text or a special token starts here, or has ended
    inner = text_ends[text_ends < n_bytes]
    first[np.searchsorted(byte_at, inner)] = True
    first[n] = True
    special_at = []
    for token in special:
        at = blob.find(token)
        while at >= 0:
            a, b = np.searchsorted(byte_at, (at, at + len(token)))
            if not first[a + 1 : b].any():
                first[a] = first[b] = True
                kind[a:b] = SPECIAL
                special_at.append(a)
            at = blob.find(token, at + len(token))
    change = first[:n].copy()
    change[1:] |= kind[1:] != kind[:-1]
    start = change.copy()
    space = kind == SPACE
    run_starts = np.flatnonzero(change)
    # The last white space before other characters goes with them if it is a plain space, and is a word of its own if not.
    begins = run_starts[(run_starts > 0) & ~space[run_starts] & ~first[run_starts]]
    begins = begins[space[begins - 1]]
    start[begins - 1] = True
    joined = begins[code[begins - 1] == 32]
    start[joined] = False
    # Contractions: an apostrophe that starts a word, and the letters after it.
    quote = np.flatnonzero((code == 39) & start[:n])
    c1 = np.where((quote + 1 < n) & ~first[np.minimum(quote + 1, n)], code[np.minimum(quote + 1, n - 1)], 0)
    c2 = np.where((quote + 2 < n) & ~first[np.minimum(quote + 1, n)] & ~first[np.minimum(quote + 2, n)], code[np.minimum(quote + 2, n - 1)], 0)
    short = np.isin(c1, [ord(c) for c in "stmd"])
    long = np.zeros(len(quote), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (c1 == ord(a)) & (c2 == ord(b))
    for some, size in ((quote[short], 2), (quote[long], 3)):
        start[some + 1] = False
        after = some + size
        after = after[after < n]
        # What follows starts a word, unless it is white space that has joined the next word already.
        start[after] = True
    flags = np.zeros(n, bool)
    flags[special_at] = True
    at = np.flatnonzero(start)
    return byte_at[at], flags[at]


def distinct_words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For words laid end to end: the number of each word's distinct form; bytes, starts and lengths of the forms."""
    ends = np.append(offsets, len(raw)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets), [None, pa.py_buffer(ends), pa.py_buffer(raw)])
    coded = words.dictionary_encode()
    forms = coded.dictionary
    at = np.frombuffer(forms.buffers()[1], np.int64)[: len(forms) + 1]
    return coded.indices.to_numpy(), np.frombuffer(forms.buffers()[2] or b"\0", np.uint8), at[:-1], np.diff(at)


class Encoder:
    """Encodes batches of texts: known words by the lexicon, the others by exact merging."""

    def __init__(self, bpe: ByteBpe, lexicon: Lexicon | None = None):
        self.bpe, self.lexicon = bpe, lexicon

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of large_string texts, laid end to end, and the n + 1 offsets of the texts in them."""
        raw, text_ends = flat_bytes(texts)
        offsets, special = word_offsets(raw, text_ends, list(self.bpe.special))
        if not len(offsets):
            return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
        word, data, starts, lengths = distinct_words(raw, offsets)
        place = self.lexicon.find(data, starts, lengths) if self.lexicon else np.full(len(starts), -1)
        known, unseen = np.flatnonzero(place >= 0), np.flatnonzero(place < 0)
        merged, count_unseen = self.bpe.merge_words(data, starts[unseen], lengths[unseen])
        count, begin, pool = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64), merged
        count[unseen], begin[unseen] = count_unseen, np.cumsum(count_unseen) - count_unseen
        if len(known):
            ends = self.lexicon.ends
            count[known], begin[known] = ends[place[known] + 1] - ends[place[known]], ends[place[known]] + len(merged)
            pool = np.concatenate([merged, self.lexicon.ids])
        per_word, from_pool = count[word], begin[word]
        if special.any():
            ids = [self.bpe.special[data[starts[w] : starts[w] + lengths[w]].tobytes()] for w in word[special]]
            from_pool, per_word = from_pool.copy(), per_word.copy()
            from_pool[special], per_word[special] = len(pool) + np.arange(len(ids)), 1
            pool = np.concatenate([pool, ids])
        ids = ragged_take(pool, from_pool, per_word)
        before = np.append(0, np.cumsum(per_word))
        return ids, before[np.searchsorted(offsets, text_ends)]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The UTF-8 text of each list of ids; bytes that are no UTF-8 become replacement characters."""
        joined = self.bpe.token_bytes.take(pa.array(ids))
        at = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(ids) + 1] if len(ids) else np.zeros(1, np.int64)
        data = memoryview(joined.buffers()[2] or b"") if len(ids) else memoryview(b"")
        return [str(data[at[a] : at[b]], "utf-8", "replace").encode() for a, b in zip(ends[:-1], ends[1:], strict=True)]


def frequent_words(documents: DataFrame, spec: str, size: int, text: str = "text", per_slice: int = 3) -> list[bytes]:
    """The ``size`` most frequent words of the whole corpus.

    Counts of words that occur fewer than ``per_slice`` times in a slice of
    texts are left out: the lexicon only saves time, whatever it holds.
    """
    schema = pa.schema([("word", pa.binary()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special = [t["content"].encode() for t in json.loads(spec)["added_tokens"]]
        for _, texts in text_slices(batches):
            raw, ends = flat_bytes(texts)
            offsets, is_special = word_offsets(raw, ends, special)
            if not len(offsets):
                continue
            word, data, starts, lengths = distinct_words(raw, offsets)
            n = np.bincount(word[~is_special], minlength=len(starts))
            some = np.flatnonzero((n >= per_slice) & (lengths <= LONGEST_SIDE_BY_SIDE))
            yield record_batch(schema, [data[a : a + k].tobytes() for a, k in zip(starts[some], lengths[some], strict=True)], n[some])

    counts = documents.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "word binary, n long")
    rows = counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size).collect()
    return [bytes(r.word) for r in rows]


def word_lexicon(words: list[bytes], bpe: ByteBpe) -> bytes:
    """The compiled lexicon of the words with their token ids."""
    lengths = np.array([len(w) for w in words], np.int64)
    ids, count = bpe.merge_words(np.frombuffer(b"".join(words) or b"\0", np.uint8), np.cumsum(lengths) - lengths, lengths)
    ends = np.append(0, np.cumsum(count))
    return compile_lexicon({w: ids[a:b].tolist() for w, a, b in zip(words, ends[:-1], ends[1:], strict=True)})


def encode_decode(documents: DataFrame, tokenizer_file: str, lexicon_size: int = 50_000, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text, decode the ids, and return both: ``key``, ``ids`` (array of int), ``decoded`` (binary, UTF-8).

    A null or empty text has no ids.  Repeated rows stay; other columns are
    not read.  ``tokenizer_file`` is read on the driver only.
    """
    return _encoded(documents, tokenizer_file, lexicon_size, key, text, "ids array<int>, decoded binary", lambda ids, decoded: (ids.astype(np.int32), decoded))


def encoding_digests(documents: DataFrame, tokenizer_file: str, lexicon_size: int = 50_000, key: str = "doc_id", text: str = "text") -> DataFrame:
    """As ``encode_decode``, with sizes and SHA-256 digests in place of the ids and texts: ``n_tokens``, ``ids_sha256``
    (of the ids as little-endian 32-bit integers) and ``decoded_sha256``."""
    sha = lambda b: hashlib.sha256(b).hexdigest()
    return _encoded(documents, tokenizer_file, lexicon_size, key, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", lambda ids, decoded: (len(ids), sha(ids.astype("<u4").tobytes()), sha(decoded)))


def _encoded(documents: DataFrame, tokenizer_file: str, lexicon_size: int, key: str, text: str, columns: str, row) -> DataFrame:
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    image = word_lexicon(frequent_words(documents, spec, lexicon_size, text), ByteBpe(spec))
    shared = documents.sparkSession.sparkContext.broadcast((spec, image))  # both of bounded size
    out = documents.select(F.col(key), F.col(text).cast("string").alias("text"))
    names = [c.split()[0] for c in columns.split(", ")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec, image = shared.value
        encoder = Encoder(ByteBpe(spec), Lexicon(image))
        for batch, texts in text_slices(batches):
            ids, ends = encoder.encode(texts)
            rows = [row(ids[a:b], d) for a, b, d in zip(ends[:-1], ends[1:], encoder.decode(ids, ends), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) if not isinstance(c[0], np.ndarray) else pa.array(c, pa.list_(pa.int32())) for c in zip(*rows, strict=True))], names=[key, *names])

    return out.mapInArrow(encode, f"`{key}` {out.schema[0].dataType.simpleString()}, {columns}")
