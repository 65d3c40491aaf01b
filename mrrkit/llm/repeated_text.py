"""Removal of long repeated passages by a sparse suffix array over the whole corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts
elsewhere.  Not every suffix is sorted: anchors chosen by content put the
places where suffixes start on the same grid in every copy of a passage.  A
place stands for a block of neighbouring starts and has two tokens: what all
strings of the block share, then everything they cover.

Sampled splitters deal the places out by their leading tokens; each bucket is
sorted by multikey quicksort, and neighbours are compared, across buckets too.
Equal tokens mean that the whole block repeats.  Where only the first token
agrees, the block is cut into finer ones and sorted again, down to single
starts, so the result is exact to the byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mrrkit.llm.arrow_text import flat_bytes, text_slices
from mrrkit.llm.tables import Workspace, only_listed

ANCHOR = 32  # bytes
STEPS = (100, 10, 1)  # starts in a block, for each round of sorting
SLICE = 1 << 20
BASE = 0x9E3779B97F4A7C15


@lru_cache(2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Fingerprints:
    """Fingerprints of any part of some bytes, from prefix sums of a polynomial."""

    def __init__(self, raw: np.ndarray):
        size = 1 << max(20, len(raw).bit_length())
        self.up = _powers(BASE, size)
        letters = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64)
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(letters[raw] * _powers(pow(BASE, -1, 1 << 64), size)[: len(raw)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.up[start]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``x[i : i + width]`` for each i that has so many."""
    n = len(x)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = x
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def first_places(raw: np.ndarray, ends: np.ndarray, prints: Fingerprints, length: int, step: int) -> np.ndarray:
    """Last starts of the blocks that hold every string of ``length`` bytes within a text; equal strings lie alike in theirs."""
    if len(raw) < length:
        return np.zeros(0, np.int64)
    at = np.arange(len(raw) - ANCHOR + 1)
    low = np.uint64((1 << len(raw).bit_length()) - 1)
    gram = (prints.of(at, at + ANCHOR) & ~low) | at.astype(np.uint64)
    start = np.flatnonzero(np.repeat(ends[1:], np.diff(ends)) - np.arange(len(raw)) >= length)
    anchor = (sliding_minimum(gram, length - ANCHOR + 1)[start] & low).astype(np.int64)
    last = anchor - (anchor - start) // step * step
    return np.unique(last[np.append(True, last[1:] != last[:-1])]) if len(last) else last


def finer_places(places: np.ndarray, coarse: int, step: int, begin: int, end: int, length: int) -> np.ndarray:
    """The blocks of ``step`` starts within blocks of ``coarse`` starts, without those that hold no whole string of the text."""
    fine = np.unique((places[:, None] - np.arange(0, coarse, step)).ravel())
    return fine[(fine >= begin) & (fine - step + 1 <= end - length)]


def tokens(prints: Fingerprints, last: np.ndarray, begin: np.ndarray, end: np.ndarray, length: int, step: int) -> tuple[np.ndarray, np.ndarray]:
    """What the strings of each block share, and all that they cover within the text."""
    first = last - step + 1
    low, high = np.maximum(first, begin), np.minimum(last + length, end)
    cut = ((low - first) * 1009 + (last + length - high)).astype(np.uint64) * np.uint64(BASE)
    return prints.of(last, first + length).view(np.int64), (prints.of(low, high) ^ cut).view(np.int64)


def multikey_sort(*keys: np.ndarray) -> np.ndarray:
    """The order of rows by their first key, then, within each run of equals, by the next one."""
    order = np.argsort(keys[0], kind="quicksort")
    for depth in range(1, len(keys)):
        same = np.ones(max(0, len(order) - 1), bool)
        for key in keys[:depth]:
            same &= key[order[1:]] == key[order[:-1]]
        tied = np.flatnonzero(np.append(same, False) | np.append(False, same)) if len(order) else order
        if not len(tied):
            break
        run = np.cumsum(np.append(True, ~same))[tied]
        order[tied] = order[tied[np.lexsort((keys[depth][order[tied]], run))]]
    return order


PLACE = "id long, check int, last int"
SORTED = f"{PLACE}, whole boolean, part boolean, bucket int, edge int, shared long, covered long"


def compare_places(places: DataFrame, work: Workspace) -> DataFrame:
    """Places of which the whole block repeats (``whole``), or whose first token agrees with another's (``part``)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        shared, covered = (table.column(c).to_numpy() for c in ("shared", "covered"))
        order = multikey_sort(shared, covered)
        shared, covered = shared[order], covered[order]
        alike = shared[1:] == shared[:-1]
        equal = alike & (covered[1:] == covered[:-1])
        beside = lambda x: np.append(x, False) | np.append(False, x)
        whole, part = beside(equal), beside(alike & ~equal)
        edge = np.zeros(len(order), np.int32)
        edge[0] += 1
        edge[-1] += 2
        kept = np.flatnonzero(whole | part | (edge > 0))
        rows = table.take(pa.array(order[kept]))
        columns = [*(rows.column(c).combine_chunks() for c in ("id", "check", "last")), whole[kept], part[kept], np.full(len(kept), TaskContext.get().partitionId(), np.int32), edge[kept], *(pa.array(x[kept], mask=edge[kept] == 0) for x in (shared, covered))]
        yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=["id", "check", "last", "whole", "part", "bucket", "edge", "shared", "covered"])

    found = work.save(places.repartitionByRange("shared", "covered", "tie").mapInArrow(compare, SORTED))
    # The ends of neighbouring buckets: two rows for each bucket.
    ends, more = sorted(found.where("edge > 0").collect(), key=lambda r: (r.bucket, r.edge)), []
    for a, b in zip((r for r in ends if r.edge >= 2), (r for r in ends if r.edge != 2 and r.bucket > ends[0].bucket), strict=False):
        if a.shared == b.shared:
            more += [(r.id, r.check, r.last, a.covered == b.covered, a.covered != b.covered) for r in (a, b)]
    found = found.where("whole or part").select("id", "check", "last", "whole", "part")
    return found.unionByName(places.sparkSession.createDataFrame(more, found.schema)) if more else found


def repeated_blocks(documents: DataFrame, work: Workspace, text: str = "text", tie: str = "doc_id", length: int = 400) -> DataFrame:
    """``id``, ``check`` (of the text) and ``blocks``: last start and size of each block of repeated strings."""
    texts = documents.select(*text_key(F.col(text)), F.hash(tie).alias("tie"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    schema = f"{PLACE}, tie int, shared long, covered long"

    def of_step(coarse: int, step: int):
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, slices in text_slices(batches, max_bytes=SLICE):
                raw, ends = flat_bytes(slices)
                prints = Fingerprints(raw)
                if coarse:
                    found = [finer_places(np.array(p) + a, coarse, step, a, b, length) for p, a, b in zip(batch.column("places").to_pylist(), ends[:-1], ends[1:], strict=True)]
                    last = np.concatenate([*found, np.zeros(0, np.int64)])
                    row = np.repeat(np.arange(len(found)), [len(f) for f in found])
                else:
                    last = first_places(raw, ends, prints, length, step)
                    row = np.searchsorted(ends, last, side="right") - 1
                shared, covered = tokens(prints, last, ends[row], ends[row + 1], length, step)
                rows = pa.array(row)
                yield pa.RecordBatch.from_arrays([batch.column("id").take(rows), batch.column("check").take(rows), pa.array((last - ends[row]).astype(np.int32)), batch.column("tie").take(rows), pa.array(shared), pa.array(covered)], names=["id", "check", "last", "tie", "shared", "covered"])
            _powers.cache_clear()

        return place

    whole, part, coarse = [], None, 0
    for step in STEPS:
        rows = texts
        if part is not None:
            grouped = part.distinct().groupBy("id", "check").agg(F.collect_list("last").alias("places"))  # as many as a text has at most
            rows = only_listed(texts, part, "id").join(grouped, ["id", "check"])
        found = compare_places(rows.mapInArrow(of_step(coarse, step), schema), work)
        whole.append(found.where("whole").select("id", "check", "last", F.lit(step).alias("size")))
        part, coarse = found.where("part").select("id", "check", "last"), step
    blocks = whole[0].unionByName(whole[1]).unionByName(whole[2]).distinct()
    return blocks.groupBy("id", "check").agg(F.collect_list(F.struct("last", "size")).alias("blocks"))


def text_key(text) -> list:
    """Two hashes that stand for a text."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return [F.xxhash64(text).alias("id"), F.hash(text).alias("check")]


def repeated_spans(last: np.ndarray, many: np.ndarray, size: int, length: int) -> list[tuple[int, int]]:
    """The maximal runs of bytes that blocks, by last start and size, cover of a text of ``size`` bytes."""
    covered = np.zeros(size + 1, np.int32)
    np.add.at(covered, np.maximum(0, last - many + 1), 1)
    np.add.at(covered, np.minimum(size, last + length), -1)
    edge = np.flatnonzero(np.diff(np.cumsum(covered) > 0, prepend=False))
    return list(zip(edge[::2].tolist(), edge[1::2].tolist(), strict=True))


def remove_repeats(documents: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text", digest: bool = False) -> DataFrame:
    """Remove each byte that a repeated string of ``length`` bytes covers; matches never cross texts.

    Returns all columns but the text, in the struct ``row``, with ``kept``
    (binary: the bytes that are left, joined), ``n_bytes``, ``n_removed`` and
    ``n_spans``.  Strings are judged on the input: every copy of a passage
    goes.  A null text is an empty one.  Equal rows are copies of each other.
    With ``digest``, ``kept`` is the SHA-256 of those bytes.
    """
    work = Workspace(documents.sparkSession, "repeated-text")
    blocks = work.save(repeated_blocks(documents, work, text, key, length))
    others = [f for f in documents.schema.fields if f.name != text]
    rows = documents.select(F.struct(*(F.col(f"`{f.name}`") for f in others)).alias("row"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"), *text_key(F.col(text)))
    changed = only_listed(rows, blocks, "id").join(blocks, ["id", "check"], "left")
    same = only_listed(rows, blocks, "id", listed=False).withColumn("blocks", F.lit(None).cast(blocks.schema["blocks"].dataType))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, max_bytes=SLICE):
            raw, ends = flat_bytes(texts)
            whole, kept, counts = memoryview(raw), [], []
            for a, b, found in zip(ends[:-1].tolist(), ends[1:].tolist(), batch.column("blocks"), strict=True):
                spans = repeated_spans(*(found.values.field(k).to_numpy() for k in ("last", "size")), b - a, length) if found.is_valid else []
                edges = [a, *(a + x for s in spans for x in s), b]
                left = [whole[x:y] for x, y in zip(edges[::2], edges[1::2], strict=True)]
                counts.append((b - a, b - a - sum(map(len, left)), len(spans)))
                kept.append(sha256(b"".join(left)).digest() if digest else b"".join(left))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in zip(*counts, strict=True))], names=["row", "kept", "n_bytes", "n_removed", "n_spans"])

    schema = T.StructType([rows.schema["row"], T.StructField("kept", T.BinaryType()), *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans"))])
    return changed.select("row", "text", "blocks").unionByName(same.select("row", "text", "blocks")).mapInArrow(cut, schema)


def documents_cut(documents: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, with all their columns, and repeated strings cut from the text; characters that a cut splits go too."""
    cut = remove_repeats(documents, length, key, text)
    left = F.when(F.col("n_removed") > 0, F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))).otherwise(F.col("kept").cast("string"))
    return cut.select(*(left.alias(c) if c == text else F.col(f"row.`{c}`") for c in documents.columns))
