"""Similarity join of texts on word n-grams, with Bayesian pruning of candidates.

Texts with the same words are one class from the start.  MinHash bands bring
classes that may be similar into common groups; within a group the MinHash
values of two texts are compared a few at a time, and a pair is dropped once
the chance that it reaches the threshold, given the matches so far, is below a
tolerance.  The pairs that are left are compared exactly.  Groups of any size
are dealt out in blocks, and only counts and the links of a spanning forest
leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.llm.arrow_text import text_slices, word_forms
from mrrkit.llm.tables import Workspace, only_listed
from mrrkit.operators.components import connected_components


@dataclass(frozen=True)
class Similarity:
    """Threshold and precision of the join.

    With 30 bands of 5 values, a pair at similarity 0.8 has no common band
    with a chance of 7 in a million, and a more similar one more rarely.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 30
    rows: int = 5
    step: int = 25
    tolerance: float = 1e-6
    block: int = 1000

    @property
    def hashes(self) -> int:
        return self.bands * self.rows


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the word n-grams of each text, laid end to end; the n + 1 offsets of the texts; a digest of each text's words.

    A text of fewer words has one n-gram of them all, one without words none.
    """
    word, forms, ends = word_forms(texts)
    codes = np.fromiter((xxhash.xxh3_64_intdigest(w) if w else 0 for w in forms.to_pylist()), np.uint64, len(forms))[word]
    kept = codes != 0  # marks alone are no words
    before = np.append(0, np.cumsum(kept))
    codes, ends = codes[kept], before[ends]
    digests = np.array([xxhash.xxh3_128_digest(codes[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:], strict=True)], object)
    n = np.diff(ends)
    out, total = np.zeros(len(codes), np.uint64), np.zeros(len(codes), np.uint64)
    left = np.repeat(ends[1:], n) - np.arange(len(codes))
    for i in range(size):
        here = np.flatnonzero(left > i)
        total[here] = (total[here] ^ codes[here + i]) * np.uint64(0x9E3779B97F4A7C15)
        total[here] ^= total[here] >> np.uint64(32)
    starts = (left >= size) | (left == np.repeat(n, n))
    out = total[starts]
    return out, np.append(0, np.cumsum(np.maximum(n - size + 1, np.minimum(n, 1)))), digests


def minhash(values: np.ndarray, ends: np.ndarray, hashes: int) -> np.ndarray:
    """The smallest of each of ``hashes`` permutations over the values of every text; texts must have values."""
    rng = np.random.default_rng(20240229)
    flip, factor = rng.integers(0, 1 << 32, hashes, np.uint32), rng.integers(0, 1 << 31, hashes, np.uint32) * np.uint32(2) + np.uint32(1)
    small = (values >> np.uint64(32)).astype(np.uint32)
    out = np.zeros((len(ends) - 1, hashes), np.uint32)
    at = 0
    while at < len(out):  # parts that stay in the processor's cache
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + 50_000, side="right")) - 1)
        part, starts = small[ends[at] : ends[to]], ends[at:to] - ends[at]
        for k in range(hashes):
            out[at:to, k] = np.minimum.reduceat((part ^ flip[k]) * factor[k], starts)
        at = to
    return out


def fewest_matches(s: Similarity) -> list[int]:
    """For each step, the fewest matching values at which a pair still reaches the threshold with a chance above the tolerance."""
    x = (np.arange(20_000) + 0.5) / 20_000  # the similarity, each value as likely before any comparison
    out = []
    for n in range(s.step, s.hashes + 1, s.step):
        for m in range(n + 1):
            log = m * np.log(x) + (n - m) * np.log1p(-x)
            density = np.exp(log - log.max())
            if density[x >= s.threshold].sum() >= s.tolerance * density.sum():
                break
        out.append(m)
    return out


class Cell:
    """Texts to compare: all pairs of one block, or of two blocks with each other."""

    def __init__(self, s: Similarity, texts: pa.Array, signatures: np.ndarray, weights: np.ndarray, side: np.ndarray):
        self.s, self.signatures, self.weights, self.side = s, signatures, weights, side
        values, ends, _ = shingles(texts, s.words)
        # Numbers for the distinct n-grams of each text.
        text = np.repeat(np.arange(len(texts)), np.diff(ends))
        _, code = np.unique(values, return_inverse=True)
        pairs = np.unique(text * (int(code.max(initial=0)) + 1) + code)
        self.text, self.code = np.divmod(pairs, int(code.max(initial=0)) + 1)
        self.size = np.bincount(self.text, minlength=len(texts))
        self.ends = np.append(0, np.cumsum(self.size))
        self.mark = np.zeros(int(code.max(initial=0)) + 2, np.int64)

    def links(self, fewest: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """For each text, how many others it links to, copies counted, and the first text of its linked group."""
        n, s = len(self.size), self.s
        count, root = np.zeros(n, np.int64), list(range(n))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        two = self.side.any()
        for i in range(n if not two else int((self.side == 0).sum())):
            others = np.flatnonzero(self.side == 1) if two else np.arange(i + 1, n)
            matches = np.zeros(len(others), np.int64)
            for k, least in enumerate(fewest):
                if not len(others):
                    break
                part = slice(k * s.step, (k + 1) * s.step)
                matches += (self.signatures[others, part] == self.signatures[i, part]).sum(axis=1)
                alive = matches >= least
                others, matches = others[alive], matches[alive]
            if not len(others):
                continue
            self.mark[self.code[self.ends[i] : self.ends[i + 1]]] = 1
            size = self.size[others]
            before = np.cumsum(size) - size
            common = np.add.reduceat(self.mark[self.code[np.repeat(self.ends[others] - before, size) + np.arange(size.sum())]], before)
            self.mark[self.code[self.ends[i] : self.ends[i + 1]]] = 0
            linked = others[common >= s.threshold * (size + self.size[i] - common) - 1e-9]
            count[i] += self.weights[linked].sum()
            count[linked] += self.weights[i]
            for j in linked:
                a, b = find(i), find(int(j))
                root[max(a, b)] = min(a, b)
        return count, np.array([find(i) for i in range(n)], np.int64)


def similar_texts(documents: DataFrame, s: Similarity = Similarity(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """Join every text with all that are similar to it; one row per document.

    Columns: ``key``; ``class_id``, the smallest key among the documents that
    links connect to it; ``copy_of``, the smallest key with the same words; and
    ``n_links``, the number of other documents at the threshold or above.

    Texts without words (null and empty ones too) link to nothing.  Rows with
    a null key are left out; rows that share a key count as copies or links of
    each other like any others.
    """
    spark = documents.sparkSession
    work = Workspace(spark, "similar-texts")
    rows = documents.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema[0].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            values, ends, digests = shingles(texts, s.words)
            some = np.diff(ends) > 0
            signatures = iter(minhash(values, np.append(ends[:-1][some], ends[-1]), s.hashes))
            found = [next(signatures).tobytes() if x else None for x in some]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([d if x else None for d, x in zip(digests, some, strict=True)], pa.binary()), pa.array(found, pa.binary())], names=["key", "words", "signature"])

    sketches = work.save(rows.mapInArrow(sketch, f"key {kind}, words binary, signature binary"))
    classes = work.save(sketches.where("words is not null").groupBy("words").agg(F.min("key").alias("copy_of"), F.count("*").alias("copies"), F.first("signature").alias("signature")))
    # Bands: classes with a band in common are candidates; each links to the smallest one of its band.
    width = 4 * s.rows
    band = F.transform(F.sequence(F.lit(0), F.lit(s.bands - 1)), lambda i: F.xxhash64(i, F.substring("signature", i * width + 1, F.lit(width))))
    banded = classes.select("copy_of", F.explode(band).alias("band"))
    shared_bands = banded.groupBy("band").agg(F.min("copy_of").alias("first"), F.count("*").alias("n")).where("n > 1")
    near = banded.join(shared_bands, "band").where("copy_of <> first").select("copy_of", "first").distinct()
    groups = connected_components(near, "copy_of", "first").withColumnRenamed("node", "copy_of")
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / s.block).cast("int").alias("n_blocks"))
    # A text of block b goes to the cells (i, j), i <= j, that have b in them.
    block = F.pmod(F.xxhash64("copy_of"), F.col("n_blocks")).cast("int")
    cells = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    members = groups.join(blocks, "component").join(classes, "copy_of").select("copy_of", "component", "copies", "signature", "n_blocks", block.alias("block"), cells.alias("other"))
    members = members.select("copy_of", "component", "copies", "signature", "n_blocks", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), (F.col("block") > F.col("other")).cast("int").alias("side"))
    grouped = groups.select(F.col("copy_of").alias("key"))
    texts = only_listed(rows, grouped, "key").join(grouped, "key").dropDuplicates(["key"]).withColumnRenamed("key", "copy_of")
    dealt = members.join(texts, "copy_of").repartition("component", "i", "j").sortWithinPartitions("component", "i", "j", "side", "copy_of")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fewest = fewest_matches(s)
        for cell in runs(batches, ["component", "i", "j"]):
            signatures = np.frombuffer(b"".join(cell.column("signature").to_pylist()), np.uint32).reshape(-1, s.hashes)
            side = cell.column("side").to_numpy()
            if cell.column("i")[0] != cell.column("j")[0] and not (0 < side.sum() < len(side)):
                continue
            count, root = Cell(s, cell.column("text").cast(pa.large_string()), signatures, cell.column("copies").to_numpy(), side).links(fewest)
            keys = cell.column("copy_of")
            whole = pc.equal(cell.column("n_blocks"), 1)
            yield pa.RecordBatch.from_arrays([keys, pa.array(count), keys.take(pa.array(root)), whole], names=["copy_of", "links", "linked_to", "whole"])

    found = work.save(dealt.mapInArrow(compare, f"copy_of {kind}, links long, linked_to {kind}, whole boolean").where("links > 0"))
    links = found.groupBy("copy_of").agg(F.sum("links").alias("links"))
    # Rows of a group in one block, in the order of their keys, are linked to the smallest already; the others' links meet across blocks.
    joined = connected_components(found.where("not whole"), "copy_of", "linked_to").withColumnRenamed("node", "copy_of")
    joined = joined.unionByName(found.where("whole").select("copy_of", F.col("linked_to").alias("component")))
    per_class = classes.select("words", "copy_of", "copies").join(links, "copy_of", "left").join(joined, "copy_of", "left")
    result = sketches.select("key", "words").join(per_class, "words", "left")
    return result.select(
        F.col("key").alias(key),
        F.coalesce("component", "copy_of", "key").alias("class_id"),
        F.coalesce("copy_of", "key").alias("copy_of"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
    )


def runs(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of sorted batches, one batch for each run of equal values in ``columns``."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = list(zip(*(batch.column(c).to_pylist() for c in columns), strict=True))
        start = 0
        for at, value in enumerate(values):
            if value != last:
                if start < at:
                    held.append(batch.slice(start, at - start))
                if held:
                    yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held, start, last = [], at, value
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def without_near_copies(documents: DataFrame, s: Similarity = Similarity(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """Exactly one row of each class of similar texts: the one with the smallest key, null keys last.

    Rows are told apart by a number of their own, written out before the join,
    so keys may repeat or be null.  Texts without words all stay.
    """
    work = Workspace(documents.sparkSession, "near-copies")
    rows = work.save(documents.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("document")))
    similar = similar_texts(rows.select("number", F.col(f"document.`{text}`").alias("text")), s, "number")
    classes = work.save(similar.where("n_links > 0").select("number", "class_id"))
    keys = only_listed(rows.select("number", F.col(f"document.`{key}`").alias("key")), classes, "number")
    order = F.struct(F.col("key").isNull(), "key", "number")
    first = classes.join(keys, "number").groupBy("class_id").agg(F.min(order)["number"].alias("number"))
    later = work.save(classes.join(first, "number", "left_anti").select("number"))
    kept = only_listed(rows, later, "number").join(later, "number", "left_anti").unionByName(only_listed(rows, later, "number", listed=False))
    return kept.select("document.*")
