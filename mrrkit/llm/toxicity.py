"""Toxicity scores from two class-conditional Kneser-Ney models.

The model of a class tells how likely its texts hold a word.  It rests on the
number of the class's texts that do, and backs off to the word's letters, each
predicted from those before it: every class has its own counts of letter
sequences, which fall back on continuation counts that the classes share.  A
class departs from the chance common to both as far as the counts bear out
that the classes differ.

The log-likelihood ratios of all different words of a text, also of those that
no labelled text has, are added up and divided by the root of their number.
Calibrated on texts kept out of the counts, this is the score.

The letter sequences, whose number depends on the alphabet, and the words that
most texts hold are sent to the executors; all other words are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.llm.arrow_text import record_batch, text_slices, word_forms
from mrrkit.llm.calibration import fit_logistic
from mrrkit.llm.repeated_text import text_key
from mrrkit.llm.tables import Workspace, labelled_texts, only_listed, workspace

ORDER = 4  # of the letter sequences; whole words come above them
DISCOUNT = 0.75
STRENGTH = 20  # of the shared chances, in letters seen
START, END = "\x02", "\x03"
DIFFER = 0.03  # chance that the classes differ in a word, before its texts are counted
FREQUENT = 1 << 20  # words sent to the executors
BITS = 1 << 23  # of the bitmap of all other words
lgamma = np.vectorize(math.lgamma, otypes=[float])


@dataclass
class Ratios:
    """Log-likelihood ratios (toxic over ordinary) by sorted keys."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> Ratios:
        order = np.argsort(keys)
        return cls(keys[order], values[order].astype(np.float32))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The ratio of each key; NaN for those that are not there."""
        if not len(self.keys):
            return np.full(len(keys), np.nan)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], np.nan)


@dataclass
class ToxicityModel:
    """Ratios of letter sequences and of words (the ``rare`` ones as ``key`` and ``ratio``), the share of toxic texts, and the calibration."""

    letters: Ratios
    share: float
    frequent: Ratios
    rare: DataFrame
    slope: float = 0.0
    intercept: float = 0.0


def sequence_keys(codes: np.ndarray, begin: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hashes of ``codes[begin : begin + length]``, letter by letter."""
    letter = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    letter ^= letter >> np.uint64(29)
    total = np.zeros(len(begin), np.uint64)
    for i in range(int(lengths.max(initial=0))):
        more = lengths > i
        total[more] = (total[more] + letter[begin[more] + i]) * np.uint64(0xBF58476D1CE4E5B9)
        total[more] ^= total[more] >> np.uint64(31)
    return total


def letter_ratios(forms: pa.Array, letters: Ratios) -> np.ndarray:
    """The log-likelihood ratio of each word by its letters.

    A letter never seen after those before it has the ratio of what their
    classes leave for such letters; after letters never seen, the classes agree.
    """
    words = [START + w + END for w in forms.to_pylist()]
    size = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    first = np.repeat(np.cumsum(size) - size, size)
    at = np.arange(len(codes))
    predicted = at > first
    begin, at = np.maximum(first, at - ORDER + 1)[predicted], at[predicted]
    ratio = letters.find(sequence_keys(codes, begin, at - begin + 1))
    new = np.flatnonzero(np.isnan(ratio))
    ratio[new] = np.nan_to_num(letters.find(~sequence_keys(codes, begin[new], at[new] - begin[new])))
    return np.bincount(np.repeat(np.arange(len(words)), size)[predicted], ratio, len(words))


def word_ratios(toxic: np.ndarray, ordinary: np.ndarray, by_letters: np.ndarray, share: float) -> np.ndarray:
    """The log-likelihood ratio of words from the texts of either class that hold them and the ratio of their letters.

    ``share`` of the counted texts are toxic.  If the classes do not differ in
    a word, so are that many of the texts that hold it; if they do, its letters
    tell the share to expect, with the weight of one text.
    """
    expected = 1 / (1 + np.exp(-np.clip(by_letters + math.log(share / (1 - share)), -14, 14)))
    evidence = lgamma(toxic + expected) + lgamma(ordinary + 1 - expected) - lgamma(toxic + ordinary + 1) - lgamma(expected) - lgamma(1 - expected)
    evidence -= toxic * math.log(share) + ordinary * math.log(1 - share)
    differ = 1 / (1 + np.exp(-np.clip(evidence + math.log(DIFFER / (1 - DIFFER)), -500, 500)))
    own = (toxic + expected) / (toxic + ordinary + 1)
    return np.log(1 - differ + differ * own / share) - np.log(1 - differ + differ * (1 - own) / (1 - share))


def word_keys(forms: pa.Array) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in forms.to_pylist()), np.uint64, len(forms)).view(np.int64)


def different_words(word: np.ndarray, forms: pa.Array, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row of the text and number of the form, once for each form that a text holds."""
    row = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    return np.divmod(np.unique(row * max(1, len(forms)) + word), max(1, len(forms)))


def count_words(texts: DataFrame) -> DataFrame:
    """``word``, ``toxic`` and ``ordinary``: the texts of either label that hold it, from columns ``text`` and ``label``."""
    schema = pa.schema([("word", pa.string()), ("toxic", pa.int64()), ("ordinary", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, chosen in text_slices(batches):
            word, forms, ends = word_forms(chosen)
            row, word = different_words(word, forms, ends)
            toxic = (batch.column("label").to_numpy() == 1)[row]
            n, of_toxic = np.bincount(word, minlength=len(forms)), np.bincount(word[toxic], minlength=len(forms))
            yield record_batch(schema, forms, of_toxic, n - of_toxic)

    return texts.mapInArrow(count, "word string, toxic long, ordinary long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def word_sequences(words: DataFrame) -> DataFrame:
    """The rows with ``letters``: each letter of ``word`` and its end, after up to ``ORDER - 1`` letters before it."""
    marked = F.concat(F.lit(START), "word", F.lit(END))
    part = lambda i: F.substring(marked, F.greatest(i - (ORDER - 1), F.lit(1)), F.least(i, F.lit(ORDER)))
    return words.withColumn("letters", F.explode(F.transform(F.sequence(F.lit(2), F.length("word") + 2), part)))


def count_sequences(words: DataFrame) -> DataFrame:
    """``letters``, ``toxic`` and ``ordinary``: uses of all letter sequences in either class, each word once a text."""
    return word_sequences(words).groupBy("letters").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def shared_chances(counts: DataFrame, work: Workspace) -> DataFrame:
    """``rest`` and ``chance``: the shared chance of the last letter after the others, for every end of a sequence.

    It comes from the number of different letters seen before ``rest``, and
    falls back on the chance of ``rest`` without its first letter.
    """
    ends = F.transform(F.sequence(F.lit(1), F.length("letters") - 1), lambda i: F.substring("letters", i, F.length("letters")))
    seen = counts.select(F.explode(ends).alias("letters")).distinct().groupBy(F.expr("substring(letters, 2)").alias("rest")).count()
    context = Window.partitionBy(F.expr("left(rest, length(rest) - 1)"))
    total, kinds = F.sum("count").over(context), F.count("*").over(context)
    steps = work.save(seen.select("rest", F.length("rest").alias("size"), ((F.col("count") - DISCOUNT) / total).alias("own"), (DISCOUNT * kinds / total).alias("left"), kinds.alias("kinds")))
    level = every = work.save(steps.where("size = 1").select("rest", (F.col("own") + F.col("left") / F.col("kinds")).alias("chance")))
    for size in range(2, ORDER):
        shorter = level.select(F.col("rest").alias("shorter"), "chance")  # each ends only as many as there are letters
        longer = steps.where(F.col("size") == size).join(shorter, F.expr("substring(rest, 2) = shorter"))
        level = work.save(longer.select("rest", (F.col("own") + F.col("left") * F.col("chance")).alias("chance")))
        every = every.unionByName(level)
    return every


def kneser_ney_ratios(counts: DataFrame, work: Workspace) -> DataFrame:
    """``letters`` and ``ratio`` of all sequences by interpolated Kneser-Ney smoothing.

    Rows that are ``open`` hold, for the letters before the last one, the ratio
    of any letter that was never seen after them.
    """
    context = Window.partitionBy(F.expr("left(letters, length(letters) - 1)"))

    def smooth(n: Column, uses: Column, kinds: Column, rest: Column, strength: int) -> Column:
        return F.when(uses > 0, (F.greatest(n - DISCOUNT, F.lit(0)) + (strength + DISCOUNT * kinds) * rest) / (uses + strength)).otherwise(rest)

    def ratio(toxic: Column, ordinary: Column, rest: Column) -> Column:
        return F.log(smooth(toxic, F.col("toxic_uses"), F.col("toxic_kinds"), rest, STRENGTH) / smooth(ordinary, F.col("ordinary_uses"), F.col("ordinary_kinds"), rest, STRENGTH))

    toxic, ordinary = F.col("toxic"), F.col("ordinary")
    rows = counts.join(shared_chances(counts, work), F.expr("substring(letters, 2) = rest"))
    for name, n in (("toxic", toxic), ("ordinary", ordinary), ("all", toxic + ordinary)):
        rows = rows.withColumn(f"{name}_uses", F.sum(n).over(context)).withColumn(f"{name}_kinds", F.sum((n > 0).cast("int")).over(context))
    rows = work.save(rows.withColumn("chance", smooth(toxic + ordinary, F.col("all_uses"), F.col("all_kinds"), F.col("chance"), 0)))
    seen = rows.select("letters", ratio(toxic, ordinary, F.col("chance")).alias("ratio"), F.lit(False).alias("open"))
    left = rows.select(F.expr("left(letters, length(letters) - 1)").alias("letters"), ratio(F.lit(0), F.lit(0), F.lit(1.0)).alias("ratio"), F.lit(True).alias("open"))
    return seen.unionByName(left.groupBy("letters", "open").agg(F.first("ratio").alias("ratio")))


def sequence_ratios(ratios: DataFrame) -> Ratios:
    """The ratios of letter sequences by their keys; open ones have the complement of their letters' key."""
    rows = ratios.toArrow()
    letters = rows.column("letters").to_pylist()
    size = np.fromiter(map(len, letters), np.int64, len(letters))
    keys = sequence_keys(np.frombuffer("".join(letters).encode("utf-32-le"), np.uint32), np.cumsum(size) - size, size)
    return Ratios.of(np.where(rows.column("open").to_numpy(), ~keys, keys), rows.column("ratio").to_numpy())


def rated_words(words: DataFrame, letters: Ratios, share: float) -> DataFrame:
    """``key``, ``texts`` (that hold it) and ``ratio`` of every counted word."""
    shared = words.sparkSession.sparkContext.broadcast(letters)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms, (toxic, ordinary) = batch.column("word"), (batch.column(c).to_numpy() for c in ("toxic", "ordinary"))
            ratio = word_ratios(toxic, ordinary, letter_ratios(forms, shared.value), share)
            yield pa.RecordBatch.from_arrays([pa.array(word_keys(forms)), pa.array(toxic + ordinary), pa.array(ratio)], names=["key", "texts", "ratio"])

    return words.mapInArrow(rate, "key long, texts long, ratio double")


def texts_of_frequent(words: DataFrame, most: int) -> int:
    """The smallest number of texts that at most ``most`` words reach."""
    least, total = 1 << 62, 0
    for r in words.groupBy("texts").count().orderBy(F.desc("texts")).toLocalIterator():
        total += r["count"]
        if total > most:
            break
        least = r.texts
    return least


def word_bits(words: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which the bit of every ``key`` is set."""
    bit = F.pmod("key", F.lit(BITS))
    rows = words.select((bit / 8).cast("int").alias("at"), F.expr(f"shiftleft(1, int(pmod(key, {BITS}) % 8))").alias("bit")).groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(BITS // 8, np.uint8)
    out[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()
    return out


def text_ratios(texts: DataFrame, model: ToxicityModel, work: Workspace) -> DataFrame:
    """``id``, ``check`` (of the text) and ``ratio`` of every different text: those of its words, divided by the root of their number."""
    shared = texts.sparkSession.sparkContext.broadcast((model.letters, model.share, model.frequent, word_bits(model.rare)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, share, frequent, bits = shared.value
        for batch, some in text_slices(batches):
            word, forms, ends = word_forms(some)
            row, word = different_words(word, forms, ends)
            keys = word_keys(forms)
            ratio = frequent.find(keys)
            other = np.flatnonzero(np.isnan(ratio))
            ratio[other] = word_ratios(np.zeros(len(other)), np.zeros(len(other)), letter_ratios(forms.take(pa.array(other)), letters), share)
            bit = keys[other] & (BITS - 1)
            rare = np.zeros(len(forms), bool)
            rare[other] = (bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
            weight = 1 / np.sqrt(np.maximum(1, np.bincount(row, minlength=len(some))))
            total = np.bincount(row, ratio[word], len(some)) * weight
            at = np.flatnonzero(rare[word])  # taken as never counted so far
            rows, none = np.append(np.arange(len(some)), row[at]), np.arange(len(some) + len(at)) < len(some)
            columns = [pa.array(np.append(np.zeros(len(some), np.int64), keys[word[at]]), mask=none), pa.array(np.append(total, ratio[word[at]])), pa.array(weight[rows])]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows)), batch.column("check").take(pa.array(rows)), *columns], names=["id", "check", "key", "ratio", "weight"])

    texts = texts.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = work.save(texts.select("text", *text_key(F.col("text"))).mapInArrow(add_up, "id long, check int, key long, ratio double, weight double"))
    whole = found.where("key is null").select("id", "check", "ratio", F.lit(1).alias("copies"))
    counted = model.rare.select("key", F.col("ratio").alias("counted"))
    changes = found.where("key is not null").join(counted, "key").select("id", "check", ((F.col("counted") - F.col("ratio")) * F.col("weight")).alias("ratio"), F.lit(0).alias("copies"))
    return work.save(whole.unionByName(changes).groupBy("id", "check").agg((F.sum("ratio") / F.sum("copies")).alias("ratio")))


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", calibration: int = 5000, key: str = "doc_id", text: str = "text", frequent: int = FREQUENT) -> ToxicityModel:
    """Fit on all labelled texts: four fifths are counted, and of the others about ``calibration`` of either label calibrate.

    All words and letter sequences of the counted texts enter the model; up to
    ``frequent`` words are sent to the executors.
    """
    spark = documents.sparkSession
    with workspace(spark, "toxicity") as work:
        rows = work.save(labelled_texts(documents, labels, label, None, key, text).withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(5))))
        total = {(r.counted, r.toxic): r["count"] for r in rows.groupBy((F.col("fold") > 0).alias("counted"), (F.col("label") == 1).alias("toxic")).count().collect()}
        toxic, ordinary = (total.get((True, t), 0) + 0.5 for t in (True, False))
        share = toxic / (toxic + ordinary)
        words = work.save(count_words(rows.where("fold > 0").select("text", "label")))
        letters = sequence_ratios(kneser_ney_ratios(work.save(count_sequences(words)), work))
        rated = work.save(rated_words(words, letters, share))
        least = texts_of_frequent(rated, frequent)
        often = rated.where(F.col("texts") >= least).select("key", "ratio").toArrow()
        rare = Workspace(spark, "toxicity-model").save(rated.where(F.col("texts") < least).select("key", "ratio"))
        model = ToxicityModel(letters, share, Ratios.of(*(often.column(c).to_numpy() for c in ("key", "ratio"))), rare)
        draw = {t: min(1.0, calibration / n) for (counted, t), n in total.items() if not counted}
        kept = rows.where("fold = 0").select("text", (F.col("label") == 1).alias("label"))
        kept = work.save(kept.sampleBy("label", draw, seed=1) if draw else kept)
        ratios = text_ratios(kept, model, work)
        seen = np.array(sorted(map(tuple, kept.select("label", *text_key(F.col("text"))).join(ratios, ["id", "check"]).select("label", "ratio").collect())), float).reshape(-1, 2)
    model.slope, model.intercept = fit_logistic(seen[:, 1], seen[:, 0])
    return model


def _chance(model: ToxicityModel) -> Column:
    return 1 / (1 + F.exp(-(F.col("ratio") * model.slope + model.intercept)))


def without_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.7, text: str = "text") -> DataFrame:
    """The documents, with all their columns, whose chance of being toxic is below the threshold."""
    work = Workspace(documents.sparkSession, "toxicity")
    toxic = work.save(text_ratios(documents.select(F.col(text).alias("text")), model, work).where(_chance(model) >= threshold).select("id", "check"))
    rows = documents.select(F.struct("*").alias("document"), *text_key(F.col(text)))
    left = only_listed(rows, toxic, "id").join(toxic, ["id", "check"], "left_anti")
    return left.unionByName(only_listed(rows, toxic, "id", listed=False)).select("document.*")


def score_toxicity(documents: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score``, the chance that the whole text is toxic.

    A null text is scored as an empty one.  Repeated rows stay.
    """
    ratios = text_ratios(documents.select(F.col(text).alias("text")), model, Workspace(documents.sparkSession, "toxicity"))
    rows = documents.select(F.col(key).alias("key"), *text_key(F.col(text)))
    return rows.join(ratios, ["id", "check"]).select(F.col("key").alias(key), _chance(model).alias("score"))
