"""Language profiles, importance resampling and the conversation trie against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from mrrkit.llm import importance_sampling, jobs, language_profiles, prefix_trie
from tests.llm.test_text_operators import documents, made_up


def plain_sequences(text: str) -> Counter:
    spaced = re.sub(" +", " ", " " + "".join(c if c.isalpha() else " " for c in text.lower()) + " ")
    found = (spaced[i : i + n] for n in (1, 2, 3) for i in range(len(spaced) - n + 1))
    return Counter(g for g in found if g != " " and not (len(g) == 3 and g[1] == " "))


@pytest.mark.parametrize("part", [1 << 20, 7])
def test_letter_sequences_equal_a_plain_count(monkeypatch, part):
    monkeypatch.setattr(language_profiles, "PART", part)
    number = lambda gram: sum(ord(c) << 21 * k for k, c in enumerate(reversed(gram)))
    for text in [*made_up(11, 10), "", "a", "... ", "Été, ß!  x1y", "日本 語 İ"]:
        grams, counts = language_profiles.letter_sequences(text or "")
        assert dict(zip(grams.tolist(), counts.tolist(), strict=True)) == {number(g): n for g, n in plain_sequences(text or "").items()}


def test_distance_equals_the_plain_out_of_place_measure(spark):
    texts = made_up(12, 12)
    table = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 3 == 0, "aa").when(F.col("doc_id") % 3 == 1, "bb"))
    profiles = language_profiles.fit_profiles(table, size=50)
    rank = lambda c: {g: i for i, g in enumerate(sorted(c, key=lambda g: (-c[g], [ord(x) for x in g.rjust(3, "\0")]))[:50])}
    known = {lang: rank(sum((plain_sequences(t or "") for i, t in enumerate(texts) if i % 3 == k), Counter())) for k, lang in enumerate(["aa", "bb"])}
    for r in language_profiles.predict_language(table, profiles).collect():
        own = rank(plain_sequences(texts[r.doc_id] or ""))
        distance = {lang: sum(abs(i - p[g]) if g in p else 50 for g, i in own.items()) for lang, p in known.items()}
        best, other = sorted(distance.values())
        assert r.lang_pred == (min(distance, key=distance.get) if own else "und")
        assert r.score == pytest.approx(1 - best / other if other else 0.0)


def test_held_out_languages_are_found(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = jobs.read_table(spark, source, "documents").select("doc_id", "lang")
    rows = jobs.document_languages(spark, source).where("held_out").join(truth, "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.98


def test_languages_of_empty_tables(spark):
    table = documents(spark, [None, "", "12", "abc"]).withColumn("lang", F.lit("aa"))
    nothing = language_profiles.fit_profiles(table.where("false"))
    assert {(r.lang_pred, r.score) for r in language_profiles.predict_language(table, nothing).collect()} == {("und", 0.0)}
    assert language_profiles.predict_language(table.where("false"), language_profiles.fit_profiles(table)).count() == 0


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_equals_plain_weights_and_a_full_sort(spark, monkeypatch, longest):
    monkeypatch.setattr(importance_sampling, "RANGE_ROWS", 7)
    monkeypatch.setattr(importance_sampling, "SORTED_ROWS", 5)
    texts, target, size = made_up(13, 90), ["Abc de, FG", None, "", "été 12"] * 4, 500
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % size for r in runs]

    every, wanted = [features(t) for t in texts], [b for t in target for b in features(t)[1]]
    s, t = Counter(b for _, f in every for b in f), Counter(wanted)
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + size) / ((s[b] + 1) * (t.total() + size))))
    weight = [sum(map(gain, f)) for _, f in every]
    noise = lambda i: -math.log((int(hashlib.sha256(f"s:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32)
    score = [w + math.floor(-1000 * math.log(noise(i))) for i, w in enumerate(weight)]
    eligible = sorted((i for i, (n, _) in enumerate(every) if n >= 20), key=lambda i: (-score[i], i))
    rank = {i: k + 1 for k, i in enumerate(eligible[: 3 * len(eligible) // 10])}
    got = importance_sampling.resample(documents(spark, texts), documents(spark, target), 0.3, seed="s", longest=longest, buckets=size)
    assert {tuple(r) for r in got.select("doc_id", "n_features", "weight", "score", "rank").collect()} == {
        (i, len(every[i][1]), weight[i], score[i], rank.get(i)) for i in range(len(texts))
    }


def test_drawing_takes_ties_null_keys_and_empty_tables(spark):
    rows = [(None, 5, 1), (1, 5, 1), (1, 5, 1), (2, 5, 1), (3, 9, 1), (4, 99, 0)]
    scored = spark.createDataFrame(rows, "doc_id long, score long, n int")
    drawn = importance_sampling.draw(scored, "n = 1", 0.6).where("rank is not null").orderBy("rank").collect()
    assert [(r.doc_id, r["rank"]) for r in drawn] == [(3, 1), (None, 2), (1, 3)]
    assert importance_sampling.draw(scored, "n = 1", 0.1).where("rank is not null").count() == 0
    empty = documents(spark, ["x"]).where("false")
    assert importance_sampling.resample(empty, empty).count() == 0


TURNS = "conv_id long, turn int, role string, text string, path string"  # the last one clashes with a name used inside


def brute_trie(turns: list[tuple], ids: set[int]) -> list[tuple]:
    talks, members, children = {i: [] for i in ids}, defaultdict(list), defaultdict(list)
    for conv, turn, role, text in turns:
        talks[conv].append((-1 if turn is None else turn, role or "", text or ""))
    talks = {i: tuple(t[1:] for t in sorted(v)) for i, v in talks.items()}
    for i, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[talk[:depth]].append(i)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * words
        ends = ",".join(str(i) for i in sorted(members[node]) if len(talks[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def test_trie_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "ID_RANGE", 5)
    monkeypatch.setattr(prefix_trie, "HOT_SHARE", 20)
    # Made-up chat turns: openings from a few sentences, copies, two long talks that part late, odd rows.
    rng = random.Random(14)
    said = ["hi", "hello there", "", " \t", None, "what is  this", "a:b"]
    turns = [(c, t, rng.choice(["user", None]), rng.choice(said)) for c in range(-6, 40) for t in range(rng.randrange(5))]
    turns += [(c, t, "user", "go on") for c in (50, 51, 52, 53) for t in range(14)] + [(53, 14, "user", "stop"), (54, 0, "user", "go on"), (55, None, "u", "x"), (55, None, "u", "x")]
    turns += [(60, t, "user", f"{t} by myself") for t in range(25)]
    ids = {*range(-6, 40), 50, 51, 52, 53, 54, 55, 60}
    table = spark.createDataFrame([(*t, "p") for t in turns], TURNS)
    listed = spark.createDataFrame([(i,) for i in [*ids, 50]] + [(None,)], "conv_id long")
    got = prefix_trie.prefix_trie(prefix_trie.conversation_paths(table, listed)).drop("path").collect()
    assert sorted(map(tuple, got), key=str) == brute_trie(turns, ids)


def test_trie_of_no_conversations_has_no_nodes(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_trie.prefix_trie(prefix_trie.conversation_paths(empty)).count() == 0
