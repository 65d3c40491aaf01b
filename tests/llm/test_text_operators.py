"""Text operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mrrkit.llm import byte_bpe, compression_quality, jobs, line_quality, packing, personal_data, repeated_text, similarity_join, toxicity
from mrrkit.llm.tables import Workspace

COLUMNS = "doc_id long, text string, row string, key string"  # the last two clash with names used inside


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "r", "k") for i, t in enumerate(texts)], COLUMNS)


def made_up(seed: int, n: int, words: int = 60) -> list[str | None]:
    """Invented texts with copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgé", k=rng.randrange(2, 9))) for _ in range(400)]
    texts: list[str | None] = [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 3 * words))) for _ in range(n)]
    passage = " ".join(rng.choices(vocabulary, k=100))
    texts += texts[:5] + [t + " tail" for t in texts[:10]] + [t[:50] + passage + t[:20] for t in texts[:8]]
    return [*texts, None, "", " \n ", "a" * 900, "word", "x y z", "one two " * 300]


def test_encoding_equals_the_tokenizers_library_and_decodes_back(spark):
    from tokenizers import Tokenizer

    path = jobs.tokenizer_path("byte_bpe_50k.json")
    texts = [*made_up(1, 40), "it's 'tis  's\n's I'll\t we've", "<|endoftext|>x <|endoftext|><|endoftext|>'s", "日本語 😀 ½ 12,5  ", "\r\n\r\n x"]
    rows = byte_bpe.encode_decode(documents(spark, texts), path, lexicon_size=50).collect()
    expected = Tokenizer.from_file(path)
    for r in rows:
        assert list(r.ids) == expected.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert bytes(r.decoded).decode() == (texts[r.doc_id] or "")
    assert len(rows) == len(texts)


@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(tokens=64, segments=3, loss_tokens=50, shortest_cut=4)])
def test_packing_keeps_every_token_once_and_all_limits(spark, limits):
    from tokenizers import Tokenizer

    path = jobs.tokenizer_path("word_bpe_49k.json")
    texts = [*made_up(2, 60), "a|b | c", "Σας <|endoftext|>"]
    rows = packing.pack_texts(documents(spark, texts).withColumn("prompt", F.lit("say it")), path, limits, prompt="prompt").collect()
    tokenizer = Tokenizer.from_file(path)
    asked = tokenizer.encode("say it", add_special_tokens=False).ids
    for i, t in enumerate(texts):
        pieces = sorted((r.start, np.frombuffer(r.tokens, "<u4").tolist()) for r in rows if r.doc_id == i)
        assert [x for _, ids in pieces for x in ids] == asked + tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
    for s in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length, max(0, r.start + r.length - max(r.start, len(asked)))) for r in rows if r.sequence_id == s)
        assert [o for o, _, _ in own] == [sum(n for _, n, _ in own[:k]) for k in range(len(own))]
        assert sum(n for _, n, _ in own) <= limits.tokens and len(own) <= limits.segments and sum(n for _, _, n in own) <= limits.loss_tokens


def test_packing_holds_few_tokens_of_long_slices_at_once():
    from tokenizers import Tokenizer

    with open(jobs.tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as f:
        spec = f.read()
    texts = [*(t or "" for t in made_up(20, 60)), *(" ".join(f"w{i * j % 3000}" for j in range(400)) for i in range(2500)), "long " * 150_000, ""]
    encoder, column = packing.WordEncoder(spec), pa.array(texts, pa.large_string())
    tracemalloc.start()
    ends = [(len(ids), ids[-1:].tolist()) for ids in packing.text_ids(encoder, column)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30 << 20  # all 1.1 million words as ids at once take three times that
    plain = Tokenizer.from_str(spec)
    expected = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert ends == [(len(ids), ids[-1:]) for ids in expected]


def test_similarity_join_equals_all_pairs(spark):
    texts = made_up(3, 80)
    sets = []
    for t in texts:
        w = (t or "").split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    similar = lambda a, b: len(a & b) >= 0.8 * len(a | b) - 1e-9 if a and b else False
    links = [[j for j in range(len(sets)) if j != i and similar(sets[i], sets[j])] for i in range(len(sets))]
    for block in (1000, 3):  # one cell for each group, and groups dealt out in blocks
        got = {r.doc_id: r for r in similarity_join.similar_texts(documents(spark, texts), similarity_join.Similarity(block=block)).collect()}
        assert [got[i].n_links for i in range(len(texts))] == [len(x) for x in links]
        assert all(got[i].class_id == got[j].class_id for i in range(len(texts)) for j in links[i])


def test_one_row_of_each_class_stays_whatever_the_keys(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(120)) for x in "abc")
    rows = [(7, a), (7, a), (None, b), (None, b), (1, c), (2, c), (2, "another text of its own"), (None, a + " tail"), (3, None), (3, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in similarity_join.without_near_copies(table).collect()]
    assert sorted(kept, key=str) == sorted([(7, a), (None, b), (1, c), (2, "another text of its own"), (3, None), (3, "")], key=str)


def test_repeated_strings_go_exactly(spark):
    texts, length = made_up(4, 40), 400
    starts: dict[bytes, int] = {}
    raw = [(t or "").encode() for t in texts]
    for b in raw:
        for i in range(len(b) - length + 1):
            starts[b[i : i + length]] = starts.get(b[i : i + length], 0) + 1
    for r in repeated_text.remove_repeats(documents(spark, texts), length).select("row.*", "kept").collect():
        b = raw[r.doc_id]
        gone = {k for i in range(len(b) - length + 1) if starts[b[i : i + length]] > 1 for k in range(i, i + length)}
        assert bytes(r.kept) == bytes(x for i, x in enumerate(b) if i not in gone) and r.row == "r"


def test_multikey_sort_orders_by_all_keys():
    rng = np.random.default_rng(1)
    keys = [rng.integers(0, 6, 500) for _ in range(3)]
    order = repeated_text.multikey_sort(*keys)
    assert [tuple(k[i] for k in keys) for i in order] == sorted(zip(*keys, strict=True))


def test_confirmed_personal_data_equals_plain_patterns():
    # Random strings of digits and marks, made up for the test.
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    rng = random.Random(5)
    for _ in range(20_000):
        text = "".join(rng.choice(rng.choice(["0123456789", ". -+()@", "ab_%é"])) for _ in range(40))
        expected = []
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m.group())
                doubled = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
                good = {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in m.group().split(".")), "card": 13 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 9 <= len(digits) <= 15}
                if good[kind]:
                    expected.append((kind, *m.span()))
        assert personal_data.confirmed_spans(text) == expected


def test_personal_data_is_masked_in_any_table(spark):
    texts = ["mail a.b@example.com or +1 (456) 555-2186", None, "", "nothing here"] * 5
    rows = personal_data.redact_documents(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows[:4]] == ["mail [EMAIL] or [PHONE]", None, "", "nothing here"] and rows[0].key == "k"


def test_disguised_personal_data_is_found(spark):
    # Names, hosts and numbers are made up for the test.
    rng = random.Random(9)
    name = lambda: "".join(rng.choices("abcdefgh", k=6))
    plain = [f"write to {name()}@{name()}.example.com, order {rng.randrange(10**15, 10**16)}" for _ in range(300)]
    hidden = [(f"write to {name()}", f"{name()} (at) {name()} (dot) example (dot) com"), ("mail", f"{name()}[at]{name()}.example.org")]
    hidden = [(f"{a}, {b} today", len(a) + 2, len(a) + 2 + len(b)) for a, b in hidden]
    table = documents(spark, plain + [t for t, _, _ in hidden] * 40)
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(table).collect()}
    assert all(found[300 + i] == [("email", a, b)] for i, (_, a, b) in enumerate(hidden))
    assert sum(s[0] == "card" for i in range(300) for s in found[i]) < 60  # a tenth of them pass the card check


def test_later_parts_of_long_texts_teach_too():
    text = b"".join(b"%06d " % i for i in range(100_000))
    parts = compression_quality.text_parts(text)
    assert parts[0] == text[:2000] and parts[-1] == text[-2000:] and len(parts) == 10
    assert b"".join(compression_quality.text_parts(text[:9001])) == text[:9001]
    assert line_quality.line_runs(5, 105, 100) == [(5, 105)]
    assert line_quality.line_runs(0, 1000, 100) == [(0, 25), (325, 350), (650, 675), (975, 1000)]


def test_footer_is_told_from_its_page(spark):
    rng = random.Random(10)  # invented sentences and menus
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    sentence = lambda: " ".join(word() for _ in range(12)).capitalize() + "."
    menu = lambda: " | ".join(word().upper() for _ in range(4)) + " >>"
    texts = ["\n".join((sentence if i % 2 else menu)() for _ in range(10)) for i in range(200)]
    table = documents(spark, texts)
    model = line_quality.fit_line_model(table, table.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")))
    page = "\n".join([menu(), *[sentence() for _ in range(8)], menu(), menu()])
    assert model.decode(line_quality.read_lines(pa.array([page], pa.large_string()))).tolist() == [0, *[1] * 8, 0, 0]


def test_rule_counts_and_viterbi_equal_brute_force():
    rng = random.Random(6)
    texts = ["".join(rng.choice("ab \n|é\t") for _ in range(rng.randrange(80))) for _ in range(400)] + ["", "\n", "a b c d e f g h " * 3]
    lines = line_quality.read_lines(pa.array(texts, pa.large_string()))
    for t, got in zip(texts, lines.counts.tolist(), strict=True):
        words, seen, again, windows = re.findall(r"[^\x20\x09-\x0D]+", t), set(), 0, {}
        for line in t.split("\n"):
            if line.strip(" \t"):
                again += line in seen
                seen.add(line)
        for i in range(len(words) - 7):
            windows.setdefault(tuple(words[i : i + 8]), []).append(i)
        repeated = {k for v in windows.values() if len(v) > 1 for i in v for k in range(i, i + 8)}
        assert got == [len(words), sum(map(len, words)), sum(t.count(c) for c in "#*$%&|<>"), again, len(repeated)]
    model = line_quality.LineModel(np.random.default_rng(1).standard_normal(lines.features.shape[1]), np.array([[0.5, -1], [-0.3, 0.8]]))
    labels, score = model.decode(lines), lines.features @ model.weights
    for t in range(60):
        own = np.flatnonzero(lines.text == t)[:12]
        if len(own) == (lines.text == t).sum():
            value = lambda y, own=own: sum(score[i] * v for i, v in zip(own, y, strict=True)) + sum(model.moves[a, b] for a, b in zip(y, y[1:], strict=False))
            best = max(value([n >> k & 1 for k in range(len(own))]) for n in range(1 << len(own)))
            assert abs(best - value(labels[own].tolist())) < 1e-9


@pytest.mark.parametrize(("job", "label", "least"), [(jobs.toxic_documents, "toxic", 0.9), (jobs.document_quality, "quality", 0.95)])
def test_held_out_accuracy(spark, job, label, least):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = jobs.read_table(spark, source, "labels").select("doc_id", F.col(label).alias("y"))
    rows = job(spark, source).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.score for r in rows if r.y == y] for y in (1, 0))
    assert np.mean([(a > b) + (a == b) / 2 for a in good for b in bad]) > least


def test_rare_toxic_words_count_however_many_others_there_are(spark):
    rng = random.Random(8)  # invented words stand for ordinary, common toxic (qrqr) and rare toxic ones (zyxwvuts)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=8))
    texts = [" ".join(["in", "all", "texts"] * 40 + [word() for _ in range(100)]) for _ in range(400)]
    texts += [" ".join(["in", "all", "texts"] * 7000 + ["qrqr"] * 300 + ["zyxwvuts"] * (i < 12) + [str(i)]) for i in range(100)]
    table = documents(spark, texts)
    model = toxicity.fit_toxicity(table, table.select("doc_id", (F.col("doc_id") >= 400).cast("int").alias("toxic")))
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(documents(spark, ["in zyxwvuts all", "in all texts"]), model).collect()}
    assert score[0] > score[1]


def plain_letter_ratio(word: str, texts: list[tuple[str, int]]) -> float:
    """The log-likelihood ratio of a word's letters by two Kneser-Ney models, by their definition."""
    parts = lambda w: [w[max(0, i - toxicity.ORDER + 1) : i + 1] for i in range(1, len(w))]
    marked = lambda w: toxicity.START + w + toxicity.END
    uses = [[s for text, label in texts if label == y for w in set(text.split()) for s in parts(marked(w))] for y in (0, 1)]
    ends = {s[i:] for s in uses[0] + uses[1] for i in range(len(s) - 1)}
    before = [e[1:] for e in ends]

    def smooth(s: str, seen: list[str], rest: float, strength: float) -> float:
        after = [x for x in seen if x[:-1] == s[:-1] and len(x) == len(s)]
        own = max(after.count(s) - toxicity.DISCOUNT, 0) + (strength + toxicity.DISCOUNT * len(set(after))) * rest
        return own / (len(after) + strength) if after else rest

    def continued(s: str) -> float:
        return smooth(s, before, continued(s[1:]) if len(s) > 1 else 1 / len({b for b in before if len(b) == 1}), 0)

    def chance(s: str, y: int) -> float:  # a letter that no word has is taken as very unlikely in either class
        return smooth(s, uses[y], smooth(s, uses[0] + uses[1], continued(s[1:]) or 1e-9, 0), toxicity.STRENGTH)

    return sum(np.log(chance(s, 1) / chance(s, 0)) for s in parts(marked(word)))


def test_letter_ratios_equal_plain_kneser_ney_models(spark):
    rng = random.Random(5)  # invented words
    word = lambda letters: "".join(rng.choices(letters, k=rng.randrange(1, 7)))
    texts = [(" ".join(word("abcd" if i % 3 else "cdef") for _ in range(12)), int(i % 3 == 0)) for i in range(30)]
    work = Workspace(spark, "toxicity-test")
    words = toxicity.count_words(spark.createDataFrame(texts, "text string, label int"))
    letters = toxicity.sequence_ratios(toxicity.kneser_ney_ratios(toxicity.count_sequences(words), work))
    asked = ["a", "abcd", "fefefefe", "adfa", "cdcdcdx", "xyz", "bxa", texts[0][0].split()[0]]  # most are in no text
    found = toxicity.letter_ratios(pa.array(asked), letters)
    assert np.allclose(found, [plain_letter_ratio(w, texts) for w in asked], atol=1e-5)


def test_every_word_moves_the_chance_of_being_toxic(spark):
    rng = random.Random(6)  # invented words; those of toxic texts often begin with qrq
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=5))
    texts = [" ".join(["some", "words"] + [word() for _ in range(20)] + (["gentle"] if rng.random() < 0.5 else [])) for _ in range(300)]
    texts += [" ".join(["some", "words"] + [word() for _ in range(20)] + ["qrq" + word() for _ in range(4)]) for _ in range(100)]
    table = documents(spark, texts)
    labels = table.select("doc_id", (F.col("doc_id") >= 300).cast("int").alias("toxic"))
    asked = documents(spark, ["some words", "some gentle", "some qrqzzz", "some zzzzzz", "some words"])
    every = []
    for frequent in (1 << 20, 1):  # all words sent to the tasks, or nearly all joined
        model = toxicity.fit_toxicity(table, labels, frequent=frequent)
        every.append([r.score for r in toxicity.score_toxicity(asked, model).orderBy("doc_id").collect()])
        neutral, gentle, unseen_toxic, unseen, again = every[-1]
        assert gentle < neutral == again and gentle < unseen < unseen_toxic
    assert np.allclose(*every, atol=1e-5)


def test_classifiers_take_empty_tables_and_texts(spark):
    none = documents(spark, ["x"]).where("false")
    labels = spark.createDataFrame([(0, 1, 1)], "doc_id long, toxic int, quality int")
    model = toxicity.fit_toxicity(none, labels)
    assert toxicity.score_toxicity(documents(spark, [None, "", "abc"]), model).where("score between 0 and 1").count() == 3
    quality = compression_quality.fit_quality(none, labels)
    assert compression_quality.score_quality(documents(spark, [None, "", "abc"]), quality).where("score between 0 and 1").count() == 3
    lines = line_quality.fit_line_model(none, labels)
    assert not line_quality.judge_texts(documents(spark, [None, ""]), lines).where("kept").count()
