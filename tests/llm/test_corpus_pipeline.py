"""All stages of the corpus pipeline on made-up documents whose fate is known."""

from __future__ import annotations

import random

import corpus_pipeline
from mrrkit.llm.tables import Workspace


def test_every_stage_does_its_part(spark, tmp_path):
    rng = random.Random(21)  # invented words; qrqr and zyzy stand for toxic ones
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage = prose(55)
    texts = {i: prose(120) for i in range(200)}
    texts |= {i: prose(60) + " qrqr zyzy" * 15 + " " + prose(30) for i in range(200, 300)}
    texts |= {300: texts[0], 301: texts[1] + " tail", 302: f"{prose(80)} {passage} {prose(60)}", 303: f"{prose(70)} {passage} {prose(90)}"}
    texts |= {304: prose(80) + " a.b@example.com " + prose(20), 305: None, 306: ""}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i >= 200)) for i in range(300) if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, left, space = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}, Workspace(spark, "pipeline-test")
    for name, stage in corpus_pipeline.STAGES:
        docs = space.save(stage(spark, docs, str(tmp_path)))
        left[name] = {r.doc_id: r for r in docs.collect()} if name != "packing" else docs.collect()
    clean = [*range(2, 200)]
    assert not set(range(200, 300)) & left["toxicity"].keys() and set(clean) <= left["toxicity"].keys()
    copies = left["near copies"].keys()
    assert len({0, 300} & copies) == len({1, 301} & copies) == 1 and {*clean, 302, 303, 304} <= copies
    cut = left["repeated passages"]
    assert all(passage not in cut[i].text and cut[i].n_chars == len(cut[i].text) for i in (302, 303))
    assert all(len(texts[i]) - len(cut[i].text) <= len(passage) + 2 for i in (302, 303)) and all(cut[i].text == texts[i] for i in clean)
    assert left["personal data"][304].text == texts[304].replace("a.b@example.com", "[EMAIL]")
    pieces = left["packing"]
    assert {p.doc_id for p in pieces} == left["personal data"].keys()
    used: dict[int, int] = {}
    for p in pieces:
        used[p.sequence_id] = used.get(p.sequence_id, 0) + p.length
    assert max(used.values()) <= 2048
