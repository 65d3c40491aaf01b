"""Nearest neighbours against brute force, and the URL filter on hand-worked urls."""

from __future__ import annotations

import numpy as np

from mrrkit.llm import jobs, neighbours, url_filter


def test_neighbours_are_found_with_ties_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((600, 8)).round(3)
    x[100:130] = x[0]  # more copies than neighbours asked for
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == {0, 100, 200, 300, 400, 500}
    hits = 0
    for q, found in got.items():
        d = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        best = [int(i) for i in np.lexsort((np.arange(len(x)), d)) if i != q][:10]
        hits += len({i for i, _ in found} & set(best))
        assert all(abs(s - d[i]) < 1e-12 for i, s in found)
    assert [i for i, _ in got[0]] == list(range(100, 110)) and hits >= 57


def test_the_graph_is_refined_until_it_settles(spark):
    x = np.random.default_rng(5).standard_normal((4000, 12))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    s = neighbours.Search(degree=12, trees=2, block=16, reverse=6, told=2, starts=8, beam=24, expand=8)  # a poor first graph, as in a large table
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 40 = 0"), s=s).collect()
    best = {q: set(np.argsort(((x - x[q]) ** 2).sum(axis=1))[1:11].tolist()) for q in range(0, 4000, 40)}
    assert sum(r.vec_id in best[r.query_id] for r in found) >= 900


def test_urls_follow_the_longest_rule_else_the_model(spark):
    urls = ["http://WWW.a.org/x", "http://example.org/es/1", "http://m.example.org/en/12?q", "http://b.com/de/1", "http://org", "no url", None, "https://casino-online.example.net/a", "https://museum.example.net/a"]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    model = url_filter.fit_url_model(url_filter.labelled_urls(spark))
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(table, jobs.URL_RULES, model).orderBy("page_id").collect()]
    assert got[:4] == [("www.a.org", "/x", "org/", "allow"), ("example.org", "/es/1", "example.org/es/", "block"), ("m.example.org", "/en/12", "example.org/en/1", "block"), ("b.com", "/de/1", "com/de/", "block")]
    assert got[4][:3] == ("org", "", None) and got[5][:3] == got[6][:3] == ("", "", None)
    assert [g[3] for g in got[7:]] == ["block", "allow"]


def test_the_nearest_of_very_many_lists_are_merged(spark):
    lists = [(7, [(float(i % 50 + 1), i % 50), (60.0, 7)], False) for i in range(30_000)] + [(7, [(0.5, 90), (1.5, 0)], True), (8, [], True), (9, [(2.0, 7)], True)]
    merged = neighbours.merge_near(spark.createDataFrame(lists, f"node long, near {neighbours.NEAR}, old boolean"), 3)
    got = {r.node: ([(n.d, n.id) for n in r.near], r.changed) for r in merged.collect()}
    assert got == {7: ([(0.5, 90), (1.0, 0), (2.0, 1)], True), 8: ([], False), 9: ([(2.0, 7)], False)}
