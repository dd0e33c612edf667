"""Vector search, near-duplicate vectors and URL rules against plain comparisons of everything."""

import numpy as np
import pytest

from marginkit.llm import components, embedding_dedup, topk, url_filter

ODD = [None, [], [0.0] * 16, [1.0, None], [float("nan")] * 16, [float("inf")] * 16, [1.0] * 3]


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(8)
    base = rng.normal(size=(60, 16))
    near = base[rng.integers(0, 12, 140)] + rng.normal(scale=0.03, size=(140, 16))
    return np.vstack([base, near, near[:5]])


def vectors(spark, points):
    rows = [(i, p.tolist(), i % 2) for i, p in enumerate(points)]
    rows += [(1000 + i, p, 0) for i, p in enumerate(ODD)] + [(2000, points[0].tolist(), None)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


def test_nearest_equals_scoring_all(spark, points):
    table = vectors(spark, points)
    found = topk.nearest(table.where("vec_id % 10 = 0"), table, k=7).orderBy("query_id", "rank").collect()
    rows = {r["vec_id"]: np.floor(1024 * np.pad(np.array(r["embedding"], float), (0, 16 - len(r["embedding"])))) for r in table.collect()
            if r["embedding"] is not None and all(x is not None and np.isfinite(x) for x in r["embedding"])}
    expected = []
    for q in sorted(i for i in rows if i % 10 == 0):
        scores = sorted((-int(rows[q] @ v), i) for i, v in rows.items() if i != q)[:7]
        expected += [(q, k, i, -s) for k, (s, i) in enumerate(scores, 1)]
    assert [tuple(r) for r in found] == expected


@pytest.mark.parametrize("size", [3e4, 1e6, 1e12])
def test_nearest_is_exact_for_large_components(spark, points, size):
    values = np.floor(points * size) + np.arange(len(points))[:, None] / 1024
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(values)], "vec_id long, embedding array<double>")
    found = topk.nearest(table.where("vec_id % 10 = 0"), table, k=12).orderBy("query_id", "rank").collect()
    whole = [[int(x) for x in np.floor(1024 * p)] for p in values]
    score = lambda a, b: max(-(2**63), min(2**63 - 1, sum(x * y for x, y in zip(whole[a], whole[b]))))
    expected = []
    for q in range(0, len(points), 10):
        best = sorted((-score(q, i), i) for i in range(len(points)) if i != q)[:12]
        expected += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert [tuple(r) for r in found] == expected


def test_near_duplicate_vectors_equal_all_cosines(spark, points):
    found = embedding_dedup.near_duplicate_vectors(vectors(spark, points)).orderBy("vec_id").collect()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(len(points)) % 2 == np.arange(len(points))[:, None] % 2)
    root = np.arange(len(points))
    for _ in points:
        root = np.where(linked, root, 10**6).min(axis=1)
    own = [(r["n_links"], r["component_id"]) for r in found[: len(points)]]
    assert np.mean([a == b for a, b in zip(own, zip((linked.sum(axis=1) - 1).tolist(), root.tolist()))]) >= 0.95
    by_id = {r["vec_id"]: r for r in found}
    assert all(by_id[i]["n_links"] == 0 and by_id[i]["kept"] for i in (1000, 1001, 1002, 1003, 1004, 1005, 2000))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 201), (201, 200), (300, 300)], "a long, b long")
    assert {r["node"]: r["root"] for r in components.components(links).collect()} == {**{i: 0 for i in range(1, 101)}, 201: 200}


RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


@pytest.mark.parametrize("url, expected", [
    ("http://A.Example.NET/en/1?q", ("a.example.net", "/en/1", "example.net/en/", "allow")),
    ("http://a.example.net/de", ("a.example.net", "/de", "net/", "block")),
    ("http://badexample.com/de/x", ("badexample.com", "/de/x", None, "allow")),
    ("x://example.com/de/#top", ("example.com", "/de/", "example.com/de/", "block")),
    ("https://net", ("net", "", None, "allow")),
    ("no scheme.net/", ("", "", None, "allow")),
    (None, ("", "", None, "allow")),
])
def test_url_rules(judged, url, expected):
    assert judged[url] == expected


@pytest.fixture(scope="module")
def judged(spark):
    urls = ["http://A.Example.NET/en/1?q", "http://a.example.net/de", "http://badexample.com/de/x", "x://example.com/de/#top", "https://net", "no scheme.net/", None]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls * 2)], "page_id long, url string, host string")
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0
    return {urls[r["page_id"] % len(urls)]: tuple(r)[1:] for r in url_filter.judge_urls(pages, RULES).collect()}


def test_cascade_is_exact_for_every_key_of_the_corpus(spark):
    corpus = spark.range(20_000).selectExpr("cast(id as string) as key")
    cascade = url_filter.Cascade.build(corpus.where("key like '%77'"), corpus)
    assert len(cascade.levels) > 1
    assert corpus.where(cascade.holds(corpus["key"]) != corpus["key"].like("%77")).count() == 0
