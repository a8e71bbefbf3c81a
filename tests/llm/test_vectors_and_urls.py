"""Exact top-k search and the URL filter."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from rougegate.llm import nearest, url_filter
from rougegate.llm.queries import URL_RULES


def test_top_k_equals_brute_force(spark):
    pick = random.Random(4)
    rows = [(i, [pick.gauss(i % 5, 1) / 4 for _ in range(6)]) for i in range(400)]
    rows += [(i, rows[7][1]) for i in range(400, 450)]  # ties
    odd = [(500, None), (510, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (520, [math.nan] * 6),
           (530, [math.inf] * 6), (None, rows[0][1])]
    odd += [(540, [1.0]), (541, [0.5]), (542, [2.0]), (550, []), (551, [])]  # other lengths
    vectors = spark.createDataFrame(rows + odd, "vec_id long, v array<float>").select(
        "vec_id", nearest.quantize(F.col("v")).alias("vector"))
    values = {r.vec_id: r.vector for r in vectors.collect()
              if r.vec_id is not None and r.vector is not None}
    want = {(q, rank, i, -s) for q in values if q % 10 == 0 for rank, (s, i) in enumerate(sorted(
        (-sum(a * b for a, b in zip(values[q], values[i])), i) for i in values
        if i != q and len(values[i]) == len(values[q]))[:5], 1)}
    for block, chunk in ((1024, 20_000), (7, 60)):
        found = nearest.top_k(vectors, F.col("vec_id") % 10 == 0, pivots=8, block=block, chunk=chunk)
        assert {tuple(r) for r in found.collect()} == want
    assert nearest.top_k(vectors.limit(0), F.lit(True)).count() == 0
    assert nearest.top_k(vectors, F.lit(False)).count() == 0


def test_top_k_with_repeated_ids(spark):
    pick = random.Random(6)
    rows = [(i, [pick.randrange(-50, 50) for _ in range(4)]) for i in range(1, 200)]
    rows += [(0, [900, 900, 900, 900])] * 12 + [(0, [-900, 900, 0, 0])] * 2
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    want = [(0, rank, i, -s) for q in ([900, 900, 900, 900], [-900, 900, 0, 0])
            for rank, (s, i) in enumerate(sorted(
                (-sum(a * b for a, b in zip(q, v)), i) for i, v in rows if i)[:5], 1)]
    found = nearest.top_k(vectors, F.col("vec_id") == 0, pivots=8)
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)


URLS = {
    "https://A.Example.ORG/es/1?q=/x": ("a.example.org", "/es/1", "example.org/es/", "block"),
    "http://example.org/en/12#top": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://x.com/fr/": ("x.com", "/fr/", "com/fr/", "allow"),
    "http://x.com/de/a://b": ("x.com", "/de/a://b", "com/de/", "block"),
    "http://x.net?x=/fr/": ("x.net", "", None, None), "no address": ("", "", None, None),
    None: ("", "", None, None), "": ("", "", None, None),
}


def test_rules(spark):
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(URLS)], "page_id long, url string")
    for r in url_filter.with_rules(pages, URL_RULES).collect():
        host, path, rule, verdict = list(URLS.values())[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.allow == (None if verdict is None else verdict == "allow")


def test_verdicts_follow_the_rules(spark):
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(URLS)], "page_id long, url string")
    judged = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, URL_RULES).collect()}
    want = {i: v[2:] for i, v in enumerate(URLS.values()) if v[2]}
    assert {i: judged[i] for i in want} == want
    assert len(judged) == len(URLS) and {v for _, v in judged.values()} <= {"allow", "block"}


def test_classifier_on_other_addresses(spark):
    """Made-up hosts: sections called "spam" are blocked."""
    pick = random.Random(1)
    rows = [(i, f"h{pick.randrange(99)}.example", f"/{pick.choice(['spam', 'news'])}/{i}")
            for i in range(600)]
    pages = spark.createDataFrame(rows, "page_id long, host string, path string").withColumn(
        "allow", ~F.col("path").contains("spam"))
    others = pages.filter("page_id >= 400").select(
        "page_id", F.concat(F.lit("http://"), "host", "path").alias("url"))
    judged = url_filter.judge_urls(others, [], pages.filter("page_id < 400")).join(
        pages.select("page_id", "allow"), "page_id")
    assert judged.filter((F.col("verdict") == "allow") == F.col("allow")).count() >= 195
    assert {r.verdict for r in url_filter.judge_urls(others, []).collect()} == {"allow"}
    assert url_filter.judge_urls(others.limit(0), URL_RULES).count() == 0
