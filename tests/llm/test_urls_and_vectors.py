"""URL rules and nearest neighbours against trying everything."""

import re

import numpy as np
from pyspark.sql import functions as F

from acctflow.llm.neighbours import learn, nearest
from acctflow.llm.queries import filter_urls
from acctflow.llm.url_filter import host_path_rule, judge_urls, pattern_rule, rule_table

# URLs made up for the test.
URLS = [
    "http://example.org/es/1", "https://a.example.org/en/12?x=/es/", "HTTP://EXAMPLE.ORG/en/2", "https://org", "https://org/", "http://notexample.org/es/1",
    "https://x.com/fr/1#a", "https://x.com/de/", "https://x.com/FR/1", "https://x.com:80/fr/", "no scheme/org/", "", None, "://", "a://b.com://c/fr/", "https://casino.net/a\nb",
    "https://É.example.org/es/?", "https://x.com/fr", "https://x.com?/fr/", "https://x.com/fr/1",
]
RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def test_urls(spark):
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(URLS)], "page_id long, url string, host string, _token int")
    rules = rule_table(spark, [host_path_rule(*r) for r in RULES] + [pattern_rule("casinos", r"^casino\.", ["casino"], "block")])
    rows = {r["page_id"]: r for r in judge_urls(pages, "page_id", "url", rules).collect()}
    assert len(rows) == len(URLS)
    for i, url in enumerate(URLS):
        host = path = ""
        if url and "://" in url:
            rest = url.split("://", 1)[1]
            raw = re.match("[^/?#]*", rest).group()
            host, path = "".join(c.lower() if c.isascii() else c for c in raw), re.match("[^?#]*", rest[len(raw):]).group()
        fits = [(len(r), r, v) for r, v in RULES if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        rule, verdict = max(fits)[1:] if fits else ("casinos", "block") if host.startswith("casino.") else (None, "allow")
        assert (rows[i]["host"], rows[i]["path"], rows[i]["rule"], rows[i]["verdict"]) == (host, path, rule, verdict), url
    assert judge_urls(pages.limit(0), "page_id", "url", rules).count() == 0


def test_page_patterns_in_any_case(spark, tmp_path):
    # URLs made up for the test.
    urls = ["https://x.net/Login.aspx", "https://x.net/Cart/", "https://x.net/login", "https://x.net/CALENDAR/2024/", "https://x.net/Catalog", "https://x.com/DE/", "https://free-Bets.x.net/a", "https://alphabets.x.net/bets"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    out = {r["page_id"]: r["pattern"] for r in filter_urls(spark, str(tmp_path)).collect()}
    assert out == {0: "login pages", 1: "shopping carts", 2: "login pages", 3: "calendars", 4: None, 5: None, 6: "gambling", 7: None}


def clustered(n, seed):
    random = np.random.default_rng(seed)
    centers = random.normal(size=(20, 16))
    return centers[random.integers(20, size=n)] + 0.3 * random.normal(size=(n, 16))


def test_neighbours(spark):
    vectors = clustered(3000, 3)
    vectors[500:1500] = vectors[500]  # a third of all rows are copies
    odd = {3000: None, 3001: [0.0] * 16, 3002: [float("nan")] * 16, 3003: [None] * 16, 3004: [float("inf")] + [0.0] * 15, 3005: [], 3006: [1.0, 2.0]}
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(i, v, "x") for i, v in odd.items()]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, _v string")
    out = nearest(frame, "vec_id", "embedding", F.col("vec_id") % 20 == 0, 20).toPandas()
    hits = 0
    for query, found in out.sort_values("rank").groupby("query_id"):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:20]
        assert found["rank"].tolist() == list(range(1, 21)) and np.allclose(found["score"], scores[found["vec_id"]], rtol=1e-12)
        hits += len(set(best) & set(found["vec_id"]))
    assert out["query_id"].nunique() == 150 and hits / 3000 >= 0.9
    few = nearest(frame.where("vec_id < 5 or vec_id >= 3000"), "vec_id", "embedding", F.col("vec_id") % 20 == 0, 20)
    assert few.count() == 4 and nearest(frame.limit(0), "vec_id", "embedding", F.lit(True), 20).count() == 0


def test_router_needs_few_partitions_where_there_are_clusters():
    vectors = clustered(4000, 5)
    router = learn(vectors, 16)
    at, _ = router.partitions(vectors, 0.95)
    assert len(at) / 4000 < 6
