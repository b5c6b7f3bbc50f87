import re

from layerwise.llm import url_rules

RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("example.org", "/en/12", "allow"),
    ("example.org", "/en/", "allow"), ("a.example.org", "", "block"), ("a.b", "/x", "block"), ("A.B", "/x", "allow"), (None, "/", "block"),
]
# Made-up addresses around the edges of the rules.
URLS = [
    None, "", "x", "http://ORG/", "http://org", "http://org?/", "http://example.org/en/123?x", "http://example.org/en/12", "http://example.org/en/1",
    "http://w.example.org/es/a#b", "http://example.org/esx", "http://q.a.b/xyz/", "http://notexample.org/es/", "://a..b//x#", "http://organic/",
    "http://a.example.org", "http://b.a.example.org/z://y/", "http://example.org:80/es/", "http://é.org/\U0010ffff",
]


def brute_force(url):
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest).group()
    path = re.match(r"[^?#]*", rest[len(host):]).group()
    host = re.sub("[A-Z]+", lambda m: m.group().lower(), host)
    fits = [
        (h.count("."), len(p), v, h.lower() + p) for h, p, v in RULES
        if h and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)
    ]
    best = max(fits, default=None)
    return host, path, best and best[3], best[2] if best else "allow"


def test_equals_brute_force(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS + URLS)], "page_id long, url string, host string").repartition(5)
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.match_urls(pages, rules).collect()}
    assert got == {i: brute_force(u) for i, u in enumerate(URLS + URLS)}


def test_without_rules_or_pages(spark):
    none = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://org/")], "page_id long, url string")
    assert tuple(url_rules.match_urls(pages, none, default="block").first()) == (1, "org", "/", None, "block")
    assert url_rules.match_urls(pages.limit(0), none).count() == 0
