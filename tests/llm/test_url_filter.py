"""URL rules against a plain loop over the rules."""

import random

from quarry.llm.url_filter import DEFAULT_RULES, judge_urls


def judged_plainly(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = rest
    for c in "/?#":
        host = host.split(c, 1)[0]
    path = rest[len(host):].split("?", 1)[0].split("#", 1)[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h) + len(p), len(h), v == "allow", h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[3], "allow" if not best or best[2] else "block"


def check(spark, urls, rules):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r[0]: tuple(r)[1:] for r in judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert got == {i: judged_plainly(u, [r for r in rules if None not in r]) for i, u in enumerate(urls)}


def test_default_rules_and_odd_urls(spark):
    urls = [None, "", "no scheme", "http://", "http://A.Example.NET/en/1?x=/", "http://example.net/en", "http://x.net", "http://x.net/",
            "http://badnet/", "net://net/a#b", "http://a.example.com/de/x", "http://a.example.com/fr/", "https://b.org/fr/?q", "a://b://c.net/",
            "http://x.net\n/a\nb", "http://ÉÀ.net/É", "http://../x", "http://" + "a." * 200 + "net/" + "x" * 5000]
    check(spark, urls * 2, DEFAULT_RULES)


def test_many_rules(spark):
    rng = random.Random(3)
    name = lambda: ".".join(rng.choices(["a", "b", "cc", "d1"], k=rng.randrange(1, 4)))
    path = lambda: "/" + "/".join(rng.choices(["x", "yy", "z"], k=rng.randrange(3)))
    rules = list({(h, p): (h, p, v) for h, p, v in ((name(), path(), rng.choice(["allow", "block"])) for _ in range(60))}.values())
    check(spark, [f"http://{name()}{path()}" for _ in range(500)], [*rules, (None, "/", "block")])


def test_empty_tables(spark):
    check(spark, ["http://a.net/"], [("b", "/", "block")])
    pages = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(pages, spark.createDataFrame(DEFAULT_RULES, "host string, path string, verdict string")).count() == 0
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string")).collect()[0]["verdict"] == "allow"
