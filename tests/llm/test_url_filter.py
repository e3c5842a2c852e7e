"""URL verdicts: splitting, rules, and trees that learn from labelled addresses."""

from __future__ import annotations

from driftwood.llm import url_filter

PAGES = "page_id long, url string, host string, kept string"
RULES = [("com/", "allow"), ("bad.com/en/", "block"), ("www.bad.com/en/", "allow"), ("net/", "block")]


def test_parts_and_rules(spark):
    want = {
        "http://M.Bad.COM/en/1?x=/en/": ("m.bad.com", "/en/1", "bad.com/en/", "block"),
        "http://www.bad.com/en/1#a": ("www.bad.com", "/en/1", "www.bad.com/en/", "allow"),
        "http://notbad.com/en/": ("notbad.com", "/en/", "com/", "allow"),
        "http://bad.com": ("bad.com", "", None, None),
        "x://a?b://c/d": ("a", "", None, None),
        "no scheme.com/en/": ("", "", None, None),
        "": ("", "", None, None),
        "http://a.net/" + "p/" * 50_000: ("a.net", "/" + "p/" * 50_000, "net/", "block"),
    }
    rows = [(i, u, "old", "k") for i, u in enumerate(want)] + [(None, None, None, None)]
    pages = spark.createDataFrame(rows, PAGES)
    out = url_filter.judge(pages, RULES)
    assert out.columns == ["page_id", "url", "kept", "host", "path", "rule", "verdict"]
    got = {r.url: r for r in out.collect()}
    for url, (host, path, rule, verdict) in want.items():
        r = got[url]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    assert (got[None].host, got[None].path, got[None].verdict) == ("", "", "allow")
    assert url_filter.judge(pages.limit(0), RULES).count() == 0


def test_trees_learn_from_labelled_addresses(spark):
    # Made-up addresses: blocked ones have long paths of digits.
    def url(i, top):
        return f"http://h{i}.{top}/{str(i * 7919) * 6 if i % 2 else 'about/us'}"

    rules = [(f"h{i}.org/", "block" if i % 2 else "allow") for i in range(60)]
    rows = [(i, url(i, "org"), "", "") for i in range(60)] + [(i, url(i, "info"), "", "") for i in range(100, 160)]
    out = url_filter.judge(spark.createDataFrame(rows, PAGES), rules).where("rule is null").collect()
    right = sum((r.verdict == "block") == (r.page_id % 2 == 1) for r in out)
    assert right >= 57


def test_addresses_under_an_unknown_suffix(spark):
    # Made-up addresses: what is blocked shows in the path, and most labelled ones are blocked.
    def url(i, top):
        return f"http://w{i % 7}.h{i}.{top}/{'about' if i % 5 == 0 else 'win'}/{i}"

    rules = [(f"h{i}.com/", "allow" if i % 5 == 0 else "block") for i in range(100, 300)]
    rows = [(i, url(i, "com"), "", "") for i in range(100, 300)] + [(i, url(i, "xyz"), "", "") for i in range(300, 400)]
    out = url_filter.judge(spark.createDataFrame(rows, PAGES), rules).where("rule is null").collect()
    assert all((r.verdict == "allow") == (r.page_id % 5 == 0) for r in out)
