"""URL rules and path templates on made-up addresses."""

from __future__ import annotations

from corpuskit.llm import url_filter


def test_rules_then_learned_templates(spark):
    bad = [(f"http://a.example.org/ads/{i}", 1) for i in range(80)] + [(f"http://a.example.org/en/{i}", 0) for i in range(300)]
    labelled = spark.createDataFrame(bad, "url string, bad int")
    urls = ["http://X.NET/a", "http://b.example.net/en/1?q#f", "http://a.example.org/ads/999", "http://a.example.org/en/999",
            "https://o.org/fr/x", "no scheme", None, "http://notnet/", "http://net"]
    got = {r.url: r for r in url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), labelled).collect()}
    assert [(got[u].rule, got[u].verdict) for u in urls] == [
        ("net/", "block"), ("example.net/en/", "allow"), (None, "block"), (None, "allow"), ("org/fr/", "allow"),
        (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"),
    ]
    assert (got[urls[1]].host, got[urls[1]].path, got[None].host) == ("b.example.net", "/en/1", "")


def test_bad_sections_stand_out_on_wide_hosts_and_in_deep_paths(spark):
    tops = ("http://wide.example.org", "http://deep.example.org/a/b/c/d")
    known = [(f"{top}/{section}/{i}", bad) for top in tops for section, bad, n in (("ads", 1, 80), ("en", 0, 300)) for i in range(n)]
    others = [f"{top}/{a}{b}/page" for top in tops for a in "abcdefg" for b in "hijklmn"]
    asked = [f"{top}/{section}/999" for top in tops for section in ("ads", "en")]
    pages = spark.createDataFrame([(u,) for u in others + asked], "url string")
    judged = url_filter.judge_urls(pages, spark.createDataFrame(known, "url string, bad int"))
    assert {r.url for r in judged.where("verdict = 'block'").collect()} == {u for u in asked if "/ads/" in u}
