import pytest

from orderlens.llm.queries import SITES, judged_pages
from orderlens.llm.url_filter import UNWANTED_WORDS, filter_urls, rule_table, site_rules, word_rules

URLS = [
    None, "", "no-scheme.net/en/", "http://a.NET/x", "http://net/", "http://net", "https://planet/", "http://x.example.net/en/1", "http://x.example.net/EN/1",
    "http://example.com/de/?a=b", "http://example.com/de", "http://myexample.com/de/1", "ftp://a.b.org/fr/x#y", "http://org?x=/fr/", "http://www.casino-win.example.org/en/",
    "http://occasinos.example.org/", "a://b://c.net/", "http:///net/", "http://pills/", "http://u.example.org/fr/\nnet/", "http://a.net/" + "x/" * 20_000,
]


def brute(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
        host, rest = rest[:end], rest[end:]
        path = rest[: min([rest.index(c) for c in "?#" if c in rest], default=len(rest))]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fitting = [(len(rule), rule, verdict) for rule, verdict in SITES
               if ("." + host).endswith("." + rule.split("/")[0]) and path.startswith("/" + rule.split("/", 1)[1])]
    if fitting:
        return host, path, *max(fitting)[1:]
    unwanted = set(host.replace("-", ".").split(".")) & set(UNWANTED_WORDS)
    return host, path, None, "block" if unwanted else "allow"


def test_rules_on_odd_urls(spark):
    rows = [(i, url, "x", "y", "z") for i, url in enumerate(URLS + URLS[:8])]
    pages = spark.createDataFrame(rows, "page_id long, url string, target string, Host string, token string")
    rules = rule_table(spark, [*site_rules(SITES), *word_rules(UNWANTED_WORDS)])
    found = filter_urls(pages, rules)
    assert found.columns == ["page_id", "url", "target", "token", "host", "path", "rule", "verdict"]
    got = {r.page_id: (r.host, r.path, None if (r.rule or "*")[0] == "*" else r.rule, r.verdict) for r in found.collect()}
    assert got == {i: brute(url) for i, url, *_ in rows}
    assert filter_urls(pages.where("false"), rules).collect() == []


def test_rules_need_a_whole_token(spark):
    with pytest.raises(ValueError):
        rule_table(spark, [("x", ".*", [], "block", 1)])


def test_stored_pages(spark, sf001, odd):
    for tables in (sf001, odd):
        stored = {r.page_id: r.url for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
        found = judged_pages(spark, tables).collect()
        assert {r.page_id: tuple(r)[1:] for r in found} == {i: brute(url) for i, url in stored.items()}
