"""Page verdicts from rules and host reputations."""

from __future__ import annotations

from metrolens.llm.url_filter import host_reputation, judged_pages


def test_rules_and_parts_of_addresses(spark):
    urls = [None, "no scheme", "http://a.NET/x", "http://a.net", "https://m.example.net/en/1?q#f", "http://example.net/EN/1",
            "http://example.com/de/", "http://notexample.com/de/", "ftp://x.org/fr/a://b", "http://x.org/de?a/b", "http://a.b.co.uk#f"]
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(urls)], "page_id int, url string, good int, host string")
    got = [tuple(r)[1:5] for r in judged_pages(pages).sort("page_id").collect()]
    assert got == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("a.net", "/x", "net/", "block"), ("a.net", "", None, "allow"),
        ("m.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/EN/1", "net/", "block"),
        ("example.com", "/de/", "example.com/de/", "block"), ("notexample.com", "/de/", None, "allow"),
        ("x.org", "/fr/a://b", "org/fr/", "allow"), ("x.org", "/de", None, "allow"), ("a.b.co.uk", "", None, "allow")]
    assert judged_pages(pages.limit(0)).count() == 0


def test_few_outcomes_lean_on_the_domain(spark):
    hosts = [(f"h{i}.good.com", 50, 48) for i in range(5)] + [(f"h{i}.bad.com", 50, 3) for i in range(5)]
    hosts += [("new.good.com", 1, 0), ("new.bad.com", 0, 0), ("b.co.uk", 0, 0)]
    got = {r.host: r for r in host_reputation(spark.createDataFrame(hosts, "host string, n long, good long")).collect()}
    assert len(got) == len(hosts)
    assert got["new.bad.com"].upper < 0.5 < 0.7 < got["new.good.com"].mean
    assert got["h0.bad.com"].upper < 0.2
    assert got["b.co.uk"].upper > 0.5


def test_bare_names_addresses_and_ports(spark):
    hosts = [("alpha", 200, 2), ("beta", 0, 0), ("10.0.0.1", 200, 2), ("10.9.0.1:80", 0, 0), ("", 0, 0)]
    hosts += [(f"h{i}.beta", 50, 49) for i in range(20)] + [("shop.com", 200, 2), ("www.shop.com:8080", 0, 0)]
    got = {r.host: r.mean for r in host_reputation(spark.createDataFrame(hosts, "host string, n long, good long")).collect()}
    assert len(got) == len(hosts)
    assert got["alpha"] < 0.1 and got["10.0.0.1"] < 0.1 and got["www.shop.com:8080"] < 0.2
    assert got["beta"] > 0.5
    assert got["10.9.0.1:80"] > got["10.0.0.1"]
