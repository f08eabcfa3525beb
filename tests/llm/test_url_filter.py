"""URL rules against a direct reading of them, and reputations on a made-up web."""

import pytest

from tidewater.llm.url_filter import host_suffix, judge_urls, registered_domain
from pyspark.sql import functions as F

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def test_rules_and_parts(spark):
    cases = {
        "https://A.Example.ORG/en/12?x#y": ("a.example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://x.com/de/a://b": ("x.com", "/de/a://b", "com/de/", "block"),
        "x://com/FR/": ("com", "/FR/", None, "allow"),
        "HTTP://É.com?q=/": ("É.com", "", None, "allow"),
        "no scheme.org/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = list(cases)
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id int, url string, host string")
    none = spark.createDataFrame([], "page_id int, good int")
    for r in judge_urls(pages, none, RULES).collect():
        assert (r.host, r.path, r.rule, r.verdict) == cases[urls[r.page_id]]
    assert judge_urls(pages.where("false"), none, RULES).collect() == []


def test_reputation_goes_from_domain_to_host(spark):
    hosts = {"a.bad.net": (40, 0), "new.bad.net": (1, 0), "b.bad.net": (40, 2), "good.net": (50, 49), "www.fine.net": (60, 60), "one-slip.fine.net": (1, 0)}
    rows = [(f"http://{host}/{i}", int(i < good)) for host, (n, good) in hosts.items() for i in range(n)]
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(rows)] + [(9999, "http://unseen.bad.net/")], "page_id int, url string")
    outcomes = spark.createDataFrame([(i, g) for i, (_, g) in enumerate(rows)] + [(123456, 0), (0, None)], "page int, good int")
    verdict = {r.host: r.verdict for r in judge_urls(pages, outcomes, []).collect()}
    assert {h for h, v in verdict.items() if v == "block"} == {"a.bad.net", "b.bad.net", "new.bad.net", "unseen.bad.net"}


@pytest.mark.parametrize(("host", "domain", "suffix"), [("a.b.co.uk", "b.co.uk", "co.uk"), ("a.b.com", "b.com", "com"), ("com", "com", "com"), ("", "", "")])
def test_domains(spark, host, domain, suffix):
    row = spark.range(1).select(registered_domain(F.lit(host)), host_suffix(F.lit(host))).first()
    assert tuple(row) == (domain, suffix)
